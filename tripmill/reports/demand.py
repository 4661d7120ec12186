"""Demand reports: trip volume by time and zone, and the fleet size needed to serve it."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    explode,
    floor,
    inline,
    lag,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_date,
    unix_date,
    weekday,
)

from tripmill.catalog import query
from tripmill.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    period_index,
    epoch_to_timestamp_ntz,
)
from tripmill.operators.joins import lookup_join
from tripmill.operators.ordering import with_row_numbers
from tripmill.operators.sweeps import daily_peak_overlap
from tripmill.sources.tables import load, load_tables
from tripmill.trips import pickup_month, trip_date, valid_trips, with_zones

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
SURGE_BUCKET_SECONDS = 10 * SECONDS_PER_MINUTE


def weekly_profile(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips per borough and hour of day, pivoted by day of week."""
    day_cols = [f"{day}_trips" for day in WEEKDAYS]
    zone_counts = (
        valid_trips(trips, "pickup_datetime")
        .withColumn("weekday", weekday("pickup_datetime"))
        .groupBy("PULocationID", F.hour("pickup_datetime").alias("pickup_hour"))
        .agg(
            *(
                count_if(col("weekday") == day).alias(name)
                for day, name in enumerate(day_cols)
            )
        )
    )
    totals = (F.sum(name).alias(name) for name in day_cols)
    return with_zones(zone_counts, zones).groupBy("Borough", "pickup_hour").agg(*totals)


def daily_trend(trips: DataFrame) -> DataFrame:
    """Count trips per zone and day, with a 7-day rolling average and the count a week earlier."""
    zone_window = Window.partitionBy("PULocationID").orderBy(unix_date("trip_date"))
    rolling_sum = F.sum("trip_count").over(zone_window.rangeBetween(-6, 0))
    week_ago_count = F.sum("trip_count").over(zone_window.rangeBetween(-7, -7))
    return (
        valid_trips(trips, "PULocationID", "pickup_datetime")
        .groupBy("PULocationID", trip_date())
        .agg(count("*").alias("trip_count"))
        .withColumns(
            {
                "avg_7_days": rolling_sum / 7,
                "week_ago_trips": coalesce(week_ago_count, lit(0)),
            }
        )
    )


def surges(trips: DataFrame, factor: float = 3.0, margin: int = 3) -> DataFrame:
    """Detect the intervals in which a zone's request count far exceeded its baseline.

    Requests are counted in 10-minute buckets. The baseline is the zone's mean bucket count for
    that hour of day, over the days on which the zone had any requests. A count must exceed
    `factor * baseline + margin`; the margin avoids false positives in low-volume zones.
    Consecutive buckets are merged into one surge.
    """
    bucket = col("slot")
    buckets_per_hour = SECONDS_PER_HOUR // SURGE_BUCKET_SECONDS
    hour = floor(bucket / buckets_per_hour)
    zone_window = Window.partitionBy("PULocationID")
    hour_total = F.sum("count").over(
        Window.partitionBy("PULocationID", pmod(hour, lit(24)))
    )
    return (
        valid_trips(trips, "PULocationID", "request_datetime")
        .withColumn("slot", period_index("request_datetime", SURGE_BUCKET_SECONDS))
        .groupBy("PULocationID", "slot")
        .count()
        .withColumn(
            "day_number", dense_rank().over(zone_window.orderBy(floor(hour / 24)))
        )
        .withColumn("active_days", F.max("day_number").over(zone_window))
        .withColumn("usual", hour_total / (buckets_per_hour * col("active_days")))
        .filter(col("count") > factor * col("usual") + margin)
        .withColumn("surge", bucket - row_number().over(zone_window.orderBy(bucket)))
        .groupBy("PULocationID", "surge")
        .agg(
            epoch_to_timestamp_ntz(F.min(bucket) * SURGE_BUCKET_SECONDS).alias(
                "surge_start"
            ),
            epoch_to_timestamp_ntz((F.max(bucket) + 1) * SURGE_BUCKET_SECONDS).alias(
                "surge_end"
            ),
            F.sum("count").alias("trip_count"),
            F.sum("usual").alias("usual_trips"),
        )
        .drop("surge")
    )


def net_flow(trips: DataFrame) -> DataFrame:
    """Compute pickups, drop-offs and net inflow per zone and day in a single scan."""

    def build_event(zone_col: str, time_col: str, is_pickup: bool) -> Column:
        return struct(
            col(zone_col).alias("location_id"),
            to_date(time_col).alias("flow_date"),
            lit(is_pickup).alias("is_pickup"),
        )

    events = array(
        build_event("PULocationID", "pickup_datetime", True),
        build_event("DOLocationID", "dropoff_datetime", False),
    )
    return (
        valid_trips(trips)
        .select(inline(events))
        .dropna()
        .groupBy("location_id", "flow_date")
        .agg(
            count_if("is_pickup").alias("pickups"),
            count_if(~col("is_pickup")).alias("dropoffs"),
        )
        .withColumn("net_inflow", col("dropoffs") - col("pickups"))
    )


def fleet_peaks(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips per operator and day, with its timestamp."""
    peaks = daily_peak_overlap(
        valid_trips(trips), ["license_num"], "pickup_datetime", "dropoff_datetime"
    )
    peak_date = to_date("peak_at").alias("trip_date")
    return peaks.select(
        "license_num", peak_date, col("peak").alias("peak_trips"), "peak_at"
    )


def coverage_gaps(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Find the lookup zones with no pickups for each operator and month in which it was active.

    Zones get consecutive row numbers, and the gaps between the numbers an operator served are
    exploded. This generates only the output rows, avoiding an operator-month-zone cross join.
    """
    zone_ids = zones.select("LocationID").dropna().distinct()
    numbered_zones = with_row_numbers(zone_ids, ["LocationID"], "number")
    served_zones = (
        valid_trips(trips, "license_num", "pickup_datetime")
        .select("license_num", pickup_month(), "PULocationID")
        .distinct()
    )
    # Each served zone also emits a sentinel one past the last zone number to close the final gap.
    # A zone that is missing from the lookup emits only the sentinel.
    sentinel = lit(zone_ids.count() + 1)
    zone_num = col("mark")
    prev_zone_num = col("previous")
    window = Window.partitionBy("license_num", "pickup_month").orderBy(zone_num)
    unserved = (
        with_zones(served_zones, numbered_zones)
        .withColumn("mark", explode(array(coalesce("number", sentinel), sentinel)))
        .select("license_num", "pickup_month", zone_num)
        .withColumn("previous", lag(zone_num, default=0).over(window))
        .filter(zone_num - prev_zone_num > 1)
        .withColumn("number", explode(sequence(prev_zone_num + 1, zone_num - 1)))
    )
    return lookup_join(unserved, numbered_zones, ["number"], "inner").select(
        "license_num", "pickup_month", "LocationID"
    )


@query
def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report demand per borough by hour of day and day of week."""
    return weekly_profile(*load_tables(spark, data_dir, "trips", "zones"))


@query
def zone_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily trip counts per zone with a week-over-week comparison."""
    return daily_trend(load(spark, data_dir, "trips"))


@query
def demand_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spikes in ride requests per zone, e.g. after a concert."""
    return surges(load(spark, data_dir, "trips"))


@query
def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily net vehicle inflow per zone, to show surpluses and shortages."""
    return net_flow(load(spark, data_dir, "trips"))


@query
def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent trips per operator and day, i.e. the required fleet size."""
    return fleet_peaks(load(spark, data_dir, "trips"))


@query
def unserved_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the zones with no pickups per active operator and month."""
    return coverage_gaps(*load_tables(spark, data_dir, "trips", "zones"))
