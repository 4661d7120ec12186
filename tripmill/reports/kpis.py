"""The five trip KPIs: demand, wait time, driver pay, speed and shared rides.

Each is derived from additive partial aggregates (counts and sums). Trips are pre-aggregated by
numeric zone ID, and only the aggregates are joined to zone names. The batch, incremental and
streaming jobs all share these definitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    grouping_id,
    lit,
    try_divide,
    when,
)

from tripmill.catalog import query
from tripmill.functions.numbers import rounded_percent
from tripmill.sources.tables import load_tables
from tripmill.trips import (
    is_shared_request,
    enrich,
    is_plausible_speed,
    is_plausible_wait,
    speed_mph,
    trip_date,
    valid_trips,
    wait_seconds,
    was_matched,
    with_zones,
)


def wait_sums() -> list[Column]:
    """Return count and sum expressions for wait times, excluding outliers."""
    wait = wait_seconds()
    plausible = when(is_plausible_wait(wait), wait)
    return [count(plausible).alias("waits"), F.sum(plausible).alias("wait_seconds")]


def speed_sums() -> list[Column]:
    """Return count and sum expressions for speeds, excluding outliers."""
    speed = speed_mph()
    plausible = when(is_plausible_speed(speed), speed)
    return [count(plausible).alias("speeds"), F.sum(plausible).alias("speed_sum")]


def money_sums() -> list[Column]:
    """Return sum expressions for driver pay and fares."""
    return [
        F.sum("driver_pay").alias("pay"),
        F.sum("base_passenger_fare").alias("fares"),
    ]


def sharing_sums() -> list[Column]:
    """Return count expressions for shared-ride requests and matched requests."""
    requested = is_shared_request()
    return [
        count_if(requested).alias("requests"),
        count_if(requested & was_matched()).alias("matches"),
    ]


AggregateFactory = Callable[[], list[Column]]
ALL_AGGREGATES = (wait_sums, speed_sums, money_sums, sharing_sums)


def aggregate_trips(
    trips: DataFrame,
    *keys: Column | str,
    sums: Sequence[AggregateFactory] = ALL_AGGREGATES
) -> DataFrame:
    """Group trips by `keys` and compute the trip count and the aggregates in `sums`."""
    agg_exprs = [expr for factory in sums for expr in factory()]
    return trips.groupBy(*keys).agg(count("*").alias("trips"), *agg_exprs)


def aggregate_trips_by_zone(
    trips: DataFrame,
    zones: DataFrame,
    *keys: Column | str,
    sums: Sequence[AggregateFactory] = ALL_AGGREGATES
) -> DataFrame:
    """Aggregate valid trips by pickup zone and any extra `keys`, then join the zone lookup."""
    return with_zones(
        aggregate_trips(valid_trips(trips), "PULocationID", *keys, sums=sums), zones
    )


def demand_kpi(aggregates: DataFrame) -> DataFrame:
    """Return total trips per borough and zone name, sorted by count descending."""
    totals = aggregates.groupBy("Borough", "Zone").agg(
        F.sum("trips").alias("total_trips")
    )
    return totals.orderBy(desc("total_trips"))


def wait_kpi(aggregates: DataFrame) -> DataFrame:
    """Compute the average plausible wait time per borough, omitting boroughs with none."""
    means = aggregates.groupBy("Borough").agg(
        _mean_wait(), F.sum("waits").alias("trip_count")
    )
    return means.filter(col("trip_count") > 0)


def daily_financials(aggregates: DataFrame) -> DataFrame:
    """Sum driver pay, fares and trips per day. `aggregates` must have a `trip_date` column."""
    return aggregates.groupBy("trip_date").agg(
        F.sum("pay").alias("total_driver_pay"),
        F.sum("fares").alias("total_passenger_fare"),
        F.sum("trips").alias("trip_count"),
    )


def pay_kpi(aggregates: DataFrame) -> DataFrame:
    """Return `daily_financials` sorted by date, with driver pay as a percentage of fares."""
    driver_share = rounded_percent("total_driver_pay", "total_passenger_fare")
    return (
        daily_financials(aggregates)
        .withColumn("driver_share_pct", driver_share)
        .orderBy("trip_date")
    )


def speed_kpi(aggregates: DataFrame) -> DataFrame:
    """Compute the average plausible trip speed per borough, omitting boroughs with none."""
    means = aggregates.groupBy("Borough").agg(
        _mean_speed(), F.sum("speeds").alias("trip_count")
    )
    return means.filter(col("trip_count") > 0)


def sharing_kpi(aggregates: DataFrame) -> DataFrame:
    """Compute shared-ride requests, matches and match rate for each borough with a request."""
    counts = (
        aggregates.groupBy("Borough")
        .agg(*_shared_counts())
        .filter(col("shared_requests") > 0)
    )
    return counts.withColumn(
        "match_rate_pct", rounded_percent("shared_matches", "shared_requests")
    )


def borough_overview(aggregates: DataFrame) -> DataFrame:
    """Summarize trip count, wait time, speed and shared rides for every borough."""
    return aggregates.groupBy("Borough").agg(
        F.sum("trips").alias("total_trips"),
        _mean_wait(),
        _mean_speed(),
        *_shared_counts()
    )


def kpi_tables(aggregates: DataFrame) -> dict[str, DataFrame]:
    """Build all five KPIs, keyed by output directory, from aggregates with zone names and dates."""
    return {
        "total_trips_by_zone": demand_kpi(aggregates),
        "avg_wait_time": wait_kpi(aggregates),
        "driver_pay_vs_fare": pay_kpi(aggregates),
        "avg_trip_speed": speed_kpi(aggregates),
        "shared_ride_match_rate": sharing_kpi(aggregates),
    }


def _mean_wait() -> Column:
    return try_divide(F.sum("wait_seconds") / 60, F.sum("waits")).alias(
        "avg_wait_minutes"
    )


def _mean_speed() -> Column:
    return try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_speed_mph")


def _shared_counts() -> list[Column]:
    return [
        F.sum("requests").alias("shared_requests"),
        F.sum("matches").alias("shared_matches"),
    ]


def roll_up_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trips, fares, pay and active bases by zone, borough and city (`rollup_level`)."""
    level = get(lit(["zone", "borough", "city"]), bit_count(grouping_id()))
    totals = (
        aggregate_trips_by_zone(trips, zones, "dispatching_base_num", sums=[money_sums])
        .rollup("Borough", "Zone")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum("fares").alias("total_fare"),
            F.sum("pay").alias("total_driver_pay"),
            count_distinct("dispatching_base_num").alias("active_bases"),
            level.alias("rollup_level"),
        )
    )
    return totals.select("rollup_level", *totals.columns[:-1])


@query
def total_trips_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report demand as valid trips per pickup zone, sorted by count descending."""
    trips, zones = load_tables(spark, data_dir, "trips", "zones")
    return demand_kpi(aggregate_trips_by_zone(trips, zones, sums=[]))


@query
def avg_wait_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report service quality as average minutes from request to pickup per borough."""
    trips, zones = load_tables(spark, data_dir, "trips", "zones")
    return wait_kpi(aggregate_trips_by_zone(trips, zones, sums=[wait_sums]))


@query
def driver_pay_vs_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily driver pay as a share of fares."""
    trips, zones = load_tables(spark, data_dir, "trips", "zones")
    return pay_kpi(
        aggregate_trips_by_zone(trips, zones, trip_date(), sums=[money_sums])
    )


@query
def avg_trip_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report congestion as average trip speed per pickup borough."""
    trips, zones = load_tables(spark, data_dir, "trips", "zones")
    return speed_kpi(aggregate_trips_by_zone(trips, zones, sums=[speed_sums]))


@query
def shared_ride_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the match rate of shared-ride requests per borough."""
    trips, zones = load_tables(spark, data_dir, "trips", "zones")
    return sharing_kpi(aggregate_trips_by_zone(trips, zones, sums=[sharing_sums]))


@query
def trip_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips, fares, pay and active bases per zone, with borough and city totals."""
    return roll_up_zones(*load_tables(spark, data_dir, "trips", "zones"))


@query
def enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched trip-level records underlying the KPIs, for drill-down."""
    return enrich(*load_tables(spark, data_dir, "trips", "zones")).select(
        "trip_id",
        "PULocationID",
        "LocationID",
        "Borough",
        "Zone",
        "trip_date",
        "wait_time_minutes",
        "speed_mph",
    )
