"""Hourly pickup forecasts per zone.

The model multiplies recent citywide daily demand, citywide weekly seasonality, the zone's share and
a zone-specific time-of-day factor. Each finer factor is shrunk towards the coarser one, so
low-volume zones follow the citywide pattern and high-volume zones follow their own history.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    when,
)

from tripmill.catalog import query
from tripmill.functions.times import (
    SECONDS_PER_HOUR,
    period_index,
    epoch_to_timestamp_ntz,
)
from tripmill.operators.joins import lookup_join
from tripmill.operators.sizing import materialize
from tripmill.sources.tables import load
from tripmill.trips import valid_trips

ZONE_COLUMN = "PULocationID"
HOURS_PER_WEEK = 168
RECENT_DAYS = 28
# Weight of the prior (the coarser factor), as a pseudo-count of trips.
PRIOR_TRIPS = 8.0


def forecast_demand(trips: DataFrame, start: date, days: int = 14) -> DataFrame:
    """Forecast hourly trips over `days` days for each zone with valid trips before `start`.

    Returns the zone, `hour_start`, the zone's `history_trips`, the hour's `actual_trips` (not used
    by the forecast) and `forecast_trips` (always positive). Trips are scanned once and aggregated
    into counts per zone and hour.
    """
    first_hour = (start - date(1970, 1, 1)).days * 24
    hour = period_index("pickup_datetime", SECONDS_PER_HOUR).alias("hour")
    hourly_counts = materialize(
        valid_trips(trips, ZONE_COLUMN, "pickup_datetime")
        .groupBy(ZONE_COLUMN, hour)
        .count()
    )
    history = hourly_counts.filter(col("hour") < first_hour)
    first_offset = pmod(col("slot") - _slot(lit(first_hour)), lit(HOURS_PER_WEEK))
    hour_offsets = sequence(first_offset, first_offset + 24 * days, lit(HOURS_PER_WEEK))
    forecast_grid = (
        _compute_weekly_shares(history)
        .withColumn("ahead", explode(hour_offsets))
        .filter(col("ahead") < 24 * days)
        .withColumn("hour", col("ahead").cast("long") + first_hour)
    )
    return forecast_grid.join(
        hourly_counts.filter(col("hour") >= first_hour), [ZONE_COLUMN, "hour"], "left"
    ).select(
        ZONE_COLUMN,
        epoch_to_timestamp_ntz(col("hour") * SECONDS_PER_HOUR).alias("hour_start"),
        "history_trips",
        coalesce("count", lit(0)).alias("actual_trips"),
        (col("share") * 7 * _estimate_daily_level(history, first_hour)).alias(
            "forecast_trips"
        ),
    )


def _slot(epoch_hour: Column) -> Column:
    """Return the hour of the week, with 0 at Monday 00:00. The Unix epoch falls on a Thursday."""
    return pmod(epoch_hour + 3 * 24, lit(HOURS_PER_WEEK)).cast("int").alias("slot")


def _estimate_daily_level(history: DataFrame, first_hour: int) -> float:
    """Estimate recent citywide trips per day, smoothed with the long-run mean as one extra day."""
    daily_counts = history.groupBy(floor(col("hour") / 24).alias("day")).agg(
        F.sum("count").alias("n")
    )
    recent_count = when(col("day") >= first_hour // 24 - RECENT_DAYS, col("n"))
    level = (coalesce(F.sum(recent_count), lit(0)) + avg("n")) / (
        count(recent_count) + 1
    )
    return daily_counts.agg(level).first()[0] or 0.0


def _compute_weekly_shares(history: DataFrame) -> DataFrame:
    """Compute each zone's `share` of weekly trips per `slot`, along with its `history_trips`."""
    slot_counts = history.groupBy(ZONE_COLUMN, _slot(col("hour"))).agg(
        F.sum("count").alias("seen")
    )
    all_slots = explode(lit(list(range(HOURS_PER_WEEK)))).alias("slot")
    grid = (
        slot_counts.select(ZONE_COLUMN)
        .distinct()
        .select(ZONE_COLUMN, all_slots)
        .join(slot_counts, [ZONE_COLUMN, "slot"], "left")
        .fillna(0, "seen")
    )
    hour_of_day = col("slot") % 24
    is_weekend = col("slot") >= 5 * 24
    total_trips = history.agg(F.sum("count")).first()[0] or 1

    def smooth_ratio(prior: Column, *group_by: Column | str) -> Column:
        """Return the observed/expected ratio per group, shrunk towards `prior` for low counts."""
        window = Window.partitionBy(*group_by)
        smoothed_count = F.sum("seen").over(window) + PRIOR_TRIPS
        return smoothed_count / (F.sum("expected").over(window) + PRIOR_TRIPS / prior)

    city_seasonality = (
        grid.groupBy("slot")
        .agg(
            F.sum("seen").alias("seen"),
            lit(total_trips / HOURS_PER_WEEK).alias("expected"),
        )
        .withColumn("usual", smooth_ratio(lit(1.0), hour_of_day, is_weekend))
        .select(
            "slot",
            (smooth_ratio(col("usual"), "slot") / HOURS_PER_WEEK).alias("rhythm"),
        )
    )
    return (
        lookup_join(grid, city_seasonality, ["slot"])
        .withColumn(
            "history_trips", F.sum("seen").over(Window.partitionBy(ZONE_COLUMN))
        )
        .withColumn("expected", col("history_trips") * col("rhythm"))
        .withColumn(
            "habit",
            smooth_ratio(lit(1.0), ZONE_COLUMN, floor((hour_of_day + 2) % 24 / 4)),
        )
        .withColumn("habit", smooth_ratio(col("habit"), ZONE_COLUMN, hour_of_day))
        .withColumn("share", col("expected") * col("habit") / total_trips)
        .select(ZONE_COLUMN, "slot", "history_trips", "share")
    )


@query
def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual pickups per zone for every hour of the last two weeks."""
    return forecast_demand(load(spark, data_dir, "trips"), date(2022, 2, 15))
