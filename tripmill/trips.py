"""Validation rules, derived metrics and pickup zone enrichment shared by all trip jobs."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, to_date

from tripmill.functions.numbers import per_hour
from tripmill.functions.times import minutes_between, month_start, seconds_between
from tripmill.operators.joins import lookup_join
from tripmill.operators.rules import Rule, RuleSet

log = logging.getLogger(__name__)

# Distance and duration must be positive. A zero fare is allowed.
TRIP_RULES = RuleSet(
    Rule("bad_miles", "trip_miles", "> 0"),
    Rule("bad_time", "trip_time", "> 0"),
    Rule("bad_fare", "base_passenger_fare", ">= 0"),
)

# Wait times and speeds at or above these thresholds are treated as recording errors.
MAX_WAIT_MINUTES = 120
MAX_SPEED_MPH = 100

ROUTE_COLUMNS = ["PULocationID", "DOLocationID"]


def valid_trips(trips: DataFrame, *required_columns: str) -> DataFrame:
    """Return the trips that pass all validation rules and have no nulls in `required_columns`."""
    valid_df = TRIP_RULES.valid(trips)
    for column in required_columns:
        valid_df = valid_df.filter(col(column).isNotNull())
    return valid_df


def parse_trip_timestamps(trips: DataFrame) -> DataFrame:
    """Cast string request and pickup times from CSV or JSON to timestamps, or null if invalid."""
    timestamps_df = trips.select("request_datetime", "pickup_datetime")
    string_columns = [name for name, dtype in timestamps_df.dtypes if dtype == "string"]
    return trips.withColumns(
        {name: col(name).try_cast("timestamp_ntz") for name in string_columns}
    )


def with_zones(df: DataFrame, zones: DataFrame | None) -> DataFrame:
    """Join pickup zone columns onto trips, or onto totals per `PULocationID`.

    Unmatched IDs get nulls, and duplicate IDs in the lookup fan out the matching rows. The fan-out
    affects sums and rows equally, so it is safe, and much cheaper, to aggregate before this join.
    """
    if zones is None:
        log.warning("No zone lookup is configured, so no zone columns are added")
        return df
    return lookup_join(df, zones, {"PULocationID": "LocationID"})


def trip_date() -> Column:
    """Return the pickup date."""
    return to_date("pickup_datetime").alias("trip_date")


def pickup_month() -> Column:
    """Return the first day of the pickup month."""
    return month_start("pickup_datetime").alias("pickup_month")


def wait_seconds() -> Column:
    """Return the time from request to pickup in whole seconds."""
    return seconds_between("request_datetime", "pickup_datetime").alias("wait_seconds")


def wait_minutes() -> Column:
    """Return `wait_seconds` converted to minutes."""
    return minutes_between("request_datetime", "pickup_datetime").alias(
        "wait_time_minutes"
    )


def speed_mph() -> Column:
    """Return the average trip speed in miles per hour."""
    return per_hour("trip_miles", col("trip_time")).alias("speed_mph")


def is_plausible_wait(seconds: Column) -> Column:
    """Check whether the wait time is non-negative and less than `MAX_WAIT_MINUTES`."""
    return (seconds >= 0) & (seconds < MAX_WAIT_MINUTES * 60)


def is_plausible_speed(mph: Column) -> Column:
    """Check whether the speed is strictly between zero and `MAX_SPEED_MPH`, which excludes NaN."""
    return (mph > 0) & (mph < MAX_SPEED_MPH)


def is_shared_request() -> Column:
    """Check whether the rider requested a shared ride. The flag must be exactly 'Y'."""
    return col("shared_request_flag").eqNullSafe("Y")


def was_matched() -> Column:
    """Check whether the ride was matched with another ride. The flag must be exactly 'Y'."""
    return col("shared_match_flag").eqNullSafe("Y")


def filter_plausible_waits(trips: DataFrame) -> DataFrame:
    """Add `wait_seconds` and keep only trips with a plausible wait time."""
    return trips.select("*", wait_seconds()).filter(
        is_plausible_wait(col("wait_seconds"))
    )


def filter_plausible_speeds(trips: DataFrame) -> DataFrame:
    """Add `speed_mph` and keep only trips with a plausible speed."""
    return trips.select("*", speed_mph()).filter(is_plausible_speed(col("speed_mph")))


def enrich(trips: DataFrame, zones: DataFrame | None) -> DataFrame:
    """Return valid trips with their pickup zone, date, wait time and speed. Outliers are kept."""
    return with_zones(valid_trips(trips), zones).select(
        "*", trip_date(), wait_minutes(), speed_mph()
    )
