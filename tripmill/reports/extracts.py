"""Trip-level extracts for KPI drill-down. Each is a single scan with no shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, to_date, when

from tripmill.catalog import query
from tripmill.functions.numbers import or_nan, per_hour, rounded_percent
from tripmill.functions.times import minutes_between
from tripmill.sources.files import Source
from tripmill.sources.tables import load, load_tables, table_path
from tripmill.trips import (
    TRIP_RULES,
    is_shared_request,
    speed_mph,
    trip_date,
    valid_trips,
    wait_minutes,
    was_matched,
    filter_plausible_speeds,
    filter_plausible_waits,
    with_zones,
)


@query
def delivered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw delivery as a job does, using the schema stored in its Parquet files."""
    return Source(table_path(data_dir, "trips"), "parquet").read(spark)


@query
def accepted_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that pass all validation rules, with the validated columns."""
    return valid_trips(load(spark, data_dir, "trips")).select(
        "trip_id", *TRIP_RULES.columns
    )


@query
def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that fail validation, with a violation flag for each rule."""
    invalid = TRIP_RULES.invalid(load(spark, data_dir, "trips"))
    return invalid.select("trip_id", *TRIP_RULES.columns, *TRIP_RULES.faults)


@query
def trip_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's validation status and first rule violation."""
    is_valid = TRIP_RULES.verdict
    status = (
        when(is_valid, "valid").when(~is_valid, "invalid").otherwise("unclassified")
    )
    first_violation = coalesce(
        *(when(~rule.holds, rule.fault) for rule in TRIP_RULES.rules)
    )
    return load(spark, data_dir, "trips").select(
        "trip_id", status.alias("verdict"), first_violation.alias("first_fault")
    )


@query
def measured_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips and columns, plus the derived trip date, wait time and speed."""
    return load(spark, data_dir, "trips").select(
        "*", trip_date(), wait_minutes(), speed_mph()
    )


@query
def plausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid trips that pass both the wait time and speed outlier filters."""
    filtered = filter_plausible_speeds(
        filter_plausible_waits(valid_trips(load(spark, data_dir, "trips")))
    )
    return filtered.select("trip_id", "wait_seconds", "speed_mph")


@query
def charged_shared_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared-ride requests with a non-zero fare and a non-null match flag."""
    has_match_flag = col("shared_match_flag").isNotNull()
    return (
        load(spark, data_dir, "trips")
        .filter(is_shared_request() & has_match_flag)
        .filter(or_nan(col("base_passenger_fare") != 0, "base_passenger_fare"))
        .select("trip_id", "base_passenger_fare", was_matched().alias("was_matched"))
    )


@query
def trip_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to every lookup row that matches its pickup zone."""
    trips, zones = load_tables(spark, data_dir, "trips", "zones")
    return with_zones(trips.select("trip_id", "PULocationID"), zones)


@query
def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's wait and ride duration in minutes, derived from its timestamps."""
    ride_minutes = minutes_between("pickup_datetime", "dropoff_datetime").alias(
        "ride_minutes"
    )
    return load(spark, data_dir, "trips").select(
        "trip_id", wait_minutes(), ride_minutes
    )


@query
def trip_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's reporting date and the date its record was received."""
    received_date = to_date("received_at").alias("received_date")
    return load(spark, data_dir, "trips").select("trip_id", trip_date(), received_date)


@query
def trip_hourly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's speed and hourly driver pay, or nulls for zero-duration trips."""
    hourly_pay = per_hour("driver_pay", col("trip_time")).alias("pay_per_hour")
    return load(spark, data_dir, "trips").select("trip_id", speed_mph(), hourly_pay)


@query
def trip_pay_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return driver pay as a percentage of each trip's fare, or null if the fare is zero."""
    driver_share = rounded_percent("driver_pay", "base_passenger_fare").alias(
        "driver_share_pct"
    )
    return load(spark, data_dir, "trips").select("trip_id", driver_share)
