"""Data quality reports on trip deliveries, including the records excluded from the KPIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, when

from tripmill.catalog import query
from tripmill.operators.joins import lookup_join
from tripmill.operators.profiling import profile_columns
from tripmill.operators.rules import (
    summarize_validation,
    error_rate_columns,
    log_validation_summary,
)
from tripmill.sources.tables import load, load_tables
from tripmill.trips import (
    MAX_WAIT_MINUTES,
    TRIP_RULES,
    is_plausible_speed,
    pickup_month,
    speed_mph,
    valid_trips,
    wait_seconds,
    with_zones,
)


def check_error_rate(trips: DataFrame) -> DataFrame:
    """Count trips by validation status in one scan, log the summary and return it as one row."""
    summary = summarize_validation(
        TRIP_RULES.checked(trips), TRIP_RULES.verdict, lit(1)
    ).toArrow()
    log_validation_summary(summary.to_pylist()[0])
    return trips.sparkSession.createDataFrame(summary)


def faults_by_operator(trips: DataFrame) -> DataFrame:
    """Count invalid trips per operator and combination of rule violations."""
    invalid = TRIP_RULES.invalid(trips)
    return invalid.groupBy("license_num", *TRIP_RULES.faults).agg(
        count("*").alias("trip_count")
    )


def missing_measures(trips: DataFrame) -> DataFrame:
    """Return the unclassified trips, with the names of the validated columns that are null."""
    null_col_names = [when(col(name).isNull(), name) for name in TRIP_RULES.columns]
    return TRIP_RULES.unclassified(trips).select(
        "trip_id",
        *TRIP_RULES.columns,
        concat_ws(",", *null_col_names).alias("missing_columns")
    )


def error_rates_by_base(trips: DataFrame, bases: DataFrame) -> DataFrame:
    """Compute the error rate and alert status per dispatching base and month."""
    counts = trips.groupBy("dispatching_base_num", pickup_month()).agg(
        count("*").alias("total_rows"),
        count_if(~TRIP_RULES.verdict).alias("invalid_rows"),
    )
    joined = lookup_join(counts, bases, {"dispatching_base_num": "base_num"})
    return joined.select(
        "dispatching_base_num",
        "pickup_month",
        "base_name",
        "total_rows",
        "invalid_rows",
    ).withColumns(error_rate_columns())


def outlier_cuts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the valid trips excluded from the wait time and speed KPIs, by borough and reason."""
    wait = col("wait_seconds")
    conditions = {
        "valid_trips": lit(True),
        "wait_unknown": wait.isNull(),
        "wait_negative": wait < 0,
        "wait_too_long": wait >= MAX_WAIT_MINUTES * 60,
        "speed_cut": ~is_plausible_speed(col("speed_mph")),
    }
    zone_counts = (
        valid_trips(trips)
        .select("PULocationID", wait_seconds(), speed_mph())
        .groupBy("PULocationID")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    totals = (F.sum(name).alias(name) for name in conditions)
    return with_zones(zone_counts, zones).groupBy("Borough").agg(*totals)


@query
def quality_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of invalid trips in the delivery, with an alert above 1%."""
    return check_error_rate(load(spark, data_dir, "trips"))


@query
def dead_letter_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation rule violations per operator."""
    return faults_by_operator(load(spark, data_dir, "trips"))


@query
def unclassified_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips excluded from both the KPIs and the dead letters due to a null measure."""
    return missing_measures(load(spark, data_dir, "trips"))


@query
def base_error_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly error rates per base, flagging those above the alert threshold."""
    return error_rates_by_base(*load_tables(spark, data_dir, "trips", "dispatch_bases"))


@query
def outlier_cut_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the valid trips excluded from the wait time and speed KPIs, by reason."""
    return outlier_cuts(*load_tables(spark, data_dir, "trips", "zones"))


@query
def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, ranges and string lengths for every trip column."""
    return profile_columns(load(spark, data_dir, "trips"))
