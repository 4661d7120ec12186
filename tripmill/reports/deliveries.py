"""Delivery reports: reconciliation, distribution drift and record arrival lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil

from tripmill.catalog import query
from tripmill.functions.times import SECONDS_PER_HOUR, seconds_between
from tripmill.operators.drift import compare_distributions
from tripmill.operators.quantiles import histogram_quantiles
from tripmill.operators.versions import reconcile
from tripmill.sources.tables import load, load_tables

# A redelivered trip counts as changed if any of these columns differs.
BILLED_COLUMNS = [
    "trip_miles",
    "trip_time",
    "base_passenger_fare",
    "tips",
    "driver_pay",
]


def arrival_lags(trips: DataFrame) -> DataFrame:
    """Compute the p50, p95, p99 and maximum lag from pickup to record arrival per operator.

    Lags are rounded up to whole hours. Records with a null timestamp or negative lag are excluded.
    """
    lag = seconds_between("pickup_datetime", "received_at")
    by_lag_hours = trips.filter(lag >= 0).groupBy(
        "license_num", ceil(lag / SECONDS_PER_HOUR).alias("hours")
    )
    percentiles = {"p50_hours": 50, "p95_hours": 95, "p99_hours": 99, "max_hours": 100}
    return histogram_quantiles(
        by_lag_hours.count(), ["license_num"], "hours", percentiles, "record_count"
    )


@query
def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which trips the later delivery adds, omits, repeats or changes."""
    baseline, current = load_tables(spark, data_dir, "trips", "later_trips")
    return reconcile(baseline, current, ["trip_id"], BILLED_COLUMNS)


@query
def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect distribution drift per operator in the later delivery, e.g. from a unit change."""
    baseline, current = load_tables(spark, data_dir, "trips", "later_trips")
    return compare_distributions(baseline, current, ["license_num"], BILLED_COLUMNS)


@query
def system_change_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect distribution drift per operator in the delivery following their system changes."""
    baseline, current = load_tables(spark, data_dir, "trips", "april_trips")
    return compare_distributions(baseline, current, ["license_num"], BILLED_COLUMNS)


@query
def arrival_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag percentiles per operator, to show when daily metrics become final."""
    return arrival_lags(load(spark, data_dir, "trips"))
