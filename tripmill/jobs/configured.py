"""Queries that run the job specs in `specs/` on a data directory, or a transform without a sink."""

from dataclasses import replace
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tripmill.catalog import query
from tripmill.jobs.hourly_pay import hourly_driver_pay
from tripmill.operators.checksums import compare_checksums
from tripmill.plans.runner import run_job
from tripmill.plans.spec import JobSpec, parse_spec
from tripmill.plans.transforms import JobContext, apply_sql
from tripmill.sources.files import Source
from tripmill.sources.tables import load, load_tables
from tripmill.storage import new_scratch_path
from tripmill.trips import pickup_month

DELIVERY_DELAYS_SQL = """
    SELECT license_num,
           CASE WHEN received_at <= dropoff_datetime + INTERVAL 1 HOUR THEN 'prompt'
                WHEN received_at <= dropoff_datetime + INTERVAL 1 DAY THEN 'within a day'
                WHEN received_at > dropoff_datetime THEN 'later'
                ELSE 'unknown' END AS delay,
           count(*) AS trip_count
    FROM raw_data
    GROUP BY ALL
"""

BASE_REGISTRATIONS_SQL = """
    SELECT trips.license_num,
           CASE WHEN bases.base_num IS NULL THEN 'unregistered'
                WHEN bases.license_num = trips.license_num THEN 'own'
                ELSE 'other' END AS base_status,
           sum(trips.trip_count) AS trip_count
    FROM (SELECT license_num, dispatching_base_num, count(*) AS trip_count
          FROM raw_data GROUP BY ALL) AS trips
    LEFT JOIN bases ON trips.dispatching_base_num = bases.base_num
    GROUP BY ALL
"""


def read_packaged_job_json(name: str) -> str:
    """Return the JSON text of a job spec packaged with the library."""
    return (resources.files(__package__) / "specs" / f"{name}.json").read_text(
        encoding="utf-8"
    )


def load_packaged_job(name: str, data_dir: str, output_dir: str) -> JobSpec:
    """Load a packaged job spec that reads from `data_dir` and writes under `output_dir`."""
    return (
        parse_spec(read_packaged_job_json(name))
        .reading_under(data_dir)
        .writing_under(output_dir)
    )


def _run_and_read(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    spec = load_packaged_job(name, data_dir, new_scratch_path(spark, name))
    return run_job(spark, spec).result.read(spark)


@query
def parquet_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the trips into at most four Parquet files without changing any rows."""
    return _run_and_read(spark, "compact_trips", data_dir)


@query
def monthly_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the trips into evenly sized files per month, for tables too large for a file limit."""
    return _run_and_read(spark, "compact_trips_by_month", data_dir)


@query
def compaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the trips by month, and compare each month's checksum against the source."""
    source = load(spark, data_dir, "trips").select("*", pickup_month())
    return compare_checksums(
        source, monthly_compaction_job(spark, data_dir), ["pickup_month"]
    )


@query
def revenue_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the year-over-year job, comparing each product's revenue with twelve reports earlier."""
    return _run_and_read(spark, "revenue_growth", data_dir)


@query
def sql_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a SQL job that aggregates all raw trips by operator and month."""
    return _run_and_read(spark, "operator_months", data_dir)


@query
def custom_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a job with a user-registered transform that computes hourly driver pay per tariff area."""
    return _run_and_read(spark, "hourly_driver_pay", data_dir)


@query
def tips_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a job that exports all tips as ORC, partitioned by month."""
    return _run_and_read(spark, "tips_by_month", data_dir)


@query
def zone_fare_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain two jobs: monthly fares per pickup zone, then their year-over-year growth."""
    output_dir = new_scratch_path(spark, "zone_fare_growth")
    fares_spec = load_packaged_job("zone_fares_by_month", data_dir, output_dir)
    run_job(spark, fares_spec)
    growth_spec = load_packaged_job("revenue_growth", data_dir, output_dir)
    chained_spec = replace(
        growth_spec, source=Source(fares_spec.sink.path, fares_spec.sink.format)
    )
    return run_job(spark, chained_spec).result.read(spark)


@query
def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each operator's trips by delay from dropoff to receipt, using a SQL transform."""
    return apply_sql(DELIVERY_DELAYS_SQL, load(spark, data_dir, "trips"), JobContext())


@query
def base_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each operator's trips by dispatch base ownership, using SQL with a lookup table."""
    trips, bases = load_tables(spark, data_dir, "trips", "dispatch_bases")
    return apply_sql(BASE_REGISTRATIONS_SQL, trips, JobContext({"bases": bases}))


@query
def later_hourly_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the hourly pay transform to `later_trips` without writing any output."""
    trips, zones = load_tables(spark, data_dir, "later_trips", "zones")
    return hourly_driver_pay(trips, JobContext({"zones": zones})).result
