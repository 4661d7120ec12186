"""Publish the five KPI folders and summarize the outputs of a trip job."""

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tripmill.catalog import query
from tripmill.functions.numbers import sum_counts
from tripmill.jobs.configured import load_packaged_job
from tripmill.plans.builtin import ZONE_SOURCE
from tripmill.plans.runner import RunOptions, run_job
from tripmill.sources.files import Source
from tripmill.sources.tables import table_path
from tripmill.storage import new_scratch_path

# Columns that hold the trip count in KPI tables.
TRIP_COUNT_COLUMNS = ("total_trips", "trip_count", "shared_requests")


def summarize_outputs(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and trip count of each named output, as a sanity check on a run.

    In outputs with no trip count column, such as the dead letters, each row counts as one trip.
    """

    def summarize(name: str, df: DataFrame) -> DataFrame:
        trip_count = next(
            (col(c) for c in TRIP_COUNT_COLUMNS if c in df.columns), lit(1)
        )
        return df.agg(
            lit(name).alias("output_name"),
            count("*").alias("row_count"),
            sum_counts(trip_count).alias("trip_count"),
        )

    return reduce(
        DataFrame.union, (summarize(name, df) for name, df in outputs.items())
    )


@query
def published_kpi_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each KPI to its own folder and return row and trip counts for each."""
    output_dir = new_scratch_path(spark, "kpi_folders")
    spec = replace(
        load_packaged_job("trip_kpis", data_dir, output_dir),
        side_sources={ZONE_SOURCE: Source(table_path(data_dir, "zones"), "parquet")},
        dead_letter_path=None,
    )
    job_result = run_job(spark, spec, RunOptions(kpi_base_path=f"{output_dir}/kpi"))
    return summarize_outputs(
        {name: table.read(spark) for name, table in job_result.kpi_tables.items()}
    )
