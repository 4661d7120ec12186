"""Metrics updated incrementally with each delivery, without rescanning earlier trips.

Each metric stores a small, mergeable summary per delivery under `<folder>/deliveries`. Results are
rebuilt from the summaries rather than incremented, so retries are idempotent.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tripmill.catalog import query
from tripmill.functions.numbers import sum_counts
from tripmill.reports import kpis
from tripmill.sinks.files import Sink
from tripmill.sinks.partitions import PartitionedTable
from tripmill.sinks.runs import RunTable
from tripmill.sources.tables import load_tables
from tripmill.storage import new_scratch_path
from tripmill.trips import ROUTE_COLUMNS, pickup_month, trip_date

log = logging.getLogger(__name__)

WAIT_KPI_SCHEMA = "Borough string, avg_wait_minutes double, trip_count bigint"
DAILY_KPI_SCHEMA = """
    trip_date date, total_driver_pay double, total_passenger_fare double, trip_count bigint,
    written_for string, trip_month date
"""
SKETCH_SCHEMA = "pickup_month date, row_count bigint, trips binary, routes binary"

# 2^15 registers: about 16 kB per sketch and a standard error of 0.6 %.
HLL_LG_CONFIG_K = 15


def apply_delivery(
    folder: str,
    delivery_id: str,
    summary: DataFrame,
    publish: Callable[[DataFrame], None],
) -> bool:
    """Store a delivery's summary and call `publish` with the summaries of all deliveries so far.

    Returns False without reading any trips if the delivery was already fully applied.
    """
    deliveries = _get_deliveries_table(summary.sparkSession, folder)
    if deliveries.is_finished(delivery_id):
        log.info("Delivery %s is already part of %s", delivery_id, folder)
        return False
    deliveries.replace(delivery_id, summary)
    publish(deliveries.read(summary.schema))
    deliveries.finish(delivery_id)
    return True


def _get_deliveries_table(spark: SparkSession, folder: str) -> RunTable:
    return RunTable(spark, f"{folder}/deliveries")


def update_wait_kpi(
    folder: str, delivery_id: str, trips: DataFrame, zones: DataFrame
) -> bool:
    """Update the stored average wait time per borough with a delivery."""
    zone_totals = kpis.aggregate_trips_by_zone(trips, zones, sums=[kpis.wait_sums])
    summary = zone_totals.select("Borough", "waits", "wait_seconds")

    def publish(summaries: DataFrame) -> None:
        Sink(f"{folder}/result", max_files=1).write(kpis.wait_kpi(summaries))

    return apply_delivery(folder, delivery_id, summary, publish)


def read_wait_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table maintained by `update_wait_kpi`."""
    return spark.read.schema(WAIT_KPI_SCHEMA).parquet(f"{folder}/result")


def get_daily_kpi_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the daily pay and fares table, partitioned by month.

    `written_for` holds the id of the last delivery that rewrote the partition.
    """
    schema = StructType.fromDDL(DAILY_KPI_SCHEMA)
    return PartitionedTable(spark, f"{folder}/result", schema, "trip_month")


def update_daily_kpi(
    folder: str, delivery_id: str, trips: DataFrame, zones: DataFrame
) -> bool:
    """Add a delivery to the daily table, rewriting only the months in which it has valid trips."""
    table = get_daily_kpi_table(trips.sparkSession, folder)
    month = trunc("trip_date", "month")
    summary = kpis.daily_financials(
        kpis.aggregate_trips_by_zone(trips, zones, trip_date(), sums=[kpis.money_sums])
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in summary.columns if name != "trip_date"
    ]

    def publish(summaries: DataFrame) -> None:
        affected_partitions = table.partitions_of(
            summaries.filter(col("run_id") == delivery_id)
        )
        # Each month has at most 31 rows per delivery, so write it as a single file.
        affected_summaries = summaries.filter(
            table.within(affected_partitions)
        ).repartition("trip_month")
        daily_totals = affected_summaries.groupBy("trip_month", "trip_date").agg(
            *sum_exprs
        )
        table.replace(daily_totals.withColumn("written_for", lit(delivery_id)))

    return apply_delivery(
        folder, delivery_id, summary.withColumn("trip_month", month), publish
    )


def update_distinct_sketches(folder: str, delivery_id: str, trips: DataFrame) -> bool:
    """Store HyperLogLog sketches of a delivery's trip ids and routes, one pair per month."""
    has_route = col("PULocationID").isNotNull() & col("DOLocationID").isNotNull()
    sketches = (
        trips.filter(col("pickup_datetime").isNotNull())
        .groupBy(pickup_month())
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("trip_id", HLL_LG_CONFIG_K).alias("trips"),
            hll_sketch_agg(
                when(has_route, xxhash64(*ROUTE_COLUMNS)), HLL_LG_CONFIG_K
            ).alias("routes"),
        )
    )
    return apply_delivery(folder, delivery_id, sketches, publish=lambda summaries: None)


def estimate_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct trips and routes per month and overall ('all') from the stored sketches."""
    sketches = _get_deliveries_table(spark, folder).read(
        StructType.fromDDL(SKETCH_SCHEMA)
    )
    estimates = [
        sum_counts("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("trips")).alias("approx_trips"),
        hll_sketch_estimate(hll_union_agg("routes")).alias("approx_routes"),
    ]
    by_month = sketches.groupBy(
        date_format("pickup_month", "yyyy-MM").alias("pickup_period")
    )
    return by_month.agg(*estimates).union(sketches.agg(lit("all"), *estimates))


@query
def incremental_wait_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average wait per borough after both deliveries and a retry of the later one."""
    first_trips, later_trips, zones = load_tables(
        spark, data_dir, "trips", "later_trips", "zones"
    )
    folder = new_scratch_path(spark, "wait_kpi")
    for delivery_id, trips in [
        ("first", first_trips),
        ("later", later_trips),
        ("later", later_trips),
    ]:
        update_wait_kpi(folder, delivery_id, trips, zones)
    return read_wait_kpi(spark, folder)


@query
def daily_kpi_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily pay and fares after a late delivery, flagging days in rewritten partitions."""
    first_trips, later_trips, zones = load_tables(
        spark, data_dir, "trips", "later_trips", "zones"
    )
    folder = new_scratch_path(spark, "daily_kpi")
    update_daily_kpi(folder, "first", first_trips, zones)
    update_daily_kpi(folder, "later", later_trips, zones)
    daily_kpis = get_daily_kpi_table(spark, folder).read()
    is_rewritten = col("written_for") == "later"
    return daily_kpis.withColumn("rewritten", is_rewritten).drop(
        "written_for", "trip_month"
    )


@query
def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips and routes per month across both overlapping deliveries."""
    first_trips, later_trips = load_tables(spark, data_dir, "trips", "later_trips")
    folder = new_scratch_path(spark, "distinct_trips")
    update_distinct_sketches(folder, "first", first_trips)
    update_distinct_sketches(folder, "later", later_trips)
    return estimate_distinct_counts(spark, folder)
