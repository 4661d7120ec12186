"""Consolidate all feeds into one deduplicated, corrected trip table and reconcile every record."""

import operator
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from tripmill.catalog import query
from tripmill.corrections import VOID, get_latest_changes, with_corrections
from tripmill.jobs.feeds import flatten_app_trips, split_malformed
from tripmill.operators.rules import summarize_validation, log_validation_summary
from tripmill.operators.sizing import materialize, repartition_if_small
from tripmill.operators.versions import get_latest_per_key
from tripmill.reports import kpis
from tripmill.session import run_concurrently
from tripmill.sinks.dead_letters import quarantine
from tripmill.sinks.files import Sink, write_and_reload
from tripmill.sources.files import empty_table
from tripmill.sources.lines import LineParser, parse_csv, parse_json
from tripmill.sources.tables import (
    APP_JSON_SCHEMA,
    FLEET_CSV_SCHEMA,
    TRIP_SCHEMA,
    load_tables,
)
from tripmill.storage import new_scratch_path, scratch_scope
from tripmill.trips import TRIP_RULES, pickup_month, trip_date

# Deduplication keeps the record of each trip that sorts highest on these columns.
PRECEDENCE_COLUMNS = [
    "received_at",
    "tips",
    "base_passenger_fare",
    "trip_miles",
    "trip_time",
    "pickup_datetime",
]


@scratch_scope()
def consolidate(
    deliveries: Sequence[DataFrame],
    csv_lines: DataFrame,
    json_lines: DataFrame,
    corrections: DataFrame,
    zones: DataFrame,
    folder: str,
) -> DataFrame:
    """Merge Parquet deliveries and raw CSV and JSON feeds into one corrected record per trip.

    `csv_lines` and `json_lines` hold their raw text in a `line` column. Records with a null
    `trip_id` are kept, and are never deduplicated or corrected.

    Under `folder`, overwrites `quarantine/<feed>` with malformed lines, `trips` with valid records
    and `kpi/<name>` with their KPIs, and appends invalid records to `dead_letter`.

    Returns the reconciliation table written to `fates`: record counts and fare totals by month and
    status (superseded, voided, valid, invalid or unclassified).
    """
    spark = zones.sparkSession
    schema = StructType.fromDDL(TRIP_SCHEMA)
    fleet_trips = _load(
        csv_lines, parse_csv, FLEET_CSV_SCHEMA, f"{folder}/quarantine/csv"
    )
    app_trips = _load(
        json_lines, parse_json, APP_JSON_SCHEMA, f"{folder}/quarantine/json"
    )
    feeds = [
        empty_table(spark, schema),
        *deliveries,
        fleet_trips,
        flatten_app_trips(app_trips),
    ]
    records = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), feeds)
    records = records.select(*schema.names)
    classified = materialize(_classify_records(records, corrections))

    non_voided = classified.filter(col("fate") != "voided")
    counts = summarize_validation(non_voided, TRIP_RULES.verdict, lit(1)).first()
    log_validation_summary(counts.asDict())
    valid = classified.filter(col("fate") == "valid").select(*schema.names)
    invalid = classified.filter(col("fate") == "invalid").select(*schema.names)
    zone_aggregates = materialize(
        kpis.aggregate_trips_by_zone(valid, zones, trip_date())
    )
    write_tasks = [
        partial(Sink(f"{folder}/trips").write, valid),
        partial(
            quarantine, invalid, f"{folder}/dead_letter", count=counts.invalid_rows
        ),
        *(
            partial(Sink(f"{folder}/kpi/{name}", max_files=1).write, table)
            for name, table in kpis.kpi_tables(zone_aggregates).items()
        ),
    ]
    run_concurrently(spark, operator.call, write_tasks)
    return write_and_reload(_reconcile_records(records, classified), f"{folder}/fates")


def _load(
    lines: DataFrame, parser: LineParser, schema: str, quarantine_path: str
) -> DataFrame:
    parsed, malformed_lines = split_malformed(
        parser(repartition_if_small(lines), StructType.fromDDL(schema))
    )
    Sink(quarantine_path, "text").write(malformed_lines)
    return parsed


def _classify_records(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Deduplicate and correct records, adding status `fate` and original fare `delivered_fare`."""
    has_id = col("trip_id").isNotNull()
    deduplicated = (
        get_latest_per_key(records.filter(has_id), ["trip_id"], PRECEDENCE_COLUMNS)
        .unionByName(records.filter(~has_id))
        .withColumn("delivered_fare", col("base_passenger_fare"))
    )
    status = (
        when(col("change_kind") == VOID, "voided")
        .when(TRIP_RULES.verdict, "valid")
        .when(~TRIP_RULES.verdict, "invalid")
        .otherwise("unclassified")
    )
    return with_corrections(deduplicated, get_latest_changes(corrections)).withColumn(
        "fate", status
    )


def _reconcile_records(records: DataFrame, classified: DataFrame) -> DataFrame:
    """Return record counts and fare totals by status (`fate`) and month.

    Superseded records are all records minus the deduplicated ones. Subtracting counts grouped by
    month and fare avoids a second shuffle by trip and stays exact for NaN and null fares.
    """

    def select_signed_counts(
        df: DataFrame, status, fare_col: str, sign: int
    ) -> DataFrame:
        selected = df.select(status, pickup_month(), fare_col, lit(sign))
        return selected.toDF("fate", "pickup_month", "fare", "records")

    superseded = lit("superseded")
    return (
        select_signed_counts(records, superseded, "base_passenger_fare", 1)
        .union(select_signed_counts(classified, superseded, "delivered_fare", -1))
        .union(select_signed_counts(classified, col("fate"), "base_passenger_fare", 1))
        .groupBy("fate", "pickup_month", "fare")
        .agg(F.sum("records").alias("records"))
        .filter(col("records") > 0)
        .groupBy("fate", "pickup_month")
        .agg(
            F.sum("records").alias("record_count"),
            F.sum(col("fare") * col("records")).alias("total_fare"),
        )
    )


@query
def trip_consolidation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all feeds into one corrected trip table with its KPIs, and reconcile record counts."""
    *deliveries, corrections, zones = load_tables(
        spark, data_dir, "trips", "later_trips", "trip_corrections", "zones"
    )
    feeds = load_tables(spark, data_dir, "trip_csv_lines", "trip_json_lines")
    lines = [feed.select(col("line_text").alias("line")) for feed in feeds]
    return consolidate(
        deliveries, *lines, corrections, zones, new_scratch_path(spark, "current")
    )
