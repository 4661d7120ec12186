"""Maintain the trip table: monthly partition overwrites, correction upserts and deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when
from pyspark.sql.types import StructType

from tripmill.catalog import query
from tripmill.corrections import AMEND, AMENDABLE_COLUMNS, VOID, get_latest_changes
from tripmill.operators.joins import lookup_join
from tripmill.operators.sizing import materialize
from tripmill.operators.versions import get_latest_per_key
from tripmill.sinks.files import write_and_reload
from tripmill.sinks.partitions import PartitionedTable, VersionedTable
from tripmill.sources.files import empty_table
from tripmill.sources.tables import TRIP_SCHEMA, load_tables
from tripmill.storage import new_scratch_path, scratch_scope
from tripmill.trips import pickup_month

# Deduplication keeps the most recently received record of a trip; tips and fare break ties.
RECENCY_COLUMNS = ["received_at", "tips", "base_passenger_fare"]


def trip_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the trip table, partitioned by pickup month.

    To support out-of-order corrections, a corrected row stores its correction's metadata
    (`correction_id`, `issued_at`, `change_kind`) and keeps its original values in `delivered`.
    Voided trips remain as tombstones, which `read_current_trips` filters out.
    """
    trip_schema = StructType.fromDDL(TRIP_SCHEMA)
    delivered_type = StructType(
        [trip_schema[name] for name in AMENDABLE_COLUMNS]
    ).simpleString()
    schema = f"""
        {TRIP_SCHEMA}, correction_id bigint, issued_at timestamp_ntz, change_kind string,
        delivered {delivered_type}, pickup_month date
    """
    return VersionedTable(spark, path, StructType.fromDDL(schema), "pickup_month")


def read_current_trips(table: VersionedTable) -> DataFrame:
    """Read the non-voided trips, each with the id of the correction applied to it."""
    active_trips = table.read().filter(~col("change_kind").eqNullSafe(VOID))
    return active_trips.drop("issued_at", "change_kind", "delivered")


def load_months(table: PartitionedTable, delivery: DataFrame) -> None:
    """Overwrite each month partition present in a delivery with the delivery's trips."""
    table.replace(_align_to_table_schema(table, delivery.select("*", pickup_month())))


@scratch_scope()
def merge_corrections(table: VersionedTable, corrections: DataFrame) -> None:
    """Merge each trip's latest correction: update, soft-delete, or insert the trip if unmatched.

    A correction is applied to the originally delivered values, and only if it is newer than the
    current one. The result therefore doesn't depend on how corrections are ordered or batched.
    A column-pruned scan finds the affected partitions, and each is written once. An interrupted
    merge can be rerun, and rerunning a completed merge modifies no files.
    """
    change = struct(
        "issued_at", "correction_id", "change_kind", *AMENDABLE_COLUMNS
    ).alias("change")
    latest_changes = materialize(
        get_latest_changes(corrections).select("trip_id", change)
    )
    target = table.read()
    target_keys = target.select("trip_id", "pickup_month", "issued_at", "correction_id")
    matched = materialize(
        lookup_join(target_keys, latest_changes, ["trip_id"], "inner")
        .select("trip_id", "pickup_month", _has_newer_correction().alias("is_outdated"))
        .distinct()
    )
    # Insert an unmatched trip as a row of nulls in the null partition. Do so even for a void, so
    # that an older amendment arriving later can't insert the trip.
    unmatched = _align_to_table_schema(
        table, latest_changes.select("trip_id").join(matched, "trip_id", "left_anti")
    )
    changed = matched.filter("is_outdated").unionByName(
        unmatched, allowMissingColumns=True
    )
    affected_partitions = table.partitions_of(changed)
    rows_to_rewrite = target.filter(table.within(affected_partitions)).unionByName(
        unmatched
    )
    table.replace(
        _apply_newer_corrections(
            lookup_join(rows_to_rewrite, latest_changes, ["trip_id"])
        ),
        affected_partitions,
    )


def _align_to_table_schema(table: PartitionedTable, df: DataFrame) -> DataFrame:
    aligned = empty_table(table.spark, table.schema).unionByName(
        df, allowMissingColumns=True
    )
    return aligned.select(*table.schema.names)


def _has_newer_correction() -> Column:
    current_version = struct("issued_at", "correction_id")
    return struct("change.issued_at", "change.correction_id") > current_version


def _apply_newer_corrections(df: DataFrame) -> DataFrame:
    delivered = coalesce("delivered", struct(*AMENDABLE_COLUMNS))
    amendment = when(col("change.change_kind") == AMEND, col("change"))
    updates = {
        "delivered": delivered,
        **{
            name: coalesce(amendment[name], delivered[name])
            for name in AMENDABLE_COLUMNS
        },
        **{
            name: col("change")[name]
            for name in ("correction_id", "issued_at", "change_kind")
        },
    }
    return df.withColumns(
        {
            name: when(_has_newer_correction(), value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def get_latest_trip_versions(*deliveries: DataFrame) -> DataFrame:
    """Return each trip's latest record, with the first delivery's columns and a `copies` count."""
    records = deliveries[0]
    for delivery in deliveries[1:]:
        records = records.union(delivery.select(*records.columns))
    return get_latest_per_key(records, ["trip_id"], RECENCY_COLUMNS, count_as="copies")


@query
def sink_dynamic_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both deliveries in order and report which month partitions the later one overwrote."""
    first_trips, later_trips = load_tables(spark, data_dir, "trips", "later_trips")
    schema = first_trips.select("*", pickup_month()).schema
    table = PartitionedTable(
        spark, new_scratch_path(spark, "monthly_trips"), schema, "pickup_month"
    )
    load_months(table, first_trips)
    load_months(table, later_trips)
    is_replaced = table.within(
        table.partitions_of(later_trips.select(pickup_month()))
    ).eqNullSafe(True)
    return (
        table.read()
        .groupBy("pickup_month")
        .agg(
            count("*").alias("row_count"),
            F.sum("base_passenger_fare").alias("total_fare"),
        )
        .select(
            "pickup_month", is_replaced.alias("replaced"), "row_count", "total_fare"
        )
    )


@query
def trip_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trips, merge their corrections, and read the table back."""
    trips, corrections = load_tables(spark, data_dir, "trips", "trip_corrections")
    table = trip_table(spark, new_scratch_path(spark, "trip_table"))
    load_months(table, trips)
    merge_corrections(table, corrections)
    return read_current_trips(table).select(
        "trip_id", *AMENDABLE_COLUMNS, "correction_id"
    )


@query
def trip_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the two overlapping deliveries and store the latest record of each trip."""
    latest_trips = get_latest_trip_versions(
        *load_tables(spark, data_dir, "trips", "later_trips")
    )
    stored_trips = write_and_reload(
        latest_trips, new_scratch_path(spark, "unique_trips")
    )
    return stored_trips.select("trip_id", *RECENCY_COLUMNS, "copies")
