"""Raw feed profiling: record validity, JSON schema discovery, nested fees and schema evolution."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    exists,
    from_json,
    get,
    lit,
    lower,
    map_entries,
    posexplode_outer,
    reverse,
    transform,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from tripmill.catalog import query
from tripmill.functions.json_text import (
    STRING_PREFIX,
    prefixed_as_number,
    prefixed_as_string,
    json_type,
    parse_json_prefixed,
)
from tripmill.operators.sizing import repartition_if_small
from tripmill.sources.files import read_deliveries
from tripmill.sources.lines import MALFORMED_REASON, LineParser, parse_csv, parse_json
from tripmill.sources.tables import (
    APP_JSON_SCHEMA,
    FLEET_CSV_SCHEMA,
    load,
    load_tables,
    table_path,
)
from tripmill.trips import TRIP_RULES, pickup_month


def audit_files(csv_lines: DataFrame, json_lines: DataFrame) -> DataFrame:
    """Count malformed, valid, invalid and unclassified records per feed and `file_name`.

    Blank lines and header lines are not counted as records.
    """

    def classify_records(
        feed: str, lines: DataFrame, parser: LineParser, schema: str
    ) -> DataFrame:
        raw_lines = repartition_if_small(lines).select(
            "file_name", col("line_text").alias("line")
        )
        is_valid = TRIP_RULES.verdict
        status = (
            when(col(MALFORMED_REASON).isNotNull(), "malformed")
            .when(is_valid, "valid")
            .when(~is_valid, "invalid")
            .otherwise("unclassified")
        )
        records = parser(raw_lines, StructType.fromDDL(schema))
        return records.select(
            lit(feed).alias("feed"), "file_name", status.alias("outcome")
        )

    status_counts = [
        count_if(col("outcome") == name).alias(f"{name}_records")
        for name in ("malformed", "valid", "invalid", "unclassified")
    ]
    return (
        classify_records("csv", csv_lines, parse_csv, FLEET_CSV_SCHEMA)
        .union(classify_records("json", json_lines, parse_json, APP_JSON_SCHEMA))
        .groupBy("feed", "file_name")
        .agg(count("*").alias("record_count"), *status_counts)
    )


def discover_fields(lines: DataFrame) -> DataFrame:
    """Count input lines (`line_id`, `line_text`) per top-level field name and JSON type.

    Unlike schema inference, this doesn't merge conflicting types. Lines that aren't a single JSON
    object are ignored. For duplicate keys, the last value is used.
    """
    fields = parse_json_prefixed(col("line_text"), MapType(StringType(), StringType()))
    key = col("field.key")
    value = col("field.value")
    first_pos = array_position("last_first.key", key) - 1
    return (
        repartition_if_small(lines)
        .select("line_id", reverse(map_entries(fields)).alias("last_first"))
        .select("*", posexplode_outer("last_first").alias("place", "field"))
        # Plain equality implies a null check that Catalyst pushes down, parsing every line twice.
        .filter(key.isNotNull() & first_pos.eqNullSafe(col("place")))
        .groupBy(
            prefixed_as_string(key).alias("field_name"),
            json_type(value).alias("json_type"),
        )
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )


def total_fees(lines: DataFrame) -> DataFrame:
    """Aggregate the objects in each line's `fees` array by trimmed, lowercased kind."""

    def parse_fee(fee_json: Column) -> Column:
        return from_json(
            fee_json, f"{STRING_PREFIX}kind string, {STRING_PREFIX}amount string"
        )

    def normalize_kind(fee: Column) -> Column:
        return lower(trim(prefixed_as_string(fee[f"{STRING_PREFIX}kind"])))

    record = parse_json_prefixed(
        col("line_text"), StructType().add(f"{STRING_PREFIX}fees", StringType())
    )
    items = from_json(record[f"{STRING_PREFIX}fees"], ArrayType(StringType()))
    fees = transform(
        F.filter(items, lambda item: json_type(item) == "object"), parse_fee
    )
    kind, pos = col("fee_kind"), col("place")
    # Count only the first fee of each kind per line to avoid the extra shuffle of a distinct count.
    is_duplicate_kind = exists(F.slice("kinds", 1, pos), kind.eqNullSafe)
    return (
        repartition_if_small(lines)
        .select(fees.alias("fees"))
        .withColumn("kinds", transform("fees", normalize_kind))
        .select("*", posexplode_outer("kinds").alias("place", "fee_kind"))
        .filter(pos.isNotNull())
        .groupBy(kind)
        .agg(
            count("*").alias("fee_count"),
            count_if(~is_duplicate_kind).alias("line_count"),
            F.sum(prefixed_as_number(get("fees", pos)[f"{STRING_PREFIX}amount"])).alias(
                "total_amount"
            ),
        )
    )


def airport_fees_by_vehicle(trips: DataFrame) -> DataFrame:
    """Aggregate row counts and airport fees per month and vehicle kind."""
    return trips.groupBy(pickup_month(), col("vehicle.kind").alias("vehicle_kind")).agg(
        count("*").alias("row_count"),
        count("airport_fee").alias("rows_with_fee"),
        F.sum("airport_fee").alias("total_airport_fee"),
    )


@query
def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many records of each CSV and JSON feed file fail parsing or validation."""
    return audit_files(
        *load_tables(spark, data_dir, "trip_csv_lines", "trip_json_lines")
    )


@query
def json_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types in the JSON feed, including those that occur only once."""
    return discover_fields(load(spark, data_dir, "trip_json_lines"))


@query
def json_fee_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fee totals by kind for the JSON feed."""
    return total_fees(load(spark, data_dir, "trip_json_lines"))


@query
def scan_evolved_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report airport fees across both deliveries, although only the later schema has the column."""
    paths = [table_path(data_dir, name) for name in ("trips", "later_trips")]
    return airport_fees_by_vehicle(read_deliveries(spark, *paths))
