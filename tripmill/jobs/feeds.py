"""Load CSV and JSON trip feeds into Parquet and quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, get
from pyspark.sql.types import StructType

from tripmill.operators.sizing import materialize
from tripmill.session import run_concurrently
from tripmill.sinks.files import Sink, rebalance_for_write
from tripmill.sources.lines import MALFORMED_REASON, parse_csv, parse_json, read_lines
from tripmill.sources.tables import APP_JSON_SCHEMA, FLEET_CSV_SCHEMA
from tripmill.storage import scratch_scope


def load_csv_feed(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    schema: str = FLEET_CSV_SCHEMA,
) -> DataFrame:
    """Overwrite `table` with the parsed CSV rows and `quarantine` with the malformed lines."""
    parsed = parse_csv(read_lines(spark, source), StructType.fromDDL(schema))
    return _write_with_quarantine(parsed, table, quarantine)


def load_json_feed(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    schema: str = APP_JSON_SCHEMA,
) -> DataFrame:
    """Overwrite `table` with the parsed JSON rows and `quarantine` with the malformed lines."""
    parsed = parse_json(read_lines(spark, source), StructType.fromDDL(schema))
    return _write_with_quarantine(parsed, table, quarantine)


def flatten_app_trips(trips: DataFrame) -> DataFrame:
    """Flatten the JSON feed's `shared` struct into flag columns and replace `fees` with a count."""
    return trips.withColumns(
        {
            "shared_request_flag": col("shared.request_flag"),
            "shared_match_flag": col("shared.match_flag"),
            "fee_count": array_size("fees"),
        }
    ).drop("shared", "fees")


def flatten_trip_extras(trips: DataFrame) -> DataFrame:
    """Select the fee, vehicle and ride options of extended trip records as flat columns."""
    return trips.select(
        "trip_id",
        "pickup_datetime",
        "airport_fee",
        "dispatch_note",
        col("vehicle").isNotNull().alias("has_vehicle"),
        col("vehicle.kind").alias("vehicle_kind"),
        col("vehicle.seats").alias("vehicle_seats"),
        array_size("ride_options").alias("option_count"),
        get("ride_options", 0).alias("first_option"),
    )


def split_malformed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a parsed feed into valid rows and malformed lines.

    Parsing costs far more than copying columns, so the feed is materialized once for both outputs.
    """
    parsed = materialize(parsed)
    malformed_df = parsed.filter(col(MALFORMED_REASON).isNotNull()).select(
        MALFORMED_REASON
    )
    return parsed.filter(col(MALFORMED_REASON).isNull()).drop(
        MALFORMED_REASON
    ), rebalance_for_write(malformed_df)


@scratch_scope()
def _write_with_quarantine(parsed: DataFrame, table: str, quarantine: str) -> DataFrame:
    spark = parsed.sparkSession
    valid_df, malformed_df = split_malformed(parsed)
    writes = [(Sink(table), valid_df), (Sink(quarantine, "text"), malformed_df)]
    run_concurrently(spark, lambda write_args: Sink.write(*write_args), writes)
    return Sink(table).read_back(spark, valid_df.schema)
