"""Schemas and loaders for the standard tables, each stored as `<data_dir>/<name>.parquet`.

Explicit schemas avoid schema inference, so loading a table reads no files and runs no Spark job.
"""

from pyspark.sql import DataFrame, SparkSession

TRIP_SCHEMA = """
    trip_id bigint, license_num string, dispatching_base_num string,
    request_datetime timestamp_ntz, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz,
    PULocationID bigint, DOLocationID bigint, trip_miles double, trip_time bigint,
    base_passenger_fare double, tolls double, tips double, driver_pay double,
    shared_request_flag string, shared_match_flag string, dispatch_note string,
    received_at timestamp_ntz
"""

EXTENDED_TRIP_SCHEMA = f"""
    {TRIP_SCHEMA},
    airport_fee decimal(8,2), vehicle struct<kind: string, seats: int>, ride_options array<string>
"""

CORRECTION_SCHEMA = """
    correction_id bigint, trip_id bigint, issued_at timestamp_ntz, change_kind string,
    trip_miles double, trip_time bigint, base_passenger_fare double, driver_pay double,
    reason string
"""

LINE_SCHEMA = "line_id bigint, file_name string, line_text string"

# Record schemas for the CSV and JSON feeds.
FLEET_CSV_SCHEMA = """
    trip_id bigint, request_datetime timestamp_ntz, pickup_datetime timestamp_ntz,
    PULocationID bigint, trip_miles double, trip_time bigint, base_passenger_fare double,
    driver_pay double, shared_request_flag string, shared_match_flag string, dispatch_note string
"""

APP_JSON_SCHEMA = """
    trip_id bigint, pickup_datetime timestamp_ntz, PULocationID bigint, trip_miles double,
    trip_time bigint, base_passenger_fare double, driver_pay double,
    shared struct<request_flag: string, match_flag: string>,
    fees array<struct<kind: string, amount: double>>
"""

SCHEMAS = {
    "trips": TRIP_SCHEMA,
    "later_trips": EXTENDED_TRIP_SCHEMA,
    "april_trips": TRIP_SCHEMA,
    "trip_corrections": CORRECTION_SCHEMA,
    "trip_csv_lines": LINE_SCHEMA,
    "trip_json_lines": LINE_SCHEMA,
    "monthly_revenue": "product string, report_month date, revenue double",
    "zones": "LocationID bigint, Borough string, Zone string, service_zone string",
    "dispatch_bases": "base_num string, base_name string, license_num string",
    "pay_rates": """
        rate_id bigint, license_num string, effective_from date, per_mile double, per_minute double
    """,
    "job_specs": "spec_id bigint, spec string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a standard table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load several standard tables in the given order."""
    return [load(spark, data_dir, name) for name in names]
