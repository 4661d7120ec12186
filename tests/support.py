"""Shared test helpers for building DataFrames, comparing results with SQL and inspecting plans."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmill.operators import sizing
from tripmill.sources.tables import SCHEMAS, TRIP_SCHEMA, table_path

# These thresholds disable broadcast joins and make every frequent key count as a hot key.
LARGE_INPUT_CONF = {
    sizing.BYTES_PER_CORE.key: "-1",
    sizing.BROADCAST_BYTES.key: "-1",
    sizing.ROWS_PER_TASK.key: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

DEFAULT_TRIP = {
    "trip_id": 1,
    "license_num": "OP1",
    "dispatching_base_num": "B1",
    "request_datetime": datetime(2021, 1, 1, 8, 0),
    "pickup_datetime": datetime(2021, 1, 1, 8, 5),
    "dropoff_datetime": datetime(2021, 1, 1, 8, 15),
    "PULocationID": 1,
    "DOLocationID": 2,
    "trip_miles": 2.0,
    "trip_time": 600,
    "base_passenger_fare": 10.0,
    "tolls": 0.0,
    "tips": 0.0,
    "driver_pay": 7.0,
    "shared_request_flag": "N",
    "shared_match_flag": "N",
    "dispatch_note": None,
    "received_at": datetime(2021, 1, 1, 8, 20),
}


def get_data_dir(scale: str) -> str:
    """Return the directory of standard tables for a scale factor under $TEST_DATA_DIR."""
    if not (root := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{root}/{scale}"


def make_trip(**overrides) -> dict:
    """Return the default trip record with the given fields overridden."""
    return DEFAULT_TRIP | overrides


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows. Dict rows may omit columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a small DataFrame from a DDL schema and rows."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_trips_df(spark: SparkSession, *trips: dict) -> DataFrame:
    """Create a small DataFrame from trip records."""
    return table(spark, TRIP_SCHEMA, trips)


def write_parquet(path: Path, schema: str, rows: Iterable[tuple | dict]) -> str:
    """Write rows to one Parquet file without Spark, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def get_data_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Map the relative path of each data file under a directory to its modification time."""
    files = Path(directory).rglob("part-*")
    return {
        str(file.relative_to(directory)): file.stat().st_mtime_ns
        for file in sorted(files)
    }


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as a list of tuples, preserving row order."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows are equal, ignoring order. Floats use a tolerance, and NaN equals NaN."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) if not isinstance(value, float) else "float" for value in row
    ]
    floats = [value for value in row if isinstance(value, float)]
    return exact_values, [
        (1, 0.0) if math.isnan(v) else (0, float(f"{v:.9g}")) for v in floats
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def run_duckdb_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the standard tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            # Load into DuckDB first: Parquet statistics omit NaN, which breaks predicate pushdown.
            connection.from_arrow(pq.read_table(table_path(data_dir, name))).create(
                name
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of a SQL statement."""
    expected = run_duckdb_sql(data_dir, statement)
    assert result.columns == expected.column_names
    assert_rows_equal(result, collect_rows(expected))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_conf = spark.conf.getAll
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)


def get_executed_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
