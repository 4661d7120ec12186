"""Test that column profiles stay exact as distinct values are shuffled across more partitions."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.hostile import NAN
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    settings,
    table,
    make_trip,
    write_parquet,
)
from tripmill.operators.profiling import profile_columns
from tripmill.operators.sizing import ROWS_PER_TASK
from tripmill.plans.reports import profile_sources
from tripmill.plans.transforms import JobContext
from tripmill.reports.quality import trip_column_profile
from tripmill.sources.tables import TRIP_SCHEMA

SMALL_TASKS_CONF = {ROWS_PER_TASK.key: "100", "spark.sql.shuffle.partitions": "2"}


def get_shuffle_task_counts(profile_df: DataFrame) -> list[int]:
    """Return the task count of each shuffle on (position, value), in ascending order."""
    shuffle_pattern = r"Exchange hashpartitioning\(position#\d+, value#\w+, (\d+)\)"
    return sorted(map(int, re.findall(shuffle_pattern, get_executed_plan(profile_df))))


@pytest.mark.parametrize("rows", [1000, 4000])
def test_task_count_per_source_scales_with_value_count_and_length(spark, rows):
    ids_df = spark.range(rows)
    notes_df = ids_df.selectExpr("lpad(id, 128, 'x') AS note")
    with settings(spark, SMALL_TASKS_CONF):
        profile_df = profile_sources(ids_df, JobContext({"notes": notes_df}))
        id_task_count, note_task_count = get_shuffle_task_counts(profile_df)
    assert id_task_count >= rows / 100 and note_task_count >= 3 * rows / 100
    expected = [("raw_data", "id", rows, 0, rows, 0.0, rows - 1.0, None)]
    assert_rows_equal(
        profile_df, [*expected, ("notes", "note", rows, 0, rows, None, None, 128)]
    )


def test_distinct_counts_are_exact_for_skewed_high_cardinality_columns(
    spark, either_size
):
    skewed_values = [n / 2 for n in range(1, 601)] + [
        NAN,
        -NAN,
        0.0,
        -0.0,
        None,
        7.0,
    ] * 150
    rare_values = [n / 2 for n in range(1, 1497)] + [NAN, -NAN, 0.0, -0.0]
    string_values = [f"t{n}" for n in range(600)] + ["", "hot", None] * 300
    rows = [
        (*row, None, [n % 3])
        for n, row in enumerate(zip(skewed_values, rare_values, string_values))
    ]
    schema = "value double, rare double, position string, blank long, nested array<int>"
    expected = [
        ("value", 1500, 150, 602, 0.0, 300.0, None),
        ("rare", 1500, 0, 1498, 0.0, 748.0, None),
        ("position", 1500, 300, 602, None, None, 4),
        ("blank", 1500, 1500, 0, None, None, None),
        ("nested", 1500, 0, 3, None, None, None),
    ]
    with settings(spark, SMALL_TASKS_CONF):
        assert_rows_equal(profile_columns(table(spark, schema, rows)), expected)


def test_trip_profile_task_count_scales_with_timestamp_count(spark, tmp_path):
    timestamps = {
        name: value
        for name, value in make_trip().items()
        if name.endswith(("datetime", "_at"))
    }
    trips = [
        make_trip(
            **{name: ts.replace(microsecond=n) for name, ts in timestamps.items()}
        )
        for n in range(1000)
    ]
    write_parquet(tmp_path / "trips.parquet", TRIP_SCHEMA, trips)
    with settings(spark, SMALL_TASKS_CONF):
        profile_df = trip_column_profile(spark, str(tmp_path))
        assert max(get_shuffle_task_counts(profile_df)) >= 4 * 1000 / 100
    expected = (
        dict.fromkeys(make_trip(), 1)
        | dict.fromkeys(timestamps, 1000)
        | {"dispatch_note": 0}
    )
    assert_rows_equal(
        profile_df.select("column_name", "distinct_count"), expected.items()
    )
