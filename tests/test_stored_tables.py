"""Test in-place table updates: which files are rewritten, crash recovery and idempotent retries."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from tests.hostile import ZONES
from tests.support import (
    assert_rows_equal,
    get_data_file_mtimes,
    collect_rows,
    table,
    make_trip,
    make_trips_df,
)
from tripmill.jobs import incremental
from tripmill.jobs.quarantine import replay_dead_letters
from tripmill.jobs.trip_table import (
    read_current_trips,
    load_months,
    merge_corrections,
    trip_table,
)
from tripmill.sinks.files import Sink
from tripmill.sinks.partitions import VersionedTable
from tripmill.sinks.runs import RunTable
from tripmill.sources.tables import CORRECTION_SCHEMA, SCHEMAS

EXPECTED_MERGED_ROWS = [
    (1, 10.0, "B1", None),
    (2, 99.0, "B1", 1),
    (2, 99.0, "B1", 1),
    (9, 5.0, None, 3),
]


def trip_in(month: int, **changes) -> dict:
    request_ts = datetime(2021, month, 1, 8)
    pickup_ts = datetime(2021, month, 1, 8, month)
    return (
        make_trip(trip_id=month, request_datetime=request_ts, pickup_datetime=pickup_ts)
        | changes
    )


def crash(*arguments):
    raise ConnectionError("the machine is gone")


@pytest.fixture
def stored(spark, tmp_path) -> VersionedTable:
    versioned_table = trip_table(spark, str(tmp_path))
    load_months(versioned_table, make_trips_df(spark, *map(trip_in, (1, 2, 2, 3))))
    return versioned_table


@pytest.fixture
def corrections(spark):
    rows = [
        {
            "correction_id": 1,
            "trip_id": 2,
            "change_kind": "amend",
            "base_passenger_fare": 99.0,
        },
        {"correction_id": 2, "trip_id": 3, "change_kind": "void"},
        {
            "correction_id": 3,
            "trip_id": 9,
            "change_kind": "amend",
            "base_passenger_fare": 5.0,
        },
        {"correction_id": 4, "trip_id": 8, "change_kind": "void"},
        {"correction_id": 5, "trip_id": 1, "change_kind": "VOID"},
    ]
    return table(spark, CORRECTION_SCHEMA, rows)


@pytest.fixture
def zones(spark):
    return table(spark, SCHEMAS["zones"], ZONES[:1])


def content(versioned_table: VersionedTable):
    columns = [
        "trip_id",
        "base_passenger_fare",
        "dispatching_base_num",
        "correction_id",
    ]
    return read_current_trips(versioned_table).select(*columns)


def test_merge_rewrites_only_changed_partitions_and_is_idempotent(
    tmp_path, stored, corrections
):
    january_mtimes = get_data_file_mtimes(tmp_path / "pickup_month=2021-01-01")
    merge_corrections(stored, corrections)
    assert_rows_equal(content(stored), EXPECTED_MERGED_ROWS)
    assert get_data_file_mtimes(tmp_path / "pickup_month=2021-01-01") == january_mtimes
    assert len(get_data_file_mtimes(tmp_path / "pickup_month=2021-02-01/slot=1")) == 1

    all_mtimes = get_data_file_mtimes(tmp_path)
    merge_corrections(stored, corrections)
    assert get_data_file_mtimes(tmp_path) == all_mtimes


def test_merge_crash_during_partition_write_loses_no_data(
    stored, corrections, monkeypatch
):
    original_write = Sink.write
    rows_before = collect_rows(content(stored))

    def write_partially_and_crash(sink, df):
        original_write(sink, df.filter("trip_id = 2").limit(1))
        crash()

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Sink, "write", write_partially_and_crash)
        merge_corrections(stored, corrections)
    assert_rows_equal(content(stored), rows_before)
    merge_corrections(stored, corrections)
    assert_rows_equal(content(stored), EXPECTED_MERGED_ROWS)


@pytest.mark.parametrize("merges", ["12", "1 2", "2 1", "1 12"])
def test_merge_result_is_independent_of_correction_order_and_batching(
    spark, stored, merges
):
    amend_fare = {"base_passenger_fare": 99.0}
    amend_miles = {"trip_miles": 5.0}
    void = {"change_kind": "void"}
    changes_by_trip = {
        1: (amend_fare, amend_miles),
        2: (void, amend_miles),
        3: (amend_fare, void),
    }
    changes_by_trip |= {8: (amend_fare, void), 9: (amend_fare, amend_miles)}
    for batch_days in merges.split():
        rows = [
            {
                "correction_id": 10 * trip_id + day,
                "trip_id": trip_id,
                "change_kind": "amend",
            }
            | {"issued_at": datetime(2021, 4, day)}
            | daily_changes[day - 1]
            for trip_id, daily_changes in changes_by_trip.items()
            for day in map(int, batch_days)
        ]
        merge_corrections(stored, table(spark, CORRECTION_SCHEMA, rows))
    columns = [
        "trip_id",
        "trip_miles",
        "base_passenger_fare",
        "PULocationID",
        "correction_id",
    ]
    expected = [
        (1, 5.0, 10.0, 1, 12),
        *[(2, 5.0, 10.0, 1, 22)] * 2,
        (9, 5.0, None, None, 92),
    ]
    assert_rows_equal(read_current_trips(stored).select(columns), expected)


def test_merge_crash_before_commit_leaves_table_unchanged(
    stored, corrections, monkeypatch
):
    rows_before = collect_rows(content(stored))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr("tripmill.storage.write_text", crash)
        merge_corrections(stored, corrections)
    assert_rows_equal(content(stored), rows_before)
    merge_corrections(stored, corrections)
    assert_rows_equal(content(stored), EXPECTED_MERGED_ROWS)


def test_truncated_manifest_does_not_block_merge(tmp_path, stored, corrections):
    (tmp_path / "_manifest-0.json").write_text('{"value": {"2021-02-01": 1}')
    merge_corrections(stored, corrections)
    assert_rows_equal(content(stored), EXPECTED_MERGED_ROWS)


def test_append_preserves_existing_partition_rows(stored):
    stored.append(stored.read().filter("trip_id = 3"))
    assert_rows_equal(stored.read().select("trip_id"), [(1,), (2,), (2,), (3,), (3,)])


def test_replay_routes_dead_letters_by_outcome_and_is_idempotent(
    spark, tmp_path, corrections
):
    negative_fare_trips = [
        make_trip(trip_id=trip_id, base_passenger_fare=-1.0) for trip_id in (1, 2, 3)
    ]
    dead_letters_df = make_trips_df(
        spark, *negative_fare_trips, make_trip(trip_id=9, trip_time=0)
    )
    for _ in range(2):
        outcomes_df = replay_dead_letters(dead_letters_df, corrections, str(tmp_path))
    assert_rows_equal(
        outcomes_df.select("trip_id", "outcome"),
        [(1, "uncorrected"), (2, "recovered"), (3, "voided"), (9, "still_bad")],
    )
    recovered_row = tuple(make_trip(trip_id=2, base_passenger_fare=99.0).values())
    assert collect_rows(spark.read.parquet(f"{tmp_path}/recovered")) == [recovered_row]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantine").select("trip_id"), [(1,), (9,)]
    )


def test_backfill_rewrites_only_partitions_with_new_valid_trips(spark, tmp_path, zones):
    kpi_dir = str(tmp_path)
    incremental.update_daily_kpi(
        kpi_dir, "a", make_trips_df(spark, trip_in(1), trip_in(2)), zones
    )
    january_mtimes = get_data_file_mtimes(tmp_path / "result/trip_month=2021-01-01")
    late_trips_df = make_trips_df(
        spark, trip_in(1, trip_time=0), trip_in(2), make_trip(pickup_datetime=None)
    )
    incremental.update_daily_kpi(kpi_dir, "b", late_trips_df, zones)
    daily_kpi_df = incremental.get_daily_kpi_table(spark, kpi_dir).read()
    assert_rows_equal(
        daily_kpi_df.select(F.month("trip_date"), "trip_count"),
        [(1, 1), (2, 2), (None, 1)],
    )
    assert (
        get_data_file_mtimes(tmp_path / "result/trip_month=2021-01-01")
        == january_mtimes
    )


@pytest.mark.parametrize(
    "update", [incremental.update_wait_kpi, incremental.update_daily_kpi]
)
def test_duplicate_batch_is_skipped_without_being_read(spark, tmp_path, zones, update):
    trips_df = make_trips_df(spark, make_trip())
    assert update(str(tmp_path), "a", trips_df, zones)
    mtimes_before = get_data_file_mtimes(tmp_path)
    unreadable_df = trips_df.filter(raise_error(lit("read again")).isNull())
    assert not update(str(tmp_path), "a", unreadable_df, zones)
    assert get_data_file_mtimes(tmp_path) == mtimes_before


def test_batch_retried_after_crash_is_counted_exactly_once(
    spark, tmp_path, zones, monkeypatch
):
    kpi_dir = str(tmp_path)
    incremental.update_wait_kpi(kpi_dir, "a", make_trips_df(spark, trip_in(1)), zones)
    second_batch_df = make_trips_df(spark, trip_in(4), trip_in(4))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(RunTable, "finish", crash)
        incremental.update_wait_kpi(kpi_dir, "b", second_batch_df, zones)
    assert incremental.update_wait_kpi(kpi_dir, "b", second_batch_df, zones)
    assert collect_rows(incremental.read_wait_kpi(spark, kpi_dir)) == [
        ("North", 3.0, 3)
    ]
