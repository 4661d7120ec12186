"""Tests for streaming jobs across restarts, replayed batches and out-of-order data."""

from datetime import datetime, timedelta

import pytest

from tests.hostile import NAN, ZONES
from tests.support import (
    assert_rows_equal,
    collect_rows,
    settings,
    table,
    make_trip,
    write_parquet,
)
from tripmill.session import STREAM_SETTINGS
from tripmill.sources.tables import CORRECTION_SCHEMA, SCHEMAS, TRIP_SCHEMA
from tripmill.streaming import corrections, ingest, monitors
from tripmill.streaming.runtime import StreamOptions, await_all, read_file_stream

PICKUP_TIME = make_trip()["pickup_datetime"]
ONE_MICROSECOND = timedelta.resolution


class Job:
    """Test harness that restarts a streaming job from its checkpoint for every batch."""

    def __init__(self, spark, folder, start_fn, *schemas):
        self.spark = spark
        self.folder = folder
        self.start = start_fn
        self.schemas = schemas
        self.output = f"{folder}/output"
        self.deliveries = 0

    def deliver(self, *rows_per_stream, crash=False):
        """Run a batch. With `crash`, delete its commit log entry so the next run replays it."""
        self.deliveries += 1
        streams = []
        for index, (schema, rows) in enumerate(zip(self.schemas, rows_per_stream)):
            input_dir = self.folder / f"inbox-{index}"
            write_parquet(input_dir / f"{self.deliveries}.parquet", schema, rows)
            streams.append(read_file_stream(self.spark, str(input_dir), schema))
        queries = self.start(
            *streams, self.output, StreamOptions(f"{self.folder}/progress")
        )
        await_all(queries)
        if crash:
            for commit_file in self.folder.glob(
                f"progress/*/commits/*{self.deliveries - 1}*"
            ):
                commit_file.unlink()
        return queries


@pytest.fixture
def job(spark, tmp_path):
    with settings(spark, STREAM_SETTINGS | {"spark.sql.shuffle.partitions": "2"}):
        yield lambda start_fn, *schemas: Job(spark, tmp_path, start_fn, *schemas)


def make_amendment(correction_id: int, issued_at: datetime | None, **overrides) -> dict:
    fields = {"correction_id": correction_id, "trip_id": 1, "issued_at": issued_at}
    return fields | {"change_kind": "amend", "base_passenger_fare": 20.0} | overrides


def test_ingest_writes_each_row_exactly_once(spark, job):
    valid = make_trip(dispatch_note="a\nb")
    invalid = make_trip(trip_time=0)
    stream = job(ingest.start_ingest, TRIP_SCHEMA)
    stream.deliver([valid, invalid, make_trip(trip_time=None)], crash=True)
    stream.deliver([valid])
    assert (
        collect_rows(spark.read.parquet(f"{stream.output}/clean"))
        == [tuple(valid.values())] * 2
    )
    assert collect_rows(spark.read.parquet(f"{stream.output}/dead_letter")) == [
        tuple(invalid.values())
    ]
    totals = ingest.ingest_totals(spark, stream.output).drop("pickup_month")
    assert_rows_equal(totals, [("clean", 2, 20.0), ("dead_letter", 1, 10.0)])


def test_deduplicates_across_batches(spark, job):
    late_record = make_trip(received_at=datetime(2030, 1, 1))
    records = [
        make_trip(),
        make_trip(tips=NAN),
        make_trip(tips=None),
        make_trip(received_at=None),
        late_record,
    ]
    stream = job(ingest.start_deduplication, TRIP_SCHEMA)
    stream.deliver(records[:4] * 2, crash=True)
    stream.deliver([late_record])
    stream.deliver(
        [*records, make_trip(tips=-0.0), make_trip(dispatch_note="differs elsewhere")]
    )
    stored = spark.read.parquet(stream.output).drop("received_month")
    assert_rows_equal(stored, [tuple(record.values()) for record in records])


def test_borough_kpis_update_after_every_batch(spark, job):
    zones = table(spark, SCHEMAS["zones"], ZONES[:1])
    stream = job(
        lambda trips, *args: monitors.start_borough_kpis(trips, zones, *args),
        TRIP_SCHEMA,
    )
    stream.deliver(
        [make_trip(request_datetime=None), make_trip(trip_time=0)], crash=True
    )
    assert collect_rows(spark.read.parquet(stream.output)) == [
        ("North", 1, None, 12.0, 0, 0)
    ]
    stream.deliver([make_trip(trip_miles=4.0, shared_request_flag="Y")])
    assert collect_rows(spark.read.parquet(stream.output)) == [
        ("North", 2, 5.0, 18.0, 1, 0)
    ]


def test_late_records_can_clear_an_alert(spark, job):
    noon = datetime(2021, 1, 1, 12)
    stream = job(monitors.start_error_rate_alerts, TRIP_SCHEMA)
    stream.deliver(
        [
            make_trip(trip_time=0, received_at=noon),
            make_trip(received_at=datetime(2030, 1, 1)),
        ]
    )
    window_starts = [noon - timedelta(hours=hours) for hours in (0, 6, 12, 18)]
    assert_rows_equal(
        spark.read.parquet(stream.output),
        [(start, 1, 1, 100.0) for start in window_starts],
    )
    stream.deliver([make_trip(received_at=noon - ONE_MICROSECOND)] * 99)
    assert collect_rows(spark.read.parquet(stream.output)) == [(noon, 1, 1, 100.0)]


def test_hourly_demand_counts_records_within_allowed_lateness(spark, job):
    deadline = PICKUP_TIME + timedelta(days=1)
    stream = job(monitors.start_hourly_demand, TRIP_SCHEMA)
    stream.deliver([make_trip(), make_trip(trip_id=2, received_at=None)], crash=True)
    stream.deliver(
        [
            make_trip(received_at=deadline),
            make_trip(trip_id=3, received_at=deadline + ONE_MICROSECOND),
        ]
    )
    hourly_demand = monitors.hourly_demand_table(spark, stream.output).read()
    assert_rows_equal(hourly_demand, [(1, datetime(2021, 1, 1, 8), 2, 20.0)])
    assert_rows_equal(
        spark.read.parquet(f"{stream.output}/set_aside").select("trip_id"), [(2,), (3,)]
    )


def test_hourly_demand_drops_no_trips_after_far_future_timestamp(spark, job):
    future = datetime(2031, 1, 1)
    past = datetime(1960, 1, 1)
    stream = job(monitors.start_hourly_demand, TRIP_SCHEMA)
    for _ in range(2):
        stream.deliver([make_trip(pickup_datetime=future, received_at=future)])
    stream.deliver(
        [make_trip(), make_trip(), make_trip(received_at=future)], crash=True
    )
    stream.deliver(
        [
            make_trip(),
            make_trip(pickup_datetime=past, received_at=past),
            make_trip(trip_time=0),
        ]
    )
    assert_rows_equal(
        monitors.hourly_demand_table(spark, stream.output).read(),
        [
            (1, future, 2, 20.0),
            (1, datetime(2021, 1, 1, 8), 3, 30.0),
            (1, past, 1, 10.0),
        ],
    )
    assert spark.read.parquet(f"{stream.output}/set_aside").count() == 1


def test_older_correction_never_overwrites_newer(spark, job):
    stream = job(corrections.start_latest_corrections, CORRECTION_SCHEMA)
    stream.deliver(
        [make_amendment(5, PICKUP_TIME), make_amendment(6, None, trip_id=10**12)],
        crash=True,
    )
    stream.deliver(
        [
            make_amendment(7, PICKUP_TIME - ONE_MICROSECOND),
            make_amendment(8, None),
            make_amendment(4, PICKUP_TIME),
        ]
    )
    stream.deliver([make_amendment(1, PICKUP_TIME, trip_id=10**12, change_kind="void")])
    stored = corrections.latest_corrections_table(spark, stream.output).read()
    assert_rows_equal(stored.select("trip_id", "correction_id"), [(1, 5), (10**12, 1)])


def test_fare_adjustments_join_regardless_of_arrival_order(spark, job):
    month_end = datetime(2021, 1, 31, 23)
    trip = make_trip(pickup_datetime=month_end)
    window_end = month_end + timedelta(days=7)
    stream = job(corrections.start_fare_adjustments, TRIP_SCHEMA, CORRECTION_SCHEMA)
    stream.deliver(
        [],
        [
            make_amendment(1, window_end),
            make_amendment(9, window_end + ONE_MICROSECOND),
        ],
    )
    stream.deliver(
        [trip],
        [make_amendment(2, month_end), make_amendment(8, month_end - ONE_MICROSECOND)],
        crash=True,
    )
    stream.deliver(
        [trip | {"base_passenger_fare": None}], [make_amendment(3, window_end)]
    )
    adjustments = corrections.read_fare_adjustments(spark, stream.output)
    expected = [
        (correction_id, fare) for correction_id in (1, 2, 3) for fare in (10.0, None)
    ]
    assert_rows_equal(adjustments.select("correction_id", "old_fare"), expected)


def test_fare_adjustments_prune_partitions_outside_join_window(spark, tmp_path, job):
    stream = job(corrections.start_fare_adjustments, TRIP_SCHEMA, CORRECTION_SCHEMA)
    stream.deliver(
        [make_trip(pickup_datetime=PICKUP_TIME + timedelta(weeks=n)) for n in range(4)],
        [],
    )
    for partition_dir in sorted(tmp_path.glob("output/history/*/folder=*"))[:2]:
        for file in partition_dir.glob("part-*"):
            file.write_text("made unreadable for this test")
    stream.deliver([], [make_amendment(1, PICKUP_TIME + timedelta(weeks=3, hours=1))])
    assert corrections.read_fare_adjustments(spark, stream.output).count() == 1
