"""Test the consolidation job's outputs on feeds containing synthetic malformed lines."""

from datetime import date

import pyarrow.parquet as pq

from tests.hostile import ZONES
from tests.support import (
    assert_rows_equal,
    collect_rows,
    table,
    make_trip,
    make_trips_df,
)
from tripmill.jobs.consolidation import consolidate
from tripmill.sources.tables import CORRECTION_SCHEMA, SCHEMAS


def test_each_record_has_one_outcome_and_outputs_reconcile(spark, tmp_path, caplog):
    trips = [
        make_trip(),
        make_trip(tips=1.0, base_passenger_fare=11.0),
        make_trip(trip_id=2),
    ]
    trips += [make_trip(trip_id=3, trip_time=0), make_trip(trip_id=4, trip_time=0)]
    csv_lines = [
        "1,,,1,2.5,600,7.0,7.0,N,N,",
        *[",,,1,2.5,600,5.0,4.0,N,N,"] * 2,
        "too,few",
    ]
    json_lines = ['{"trip_id": 5, "shared": {"request_flag": "Y"}}', '{"trip_id":']
    corrections = [
        {
            "correction_id": 1,
            "trip_id": 2,
            "change_kind": "void",
            "base_passenger_fare": 0.0,
        },
        {"correction_id": 2, "trip_id": 3, "change_kind": "amend", "trip_time": 60},
        {
            "correction_id": 3,
            "trip_id": 1,
            "change_kind": "amend",
            "base_passenger_fare": 20.0,
        },
        {"correction_id": 4, "trip_id": None, "change_kind": "void"},
    ]
    outcomes = consolidate(
        [make_trips_df(spark, *trips)],
        *(table(spark, "line string", zip(lines)) for lines in (csv_lines, json_lines)),
        table(spark, CORRECTION_SCHEMA, corrections),
        table(spark, SCHEMAS["zones"], ZONES[:1]),
        str(tmp_path),
    )
    january = date(2021, 1, 1)
    assert_rows_equal(
        outcomes,
        [
            ("superseded", january, 1, 10.0),
            ("superseded", None, 1, 7.0),
            ("voided", january, 1, 10.0),
            ("valid", january, 2, 30.0),
            ("valid", None, 2, 10.0),
            ("invalid", january, 1, 10.0),
            ("unclassified", None, 1, None),
        ],
    )
    current_trips = pq.read_table(tmp_path / "trips")
    assert (current_trips.column_names, current_trips.num_rows) == (
        list(make_trip()),
        4,
    )
    assert pq.read_table(tmp_path / "dead_letter").to_pylist() == trips[-1:]
    assert collect_rows(pq.read_table(tmp_path / "kpi/total_trips_by_zone")) == [
        (*ZONES[0][1:3], 4)
    ]
    assert len(list((tmp_path / "kpi").iterdir())) == 5
    assert_rows_equal(
        spark.read.text(f"{tmp_path}/quarantine/*"),
        [(csv_lines[-1],), (json_lines[-1],)],
    )
    assert "16.67 % is above 1 %" in caplog.text
