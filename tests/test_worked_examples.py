"""Tests for reports on small inputs with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from tests.hostile import NAN, write_tables
from tests.support import assert_rows_equal, make_trip
from tripmill.jobs import configured
from tripmill.jobs.kpi_folders import published_kpi_folders
from tripmill.reports import (
    deliveries,
    demand,
    extracts,
    kpis,
    pay,
    quality,
    routes,
    service,
)

JANUARY, FEBRUARY, APRIL = (date(2021, month, 1) for month in (1, 2, 4))


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables, files=1))


def make_trip_on(month: int, day: int = 1, **overrides) -> dict:
    return make_trip(pickup_datetime=datetime(2021, month, day), **overrides)


def test_pay_floor_uses_rate_effective_at_pickup(run):
    # For a two-mile, ten-minute trip, the floor is 7 from January 10 and 10 from January 20,
    # where rate 3 supersedes rate 2.
    rates = [
        (1, "OP1", date(2021, 1, 10), 1.0, 0.5),
        (2, "OP1", date(2021, 1, 20), 25.0, 0.5),
        (3, "OP1", date(2021, 1, 20), 2.5, 0.5),
        (4, "OP1", date(2021, 1, 21), None, 0.1),
    ]
    trips = [
        make_trip_on(1, 9, driver_pay=0.0),
        make_trip_on(1, 10, driver_pay=6.995),
        make_trip_on(1, 19, driver_pay=6.0),
    ]
    trips += [
        make_trip_on(1, 20),
        make_trip_on(2),
        make_trip_on(2, driver_pay=NAN),
        make_trip_on(2, license_num=None),
    ]
    assert_rows_equal(
        run(pay.driver_pay_floor_audit, trips=trips, pay_rates=rates),
        [
            ("OP1", JANUARY, 4, 1, 2, 4.0),
            ("OP1", FEBRUARY, 1, 0, 1, 3.0),
            (None, FEBRUARY, 1, 1, 0, 0.0),
        ],
    )


def test_route_churn_compares_with_previous_calendar_month(run):
    dropoff_zones_by_month = {1: [2, 3, 3], 2: [3, 4, 5, None], 4: [3]}
    trips = [
        make_trip_on(month, DOLocationID=zone)
        for month, zones in dropoff_zones_by_month.items()
        for zone in zones
    ]
    assert_rows_equal(
        run(routes.route_churn, trips=trips),
        [
            ("OP1", JANUARY, 2, 0, 2, 0),
            ("OP1", FEBRUARY, 3, 1, 2, 1),
            ("OP1", APRIL, 1, 0, 1, 0),
        ],
    )


def test_unserved_zones_only_include_months_when_operator_was_active(run):
    zones = [{"LocationID": zone} for zone in (1, 2, 2, 5, None)]
    trips = [
        make_trip_on(1, PULocationID=2),
        make_trip_on(1, PULocationID=5, trip_time=0),
        make_trip_on(2, PULocationID=None),
    ]
    trips += [make_trip_on(4, trip_time=0)]
    expected = [("OP1", JANUARY, 1), ("OP1", JANUARY, 5)]
    expected += [("OP1", FEBRUARY, zone) for zone in (1, 2, 5)]
    assert_rows_equal(run(demand.unserved_zones, trips=trips, zones=zones), expected)


def test_shared_match_candidates_are_other_trips_within_fifteen_minutes(run):
    def make_shared_request(trip_id: int, minutes: float, **overrides) -> dict:
        requested_at = datetime(2021, 1, 1) + timedelta(minutes=minutes)
        return make_trip(
            trip_id=trip_id,
            request_datetime=requested_at,
            shared_request_flag="Y",
            **overrides
        )

    # Both rows of trip 1 have trips 2 and 3 as candidates. Trip 3 has those two rows and trip 2.
    trips = [
        make_shared_request(1, 0),
        make_shared_request(1, 0),
        make_shared_request(2, 5, shared_match_flag="Y"),
        make_shared_request(3, 15),
    ]
    trips += [make_shared_request(4, 30.001), make_shared_request(5, 0, PULocationID=2)]
    assert_rows_equal(
        run(service.missed_shared_matches, trips=trips), [(1, 4, 3, 7), (2, 1, 0, 0)]
    )


def test_reconciliation_compares_sets_of_billed_values(run):
    first = [
        make_trip(trip_id=1),
        make_trip(trip_id=2, tips=NAN),
        make_trip(trip_id=2, tips=NAN),
        make_trip(trip_id=3),
    ]
    later = [
        make_trip(trip_id=2, tips=NAN, tolls=5.0),
        make_trip(trip_id=3),
        make_trip(trip_id=3, tips=None),
    ]
    assert_rows_equal(
        run(
            deliveries.delivery_reconciliation,
            trips=first,
            later_trips=[*later, make_trip(trip_id=4)],
        ),
        [
            (1, 1, 0, "only_first"),
            (2, 2, 1, "same"),
            (3, 1, 2, "changed"),
            (4, 0, 1, "only_later"),
        ],
    )


def test_column_profile_returns_exact_counts(run):
    values = [(0.0, ""), (-0.0, None), (NAN, "😀é"), (-2.5, "a"), (None, "a")]
    trips = [make_trip(tips=tips, dispatch_note=note) for tips, note in values]
    profile = {
        row[0]: row[1:]
        for row in run(quality.trip_column_profile, trips=trips).collect()
    }
    assert profile.keys() == make_trip().keys()
    assert profile["tips"] == (5, 1, 3, -2.5, 0.0, None)
    assert profile["dispatch_note"] == (5, 1, 3, None, None, 2)
    assert profile["received_at"] == (5, 0, 1, None, None, None)


def test_predicate_pushdown_keeps_nan_when_all_other_values_fail_filter(run):
    failing_values = dict.fromkeys(["trip_miles", "tips"], 0.0) | {"driver_pay": -1.0}
    trips = [
        make_trip(**dict.fromkeys(failing_values, NAN)),
        make_trip(trip_id=2, **failing_values),
    ]
    assert_rows_equal(
        run(extracts.accepted_trips, trips=trips).select("trip_id"), [(1,)]
    )
    assert_rows_equal(run(kpis.total_trips_by_zone, trips=trips), [(None, None, 1)])
    assert ("total_trips_by_zone", 1, 1) in run(
        published_kpi_folders, trips=trips
    ).collect()
    assert_rows_equal(
        run(configured.tips_export_job, trips=trips).select("trip_id"), [(1,)]
    )
    assert_rows_equal(
        run(configured.custom_transform_job, trips=trips), [(None, 1, NAN)]
    )
