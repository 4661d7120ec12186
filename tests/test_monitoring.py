"""Test change monitoring and data quality reports against hand-computed results."""

import itertools
import random
from datetime import date, datetime, timedelta

from tests.hostile import INF, NAN
from tests.support import assert_rows_equal, table, make_trip, make_trips_df
from tripmill.operators.drift import compare_distributions
from tripmill.reports import deliveries, demand, restatements, routes, zones
from tripmill.sources.tables import CORRECTION_SCHEMA

PICKUP_TIME = make_trip()["pickup_datetime"]


def test_drift_flags_unit_changes_and_nulls_but_not_sampling_noise(spark):
    rng = random.Random(5)

    def sample_distances(key, num_rows, scale=1.0):
        return [(key, scale * rng.lognormvariate(1, 0.7)) for _ in range(num_rows)]

    keys = ["steady", "few rows", "kilometres", "emptied", "gone", None]
    baseline = [row for key in keys for row in sample_distances(key, 2000)]
    current = sample_distances("steady", 2000) + sample_distances("few rows", 8)
    current += sample_distances("kilometres", 2000, scale=1.609)
    current += sample_distances("emptied", 1500) + [("emptied", None)] * 500
    current += sample_distances(None, 2000) + [
        (None, value) for value in (NAN, INF, -INF, -0.0, -3.0)
    ]
    dfs = (
        table(spark, "key string, miles double", rows) for rows in (baseline, current)
    )
    result = compare_distributions(*dfs, ["key"], ["miles"])
    expected = [(key, key in ("kilometres", "emptied")) for key in keys]
    assert_rows_equal(result.select("key", "has_drifted"), expected)
    assert_rows_equal(
        result.filter("stability_index IS NULL").select("key"), [("gone",)]
    )


def test_arrival_lags_are_rounded_up_to_hours(spark):
    lags = (
        [timedelta(hours=1)] * 95
        + [timedelta(hours=1, seconds=1)] * 4
        + [timedelta(days=30)]
    )
    received_times = [PICKUP_TIME + lag for lag in lags] + [
        None,
        PICKUP_TIME - timedelta(seconds=1),
    ]
    trips = make_trips_df(
        spark, *(make_trip(received_at=time) for time in received_times)
    )
    assert_rows_equal(deliveries.arrival_lags(trips), [("OP1", 100, 1, 1, 2, 720)])


def test_surges_include_demand_spikes_but_not_recurring_daily_peaks(spark):
    def make_requests(zone, day, hour, minute, count):
        request_time = datetime(2021, 5, day, hour, minute)
        return [make_trip(PULocationID=zone, request_datetime=request_time)] * count

    peak_slots = itertools.product(range(1, 11), range(0, 60, 10))
    daily_peak = [
        row for day, minute in peak_slots for row in make_requests(1, day, 8, minute, 9)
    ]
    midnight_spike = make_requests(1, 3, 23, 59, 6) + make_requests(1, 4, 0, 0, 12)
    spike_after_gap = make_requests(1, 4, 0, 20, 6)
    below_threshold = make_requests(1, 5, 3, 0, 3)
    null_zone_or_time = (
        make_requests(None, 3, 23, 59, 50) + [make_trip(request_datetime=None)] * 50
    )
    trips = make_trips_df(
        spark,
        *daily_peak,
        *midnight_spike,
        *spike_after_gap,
        *below_threshold,
        *null_zone_or_time
    )
    assert_rows_equal(
        demand.surges(trips),
        [
            (
                1,
                datetime(2021, 5, 3, 23, 50),
                datetime(2021, 5, 4, 0, 10),
                18,
                0.1 + 0.3,
            ),
            (1, datetime(2021, 5, 4, 0, 20), datetime(2021, 5, 4, 0, 30), 6, 0.3),
        ],
    )


def test_price_index_tracks_fares_but_not_route_mix(spark):
    def make_route_trips(month, destination, fare, count):
        pickup_time = datetime(2021, month, 9)
        trip = make_trip(
            pickup_datetime=pickup_time,
            DOLocationID=destination,
            base_passenger_fare=fare,
        )
        return [trip] * count

    baseline = make_route_trips(1, 2, 10.0, 9) + make_route_trips(1, 3, 50.0, 1)
    route_mix_shift = (
        make_route_trips(2, 2, 10.0, 1)
        + make_route_trips(2, 3, 50.0, 9)
        + make_route_trips(2, 4, 99.0, 5)
    )
    fare_increase = (
        make_route_trips(3, 2, 11.0, 2)
        + make_route_trips(3, 3, 55.0, 2)
        + make_route_trips(3, 3, 0.0, 1)
        + make_route_trips(3, 3, NAN, 1)
    )
    after_missing_month = make_route_trips(5, 2, 20.0, 1)
    trips = make_trips_df(
        spark, *baseline, *route_mix_shift, *fare_increase, *after_missing_month
    )
    expected = [
        ("OP1", date(2021, 2, 1), 2, 10, 100.0),
        ("OP1", date(2021, 3, 1), 2, 4, 110.0),
    ]
    assert_rows_equal(routes.price_index(trips), expected)


def test_normalize_boroughs_deduplicates_ids_and_standardizes_spelling(spark):
    rows = [
        (1, "North"),
        (1, "North"),
        (2, " NORTH "),
        (3, "South"),
        (3, "north"),
        (3, None),
    ]
    rows += [(4, " "), (None, "South"), (5, "south")]
    normalized = zones.normalize_boroughs(
        table(spark, "LocationID long, Borough string", rows)
    )
    assert_rows_equal(
        normalized, [(1, "North"), (2, "North"), (3, "North"), (5, "South")]
    )


def make_correction(
    correction_id: int, trip_id: int | None, issued_at: datetime | None, **overrides
) -> dict:
    metadata = {
        "correction_id": correction_id,
        "trip_id": trip_id,
        "issued_at": issued_at,
    }
    return metadata | {"change_kind": "amend"} | overrides


def test_corrections_add_and_remove_trips_from_daily_totals(spark, either_size):
    uncorrected_trip = make_trip(trip_id=5, pickup_datetime=datetime(2021, 2, 2))
    trips = [
        make_trip(trip_id=1),
        make_trip(trip_id=2),
        make_trip(trip_id=3),
        make_trip(trip_id=4, trip_time=None),
    ]
    corrections = [
        make_correction(1, 1, PICKUP_TIME, base_passenger_fare=25.0),
        make_correction(2, 2, PICKUP_TIME, change_kind="void"),
        make_correction(3, 3, PICKUP_TIME, trip_miles=0.0),
        make_correction(4, 4, None, trip_time=60),
        make_correction(5, 99, PICKUP_TIME, base_passenger_fare=1000.0),
    ]
    result = restatements.restate_days(
        make_trips_df(spark, *trips, uncorrected_trip),
        table(spark, CORRECTION_SCHEMA, corrections),
    )
    assert_rows_equal(result, [(date(2021, 1, 1), 4, 3, 2, 30.0, 35.0, 21.0, 14.0)])


def test_each_correction_is_superseded_by_next_for_same_trip(spark, either_size):
    issue_times = [
        None,
        None,
        *(PICKUP_TIME + timedelta(hours=n // 2) for n in range(98)),
    ]
    history = [
        make_correction(n, 1, issued_at) for n, issued_at in enumerate(issue_times)
    ]
    ignored = [
        make_correction(200, None, PICKUP_TIME),
        make_correction(201, 1, PICKUP_TIME, change_kind="review"),
    ]
    rows = [*history, *history[:10], *ignored, make_correction(300, 2, PICKUP_TIME)]
    random.Random(1).shuffle(rows)
    periods = restatements.periods_in_force(table(spark, CORRECTION_SCHEMA, rows))
    superseded = [(n, n + 1, issue_times[n + 1]) for n in range(99)]
    assert_rows_equal(
        periods.select("correction_id", "replaced_by", "replaced_at"),
        [*superseded, (99, None, None), (300, None, None)],
    )
