"""Test trip validation and the five KPIs against hand-computed results."""

import logging
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.hostile import NAN
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    collect_rows,
    settings,
    table,
    make_trip,
    make_trips_df,
)
from tripmill.plans.builtin import trip_kpis
from tripmill.plans.transforms import JobContext
from tripmill.reports import fleets, kpis
from tripmill.reports.quality import check_error_rate
from tripmill.trips import TRIP_RULES, enrich

SCHEMA = """
    trip_id long, request_datetime string, pickup_datetime string, PULocationID long,
    trip_miles double, trip_time long, base_passenger_fare double, driver_pay double,
    shared_request_flag string, shared_match_flag string
"""
TRIPS = [
    (1, "2021-01-01 08:00:00", "2021-01-01 08:05:00", 1, 2, 600, 10, 7, "Y", "Y"),
    # A zero wait time is included.
    (2, "2021-01-01 09:00:00", "2021-01-01 09:00:00", 1, 5, 900, 20, 15, "Y", "N"),
    # A 120-minute wait and a speed of 100 mph are excluded as outliers.
    (3, "2021-01-01 10:00:00", "2021-01-01 12:00:00", 2, 100, 3600, 30, 18, "Y", None),
    # The day's only trip has a zero fare and is matched without a shared ride request.
    (4, "2021-01-01 23:58:00", "2021-01-02 00:02:00", 3, 3, 1800, 0, 5, "N", "Y"),
    # A negative wait time, an unknown zone and a lowercase flag.
    (5, "2021-01-03 08:10:00", "2021-01-03 08:00:00", 99, 1, 360, 8, None, "y", "Y"),
    # A wait of 59.2 seconds counts as one minute.
    (
        6,
        "2021-01-03 09:00:00.9",
        "2021-01-03 09:01:00.1",
        None,
        4,
        720,
        8,
        12,
        "Y",
        "Y",
    ),
    (7, "not a time", "2021-01-03 10:00:00", 3, 6, 1800, 16, 8, None, None),
    (8, None, None, 1, 0, 600, 10, 7, "Y", "Y"),
    (9, None, None, 1, 2, 0, 10, 7, "Y", "Y"),
    (10, None, None, 1, 2, 600, -1, 7, "Y", "Y"),
    (11, None, None, 1, None, 600, 10, 7, "Y", "Y"),
    (12, None, None, 1, None, 600, -2, 7, "Y", "Y"),
]
ZONE_SCHEMA = "LocationID int, Borough string, Zone string"
ZONES = [
    (1, "North", "Dock"),
    (2, "North", "Mill"),
    (3, "East", "Park"),
    (4, "West", "Hill"),
]
EXPECTED = {
    "total_trips_by_zone": [
        ("North", "Dock", 2),
        ("East", "Park", 2),
        (None, None, 2),
        ("North", "Mill", 1),
    ],
    "avg_wait_time": [("North", 2.5, 2), ("East", 4.0, 1), (None, 1.0, 1)],
    "driver_pay_vs_fare": [
        (date(2021, 1, 1), 40.0, 60.0, 3, 66.67),
        (date(2021, 1, 2), 5.0, 0.0, 1, None),
        (date(2021, 1, 3), 20.0, 32.0, 3, 62.5),
    ],
    "avg_trip_speed": [("North", 16.0, 2), ("East", 9.0, 2), (None, 15.0, 2)],
    "shared_ride_match_rate": [("North", 3, 1, 33.33), (None, 1, 1, 100.0)],
}


@pytest.fixture
def zones(spark):
    return table(spark, ZONE_SCHEMA, ZONES)


@pytest.mark.parametrize(
    ("time_type", "ansi"),
    [("timestamp_ntz", "true"), ("timestamp", "false"), ("string", "true")],
)
def test_kpis_match_expected_values(spark, zones, time_type, ansi):
    time_casts = {
        c: col(c).try_cast(time_type) for c in ("request_datetime", "pickup_datetime")
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        trips = table(spark, SCHEMA, TRIPS).withColumns(time_casts)
        output = trip_kpis(trips, JobContext({"dimension": zones}))
        assert output.kpi_tables.keys() == EXPECTED.keys()
        for name, rows in EXPECTED.items():
            assert_rows_equal(output.kpi_tables[name], rows)


def test_each_trip_has_exactly_one_validation_status(spark):
    trips = table(spark, SCHEMA, TRIPS)

    def collect_ids(df):
        return sorted(row[0] for row in collect_rows(df))

    assert collect_ids(TRIP_RULES.valid(trips)) == [1, 2, 3, 4, 5, 6, 7]
    assert collect_ids(TRIP_RULES.invalid(trips)) == [8, 9, 10, 12]
    assert collect_ids(TRIP_RULES.unclassified(trips)) == [11]
    assert collect_ids(TRIP_RULES.not_valid(trips)) == [8, 9, 10, 11, 12]


def test_rejects_non_numeric_measure_columns(spark):
    trips = make_trips_df(spark, make_trip()).withColumn("trip_miles", lit("0.5"))
    with pytest.raises(TypeError, match="trip_miles must be numeric"):
        TRIP_RULES.valid(trips)


@pytest.mark.parametrize(
    ("total", "invalid", "alert"),
    [(0, 0, False), (100, 1, False), (700, 7, False), (100, 2, True)],
)
def test_alerts_only_when_error_rate_exceeds_one_percent(
    spark, caplog, total, invalid, alert
):
    trips = make_trips_df(
        spark, *[make_trip(trip_time=0)] * invalid, *[make_trip()] * (total - invalid)
    )
    with caplog.at_level(logging.INFO, "tripmill"):
        row = check_error_rate(trips).first()
    assert (row.total_rows, row.invalid_rows, row.alert) == (total, invalid, alert)
    assert f"{invalid} of {total} rows are invalid" in caplog.text
    assert any(record.levelname == "WARNING" for record in caplog.records) == alert


def test_nan_distance_is_valid_but_excluded_from_speed_kpi(spark, zones):
    zone_aggregates = kpis.aggregate_trips_by_zone(
        make_trips_df(spark, make_trip(), make_trip(trip_miles=NAN)), zones
    )
    assert collect_rows(kpis.wait_kpi(zone_aggregates)) == [("North", 5.0, 2)]
    assert collect_rows(kpis.speed_kpi(zone_aggregates)) == [("North", 12.0, 1)]


def test_duplicate_zone_key_doubles_kpi_totals_but_not_validated_row_count(
    spark, caplog
):
    zones_with_duplicate = table(spark, ZONE_SCHEMA, ZONES + ZONES[:1])
    with caplog.at_level(logging.INFO, "tripmill"):
        output = trip_kpis(
            make_trips_df(spark, make_trip()),
            JobContext({"dimension": zones_with_duplicate}),
        )
    assert "0 of 1 rows are invalid" in caplog.text
    assert collect_rows(output.result) == [("North", "Dock", 2)]
    assert collect_rows(output.kpi_tables["driver_pay_vs_fare"]) == [
        (date(2021, 1, 1), 14, 20, 2, 70)
    ]


def test_missing_zone_lookup_skips_enrichment_with_warning(spark, caplog):
    trips = make_trips_df(spark, make_trip(), make_trip(trip_time=0))
    enriched = enrich(trips, None)
    assert enriched.count() == 1 and "Borough" not in enriched.columns
    assert "No zone lookup" in caplog.text

    trips_with_zones = trips.withColumns({"Borough": lit("Own"), "Zone": lit("Names")})
    assert collect_rows(trip_kpis(trips_with_zones, JobContext()).result) == [
        ("Own", "Names", 1)
    ]
    with pytest.raises(ValueError, match="dimension"):
        trip_kpis(trips, JobContext())


def test_ordered_reports_return_sorted_rows(spark):
    data_dir = get_data_dir("sf0.01")
    for query in (kpis.total_trips_by_zone, fleets.bases_by_trips):
        counts = [row[-1] for row in collect_rows(query(spark, data_dir))]
        assert counts == sorted(counts, reverse=True)
    first_date, *dates = [
        row[0] for row in collect_rows(kpis.driver_pay_vs_fare(spark, data_dir))
    ]
    assert first_date is None and dates == sorted(dates)


def test_wait_across_dst_transition_uses_wall_clock_time(spark, zones):
    dst_trip = make_trip(
        request_datetime=datetime(2021, 3, 14, 1, 55),
        pickup_datetime=datetime(2021, 3, 14, 3, 5),
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        zone_aggregates = kpis.aggregate_trips_by_zone(
            make_trips_df(spark, dst_trip), zones
        )
        assert collect_rows(kpis.wait_kpi(zone_aggregates)) == [("North", 70.0, 1)]
