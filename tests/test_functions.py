"""Test column expression edge cases with ANSI mode on and off, in a time zone that observes DST."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tests.hostile import INF, NAN
from tests.support import assert_rows_equal, collect_rows, settings, table
from tripmill.functions import numbers, times


@pytest.fixture(params=["true", "false"], autouse=True)
def any_session(request, spark):
    conf = {
        "spark.sql.ansi.enabled": request.param,
        "spark.sql.session.timeZone": "US/Eastern",
    }
    with settings(spark, conf):
        yield


def test_seconds_between_truncates_to_whole_seconds_before_subtracting(spark):
    cases = {
        ("2021-01-03 09:00:00.9", "2021-01-03 09:01:00.1"): 60,
        ("2021-01-03 09:00:00.1", "2021-01-03 09:00:00.9"): 0,
        ("2021-01-03 09:10:00", "2021-01-03 09:00:00"): -600,
        ("1969-12-31 23:59:59.5", "1970-01-01 00:00:00.5"): 1,
        ("2021-03-14 01:30:00", "2021-03-14 02:30:00"): 3600,
        ("2021-11-07 00:30:00", "2021-11-07 02:30:00"): 7200,
    }
    intervals = [tuple(map(datetime.fromisoformat, case)) for case in cases]
    intervals = table(spark, "a timestamp_ntz, b timestamp_ntz", intervals)
    assert collect_rows(intervals.select(times.seconds_between("a", "b"))) == [
        (s,) for s in cases.values()
    ]


def test_timestamp_in_dst_gap_round_trips(spark):
    df = table(
        spark, "t timestamp_ntz", [(datetime(2021, 3, 14, 2, 30, 5, 999),), (None,)]
    )
    result = df.select(
        times.epoch_to_timestamp_ntz(times.epoch_seconds("t")), times.month_start("t")
    )
    assert collect_rows(result) == [
        (datetime(2021, 3, 14, 2, 30, 5), date(2021, 3, 1)),
        (None, None),
    ]


def test_rounded_percent_divides_first_and_rounds_half_away_from_zero(spark):
    cases = {
        (23, 160): 14.37,
        (1, 800): 0.13,
        (-1, 800): -0.13,
        (1, 0): None,
        (None, 1): None,
    }
    df = table(spark, "part long, whole long", cases)
    result = df.select(numbers.rounded_percent("part", "whole"))
    assert collect_rows(result) == [(percent,) for percent in cases.values()]


def test_per_hour_returns_null_for_zero_duration(spark):
    df = table(spark, "miles double, seconds long", [(2.0, 600), (2.0, 0)])
    assert collect_rows(df.select(numbers.per_hour("miles", col("seconds")))) == [
        (12.0,),
        (None,),
    ]


def test_is_finite_and_clamp_handle_nan_infinity_and_null(spark):
    df = table(spark, "x double", [(0.5,), (NAN,), (INF,), (-INF,), (None,)])
    assert_rows_equal(
        df.select(numbers.is_finite("x"), numbers.clamp(col("x"), 0.0, 1.0)),
        [(True, 0.5), (False, 1.0), (False, 1.0), (False, 0.0), (None, None)],
    )
