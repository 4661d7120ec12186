"""Test that sketch and sample estimates stay within their documented error bounds."""

import math

from tests.support import collect_rows, run_duckdb_sql
from tripmill.jobs.incremental import approx_distinct_trips
from tripmill.reports.service import approx_speed_percentiles, sampled_wait_preview

VALID_TRIP_FILTER = "trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0"


def collect_by_key(result) -> dict:
    return {key: values for key, *values in collect_rows(result)}


def test_speed_percentiles_are_within_one_percent_rank_error(spark, any_data):
    speeds_sql = f"""
        SELECT PULocationID, list(mph ORDER BY mph)
        FROM (SELECT *, trip_miles / (trip_time / 3600) AS mph FROM trips WHERE {VALID_TRIP_FILTER})
        WHERE mph > 0 AND mph < 100 GROUP BY ALL
    """
    exact = collect_by_key(run_duckdb_sql(any_data, speeds_sql))
    estimated = collect_by_key(approx_speed_percentiles(spark, any_data))
    assert estimated.keys() == exact.keys()
    for zone, (count, *estimates) in estimated.items():
        (speeds,) = exact[zone]
        assert count == len(speeds) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count), count)
            assert speeds[min_rank - 1] <= estimate <= speeds[max_rank - 1]


def test_distinct_counts_are_within_five_percent(spark, any_data):
    counts_sql = """
        SELECT coalesce(month, 'all'), count(*), count(DISTINCT trip_id),
               count(DISTINCT PULocationID || '>' || DOLocationID)
        FROM (SELECT *, strftime(pickup_datetime, '%Y-%m') AS month
              FROM (FROM trips UNION ALL BY NAME FROM later_trips))
        WHERE month IS NOT NULL GROUP BY ROLLUP (month)
    """
    exact = collect_by_key(run_duckdb_sql(any_data, counts_sql))
    estimated = collect_by_key(approx_distinct_trips(spark, any_data))
    assert estimated.keys() == exact.keys()
    for period, (row_count, *estimates) in estimated.items():
        assert row_count == exact[period][0]
        for estimate, count in zip(estimates, exact[period][1:]):
            assert abs(estimate - count) <= max(2, 0.05 * count)


def test_wait_preview_is_within_sampling_error(spark, any_data):
    waits_sql = f"""
        SELECT Borough, count(*), avg(wait), stddev_pop(wait)
        FROM (SELECT *, date_sub('second', date_trunc('second', request_datetime),
                                 date_trunc('second', pickup_datetime)) / 60 AS wait
              FROM trips LEFT JOIN zones ON PULocationID = LocationID WHERE {VALID_TRIP_FILTER})
        WHERE wait >= 0 AND wait < 120 GROUP BY ALL
    """
    exact = collect_by_key(run_duckdb_sql(any_data, waits_sql))
    preview = collect_by_key(sampled_wait_preview(spark, any_data))
    assert preview.keys() <= exact.keys()
    for borough, (count, mean, stddev) in exact.items():
        sample_size, estimate = preview.get(borough, (0, None))
        assert abs(sample_size - count / 10) <= 5 + 1.5 * count**0.5
        assert (
            sample_size < 100 or abs(estimate - mean) <= 6 * stddev / sample_size**0.5
        )
