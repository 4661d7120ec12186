"""Test models against holdout data, direct solutions and degenerate training data."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.hostile import NAN
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    collect_rows,
    run_duckdb_sql,
    table,
    make_trip,
    make_trips_df,
)
from tripmill.models import (
    anomalies,
    clusters,
    forecasts,
    hourly_demand,
    predictions,
    tariffs,
)
from tripmill.models.linear import TripModel
from tripmill.sources.tables import SCHEMAS, load
from tripmill.trips import valid_trips

VALID_TRIP_FILTER = "trip_miles > 0 AND trip_time > 0 AND base_passenger_fare >= 0"
TRAINING_FILTER = f"{VALID_TRIP_FILTER} AND pickup_datetime < '2022-01-01'"
MPH_EXPR = "trip_miles / (trip_time / 3600)"


@pytest.fixture
def sample() -> str:
    return get_data_dir("sf0.01")


def query_scalar(data_dir: str, sql: str):
    return collect_rows(run_duckdb_sql(data_dir, sql))[0][0]


def test_duration_model_beats_constant_speed_baseline_on_holdout(spark, sample):
    pace_sql = f"SELECT sum(trip_time) / sum(trip_miles) FROM trips WHERE {TRAINING_FILTER} AND {MPH_EXPR} < 100"
    holdout_sql = f"FROM trips WHERE {VALID_TRIP_FILTER} AND {MPH_EXPR} < 100 AND pickup_datetime >= '2022-01-01'"
    result = predictions.trip_time_prediction(spark, sample).toPandas()
    assert len(result) == run_duckdb_sql(sample, holdout_sql).num_rows
    mae = (result.predicted_seconds - result.trip_time).abs().mean()
    assert (
        mae
        < 0.5
        * (result.trip_miles * query_scalar(sample, pace_sql) - result.trip_time)
        .abs()
        .mean()
    )


def test_match_model_beats_base_rate_on_holdout(spark, sample):
    base_rate_sql = f"""
        SELECT avg(coalesce(shared_match_flag = 'Y', false)::INT) FROM trips
        WHERE {TRAINING_FILTER} AND shared_request_flag = 'Y' AND isfinite(trip_miles)
    """
    result = predictions.shared_match_prediction(spark, sample).toPandas()
    brier_score = ((result.match_probability - result.was_matched) ** 2).mean()
    assert (
        brier_score
        < 0.85
        * ((query_scalar(sample, base_rate_sql) - result.was_matched) ** 2).mean()
    )


@pytest.mark.parametrize(
    "training",
    [
        pytest.param([], id="nothing"),
        pytest.param([make_trip()], id="one trip"),
        pytest.param(
            [make_trip(trip_miles=1.0, trip_time=1)] * 2, id="a label of zero"
        ),
        pytest.param(
            [make_trip(), make_trip(trip_time=900, shared_match_flag="Y")],
            id="equal features",
        ),
    ],
)
def test_predictions_stay_in_range_for_unseen_zones_with_degenerate_training_data(
    spark, training
):
    train_df = make_trips_df(spark, *training)
    unseen_df = make_trips_df(
        spark,
        make_trip(PULocationID=None, DOLocationID=-(10**15), trip_miles=5e-324),
        make_trip(trip_miles=1e300, pickup_datetime=datetime(2022, 1, 1, 23)),
    )
    durations = predictions.predict_durations(
        predictions.fit_durations(train_df), unseen_df
    )
    assert all(0 < row.predicted_seconds < math.inf for row in durations.collect())
    probabilities = predictions.predict_match_probability(
        predictions.fit_match_chance(train_df), unseen_df
    )
    assert all(0 <= row.match_probability <= 1 for row in probabilities.collect())


def test_predictions_have_no_target_leakage(spark, hostile_dir):
    train_df = valid_trips(load(spark, hostile_dir, "trips"), "pickup_datetime")
    same_features_df = make_trips_df(
        spark,
        make_trip(),
        make_trip(trip_time=1, shared_match_flag="Y", driver_pay=0.0),
    )
    with_durations = predictions.predict_durations(
        predictions.fit_durations(train_df), same_features_df
    )
    scored = predictions.predict_match_probability(
        predictions.fit_match_chance(train_df), with_durations
    )
    first, second = collect_rows(
        scored.select("predicted_seconds", "match_probability")
    )
    assert first == second


@pytest.mark.parametrize(
    "training", [[], [make_trip(), make_trip(trip_time=900, PULocationID=2)]]
)
def test_model_json_round_trip_preserves_predictions(spark, training):
    model = predictions.fit_durations(make_trips_df(spark, *training))
    loaded = TripModel.from_json(model.to_json())
    trips = make_trips_df(
        spark, make_trip(), make_trip(PULocationID=2), make_trip(PULocationID=None)
    )
    expected = collect_rows(predictions.predict_durations(model, trips))
    assert_rows_equal(predictions.predict_durations(loaded, trips), expected)


def test_tariffs_match_direct_least_squares_fit(spark, any_data):
    training_sql = f"""
        SELECT license_num, list([1, trip_miles, trip_time / 60, base_passenger_fare]) FROM trips
        WHERE trip_time > 0 AND base_passenger_fare > 0 AND isfinite(base_passenger_fare)
          AND {MPH_EXPR} > 0 AND {MPH_EXPR} < 100
        GROUP BY ALL HAVING count(*) >= 30
    """
    expected = []
    for operator, rows in collect_rows(run_duckdb_sql(any_data, training_sql)):
        predictors = np.array(rows)[:, :3]
        fares = np.array(rows)[:, 3]
        coefficients, (rss,), _, _ = np.linalg.lstsq(predictors, fares, rcond=None)
        expected.append(
            (operator, len(rows), *coefficients.tolist(), math.sqrt(rss / len(rows)))
        )
    assert_rows_equal(tariffs.fare_model_fit(spark, any_data), expected)


def test_tariff_is_null_for_collinear_predictors(spark):
    trips = [
        *(
            make_trip(license_num="one speed", trip_miles=n / 10, trip_time=37 * n)
            for n in range(1, 41)
        ),
        *(
            make_trip(license_num="one route", trip_miles=0.1, trip_time=60 + n)
            for n in range(40)
        ),
        *(make_trip(license_num="too few", trip_miles=n / 10) for n in range(1, 30)),
    ]
    expected = [
        (name, 40, None, None, None, None) for name in ("one speed", "one route")
    ]
    assert_rows_equal(tariffs.fit_tariffs(make_trips_df(spark, *trips)), expected)


def test_each_zone_is_assigned_to_nearest_centroid(spark, sample):
    pickup_hours_sql = f"""
        SELECT PULocationID, list(hour(pickup_datetime)) FROM trips
        WHERE {VALID_TRIP_FILTER} AND PULocationID IS NOT NULL AND pickup_datetime IS NOT NULL
        GROUP BY ALL HAVING count(*) >= 20 ORDER BY 1
    """
    zones, hours = zip(*collect_rows(run_duckdb_sql(sample, pickup_hours_sql)))
    profiles = np.array(
        [
            np.bincount(zone_hours, minlength=24) / len(zone_hours)
            for zone_hours in hours
        ]
    )
    result = (
        clusters.zone_demand_clusters(spark, sample)
        .toPandas()
        .sort_values("PULocationID")
    )
    assert list(zip(result.PULocationID, result.trip_count)) == list(
        zip(zones, map(len, hours))
    )
    assert set(result.cluster_id) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[result.cluster_id == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(
        result.distance, distances[np.arange(len(zones)), result.cluster_id]
    )
    assert np.allclose(result.distance, distances.min(axis=1))


@pytest.mark.parametrize("hours", [[], [3, 3], [3, 3, 4], [3] * 30 + [4, 5, 6]])
def test_cluster_count_is_limited_by_distinct_profiles(spark, hours):
    trips = [
        make_trip(PULocationID=zone, pickup_datetime=datetime(2021, 1, 1, hour))
        for zone, hour in enumerate(hours)
    ]
    result = clusters.cluster_zones(make_trips_df(spark, *trips), min_trips=1)
    expected = [(cluster, 0.0) for cluster in range(len(set(hours)))]
    assert_rows_equal(result.select("cluster_id", "distance").distinct(), expected)


def test_revenue_forecast_beats_naive_last_month_baseline(spark, sample):
    monthly_totals_sql = """
        SELECT product, date_trunc('month', report_month)::DATE AS month, sum(revenue)
        FROM monthly_revenue WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL ORDER BY month
    """
    actual = {
        (product, month): total
        for product, month, total in collect_rows(
            run_duckdb_sql(sample, monthly_totals_sql)
        )
    }
    last_observed = {
        product: total
        for (product, month), total in actual.items()
        if month.year < 2022
    }
    ratios = [
        (
            forecast / actual[product, month],
            last_observed[product] / actual[product, month],
        )
        for product, month, _, forecast in collect_rows(
            forecasts.revenue_forecast(spark, sample)
        )
        if actual.get((product, month), 0) > 0
    ]
    error, naive_error = np.median(np.abs(np.array(ratios) - 1), axis=0)
    assert len(ratios) > 150 and error < 0.5 * naive_error


def test_revenue_forecast_captures_trend_and_seasonality_without_lookahead(spark):
    def month_start(month_index: int) -> date:
        return date(2018 + month_index // 12, month_index % 12 + 1, 1)

    def seasonal_revenue(month_index: int) -> float:
        return 100 * 1.01**month_index * (2 if month_index % 12 == 1 else 1)

    rows = [
        ("steady", month_start(n), seasonal_revenue(n)) for n in range(48) if n != 20
    ]
    rows += [
        ("steady", month_start(36), seasonal_revenue(36)),
        ("steady", month_start(48), 1e9),
    ]
    rows += [("steady", month_start(20), NAN), ("steady", None, 1.0)]
    rows += [("losses", month_start(n), -5.0) for n in range(24)]
    rows += [("young", month_start(n), 5.0) for n in range(23)]
    rows += [(None, month_start(n), 5.0) for n in range(30)]
    history = table(spark, SCHEMAS["monthly_revenue"], rows)
    result = forecasts.forecast_revenue(history, month_start(48))
    expected = [
        ("steady", month_start(n), 47, seasonal_revenue(n)) for n in (48, 49, 50)
    ]
    assert_rows_equal(
        result, expected + [("losses", month_start(n), 24, 0.0) for n in (48, 49, 50)]
    )


def test_anomalies_are_rare_and_include_impossible_speeds(spark, sample):
    scores = anomalies.trip_anomaly_scores(spark, sample).toPandas()
    assert len(scores) == query_scalar(
        sample, f"SELECT count(*) FROM trips WHERE {VALID_TRIP_FILTER}"
    )
    is_impossible_speed = ~(scores.trip_miles / (scores.trip_time / 3600) < 200)
    assert is_impossible_speed.any() and scores.is_anomaly[is_impossible_speed].all()
    assert scores.is_anomaly.mean() < 0.03


def test_main_signal_identifies_anomalous_feature(spark, sample):
    overrides_by_signal = {
        "speed": {"trip_miles": 200.0},
        "fare": {"base_passenger_fare": 900.0},
        "pay": {"driver_pay": -7.0},
        "wait": {"request_datetime": datetime(2020, 12, 30)},
        "clock_mismatch": {"dropoff_datetime": datetime(2021, 1, 3)},
    }
    outliers = [
        make_trip(dispatch_note=signal, **overrides)
        for signal, overrides in overrides_by_signal.items()
    ]
    trips = make_trips_df(
        spark, *outliers, make_trip(), make_trip(driver_pay=None, request_datetime=None)
    )
    baselines = anomalies.fit_baselines(valid_trips(load(spark, sample, "trips")))
    flagged = anomalies.score_trips(trips, baselines).filter("is_anomaly")
    assert_rows_equal(
        flagged.select("dispatch_note", "main_signal"),
        zip(overrides_by_signal, overrides_by_signal),
    )


def test_anomaly_scores_are_never_null_nan_or_negative(spark, any_data):
    scores = anomalies.trip_anomaly_scores(spark, any_data)
    in_range = col("anomaly_score").between(0, math.inf)
    assert scores.filter(~in_range.eqNullSafe(True)).isEmpty()


def test_anomaly_score_increases_with_deviation(spark):
    trips = make_trips_df(
        spark, *(make_trip(driver_pay=pay) for pay in (1e20, 1e40, 1e300, NAN))
    )
    scored = anomalies.score_trips(
        trips, anomalies.fit_baselines(make_trips_df(spark, make_trip()))
    )
    scores = [row.anomaly_score for row in scored.orderBy("driver_pay").collect()]
    assert 100 < scores[0] < scores[1] < scores[2] < scores[3]


def test_models_learn_per_zone_effects_and_duration_scales_with_distance(spark):
    slow = make_trip(PULocationID=999, trip_time=2400, shared_match_flag="Y")
    train_df = make_trips_df(spark, *[make_trip(PULocationID=78), slow] * 50)
    long_trips = [
        make_trip(trip_id=n, PULocationID=78, trip_miles=500.0 * n) for n in (3, 6)
    ]
    test_df = make_trips_df(
        spark, make_trip(PULocationID=78), slow | {"trip_id": 2}, *long_trips
    )
    with_durations = predictions.predict_durations(
        predictions.fit_durations(train_df), test_df
    )
    scored = predictions.predict_match_probability(
        predictions.fit_match_chance(train_df), with_durations
    )
    fast, slow, long, longer = scored.orderBy("trip_id").collect()
    assert slow.predicted_seconds > 3 * fast.predicted_seconds
    assert fast.match_probability < 0.2 and slow.match_probability > 0.8
    assert longer.predicted_seconds == pytest.approx(2 * long.predicted_seconds)


def test_demand_forecast_beats_constant_rate_baseline(spark, sample):
    history_sql = f"""
        FROM trips WHERE {VALID_TRIP_FILTER} AND PULocationID IS NOT NULL AND pickup_datetime < '2022-02-15'
    """
    num_days = query_scalar(
        sample, f"SELECT count(DISTINCT pickup_datetime::DATE) {history_sql}"
    )
    result = hourly_demand.zone_demand_forecast(spark, sample).toPandas()
    assert len(result) == 336 * query_scalar(
        sample, f"SELECT count(DISTINCT PULocationID) {history_sql}"
    )

    def poisson_loss(forecast):
        return (
            forecast - result.actual_trips * np.log(forecast)
        ).sum() / result.actual_trips.sum()

    assert (
        poisson_loss(result.forecast_trips)
        < poisson_loss(result.history_trips / (24 * num_days)) - 0.2
    )


def test_demand_forecast_reports_actuals_without_training_on_them(spark):
    start = date(2021, 1, 5)
    future_trip = make_trip(pickup_datetime=datetime(2021, 1, 6, 23, 59))
    history_only, with_future, future_only = (
        sorted(
            hourly_demand.forecast_demand(
                make_trips_df(spark, *trips), start, days=2
            ).collect()
        )
        for trips in (
            [make_trip()],
            [make_trip(), future_trip, future_trip, future_trip | {"PULocationID": 2}],
            [future_trip],
        )
    )
    assert [row.forecast_trips for row in history_only] == [
        row.forecast_trips for row in with_future
    ]
    assert all(
        0 < row.forecast_trips < 1 and row.history_trips == 1 for row in with_future
    )
    assert [row.actual_trips for row in with_future] == [0] * 47 + [
        2
    ] and not future_only
