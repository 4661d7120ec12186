"""Predict trip duration and shared-ride match probability from features known at trip start."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, greatest, lit, log

from tripmill.catalog import query
from tripmill.functions.numbers import clamp, is_finite
from tripmill.models.linear import (
    CURVE_MILES_RANGE,
    TripModel,
    fit,
    get_count_and_mean_label,
    aggregate_training_data,
)
from tripmill.sources.tables import load
from tripmill.storage import scratch_scope
from tripmill.trips import (
    MAX_SPEED_MPH,
    is_shared_request,
    speed_mph,
    valid_trips,
    was_matched,
)

# The named queries train on trips before this date and are evaluated on the rest.
TRAIN_CUTOFF_DATE = "2022-01-01"

# Fallback when there is no training data: 15 miles per hour.
DEFAULT_SECONDS_PER_MILE = 240

# Ridge penalty, as a pseudo-count of trips. It shrinks rare zones towards the mean.
PRIOR_TRIPS = 2.0

# Bounds on log duration that keep exp() safely within the range of a double.
LOG_SECONDS_RANGE = (-700.0, 700.0)


def split_train_test(trips: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split trips by pickup time into a training set (before `cutoff`) and a test set."""
    timestamp_type = trips.schema["pickup_datetime"].dataType
    is_before_cutoff = col("pickup_datetime") < lit(cutoff).cast(timestamp_type)
    return trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)


@scratch_scope()
def fit_durations(trips: DataFrame) -> TripModel:
    """Fit a ridge regression on log seconds per mile, so zone and hour effects multiply."""
    # Apply a minimum distance: very short trips have a noisy pace that would dominate the fit.
    log_pace = log("trip_time") - log(greatest("trip_miles", lit(CURVE_MILES_RANGE[0])))
    training_df = aggregate_training_data(
        trips.filter(is_finite("trip_miles")), log_pace
    )
    trip_count, _ = get_count_and_mean_label(training_df)
    if not trip_count:
        return TripModel(math.log(DEFAULT_SECONDS_PER_MILE))
    ridge = LinearRegression(
        weightCol="weight",
        solver="normal",
        regParam=PRIOR_TRIPS / trip_count,
        standardization=False,
    )
    return fit(training_df, ridge)


def predict_durations(model: TripModel, trips: DataFrame) -> DataFrame:
    """Add `predicted_seconds`: predicted pace times distance, always positive and finite."""
    log_seconds = clamp(col("_log_pace") + log("trip_miles"), *LOG_SECONDS_RANGE)
    scored = model.with_score(trips, "_log_pace")
    return scored.withColumn("predicted_seconds", exp(log_seconds)).drop("_log_pace")


@scratch_scope()
def fit_match_chance(requests: DataFrame) -> TripModel:
    """Fit a logistic regression for the log-odds that a shared-ride request is matched."""
    training_df = aggregate_training_data(
        requests, was_matched().cast("int"), was_matched()
    )
    request_count, match_rate = get_count_and_mean_label(training_df)
    if not request_count or match_rate in (0, 1):
        # With at most one class present, Laplace smoothing keeps the log-odds finite.
        match_count = request_count if match_rate else 0
        return TripModel(
            math.log((match_count + 1) / (request_count - match_count + 1))
        )
    logistic = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_TRIPS / request_count,
        standardization=False,
        tol=1e-4,
    )
    return fit(training_df, logistic)


def predict_match_probability(model: TripModel, requests: DataFrame) -> DataFrame:
    """Add the predicted `match_probability` to each request."""
    probability = 1 / (1 + exp(-col("_log_odds")))
    scored = model.with_score(requests, "_log_odds")
    return scored.withColumn("match_probability", probability).drop("_log_odds")


@query
def trip_time_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual durations for held-out trips."""
    trips = valid_trips(load(spark, data_dir, "trips")).filter(
        speed_mph() < MAX_SPEED_MPH
    )
    train_df, test_df = split_train_test(trips, TRAIN_CUTOFF_DATE)
    predictions = predict_durations(fit_durations(train_df), test_df)
    return predictions.select("trip_id", "trip_miles", "trip_time", "predicted_seconds")


@query
def shared_match_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted match probability and actual outcome for held-out requests."""
    trips = valid_trips(load(spark, data_dir, "trips"))
    requests = trips.filter(is_shared_request() & is_finite("trip_miles"))
    train_df, test_df = split_train_test(requests, TRAIN_CUTOFF_DATE)
    predictions = predict_match_probability(fit_match_chance(train_df), test_df)
    return predictions.select(
        "trip_id", was_matched().alias("was_matched"), "match_probability"
    )
