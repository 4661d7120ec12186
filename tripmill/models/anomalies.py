"""Anomaly scores for trips that pass rule-based validation but are statistical outliers.

Trips of similar duration form a peer group. Each signal's median and spread are estimated per group
from quantiles, which are robust to outliers. A trip's score is the largest absolute robust z-score
across its signals.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    first,
    floor,
    greatest,
    lit,
    log2,
    nanvl,
    rint,
    when,
)

from tripmill.catalog import query
from tripmill.functions.numbers import clamp, is_finite
from tripmill.functions.times import minutes_between
from tripmill.operators.joins import lookup_join
from tripmill.operators.quantiles import histogram_quantiles
from tripmill.sources.tables import load
from tripmill.trips import speed_mph, valid_trips, wait_minutes

ANOMALY_SCORE_THRESHOLD = 5.0

# The 10th and 90th percentile of a normal distribution are this many standard deviations apart.
INTERDECILE_RANGE_SIGMAS = 2.563
# Prevents small deviations from getting extreme scores when a signal is nearly constant in a group.
MIN_SPREAD = 0.25
# Resolution of the baselines on the asinh scale, about one percent of the raw value.
HISTOGRAM_BIN_WIDTH = 0.01


def signal_columns() -> dict[str, Column]:
    """Return the signals used for scoring. `asinh` is a log-like transform that allows values <= 0."""
    elapsed_minutes = minutes_between("pickup_datetime", "dropoff_datetime")
    raw_signals = {
        "speed": speed_mph(),
        "fare": col("base_passenger_fare"),
        "pay": col("driver_pay"),
        "wait": wait_minutes(),
        "clock_mismatch": elapsed_minutes - col("trip_time") / 60,
    }
    return {name: asinh(value) for name, value in raw_signals.items()}


def peer_group() -> Column:
    """Bucket trips by log2 duration, with open-ended buckets below about 4 and above 34 minutes."""
    return clamp(floor(log2("trip_time")), 7, 11).alias("peer_group")


def fit_baselines(trips: DataFrame) -> DataFrame:
    """Return one row per peer group, with a `<signal>_median` and `<signal>_spread` per signal.

    Values are rounded to the nearest histogram bin. `asinh` limits their range, which bounds the
    number of bins.
    """
    signals = signal_columns()
    keys = ["peer_group", "signal"]
    histogram = (
        trips.select(
            peer_group(), *(value.alias(name) for name, value in signals.items())
        )
        .unpivot("peer_group", list(signals), "signal", "value")
        .filter(is_finite("value"))
        .groupBy(
            *keys, rint(col("value") / HISTOGRAM_BIN_WIDTH).cast("int").alias("steps")
        )
        .count()
        .withColumn("value", col("steps") * HISTOGRAM_BIN_WIDTH)
    )
    percentiles = {"low": 10, "mid": 50, "high": 90}
    deciles = histogram_quantiles(histogram, keys, "value", percentiles, "peers")
    spread = greatest(
        (col("high") - col("low")) / INTERDECILE_RANGE_SIGMAS, lit(MIN_SPREAD)
    )
    by_signal = deciles.groupBy("peer_group").pivot("signal", list(signals))
    return by_signal.agg(first("mid").alias("median"), first(spread).alias("spread"))


def score_trips(trips: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add `anomaly_score`, the top-scoring signal (`main_signal`) and `is_anomaly` to valid trips.

    A null signal scores zero, and a NaN or infinite signal scores infinity.
    """

    def compute_z_score(name: str, value: Column) -> Column:
        z_score = F.abs(value - col(f"{name}_median")) / col(f"{name}_spread")
        return nanvl(coalesce(z_score, lit(0.0)), lit(float("inf")))

    signals = signal_columns()
    z_scores = {
        f"_{name}": compute_z_score(name, value) for name, value in signals.items()
    }
    score = greatest(*z_scores)
    main_signal = coalesce(*(when(col(f"_{name}") == score, name) for name in signals))
    return (
        lookup_join(trips.select("*", peer_group()), baselines, ["peer_group"])
        .withColumns(z_scores)
        .select(
            *trips.columns,
            score.alias("anomaly_score"),
            main_signal.alias("main_signal"),
            (score > ANOMALY_SCORE_THRESHOLD).alias("is_anomaly"),
        )
    )


@query
def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trip's anomaly score and the signal that drives it."""
    trips = valid_trips(load(spark, data_dir, "trips"))
    measure_columns = ["trip_miles", "trip_time", "base_passenger_fare", "driver_pay"]
    return score_trips(trips, fit_baselines(trips)).select(
        "trip_id", *measure_columns, "anomaly_score", "main_signal", "is_anomaly"
    )
