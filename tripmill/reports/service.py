"""Service quality reports: wait and speed percentiles, and missed shared-ride matches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, percentile_approx

from tripmill.catalog import query
from tripmill.operators.joins import lookup_join
from tripmill.operators.quantiles import histogram_quantiles
from tripmill.operators.sizing import materialize
from tripmill.operators.sweeps import sum_within_radius
from tripmill.sources.tables import load, load_tables
from tripmill.trips import (
    is_shared_request,
    valid_trips,
    was_matched,
    filter_plausible_speeds,
    filter_plausible_waits,
    with_zones,
)


def wait_percentiles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute exact p50, p90 and p99 wait times per borough.

    Plausible waits are whole seconds under two hours, so each histogram has at most 7,200 bins.
    """
    grouped_waits = filter_plausible_waits(valid_trips(trips)).groupBy(
        "PULocationID", "wait_seconds"
    )
    histogram_df = (
        with_zones(grouped_waits.count(), zones)
        .groupBy("Borough", "wait_seconds")
        .agg(F.sum("count").alias("count"))
    )
    percentiles = {f"p{p}_seconds": p for p in (50, 90, 99)}
    return histogram_quantiles(
        histogram_df, ["Borough"], "wait_seconds", percentiles, "trip_count"
    )


def speed_percentiles(trips: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate p10, p50 and p90 speeds per pickup zone using mergeable quantile sketches."""
    percentiles = (10, 50, 90)
    approx_speeds = percentile_approx(
        "speed_mph", [p / 100 for p in percentiles], round(1 / rank_error)
    )
    percentile_cols = (
        col("speeds")[i].alias(f"p{p}_mph") for i, p in enumerate(percentiles)
    )
    return (
        filter_plausible_speeds(valid_trips(trips))
        .groupBy("PULocationID")
        .agg(count("*").alias("trip_count"), approx_speeds.alias("speeds"))
        .select("PULocationID", "trip_count", *percentile_cols)
    )


def preview_waits(
    trips: DataFrame, zones: DataFrame, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Estimate the mean wait time per borough from a seeded random sample."""
    return (
        with_zones(filter_plausible_waits(valid_trips(trips)), zones)
        .select("Borough", "wait_seconds")
        .sample(fraction, seed)
        .groupBy("Borough")
        .agg(
            count("*").alias("sample_rows"),
            (avg("wait_seconds") / 60).alias("est_wait_minutes"),
        )
    )


def missed_matches(
    trips: DataFrame, radius: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Count unmatched shared-ride requests per zone and their candidate partners within `radius`.

    A request's partners are all requests within `radius`, minus those from the same trip. Both
    counts use running totals, so n nearby requests need n rows rather than n * n pairs.
    """
    unmatched = col("unmatched")
    timestamp_counts_df = (
        _count_requests_with_self_matches(trips, radius)
        .groupBy("PULocationID", "request_datetime")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum(unmatched).alias("unmatched"),
            F.sum(unmatched * col("own")).alias("own_pairs"),
            # If several trips share a timestamp, `near` exceeds every trip's `own` count.
            F.max("own").alias("own"),
        )
    )
    return (
        sum_within_radius(
            timestamp_counts_df,
            ["PULocationID"],
            "request_datetime",
            "requests",
            radius,
            "near",
        )
        .groupBy("PULocationID")
        .agg(
            F.sum(unmatched).alias("unmatched_requests"),
            F.sum(unmatched * (col("near") > col("own")).cast("int")).alias(
                "with_partner"
            ),
            F.sum(unmatched * col("near") - col("own_pairs")).alias("partner_pairs"),
        )
        .filter(col("unmatched_requests") > 0)
    )


def _count_requests_with_self_matches(trips: DataFrame, radius: timedelta) -> DataFrame:
    """Count requests per zone, trip and timestamp, and same-trip requests within `radius` (`own`).

    Nearly every trip has a single timestamp, in which case `own` is just its row count.
    """
    trip_keys = ["PULocationID", "trip_id"]
    ts_col = "request_datetime"
    requests_df = valid_trips(trips, "PULocationID", ts_col).filter(is_shared_request())
    count_exprs = [
        count("*").alias("requests"),
        count_if(~was_matched()).alias("unmatched"),
    ]
    has_single_ts = (F.min(ts_col) == F.max(ts_col)).alias("one_instant")
    trip_counts_df = materialize(
        requests_df.groupBy(*trip_keys).agg(
            F.min(ts_col).alias(ts_col), *count_exprs, has_single_ts
        )
    )
    single_ts_df = (
        trip_counts_df.filter("one_instant")
        .drop("one_instant")
        .withColumn("own", col("requests"))
    )
    multi_ts_keys_df = trip_counts_df.filter(~col("one_instant")).select(*trip_keys)
    multi_ts_df = lookup_join(requests_df, multi_ts_keys_df, trip_keys, "left_semi")
    multi_ts_counts_df = multi_ts_df.groupBy(*trip_keys, ts_col).agg(*count_exprs)
    return single_ts_df.unionByName(
        sum_within_radius(
            multi_ts_counts_df, trip_keys, ts_col, "requests", radius, "own"
        )
    )


@query
def wait_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 90th and 99th percentile wait times per borough."""
    return wait_percentiles(*load_tables(spark, data_dir, "trips", "zones"))


@query
def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile speeds per pickup zone."""
    return speed_percentiles(load(spark, data_dir, "trips"))


@query
def sampled_wait_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the wait time KPI from a 10% sample."""
    return preview_waits(*load_tables(spark, data_dir, "trips", "zones"))


@query
def missed_shared_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched shared-ride requests that had a candidate partner in their zone."""
    return missed_matches(load(spark, data_dir, "trips"))
