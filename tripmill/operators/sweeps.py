"""Sweep-line operators that count time overlaps with running totals instead of self-joins.

A running total over a whole key would put that key in one task. Instead, time is split into buckets
that are summed independently, with a single offset carried from one bucket to the next. Hot minutes
use one-second buckets, which contain at most a million distinct timestamps.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    stack,
    struct,
    to_date,
    when,
)

from tripmill.functions.times import SECONDS_PER_MINUTE, epoch_seconds, period_index
from tripmill.operators.joins import lookup_join
from tripmill.operators.sizing import materialize
from tripmill.operators.skew import find_hot_keys, with_salt_bucket_count


def sum_within_radius(
    points_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    weight_col: str,
    radius: timedelta,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the total weight of points with the same keys at most `radius` away in time.

    The sum includes the point itself. Timestamps must be non-null, and there should be one row per
    key and timestamp. Each point adds its weight `radius` before its timestamp and subtracts it just
    over `radius` after, so the cost is three rows per point regardless of density.
    """
    timestamp = col(time_col)
    weight = col(weight_col)

    def make_event(event_time: Column, delta: Column, point: Column) -> Column:
        return struct(
            event_time.alias("_at"), delta.alias("_change"), point.alias("_point")
        )

    payload = struct(*(column for column in points_df.columns if column not in keys))
    point_events = array(
        make_event(timestamp - lit(radius), weight, lit(None)),
        make_event(timestamp, lit(0), payload),
        make_event(timestamp + lit(radius + timedelta.resolution), -weight, lit(None)),
    )
    events_df = materialize(points_df).select(*keys, inline(point_events))
    point_totals_df = _with_running_total(events_df, keys).filter(
        col("_point").isNotNull()
    )
    return point_totals_df.select(*keys, "_point.*", col("_total").alias(output_col))


def daily_peak_overlap(
    intervals_df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Compute the peak number of concurrent intervals per key and `day`, measured at interval starts.

    The result has the count as `peak` and its earliest timestamp as `peak_at`. Intervals include
    their start, exclude their end and may span any number of days. Those that don't end after they
    start are ignored. Only the minutes that could contain a peak are sorted.
    """
    endpoints = stack(lit(2), start_col, lit(1), end_col, lit(-1)).alias(
        "_at", "_change"
    )
    events_df = intervals_df.filter(col(end_col) > col(start_col)).select(
        *keys, endpoints
    )
    events_df = events_df.withColumn("_minute", period_index("_at", SECONDS_PER_MINUTE))
    candidate_minutes_df = _find_peak_candidate_minutes(events_df, keys)
    events_df = lookup_join(
        events_df, candidate_minutes_df, [*keys, "_minute"], "inner", null_safe=True
    )
    group_keys = ["_minute", "_open", *keys]
    net_changes_df = events_df.groupBy(*group_keys, "_at").agg(
        F.sum("_change").alias("_change"), (F.max("_change") > 0).alias("_has_start")
    )
    earliest_peak_time = F.min(struct(-col("peak"), "_at"))["_at"]
    return (
        _with_running_total(materialize(net_changes_df), group_keys)
        .filter("_has_start")
        .withColumn("peak", col("_open") + col("_total"))
        .groupBy(*keys, to_date("_at").alias("day"))
        .agg(F.max("peak").alias("peak"), earliest_peak_time.alias("peak_at"))
    )


def _with_running_total(events_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `_total`, the cumulative sum of `_change` per key up to and including timestamp `_at`."""
    events_df = _with_time_bucket(events_df, keys)
    # Put the time bucket first because Spark sorts fastest on a high-cardinality leading column.
    bucket_keys = ["_slot", *keys]
    cumulative_net = F.sum("_net").over(Window.partitionBy(*keys).orderBy("_slot"))
    offsets_df = (
        events_df.groupBy(*bucket_keys)
        .agg(F.sum("_change").alias("_net"))
        .select(*bucket_keys, (cumulative_net - col("_net")).alias("_change"))
        .filter(col("_change") != 0)
    )
    # An offset row has a null timestamp, so it sorts first in its bucket.
    return (
        events_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumn(
            "_total",
            F.sum("_change").over(Window.partitionBy(*bucket_keys).orderBy("_at")),
        )
        .filter(col("_at").isNotNull())
        .drop("_slot")
    )


def _with_time_bucket(events_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `_slot`, the timestamp truncated to the minute, or to the second if that minute is hot."""
    events_df = events_df.withColumn(
        "_slot", period_index("_at", SECONDS_PER_MINUTE) * SECONDS_PER_MINUTE
    )
    minute_keys = ["_slot", *keys]
    second_bucket = when(col("_slices") > 1, epoch_seconds("_at"))
    flagged_df = with_salt_bucket_count(
        events_df, find_hot_keys(events_df, minute_keys), minute_keys
    )
    return flagged_df.withColumn("_slot", coalesce(second_bucket, "_slot")).drop(
        "_slices"
    )


def _find_peak_candidate_minutes(
    events_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the minutes that could contain a daily peak, with the `_open` count as each begins.

    For a minute in which intervals start, the lower bound on its peak is the open count at its end,
    and the upper bound is the open count at its beginning plus its starts. These bounds prune most
    minutes of a day using counts alone.
    """
    open_at_end = F.sum("_net").over(Window.partitionBy(*keys).orderBy("_minute"))
    daily_lower_bound = F.max("_open_after").over(
        Window.partitionBy(*keys, to_date("_first"))
    )
    return (
        events_df.groupBy(*keys, "_minute")
        .agg(
            F.sum("_change").alias("_net"),
            count_if(col("_change") > 0).alias("_starts"),
            F.min("_at").alias("_first"),
        )
        .withColumn("_open_after", open_at_end)
        .filter(col("_starts") > 0)
        .withColumns(
            {"_open": col("_open_after") - col("_net"), "_to_beat": daily_lower_bound}
        )
        .filter(col("_open") + col("_starts") >= col("_to_beat"))
        .select(*keys, "_minute", "_open")
    )
