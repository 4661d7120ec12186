"""Streaming jobs that track each trip's latest correction and join fare amendments to trips."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, explode, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripmill.corrections import AMEND, latest_corrections, filter_valid_corrections
from tripmill.functions.times import period_index
from tripmill.operators.joins import lookup_join
from tripmill.operators.sizing import materialize
from tripmill.sinks.batch_log import BatchLog
from tripmill.sinks.runs import RunTable
from tripmill.sources.tables import CORRECTION_SCHEMA
from tripmill.streaming.runtime import StreamOptions

ADJUSTMENT_WINDOW = timedelta(days=7)

FARE_ADJUSTMENT_SCHEMA = """
    trip_id bigint, correction_id bigint, issued_at timestamp_ntz, old_fare double, new_fare double
"""
FARE_EVENT_SCHEMA = """
    trip_id bigint, at timestamp_ntz, fare double, correction_id bigint, is_ride boolean
"""


def latest_corrections_table(spark: SparkSession, path: str) -> BatchLog:
    """Return the output table of `start_latest_corrections`, with one row per trip."""
    return BatchLog(
        spark, path, StructType.fromDDL(CORRECTION_SCHEMA), latest_corrections
    )


def start_latest_corrections(
    corrections: DataFrame, path: str, run: StreamOptions
) -> list[StreamingQuery]:
    """Maintain a table of the latest correction for each trip, regardless of arrival order.

    The table is the only state. Each micro-batch appends its own latest rows, and superseded
    versions are dropped on read or during compaction.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_corrections_table(batch_df.sparkSession, path).add(batch_id, batch_df)

    valid_df = filter_valid_corrections(corrections)
    return [run.for_each_batch(valid_df, "latest_corrections", "append", write_batch)]


def start_fare_adjustments(
    trips: DataFrame, corrections: DataFrame, folder: str, run: StreamOptions
) -> list[StreamingQuery]:
    """Join trips to fare amendments issued within a week of pickup, and append the matches.

    Either side can arrive arbitrarily late, so a stream-stream join would keep every trip in the
    state store indefinitely. Instead, the columns the join needs are written to Parquet under
    `<folder>/history`, and each micro-batch reads back only the weeks and IDs it can match.
    """
    fare = col("base_passenger_fare")
    rides_df = trips.select("trip_id", "pickup_datetime", fare, lit(None), lit(True))
    amendments_df = corrections.filter((col("change_kind") == AMEND) & fare.isNotNull())
    events = (
        rides_df.union(
            amendments_df.select(
                "trip_id", "issued_at", fare, "correction_id", lit(False)
            )
        )
        .toDF(*StructType.fromDDL(FARE_EVENT_SCHEMA).names)
        .filter(col("trip_id").isNotNull() & col("at").isNotNull())
    )
    return [
        run.for_each_batch(
            events, "fare_adjustments", "append", partial(_join_micro_batch, folder)
        )
    ]


def read_fare_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """Read the fare adjustments written by `start_fare_adjustments`."""
    adjustments_table = RunTable(spark, f"{folder}/pairs")
    return adjustments_table.read(StructType.fromDDL(FARE_ADJUSTMENT_SCHEMA)).drop(
        "run_id"
    )


def _week_bucket() -> Column:
    return period_index("at", int(ADJUSTMENT_WINDOW.total_seconds()))


def _folder(week: Column, is_ride: Column) -> Column:
    """Return the history partition key, which is unique per week and join side."""
    return week * 2 + is_ride.cast("int")


def _join_micro_batch(folder: str, events: DataFrame, batch_id: int) -> None:
    """Write the join matches completed by this micro-batch, then append it to the history."""
    spark = events.sparkSession
    is_ride = col("is_ride")
    schema = StructType.fromDDL(FARE_EVENT_SCHEMA)
    history = BatchLog(
        spark, f"{folder}/history", schema, folder_by=_folder(_week_bucket(), is_ride)
    )
    if batch_id == history.batches():
        events = materialize(events)
        candidates_df = _find_join_candidates(history, events)
        adjustments_df = _join_rides_to_amendments(
            events, events.union(candidates_df)
        ).union(_join_rides_to_amendments(candidates_df, events))
        RunTable(spark, f"{folder}/pairs").replace(str(batch_id), adjustments_df)
    history.add(batch_id, events)


def _find_join_candidates(history: BatchLog, events: DataFrame) -> DataFrame:
    """Read stored events that could join with `events`, pruned by join side, week and ID range."""
    week, is_ride = _week_bucket(), col("is_ride")
    adjacent_week = when(is_ride, week + 1).otherwise(week - 1)
    partition_key = explode(
        array(_folder(week, ~is_ride), _folder(adjacent_week, ~is_ride))
    )
    partitions, min_trip_id, max_trip_id = (
        events.select("trip_id", partition_key.alias("folder"))
        .agg(collect_set("folder"), F.min("trip_id"), F.max("trip_id"))
        .first()
    )
    return history.read(partitions).filter(
        col("trip_id").between(min_trip_id, max_trip_id)
    )


def _join_rides_to_amendments(
    ride_events: DataFrame, amendment_events: DataFrame
) -> DataFrame:
    """Join on week as well as trip ID, to limit the fan-out of heavily reused IDs."""
    week, is_ride = _week_bucket(), col("is_ride")
    rides_df = ride_events.filter(is_ride).select(
        "trip_id", week.alias("week"), "at", col("fare").alias("old_fare")
    )
    amendments_df = amendment_events.filter(~is_ride).select(
        "trip_id",
        explode(array(week - 1, week)).alias("week"),
        "correction_id",
        col("at").alias("issued_at"),
        col("fare").alias("new_fare"),
    )
    is_within_window = col("issued_at").between(
        col("at"), col("at") + ADJUSTMENT_WINDOW
    )
    joined_df = lookup_join(
        rides_df,
        amendments_df,
        ["trip_id", "week"],
        "inner",
        condition=is_within_window,
    )
    return joined_df.select(
        "trip_id", "correction_id", "issued_at", "old_fare", "new_fare"
    )
