"""Streaming jobs that maintain small tables of aggregated metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripmill.functions.times import (
    SECONDS_PER_HOUR,
    period_index,
    epoch_to_timestamp_ntz,
)
from tripmill.operators.rules import error_rate_columns
from tripmill.reports import kpis
from tripmill.sinks.batch_log import BatchLog
from tripmill.sinks.files import Sink
from tripmill.streaming.runtime import StreamOptions
from tripmill.trips import TRIP_RULES, valid_trips, with_zones

LATENESS_THRESHOLD = timedelta(hours=24)
ALERT_BUCKET_SECONDS = 6 * SECONDS_PER_HOUR
ALERT_BUCKETS_PER_WINDOW = 4

HOURLY_DEMAND_SCHEMA = """
    PULocationID bigint, hour_start timestamp_ntz, trip_count bigint, total_fare double
"""


def start_borough_kpis(
    trips: DataFrame, zones: DataFrame, path: str, run: StreamOptions
) -> list[StreamingQuery]:
    """After each micro-batch, overwrite `path` with cumulative KPIs per borough.

    The state is one aggregate row per zone ID, so no watermark is needed and late trips are kept.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        Sink(path).write(kpis.borough_overview(with_zones(batch_df, zones)).coalesce(1))

    aggregations = [kpis.wait_sums, kpis.speed_sums, kpis.sharing_sums]
    zone_totals_df = kpis.aggregate_trips(
        valid_trips(trips), "PULocationID", sums=aggregations
    )
    return [run.for_each_batch(zone_totals_df, "borough_kpis", "complete", write_batch)]


def start_error_rate_alerts(
    trips: DataFrame, path: str, run: StreamOptions
) -> list[StreamingQuery]:
    """After each micro-batch, overwrite `path` with the 24-hour windows whose error rate is too high.

    Windows slide every six hours. Records are pre-aggregated into six-hour buckets, and only the
    buckets are exploded into windows. The state grows by just four rows a day, so it is never
    evicted, and late records can trigger or clear an alert for a past window.
    """
    bucket_counts_df = (
        trips.filter(col("received_at").isNotNull())
        .groupBy(period_index("received_at", ALERT_BUCKET_SECONDS).alias("slot"))
        .agg(count("*").alias("rows"), count_if(~TRIP_RULES.verdict).alias("invalid"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        window_start_buckets = sequence(
            col("slot") - (ALERT_BUCKETS_PER_WINDOW - 1), "slot"
        )
        alerts_df = (
            batch_df.withColumn("first_slot", explode(window_start_buckets))
            .groupBy(
                epoch_to_timestamp_ntz(col("first_slot") * ALERT_BUCKET_SECONDS).alias(
                    "window_start"
                )
            )
            .agg(
                F.sum("rows").alias("total_rows"),
                F.sum("invalid").alias("invalid_rows"),
            )
            .withColumns(error_rate_columns())
            .filter("alert")
            .drop("alert")
        )
        Sink(path).write(alerts_df.coalesce(1))

    return [
        run.for_each_batch(
            bucket_counts_df, "error_rate_alerts", "complete", write_batch
        )
    ]


def hourly_demand_table(spark: SparkSession, folder: str) -> BatchLog:
    """Return the output table of `start_hourly_demand`: trip and fare totals per zone and hour."""

    def merge_partial_sums(partial_sums_df: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in ("trip_count", "total_fare"))
        return partial_sums_df.groupBy("PULocationID", "hour_start").agg(*sum_exprs)

    return BatchLog(
        spark,
        f"{folder}/hourly",
        StructType.fromDDL(HOURLY_DEMAND_SCHEMA),
        merge_partial_sums,
    )


def start_hourly_demand(
    trips: DataFrame, folder: str, run: StreamOptions
) -> list[StreamingQuery]:
    """Aggregate valid trips received within 24 hours of pickup, by zone and hour.

    All other valid trips are appended to `<folder>/set_aside`. Lateness depends on a trip's own
    timestamps, not on the micro-batch it arrives in. Each micro-batch writes only its partial sums,
    so no state store or watermark is needed, and out-of-order files cannot cause data loss.
    """
    pickup_time = col("pickup_datetime")
    is_on_time = (
        col("received_at")
        .between(pickup_time, pickup_time + lit(LATENESS_THRESHOLD))
        .eqNullSafe(True)
    )
    valid_df = valid_trips(trips)
    on_time_df = valid_df.filter(is_on_time).select(
        "PULocationID",
        epoch_to_timestamp_ntz(
            period_index("pickup_datetime", SECONDS_PER_HOUR) * SECONDS_PER_HOUR
        ).alias("hour_start"),
        lit(1).cast("long").alias("trip_count"),
        col("base_passenger_fare").alias("total_fare"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_demand_table(batch_df.sparkSession, folder).add(batch_id, batch_df)

    return [
        run.for_each_batch(on_time_df, "hourly", "append", write_batch),
        run.append(valid_df.filter(~is_on_time), "set_aside", f"{folder}/set_aside"),
    ]
