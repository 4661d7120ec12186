"""Streaming ingestion jobs that validate or deduplicate trip records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    desc,
    lit,
    row_number,
    to_date,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from tripmill.functions.times import month_start
from tripmill.sinks.partitions import PartitionedTable
from tripmill.streaming.runtime import StreamOptions
from tripmill.trips import TRIP_RULES

# Rows that match on all of these columns are duplicates.
DEDUP_KEY = ["trip_id", "received_at", "base_passenger_fare", "tips"]


def start_ingest(
    trips: DataFrame, folder: str, run: StreamOptions
) -> list[StreamingQuery]:
    """Append valid trips to `<folder>/clean` and invalid ones to `<folder>/dead_letter`."""
    return [
        run.append(TRIP_RULES.valid(trips), "clean", f"{folder}/clean"),
        run.append(TRIP_RULES.invalid(trips), "dead_letter", f"{folder}/dead_letter"),
    ]


def ingest_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly row counts and fare totals for both outputs of `start_ingest`."""

    def read_committed(destination: str) -> DataFrame:
        reader = spark.read.schema(
            "pickup_datetime timestamp_ntz, base_passenger_fare double"
        )
        return reader.parquet(f"{folder}/{destination}").withColumn(
            "destination", lit(destination)
        )

    return (
        read_committed("clean")
        .union(read_committed("dead_letter"))
        .groupBy("destination", month_start("pickup_datetime").alias("pickup_month"))
        .agg(
            count("*").alias("row_count"),
            F.sum("base_passenger_fare").alias("total_fare"),
        )
    )


def unique_records(
    spark: SparkSession, path: str, trip_schema: StructType
) -> PartitionedTable:
    """Return the output table of `start_deduplication`, partitioned by `received_month`."""
    schema = StructType([*trip_schema, StructField("received_month", DateType())])
    return PartitionedTable(spark, path, schema, "received_month")


def append_new_records(table: PartitionedTable, trips: DataFrame) -> None:
    """Deduplicate `trips` and append the records that are not already in the table.

    This is idempotent: a retry, even after a partial write, appends only the missing records.
    """
    trips = trips.withColumn("received_month", month_start("received_at"))
    candidates_df = _find_duplicate_candidates(table, trips)
    existing_keys_df = candidates_df.select(*DEDUP_KEY, lit(True).alias("known"))
    # One shuffle deduplicates both within the batch and against the table. Spark also applies the
    # one-row-per-key limit before the shuffle, so a hot key sends only one row per input partition.
    row_num = row_number().over(Window.partitionBy(*DEDUP_KEY).orderBy(desc("known")))
    ranked_df = trips.unionByName(
        existing_keys_df, allowMissingColumns=True
    ).withColumn("place", row_num)
    table.append(ranked_df.filter((col("place") == 1) & col("known").isNull()))


def _find_duplicate_candidates(table: PartitionedTable, trips: DataFrame) -> DataFrame:
    """Read existing rows, pruned to the month partitions and date range of `trips`.

    Pruning is safe because duplicates have the same `received_at`.
    """
    received_at = col("received_at")
    epoch_day = unix_date(to_date("received_at"))
    day_ranges_df = trips.groupBy("received_month").agg(
        F.min(epoch_day), F.max(epoch_day)
    )
    day_ranges = day_ranges_df.withColumn(
        "received_month", col("received_month").cast("string")
    ).collect()
    existing_df = table.read().filter(
        table.within([month for month, _, _ in day_ranges])
    )
    boundary_days = [
        day for _, *bounds in day_ranges for day in bounds if day is not None
    ]
    if not boundary_days:
        return existing_df
    start, end = (
        date_from_unix_date(lit(day)).cast(trips.schema["received_at"].dataType)
        for day in (min(boundary_days), max(boundary_days) + 1)
    )
    return existing_df.filter(
        ((received_at >= start) & (received_at < end)) | received_at.isNull()
    )


def start_deduplication(
    trips: DataFrame, path: str, run: StreamOptions
) -> list[StreamingQuery]:
    """Append each record exactly once, no matter how late its duplicates arrive.

    The output table serves as the deduplication state. A streaming `dropDuplicates` would keep
    every key ever seen in the state store and shuffle all duplicates of a record to one task.
    """
    table = unique_records(trips.sparkSession, path, trips.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_new_records(table, batch_df)

    return [run.for_each_batch(trips, "unique_records", "append", write_batch)]
