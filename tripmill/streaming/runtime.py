"""Helpers for reading file streams and for starting and awaiting streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tripmill.storage import scratch_scope

POLL_INTERVAL_SECONDS = 10


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    max_files_per_trigger: int = 1000,
    max_file_age_days: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first.

    By default Spark tracks every file name in memory, so no file is skipped for being too old. With
    `max_file_age_days`, it evicts and ignores files more than that many days older than the newest.
    """
    options = {
        "maxFilesPerTrigger": max_files_per_trigger,
        "maxFileAge": f"{max_file_age_days or 36500}d",
    }
    return spark.readStream.schema(schema).options(**options).parquet(source_dir)


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint location and trigger interval for a streaming job.

    Without an `interval` (e.g. "1 minute"), the job processes all available data and then stops.
    When restarted with the same `checkpoint`, it resumes where it left off.
    """

    checkpoint: str
    interval: str | None = None

    def append(self, df: DataFrame, name: str, path: str) -> StreamingQuery:
        """Append a stream to a Parquet sink, whose commit log guarantees exactly-once output."""
        return self._writer(df, name).format("parquet").start(path)

    def for_each_batch(
        self,
        df: DataFrame,
        name: str,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Call `write_batch` with each micro-batch and its ID. A failure can replay a batch."""
        write_with_cleanup = scratch_scope()(write_batch)
        return (
            self._writer(df, name)
            .outputMode(output_mode)
            .foreachBatch(write_with_cleanup)
            .start()
        )

    def _writer(self, df: DataFrame, name: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_location = f"{self.checkpoint}/{name}"
        return df.writeStream.trigger(**trigger).option(
            "checkpointLocation", checkpoint_location
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(POLL_INTERVAL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
