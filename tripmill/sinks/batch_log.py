"""A log-structured table for streaming appends, with amortized cost that scales with batch size."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmill import storage
from tripmill.sinks.files import rebalance_for_write
from tripmill.sinks.manifests import Manifest
from tripmill.sources.files import empty_table

FAN_IN = 8


@dataclass(frozen=True, eq=False)
class BatchLog:
    """A merge-on-read table of Parquet segments under `path`, with tiered compaction.

    Each batch writes one segment. When a level would reach `FAN_IN` segments, they are compacted
    into one segment at the next level, cascading as needed. Both write amplification and the number
    of segments read are therefore logarithmic in the batch count. The batch count alone determines
    the active segments, and incrementing it commits a batch.

    `merge` must give the same result however the rows are grouped. If `folder_by` is set to an
    integer expression, segments are partitioned by its value and reads can prune partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame] | None = None
    folder_by: Column | None = None

    def read(self, partition_values: Collection[int] | None = None) -> DataFrame:
        """Read and merge all committed batches, optionally only the given `folder_by` values."""
        return self._merged(
            self._open(self._segments(self.batches()), partition_values)
        )

    def batches(self) -> int:
        """Return the number of committed batches, which is also the next batch ID."""
        return Manifest(self.spark, self.path).read(default=0)

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Commit the next batch. Replaying the last batch after a stream restart is a no-op."""
        next_batch_id = self.batches()
        if batch_id == next_batch_id - 1:
            return
        if batch_id != next_batch_id:
            raise ValueError(
                f"{self.path} expects batch {next_batch_id}, not {batch_id}: "
                "it belongs to another checkpoint"
            )
        old_segments = self._segments(next_batch_id)
        new_segments = self._segments(next_batch_id + 1)
        (target_path,) = new_segments - old_segments
        df = self._merged(
            self._open(old_segments - new_segments).unionByName(
                df.select(*self.schema.names)
            )
        )
        partition_cols = [] if self.folder_by is None else ["folder"]
        if partition_cols:
            df = df.withColumn("folder", self.folder_by)
        sorted_df = rebalance_for_write(df, *partition_cols).sortWithinPartitions(
            *partition_cols, df.columns[0]
        )
        writer = sorted_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(partition_cols).parquet(target_path)
        Manifest(self.spark, self.path).publish(next_batch_id + 1)

    def _merged(self, df: DataFrame) -> DataFrame:
        return self.merge(df).select(*self.schema.names) if self.merge else df

    def _segments(self, batch_count: int) -> set[str]:
        segments, level = set(), 0
        while batch_count:
            batch_count, segment_count = divmod(batch_count, FAN_IN)
            segments.update(
                f"{self.path}/segment-{level}-{index}" for index in range(segment_count)
            )
            level += 1
        return segments

    def _open(
        self, segments: set[str], partition_values: Collection[int] | None = None
    ) -> DataFrame:
        paths = sorted(segments)
        if partition_values is not None:
            partition_dirs = {f"folder={value}" for value in partition_values}
            paths = [
                f"{segment}/{name}"
                for segment in paths
                for name in partition_dirs.intersection(
                    storage.list_dir(self.spark, segment)
                )
            ]
        if not paths:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
