"""Partitioned Parquet tables that are updated by overwriting whole partitions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tripmill import storage
from tripmill.sinks.files import Sink, rebalance_for_write
from tripmill.sinks.manifests import Manifest
from tripmill.sources.files import empty_table, read_or_empty

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partition values as they appear in directory names, since not all dates round-trip through Python.
Partitions = list[str | None]


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table of plain Parquet files under `<path>/<column>=<value>`.

    The partition column must be a low-cardinality date or integer.
    """

    spark: SparkSession
    path: str
    schema: StructType
    column: str

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return read_or_empty(self.spark, self.path, self.schema).select(
            *self.schema.names
        )

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Collect the distinct partition values in `df`."""
        distinct_df = df.select(self.column).distinct()
        return [
            value
            for (value,) in distinct_df.select(
                col(self.column).cast("string")
            ).collect()
        ]

    def within(self, partitions: Partitions) -> Column:
        """Return a predicate that prunes a scan to the given partitions."""
        partition_col = col(self.column).cast("string")
        predicate = partition_col.isin(
            [value for value in partitions if value is not None]
        )
        return predicate | partition_col.isNull() if None in partitions else predicate

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        sink = Sink(self.path, mode="append", partition_by=[self.column])
        sink.write(df.select(*self.schema.names))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving all others unchanged."""
        rebalanced_df = rebalance_for_write(df.select(*self.schema.names), self.column)
        Sink(self.path, partition_by=[self.column]).write(rebalanced_df)


class VersionedTable(PartitionedTable):
    """A partitioned table with atomic multi-partition commits.

    Each partition has two directories, `slot=0` and `slot=1`, and a manifest records the active
    one. New rows are written once, to the inactive slot, and committed by publishing a new
    manifest. A write can therefore read the rows it replaces, and a crash leaves the table
    unchanged. Always use `read`: the raw files also contain each partition's previous version.
    """

    def read(self) -> DataFrame:
        """Read the active version of each partition."""
        active_slots = Manifest(self.spark, self.path).read(default={})
        if not active_slots:
            return empty_table(self.spark, self.schema)
        paths = [
            f"{self.path}/{self.column}={value}/slot={slot}"
            for value, slot in active_slots.items()
        ]
        base_path = storage.qualify_path(self.spark, self.path)
        reader = self.spark.read.schema(self.schema).option("basePath", base_path)
        return reader.parquet(*paths).select(*self.schema.names)

    def append(self, df: DataFrame) -> None:
        """Append `df` by rewriting the affected partitions."""
        partitions = self.partitions_of(df)
        existing_df = self.read().filter(self.within(partitions))
        self.replace(existing_df.unionByName(df.select(*self.schema.names)), partitions)

    def replace(self, df: DataFrame, partitions: Partitions | None = None) -> None:
        """Atomically overwrite the partitions present in `df`.

        Pass `partitions` to avoid an extra scan. It must exactly match the partitions in `df`.
        """
        partitions = self.partitions_of(df) if partitions is None else partitions
        if not partitions:
            return
        manifest = Manifest(self.spark, self.path)
        active_slots = manifest.read(default={})
        target_slots = {
            value: 1 - active_slots.get(value or NULL_PARTITION, 1)
            for value in partitions
        }
        is_slot_one = self.within(
            [value for value in partitions if target_slots[value]]
        ).eqNullSafe(True)
        rebalanced_df = rebalance_for_write(df.select(*self.schema.names), self.column)
        sink = Sink(self.path, partition_by=[self.column, "slot"])
        sink.write(rebalanced_df.withColumn("slot", is_slot_one.cast("int")))
        manifest.publish(
            active_slots
            | {value or NULL_PARTITION: slot for value, slot in target_slots.items()}
        )
