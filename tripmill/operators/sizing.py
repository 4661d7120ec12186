"""DataFrame size estimates, which drive broadcasts and task counts but never affect results.

The thresholds are regular Spark settings, read from the session.
"""

from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from tripmill.storage import new_scratch_path


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting and its default."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the setting's value in the DataFrame's session."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


BYTES_PER_CORE = IntSetting("spark.tripmill.bytesPerCore", 8 << 20)
BROADCAST_BYTES = IntSetting("spark.tripmill.broadcastBytes", 10 << 20)
FILE_BYTES = IntSetting("spark.tripmill.fileBytes", 64 << 20)
ROWS_PER_TASK = IntSetting("spark.tripmill.rowsPerTask", 500_000)


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input files without reading any data."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).computeStats().sizeInBytes()
        for index in range(leaves.size())
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the broadcast threshold.

    The estimate is based on file sizes, is not reduced by filters or aggregations, and
    multiplies the sizes of joined tables.
    """
    return _get_optimized_plan(df).stats().sizeInBytes() <= BROADCAST_BYTES.of(df)


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether a DataFrame is a file scan with no transformations."""
    return _get_optimized_plan(df).children().isEmpty()


def has_known_size(df: DataFrame) -> bool:
    """Return whether a DataFrame has exactly the rows of its input files.

    If so, materializing it would not improve its size estimate.
    """
    plan = _get_optimized_plan(df)
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.children().isEmpty() and plan.nodeName() != "LogicalRDD"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    The result has no lineage, survives executor loss, and has a known size.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input with too few file splits across all cores, before costly per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if get_input_bytes(df) <= num_cores * BYTES_PER_CORE.of(df):
        return df.repartition(num_cores)
    return df


def _get_optimized_plan(df: DataFrame) -> JavaObject:
    return df._jdf.queryExecution().optimizedPlan()
