"""Partition bucketed self-joins into bounded-size tiles, even when buckets are skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from tripmill.operators.joins import lookup_join
from tripmill.operators.sizing import materialize

TILE_KEYS = ("bucket", "low_block", "high_block")
SAMPLES_PER_BLOCK = 32


def assign_self_join_tiles(
    df: DataFrame, id_column: str, block_rows: int, ranked: bool = False
) -> DataFrame:
    """Co-locate rows for a self-join on the keys in `buckets`, leaving pair generation to the task.

    Each row is exploded to one row per `bucket`. If `ranked`, `earlier_buckets` holds the preceding
    keys in its array. A bucket with more than about `block_rows` rows is split into blocks by a hash
    of the unique `id_column`. Each pair of blocks forms a tile, so any two rows of a bucket are
    paired in exactly one tile. The result is partitioned by tile and sorted within partitions by
    `TILE_KEYS` and `block`.

    Bucket sizes are estimated from a sample. They only affect which tile a pair is assigned to.
    """
    sample_stride = max(1, block_rows // SAMPLES_PER_BLOCK)
    skewed_buckets = materialize(
        df.filter(pmod(F.hash(id_column), lit(sample_stride)) == 0)
        .select(explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(ceil(count("*") * sample_stride / block_rows).cast("int").alias("blocks"))
        .filter(col("blocks") > 1)
    )
    members = df.select("*", posexplode("buckets").alias("rank", "bucket"))
    if ranked:
        members = members.withColumn(
            "earlier_buckets", F.slice("buckets", 1, col("rank"))
        )
    members = members.drop("buckets", "rank")
    num_blocks = coalesce("blocks", lit(1))
    return (
        lookup_join(members, skewed_buckets, ["bucket"])
        .withColumn("block", pmod(xxhash64(id_column), num_blocks).cast("int"))
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .select(
            *members.columns,
            "block",
            least("block", "partner").alias("low_block"),
            greatest("block", "partner").alias("high_block"),
        )
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "block", id_column)
    )
