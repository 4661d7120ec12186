"""Detect hot keys, which have too many rows for one task, and salt them to mitigate skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    spark_partition_id,
    xxhash64,
)

from tripmill.operators.sizing import ROWS_PER_TASK, can_broadcast, materialize

SAMPLED_ROWS_PER_TASK = 100


def find_hot_keys(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame | None:
    """Return a materialized DataFrame of hot keys, or None if there are none.

    Each row has a key's `_key_hash` and its salt bucket count, `_slices`. There is at most one row
    per `ROWS_PER_TASK` input rows. Counts are estimated from a sample of the key columns. They only
    affect partitioning, so a missed hot key costs time but does not change results.
    """
    rows_per_task = ROWS_PER_TASK.of(df)
    fraction = min(1.0, SAMPLED_ROWS_PER_TASK / rows_per_task)
    hot_keys_df = materialize(
        df.select(xxhash64(*keys).alias("_key_hash"))
        .sample(fraction, seed=1)
        .groupBy("_key_hash")
        .agg(ceil(count("*") / (fraction * rows_per_task)).cast("int").alias("_slices"))
        .filter(col("_slices") > 1)
    )
    return None if hot_keys_df.isEmpty() else hot_keys_df


def with_salt_bucket_count(
    df: DataFrame, hot_keys_df: DataFrame | None, keys: Sequence[Column | str]
) -> DataFrame:
    """Add `_slices`, the salt bucket count for each row's key: 1 unless `find_hot_keys` found it."""
    if hot_keys_df is None:
        return df.withColumn("_slices", lit(1))
    hash_matches = xxhash64(*keys) == col("_key_hash")
    if can_broadcast(hot_keys_df):
        joined_df = df.join(broadcast(hot_keys_df), hash_matches, "left")
    else:
        num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        replicated_df = hot_keys_df.withColumn(
            "_hot_lane", explode(lit(list(range(num_salts))))
        )
        joined_df = df.withColumn("_lane", deterministic_salt() % num_salts).join(
            replicated_df, hash_matches & (col("_lane") == col("_hot_lane")), "left"
        )
    bucket_count = coalesce("_slices", lit(1))
    return joined_df.withColumn("_slices", bucket_count).drop(
        "_key_hash", "_lane", "_hot_lane"
    )


def deterministic_salt() -> Column:
    """Return the partition ID as a salt, which can also spread out exact duplicate rows.

    Unlike a random number or a row counter, it is stable across task retries, so a retry can
    neither drop nor duplicate a row.
    """
    return spark_partition_id()
