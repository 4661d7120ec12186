"""Verify a copy of a table with checksums, without shuffling its rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, xxhash64


def compare_checksums(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare `target` with `source`, returning `source_rows`, `copy_rows` and `is_intact` per key.

    The checksum is a sum of 64-bit row hashes, so it ignores row order but detects duplicates.
    Only the source's columns are compared, and one partial aggregate per task and key is shuffled.
    """
    columns = [col(f"`{name}`") for name in source.columns]
    # xxhash64 skips nulls, so without the null flags a value could shift to a null column unnoticed.
    row_hash = xxhash64(*columns, *(column.isNull() for column in columns)).cast(
        "decimal(28)"
    )

    def hash_rows(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            *keys, lit(sign).alias("_sign"), (row_hash * sign).alias("_hash")
        )

    return (
        hash_rows(source, 1)
        .union(hash_rows(target, -1))
        .groupBy(*keys)
        .agg(
            count_if(col("_sign") > 0).alias("source_rows"),
            count_if(col("_sign") < 0).alias("copy_rows"),
            ((F.sum("_sign") == 0) & (F.sum("_hash") == 0)).alias("is_intact"),
        )
    )
