"""Deduplicate and reconcile multiple versions of the same record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    least,
    lit,
    max_by,
    struct,
    when,
)


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row per key, ordered by `order_cols`; null sorts lowest and NaN highest.

    Uses an aggregation rather than a window, so each task shuffles one candidate per key regardless
    of how many versions it holds. `count_as` names an optional column with the number of versions.
    """
    non_key_cols = [column for column in df.columns if column not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*non_key_cols), struct(*order_cols)).alias("_latest"),
        count("*").alias("_versions"),
    )
    output_cols = [
        column if column in keys else f"_latest.{column}" for column in df.columns
    ]
    count_cols = [col("_versions").alias(count_as)] if count_as else []
    return latest_df.select(*output_cols, *count_cols)


def reconcile(
    first_df: DataFrame,
    later_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Compare two DataFrames by key, treating each key's `compare_cols` values as a set.

    Returns `first_rows`, `later_rows` and a `status` of only_first, only_later, same or changed.
    Uses grouping rather than a join, so duplicate keys on both sides never fan out and the
    comparison is null-safe.
    """
    columns = [*keys, *compare_cols]
    combined_df = first_df.select(*columns, lit(True).alias("_first")).unionByName(
        later_df.select(*columns, lit(False).alias("_first"))
    )
    version_counts_df = combined_df.groupBy(*columns).agg(
        count_if("_first").alias("first_rows"),
        count_if(~col("_first")).alias("later_rows"),
    )
    totals_df = version_counts_df.groupBy(*keys).agg(
        F.sum("first_rows").alias("first_rows"),
        F.sum("later_rows").alias("later_rows"),
        bool_and(least("first_rows", "later_rows") > 0).alias("_all_shared"),
    )
    status = (
        when(col("later_rows") == 0, "only_first")
        .when(col("first_rows") == 0, "only_later")
        .when(col("_all_shared"), "same")
        .otherwise("changed")
    )
    return totals_df.select(*keys, "first_rows", "later_rows", status.alias("status"))
