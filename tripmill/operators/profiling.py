"""Exact column profiling for any flat table."""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    coalesce,
    col,
    count,
    get,
    inline,
    isnan,
    lit,
    octet_length,
    stack,
    struct,
    when,
)
from pyspark.sql.types import AtomicType, BinaryType, DataType, NumericType, StringType

from tripmill.functions.numbers import sum_counts
from tripmill.operators.sizing import ROWS_PER_TASK
from tripmill.operators.skew import find_hot_keys, with_salt_bucket_count

# When sizing tasks, this many bytes of string or binary data count as one extra value.
BYTES_PER_VALUE = 64

_CELL_COLUMNS = ["position", "value"]


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and distinct counts, numeric range and maximum string length.

    An eager first scan computes everything but the distinct counts, which it only estimates. The
    estimates only determine how the exact count is partitioned, so that each task handles about
    `ROWS_PER_TASK` values regardless of table size, file size or the session's shuffle settings.
    A map task buffers at most the values of its file split, and can spill them to disk.
    """
    fields = df.schema.fields
    stats_exprs = [
        _column_stats(df[i], i, field.dataType) for i, field in enumerate(fields)
    ]
    summary = df.agg(array(*stats_exprs).alias("all")).select(inline("all")).toArrow()
    stats_by_type = defaultdict(list)
    for stats in summary.to_pylist():
        stats_by_type[fields[stats["position"]].dataType].append(stats)
    distinct_dfs = [
        distinct_df.select("position", lit(True).alias("is_value"))
        for column_stats in stats_by_type.values()
        for distinct_df in _distinct_cells(df, column_stats)
    ]
    profile = (
        df.sparkSession.createDataFrame(summary)
        .unionByName(reduce(DataFrame.union, distinct_dfs), allowMissingColumns=True)
        .groupBy("position")
        .agg(
            sum_counts("rows").alias("row_count"),
            sum_counts(col("rows") - col("present")).alias("null_count"),
            count("is_value").alias("distinct_count"),
            *(
                F.max(name).alias(name)
                for name in ("min_number", "max_number", "max_length")
            ),
        )
    )
    column_name = get(lit(df.columns), col("position"))
    return profile.select(column_name.alias("column_name"), *profile.columns[1:])


def _column_stats(column: Column, position: int, data_type: DataType) -> Column:
    """Build a struct of a column's global aggregates. Nested types get no cardinality estimate."""
    null, zero = lit(None), lit(0)
    number = (
        when(~isnan(column), column) if isinstance(data_type, NumericType) else null
    )
    # Adding zero normalizes -0.0 to 0.0.
    number = number.cast("double") + 0.0
    length = F.length(column) if isinstance(data_type, StringType) else null
    size_bytes = (
        octet_length(column) if isinstance(data_type, StringType | BinaryType) else zero
    )
    approx_distinct = (
        approx_count_distinct(column, 0.2)
        if isinstance(data_type, AtomicType)
        else zero
    )
    return struct(
        lit(position).alias("position"),
        count("*").alias("rows"),
        count(column).alias("present"),
        F.min(number).alias("min_number"),
        F.max(number).alias("max_number"),
        F.max(length.cast("long")).alias("max_length"),
        approx_distinct.alias("estimate"),
        (1 + coalesce(avg(size_bytes), zero) / BYTES_PER_VALUE).alias("weight"),
    )


def _distinct_cells(df: DataFrame, column_stats: list[dict]) -> Iterator[DataFrame]:
    """Yield DataFrames whose union holds the distinct values of each given column of one type.

    Low-cardinality columns are deduplicated map-side. For high-cardinality columns that would save
    little and make each task hold all the values of its file, so they are repartitioned first.
    """
    column_budget = ROWS_PER_TASK.of(df) / len(column_stats)
    high_cardinality = [
        stats
        for stats in column_stats
        if stats["estimate"] * stats["weight"] > column_budget
    ]
    if low_cardinality := [
        stats for stats in column_stats if stats not in high_cardinality
    ]:
        yield _unpivot_columns(df, low_cardinality).distinct()
    if high_cardinality:
        weighted_count = sum(
            stats["present"] * stats["weight"] for stats in high_cardinality
        )
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism, math.ceil(weighted_count / ROWS_PER_TASK.of(df))
        )
        yield _deduplicate_hot_values(
            _unpivot_columns(df, high_cardinality)
        ).repartition(num_partitions, *_CELL_COLUMNS).distinct()


def _unpivot_columns(df: DataFrame, column_stats: list[dict]) -> DataFrame:
    """Unpivot columns of one type into (position, value) rows without casting, dropping nulls."""
    positions = [stats["position"] for stats in column_stats]
    stack_args = [
        arg for position in positions for arg in (lit(position), df[position])
    ]
    stacked = df.select(stack(lit(len(positions)), *stack_args).alias(*_CELL_COLUMNS))
    return stacked.filter(col("value").isNotNull())


def _deduplicate_hot_values(df: DataFrame) -> DataFrame:
    """Deduplicate only the values that are too frequent to shuffle to a single task."""
    if (hot_keys := find_hot_keys(df, _CELL_COLUMNS)) is None:
        return df
    tagged_df = with_salt_bucket_count(df, hot_keys, _CELL_COLUMNS)
    is_hot = col("_slices") > 1
    return (
        tagged_df.filter(~is_hot)
        .union(tagged_df.filter(is_hot).distinct())
        .select(*_CELL_COLUMNS)
    )
