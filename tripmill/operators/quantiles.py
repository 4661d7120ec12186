"""Exact quantiles computed from value counts.

Spark's built-in `percentile` collects all values of a group in one aggregation buffer.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log1p,
    nanvl,
    signum,
    when,
    width_bucket,
)

from tripmill.operators.joins import lookup_join
from tripmill.operators.sizing import materialize
from tripmill.operators.skew import find_hot_keys

# The initial bins are log-spaced: each spans 28%, and fewer than 6,000 cover all doubles.
BINS_PER_LOG_UNIT = 4
# An oversized bin is split into this many sub-bins. Five refinements separate any two doubles.
NUM_SUB_BINS = 2048
MAX_REFINEMENTS = 5


def histogram_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    total_col: str,
) -> DataFrame:
    """Compute quantiles from a histogram with one `count` per key and value.

    Intended for a bounded range of values. Each entry of `percents` adds a column with the smallest
    value that is greater than or equal to at least that percentage of the key's rows, so 50 gives
    the lower median. `total_col` holds the key's row count.
    """
    key_window = Window.partitionBy(*keys)
    cumulative_df = histogram.withColumns(
        {
            "_through": F.sum("count").over(key_window.orderBy(value_col)),
            total_col: F.sum("count").over(key_window),
        }
    )
    quantiles = (
        F.min(
            when(col("_through") * 100 >= col(total_col) * percent, col(value_col))
        ).alias(name)
        for name, percent in percents.items()
    )
    return cumulative_df.groupBy(*keys).agg(
        F.max(total_col).alias(total_col), *quantiles
    )


def exact_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percent: int,
    output_col: str,
    total_col: str,
) -> DataFrame:
    """Compute one exact quantile of the non-null values per key, for groups of any size.

    The quantile is defined as in `histogram_quantiles`. Counts per coarse bin identify the bin that
    contains each key's quantile, and a second scan keeps only that bin. The bins are refined
    further while hot keys remain.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"a percentage must be above 0 and at most 100, not {percent}")
    non_null_df = df.filter(col(value_col).isNotNull()).select(*keys, value_col)
    search = _QuantileBinSearch(keys, value_col, percent)
    initial_cols = {"count": lit(1), "_below": lit(0), "_total": lit(None).cast("long")}
    counts_df = search.narrow(
        non_null_df.withColumns(initial_cols), search.coarse_band()
    )
    for _ in range(MAX_REFINEMENTS):
        if find_hot_keys(counts_df, keys) is None:
            break
        counts_df = search.narrow(counts_df, search.sub_band())
    quantile_df = search.band_with_quantile(counts_df, col(value_col))
    return quantile_df.select(
        *keys, col("_total").alias(total_col), col("_low").alias(output_col)
    )


@dataclass(frozen=True)
class _QuantileBinSearch:
    """The bin refinement steps used by `exact_quantile`.

    The steps operate on a `count` per key and candidate value. Each row also carries its key's
    total row count (`_total`, null until computed) and the number of rows already excluded as too
    small (`_below`).
    """

    keys: Sequence[str]
    value: str
    percent: int

    def coarse_band(self) -> Column:
        """Return a value's bin on the fixed log scale. NaN shares the top bin with infinity."""
        double_value = col(self.value).cast("double")
        signed_log = nanvl(
            signum(double_value) * log1p(F.abs(double_value)), lit(math.inf)
        )
        return floor(signed_log * BINS_PER_LOG_UNIT)

    def sub_band(self) -> Column:
        """Return a value's sub-bin within the bin selected by `narrow`."""
        value, low, high = (
            col(name).cast("double") for name in (self.value, "_low", "_high")
        )
        return width_bucket(value, low, high, NUM_SUB_BINS)

    def band_with_quantile(self, counts_df: DataFrame, bin_expr: Column) -> DataFrame:
        """Return the bin that contains each key's quantile, with its `_low` and `_high` bounds."""
        bins_df = counts_df.groupBy(*self.keys, bin_expr.alias("_band")).agg(
            F.sum("count").alias("count"),
            F.min(self.value).alias("_low"),
            F.max(self.value).alias("_high"),
            F.max("_below").alias("_below"),
            F.max("_total").alias("_total"),
        )
        bin_count = col("count")
        rows_below = col("_below")
        key_window = Window.partitionBy(*self.keys)
        cumulative_df = bins_df.withColumns(
            {
                "_below": rows_below
                + F.sum(bin_count).over(key_window.orderBy("_low"))
                - bin_count,
                "_total": coalesce("_total", F.sum(bin_count).over(key_window)),
            }
        )
        target = col("_total") * self.percent
        selected_df = cumulative_df.filter(
            (rows_below * 100 < target) & (target <= (rows_below + bin_count) * 100)
        )
        return selected_df.select(*self.keys, "_low", "_high", "_below", "_total")

    def narrow(self, counts_df: DataFrame, bin_expr: Column) -> DataFrame:
        """Materialize the value counts within the bin that contains each key's quantile."""
        bins_df = self.band_with_quantile(counts_df, bin_expr)
        in_bin = col(self.value).between(col("_low"), col("_high"))
        values_df = counts_df.select(*self.keys, self.value, "count")
        candidates_df = lookup_join(
            values_df, bins_df, self.keys, "inner", null_safe=True, condition=in_bin
        )
        value_counts_df = candidates_df.groupBy(*bins_df.columns, self.value).agg(
            F.sum("count").alias("count")
        )
        return materialize(value_counts_df)
