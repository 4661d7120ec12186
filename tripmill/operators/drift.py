"""Detect distribution drift in numeric columns, which row-level validation can't catch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    get,
    least,
    lit,
    log,
    stack,
    try_divide,
    when,
)

# Each bin's upper edge is about 65% above its lower edge, so all doubles fit in under 3,000 bins.
BINS_PER_LOG_UNIT = 2
# Greater than the logarithm of any finite double.
MAX_LOG_VALUE = 711.0
# The conventional threshold for the population stability index (PSI).
PSI_DRIFT_THRESHOLD = 0.1


def compare_distributions(
    baseline: DataFrame, current: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the population stability index between two tables, per key and `column_name`.

    Values are counted in fixed log-scale bins, so each table is scanned only once. Nulls get their
    own bin, and NaN is treated as infinity. `stability_index` is null unless both tables have
    rows. `has_drifted` allows for sampling noise, which inflates the index for small samples.
    """
    baseline_rows = col("first_rows")
    current_rows = col("later_rows")
    window = Window.partitionBy(*keys, "column_name")
    # Add 0.5 to each bin count to avoid log(0) for empty bins.
    baseline_share, current_share = (
        (n + 0.5) / F.sum(n + 0.5).over(window) for n in (baseline_rows, current_rows)
    )
    totals = (
        _count_bins(baseline, current, keys, columns)
        .withColumn(
            "_shift",
            (current_share - baseline_share) * log(current_share / baseline_share),
        )
        .groupBy(*keys, "column_name")
        .agg(
            F.sum(baseline_rows).alias("first_rows"),
            F.sum(current_rows).alias("later_rows"),
            F.sum("_shift").alias("_shift"),
            count("*").alias("_bands"),
        )
    )
    psi = when(least(baseline_rows, current_rows) > 0, col("_shift"))
    sampling_noise = try_divide("_bands", baseline_rows) + try_divide(
        "_bands", current_rows
    )
    has_drifted = (psi > PSI_DRIFT_THRESHOLD + 2 * sampling_noise).eqNullSafe(True)
    result = totals.withColumns({"stability_index": psi, "has_drifted": has_drifted})
    return result.drop("_shift", "_bands")


def _count_bins(
    baseline: DataFrame, current: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    # Identify columns by position until after the aggregation, as grouping by integers is faster.
    stack_args = [
        arg
        for position, name in enumerate(columns)
        for arg in (lit(position), _band(name))
    ]
    stacked = stack(lit(len(columns)), *stack_args).alias("_place", "_band")
    return (
        baseline.select(*keys, lit(True).alias("_first"), *columns)
        .union(current.select(*keys, lit(False), *columns))
        .select(*keys, "_first", stacked)
        .groupBy(*keys, "_place", "_band")
        .agg(
            count_if("_first").alias("first_rows"),
            count_if(~col("_first")).alias("later_rows"),
        )
        .withColumn("column_name", get(lit(list(columns)), "_place"))
    )


def _band(column_name: str) -> Column:
    value = col(column_name).cast("double")
    bin_index = ceil(
        least(log(1 + F.abs(value)), lit(MAX_LOG_VALUE)) * BINS_PER_LOG_UNIT
    )
    return when(value >= 0, bin_index).when(value < 0, -bin_index)
