"""Mix sources to target weights by sampling on a hash of the document id.

A source's target is met by full passes over it, plus the documents whose hash is below a threshold.
The threshold comes from a histogram of word counts by leading hash bits, and only the bucket in
which the budget runs out is refined using the next bits. Documents are never sorted, and samples
are nested: the sample for a smaller budget is a subset of the sample for a larger one.

This module uses only built-in DataFrame operations.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    floor,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from tripmill.llm.frames import row_as_struct
from tripmill.operators.joins import lookup_join
from tripmill.operators.ordering import with_row_numbers
from tripmill.operators.sizing import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HASH_BITS = 60


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Materialize `doc_id`, `source` and `size` (word count, 0 for null text) for every row."""
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
    return materialize(
        documents.select("doc_id", "source", word_count.cast("bigint").alias("size"))
    )


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    ranked = with_row_numbers(
        sizes.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", get(lit(list(map(float, cycle))), cycle_index).alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_passes: int = 3,
    bucket_bits: int = 12,
) -> DataFrame:
    """Compute each source's sampling plan: `source_size`, `target`, full `passes` and `threshold`.

    `sizes` is the output of `compute_document_sizes`. A fraction `share` of all words is allocated
    across sources by `weights` (`source`, `weight`; rows for the same source are summed). A target
    is capped at `max_passes` times the source's size, and the excess is redistributed among the
    other sources. A null source is treated like any other. A source with no positive weight or no
    words gets nothing. The sampled word count differs from the target by at most half the size of
    the document at the threshold.
    """
    if share < 0 or max_passes < 1 or HASH_BITS % bucket_bits:
        raise ValueError(
            f"need share >= 0, max_passes >= 1 and bucket_bits dividing {HASH_BITS}"
        )
    sources = _compute_source_targets(sizes, weights, share, max_passes)
    passes = coalesce(floor(try_divide("target", "source_size")), lit(0))
    budgets = sources.select(
        "*",
        passes.alias("passes"),
        (col("target") - passes * col("source_size")).alias("rest"),
    )
    candidates = sizes.select("source", "size", _sampling_hash().alias("draw"))
    resolved_plans = []
    for low_bits in range(HASH_BITS - bucket_bits, -1, -bucket_bits):
        candidates = candidates.withColumn("bucket", shiftright("draw", low_bits))
        cutoff_buckets = materialize(_find_cutoff_buckets(candidates, budgets))
        has_single_hash = col("lowest") == col("highest")
        should_round_up = col("rest") * 2 > col("words")
        threshold = (col("lowest") + should_round_up.cast("bigint")).alias("threshold")
        resolved_plans.append(
            cutoff_buckets.filter(has_single_hash).select(
                *sources.columns, "passes", threshold
            )
        )
        unresolved = cutoff_buckets.filter(~has_single_hash)
        if unresolved.isEmpty():
            break
        budgets = unresolved.select(budgets.columns)
        join_keys = ["source", "bucket"]
        candidates = materialize(
            lookup_join(
                candidates,
                unresolved.select(join_keys),
                join_keys,
                "left_semi",
                null_safe=True,
            )
        )
    return materialize(reduce(DataFrame.unionByName, resolved_plans))


def add_copy_counts(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each row (`doc_id`, `source`) to its source's plan and add its number of `copies`.

    Rows with the same id, or with null ids, hash alike and so get the same count within a source.
    """
    extra_copy = (_sampling_hash() < col("threshold")).cast("bigint")
    with_plan = lookup_join(df, plan, ["source"], null_safe=True)
    return with_plan.withColumn("copies", coalesce(col("passes") + extra_copy, lit(0)))


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document as many times as the plan specifies, with all columns unchanged."""
    with_counts = add_copy_counts(
        documents.select("doc_id", "source", row_as_struct(documents)), plan
    )
    return with_counts.select(inline(array_repeat("row", col("copies").cast("int"))))


def _sampling_hash() -> Column:
    return shiftrightunsigned(xxhash64(lit("mix"), "doc_id"), 64 - HASH_BITS)


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_passes: int
) -> DataFrame:
    """Water-fill targets: raise the words per unit weight until uncapped sources take the rest."""
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        lookup_join(source_sizes, source_weights, ["source"], null_safe=True)
    )
    weight = greatest("weight", lit(0.0))
    max_words = col("source_size").cast("double") * max_passes
    level = 0.0
    while True:
        is_capped = weight * level >= max_words
        remaining_budget = F.sum("source_size") * share - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level * (1 + 1e-12):
            target = least(weight * level, max_words).alias("target")
            return sources.select("source", "source_size", target)
        level = next_level


def _find_cutoff_buckets(candidates: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the bucket in which each source's remaining budget (`rest`) runs out.

    The returned `rest` is reduced by the words in earlier buckets. The window processes one row per
    bucket, regardless of how many documents a source has.
    """
    histogram = candidates.groupBy(col("source").alias("counted"), "bucket").agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    bucket_window = Window.partitionBy("counted").orderBy("bucket")
    cumulative = histogram.withColumns(
        {
            "before": F.sum("words").over(bucket_window) - col("words"),
            "is_last": lead("bucket").over(bucket_window).isNull(),
        }
    )
    return (
        lookup_join(cumulative, budgets, {"counted": "source"}, "inner", null_safe=True)
        .withColumn("rest", col("rest") - col("before"))
        .filter((col("rest") >= 0) & ((col("rest") < col("words")) | col("is_last")))
    )
