"""Join a large fact table with a lookup table of unknown size."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, lit, sequence
from pyspark.sql.types import DataType

from tripmill.operators.sizing import can_broadcast, has_known_size, materialize
from tripmill.operators.skew import (
    find_hot_keys,
    deterministic_salt,
    with_salt_bucket_count,
)

log = logging.getLogger(__name__)

JOIN_TYPES = ("left", "inner", "left_semi", "left_anti")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
    *,
    null_safe: bool = False,
    condition: Column | None = None,
    try_broadcast: bool = True,
) -> DataFrame:
    """Join `facts` to `lookup`, with the same result as a plain equi-join.

    The lookup is broadcast if it is small enough, which avoids shuffling the facts. A lookup
    derived from a large input is materialized first to measure its actual size. If it is still too
    large, or the caller knows it is and disables `try_broadcast`, both sides are shuffled and the
    fact table's hot keys are salted across several tasks.

    `on` lists the join keys common to both sides, or maps fact keys to lookup keys. Common keys
    appear once in the result. Null keys match each other only if `null_safe` is set.
    `condition` is an additional join predicate.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"join type must be one of {JOIN_TYPES}, not {how!r}")
    key_map = dict(on) if isinstance(on, Mapping) else {key: key for key in on}
    key_fields = zip(
        facts.select(*key_map).schema, lookup.select(*key_map.values()).schema
    )
    key_types = [
        _get_comparison_type(facts.sparkSession, a.dataType, b.dataType)
        for a, b in key_fields
    ]
    fact_keys = [col(key).cast(key_type) for key, key_type in zip(key_map, key_types)]
    lookup_keys = [f"_lookup_{key}" for key in key_map]
    cast_keys = [
        col(key).cast(key_type) for key, key_type in zip(key_map.values(), key_types)
    ]
    shared_keys = [key for key in key_map if key_map[key] == key]
    lookup = lookup.withColumns(dict(zip(lookup_keys, cast_keys))).drop(*shared_keys)

    join_conditions = [
        left.eqNullSafe(col(right)) if null_safe else left == col(right)
        for left, right in zip(fact_keys, lookup_keys)
    ]
    if condition is not None:
        join_conditions.append(condition)

    if try_broadcast and not (can_broadcast(lookup) or has_known_size(lookup)):
        lookup = materialize(lookup)
    if try_broadcast and can_broadcast(lookup):
        lookup = broadcast(lookup)
    elif (hot_keys := find_hot_keys(facts, fact_keys)) is not None:
        log.info("Splitting the hot values of %s for a shuffled join", list(key_map))
        facts = with_salt_bucket_count(
            facts.withColumn("_slice", deterministic_salt()), hot_keys, fact_keys
        )
        facts = facts.withColumn("_slice", col("_slice") % col("_slices")).drop(
            "_slices"
        )
        all_salts = explode(sequence(lit(0), col("_slices") - 1))
        lookup = with_salt_bucket_count(lookup, hot_keys, lookup_keys).withColumn(
            "_lookup_slice", all_salts
        )
        join_conditions.append(col("_slice") == col("_lookup_slice"))
    return facts.join(lookup, join_conditions, how).drop(
        *lookup_keys, "_slice", "_slices", "_lookup_slice"
    )


def _get_comparison_type(
    spark: SparkSession, left_type: DataType, right_type: DataType
) -> DataType | str:
    """Return the common type that the session coerces two types to in an equality comparison."""
    if left_type == right_type:
        return left_type
    comparison_df = spark.range(0).select(
        lit(None).cast(left_type) == lit(None).cast(right_type)
    )
    resolved_expr = (
        comparison_df._jdf.queryExecution().analyzed().projectList().head().child()
    )
    return resolved_expr.left().dataType().sql()
