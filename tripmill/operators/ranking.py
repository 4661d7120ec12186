"""Top-k per group, with ties."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, rank

from tripmill.operators.joins import lookup_join
from tripmill.operators.sizing import materialize
from tripmill.operators.skew import deterministic_salt


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], value_col: str, k: int, rank_col: str
) -> DataFrame:
    """Return the rows ranked at most `k` within each key, by descending `value_col`.

    The rank, added as `rank_col`, is one plus the number of rows with a greater value, so all ties
    are kept. Each partition first selects its local top `k`. Only the distinct values of those
    candidates are ranked in a single task, so neither large groups nor large ties cause skew.
    """
    local_rank = rank().over(
        Window.partitionBy(*keys, "_origin").orderBy(desc(value_col))
    )
    candidates_df = materialize(
        df.withColumn("_origin", deterministic_salt())
        .withColumn(rank_col, local_rank)
        .filter(col(rank_col) <= k)
        .drop("_origin", rank_col)
    )
    cumulative_count = F.sum("_ties").over(
        Window.partitionBy(*keys).orderBy(desc(value_col))
    )
    ranks_df = (
        candidates_df.groupBy(*keys, value_col)
        .agg(count("*").alias("_ties"))
        .select(*keys, value_col, (cumulative_count - col("_ties") + 1).alias(rank_col))
        .filter(col(rank_col) <= k)
    )
    return lookup_join(
        candidates_df, ranks_df, [*keys, value_col], "inner", null_safe=True
    )
