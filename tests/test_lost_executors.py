"""Test salted and range-partitioned plans when shuffle files are lost partway through a query."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, rand, when

from tests.support import assert_rows_equal, settings
from tripmill.operators.joins import lookup_join
from tripmill.operators.ordering import with_lag, sort_into_partitions

ROWS = [(0 if n % 2 else n, n) for n in range(1, 601)]


@pytest.fixture
def facts(spark, large):
    """Yield a DataFrame whose row order changes on each recomputation, as shuffle output can."""

    def randomize_row_order(batches):
        for batch in batches:
            yield batch.sample(frac=1)

    key = when(col("id") % 2 == 1, 0).otherwise(col("id"))
    df = spark.range(1, 601, numPartitions=4).select(
        key.alias("key"), col("id").alias("n")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield df.mapInPandas(randomize_row_order, df.schema)


def collect_with_shuffle_loss(df: DataFrame) -> list[tuple]:
    """Collect the even partitions, unregister all shuffle outputs, then collect the odd ones."""
    sc, rdd = df.sparkSession.sparkContext, df.rdd
    partition_ids = range(rdd.getNumPartitions())
    rows_before_loss = sc.runJob(rdd, list, list(partition_ids[::2]))
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    rows_after_loss = sc.runJob(rdd, list, list(partition_ids[1::2]))
    return [tuple(row) for row in rows_before_loss + rows_after_loss]


def test_random_salt_drops_and_duplicates_rows(facts):
    salted = facts.repartition(8, floor(rand(seed=1) * 64))
    assert sorted(collect_with_shuffle_loss(salted)) != sorted(ROWS)


def test_salted_join_returns_each_row_exactly_once(spark, facts):
    joined = lookup_join(facts, spark.range(601).toDF("key"), ["key"], "inner")
    assert_rows_equal(collect_with_shuffle_loss(joined), ROWS)


def test_sort_splitting_hot_key_returns_each_row_exactly_once(facts):
    assert_rows_equal(
        collect_with_shuffle_loss(sort_into_partitions(facts, ["key"])), ROWS
    )


def test_lag_is_correct_after_shuffle_loss(facts):
    result = with_lag(facts, ["key"], ["n"], "n", 1, "earlier")
    expected = [(key, n, n - 2 if key == 0 and n > 1 else None) for key, n in ROWS]
    assert_rows_equal(collect_with_shuffle_loss(result), expected)
