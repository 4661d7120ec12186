"""DataFrame helpers shared by the corpus operators. None of them runs Python on an executor."""

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, struct, xxhash64

from tripmill.storage import new_scratch_path, scratch_scope


def settled(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transform to checkpoint its result to shared storage and free intermediate data.

    Its scratch tables are deleted immediately. Spark deletes shuffle files only when their plan is
    garbage collected, so a JVM GC is also requested. A job's peak disk usage is then that of its
    largest step rather than the sum of all steps.
    """

    @wraps(step)
    def wrapper(table: DataFrame, *args, **kwargs) -> DataFrame:
        spark = table.sparkSession
        path = new_scratch_path(spark, "table")
        with scratch_scope():
            result = step(table, *args, **kwargs)
            result.write.parquet(path)
        checkpointed = spark.read.schema(result.schema).parquet(path)
        # Spark keeps a reference to its latest plan until another one has run.
        checkpointed.isEmpty()
        spark._jvm.System.gc()
        return checkpointed

    return wrapper


@settled
def settle(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and free the shuffle files that produced it."""
    return table


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, salting the join keys to handle skew.

    The salt is a hash of the `spread_by` column, and each lookup row is replicated only for the
    salts that occur with its key. `df` is read twice, so it should be materialized or cheap.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_salts)))
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def row_as_struct(table: DataFrame) -> Column:
    """Pack all columns into a struct named `row` to avoid name collisions with temporary columns."""
    return struct(table["*"]).alias("row")
