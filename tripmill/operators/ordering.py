"""Global sorts, row numbers and lags that avoid sending a whole table or hot key to one task."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, explode, floor, lag, sequence
from pyspark.sql.types import StructType

from tripmill.operators.sizing import (
    FILE_BYTES,
    ROWS_PER_TASK,
    has_known_size,
    get_input_bytes,
    materialize,
)
from tripmill.operators.skew import (
    find_hot_keys,
    deterministic_salt,
    with_salt_bucket_count,
)
from tripmill.storage import new_scratch_path

# Caps the rows per sorted file at this multiple of `ROWS_PER_TASK`, however well they compress.
TASKS_PER_SORTED_FILE = 4
# Spark pads part file numbers to five digits; beyond that, files would no longer sort by name.
MAX_SORTED_FILES = 100_000


def sort_into_partitions(
    df: DataFrame, order_by: Sequence[Column | str], files: int | None = None
) -> DataFrame:
    """Range-partition and sort a DataFrame, with one partition per output file.

    The source partition is the tiebreaker, so even a long run of equal rows is split across
    partitions. `files` defaults to one per `FILE_BYTES` of input, which is materialized first if
    its size is unknown. The count is explicit because adaptive query execution would coalesce
    partitions of equal rows again, as they compress so well.
    """
    if files is None:
        df = df if has_known_size(df) else materialize(df)
        files_by_row_count = df.count() // (
            TASKS_PER_SORTED_FILE * ROWS_PER_TASK.of(df)
        )
        files = max(get_input_bytes(df) // FILE_BYTES.of(df), files_by_row_count) + 1
    return (
        df.withColumn("_origin", deterministic_salt())
        .repartitionByRange(min(files, MAX_SORTED_FILES), *order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
    )


def write_sorted(
    df: DataFrame, order_by: Sequence[Column | str], path: str, files: int | None = None
) -> None:
    """Overwrite `path` with Parquet files that are globally sorted when read in file name order."""
    sorted_df = sort_into_partitions(df, order_by, files)
    sorted_df.write.mode("overwrite").option("maxRecordsPerFile", 0).parquet(path)


def read_with_row_numbers(
    spark: SparkSession, path: str, schema: StructType, output_col: str
) -> DataFrame:
    """Read the output of `write_sorted`, adding a 1-based global row number as `output_col`.

    A row number is the file's starting offset plus the row's index in that file. Only one count per
    file (at most `MAX_SORTED_FILES`) is collected and broadcast; the rows aren't shuffled.
    """
    df = (
        spark.read.schema(schema)
        .parquet(path)
        .withColumns(
            {"_file": col("_metadata.file_name"), "_row": col("_metadata.row_index")}
        )
    )
    rows_per_file = dict(sorted(df.groupBy("_file").count().collect()))
    start_rows = list(accumulate(rows_per_file.values(), initial=1))[:-1]
    offsets = pa.table(
        {
            "_file": pa.array(list(rows_per_file), pa.string()),
            "_start": pa.array(start_rows, pa.int64()),
        }
    )
    return df.join(broadcast(spark.createDataFrame(offsets)), "_file").select(
        (col("_start") + col("_row")).alias(output_col),
        *(f"`{column}`" for column in schema.names),
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Prepend `output_col`, a 1-based global row number ordered by `order_by`."""
    path = new_scratch_path(df.sparkSession, "sorted")
    write_sorted(df, order_by, path)
    return read_with_row_numbers(df.sparkSession, path, df.schema, output_col)


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    offset: int,
    output_col: str,
) -> DataFrame:
    """Add `output_col`: `value_col` lagged by `offset` rows within each key.

    Non-skewed keys use a plain window. Rows with hot keys are numbered and split into buckets, and
    each bucket also gets a copy of the last `offset` rows of the previous one.
    """
    lagged_value = lag(value_col, offset)
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df.withColumn(output_col, lagged_value.over(key_window))

    tagged_df = with_salt_bucket_count(df, hot_keys, keys)
    skewed_df = tagged_df.filter(col("_slices") > 1).drop("_slices")
    non_skewed_df = tagged_df.filter(col("_slices") == 1).drop("_slices")
    rows_per_bucket = max(ROWS_PER_TASK.of(df), offset)
    primary_bucket = floor(col("_place") / rows_per_bucket)
    overlap_bucket = floor((col("_place") + offset) / rows_per_bucket)
    skewed_with_lag = (
        with_row_numbers(skewed_df, [*keys, *order_by], "_place")
        .withColumn("_slice", explode(sequence(primary_bucket, overlap_bucket)))
        .withColumn(
            output_col,
            lagged_value.over(Window.partitionBy(*keys, "_slice").orderBy("_place")),
        )
        .filter(col("_slice") == primary_bucket)
        .drop("_place", "_slice")
    )
    return non_skewed_df.withColumn(
        output_col, lagged_value.over(key_window)
    ).unionByName(skewed_with_lag)
