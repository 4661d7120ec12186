"""Load the corpus tables, each stored as `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.sources.tables import table_path


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `pages` or `embeddings`, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, name))
