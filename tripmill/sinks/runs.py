"""A Parquet table partitioned by run ID, so that a retry overwrites only its own partition."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tripmill import storage

RUN_ID_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


def validate_run_id(run_id: str) -> str:
    """Return `run_id`, or raise `ValueError` if it is not a safe directory name."""
    if not RUN_ID_PATTERN.fullmatch(run_id):
        raise ValueError(
            f"a run id may hold letters, digits, '_', '.' and '-', not {run_id!r}"
        )
    return run_id


@dataclass(frozen=True)
class RunTable:
    """A table stored under `<path>/run_id=<id>`. A run often ingests a single data delivery."""

    spark: SparkSession
    path: str

    def replace(self, run_id: str, df: DataFrame) -> None:
        """Overwrite the run's partition with `df`, even if `df` is empty."""
        df.write.mode("overwrite").parquet(self._folder(run_id))

    def finish(self, run_id: str) -> None:
        """Write a marker file indicating that the run and its downstream outputs are complete."""
        storage.write_text(self.spark, f"{self._folder(run_id)}/_FINISHED", "")

    def is_finished(self, run_id: str) -> bool:
        """Return whether `finish` was called since the run was last overwritten."""
        return storage.exists(self.spark, f"{self._folder(run_id)}/_FINISHED")

    def read(self, schema: StructType) -> DataFrame:
        """Read all runs, returning the columns of `schema` followed by `run_id`."""
        schema_with_run_id = StructType([*schema, StructField("run_id", StringType())])
        return self.spark.read.schema(schema_with_run_id).parquet(self.path)

    def _folder(self, run_id: str) -> str:
        return f"{self.path}/run_id={validate_run_id(run_id)}"
