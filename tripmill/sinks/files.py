"""File sinks configured by a job specification."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from tripmill.operators.sizing import is_plain_scan
from tripmill.operators.skew import deterministic_salt
from tripmill.sources.files import LOSSLESS_READ_OPTIONS

log = logging.getLogger(__name__)

SAVE_MODES = ("overwrite", "append", "ignore", "errorifexists")

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Per-format writer options for a lossless round trip with `LOSSLESS_READ_OPTIONS`.
# By default Spark trims CSV strings, omits null JSON fields and drops microseconds.
LOSSLESS_WRITE_OPTIONS = {
    "csv": {
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        **_MICROSECOND_TIMESTAMP_OPTIONS,
    },
    "json": {"ignoreNullFields": "false", **_MICROSECOND_TIMESTAMP_OPTIONS},
    "orc": {},
    "parquet": {},
}


@dataclass(frozen=True)
class Sink:
    """Output location and write options for any file format that Spark supports.

    `max_files` caps the number of write tasks, and thus data files per directory; 0 or less means
    no limit. With `partition_by`, an overwrite replaces only the partitions present in the input.
    """

    path: str
    format: str = "parquet"
    mode: str = "overwrite"
    max_files: int = 0
    options: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not isinstance(self.mode, str) or self.mode.lower() not in SAVE_MODES:
            raise ValueError(
                f"save mode must be one of {SAVE_MODES}, not {self.mode!r}"
            )

    def check(self) -> None:
        """Raise `ValueError` if the configuration is invalid. Does not access the filesystem."""
        if not all(
            isinstance(value, str) and value for value in (self.path, self.format)
        ):
            raise ValueError("a sink needs a path and a format")
        if not isinstance(self.max_files, int):
            raise ValueError(
                f"a sink's file limit must be an integer, not {self.max_files!r}"
            )

    def write(self, df: DataFrame) -> None:
        """Write `df` using the configured save mode."""
        self.check()
        options = {"partitionOverwriteMode": "dynamic"}
        if self.max_files > 0:
            df = limit_partitions(df, self.max_files)
            options["maxRecordsPerFile"] = "0"
        writer = df.write.format(self.format).mode(self.mode.lower())
        options |= self._options_for(df.columns, empty_field='""')
        writer.options(**options).partitionBy(self.partition_by).save(self.path)
        log.info("Wrote %s as %s (%s)", self.path, self.format, self.mode)

    def read_back(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the sink's current contents using the schema they were written with."""
        reader = spark.read.format(self.format).schema(schema)
        if self.format.lower() == "csv":
            reader = reader.option("multiLine", "true")
        stored_df = reader.options(
            **self._options_for(schema.names, empty_field="")
        ).load(self.path)
        return stored_df.select(*(f"`{name}`" for name in schema.names))

    def _options_for(
        self, columns: Sequence[str], empty_field: str
    ) -> Mapping[str, str]:
        """Return the sink's options, adding a `nullValue` for single-column CSV if none is set.

        A null would otherwise be a blank line, which readers skip. Default readers parse `""` as
        null. `LOSSLESS_READ_OPTIONS` parses it as an empty string and uses its own null marker.
        """
        is_single_column_csv = (
            self.format.lower() == "csv" and len(columns) - len(self.partition_by) == 1
        )
        if not is_single_column_csv or self.options.get("nullValue"):
            return self.options
        is_lossless = LOSSLESS_WRITE_OPTIONS["csv"].items() <= self.options.items()
        null_marker = (
            LOSSLESS_READ_OPTIONS["csv"]["nullValue"] if is_lossless else empty_field
        )
        return {**self.options, "nullValue": null_marker}


def limit_partitions(df: DataFrame, max_partitions: int) -> DataFrame:
    """Merge adjacent partitions down to at most `max_partitions`, preserving row order.

    A plain `coalesce` would also reduce the parallelism of the upstream scan, filter or window.
    Adding a shuffle boundary lets those run at full parallelism, so the final tasks only copy
    rows.
    """
    if is_plain_scan(df):
        return df.coalesce(max_partitions)
    return (
        df.withColumns(
            {
                "_origin": deterministic_salt(),
                "_position": monotonically_increasing_id(),
            }
        )
        .repartitionByRange(max_partitions, "_origin")
        .sortWithinPartitions("_position")
        .drop("_origin", "_position")
    )


def rebalance_for_write(df: DataFrame, *partition_by: str) -> DataFrame:
    """Add a rebalance hint to avoid writing one small file per task in every partition."""
    return df.hint("rebalance", *partition_by)


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with `df` as Parquet and read it back."""
    sink = Sink(path)
    sink.write(df)
    return sink.read_back(df.sparkSession, df.schema)
