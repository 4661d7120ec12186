"""File sources configured by a job specification."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tripmill import storage

log = logging.getLogger(__name__)

FORMATS = ("parquet", "csv", "json", "orc")

# Reader options for CSV with doubled inner quotes. The second stops NUL from acting as an escape.
QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Per-format reader options for a lossless round trip with `LOSSLESS_WRITE_OPTIONS`.
LOSSLESS_READ_OPTIONS = {
    "csv": {
        **QUOTE_ESCAPE_OPTIONS,
        "multiLine": "true",
        "lineSep": "\n",
        # An unquoted empty field is always null. A null marker that never occurs in the data (two
        # Unicode noncharacters) ensures a quoted empty field is read as an empty string.
        "nullValue": "\ufdd0\uffff",
    },
    "json": {},
    "orc": {},
    "parquet": {},
}


@dataclass(frozen=True)
class Source:
    """A file source. Set `schema` (StructType or DDL) to skip schema inference for CSV and JSON."""

    path: str
    format: str
    options: Mapping[str, str] = field(default_factory=dict)
    schema: StructType | str | None = None

    def check(self) -> None:
        """Raise `ValueError` if the configuration is invalid. Does not access the filesystem."""
        if not isinstance(self.path, str) or not self.path:
            raise ValueError("a source needs a path")
        if str(self.format).lower() not in FORMATS:
            raise ValueError(
                f"source format must be one of {FORMATS}, not {self.format!r}"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Load the source lazily and log its schema. Rows are scanned only for schema inference."""
        self.check()
        reader = spark.read.format(self.format.lower()).options(**self.options)
        df = reader.load(self.path, schema=self.schema)
        log.info("Source %s has schema %s", self.path, df.schema.simpleString())
        return df


def read_deliveries(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet paths as one DataFrame, merging schemas by name. Missing columns are null."""
    return spark.read.option("mergeSchema", "true").parquet(*paths)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema and a size known to the optimizer."""
    return spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if `path` does not exist."""
    if not storage.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)
