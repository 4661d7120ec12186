"""The transform step of a job: a SQL statement, or a function registered under a name.

A transform returns its tables and the runner writes them afterwards, so a missing column fails
the job before any output has changed.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Temp view name that exposes the job's main source to SQL statements.
SOURCE_VIEW = "raw_data"

_TRAILING_SEMICOLONS = re.compile(r""";(?:[;\s]|--[^\n'"]*+)*\Z""")


@dataclass(frozen=True)
class JobContext:
    """Side tables and job settings passed to a registered transform with the main source."""

    side_tables: Mapping[str, DataFrame] = field(default_factory=dict)
    dead_letter_path: str | None = None
    quarantine_unclassified: bool = False

    def side_table(self, name: str) -> DataFrame:
        """Return a required side table, raising `LookupError` if it is missing."""
        if name not in self.side_tables:
            raise LookupError(f"the transform needs a side source called {name!r}")
        return self.side_tables[name]


@dataclass(frozen=True)
class TransformOutput:
    """The output DataFrames of a transform.

    `result` is written to the sink, each of `kpi_tables` to one Parquet file under the KPI base
    path, and `dead_letters` to the dead-letter directory. Set `dead_letter_count`, if known, to
    avoid an extra scan.
    """

    result: DataFrame
    kpi_tables: Mapping[str, DataFrame] = field(default_factory=dict)
    dead_letters: DataFrame | None = None
    dead_letter_count: int | None = None


Transform = Callable[[DataFrame, JobContext], DataFrame | TransformOutput]

_transform_registry: dict[str, Transform] = {}


def register_transform(name: str) -> Callable[[Transform], Transform]:
    """Return a decorator that registers a transform for job files as `"transformName": name`."""

    def register(transform: Transform) -> Transform:
        if _transform_registry.setdefault(name, transform) is not transform:
            raise ValueError(f"another transform is already registered as {name!r}")
        return transform

    return register


def get_registered_transforms() -> dict[str, Transform]:
    """Return a copy of the registry of user-defined transforms."""
    return dict(_transform_registry)


def apply_sql(statement: str, source: DataFrame, context: JobContext) -> DataFrame:
    """Run a SQL statement with the source (`raw_data`) and side tables registered as temp views.

    A side table named `raw_data` shadows the source. The views exist only while the statement is
    analysed, so concurrent jobs each need their own session.
    """
    with ExitStack() as stack:
        for name, table in {SOURCE_VIEW: source, **context.side_tables}.items():
            stack.enter_context(_scoped_temp_view(name, table))
        return source.sparkSession.sql(statement)


def wrap_as_subquery(statement: str) -> str:
    """Parenthesize a statement so that queries are unaffected but commands such as INSERT fail."""
    return f"({_TRAILING_SEMICOLONS.sub('', statement)}\n)"


@contextmanager
def _scoped_temp_view(name: str, table: DataFrame) -> Iterator[None]:
    spark = table.sparkSession
    quoted = "`" + name.replace("`", "``") + "`"
    view_exists = (
        spark.catalog.tableExists(quoted) and spark.catalog.getTable(quoted).isTemporary
    )
    shadowed_view = spark.table(quoted) if view_exists else None
    table.createOrReplaceTempView(quoted)
    try:
        yield
    finally:
        spark.catalog.dropTempView(name)
        if shadowed_view is not None:
            shadowed_view.createTempView(quoted)
