"""Run a single job: read its sources, apply its transform and write the outputs."""

import logging
import operator
import posixpath
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmill import storage
from tripmill.plans.builtin import BUILTIN_TRANSFORMS
from tripmill.plans.reports import REPORT_TRANSFORMS
from tripmill.plans.spec import JobSpec, load_spec
from tripmill.plans.transforms import (
    JobContext,
    Transform,
    TransformOutput,
    apply_sql,
    wrap_as_subquery,
    get_registered_transforms,
)
from tripmill.session import run_concurrently
from tripmill.sinks.dead_letters import quarantine
from tripmill.sinks.files import Sink
from tripmill.sinks.runs import validate_run_id
from tripmill.sources.files import Source

log = logging.getLogger(__name__)

# Spark setting that provides the KPI base path when the run options don't.
KPI_BASE_PATH_SETTING = "spark.etl.kpi.basePath"


@dataclass(frozen=True)
class RunOptions:
    """Per-run options that are not part of the job specification.

    With `run_id`, a retry overwrites its own dead-letter rows instead of appending duplicates.
    `quarantine_unclassified` also dead-letters rows that are only missing a validated value.
    `transforms` adds named transforms, which take precedence over registered and built-in ones.
    """

    kpi_base_path: str | None = None
    run_id: str | None = None
    quarantine_unclassified: bool = False
    transforms: Mapping[str, Transform] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.run_id is not None:
            validate_run_id(self.run_id)


@dataclass(frozen=True)
class WrittenTable:
    """The sink and schema of a table written by a job."""

    sink: Sink
    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table back from its sink."""
        return self.sink.read_back(spark, self.schema)


@dataclass(frozen=True)
class JobResult:
    """The tables written by a completed job."""

    result: WrittenTable
    kpi_tables: Mapping[str, WrittenTable]


def run_job_file(
    spark: SparkSession,
    path: str,
    options: RunOptions = RunOptions(),
    resolve_paths: Callable[[JobSpec], JobSpec] = lambda spec: spec,
) -> JobResult:
    """Load a job file, apply `resolve_paths` to its specification and run the job.

    Raises `SpecError` if the file is rejected, and the original error if the job fails.
    """
    return run_job(spark, resolve_paths(load_spec(path, spark)), options)


@storage.scratch_scope()
def run_job(
    spark: SparkSession, spec: JobSpec, options: RunOptions = RunOptions()
) -> JobResult:
    """Run a job. The sink is written last, after any dead-letter rows and KPI tables.

    Writes are not atomic across outputs, but a job that overwrites its sink can be rerun after any
    failure. A job that would delete a source or one of its other outputs fails before writing.
    """
    log.info("Starting job %s in %s mode", spec.name, spec.mode)
    output = _read_and_transform(
        spark, spec, options, lambda source: source.read(spark)
    )
    kpi_tables = _write_side_outputs(spark, output, spec, options)
    already_written = any(
        output.kpi_tables[name] is output.result
        and _is_same_sink(spark, table.sink, spec.sink)
        for name, table in kpi_tables.items()
    )
    if not already_written:
        spec.sink.write(output.result)
    log.info("Job %s is done", spec.name)
    return JobResult(WrittenTable(spec.sink, output.result.schema), kpi_tables)


@storage.scratch_scope()
def rehearse_job(
    spark: SparkSession, spec: JobSpec, options: RunOptions = RunOptions()
) -> StructType:
    """Dry-run a job's transform on zero-row versions of its sources and return the result schema.

    This catches an invalid path, name, column or type early, and writes none of the job's outputs.
    """
    if spec.mode == "sql":
        spec = replace(spec, transform=wrap_as_subquery(spec.transform))
    output = _read_and_transform(
        spark, spec, options, lambda source: source.read(spark).limit(0)
    )
    return output.result.schema


def _read_and_transform(
    spark: SparkSession,
    spec: JobSpec,
    options: RunOptions,
    read_source: Callable[[Source], DataFrame],
) -> TransformOutput:
    spec.check()
    protected_paths = [source.path for source in spec.sources] + [spec.dead_letter_path]
    _check_safe_overwrite(spark, spec.sink, protected_paths)
    transform = _resolve_transform(spec, options)
    main_df, *side_dfs = run_concurrently(spark, read_source, spec.sources)
    side_tables = dict(zip(spec.side_sources, side_dfs))
    context = JobContext(
        side_tables, spec.dead_letter_path, options.quarantine_unclassified
    )
    output = transform(main_df, context)
    if isinstance(output, DataFrame):
        output = TransformOutput(output)
    for name, sink in _build_kpi_sinks(spark, output, options).items():
        _check_safe_overwrite(spark, sink, protected_paths)
        if not (
            output.kpi_tables[name] is output.result
            and _is_same_path(spark, sink, spec.sink)
        ):
            _check_safe_overwrite(spark, spec.sink, [sink.path])
            _check_safe_overwrite(spark, sink, [spec.sink.path])
    log.info("The result has schema %s", output.result.schema.simpleString())
    return output


def _check_safe_overwrite(
    spark: SparkSession, sink: Sink, protected_paths: Iterable[str | None]
) -> None:
    """Raise if overwriting `sink` would delete any of `protected_paths`.

    Spark recursively deletes the target directory before it computes the replacement data.
    """
    if sink.mode.lower() != "overwrite" or sink.partition_by:
        return
    for path in filter(None, protected_paths):
        if storage.is_within(spark, path, sink.path):
            raise ValueError(f"overwriting {sink.path} would delete {path}")


def _build_kpi_sinks(
    spark: SparkSession, output: TransformOutput, options: RunOptions
) -> dict[str, Sink]:
    """Return a sink for each KPI table, or an empty dict if no base path is set."""
    base_path = options.kpi_base_path or spark.conf.get(KPI_BASE_PATH_SETTING, "")
    table_names = output.kpi_tables if base_path else ()
    return {
        name: Sink(posixpath.join(base_path, name), max_files=1) for name in table_names
    }


def _resolve_transform(spec: JobSpec, options: RunOptions) -> Transform:
    if spec.mode == "sql":
        return partial(apply_sql, spec.transform)
    registry = {
        **BUILTIN_TRANSFORMS,
        **REPORT_TRANSFORMS,
        **get_registered_transforms(),
        **options.transforms,
    }
    if spec.transform not in registry:
        raise LookupError(
            f"no transform is called {spec.transform!r}; known are {sorted(registry)}"
        )
    return registry[spec.transform]


def _write_side_outputs(
    spark: SparkSession, output: TransformOutput, spec: JobSpec, options: RunOptions
) -> dict[str, WrittenTable]:
    """Write the dead-letter rows and KPI tables concurrently, and return the written KPI tables."""
    sinks = _build_kpi_sinks(spark, output, options)
    tables = output.kpi_tables
    if tables and not sinks:
        log.warning("No KPI base path is set, so the KPI tables aren't written")
    writes = [partial(sink.write, tables[name]) for name, sink in sinks.items()]
    if (rejected_df := output.dead_letters) is not None:
        rejected_count = output.dead_letter_count
        writes.append(
            partial(
                quarantine,
                rejected_df,
                spec.dead_letter_path,
                options.run_id,
                rejected_count,
            )
        )
    run_concurrently(spark, operator.call, writes)
    return {
        name: WrittenTable(sink, tables[name].schema) for name, sink in sinks.items()
    }


def _is_same_path(spark: SparkSession, left: Sink, right: Sink) -> bool:
    return storage.qualify_path(spark, left.path) == storage.qualify_path(
        spark, right.path
    )


def _is_same_sink(spark: SparkSession, left: Sink, right: Sink) -> bool:
    def normalize(sink: Sink) -> Sink:
        return replace(
            sink, path="", format=sink.format.lower(), mode=sink.mode.lower()
        )

    return _is_same_path(spark, left, right) and normalize(left) == normalize(right)
