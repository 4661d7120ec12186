"""Run a table of user-submitted job specifications and report the outcome of each."""

import logging
from collections.abc import Callable, Collection
from dataclasses import replace
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Row

from tripmill import storage
from tripmill.plans.builtin import BUILTIN_TRANSFORMS
from tripmill.plans.runner import RunOptions, run_job_file
from tripmill.plans.spec import JobSpec, SpecError, is_relative
from tripmill.plans.transforms import wrap_as_subquery
from tripmill.session import JOB_SETTINGS, create_child_session, run_concurrently
from tripmill.sources.files import Source

log = logging.getLogger(__name__)

SPEC_FETCH_BATCH_SIZE = 256

REPORT_SCHEMA = pa.schema(
    {
        "spec_id": pa.int64(),
        "outcome": pa.string(),
        "rows_written": pa.int64(),
        "message": pa.string(),
    }
)


def run_submissions(
    submissions_df: DataFrame,
    workspace: str,
    resolve_source: Callable[[Source], Source],
    allowed_transforms: Collection[str] = tuple(BUILTIN_TRANSFORMS),
) -> DataFrame:
    """Run each `spec` in a DataFrame and report its outcome by `spec_id`.

    The outcome is "rejected" or "failed" with a message, or "done" with the sink's row count. For
    isolation, each job gets its own session and a directory `<workspace>/<spec_id>` for its job file
    and outputs. `resolve_source` maps each declared source to its actual location. A job may use
    one of `allowed_transforms` or supply a SQL query; any other kind of statement fails.
    """
    spark = submissions_df.sparkSession

    def run_submission(submission: Row) -> dict:
        job_dir = f"{workspace}/{submission.spec_id}"
        job_file = storage.qualify_path(spark, f"{job_dir}/job.json")
        storage.write_text(spark, job_file, submission.spec or "")

        def validate_and_resolve(spec: JobSpec) -> JobSpec:
            spec.check()
            if spec.mode == "custom" and spec.transform not in allowed_transforms:
                raise LookupError(
                    f"{spec.transform!r} is not one of {sorted(allowed_transforms)}"
                )
            return _sandbox_outputs(spec, job_dir).with_sources(resolve_source)

        report = {"spec_id": submission.spec_id}
        try:
            session = create_child_session(spark, JOB_SETTINGS)
            job_result = run_job_file(
                session, job_file, RunOptions(f"{job_dir}/kpi"), validate_and_resolve
            )
            return report | {
                "outcome": "done",
                "rows_written": job_result.result.read(spark).count(),
            }
        except Exception as error:
            outcome = "rejected" if isinstance(error, SpecError) else "failed"
            message = str(error).strip().partition("\n")[0] or type(error).__name__
            log.warning("Job %s %s: %s", submission.spec_id, outcome, message)
            return report | {"outcome": outcome, "message": message}

    pending = submissions_df.select("spec_id", "spec").toLocalIterator()
    reports = []
    while batch := list(islice(pending, SPEC_FETCH_BATCH_SIZE)):
        reports += run_concurrently(spark, run_submission, batch)
    return spark.createDataFrame(pa.Table.from_pylist(reports, REPORT_SCHEMA))


def _sandbox_outputs(spec: JobSpec, job_dir: str) -> JobSpec:
    for path in filter(None, (spec.sink.path, spec.dead_letter_path)):
        if not is_relative(path) or ".." in path.split("/"):
            raise ValueError(
                f"a submitted job may only write inside its own folder, not to {path}"
            )
    if spec.mode == "sql":
        spec = replace(spec, transform=wrap_as_subquery(spec.transform))
    return spec.writing_under(job_dir)
