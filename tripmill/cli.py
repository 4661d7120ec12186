"""Command-line interface. Exits with 0 on success, 1 on failure and 2 on invalid usage or spec."""

import argparse
import importlib
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from tripmill.catalog import get_all_queries
from tripmill.jobs import consolidation, feeds, incremental, quarantine, trip_table
from tripmill.plans.runner import RunOptions, rehearse_job, run_job_file
from tripmill.plans.spec import JobSpec, SpecError, load_spec
from tripmill.session import build_session
from tripmill.sinks.files import LOSSLESS_WRITE_OPTIONS, SAVE_MODES, Sink
from tripmill.sources.files import FORMATS, read_deliveries
from tripmill.sources.lines import read_lines
from tripmill.sources.tables import CORRECTION_SCHEMA, TRIP_SCHEMA
from tripmill.streaming import corrections, ingest, monitors
from tripmill.streaming.runtime import StreamOptions, await_all, read_file_stream

log = logging.getLogger(__name__)

DONE, FAILED, REFUSED = 0, 1, 2

Command = Callable[[SparkSession, Namespace], None]

# Maps each streaming job to its start function and input names.
STREAMING_JOBS = {
    "ingest": (ingest.start_ingest, ["trips"]),
    "deduplication": (ingest.start_deduplication, ["trips"]),
    "borough-kpis": (monitors.start_borough_kpis, ["trips", "zones"]),
    "hourly-demand": (monitors.start_hourly_demand, ["trips"]),
    "error-rate-alerts": (monitors.start_error_rate_alerts, ["trips"]),
    "latest-corrections": (corrections.start_latest_corrections, ["corrections"]),
    "fare-adjustments": (corrections.start_fare_adjustments, ["trips", "corrections"]),
}

# Readers for the current snapshot of tables whose directories also contain superseded rows.
MANAGED_TABLES = {
    "trips": lambda spark, path: trip_table.read_current_trips(
        trip_table.trip_table(spark, path)
    ),
    "hourly-demand": lambda spark, path: monitors.hourly_demand_table(
        spark, path
    ).read(),
    "latest-corrections": lambda spark, path: (
        corrections.latest_corrections_table(spark, path).read()
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. Create and stop a session if `spark` is omitted."""
    args = _build_parser().parse_args(argv)
    session = spark
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
        logging.getLogger("tripmill").setLevel(logging.INFO)
    try:
        if args.command is None:
            for name, function in get_all_queries().items():
                print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        else:
            session = spark or build_session(_resolve_app_name(args))
            args.command(session, args)
        return DONE
    except SpecError as error:
        log.error("Refused: %s", error)
        return REFUSED
    except Exception:
        log.exception("Failed")
        return FAILED
    finally:
        if session is not spark:
            session.stop()


def _resolve_app_name(args: Namespace) -> str:
    """Return the Spark app name. An invalid local job spec fails here, before Spark starts."""
    if args.command is _run_job and not urlparse(args.job_file).scheme:
        return load_spec(args.job_file).name
    return "tripmill"


def _run_job(spark: SparkSession, args: Namespace) -> None:
    """Run the job defined in a JSON spec file."""

    def resolve_paths(spec: JobSpec) -> JobSpec:
        return spec.reading_under(args.input_root).writing_under(args.output_root)

    for module in args.modules:
        importlib.import_module(module)
    options = RunOptions(args.kpi_base_path, args.run_id, args.quarantine_unclassified)
    if args.dry_run:
        print(
            rehearse_job(
                spark, resolve_paths(load_spec(args.job_file, spark)), options
            ).treeString()
        )
    else:
        run_job_file(spark, args.job_file, options, resolve_paths)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a data directory, and show or write its result."""
    result = get_all_queries()[args.name](spark, args.data_dir)
    if args.output:
        options = {"header": "true", **LOSSLESS_WRITE_OPTIONS[args.format]}
        Sink(args.output, args.format, args.mode, options=options).write(result)
    else:
        result.show(truncate=40)


def _load_feed(spark: SparkSession, args: Namespace) -> None:
    """Load CSV or JSON lines into Parquet, and quarantine malformed lines."""
    loader = feeds.load_csv_feed if args.format == "csv" else feeds.load_json_feed
    schema_kwargs = {"schema": args.schema} if args.schema else {}
    loader(spark, args.source, args.table, args.quarantine, **schema_kwargs)


def _load_months(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the trip table's partitions for the months present in a Parquet delivery."""
    table = trip_table.trip_table(spark, args.table)
    trip_table.load_months(table, spark.read.parquet(args.delivery))


def _merge_corrections(spark: SparkSession, args: Namespace) -> None:
    """Merge Parquet corrections into the trip table."""
    table = trip_table.trip_table(spark, args.table)
    trip_table.merge_corrections(table, spark.read.parquet(args.corrections))


def _consolidate(spark: SparkSession, args: Namespace) -> None:
    """Merge Parquet, CSV and JSON feeds into one corrected trip table, and publish its KPIs."""
    deliveries = [read_deliveries(spark, *args.deliveries)]
    lines = [read_lines(spark, path) for path in (args.csv_feed, args.json_feed)]
    lookups = [spark.read.parquet(path) for path in (args.corrections, args.zones)]
    consolidation.consolidate(deliveries, *lines, *lookups, args.folder)


def _export_table(spark: SparkSession, args: Namespace) -> None:
    """Export the current snapshot of a manifest-based table to a new plain Parquet directory."""
    Sink(args.output, mode="errorifexists").write(
        MANAGED_TABLES[args.kind](spark, args.table)
    )


def _replay_dead_letters(spark: SparkSession, args: Namespace) -> None:
    """Reprocess dead-letter records and release those that are valid after corrections."""
    dead_letters = read_deliveries(spark, args.dead_letters)
    quarantine.replay_dead_letters(
        dead_letters, spark.read.parquet(args.corrections), args.folder
    )


def _add_delivery(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the wait KPI, daily KPI and distinct counts from a Parquet delivery."""
    trips = spark.read.parquet(args.delivery)
    zones = spark.read.parquet(args.zones)
    incremental.update_wait_kpi(f"{args.folder}/wait", args.delivery_id, trips, zones)
    incremental.update_daily_kpi(f"{args.folder}/daily", args.delivery_id, trips, zones)
    incremental.update_distinct_sketches(
        f"{args.folder}/distinct", args.delivery_id, trips
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over directories of incoming Parquet files."""
    start_fn, input_names = STREAMING_JOBS[args.stream]
    stream_schemas = {"trips": TRIP_SCHEMA, "corrections": CORRECTION_SCHEMA}
    limits = args.files_per_batch, args.remembered_days
    inputs = [
        (
            read_file_stream(spark, getattr(args, name), stream_schemas[name], *limits)
            if name in stream_schemas
            else spark.read.parquet(getattr(args, name))
        )
        for name in input_names
    ]
    await_all(
        start_fn(*inputs, args.output, StreamOptions(args.checkpoint, args.interval))
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )

    def add_command(
        name: str, command: Command, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    run = add_command("run", _run_job, "job_file")
    run.add_argument(
        "--dry-run", action="store_true", help="only show the result's schema"
    )
    run.add_argument(
        "--input-root", default="", help="folder that relative sources are in"
    )
    run.add_argument(
        "--output-root", default="", help="folder that relative outputs go to"
    )
    run.add_argument("--kpi-base-path", help="folder that gets one subfolder per KPI")
    run.add_argument(
        "--run-id", help="keep dead letters per run, so that a retry replaces its own"
    )
    run.add_argument(
        "--quarantine-unclassified",
        action="store_true",
        help="also quarantine trips that lack a measure",
    )
    run.add_argument(
        "--import",
        dest="modules",
        action="append",
        default=[],
        metavar="MODULE",
        help="a module that registers transforms",
    )

    query = add_command("query", _run_query)
    query.add_argument("name", choices=get_all_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--output", help="folder to write the result to")
    query.add_argument("--format", choices=FORMATS, default="parquet")
    query.add_argument("--mode", choices=SAVE_MODES, default="errorifexists")

    feed = add_command("load-feed", _load_feed, "source", "table", "quarantine")
    feed.add_argument("--format", choices=["csv", "json"], required=True)
    feed.add_argument(
        "--schema", help="columns as DDL; by default those of the trip feeds"
    )

    add_command("load-months", _load_months, "delivery", "table")
    add_command("merge-corrections", _merge_corrections, "corrections", "table")
    consolidate = add_command(
        "consolidate", _consolidate, "csv_feed", "json_feed", "corrections", "zones"
    )
    consolidate.add_argument("folder")
    consolidate.add_argument("deliveries", nargs="+")
    export = add_command("export", _export_table)
    export.add_argument("kind", choices=MANAGED_TABLES)
    export.add_argument("table")
    export.add_argument("output")
    add_command("replay", _replay_dead_letters, "dead_letters", "corrections", "folder")
    add_command(
        "add-delivery", _add_delivery, "delivery_id", "delivery", "zones", "folder"
    )

    streams = add_command("stream", _run_stream).add_subparsers(
        dest="stream", required=True, metavar="JOB"
    )
    for name, (start_fn, input_names) in STREAMING_JOBS.items():
        stream = streams.add_parser(name, help=inspect.getdoc(start_fn).splitlines()[0])
        for positional in (*input_names, "output", "checkpoint"):
            stream.add_argument(positional)
        stream.add_argument("--files-per-batch", type=int, default=1000)
        stream.add_argument(
            "--remembered-days", type=int, help="forget and ignore older files"
        )
        stream.add_argument(
            "--interval", help="such as '1 minute'; by default stop when caught up"
        )
    return parser
