"""Test jobs end to end: outputs, overwrite protection and failure handling."""

import json
import logging
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, raise_error

from tests.hostile import ZONES
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_data_file_mtimes,
    get_data_dir,
    collect_rows,
    settings,
    make_trip,
    write_parquet,
)
from tripmill.catalog import get_all_queries
from tripmill.jobs.configured import load_packaged_job
from tripmill.plans.builtin import trip_kpis
from tripmill.plans.reports import REPORTS
from tripmill.plans.runner import (
    KPI_BASE_PATH_SETTING,
    RunOptions,
    rehearse_job,
    run_job,
)
from tripmill.plans.spec import JobSpec
from tripmill.plans.submissions import run_submissions
from tripmill.plans.transforms import JobContext, apply_sql, register_transform
from tripmill.sources.files import Source
from tripmill.sources.tables import SCHEMAS, TRIP_SCHEMA, load_tables

KPI_NAMES = {
    "total_trips_by_zone",
    "avg_wait_time",
    "driver_pay_vs_fare",
    "avg_trip_speed",
    "shared_ride_match_rate",
}
INVALID_TRIP = make_trip(trip_id=4, trip_miles=0.0, dispatch_note="kept as it came")
TRIPS = [
    make_trip(),
    *[make_trip(PULocationID=2)] * 2,
    INVALID_TRIP,
    make_trip(trip_id=5, trip_time=None),
]


@pytest.fixture
def trip_job(spark, tmp_path) -> JobSpec:
    write_parquet(tmp_path / "in" / "trips.parquet", TRIP_SCHEMA, TRIPS)
    zones_csv = 'LocationID,Borough,Zone,service_zone\n1,North,Dock,\n2,North,"Mill, ""old""",\n'
    (tmp_path / "in" / "zones.csv").write_text(zones_csv)
    return load_packaged_job("trip_kpis", f"{tmp_path}/in", f"{tmp_path}/out")


@pytest.fixture
def options(tmp_path) -> RunOptions:
    return RunOptions(kpi_base_path=f"{tmp_path}/out/kpi")


def test_trip_job_writes_one_file_per_kpi_and_dead_letters(
    spark, tmp_path, trip_job, options, caplog, either_size
):
    with caplog.at_level(logging.INFO, "tripmill"):
        run_job(spark, trip_job, options)
    kpi_dirs = [
        file.split("/")[0] for file in get_data_file_mtimes(options.kpi_base_path)
    ]
    assert sorted(kpi_dirs) == sorted(KPI_NAMES)
    rows_in_file_order = collect_rows(pq.read_table(trip_job.sink.path))
    assert rows_in_file_order == [("North", 'Mill, "old"', 2), ("North", "Dock", 1)]
    assert pq.read_table(trip_job.dead_letter_path).to_pylist() == [INVALID_TRIP]
    for expected_log in (
        "struct<trip_id:bigint",
        "struct<LocationID:bigint",
        "20.00 % is above 1 %",
    ):
        assert expected_log in caplog.text
    assert caplog.text.count("/total_trips_by_zone as parquet") == 1


def test_outputs_without_a_path_are_skipped(spark, tmp_path, trip_job, caplog):
    run_job(spark, replace(trip_job, dead_letter_path=None))
    assert {
        file.rpartition("/")[0] for file in get_data_file_mtimes(tmp_path / "out")
    } == {"kpi/total_trips_by_zone"}
    assert "No KPI base path" in caplog.text


def test_kpi_base_path_falls_back_to_session_conf(spark, tmp_path, trip_job):
    with settings(spark, {KPI_BASE_PATH_SETTING: f"{tmp_path}/elsewhere"}):
        run_job(spark, trip_job)
    assert {kpi_dir.name for kpi_dir in (tmp_path / "elsewhere").iterdir()} == KPI_NAMES
    assert len(get_data_file_mtimes(trip_job.sink.path)) == 1


def test_valid_input_creates_no_dead_letter_directory(spark, tmp_path, trip_job):
    write_parquet(tmp_path / "in" / "trips.parquet", TRIP_SCHEMA, [make_trip()])
    run_job(spark, trip_job)
    assert not (tmp_path / "out" / "dead_letter").exists()


@pytest.mark.parametrize(("run_id", "dead_letters"), [(None, 2), ("night-1", 1)])
def test_job_can_be_retried_after_partial_failure(
    spark, trip_job, options, run_id, dead_letters
):
    def failing_transform(trips_df, context):
        output = trip_kpis(trips_df, context)
        failing_df = output.result.filter(raise_error(lit("lost the cluster")).isNull())
        return replace(
            output, kpi_tables={**output.kpi_tables, "avg_wait_time": failing_df}
        )

    options = replace(options, run_id=run_id)
    with pytest.raises(Exception, match="lost the cluster"):
        run_job(
            spark,
            trip_job,
            replace(options, transforms={trip_job.transform: failing_transform}),
        )
    job = run_job(spark, trip_job, options)
    assert collect_rows(job.kpi_tables["avg_wait_time"].read(spark)) == [
        ("North", 5.0, 3)
    ]
    assert len(get_data_file_mtimes(options.kpi_base_path)) == len(KPI_NAMES)
    assert spark.read.parquet(trip_job.dead_letter_path).count() == dead_letters


def test_unclassified_trips_are_quarantined_when_enabled(spark, trip_job):
    run_job(spark, trip_job, RunOptions(quarantine_unclassified=True))
    assert_rows_equal(
        spark.read.parquet(trip_job.dead_letter_path).select("trip_id"), [(4,), (5,)]
    )


def test_missing_lookup_columns_fail_before_any_write(
    spark, tmp_path, trip_job, options
):
    id_only_source = Source(
        write_parquet(tmp_path / "ids.parquet", "LocationID int", [(1,)]), "parquet"
    )
    with pytest.raises(AnalysisException, match="Borough"):
        run_job(
            spark,
            replace(trip_job, side_sources={"dimension": id_only_source}),
            options,
        )
    assert not (tmp_path / "out").exists()


def test_sql_job_writes_no_dead_letters(spark, tmp_path, trip_job):
    job = run_job(
        spark, replace(trip_job, mode="sql", transform="SELECT * FROM raw_data")
    )
    assert job.result.read(spark).count() == len(TRIPS)
    assert not (tmp_path / "out" / "dead_letter").exists()


def test_compaction_ignores_csv_options_and_is_idempotent(spark, tmp_path):
    for part in range(9):
        write_parquet(
            tmp_path / f"trips.parquet/{part}.parquet",
            TRIP_SCHEMA,
            [make_trip(trip_id=part)],
        )
    spec = load_packaged_job("compact_trips", str(tmp_path), str(tmp_path))
    spec = spec.with_sources(lambda source: replace(source, options={"header": "true"}))
    run_job(spark, spec)
    job = run_job(spark, spec)
    assert_rows_equal(
        job.result.read(spark), [tuple(make_trip(trip_id=n).values()) for n in range(9)]
    )
    assert len(get_data_file_mtimes(spec.sink.path)) <= 4


@pytest.mark.parametrize("sink_path", ["in", "in/trips.parquet", "out/../in/zones.csv"])
def test_job_rejects_sink_that_would_overwrite_sources(
    spark, tmp_path, trip_job, sink_path
):
    sink = replace(trip_job.sink, path=f"file:{tmp_path}/{sink_path}")
    with pytest.raises(ValueError, match="would delete"):
        run_job(spark, replace(trip_job, sink=sink))
    assert {file.name for file in (tmp_path / "in").iterdir()} == {
        "trips.parquet",
        "zones.csv",
    }


@pytest.mark.parametrize(
    ("sink", "dead_letters"),
    [
        ("result", "result/rejects"),
        ("kpi", "rejects"),
        (".", None),
        ("kpi/avg_wait_time", None),
        ("result", "kpi/avg_wait_time/rejects"),
    ],
)
def test_job_rejects_overlapping_output_paths(
    spark, tmp_path, trip_job, options, sink, dead_letters
):
    spec = replace(
        trip_job, sink=replace(trip_job.sink, path=sink), dead_letter_path=dead_letters
    )
    with pytest.raises(ValueError, match="would delete"):
        run_job(spark, spec.writing_under(f"{tmp_path}/out"), options)
    assert not (tmp_path / "out").exists()


def test_dead_letter_path_can_be_sibling_of_sink(spark, trip_job, options):
    spec = replace(trip_job, dead_letter_path=f"{trip_job.sink.path}_rejects")
    assert rehearse_job(spark, spec, options)


def test_dry_run_returns_schema_and_writes_nothing(spark, tmp_path, trip_job, options):
    assert rehearse_job(spark, trip_job, options).names == [
        "Borough",
        "Zone",
        "total_trips",
    ]

    def dry_run_sql(statement):
        return rehearse_job(spark, replace(trip_job, mode="sql", transform=statement))

    assert dry_run_sql(
        "WITH t AS (SELECT tips FROM raw_data) SELECT * FROM t;\n"
    ).names == ["tips"]
    assert dry_run_sql("SELECT Zone FROM dimension -- names only").names == ["Zone"]
    for invalid_statement in (
        "SELECT fare FROM raw_data",
        f"INSERT OVERWRITE DIRECTORY '{tmp_path}/out' USING parquet SELECT * FROM raw_data",
    ):
        with pytest.raises(AnalysisException):
            dry_run_sql(invalid_statement)
    assert not (tmp_path / "out").exists()


def test_job_spec_can_use_report_as_transform(spark, trip_job):
    assert REPORTS.keys() <= get_all_queries().keys()
    report_spec = replace(trip_job, transform="wait_time_percentiles")
    with pytest.raises(LookupError, match="side source called 'zones'"):
        run_job(spark, report_spec)
    job = run_job(
        spark,
        replace(
            report_spec, side_sources={"zones": report_spec.side_sources["dimension"]}
        ),
    )
    assert collect_rows(job.result.read(spark)) == [("North", 3, 300, 300, 300)]


def test_registered_transform_receives_side_tables_and_dead_letter_path(
    spark, trip_job
):
    @register_transform("describe_context")
    def describe_context(source_df, context):
        path_col = lit(context.dead_letter_path).alias("path")
        return context.side_tables["dimension"].select(path_col)

    job = run_job(spark, replace(trip_job, transform="describe_context"))
    assert collect_rows(job.result.read(spark)) == [(trip_job.dead_letter_path,)] * 2
    with pytest.raises(LookupError, match="Describe_Context"):
        run_job(spark, replace(trip_job, transform="Describe_Context"))
    with pytest.raises(ValueError, match="already registered"):
        register_transform("describe_context")(trip_kpis)


def test_hourly_pay_job_quarantines_negative_pay(spark, tmp_path):
    negative_pay_trip = make_trip(driver_pay=-1.0)
    write_parquet(
        tmp_path / "trips.parquet",
        TRIP_SCHEMA,
        [make_trip(PULocationID=5), negative_pay_trip],
    )
    write_parquet(tmp_path / "zones.parquet", SCHEMAS["zones"], ZONES)
    spec = load_packaged_job("hourly_driver_pay", str(tmp_path), str(tmp_path))
    assert_rows_equal(run_job(spark, spec).result.read(spark), [("Fringe", 1, 42.0)])
    assert pq.read_table(spec.dead_letter_path).to_pylist() == [negative_pay_trip]


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT Zone, trip_id FROM raw_data FULL JOIN zones ON PULocationID = LocationID",
        "SELECT Zone FROM zones ANTI JOIN raw_data ON PULocationID = LocationID",
        "SELECT license_num, count(DISTINCT tips) AS n FROM raw_data GROUP BY CUBE (license_num)",
        "SELECT dense_rank() OVER (PARTITION BY tolls ORDER BY trip_id) AS place FROM raw_data",
        "SELECT trip_id FROM raw_data ORDER BY trip_id DESC LIMIT 3",
        "SELECT PULocationID FROM raw_data EXCEPT SELECT DOLocationID FROM raw_data",
        "SELECT upper(trim(Borough)) AS name, length(Zone) AS letters FROM zones",
        """WITH t AS (SELECT tips FROM raw_data)
           SELECT * FROM t WHERE tips > (SELECT avg(tips) FROM t)""",
    ],
)
def test_apply_sql_supports_spark_sql_features(spark, statement):
    data_dir = get_data_dir("sf0.001")
    trips_df, zones_df = load_tables(spark, data_dir, "trips", "zones")
    result_df = apply_sql(statement, trips_df, JobContext({"zones": zones_df}))
    assert_matches_sql(result_df, data_dir, statement.replace("raw_data", "trips"))


def test_apply_sql_resolves_session_functions_and_preserves_temp_views(spark):
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION doubled(x BIGINT) RETURN 2 * x")
    spark.range(5).createOrReplaceTempView("raw_data")
    statement = "SELECT doubled(id) FROM raw_data JOIN `my-side` USING (id)"
    result_df = apply_sql(
        statement, spark.range(2), JobContext({"my-side": spark.range(1, 9)})
    )
    assert collect_rows(result_df) == [(2,)]
    assert spark.table("raw_data").count() == 5
    assert not spark.catalog.tableExists("`my-side`")
    spark.catalog.dropTempView("raw_data")


def test_submitted_jobs_are_isolated(spark, tmp_path, trip_job):
    def make_spec_json(statement, sink="result", **overrides):
        source = {"path": "trips.parquet", "format": "parquet"}
        sink = {"path": sink, "format": "csv", "mode": "errorifexists"}
        return json.dumps(
            {"transformSQL": statement, "source": source, "sink": sink} | overrides
        )

    side_sources = {
        "side": {"path": "zones.csv", "format": "csv", "options": {"header": True}}
    }
    spec_jsons = [
        make_spec_json("SELECT * FROM side", extraSources=side_sources),
        make_spec_json("SELECT * FROM side"),
        make_spec_json("SELECT 'two\\nlines' AS text FROM raw_data"),
        make_spec_json("SELECT 1", sink="../0/result"),
        make_spec_json("SELECT 1", sink=f"{tmp_path}/in"),
        make_spec_json(""),
        None,
        make_spec_json("", transformMode="custom", transformName="route_churn"),
        make_spec_json(
            f"INSERT OVERWRITE DIRECTORY '{tmp_path}/escaped' USING parquet SELECT 1"
        ),
        make_spec_json("SELECT trip_time FROM raw_data; -- one is null"),
    ]
    submissions_df = spark.read.parquet(
        write_parquet(
            tmp_path / "specs.parquet", SCHEMAS["job_specs"], enumerate(spec_jsons)
        )
    )
    report_df = run_submissions(
        submissions_df,
        f"{tmp_path}/work",
        lambda s: replace(s, path=f"{tmp_path}/in/{s.path}"),
    )
    outcomes = [
        "done",
        "failed",
        "done",
        "failed",
        "failed",
        "rejected",
        "rejected",
        "failed",
    ]
    outcomes += ["failed", "done"]
    row_counts = [2, None, len(TRIPS), *[None] * 6, len(TRIPS)]
    assert_rows_equal(
        report_df.drop("message"), zip(range(len(spec_jsons)), outcomes, row_counts)
    )
    assert all(
        bool(row.message) == (row.outcome != "done") for row in report_df.collect()
    )
    assert {file.split("/")[0] for file in get_data_file_mtimes(tmp_path / "work")} == {
        "0",
        "2",
        "9",
    }
    assert not (tmp_path / "escaped").exists()
