"""Test the physical plan properties that the reports rely on at scale."""

import re

import pytest

from tests.support import get_data_dir, get_executed_plan, settings
from tripmill.catalog import get_all_queries
from tripmill.jobs.configured import load_packaged_job
from tripmill.plans.builtin import trip_kpis
from tripmill.plans.transforms import JobContext, apply_sql
from tripmill.reports import extracts, feeds, kpis, pay
from tripmill.sources.tables import load_tables

REPORT_QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if query.__module__.startswith("tripmill.reports") and name != "zone_flow_rank"
}


@pytest.fixture
def sample() -> str:
    return get_data_dir("sf0.001")


def find_trip_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "/trips.parquet" in line
    ]


def get_scanned_columns(scan: str) -> set[str]:
    return set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]))


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_reports_avoid_cartesian_products_and_python_udfs(spark, sample, name):
    plan = (
        REPORT_QUERIES[name](spark, sample)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_kpi_scan_uses_column_pruning_and_predicate_pushdown(spark, sample):
    (scan,) = find_trip_scans(
        get_executed_plan(kpis.total_trips_by_zone(spark, sample))
    )
    assert get_scanned_columns(scan) == {
        "PULocationID",
        "trip_miles",
        "trip_time",
        "base_passenger_fare",
    }
    # Parquet statistics can't rule out NaN, so only the integer predicate may skip row groups.
    assert "GreaterThan(trip_time,0)" in scan and "GreaterThan(trip_miles" not in scan


def test_dead_letter_filter_is_pushed_down(spark, sample):
    (scan,) = find_trip_scans(get_executed_plan(extracts.rejected_trips(spark, sample)))
    assert "LessThanOrEqual(trip_miles,0.0)" in scan


@pytest.mark.parametrize("query", [kpis.enriched_trips, pay.driver_pay_floor_audit])
def test_small_lookups_are_broadcast_when_auto_broadcast_is_disabled(
    spark, sample, query
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(query(spark, sample))
    assert "BroadcastHashJoin" in plan and len(find_trip_scans(plan)) == 1


def test_trip_job_kpis_do_not_rescan_trips(spark, sample):
    trips_df, zones_df = load_tables(spark, sample, "trips", "zones")
    for kpi_df in trip_kpis(
        trips_df, JobContext({"dimension": zones_df})
    ).kpi_tables.values():
        assert not set(kpi_df.inputFiles()) & set(trips_df.inputFiles())


@pytest.mark.parametrize("query", [feeds.json_schema_discovery, feeds.json_fee_totals])
def test_json_lines_are_parsed_once(spark, sample, query):
    assert get_executed_plan(query(spark, sample)).count("regexp_replace") == 1


def test_corrections_sql_supports_aqe_skew_join_on_trip_id(spark, hostile_dir):
    tables_by_alias = {
        "zones": "zones",
        "bases": "dispatch_bases",
        "corrections": "trip_corrections",
    }
    trips_df, *side_dfs = load_tables(
        spark, hostile_dir, "trips", *tables_by_alias.values()
    )
    statement = load_packaged_job("corrections_by_base", "", "").transform
    force_skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    }
    with settings(spark, force_skew_join_conf):
        plan = get_executed_plan(
            apply_sql(
                statement, trips_df, JobContext(dict(zip(tables_by_alias, side_dfs)))
            )
        )
    assert re.search(r"SortMergeJoin\(skew=true\) \[trip_id", plan)
