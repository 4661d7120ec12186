"""Test the CLI commands and their exit codes."""

import json
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import tripmill
from tests.support import get_data_file_mtimes
from tripmill import cli
from tripmill.jobs.configured import read_packaged_job_json
from tripmill.sources.tables import SCHEMAS, table_path


def run_cli_subprocess(*args: str) -> subprocess.CompletedProcess:
    command = [sys.executable, "-m", "tripmill", *args]
    root = Path(tripmill.__file__).parents[1]
    return subprocess.run(
        command, cwd=root, capture_output=True, text=True, timeout=300
    )


@pytest.fixture
def job_file(tmp_path) -> Path:
    path = tmp_path / "job.json"
    path.write_text(read_packaged_job_json("operator_months"))
    return path


def test_job_runs_in_subprocess_with_ansi_mode_off(tmp_path, hostile_dir, job_file):
    overrides = {"transformSQL": "SELECT count(*) / 0 AS undefined FROM raw_data"}
    job_file.write_text(json.dumps(json.loads(job_file.read_text()) | overrides))
    root_args = ["--input-root", hostile_dir, "--output-root", str(tmp_path)]
    result = run_cli_subprocess("run", str(job_file), *root_args)
    assert result.returncode == cli.DONE, result.stderr
    assert "has schema struct<trip_id" in result.stderr
    assert pq.read_table(tmp_path / "operator_months").to_pylist() == [
        {"undefined": None}
    ]


def test_run_rejects_invalid_or_omitted_job_file(job_file):
    job_file.write_text("{}")
    result = run_cli_subprocess("run", str(job_file))
    assert result.returncode == cli.REFUSED and "transformSQL" in result.stderr
    assert run_cli_subprocess("run").returncode == cli.REFUSED


def test_job_fails_when_source_is_missing(spark, tmp_path, job_file):
    assert (
        cli.main(["run", job_file.as_uri(), "--input-root", str(tmp_path)], spark)
        == cli.FAILED
    )


def test_dry_run_prints_schema_without_writing_output(
    spark, tmp_path, hostile_dir, job_file, capsys
):
    root_args = ["--input-root", hostile_dir, "--output-root", f"{tmp_path}/out"]
    assert cli.main(["run", str(job_file), "--dry-run", *root_args], spark) == cli.DONE
    assert "total_fare: double" in capsys.readouterr().out
    assert not (tmp_path / "out").exists()


def test_lists_shows_and_exports_queries(spark, tmp_path, hostile_dir, capsys):
    assert cli.main(["list"], spark) == cli.DONE
    assert "avg_wait_time: Service quality" in capsys.readouterr().out
    query_args = ["query", "avg_wait_time", hostile_dir]
    assert cli.main(query_args, spark) == cli.DONE
    assert "avg_wait_minutes" in capsys.readouterr().out
    export_args = [*query_args, "--output", f"{tmp_path}/waits", "--format", "csv"]
    assert [cli.main(export_args, spark), cli.main(export_args, spark)] == [
        cli.DONE,
        cli.FAILED,
    ]


def test_maintenance_and_stream_commands_write_output(spark, tmp_path, hostile_dir):
    (tmp_path / "feed.csv").write_text("1,a\nx,b\n")
    table_paths = {name: table_path(hostile_dir, name) for name in SCHEMAS}
    commands = {
        "load-feed {out}/feed.csv {out}/fed {out}/bad --format csv": "bad",
        "load-months {trips} {out}/table": "table",
        "merge-corrections {trip_corrections} {out}/table": "table",
        "export trips {out}/table {out}/plain": "plain",
        "consolidate {out}/feed.csv {out}/feed.csv {trip_corrections} {zones} "
        "{out}/all {trips}": "all/trips",
        "add-delivery day-1 {trips} {zones} {out}/figures": "figures/daily/result",
        "stream ingest {trips} {out}/live {out}/progress": "live/dead_letter",
        "stream borough-kpis {trips} {zones} {out}/kpis {out}/progress": "kpis",
        "replay {out}/live/dead_letter {trip_corrections} {out}/replay": "replay/recovered",
    }
    for command, output_dir in commands.items():
        mtimes_before = get_data_file_mtimes(tmp_path / output_dir)
        args = [token.format(out=tmp_path, **table_paths) for token in command.split()]
        assert cli.main(args, spark) == cli.DONE, command
        assert get_data_file_mtimes(tmp_path / output_dir) != mtimes_before, command
