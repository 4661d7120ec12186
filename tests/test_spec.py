"""Test job spec parsing and validation. These tests do not need a Spark session."""

import json
from importlib import resources

import pytest

from tripmill.jobs.configured import load_packaged_job
from tripmill.plans.spec import SpecError, load_spec, parse_spec

SOURCE = {"path": "in", "format": "parquet"}
SINK = {"path": "out", "format": "parquet", "mode": "overwrite"}


def make_job_json(**overrides) -> str:
    return json.dumps(
        {"transformSQL": "SELECT 1", "source": SOURCE, "sink": SINK} | overrides
    )


def test_defaults():
    spec = parse_spec(make_job_json(transformMode=None))
    assert (spec.mode, spec.sink.max_files) == ("sql", 1)
    assert spec.side_sources == {} and spec.dead_letter_path is None


def test_modes_and_formats_are_case_insensitive():
    source = SOURCE | {"format": "ORC"}
    sink = SINK | {"mode": "ErrorIfExists"}
    spec = parse_spec(
        make_job_json(
            transformMode="CUSTOM", transformName="X", source=source, sink=sink
        )
    )
    spec.check()
    assert (spec.mode, spec.transform) == ("custom", "X")


def test_transform_sql_accepts_list_of_lines():
    assert (
        parse_spec(make_job_json(transformSQL=["-- one", "SELECT 1"])).transform
        == "-- one\nSELECT 1"
    )


@pytest.mark.parametrize(
    ("given", "limit"), [(4, 4), ("4", 4), (4.0, 4), (0, 0), (-1, -1)]
)
def test_coalesce_num_is_parsed_as_max_files(given, limit):
    assert (
        parse_spec(make_job_json(sink=SINK | {"coalesceNum": given})).sink.max_files
        == limit
    )


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("", "valid JSON"),
        (make_job_json()[:-9], "valid JSON"),
        ("[]", "JSON object"),
        (make_job_json(dlqPaht="x"), "dlqPaht"),
        (make_job_json(transformMode="script"), "transformMode"),
        (make_job_json(transformMode=" sql"), "transformMode"),
        (make_job_json(transformSQL=""), "transformSQL"),
        (make_job_json(transformSQL=None), "transformSQL"),
        (make_job_json(transformMode="custom"), "transformName"),
        (make_job_json(transformMode="custom", transformName=""), "transformName"),
        (make_job_json(sink=None), "save mode"),
        (make_job_json(sink=SINK | {"mode": "error"}), "save mode"),
        (make_job_json(sink=SINK | {"mode": "upsert"}), "save mode"),
    ],
)
def test_invalid_spec_raises_descriptive_spec_error(text, message):
    with pytest.raises(SpecError, match=message):
        parse_spec(text)


@pytest.mark.parametrize(
    "changes",
    [
        {"source": None},
        {"source": SOURCE | {"format": "avro"}},
        {"extraSources": {"side": {"format": "csv"}}},
        {"sink": {"mode": "append"}},
        {"sink": SINK | {"coalesceNum": "many"}},
    ],
)
def test_invalid_source_or_sink_raises_value_error_not_spec_error(changes):
    spec = parse_spec(make_job_json(**changes))
    with pytest.raises(ValueError) as exc_info:
        spec.check()
    assert not isinstance(exc_info.value, SpecError)


def test_unknown_nested_key_is_logged(caplog):
    parse_spec(make_job_json(sink=SINK | {"coalesce": 4}))
    assert "['coalesce']" in caplog.text


def test_missing_spec_file_raises_spec_error(tmp_path):
    with pytest.raises(SpecError, match="can't read"):
        load_spec(str(tmp_path / "absent.json"))


def test_only_relative_paths_are_resolved_against_roots():
    side_sources = {
        "a": SOURCE | {"path": "/data/a"},
        "b": SOURCE | {"path": "hdfs://host/b"},
    }
    spec = parse_spec(make_job_json(extraSources=side_sources, dlqPath="bad"))
    resolved_spec = spec.reading_under("/from").writing_under("/to")
    assert (resolved_spec.source.path, resolved_spec.sink.path) == (
        "/from/in",
        "/to/out",
    )
    assert (resolved_spec.dead_letter_path, resolved_spec.side_sources) == (
        "/to/bad",
        spec.side_sources,
    )


def test_all_packaged_job_specs_are_valid():
    spec_files = list((resources.files("tripmill.jobs") / "specs").iterdir())
    assert spec_files
    for spec_file in spec_files:
        load_packaged_job(spec_file.name.removesuffix(".json"), "/in", "/out").check()
