"""Test strict parsing of CSV and JSON lines. All malformed lines here are synthetic."""

import csv
import io
import json
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from tests.hostile import INF, NAN
from tests.support import assert_rows_equal, collect_rows, table
from tripmill.jobs.feeds import load_csv_feed, load_json_feed
from tripmill.reports.feeds import audit_files, discover_fields, total_fees
from tripmill.sources.lines import MALFORMED_REASON, parse_csv, parse_json
from tripmill.sources.tables import FLEET_CSV_SCHEMA

SPECIAL_CHAR_TEXT = st.text(" \t,;\"'\\#{}[]:sé🚕\u2028", max_size=8)
HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
NESTED_SCHEMA = (
    "id long, at timestamp_ntz, fees array<struct<kind: string, amount: double>>"
)


def run_parser(spark, parser, schema: str, lines):
    return parser(table(spark, "line string", zip(lines)), StructType.fromDDL(schema))


def make_numbered_lines_df(spark, *lines: str):
    return table(spark, "line_id long, line_text string", enumerate(lines))


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(SPECIAL_CHAR_TEXT, SPECIAL_CHAR_TEXT, SPECIAL_CHAR_TEXT),
        min_size=60,
        max_size=90,
    )
)
def test_csv_round_trip_preserves_text(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    parsed = run_parser(
        spark, parse_csv, "a string, b string, c string", buffer.getvalue().split("\n")
    )
    assert collect_rows(parsed) == [
        (*(text or None for text in record), None) for record in records
    ]


def test_csv_values_must_strictly_match_schema_types(spark):
    valid_cases = {
        '+1,"2.5e1",2021-03-14 02:30:00,a"b': (
            1,
            25.0,
            datetime(2021, 3, 14, 2, 30),
            'a"b',
        ),
        '-1,NaN,"", x ': (-1, NAN, None, " x "),
        ',,,"\0,"': (None, None, None, "\0,"),
        ',-Infinity,,"' + 'a""' * 20_000 + '"': (None, -INF, None, 'a"' * 20_000),
    }
    malformed_lines = [
        "1.0,,,",
        " 1,,,",
        "9223372036854775808,,,",
        ",1.5d,,",
        ",0x1p3,,",
        ",,2021-13-41 27:00:00,",
        ",,2021-03-14,",
        ",,2021-03-14 02:30:00+01:00,",
        ',,,"cut off',
        ',,,"a"b',
        ",,",
        ",,,,",
    ]
    skipped_lines = ["", " \t", "n,x,t,s"]
    parsed = run_parser(
        spark,
        parse_csv,
        "n long, x double, t timestamp_ntz, s string",
        [*valid_cases, *malformed_lines, *skipped_lines],
    )
    assert_rows_equal(
        parsed.filter(parsed[MALFORMED_REASON].isNull()).drop(MALFORMED_REASON),
        valid_cases.values(),
    )
    assert_rows_equal(parsed.select(MALFORMED_REASON).dropna(), zip(malformed_lines))


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(SPECIAL_CHAR_TEXT, SPECIAL_CHAR_TEXT, st.booleans()),
        min_size=60,
        max_size=90,
    )
)
def test_json_round_trip_preserves_text(spark, records):
    lines = [
        json.dumps({extra_key: [text], "text": text}, ensure_ascii=ensure_ascii)
        for text, extra_key, ensure_ascii in records
    ]
    parsed = run_parser(spark, parse_json, "text string", lines)
    assert collect_rows(parsed) == [(text, None) for text, _, _ in records]


def test_json_line_must_be_single_object_matching_schema(spark):
    timestamp = datetime(2021, 3, 14, 2, 30)
    fee = {"kind": None, "amount": 2.0}
    valid_cases = {
        ' { "at" : "2021-03-14T02:30:00" , "\\u0069d":1 } ': (1, timestamp, None),
        '{"ID": "x", "fees": [null, {"amount": 2}]}': (None, None, [None, fee]),
        '{"id": 1, "id": 2, "unreadable": 1, "more": {"a": 1, "a": 2}}': (
            2,
            None,
            None,
        ),
        '{"at": null, "fees": [{"kind": null, "amount": 2}]}': (None, None, [fee]),
    }
    malformed_lines = [
        '{"id": 1} x',
        '{"id": 1}{"id": 2}',
        '{"id": 1}]',
        '{"id": 1}}',
        '{"id": 1}, "value": {}',
        '{"id": 1}, "line": {}',
        '{"id": 1}}, "entries": {"line": {}',
        '[{"id": 1}]',
        "{'id': 1}",
        "null",
        '{"id": "1"}',
        '{"id": ""}',
        '{"id": 1.0}',
        '{"at": 5}',
        '{"at": "2021-03-14T02:30:00Z"}',
        '{"fees": {}}',
        '{"fees": [[]]}',
        '{"fees": [{"kind": 5}]}',
        '{"fees": [{"kind": {"a": 1, "a": 2}}]}',
        '{"fees": [{"amount": NaN}]}',
        '{"fees": [{"amount": "NaN"}]}',
    ]
    parsed = run_parser(
        spark, parse_json, NESTED_SCHEMA, [*valid_cases, *malformed_lines, "", " "]
    )
    assert_rows_equal(
        parsed.filter(parsed[MALFORMED_REASON].isNull()).drop(MALFORMED_REASON),
        valid_cases.values(),
    )
    assert_rows_equal(parsed.select(MALFORMED_REASON).dropna(), zip(malformed_lines))


def test_feed_loads_overwrite_table_and_quarantine_malformed_lines_verbatim(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_bytes(b'id,note\r\n1,"a\rb"\r\n\r\n x ,"b"\r\n')
    (tmp_path / "a.json").write_text(
        '{"id": 1, "fees": [{"kind": "toll"}]}\n {"id": \n'
    )
    output_paths = [f"{tmp_path}/table", f"{tmp_path}/bad"]

    loaded = load_csv_feed(
        spark, f"{tmp_path}/a.csv", *output_paths, "id long, note string"
    )
    assert collect_rows(loaded) == [(1, "a\rb")]
    assert collect_rows(spark.read.text(output_paths[1])) == [(' x ,"b"',)]

    loaded = load_json_feed(spark, f"{tmp_path}/a.json", *output_paths, NESTED_SCHEMA)
    assert collect_rows(loaded) == [(1, None, [{"kind": "toll", "amount": None}])]
    assert collect_rows(spark.read.text(output_paths[1])) == [(' {"id": ',)]


def test_duplicate_json_keys_use_last_value(spark):
    lines = make_numbered_lines_df(
        spark, '{"a": 1, "\\u0061": "1", "b": {"c": 1, "c": 2}}', '{"a": 1e999}', "{}"
    )
    expected = [("a", "string", 1, 0), ("b", "object", 1, 0), ("a", "number", 1, 1)]
    assert_rows_equal(discover_fields(lines), expected)

    fees_line = (
        '{"fees": 1, "fees": [{"kind": "a", "kind": "B", "amount": 1}, {"kind": "b "}]}'
    )
    assert collect_rows(total_fees(make_numbered_lines_df(spark, fees_line))) == [
        ("b", 2, 1, 1.0)
    ]


def test_audit_assigns_each_record_exactly_one_status(spark):
    header = ",".join(StructType.fromDDL(FLEET_CSV_SCHEMA).names)
    valid, invalid, incomplete = (
        f"1,,,1,{miles},600,10,7,Y,N," for miles in ("NaN", "0", "")
    )
    csv_lines = [
        ("a", line) for line in (header, valid, valid, invalid, incomplete, "")
    ]
    csv_lines += [("b", header), ("b", f"{valid},extra"), ("only a header", header)]
    json_template = '{"trip_miles": 2, "trip_time": 600, "base_passenger_fare": %s}'
    json_lines = [
        ("a", json_template % fare) for fare in ("0", "-1", "null", '"10"', "10} {")
    ]
    feed_dfs = (
        table(spark, "file_name string, line_text string", lines)
        for lines in (csv_lines, json_lines)
    )
    expected = [("csv", "a", 4, 0, 2, 1, 1), ("csv", "b", 1, 1, 0, 0, 0)]
    assert_rows_equal(audit_files(*feed_dfs), [*expected, ("json", "a", 5, 2, 1, 1, 1)])
