"""Fuzz the JSON readers with randomly corrupted lines, using Python's parser as the reference."""

import json
import random
from collections import defaultdict

import pytest
from pyspark.sql.types import StructType

from tests.support import assert_rows_equal, table
from tripmill.reports.feeds import discover_fields, total_fees
from tripmill.sources.lines import MALFORMED_REASON, parse_json

LINE_COUNT = 5000
VALID_JSON_LINE = r'{"id":12,"note":"a\"\\é","fees":[{"kind":" Toll","amount":-1.5},null,{"kind":"b"}]}'
JSON_FRAGMENTS = [
    *"{}[]\",:\\ 01.e-'\t",
    "",
    "null",
    "true",
    "NaN",
    '"id":',
    '"x":[]',
    "{}",
    '"7"',
]
TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}


@pytest.fixture(scope="module")
def lines() -> list[str]:
    rng = random.Random(2)

    def corrupt_line(line: str) -> str:
        for _ in range(rng.randint(1, 2)):
            start = rng.randint(0, len(line))
            line = (
                line[:start]
                + rng.choice(JSON_FRAGMENTS)
                + line[start + rng.randint(0, 4) :]
            )
        return line

    return [corrupt_line(VALID_JSON_LINE) for _ in range(LINE_COUNT)]


@pytest.fixture(scope="module")
def objects(lines) -> dict[int, dict]:
    def reject_constant(constant: str):
        raise ValueError(constant)

    parsed_objects = {}
    for line_id, line in enumerate(lines):
        try:
            value = json.loads(line, parse_constant=reject_constant)
        except ValueError:
            continue
        if isinstance(value, dict):
            parsed_objects[line_id] = value
    assert 0.02 < len(parsed_objects) / len(lines) < 0.5
    return parsed_objects


@pytest.fixture
def numbered(spark, lines):
    return table(spark, "line_id long, line_text string", enumerate(lines))


def is_null_or_type(value, *types: type) -> bool:
    return value is None or type(value) in types


def test_parse_json_accepts_exactly_the_objects_matching_schema(numbered, objects):
    def matches_schema(record: dict) -> bool:
        scalars_valid = is_null_or_type(record.get("id"), int) and is_null_or_type(
            record.get("note"), str
        )
        fees = record.get("fees")
        return (
            scalars_valid
            and is_null_or_type(fees, list)
            and all(map(is_valid_fee, fees or []))
        )

    def is_valid_fee(fee) -> bool:
        if not isinstance(fee, dict):
            return fee is None
        return is_null_or_type(fee.get("kind"), str) and is_null_or_type(
            fee.get("amount"), int, float
        )

    schema = "id long, note string, fees array<struct<kind: string, amount: double>>"
    parsed_df = parse_json(numbered.toDF("line_id", "line"), StructType.fromDDL(schema))
    assert_rows_equal(
        parsed_df.filter(parsed_df[MALFORMED_REASON].isNull()).select(
            "line_id", "id", "note"
        ),
        [
            (n, record.get("id"), record.get("note"))
            for n, record in objects.items()
            if matches_schema(record)
        ],
    )


def test_discover_fields_finds_all_top_level_fields(numbered, objects):
    line_ids_by_field = defaultdict(list)
    for line_id, record in objects.items():
        for name, value in record.items():
            line_ids_by_field[name, TYPE_NAMES[type(value)]].append(line_id)
    expected = [
        (*field, len(line_ids), line_ids[0])
        for field, line_ids in line_ids_by_field.items()
    ]
    assert_rows_equal(discover_fields(numbered), expected)


def test_total_fees_ignores_unrelated_fields(numbered, objects):
    fees_by_kind = defaultdict(list)
    for line_id, record in objects.items():
        items = record["fees"] if isinstance(record.get("fees"), list) else []
        for fee in (item for item in items if isinstance(item, dict)):
            kind = (
                fee["kind"].strip(" ").lower()
                if isinstance(fee.get("kind"), str)
                else None
            )
            fees_by_kind[kind].append((line_id, fee.get("amount")))
    expected = []
    for kind, fees in fees_by_kind.items():
        amounts = [float(amount) for _, amount in fees if type(amount) in (int, float)]
        expected.append(
            (kind, len(fees), len(dict(fees)), sum(amounts) if amounts else None)
        )
    assert_rows_equal(total_fees(numbered), expected)
