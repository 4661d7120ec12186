"""Synthetic edge-case test data for the standard tables.

Keys are skewed: one trip id and one zone each cover a third of the trips, and one product covers a
third of the revenue reports. Timestamps fall on a coarse grid around DST transitions, so that ties
and exact boundary values are common.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import write_parquet
from tripmill.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a,b;c|d",
    'say "hi"',
    '"',
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "#1",
    "é🚕",
]
EDGE_CASE_STRINGS += ["\\N", "NULL"]
FLAG_VALUES = ["Y", "Y", "Y", "N", "N", "y", "Y ", "", None]
EDGE_CASE_DATETIMES = [
    datetime(1969, 12, 31, 23),
    datetime(2021, 1, 31, 23),
    datetime(2021, 3, 14, 1),
    datetime(2021, 3, 21, 1),
    datetime(2021, 11, 7, 0),
    datetime(2021, 12, 31, 23),
    *(datetime(2021, month, 9) for month in range(4, 11)),
    datetime(2022, 2, 1),
    datetime(1, 1, 2),
]

ZONES = [
    (1, "North", "Dock", "Core"),
    (1, "North", "Dock", "Core"),
    (2, "North", "Mill", "Core"),
    (2, "South", 'The "Mill", east', ""),
    (3, " north ", "", None),
    (4, None, "two\nlines", "Fringe"),
    (5, "", None, "Fringe"),
    (6, "South", "Dock", "back\\"),
    (-7, "South", "Unused", "Fringe"),
    (None, "Nowhere", "No id", None),
    (None, None, None, None),
]
BASES = [
    ("B1", "Alpha", "OP1"),
    ("B2", "Alpha", "OP2"),
    ("B3", None, None),
    ("B4", "", "OP1"),
]
PAY_RATES = [
    (1, "OP1", date(2021, 3, 14), 9.0, 0.5),
    (2, "OP1", date(2021, 3, 14), 1.1, 0.5),
    (3, "OP1", date(2021, 3, 14), None, 0.5),
    (4, "OP1", date(2021, 11, 7), 1.3, 0.6),
    (5, "OP2", date(2020, 1, 1), 1.0, 0.4),
    (6, "OP2", None, 5.0, 5.0),
    (7, None, date(2020, 1, 1), 5.0, 5.0),
    (8, "OP2", date(2030, 1, 1), 5.0, 5.0),
]
CSV_LINES = [
    "1,2021-03-14 02:30:00,2021-03-14 02:35:00,1,2.5,600,10.0,7.0,Y,N,plain",
    '2,,,,,,,, Y,"","a, ""b"" \\"',
    "3,,,1,NaN,600,1e1,-7,,,#note",
    "4,2021-02-30 00:00:00,,1,2.5,600,10.0,7.0,Y,N,no such day",
    "5,,,1,2.5,6.5,10.0,7.0,Y,N,fractional seconds",
    "6,,,1,2.5,600,10.0,7.0,Y,N,one,too many",
    "7,too few",
    ",,,,,,,,,,",
    "",
]


def write_tables(data_dir: Path, tables: dict[str, list], files: int = 3) -> str:
    """Write each standard table as `files` Parquet files. Tables not in `tables` are left empty."""
    for name, schema in SCHEMAS.items():
        for part in range(files):
            rows = tables.get(name, [])[part::files]
            write_parquet(
                data_dir / f"{name}.parquet" / f"part-{part}.parquet", schema, rows
            )
    return str(data_dir)


def generate_edge_case_tables(seed: int, trip_count: int = 900) -> dict[str, list]:
    """Generate rows for all standard tables, keyed by table name."""
    rng = random.Random(seed)
    trips = _add_duplicates(
        rng, [_random_trip(rng, trip_count) for _ in range(trip_count)]
    )
    later_trips = [_random_trip(rng, 2 * trip_count) for _ in range(12)] + rng.sample(
        trips, 12
    )
    corrections = [
        _random_correction(rng, correction_id, rng.choice(trips))
        for correction_id in range(trip_count // 3)
    ]
    json_lines = [_random_json_line(rng) for _ in range(200)]
    return {
        "trips": trips,
        "later_trips": _add_duplicates(
            rng, [trip | _random_trip_extras(rng) for trip in later_trips]
        ),
        "trip_corrections": _add_duplicates(rng, corrections),
        "monthly_revenue": _add_duplicates(
            rng, [_random_revenue_report(rng) for _ in range(900)]
        ),
        "trip_csv_lines": [(n, "a.csv", line) for n, line in enumerate(CSV_LINES * 2)],
        "trip_json_lines": [(n, "a.json", line) for n, line in enumerate(json_lines)],
        "april_trips": [trip | {"trip_miles": 40.0} for trip in trips[::3]],
        "zones": ZONES,
        "dispatch_bases": BASES,
        "pay_rates": PAY_RATES,
    }


def _add_duplicates(rng: random.Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 8)


def _maybe_corrupt(rng: random.Random, value, *corrupt_values):
    return value if rng.random() < 0.9 else rng.choice([None, *corrupt_values])


def _skewed_choice(rng: random.Random, hot_key, other_key):
    return hot_key if rng.random() < 1 / 3 else other_key


def _random_trip(rng: random.Random, id_upper_bound: int) -> dict:
    def random_amount() -> float:
        return rng.randrange(1, 160) / 4

    def add_random_offset(timestamp: datetime, *minutes: int) -> datetime:
        return timestamp + timedelta(
            minutes=rng.choice(minutes), microseconds=rng.choice([0, 0, 1, -1])
        )

    pickup = add_random_offset(rng.choice(EDGE_CASE_DATETIMES), *range(0, 150, 15))
    return {
        "trip_id": _skewed_choice(rng, 7, rng.randrange(-5, id_upper_bound)),
        "license_num": _maybe_corrupt(rng, rng.choice(["OP1", "OP2"]), "op1", ""),
        "dispatching_base_num": _maybe_corrupt(
            rng, f"B{rng.randint(1, 5)}", "b1", "B1 "
        ),
        "request_datetime": _maybe_corrupt(
            rng, add_random_offset(pickup, -121, -120, -15, -15, -5, 0, 1)
        ),
        "pickup_datetime": _maybe_corrupt(rng, pickup),
        "dropoff_datetime": _maybe_corrupt(
            rng, add_random_offset(pickup, -15, 0, 15, 30, 45, 12_000)
        ),
        "PULocationID": _maybe_corrupt(
            rng, _skewed_choice(rng, 1, rng.randint(1, 6)), 99, 0
        ),
        "DOLocationID": _maybe_corrupt(rng, rng.randint(1, 8), 99),
        "trip_miles": _maybe_corrupt(
            rng, random_amount() / 2, 0.0, -1.0, 100.0, NAN, INF
        ),
        "trip_time": _maybe_corrupt(rng, rng.randrange(1, 60) * 60, 0, -60, 3600),
        "base_passenger_fare": _maybe_corrupt(
            rng, random_amount(), 0.0, -0.0, -1.0, _maybe_corrupt(rng, 0.0, NAN)
        ),
        "tolls": _maybe_corrupt(rng, 0.0, -0.0, 6.5),
        "tips": _maybe_corrupt(rng, rng.choice([0.0, 1.0, 2.0]), NAN, -0.0),
        "driver_pay": _maybe_corrupt(
            rng, random_amount(), -2.0, 0.0, _maybe_corrupt(rng, 1.0, INF)
        ),
        "shared_request_flag": rng.choice(FLAG_VALUES),
        "shared_match_flag": rng.choice(FLAG_VALUES),
        "dispatch_note": rng.choice(EDGE_CASE_STRINGS),
        "received_at": _maybe_corrupt(
            rng, add_random_offset(pickup, 0, 30, 30, 24 * 60, 20_000)
        ),
    }


def _random_trip_extras(rng: random.Random) -> dict:
    return {
        "airport_fee": rng.choice([None, Decimal("2.50"), Decimal("999999.99")]),
        "vehicle": rng.choice([None, {}, {"kind": "van", "seats": 6}, {"kind": ""}]),
        "ride_options": rng.choice([None, [], [None], ["pet", "pet"]]),
    }


def _random_correction(rng: random.Random, correction_id: int, trip: dict) -> dict:
    delay = timedelta(
        days=rng.choice([0, 1, 7]), microseconds=rng.choice([0, 0, 1, -1])
    )
    return {
        "correction_id": correction_id,
        "trip_id": _maybe_corrupt(
            rng, trip["trip_id"], 10**12 + correction_id % 5, -(10**15)
        ),
        "issued_at": _maybe_corrupt(
            rng, (trip["pickup_datetime"] or EDGE_CASE_DATETIMES[1]) + delay
        ),
        "change_kind": _maybe_corrupt(
            rng, rng.choice(["amend", "amend", "void"]), "VOID", "review"
        ),
        "trip_miles": rng.choice([None, 3.0, 0.0, NAN]),
        "trip_time": rng.choice([None, 300]),
        "base_passenger_fare": rng.choice([None, 12.5, 12.5, -1.0]),
        "driver_pay": rng.choice([None, 9.0]),
        "reason": rng.choice(EDGE_CASE_STRINGS),
    }


def _random_revenue_report(rng: random.Random) -> tuple:
    product = _skewed_choice(
        rng, "hot", rng.choice([*EDGE_CASE_STRINGS, *"abcdefghijklmnopqrst"])
    )
    month = date(
        rng.randint(2020, 2021), rng.choice([1, 2, 3, 5, 8, 12]), rng.choice([1, 1, 15])
    )
    revenue = _maybe_corrupt(
        rng, rng.randint(1, 4) * 50.0, 0.0, -50.0, 1.25e7, _maybe_corrupt(rng, 1.0, NAN)
    )
    return product, _maybe_corrupt(rng, month), revenue


def _random_json_line(rng: random.Random) -> str:
    def random_fee():
        kind = _maybe_corrupt(
            rng, rng.choice(["toll", " Toll ", "PÉAGE", "s", ""]), 12, ["toll"]
        )
        return _maybe_corrupt(
            rng,
            {"kind": kind, "amount": _maybe_corrupt(rng, -1.25, 3, "4")},
            "{}",
            5,
            {},
        )

    fields = {
        "trip_id": _maybe_corrupt(rng, rng.randrange(99), "1", 1.5),
        "pickup_datetime": _maybe_corrupt(rng, "2021-03-14T02:30:00", "soon", 5),
        "trip_miles": _maybe_corrupt(rng, 2.5, 3, "NaN", True),
        "shared": _maybe_corrupt(
            rng, {"request_flag": _maybe_corrupt(rng, "Y", 1, False, {})}, [], True
        ),
        "fees": _maybe_corrupt(
            rng, [random_fee() for _ in range(rng.randrange(4))], "[]", {}
        ),
        rng.choice(["Trip_ID", 'quo"te', "a.b", "é", ""]): rng.choice(
            [*EDGE_CASE_STRINGS, 1, [], {"a": 1}]
        ),
    }
    sampled_fields = dict(rng.sample(list(fields.items()), rng.randint(0, len(fields))))
    line = json.dumps(sampled_fields, ensure_ascii=rng.random() < 0.5)
    malformed_lines = [
        line[:-1],
        f"{line} x",
        f"{line}]",
        f"{line}}}",
        line * 2,
        f"[{line}]",
        "null",
        " ",
    ]
    return line if rng.random() < 0.8 else rng.choice(malformed_lines)
