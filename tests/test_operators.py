"""Test operators against brute-force results on skewed data, with small- and large-input plans."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from tests.hostile import INF, NAN
from tests.support import (
    assert_rows_equal,
    get_data_file_mtimes,
    get_executed_plan,
    collect_rows,
    settings,
    table,
)
from tripmill.operators.checksums import compare_checksums
from tripmill.operators.joins import JOIN_TYPES, lookup_join
from tripmill.operators.ordering import (
    with_lag,
    with_row_numbers,
    sort_into_partitions,
    write_sorted,
)
from tripmill.operators.quantiles import exact_quantile
from tripmill.operators.ranking import top_k_per_key
from tripmill.operators.sizing import BROADCAST_BYTES, FILE_BYTES, ROWS_PER_TASK
from tripmill.operators.skew import find_hot_keys
from tripmill.operators.sweeps import daily_peak_overlap, sum_within_radius
from tripmill.operators.versions import get_latest_per_key

KEYS = ["hot"] * 4 + [None] * 2 + list("abcdef")
AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


def spark_order(value) -> tuple:
    """Return a sort key that matches Spark's ordering: nulls first and NaN last."""
    return (0, 0) if value is None else (2, 0) if value != value else (1, value)


def group_by_key(rows) -> dict:
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values[0] if len(values) == 1 else tuple(values))
    return groups


def random_grid_timestamp(rng: random.Random) -> datetime:
    offset = timedelta(
        seconds=20 * rng.randrange(90), microseconds=rng.choice([-1, 0, 0, 1])
    )
    return datetime(2021, 1, 1, 23, 45) + timedelta(days=rng.choice([0, 0, 3])) + offset


def make_skewed_facts_df(spark):
    """Return 8,000 rows in 16 partitions, half of them duplicates of a single hot key."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    return spark.range(8000, numPartitions=16).select(key.alias("key"))


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", JOIN_TYPES)
def test_lookup_join(spark, rng, either_size, how, null_safe):
    fact_rows = [
        (rng.choice([1, 1, None, None, rng.randrange(30)]), n) for n in range(300)
    ]
    lookup_rows = [(1, "a"), (1, "b"), (None, "c"), (2, "d"), (99, "e")]
    expected = []
    for key, n in fact_rows:
        names = [
            name
            for k, name in lookup_rows
            if k == key and (null_safe or key is not None)
        ]
        expected += {
            "inner": [(key, n, name) for name in names],
            "left": [(key, n, name) for name in names or [None]],
            "left_semi": [(key, n)] if names else [],
            "left_anti": [] if names else [(key, n)],
        }[how]
    input_dfs = table(spark, "key long, n int", fact_rows), table(
        spark, "key int, name string", lookup_rows
    )
    assert_rows_equal(
        lookup_join(*input_dfs, ["key"], how, null_safe=null_safe), expected
    )


@pytest.mark.parametrize(
    ("fact_type", "fact_keys", "lookup_type", "lookup_keys", "ansi"),
    [
        ("long", [1, 2], "double", [1.5, 2.0], "true"),
        ("double", [-0.0, NAN, 1.5], "float", [0.0, NAN, 1.0], "true"),
        ("string", ["007", "7", "x"], "int", [7], "false"),
        ("int", [7, 8], "string", ["007", "7"], "true"),
    ],
)
def test_lookup_join_coerces_key_types_like_native_join(
    spark, either_size, fact_type, fact_keys, lookup_type, lookup_keys, ansi
):
    facts_df = table(spark, f"key {fact_type}", zip(fact_keys * 50))
    lookup_df = table(spark, f"id {lookup_type}", zip(lookup_keys))
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        expected = collect_rows(
            facts_df.join(lookup_df, col("key") == col("id"), "left")
        )
        assert_rows_equal(lookup_join(facts_df, lookup_df, {"key": "id"}), expected)


def test_shuffle_join_distributes_hot_key_across_partitions(spark, large):
    with settings(spark, AQE_DISABLED_CONF):
        joined_df = lookup_join(
            make_skewed_facts_df(spark), spark.range(8000).toDF("key"), ["key"]
        )
        assert "Broadcast" not in get_executed_plan(joined_df)
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 2000


def test_small_lookup_derived_from_large_input_is_broadcast(spark, large):
    with settings(spark, {BROADCAST_BYTES.key: "20000"}):
        lookup_df = (
            spark.range(1_000_000).select((col("id") % 3).alias("key")).distinct()
        )
        assert "BroadcastHashJoin" in get_executed_plan(
            lookup_join(make_skewed_facts_df(spark), lookup_df, ["key"])
        )


def test_file_backed_lookup_is_not_materialized_for_size_estimate(
    spark, tmp_path, large
):
    spark.range(100).write.parquet(f"{tmp_path}/lookup")
    lookup_df = spark.read.parquet(f"{tmp_path}/lookup").toDF("key")
    joined_df = lookup_join(make_skewed_facts_df(spark), lookup_df, ["key"])
    assert set(lookup_df.inputFiles()) <= set(joined_df.inputFiles())


def test_hot_keys_are_detected_by_sampling(spark, large):
    with settings(spark, {ROWS_PER_TASK.key: "1000"}):
        ((_, num_salts),) = find_hot_keys(
            make_skewed_facts_df(spark), ["key"]
        ).collect()
    assert num_salts in (4, 5)


def test_hot_key_and_salt_counts_are_not_capped(spark, large):
    key = when(col("id") < 60_000, col("id") % 1500).alias("key")
    hot_keys_df = find_hot_keys(spark.range(70_000).select(key), ["key"])
    assert_rows_equal(hot_keys_df.groupBy("_slices").count(), [(2, 1500), (500, 1)])


def test_sort_partition_count_scales_with_input_size(spark):
    with settings(spark, {FILE_BYTES.key: "8000"}):
        partition_counts = [
            sort_into_partitions(spark.range(n), ["id"]).rdd.getNumPartitions()
            for n in (4500, 45_500)
        ]
    assert partition_counts == [5, 46]


@pytest.mark.parametrize("offset", [1, 12, 45])
def test_with_lag(spark, rng, either_size, offset):
    rows = [
        (rng.choice(KEYS), rng.choice([None, NAN, *map(float, range(40))]))
        for _ in range(400)
    ]
    rows += [("rare", 1.0), ("rare", 2.0)]
    expected = []
    for key, values in group_by_key(rows).items():
        values.sort(key=spark_order)
        expected += [(key, *pair) for pair in zip(values, [None] * offset + values)]
    series_df = table(spark, "key string, x double", rows)
    assert_rows_equal(
        with_lag(series_df, ["key"], ["x"], "x", offset, "earlier"), expected
    )


def test_with_row_numbers(spark, rng, either_size):
    values = [rng.choice([None, NAN, 1.0, 1.0, rng.random()]) for _ in range(300)]
    with settings(spark, AQE_DISABLED_CONF):
        numbered_df = with_row_numbers(
            table(spark, "x double", zip(values)), [desc("x")], "place"
        )
        assert_rows_equal(
            numbered_df, enumerate(sorted(values, key=spark_order, reverse=True), 1)
        )


def test_write_sorted_orders_files_by_name_and_splits_duplicate_keys(spark, tmp_path):
    write_sorted(make_skewed_facts_df(spark), ["key"], f"{tmp_path}/out", files=8)
    rows_by_file = [
        collect_rows(pq.read_table(tmp_path / name))
        for name in get_data_file_mtimes(tmp_path)
    ]
    assert sum(rows_by_file, []) == sorted(collect_rows(make_skewed_facts_df(spark)))
    assert max(map(len, rows_by_file)) < 2000


@pytest.mark.parametrize("percent", [1, 50, 100])
def test_exact_quantile(spark, rng, either_size, percent):
    edge_cases = [None, NAN, INF, -INF, 0.0, -0.0, -3.5, 1e300, 5e-324]
    rows = [
        (rng.choice(KEYS), rng.choice([*edge_cases, rng.gauss(0, 9)]))
        for _ in range(300)
    ]
    rows += [
        ("narrow", 1 + rng.random() * 10 ** -rng.choice([2, 9, 9, 9]))
        for _ in range(200)
    ]
    rows += [("single", 4.0), ("pair", 1.0), ("pair", 2.0), ("top", INF), ("top", NAN)]
    expected = []
    for key, values in group_by_key(row for row in rows if row[1] is not None).items():
        index = math.ceil(len(values) * percent / 100) - 1
        expected.append((key, len(values), sorted(values, key=spark_order)[index]))
    values_df = table(spark, "key string, x double", rows)
    assert_rows_equal(
        exact_quantile(values_df, ["key"], "x", percent, "quantile", "rows"), expected
    )


def test_top_k_per_key_keeps_ties(spark, rng, either_size):
    rows = [
        (rng.choice(KEYS), rng.choice([None, NAN, *map(float, range(60))]))
        for _ in range(500)
    ]
    rows += [("tied", 1.0)] * 50 + [("unknown", None)]
    groups = group_by_key(rows)
    ranked_rows = [
        (key, x, 1 + sum(spark_order(other) > spark_order(x) for other in groups[key]))
        for key, x in rows
    ]
    top_df = top_k_per_key(
        table(spark, "key string, x double", rows), ["key"], "x", 5, "place"
    )
    assert_rows_equal(top_df, [row for row in ranked_rows if row[2] <= 5])


def test_latest_per_key_takes_all_columns_from_one_row(spark):
    rows = [
        ("a", None, 9.0, "x"),
        ("a", 1, 5.0, "y"),
        ("a", 1, NAN, None),
        (None, None, None, "z"),
    ]
    versions_df = table(spark, "key string, at int, tips double, note string", rows)
    latest_df = get_latest_per_key(
        versions_df, ["key"], ["at", "tips"], count_as="versions"
    )
    assert_rows_equal(latest_df, [("a", 1, NAN, None, 3), (None, None, None, "z", 1)])


@pytest.mark.parametrize(
    "radius", [timedelta(0), timedelta(seconds=20), timedelta(minutes=5)]
)
def test_sum_within_radius(spark, rng, either_size, radius):
    rows = [
        (rng.choice(KEYS), random_grid_timestamp(rng), rng.randint(1, 3))
        for _ in range(300)
    ]
    groups = group_by_key(rows)
    expected = [
        (
            key,
            ts,
            weight,
            sum(w for other_ts, w in groups[key] if abs(other_ts - ts) <= radius),
        )
        for key, ts, weight in rows
    ]
    events_df = table(spark, "key string, at timestamp_ntz, weight long", rows)
    assert_rows_equal(
        sum_within_radius(events_df, ["key"], "at", "weight", radius, "near"), expected
    )


def test_sum_within_radius_distributes_one_minute_burst_across_partitions(spark, large):
    timestamps = [
        datetime(2021, 1, 1) + timedelta(milliseconds=25 * n) for n in range(2400)
    ]
    burst_df = table(
        spark,
        "key int, at timestamp_ntz, weight long",
        [(1, ts, 1) for ts in timestamps],
    )
    with settings(spark, AQE_DISABLED_CONF):
        sums_df = sum_within_radius(
            burst_df, ["key"], "at", "weight", timedelta(seconds=5), "near"
        )
        rows = collect_rows(sums_df.select("at", "near", spark_partition_id()))
    expected = [
        (ts, min(n, 200) + 1 + min(2399 - n, 200)) for n, ts in enumerate(timestamps)
    ]
    assert_rows_equal([row[:2] for row in rows], expected)
    assert (
        max(Counter(partition_id for _, _, partition_id in rows).values())
        < len(timestamps) / 3
    )


def test_daily_peak_overlap(spark, rng, either_size):
    rows = [
        (rng.choice(KEYS), random_grid_timestamp(rng), random_grid_timestamp(rng))
        for _ in range(600)
    ]
    rows += [("hot", None, rows[0][2]), ("hot", rows[0][1], None)]
    burst_timestamps = [
        datetime(2021, 1, 1) + timedelta(seconds=rng.random() * 60) for _ in range(300)
    ]
    rows += [("crowd", *rng.sample(burst_timestamps, 2)) for _ in range(400)]
    expected_peaks = {}
    for key, intervals in group_by_key(
        row for row in rows if all(row[1:]) and row[1] < row[2]
    ).items():
        for ts, _ in sorted(intervals):
            overlap_count = sum(start <= ts < end for start, end in intervals)
            if overlap_count > expected_peaks.get((key, ts.date()), (0,))[0]:
                expected_peaks[key, ts.date()] = (overlap_count, ts)
    intervals_df = table(
        spark, "key string, start timestamp_ntz, end timestamp_ntz", rows
    )
    peaks_df = daily_peak_overlap(intervals_df, ["key"], "start", "end")
    assert_rows_equal(
        peaks_df,
        [(*key_and_date, *peak) for key_and_date, peak in expected_peaks.items()],
    )


def test_checksums_ignore_row_order_and_detect_corruption(spark):
    rows = [(1.0, None), (2.0, NAN), (2.0, NAN), (None, None)]
    target_rows = {
        None: rows[::-1],
        "a row lost": rows[1:],
        "another row repeated": [rows[0], *rows[:2], rows[3]],
        "a pair of copies changed": [rows[0], (3.0, NAN), (3.0, NAN), rows[3]],
        "a value moved": [(None, 1.0), *rows[1:]],
        "all lost": [],
    }
    schema = "key string, a double, b double"
    source_df = table(
        spark, schema, [(key, *row) for key in target_rows for row in rows]
    )
    target_df = table(
        spark, schema, [(key, *row) for key in target_rows for row in target_rows[key]]
    )
    expected = [(key, 4, len(target_rows[key]), key is None) for key in target_rows]
    assert_rows_equal(compare_checksums(source_df, target_df, ["key"]), expected)
