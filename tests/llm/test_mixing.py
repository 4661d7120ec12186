"""Tests for source mixing, checked against hand-computed targets and a hash-ordered reference."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from tests.llm.support import sample_rows, add_conflicting_columns, split_words
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    get_executed_plan,
    collect_rows,
    table,
)
from tripmill.llm import mixing, queries

SIZE_SCHEMA = "doc_id long, source string, size long"
WEIGHT_SCHEMA = "source string, weight double"
DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["😀", None, "a", "￮", "B", "", "a"]
    weights_df = mixing.assign_cyclic_weights(
        table(spark, SIZE_SCHEMA, [(1, source, 1) for source in sources]), (5, 2, 1)
    )
    assert_rows_equal(
        weights_df, zip(["", "B", "a", "￮", "😀", None], [5.0, 2.0, 1.0] * 2)
    )


def test_redistributes_excess_until_no_target_exceeds_cap(spark):
    sizes_df = table(
        spark,
        SIZE_SCHEMA,
        [(1, "a", 10), (2, "b", 130), (3, None, 860), (4, "empty", 0)],
    )
    weights_df = table(
        spark, WEIGHT_SCHEMA, [("a", 5.0), ("b", 2.0), (None, 1.0), ("empty", 5.0)]
    )
    plan_df = mixing.plan_mix(sizes_df, weights_df).select(
        "source", "source_size", "target", "passes"
    )
    expected = [("a", 10, 30.0, 3), ("b", 130, 390.0, 3), (None, 860, 580.0, 0)]
    assert_rows_equal(plan_df, [*expected, ("empty", 0, 0.0, 0)])


def test_thresholds_select_closest_hash_ordered_prefix_and_samples_are_nested(
    spark, large
):
    rng = random.Random(6)
    rows = [
        (n, rng.choice(["hot", "hot", "b", None]), rng.randint(1, 99))
        for n in range(600)
    ]
    sizes_df = table(spark, SIZE_SCHEMA, rows)
    weights_df = table(spark, WEIGHT_SCHEMA, [("hot", 1.0), ("b", 2.0), (None, 0.7)])
    sampling_hash = shiftrightunsigned(xxhash64(lit("mix"), "doc_id"), 4)
    hash_ordered_rows = collect_rows(sizes_df.orderBy(sampling_hash))
    copy_counts = []
    for fraction, bucket_bits in ((0.3, 12), (1.0, 4)):
        plan_df = mixing.plan_mix(
            sizes_df, weights_df, fraction, bucket_bits=bucket_bits
        )
        copy_counts.append(
            dict(
                collect_rows(
                    mixing.add_copy_counts(sizes_df, plan_df).select("doc_id", "copies")
                )
            )
        )
        plan_by_source = {row.source: row for row in plan_df.collect()}
        remaining_budget = {
            source: row.target % row.source_size
            for source, row in plan_by_source.items()
        }
        for doc_id, source, size in hash_ordered_rows:
            assert copy_counts[-1][doc_id] == plan_by_source[source].passes + (
                remaining_budget[source] > size / 2
            )
            remaining_budget[source] -= size
    assert all(
        copy_counts[0][doc_id] <= copy_counts[1][doc_id] for doc_id, _, _ in rows
    )


def test_apply_mix_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [(1, "a", "x y"), (1, "a", "x y"), (None, "a", None), (2, "a", "")]
    rows += [(3, None, "w " * 50_000)]
    input_df = add_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    mixed_df = mixing.apply_mix(
        input_df, queries.build_mix_plan(mixing.compute_document_sizes(input_df))
    )
    assert mixed_df.columns == input_df.columns
    assert_rows_equal(
        mixed_df.select("doc_id", "source", "text"), rows[:4] * 3 + rows[4:]
    )
    empty_df = table(spark, DOCUMENT_SCHEMA, [])
    assert mixing.apply_mix(
        empty_df, queries.build_mix_plan(mixing.compute_document_sizes(empty_df))
    ).isEmpty()


def test_source_mix_query_is_within_half_a_document_of_each_target(spark):
    result_df = queries.source_mix(spark, get_data_dir("sf0.01"))
    word_counts = {
        doc_id: len(split_words(text))
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    }
    rows_by_source = defaultdict(list)
    for row in result_df.collect():
        rows_by_source[row.source].append(row)
    assert Counter(collect_rows(result_df.select("doc_id", "size"))) == Counter(
        word_counts.items()
    )
    assert sum(rows[0].target for rows in rows_by_source.values()) == pytest.approx(
        sum(word_counts.values())
    )
    for rows in rows_by_source.values():
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(r.size for r in rows) / 2
        )
        assert all(row.taken <= 3 * row.size for row in rows)
    assert "Python" not in get_executed_plan(result_df)
