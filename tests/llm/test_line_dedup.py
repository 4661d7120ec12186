"""Tests for line deduplication and edit distance, checked against a reference Levenshtein DP."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.support import documents, random_text
from tests.support import assert_rows_equal, get_executed_plan, collect_rows, table
from tripmill.llm import line_dedup
from tripmill.llm.edit_distance import code_points, is_within_edit_distance
from tripmill.llm.line_dedup import (
    remove_repeated_lines_with_stats,
    remove_repeated_lines,
    repeated_lines,
)


def distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        diagonal, row[0] = row[0], i
        for j, b in enumerate(right, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (a != b)
            )
    return row[-1]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", "a", "b", "😀"])
            + text[position + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3, 6])
def test_bit_parallel_edit_distance_matches_reference(spark, max_edits):
    rng = random.Random(max_edits)
    texts = [
        "".join(rng.choices("aab😀\0﻿", k=rng.choice([0, 1, 3, 8, 80])))
        for _ in range(900)
    ]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randrange(2 * max_edits + 3)))
        for text in texts
    ]
    code_points_df = (
        table(spark, "a string, b string", pairs)
        .select(*map(code_points, "ab"))
        .toDF(*"ab")
    )
    actual = collect_rows(
        code_points_df.select(is_within_edit_distance(col("a"), col("b"), max_edits))
    )
    assert actual == [(distance(*pair) <= max_edits,) for pair in pairs]


@pytest.mark.parametrize("max_edits", [2, 3])
def test_repeated_lines_match_brute_force(spark, either_size, max_edits):
    rng = random.Random(7)
    base_lines = [random_text(rng, 5)[:length] for length in (11, 12, 13, 16, 30)] + [
        "abababababababab"
    ]
    base_lines += base_lines[-2:] * 3
    texts = [
        "\n".join(
            apply_random_edits(rng, rng.choice(base_lines), rng.randrange(6))
            for _ in range(6)
        )
        for _ in range(50)
    ]
    rows = list(zip(rng.sample(range(-(2**62), 2**62, 2**55), 50), texts))
    seen_lines, expected = set(), []
    for doc_id, text in sorted(rows):
        for line_number, line in enumerate(text.split("\n")):
            similar_length_lines = (
                other
                for other in seen_lines
                if abs(len(other) - len(line)) <= max_edits
            )
            candidates = (
                other
                for other in similar_length_lines
                if min(len(other), len(line)) >= 12
            )
            if line in seen_lines or any(
                distance(line, other) <= max_edits for other in candidates
            ):
                expected.append((doc_id, line_number, line in seen_lines))
            seen_lines.add(line)
    result_df = repeated_lines(
        documents(spark, rows + rows[:4]), max_edits, 12, block_lines=5
    )
    assert_rows_equal(result_df, expected)


def test_short_lines_match_only_within_one_edit(spark):
    rng = random.Random(12)
    # Synthetic lines with random typos, with lengths around both thresholds (12 and 24).
    base_lines = [
        random_text(rng, 12)[:length] for length in (11, 12, 13, 18, 22, 23, 24, 25)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randrange(4))
        for _ in range(300)
    ]

    def is_near_duplicate(left: str, right: str) -> bool:
        allowed_edits = min(len(left), len(right), 24) // 12
        return (
            abs(len(left) - len(right)) <= allowed_edits
            and distance(left, right) <= allowed_edits
        )

    expected = [
        (doc_id, 0, line in lines[:doc_id])
        for doc_id, line in enumerate(lines)
        if any(is_near_duplicate(line, other) for other in lines[:doc_id])
    ]
    assert_rows_equal(
        repeated_lines(documents(spark, list(enumerate(lines))), block_lines=2),
        expected,
    )


def test_splits_oversized_buckets_of_templated_lines_without_missing_near_duplicates(
    spark, monkeypatch
):
    rng = random.Random(9)
    codes = ["".join(rng.choices("cdefghijklmnopqrstuvwxyz", k=12)) for _ in range(600)]
    originals = [
        f"This page was generated automatically for visit {code}." for code in codes
    ]
    near_duplicates = {
        apply_random_edits(rng, line[:50], 1) + apply_random_edits(rng, line[50:], 1)
        for line in originals[::2]
    }
    rows = list(enumerate([*originals, *sorted(near_duplicates - set(originals))]))
    max_bucket_sizes = []
    original_search_blocks = line_dedup._search_blocks

    def spy_search_blocks(lines, max_edits):
        max_bucket_sizes.append(lines.agg(F.max("size")).first()[0])
        return original_search_blocks(lines, max_edits)

    monkeypatch.setattr(line_dedup, "_search_blocks", spy_search_blocks)
    result_df = repeated_lines(documents(spark, rows), block_lines=16)
    assert_rows_equal(
        result_df, [(doc_id, 0, False) for doc_id, _ in rows[len(originals) :]]
    )
    assert max(max_bucket_sizes) <= line_dedup.OVERSIZED_BUCKET_BLOCKS * 16


def test_removes_repeated_lines_from_edge_case_rows(spark):
    notice = "All rights are reserved by the owner."
    long_line = random_text(random.Random(8), 20_000)
    rows = [
        (1, f"{notice}\n\nshort\n{long_line}"),
        (2, f"own\n\n{notice[:-1]}!\nshort\nshirt\nown\n"),
        (3, f"{notice}\n \nX{long_line}"),
        (4, None),
        (5, ""),
        (None, notice),
    ]
    stats_df = remove_repeated_lines_with_stats(documents(spark, rows + rows[:1])).drop(
        "row"
    )
    retained_rows = [(1, 4, 0, 0, rows[0][1])] * 2 + [
        (2, 7, 2, 1, "own\n\nshirt\n"),
        (4, 0, 0, 0, None),
    ]
    retained_rows += [(5, 1, 0, 0, ""), (None, 1, 0, 0, notice)]
    assert_rows_equal(stats_df, [*retained_rows, (3, 3, 1, 1, " ")])
    assert "Python" not in get_executed_plan(stats_df)

    input_df = documents(spark, rows + rows[:1]).withColumn("n_chars", lit(-1))
    deduplicated_df = remove_repeated_lines(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    expected = [(row[0], row[-1], 11 if row[0] == 2 else -1) for row in retained_rows]
    assert_rows_equal(deduplicated_df.select("doc_id", "text", "n_chars"), expected)


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
