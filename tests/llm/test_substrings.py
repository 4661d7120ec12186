"""Test repeated-passage removal against a brute-force sliding-window reference."""

import random
from hashlib import sha256

import duckdb
import pytest

from tests.llm.support import documents, random_text, sample_rows, split_words
from tests.support import assert_rows_equal, get_data_dir
from tripmill.catalog import get_sql_definition
from tripmill.llm import queries
from tripmill.llm.substrings import remove_repeats, repeated_spans


def reference_remove_repeats(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: row[0]):
        words, repeated_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (key := tuple(words[start : start + window])) in seen:
                repeated_positions.update(range(start, start + window))
            seen.add(key)
        cleaned_text = " ".join(
            word for n, word in enumerate(words) if n not in repeated_positions
        )
        results[doc_id] = (doc_id, len(words), len(repeated_positions), cleaned_text)
    return [results[doc_id] for doc_id, _ in rows]


def make_corpus_with_repeats() -> list[tuple]:
    rng = random.Random(3)
    passage = random_text(rng, 30)
    texts = [
        f"{random_text(rng, rng.randrange(9))} {passage}\n{random_text(rng, 5)}"
        for _ in range(60)
    ]
    texts += [" ".join(rng.choices("xy", k=40)) for _ in range(10)]
    texts += [
        None,
        "",
        "a b",
        "z " * 300,
        passage.upper(),
        "a\xa0b\x1cc d",
        random_text(rng, 3000),
    ]
    rows = list(zip(rng.sample(range(-(2**62), 2**62, 2**50), len(texts)), texts))
    return rows + rows[:2]


@pytest.mark.parametrize(("hash_bits", "fan_out"), [(64, 3), (9, 1024)])
def test_removal_is_exact_even_when_hashes_collide(
    spark, large, monkeypatch, hash_bits, fan_out
):
    monkeypatch.setattr("tripmill.llm.substrings.MAX_FAN_OUT", fan_out)
    rows = make_corpus_with_repeats()
    cleaned_df = remove_repeats(
        documents(spark, rows), 5, shard_bytes=3000, hash_bits=hash_bits
    )
    assert_rows_equal(cleaned_df, reference_remove_repeats(rows, 5))


def test_long_repeat_is_reported_as_single_span_with_source_position(spark):
    passage = " ".join(f"w{n}" for n in range(500))
    rows = [
        (1, f"a b {passage} c"),
        (2, f"d {passage} e f"),
        (None, passage),
        (3, "x y " * 400),
    ]
    assert_rows_equal(
        repeated_spans(documents(spark, rows)), [(2, 1, 501, 1, 2), (3, 2, 800, 3, 0)]
    )


def test_remove_repeats_skips_null_ids_and_handles_empty_input(spark):
    assert_rows_equal(
        remove_repeats(documents(spark, [(None, "a a a")]), 1), [(None, 3, 0, "a a a")]
    )
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_repeated_passages_query_matches_brute_force_and_sql(spark):
    reference_rows = reference_remove_repeats(
        sample_rows("documents", "doc_id", "text"), 20
    )
    expected = [
        (*row[:3], sha256(row[3].encode()).hexdigest()) for row in reference_rows
    ]
    result = queries.repeated_passages(spark, get_data_dir("sf0.01"))
    assert_rows_equal(result, expected)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{get_data_dir('sf0.01')}/documents.parquet").create(
            "documents"
        )
        assert_rows_equal(
            result,
            connection.sql(get_sql_definition(queries.repeated_passages)).fetchall(),
        )
