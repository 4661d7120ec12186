"""Test the toxicity classifier on held-out labels. All insults here are made-up words."""

import math
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from tests.llm.support import DOCUMENT_SCHEMA, documents, random_text, sample_rows
from tests.support import get_data_dir, collect_rows, table, write_parquet
from tripmill.llm import queries, toxicity
from tripmill.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    hash_ngrams,
    train,
    add_toxicity_scores,
)

LABEL_SCHEMA = "doc_id long, toxic int"
RNG = random.Random(10)
TEXTS = [(n, random_text(RNG, 30) + " you Zorblax!" * (n % 5 == 0)) for n in range(200)]
LABEL_ROWS = [(n, int(n % 5 == 0)) for n in range(200)]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    documents_df = documents(
        spark, [*TEXTS, (300, None), (None, "zorblax"), (301, "unlabelled")]
    )
    return train(
        documents_df,
        table(
            spark, LABEL_SCHEMA, [*LABEL_ROWS, (0, 0), (300, 0), (None, 1), (301, None)]
        ),
    )


def test_hash_ngrams_returns_one_hash_per_distinct_within_word_ngram():
    words = [f" {word} " for word in ("größenwahnsinn", "a", "an", "wahn")]
    ngrams = {
        w[i : i + n] for w in words for n in range(3, 9) for i in range(len(w) - n + 1)
    }
    assert len(hash_ngrams("Größenwahnsinn, a an\nWAHN a".encode())) == len(ngrams)
    assert len(hash_ngrams(b"")) == 0


def test_model_stores_smoothed_log_count_ratios(model):
    ratios = dict(zip(model.ngrams, model.ratios))
    expected = math.log((40 / 40 + 1 / 201) / (0 / 161 + 1 / 201))
    assert [ratios[n] for n in hash_ngrams(b"zorblax").tolist()] == pytest.approx(
        [expected] * 27
    )
    assert ToxicityModel.from_json(model.to_json()) == model


def test_count_ngrams_is_exact_with_bounded_memory_per_ngram():
    rng = random.Random(12)
    texts = [rng.randbytes(1000).hex(" ", 5).encode() for _ in range(300)]
    batch = pa.record_batch({"text": texts, "toxic": [n % 5 == 0 for n in range(300)]})
    hashes = [hash_ngrams(text) for text in texts]
    counts = pa.Table.from_batches(toxicity._count_ngrams(iter([batch])))
    ngrams, toxic_counts, clean_counts = (
        column.to_numpy() for column in counts.columns
    )
    assert np.array_equal(
        ngrams.repeat(toxic_counts + clean_counts), np.sort(np.concatenate(hashes))
    )
    assert np.array_equal(
        ngrams.repeat(toxic_counts), np.sort(np.concatenate(hashes[::5]))
    )

    tracemalloc.start()
    try:
        assert sum(map(len, toxicity._count_ngrams(iter([batch])))) == len(ngrams)
        assert tracemalloc.get_traced_memory()[1] < 16 * sum(map(len, hashes))
    finally:
        tracemalloc.stop()


def test_drop_toxic_detects_insult_at_end_of_long_text_and_keeps_edge_case_rows(
    spark, model
):
    long_text = random_text(RNG, 30_000)
    rows = [(1, long_text + " you ZORBLAX"), (2, long_text), (3, None), (None, "")]
    rows += [(5, "x"), (5, "x")]
    input_df = documents(spark, rows)
    filtered_df = drop_toxic(input_df, model)
    assert filtered_df.columns == input_df.columns
    assert collect_rows(filtered_df.select("doc_id", "text")) == rows[1:]
    scores = [
        score
        for (score,) in collect_rows(
            add_toxicity_scores(input_df, model).select("score")
        )
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[2] == scores[3]


def test_sampled_fit_computes_ratios_from_all_rows(spark):
    training_dfs = documents(spark, TEXTS), table(spark, LABEL_SCHEMA, LABEL_ROWS)
    full_model = train(*training_dfs)
    sampled_model = train(*training_dfs, max_fitted_rows=60)
    assert (
        sampled_model.ratios == full_model.ratios
        and sampled_model.weights != full_model.weights
    )


def test_insult_missing_from_fit_sample_gets_positive_weight(spark):
    candidates_df = documents(
        spark, [(n, f"Snivwozzly {n}") for n in range(1000, 1100)]
    )
    unsampled_rows = [
        (row.doc_id, row.text)
        for row in candidates_df.orderBy(xxhash64("text")).tail(8)
    ]
    labels_df = table(
        spark, LABEL_SCHEMA, LABEL_ROWS + [(n, 1) for n, _ in unsampled_rows]
    )
    sampled_model = train(
        documents(spark, TEXTS + unsampled_rows), labels_df, max_fitted_rows=60
    )
    weights = dict(zip(sampled_model.ngrams, sampled_model.weights))
    assert all(weights[n] > 0 for n in hash_ngrams(b"snivwozzly").tolist())


def test_train_deduplicates_identical_texts(spark):
    duplicates = [(1000 + n, TEXTS[n % 2][1]) for n in range(300)]
    duplicate_labels = [(1000 + n, LABEL_ROWS[n % 2][1]) for n in range(300)]
    baseline_model = train(
        documents(spark, TEXTS),
        table(spark, LABEL_SCHEMA, LABEL_ROWS),
        max_fitted_rows=60,
    )
    training_dfs = documents(spark, TEXTS + duplicates), table(
        spark, LABEL_SCHEMA, LABEL_ROWS + duplicate_labels
    )
    assert train(*training_dfs, max_fitted_rows=60) == baseline_model


@pytest.mark.parametrize("ending", ["", " {}"], ids=["exact", "near"])
def test_duplicates_of_long_toxic_text_do_not_displace_other_insults(spark, ending):
    # Synthetic spam: random words plus one of the two insults, duplicated 300 times.
    rng = random.Random(11)
    spam_text = (
        " ".join("".join(rng.choices("ijkmnpqstvw", k=8)) for _ in range(450))
        + " Grumbix!"
    )
    insults = {0: " Zorblax!", 5: " Grumbix!"}
    texts = [(n, random_text(rng, 30) + insults.get(n % 10, "")) for n in range(600)]
    held_out = texts[500:]
    duplicates = [(n, spam_text + ending.format(n)) for n in range(1000, 1300)]
    labels = [(n, int(n % 5 == 0)) for n in range(500)] + [
        (n, 1) for n, _ in duplicates
    ]
    trained_model = train(
        documents(spark, texts + duplicates), table(spark, LABEL_SCHEMA, labels)
    )
    filtered_df = drop_toxic(documents(spark, held_out + duplicates[:1]), trained_model)
    assert collect_rows(filtered_df.select("doc_id")) == [
        (n,) for n, _ in held_out if n % 5
    ]
    if ending:
        assert set(hash_ngrams(f"{spam_text} zorblax".encode()).tolist()) <= set(
            trained_model.ngrams
        )


def test_model_trained_without_labels_drops_no_rows(spark):
    empty_model = train(documents(spark, []), table(spark, LABEL_SCHEMA, []))
    assert drop_toxic(documents(spark, TEXTS), empty_model).count() == len(TEXTS)
    assert drop_toxic(documents(spark, []), empty_model).isEmpty()


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    flipped_labels = [
        (n, toxic ^ (zlib.crc32(str(n).encode()) % 4 == 2)) for n, toxic in LABEL_ROWS
    ]
    for name, labels in (("true", LABEL_ROWS), ("flipped", flipped_labels)):
        write_parquet(tmp_path / name / "documents.parquet", DOCUMENT_SCHEMA, TEXTS)
        write_parquet(tmp_path / name / "labels.parquet", LABEL_SCHEMA, labels)
    true_model, flipped_model = (
        queries.train_toxicity_model(spark, f"{tmp_path}/{n}")
        for n in ("true", "flipped")
    )
    assert true_model == flipped_model


def test_toxicity_scores_query_meets_f1_threshold_on_held_out_documents(spark):
    labels = dict(sample_rows("labels", "doc_id", "toxic", scale="sf0.1"))
    rows = queries.toxicity_scores(spark, get_data_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    pairs = [
        (r.predicted, labels[r.doc_id])
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) > 0.93
