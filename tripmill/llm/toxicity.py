"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes.

A text's features are the character n-grams present in its words, each weighted by its log-count
ratio between toxic and clean training texts (Wang and Manning, 2012). Features aren't normalized
by text length, so a few abusive words count as much in a long text as in a short one.
"""

import json
import math
import re
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, log, when, xxhash64

from tripmill.llm.frames import settle
from tripmill.llm.tasks import (
    Batches,
    chunk_by_size,
    map_batches,
    release_memory,
    iter_rows,
    find_group_starts,
    ship_library,
    to_utf8_bytes,
)
from tripmill.operators.joins import lookup_join
from tripmill.operators.sizing import repartition_if_small
from tripmill.storage import scratch_scope

SHORTEST, LONGEST = 3, 8
# Minimum likelihood-ratio (G-test) statistic for selecting an n-gram: a p-value of about 0.002.
MIN_EVIDENCE = 10.0
NGRAMS_PER_COUNT_CHUNK = 6_000_000
NGRAMS_PER_BATCH = 250_000
NGRAMS_PER_GRADIENT = 100_000
TRAINING_STEPS = 400
_WORD_PATTERN = re.compile(r"[^\W_]+")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ToxicityModel:
    """N-gram hashes in ascending order, each with its log-count ratio and learned weight."""

    ngrams: list[int]
    ratios: list[float]
    weights: list[float]
    length_weight: float
    bias: float

    def to_json(self) -> str:
        """Serialize the model to JSON so it can be persisted between runs."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "ToxicityModel":
        """Deserialize a model written by `to_json`."""
        return cls(**json.loads(text))


@scratch_scope()
def train(
    documents: DataFrame,
    labels: DataFrame,
    max_fitted_rows: int = 20_000,
    penalty: float = 10.0,
) -> ToxicityModel:
    """Train on the documents (`doc_id`, `text`) that have labels (`doc_id`, `toxic` as 0 or 1).

    Log-count ratios are computed over all labeled texts. An n-gram is selected as a feature if it
    is more frequent in toxic texts and its test statistic reaches `MIN_EVIDENCE`. Weights are fitted
    with L2 regularization of strength `penalty` on at most `max_fitted_rows` texts, sampled by hash.

    Null labels and ids are ignored, and an id or text with conflicting labels is treated as toxic.
    Null texts are treated as empty, and identical texts are deduplicated. If either class is
    missing, the model has no features: every text scores about one if all examples are toxic, and
    about zero otherwise.
    """
    grouped_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = grouped_labels.agg((F.max("toxic").cast("int") > 0).alias("toxic"))
    texts = documents.select("doc_id", to_utf8_bytes("text"))
    deduplicated = (
        lookup_join(texts, doc_labels, ["doc_id"], "inner")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("draw", xxhash64("text"))
    )
    examples = settle(repartition_if_small(deduplicated))
    num_toxic, num_clean = examples.agg(
        count_if("toxic"), count_if(~col("toxic"))
    ).first()
    if not (num_toxic and num_clean):
        return ToxicityModel([], [], [], 0.0, 20.0 if num_toxic else -20.0)

    features = (
        _select_ngram_features(examples, num_toxic, num_clean)
        .toArrow()
        .sort_by("ngram")
    )
    ngrams = features["ngram"].to_numpy().astype(np.uint32)
    ratios = features["ratio"].to_numpy()
    sample_hashes = examples.select("draw").orderBy("draw").limit(max_fitted_rows)
    sample = map_batches(
        examples.filter(col("draw") <= sample_hashes.agg(F.max("draw")).first()[0]),
        partial(_featurize_batches, ngrams),
        "draw bigint, toxic boolean, length double, present array<int>",
    )
    *weights, length_weight, bias = _fit_logistic_regression(sample, ratios, penalty)
    return ToxicityModel(ngrams.tolist(), ratios.tolist(), weights, length_weight, bias)


def add_toxicity_scores(
    documents: DataFrame, model: ToxicityModel, output_column: str = "score"
) -> DataFrame:
    """Add or replace `output_column` with the probability that the full `text` is toxic.

    The score depends only on the text, so identical texts get the same score. Null texts are
    scored as empty.
    """
    return documents.withColumn(output_column, _toxicity_score(documents, model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the documents that score below `threshold`, with all columns unchanged."""
    return documents.filter(_toxicity_score(documents, model) < threshold)


def hash_ngrams(text: bytes) -> np.ndarray:
    """Return the sorted, distinct 32-bit hashes of the n-grams in a text's lowercased words.

    A word is a sequence of letters and digits, padded with a space on each side.
    """
    words = set(_WORD_PATTERN.findall(text.decode(errors="replace").lower()))
    code_points = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), "<u4")
    is_word_char = code_points != ord(" ")
    hashes = code_points * _HASH_MULTIPLIER
    within_word = np.ones(len(code_points), bool)
    hashes_by_size = []
    for size in range(2, LONGEST + 1):
        hashes = (
            (hashes[:-1] >> 15) ^ hashes[:-1] ^ code_points[size - 1 :]
        ) * _HASH_MULTIPLIER
        within_word = within_word[:-1] & (is_word_char[size - 2 : -1] | (size == 2))
        if size >= SHORTEST:
            hashes_by_size.append(hashes.compress(within_word))
    sorted_hashes = np.sort(np.concatenate(hashes_by_size))
    return sorted_hashes[find_group_starts(sorted_hashes)]


def _select_ngram_features(
    examples: DataFrame, num_toxic: int, num_clean: int
) -> DataFrame:
    """Select features (`ngram`, `ratio`) by a G-test on per-class document frequencies."""
    counts = (
        map_batches(
            examples.select("text", "toxic"),
            _count_ngrams,
            "ngram bigint, p bigint, q bigint",
        )
        .groupBy("ngram")
        .agg(F.sum("p").alias("p"), F.sum("q").alias("q"))
    )
    p = col("p")
    q = col("q")
    total = num_toxic + num_clean
    pooled_rate = (p + q) / total
    contingency_cells = [
        (p, pooled_rate * num_toxic),
        (q, pooled_rate * num_clean),
        (num_toxic - p, (1 - pooled_rate) * num_toxic),
        (num_clean - q, (1 - pooled_rate) * num_clean),
    ]
    g_statistic = 2 * sum(
        when(n > 0, n * log(n / expected)).otherwise(0)
        for n, expected in contingency_cells
    )
    ratio = log((p / num_toxic + 1 / total) / (q / num_clean + 1 / total))
    return (
        counts.select("ngram", ratio.alias("ratio"), g_statistic.alias("evidence"))
        .filter((col("ratio") > 0) & (col("evidence") >= MIN_EVIDENCE))
        .drop("evidence")
    )


def _count_ngrams(batches: Batches) -> Batches:
    hashed_examples = (
        (hash_ngrams(text), is_toxic) for text, is_toxic in iter_rows(batches)
    )
    for chunk in chunk_by_size(
        hashed_examples, lambda example: len(example[0]) + 32, NGRAMS_PER_COUNT_CHUNK
    ):
        yield from _count_ngrams_in_chunk(chunk)


def _count_ngrams_in_chunk(chunk: list[tuple[np.ndarray, bool]]) -> Batches:
    """Count toxic and clean texts per n-gram. Clears `chunk` to avoid holding its hashes twice."""
    hashes = np.concatenate([text_hashes for text_hashes, _ in chunk])
    toxic_hashes = np.concatenate(
        [hashes[:0], *(text_hashes for text_hashes, is_toxic in chunk if is_toxic)]
    )
    chunk.clear()
    hashes.sort()
    toxic_hashes.sort()
    split_points = np.searchsorted(hashes, hashes[NGRAMS_PER_BATCH::NGRAMS_PER_BATCH])
    for batch_hashes in np.split(hashes, split_points):
        starts = find_group_starts(batch_hashes)
        ngrams = batch_hashes[starts]
        doc_counts = np.diff(starts, append=len(batch_hashes))
        p = np.searchsorted(toxic_hashes, ngrams, "right") - np.searchsorted(
            toxic_hashes, ngrams
        )
        yield pa.record_batch(
            {"ngram": ngrams.astype(np.int64), "p": p, "q": doc_counts - p}
        )


def _extract_features(text: bytes, ngrams: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the indices of the model n-grams in a text, and the centered log of its n-gram count.

    The length feature lets the model correct for n-grams that any long text contains by chance.
    """
    text_hashes = hash_ngrams(text)
    length = math.log((len(text_hashes) + 50) / 3000)
    if not len(ngrams):
        return np.empty(0, np.int64), length
    indices = np.searchsorted(ngrams, text_hashes)
    return indices[ngrams.take(indices, mode="clip") == text_hashes], length


def _featurize_batches(ngrams: np.ndarray, batches: Batches) -> Batches:
    for batch in batches:
        features = [_extract_features(text.as_py(), ngrams) for text in batch["text"]]
        feature_indices = [indices.tolist() for indices, _ in features]
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "toxic": batch["toxic"],
                "length": pa.array([length for _, length in features], pa.float64()),
                "present": pa.array(feature_indices, pa.list_(pa.int32())),
            }
        )


def _fit_logistic_regression(
    sample: DataFrame, ratios: np.ndarray, penalty: float
) -> list[float]:
    """Fit the n-gram weights, length weight and bias by minimizing logistic loss with Adam.

    N-gram weights are constrained to be non-negative, so padding with benign words can't mask
    abuse. N-grams missing from the sample get the mean weight of those present, so their ratios
    still contribute.
    """
    examples = sample.toArrow()
    order = np.argsort(examples["draw"].to_numpy())
    labels = examples["toxic"].to_numpy()[order]
    lengths = examples["length"].to_numpy()[order]
    index_lists = examples["present"]
    feature_indices = (index_lists[row].values.to_numpy() for row in order.tolist())
    chunks = list(chunk_by_size(feature_indices, len, NGRAMS_PER_GRADIENT))
    learning_rates = np.concatenate([np.full(len(ratios), 0.02), [0.05, 0.2]])
    params, momentum, variance = np.zeros((3, len(learning_rates)))
    for step in range(1, TRAINING_STEPS + 1):
        weights = params[:-2]
        length_weight = params[-2]
        bias = params[-1]
        residuals, residual_sums = _compute_residuals(
            chunks, weights * ratios, length_weight * lengths + bias, labels
        )
        ngram_gradient = residual_sums * ratios + penalty * weights
        gradient = np.concatenate(
            [ngram_gradient, [residuals @ lengths + length_weight, residuals.sum()]]
        )
        momentum = 0.9 * momentum + 0.1 * gradient
        variance = 0.99 * variance + 0.01 * gradient**2
        direction = (
            momentum / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.99**step)) + 1e-8)
        )
        params = params - learning_rates * (1 - step / TRAINING_STEPS) * direction
        params[:-2] = np.maximum(params[:-2], 0)
    in_sample = np.zeros(len(ratios), bool)
    for chunk in chunks:
        in_sample[np.concatenate(chunk)] = True
    if in_sample.any():
        params[:-2][~in_sample] = params[:-2][in_sample].mean()
    return params.tolist()


def _compute_residuals(
    chunks: list[list[np.ndarray]],
    coefficients: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's residual (score minus label) and the sum of residuals per n-gram.

    Texts are processed one chunk at a time to keep intermediate arrays small.
    """
    residuals = np.empty(len(labels))
    residual_sums = np.zeros(len(coefficients))
    rows = slice(0, 0)
    for chunk in chunks:
        rows = slice(rows.stop, rows.stop + len(chunk))
        columns = np.concatenate(chunk, dtype=np.intp)
        sizes = np.array([len(indices) for indices in chunk])
        logits = offsets[rows].copy()
        starts = np.cumsum(sizes) - sizes
        logits[sizes > 0] += np.add.reduceat(
            coefficients.take(columns), starts[sizes > 0]
        )
        residuals[rows] = _sigmoid(logits) - labels[rows]
        np.add.at(residual_sums, columns, residuals[rows].repeat(sizes))
    return residuals, residual_sums


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _toxicity_score(documents: DataFrame, model: ToxicityModel) -> Column:
    ngrams = np.array(model.ngrams, np.uint32)
    coefficients = np.multiply(model.ratios, model.weights)

    def predict_proba(texts: pa.Array) -> pa.Array:
        features = (_extract_features(text.as_py(), ngrams) for text in texts)
        logits = [
            coefficients[indices].sum() + model.length_weight * length
            for indices, length in features
        ]
        return pa.array(_sigmoid(np.array(logits) + model.bias))

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(predict_proba, batches)
        release_memory()

    ship_library(documents.sparkSession)
    return arrow_udf(score_batches, "double")(to_utf8_bytes("text"))
