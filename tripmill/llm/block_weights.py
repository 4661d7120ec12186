"""Train the block classifier used by `extraction` on pages labelled with their article text."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from tripmill.llm import page_blocks
from tripmill.llm.extraction import FEATURE_NAMES, BlockWeights, compute_block_features
from tripmill.llm.tasks import (
    Batches,
    chunk_by_size,
    map_batches,
    iter_rows,
    to_utf8_bytes,
)

MAX_NEWTON_ITERATIONS = 100


def fit_block_weights(
    pages: DataFrame, prior: BlockWeights = BlockWeights(), prior_strength: float = 1.0
) -> BlockWeights:
    """Fit a logistic regression on page blocks (`html`, `article`), L2-regularized towards `prior`.

    A block is labelled as content if its text is a line of the article. Blocks are binned by their
    features, rounded to one decimal, so the solver's input is bounded regardless of page count.
    Pages with a null article are ignored. Returns `prior` if there are no blocks.
    """
    labelled_pages = pages.select(to_utf8_bytes("html"), "article").dropna()
    feature_bins = (
        map_batches(
            labelled_pages, _label_blocks, "features array<double>, is_content boolean"
        )
        .groupBy("features")
        .agg(count("*"), count_if("is_content"))
        .collect()
    )
    if not feature_bins:
        return prior
    features, block_counts, content_counts = map(np.array, zip(*sorted(feature_bins)))
    weights = prior_weights = np.array(prior.of_features())
    for _ in range(MAX_NEWTON_ITERATIONS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (
            block_counts * probs - content_counts
        ) + prior_strength * (weights - prior_weights)
        hessian = (features.T * block_counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(
            hessian + prior_strength * np.eye(len(prior_weights)), gradient
        )
        weights = weights - step / max(1.0, np.abs(features @ step).max())
    return replace(prior, **dict(zip(FEATURE_NAMES, weights.tolist())))


def _label_blocks(batches: Batches) -> Batches:
    def iter_labelled_blocks():
        for html, article in iter_rows(batches):
            elements, blocks = page_blocks.parse_html(html.decode(errors="replace"))
            article_lines = set(article.split("\n"))
            for block, features in zip(
                blocks, compute_block_features(elements, blocks)
            ):
                yield [
                    round(float(value), 1) for value in features
                ], block.text in article_lines

    for chunk in chunk_by_size(iter_labelled_blocks(), lambda _: 1, 50_000):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk))), ["features", "is_content"]
        )
