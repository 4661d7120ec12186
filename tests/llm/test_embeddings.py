"""Tests for embedding deduplication and nearest-neighbour search, checked against brute force."""

import itertools

import numpy as np
import pytest

from tests.llm.support import (
    INF,
    NAN,
    VECTOR_SCHEMA,
    sample_rows,
    reference_connected_components,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_data_dir, collect_rows, table
from tripmill.llm import queries
from tripmill.llm.cap_filters import design_codes
from tripmill.llm.embedding_dedup import embedding_groups
from tripmill.llm.neighbours import build_index, search
from tripmill.llm.vectors import normalize_vectors

INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [1.0, -INF]]


def random_vectors_at_cosine(
    rng, unit_vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )[0]
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_embeddings_df(spark, vectors: np.ndarray):
    return add_conflicting_columns(
        table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    )


def brute_force_neighbours(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = (vectors.astype(float) * vectors[query_id].astype(float)).sum(axis=1)
        neighbour_ids = [
            int(n) for n in np.argsort(-scores, kind="stable") if n != query_id
        ][:k]
        results += [
            (query_id, rank, n, float(scores[n]))
            for rank, n in enumerate(neighbour_ids, 1)
        ]
    return results


@pytest.mark.parametrize("cap_share", [1e-3, 4e-6])
def test_decode_returns_best_filter_and_all_filters_above_threshold(cap_share):
    code = design_codes(24, cap_share, 0.9, 0.5)[0]
    unit_vectors = normalize_vectors(
        np.random.default_rng(1).standard_normal((12, 24))
    )[0]
    row_indices, filter_ids = code.decode(unit_vectors)
    for row_index, unit_vector in enumerate(unit_vectors):
        subvectors = np.split(unit_vector @ code.rotation, len(code.words))
        inner_products = sum(
            np.ix_(
                *(
                    codebook @ subvector
                    for codebook, subvector in zip(code.words, subvectors)
                )
            )
        ).ravel()
        expected = {
            inner_products.argmax(),
            *np.flatnonzero(inner_products >= code.height),
        }
        assert set(filter_ids[row_indices == row_index]) == expected


def test_filter_collision_rate_is_high_at_threshold_and_low_for_orthogonal_pairs():
    rng = np.random.default_rng(2)
    unit_vectors = normalize_vectors(rng.standard_normal((3000, 64)))[0]
    for cosine, min_rate, max_rate in ((0.9, 0.996, 1), (0.0, 0, 0.01)):
        paired_vectors = random_vectors_at_cosine(rng, unit_vectors, cosine)
        colliding_rows = set()
        for code in design_codes(64, 1e-4, 0.9, 0.001):
            collisions = set(zip(*code.decode(unit_vectors))) & set(
                zip(*code.decode(paired_vectors))
            )
            colliding_rows |= {row_index for row_index, _ in collisions}
        assert min_rate <= len(colliding_rows) / len(unit_vectors) <= max_rate


def test_edge_counts_and_groups_match_brute_force_with_tiled_filters(spark, large):
    rng = np.random.default_rng(3)
    base = normalize_vectors(rng.standard_normal((40, 32)))[0]
    chain = random_vectors_at_cosine(rng, base[:15], 0.93)
    dense_cluster = random_vectors_at_cosine(rng, base[[20] * 60], 0.99)
    parts = [
        base,
        chain * 7,
        random_vectors_at_cosine(rng, chain, 0.93),
        random_vectors_at_cosine(rng, base, 0.89),
        dense_cluster,
    ]
    vectors = rng.permutation(np.concatenate([*parts, dense_cluster[[0] * 30]])).astype(
        np.float32
    )
    unit_vectors = normalize_vectors(vectors.astype(float))[0]
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    groups = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, groups[n], groups[n] == n) for n in groups
    ]
    assert_rows_equal(
        embedding_groups(make_embeddings_df(spark, vectors), block_rows=16), expected
    )


def test_invalid_vectors_form_singleton_groups(spark):
    rows = [
        *enumerate(INVALID_VECTORS * 2),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [3e30, 6e30]),
    ]
    rows += [(22, [1.0, 2.0, 0.0]), (None, [1.0, 2.0])]
    singletons = [(n, 0, n, True) for n in [*range(12), 22]]
    groups_df = embedding_groups(table(spark, VECTOR_SCHEMA, rows))
    assert_rows_equal(groups_df, [*singletons, (20, 1, 20, True), (21, 1, 20, False)])
    assert embedding_groups(table(spark, VECTOR_SCHEMA, [])).isEmpty()


def test_blocked_search_is_exact_with_wide_bounds_and_breaks_ties_by_id(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((400, 20)) * rng.lognormal(size=(400, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, vectors)
    result_df = search(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id < 30"),
        5,
        8.0,
        8,
        index_block=100,
    )
    assert_rows_equal(result_df, brute_force_neighbours(vectors, range(30), 5))


def test_search_ignores_invalid_vectors(spark):
    rows = [
        *enumerate(INVALID_VECTORS),
        (7, [1.0, 2.0]),
        (7, [1.0, 2.0]),
        (8, [-1.0, 0.0]),
        (9, [1.0]),
    ]
    embeddings_df = table(spark, VECTOR_SCHEMA, [*rows, (None, [5.0, 5.0])])
    empty_df = table(spark, VECTOR_SCHEMA, [])
    assert_rows_equal(
        search(build_index(embeddings_df), embeddings_df),
        [(7, 1, 8, -1.0), (8, 1, 7, -1.0)],
    )
    for corpus_df, query_df in itertools.permutations([embeddings_df, empty_df]):
        assert search(build_index(corpus_df), query_df).isEmpty()


def test_nearest_neighbours_query_has_high_recall(spark):
    ids, vectors = zip(
        *sorted(sample_rows("embeddings", "vec_id", "embedding", scale="sf0.1"))
    )
    ground_truth = {
        (q, n): score
        for q, _, n, score in brute_force_neighbours(np.array(vectors), ids[::20], 20)
    }
    actual = collect_rows(queries.nearest_neighbours(spark, get_data_dir("sf0.1")))
    hits = [
        score == pytest.approx(ground_truth[q, n])
        for q, _, n, score in actual
        if (q, n) in ground_truth
    ]
    assert (
        len(actual) == len(ground_truth)
        and all(hits)
        and len(hits) >= 0.995 * len(ground_truth)
    )
