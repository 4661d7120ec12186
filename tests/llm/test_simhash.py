"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import itertools
import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    documents,
    random_text,
    sample_rows,
    reference_connected_components,
    split_words,
)
from tests.support import assert_rows_equal, get_data_dir, collect_rows
from tripmill.llm import queries
from tripmill.llm.simhash import (
    group_by_bit_masks,
    drop_near_duplicates,
    simhash_groups,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = [
        words[n : n + 4] for n in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_simhash_groups(rows: list[tuple], max_distance: int = 4) -> list[tuple]:
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    pairs = itertools.combinations(fingerprints, 2)
    near_pairs = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    groups = reference_connected_components(fingerprints, near_pairs)
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id]) for doc_id, _ in rows
    ]


def make_near_duplicate_chains() -> list[tuple]:
    rng = random.Random(2)
    words, texts = random_text(rng, 150).split(), []
    for _ in range(150):
        words[rng.randrange(len(words))] = random_text(rng, 1)
        texts.append(" ".join(words))
    texts += [
        None,
        "",
        " \n",
        "One",
        "ONE",
        "Éa b",
        "éa b",
        "a\xa0b c d e",
        random_text(rng, 20_000),
    ]
    return list(
        zip(rng.sample(range(-50, 1000), len(texts) + 40), texts + texts[:1] * 40)
    )


@pytest.mark.parametrize("max_distance", [4, 7])
def test_groups_match_brute_force_when_buckets_are_tiled(spark, large, max_distance):
    rows = make_near_duplicate_chains()
    rows += rows[:3]
    groups_df = simhash_groups(
        documents(spark, rows), max_distance=max_distance, block_rows=4
    )
    actual = [
        (i, f"{bits % 2**64:016x}", group)
        for i, _, bits, group in collect_rows(groups_df)
    ]
    assert_rows_equal(actual, reference_simhash_groups(rows, max_distance))


@pytest.mark.parametrize("max_distance", [0, 4, 7, 63])
def test_bit_masks_group_near_fingerprints_within_tile_boundaries(max_distance):
    rng = random.Random(max_distance)
    originals = [rng.getrandbits(64) for _ in range(300)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), max_distance)) for _ in originals
    ]
    pairs = np.array(
        [(a, a ^ b) for a, b in zip(originals, flip_masks)], np.uint64
    ).view(np.int64)
    candidate_groups = {
        frozenset(group.tolist())
        for fingerprints, bounds in group_by_bit_masks(
            pairs.ravel(), np.arange(0, 601, 2), max_distance
        )
        for group in np.split(fingerprints, bounds)
        if len(group) > 1
    }
    assert candidate_groups == set(map(frozenset, pairs.tolist()))


def test_bit_masks_prune_most_unrelated_pairs_in_large_bucket():
    count = 30_000
    fingerprints = np.random.default_rng(1).integers(2**43, size=count) << 21
    groupings = group_by_bit_masks(fingerprints, np.array([0, count]), 4)
    group_sizes = np.concatenate([np.diff(bounds) for _, bounds in groupings])
    assert group_sizes @ (group_sizes - 1) < count * (count - 1) / 60


def test_simhash_duplicates_query_matches_brute_force(spark):
    rows = sample_rows("documents", "doc_id", "text", scale="sf0.001")
    assert_rows_equal(
        queries.simhash_duplicates(spark, get_data_dir("sf0.001")),
        reference_simhash_groups(rows),
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(spark):
    rows = [(5, "a b c"), (3, "A B C"), (3, "A B C"), (None, "a b c"), (None, "x")]
    rows += [(8, None), (9, "")]
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [(3, "A B C"), (None, "x"), (8, None)]
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
