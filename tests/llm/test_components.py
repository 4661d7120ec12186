"""Tests for connected components and self-join tiling, checked against brute force."""

import itertools
import random
from collections import Counter, defaultdict

from tests.llm.support import reference_connected_components
from tests.support import assert_rows_equal, collect_rows, settings, table
from tripmill.llm.components import EDGE_SCHEMA, connected_components
from tripmill.llm.tiles import TILE_KEYS, assign_self_join_tiles


def test_components_match_reference_for_path_and_star_graphs_across_partitions(spark):
    rng = random.Random(1)
    ids = rng.sample(range(-500, 5000), 900)
    edges = list(itertools.pairwise(ids[:120])) + [
        (9999, leaf) for leaf in ids[120:500]
    ]
    edges += [(rng.choice(ids[500:]), rng.choice(ids[500:])) for _ in range(200)] + [
        (7777, 7777)
    ]
    rng.shuffle(edges)
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = connected_components(table(spark, EDGE_SCHEMA, edges))
        assert_rows_equal(
            result_df, [pair for pair in expected.items() if pair[0] != pair[1]]
        )


def test_empty_edge_list_returns_no_components(spark):
    assert connected_components(table(spark, EDGE_SCHEMA, [])).isEmpty()


def test_skewed_bucket_is_split_into_small_tiles_covering_all_pairs(spark):
    items_df = table(
        spark,
        "id long, buckets array<long>",
        [(n, [0, 1 + n // 2]) for n in range(200)],
    )
    members_by_tile = defaultdict(list)
    for *tile_key, member in collect_rows(
        assign_self_join_tiles(items_df, "id", block_rows=20).select(*TILE_KEYS, "id")
    ):
        members_by_tile[tuple(tile_key)].append(member)
    assert max(map(len, members_by_tile.values())) < 70
    covered_pairs = {
        (bucket, *pair)
        for (bucket, _, _), members in members_by_tile.items()
        for pair in itertools.combinations(sorted(members), 2)
    }
    assert Counter(bucket for bucket, _, _ in covered_pairs) == {
        0: 19900
    } | dict.fromkeys(range(1, 101), 1)
