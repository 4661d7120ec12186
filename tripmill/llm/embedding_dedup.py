"""Near-duplicate embeddings: find candidate pairs with cap filters, then verify cosine similarity."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, xxhash64

from tripmill.llm.cap_filters import design_codes
from tripmill.llm.components import connected_components, compute_star_edges
from tripmill.llm.frames import settled, salted_lookup_join
from tripmill.llm.tasks import Batches, chunk_by_size, map_batches, rebatch_by_group
from tripmill.llm.tiles import TILE_KEYS, assign_self_join_tiles
from tripmill.llm.vectors import (
    to_matrix,
    rebatch_by_dimension,
    normalize_vectors,
    filter_valid_vectors,
)
from tripmill.operators.sizing import materialize, repartition_if_small


@settled
def embedding_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    miss_rate: float = 0.001,
    bucket_rows: int = 256,
    block_rows: int = 1024,
) -> DataFrame:
    """Cluster vectors (`vec_id`, `embedding`) whose cosine similarity is at least `min_cosine`.

    Returns one row per id: `vec_id`, `n_links` (number of other ids linked directly),
    `component_id` (the smallest id in its connected component) and `kept` (whether it is that id).

    Similarity is computed in double precision, and pairs below the threshold are never linked. A
    pair exactly at the threshold is missed with probability `miss_rate`, a more similar pair far
    less often, and identical vectors never. Filter buckets are sized to hold about `bucket_rows`
    unrelated vectors, and larger buckets are compared in tiles of `block_rows`. Tasks return link
    counts and a spanning forest.

    Null, empty, zero and non-finite vectors are never linked, nor are vectors of different
    dimensions. Rows with the same id count as one, and rows with a null id are dropped. Other
    columns are ignored.
    """
    if not (0 < min_cosine <= 1 and 0 < miss_rate < 1):
        raise ValueError("min_cosine must lie in (0, 1] and miss_rate in (0, 1)")
    content_hash = struct(
        *(xxhash64(lit(seed), "embedding").alias(seed) for seed in "ab")
    )
    vectors = materialize(
        filter_valid_vectors(embeddings).withColumn("content", content_hash)
    )
    distinct_vectors = materialize(
        vectors.groupBy("content", "embedding").agg(
            F.min("vec_id").alias("node"), count("*").alias("copies")
        )
    )
    cap_share = min(0.05, bucket_rows / max(1, distinct_vectors.count()))
    nodes = distinct_vectors.drop("content")
    bucketed = map_batches(
        repartition_if_small(nodes),
        partial(_assign_filters, cap_share, min_cosine, miss_rate),
        nodes.withColumn("buckets", lit(None).cast("array<bigint>")).schema,
    )
    tiles = assign_self_join_tiles(
        materialize(bucketed), "node", block_rows, ranked=True
    )
    edges = materialize(
        map_batches(
            tiles,
            partial(_verify_candidate_pairs, min_cosine),
            "node bigint, parent bigint, links bigint",
        )
        .groupBy("node", "parent")
        .agg(F.sum("links").alias("links"))
    )
    node_components = (
        distinct_vectors.drop("embedding")
        .join(edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(connected_components(edges.drop("links")), "node", "left")
    )
    clustered = salted_lookup_join(
        vectors.drop("embedding"), node_components, ["content"], spread_by="vec_id"
    )
    ids = embeddings.select(col("vec_id").cast("bigint")).dropna().distinct()
    n_links = coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1
    component_id = coalesce("component_id", "node", "vec_id")
    return ids.join(clustered, "vec_id", "left").select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _assign_filters(
    cap_share: float, cosine: float, miss_rate: float, batches: Batches
) -> Batches:
    """Add a `buckets` column with the sorted keys of the filters that each vector passes."""
    for batch in rebatch_by_dimension(batches):
        unit_vectors = normalize_vectors(to_matrix(batch["embedding"]))[0]
        codes = design_codes(unit_vectors.shape[1], cap_share, cosine, miss_rate)
        decoded = [code.decode(unit_vectors) for code in codes]
        row_indices = np.concatenate([indices for indices, _ in decoded])
        keys = np.concatenate(
            [filter_ids * len(codes) + i for i, (_, filter_ids) in enumerate(decoded)]
        )
        offsets = np.concatenate([[0], np.bincount(row_indices).cumsum()])
        buckets = pa.ListArray.from_arrays(
            offsets, keys[np.lexsort((keys, row_indices))]
        )
        yield batch.append_column("buckets", buckets)


def _verify_candidate_pairs(min_cosine: float, batches: Batches) -> Batches:
    def iter_tile_edges() -> Iterator[np.ndarray]:
        for batch, bounds in rebatch_by_group(batches, TILE_KEYS):
            for start, stop in pairwise(bounds):
                for tile in rebatch_by_dimension([batch[start:stop]], stop - start):
                    yield _compute_tile_edges(tile, min_cosine)

    for chunk in chunk_by_size(
        iter_tile_edges(), lambda edges: edges.size + 16, 300_000
    ):
        yield pa.record_batch(
            list(np.concatenate(chunk, axis=1)), ["node", "parent", "links"]
        )


def _compute_tile_edges(tile: pa.RecordBatch, min_cosine: float) -> np.ndarray:
    """Return the id, parent and link count of each vector with links assigned to this tile."""
    unit_vectors = normalize_vectors(to_matrix(tile["embedding"]))[0]
    blocks, low, high = (
        tile[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    is_match = (unit_vectors[left] @ unit_vectors[right].T >= min_cosine) & (
        left[:, None] < right
    )
    if not is_match.any():
        return np.empty((3, 0), np.int64)
    left_mask = is_match.any(axis=1)
    right_mask = is_match.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    is_match = is_match[left_mask][:, right_mask]
    rows, columns = np.nonzero(
        is_match & ~_shares_earlier_filter(tile["earlier_buckets"], left, right)
    )
    src, dst = left[rows], right[columns]
    ids = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(src, copies[dst], len(ids))
    link_counts += np.bincount(dst, copies[src], len(ids))
    parents = np.arange(len(ids))
    children, roots = compute_star_edges(src, dst)
    parents[children] = roots
    return np.stack([ids, ids[parents], link_counts.astype(np.int64)])[
        :, link_counts > 0
    ]


def _shares_earlier_filter(
    earlier_buckets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of pairs sharing a smaller filter key. Only a pair's first filter counts it."""
    row_indices = earlier_buckets.value_parent_indices().to_numpy()
    _, filter_indices, filter_counts = np.unique(
        earlier_buckets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = filter_counts[filter_indices] > 1
    columns = np.cumsum(filter_counts > 1)[filter_indices[is_shared]]
    membership = np.zeros(
        (len(earlier_buckets), np.count_nonzero(filter_counts > 1) + 1), np.float32
    )
    membership[row_indices[is_shared], columns] = 1
    return membership[left] @ membership[right].T > 0
