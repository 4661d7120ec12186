"""Detect near-duplicate documents with SimHash fingerprints, matched through deletion variants.

To find fingerprints within Hamming distance k, each is split into k // 2 + 1 segments, so some
segment differs in at most one bit. Each segment is indexed once per bit, with that bit as a
wildcard. Near-duplicates therefore share a signature, and only pairs that share one are compared.

A signature has only about 20 bits, so in a large corpus many unrelated fingerprints collide.
Near-duplicates are also equal under at least one of k + 1 interleaved bit masks. Each task sorts its
buckets by each mask in turn and compares only within groups of equal masked bits, which for k = 4
is about one pair in seventy.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, xxhash64
from xxhash import xxh64_intdigest

from tripmill.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    compute_star_edges,
)
from tripmill.llm.frames import settled, salted_lookup_join, row_as_struct
from tripmill.llm.tasks import (
    Batches,
    chunk_by_size,
    map_batches,
    find_group_starts,
    to_utf8_bytes,
    rebatch_by_group,
)
from tripmill.llm.tiles import TILE_KEYS, assign_self_join_tiles
from tripmill.operators.joins import lookup_join
from tripmill.operators.sizing import materialize, repartition_if_small

FINGERPRINT_BITS = 64
SEED = 42


@settled
def simhash_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 16384,
) -> DataFrame:
    """Group documents (`doc_id`, `text`) whose fingerprints are within `max_distance` bits.

    Returns one row per input row: `doc_id`, `text_hash`, `fingerprint` (a signed 64-bit integer) and
    `component_id`, the smallest id in the connected component. Other columns are ignored.

    Null and blank texts have fingerprint zero and are matched like any other. Duplicate rows get
    identical results. Rows with a null id are matched too, but `component_id` is null only if all
    ids in the group are null. Fingerprints are deduplicated before the search, and tasks return a
    spanning forest instead of all pairs. `block_rows` limits how many rows a task compares at once
    and does not affect the result.
    """
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError("shingle_words must be positive and max_distance from 0 to 63")
    texts = documents.select(
        col("doc_id").cast("bigint"),
        xxhash64("text").alias("text_hash"),
        to_utf8_bytes("text"),
    )
    fingerprints = materialize(
        map_batches(
            repartition_if_small(texts),
            partial(_fingerprint_texts, shingle_words),
            "doc_id bigint, text_hash bigint, fingerprint bigint",
        )
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    indexed = repartition_if_small(distinct).select(
        "fingerprint", _build_signature_keys(max_distance).alias("buckets")
    )
    tiles = assign_self_join_tiles(indexed, "fingerprint", block_rows).select(
        *TILE_KEYS, "fingerprint"
    )
    edges = map_batches(
        tiles, partial(_verify_candidate_pairs, max_distance), EDGE_SCHEMA
    )
    components = connected_components(edges.distinct()).withColumnRenamed(
        "node", "fingerprint"
    )
    with_roots = materialize(
        distinct.join(components, "fingerprint", "left").select(
            "fingerprint",
            "first_id",
            coalesce("component_id", "fingerprint").alias("root"),
        )
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    with_component_ids = salted_lookup_join(
        with_roots, component_ids, ["root"], spread_by="fingerprint"
    )
    return salted_lookup_join(
        fingerprints, with_component_ids, ["fingerprint"], spread_by="doc_id"
    ).select("doc_id", "text_hash", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each `simhash_groups` group, with all its columns.

    Rows with the same id and text are deduplicated. If all ids in a group are null, one row per
    distinct text is kept.
    """
    groups = simhash_groups(documents, shingle_words, max_distance)
    key_columns = ["doc_id", "text_hash"]
    representatives = materialize(
        groups.filter(col("doc_id").eqNullSafe(col("component_id")))
        .groupBy(*key_columns)
        .agg(count("*").alias("copies"))
    )
    rows = documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), row_as_struct(documents)
    )
    matched = lookup_join(rows, representatives, key_columns, "inner", null_safe=True)
    unique_rows = matched.filter(col("copies") == 1)
    deduplicated_rows = matched.filter(col("copies") > 1).dropDuplicates(key_columns)
    return unique_rows.unionByName(deduplicated_rows).select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in over half the shingles' XXH64 hashes (A-Z lowercased)."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def group_by_bit_masks(
    fingerprints: np.ndarray, bounds: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each bit mask, yield the fingerprints grouped by their masked bits, and the group bounds.

    Groups never cross the tile boundaries in `bounds`. Two fingerprints that are in the same tile
    and within `max_distance` bits share at least one group.
    """
    sizes = np.diff(bounds)
    has_candidates = np.repeat(sizes > 1, sizes)
    fingerprints = fingerprints[has_candidates]
    tile_ids = np.repeat(np.arange(len(sizes)), sizes)[has_candidates]
    for first_bit in range(max_distance + 1):
        mask = np.uint64(
            sum(
                1 << bit for bit in range(first_bit, FINGERPRINT_BITS, max_distance + 1)
            )
        )
        masked_bits = fingerprints.view(np.uint64) & mask
        order = np.lexsort((masked_bits, tile_ids))
        yield fingerprints[order], np.append(
            find_group_starts(tile_ids, masked_bits[order]), len(order)
        )


def _fingerprint_texts(shingle_words: int, batches: Batches) -> Batches:
    for batch in batches:
        fingerprints = [
            fingerprint(text.as_py(), shingle_words) for text in batch["text"]
        ]
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def _build_signature_keys(max_distance: int) -> Column:
    """Build one key per bit, encoding the wildcard position and the other bits of its segment."""
    variants = []
    for segment in np.array_split(
        np.arange(FINGERPRINT_BITS), max(2, max_distance // 2 + 1)
    ):
        low_bit, width = int(segment[0]), len(segment)
        for wildcard in range(width):
            mask = (1 << width) - 1 - (1 << wildcard)
            tag = (low_bit + wildcard) << 32
            variants.append(
                f"(shiftrightunsigned(fingerprint, {low_bit}) & {mask}L) | {tag}L"
            )
    return expr(f"array({', '.join(variants)})")


def _verify_candidate_pairs(max_distance: int, batches: Batches) -> Batches:
    near_pairs = (
        pair
        for batch, bounds in rebatch_by_group(batches, TILE_KEYS)
        for groups in group_by_bit_masks(
            batch["fingerprint"].to_numpy(), bounds, max_distance
        )
        for pair in _find_near_pairs(*groups, max_distance)
    )
    for pairs in chunk_by_size(near_pairs, lambda pair: pair.size + 16, 1_000_000):
        nodes, parents = compute_star_edges(*np.concatenate(pairs, axis=1))
        yield pa.record_batch({"node": nodes, "parent": parents})


def _find_near_pairs(fingerprints: np.ndarray, bounds: np.ndarray, max_distance: int):
    """Yield each group's pairs within `max_distance` bits, in one vectorized pass per row offset."""
    group_ends = np.repeat(bounds[1:], np.diff(bounds))
    rows, offset = np.arange(len(fingerprints)), 1
    while len(rows := rows[rows + offset < group_ends[rows]]):
        left = fingerprints[rows]
        right = fingerprints[rows + offset]
        is_near = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        yield np.stack([left[is_near], right[is_near]])
        offset += 1
