"""Deduplicate repeated substrings, found as paths in the de Bruijn graph of the corpus.

Every window of k words is an edge from its first k - 1 words to its last k - 1, and a document is a
walk over these edges. Deduplication runs in four stages:

1. Group edges by hash. Each occurrence of an edge after the first is a *step*, which records the
   location (document, word position) of an earlier occurrence, its *origin*.
2. Join each step to the one that leaves its end node along the same origin walk. This yields the
   maximal paths on which the two walks don't diverge.
3. Verify each path once by comparing its words with those at its origin. If a path fails because
   of a hash collision, regroup its windows by their words.
4. Remove the verified spans from their documents.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tripmill.llm.frames import settle, settled, salted_lookup_join
from tripmill.llm.tasks import (
    Batches,
    chunk_by_size,
    map_batches,
    iter_rows,
    find_group_starts,
    total_text_bytes,
    to_utf8_bytes,
)
from tripmill.operators.joins import lookup_join
from tripmill.operators.sizing import materialize, repartition_if_small

MAX_FAN_OUT = 1024
_PAYLOAD_SCHEMA = "shard bigint, resolved boolean, content binary"
_ALIGNMENT_COLUMNS = ["doc_id", "origin_id", "shift"]
_SPAN_COLUMNS = ["doc_id", "start", "stop"]


def remove_repeats(
    documents: DataFrame, window_words: int = 20, **span_options: int
) -> DataFrame:
    """Remove from documents (`doc_id`, `text`) every word in a window that also occurs earlier.

    Earlier means a smaller id, or the same id and an earlier position. Returns one row per input
    row: `doc_id`, `n_words`, `n_removed` and `text`, the remaining words joined by single spaces.
    Other columns are ignored, and `span_options` are passed to `repeated_spans`.

    Null texts are treated as empty, and no words are removed from texts shorter than a window. Rows
    with a null id are not deduplicated and don't count as earlier occurrences. Rows with the same
    id are treated as one document, not as duplicates: the spans for that id are removed from each.
    """
    spans_by_doc = materialize(
        repeated_spans(documents, window_words, **span_options)
        .groupBy("doc_id")
        .agg(collect_list(array("start", "stop")).alias("spans"))
    )
    texts_with_spans = lookup_join(_select_texts(documents), spans_by_doc, ["doc_id"])
    return map_batches(
        repartition_if_small(texts_with_spans.select("doc_id", "text", "spans")),
        _remove_spans,
        "doc_id bigint, n_words bigint, n_removed bigint, text string",
    )


@settled
def repeated_spans(
    documents: DataFrame,
    window_words: int = 20,
    shard_bytes: int = 6 << 20,
    hash_bits: int = 64,
) -> DataFrame:
    """Return the word ranges `start` to `stop` (exclusive) per `doc_id` that repeat earlier text.

    `origin_id` and `origin_start` locate an earlier occurrence of the same words. Spans can overlap.
    A task holds the edges for about `shard_bytes` of text at a time, using `hash_bits`-bit hashes.
    Neither setting affects which words the spans cover.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    texts = _select_texts(documents).filter(col("doc_id").isNotNull())
    steps = settle(_find_repeated_edges(texts, window_words, shard_bytes, hash_bits))
    paths = settle(_merge_steps_into_paths(steps, window_words))
    checked_paths = _verify_paths(texts, paths)
    spans = checked_paths.filter("verified").select(paths.columns)
    collisions = checked_paths.filter(~col("verified"))
    if collisions.isEmpty():
        return spans
    return spans.unionByName(_match_by_words(texts, collisions, window_words))


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("bigint"), to_utf8_bytes("text"))


def _find_repeated_edges(
    texts: DataFrame, window: int, shard_bytes: int, hash_bits: int
) -> DataFrame:
    """Return one step per repeated occurrence of an edge.

    Edges are shuffled as packed columnar payloads, since plain rows would double the shuffle size.
    Each pass splits a payload at most `MAX_FAN_OUT` ways, which avoids tiny payloads. If there are
    more shards, each additional pass merges the payloads of a coarse shard and repartitions them.
    """
    shards = max(2, math.ceil(total_text_bytes(texts) / shard_bytes))
    num_passes = math.ceil(math.log(shards, MAX_FAN_OUT))
    fan_out = math.ceil(shards ** (1 / num_passes))
    # Sort so that a retried task produces the same chunks.
    sorted_texts = repartition_if_small(texts).sortWithinPartitions("doc_id", "text")
    emit_payloads = partial(
        _emit_edge_payloads, window, fan_out, shard_bytes, hash_bits
    )
    payloads = map_batches(sorted_texts, emit_payloads, _PAYLOAD_SCHEMA)
    for pass_index in range(1, num_passes):
        salt = pmod(xxhash64("content"), lit(fan_out ** (num_passes - pass_index)))
        payloads = payloads.groupBy("shard", salt).applyInArrow(
            _make_partitioner(fan_out ** (pass_index + 1)), _PAYLOAD_SCHEMA
        )
    return payloads.groupBy("shard").applyInArrow(
        _resolve_shard, "doc_id bigint, position int, origin_id bigint, shift int"
    )


def _emit_edge_payloads(
    window: int, shards: int, run_bytes: int, hash_bits: int, batches: Batches
) -> Batches:
    """Emit each edge once per chunk of documents, so that common passages don't skew a shard.

    Its other occurrences in the chunk are resolved to steps locally and passed through.
    """
    weights = (
        np.random.default_rng(0).integers(1 << 64, size=window, dtype=np.uint64) | 1
    )
    documents = (row for row, _ in groupby(iter_rows(batches)))
    for chunk in chunk_by_size(documents, lambda row: len(row[1]) + 64, run_bytes):
        occurrences = np.concatenate(
            [_compute_edge_occurrences(*row, weights) for row in chunk], axis=1
        )
        occurrences[0] >>= 64 - hash_bits
        yield from _partition_into_payloads(
            *_split_first_and_repeats(occurrences), shards
        ).to_batches()


def _make_partitioner(shards: int) -> Callable[[pa.Table], pa.Table]:
    return lambda parcels: _partition_into_payloads(*_open(parcels), shards)


def _compute_edge_occurrences(
    doc_id: int, text: bytes, weights: np.ndarray
) -> np.ndarray:
    """Return a document's edge occurrences as three rows: edge hashes, ids and positions."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
    if len(word_hashes) < len(weights):
        return np.empty((3, 0), np.int64)
    edges = np.correlate(word_hashes, weights).view(np.int64)
    return np.stack([edges, np.full(len(edges), doc_id), np.arange(len(edges))])


def _split_first_and_repeats(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each edge's first occurrence, and the rest as (id, position, origin id, origin position).

    The origin is the immediately preceding occurrence. This keeps periodic text on one path and
    prevents a single location from becoming the origin of every copy of a common passage.
    """
    edges, ids, positions = occurrences
    edge_order = np.argsort(edges)
    counts = np.diff(find_group_starts(edges[edge_order]), append=len(edges))
    duplicates = edge_order[np.repeat(counts > 1, counts)]
    duplicates = duplicates[
        np.lexsort((positions[duplicates], ids[duplicates], edges[duplicates]))
    ]
    same_edge = edges[duplicates[1:]] == edges[duplicates[:-1]]
    repeats = duplicates[1:][same_edge]
    origins = duplicates[:-1][same_edge]
    is_later = (ids[repeats] != ids[origins]) | (
        positions[repeats] != positions[origins]
    )
    steps = np.concatenate(
        [
            occurrences[1:].take(indices[is_later], axis=1)
            for indices in (repeats, origins)
        ]
    )
    return occurrences.take(np.delete(np.arange(len(edges)), repeats), axis=1), steps


def _partition_into_payloads(
    occurrences: np.ndarray, steps: np.ndarray, shards: int
) -> pa.Table:
    """Pack occurrences into one payload per shard, and all steps into one for an arbitrary shard."""
    shard_ids = (occurrences[0] % shards).astype(np.min_scalar_type(shards))
    order = np.argsort(shard_ids, kind="stable")
    payloads = [(int(steps.sum() % shards), True, _compress_columns(steps))]
    for indices in np.split(order, find_group_starts(shard_ids[order]))[1:]:
        payloads.append(
            (
                int(shard_ids[indices[0]]),
                False,
                _compress_columns(occurrences.take(indices, axis=1)),
            )
        )
    return pa.table(
        list(map(pa.array, zip(*payloads))), ["shard", "resolved", "content"]
    )


def _open(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Unpack payloads into edge occurrences and resolved steps."""
    occurrences = [np.empty((3, 0), np.int64)]
    steps = [np.empty((4, 0), np.int64)]
    for _, resolved, content in iter_rows(parcels.to_batches()):
        target = steps if resolved else occurrences
        target.append(_decompress_columns(content, len(target[0])))
    return np.concatenate(occurrences, axis=1), np.concatenate(steps, axis=1)


def _compress_columns(columns: np.ndarray) -> bytes:
    """Delta-encode integer arrays, split them into byte planes and compress with Zstandard."""
    deltas = np.ascontiguousarray(np.diff(columns, prepend=0))
    planes = deltas.view(np.uint8).reshape(*columns.shape, 8).transpose(0, 2, 1).copy()
    return zstandard.compress(planes.tobytes(), 1)


def _decompress_columns(content: bytes, num_columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(content), np.uint8).reshape(
        num_columns, 8, -1
    )
    return (
        planes.transpose(0, 2, 1)
        .copy()
        .view(np.int64)
        .reshape(num_columns, -1)
        .cumsum(axis=1)
    )


def _resolve_shard(parcels: pa.Table) -> pa.Table:
    occurrences, resolved_steps = _open(parcels)
    steps = np.concatenate(
        [resolved_steps, _split_first_and_repeats(occurrences)[1]], axis=1
    )
    ids, positions, origin_ids, origin_positions = steps
    return pa.table(
        {
            "doc_id": ids,
            "position": positions.astype(np.int32),
            "origin_id": origin_ids,
            "shift": (origin_positions - positions).astype(np.int32),
        }
    ).sort_by([("doc_id", "ascending"), ("position", "ascending")])


def _merge_steps_into_paths(steps: DataFrame, window: int) -> DataFrame:
    """Merge steps into paths that start at a node with no incoming step and end at one with no outgoing."""
    outgoing = steps.select(
        *_ALIGNMENT_COLUMNS, col("position").alias("node"), lit(True).alias("left")
    )
    incoming = steps.select(
        *_ALIGNMENT_COLUMNS,
        (col("position") + 1).alias("node"),
        lit(True).alias("entered"),
    )
    endpoints = (
        outgoing.join(incoming, ["doc_id", "node", "origin_id", "shift"], "full")
        .filter(col("left").isNull() | col("entered").isNull())
        .distinct()
    )
    end_node = lead("node").over(
        Window.partitionBy(*_ALIGNMENT_COLUMNS).orderBy("node")
    )
    return (
        endpoints.withColumn("stop", end_node + (window - 1))
        .filter(col("left"))
        .select(
            "doc_id",
            col("node").alias("start"),
            "stop",
            "origin_id",
            (col("node") + col("shift")).alias("origin_start"),
        )
    )


def _verify_paths(texts: DataFrame, paths: DataFrame) -> DataFrame:
    """Add a `verified` column that is true if a path's words match those at its origin."""
    digests = _compute_span_digests(texts, _union_path_and_origin_spans(paths))
    length = (col("stop") - col("start")).alias("length")
    origin_digests = digests.select(
        col("doc_id").alias("origin_id"),
        col("start").alias("origin_start"),
        length,
        col("digest").alias("origin_digest"),
    )
    return materialize(
        paths.select("*", length)
        .join(origin_digests, ["origin_id", "origin_start", "length"])
        .join(digests, _SPAN_COLUMNS)
        .select(
            *paths.columns, (col("digest") == col("origin_digest")).alias("verified")
        )
    )


def _match_by_words(texts: DataFrame, paths: DataFrame, window: int) -> DataFrame:
    """Find exact duplicates among the windows of paths that failed verification and their origins."""
    starts = explode(sequence("start", col("stop") - window)).alias("start")
    windows = (
        _union_path_and_origin_spans(paths)
        .select("doc_id", starts)
        .withColumn("stop", col("start") + window)
    )
    digests = _compute_span_digests(texts, windows)
    location = struct(
        col("doc_id").alias("origin_id"), col("start").alias("origin_start")
    )
    first_occurrences = digests.groupBy("digest").agg(F.min(location).alias("first"))
    return (
        salted_lookup_join(digests, first_occurrences, ["digest"], spread_by="doc_id")
        .filter(location != col("first"))
        .select(*_SPAN_COLUMNS, "first.*")
    )


def _union_path_and_origin_spans(paths: DataFrame) -> DataFrame:
    origin_stop = col("origin_start") + col("stop") - col("start")
    return paths.select(*_SPAN_COLUMNS).union(
        paths.select("origin_id", "origin_start", origin_stop)
    )


def _compute_span_digests(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Compute the SHA-256 digest of the words in each distinct span."""
    distinct_spans = collect_set(array("start", "stop")).alias("spans")
    spans_by_doc = materialize(spans.groupBy("doc_id").agg(distinct_spans))
    texts_with_spans = lookup_join(texts, spans_by_doc, ["doc_id"], "inner")
    digests = map_batches(
        texts_with_spans.select("doc_id", "text", "spans"),
        _hash_span_batches,
        "doc_id bigint, start int, stop int, digest binary",
    )
    return settle(digests.distinct())


def _hash_span_batches(batches: Batches) -> Batches:
    def iter_digests() -> Iterator[tuple]:
        for doc_id, text, spans in iter_rows(batches):
            words = text.split()
            for start, stop in spans:
                yield doc_id, start, stop, sha256(b" ".join(words[start:stop])).digest()

    types = (pa.int64(), pa.int32(), pa.int32(), pa.binary())
    for chunk in chunk_by_size(iter_digests(), lambda _: 1, 50_000):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk), types)), [*_SPAN_COLUMNS, "digest"]
        )


def _remove_spans(batches: Batches) -> Batches:
    def iter_deduplicated_rows() -> Iterator[tuple]:
        for doc_id, text, spans in iter_rows(batches):
            words = text.split()
            remaining_words = []
            position = 0
            for start, stop in sorted(spans or ()):
                remaining_words += words[position:start]
                position = max(position, stop)
            remaining_words += words[position:]
            deduplicated_text = b" ".join(remaining_words).decode(errors="replace")
            yield doc_id, len(words), len(words) - len(
                remaining_words
            ), deduplicated_text

    types = (pa.int64(), pa.int64(), pa.int64(), pa.string())
    for chunk in chunk_by_size(
        iter_deduplicated_rows(), lambda row: len(row[3]) + 64, 1 << 20
    ):
        columns = list(map(pa.array, zip(*chunk), types))
        yield pa.record_batch(columns, ["doc_id", "n_words", "n_removed", "text"])
