"""Nearest neighbours by inner product, using 1-bit quantization (RaBitQ; Gao and Long, 2024).

Each vector is normalized, randomly rotated and encoded as its sign bits plus two scalars. These give
an unbiased estimate of its inner product with a query, and an error bound. Only vectors whose upper
bound reaches the current k-th best exact score are rescored exactly.
"""

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tripmill.llm.tasks import Batches, map_batches, find_group_starts, ship_library
from tripmill.llm.vectors import (
    to_matrix,
    rebatch_by_dimension,
    normalize_vectors,
    random_rotation_matrix,
    filter_valid_vectors,
)
from tripmill.operators.sizing import materialize

MIN_CODE_BITS = 256
SHORTLIST_FACTOR = 3
ESTIMATES_PER_BATCH = 1 << 20
COMPONENTS_PER_BATCH = 1 << 18


def build_index(embeddings: DataFrame) -> DataFrame:
    """Index each valid vector (`vec_id`, `embedding`), adding a packed `code`, `scale` and `error`.

    For a rotated unit query q, the inner product is estimated as `scale` times the dot product of q
    and the code's signs, with a standard error of at most `error`. The index is materialized, and
    each row is encoded independently, so indexes built from separate loads can be unioned.
    """
    vectors = filter_valid_vectors(embeddings)
    index_columns = {"code": lit(b""), "scale": lit(0.0), "error": lit(0.0)}
    return materialize(
        map_batches(vectors, _encode, vectors.withColumns(index_columns).schema)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    error_bound: float = 3.0,
    query_block: int = 4096,
    index_block: int = 16384,
) -> DataFrame:
    """Find the top `k` indexed vectors by inner product for each query (`vec_id`, `embedding`).

    Returns `query_id`, a 1-based `rank`, `vec_id` and the exact `score` in double precision. Ties go
    to the smaller id, and self-matches are excluded. A true neighbour is missed only if its estimate
    is more than `error_bound` standard errors too low: about one in a thousand at 3.

    Each pair of a query block and an index block is searched independently, so neither side is
    collected or broadcast. Rows with a null id or a null, zero or non-finite vector are dropped, and
    rows are deduplicated by id. A query matches only vectors of the same dimension, and returns all
    of them if there are fewer than `k`. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = materialize(filter_valid_vectors(queries))
    num_query_blocks = max(1, math.ceil(queries.count() / query_block))
    num_index_blocks = max(1, math.ceil(index.count() / index_block))
    tile_keys = ["dimension", "query_block", "index_block"]

    def group_by_tile(
        vectors: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ):
        return vectors.select(
            "*",
            F.size("embedding").alias("dimension"),
            _block(num_blocks).alias(block_col),
            explode(sequence(lit(0), lit(num_other_blocks - 1))).alias(other_col),
        ).groupBy(*tile_keys)

    def search_tile(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        return _search_tile(tile_queries, tile_vectors, k, error_bound)

    ship_library(index.sparkSession)
    candidates = (
        group_by_tile(
            queries, "query_block", num_query_blocks, "index_block", num_index_blocks
        )
        .cogroup(
            group_by_tile(
                index, "index_block", num_index_blocks, "query_block", num_query_blocks
            )
        )
        .applyInArrow(search_tile, "query_id bigint, vec_id bigint, score double")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def _block(count: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(count)).cast("int")


@lru_cache(maxsize=4)
def _build_rotation_matrix(dimension: int) -> np.ndarray:
    """Build the random rotation, padding short vectors because error scales as 1 / sqrt(bits)."""
    bits = max(MIN_CODE_BITS, 64 * math.ceil(dimension / 64))
    return random_rotation_matrix(np.random.default_rng(dimension), dimension, bits)


def _encode(batches: Batches) -> Batches:
    for batch in rebatch_by_dimension(batches):
        unit_vectors, norms = normalize_vectors(to_matrix(batch["embedding"]))
        rotated = unit_vectors @ _build_rotation_matrix(unit_vectors.shape[1])
        bits = rotated.shape[1]
        # Cosine similarity between each rotated vector and its sign-quantized form.
        cosine = np.abs(rotated).sum(axis=1) / math.sqrt(bits)
        codes = [code.tobytes() for code in np.packbits(rotated > 0, axis=1)]
        error = norms * np.sqrt(np.maximum(1 - cosine**2, 0) / (bits - 1)) / cosine
        yield (
            batch.append_column("code", pa.array(codes, pa.binary()))
            .append_column("scale", pa.array(norms / (cosine * math.sqrt(bits))))
            .append_column("error", pa.array(error))
        )


def _search_tile(
    queries: pa.Table, index: pa.Table, k: int, error_bound: float
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if queries.num_rows and index.num_rows:
        block = _IndexBlock(index, error_bound)
        ids = queries["vec_id"].to_numpy()
        vectors = to_matrix(queries["embedding"])
        step = max(1, ESTIMATES_PER_BATCH // index.num_rows)
        for start in range(0, len(ids), step):
            results.append(
                block.nearest(
                    ids[start : start + step], vectors[start : start + step], k
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


class _IndexBlock:
    def __init__(self, index: pa.Table, error_bound: float):
        self.ids = index["vec_id"].to_numpy()
        self.vectors = to_matrix(index["embedding"])
        codes = np.frombuffer(b"".join(index["code"].to_pylist()), np.uint8)
        self.signs = (
            np.unpackbits(codes).reshape(len(self.ids), -1).astype(np.float32) * 2 - 1
        )
        self.scales = index["scale"].to_numpy()
        self.margins = index["error"].to_numpy() * error_bound

    def nearest(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return query ids, vector ids and scores for each query's top `k` in this block."""
        unit_vectors, norms = normalize_vectors(queries)
        rotated = (unit_vectors @ _build_rotation_matrix(unit_vectors.shape[1])).astype(
            np.float32
        )
        estimates = (rotated @ self.signs.T) * self.scales
        not_self = query_ids[:, None] != self.ids
        thresholds = np.full(len(queries), -np.inf)
        is_candidate = not_self
        if len(self.ids) > SHORTLIST_FACTOR * k:
            # The k-th best exact score in the shortlist is a lower bound on the true k-th best.
            size = SHORTLIST_FACTOR * k
            columns = np.argpartition(np.where(not_self, estimates, -np.inf), -size)[
                :, -size:
            ]
            rows = np.repeat(np.arange(len(queries)), size)
            thresholds = np.sort(
                self._exact(queries, rows, columns.ravel()).reshape(-1, size)
            )[:, -k]
            is_candidate = not_self & (
                estimates + self.margins >= (thresholds / norms)[:, None]
            )
            is_candidate[rows, columns.ravel()] = True
        rows, columns = np.nonzero(is_candidate)
        scores = self._exact(queries, rows, columns)
        meets_threshold = scores >= thresholds[rows]
        rows = rows[meets_threshold]
        ids = self.ids[columns[meets_threshold]]
        scores = scores[meets_threshold]
        starts = find_group_starts(rows)
        ranks = np.arange(len(rows)) - np.repeat(
            starts, np.diff(starts, append=len(rows))
        )
        top_k = np.lexsort((ids, -scores, rows))[ranks < k]
        return query_ids[rows[top_k]], ids[top_k], scores[top_k]

    def _exact(
        self, queries: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Compute each pair's inner product, summing in a fixed order so that equal vectors tie."""
        scores = np.empty(len(rows))
        step = max(1, COMPONENTS_PER_BATCH // queries.shape[1])
        for start in range(0, len(rows), step):
            chunk = slice(start, start + step)
            scores[chunk] = (queries[rows[chunk]] * self.vectors[columns[chunk]]).sum(
                axis=1
            )
        return scores
