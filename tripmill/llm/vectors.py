"""Helpers for validating embedding tables (`vec_id`, `embedding`) and converting them to matrices."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall

from tripmill.llm.tasks import Batches


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows with a non-null id and a valid vector.

    A vector is invalid if it is null, empty or all zeros, or has a null or non-finite component.
    Valid rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    return (
        embeddings.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def rebatch_by_dimension(
    batches: Iterable[pa.RecordBatch], max_rows: int = 2048
) -> Batches:
    """Split batches so that each has at most `max_rows` rows and a single vector dimension."""
    for batch in batches:
        dimensions = batch["embedding"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            group = batch.filter(dimensions == dimension)
            yield from (
                group.slice(start, max_rows) for start in range(0, len(group), max_rows)
            )


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with one row per vector."""
    values = pc.list_flatten(column).to_numpy()
    return values.astype(np.float64).reshape(len(column), -1)


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their norms, prescaling to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1)
    scaled = vectors / max_abs[:, None]
    scaled_norms = np.linalg.norm(scaled, axis=1)
    return scaled / scaled_norms[:, None], scaled_norms * max_abs


def random_rotation_matrix(
    rng: np.random.Generator, input_dim: int, output_dim: int
) -> np.ndarray:
    """Return a matrix that zero-pads row vectors to `output_dim` and rotates them uniformly at random."""
    q, r = np.linalg.qr(rng.standard_normal((output_dim, input_dim)))
    return (q * np.sign(np.diag(r))).T
