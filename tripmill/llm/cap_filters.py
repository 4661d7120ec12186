"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product exceeds the cap height.
Similar vectors tend to share a filter and dissimilar ones don't. Each direction concatenates one
short codeword per subspace of the rotated space, so the few filters that a vector passes can be
list-decoded from its inner products with the codewords, without testing every filter.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from tripmill.llm.vectors import normalize_vectors, random_rotation_matrix

FILTERS_PER_CODE = 1.5
MAX_CODEWORDS = 512
MIN_SLICE_WIDTH = 8
CALIBRATION_PAIRS = 2000


@dataclass(frozen=True)
class ProductCode:
    """A rotation matrix, normalized codewords shaped (subspace, word, component), and a cap height."""

    rotation: np.ndarray
    words: np.ndarray
    height: float

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and the ids of the filters those rows pass.

        Codewords are chosen one subspace at a time. A candidate is pruned once it can't reach the
        cap height even with the best codewords of the remaining subspaces. A row that passes no
        filter is assigned its best-scoring one.
        """
        num_subspaces, num_words, subspace_dim = self.words.shape
        subvectors = (
            (unit_vectors @ self.rotation)
            .reshape(len(unit_vectors), num_subspaces, subspace_dim)
            .transpose(1, 0, 2)
        )
        scores = subvectors @ self.words.transpose(0, 2, 1)
        max_scores = scores.max(axis=2)
        row_indices = np.arange(len(unit_vectors))
        filter_ids = np.zeros(len(unit_vectors), np.int64)
        slack = np.maximum(max_scores.sum(axis=0) - self.height, 0)
        for score_gaps in max_scores[:, :, None] - scores:
            candidate_indices, word_indices = np.nonzero(
                score_gaps[row_indices] <= slack[:, None]
            )
            row_indices = row_indices[candidate_indices]
            filter_ids = filter_ids[candidate_indices] * num_words + word_indices
            slack = slack[candidate_indices] - score_gaps[row_indices, word_indices]
        return row_indices, filter_ids


@lru_cache(maxsize=4)
def design_codes(
    dimension: int, cap_share: float, cosine: float, miss_rate: float
) -> list[ProductCode]:
    """Build product codes whose caps each cover `cap_share` of the sphere.

    The result is deterministic across processes. The number of codes is calibrated on random pairs
    with similarity exactly `cosine`, so that such a pair shares no filter with probability
    `miss_rate`. The random rotations make this hold for any data distribution.
    """
    rng = np.random.default_rng(dimension)
    num_filters = FILTERS_PER_CODE / cap_share
    num_subspaces = max(2, math.ceil(math.log(num_filters, MAX_CODEWORDS)))
    num_words = math.ceil(num_filters ** (1 / num_subspaces))
    subspace_dim = max(MIN_SLICE_WIDTH, math.ceil(dimension / num_subspaces))
    height = _cap_height(num_subspaces * subspace_dim, cap_share)

    def sample_code() -> ProductCode:
        words = normalize_vectors(
            rng.standard_normal((num_subspaces * num_words, subspace_dim))
        )[0] / math.sqrt(num_subspaces)
        rotation = random_rotation_matrix(rng, dimension, num_subspaces * subspace_dim)
        return ProductCode(
            rotation, words.reshape(num_subspaces, num_words, subspace_dim), height
        )

    calibration_code = ProductCode(
        np.eye(num_subspaces * subspace_dim), sample_code().words, height
    )
    miss_rate_per_code = 1 - _estimate_collision_rate(calibration_code, cosine, rng)
    return [
        sample_code()
        for _ in range(math.ceil(math.log(miss_rate) / math.log(miss_rate_per_code)))
    ]


def _cap_height(dimension: int, cap_share: float) -> float:
    """Return the height above which a fraction `cap_share` of the unit sphere lies."""
    heights = np.linspace(1, -1, 20_001)
    density = (1 - heights**2) ** ((dimension - 3) / 2)
    return float(np.interp(cap_share, density.cumsum() / density.sum(), heights))


def _estimate_collision_rate(
    code: ProductCode, cosine: float, rng: np.random.Generator
) -> float:
    """Estimate the probability that two vectors with similarity `cosine` share a filter.

    Laplace smoothing keeps the estimate strictly between 0 and 1.
    """
    shape = (CALIBRATION_PAIRS, len(code.rotation))
    left = normalize_vectors(rng.standard_normal(shape))[0]
    noise = rng.standard_normal(shape)
    orthogonal = normalize_vectors(
        noise - (noise * left).sum(axis=1, keepdims=True) * left
    )[0]
    right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
    collisions = set(zip(*code.decode(left))) & set(zip(*code.decode(right)))
    return (len({row for row, _ in collisions}) + 1) / (CALIBRATION_PAIRS + 2)
