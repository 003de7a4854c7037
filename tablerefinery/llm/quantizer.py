"""IVF-PQ for unit vectors: inverted lists with product-quantised residuals (Jégou, Douze and Schmid, 2011)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

SUBSPACE_WIDTH = 8
NUM_CODEWORDS = 256

_KMEANS_ITERATIONS = 8
_POINT_BLOCK_SIZE = 1024
_POINTS_PER_CODEWORD = 32
# Lookup tables and codebooks are single precision, so every bound is relaxed by this tolerance.
_ROUNDING_TOLERANCE = 1e-3


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm in double precision, avoiding overflow on very large components."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    blocks = (
        points[start : start + _POINT_BLOCK_SIZE]
        for start in range(0, len(points), _POINT_BLOCK_SIZE)
    )
    return np.concatenate(
        [(block @ centroids.T - half_sq_norms).argmax(axis=1) for block in blocks]
    )


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Fit `k` centroids, initialised from the first points. The points must already be shuffled."""
    centroids = np.resize(points, (k, points.shape[1]))
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=k)
        sums = np.column_stack(
            [np.bincount(assignments, column, k) for column in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    """Zero-pad vectors and split them into subvectors, indexed by (subspace, vector, component)."""
    padded = np.pad(
        vectors.astype(np.float32), ((0, 0), (0, -vectors.shape[1] % SUBSPACE_WIDTH))
    )
    return padded.reshape(len(vectors), -1, SUBSPACE_WIDTH).swapaxes(0, 1)


class QuantizedVectors(NamedTuple):
    """Each vector's inverted list id, codeword per subspace, squared reconstruction norm and reconstruction error."""

    home: np.ndarray
    codewords: np.ndarray
    square: np.ndarray
    error: np.ndarray


@dataclass(frozen=True)
class Quantizer:
    """IVF-PQ model: coarse centroids, subspace codebooks and the residuals' effective dimension (`directions`)."""

    centroids: np.ndarray
    codebooks: np.ndarray
    directions: float

    @classmethod
    def fit(cls, sample: np.ndarray, num_lists: int) -> "Quantizer":
        """Fit on shuffled unit vectors. Inverted lists with nearby centroids get adjacent ids."""
        centroids = _k_means(sample.astype(np.float32), num_lists).astype(np.float64)
        centroids = centroids[
            np.argsort(
                _nearest_centroids(
                    centroids, _k_means(centroids, int(np.sqrt(num_lists)))
                ),
                kind="stable",
            )
        ]
        subsample = sample[-NUM_CODEWORDS * _POINTS_PER_CODEWORD :]
        residuals = subsample - centroids[_nearest_centroids(subsample, centroids)]
        scatter = residuals.T @ residuals
        effective_dim = max(
            1.0, np.trace(scatter) ** 2 / max((scatter**2).sum(), 1e-12)
        )
        return cls(
            centroids,
            np.array(
                [
                    _k_means(subspace, NUM_CODEWORDS)
                    for subspace in _split_subspaces(residuals)
                ]
            ),
            effective_dim,
        )

    def encode(self, vectors: np.ndarray) -> QuantizedVectors:
        """Assign unit vectors to inverted lists and quantise their residuals."""
        list_ids = _nearest_centroids(vectors, self.centroids)
        subspaces = _split_subspaces(vectors - self.centroids[list_ids])
        codewords = np.column_stack(
            [
                _nearest_centroids(subspace, codebook)
                for subspace, codebook in zip(subspaces, self.codebooks)
            ]
        )
        decoded = self.codebooks[np.arange(len(subspaces)), codewords].reshape(
            len(vectors), -1
        )
        reconstructed = self.centroids[list_ids] + decoded[:, : vectors.shape[1]]
        error = np.linalg.norm(vectors - reconstructed, axis=1)
        return QuantizedVectors(
            list_ids, codewords.astype(np.uint8), (reconstructed**2).sum(axis=1), error
        )

    def probes(
        self, vectors: np.ndarray, list_ids: np.ndarray, radius: float, sigmas: float
    ) -> np.ndarray:
        """Return a (vector, list) mask of lists to probe, by distance to their boundary with the vector's own list.

        If two vectors are within `radius`, one is within `radius / 2` of any boundary between them. In high
        dimensions their difference has only a small component normal to a given boundary, so a margin of
        `sigmas` standard deviations of that component suffices. This does not hold between lists whose spread
        is as small as the neighbour distances, since their boundaries split one cluster; these use the full margin.
        """
        sq_norms = (self.centroids**2).sum(axis=1)
        scores = vectors @ self.centroids.T - sq_norms / 2
        score_gaps = scores[np.arange(len(vectors)), list_ids, None] - scores
        centroid_distances = np.sqrt(
            np.maximum(
                sq_norms[list_ids, None]
                + sq_norms
                - 2 * self.centroids[list_ids] @ self.centroids.T,
                0,
            )
        )
        # The mean squared distance of unit vectors from their centroid is 1 minus its squared norm.
        is_compact = 1 - sq_norms <= 2 * radius**2
        margins = (
            radius
            / 2
            * np.where(
                is_compact[list_ids, None] & is_compact,
                1,
                min(1, sigmas / np.sqrt(self.directions)),
            )
        )
        return (
            score_gaps
            <= (margins + _ROUNDING_TOLERANCE) * centroid_distances
            + _ROUNDING_TOLERANCE**2
        )

    def tables(self, queries: np.ndarray) -> np.ndarray:
        """Build inner-product lookup tables for unquantised queries, indexed by (query, subspace, codeword)."""
        return np.ascontiguousarray(
            (_split_subspaces(queries) @ self.codebooks.swapaxes(1, 2)).swapaxes(0, 1)
        )

    def may_be_within(
        self,
        radius: float,
        queries: np.ndarray,
        tables: np.ndarray,
        codes: QuantizedVectors,
    ) -> np.ndarray:
        """Flag the quantised vectors of one list that may be within `radius` of each query, using lookup tables.

        The asymmetric distance differs from the true distance by at most the reconstruction error, so
        there are no false negatives.
        """
        inner_products = np.zeros((len(queries), len(codes.home)), np.float32)
        for subspace, codewords in enumerate(codes.codewords.T):
            inner_products += tables[:, subspace].take(codewords, axis=1)
        inner_products += (queries @ self.centroids[codes.home[0]]).astype(np.float32)[
            :, None
        ]
        min_inner_product = (
            1 + codes.square - (radius + codes.error) ** 2
        ) / 2 - _ROUNDING_TOLERANCE
        return inner_products >= min_inner_product.astype(np.float32)
