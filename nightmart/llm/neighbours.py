"""Approximate nearest neighbour search by collision counting, based on query-aware LSH (Huang et al., 2015).

Each hash function is a random projection, stored as a sorted array. A vector collides with a query if it
falls in the window centred on the query's projection, and is scored exactly once its collision count reaches a
threshold. Virtual rehashing widens the windows, without rebuilding the index, until they cover the k-th neighbour.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from nightmart.llm.vectors import (
    Tiling,
    top_k_rows,
    search_in_tiles,
    select_valid_vectors,
)

# Half-width of the window around the query, as a multiple of the search radius.
_WINDOW = 1.0
_FIRST_RADIUS, _GROWTH = 0.1, 1.1


def nearest_by_cosine(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    projections: int = 128,
    miss_rate: float = 0.05,
    seed: int = 0,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query by cosine similarity.

    Returns ``query_id``, ``rank``, ``vec_id`` and the exact cosine ``score``. Every vector is indexed.
    ``miss_rate`` is the approximate probability of missing a vector as far away as the k-th neighbour;
    closer vectors are missed less often. More ``projections`` leave fewer candidates to verify.

    Ties are broken by the smaller id, and a query with fewer than ``k`` candidates returns all of them. A query
    never matches its own id or a vector of a different dimension. Rows with a null id or a null, empty, zero or
    non-finite vector are ignored. Duplicate ids count once. The result is empty if either input is empty.
    """
    p_collision = 2 * NormalDist().cdf(_WINDOW) - 1
    collision_dist = NormalDist(
        projections * p_collision,
        math.sqrt(projections * p_collision * (1 - p_collision)),
    )
    threshold = min(max(1, math.floor(collision_dist.inv_cdf(miss_rate))), projections)

    def search_tile(
        shard: np.ndarray, query_block: np.ndarray, top_k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        index = CollisionIndex(shard, projections, seed)
        return (
            top_k_rows(*index.verified(query, top_k, threshold), top_k)
            for query in query_block
        )

    def select_nonzero(df: DataFrame) -> DataFrame:
        return select_valid_vectors(df, id_col, vector_col, "double").filter(
            exists("vector", lambda x: x != 0)
        )

    return search_in_tiles(
        select_nonzero(queries), select_nonzero(vectors), k, search_tile, tiling
    )


class CollisionIndex:
    """An LSH index of one shard's unit vectors, sorted along each of several random projections."""

    def __init__(self, vectors: np.ndarray, projections: int, seed: int):
        self._vectors, self._norms = _rescale_with_norms(vectors)
        self._lines = _random_projections(projections, vectors.shape[1], seed)
        projected = self._lines @ (self._vectors / self._norms[:, None]).T
        order = np.argsort(projected, axis=1)
        # Offset the arrays into disjoint ranges and concatenate them so one binary search covers all projections.
        self._reach = math.sqrt(vectors.shape[1]) + 1
        self._shifts = 3 * self._reach * np.arange(projections)
        self._sorted = (
            np.take_along_axis(projected, order, 1) + self._shifts[:, None]
        ).ravel()
        self._rows = order.astype(np.min_scalar_type(len(vectors))).ravel()

    def verified(
        self, query: np.ndarray, k: int, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search for the ``k`` nearest neighbours and return every verified row index with its cosine similarity."""
        query, norm = _rescale_with_norms(query)
        centres = self._lines @ query / norm
        low = high = self._places(centres)
        collisions = np.zeros(len(self._vectors), np.int64)
        cosines = np.full(len(self._vectors), np.nan)
        radius = _FIRST_RADIUS
        while True:
            new_low, new_high = self._places(centres - _WINDOW * radius), self._places(
                centres + _WINDOW * radius
            )
            new_hits = [
                self._rows[start:stop]
                for start, stop in zip(new_low + high, low + new_high)
            ]
            collisions += np.bincount(
                np.concatenate(new_hits), minlength=len(collisions)
            )
            low, high = new_low, new_high

            candidates = np.flatnonzero(collisions >= threshold)
            unscored = candidates[np.isnan(cosines[candidates])]
            # Sum row by row so identical vectors get identical scores, which a matrix product does not guarantee.
            cosines[unscored] = (self._vectors[unscored] * query).sum(axis=1) / (
                self._norms[unscored] * norm
            )
            if len(candidates) < k:
                # Collision counts grow at most linearly with the radius, so any overshoot from this step is small.
                radius *= max(
                    _GROWTH, threshold / max(np.partition(collisions, -k)[-k], 1)
                )
                continue
            kth_distance = math.sqrt(
                max(0.0, 2 - 2 * np.partition(cosines[candidates], -k)[-k])
            )
            if kth_distance <= radius:
                return candidates, cosines[candidates]
            radius = min(kth_distance, radius * _GROWTH)

    def _places(self, projected: np.ndarray) -> list[int]:
        return np.searchsorted(
            self._sorted, projected.clip(-self._reach, self._reach) + self._shifts
        ).tolist()


def _rescale_with_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors scaled by a power of two, along with their norms.

    Scaling preserves cosine similarity while preventing overflow or underflow when squaring.
    """
    scaled = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1]
    )
    return scaled, np.sqrt((scaled * scaled).sum(axis=-1))


def _random_projections(count: int, dimensions: int, seed: int) -> np.ndarray:
    """Generate random directions, scaled so that the projection of a unit vector has variance 1.

    Directions are drawn in orthogonal blocks to reduce the variance of the collision counts.
    """
    rng = np.random.default_rng(seed)
    block_size = min(count, dimensions)
    blocks = [
        np.linalg.qr(rng.standard_normal((dimensions, block_size)))[0].T
        for _ in range(0, count, block_size)
    ]
    return np.concatenate(blocks)[:count] * math.sqrt(dimensions)
