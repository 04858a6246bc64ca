"""Exact top-k inner product search using vector-approximation files (Weber, Schek and Blott, 1998).

Each vector component is quantized to a cell index. Scanning these indices gives lower and upper bounds on every
score. Candidates are then scored exactly, highest upper bound first, until none of the rest can enter the top k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from nightmart.llm.vectors import (
    Tiling,
    top_k_rows,
    search_in_tiles,
    select_valid_vectors,
)

_QUERIES_PER_SCAN = 128
_LARGEST_LONG = 2**63 - 1


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    bits: int = 6,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the ``k`` largest inner products per query.

    If both inputs contain integer vectors, scores are exact longs, clamped to the long range on overflow.
    Otherwise they are doubles. ``bits`` sets the quantization bits per component and does not affect the result.

    Ties are broken by the smaller id, and a query with fewer than ``k`` candidates returns all of them. A query
    never matches its own id or a vector of a different dimension. Rows with a null id or a null, empty or
    non-finite vector are ignored. Duplicate ids count once. The result is empty if either input is empty.
    """
    inputs = (queries, vectors)
    is_integer = all(
        isinstance(df.schema[vector_col].dataType.elementType, IntegralType)
        for df in inputs
    )

    def search_tile(
        shard: np.ndarray, query_block: np.ndarray, top_k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        approximations = ApproximationFile(shard, bits)
        for start in range(0, len(query_block), _QUERIES_PER_SCAN):
            query_batch = query_block[start : start + _QUERIES_PER_SCAN]
            for query, lower, upper in zip(
                query_batch, *approximations.bounds(query_batch)
            ):
                yield top_k_rows(
                    *refine_top_k(shard, query, lower, upper, top_k), top_k
                )

    valid_dfs = (
        select_valid_vectors(df, id_col, vector_col, "long" if is_integer else "double")
        for df in inputs
    )
    return search_in_tiles(*valid_dfs, k, search_tile, tiling)


class ApproximationFile:
    """Quantized vectors for one shard, using equal-frequency cells in each dimension."""

    def __init__(self, vectors: np.ndarray, bits: int):
        quantile_indices = (
            np.linspace(0, len(vectors) - 1, 2**bits + 1).round().astype(int)
        )
        edges = np.sort(vectors, axis=0)[quantile_indices]
        cells = [
            np.searchsorted(splits, column, "right")
            for splits, column in zip(edges[1:-1].T, vectors.T)
        ]
        self._cells = np.stack(cells, axis=1).astype(np.min_scalar_type(2**bits - 1))
        edges = edges.astype(float)
        # Widen the cells by more than a score's floating-point rounding error so the bounds always hold.
        tolerance = (
            4
            * (vectors.shape[1] + 2)
            * np.finfo(float).eps
            * (np.abs(edges[:-1]) + np.abs(edges[1:]))
        )
        self._centres = (edges[:-1] + edges[1:]) / 2
        self._half_widths = np.diff(edges, axis=0) / 2 + tolerance

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each vector's score, with one row per query."""
        queries = queries.astype(float)
        approx_scores = queries @ np.take_along_axis(self._centres, self._cells, 0).T
        max_error = (
            np.abs(queries) @ np.take_along_axis(self._half_widths, self._cells, 0).T
        )
        return approx_scores - max_error, approx_scores + max_error


def refine_top_k(
    vectors: np.ndarray, query: np.ndarray, lower: np.ndarray, upper: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact scores of the rows evaluated to determine the top ``k``.

    Rows are evaluated by descending upper bound on score, the equivalent of ascending lower bound on distance.
    A row that can at best tie is still evaluated, since it may have the smaller id.
    """
    candidates = np.flatnonzero(upper >= np.partition(lower, -k)[-k])
    candidates = candidates[np.argsort(-upper[candidates], kind="stable")]
    scores = _exact_scores(vectors[candidates[:k]], query)
    while (
        len(scores) < len(candidates)
        and upper[candidates[len(scores)]] >= np.partition(scores, -k)[-k]
    ):
        batch = candidates[len(scores) : len(scores) + len(scores) // 4 + 1]
        scores = np.concatenate([scores, _exact_scores(vectors[batch], query)])
    return candidates[: len(scores)], scores


def _exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if (
        query.dtype.kind == "i"
        and (np.abs(vectors.astype(float)) @ np.abs(query.astype(float))).max() > 2**62
    ):
        return (
            (vectors.astype(object) @ query.astype(object))
            .clip(-_LARGEST_LONG, _LARGEST_LONG)
            .astype(np.int64)
        )
    return (vectors * query).sum(axis=1)
