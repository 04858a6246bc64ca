"""Brute-force vector search in tiles, each pairing one shard of vectors with one block of queries.

Rows are hash-partitioned by id into shards and blocks, so duplicate vectors do not cause skew.
Each tile returns its top ``k`` rows per query, which are merged into a global top ``k``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
)

from nightmart.operators.ranking import top_per_group


@dataclass(frozen=True)
class Tiling:
    """Approximate number of vectors and queries a task holds in memory at once."""

    shard_rows: int = 16_384
    block_rows: int = 4_096


# Takes a shard's vectors (in ascending id order), the queries and k. Yields the row indices and
# scores of the top k vectors for each query, breaking ties by lowest row index.
ShardSearch = Callable[
    [np.ndarray, np.ndarray, int], Iterable[tuple[np.ndarray, np.ndarray]]
]


def is_finite_vector(vector: Column) -> Column:
    """Return false if the vector is null, empty, or has a null, NaN or infinite element."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return coalesce((size(vector) > 0) & all_finite, lit(False))


def select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, element_type: str
) -> DataFrame:
    """Select ``id`` and ``vector`` from rows with a non-null id and a finite vector."""
    vector = col(vector_col).cast(f"array<{element_type}>")
    projected = df.select(col(id_col).cast("long").alias("id"), vector.alias("vector"))
    return projected.filter(col("id").isNotNull() & is_finite_vector(col("vector")))


def search_in_tiles(
    queries: DataFrame, vectors: DataFrame, k: int, search: ShardSearch, tiling: Tiling
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Ties are broken by lowest id. A query is compared only with vectors of the same dimension, excluding its
    own id. Rows are deduplicated by id, keeping the minimum vector. Scores use the vectors' element type.
    """
    num_shards = vectors.count() // tiling.shard_rows + 1
    num_blocks = queries.count() // tiling.block_rows + 1
    tiled_vectors = _partition_and_replicate(
        vectors, "shard", num_shards, "block", num_blocks
    ).withColumn("is_query", lit(False))
    tiled_queries = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).withColumn("is_query", lit(True))

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        ids = tile["id"].to_numpy()
        is_query = tile["is_query"].to_numpy()
        matrix = (
            tile["vector"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        query_ids, vec_ids = ids[is_query], ids[~is_query]
        matches = [(ids[:0], ids[:0], np.empty(0, matrix.dtype))]
        if len(query_ids) and len(vec_ids):
            # Request k + 1 results, since one of them may be the query itself.
            results = search(
                matrix[~is_query], matrix[is_query], min(k + 1, len(vec_ids))
            )
            for query_id, (rows, scores) in zip(query_ids, results):
                non_self = np.flatnonzero(vec_ids[rows] != query_id)[:k]
                matches.append(
                    (
                        np.full(len(non_self), query_id),
                        vec_ids[rows[non_self]],
                        scores[non_self],
                    )
                )
        return pa.table(
            [np.concatenate(column) for column in zip(*matches)],
            ["query_id", "vec_id", "score"],
        )

    score_type = vectors.schema["vector"].dataType.elementType.simpleString()
    tiles = tiled_vectors.unionByName(tiled_queries).groupBy(
        "shard", "block", "dimensions"
    )
    candidates = tiles.applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )
    top_k = top_per_group(candidates, "query_id", [desc("score"), asc("vec_id")], k)
    return top_k.select("query_id", col("position").alias("rank"), "vec_id", "score")


def top_k_rows(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` row indices and scores by descending score, breaking ties by lowest row index."""
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Deduplicate and hash-partition rows by id, then replicate them for every partition of the other side."""
    return (
        df.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumns(
            {
                partition_col: pmod(F.hash("id"), lit(num_partitions)),
                "dimensions": size("vector"),
            }
        )
        .withColumn(replica_col, explode(sequence(lit(0), lit(num_replicas - 1))))
    )
