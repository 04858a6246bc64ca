import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from nightmart.llm.exact_search import (
    ApproximationFile,
    refine_top_k,
    top_inner_products,
)
from nightmart.llm.neighbours import CollisionIndex, nearest_by_cosine
from nightmart.llm.vectors import Tiling
from tests.llm.corpora import make_embeddings_df

SMALL_TILES = Tiling(shard_rows=150, block_rows=12)
INVALID_VECTORS = [None, [], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]


def brute_force_top_k(matrix, query_ids, k):
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1)
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores.tolist())
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def assert_recall(rows, matrix, query_ids, k):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(unit_vectors, query_ids, k)
    }
    assert len(rows) == len(expected_pairs)
    assert len(
        expected_pairs & {(row.query_id, row.vec_id) for row in rows}
    ) >= 0.95 * len(expected_pairs)
    cosines = [unit_vectors[row.query_id] @ unit_vectors[row.vec_id] for row in rows]
    assert [row.score for row in rows] == pytest.approx(cosines, abs=1e-14)
    assert sorted(rows) == sorted(
        rows, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )


def test_cosine_search_recall_across_tiles_and_cluster_spreads(spark):
    rng = np.random.default_rng(0)
    spreads = np.geomspace(0.01, 3, 600)[:, None]
    matrix = (
        rng.normal(size=(6, 24)).repeat(100, axis=0)
        + rng.normal(size=(600, 24)) * spreads
    )
    vectors_df = make_embeddings_df(spark, matrix.tolist())
    rows = nearest_by_cosine(
        vectors_df.filter("vec_id % 15 = 0"), vectors_df, 5, tiling=SMALL_TILES
    ).collect()
    assert_recall(rows, matrix, range(0, 600, 15), 5)


def test_collision_counting_verifies_small_fraction_of_shard():
    matrix = np.random.default_rng(0).normal(size=(16_000, 32))
    index = CollisionIndex(matrix, projections=128, seed=0)
    assert np.mean(
        [len(index.verified(query, 6, threshold=78)[0]) for query in matrix[:20]]
    ) < 0.05 * len(matrix)


def test_cosine_search_handles_edge_case_vectors(spark):
    valid_vectors = [
        [1.0, 0.0],
        [1e300, 0.0],
        [1e-300, 0.0],
        [-1.0, 0.0],
        [1.0, 0.0],
        [1.0, 2.0, 3.0],
        [1.0, 0.0],
    ]
    vectors_df = make_embeddings_df(
        spark,
        [*valid_vectors, [0.0, 0.0], *INVALID_VECTORS],
        [0, 2, 1, 3, 0, 4, None, *range(10, 16)],
    )
    rows = nearest_by_cosine(
        vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (1, 2, 3)"), vectors_df, 5
    ).collect()
    assert sorted(rows) == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, -1.0)]


@pytest.mark.parametrize("bits", [1, 6])
def test_exact_search_matches_brute_force_with_ties_and_duplicates(spark, bits):
    matrix = np.random.default_rng(bits).integers(-3, 4, size=(450, 6))
    matrix[::3], matrix[10] = matrix[0], 0
    vectors_df = make_embeddings_df(spark, matrix.tolist(), component=pa.int64())
    rows = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        10,
        bits=bits,
        tiling=SMALL_TILES,
    ).collect()
    assert sorted(rows) == list(brute_force_top_k(matrix, range(0, 450, 10), 10))


def test_quantization_bounds_contain_all_scores_and_prune_most_reads():
    matrix = np.random.default_rng(0).normal(size=(5000, 32))
    for query, lower_bounds, upper_bounds in zip(
        matrix, *ApproximationFile(matrix, bits=6).bounds(matrix[:20])
    ):
        assert (lower_bounds <= matrix @ query).all() and (
            matrix @ query <= upper_bounds
        ).all()
        scanned_indices, _ = refine_top_k(matrix, query, lower_bounds, upper_bounds, 10)
        assert set(np.argsort(-matrix @ query)[:10]) <= set(scanned_indices) and len(
            scanned_indices
        ) < 0.05 * len(matrix)


def test_exact_search_handles_edge_case_vectors(spark):
    valid_vectors = [[1.5, 1.0], [0.0, 0.0], [2.0, -4.0], [2.0, -4.0], [1.0]]
    vectors_df = make_embeddings_df(
        spark, [*valid_vectors, *INVALID_VECTORS], [0, 1, 2, 2, 3, *range(10, 15)]
    )
    assert sorted(
        top_inner_products(
            vectors_df.filter("vec_id NOT IN (1, 2)"), vectors_df, 5
        ).collect()
    ) == [
        (0, 1, 1, 0.0),
        (0, 2, 2, -1.0),
    ]


def test_integer_scores_stay_exact_beyond_double_precision(spark):
    vectors_df = make_embeddings_df(
        spark, [[2**30, 1], [2**30, 2], [2**30, 3], [2**40, 0]], component=pa.int64()
    )
    rows = top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, 3).collect()
    assert sorted(rows) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, 2**60 + 3),
        (0, 3, 1, 2**60 + 2),
    ]


@pytest.mark.parametrize("search", [nearest_by_cosine, top_inner_products])
def test_search_returns_no_rows_for_empty_input_or_self_match(spark, search):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [[1.0]])
    assert (
        search(empty_df, single_row_df, 3).isEmpty()
        and search(single_row_df, empty_df, 3).isEmpty()
        and search(single_row_df, single_row_df, 3).isEmpty()
    )
