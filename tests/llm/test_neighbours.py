"""Tests that VP-tree search is exact without relaxation, and cheaper with high recall with it."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgersift.llm import queries
from ledgersift.llm.corpus import read_table
from ledgersift.llm.neighbours import build_index, recall, search
from ledgersift.llm.vantage_tree import TreeSearch, build_tree
from ledgersift.runtime import create_small_dataframe
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import with_clashing_columns


def embeddings(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    )


def brute_force_nearest_neighbours(rows, query_rows, k=10) -> list[tuple]:
    neighbours = []
    for query_id, query in query_rows:
        candidates = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(candidates[:k], 1)
        ]
    return neighbours


def test_relaxation_prunes_more_with_error_bounded_by_factor():
    points = np.random.default_rng(1).normal(size=(6000, 6))
    tree = build_tree(np.arange(6000), points)
    query_ids = np.arange(100)
    exact, relaxed = (
        TreeSearch(tree, query_ids, points[query_ids], 5, factor) for factor in (1, 3)
    )
    expected_distances = np.sort(
        np.linalg.norm(points[query_ids, None] - points, axis=2)
    )[:, 1:6]
    assert exact.distances == pytest.approx(expected_distances)
    assert (relaxed.distances <= 3 * expected_distances).all()
    assert relaxed.n_compared < exact.n_compared / 2 < 100 * 6000 / 4


@pytest.mark.usefixtures("like_a_cluster")
def test_unrelaxed_search_is_exact_across_shards_blocks_and_ties(spark):
    grid = np.random.default_rng(1).integers(1, 12, size=(900, 2)).tolist()
    rows = [
        (vec_id, [3, 3] if vec_id % 3 == 0 else point)
        for vec_id, point in enumerate(grid)
    ]
    vectors_df = embeddings(spark, rows)
    index_df = build_index(vectors_df, shard_values=500)
    assert index_df.count() == 4
    result_df = search(
        index_df, vectors_df.where("vec_id % 10 = 0"), relaxation=1, block_values=70
    )
    assert_rows_equal(result_df, brute_force_nearest_neighbours(rows, rows[::10]))


def test_distinguishes_close_vectors_far_from_origin():
    points = 1e6 + 1e-4 * np.random.default_rng(1).normal(size=(500, 8))
    query_ids = np.arange(50)
    result = TreeSearch(
        build_tree(np.arange(500), points), query_ids, points[query_ids], 5, 1
    )
    expected_ids = np.argsort(np.linalg.norm(points[query_ids, None] - points, axis=2))[
        :, 1:6
    ]
    assert result.ids.tolist() == expected_ids.tolist()


def test_skewed_id_keeps_shards_balanced_and_results_independent_of_block_size(spark):
    points = np.random.default_rng(1).normal(size=(1200, 4)).tolist()
    vectors_df = embeddings(
        spark, [(i * (i % 2), point) for i, point in enumerate(points)]
    )
    index_df = build_index(vectors_df, shard_values=500)
    assert index_df.where("size(ids) > 160").isEmpty()
    result_df = search(index_df, vectors_df, k=3)
    assert result_df.count() == 601 * 3
    assert_rows_equal(
        search(index_df.coalesce(1), vectors_df, k=3, block_values=2000), result_df
    )


def test_ignores_invalid_vectors(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [1.0, 2.0]), (3, [-2.0, 4.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 5000,
    ]
    vectors_df = embeddings(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    index_df = build_index(vectors_df)
    assert_rows_equal(
        search(index_df, vectors_df),
        brute_force_nearest_neighbours(valid_rows, valid_rows),
    )
    assert search(index_df, vectors_df.limit(0)).isEmpty()
    assert search(build_index(vectors_df.limit(0)), vectors_df).isEmpty()


def test_nearest_neighbours_recall_is_at_least_90_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = collect_rows(
        read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    )
    ground_truth = brute_force_nearest_neighbours(
        rows, [row for row in rows if row[0] % 100 == 0]
    )
    exact_df = create_small_dataframe(
        spark, ground_truth, "query_id bigint, rank int, vec_id bigint, score double"
    )
    result_df = queries.nearest_neighbours(spark, data_dir)
    assert result_df.dtypes == exact_df.dtypes and result_df.count() == len(
        ground_truth
    )
    assert recall(result_df, exact_df) >= 0.9
