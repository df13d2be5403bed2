"""Test nearest-neighbor search and the range join against brute-force results."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aislewise.llm import embedding_dedup, jobs, jobs_sql, nearest_neighbors
from aislewise.llm.embedding_dedup import find_similar_embeddings
from aislewise.llm.nearest_neighbors import ProjectionIndex
from aislewise.llm.tiles import compare_in_tiles
from tests.llm.support import brute_force_components, make_embeddings_df
from tests.support import (
    assert_matches_sql,
    check_each,
    get_data_dir,
    fetch_rows,
    collect_rows,
)

INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def test_sample_search_meets_recall_target_with_exact_distances(spark):
    exact_scores = {
        (query_id, vec_id): score
        for query_id, vec_id, score in fetch_rows(
            get_data_dir("sf0.1"), jobs_sql.EXACT_NEIGHBORS
        )
    }
    result_df = jobs.nearest_embeddings(spark, get_data_dir("sf0.1"))
    rows = sorted(result_df.collect())
    hits = [row for row in rows if (row.query_id, row.vec_id) in exact_scores]
    assert result_df.dtypes[:4] == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        len(rows) == len(exact_scores)
        and len(hits) / len(exact_scores) >= rows[0].audited_recall >= 0.97
    )
    assert all(
        row.score == pytest.approx(exact_scores[row.query_id, row.vec_id], rel=1e-12)
        for row in hits
    )
    assert rows == sorted(rows, key=lambda row: (row.query_id, row.score, row.vec_id))


def test_search_probes_few_leaves_on_clustered_vectors_and_ranks_duplicates_by_id(
    spark, monkeypatch
):
    monkeypatch.setattr(nearest_neighbors, "TILE_ROWS", 2000)
    monkeypatch.setattr(nearest_neighbors, "AUDITED_QUERIES", 60)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 16))[rng.integers(60, size=4500)] + 0.2 * rng.normal(
        size=(4500, 16)
    )
    points[3000:] = 50.0
    embeddings_df = make_embeddings_df(spark, enumerate(points.tolist()))

    index = ProjectionIndex.build(embeddings_df, leaf_rows=72, sample_size=1000)
    result = index.search(embeddings_df.filter("vec_id % 10 = 0"))

    actual_pairs = {
        (query_id, vec_id) for query_id, _, vec_id, _ in collect_rows(result.neighbors)
    }
    exact_neighbors = {
        q: np.argsort(np.linalg.norm(points - points[q], axis=1))[1:11]
        for q in range(0, 3000, 10)
    }
    assert (
        np.mean(
            [
                (query_id, vec_id) in actual_pairs
                for query_id, vec_ids in exact_neighbors.items()
                for vec_id in vec_ids
            ]
        )
        >= 0.9
    )
    assert {vec_id for query_id, vec_id in actual_pairs if query_id == 3000} == set(
        range(3001, 3011)
    )
    assert (
        len(actual_pairs) == 4500
        and result.n_leaves < len(index.forest.leaf_sizes) / 20
    )


def test_search_handles_ties_invalid_rows_and_too_few_candidates(spark):
    rows = [
        (1, [1.0, 0.0]),
        (3, [1.0, 3.0]),
        (2, [1.0, -3.0]),
        (2, [1.0, -3.0]),
        (4, [5.0]),
        (None, [1.0, 0.1]),
    ]
    embeddings_df = make_embeddings_df(
        spark, rows + list(enumerate(INVALID_VECTORS, 10))
    )
    result = ProjectionIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id NOT IN (2, 3, 4)")
    )
    assert sorted(collect_rows(result.neighbors)) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, 3.0),
        (1, 3, 4, 4.0),
    ]


def test_search_and_join_return_no_rows_without_candidate_pairs(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    cases = {
        "no rows": lambda: ProjectionIndex.build(empty_df)
        .search(single_row_df)
        .neighbors,
        "no queries": lambda: ProjectionIndex.build(single_row_df)
        .search(empty_df)
        .neighbors,
        "only itself": lambda: ProjectionIndex.build(single_row_df)
        .search(single_row_df)
        .neighbors,
        "no join": lambda: find_similar_embeddings(empty_df),
    }

    def assert_empty(name):
        assert cases[name]().collect() == []

    check_each(spark, cases, assert_empty)


@pytest.mark.parametrize("width, min_cosine", [(5, 0.95), (3, 0.995)])
def test_range_join_finds_each_pair_once_across_cell_boundaries_and_tiles(
    spark, monkeypatch, width, min_cosine
):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 40)
    rng = np.random.default_rng(width)
    random_points = rng.normal(size=(400, width))
    grid_points = rng.choice([-1.0, 1.0, 2.0], size=(100, width))
    dense_cluster = random_points[0] + 0.1 * rng.normal(size=(250, width))
    points = rng.permutation(
        np.vstack(
            [
                random_points,
                grid_points,
                dense_cluster,
                dense_cluster[:30],
                1e150 * random_points[:20],
            ]
        )
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    expected = brute_force_components(range(len(points)), lambda a, b: adjacency[a, b])
    expected |= {n: (n, 0) for n, _ in enumerate(INVALID_VECTORS, -10)}
    rows = [
        *enumerate(points.tolist()),
        (7, points[7].tolist()),
        (None, points[0].tolist()),
        *enumerate(INVALID_VECTORS, -10),
    ]

    actual = collect_rows(
        find_similar_embeddings(
            make_embeddings_df(spark, rows), min_cosine, n_pivots=20
        )
    )

    assert sorted(actual) == [
        (n, n_links, root, n == root) for n, (root, n_links) in sorted(expected.items())
    ]


def test_range_join_matches_sql_on_sample_data(spark, sample_dir):
    result_df = jobs.near_duplicate_embeddings(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, jobs_sql.NEAR_DUPLICATE_EMBEDDINGS)


def test_skewed_cell_is_split_into_bounded_tiles(spark):
    skewed_df = spark.range(3000).withColumn(
        "cell", F.when(F.col("id") < 1000, -1).otherwise(F.col("id") % 100)
    )

    def count_tile_rows(left, right):
        return pa.table({"n_left": [len(left)], "n_right": [len(right)]})

    tile_sizes = collect_rows(
        compare_in_tiles(
            skewed_df, skewed_df, count_tile_rows, "n_left bigint, n_right bigint", 200
        )
    )
    assert (
        max(map(max, tile_sizes)) < 250
        and sum(a * b for a, b in tile_sizes) == 1000**2 + 100 * 20**2
    )
