"""Tests for approximate nearest neighbour search against brute-force results."""

import math

import numpy as np
import pytest

from roadtoll.llm.centroids import CentroidGraph, fit_balanced_centroids
from roadtoll.llm.neighbours import (
    build_index,
    measure_recall,
    tune_distance_ratio,
    search,
)
from tests.comparison import assert_same_rows
from tests.llm.made_up import VECTORS_SCHEMA, normalize_vectors

pytestmark = pytest.mark.concurrent


@pytest.mark.parametrize("spread", ["even", "clustered", "a third copies"])
def test_search_meets_recall_target_with_exact_scores(spark, spread):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 32)).astype(np.float32)
    if spread == "clustered":
        vectors += 2 * vectors[rng.integers(30, size=3000)]
    if spread == "a third copies":
        vectors[::3] = vectors[0]
    df = spark.createDataFrame(
        [(n, vector, 0) for n, vector in enumerate(vectors.tolist())], VECTORS_SCHEMA
    )
    index = build_index(df, max_sample=1000)
    queries_df = df.filter("vec_id % 20 = 0")
    result_df = search(index, queries_df, 5, tune_distance_ratio(index, 5))

    cosines = (
        normalize_vectors(vectors.astype(float))
        @ normalize_vectors(vectors.astype(float)).T
    ).round(12) - 3 * np.eye(3000)
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 20)
        for vec_id in np.argsort(-cosines[query_id], kind="stable")[:5]
    }
    actual = result_df.collect()
    recall = len(ground_truth & {(row.query_id, row.vec_id) for row in actual}) / len(
        ground_truth
    )
    assert recall >= 0.95 and measure_recall(
        index, queries_df, result_df, 5
    ) == pytest.approx(recall)
    assert len(actual) == 750 and all(
        abs(row.score - cosines[row.query_id, row.vec_id]) < 1e-11 for row in actual
    )
    assert (
        index.postings.select("id").distinct().count() == 3000 < index.postings.count()
    )


def test_graph_finds_nearest_centroid_and_posting_lists_are_balanced():
    vectors = normalize_vectors(
        np.random.default_rng(1).normal(size=(12_000, 16))
    ).astype(np.float32)
    graph = CentroidGraph.over(np.array(fit_balanced_centroids(vectors, 300)))
    nearest = (vectors @ graph.centroids.T).argmax(axis=1)
    vector_ids, centroid_ids, _ = graph.search(vectors[:1000], ratio=1)
    assert (centroid_ids == nearest[vector_ids]).mean() > 0.99 and np.bincount(
        nearest
    ).max() < 2 * 40


def test_handles_invalid_vectors_ties_duplicate_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (5, [2.0, 0.0]),
        (3, [4.0, 0.0]),
        (4, [0.0, 1.0]),
        (2, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (*row, None, 7)
        for row in [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    ]
    rows = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, score int, id int"
    )
    result_df = search(
        build_index(rows),
        rows.filter("vec_id IS NULL OR vec_id NOT BETWEEN 2 AND 5"),
        k=5,
        ratio=1,
    )
    assert_same_rows(
        result_df.collect(),
        [(1, 1, 3, 1.0), (1, 2, 5, 1.0), (1, 3, 4, 0.0), (1, 4, 2, -1.0)],
    )


def test_falls_back_to_full_scan_when_posting_lists_are_too_short(spark):
    vectors = np.random.default_rng(2).normal(size=(100, 8)).tolist()
    df = spark.createDataFrame(
        [(n, vector, 0) for n, vector in enumerate(vectors)], VECTORS_SCHEMA
    )
    result_df = search(build_index(df), df.filter("vec_id = 0"), k=60, ratio=1)
    assert sorted(row.rank for row in result_df.collect()) == list(range(1, 61))


def test_empty_index_returns_no_rows(spark):
    index = build_index(spark.createDataFrame([], VECTORS_SCHEMA))
    assert (
        search(
            index,
            spark.createDataFrame([(1, [1.0], 0)], VECTORS_SCHEMA),
            5,
            tune_distance_ratio(index, 5),
        ).collect()
        == []
    )


def test_duplicate_query_vectors_return_lowest_ids_excluding_self(spark):
    df = spark.range(30_000).selectExpr(
        "id vec_id", "if(id < 29999, array(3F, 4F), array(4F, 3F)) embedding"
    )
    actual = search(build_index(df), df, k=2, ratio=1).collect()
    nearest = {0: (1, 2), 1: (0, 2)}
    expected = [
        (query_id, rank, vec_id)
        for query_id in range(30_000)
        for rank, vec_id in enumerate(nearest.get(query_id, (0, 1)), 1)
    ]
    assert sorted(row[:3] for row in actual) == expected
    assert all(row.score == (0.96 if row.query_id == 29_999 else 1.0) for row in actual)
