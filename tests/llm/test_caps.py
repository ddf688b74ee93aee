"""Tests for near-duplicate vector detection against a brute-force pairwise comparison."""

import math
from itertools import product

import numpy as np
import pytest

from roadtoll.llm.caps import ProductCode, find_near_duplicate_vectors
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    VECTORS_SCHEMA,
    make_vectors_at_cosine,
    expected_components,
    normalize_vectors,
)

pytestmark = pytest.mark.concurrent


def test_list_decode_matches_brute_force():
    code = ProductCode.random(10, 30, 0.98)
    vectors = normalize_vectors(np.random.default_rng(1).normal(size=(50, 10)))
    scores = (
        vectors
        @ code.rotation.T
        @ np.array([np.concatenate(codewords) for codewords in product(*code.words)]).T
    )
    passes_filter = scores >= np.minimum(
        code.height, scores.max(axis=1, keepdims=True) - code.slack
    )
    assert sorted(zip(*code.list_decode(vectors))) == sorted(
        zip(*np.nonzero(passes_filter))
    )


@pytest.mark.parametrize(
    ("dimension", "n_vectors"), [(3, 100), (64, 500), (64, 1_000_000), (300, 50_000)]
)
def test_pairs_at_threshold_share_a_filter(dimension, n_vectors):
    rng = np.random.default_rng(2)
    code = ProductCode.random(dimension, n_vectors, 0.98)
    n_pairs = 5000
    vectors = normalize_vectors(rng.normal(size=(n_pairs, dimension)))
    left, right = (
        set(zip(*code.list_decode(side)))
        for side in (vectors, make_vectors_at_cosine(vectors, 0.98, rng))
    )
    assert len({pair_id for pair_id, _ in left & right}) >= 0.999 * n_pairs


def test_matches_brute_force_on_clusters_chains_and_duplicates_within_labels(spark):
    rng = np.random.default_rng(3)
    base = normalize_vectors(rng.normal(size=(200, 48)))
    clusters = [
        make_vectors_at_cosine(np.tile(base[n], (60, 1)), cosine, rng)
        for n, cosine in enumerate((0.999, 0.99, 0.986))
    ]
    borderline = [
        make_vectors_at_cosine(base[10:30], 0.9801, rng),
        make_vectors_at_cosine(base[30:50], 0.9799, rng),
    ]
    chain = normalize_vectors(np.linspace(base[3], base[4], 12))
    vectors = np.vstack(
        [base, *clusters, *borderline, chain, chain[:4], 4 * chain[:2], base[[60] * 9]]
    ).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    df = spark.createDataFrame(
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()), VECTORS_SCHEMA
    )

    adjacency = (
        normalize_vectors(vectors.astype(float))
        @ normalize_vectors(vectors.astype(float)).T
        >= 0.98
    ) & (labels[:, None] == labels)
    components = expected_components(range(len(vectors)), zip(*np.nonzero(adjacency)))
    expected = [
        (n, int(adjacency[n].sum()) - 1, components[n], components[n] == n)
        for n in components
    ]
    assert_same_rows(
        find_near_duplicate_vectors(df, within="label").collect(), expected
    )


def test_handles_invalid_vectors_null_labels_duplicate_rows_and_column_name_collisions(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ] * 2
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors, 10)]
    rows += [
        (n, [1.0, 0.0], label)
        for n, label in [
            (1, 0),
            (1, 0),
            (2, 0),
            (None, 0),
            (3, 1),
            (4, None),
            (5, None),
        ]
    ]
    rows = spark.createDataFrame(
        [(*row, 7, 7) for row in rows], f"{VECTORS_SCHEMA}, kept int, id int"
    )
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        *((n, 0, n, True) for n in [3, 4, 5, *range(10, 24)]),
    ]
    assert_same_rows(
        find_near_duplicate_vectors(rows, within="label").collect(), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], VECTORS_SCHEMA)).collect()
        == []
    )
