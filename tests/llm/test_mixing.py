"""Tests for budget allocation against hand-computed values, and mixture sampling against a sequential reference."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadtoll.llm.mixing import MixtureLevel, allocate_leaf_budgets, sample_mixture
from tests.comparison import assert_same_rows
from tests.llm.made_up import DOCS_SCHEMA

pytestmark = pytest.mark.concurrent

SOURCED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, source string"
SUPPLIES = {
    "web en a": 1000,
    "web en b": 10,
    "web fr a": 1000,
    "books en c": 100,
    "books fr c": 20,
    "spam en d": 999,
}
LEVELS = [
    MixtureLevel("domain", {"web": 1, "books": 1}, other_weight=0),
    MixtureLevel("lang", {"en": 3}),
    MixtureLevel("source"),
]


@pytest.mark.parametrize(
    ("budget", "max_epochs", "expected"),
    [
        (160, 1, [50, 10, 20, 60, 20]),
        (200, 1, [65, 10, 25, 80, 20]),
        (520, 1, [290, 10, 100, 100, 20]),
        (520, 2, [190, 20, 70, 200, 40]),
        (9000, 1, [1000, 10, 1000, 100, 20]),
    ],
    ids=[
        "a source is short",
        "a language is short",
        "a domain is short",
        "two epochs",
        "all are short",
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, budget, max_epochs, expected
):
    supply_df = spark.createDataFrame(
        [(leaf.split(), n) for leaf, n in SUPPLIES.items()], ["leaf", "supply"]
    )
    actual = allocate_leaf_budgets(supply_df, LEVELS, budget, max_epochs).collect()
    assert {" ".join(row.leaf): row.budget for row in actual} == dict(
        zip(SUPPLIES, expected)
    )


def test_samples_shortest_prefix_of_epochs_that_meets_each_leaf_budget(spark):
    rng = random.Random(0)
    rows = [
        (n, "w " * rng.randint(1, 40), "large" if n % 5 else None) for n in range(3000)
    ]
    docs_df = spark.createDataFrame(rows, SOURCED_DOCS_SCHEMA)
    budget = (sum(len(text) // 2 for _, text, _ in rows) + 1) // 2
    epochs_df = docs_df.withColumn(
        "epoch", F.explode(F.lit([0, 1, 2, 3]).cast("array<long>"))
    )
    expected, tokens_used = [], Counter()
    for row in epochs_df.orderBy(
        "epoch", F.xxhash64("epoch", F.xxhash64(F.lit(5), "doc_id", "text"))
    ).collect():
        if tokens_used[row.source] < budget:
            expected.append((row.doc_id, row.epoch))
            tokens_used[row.source] += len(row.text) // 2
    mixture_df = sample_mixture(
        docs_df.repartition(7), [MixtureLevel("source")], max_epochs=4, seed=5
    )
    assert_same_rows(mixture_df.select("doc_id", "epoch").collect(), expected)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "w " * 300_000, "x"),
        (2, None, "x"),
        (3, "", "x"),
        (4, "", "y"),
    ]
    docs_df = spark.createDataFrame(
        [(*row, "old", "own") for row in rows],
        f"{SOURCED_DOCS_SCHEMA}, epoch string, leaf string",
    )
    mixture_df = sample_mixture(docs_df, [MixtureLevel("source")])
    assert mixture_df.columns == [
        "doc_id",
        "text",
        "source",
        "leaf",
        "epoch",
        "n_tokens",
    ]
    expected = [
        (1, "own", 0, 2),
        (1, "own", 0, 2),
        (None, "own", 0, 300_000),
        (2, "own", 0, 0),
        (3, "own", 0, 0),
    ]
    assert_same_rows(mixture_df.drop("text", "source").collect(), expected)


def test_uses_precomputed_token_counts_and_keeps_tied_rows(spark):
    docs_df = spark.createDataFrame(
        [(1, "same", "x", 10)] * 4, f"{SOURCED_DOCS_SCHEMA}, n_tokens int"
    )
    mixture_df = sample_mixture(
        docs_df, [MixtureLevel("source")], budget_share=0.25, tokens=F.col("n_tokens")
    )
    assert [row.n_tokens for row in mixture_df.collect()] == [10] * 4


@pytest.mark.parametrize(("rows", "share"), [([], 1), ([(1, "a", "x")], 0)])
def test_empty_input_or_zero_budget_returns_no_rows(spark, rows, share):
    assert (
        sample_mixture(
            spark.createDataFrame(rows, SOURCED_DOCS_SCHEMA),
            [MixtureLevel("source")],
            share,
        ).collect()
        == []
    )
