"""Tests for MinHash near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from roadtoll.llm.arrays import lists_to_matrix
from roadtoll.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    estimate_jaccard,
    find_near_duplicate_groups,
    compute_signatures,
)
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    DOCS_SCHEMA,
    replace_words,
    expected_components,
    make_text,
    words,
)

pytestmark = pytest.mark.concurrent


def brute_force(texts: dict[int, str | None], size: int) -> list[tuple]:
    tokens = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: {tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, 1)) if w}
        for doc_id, w in tokens.items()
    }
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = (
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    )
    components = expected_components(shingles, edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in texts
    ]


@pytest.mark.parametrize("size", [2, 5])
def test_matches_brute_force_on_chains_and_clusters_near_threshold(spark, size):
    rng = random.Random(size)
    base = words(60 * size, "base")
    cluster = [
        replace_words(base, rng.sample(range(len(base)), rng.randint(2, 7)), n)
        for n in range(80)
    ]
    chain = [words(400, "chain")[start : start + 100] for start in range(0, 100, 10)]
    texts = [
        " ".join(tokens)
        for tokens in [*cluster, *chain, *chain[:3], *(words(50, n) for n in range(20))]
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = find_near_duplicate_groups(
        spark.createDataFrame(texts.items(), DOCS_SCHEMA),
        MinHashConfig(shingle_words=size),
    )
    assert_same_rows(result_df.collect(), brute_force(texts, size))


def test_links_pairs_at_threshold_but_not_below(spark):
    a, b = words(101, "a"), words(101, "b")
    docs_df = spark.createDataFrame(
        enumerate(map(" ".join, [a, a[:81], b, b[:80]])), DOCS_SCHEMA
    )
    result_df = find_near_duplicate_groups(docs_df, MinHashConfig(shingle_words=2))
    assert_same_rows(
        result_df.collect(),
        [(0, 100, 0, True), (1, 80, 0, False), (2, 100, 2, True), (3, 79, 3, True)],
    )


def test_handles_null_blank_short_and_very_long_texts(spark):
    long_text = make_text(150_000, "long")
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "Word",
        "wORD\x0b",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "A\r\nB",
        "x " * 9,
        "x " * 99,
    ]
    texts = dict(
        enumerate(
            [
                *edge_cases,
                long_text,
                f"{long_text} and more",
                long_text[: len(long_text) // 2] + make_text(75_000, "other end"),
            ]
        )
    )
    result_df = find_near_duplicate_groups(
        spark.createDataFrame(texts.items(), DOCS_SCHEMA)
    )
    assert_same_rows(result_df.collect(), brute_force(texts, 5))


def test_deduplication_handles_duplicate_rows_null_keys_and_column_name_collisions(
    spark,
):
    rows = [
        (2, "b", 1, 1),
        (2, "b", 1, 1),
        (3, "b", 2, 2),
        (None, "c", 3, 3),
        (4, "e", 4, None),
        (4, "d", 5, None),
    ]
    docs_df = spark.createDataFrame(rows, f"{DOCS_SCHEMA}, kept int, id int")
    assert_same_rows(
        drop_near_duplicates(docs_df).collect(), [(2, "b", 1, 1), (4, "d", 5, None)]
    )


def test_empty_input_returns_no_rows(spark):
    result_df = find_near_duplicate_groups(spark.createDataFrame([], DOCS_SCHEMA))
    assert (
        result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        and result_df.isEmpty()
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimate_corrects_for_hash_collisions(spark, bits):
    config = MinHashConfig(shingle_words=1, bits=bits)
    datasets = (
        [(n, " ".join(words(100, n)[span])) for n in range(200)]
        for span in (slice(65), slice(35, None))
    )
    signatures = (
        compute_signatures(
            spark.createDataFrame(rows, ["id", "text"]), config
        ).toArrow()
        for rows in datasets
    )
    left, right = (
        lists_to_matrix(table.sort_by("id")["signature"]) for table in signatures
    )
    assert estimate_jaccard(left, right, config).mean() == pytest.approx(0.3, abs=0.015)
