"""Tests for the segment scan against a recursive reference, and the toxicity model on synthetic and held-out data."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadtoll.llm.queries import read_corpus_table, toxicity_scores
from roadtoll.llm.segments import ExtremeValues, find_maximal_segments
from roadtoll.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.made_up import DOCS_SCHEMA, words

pytestmark = pytest.mark.concurrent

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic insults and non-toxic filler words.
INSULTS = ["grumbleworm", "snarfle", "blötch"]
HARMLESS_WORDS = words(2000, "harmless")


def make_harmless_text(n_words: int, seed: object) -> str:
    return " ".join(random.Random(str(seed)).choices(HARMLESS_WORDS, k=n_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            f"{make_harmless_text(40, n)} {INSULTS[n % 3]} {make_harmless_text(40, -n)}",
            1,
        )
        for n in range(100)
    ]
    rows += [(n, make_harmless_text(80, n), 0) for n in range(100, 800)]
    # Many near-duplicates of one toxic text must not make its neutral words predictive of toxicity.
    rows += [
        (1000 + n, f"{make_harmless_text(200, 'copied')} bystander snarfle {n}", 1)
        for n in range(300)
    ]
    train_df = spark.createDataFrame(rows, f"{DOCS_SCHEMA}, toxic int")
    return fit_toxicity(train_df, train_df)


def test_maximal_segments_match_recursive_reference():
    def find_recursively(scores: np.ndarray, left: int, right: int) -> list[tuple]:
        spans = [
            (first, last)
            for first in range(left, right)
            for last in range(first, right)
        ]
        if not spans or scores[left:right].max() <= 0:
            return []
        first, last = max(spans, key=lambda span: scores[span[0] : span[1] + 1].sum())
        best = first, last, pytest.approx(scores[first : last + 1].sum())
        return [
            *find_recursively(scores, left, first),
            best,
            *find_recursively(scores, last + 1, right),
        ]

    for seed in range(200):
        scores = np.random.default_rng(seed).normal(-0.3, 1, seed % 40)
        assert find_maximal_segments(scores) == find_recursively(scores, 0, len(scores))


def test_segment_p_values_are_calibrated_on_random_scores(spark):
    rng = np.random.default_rng(0)
    word_scores = np.where(
        rng.random((4000, 500)) < 0.01, rng.exponential(1.5, (4000, 500)), -1
    )
    segment_scores = [
        [score for *_, score in find_maximal_segments(sequence)]
        for sequence in word_scores
    ]
    distribution = ExtremeValues.fitted(
        word_scores.size, sum(map(len, segment_scores)), sum(map(sum, segment_scores))
    )
    max_scores_df = spark.createDataFrame(
        [(max(doc_scores, default=0.0),) for doc_scores in segment_scores],
        "score double",
    )
    assert (
        150
        <= max_scores_df.filter(
            F.exp(-distribution.surprise(F.col("score"), F.lit(500))) <= 0.05
        ).count()
        <= 250
    )


def test_finds_toxic_passages_at_both_ends_of_very_long_text(spark, model):
    text = f"Élan, SNARFLE! you «blötch» {make_harmless_text(150_000, 'long')} grumbleworm-snarfle."
    scored = score_toxicity(
        spark.createDataFrame([(1, text)], DOCS_SCHEMA), model
    ).first()
    passages = [text[passage.start : passage.end] for passage in scored.passages]
    assert (
        passages == ["SNARFLE! you «blötch»", "grumbleworm-snarfle"]
        and scored.score > 0.9
    )


def test_flags_unseen_inflections_but_not_harmless_or_empty_texts(spark, model):
    texts = [
        None,
        "",
        "?!",
        make_harmless_text(150_000, "long"),
        "a bystander",
        "such grumbleworms",
        "such grumbleworms",
    ]
    scored = sorted(
        score_toxicity(
            spark.createDataFrame(enumerate(texts), DOCS_SCHEMA), model
        ).collect()
    )
    assert [row.score >= 0.5 for row in scored] == [False] * 5 + [True] * 2
    assert (
        0 < scored[0].score == scored[1].score
        and scored[0].passages == []
        and scored[5].score == scored[6].score
    )


def test_drop_toxic_preserves_conflicting_columns_null_keys_and_duplicates(
    spark, model
):
    non_toxic_rows = [
        (None, "fine", "own", None),
        (1, None, "own", 2),
        (1, None, "own", 2),
    ]
    docs_df = spark.createDataFrame(
        [*non_toxic_rows, (2, "snarfle", "own", 3)],
        f"{DOCS_SCHEMA}, score string, row int",
    )
    assert [
        tuple(row) for row in drop_toxic(docs_df, model).collect()
    ] == non_toxic_rows
    assert drop_toxic(spark.createDataFrame([], DOCS_SCHEMA), model).collect() == []


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(1, 0), (2, 0)],
        [(1, 1), (1, 0), (2, None), (3, 1), (None, 1), (9, 0), (2, 7)],
    ],
)
def test_insufficient_or_invalid_labels_give_constant_score(spark, labels):
    docs_df = spark.createDataFrame(
        [(1, "a b"), (1, "a b"), (2, "c"), (3, None), (None, "d")], DOCS_SCHEMA
    )
    fitted_model = fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    scores = {row.score for row in score_toxicity(docs_df, fitted_model).collect()}
    assert len(scores) == 1 and 0 < scores.pop() < 1


def test_held_out_accuracy(spark, large_dir):
    scored_df = toxicity_scores(spark, large_dir).join(
        read_corpus_table(spark, large_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in scored_df.filter("held_out").collect()
    )
    assert confusion_matrix[1, 1] > 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )
