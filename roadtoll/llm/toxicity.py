"""Score document toxicity from passages with a statistically significant concentration of toxic terms."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.llm.arrays import iter_chunk_slices
from roadtoll.llm.lexicon import SEPARATORS, Lexicon, fit_lexicon
from roadtoll.llm.minhash import MinHashConfig, compute_signatures
from roadtoll.llm.rows import bounded_sample, deduplicate_by_key, limit_arrow_batch_size
from roadtoll.llm.segments import ExtremeValues, find_maximal_segments
from roadtoll.llm.words import split_words, word_spans
from roadtoll.sources.scratch import materialize

_SEGMENTS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "score": pa.float64()})
)
_DEDUP_MINHASH_CONFIG = MinHashConfig(band_rows=3, miss_rate=0.001)


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the null distribution of segment scores, and a logistic curve mapping evidence to probability."""

    lexicon: Lexicon
    chance: ExtremeValues
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_terms: int = 50_000,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model to `docs` joined with binary `labels` on the integer `key`.

    At most `max_examples` labels are sampled by key hash, and `max_terms` caps the lexicon size. Near-duplicates
    are removed so that repetition does not make all their words look predictive. Each example is then scored
    leave-one-out. The null distribution is fitted on the non-toxic examples, and the logistic curve on all examples.

    Null keys, null texts and labels other than 0 or 1 are ignored. A key with both labels counts as toxic, and a
    key with several texts uses the one that sorts first. Unless both classes are present, all texts score the same.
    """
    valid_labels = labels.filter(F.col(label).isin(0, 1)).groupBy(
        F.col(key).cast("long").alias("id")
    )
    valid_labels = bounded_sample(
        valid_labels.agg(F.max(label).cast("int").alias("label")), "id", max_examples
    )
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    texts = deduplicate_by_key(
        texts.join(F.broadcast(valid_labels), "id"), "id"
    ).filter(F.col("text").isNotNull())
    examples = texts.join(F.broadcast(_select_representative_ids(texts)), "id")

    lexicon = fit_lexicon(examples, max_terms)
    scans = materialize(
        examples.select(
            "label",
            _scan_segments(lexicon, F.col("text"), F.col("label")).alias("scan"),
        ),
        "scans",
    )
    totals = (
        F.sum("scan.n_words"),
        F.sum(F.size("scan.segments")),
        F.sum(_sum_array(F.col("scan.segments.score"))),
    )
    null_model = ExtremeValues.fitted(
        *(
            round(total or 0, 6)
            for total in scans.filter("label = 0").agg(*totals).first()
        )
    )
    log_evidence = F.round(
        F.log1p(_compute_evidence(F.col("scan"), null_model)), 2
    ).alias("strength")
    histogram = scans.groupBy(log_evidence, "label").count().collect()
    return ToxicityModel(
        lexicon,
        null_model,
        *_fit_logistic_curve(np.array(sorted(histogram)).reshape(-1, 3)),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_p: float = 0.01, text: str = "text"
) -> DataFrame:
    """Add `score`, the probability that the document is toxic, and its statistically significant `passages`.

    Each maximal scoring segment gets a p-value adjusted for text length. Segments with a p-value of at most `max_p`
    are returned as passages, with `start` and `end` character offsets, `score` and `p_value`. Negative log p-values
    are summed over all segments, so a toxic passage is not diluted by a long or otherwise benign document.

    All rows are preserved, and the score depends only on the text. Null or empty texts get no passages and the
    minimum score. Existing `score` and `passages` columns are overwritten.
    """
    limit_arrow_batch_size(docs.sparkSession)
    scanned = docs.withColumn(
        "passages", _scan_segments(model.lexicon, F.col(text), F.lit(None).cast("int"))
    )
    scan = F.col("passages")

    def with_p_value(segment: Column) -> Column:
        p_value = F.exp(-model.chance.surprise(segment["score"], scan["n_words"]))
        return F.struct(
            *(segment[name].alias(name) for name in ("start", "end", "score")),
            p_value.alias("p_value"),
        )

    log_odds = model.intercept + model.slope * F.log1p(
        _compute_evidence(scan, model.chance)
    )
    passages = F.filter(
        F.transform(scan["segments"], with_p_value),
        lambda segment: segment["p_value"] <= max_p,
    )
    return scanned.withColumn("score", 1 / (1 + F.exp(-log_odds))).withColumn(
        "passages", passages
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return the rows with a toxicity score below `threshold`, preserving the input columns."""
    scored = score_toxicity(
        docs.select(F.struct("*").alias("row"), F.col(text).alias("text")), model
    )
    return scored.filter(F.col("score") < threshold).select("row.*")


def _select_representative_ids(texts: DataFrame) -> DataFrame:
    """Drop near-duplicates by returning only the ids that are the minimum in all of their MinHash bands."""
    bands = compute_signatures(texts, _DEDUP_MINHASH_CONFIG).select(
        "id", F.explode("bands").alias("band")
    )
    min_id_counts = (
        bands.groupBy("band").agg(F.min("id").alias("id")).groupBy("id").count()
    )
    return materialize(
        min_id_counts.filter(F.col("count") == _DEDUP_MINHASH_CONFIG.n_bands).select(
            "id"
        ),
        "examples",
    )


def _scan_segments(lexicon: Lexicon, text: Column, training_label: Column) -> Column:
    """Return a text's `n_words` and maximal `segments`, scored leave-one-out if `training_label` is not null."""

    @F.arrow_udf(
        "n_words long, segments array<struct<start: int, end: int, score: double>>"
    )
    def scan_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, labels in batches:
            for chunk in iter_chunk_slices(texts):
                yield _scan_chunk(lexicon, texts[chunk], labels[chunk].to_pylist())

    return scan_batches(text, training_label)


def _scan_chunk(
    lexicon: Lexicon, texts: pa.Array, labels: list[int | None]
) -> pa.Array:
    words = split_words(texts, SEPARATORS)
    log_odds = {label: lexicon.log_odds(words.distinct, label) for label in set(labels)}
    segments = []
    for text, label, codes in zip(
        texts, labels, np.split(words.codes, words.offsets[1:-1])
    ):
        word_segments = find_maximal_segments(log_odds[label][codes])
        starts, ends = word_spans(text, SEPARATORS) if word_segments else ((), ())
        segments.append(
            [(starts[first], ends[last], score) for first, last, score in word_segments]
        )
    return pa.StructArray.from_arrays(
        [np.diff(words.offsets), pa.array(segments, _SEGMENTS_TYPE)],
        ["n_words", "segments"],
    )


def _compute_evidence(scan: Column, null_model: ExtremeValues) -> Column:
    return _sum_array(
        F.transform(
            scan["segments"],
            lambda segment: null_model.surprise(segment["score"], scan["n_words"]),
        )
    )


def _sum_array(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _fit_logistic_curve(histogram: np.ndarray) -> tuple[float, float]:
    """Fit an intercept and slope to (strength, label, count) rows using Newton's method with a weak Gaussian prior."""
    log_evidence, label, count = histogram.T
    features = np.column_stack([np.ones_like(log_evidence), log_evidence])
    prior_mean = np.array([-2.0, 1.0])
    prior_precision = 0.1
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        gradient = features.T @ (count * (label - predicted)) - prior_precision * (
            coefficients - prior_mean
        )
        neg_hessian = (
            features.T * (count * predicted * (1 - predicted))
        ) @ features + prior_precision * np.eye(2)
        coefficients += np.linalg.solve(neg_hessian, gradient)
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)
