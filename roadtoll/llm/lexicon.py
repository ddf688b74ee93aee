"""Per-word toxicity scores, computed as log-odds under a mixture of two Dirichlet priors.

Documents containing a neutral word are toxic at about the corpus base rate, while those containing an indicative
word are nearly all toxic. A word's posterior probability of being indicative combines its own document counts with
a prior from its stems, so unseen inflections of an insult score as toxic but benign words with the same stem do not.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.llm.arrays import (
    iter_chunk_slices,
    offsets_to_row_indices,
    find_run_starts,
)
from roadtoll.llm.words import WHITE_SPACE, split_words
from roadtoll.sources.scratch import materialize

SEPARATORS = WHITE_SPACE + string.punctuation.encode()

_OTHER_PUNCTUATION = " ¡¿«»‹›‘’‚“”„–—…"
_STEM_LETTERS = (4, 6)
_STEM_MARK = "*"

# Priors as document pseudo-counts: (toxic, clean) for an indicative word, and the total for a neutral word.
_INDICATIVE_PRIOR = (4.0, 0.25)
_NEUTRAL_PRIOR_SIZE = 100.0
_INDICATIVE_WORD_SHARE = 0.002

# Words whose posterior probability of being indicative is below this threshold get the neutral score.
_MIN_POSTERIOR = 0.2
_MIN_PENALTY = 0.005


@dataclass(frozen=True)
class Lexicon:
    """Selected `terms` (words and stems) with their toxic and clean document counts from the training data."""

    terms: pa.Array
    n_toxic: np.ndarray
    n_clean: np.ndarray
    usual_toxic_share: float
    ordinary_score: float

    def log_odds(
        self, words: pa.Array, held_out_label: int | None = None
    ) -> np.ndarray:
        """Score each word. If `held_out_label` is set, leave one document with that label out of the counts."""
        posterior = np.zeros(len(words))
        toxic_rate = np.zeros(len(words))
        for terms in _extract_terms(words):
            term_idx = pc.index_in(terms, value_set=self.terms).fill_null(-1).to_numpy()
            word_idx = np.flatnonzero(term_idx >= 0)
            n_toxic = self.n_toxic[term_idx[word_idx]] - (held_out_label == 1)
            n_clean = self.n_clean[term_idx[word_idx]] - (held_out_label == 0)
            is_observed = (n_toxic >= 0) & (n_clean >= 0) & (n_toxic + n_clean > 0)
            word_idx = word_idx[is_observed]
            n_toxic = n_toxic[is_observed]
            n_clean = n_clean[is_observed]
            prior = np.maximum(
                posterior[word_idx] * toxic_rate[word_idx], _INDICATIVE_WORD_SHARE
            )
            posterior[word_idx] = 0.5 + 0.5 * np.tanh(
                (_logit(prior) + self._log_bayes_factor(n_toxic, n_clean)) / 2
            )
            posterior[posterior < _MIN_POSTERIOR] = 0
            toxic_rate[word_idx] = (n_toxic + _INDICATIVE_PRIOR[0]) / (
                n_toxic + n_clean + sum(_INDICATIVE_PRIOR)
            )
        expected_rate = (
            posterior * toxic_rate + (1 - posterior) * self.usual_toxic_share
        )
        return np.where(
            posterior > 0,
            _logit(expected_rate) - _logit(self.usual_toxic_share),
            self.ordinary_score,
        )

    def _log_bayes_factor(self, n_toxic: np.ndarray, n_clean: np.ndarray) -> np.ndarray:
        def log_likelihood(prior_toxic: float, prior_clean: float) -> np.ndarray:
            posterior_log_beta = np.vectorize(_log_beta, otypes=[float])(
                prior_toxic + n_toxic, prior_clean + n_clean
            )
            return posterior_log_beta - _log_beta(prior_toxic, prior_clean)

        neutral_prior = _NEUTRAL_PRIOR_SIZE * np.array(
            [self.usual_toxic_share, 1 - self.usual_toxic_share]
        )
        return log_likelihood(*_INDICATIVE_PRIOR) - log_likelihood(*neutral_prior)


def fit_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Fit a lexicon on labelled (`text`, `label`) rows.

    Selects up to `max_terms` terms most strongly associated with toxic documents, plus up to `max_terms` of the
    most frequent terms that start with one of the selected stems.
    """
    counts = examples.select("text", "label").mapInArrow(
        _count_terms, "term string, n_toxic long, n_clean long"
    )
    counts = counts.groupBy("term").agg(
        F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean")
    )
    counts = materialize(counts, "term-counts")
    total_toxic, total_clean = (
        1 + (total or 0)
        for total in counts.agg(F.sum("n_toxic"), F.sum("n_clean")).first()
    )
    base_rate = total_toxic / (total_toxic + total_clean)

    n_toxic = F.col("n_toxic")
    n_docs = F.col("n_toxic") + F.col("n_clean")
    top_terms = counts.filter(
        (n_toxic >= 2) & (n_toxic / n_docs > base_rate + (1 - base_rate) / 3)
    )
    top_terms = materialize(
        top_terms.orderBy(F.desc(n_toxic * n_toxic / n_docs), "term").limit(max_terms),
        "leaning-terms",
    )
    stems = F.array(
        *(
            F.concat(F.substring("term", 1, length), F.lit(_STEM_MARK))
            for length in _STEM_LETTERS
        )
    )
    stem_matches = counts.withColumn("stem", F.explode(stems)).join(
        F.broadcast(top_terms.selectExpr("term AS stem")), "stem"
    )
    stem_matches = (
        stem_matches.drop("stem").orderBy(F.desc(n_docs), "term").limit(max_terms)
    )
    table = top_terms.union(stem_matches).distinct().toArrow().sort_by("term")

    # The top terms make up more of the toxic documents, so neutral terms are correspondingly rarer in them.
    top_toxic, top_clean = (
        total or 0
        for total in top_terms.agg(F.sum("n_toxic"), F.sum("n_clean")).first()
    )
    neutral_score = min(
        math.log((1 - top_toxic / total_toxic) / (1 - top_clean / total_clean)),
        -_MIN_PENALTY,
    )
    return Lexicon(
        table["term"].combine_chunks(),
        table["n_toxic"].to_numpy(),
        table["n_clean"].to_numpy(),
        base_rate,
        neutral_score,
    )


def _extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return the prefix stems, shortest first, then the normalised words. A stem is null if its word is too short."""
    words = pc.utf8_trim(pc.utf8_lower(words.cast(pa.string())), _OTHER_PUNCTUATION)

    def extract_stems(length: int) -> pa.Array:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), _STEM_MARK, ""
        )
        return pc.if_else(pc.greater(pc.utf8_length(words), length), stems, None)

    return [*map(extract_stems, _STEM_LETTERS), words]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            words = split_words(batch["text"][chunk], SEPARATORS)
            labels = batch["label"][chunk].to_numpy()
            for terms in map(pc.dictionary_encode, _extract_terms(words.distinct)):
                codes = (
                    terms.indices.fill_null(-1).to_numpy().astype(np.int64)[words.codes]
                )
                term_doc_keys = np.sort(
                    (codes * len(labels) + offsets_to_row_indices(words.offsets))[
                        codes >= 0
                    ]
                )
                term_idx, doc_idx = np.divmod(
                    term_doc_keys[find_run_starts(term_doc_keys)], len(labels)
                )
                n_docs = np.bincount(
                    2 * term_idx + labels[doc_idx], minlength=2 * len(terms.dictionary)
                )
                yield pa.record_batch(
                    {
                        "term": terms.dictionary,
                        "n_toxic": n_docs[1::2],
                        "n_clean": n_docs[0::2],
                    }
                )


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _log_beta(a: float, b: float) -> float:
    return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
