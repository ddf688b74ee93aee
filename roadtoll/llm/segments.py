"""Find the maximal scoring segments of a sequence and estimate their statistical significance."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pseudocount that shrinks the decay toward 1 (its theoretical value for true log-odds) when few segments are observed.
_PRIOR_SEGMENTS = 5


class _OpenSegment(NamedTuple):
    first: int
    last: int
    total_before: float
    total_after: float
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the first index, last index and score of every maximal scoring segment (Ruzzo and Tompa, 1999).

    Runs in linear time: each candidate segment points to the nearest one on its left that starts at a lower
    cumulative score, so the segments in between are never revisited.
    """
    cumulative = np.cumsum(scores)
    positive_indices = np.flatnonzero(scores > 0)
    stack: list[_OpenSegment] = []
    for index, total_after, score in zip(
        positive_indices.tolist(),
        cumulative[positive_indices].tolist(),
        scores[positive_indices].tolist(),
    ):
        first = index
        total_before = total_after - score
        lower = len(stack) - 1
        while True:
            while lower >= 0 and stack[lower].total_before >= total_before:
                lower = stack[lower].lower
            if lower < 0 or stack[lower].total_after >= total_after:
                break
            extended = stack[lower]
            del stack[lower:]
            first = extended.first
            total_before = extended.total_before
            lower = extended.lower
        stack.append(_OpenSegment(first, index, total_before, total_after, lower))
    return [
        (segment.first, segment.last, segment.total_after - segment.total_before)
        for segment in stack
    ]


@dataclass(frozen=True)
class ExtremeValues:
    """Null distribution of segment scores (Karlin and Altschul, 1990).

    A random text of n words is expected to contain `rate * n * exp(-decay * s)` segments scoring above s, so its
    maximum score follows a Gumbel distribution.
    """

    rate: float
    decay: float

    @classmethod
    def fitted(
        cls, n_words: int, n_segments: int, total_score: float
    ) -> "ExtremeValues":
        """Fit the distribution to the segments observed in `n_words` words of non-toxic text."""
        n_segments += _PRIOR_SEGMENTS
        return cls(
            n_segments / (n_words + _PRIOR_SEGMENTS),
            n_segments / (total_score + _PRIOR_SEGMENTS),
        )

    def surprise(self, score: Column, n_words: Column) -> Column:
        """Return the negative log p-value of a segment with this `score` in a text of `n_words` words."""
        log_expected = math.log(self.rate) + F.log(n_words) - self.decay * score
        return -F.when(log_expected < -30, log_expected).otherwise(
            F.log(-F.expm1(-F.exp(log_expected)))
        )
