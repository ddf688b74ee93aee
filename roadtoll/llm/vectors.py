"""Vector validation and cosine similarity for Spark columns and NumPy arrays."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.llm.arrays import lists_to_matrix

# Maximum difference between a cosine computed by matrix multiplication and the `compute_exact_cosines` result.
ROUNDING_TOLERANCE = 1e-12

_PAIR_BATCH_SIZE = 8192


@dataclass(frozen=True)
class Vectors:
    """Rows whose `vector` has `dimension` components and a finite, non-zero norm."""

    rows: DataFrame
    dimension: int
    count: int


def filter_valid_vectors(df: DataFrame) -> Vectors:
    """Drop vectors that are null or zero, contain null or non-finite values, or lack the most common dimension."""
    df = df.filter(has_valid_norm(F.col("vector")))
    size_counts = df.groupBy(F.size("vector").alias("size")).count()
    dimension, count = size_counts.orderBy(F.desc("count"), "size").first() or (1, 0)
    return Vectors(df.filter(F.size("vector") == dimension), dimension, count)


def has_valid_norm(vector: Column) -> Column:
    return ~l2_norm(vector).isin(0.0, math.inf, math.nan)


def l2_norm(vector: Column) -> Column:
    return F.sqrt(_dot(vector, vector))


def cosine(a: Column, b: Column) -> Column:
    """Return the cosine similarity in double precision, summed in component order, or null for a zero vector."""
    return F.try_divide(_dot(a, b), l2_norm(a) * l2_norm(b))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return lists_to_matrix(vectors).astype(np.float64)


def l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=-1, keepdims=True), np.finfo(matrix.dtype).tiny
    )


def compute_exact_cosines(
    a: np.ndarray, a_indices: np.ndarray, b: np.ndarray, b_indices: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of the given row pairs.

    Results are bit-identical to `cosine`, so ties and thresholds behave the same in NumPy and Spark.
    """

    def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.cumsum(left * right, axis=1)[:, -1]

    dot_products = np.empty(len(a_indices))
    for start in range(0, len(dot_products), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        dot_products[batch] = dot(a[a_indices[batch]], b[b_indices[batch]])
    return dot_products / (
        np.sqrt(dot(a, a))[a_indices] * np.sqrt(dot(b, b))[b_indices]
    )


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
