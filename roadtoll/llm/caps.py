"""Near-duplicate vector detection using spherical-cap filters (Becker, Ducas, Gama and Laarhoven, SODA 2016)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.llm.arrays import concat_ranges
from roadtoll.llm.linking import (
    LINK_SCHEMA,
    find_linked_components,
    build_spanning_links,
)
from roadtoll.llm.pairing import compare_in_tiles
from roadtoll.llm.rows import deduplicate_by_key
from roadtoll.llm.vectors import (
    ROUNDING_TOLERANCE,
    as_matrix,
    cosine,
    l2_normalise,
    compute_exact_cosines,
    l2_norm,
    filter_valid_vectors,
)
from roadtoll.sources.scratch import materialize

_N_BLOCKS = 3
_MIN_BLOCK_SIZE = 22
_FILTERS_PER_VECTOR = 256
_CAPS_PER_VECTOR = 8

# Measured in standard deviations of the block score difference between two vectors at the threshold angle.
_SLACK = 2.5

_VECTOR_BATCH_SIZE = 256


@dataclass(frozen=True)
class ProductCode:
    """An implicit set of filter directions, each concatenating one codeword per block from `words`.

    A vector passes a filter if its inner product with the direction is at least `height`. To ensure each vector
    passes enough filters, its threshold is capped at its best score minus `slack`.
    """

    rotation: np.ndarray
    words: np.ndarray
    height: float
    slack: float

    @classmethod
    def random(
        cls, dimension: int, n_vectors: int, min_cosine: float, seed: int = 0
    ) -> "ProductCode":
        """Build a random code whose filter count scales with `n_vectors`, keeping false collisions rare at any size."""
        rng = np.random.default_rng(seed)
        block_size = max(math.ceil(dimension / _N_BLOCKS), _MIN_BLOCK_SIZE)
        n_words = math.ceil(
            (max(n_vectors, 1) * _FILTERS_PER_VECTOR) ** (1 / _N_BLOCKS)
        )
        score_std = 1 / math.sqrt(_N_BLOCKS * block_size)
        return cls(
            rotation=np.linalg.qr(rng.normal(size=(_N_BLOCKS * block_size, dimension)))[
                0
            ],
            words=l2_normalise(rng.normal(size=(_N_BLOCKS, n_words, block_size)))
            / math.sqrt(_N_BLOCKS),
            height=-NormalDist(0, score_std).inv_cdf(
                _CAPS_PER_VECTOR / n_words**_N_BLOCKS
            ),
            slack=_SLACK * score_std * math.sqrt(2 * (1 - min_cosine) / _N_BLOCKS),
        )

    def list_decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and filter IDs for all filters that the unit `vectors` pass.

        Each block's codewords are sorted by their gap to its best score. Candidates are extended block by block
        only while the threshold is still reachable, so every candidate leads to a matching filter.
        """
        blocks = (
            (vectors @ self.rotation.T)
            .reshape(len(vectors), _N_BLOCKS, -1)
            .swapaxes(0, 1)
        )
        scores = blocks @ self.words.swapaxes(1, 2)
        best_scores = scores.max(axis=2, keepdims=True)
        n_words = self.words.shape[1]
        all_rows = np.arange(len(vectors))
        row_idx, filter_ids = all_rows, np.zeros_like(all_rows)
        budget = np.maximum(best_scores.sum(axis=0)[:, 0] - self.height, self.slack)
        for score_gaps in best_scores - scores:
            order = np.argsort(score_gaps, axis=1)
            # Gaps are always below 8, so offsetting each row by 8 lets all rows share one sorted array.
            sorted_gaps = (
                np.take_along_axis(score_gaps, order, axis=1) + 8 * all_rows[:, None]
            ).ravel()
            n_candidates = (
                np.searchsorted(sorted_gaps, 8 * row_idx + budget, side="right")
                - row_idx * n_words
            )
            candidates = concat_ranges(row_idx * n_words, n_candidates)
            row_idx, filter_ids, budget = (
                np.repeat(column, n_candidates)
                for column in (row_idx, filter_ids, budget)
            )
            filter_ids, budget = filter_ids * n_words + order.ravel()[
                candidates
            ], budget - (sorted_gaps[candidates] - 8 * row_idx)
        return row_idx, filter_ids


def find_near_duplicate_vectors(
    df: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = None,
    seed: int = 0,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors and return the integer `key_col`, `n_links`, `component_id` and `kept` for each.

    Two vectors are linked if they share a filter, match on the `within` column (if given) and have a double-precision
    cosine similarity of at least `min_cosine`. A pair exactly at the threshold shares a filter over 99.9% of the time.
    `component_id` is the smallest key in the connected component, and `kept` flags the vector with that key.
    `n_links` is the exact number of other vectors in the component that meet the threshold. Exact duplicates are
    included in that count but are never compared pairwise.

    Vectors that are null or zero, contain a null or non-finite element, have an unexpected dimension or have a null
    `within` value remain singletons. Rows with a null key are dropped, and duplicate keys keep only the smallest row.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if not 0.9 <= min_cosine < 1:
        raise ValueError(
            "min_cosine must be at least 0.9, or vectors would pass too many filters, and below 1"
        )
    scope = F.col(within) if within else F.lit(0)
    df = deduplicate_by_key(
        df.select(F.col(key_col).cast("long"), scope, vector_col).toDF(
            "id", "scope", "vector"
        ),
        "id",
    )
    valid_vectors = filter_valid_vectors(df.filter(F.col("scope").isNotNull()))
    distinct_df = valid_vectors.rows.groupBy("scope", "vector").agg(
        F.min("id").alias("id"), F.count("*").alias("n_copies")
    )
    distinct_df = materialize(distinct_df, "distinct-vectors")
    product_code = ProductCode.random(
        valid_vectors.dimension, valid_vectors.count, min_cosine, seed
    )
    components_df = find_linked_components(
        members=materialize(
            _assign_filter_buckets(distinct_df, product_code), "filters"
        ),
        link_pairs=partial(_link_pairs, distinct_df, min_cosine),
        link_crowds=partial(_link_large_buckets, distinct_df, min_cosine),
    )
    linked_df = _count_neighbours(
        distinct_df.drop("scope").join(components_df, "id"), min_cosine
    ).withColumnRenamed("id", "original")
    duplicates_df = distinct_df.filter(F.col("n_copies") > 1).withColumnRenamed(
        "id", "original"
    )
    component_id = F.coalesce("component", "original")
    return (
        df.join(duplicates_df, ["scope", "vector"], "left")
        .withColumn("original", F.coalesce("original", "id"))
        .join(linked_df, "original", "left")
        .select(
            F.col("id").alias(key_col),
            (F.coalesce("n_near", "n_copies", F.lit(1)) - 1).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("id")).alias("kept"),
        )
    )


def _assign_filter_buckets(vectors: DataFrame, product_code: ProductCode) -> DataFrame:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
                chunk = batch.slice(start, _VECTOR_BATCH_SIZE)
                row_idx, filter_ids = product_code.list_decode(
                    l2_normalise(as_matrix(chunk["vector"]))
                )
                yield chunk.drop_columns("vector").take(row_idx).append_column(
                    "filter", pa.array(filter_ids)
                )

    schema = (
        f"id long, scope {vectors.schema['scope'].dataType.simpleString()}, filter long"
    )
    matches_df = vectors.select("id", "scope", "vector").mapInArrow(decode, schema)
    return matches_df.select(F.concat_ws(" ", "filter", "scope").alias("bucket"), "id")


def _link_pairs(vectors: DataFrame, min_cosine: float, pairs: DataFrame) -> DataFrame:
    vectors = vectors.select("id", "vector")
    pairs = pairs.join(vectors, "id").join(
        vectors.toDF("other", "other_vector"), "other"
    )
    return pairs.filter(
        cosine(F.col("vector"), F.col("other_vector")) >= min_cosine
    ).select("id", "other")


def _link_large_buckets(
    vectors: DataFrame, min_cosine: float, crowds: DataFrame
) -> DataFrame:
    def link_tile(candidates: pa.Table, members: pa.Table) -> pa.Table:
        row_idx, col_idx = np.nonzero(_are_similar(candidates, members, min_cosine))
        return build_spanning_links(
            candidates["component"].to_numpy()[row_idx],
            members["component"].to_numpy()[col_idx],
        )

    crowds = crowds.join(vectors.select("id", "vector"), "id")
    return compare_in_tiles(
        crowds.filter("component != crowd"), crowds, "crowd", link_tile, LINK_SCHEMA
    )


def _are_similar(left: pa.Table, right: pa.Table, min_cosine: float) -> np.ndarray:
    a = as_matrix(left["vector"])
    b = as_matrix(right["vector"])
    cosines = l2_normalise(a) @ l2_normalise(b).T
    row_idx, col_idx = np.nonzero(np.abs(cosines - min_cosine) <= ROUNDING_TOLERANCE)
    cosines[row_idx, col_idx] = compute_exact_cosines(a, row_idx, b, col_idx)
    return cosines >= min_cosine


def _count_neighbours(members_df: DataFrame, min_cosine: float) -> DataFrame:
    """Count each vector's neighbours in its component as `n_near`, including itself and all exact duplicates.

    Vectors within half the threshold angle of the centroid form a core in which every pair meets `min_cosine`, so
    they are counted without comparison. Only vectors outside the core are compared with the rest, tile by tile.
    """

    def count_in_tile(non_core: pa.Table, members: pa.Table) -> pa.Table:
        is_near = _are_similar(non_core, members, min_cosine)
        in_core = members["in_core"].to_numpy()
        counts = (
            is_near @ members["n_copies"].to_numpy(),
            non_core["n_copies"].to_numpy() @ is_near[:, in_core],
        )
        ids = non_core["id"].to_numpy(), members["id"].to_numpy()[in_core]
        return pa.table(
            {"id": np.concatenate(ids), "n_compared": np.concatenate(counts)}
        )

    members_df = materialize(
        members_df.withColumn("length", l2_norm(F.col("vector"))), "linked-vectors"
    )
    centroids_df = (
        members_df.select(
            "component", "length", F.posexplode("vector").alias("axis", "value")
        )
        .groupBy("component", "axis")
        .agg(F.sum(F.col("value") / F.col("length")).alias("value"))
        .groupBy("component")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "centre"
            )
        )
    )
    in_core = (
        F.zeroifnull(cosine(F.col("vector"), F.col("centre")))
        >= math.cos(math.acos(min_cosine) / 2) + ROUNDING_TOLERANCE
    )
    members_df = members_df.join(
        materialize(centroids_df, "centres"), "component"
    ).withColumn("in_core", in_core)
    members_df = materialize(members_df.drop("centre", "length"), "cores")

    non_core_df = members_df.filter(~F.col("in_core"))
    tile_counts_df = compare_in_tiles(
        non_core_df, members_df, "component", count_in_tile, "id long, n_compared long"
    )
    core_sizes_df = (
        members_df.filter("in_core")
        .groupBy("component", "in_core")
        .agg(F.sum("n_copies").alias("n_in_core"))
    )
    counts_df = members_df.join(
        materialize(core_sizes_df, "core-sizes"), ["component", "in_core"], "left"
    )
    counts_df = counts_df.join(
        tile_counts_df.groupBy("id").agg(F.sum("n_compared").alias("n_compared")),
        "id",
        "left",
    )
    n_near = F.zeroifnull("n_in_core") + F.zeroifnull("n_compared")
    return materialize(
        counts_df.select("id", "component", n_near.alias("n_near")), "near-counts"
    )
