"""Approximate nearest-neighbour cosine search over balanced posting lists (Chen et al., NeurIPS 2021)."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtoll.llm.arrays import get_positions_in_runs
from roadtoll.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    cosine_distance,
)
from roadtoll.llm.pairing import compare_in_tiles
from roadtoll.llm.rows import bounded_sample, deduplicate_by_key
from roadtoll.llm.vectors import (
    ROUNDING_TOLERANCE,
    Vectors,
    as_matrix,
    l2_normalise,
    compute_exact_cosines,
    has_valid_norm,
    filter_valid_vectors,
)
from roadtoll.sources.scratch import materialize

_VECTOR_BATCH_SIZE = 256
_SAMPLES_PER_LIST = 4


@dataclass(frozen=True)
class VectorIndex:
    """An inverted index holding the `vectors`, their `postings` (`list`, `id`, `vector`) and the centroid `graph`."""

    vectors: Vectors
    postings: DataFrame
    graph: CentroidGraph


def build_index(
    df: DataFrame,
    list_size: int = 1000,
    border_ratio: float = 1.15,
    max_replicas: int = 4,
    max_sample: int = 65_536,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Build a vector index keyed by the integer column `key_col`.

    Centroids are fitted on a sample of at most `max_sample` vectors. There is one per `list_size` vectors, with a
    minimum of sqrt(n) for n vectors and a cap of a quarter of the sample size. Each vector is assigned to its
    nearest posting list and to those within `border_ratio` times that distance, up to `max_replicas`. Long lists
    are searched in tiles and never truncated.

    Vectors that are null or zero, contain null or non-finite values, or have the wrong dimension are dropped, as
    are rows with null keys. Duplicate keys are resolved by keeping the minimum vector. Other columns are ignored,
    and empty input produces an empty index.
    """
    vectors = filter_valid_vectors(_deduplicate_by_id(df, key_col, vector_col))
    sample = (
        bounded_sample(vectors.rows, "id", max_sample, vectors.count)
        .toArrow()
        .sort_by("id")["vector"]
    )
    sample = (
        _to_unit_vectors(sample)
        if len(sample)
        else np.ones((1, vectors.dimension), np.float32)
    )
    n_lists = min(
        max(math.isqrt(vectors.count), vectors.count // list_size),
        len(sample) // _SAMPLES_PER_LIST,
    )
    graph = CentroidGraph.over(
        np.array(fit_balanced_centroids(sample, max(n_lists, 1)))
    )
    postings = _assign_posting_lists(
        vectors.rows,
        partial(graph.postings, ratio=border_ratio, max_replicas=max_replicas),
    )
    return VectorIndex(vectors, materialize(postings, "postings"), graph)


def tune_distance_ratio(
    index: VectorIndex, k: int, target_recall: float = 0.98, n_queries: int = 400
) -> float:
    """Find the smallest distance ratio that reaches `target_recall` at `k` on `n_queries` sampled index vectors."""
    queries = bounded_sample(index.vectors.rows, "id", n_queries, index.vectors.count)
    ground_truth = _find_exact_neighbours(index, queries, k).join(
        queries.withColumnRenamed("id", "query_id"), "query_id"
    )
    neighbour_lists = index.postings.select("list", "id").join(
        F.broadcast(materialize(ground_truth, "true-neighbours")), "id"
    )
    required_ratios = []
    for row in (
        neighbour_lists.groupBy("query_id", "id")
        .agg(F.first("vector"), F.collect_list("list"))
        .collect()
    ):
        distances = cosine_distance(
            l2_normalise(np.array(row[2])), index.graph.centroids
        )
        required_ratios.append(distances[row[3]].min() / distances.min())
    return float(np.quantile(required_ratios or [1], target_recall, method="higher"))


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    ratio: float,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, one-based `rank`, neighbour `key_col` and cosine `score`.

    A query probes the posting lists whose centroids are within `ratio` times its distance to the nearest centroid;
    see `tune_distance_ratio`. If those lists contain `k` vectors or fewer, it falls back to brute force. The query's
    own key is excluded, ties are broken by ascending key, and scores are exact. Identical query vectors are searched
    once, so duplicates take linear time. Invalid queries and duplicate keys are handled as in `build_index`.
    """

    def search_with_fallback(distinct_queries: DataFrame, top_k: int) -> DataFrame:
        probes = materialize(
            _assign_posting_lists(
                distinct_queries, partial(index.graph.search, ratio=ratio)
            ),
            "probes",
        )
        results = materialize(
            _search_posting_lists(probes, index.postings, top_k), "neighbours"
        )
        complete_ids = results.filter(F.col("rank") == top_k).selectExpr("query_id id")
        incomplete = materialize(
            distinct_queries.join(complete_ids, "id", "anti"), "short"
        )
        if incomplete.isEmpty():
            return results
        return results.join(
            incomplete.selectExpr("id query_id"), "query_id", "anti"
        ).union(_search_brute_force(index, incomplete, top_k))

    return _search_distinct_vectors(
        _filter_valid_queries(index, queries, key_col, vector_col),
        k,
        search_with_fallback,
    ).withColumnRenamed("id", key_col)


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float:
    """Compute recall@k of the `results` from `search` against the brute-force ground truth."""
    ground_truth = _find_exact_neighbours(
        index, _filter_valid_queries(index, queries, key_col, vector_col), k
    )
    hits = results.select("query_id", F.col(key_col).alias("id"), F.lit(1).alias("hit"))
    recall = (
        ground_truth.join(hits, ["query_id", "id"], "left")
        .agg(F.avg(F.zeroifnull("hit")))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def _deduplicate_by_id(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    return deduplicate_by_key(
        df.select(
            F.col(key_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
        ),
        "id",
    )


def _filter_valid_queries(
    index: VectorIndex, queries: DataFrame, key_col: str, vector_col: str
) -> DataFrame:
    is_valid = has_valid_norm(F.col("vector")) & (
        F.size("vector") == index.vectors.dimension
    )
    return _deduplicate_by_id(queries, key_col, vector_col).filter(is_valid)


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return l2_normalise(as_matrix(vectors)).astype(np.float32)


def _assign_posting_lists(
    df: DataFrame, select_lists: Callable[[np.ndarray], tuple[np.ndarray, ...]]
) -> DataFrame:
    """Emit each row once per posting `list` that `select_lists` returns for its vector."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
                block = batch.slice(start, _VECTOR_BATCH_SIZE)
                row_idx, list_ids, *_ = select_lists(_to_unit_vectors(block["vector"]))
                yield block.take(row_idx).append_column("list", pa.array(list_ids))

    return df.mapInArrow(
        assign_batches,
        f"id long, vector {df.schema['vector'].dataType.simpleString()}, list long",
    )


def _search_distinct_vectors(
    queries: DataFrame, k: int, search_fn: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Fetch `k` + 1 neighbours per distinct vector with `search_fn`, then keep `k` per query, excluding self-matches."""
    distinct_queries = materialize(
        queries.groupBy("vector").agg(F.min("id").alias("id")).select("id", "vector"),
        "queries",
    )
    sorted_neighbours = F.sort_array(F.collect_list(F.struct("rank", "id", "score")))
    results = (
        search_fn(distinct_queries, k + 1)
        .groupBy("query_id")
        .agg(sorted_neighbours.alias("nearest"))
    )
    results = materialize(
        results.join(distinct_queries.toDF("query_id", "vector"), "query_id").drop(
            "query_id"
        ),
        "answers",
    )
    top_neighbours = F.slice(
        F.filter("nearest", lambda neighbour: neighbour["id"] != F.col("id")), 1, k
    )
    return (
        queries.join(results, "vector")
        .select(
            F.col("id").alias("query_id"),
            F.posexplode(top_neighbours).alias("place", "near"),
        )
        .select("query_id", (F.col("place") + 1).alias("rank"), "near.id", "near.score")
    )


def _find_exact_neighbours(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    return _search_distinct_vectors(queries, k, partial(_search_brute_force, index))


def _search_brute_force(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Search all vectors as a single posting list, using their shared dimension as the list id."""
    return _search_posting_lists(
        *(
            df.withColumn("list", F.size("vector"))
            for df in (queries, index.vectors.rows)
        ),
        k,
    )


def _search_posting_lists(probes: DataFrame, postings: DataFrame, k: int) -> DataFrame:
    """Return the `k` nearest neighbours from the posting lists each query probes, including self-matches."""

    def find_top_k_in_tile(queries: pa.Table, tile_postings: pa.Table) -> pa.Table:
        query_ids = queries["id"].to_numpy()
        ids = tile_postings["id"].to_numpy()
        query_vectors = as_matrix(queries["vector"])
        vectors = as_matrix(tile_postings["vector"])
        approx_scores = l2_normalise(query_vectors) @ l2_normalise(vectors).T
        kth_best = np.partition(approx_scores, -min(k, len(ids)), axis=1)[
            :, [-min(k, len(ids))]
        ]
        row_idx, col_idx = np.nonzero(approx_scores >= kth_best - ROUNDING_TOLERANCE)
        scores = compute_exact_cosines(query_vectors, row_idx, vectors, col_idx)
        order = np.lexsort((ids[col_idx], -scores, row_idx))
        top_idx = order[get_positions_in_runs(row_idx[order]) < k]
        return pa.table(
            {
                "query_id": query_ids[row_idx[top_idx]],
                "id": ids[col_idx[top_idx]],
                "score": scores[top_idx],
            }
        )

    candidates = compare_in_tiles(
        probes,
        postings,
        "list",
        find_top_k_in_tile,
        "query_id long, id long, score double",
    )
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return (
        candidates.select("query_id", rank.alias("rank"), "id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )
