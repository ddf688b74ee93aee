"""Exact counts of each point's predecessors (nearby earlier points), avoiding pairwise joins in dense areas.

Points in sparse cells are compared directly. A dense cell is treated as a bounding box: if it lies fully within
the search radius, cumulative counts over time cover all its points at once; if it overlaps only partially, it is
subdivided until each part is fully inside, fully outside or small enough to compare pairwise.

Each path yields partial results: a point's `id`, a partial predecessor count `n`, and the latest of those.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtoll.operators.grid import (
    MAX_DEPTH,
    Reach,
    build_bounding_boxes,
    join_nearby_pairs,
    find_dense_cells,
    extent,
    with_crowd_id,
)
from roadtoll.operators.joins import union_all
from roadtoll.sources.scratch import materialize

DENSE_CELL_THRESHOLD = 256


def count_predecessors(
    points: DataFrame,
    radius_metres: float,
    lookback: int,
    dense_threshold: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Count, for each point, the points within `radius_metres` that are 1 to `lookback` time units earlier.

    Returns `id`, `n_forerunners`, and the `last_id` of the latest predecessor (smallest id on a tie) with the
    time `elapsed` since it.
    """
    reach = Reach(radius_metres)
    # A single numeric sort key lets a hash aggregate pick the latest point without sorting the partial results.
    # Cells are spatial only, so the time is moved to `moment`, which the grid ignores.
    sort_key = F.col("id").cast("decimal(20, 0)") - F.col("t").cast(
        "decimal(15, 0)"
    ) * F.lit(Decimal(2**64))
    points = materialize(
        points.withColumns({"place": sort_key, "moment": F.col("t")}).withColumn(
            "t", F.lit(0)
        ),
        "points",
    )

    partial_results = [points.select("id", F.lit(0).alias("n"))]
    sparse_points = points
    dense_cells = materialize(
        find_dense_cells(points, reach, dense_threshold), "crowds"
    )
    if not dense_cells.isEmpty():
        flagged = materialize(with_crowd_id(points, reach, dense_cells), "points")
        sparse_points = flagged.filter(F.col("crowd_id").isNull())
        partial_results += _find_in_dense_cells(
            points, flagged.dropna(subset="crowd_id"), reach, lookback, dense_threshold
        )
    # Shifting predecessors forward by half the lookback makes the window symmetric, so time can be in the join key.
    half_window = lookback // 2 + 1
    earlier = sparse_points.withColumn("t", F.col("moment") + half_window)
    later = points.withColumn("t", F.col("moment"))
    partial_results.append(
        _find_predecessors_in_pairs(
            join_nearby_pairs(
                earlier, later, Reach(radius_metres, half_window), bucket_reaches=4
            ),
            lookback,
        )
    )
    return (
        union_all(partial_results)
        .groupBy("id")
        .agg(
            F.sum("n").alias("n_forerunners"),
            F.min_by("last_id", "place").alias("last_id"),
            F.min("elapsed").alias("elapsed"),
        )
    )


def _find_predecessors_in_pairs(pairs: DataFrame, lookback: int) -> DataFrame:
    """Return a partial result for each pair of close points in which `a` is a predecessor of `b`."""
    elapsed = F.col("b.moment") - F.col("a.moment")
    return pairs.filter(elapsed.between(1, lookback)).select(
        "b.id",
        F.lit(1).alias("n"),
        "a.place",
        F.col("a.id").alias("last_id"),
        elapsed.alias("elapsed"),
    )


def _find_in_dense_cells(
    points: DataFrame,
    dense_points: DataFrame,
    reach: Reach,
    lookback: int,
    dense_threshold: int,
) -> list[DataFrame]:
    """Find predecessors among `dense_points`. A candidate pairs a box `a` with a point `b` that may be in range."""
    box, point = extent("a"), ("b", "b")
    overlaps = reach.may_be_close(box, point)
    fully_covered = reach.all_close(box, point)
    candidates = join_nearby_pairs(
        materialize(build_bounding_boxes(dense_points, reach), "boxes"),
        points,
        reach.times(2),
        bucket_reaches=4,
    )
    query_columns = [f"b.{name}" for name in points.columns]
    partial_results = []
    for depth in range(MAX_DEPTH + 1):
        is_leaf = (F.col("a.size") <= dense_threshold) | (depth == MAX_DEPTH)
        outcome = (
            F.when(fully_covered, "whole").when(is_leaf, "compare").otherwise("halve")
        )
        classified = candidates.filter(overlaps).select(
            "a.cell", *query_columns, outcome.alias("outcome")
        )
        classified = materialize(classified, "meetings")
        covered, to_compare, to_split = (
            classified.filter(F.col("outcome") == v)
            for v in ("whole", "compare", "halve")
        )

        cell_points = dense_points.withColumn("cell", reach.cell(depth))
        partial_results.append(
            _find_in_covered_cells(
                covered.select("cell", "id", "moment"), cell_points, lookback
            )
        )
        pairs = to_compare.alias("b").join(cell_points.alias("a"), "cell")
        partial_results.append(
            _find_predecessors_in_pairs(pairs.filter(reach.close("a", "b")), lookback)
        )
        if to_split.isEmpty():
            break
        child_boxes = materialize(
            build_bounding_boxes(dense_points, reach, depth + 1), "boxes"
        )
        candidates = child_boxes.alias("a").join(
            to_split.withColumnRenamed("cell", "parent").alias("b"), "parent"
        )
    return partial_results


def _find_in_covered_cells(
    query_points: DataFrame, cell_points: DataFrame, lookback: int
) -> DataFrame:
    """Return a partial result for each query point (`id`, `moment`) and `cell` fully within its search radius."""
    timelines = (
        union_all(
            [
                cell_points.select("cell", "moment", "id", "place"),
                query_points.select("cell", "moment"),
            ]
        )
        .groupBy("cell", "moment")
        .agg(
            F.count("id").alias("n_now"),
            F.min("place").alias("place"),
            F.min("id").alias("last_id"),
        )
    )
    cell_window = Window.partitionBy("cell").orderBy("moment")
    preceding, expired = (
        cell_window.rangeBetween(Window.unboundedPreceding, -offset)
        for offset in (1, lookback + 1)
    )
    lookback_stats = timelines.select(
        "cell",
        "moment",
        (
            F.sum("n_now").over(preceding) - F.zeroifnull(F.sum("n_now").over(expired))
        ).alias("n"),
        F.min("place").over(preceding).alias("place"),
        F.min_by("last_id", "place").over(preceding).alias("last_id"),
        (F.col("moment") - F.min_by("moment", "place").over(preceding)).alias(
            "elapsed"
        ),
    )
    lookback_stats = materialize(lookback_stats.filter(F.col("n") > 0), "timelines")
    return query_points.join(lookback_stats, ["cell", "moment"]).drop("cell", "moment")
