"""Exact grid-based density clustering (DBSCAN), following Gan and Tao, SIGMOD 2015.

All points in a dense cell are connected core points, so they collapse into one node without pairwise comparison.
Every other point is its own node, and any neighbourhood holds a bounded number of these sparse points. Clusters
are the connected components of the core nodes, a graph whose size is bounded by the area regardless of density.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.operators.components import connected_components
from roadtoll.operators.grid import (
    AXES,
    MAX_DEPTH,
    Reach,
    build_bounding_boxes,
    join_nearby_pairs,
    find_dense_cells,
    extent,
    with_crowd_id,
)
from roadtoll.operators.joins import union_all
from roadtoll.session import run_concurrently
from roadtoll.sources.scratch import materialize

# Maximum number of point pairs for a brute-force comparison of two bounding boxes.
MAX_COMPARISONS = 4096


def find_density_clusters(
    points: DataFrame,
    radius: Reach,
    min_neighbours: int,
    max_comparisons: int = MAX_COMPARISONS,
) -> DataFrame:
    """Return `id`, `is_core`, `cluster_id` and `cluster_size` for every point; the last two are null for noise.

    A core point has at least `min_neighbours` other points within `radius`. Density-connected core points form
    a cluster, identified by its minimum core point ID. A border point takes the lowest cluster ID among its
    neighbouring core points. With `min_neighbours=1`, clusters are the connected components of neighbouring points.
    """
    points = materialize(points, "points")
    dense_cells = materialize(
        find_dense_cells(points, radius, min_neighbours), "crowds"
    )
    points = materialize(with_crowd_id(points, radius, dense_cells), "points")
    points = points.withColumn("node", F.coalesce("crowd_id", "id"))
    neighbours, dense_edges = run_concurrently(
        points.sparkSession,
        lambda: _count_sparse_point_neighbours(points, radius),
        lambda: _find_connected_dense_cells(
            points.dropna(subset="crowd_id"), radius, max_comparisons
        ),
    )

    neighbour_counts = neighbours.groupBy("node").agg(F.sum("count").alias("count"))
    cores = (
        neighbour_counts.filter(F.col("count") >= min_neighbours)
        .select("node")
        .union(dense_cells.select("crowd_id"))
    )
    core_edges = neighbours.join(cores, "node", "semi").join(
        cores.toDF("other"), "other", "semi"
    )
    components = connected_components(
        dense_edges.union(core_edges.select("node", "other")).toDF("a", "b")
    )
    cores = cores.join(components.withColumnRenamed("vertex", "node"), "node", "left")
    cores = materialize(
        cores.select("node", F.coalesce("component", "node").alias("cluster_id")),
        "cores",
    )

    # A core point's only candidate is its own cluster, so one aggregation handles both core and border points.
    candidates = neighbours.join(
        cores.withColumnRenamed("node", "other"), "other"
    ).select("node", "cluster_id")
    members = (
        union_all([cores.withColumn("is_core", F.lit(True)), candidates])
        .groupBy("node")
        .agg(
            F.bool_or("is_core").alias("is_core"),
            F.min("cluster_id").alias("cluster_id"),
        )
    )
    labelled_points = points.join(materialize(members, "members"), "node", "left")
    clustered = labelled_points.dropna(subset="cluster_id")
    sizes = materialize(
        clustered.groupBy("cluster_id").agg(F.count("*").alias("cluster_size")),
        "cluster-sizes",
    )
    return union_all(
        [
            clustered.join(sizes, "cluster_id").select(
                "id", "is_core", "cluster_id", "cluster_size"
            ),
            labelled_points.filter(F.col("cluster_id").isNull()).select(
                "id", F.lit(False).alias("is_core")
            ),
        ]
    ).fillna({"is_core": False})


def _count_sparse_point_neighbours(points: DataFrame, radius: Reach) -> DataFrame:
    """For each `node` outside the dense cells, count the points within `radius` per `other` node."""
    pairs = join_nearby_pairs(points.filter(F.col("crowd_id").isNull()), points, radius)
    neighbours = pairs.filter(F.col("a.node") != F.col("b.node")).select(
        "a.node", F.col("b.node").alias("other")
    )
    return materialize(neighbours.groupBy("node", "other").count(), "neighbours")


def _find_connected_dense_cells(
    dense_points: DataFrame, radius: Reach, max_comparisons: int
) -> DataFrame:
    """Return the dense cell pairs (`crowd_a`, `crowd_b`) connected by a pair of points within `radius`.

    One representative point per bounding box is tested first; if the two are within `radius`, the cells are
    connected. Otherwise, boxes too far apart are pruned, small boxes are compared point by point, and the rest
    are split and tested again.
    """
    pair_keys = ["crowd_a", "crowd_b"]
    root_boxes = materialize(build_bounding_boxes(dense_points, radius), "boxes")
    # A representative is within one radius of every point in its box, so those of connected boxes are within three.
    pairs = join_nearby_pairs(
        root_boxes, root_boxes, radius.times(3), bucket_reaches=4
    ).filter(F.col("a.id") < F.col("b.id"))
    pairs = pairs.withColumns({"crowd_a": F.col("a.id"), "crowd_b": F.col("b.id")})

    may_be_close = radius.may_be_close(extent("a"), extent("b"))
    is_close = radius.close("a", "b")
    can_brute_force = F.col("a.spots") <= max_comparisons / F.col("b.spots")
    edges_by_depth = []
    for depth in range(MAX_DEPTH + 1):
        outcome = (
            F.when(is_close, "touch")
            .when(can_brute_force | (depth == MAX_DEPTH), "compare")
            .otherwise("halve")
        )
        cell_cols = (F.col(f"{side}.cell").alias(f"cell_{side}") for side in "ab")
        candidates = materialize(
            pairs.filter(may_be_close).select(
                *pair_keys, *cell_cols, outcome.alias("outcome")
            ),
            "box-pairs",
        )
        connected, to_compare, to_split = (
            candidates.filter(F.col("outcome") == v)
            for v in ("touch", "compare", "halve")
        )

        locations = (
            dense_points.select(*AXES).distinct().withColumn("cell", radius.cell(depth))
        )
        matches = _join_cell_contents(
            to_compare.join(connected, pair_keys, "anti"), locations, "cell"
        ).filter(is_close)
        edges_by_depth.append(
            materialize(
                connected.select(*pair_keys).union(
                    matches.select(*pair_keys).distinct()
                ),
                "touching",
            )
        )
        unresolved = to_split.join(edges_by_depth[-1], pair_keys, "anti")
        if unresolved.isEmpty():
            break
        unresolved_ids = unresolved.select(
            F.explode(F.array(*pair_keys)).alias("crowd_id")
        )
        child_boxes = build_bounding_boxes(
            dense_points.join(unresolved_ids, "crowd_id", "semi"), radius, depth + 1
        )
        pairs = _join_cell_contents(
            unresolved, materialize(child_boxes, "boxes"), "parent"
        )
    return union_all(edges_by_depth)


def _join_cell_contents(
    cell_pairs: DataFrame, contents: DataFrame, cell_col: str
) -> DataFrame:
    """Join `contents` to both cells of each pair on `cell_col`, aliased as `a` and `b`."""
    for side in "ab":
        cell_pairs = cell_pairs.join(
            contents.alias(side), F.col(f"cell_{side}") == F.col(f"{side}.{cell_col}")
        )
    return cell_pairs
