"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `vertex` of the edges (`a`, `b`) with the minimum vertex of its `component`, ignoring self-loops.

    Each round maps a vertex to the minimum of itself and its neighbours under some ordering, applies one step of
    pointer jumping, and contracts the edges onto the resulting labels. Under a random ordering the graph shrinks
    by a constant factor on average, so even a long chain takes only logarithmically many rounds. The neighbours
    of a high-degree vertex are never collected. Each ordering is used for two rounds, enough to contract any star.
    """
    edges = _simplify_edges(edges)
    round_labels = []
    while not edges.isEmpty():
        min_neighbours = materialize(
            _find_min_neighbours(edges, order_no=len(round_labels) // 2), "steps"
        )
        labels = materialize(
            _relabel_components(min_neighbours, min_neighbours), "moves"
        )
        round_labels.append(labels)
        for endpoint in ("a", "b"):
            labelled_edges = edges.join(
                labels.withColumnRenamed("vertex", endpoint), endpoint
            )
            edges = labelled_edges.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        edges = _simplify_edges(edges)
    if not round_labels:
        return edges.toDF("vertex", "component")

    components = round_labels[-1]
    for labels in reversed(round_labels[:-1]):
        components = materialize(_relabel_components(labels, components), "components")
    if len(round_labels) <= 2:
        # The first two rounds use the natural ordering, so each label is already the minimum vertex.
        return components
    min_vertices = components.groupBy("component").agg(F.min("vertex").alias("least"))
    return materialize(
        _relabel_components(components, materialize(min_vertices, "component-names")),
        "components",
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    distinct_edges = non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
    return materialize(distinct_edges, "edges")


def _find_min_neighbours(edges: DataFrame, order_no: int) -> DataFrame:
    """Map each vertex to the minimum of itself and its neighbours.

    `order_no` 0 uses the natural vertex ordering; other values seed a pseudo-random hash ordering.
    """
    key_a, key_b = (
        F.xxhash64(F.lit(order_no), endpoint) if order_no else F.col(endpoint)
        for endpoint in "ab"
    )
    min_endpoint = F.when(key_a < key_b, F.col("a")).otherwise(F.col("b"))
    return (
        edges.withColumn("vertex", F.explode(F.array("a", "b")))
        .groupBy("vertex")
        .agg(F.min_by(min_endpoint, F.least(key_a, key_b)).alias("component"))
    )


def _relabel_components(components: DataFrame, label_mapping: DataFrame) -> DataFrame:
    joined = components.join(
        label_mapping.toDF("component", "new_name"), "component", "left"
    )
    return joined.select(
        "vertex", F.coalesce("new_name", "component").alias("component")
    )
