"""Build connected components from candidate buckets without enumerating all pairs within a component."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.operators.components import connected_components
from roadtoll.operators.joins import broadcast_if_small
from roadtoll.sources.scratch import materialize

LINK_SCHEMA = "a long, b long"


def find_linked_components(
    members: DataFrame,
    link_pairs: Callable[[DataFrame], DataFrame],
    link_crowds: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each linked `id` with its `component`, identified by the component's minimum id.

    Two passes cover every link between ids that share a bucket in `members` (`bucket`, `id`), using few pairs:

    1. `link_pairs` receives each member paired with its bucket's minimum id (`id`, `other`) and returns the
       matching pairs. This connects a group of duplicates in linear time.
    2. Buckets that still span several components are grouped by their largest component, stored as `crowd`.
       `link_crowds` receives their members (`crowd`, `id`, `component`), compares those outside that component
       with the whole group, and returns the links between components (see `build_spanning_links`).
    """
    buckets = members.groupBy("bucket").agg(
        F.min("id").alias("other"), F.count("*").alias("size")
    )
    buckets = materialize(buckets.filter(F.col("size") > 1), "buckets")
    candidates = members.join(broadcast_if_small(buckets), "bucket").filter(
        F.col("id") != F.col("other")
    )
    candidates = materialize(candidates, "followers")
    links = link_pairs(
        materialize(candidates.select("id", "other").distinct(), "candidates")
    )
    components = connected_components(links.toDF("a", "b")).toDF("id", "component")

    bucket_groups = _group_large_buckets(
        candidates.filter(F.col("size") > 2).select("bucket", "id"), components
    )
    if bucket_groups.isEmpty():
        return components
    merged = connected_components(link_crowds(bucket_groups)).toDF(
        "component", "merged"
    )
    relabelled = components.join(merged, "component", "left").select(
        "id", F.coalesce("merged", "component")
    )
    return materialize(
        relabelled.union(merged).distinct().toDF("id", "component"), "components"
    )


def build_spanning_links(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Reduce the edges from `src` to `dst` to one `LINK_SCHEMA` row per vertex, preserving connectivity."""
    vertices, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, len(src))
    root = np.arange(len(vertices))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    return pa.table({"a": vertices, "b": vertices[root]})


def _group_large_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    members = members.join(broadcast_if_small(components), "id", "left")
    members = members.withColumn("component", F.coalesce("component", "id"))
    mixed_buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("crowd"),
            F.count("*").alias("n_components"),
        )
        .filter(F.col("n_components") > 1)
        .select("bucket", "crowd")
    )
    group_members = members.join(
        broadcast_if_small(materialize(mixed_buckets, "mixed-buckets")), "bucket"
    )
    return materialize(
        group_members.select("crowd", "id", "component").distinct(), "crowds"
    )
