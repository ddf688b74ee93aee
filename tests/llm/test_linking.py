"""Tests for the linking, pairing and sampling helpers shared by the pairwise operators."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadtoll.llm.linking import (
    LINK_SCHEMA,
    find_linked_components,
    build_spanning_links,
)
from roadtoll.llm.pairing import compare_in_tiles, compare_texts
from roadtoll.llm.rows import bounded_sample
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.concurrent


def test_finds_components_when_min_id_in_bucket_has_no_match(spark):
    def link_groups(groups_df):
        pairs_df = (
            groups_df.filter("component != crowd")
            .toDF("crowd", "other", "a")
            .join(groups_df, "crowd")
        )
        return pairs_df.filter(is_adjacent).selectExpr("a", "component AS b")

    is_adjacent = F.abs(F.col("id") - F.col("other")) == 1
    members = [(0, member_id) for member_id in (0, 10, 11, 12, 13, 30, 31, 50)] + [
        (1, 13),
        (1, 14),
    ]
    members = spark.createDataFrame(members, "bucket long, id long")
    result_df = find_linked_components(
        members, lambda pairs_df: pairs_df.filter(is_adjacent), link_groups
    )
    assert_same_rows(
        result_df.collect(),
        [(10, 10), (11, 10), (12, 10), (13, 10), (14, 10), (30, 30), (31, 30)],
    )


def test_large_duplicate_group_needs_linear_comparisons(spark):
    def link_pairs(pairs_df):
        assert pairs_df.count() == 19_999
        return pairs_df

    members_df = spark.range(20_000).select(
        F.explode(F.lit([1, 2, 3])).alias("bucket"), "id"
    )
    assert (
        find_linked_components(members_df, link_pairs, pytest.fail)
        .filter("component = 0")
        .count()
        == 20_000
    )


def test_dense_links_are_reduced_to_one_per_vertex():
    src, dst = np.nonzero(np.add.outer(np.arange(100), np.arange(100)) % 2 == 0)
    assert build_spanning_links(src, dst).to_pydict() == {
        "a": list(range(100)),
        "b": [0, 1] * 50,
    }


def test_tiles_are_bounded_and_compare_each_pair_once(spark):
    def cross_join(left, right):
        assert max(len(left), len(right)) < 60
        return pa.table(
            [side.ravel() for side in np.meshgrid(left["id"], right["id"])], ["a", "b"]
        )

    df = spark.range(330).withColumn("group", F.greatest(F.col("id") - 299, F.lit(0)))
    pairs = compare_in_tiles(
        df.filter("id % 2 = 0"), df, "group", cross_join, LINK_SCHEMA, rows_per_side=40
    ).collect()
    assert len(pairs) == len(set(pairs)) == 150 * 300 + 15


def test_block_size_is_bounded_when_all_pairs_share_one_text(spark):
    def get_block_size(pairs, ids, texts):
        assert texts.to_pylist() == list(map(str, ids)) and len(ids) == len(pairs) + 1
        return pa.table({"size": [len(pairs)]})

    texts_df = spark.range(2001).withColumn("text", F.col("id").cast("string"))
    pairs_df = spark.range(1, 2001).withColumn("other", F.lit(0).cast("long"))
    sizes = [
        row.size
        for row in compare_texts(
            pairs_df, texts_df, get_block_size, "size long"
        ).collect()
    ]
    assert sum(sizes) == 2000 and max(sizes) <= 256


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    a, b = (
        sorted(bounded_sample(spark.range(5000, numPartitions=n), "id", 100).collect())
        for n in (1, 7)
    )
    assert a == b and len(a) == 100


def test_pair_chunks_are_independent_of_block_boundaries(spark):
    pair_counts = {**{doc_id: 1 + doc_id % 7 for doc_id in range(400, 700)}, 555: 300}
    pairs = [
        (doc_id, other_id)
        for doc_id, count in pair_counts.items()
        for other_id in range(count)
    ]
    pairs = spark.createDataFrame(pairs, "id long, other long")
    texts_df = spark.range(700).selectExpr("id", "'a' text")

    def get_chunk_bounds(
        block: pa.Table, ids: list[int], block_texts: pa.Array
    ) -> pa.Table:
        return block.group_by("id").aggregate([("other", "min"), ("other", "max")])

    actual = compare_texts(
        pairs, texts_df, get_chunk_bounds, "id long, other_min long, other_max long"
    ).collect()
    unsplit_bounds = [
        (doc_id, 0, count - 1) for doc_id, count in pair_counts.items() if doc_id != 555
    ]
    assert sorted(map(tuple, actual)) == sorted(
        [*unsplit_bounds, (555, 0, 43), (555, 44, 171), (555, 172, 299)]
    )
