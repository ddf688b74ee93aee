"""Tests for the generic DataFrame operators against simple reference implementations."""

import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadtoll.operators.components import connected_components
from roadtoll.operators.dedup import (
    min_row_per_key,
    repeat_rows,
    count_duplicate_key_versions,
)
from roadtoll.operators.joins import broadcast_if_small, null_safe_join, salted_join
from roadtoll.operators.quantiles import (
    discrete_quantiles,
    exact_medians,
    order_statistics,
)
from roadtoll.operators.ranking import with_count_rank, with_running_total
from roadtoll.operators.series import fill_gaps, trailing_sum
from roadtoll.operators.sketches import heavy_hitters
from roadtoll.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.inspection import (
    LARGE_DATA_SETTINGS,
    partition_sizes,
    explain_plan,
    settings,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame with many tied values, where hot key 0 has more than half of the rows."""
    rng = random.Random(1)
    rows = [
        (
            n,
            0 if rng.random() < 0.6 else rng.randrange(1, 40),
            int(rng.expovariate(0.5)),
        )
        for n in range(3000)
    ]
    return materialize(
        spark.createDataFrame(rows, "id long, key int, value long"), "skewed"
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("partitions", [1, 5])
def test_min_row_per_key_orders_nulls_last_and_strings_by_code_point(spark, partitions):
    rows = [
        (1, None, "a"),
        (1, 5, "b"),
        (1, 5, "B"),
        (1, 5, None),
        (2, 1, "\U0001f697"),
        (2, 1, "～"),
        (3, None, None),
    ]
    df = spark.createDataFrame(rows, "key int, code int, text string").repartition(
        partitions
    )
    assert_same_rows(
        min_row_per_key(df, ["key"]).collect(),
        [(1, 5, "B"), (2, 1, "～"), (3, None, None)],
    )
    assert_same_rows(
        min_row_per_key(df, ["key"], needed=["code"]).collect(),
        [(1, 5), (2, 1), (3, None)],
    )


@pytest.mark.concurrent
def test_counts_versions_of_duplicate_keys(spark):
    rows = [(1, "a"), (1, "a"), (1, None), (2, "a"), (None, "a"), (None, "a")]
    versions = count_duplicate_key_versions(
        spark.createDataFrame(rows, "key int, text string"), ["key"]
    )
    assert_same_rows(versions.collect(), [(1, "a", 2), (1, None, 1)])


@pytest.mark.concurrent
def test_repeat_rows_distributes_copies_evenly_across_partitions(spark):
    repeat_counts = {
        "none": 0,
        "one": 1,
        "few": 5,
        "a full chunk each": 40_000,
        "very many": 100_003,
    }
    copies = repeat_rows(
        spark.createDataFrame(list(repeat_counts.items()), "name string, n long"),
        "n",
        4,
    )
    assert dict(copies.groupBy("name").count().collect()) == +Counter(repeat_counts)
    sizes = partition_sizes(copies)
    assert len(sizes) == 4 and sizes[-1] - sizes[0] <= 3


@pytest.mark.concurrent
def test_null_safe_join_matches_null_keys(spark):
    left = spark.createDataFrame([(None, "a"), (1, "b")], "key int, x string")
    right = spark.createDataFrame([(None, "c"), (2, "d")], "key int, y string")
    joined = null_safe_join(left, right, ["key"], "full")
    assert_same_rows(
        joined.collect(), [(None, "a", "c"), (1, "b", None), (2, None, "d")]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join_and_distributes_hot_key(spark, skewed, how):
    small_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (1, "c"), (99, "d"), (None, "e")], "key int, label string"
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        joined = salted_join(skewed, small_df, ["key"], how)
        assert_same_rows(joined.collect(), skewed.join(small_df, "key", how).collect())
        sizes = partition_sizes(joined.filter("key = 0"))
    assert sizes[-1] < 0.7 * sum(sizes)


def test_salted_join_distributes_exact_duplicates(spark):
    duplicates = spark.range(12_000, numPartitions=12).select(
        F.least("id", F.lit(0)).alias("key")
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        sizes = partition_sizes(
            salted_join(duplicates, spark.range(5).toDF("key"), ["key"])
        )
    assert sum(sizes) == 12_000 and sizes[-1] < 0.7 * 12_000


def test_broadcast_if_small_respects_row_threshold(spark, skewed):
    small_df = spark.range(10).toDF("key")
    with settings(spark, LARGE_DATA_SETTINGS):
        assert "BroadcastHashJoin" in explain_plan(
            skewed.join(broadcast_if_small(small_df, 10), "key")
        )
        assert "Broadcast" not in explain_plan(
            skewed.join(broadcast_if_small(small_df, 9), "key")
        )


@pytest.mark.concurrent
@pytest.mark.parametrize("keys", [[], ["key"]])
def test_count_rank_matches_window_rank(skewed, keys):
    expected = skewed.select(
        "id", F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("value")))
    )
    assert_same_rows(
        with_count_rank(skewed, "rank", "value", keys).select("id", "rank").collect(),
        expected.collect(),
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_total_matches_window_sum_across_range_partitions(spark, skewed, keys):
    order = [F.desc("value"), "id"]
    expected = skewed.select(
        "id", F.sum("value").over(Window.partitionBy(*keys).orderBy(*order))
    )
    with settings(spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "7"}):
        totals = with_running_total(skewed, "total", F.col("value"), order, keys)
        assert_same_rows(totals.select("id", "total").collect(), expected.collect())


@pytest.mark.concurrent
def test_discrete_quantiles_interpolate_between_weighted_values(spark):
    rows = [
        ("a", 10, 3),
        ("a", 20, 1),
        ("a", 50, 2),
        ("a", None, 4),
        ("b", None, 2),
        ("c", 7, 1),
    ]
    df = spark.createDataFrame(rows, "key string, age int, n long")
    actual = discrete_quantiles(
        df, ["key"], "age", "n", {"low": 0.25, "middle": 0.5, "high": 0.75}
    )
    quartiles = np.quantile([10, 10, 10, 20, 50, 50], [0.25, 0.5, 0.75]).tolist()
    assert_same_rows(
        actual.collect(),
        [("a", 10, 6, *quartiles), ("b", 2, 0, *[None] * 3), ("c", 1, 1, *[7.0] * 3)],
    )


@pytest.mark.concurrent
def test_medians_are_exact_near_zero_and_with_ties(spark):
    rng = random.Random(2)
    choices = [-2.5, -1e-30, -0.0, 0.0, 1e-30, 0.5, 48.0, 48.00001, 48.00002]
    groups = {key: rng.choices(choices, k=key) for key in range(1, 60)}
    df = spark.createDataFrame(
        [(key, x) for key, values in groups.items() for x in values],
        "key int, x double",
    )
    medians = dict(exact_medians(df, ["key"], "x").collect())
    assert medians == {key: statistics.median(values) for key, values in groups.items()}


@pytest.mark.concurrent
def test_order_statistics_break_ties_by_later_columns(spark):
    rng = random.Random(3)
    points = [
        (rng.choice([-1.0, 2.0, 2.0001]), float(rng.randrange(9))) for _ in range(101)
    ]
    df = spark.createDataFrame(
        [("a", *point) for point in points], "key string, x double, y double"
    )
    actual = order_statistics(
        df, ["key"], ["x", "y"], lambda size: [F.lit(0), F.floor(size / 2), size - 1]
    )
    assert_same_rows(
        actual.collect(),
        [("a", i, *sorted(points)[rank]) for i, rank in enumerate([0, 50, 100])],
    )


@pytest.mark.concurrent
def test_fill_gaps_includes_keys_with_no_rows_in_range(spark):
    counts = spark.createDataFrame(
        [("a", 2, 5), ("a", 2, 1), ("a", 4, 2), (None, 9, 7)],
        "key string, at int, n long",
    )
    filled = fill_gaps(counts, ["key"], "at", 1, 5)
    rolling = filled.withColumn(
        "last_3", trailing_sum("n", 3, Window.partitionBy("key").orderBy("at"))
    )
    series = [
        ("a", 1, 0, 0),
        ("a", 2, 6, 6),
        ("a", 3, 0, 6),
        ("a", 4, 2, 8),
        ("a", 5, 0, 2),
    ]
    assert_same_rows(
        rolling.collect(), series + [(None, step, 0, 0) for step in range(1, 6)]
    )


@pytest.mark.concurrent
def test_heavy_hitters_stay_within_error_bounds_when_sketch_overflows(spark):
    position = F.col("id") % 1000
    value = (
        F.when(position < 333, -1)
        .when(position < 343, -2)
        .when(position < 348, -3)
        .otherwise(F.col("id"))
    )
    actual = {
        row.value: row
        for row in heavy_hitters(
            spark.range(200_000, numPartitions=9), value, 0.01
        ).collect()
    }
    assert set(actual) == {-1, -2}
    for key, count in {-1: 66_600, -2: 2000}.items():
        assert (
            count <= actual[key].approx_rows < count + 500
            and actual[key].n_total == 200_000
        )


@pytest.mark.concurrent
def test_connected_components_handles_long_chain_star_and_loops(spark):
    chain = random.Random(4).sample(range(-150, 150), 300)
    leaves = range(1000, 1200)
    edges = [
        *zip(chain, chain[1:]),
        *((2**63 - 1, leaf) for leaf in leaves),
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    components = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = (
        dict.fromkeys(chain, -150)
        | dict.fromkeys([*leaves, 2**63 - 1], 1000)
        | {500: 500, 501: 500}
    )
    assert_same_rows(components.collect(), list(expected.items()))
