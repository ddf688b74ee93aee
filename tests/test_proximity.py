"""Tests for density clustering and predecessor counts against a brute-force reference, using grid edge cases."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadtoll.functions.geo import EARTH_RADIUS_METRES
from roadtoll.operators.density import find_density_clusters
from roadtoll.operators.forerunners import count_predecessors
from roadtoll.operators.grid import Reach, as_points
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.concurrent

DEGREES_PER_METRE = np.degrees(1 / EARTH_RADIUS_METRES)


@pytest.fixture(scope="module")
def places():
    """Return IDs, latitudes, longitudes and times for blobs, coincident points, a chain, the date line and a pole."""
    rng = np.random.default_rng(5)

    def make_blob(lat: float, lon: float, std_metres: float, size: int) -> np.ndarray:
        return np.array([lat, lon]) + rng.normal(
            0, std_metres * DEGREES_PER_METRE, (size, 2)
        )

    positions = np.concatenate(
        [
            make_blob(48.0, 2.0, 250, 300),
            make_blob(48.0, 2.0, 15, 150),
            make_blob(48.0 + 75 * DEGREES_PER_METRE, 2.0, 0, 60),
            *(
                make_blob(10.0 + step * 58 * DEGREES_PER_METRE, 0.0, 2, 20)
                for step in range(8)
            ),
            [(30.0 + step * 45 * DEGREES_PER_METRE, 5.0) for step in range(40)],
            make_blob(0.0, 180.0, 40, 40),
            np.column_stack(
                [
                    90 - rng.uniform(0, 90 * DEGREES_PER_METRE, 30),
                    rng.uniform(-180, 180, 30),
                ]
            ),
        ]
    )
    lat, lon = positions.T
    return (
        rng.permutation(len(lat)) - 9,
        lat,
        (lon + 180) % 360 - 180,
        rng.integers(-20, 20, len(lat)),
    )


@pytest.fixture(scope="module")
def metres_apart(places):
    lat = np.radians(places[1])
    lon = np.radians(places[2])
    hav_lat, hav_lon = (
        np.sin((angle[:, None] - angle) / 2) ** 2 for angle in (lat, lon)
    )
    return (
        2
        * EARTH_RADIUS_METRES
        * np.arcsin(np.sqrt(hav_lat + np.outer(np.cos(lat), np.cos(lat)) * hav_lon))
    )


def make_points(spark, places, time_col):
    rows = list(zip(*(column.tolist() for column in places)))
    return as_points(
        spark.createDataFrame(rows, "number long, lat double, lon double, at long"),
        "number",
        time_col,
    )


def expected_clusters(
    ids: np.ndarray, adjacency: np.ndarray, min_neighbours: int
) -> list[tuple]:
    is_core = adjacency.sum(axis=1) > min_neighbours
    noise_label = ids.max() + 1
    labels, prev_labels = np.where(is_core, ids, noise_label), None
    while not np.array_equal(labels, prev_labels):
        labels, prev_labels = (
            np.where(adjacency & is_core, labels, noise_label).min(axis=1),
            labels,
        )
    sizes = Counter(labels.tolist())
    return [
        (
            (point_id, core, None, None)
            if label == noise_label
            else (point_id, core, label, sizes[label])
        )
        for point_id, core, label in zip(
            ids.tolist(), is_core.tolist(), labels.tolist()
        )
    ]


@pytest.mark.parametrize("max_comparisons", [1, 4096])
def test_spatial_clusters_match_brute_force(
    spark, places, metres_apart, max_comparisons
):
    clusters = find_density_clusters(
        make_points(spark, places, F.lit(0)), Reach(50), 3, max_comparisons
    )
    assert_same_rows(
        clusters.collect(), expected_clusters(places[0], metres_apart <= 50, 3)
    )


def test_spatiotemporal_clusters_match_brute_force(spark, places, metres_apart):
    adjacency = (metres_apart <= 55) & (np.abs(places[3][:, None] - places[3]) <= 2)
    clusters = find_density_clusters(
        make_points(spark, places, F.col("at")), Reach(55, 2), 1, max_comparisons=4
    )
    assert_same_rows(clusters.collect(), expected_clusters(places[0], adjacency, 1))


@pytest.mark.parametrize("crowd", [12, 1000])
def test_predecessor_counts_match_brute_force(spark, places, metres_apart, crowd):
    ids, times = places[0], places[3]
    expected = []
    for point_id, time, distances in zip(ids.tolist(), times, metres_apart):
        mask = (distances <= 60) & (time - times >= 1) & (time - times <= 10)
        elapsed, last_id = min(
            zip((time - times)[mask].tolist(), ids[mask].tolist()), default=(None, None)
        )
        expected.append((point_id, int(mask.sum()), last_id, elapsed))
    assert_same_rows(
        count_predecessors(
            make_points(spark, places, F.col("at")), 60, 10, crowd
        ).collect(),
        expected,
    )


def test_handles_hotspot_too_dense_for_pairwise_comparison(spark):
    df = spark.range(200_000).withColumns(
        {"lat": F.lit(48.0), "lon": 2 + F.col("id") % 2 * 60 * DEGREES_PER_METRE}
    )
    clusters = find_density_clusters(as_points(df, "id", F.lit(0)), Reach(50), 3)
    assert clusters.groupBy(
        "is_core", "cluster_id", "cluster_size"
    ).count().collect() == [(True, 0, 200_000, 200_000)]

    predecessors = count_predecessors(
        as_points(df, "id", F.floor(F.col("id") / 100_000)), 100, 365
    )
    counts = predecessors.groupBy("n_forerunners", "last_id", "elapsed").count()
    assert_same_rows(
        counts.collect(), [(0, None, None, 100_000), (100_000, 0, 1, 100_000)]
    )
