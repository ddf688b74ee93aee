"""Zones for patrols or rescue bases, from per-department k-means fitted for all departments at once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.analyses.positions import OUTLIER_KM, with_distance_from_centre
from roadtoll.operators.quantiles import order_statistics
from roadtoll.plans.silver import clean_tables
from roadtoll.sources.scratch import materialize

_AXES = ("lat", "lon")


def fit_department_zones(
    positions: DataFrame, n_zones: int, iterations: int
) -> DataFrame:
    """Fit `n_zones` centroids per `dep` with Lloyd's algorithm and return them with their accident counts.

    Distances use unprojected `lat` and `lon` degrees. Centroids are initialised at evenly spaced ranks from west
    to east, so the result is reproducible. Each iteration scans the positions once, joins one row of centroids
    per department and uses partial aggregation, so a department's accidents are never gathered in one partition.
    """
    positions = materialize(positions.select("dep", *_AXES), "zone-positions")
    zones = range(n_zones)
    initial_points = order_statistics(
        positions,
        ["dep"],
        ["lon", "lat"],
        lambda size: [F.floor((2 * z + 1) * size / (2 * n_zones)) for z in zones],
    )
    centroids = initial_points.groupBy("dep").agg(
        *(
            F.max(F.when(F.col("pick") == z, F.col(axis))).alias(f"{axis}_{z}")
            for z in zones
            for axis in _AXES
        )
    )
    nearest_zone = _nearest_zone(zones)
    centroid_aggs = [column for zone in zones for column in _update_centroid(zone)]
    for _ in range(iterations):
        joined = positions.join(materialize(centroids, "zone-centres"), "dep")
        centroids = (
            joined.withColumn("zone", nearest_zone).groupBy("dep").agg(*centroid_aggs)
        )

    zone_structs = (
        F.struct(
            F.lit(zone + 1).alias("zone_no"),
            F.col(f"n_{zone}").alias("n_accidents"),
            *(F.col(f"{axis}_{zone}").alias(f"centre_{axis}") for axis in _AXES),
        )
        for zone in zones
    )
    return centroids.select("dep", F.inline(F.array(*zone_structs)))


def _nearest_zone(zones: range) -> Column:
    """Return the zone with the nearest centroid, breaking ties by lowest index."""
    offsets = [
        [F.col(axis) - F.col(f"{axis}_{zone}") for axis in _AXES] for zone in zones
    ]
    sq_distances = [d_lat * d_lat + d_lon * d_lon for d_lat, d_lon in offsets]
    min_sq_distance = F.least(*sq_distances) if len(zones) > 1 else sq_distances[0]
    return F.coalesce(
        *(
            F.when(sq_distance == min_sq_distance, zone)
            for zone, sq_distance in zip(zones, sq_distances)
        )
    )


def _update_centroid(zone: int) -> list[Column]:
    """Return aggregates for the zone's accident count and mean position. An empty zone keeps its previous centroid."""
    in_zone = F.col("zone") == zone
    centroid_cols = (
        F.coalesce(F.avg(F.when(in_zone, F.col(axis))), F.max(f"{axis}_{zone}")).alias(
            f"{axis}_{zone}"
        )
        for axis in _AXES
    )
    return [F.count_if(in_zone).alias(f"n_{zone}"), *centroid_cols]


def patrol_zones(
    spark: SparkSession, data_dir: str, n_zones: int = 3, iterations: int = 10
) -> DataFrame:
    """Cluster each department's accident locations to suggest where to station patrols or ambulances.

    Returns one row per department and zone with its centroid and accident count. Location outliers are dropped first.
    """
    accidents = with_distance_from_centre(
        clean_tables(spark, data_dir).located_accidents("dep")
    )
    return fit_department_zones(
        accidents.filter(F.col("distance_km") <= OUTLIER_KM), n_zones, iterations
    )
