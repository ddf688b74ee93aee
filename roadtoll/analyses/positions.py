"""Geospatial accident analyses. Accidents without valid coordinates are excluded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.functions.geo import great_circle_metres
from roadtoll.functions.measures import sum_columns
from roadtoll.functions.parsing import minute_of_day
from roadtoll.operators.density import find_density_clusters
from roadtoll.operators.forerunners import count_predecessors
from roadtoll.operators.grid import Reach, as_points
from roadtoll.operators.quantiles import exact_medians
from roadtoll.plans.silver import clean_tables
from roadtoll.schemas import KEY
from roadtoll.sources.scratch import materialize

OUTLIER_KM = 150.0

_MINUTES_PER_DAY = 24 * 60


def with_distance_from_centre(accidents: DataFrame) -> DataFrame:
    """Add each accident's department centre and `distance_km` to it, dropping rows with a null department.

    The centre is the exact median of each coordinate, which is robust to outliers.
    """
    accidents = materialize(accidents.dropna(subset="dep"), "positions")
    coordinates = accidents.unpivot("dep", ["lat", "lon"], "axis", "degrees")
    medians = exact_medians(coordinates, ["dep", "axis"], "degrees")
    centres = medians.groupBy("dep").agg(
        *(
            F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(
                f"centre_{axis}"
            )
            for axis in ("lat", "lon")
        )
    )
    metres = great_circle_metres(
        *map(F.col, ("lat", "lon", "centre_lat", "centre_lon"))
    )
    return accidents.join(materialize(centres, "centres"), "dep").withColumn(
        "distance_km", metres / 1000
    )


def build_density_grid(casualties: DataFrame, cells_per_degree: int) -> DataFrame:
    """Count accidents and deaths per non-empty grid cell, with a 3x3 accident total and a local maximum flag.

    Each cell's count is exploded to its neighbours, so the neighbourhood needs one aggregation and no self-join.
    """

    def get_cell_index(column: str) -> Column:
        return F.floor(F.col(column) * cells_per_degree).cast("int")

    cells = casualties.groupBy(
        get_cell_index("lat").alias("y"), get_cell_index("lon").alias("x")
    ).agg(F.count("*").alias("n"), *sum_columns("n_killed"))
    offsets = F.lit([-1, 0, 1])
    is_centre = (F.col("dy") == 0) & (F.col("dx") == 0)
    return (
        cells.withColumn("dy", F.explode(offsets))
        .withColumn("dx", F.explode(offsets))
        .groupBy(
            (F.col("y") + F.col("dy")).alias("cell_y"),
            (F.col("x") + F.col("dx")).alias("cell_x"),
        )
        .agg(
            F.max(F.when(is_centre, F.col("n"))).alias("n_accidents"),
            F.max(F.when(is_centre, F.col("n_killed"))).alias("n_killed"),
            F.sum("n").alias("n_around"),
            F.max(F.when(is_centre, 0).otherwise(F.col("n"))).alias(
                "busiest_neighbour"
            ),
        )
        .filter(F.col("n_accidents").isNotNull())
        .withColumn("is_peak", F.col("n_accidents") > F.col("busiest_neighbour"))
        .drop("busiest_neighbour")
    )


def count_prior_accidents_nearby(
    accidents: DataFrame, metres: float, days: int
) -> DataFrame:
    """For each dated accident, count accidents within `metres` in the preceding `days` days and find the latest."""
    points = as_points(accidents, KEY, F.unix_date("date_accident"))
    return count_predecessors(points, metres, days).select(
        F.col("id").alias(KEY),
        "n_forerunners",
        F.col("last_id").alias("last_forerunner"),
        F.col("elapsed").cast("int").alias("days_since"),
    )


def cluster_black_spots(
    accidents: DataFrame, metres: float, min_neighbours: int
) -> DataFrame:
    """Assign each accident to a density-based cluster, ignoring dates. Noise points get a null cluster."""
    clusters = find_density_clusters(
        as_points(accidents, KEY, F.lit(0)), Reach(metres), min_neighbours
    )
    return clusters.withColumnRenamed("id", KEY)


def group_duplicate_accidents(
    accidents: DataFrame, metres: float, minutes: int
) -> DataFrame:
    """Group accidents that are close in space and time into connected components, dropping singletons."""
    epoch_minute = F.unix_date("date_accident").cast(
        "long"
    ) * _MINUTES_PER_DAY + minute_of_day(F.col("hrmn"))
    groups = find_density_clusters(
        as_points(accidents, KEY, epoch_minute),
        Reach(metres, minutes),
        min_neighbours=1,
    )
    return groups.filter("is_core").drop("is_core").toDF(KEY, "group_id", "group_size")


def coordinate_outliers(
    spark: SparkSession, data_dir: str, km: float = OUTLIER_KM
) -> DataFrame:
    """Return accidents with implausible coordinates, more than `km` from their department's centre.

    The usual causes are swapped coordinates, a wrong sign or a wrong department; see `coordinate_repairs`.
    """
    accidents = with_distance_from_centre(
        clean_tables(spark, data_dir).located_accidents("dep")
    )
    return accidents.filter(F.col("distance_km") > km).select(
        KEY, "dep", "centre_lat", "centre_lon", "distance_km"
    )


def grid_density(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 100
) -> DataFrame:
    """Build a density grid of accidents and deaths, with cells about a kilometre wide by default.

    Returns one row per non-empty cell, with the accident total of its 3x3 neighbourhood and a local maximum flag.
    """
    tables = clean_tables(spark, data_dir)
    return build_density_grid(
        tables.with_casualties(tables.located_accidents()), cells_per_degree
    )


def repeat_site_accidents(
    spark: SparkSession, data_dir: str, metres: float = 100.0, days: int = 365
) -> DataFrame:
    """Report prior accidents near each accident's location, with a one-year lookback by default.

    Returns one row per dated accident, with the count of prior accidents within `metres` and `days` and the latest one.
    """
    accidents = clean_tables(spark, data_dir).located_accidents("date_accident")
    return count_prior_accidents_nearby(accidents, metres, days)


def hotspot_clusters(
    spark: SparkSession, data_dir: str, metres: float = 50.0, min_neighbours: int = 3
) -> DataFrame:
    """Detect black spots of any shape (junctions, bends, long segments) by clustering on coordinates alone.

    Returns one row per accident with its cluster, if any. As in DBSCAN, an accident with at least `min_neighbours`
    others within `metres` is a core point, and clusters expand through connected core points.
    """
    return cluster_black_spots(
        clean_tables(spark, data_dir).located_accidents(), metres, min_neighbours
    )


def double_report_groups(
    spark: SparkSession, data_dir: str, metres: float = 100.0, minutes: int = 10
) -> DataFrame:
    """Find likely duplicates: records with different accident ids that are close in space and time.

    Returns one row per record within `metres` and `minutes` of another, with its connected component as the group.
    """
    accidents = clean_tables(spark, data_dir).located_accidents("date_accident", "hrmn")
    return group_duplicate_accidents(accidents, metres, minutes)
