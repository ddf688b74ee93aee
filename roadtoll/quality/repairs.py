"""Proposed corrections to accident locations. No table is modified; data providers can issue them as revisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.analyses.positions import OUTLIER_KM, with_distance_from_centre
from roadtoll.functions.geo import great_circle_metres, is_located
from roadtoll.operators.dedup import first_per_key
from roadtoll.plans.silver import clean_tables
from roadtoll.schemas import KEY
from roadtoll.sources.scratch import materialize
from roadtoll.sources.tables import read_table


def repair_coordinates(outliers: DataFrame, km: float) -> DataFrame:
    """Propose the first lat/lon swap or sign flip (`slip`) that puts each outlier within `km` of its centre."""
    lat, lon = F.col("lat"), F.col("lon")
    candidates = {
        "swapped": (lon, lat),
        "lat_sign": (-lat, lon),
        "lon_sign": (lat, -lon),
        "both_signs": (-lat, -lon),
    }

    def try_repair(error: str, new_lat: Column, new_lon: Column) -> Column:
        distance_m = great_circle_metres(
            new_lat, new_lon, F.col("centre_lat"), F.col("centre_lon")
        )
        repaired = F.struct(
            F.lit(error).alias("slip"),
            new_lat.alias("lat_repaired"),
            new_lon.alias("lon_repaired"),
        )
        return F.when(
            is_located(new_lat, new_lon) & (distance_m <= km * 1000), repaired
        )

    first_valid_repair = F.coalesce(
        *(try_repair(error, *coords) for error, coords in candidates.items())
    )
    return outliers.withColumn("repair", first_valid_repair).select(
        KEY, "dep", "lat", "lon", "repair.*"
    )


def impute_departments(accidents: DataFrame, departments: DataFrame) -> DataFrame:
    """Impute missing or unknown department codes as `dep_repaired`, recording the method in `evidence`.

    Uses the most frequent valid department among accidents in the same commune. An unknown code is often wrong as
    well as malformed, so its normalized form is only a fallback for when the commune has no match.
    """
    valid_codes = departments.select("dep")
    accidents = materialize(accidents, "accident-places")
    dep_counts = (
        accidents.filter(F.col("com") != "")
        .groupBy("com", "dep")
        .count()
        .join(valid_codes, "dep")
    )
    top_deps = first_per_key(dep_counts, ["com"], [F.desc("count"), F.col("dep")])
    commune_lookup = materialize(
        top_deps.select("com", F.col("dep").alias("voted")), "commune-departments"
    )

    cleaned_code = F.upper(F.trim("dep"))
    normalized_code = F.when(
        F.length(cleaned_code) == 1, F.lpad(cleaned_code, 2, "0")
    ).otherwise(cleaned_code)
    evidence = F.when(F.col("voted").isNotNull(), "commune").when(
        F.col("spelled").isNotNull(), "spelling"
    )
    return (
        accidents.join(valid_codes, "dep", "anti")
        .join(valid_codes.toDF("spelled"), normalized_code == F.col("spelled"), "left")
        .join(commune_lookup, "com", "left")
        .select(
            KEY,
            "dep",
            "com",
            F.coalesce("voted", "spelled").alias("dep_repaired"),
            evidence.alias("evidence"),
        )
    )


def coordinate_repairs(
    spark: SparkSession, data_dir: str, km: float = OUTLIER_KM
) -> DataFrame:
    """Propose corrected coordinates for `coordinate_outliers` caused by a lat/lon swap or sign error.

    Returns one row per outlier in a valid department, since an unknown code has no meaningful centre. The last
    three columns are null if no correction applies.
    """
    located = clean_tables(spark, data_dir).located_accidents("dep")
    accidents = with_distance_from_centre(
        located.join(read_table(spark, data_dir, "departments"), "dep", "semi")
    )
    return repair_coordinates(accidents.filter(F.col("distance_km") > km), km)


def department_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a department for accidents that regional figures omit because their code is missing or unknown.

    Returns one row per affected accident; see `impute_departments`.
    """
    accidents = clean_tables(spark, data_dir).accidents("dep", "com")
    return impute_departments(accidents, read_table(spark, data_dir, "departments"))
