"""Casualty analyses by road user and vehicle category."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtoll import codes
from roadtoll.functions.measures import is_fatal, sum_columns, count_casualties
from roadtoll.functions.parsing import age_on
from roadtoll.operators.quantiles import discrete_quantiles
from roadtoll.plans.cleaning import CleanTables
from roadtoll.plans.flat_tables import VEHICLE_KEY, one_row_per_vehicle, wide_persons
from roadtoll.plans.silver import clean_tables
from roadtoll.schemas import KEY

# Maps each equipment label to its code and the vehicle categories it applies to.
_EQUIPMENT = {
    "belt in a car or van": (codes.BELT, codes.CARS_AND_VANS),
    "helmet on a motorcycle or moped": (codes.HELMET, codes.MOTORCYCLES_AND_MOPEDS),
    "helmet on a bicycle or scooter": (codes.HELMET, codes.BICYCLES_AND_SCOOTERS),
}
_Z_95_PERCENT = 1.96


def count_deaths_by_vehicle_category(tables: CleanTables) -> DataFrame:
    """Count accidents and deaths per vehicle category, splitting deaths into occupants, pedestrians hit and others."""
    is_pedestrian_death = (F.col("grav") == codes.KILLED) & (
        F.col("catu") == codes.PEDESTRIAN
    )
    vehicle_deaths = (
        tables.persons_counting([codes.KILLED], "id_vehicule", "catu")
        .groupBy(*VEHICLE_KEY)
        .agg(
            *count_casualties("n_killed"),
            F.count_if(is_pedestrian_death).alias("n_pedestrians"),
        )
    )
    # Derive other-party deaths as the accident total minus this category's deaths, which avoids a self-join.
    category_deaths = (
        vehicle_deaths.join(one_row_per_vehicle(tables, "catv"), VEHICLE_KEY, "left")
        .groupBy(KEY, "catv")
        .agg(*sum_columns("n_killed", "n_pedestrians"))
        .join(tables.accidents(KEY), KEY)
        .withColumn("n_in_accident", F.sum("n_killed").over(Window.partitionBy(KEY)))
    )
    return category_deaths.groupBy("catv").agg(
        F.count("*").alias("n_accidents"),
        (F.sum("n_killed") - F.sum("n_pedestrians")).alias("n_occupants_killed"),
        F.sum("n_pedestrians").alias("n_pedestrians_killed"),
        (F.sum("n_in_accident") - F.sum("n_killed")).alias("n_others_killed"),
    )


def summarise_two_vehicle_collisions(tables: CleanTables) -> DataFrame:
    """Count two-vehicle accidents and their casualties per unordered pair of vehicle categories."""
    category_pairs = (
        tables.vehicles("catv")
        .groupBy(KEY)
        .agg(
            F.min("catv").alias("catv_a"),
            F.max("catv").alias("catv_b"),
            ((F.count("*") == 2) & (F.count("catv") == 2)).alias("is_pair"),
        )
        .filter("is_pair")
    )
    collisions = tables.with_casualties(
        category_pairs.join(tables.accidents(KEY), KEY), codes.SERIOUS
    )
    return collisions.groupBy("catv_a", "catv_b").agg(
        F.count("*").alias("n_accidents"),
        F.count_if(is_fatal()).alias("n_fatal"),
        *sum_columns("n_killed", "n_hospitalised"),
    )


def compute_age_quartiles(tables: CleanTables) -> DataFrame:
    """Compute the person count, known-age count and exact age quartiles per role, sex and severity."""
    group_keys = ["catu", "sexe", "grav"]
    # Pre-aggregate so each accident has one row per group and birth year, however many persons it involves.
    cohorts = (
        tables.persons()
        .groupBy(KEY, *group_keys, "an_nais")
        .agg(F.count("*").alias("n_persons"))
    )
    cohorts_with_age = cohorts.join(tables.accidents("date_accident"), KEY).withColumn(
        "age", age_on(F.col("date_accident"), F.col("an_nais"))
    )
    quartiles = {"age_q1": 0.25, "age_median": 0.5, "age_q3": 0.75}
    age_profile = discrete_quantiles(
        cohorts_with_age, group_keys, "age", "n_persons", quartiles
    )
    return age_profile.withColumnsRenamed({"n_rows": "n_persons", "n_values": "n_aged"})


def compute_equipment_risk_ratios(
    persons: DataFrame, strata: Sequence[str]
) -> DataFrame:
    """Compute the risk ratio of death with versus without each equipment type, with a 95% confidence interval.

    Occupants are only compared within a stratum. The strata are pooled with the Mantel-Haenszel method, using
    the Greenland-Robins variance estimator.
    """
    is_equipped = F.col("secu1") != codes.NO_EQUIPMENT
    is_killed = F.col("grav") == codes.KILLED
    equipment = F.coalesce(
        *(
            F.when(
                F.col("catv").isin(*vehicle_categories)
                & F.col("secu1").isin(code, codes.NO_EQUIPMENT),
                name,
            )
            for name, (code, vehicle_categories) in _EQUIPMENT.items()
        )
    )
    conditions = {
        "n_with": is_equipped,
        "killed_with": is_equipped & is_killed,
        "n_without": ~is_equipped,
        "killed_without": ~is_equipped & is_killed,
    }
    stratum_counts = (
        persons.filter(F.col("catu").isin(*codes.OCCUPANTS) & equipment.isNotNull())
        .groupBy(equipment.alias("equipment"), *strata)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    n1, a, n0, b = (F.col(name).cast("double") for name in conditions)
    n = n1 + n0
    risk_with = F.sum(a * n0 / n)
    risk_without = F.sum(b * n1 / n)
    log_ratio_variance = F.try_divide(
        F.sum((n1 * n0 * (a + b) - a * b * n) / (n * n)), risk_with * risk_without
    )
    risk_ratio = F.try_divide(risk_with, risk_without)
    error_factor = F.exp(_Z_95_PERCENT * F.sqrt(log_ratio_variance))
    return stratum_counts.groupBy("equipment").agg(
        *sum_columns(*conditions),
        risk_ratio.alias("risk_ratio"),
        (risk_ratio / error_factor).alias("ratio_low"),
        (risk_ratio * error_factor).alias("ratio_high"),
    )


def safety_equipment_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much seat belts and helmets reduce the risk of death in comparable accidents.

    Returns one row per equipment type. Accidents are stratified by road type, area and collision type.
    """
    is_eligible = F.col("catu").isin(*codes.OCCUPANTS) & F.col("secu1").isin(
        codes.NO_EQUIPMENT, codes.BELT, codes.HELMET
    )
    return compute_equipment_risk_ratios(
        wide_persons(clean_tables(spark, data_dir), is_eligible), ["catr", "agg", "col"]
    )


def vehicle_category_toll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down deaths for each vehicle category into occupants, pedestrians and other parties.

    Returns one row per category. A death is counted once for each category involved in the accident.
    """
    return count_deaths_by_vehicle_category(clean_tables(spark, data_dir))


def collision_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count collisions between vehicle categories and the resulting casualties.

    Returns one row per unordered pair of categories. Only accidents with exactly two vehicles are included.
    """
    return summarise_two_vehicle_collisions(clean_tables(spark, data_dir))


def victim_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the age distribution of persons involved in accidents by role, sex and severity.

    The quartiles are exact and exclude missing or invalid ages.
    """
    return compute_age_quartiles(clean_tables(spark, data_dir))
