"""Typical accident scenarios, found by k-means clustering on binary traits."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll import codes
from roadtoll.plans.cleaning import CleanTables
from roadtoll.plans.silver import clean_tables
from roadtoll.schemas import KEY
from roadtoll.session import map_concurrently
from roadtoll.sources.scratch import materialize

# Trait predicates by source table. An accident has a trait if any of its rows matches the predicate.
TRAITS = {
    "accidents": {
        "at night": "lum IN (3, 4, 5)",
        "in open country": "agg = 1",
        "at a junction": "inter BETWEEN 2 AND 9",
        "in bad weather": "atm BETWEEN 2 AND 6",
        "head-on": "col = 1",
        "hit from behind": "col IN (2, 4)",
        "hit from the side": "col = 3",
    },
    "roads": {
        "on a fast road": "catr IN (1, 2, 7)",
        "on a slippery surface": "surf BETWEEN 2 AND 8",
    },
    "vehicles": {
        "with a bicycle or scooter": f"catv IN {codes.BICYCLES_AND_SCOOTERS}",
        "with a motorcycle or moped": f"catv IN {codes.MOTORCYCLES_AND_MOPEDS}",
        "with a heavy vehicle": f"catv IN {codes.HEAVY_VEHICLES}",
    },
    "persons": {
        "with a pedestrian": f"catu = {codes.PEDESTRIAN}",
        "with serious casualties": f"grav IN {codes.SERIOUS}",
    },
}
TRAIT_NAMES = [name for traits in TRAITS.values() for name in traits]

_BASELINE_DESCRIPTION = "by day in a built-up area"
_PROFILE_PARTITIONS = 2
_N_INITIALISATIONS = 4


def build_accident_profiles(tables: CleanTables) -> DataFrame:
    """Return each accident's `profile`, a bitmask with one bit per entry in `TRAIT_NAMES`."""

    def encode_traits(table: str) -> Column:
        traits = TRAITS[table].items()
        return sum(
            F.when(F.expr(predicate), 1 << TRAIT_NAMES.index(name)).otherwise(0)
            for name, predicate in traits
        )

    profiles = tables.accidents("lum", "agg", "inter", "atm", "col").select(
        KEY, encode_traits("accidents").alias("own")
    )
    child_tables = {"roads": tables.roads("catr", "surf")} | {
        t: tables.with_copies(t) for t in ("vehicles", "persons")
    }
    for table, df in child_tables.items():
        profiles = profiles.join(
            df.groupBy(KEY).agg(F.bit_or(encode_traits(table)).alias(table)),
            KEY,
            "left",
        )
    return profiles.select(
        KEY, sum(map(F.zeroifnull, ["own", *child_tables])).alias("profile")
    )


def fit_scenarios(profiles: DataFrame, n_scenarios: int, seed: int) -> DataFrame:
    """Return each distinct profile with its scenario's number, description and size, and its distance to the centroid.

    K-means runs on the distinct profiles, weighted by accident count. There are at most 2 ** len(TRAIT_NAMES)
    regardless of data size. They are partitioned and sorted deterministically so that a seed is reproducible.
    """
    traits = [
        F.getbit("profile", F.lit(bit)).cast("double")
        for bit in range(len(TRAIT_NAMES))
    ]
    weighted_profiles = (
        materialize(profiles.groupBy("profile").count(), "profile-counts")
        .repartition(_PROFILE_PARTITIONS, "profile")
        .sortWithinPartitions("profile")
        .withColumn("features", array_to_vector(F.array(*traits)))
    )
    if weighted_profiles.isEmpty():
        clustered, centroids, sizes = (
            weighted_profiles.withColumn("prediction", F.lit(0)),
            [],
            [],
        )
    else:
        model = _fit_best_kmeans(weighted_profiles, n_scenarios, seed)
        clustered, centroids = model.transform(weighted_profiles), [
            c.tolist() for c in model.clusterCenters()
        ]
        sizes = clustered.groupBy("prediction").sum("count").collect()

    sorted_sizes = sorted(sizes, key=lambda row: (-row[1], row[0]))
    scenarios = profiles.sparkSession.createDataFrame(
        [
            (k, rank, _describe(centroids[k]), size, centroids[k])
            for rank, (k, size) in enumerate(sorted_sizes, start=1)
        ],
        "prediction int, scenario_no int, scenario string, scenario_size long, centre array<double>",
    )
    distance = F.sqrt(
        sum((trait - F.col("centre")[bit]) ** 2 for bit, trait in enumerate(traits))
    )
    return clustered.join(F.broadcast(scenarios), "prediction").select(
        "profile",
        "scenario_no",
        "scenario",
        "scenario_size",
        distance.alias("distance"),
    )


def _fit_best_kmeans(
    weighted_profiles: DataFrame, n_scenarios: int, seed: int
) -> KMeansModel:
    """Return the lowest-cost model from several initialisations, since k-means converges to a local optimum."""

    def fit(seed_offset: int) -> KMeansModel:
        return KMeans(k=n_scenarios, seed=seed + seed_offset, weightCol="count").fit(
            weighted_profiles
        )

    models = map_concurrently(
        weighted_profiles.sparkSession, fit, range(_N_INITIALISATIONS)
    )
    return min(models.values(), key=lambda model: model.summary.trainingCost)


def _describe(centroid: Sequence[float]) -> str:
    """Describe a scenario by the traits present in at least half of its accidents."""
    return (
        ", ".join(name for name, share in zip(TRAIT_NAMES, centroid) if share >= 0.5)
        or _BASELINE_DESCRIPTION
    )


def accident_typology(
    spark: SparkSession, data_dir: str, n_scenarios: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster accidents into recurring scenarios, each with a description, to help target prevention.

    Returns one row per accident with its scenario. Scenarios are numbered by descending size. `distance` is the
    distance to the scenario's centroid, so larger values indicate less typical accidents.
    """
    profiles = materialize(
        build_accident_profiles(clean_tables(spark, data_dir)), "profiles"
    )
    # Safe to broadcast: there are at most 2 ** len(TRAIT_NAMES) distinct profiles.
    return profiles.join(
        F.broadcast(fit_scenarios(profiles, n_scenarios, seed)), "profile"
    ).drop("profile")
