"""Confidence intervals for the department ranking, from an accident-level Poisson bootstrap."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.operators.ranking import rank_within
from roadtoll.plans.silver import clean_tables


def draw_poisson_samples(mean: Column, seed: Column, n_samples: int) -> Column:
    """Return an array of `n_samples` Poisson samples, seeded per row so that task retries are deterministic."""

    @F.arrow_udf("array<long>")
    def sample_poisson(means: pa.Array, seeds: pa.Array) -> pa.Array:
        rngs = (
            np.random.default_rng(row_seed % 2**64) for row_seed in seeds.to_pylist()
        )
        return pa.array(
            [rng.poisson(m, n_samples) for rng, m in zip(rngs, means.to_pylist())],
            pa.list_(pa.int64()),
        )

    return sample_poisson(mean, seed)


def bootstrap_ranks(
    accidents: DataFrame, group_col: str, replicates: int, confidence: float, seed: int
) -> DataFrame:
    """Return each group's death count and rank by deaths, with a central `confidence` interval for both.

    Each replicate gives every accident, with all its `n_killed`, a Poisson(1) weight. The m accidents in a group
    that share a death count have a total weight of Poisson(m), so one sample covers them all and the resampling
    cost does not grow with the data. `share_first` is the fraction of replicates in which the group ranks first.
    """
    histogram = accidents.groupBy(group_col, "n_killed").count()
    samples = draw_poisson_samples(
        F.col("count"), F.xxhash64(F.lit(seed), group_col, "n_killed"), replicates
    )
    ranked = (
        histogram.select(
            "*",
            F.posexplode(F.array_prepend(samples, F.col("count"))).alias(
                "replicate", "times"
            ),
        )
        .groupBy(group_col, "replicate")
        .agg(F.sum(F.col("n_killed") * F.col("times")).alias("killed"))
        .withColumn("rank", rank_within("killed", "replicate"))
    )
    is_observed = F.col("replicate") == 0
    tail_size = math.floor(replicates * (1 - confidence) / 2)

    def interval_bounds(name: str) -> list[Column]:
        values = F.sort_array(F.collect_list(F.when(~is_observed, F.col(name))))
        return [
            values[tail_size].alias(f"{name}_low"),
            values[replicates - 1 - tail_size].alias(f"{name}_high"),
        ]

    return ranked.groupBy(group_col).agg(
        F.max(F.when(is_observed, F.col("killed"))).alias("n_killed"),
        *interval_bounds("killed"),
        F.max(F.when(is_observed, F.col("rank"))).alias("rank_observed"),
        *interval_bounds("rank"),
        (F.count_if(~is_observed & (F.col("rank") == 1)) / replicates).alias(
            "share_first"
        ),
    )


def department_rank_uncertainty(
    spark: SparkSession,
    data_dir: str,
    replicates: int = 1000,
    confidence: float = 0.95,
    seed: int = 1,
) -> DataFrame:
    """Estimate the sampling uncertainty of each department's rank by deaths.

    Returns one row per department with its death count, its rank and a confidence interval for both.
    See `bootstrap_ranks`.
    """
    tables = clean_tables(spark, data_dir)
    accidents = tables.with_casualties(tables.accidents("dep"))
    return bootstrap_ranks(accidents, "dep", replicates, confidence, seed).orderBy(
        "rank_observed", "dep"
    )
