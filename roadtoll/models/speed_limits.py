"""Imputation of missing or invalid speed limits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.operators.quantiles import discrete_quantiles
from roadtoll.plans.silver import clean_tables
from roadtoll.schemas import KEY
from roadtoll.sources.scratch import materialize

SCORING_START_DATE = date(2022, 1, 1)
VALID_LIMIT_RANGE = (10, 130)

# Road feature groupings from most to least specific, and the default limit if none of them matches.
_FEATURES = ("catr", "agg", "nbv")
_FALLBACK_LEVELS = (("catr", "agg", "nbv"), ("catr", "agg"), ("catr",), ("agg",), ())
_URBAN_SPEED_LIMIT = 50.0
_MIN_EXAMPLES = 20


def predict_speed_limits(roads: DataFrame, scored_from: date) -> DataFrame:
    """Train on road rows with a valid limit before `scored_from`, and predict `vma` for all other rows.

    The prediction is the median limit of the most specific matching feature group with enough examples.
    The median is used because it minimises the absolute error.
    """
    valid_limit = F.when(F.col("vma").between(*VALID_LIMIT_RANGE), F.col("vma"))
    is_training = F.coalesce(
        valid_limit.isNotNull() & (F.col("date_accident") < scored_from), F.lit(False)
    )
    roads = materialize(
        roads.select(
            KEY,
            *_FEATURES,
            valid_limit.alias("vma_known"),
            is_training.alias("learned"),
        ),
        "roads",
    )

    histograms = (
        roads.filter("learned")
        .groupBy(*_FEATURES, "vma_known")
        .count()
        .select(
            "*",
            F.posexplode(F.lit([list(keys) for keys in _FALLBACK_LEVELS])).alias(
                "level", "used"
            ),
        )
        .withColumns(
            {
                name: F.when(F.array_contains("used", name), F.col(name))
                for name in _FEATURES
            }
        )
    )
    medians = discrete_quantiles(
        histograms, ["level", *_FEATURES], "vma_known", "count", {"median": 0.5}
    )
    medians = materialize(
        medians.filter(F.col("n_values") >= _MIN_EXAMPLES), "median-limits"
    )

    scored = roads.filter(~F.col("learned"))
    for level, keys in enumerate(_FALLBACK_LEVELS):
        lookup = medians.filter(F.col("level") == level).select(
            *keys, F.col("median").alias(f"median_{level}")
        )
        if keys:
            scored = scored.join(lookup, list(keys), "left")
        else:
            scored = scored.withColumn(f"median_{level}", lookup.scalar())
    prediction = F.coalesce(
        *(f"median_{level}" for level in range(len(_FALLBACK_LEVELS))),
        F.lit(_URBAN_SPEED_LIMIT),
    )
    return scored.select(KEY, "vma_known", prediction.alias("vma_predicted"))


def speed_limit_imputation(
    spark: SparkSession, data_dir: str, scored_from: date = SCORING_START_DATE
) -> DataFrame:
    """Impute the speed limit of roads whose recorded limit is missing or out of range.

    Roads from `scored_from` on are also scored and keep `vma_known`, as a holdout for validating the imputation.
    """
    tables = clean_tables(spark, data_dir)
    roads = tables.accidents("date_accident", "agg").join(
        tables.roads("catr", "nbv", "vma"), KEY
    )
    return predict_speed_limits(roads, scored_from)
