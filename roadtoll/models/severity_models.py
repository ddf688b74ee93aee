"""Logistic regression models of injury severity, trained on earlier years and used to score the remaining rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll import codes
from roadtoll.functions.parsing import age_on
from roadtoll.operators.joins import union_all
from roadtoll.plans.cleaning import CleanTables
from roadtoll.plans.flat_tables import wide_persons
from roadtoll.plans.silver import clean_tables
from roadtoll.schemas import KEY
from roadtoll.sources.scratch import materialize, scratch_folder

SCORING_START_DATE = date(2022, 1, 1)

_FEATURES = [
    "catu",
    "sexe",
    "age_band",
    "secu1",
    "lum",
    "agg",
    "atm",
    "col",
    "catr",
    "vma",
]
_PROBABILITY_COLUMNS = {
    codes.UNINJURED: "p_unhurt",
    codes.KILLED: "p_killed",
    codes.HOSPITALISED: "p_hospitalised",
    codes.SLIGHTLY_INJURED: "p_light",
}

_N_HASHED_FEATURES = 1 << 12
_MAX_ITERATIONS = 25
_L2_PENALTY = 0.001


def fit_classifier(
    examples: DataFrame, features: Sequence[str], n_classes: int
) -> PipelineModel:
    """Fit a logistic regression of `label` (0 to `n_classes` - 1) on categorical features.

    Features are hashed, so nulls and unseen categories need no special handling. Identical examples are
    aggregated into one weighted row before fitting, so the features' cardinalities bound the training set size.
    """
    weighted = examples.groupBy("label", *features).agg(F.count("*").alias("weight"))
    # Add-one smoothing keeps a non-zero probability for classes missing from the examples.
    prior = (
        examples.sparkSession.range(n_classes, numPartitions=1)
        .toDF("label")
        .withColumn("weight", F.lit(1))
    )
    training = materialize(union_all([weighted, prior]), "training-set")
    hasher = FeatureHasher(
        inputCols=list(features),
        categoricalCols=list(features),
        outputCol="features",
        numFeatures=_N_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="weight", maxIter=_MAX_ITERATIONS, regParam=_L2_PENALTY
    )
    return PipelineModel([hasher, regression.fit(hasher.transform(training))])


def with_probabilities(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add `p`, the array of class probabilities."""
    return model.transform(df).select(
        *df.columns, vector_to_array(F.col("probability")).alias("p")
    )


def _with_age_band(persons: DataFrame) -> DataFrame:
    return persons.withColumn("age_band", F.floor(F.col("age") / 15))


def score_fatality(tables: CleanTables, scored_from: date, model_dir: str) -> DataFrame:
    """Train a fatality classifier on accidents before `scored_from`, save it, and score persons from that date on."""
    features = [*_FEATURES, "catv", "hit_obstacle"]
    persons = (
        _with_age_band(wide_persons(tables))
        .withColumns(
            {"hit_obstacle": F.col("obs") > 0, "killed": F.col("grav") == codes.KILLED}
        )
        .select(
            KEY,
            "id_usager",
            "killed",
            (F.col("date_accident") >= scored_from).alias("scored"),
            *features,
        )
    )
    persons = materialize(persons, "fatality-features")
    examples = persons.filter(~F.col("scored")).withColumn(
        "label", F.col("killed").cast("int")
    )
    fit_classifier(examples, features, n_classes=2).write().overwrite().save(model_dir)
    scored = with_probabilities(PipelineModel.load(model_dir), persons.filter("scored"))
    return scored.select(KEY, "id_usager", "killed", F.col("p")[1].alias("p_killed"))


def impute_severity(
    tables: CleanTables, raw_persons: DataFrame, scored_from: date
) -> DataFrame:
    """Predict severity probabilities where severity is unknown and, as a holdout, for all from `scored_from` on."""
    accidents = tables.accidents("date_accident", "lum", "agg", "atm", "col").dropna(
        subset="date_accident"
    )
    accident_features = accidents.join(tables.roads("catr", "vma"), KEY, "left")
    persons = raw_persons.dropna(subset=KEY).distinct()
    persons = persons.select(
        KEY, "id_usager", "grav", "catu", "sexe", "an_nais", "secu1"
    )
    valid_severity = F.when(F.col("grav").isin(*codes.SEVERITIES), F.col("grav"))
    is_training = valid_severity.isNotNull() & (F.col("date_accident") < scored_from)
    persons_with_age = tables.join_persons(persons, accident_features).withColumn(
        "age", age_on(F.col("date_accident"), F.col("an_nais"))
    )
    persons = _with_age_band(persons_with_age).select(
        KEY,
        "id_usager",
        valid_severity.alias("grav"),
        is_training.alias("learned"),
        *_FEATURES,
    )
    persons = materialize(persons, "severity-features")

    label = F.array_position(F.lit(list(_PROBABILITY_COLUMNS)), F.col("grav")) - 1
    model = fit_classifier(
        persons.filter("learned").withColumn("label", label),
        _FEATURES,
        len(_PROBABILITY_COLUMNS),
    )
    probabilities = (
        F.col("p")[i].alias(name)
        for i, name in enumerate(_PROBABILITY_COLUMNS.values())
    )
    return with_probabilities(model, persons.filter(~F.col("learned"))).select(
        KEY, "id_usager", "grav", *probabilities
    )


def fatality_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scored_from: date = SCORING_START_DATE,
) -> DataFrame:
    """Predict each person's probability of being killed, given the circumstances of their accident.

    The model is trained on accidents before `scored_from` and saved. Returns the persons from that date on, with
    the actual outcome and the predicted probability.
    """
    out_dir = out_dir or scratch_folder(spark, "models")
    return score_fatality(
        clean_tables(spark, data_dir), scored_from, f"{out_dir}/fatality_model"
    )


def severity_imputation(
    spark: SparkSession, data_dir: str, scored_from: date = SCORING_START_DATE
) -> DataFrame:
    """Impute a probability for each severity class, so that persons with no recorded severity need not be dropped.

    Persons from `scored_from` on are also scored and keep their `grav`, as a holdout for validating the imputation.
    """
    tables = clean_tables(spark, data_dir)
    return impute_severity(tables, tables.source("persons"), scored_from)
