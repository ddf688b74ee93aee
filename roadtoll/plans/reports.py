"""The standard reports, as transformations of casualty counts.

The `tolls` input holds a report's grouping columns and the counts `n_persons`, `n_killed` and so on. The
counts are additive, so a row may be a single accident or a pre-aggregated group. Several reports name
their person count `nb_accidents`; the name is kept because downstream consumers depend on it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtoll import codes
from roadtoll.functions.measures import SEVERITY_COUNT_COLUMNS, percent, weighted_mean
from roadtoll.operators.ranking import rank_within, running_sum
from roadtoll.schemas import KEY


def with_weekday(df: DataFrame) -> DataFrame:
    """Add `jour_semaine`, from 1 for Sunday to 7 for Saturday."""
    return df.withColumn("jour_semaine", F.dayofweek("date_accident"))


def deadliest_department_first() -> list[Column]:
    return [F.desc("nb_tues"), F.asc_nulls_last("dep")]


def _casualty_sums(persons_alias: str) -> list[Column]:
    return [F.sum("n_persons").alias(persons_alias), F.sum("n_killed").alias("nb_tues")]


def _fatality_rate(tolls: DataFrame, group_col: str, persons_alias: str) -> DataFrame:
    totals = tolls.groupBy(group_col).agg(*_casualty_sums(persons_alias))
    return totals.withColumn("pct_tues", percent("nb_tues", persons_alias, 2))


def by_weather(tolls: DataFrame) -> DataFrame:
    """Aggregate persons, deaths and fatality rate by weather code."""
    return _fatality_rate(tolls, "atm", "nb_usagers")


def by_road_type(tolls: DataFrame) -> DataFrame:
    """Aggregate persons, mean speed limit, deaths and wet-road percentage by road type.

    Means are weighted by person count. Speed limits are used as recorded, and an unknown surface counts as dry.
    """
    n_persons = F.col("n_persons")
    n_on_wet_roads = F.sum(F.when(F.col("surf") == codes.WET, n_persons).otherwise(0))
    return tolls.groupBy("catr").agg(
        F.sum(n_persons).alias("nb_usagers"),
        F.round(weighted_mean(F.col("vma"), n_persons), 1).alias("vitesse_max_moy"),
        F.sum("n_killed").alias("nb_tues"),
        percent(n_on_wet_roads, F.sum(n_persons), 2).alias("pct_route_mouillee"),
    )


def ranked_departments(tolls: DataFrame) -> DataFrame:
    """Aggregate persons and casualties by department, with rank by deaths and cumulative share of all deaths.

    Ties share a rank; the cumulative share breaks ties by department code, so it is deterministic.
    """
    departments = tolls.groupBy("dep").agg(
        *_casualty_sums("nb_usagers"), F.sum("n_hospitalised").alias("nb_blesses_hosp")
    )
    # Unpartitioned windows are safe here: there is only one row per department code.
    cumulative_deaths = running_sum(
        "nb_tues", Window.orderBy(*deadliest_department_first())
    )
    total_deaths = F.sum("nb_tues").over(Window.partitionBy())
    return departments.withColumns(
        {
            "rang_tues": rank_within("nb_tues"),
            "pct_cumul_tues": percent(cumulative_deaths, total_deaths, 2),
        }
    )


def by_hour(tolls: DataFrame) -> DataFrame:
    """Aggregate persons, deaths and fatality rate by hour, ranked by person count; the null hour is ranked too."""
    return _fatality_rate(tolls, "heure", "nb_accidents").withColumn(
        "rang", rank_within("nb_accidents")
    )


def by_weekday(tolls: DataFrame) -> DataFrame:
    """Aggregate persons, deaths and fatality rate by day of the week."""
    return _fatality_rate(tolls, "jour_semaine", "nb_accidents")


def by_weekday_and_hour(tolls: DataFrame) -> DataFrame:
    """Aggregate persons and deaths by weekday and hour, omitting empty time slots."""
    return tolls.groupBy("jour_semaine", "heure").agg(*_casualty_sums("nb_accidents"))


def road_counts(accidents: DataFrame, roads: DataFrame) -> DataFrame:
    """Count accidents by department and road type, including accidents without persons."""
    return accidents.join(roads, KEY).groupBy("dep", "catr").count()


def mean_severity(tolls: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the person count (`nb`) and arithmetic mean severity code (`grav_moy`) per group."""
    severity_sum = sum(
        code * F.sum(count_col) for code, count_col in SEVERITY_COUNT_COLUMNS.items()
    )
    return tolls.groupBy(*group_cols).agg(
        F.sum("n_persons").alias("nb"),
        (severity_sum / F.sum("n_persons")).alias("grav_moy"),
    )


def deadliest_departments(tolls: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` departments by deaths, each with its row number and share of all deaths."""
    departments = tolls.groupBy("dep").agg(*_casualty_sums("nb_usagers"))
    ranked = departments.select(
        F.row_number()
        .over(Window.orderBy(*deadliest_department_first()))
        .alias("row_no"),
        "*",
        percent("nb_tues", F.sum("nb_tues").over(Window.partitionBy())).alias(
            "pct_of_deaths"
        ),
    )
    return ranked.orderBy("row_no").limit(limit)
