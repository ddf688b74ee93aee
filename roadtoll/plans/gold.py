"""The gold layer: six stored reports, plus smaller reports computed on demand."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.functions.measures import sum_columns
from roadtoll.operators.joins import BROADCAST_ROW_LIMIT, is_broadcastable
from roadtoll.plans import reports
from roadtoll.plans.cleaning import CleanTables
from roadtoll.plans.silver import clean_tables
from roadtoll.schemas import KEY
from roadtoll.sources.scratch import materialize, scratch_folder, write_and_read_back

# The grouping sets that all stored reports are derived from.
_BY_PLACE = ("dep", "atm")
_BY_TIME = ("jour_semaine", "heure")
_BY_ROAD = ("has_road", "catr", "surf", "vma")


@dataclass(frozen=True)
class Report:
    """Definition of a stored report: the grouping of its input counts, its transformation and its sort order."""

    grouping: tuple[str, ...]
    compute: Callable[[DataFrame], DataFrame]
    order: Callable[[], list[Column | str]]


REPORTS = {
    "severity_by_weather": Report(
        _BY_PLACE, reports.by_weather, lambda: [F.desc("pct_tues"), "atm"]
    ),
    "road_type_profile": Report(
        _BY_ROAD, reports.by_road_type, lambda: [F.desc("nb_tues"), "catr"]
    ),
    "department_ranking": Report(
        _BY_PLACE, reports.ranked_departments, reports.deadliest_department_first
    ),
    "hour_profile": Report(_BY_TIME, reports.by_hour, lambda: ["heure"]),
    "weekday_profile": Report(_BY_TIME, reports.by_weekday, lambda: ["jour_semaine"]),
    "weekday_hour_cross": Report(
        _BY_TIME, reports.by_weekday_and_hour, lambda: ["jour_semaine", "heure"]
    ),
}


def _accident_casualties(tables: CleanTables, grouping: tuple[str, ...]) -> DataFrame:
    """Return per-accident casualty counts with only the columns needed for `grouping`."""
    if grouping == _BY_ROAD:
        return tables.accident_tolls().join(tables.roads("catr", "surf", "vma"), KEY)
    if grouping == _BY_TIME:
        return reports.with_weekday(tables.accident_tolls("date_accident", "heure"))
    return tables.accident_tolls(*grouping)


def build_shared_casualties(tables: CleanTables) -> dict[str, DataFrame]:
    """Aggregate the casualty counts for every stored report in a single pass over the clean tables."""
    groupings = [_BY_PLACE, _BY_TIME, _BY_ROAD]
    roads = tables.roads("catr", "surf", "vma").withColumn("has_road", F.lit(True))
    accidents = reports.with_weekday(
        tables.accident_tolls("dep", "atm", "date_accident", "heure")
    )
    grouping_index = F.coalesce(
        *(F.when(F.grouping(cols[0]) == 0, i) for i, cols in enumerate(groupings))
    )
    summary = (
        accidents.join(roads, KEY, "left")
        .groupingSets(groupings, *_BY_PLACE, *_BY_TIME, *_BY_ROAD)
        .agg(
            grouping_index.alias("grouping"),
            *sum_columns("n_persons", "n_killed", "n_hospitalised"),
        )
        .filter(F.col("has_road") | (F.col("grouping") != groupings.index(_BY_ROAD)))
    )
    summary = materialize(summary, "report-tolls")
    return {
        name: summary.filter(F.col("grouping") == groupings.index(report.grouping))
        for name, report in REPORTS.items()
    }


def write_report(name: str, casualties: DataFrame, gold_dir: str) -> DataFrame:
    """Overwrite a report table and read it back. Reports have only one row per code, so each is one sorted file."""
    report = REPORTS[name]
    report_df = (
        report.compute(casualties).repartition(1).sortWithinPartitions(*report.order())
    )
    return write_and_read_back(report_df, f"{gold_dir}/{name}").orderBy(*report.order())


def read_report(spark: SparkSession, gold_dir: str, name: str) -> DataFrame:
    """Read a stored report in its defined sort order."""
    return spark.read.parquet(f"{gold_dir}/{name}").orderBy(*REPORTS[name].order())


def _build_report(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str
) -> DataFrame:
    casualties = _accident_casualties(
        clean_tables(spark, data_dir), REPORTS[name].grouping
    )
    return write_report(name, casualties, out_dir or scratch_folder(spark, "gold"))


def severity_by_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the report of fatality rates by weather condition.

    One row per weather code with persons, deaths and the percentage killed, sorted by percentage descending.
    """
    return _build_report(spark, data_dir, out_dir, "severity_by_weather")


def road_type_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the report of deaths, mean speed limit and wet-road share by road type.

    One row per road type, sorted by deaths descending. Accidents are weighted by their person count;
    `road_profile_by_accident` counts each once.
    """
    return _build_report(spark, data_dir, out_dir, "road_type_profile")


def department_ranking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the report ranking departments by deaths.

    One row per department with its counts of persons, deaths and hospitalised, its rank, and the cumulative share
    of all deaths.
    """
    return _build_report(spark, data_dir, out_dir, "department_ranking")


def hour_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the report of persons involved and deaths by hour of day.

    One row per hour in ascending order, preceded by a row for accidents with an unknown time.
    """
    return _build_report(spark, data_dir, out_dir, "hour_profile")


def weekday_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the report of persons involved and deaths by day of the week.

    One row per day from Sunday (1) to Saturday (7), preceded by a row for accidents without a date.
    """
    return _build_report(spark, data_dir, out_dir, "weekday_profile")


def weekday_hour_cross(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the report of persons involved and deaths by weekday and hour, to help schedule road checks.

    Time slots without persons are omitted; `accident_slot_grid` includes them all.
    """
    return _build_report(spark, data_dir, out_dir, "weekday_hour_cross")


def department_road_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents by department and road type.

    Each accident with a matching road row counts once, whether or not it has persons.
    """
    tables = clean_tables(spark, data_dir)
    return reports.road_counts(tables.accidents("dep"), tables.roads("catr"))


def department_road_counts_broadcast(
    spark: SparkSession, data_dir: str, max_rows: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Compute `department_road_counts` with a broadcast join when the roads table is small enough.

    Roads has as many rows as accidents, so above `max_rows` this falls back to a regular join.
    """
    tables = clean_tables(spark, data_dir)
    roads = tables.roads("catr")
    if is_broadcastable(tables.source("roads"), max_rows):
        roads = F.broadcast(roads)
    return reports.road_counts(tables.accidents("dep"), roads)


def department_weather_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the person count and mean severity code by department and weather.

    Severity codes are not ordinal, so the mean indicates differences in coding rather than in risk.
    """
    casualties = clean_tables(spark, data_dir).accident_tolls("dep", "atm")
    return reports.mean_severity(casualties, "dep", "atm")


def top_departments(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top `limit` departments by deaths, ten by default.

    Ties are broken by department code. `pct_of_deaths` is relative to the national total.
    """
    return reports.deadliest_departments(
        clean_tables(spark, data_dir).accident_tolls("dep"), limit
    )
