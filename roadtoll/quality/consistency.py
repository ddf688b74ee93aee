"""Consistency checks: referential integrity, conflicting duplicates and row count reconciliation."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll import codes
from roadtoll.functions.measures import explode_cases, percent, sum_columns
from roadtoll.operators.dedup import count_row_versions, count_duplicate_key_versions
from roadtoll.operators.joins import union_all
from roadtoll.operators.sizing import run_with_bounded_tasks
from roadtoll.plans.cleaning import CleanTables, reject_reason, has_valid_values
from roadtoll.plans.silver import clean_tables
from roadtoll.schemas import KEY, KINDS
from roadtoll.session import map_concurrently
from roadtoll.sources.tables import read_records

_MEMBER_IDS = {"vehicles": "id_vehicule", "persons": "id_usager"}


def unmatched_rows(tables: CleanTables) -> DataFrame:
    """Count clean rows with no match in a related table, by finding and accident number.

    Uses a union and aggregation instead of pairwise joins, so each table is shuffled once for all seven
    findings and hot keys are partially aggregated before the shuffle.
    """

    def with_indicator(df: DataFrame, name: str) -> DataFrame:
        return df.withColumn(name, F.lit(1))

    vehicles_and_persons = union_all(
        [
            with_indicator(tables.vehicles("id_vehicule"), "vehicle"),
            with_indicator(tables.persons("id_vehicule"), "person"),
        ]
    )
    no_vehicle = F.col("vehicle").isNull() | F.col("id_vehicule").isNull()
    per_vehicle = (
        vehicles_and_persons.groupBy(KEY, "id_vehicule")
        .agg(*sum_columns("vehicle", "person"))
        .select(
            KEY,
            "vehicle",
            "person",
            F.when(no_vehicle, F.col("person")).alias("unseated"),
        )
    )
    per_accident = (
        union_all(
            [
                per_vehicle,
                with_indicator(tables.accidents(KEY), "accident"),
                with_indicator(tables.roads(KEY), "road"),
            ]
        )
        .groupBy(KEY)
        .agg(*sum_columns("accident", "road", "vehicle", "person", "unseated"))
    )
    findings = {"person_without_vehicle": F.col("unseated")}
    for child in ("road", "vehicle", "person"):
        findings[f"accident_without_{child}"] = F.when(
            F.col(child).isNull(), F.col("accident")
        )
        findings[f"{child}_without_accident"] = F.when(
            F.col("accident").isNull(), F.col(child)
        )
    cases = {
        name: {KEY: F.col(KEY), "n_rows": count} for name, count in findings.items()
    }
    return per_accident.select(explode_cases("finding", cases)).filter(
        F.col("n_rows").isNotNull()
    )


def conflicting_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with conflicting duplicates, along with their row count, version count and differing columns."""

    def has_conflict(name: str) -> Column:
        # Wrap in a struct so that min and max do not skip nulls.
        return F.min(F.struct(name)) != F.max(F.struct(name))

    diff_cols = (
        F.when(has_conflict(name), name) for name in df.columns if name not in keys
    )
    return (
        count_duplicate_key_versions(df, keys)
        .groupBy(*keys)
        .agg(
            *sum_columns("n_rows"),
            F.count("*").alias("n_versions"),
            F.concat_ws(",", *diff_cols).alias("differing"),
        )
        .filter(F.col("n_versions") > 1)
    )


def reconcile_person_rows(read_raw: Callable[[str], DataFrame]) -> DataFrame:
    """Count raw person rows by outcome: either reported, or the first reason for exclusion from the reports."""
    persons = read_raw("persons")
    occurrence_cases = {
        "first": {"fault": reject_reason("persons"), "n": F.lit(1)},
        "copies": {
            "fault": F.coalesce(reject_reason("persons"), F.lit("duplicate")),
            "n": F.col("n_rows") - 1,
        },
    }
    n_killed = F.when(F.col("grav") == codes.KILLED, F.col("n")).otherwise(0)
    per_accident = (
        count_row_versions(persons)
        .select(KEY, "grav", explode_cases("which", occurrence_cases))
        .filter(F.col("n") > 0)
        .groupBy(KEY, "fault")
        .agg(F.sum("n").alias("n_persons"), F.sum(n_killed).alias("n_killed"))
    )
    accidents = (
        read_raw("accidents")
        .groupBy(KEY)
        .agg(F.bool_or(has_valid_values("accidents")).alias("kept"))
    )
    roads = read_raw("roads").select(KEY, F.lit(True).alias("has_road")).distinct()
    match_status = (
        F.when(F.col("kept").isNull(), "accident_unknown")
        .when(~F.col("kept"), "accident_rejected")
        .when(F.col("has_road").isNull(), "reported_without_road")
        .otherwise("reported")
    )
    return (
        per_accident.join(accidents, KEY, "left")
        .join(roads, KEY, "left")
        .groupBy(F.coalesce("fault", match_status).alias("fate"))
        .agg(*sum_columns("n_persons", "n_killed"))
        .withColumn(
            "pct_persons", percent("n_persons", persons.agg(F.count("*")).scalar())
        )
    )


def person_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile person and death counts between the raw table and the reports.

    Returns one row per outcome (`fate`). Each raw person row is counted exactly once.
    """
    return reconcile_person_rows(partial(read_records, spark, data_dir))


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accident numbers with unmatched rows across the four clean tables, which joins would silently drop.

    Returns one row per accident number and `finding`, such as `person_without_accident`.
    """
    tables = clean_tables(spark, data_dir)
    n_rows = union_all(tables.source(kind).select(KEY) for kind in KINDS).count()
    return run_with_bounded_tasks(
        spark, n_rows, lambda session: unmatched_rows(clean_tables(session, data_dir))
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw records with conflicting versions for the data providers to resolve.

    Returns one row per accident, road, vehicle or person, with the conflicting column names in `differing`.
    """

    def find_conflicts(kind: str) -> DataFrame:
        id_column = _MEMBER_IDS.get(kind)
        conflicts = conflicting_records(
            read_records(spark, data_dir, kind),
            [KEY, id_column] if id_column else [KEY],
        )
        member_id = F.col(id_column) if id_column else F.lit(None).cast("string")
        return conflicts.select(
            F.lit(kind).alias("table_name"),
            KEY,
            member_id.alias("member_id"),
            "n_rows",
            "n_versions",
            "differing",
        )

    return union_all(map_concurrently(spark, find_conflicts, KINDS).values())
