"""The silver layer: the four clean tables in Parquet, with row counts reconciled against the raw data."""

import logging
from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.functions.measures import percent, sum_columns
from roadtoll.operators.dedup import (
    count_row_versions,
    min_row_per_key,
    repeat_rows,
    count_duplicate_key_versions,
)
from roadtoll.operators.joins import union_all
from roadtoll.plans.cleaning import (
    ONE_ROW_PER_ACCIDENT,
    CleanTables,
    reject_reason,
    is_valid,
    with_casualty_counts,
)
from roadtoll.schemas import KEY, KINDS, SILVER
from roadtoll.session import map_concurrently, task_count
from roadtoll.sources.files import exists, list_files
from roadtoll.sources.parquet_table import ParquetTable
from roadtoll.sources.scratch import scratch_folder, write_and_read_back
from roadtoll.sources.stamps import (
    initialize_once,
    compute_fingerprint,
    is_built_from,
    read_fingerprint,
)
from roadtoll.sources.tables import read_records, table_path

log = logging.getLogger(__name__)


def silver_table(spark: SparkSession, silver_dir: str, kind: str) -> ParquetTable:
    """Return the silver table for `kind`. Accidents are partitioned by department, then by accident ID block."""
    partitioning = (
        {"partition_by": "dep", "blocks_of": KEY} if kind == "accidents" else {}
    )
    return ParquetTable(spark, f"{silver_dir}/{kind}", SILVER[kind], **partitioning)


def read_silver(spark: SparkSession, silver_dir: str) -> CleanTables:
    """Read the clean tables from a silver directory."""
    return CleanTables(
        cache(lambda kind: silver_table(spark, silver_dir, kind).read()),
        already_clean=True,
    )


def raw_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Compute the fingerprint of the raw table files in `data_dir`."""
    paths = (table_path(data_dir, kind) for kind in KINDS)
    return compute_fingerprint(
        list_files(spark, [path for path in paths if exists(spark, path)])
    )


def clean_tables(spark: SparkSession, data_dir: str) -> CleanTables:
    """Return the clean tables for `data_dir`, the input to every report and analysis.

    A directory without raw tables may be a silver directory or contain one named `silver`. If raw tables exist,
    `silver` is used only if it was built from their current files, regardless of later updates to it. Otherwise
    the raw tables are cleaned on demand, limited to what each query needs.
    """
    silver_dir = _find_usable_silver(spark, data_dir)
    return (
        read_silver(spark, silver_dir)
        if silver_dir
        else CleanTables.from_raw(spark, data_dir)
    )


def _find_usable_silver(spark: SparkSession, data_dir: str) -> str | None:
    silver_dir = f"{data_dir}/silver"
    if not any(exists(spark, table_path(data_dir, kind)) for kind in KINDS):
        return next(
            (
                path
                for path in (silver_dir, data_dir)
                if exists(spark, f"{path}/accidents")
            ),
            None,
        )
    if exists(spark, silver_dir):
        fingerprint = raw_fingerprint(spark, data_dir)
        if all(
            is_built_from(spark, f"{silver_dir}/{kind}", fingerprint) for kind in KINDS
        ):
            return silver_dir
        log.warning(
            "%s is unfinished or older than the raw tables, so it is not used",
            silver_dir,
        )
    return None


def initialize_from_clean_tables(
    spark: SparkSession,
    data_dir: str,
    target_dir: str,
    initializer: Callable[[], object],
    *parameters: object,
) -> None:
    """Call `initialize_once` for initial state derived from the clean tables of `data_dir` and `parameters`."""
    silver_dir = _find_usable_silver(spark, data_dir)
    fingerprint = (
        read_fingerprint(spark, f"{silver_dir}/accidents")
        if silver_dir
        else raw_fingerprint(spark, data_dir)
    )
    initialize_once(
        spark,
        target_dir,
        initializer,
        ", ".join(map(str, [fingerprint or silver_dir, *parameters])),
    )


def reconcile_row_counts(
    read_raw: Callable[[str], DataFrame], silver: CleanTables
) -> DataFrame:
    """Count each table's raw, stored and dropped rows, attributing dropped rows to the first applicable reason.

    The counts come from a scan of two raw columns and of the stored files. Metrics collected during the write
    would avoid that scan, but would double-count tasks retried after an executor is lost.
    """

    def reconcile_table(kind: str) -> DataFrame:
        tagged = union_all(
            [
                read_raw(kind).select(
                    reject_reason(kind).alias("fault"), F.lit(False).alias("stored")
                ),
                silver.source(kind).select(F.lit(True).alias("stored")),
            ]
        )
        return tagged.agg(
            F.lit(kind).alias("table_name"),
            F.count_if(~F.col("stored")).alias("n_raw"),
            F.count_if("stored").alias("n_kept"),
            F.count_if(F.col("fault") == "null_key").alias("n_null_key"),
            F.count_if(F.col("fault") != "null_key").alias("n_bad_value"),
        )

    n_dropped = F.col("n_raw") - F.col("n_kept")
    return union_all(map(reconcile_table, KINDS)).withColumns(
        {
            "n_duplicate": n_dropped - F.col("n_null_key") - F.col("n_bad_value"),
            "n_dropped": n_dropped,
            "pct_dropped": percent(n_dropped, "n_raw", 2),
        }
    )


def dropped_rows(kind: str, raw_df: DataFrame) -> DataFrame:
    """Return the full raw rows dropped by cleaning, one per dropped occurrence, each with its `reason`."""
    valid_df = raw_df.filter(is_valid(kind))
    if kind in ONE_ROW_PER_ACCIDENT:
        candidates = count_duplicate_key_versions(valid_df, [KEY])
        retained_offsets = min_row_per_key(candidates, [KEY]).withColumn(
            "n_rows", F.lit(-1)
        )
        drop_counts = (
            candidates.union(retained_offsets)
            .groupBy(*raw_df.columns)
            .agg(*sum_columns("n_rows"))
        )
    else:
        drop_counts = count_row_versions(valid_df).withColumn(
            "n_rows", F.col("n_rows") - 1
        )
    duplicates = repeat_rows(
        drop_counts, "n_rows", task_count(raw_df.sparkSession)
    ).withColumn("reason", F.lit("duplicate"))
    return (
        raw_df.filter(~is_valid(kind))
        .withColumn("reason", reject_reason(kind))
        .union(duplicates)
    )


def write_quarantine(
    spark: SparkSession, read_raw: Callable[[str], DataFrame], out_dir: str
) -> dict[str, DataFrame]:
    """Overwrite the quarantine table of dropped rows for each kind and return the stored tables."""
    return map_concurrently(
        spark,
        lambda kind: write_and_read_back(
            dropped_rows(kind, read_raw(kind)), f"{out_dir}/{kind}"
        ),
        KINDS,
    )


def accidents_of_department(
    accidents: DataFrame, tables: CleanTables, dep: str
) -> DataFrame:
    """Return a department's accidents with casualty counts, reading only its partition of the stored `accidents`.

    Persons are filtered to the department before deduplication and aggregation, with any skewed join keys salted.
    """
    dep_accidents = accidents.filter(F.col("dep") == dep).select(
        KEY, "dep", "com", "date_accident", "heure"
    )
    if tables.already_clean:
        persons = tables.join_persons(tables.persons("grav"), dep_accidents.select(KEY))
    else:
        persons = tables.join_persons(
            tables.with_copies("persons"), dep_accidents.select(KEY)
        ).distinct()
    return with_casualty_counts(
        dep_accidents, persons, keep_empty=True, counts=["n_persons", "n_killed"]
    )


def clean_and_store(
    spark: SparkSession, data_dir: str, out_dir: str | None, *kinds: str
) -> CleanTables:
    """Overwrite the silver tables for `kinds` in `out_dir`, or in a new scratch directory, and read them back."""
    silver_dir = out_dir or scratch_folder(spark, "silver")
    tables = CleanTables.from_raw(spark, data_dir)
    map_concurrently(
        spark,
        lambda kind: silver_table(spark, silver_dir, kind).overwrite(
            tables.table(kind)
        ),
        kinds,
    )
    return read_silver(spark, silver_dir)


def silver_accidents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the clean accidents, partitioned by department.

    Drops rows with a null accident ID or an out-of-range hour, then keeps the minimum row per ID. Adds
    `heure` and `date_accident` and parses the coordinates as numbers; unparseable values become null.
    """
    return clean_and_store(spark, data_dir, out_dir, "accidents").accidents()


def silver_roads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the clean roads, deduplicated to one unmodified row per accident ID.

    The minimum row per ID is kept, so joins with accidents never fan out.
    """
    return clean_and_store(spark, data_dir, out_dir, "roads").roads()


def silver_vehicles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the clean vehicles, dropping exact duplicates and rows with a null accident ID.

    Conflicting rows for the same vehicle are all kept; `duplicate_conflicts` lists them.
    """
    return clean_and_store(spark, data_dir, out_dir, "vehicles").vehicles()


def silver_persons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the clean persons, dropping exact duplicates and rows without an accident ID or a known severity.

    Each remaining row counts as one person in every report.
    """
    return clean_and_store(spark, data_dir, out_dir, "persons").persons()


def silver_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all four clean tables and reconcile their row counts against the raw tables.

    Returns one row per table. Each dropped row counts once, under the first applicable reason: null accident ID,
    invalid hour or severity, or duplicate.
    """
    silver = clean_and_store(spark, data_dir, out_dir, *KINDS)
    return reconcile_row_counts(partial(read_records, spark, data_dir), silver)


def rejected_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the rows dropped by cleaning so they can be inspected or returned to the provider.

    The full rows are written to `quarantine`, each with its `reason`. Returns their counts by table, reason and
    accident ID.
    """
    out_dir = out_dir or scratch_folder(spark, "rejected")
    quarantine = write_quarantine(
        spark, partial(read_records, spark, data_dir), f"{out_dir}/quarantine"
    )
    labelled = (
        df.select(F.lit(kind).alias("table_name"), "reason", KEY)
        for kind, df in quarantine.items()
    )
    return (
        union_all(labelled)
        .groupBy("table_name", "reason", KEY)
        .agg(F.count("*").alias("n_rows"))
    )


def department_extract(
    spark: SparkSession, data_dir: str, dep: str = "01"
) -> DataFrame:
    """Extract one department's accidents with person and death counts, for use by a local authority.

    Only that department's partition of the stored table is read. `dep` is a string, so "1" does not match "01".
    """
    tables = clean_tables(spark, data_dir)
    stored_accidents = (
        tables.accidents()
        if tables.already_clean
        else silver_accidents(spark, data_dir)
    )
    return accidents_of_department(stored_accidents, tables, dep)
