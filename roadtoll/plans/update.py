"""The update job: upsert new deliveries and revisions into the silver tables, then rebuild the reports."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.operators.joins import null_safe_join, union_all
from roadtoll.plans.batch import unpivot_report, unpivot_reports
from roadtoll.plans.bronze import read_bronze, restore_bronze
from roadtoll.plans.cleaning import clean
from roadtoll.plans.gold import REPORTS, build_shared_casualties, write_report
from roadtoll.plans.revisions import get_latest_revisions, revisable_table
from roadtoll.plans.silver import (
    clean_and_store,
    initialize_from_clean_tables,
    read_silver,
    silver_table,
)
from roadtoll.schemas import KEY, KINDS
from roadtoll.session import run_concurrently, map_concurrently
from roadtoll.sources.deliveries import DEFAULT_READ_OPTIONS, Delivery, Reading
from roadtoll.sources.scratch import scratch_folder, write_and_read_back
from roadtoll.sources.tables import read_records

log = logging.getLogger(__name__)


def find_delivery_errors(deliveries: Mapping[str, Delivery]) -> DataFrame:
    """Return each `delivery_id` and `kind` without rows, with its file's `fault`: "missing", "refused" or "empty"."""

    def get_file_status(kind: str, delivery: Delivery) -> DataFrame:
        row_flags = delivery.rows.select("delivery_id", F.lit(True).alias("has_rows"))
        header_checks = delivery.headers.select("delivery_id", "accepted")
        return union_all([header_checks, row_flags]).withColumn("kind", F.lit(kind))

    delivery_ids = union_all(
        delivery.headers.select("delivery_id") for delivery in deliveries.values()
    )
    expected_files = delivery_ids.withColumn("kind", F.explode(F.lit(list(KINDS))))
    error_type = (
        F.when(F.bool_or("accepted"), "empty")
        .when(F.count("accepted") > 0, "refused")
        .otherwise("missing")
    )
    return (
        union_all(
            [
                *(
                    get_file_status(kind, delivery)
                    for kind, delivery in deliveries.items()
                ),
                expected_files,
            ]
        )
        .groupBy("delivery_id", "kind")
        .agg(error_type.alias("fault"), F.count("has_rows").alias("n_rows"))
        .filter(F.col("n_rows") == 0)
        .drop("n_rows")
    )


def run_update(
    spark: SparkSession,
    bronze_dir: str,
    revisions: DataFrame,
    silver_dir: str,
    gold_dir: str,
    read_options: Reading = DEFAULT_READ_OPTIONS,
) -> DataFrame:
    """Upsert the complete deliveries in `bronze_dir`, then `revisions`, into silver, and rebuild the reports.

    A delivery is complete if it has rows for every kind; files outside any delivery directory count as one delivery.
    In each table, its clean rows replace all stored rows with the same accident ID, and a revision overrides both.
    The job is idempotent: rerunning it after an interrupted or completed run produces the same rows.

    Returns the `find_delivery_errors` result for skipped deliveries, also written to `silver_dir/audit/held_back`.
    """
    deliveries = read_bronze(
        spark, bronze_dir, f"{silver_dir}/audit/update_headers", reading=read_options
    )
    errors = write_and_read_back(
        find_delivery_errors(deliveries), f"{silver_dir}/audit/held_back"
    )
    if n_incomplete := errors.select("delivery_id").distinct().count():
        log.warning(
            "%d incomplete deliveries are held back; see %s/audit/held_back",
            n_incomplete,
            silver_dir,
        )

    def upsert_table(kind: str) -> None:
        complete_df = null_safe_join(
            deliveries[kind].rows, errors.select("delivery_id"), ["delivery_id"], "anti"
        )
        clean_df = clean(kind, complete_df.drop("delivery_id"))
        if kind != "accidents":
            silver_table(spark, silver_dir, kind).upsert(clean_df, [KEY])
            return
        latest_revisions = get_latest_revisions(revisions)
        unrevised = clean_df.join(latest_revisions, KEY, "anti").withColumn(
            "withdrawn", F.lit(False)
        )
        revisable_table(spark, silver_dir).upsert(
            union_all([unrevised, latest_revisions]), [KEY], F.col("withdrawn")
        )

    map_concurrently(spark, upsert_table, KINDS)
    casualties = build_shared_casualties(read_silver(spark, silver_dir))
    map_concurrently(
        spark, lambda name: write_report(name, casualties[name], gold_dir), REPORTS
    )
    return errors


def update_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the archived deliveries and the revisions into the silver tables, and republish the reports.

    Returns the six reports unpivoted as in `batch_run`, plus the row count of each silver table. The tables
    are initialized from the raw tables on the first run in `out_dir`.
    """
    lake_dir = out_dir or scratch_folder(spark, "lake")
    bronze_dir, silver_dir, gold_dir = (
        f"{lake_dir}/{layer}" for layer in ("bronze", "silver", "gold")
    )

    def run_initial_load() -> None:
        clean_and_store(spark, data_dir, silver_dir, *KINDS)

    run_concurrently(
        spark,
        lambda: restore_bronze(spark, data_dir, bronze_dir),
        lambda: initialize_from_clean_tables(
            spark, data_dir, silver_dir, run_initial_load
        ),
    )
    run_update(
        spark,
        bronze_dir,
        read_records(spark, data_dir, "accident_revisions"),
        silver_dir,
        gold_dir,
    )
    silver = read_silver(spark, silver_dir)
    row_counts = (
        unpivot_report(
            f"silver_{kind}", silver.table(kind).agg(F.count("*").alias("n_rows")), []
        )
        for kind in KINDS
    )
    return union_all([unpivot_reports(spark, gold_dir), *row_counts])
