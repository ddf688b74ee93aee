"""The resumable end-to-end batch job: raw records to four silver tables to six gold reports."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.operators.joins import union_all
from roadtoll.plans.bronze import read_bronze, restore_bronze
from roadtoll.plans.cleaning import CleanTables
from roadtoll.plans.gold import (
    REPORTS,
    read_report,
    build_shared_casualties,
    write_report,
)
from roadtoll.plans.silver import (
    reconcile_row_counts,
    raw_fingerprint,
    read_silver,
    silver_table,
    write_quarantine,
)
from roadtoll.schemas import KINDS
from roadtoll.session import run_concurrently, map_concurrently
from roadtoll.sources.deliveries import (
    DEFAULT_READ_OPTIONS,
    FILE_METADATA_COLUMNS,
    Reading,
)
from roadtoll.sources.scratch import scratch_folder, write_and_read_back
from roadtoll.sources.stamps import compute_fingerprint, is_built_from, stamping

log = logging.getLogger(__name__)

_REPORT_KEYS = ("atm", "catr", "dep", "jour_semaine", "heure")


class RefusedFilesError(ValueError):
    """Raised in strict mode when delivered files have an invalid header."""


@dataclass(frozen=True)
class BatchJob:
    """Writes `tables` to the silver layer and builds the gold layer from the stored tables.

    Once a table's write is committed, it is marked with the input `fingerprint`. With `resume`, tables with a
    matching fingerprint are skipped. Partially written tables have no fingerprint, and tables built from other
    input have a different one, so both are rewritten.
    """

    spark: SparkSession
    tables: CleanTables
    fingerprint: str
    silver_dir: str
    gold_dir: str | None
    resume: bool = False

    @classmethod
    def on_raw_tables(
        cls, spark: SparkSession, data_dir: str, out_dir: str
    ) -> "BatchJob":
        """Create a resumable job from the raw tables in `data_dir` to `out_dir/silver` and `out_dir/gold`."""
        tables = CleanTables.from_raw(spark, data_dir)
        fingerprint = raw_fingerprint(spark, data_dir)
        return cls(
            spark,
            tables,
            fingerprint,
            f"{out_dir}/silver",
            f"{out_dir}/gold",
            resume=True,
        )

    def run(self) -> None:
        self.build_silver()
        self.build_gold()

    def build_silver(self, kinds: Sequence[str] = KINDS) -> None:
        """Write the cleaned tables of the given kinds concurrently."""

        def write(kind: str) -> None:
            with stamping(self.spark, f"{self.silver_dir}/{kind}", self.fingerprint):
                silver_table(self.spark, self.silver_dir, kind).overwrite(
                    self.tables.table(kind)
                )

        map_concurrently(self.spark, write, self._still_to_do(self.silver_dir, kinds))

    def build_gold(self, names: Sequence[str] = tuple(REPORTS)) -> None:
        """Write the named reports from a single pass over the stored silver tables."""
        pending = self._still_to_do(self.gold_dir, names) if self.gold_dir else []
        if not pending:
            return
        casualties = build_shared_casualties(read_silver(self.spark, self.silver_dir))

        def write(name: str) -> None:
            with stamping(self.spark, f"{self.gold_dir}/{name}", self.fingerprint):
                write_report(name, casualties[name], self.gold_dir)

        map_concurrently(self.spark, write, pending)

    def _still_to_do(self, layer_dir: str, names: Sequence[str]) -> list[str]:
        if not self.resume:
            return list(names)
        return [
            name
            for name in names
            if not is_built_from(self.spark, f"{layer_dir}/{name}", self.fingerprint)
        ]


def run_batch(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    gold_dir: str | None,
    *,
    resume: bool = False,
    strict: bool = False,
    reading: Reading = DEFAULT_READ_OPTIONS,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Build the silver tables from the delivered files in `bronze_dir` and, if `gold_dir` is set, the reports.

    A file with an invalid or missing header is skipped; with `strict` it fails the job before any table is replaced.

    Returns the reconciliation of raw, kept and dropped row counts. It is also logged and written under
    `silver_dir/audit`, alongside the header validation results. If `quarantine_dir` is set, dropped rows go there.
    """
    deliveries = read_bronze(
        spark, bronze_dir, f"{silver_dir}/audit/headers", reading=reading
    )
    files = union_all(delivery.headers for delivery in deliveries.values())
    if strict and not files.filter(~F.col("accepted")).isEmpty():
        raise RefusedFilesError(
            f"Some files have a wrong header; see {silver_dir}/audit/headers"
        )
    tables = CleanTables(lambda kind: deliveries[kind].records)
    fingerprint = compute_fingerprint(files.select("file", *FILE_METADATA_COLUMNS))
    job = BatchJob(
        spark, tables, f"{fingerprint}, {reading}", silver_dir, gold_dir, resume
    )
    job.build_silver()
    if quarantine_dir:
        write_quarantine(spark, tables.source, quarantine_dir)

    def write_reconciliation() -> DataFrame:
        return write_and_read_back(
            reconcile_row_counts(tables.source, read_silver(spark, silver_dir)),
            f"{silver_dir}/audit/rows",
        )

    reconciliation, _ = run_concurrently(spark, write_reconciliation, job.build_gold)
    for row in reconciliation.take(len(KINDS)):
        log.info(
            "%s: %d raw, %d kept, %d dropped",
            row.table_name,
            row.n_raw,
            row.n_kept,
            row.n_dropped,
        )
    return reconciliation


def _read_reports(spark: SparkSession, gold_dir: str) -> dict[str, DataFrame]:
    return map_concurrently(spark, partial(read_report, spark, gold_dir), REPORTS)


def unpivot_report(name: str, report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot a report to long format: `report`, up to two keys as strings, `metric` and `amount`."""
    key1, key2, *_ = [*map(F.col, keys), F.lit(None), F.lit(None)]
    metrics = [column for column in report.columns if column not in keys]
    return report.select(
        F.lit(name).alias("report"),
        key1.cast("string").alias("key1"),
        key2.cast("string").alias("key2"),
        *(F.col(metric).cast("double") for metric in metrics),
    ).unpivot(["report", "key1", "key2"], metrics, "metric", "amount")


def unpivot_reports(spark: SparkSession, gold_dir: str) -> DataFrame:
    """Union all stored reports into one long-format table using `unpivot_report`."""
    return union_all(
        unpivot_report(
            name,
            report,
            [column for column in report.columns if column in _REPORT_KEYS],
        )
        for name, report in _read_reports(spark, gold_dir).items()
    )


def table_inventory(
    spark: SparkSession, silver: CleanTables, gold_dir: str
) -> DataFrame:
    """Return the row count of each stored table, plus total fatalities for each report."""
    n_rows = F.count("*").alias("n_rows")
    n_killed = F.zeroifnull(F.sum("nb_tues")).alias("n_killed")
    tables = [
        silver.source(kind).agg(F.lit(f"silver_{kind}").alias("table_name"), n_rows)
        for kind in KINDS
    ]
    reports = [
        report.agg(F.lit(name).alias("table_name"), n_rows, n_killed)
        for name, report in _read_reports(spark, gold_dir).items()
    ]
    return union_all([*tables, *reports])


def batch_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end, from the archived CSV deliveries to the stored reports.

    The three layers are built under `out_dir`. Returns the six reports in long format, with one row per `report`,
    key (`key1`, `key2`) and `metric`.
    """
    lake_dir = out_dir or scratch_folder(spark, "lake")
    restore_bronze(spark, data_dir, f"{lake_dir}/bronze")
    run_batch(spark, f"{lake_dir}/bronze", f"{lake_dir}/silver", f"{lake_dir}/gold")
    return unpivot_reports(spark, f"{lake_dir}/gold")


def batch_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate an interrupted batch job, resume it, and summarize the stored tables.

    The first run stops after two of the ten tables. Returns each table's row count and each report's total
    fatalities, which match those of an uninterrupted run.
    """
    lake_dir = out_dir or scratch_folder(spark, "lake")
    BatchJob.on_raw_tables(spark, data_dir, lake_dir).build_silver(
        ["accidents", "persons"]
    )
    BatchJob.on_raw_tables(spark, data_dir, lake_dir).run()
    return table_inventory(
        spark, read_silver(spark, f"{lake_dir}/silver"), f"{lake_dir}/gold"
    )
