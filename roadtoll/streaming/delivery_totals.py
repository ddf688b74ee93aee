"""Incremental casualty totals by department and weather, from accident and person files arriving in any order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadtoll.functions.measures import sum_columns
from roadtoll.operators.dedup import min_row_per_key
from roadtoll.operators.joins import union_all
from roadtoll.plans.cleaning import derived_column, is_valid, tolls
from roadtoll.schemas import BOOLEAN, INT, KEY, LONG, RECORDS, TEXT, schema_of
from roadtoll.sources.batch_log import BatchLog, ChangeLog
from roadtoll.sources.scratch import write_and_read_back, temporary_folder
from roadtoll.streaming.arrivals import (
    read_batch_records,
    stream_file_paths,
    start_bronze_restore,
)
from roadtoll.streaming.runner import RunningQueries, StreamJob, deduplicate_stream

_KINDS = ("accidents", "persons")
_COUNTS = ("n_persons", "n_killed")
_TOTALS = schema_of(dep=TEXT, atm=INT, n_accidents=LONG, n_persons=LONG, n_killed=LONG)
_LEDGER = StructType(
    [
        *RECORDS["accidents"],
        *schema_of(is_accident=BOOLEAN, n_persons=LONG, n_killed=LONG),
    ]
)


def start_delivery_totals(bronze_dir: str, job: StreamJob) -> RunningQueries:
    """Incrementally update the `totals` table as files arrive in the `accidents` and `persons` directories.

    Stateful deduplication drops rows seen before. For each accident number, a ledger stores the accident row that
    cleaning would currently select and its person counts; either may still be missing. Each batch retracts its keys'
    old entries from the totals and adds the new ones, so person rows are never joined or read again.
    """
    ledger = ChangeLog(
        job.spark, f"{job.folder}/ledger", _LEDGER, [KEY], keep=job.batches_kept
    )
    totals = BatchLog(job.spark, f"{job.folder}/totals", _TOTALS, job.batches_kept)

    def read_valid_rows(files_df: DataFrame, batch_id: int) -> DataFrame:
        records = {
            kind: read_batch_records(files_df, kind, job, batch_id).filter(
                is_valid(kind)
            )
            for kind in _KINDS
        }
        tagged_dfs = [
            records["accidents"].withColumn("is_accident", F.lit(True)),
            records["persons"],
        ]
        return union_all(df.distinct() for df in tagged_dfs)

    def start_totals_query(df: DataFrame) -> RunningQueries:
        query = job.each_batch(
            deduplicate_stream(df),
            "totals",
            partial(_process_batch, ledger, totals),
            large_state=True,
        )
        return RunningQueries([query], totals.latest)

    files_df = union_all(
        stream_file_paths(f"{bronze_dir}/{kind}", kind, job) for kind in _KINDS
    )
    return job.relay(files_df, "valid_rows", read_valid_rows, start_totals_query)


def _process_batch(
    ledger: ChangeLog, totals: BatchLog, new_rows: DataFrame, batch_id: int
) -> None:
    """Update the ledger and totals. Prior state comes only from earlier batches, so retries are idempotent."""
    with temporary_folder(ledger.spark, "batch") as temp_dir:
        new_rows = write_and_read_back(new_rows, f"{temp_dir}/new")
        in_range = F.col(KEY).between(*new_rows.agg(F.min(KEY), F.max(KEY)).first())
        prior_df = (
            ledger.current(before=batch_id)
            .filter(in_range)
            .join(new_rows.select(KEY).distinct(), KEY)
        )
        prior_df = write_and_read_back(prior_df, f"{temp_dir}/before")

        accidents_df = (
            union_all([prior_df, new_rows])
            .filter("is_accident")
            .select(RECORDS["accidents"].names)
        )
        counts_df = union_all(
            [
                prior_df.select(KEY, *_COUNTS),
                tolls(new_rows.filter("is_accident IS NULL"), _COUNTS),
            ]
        )
        deduped_df = min_row_per_key(accidents_df, [KEY]).withColumn(
            "is_accident", F.lit(True)
        )
        ledger.write(
            deduped_df.join(
                counts_df.groupBy(KEY).agg(*sum_columns(*_COUNTS)), KEY, "full"
            ),
            batch_id,
        )

        parts = [
            totals.latest(before=batch_id),
            _signed_counts(prior_df, -1),
            _signed_counts(ledger.changes.batch(batch_id), 1),
        ]
        updated_df = (
            union_all(parts)
            .groupBy("dep", "atm")
            .agg(*sum_columns("n_accidents", *_COUNTS))
        )
        totals.write(updated_df.filter(F.col("n_persons") > 0), batch_id)


def _signed_counts(entries_df: DataFrame, sign: int) -> DataFrame:
    counts = [
        F.lit(sign).alias("n_accidents"),
        *((F.col(name) * sign).alias(name) for name in _COUNTS),
    ]
    return entries_df.filter("is_accident AND n_persons > 0").select(
        derived_column("dep").alias("dep"), "atm", *counts
    )


def stream_delivery_run(
    spark: SparkSession, data_dir: str, job: StreamJob | None = None
) -> DataFrame:
    """Compute live accident, person and death counts by department and weather directly from delivered files.

    Persons are counted once their accident arrives. If a later file has an accident row that takes precedence
    under the cleaning rules, their counts move to that row's group.
    """
    job = job or StreamJob.in_scratch(spark)
    bronze_dir = f"{job.folder}/bronze"
    restore_query = start_bronze_restore(data_dir, bronze_dir, _KINDS, job)
    return job.after(
        restore_query, lambda: start_delivery_totals(bronze_dir, job)
    ).wait()
