"""Incremental updates to the silver tables as new files and revisions arrive."""

from pyspark.sql import DataFrame, SparkSession

from roadtoll.plans.cleaning import clean
from roadtoll.plans.revisions import (
    apply_revisions,
    get_latest_revisions,
    init_revisable_table,
    revised_accidents,
)
from roadtoll.schemas import SILVER
from roadtoll.sources.feed import read_table_stream
from roadtoll.sources.parquet_table import ParquetTable
from roadtoll.sources.tables import align_key
from roadtoll.streaming.arrivals import (
    read_batch_records,
    stream_file_paths,
    start_bronze_restore,
)
from roadtoll.streaming.runner import RunningQueries, StreamJob


def start_person_intake(input_dir: str, job: StreamJob) -> RunningQueries:
    """Validate and clean person files arriving under `input_dir`, and append new rows to the `persons` table.

    Each micro-batch of files uses the same reader and cleaning rules as the batch job. A downstream query
    deduplicates the rows.
    """

    def read_and_clean(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return clean("persons", read_batch_records(batch_df, "persons", job, batch_id))

    def deduplicate_and_append(persons_df: DataFrame) -> RunningQueries:
        return job.append(persons_df.dropDuplicates(), "persons")

    files_df = stream_file_paths(input_dir, "persons", job)
    return job.relay(
        files_df,
        "cleaned_files",
        read_and_clean,
        deduplicate_and_append,
        SILVER["persons"],
    )


def start_revision_merge(
    revisions_df: DataFrame, accidents_table: ParquetTable, job: StreamJob
) -> RunningQueries:
    """Merge each micro-batch of revisions into a table created by `init_revisable_table`.

    The state holds the latest revision of each accident, including withdrawals. An out-of-order revision
    therefore only causes the newer one to be reapplied.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_revisions(accidents_table, batch_df)

    query = job.each_batch(
        get_latest_revisions(align_key(revisions_df)),
        "revision_merge",
        merge_batch,
        large_state=True,
    )
    return RunningQueries([query], lambda: revised_accidents(accidents_table))


def stream_clean_persons(
    spark: SparkSession, data_dir: str, job: StreamJob | None = None
) -> DataFrame:
    """Incrementally load the silver persons table as files arrive.

    Applies the batch job's validation and cleaning rules, and deduplicates rows across files.
    """
    job = job or StreamJob.in_scratch(spark)
    bronze_dir = f"{job.folder}/bronze"
    restore_query = start_bronze_restore(data_dir, bronze_dir, ["persons"], job)
    return job.after(
        restore_query, lambda: start_person_intake(f"{bronze_dir}/persons", job)
    ).wait()


def stream_revision_merge(
    spark: SparkSession, data_dir: str, job: StreamJob | None = None
) -> DataFrame:
    """Merge a stream of possibly out-of-order revisions into the silver accidents table.

    The final table matches the output of `revision_merge`.
    """
    job = job or StreamJob.in_scratch(spark)
    revisions_df = read_table_stream(
        spark, data_dir, "accident_revisions", job.files_per_batch
    )
    return start_revision_merge(
        revisions_df, init_revisable_table(spark, data_dir, job.folder), job
    ).wait()
