"""Streaming ingestion of delivered CSV files. Headers must be validated per file, so the stream contains paths."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadtoll.operators.dedup import first_per_key
from roadtoll.schemas import RECORDS
from roadtoll.session import map_concurrently
from roadtoll.sources.batch_log import BATCH_ID, empty_dataframe
from roadtoll.sources.deliveries import read_delivery, write_delivery_files
from roadtoll.sources.feed import file_stream, read_table_stream
from roadtoll.sources.files import make_folder
from roadtoll.sources.tables import read_table
from roadtoll.streaming.runner import StreamJob

_FILE_LISTING = "path string, modificationTime timestamp, length long, content binary"
_FILES_PER_BATCH = 10_000


def stream_file_paths(source_dir: str, kind: str, job: StreamJob) -> DataFrame:
    """Stream the `path` and `kind` of each existing or newly added file under `source_dir`."""
    reader = (
        file_stream(job.spark, job.files_per_batch or _FILES_PER_BATCH)
        .format("binaryFile")
        .schema(_FILE_LISTING)
    )
    return reader.load(source_dir, recursiveFileLookup=True).select(
        "path", F.lit(kind).alias("kind")
    )


def read_batch_records(
    files_df: DataFrame, kind: str, job: StreamJob, batch_id: int
) -> DataFrame:
    """Read a micro-batch's files of one kind, validating and reporting their headers as in the batch job."""
    # The file count per batch is capped, so collecting is safe. Escape the paths because Spark treats them as globs.
    paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", file.path)
        for file in files_df.collect()
        if file.kind == kind
    ]
    if not paths:
        return empty_dataframe(job.spark, RECORDS[kind])
    report_path = f"{job.folder}/headers/{kind}/{BATCH_ID}={batch_id}"
    return read_delivery(
        job.spark,
        kind,
        paths,
        report_path,
        parsed_path=f"{job.folder}/last_parsed/{kind}",
    ).records


def start_bronze_restore(
    data_dir: str, bronze_dir: str, kinds: Sequence[str], job: StreamJob
) -> StreamingQuery:
    """Start a query that restores existing and new `delivery_lines` rows to files with headers in `bronze_dir`.

    Writes are at-least-once: a failure may produce duplicate lines, which the cleaning step tolerates.
    """
    file_keys = ["delivery_id", "kind"]

    def restore_batch(lines_df: DataFrame, batch_id: int) -> None:
        min_id, max_id = lines_df.agg(
            F.min("delivery_id"), F.max("delivery_id")
        ).first()
        archive_df = read_table(job.spark, data_dir, "delivery_lines").filter(
            F.col("delivery_id").between(min_id, max_id)
        )
        headers_df = first_per_key(archive_df, file_keys, [F.col("line_no")])
        offsets_df = lines_df.groupBy(*file_keys).agg(F.min("line_no").alias("start"))
        missing_headers_df = (
            headers_df.join(offsets_df, file_keys)
            .filter(F.col("line_no") < F.col("start"))
            .drop("start")
        )

        def write_files(kind: str) -> None:
            output_df = lines_df.unionByName(missing_headers_df).filter(
                F.col("kind") == kind
            )
            write_delivery_files(output_df, f"{bronze_dir}/{kind}", mode="append")

        map_concurrently(job.spark, write_files, kinds)

    for kind in kinds:
        make_folder(job.spark, f"{bronze_dir}/{kind}")
    return job.each_batch(
        read_table_stream(job.spark, data_dir, "delivery_lines"),
        "restored_files",
        restore_batch,
    )
