"""Sources for the streaming jobs: directories of CSV feed files and append-only input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from roadtoll.functions.parsing import empty_to_null
from roadtoll.schemas import FEED_ROW, INPUT_TABLES
from roadtoll.session import task_count
from roadtoll.sources.files import exists, write_marker

# Spark's defaults would trim whitespace on write and escape quotes with a backslash.
_CSV = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Marks a directory whose quoted values may contain line breaks. Spark cannot split such files across tasks.
_MULTI_LINE = "_MULTI_LINE"

_BATCH_BYTES_PER_TASK = 64 * 2**20


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader that caps batches at `files_per_batch`, or at a size scaled to the task count."""
    # By default Spark would skip files modified more than a week before the newest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger", task_count(spark) * _BATCH_BYTES_PER_TASK
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table's existing and newly added files as a stream."""
    # A streaming source path must be a directory or a glob. The braces make it a glob, so a single file works too.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        file_stream(spark, files_per_batch).schema(INPUT_TABLES[name]).parquet(pattern)
    )


def read_message_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the live feed, `person_feed`, as a stream. Empty departments become null, as in the CSV feed files."""
    messages_df = read_table_stream(spark, data_dir, "person_feed", files_per_batch)
    return messages_df.withColumn("dep", empty_to_null(F.col("dep")))


def write_feed_files(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    source_df: DataFrame | None = None,
) -> None:
    """Write the six feed columns as one CSV file per partition, with a header, yyyy-MM-dd dates and nulls left empty.

    Adds the multiline marker if any department contains a line break. Pass `source_df` to run that check on a
    cheaper DataFrame, which must contain all the departments in `df`.
    """
    df.select(*FEED_ROW.names).write.mode(mode).options(**_CSV).csv(path)
    if (
        (df if source_df is None else source_df)
        .filter(F.col("dep").contains("\n") | F.col("dep").contains("\r"))
        .count()
    ):
        write_marker(df.sparkSession, f"{path}/{_MULTI_LINE}", "")


def feed_file_writer(messages_df: DataFrame, path: str) -> DataStreamWriter:
    """Return a stream writer for feed files. Future values are unknown, so the multiline marker is always written."""
    write_marker(messages_df.sparkSession, f"{path}/{_MULTI_LINE}", "")
    return messages_df.select(*FEED_ROW.names).writeStream.format("csv").options(**_CSV)


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed files currently in `path` as a batch DataFrame."""
    return spark.read.schema(FEED_ROW).options(**_read_options(spark, path)).csv(path)


def read_feed_file_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read existing and newly added feed files in `path` as a stream."""
    return (
        file_stream(spark, files_per_batch)
        .schema(FEED_ROW)
        .options(**_read_options(spark, path))
        .csv(path)
    )


def _read_options(spark: SparkSession, path: str) -> dict:
    return _CSV | (
        {"multiLine": True, "lineSep": "\n"}
        if exists(spark, f"{path}/{_MULTI_LINE}")
        else {}
    )
