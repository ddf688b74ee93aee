"""The bronze layer: delivered CSV files, validated and read with fixed schemas."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from roadtoll.functions.measures import explode_cases
from roadtoll.functions.parsing import parse_integer
from roadtoll.operators.joins import union_all
from roadtoll.schemas import KEY, KINDS, RECORDS, TEXT
from roadtoll.session import map_concurrently
from roadtoll.sources.deliveries import (
    DEFAULT_READ_OPTIONS,
    Delivery,
    Reading,
    delivery_paths,
    read_delivery,
    report_headers,
    write_delivery_files,
)
from roadtoll.sources.scratch import scratch_folder
from roadtoll.sources.tables import read_table


def read_bronze(
    spark: SparkSession,
    bronze_dir: str,
    report_dir: str,
    kinds: Sequence[str] = KINDS,
    reading: Reading = DEFAULT_READ_OPTIONS,
) -> dict[str, Delivery]:
    """Read the delivery of each kind from `bronze_dir`, writing header validation results to `report_dir`."""

    def read(kind: str) -> Delivery:
        return read_delivery(
            spark,
            kind,
            delivery_paths(spark, bronze_dir, kind),
            f"{report_dir}/{kind}",
            reading,
        )

    return map_concurrently(spark, read, kinds)


def restore_bronze(
    spark: SparkSession, data_dir: str, bronze_dir: str, kinds: Sequence[str] = KINDS
) -> None:
    """Restore the delivered files from the archive table `delivery_lines` into `bronze_dir`."""
    lines = read_table(spark, data_dir, "delivery_lines")

    def restore(kind: str) -> None:
        write_delivery_files(
            lines.filter(F.col("kind") == kind), f"{bronze_dir}/{kind}"
        )

    map_concurrently(spark, restore, kinds)


def read_archived_deliveries(
    spark: SparkSession,
    data_dir: str,
    kinds: Sequence[str] = KINDS,
    reading: Reading = DEFAULT_READ_OPTIONS,
) -> dict[str, Delivery]:
    """Restore the archived files of the given kinds to a scratch directory and read them."""
    scratch_dir = scratch_folder(spark, "deliveries")
    restore_bronze(spark, data_dir, f"{scratch_dir}/bronze", kinds)
    return read_bronze(
        spark, f"{scratch_dir}/bronze", f"{scratch_dir}/headers", kinds, reading
    )


def load_summary(deliveries: Mapping[str, Delivery]) -> DataFrame:
    """Count accepted and rejected files, rows, distinct accident numbers and null cells for each kind."""
    # The parts of a split file share a delivery id and count as one file.
    file_key = F.coalesce(F.col("delivery_id").cast("string"), "file")

    def summarize(kind: str, delivery: Delivery) -> DataFrame:
        files = delivery.headers.groupBy(file_key).agg(
            F.bool_or("accepted").alias("accepted")
        )
        null_cells = sum(
            F.col(name).isNull().cast("int") for name in RECORDS[kind].names
        )
        key_counts = delivery.rows.groupBy(KEY).agg(
            F.count("*").alias("rows"), F.sum(null_cells).alias("nulls")
        )
        return union_all([files.select("accepted"), key_counts]).agg(
            F.lit(kind).alias("kind"),
            F.count_if("accepted").alias("n_files"),
            F.count_if(~F.col("accepted")).alias("n_refused"),
            F.zeroifnull(F.sum("rows")).alias("n_rows"),
            F.count(KEY).alias("n_keys"),
            F.zeroifnull(F.sum("nulls")).alias("n_null_cells"),
        )

    return union_all(summarize(kind, delivery) for kind, delivery in deliveries.items())


def integer_cell_errors(kind: str, raw_df: DataFrame) -> DataFrame:
    """Count the values in each integer column that are valid, empty, valid only after trimming, or unparseable."""

    def count_parse_outcomes(field: StructField) -> dict[str, Column]:
        text = F.col(field.name)
        is_parseable = parse_integer(text, field.dataType).isNotNull()
        n_parseable = F.count_if(is_parseable)
        n_padded = F.count_if(text.contains(" ") & is_parseable)
        return {
            "n_valid": n_parseable - n_padded,
            "n_empty": F.count("*") - F.count(text),
            "n_padded": n_padded,
            "n_unreadable": F.count(text) - n_parseable,
        }

    counts_by_column = {
        field.name: count_parse_outcomes(field)
        for field in RECORDS[kind]
        if field.dataType != TEXT
    }
    return raw_df.select(
        F.lit(kind).alias("kind"), explode_cases("column_name", counts_by_column)
    )


def bronze_header_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report which archived files would be rejected, and the column at which each header is invalid.

    Returns one row per file, with its line count excluding the header. The expected and actual column names are
    logged, and stored for every file in the `headers` table.
    """
    files = (
        read_table(spark, data_dir, "delivery_lines")
        .groupBy("delivery_id", "kind")
        .agg(
            (F.count("*") - 1).alias("n_lines"),
            F.min_by("line_text", "line_no").alias("header"),
        )
        .withColumn("file", F.concat(F.lit("delivery_id="), "delivery_id"))
    )
    out_dir = out_dir or scratch_folder(spark, "deliveries")
    return report_headers(files, f"{out_dir}/headers").drop("file", "expected", "found")


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingestion: accepted and rejected files, rows, distinct accident numbers and null cells.

    Returns one row for each of the four kinds, including those with no deliveries. Counts are taken before cleaning.
    """
    return load_summary(read_archived_deliveries(spark, data_dir))


def bronze_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the accepted accident files, typed but uncleaned and traceable to their delivery.

    Text is exactly as delivered, and duplicate rows are preserved.
    """
    return read_archived_deliveries(spark, data_dir, ["accidents"])["accidents"].rows


def bronze_persons_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the accepted person files, with surrounding spaces trimmed from each value.

    Some senders pad their codes, which would be parsed as null without trimming.
    """
    return read_archived_deliveries(spark, data_dir, ["persons"], Reading(trim=True))[
        "persons"
    ].rows


def bronze_cell_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many values in each integer column fail to parse, and how many trimming would recover.

    Returns one row per kind and column, counting every value as valid, empty, padded or unparseable.
    """
    deliveries = read_archived_deliveries(
        spark, data_dir, reading=Reading(as_text=True)
    )
    return union_all(
        integer_cell_errors(kind, delivery.rows)
        for kind, delivery in deliveries.items()
    )
