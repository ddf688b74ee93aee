"""Locate delivered CSV files, validate their headers and parse them into typed rows.

A bronze directory has one subdirectory per kind (`accidents`, `roads`, `vehicles`, `persons`) with files at any
depth; a `delivery_id=N` path segment identifies their delivery. The yearly open-data files, such as
`usagers.csv` or `usagers-2022.csv`, may also be placed at the top level.
"""

import logging
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from roadtoll.functions.parsing import empty_to_null, parse_integer
from roadtoll.operators.joins import broadcast_if_small
from roadtoll.schemas import KEY, KINDS, RAW_ACCIDENT_KEY, RECORDS, TEXT
from roadtoll.session import task_count
from roadtoll.sources.files import child_names
from roadtoll.sources.scratch import scratch_folder, write_and_read_back

log = logging.getLogger(__name__)

# The published file format, its file names, and the header names that differ from our column names.
ENCODING = "iso-8859-1"
SEPARATOR = ";"
YEARLY_FILES = {
    "accidents": "caracteristiques",
    "roads": "lieux",
    "vehicles": "vehicules",
    "persons": "usagers",
}
HEADER_NAMES = {"inter": "int", "lon": "long"}

# File metadata included in the header report alongside the path.
FILE_METADATA_COLUMNS = ("file_size", "file_modification_time")

_MAX_REJECTIONS_LOGGED = 100


@dataclass(frozen=True)
class Reading:
    """Options for reading delivered files.

    `trim` strips spaces around each value, so " 3" parses as 3 rather than null. `as_text` reads every
    field as an untrimmed string.
    """

    separator: str = SEPARATOR
    trim: bool = False
    as_text: bool = False


DEFAULT_READ_OPTIONS = Reading()


@dataclass(frozen=True)
class Delivery:
    """The header report and parsed rows for the delivered files of one kind.

    `headers` has one row per file with the result of `check_headers`. `rows` has one row per data line of the
    accepted files, with `delivery_id` as the first column.
    """

    headers: DataFrame
    rows: DataFrame

    @property
    def records(self) -> DataFrame:
        """The rows without `delivery_id`, matching the raw table's columns."""
        return self.rows.drop("delivery_id")


def expected_header(kind: str) -> list[str]:
    """Return the required header names for a file of this kind, in order."""
    return [HEADER_NAMES.get(name, name) for name in RECORDS[kind].names]


def check_headers(files_df: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Validate each row's `header` against the schema for its `kind`.

    Adds the `expected` and `found` names, `first_mismatch` (1-based; null if none) and `accepted`.
    Ignores quotes and ASCII case, and accepts either name for the accident number column.
    """
    expected = F.coalesce(
        *(
            F.when(F.col("kind") == kind, " ".join(expected_header(kind)))
            for kind in KINDS
        )
    )
    found = F.split(F.replace("header", F.lit('"')), re.escape(separator))

    def normalize_name(name: Column, position: Column) -> Column:
        lower = F.translate(name, string.ascii_uppercase, string.ascii_lowercase)
        return F.when((position == 0) & (lower == RAW_ACCIDENT_KEY), KEY).otherwise(
            lower
        )

    matches = F.zip_with(
        F.transform("found", normalize_name), "expected", lambda a, b: a.eqNullSafe(b)
    )
    return (
        files_df.withColumns(
            {"expected": F.coalesce(F.split(expected, " "), F.array()), "found": found}
        )
        .withColumn(
            "first_mismatch",
            F.nullif(F.array_position(matches, False), F.lit(0)).cast("int"),
        )
        .withColumn("accepted", F.col("first_mismatch").isNull())
        .drop("header")
    )


def report_headers(
    files_df: DataFrame, path: str, separator: str = SEPARATOR
) -> DataFrame:
    """Write the `check_headers` result for each `file` to `path` and log warnings for rejected files."""
    headers_df = write_and_read_back(check_headers(files_df, separator), path)
    rejections = headers_df.filter(~F.col("accepted")).take(_MAX_REJECTIONS_LOGGED + 1)
    for row in rejections[:_MAX_REJECTIONS_LOGGED]:
        log.warning(
            "Refused %s file %s: expected %s, found %s",
            row.kind,
            row.file,
            row.expected,
            row.found,
        )
    if len(rejections) > _MAX_REJECTIONS_LOGGED:
        log.warning("More files were refused; %s lists them all", path)
    return headers_df


def delivery_paths(spark: SparkSession, bronze_dir: str, kind: str) -> list[str]:
    """Return the paths of the subdirectory and yearly files for `kind` in `bronze_dir`."""
    pattern = re.compile(rf"{kind}|{YEARLY_FILES[kind]}([-_][0-9]{{4}})?\.csv")
    paths = [
        f"{bronze_dir}/{name}"
        for name in child_names(spark, bronze_dir)
        if pattern.fullmatch(name)
    ]
    if not paths:
        raise FileNotFoundError(
            f"{bronze_dir} has neither a folder {kind} nor a file {YEARLY_FILES[kind]}.csv"
        )
    return paths


def read_delivery(
    spark: SparkSession,
    kind: str,
    paths: Sequence[str],
    report_path: str,
    options: Reading = DEFAULT_READ_OPTIONS,
    parsed_path: str | None = None,
) -> Delivery:
    """Read `paths` recursively with the schema for `kind`, skipping files with an invalid header.

    Fields bind by position, so a reordered file would otherwise load silently into the wrong columns.
    The header report is written to `report_path`. Malformed integers become null and their rows are kept.
    The files are read once and staged as Parquet, at `parsed_path` or in scratch space, for all downstream steps.
    """
    raw_df = spark.read.text(list(paths), recursiveFileLookup=True)
    parsed_df = write_and_read_back(
        _parse_lines(raw_df, kind, options),
        parsed_path or scratch_folder(spark, "parsed"),
    )
    files_df = _extract_headers(parsed_df, raw_df.inputFiles()).select(
        F.lit(kind).alias("kind"), _delivery_id(), "*"
    )
    headers_df = report_headers(files_df, report_path, options.separator)

    accepted_df = broadcast_if_small(
        headers_df.filter("accepted").select("file", "delivery_id", "header_position")
    )
    lines_df = (
        parsed_df.filter("has_text")
        .join(accepted_df, "file")
        .filter(F.col("position") != F.col("header_position"))
    )
    return Delivery(headers_df, lines_df.select("delivery_id", *RECORDS[kind].names))


def _parse_lines(raw_df: DataFrame, kind: str, options: Reading) -> DataFrame:
    """Parse each line and add its `file` and `position`. Only candidate headers keep their raw text, in `header`."""
    schema = RECORDS[kind]
    as_text = options.trim or options.as_text
    ddl = ", ".join(
        f"`{field.name}` {(TEXT if as_text else field.dataType).simpleString()}"
        for field in schema
    )
    line = F.decode(F.col("value").cast("binary"), ENCODING)
    metadata_cols = {
        "file": F.col("_metadata.file_path"),
        **{name: F.col(f"_metadata.{name}") for name in FILE_METADATA_COLUMNS},
        "in_first_split": F.col("_metadata.file_block_start") == 0,
        "position": F.monotonically_increasing_id(),
        "has_text": line.rlike(r"[^\x00-\x20]"),
        "header": F.when(~line.rlike('^[" ]*[0-9]'), line),
    }
    lines_df = raw_df.withColumns(metadata_cols).withColumn(
        "fields", F.from_csv(line, ddl, {"sep": options.separator})
    )
    fields = (
        map(_trim_field, schema)
        if options.trim and not options.as_text
        else schema.names
    )
    return lines_df.select(*metadata_cols, "fields.*").select(*metadata_cols, *fields)


def _extract_headers(parsed_df: DataFrame, paths: list[str]) -> DataFrame:
    """Return each file's `header`, which is an empty string if the file is empty or starts with a record."""
    header_aggs = F.min("position").alias("header_position"), F.min_by(
        "header", "position"
    ).alias("header")
    headers_df = (
        parsed_df.filter("in_first_split")
        .groupBy("file", *FILE_METADATA_COLUMNS)
        .agg(*header_aggs)
    )
    # Normalize URIs with an empty host: the file listing uses three slashes, while the row metadata uses one.
    listing = pa.table(
        {
            "file": pa.array(
                [path.replace(":///", ":/", 1) for path in paths], pa.string()
            )
        }
    )
    return headers_df.join(
        parsed_df.sparkSession.createDataFrame(listing), "file", "full"
    ).fillna({"header": ""})


def _delivery_id() -> Column:
    path_suffix = F.substring_index("file", "/delivery_id=", -1)
    return F.substring_index(path_suffix, "/", 1).try_cast("long").alias("delivery_id")


def _trim_field(field: StructField) -> Column:
    text = F.col(field.name)
    value = (
        empty_to_null(F.trim(text))
        if field.dataType == TEXT
        else parse_integer(text, field.dataType)
    )
    return value.alias(field.name)


def write_delivery_files(
    lines_df: DataFrame,
    path: str,
    lines_per_block: int = 50_000,
    mode: str = "overwrite",
) -> None:
    """Restore the delivered files from archived lines (`delivery_id`, `line_no`, `line_text`).

    Large files are distributed across tasks in round-robin blocks, and each task's output repeats the header.
    Characters that the file encoding cannot represent are replaced with question marks.
    """
    n_tasks = task_count(lines_df.sparkSession)
    partition_id = F.pmod(
        F.hash("delivery_id") + F.floor(F.col("line_no") / lines_per_block), n_tasks
    ).cast("int")
    lines_df = lines_df.select(
        "delivery_id", partition_id.alias("task"), "line_no", "line_text"
    )
    repeated_headers_df = (
        lines_df.groupBy("delivery_id", "task")
        .agg(F.min(F.struct("line_no", "line_text")).alias("first_line"))
        .withColumn(
            "header", F.min("first_line").over(Window.partitionBy("delivery_id"))
        )
        .filter(F.col("first_line") != F.col("header"))
        .select("delivery_id", "task", "header.*")
    )
    encoded = F.encode(F.regexp_replace("line_text", r"[^\x00-\xFF]", "?"), ENCODING)
    (
        lines_df.unionByName(repeated_headers_df)
        .repartitionById(n_tasks, F.col("task"))
        .sortWithinPartitions("delivery_id", "line_no")
        # The text writer preserves a string's raw bytes, whereas the CSV writer would add quoting.
        .select("delivery_id", encoded.cast("string"))
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy("delivery_id")
        .text(path)
    )
