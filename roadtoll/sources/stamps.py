"""Completion markers with input fingerprints, which let a restarted job reuse finished output."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.sources.files import read_marker, write_marker

log = logging.getLogger(__name__)

_FINGERPRINT_MARKER = "_BUILT_FROM"


def compute_fingerprint(files_df: DataFrame) -> str:
    """Fingerprint a file listing (path, size, modification time) to detect added, removed or rewritten files."""
    count, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*files_df.columns))
    ).first()
    return f"{count} files, digest {digest}"


@contextmanager
def stamping(
    spark: SparkSession, table_path: str, fingerprint: str, blank_first: bool = True
) -> Iterator[None]:
    """Record the table's input fingerprint after the enclosed write succeeds.

    By default the old fingerprint is cleared first, in case the job fails while the old files are being replaced.
    """
    if blank_first:
        write_marker(spark, f"{table_path}/{_FINGERPRINT_MARKER}", "")
    yield
    write_marker(spark, f"{table_path}/{_FINGERPRINT_MARKER}", fingerprint)


def read_fingerprint(spark: SparkSession, table_path: str) -> str:
    """Return the table's input fingerprint, or an empty string if the table was not fully written."""
    return read_marker(spark, f"{table_path}/{_FINGERPRINT_MARKER}")


def is_built_from(spark: SparkSession, table_path: str, fingerprint: str) -> bool:
    """Return whether the table was fully written from the input with this fingerprint."""
    return read_fingerprint(spark, table_path) == fingerprint


def initialize_once(
    spark: SparkSession, path: str, initialize: Callable[[], object], fingerprint: str
) -> None:
    """Call `initialize` to populate `path` and record the input fingerprint, unless it is already fully written.

    Downstream steps depend on the directory, so if the input has since changed, it is kept and a warning is logged.
    """
    stored_fingerprint = read_fingerprint(spark, path)
    if not stored_fingerprint:
        with stamping(spark, path, fingerprint):
            initialize()
    elif stored_fingerprint != fingerprint:
        log.warning(
            "%s was made from other input and is kept as it is; use a new folder to start afresh",
            path,
        )
