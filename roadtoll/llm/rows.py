"""Helpers for deduplicating and sampling operator input and limiting Arrow batch size."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.operators.dedup import min_row_per_key
from roadtoll.sources.scratch import materialize

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 2 MB, unless the session already sets a limit.

    With Spark's 64 MB default, each task holds several times that amount off-heap. The setting is read at
    execution time, so it must remain set. It does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "2m")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return the minimum row for each non-null `key`. Other columns are shuffled only if duplicate keys exist."""
    non_null_df = df.filter(F.col(key).isNotNull())
    if non_null_df.groupBy(key).count().filter(F.col("count") > 1).isEmpty():
        return non_null_df
    return materialize(min_row_per_key(non_null_df, [key]), "one-per-key")


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, n_rows: int | None = None
) -> DataFrame:
    """Materialize up to `max_rows` rows with the lowest `key` hashes, independent of partitioning.

    Rows are prefiltered by a hash threshold, so only about `max_rows` rows are sorted in total.
    """
    n_rows = df.count() if n_rows is None else n_rows
    fraction = (max_rows + 6 * math.sqrt(max_rows)) / max(n_rows, 1)
    key_hash = F.xxhash64(key)
    return materialize(
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash)
        .limit(max_rows),
        "sample",
    )
