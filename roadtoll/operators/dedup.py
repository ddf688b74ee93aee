"""Row deduplication and replication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtoll.sources.scratch import materialize

_COPIES_PER_CHUNK = 10_000


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key, sorted by `order_by`.

    Spark applies a `row_number() = 1` filter both before and after the shuffle, so each input task shuffles at
    most one row per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], needed: Sequence[str] | None = None
) -> DataFrame:
    """Return the minimum row for each key, comparing columns from left to right with nulls last.

    Unlike `dropDuplicates(keys)`, this is deterministic under any partitioning. If `needed` is given, non-key
    columns after the rightmost needed one are pruned. They only break ties between rows that match on every
    needed column, so they are neither read nor shuffled.
    """
    sort_cols = [name for name in df.columns if name not in keys]
    while needed is not None and sort_cols and sort_cols[-1] not in needed:
        sort_cols.pop()
    df = df.select(*keys, *sort_cols)
    if not sort_cols:
        return df.distinct()
    if len(sort_cols) == 1:
        return df.groupBy(*keys).agg(F.min(sort_cols[0]).alias(sort_cols[0]))
    return first_per_key(df, keys, [F.asc_nulls_last(name) for name in sort_cols])


def count_row_versions(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count as `n_rows`."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("n_rows"))


def count_duplicate_key_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `count_row_versions` for rows with duplicate non-null `keys`, materialized as a scratch table.

    Duplicate keys are found first by reading only the key columns. If they are few enough to broadcast, Spark
    filters out all other rows during the scan.
    """
    duplicate_keys = df.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)
    versions = count_row_versions(df).join(
        materialize(duplicate_keys, "repeated-keys"), list(keys), "semi"
    )
    return materialize(versions, "versions")


def repeat_rows(df: DataFrame, count_col: str, n_partitions: int) -> DataFrame:
    """Replicate each row by the count in `count_col`, distributing the copies evenly over `n_partitions`.

    Only counts are shuffled, not the expanded rows. A row's copies are assigned to partitions round-robin and
    generated in chunks after the shuffle.
    """
    last_copy_idx = F.col(count_col) - 1
    first_partition = F.pmod(F.xxhash64(*df.columns), n_partitions)
    chunk_stride = _COPIES_PER_CHUNK * n_partitions
    last_in_chunk = F.least(F.col("_chunk") + (chunk_stride - 1), last_copy_idx)
    return (
        df.filter(last_copy_idx >= 0)
        .withColumn(
            "_turn",
            F.explode(
                F.sequence(F.lit(0), F.least(last_copy_idx, F.lit(n_partitions - 1)))
            ),
        )
        .repartitionById(
            n_partitions,
            ((first_partition + F.col("_turn")) % n_partitions).cast("int"),
        )
        .withColumn(
            "_chunk", F.explode(F.sequence("_turn", last_copy_idx, F.lit(chunk_stride)))
        )
        .withColumn(
            "_copy", F.explode(F.sequence("_chunk", last_in_chunk, F.lit(n_partitions)))
        )
        .drop(count_col, "_turn", "_chunk", "_copy")
    )
