"""Join and union helpers, including null-safe, broadcast and salted joins."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.operators.sketches import heavy_hitters
from roadtoll.session import task_count

BROADCAST_ROW_LIMIT = 500_000

# Bounds the list of hot keys, and the sketch that finds them, on sessions with very many partitions.
_MIN_HOT_KEY_SHARE = 0.0005

# Salted keys are hash-partitioned, so many salts are needed to balance the load across tasks.
_SALTS_PER_TASK = 4
_MIN_SALTS = 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def pad_with_labels(df: DataFrame, column: str, labels: Sequence[str]) -> DataFrame:
    """Add an otherwise null row for each of `labels`, so that grouping by `column` includes empty groups."""
    one_row = df.sparkSession.range(1, numPartitions=1)
    return union_all([df, one_row.select(F.explode(F.lit(list(labels))).alias(column))])


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. Each key column appears once in the result."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_,
        (
            F.col(key).eqNullSafe(F.col(right_key))
            for key, right_key in right_keys.items()
        ),
    )
    joined = left.join(right.withColumnsRenamed(right_keys), condition, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: F.coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def is_broadcastable(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Return whether `df` is small enough to broadcast. Triggers a count and assumes narrow rows."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add a broadcast hint to `df` if `is_broadcastable`. Otherwise Spark chooses the join strategy."""
    return F.broadcast(df) if is_broadcastable(df, max_rows) else df


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of `skewed_df`.

    Rows with a hot key are spread over several tasks by a hash of their content and partition id, which is
    deterministic across task retries. Only hot-key rows of `other_df` are replicated per salt. Adaptive query
    execution cannot handle the skew when a side comes directly from an aggregate or a window. Hot keys are
    detected in `sample`, if given: any cheaper DataFrame with the same key distribution as `skewed_df`.
    """
    key_hash = F.xxhash64(*keys)
    n_tasks = task_count(skewed_df.sparkSession)
    hot_keys = heavy_hitters(
        skewed_df if sample is None else sample,
        key_hash,
        max(0.5 / n_tasks, _MIN_HOT_KEY_SHARE),
    )
    salt_counts = {
        key.value: max(
            math.ceil(key.approx_rows / key.n_total * n_tasks * _SALTS_PER_TASK),
            _MIN_SALTS,
        )
        for key in hot_keys.collect()
    }
    if not salt_counts:
        return skewed_df.join(other_df, list(keys), how)

    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)).cast("array<long>"), F.lit(list(salt_counts.values()))
    )
    is_hot = key_hash.isin(list(salt_counts))
    salt = F.when(
        is_hot,
        F.pmod(
            F.hash(F.spark_partition_id(), *skewed_df.columns), salt_count_map[key_hash]
        ),
    ).otherwise(0)
    all_salts = F.sequence(
        F.lit(0), F.when(is_hot, salt_count_map[key_hash] - 1).otherwise(0)
    )
    return (
        skewed_df.withColumn("_salt", salt)
        .join(other_df.withColumn("_salt", F.explode(all_salts)), [*keys, "_salt"], how)
        .drop("_salt")
    )
