"""Approximate aggregations using sketches of bounded size."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**14 registers give a standard error of 0.8 percent, so a 5 percent error is six standard errors.
_HLL_PRECISION = 14

# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_PARTITIONS = 256


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch, which can be stored and merged."""
    return F.hll_sketch_agg(value, _HLL_PRECISION)


def heavy_hitters(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return the non-null values found in at least `min_share` of the rows: `value`, `approx_rows`, `n_total`.

    Each task keeps a frequent-items sketch and only the sketches are shuffled. There are no false negatives, counts
    are overestimated by less than `min_share` / 4 of the rows, and at most 2 / `min_share` values are returned.
    """
    max_items_tracked = F.lit(math.ceil(12 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("value"), max_items_tracked
    )
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), max_items_tracked)
    return (
        df.select(value.alias("value"))
        .filter(F.col("value").isNotNull())
        .groupBy(F.spark_partition_id() % _MERGE_PARTITIONS)
        .agg(sketch.alias("sketch"), F.count("*").alias("n_rows"))
        # Without a grouping column, Spark fails on a task that has no sketch to merge.
        .groupBy(F.lit("all"))
        .agg(
            F.call_function("approx_top_k_estimate", merged, top_k).alias("top"),
            F.sum("n_rows").alias("n_total"),
        )
        .select(F.inline("top").alias("value", "approx_rows"), "n_total")
        .filter(F.col("approx_rows") / F.col("n_total") >= min_share)
    )
