"""Ranks and running totals.

`rank_within` is an ordinary window function, for reports that have one row per code (department, hour, year).
`with_count_rank` and `with_running_total` give the same results as a window when the row count grows with the
data, without shuffling a whole group to one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadtoll.operators.joins import null_safe_join
from roadtoll.sources.scratch import materialize


def rank_within(value: str, *keys: str) -> Column:
    """Rank rows by descending `value` within each `keys` group; ties share a rank."""
    return F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(value)))


def running_sum(value: Column | str, window: WindowSpec) -> Column:
    """Return the sum of `value` over the current row and all preceding rows."""
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def exclusive_running_sum(value: str, window: WindowSpec) -> Column:
    """Return the sum of `value` over the preceding rows, or 0 for the first row."""
    return running_sum(value, window) - F.col(value)


def with_count_rank(
    df: DataFrame,
    output_column: str,
    count_column: str,
    keys: Sequence[str] = (),
    source: DataFrame | None = None,
) -> DataFrame:
    """Add `output_column` with the rank by descending `count_column` within each group of non-null `keys`.

    Ranks are computed on the histogram of `count_column`, which is small: counts that sum to n have at most
    sqrt(2n) + 1 distinct values. `source` may supply the same keys and counts from a cheaper DataFrame.
    """
    source = df if source is None else source
    rank_window = Window.partitionBy(*keys).orderBy(F.desc(count_column))
    ranks = (
        source.groupBy(*keys, count_column)
        .agg(F.count("*").alias("_ties"))
        .select(
            *keys,
            count_column,
            (exclusive_running_sum("_ties", rank_window) + 1).alias(output_column)
        )
    )
    return df.join(materialize(ranks, "ranks"), [*keys, count_column])


def with_running_total(
    df: DataFrame,
    output_column: str,
    value: Column,
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add `output_column` with the inclusive running total of the non-null `value` within each `keys` group.

    `order_by` must have no ties. Rows are split into range partitions of similar size, regardless of key skew,
    and summed within each. A key that spans partitions then gets its total from earlier ones added as an offset.
    There is at most one such offset per partition, and only these offsets are broadcast.
    """
    # Range boundaries are sampled, so materialize the partition assignment before using it twice.
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    offset_window = Window.partitionBy(*keys).orderBy("_range")
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.sum(value).alias("_total"))
        .select(
            *keys,
            "_range",
            exclusive_running_sum("_total", offset_window).alias("_carry")
        )
        .filter(F.col("_carry") != 0)
    )
    local_sum = running_sum(
        value, Window.partitionBy(*keys, "_range").orderBy(*order_by)
    )
    return (
        null_safe_join(partitioned, F.broadcast(offsets), [*keys, "_range"], "left")
        .withColumn(output_column, local_sum + F.coalesce("_carry", F.lit(0)))
        .drop("_range", "_carry")
    )
