"""Exact order statistics without sorting or collecting a whole group."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtoll.operators.ranking import exclusive_running_sum
from roadtoll.sources.scratch import materialize


def _covers_position(position: Column) -> Column:
    """Return whether `position` falls in a histogram bin of `_count` values starting at offset `_before`."""
    return (position >= F.col("_before")) & (
        position < F.col("_before") + F.col("_count")
    )


def discrete_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    weight_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute linearly interpolated quantiles per group for a low-cardinality column, such as age.

    `weight_column` holds each row's frequency. Returns the keys, `n_rows`, `n_values` (the non-null count)
    and a column for each of `quantiles`.
    """
    group_window = Window.partitionBy(*keys)
    histogram = (
        df.groupBy(*keys, value_column)
        .agg(F.sum(weight_column).alias("_rows"))
        .withColumn(
            "_count", F.when(F.col(value_column).isNull(), 0).otherwise(F.col("_rows"))
        )
        .withColumn(
            "_before",
            exclusive_running_sum("_count", group_window.orderBy(value_column)),
        )
        .withColumn("_last", F.sum("_count").over(group_window) - 1)
    )

    def quantile(probability: float) -> Column:
        position = F.col("_last") * probability
        lower = F.max(F.when(_covers_position(F.floor(position)), F.col(value_column)))
        upper = F.max(F.when(_covers_position(F.ceil(position)), F.col(value_column)))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return histogram.groupBy(*keys).agg(
        F.sum("_rows").alias("n_rows"),
        F.sum("_count").alias("n_values"),
        *(quantile(probability).alias(name) for name, probability in quantiles.items()),
    )


def _magnitude_bucket(value: Column) -> Column:
    """Return a log-scale bucket index that is non-decreasing in `value`, with buckets about 0.1% wide."""
    return F.zeroifnull(
        F.signum(value) * F.floor(F.log(F.abs(value)) * 1000 + 1_000_000)
    )


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    get_positions: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Select the `order_by` values at given positions in each group's sort order.

    `get_positions` maps a group's size to zero-based target positions. Each pass builds a histogram on one more
    column, starting with coarse buckets of the first, using only rows that match a target row on the columns
    resolved so far. For single-precision coordinates, these histograms stay small regardless of group size.

    Returns the keys, `pick` (the index into the list of positions) and the `order_by` columns; none may be null.
    """
    df = df.select(
        *keys, _magnitude_bucket(F.col(order_by[0])).alias("_bucket"), *order_by
    )
    count = F.count("*").alias("_count")

    def select_target_bins(histogram: DataFrame, column: str) -> DataFrame:
        return (
            histogram.withColumn(
                "_before",
                exclusive_running_sum(
                    "_count", Window.partitionBy(*keys, "pick").orderBy(column)
                ),
            )
            .filter(_covers_position(F.col("_position")))
            .withColumn("_position", F.col("_position") - F.col("_before"))
            .drop("_count", "_before", "_size")
        )

    resolved_columns = [*keys, "_bucket"]
    buckets = (
        df.groupBy(*resolved_columns)
        .agg(count)
        .withColumn("_size", F.sum("_count").over(Window.partitionBy(*keys)))
    )
    target_positions = F.posexplode(F.array(*get_positions(F.col("_size")))).alias(
        "pick", "_position"
    )
    targets = select_target_bins(buckets.select("*", target_positions), "_bucket")
    for column in order_by:
        candidates = df.join(materialize(targets, "picks"), resolved_columns)
        targets = select_target_bins(
            candidates.groupBy(*targets.columns, column).agg(count), column
        )
        resolved_columns = [*resolved_columns, column]
    return targets.select(*keys, "pick", *order_by)


def exact_medians(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return the keys and exact `median` of each group, averaging the middle two values for an even count."""
    middle = order_statistics(
        df,
        keys,
        [value_column],
        lambda size: [F.floor((size - 1) / 2), F.floor(size / 2)],
    )
    return middle.groupBy(*keys).agg(F.avg(value_column).alias("median"))
