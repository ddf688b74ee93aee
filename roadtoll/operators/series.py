"""Time series of counts over integer steps, such as days or the hours of a week."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadtoll.operators.ranking import running_sum


def fill_gaps(
    counts: DataFrame, keys: Sequence[str], step_column: str, start: int, end: int
) -> DataFrame:
    """Return one row per key and integer step from `start` to `end` inclusive, filling missing steps with 0.

    All other columns are counts and are summed per step. Out-of-range rows are not counted, but their key
    still gets a series. Each row generates the steps up to the next row, so the input is scanned once.
    """
    measures = [name for name in counts.columns if name not in (*keys, step_column)]
    in_range = F.col(step_column).between(start, end)
    sparse = counts.groupBy(
        *keys, F.when(in_range, F.col(step_column)).otherwise(start).alias("_at")
    ).agg(
        *(
            F.sum(F.when(in_range, F.col(name)).otherwise(0)).alias(name)
            for name in measures
        )
    )
    window = Window.partitionBy(*keys).orderBy("_at")
    spans = sparse.withColumns(
        {
            "_from": F.when(F.row_number().over(window) == 1, start).otherwise(
                F.col("_at")
            ),
            "_to": F.lead("_at", default=end + 1).over(window) - 1,
        }
    )
    return spans.withColumn(step_column, F.explode(F.sequence("_from", "_to"))).select(
        *keys,
        step_column,
        *(
            F.when(F.col(step_column) == F.col("_at"), F.col(name))
            .otherwise(0)
            .alias(name)
            for name in measures
        ),
    )


def fill_days(
    counts: DataFrame, keys: Sequence[str], date_column: str, start: date, end: date
) -> DataFrame:
    """Apply `fill_gaps` to a date column."""
    epoch = date(1970, 1, 1)
    epoch_day_counts = counts.withColumn(date_column, F.unix_date(date_column))
    filled = fill_gaps(
        epoch_day_counts, keys, date_column, (start - epoch).days, (end - epoch).days
    )
    return filled.withColumn(date_column, F.date_from_unix_date(date_column))


def trailing_sum(count_column: str, window_size: int, window: WindowSpec) -> Column:
    """Return the rolling sum of `window_size` rows ending at the current row, at a cost independent of that size."""
    cumulative = running_sum(count_column, window)
    expired = F.sum(count_column).over(
        window.rowsBetween(Window.unboundedPreceding, -window_size)
    )
    return cumulative - F.coalesce(expired, F.lit(0))
