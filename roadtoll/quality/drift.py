"""Detect distribution drift in coded columns between deliveries and historical data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtoll.operators.joins import null_safe_join, union_all
from roadtoll.plans.bronze import read_archived_deliveries
from roadtoll.quality.profiling import CODED_COLUMNS
from roadtoll.sources.tables import read_table


def _code_shares(df: DataFrame, keys: Sequence[str], columns: list[str]) -> DataFrame:
    """Return `count` and `share` per key, coded column and code, with the column's cardinality in `n_codes`."""
    counts = (
        df.unpivot(list(keys), columns, "field_name", "code")
        .groupBy(*keys, "field_name", "code")
        .count()
    )
    field_window = Window.partitionBy(*keys, "field_name")
    return counts.withColumns(
        {
            "share": F.col("count") / F.sum("count").over(field_window),
            "n_codes": F.count("*").over(field_window),
        }
    )


def code_drift(
    deliveries: DataFrame, history: DataFrame, columns: list[str], false_alarms: float
) -> DataFrame:
    """Compare the distribution of each coded column in each delivery with `history`, including nulls.

    `distance` is the total variation distance: the share of rows that must change code for the two to match. A
    delivery sampled from the history exceeds `chance_limit` with probability at most `false_alarms`
    (Bretagnolle-Huber-Carol inequality), so the threshold allows for sampling noise in small files.
    """
    baseline = _code_shares(history, [], columns).select(
        "field_name", "code", F.col("share").alias("usual"), "n_codes"
    )
    observed = _code_shares(deliveries, ["delivery_id"], columns).drop("n_codes")
    threshold = F.sqrt(
        (F.zeroifnull(F.max("n_codes")) * math.log(2) - math.log(false_alarms))
        / 2
        / F.sum("count")
    )
    return (
        null_safe_join(observed, baseline, ["field_name", "code"], "left")
        .groupBy("delivery_id", "field_name")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count_if(F.col("usual").isNull()).alias("n_new_codes"),
            F.sum(F.greatest(F.col("share") - F.zeroifnull("usual"), F.lit(0.0))).alias(
                "distance"
            ),
            threshold.alias("chance_limit"),
        )
        .withColumn("drifted", F.col("distance") > F.col("chance_limit"))
    )


def delivery_drift(
    spark: SparkSession, data_dir: str, false_alarms: float = 0.001
) -> DataFrame:
    """Flag deliveries whose code distributions drift from the history, e.g. after a recoding with no header change.

    Returns one row per delivery and coded column; see `code_drift`.
    """
    deliveries = read_archived_deliveries(spark, data_dir)
    return union_all(
        code_drift(
            deliveries[kind].rows,
            read_table(spark, data_dir, kind),
            columns,
            false_alarms,
        )
        for kind, columns in CODED_COLUMNS.items()
    )
