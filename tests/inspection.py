"""Helpers for inspecting a job's query plan, partitions and output files."""

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Disable automatic broadcast joins and partition coalescing so Spark plans small tables like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def partition_sizes(df: DataFrame) -> list[int]:
    return sorted(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def parquet_files(folder: Path) -> set[Path]:
    """Return all Parquet files under `folder`.

    Spark generates random file names, so an unchanged set of files means the table was not rewritten.
    """
    return set(folder.rglob("*.parquet"))
