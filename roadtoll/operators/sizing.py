"""Task sizing based on row count rather than bytes."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadtoll.session import isolated_session
from roadtoll.sources.scratch import scratch_folder, write_and_read_back

ROWS_PER_TASK = 500_000


def run_with_bounded_tasks(
    spark: SparkSession, n_rows: int, job: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Run a `job` that reads `n_rows` with one task per `ROWS_PER_TASK` in each stage, returning a scratch table.

    Spark sizes tasks by compressed bytes. Narrow keys compress so well that a task can get millions of rows, and
    grouping by nearly unique keys holds them all in memory. This scales the task count instead, while duplicate
    and hot keys are still pre-aggregated before the shuffle. Files cannot be split within a Parquet row group.

    The job must read its tables through the session it is given. The configuration of `spark` is not modified.
    """
    n_tasks = str(
        max(math.ceil(n_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)
    )
    conf_overrides = {
        "spark.sql.files.minPartitionNum": n_tasks,
        "spark.sql.shuffle.partitions": n_tasks,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    scratch_dir = scratch_folder(spark, "bounded")
    result = write_and_read_back(
        job(isolated_session(spark, spark.conf.getAll | conf_overrides)), scratch_dir
    )
    return spark.read.schema(result.schema).parquet(scratch_dir)
