"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from roadtoll.session import is_local_mode
from roadtoll.sources.files import hadoop_path

_RUN_ID = f"roadtoll-{uuid.uuid4().hex}"


def _run_folder(spark: SparkSession) -> str:
    """Return this process's scratch root under the shared checkpoint directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roadtoll-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{_RUN_ID}"


def _remove(spark: SparkSession, scratch_dir: str) -> None:
    file_system, jvm_path = hadoop_path(spark, scratch_dir)
    file_system.delete(jvm_path, True)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path."""
    return f"{_run_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch path that is deleted on success and kept for recovery on failure."""
    temp_dir = scratch_folder(spark, purpose)
    yield temp_dir
    _remove(spark, temp_dir)


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directories, invalidating any DataFrames that read from them."""
    _remove(spark, _run_folder(spark))


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads from it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` as a scratch table so that it is computed only once.

    This truncates the lineage and survives executor loss. In a later join, Spark broadcasts the table if its
    measured size is small. Otherwise both sides are plain shuffles and adaptive query execution can split skewed
    partitions, provided that the step after the join does not group by the join keys.
    """
    return write_and_read_back(df, scratch_folder(df.sparkSession, purpose))
