"""Readers for the input tables, each stored as a `<name>.parquet` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from roadtoll.schemas import INPUT_TABLES, KEY, RAW_ACCIDENT_KEY


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its original column names."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def align_key(df: DataFrame) -> DataFrame:
    """Rename the accident number column to match the other tables."""
    return df.withColumnRenamed(RAW_ACCIDENT_KEY, KEY)


def read_records(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with the accident number column renamed to `num_acc`."""
    return align_key(read_table(spark, data_dir, name))
