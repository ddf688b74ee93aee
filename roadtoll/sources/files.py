"""Helpers for marker files and directory listings on any file system Spark is configured for."""

from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.mkdirs(jvm_path)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the entries directly under `path`, or an empty list if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(jvm_path)]


def list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Recursively list the data files in `paths` (`path`, `length`, `modificationTime`) without opening them."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(paths)
        .drop("content")
    )


def write_marker(spark: SparkSession, path: str, line: str) -> None:
    """Write a single-line marker file. The trailing newline indicates that the write completed."""
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.create(jvm_path, True)
    try:
        stream.write(f"{line}\n".encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the line written by `write_marker`, or an empty string if the marker is missing or truncated."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return ""
    stream = file_system.open(jvm_path)
    try:
        content = bytes(stream.readAllBytes())
    finally:
        stream.close()
    return content[:-1].decode() if content.endswith(b"\n") else ""
