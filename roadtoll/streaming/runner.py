"""Streaming query lifecycle management (start, await, stop) and output sinks."""

import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadtoll.session import isolated_session, task_count
from roadtoll.sources.batch_log import BatchLog, ChangeLog, empty_dataframe
from roadtoll.sources.feed import file_stream
from roadtoll.sources.files import make_folder
from roadtoll.sources.scratch import scratch_folder

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Disabled so that starting a job twice fails instead of stopping the active run.
_STOP_ACTIVE_RUN_KEY = "spark.sql.streaming.stopActiveRunOnRestart"

# Keep state that grows with the feed on disk rather than on the heap, and checkpoint only its changelog.
# Row count tracking is disabled because it costs a lookup per write. Session settings override these defaults.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Each state partition costs a task and a file per micro-batch. A partition that only merges partial aggregates
# for low-cardinality keys can serve this many input tasks.
_TASKS_PER_SMALL_PARTITION = 8

_POLL_SECONDS = 0.05

RETAINED_BATCHES = 100


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode.

    `dropDuplicates` would shuffle all duplicates of a row to one task; partial aggregation merges them before the
    shuffle. The batch timestamp is stored in the checkpoint, so a replayed batch emits the same rows.
    """
    is_new = F.min("_batch") == F.max("_batch")
    flagged_df = (
        df.withColumn("_batch", F.current_timestamp())
        .groupBy(*df.columns)
        .agg(is_new.alias("_new"))
    )
    return flagged_df.filter("_new").drop("_new")


@dataclass(frozen=True)
class RunningQueries:
    """Started streaming queries, ordered upstream first, and a function that reads their current output."""

    queries: Sequence[StreamingQuery]
    result: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until all queries terminate and return the result. If one fails, stop the others."""
        try:
            pending = list(self.queries)
            while pending:
                # Poll in Python rather than block in the JVM, so Ctrl-C works without breaking the Py4J connection.
                time.sleep(_POLL_SECONDS)
                pending = [
                    query
                    for query in pending
                    if query.isActive or not query.awaitTermination(1)
                ]
        finally:
            self.stop()
        return self.result()

    def catch_up(self) -> DataFrame:
        """Block until all available files are processed and return the result, leaving the queries running."""
        for query in self.queries:
            query.processAllAvailable()
        return self.result()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's trigger settings and the folder for its checkpoints and output tables.

    With an `interval` such as "5 seconds", the queries run until stopped. Without one, they process the available
    files and terminate. A job restarted on the same folder resumes from its checkpoints. Each micro-batch reads
    `files_per_batch` new files, by default enough to keep all tasks busy. The first `rows_shown` rows of a
    report are printed whenever it is published.

    Results can be read as of any of the last `batches_kept` batches. A run's older output is deleted once later
    batches supersede it; None retains everything. Each query runs in an isolated session initialised with the
    settings of `spark`.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    files_per_batch: int | None = None
    rows_shown: int = 0
    batches_kept: int | None = RETAINED_BATCHES

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "StreamJob":
        """Create a job that runs once in a new scratch folder."""
        return cls(spark, scratch_folder(spark, "stream"))

    def publish(
        self,
        agg_df: DataFrame,
        name: str,
        sort_cols: Sequence[Column | str],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> RunningQueries:
        """Write a full, sorted snapshot of a low-cardinality aggregate after each batch, applying `transform` first."""
        empty_df = transform(empty_dataframe(self.spark, agg_df.schema))
        snapshots = BatchLog(
            self.spark, f"{self.folder}/{name}", empty_df.schema, self.batches_kept
        )

        def write_snapshot(batch_df: DataFrame, batch_id: int) -> None:
            # A global sort would run the stateful stage twice, once for sampling. Each snapshot is one small file.
            snapshots.write(
                transform(batch_df).repartition(1).sortWithinPartitions(*sort_cols),
                batch_id,
            )
            if self.rows_shown:
                print(f"{name} after batch {batch_id}")
                snapshots.batch(batch_id).show(self.rows_shown, truncate=False)

        def read_latest() -> DataFrame:
            batch_ids = snapshots.batch_ids()
            return (snapshots.batch(batch_ids[-1]) if batch_ids else empty_df).orderBy(
                *sort_cols
            )

        partitions = max(task_count(self.spark) // _TASKS_PER_SMALL_PARTITION, 1)
        writer = self._in_own_session(agg_df, partitions=partitions).writeStream
        return RunningQueries(
            [
                self._start(
                    writer.outputMode("complete").foreachBatch(write_snapshot), name
                )
            ],
            read_latest,
        )

    def log_changes(
        self,
        agg_df: DataFrame,
        name: str,
        keys: Sequence[str],
        large_state: bool = False,
    ) -> RunningQueries:
        """Write each batch's updated aggregate rows to a change log. The result has the latest row per key."""
        change_log = ChangeLog(
            self.spark,
            f"{self.folder}/{name}",
            agg_df.schema,
            keys,
            keep=self.batches_kept,
        )
        return RunningQueries(
            [self.each_batch(agg_df, name, change_log.write, large_state)],
            change_log.current,
        )

    def append(self, df: DataFrame, name: str) -> RunningQueries:
        """Append each row to a Parquet table exactly once."""
        path = f"{self.folder}/{name}"
        writer = self._in_own_session(df, large_state=True).writeStream
        query = self._start(writer.format("parquet").option("path", path), name)
        return RunningQueries(
            [query], lambda: self.spark.read.schema(df.schema).parquet(path)
        )

    def each_batch(
        self,
        df: DataFrame,
        name: str,
        process_batch: Callable[[DataFrame, int], None],
        large_state: bool = False,
    ) -> StreamingQuery:
        """Call `process_batch` with each batch's new or updated rows and its ID. Failed batches are replayed."""
        writer = self._in_own_session(df, large_state).writeStream
        return self._start(
            writer.outputMode("update").foreachBatch(process_batch), name
        )

    def relay(
        self,
        df: DataFrame,
        name: str,
        transform: Callable[[DataFrame, int], DataFrame],
        start_downstream: Callable[[DataFrame], RunningQueries],
        schema: StructType | None = None,
    ) -> RunningQueries:
        """Apply `transform` to each micro-batch, stage the output, and pass it as a stream to `start_downstream`.

        A streaming query can do little preprocessing before its stateful shuffle, whereas a batch transform can
        pre-aggregate skewed keys. A batch's output may be written twice after a failure, so the downstream queries
        must tolerate duplicates. If `schema` is omitted, it is inferred by running `transform` on an empty DataFrame.
        """
        folder = f"{self.folder}/{name}"
        make_folder(self.spark, folder)
        schema = schema or transform(empty_dataframe(self.spark, df.schema), 0).schema
        upstream = self.each_batch(
            df,
            name,
            lambda batch_df, batch_id: transform(batch_df, batch_id)
            .write.mode("append")
            .parquet(folder),
        )
        return self.after(
            upstream,
            lambda: start_downstream(
                file_stream(self.spark).schema(schema).parquet(folder)
            ),
        )

    def after(
        self, upstream: StreamingQuery, start_downstream: Callable[[], RunningQueries]
    ) -> RunningQueries:
        """Start the downstream queries alongside `upstream`, or after it terminates if the job has no interval."""
        try:
            if not self.interval:
                upstream.awaitTermination()
            downstream = start_downstream()
        except BaseException:
            upstream.stop()
            raise
        return RunningQueries([upstream, *downstream.queries], downstream.result)

    def write_files(
        self,
        df: DataFrame,
        name: str,
        build_writer: Callable[[DataFrame, str], DataStreamWriter],
    ) -> StreamingQuery:
        """Write a stream to files in the folder `name`. The sink's metadata log gives readers exactly-once output."""
        folder = f"{self.folder}/{name}"
        return self._start(
            build_writer(self._in_own_session(df), folder).option("path", folder), name
        )

    def _in_own_session(
        self, df: DataFrame, large_state: bool = False, partitions: int | None = None
    ) -> DataFrame:
        """Rebind the stream to an isolated session so its settings do not affect concurrently planned jobs."""
        settings = (_ROCKSDB_SETTINGS if large_state else {}) | self.spark.conf.getAll
        settings |= {
            _SHUFFLE_PARTITIONS_KEY: str(partitions or task_count(self.spark)),
            _STOP_ACTIVE_RUN_KEY: "false",
        }
        session = isolated_session(self.spark, settings)
        # A global temp view is the only way to share a plan between sessions.
        view_name = f"stream_{uuid.uuid4().hex}"
        df.createGlobalTempView(view_name)
        try:
            return session.table(
                f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
        finally:
            session.catalog.dropGlobalTempView(view_name)

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.queryName(f"{name} in {self.folder}").trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.folder}/checkpoints/{name}")
