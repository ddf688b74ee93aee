"""Per-batch result storage with idempotent writes."""

import math
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from roadtoll.operators.dedup import first_per_key
from roadtoll.operators.joins import union_all
from roadtoll.sources.files import child_names, exists, hadoop_path

BATCH_ID = "batch_id"

# Completed batches are identified by their _SUCCESS marker, which some clusters disable.
_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class BatchLog:
    """A Parquet table with one `batch_id=N` partition per batch.

    When later batches supersede earlier ones, set `keep` to retain only the last `keep` partitions created by this
    instance. Pre-existing partitions are never deleted.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keep: int | None = None
    _made: deque[str] = field(
        default_factory=deque, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if self.keep is not None and self.keep < 2:
            raise ValueError(
                "Keep at least two batches: one that is run again starts from the one before it."
            )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any previous attempt."""
        batch_dir = self._folder(batch_id)
        will_expire = self.keep is not None and not exists(self.spark, batch_dir)
        df.write.mode("overwrite").option(_MARK_SUCCESS, True).parquet(batch_dir)
        if will_expire:
            self._made.append(batch_dir)
            if len(self._made) > self.keep:
                file_system, expired_path = hadoop_path(
                    self.spark, self._made.popleft()
                )
                file_system.delete(expired_path, True)

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return completed batch IDs in order. Batches are written sequentially, so only the last can be partial."""
        prefix = f"{BATCH_ID}="
        names = [
            name
            for name in child_names(self.spark, self.path)
            if name.startswith(prefix)
        ]
        ids = sorted(int(name.removeprefix(prefix)) for name in names)
        if ids and not self.has(ids[-1]):
            ids.pop()
        return [batch_id for batch_id in ids if before is None or batch_id < before]

    def has(self, batch_id: int) -> bool:
        return exists(self.spark, f"{self._folder(batch_id)}/_SUCCESS")

    def batch(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._folder(batch_id))

    def latest(self, before: int | None = None) -> DataFrame:
        """Return the latest completed batch (with an ID below `before`, if given), or an empty DataFrame if none."""
        if before and self.has(before - 1):
            return self.batch(before - 1)
        batch_ids = self.batch_ids(before)
        return (
            self.batch(batch_ids[-1])
            if batch_ids
            else empty_dataframe(self.spark, self.schema)
        )

    def read(self) -> DataFrame:
        """Read all completed batches."""
        batch_ids = self.batch_ids()
        if not batch_ids:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(
            StructType([*self.schema, StructField(BATCH_ID, LongType())])
        )
        return (
            reader.parquet(self.path)
            .filter(F.col(BATCH_ID) <= batch_ids[-1])
            .drop(BATCH_ID)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_ID}={batch_id}"


@dataclass(frozen=True)
class ChangeLog:
    """A keyed table in which each batch stores only its changed rows.

    A full snapshot is also written every `snapshot_every` batches, so a read needs only one snapshot and the
    subsequent changes, however long the job has run. With `keep`, both expire as in a `BatchLog` once none of
    the last `keep` batches depends on them.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    snapshot_every: int = 50
    keep: int | None = None

    @cached_property
    def changes(self) -> BatchLog:
        retention = self.keep and self.keep + self.snapshot_every
        return BatchLog(self.spark, f"{self.path}/changes", self.schema, retention)

    @cached_property
    def snapshots(self) -> BatchLog:
        retention = self.keep and math.ceil(self.keep / self.snapshot_every) + 1
        return BatchLog(self.spark, f"{self.path}/snapshots", self.schema, retention)

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's new or updated rows. `changes_df` must have at most one row per key."""
        self.changes.write(changes_df, batch_id)
        if (batch_id + 1) % self.snapshot_every == 0:
            snapshot = self._last_per_key(
                [*self._layers(before=batch_id), self.changes.batch(batch_id)]
            )
            self.snapshots.write(snapshot, batch_id)

    def current(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key across completed batches (with IDs below `before`, if given)."""
        return self._last_per_key(self._layers(before))

    def _layers(self, before: int | None) -> list[DataFrame]:
        """Return the latest snapshot and later changes, scanning backwards so a running job never lists all batches."""
        layers = []
        for batch_id in reversed(
            range(
                max(self.changes.batch_ids(), default=-1) + 1
                if before is None
                else before
            )
        ):
            if self.snapshots.has(batch_id):
                return [self.snapshots.batch(batch_id), *layers]
            if self.changes.has(batch_id):
                layers.insert(0, self.changes.batch(batch_id))
        return layers

    def _last_per_key(self, layers: list[DataFrame]) -> DataFrame:
        if len(layers) < 2:
            return layers[0] if layers else empty_dataframe(self.spark, self.schema)
        unioned = union_all(
            df.withColumn("_layer", F.lit(i)) for i, df in enumerate(layers)
        )
        return first_per_key(unioned, self.keys, [F.desc("_layer")]).drop("_layer")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
