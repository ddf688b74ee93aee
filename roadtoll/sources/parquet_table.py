"""Plain Parquet tables that support full overwrites and partition-level upserts."""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from roadtoll.operators.dedup import count_row_versions
from roadtoll.operators.joins import null_safe_join
from roadtoll.sources.batch_log import empty_dataframe
from roadtoll.sources.files import child_names, read_marker, write_marker
from roadtoll.sources.scratch import write_and_read_back, temporary_folder
from roadtoll.sources.stamps import read_fingerprint, stamping

BLOCK = "number_block"

# An accident number is a year followed by a nine-digit serial. Blocks of a million serials cap the block count at a
# thousand and colocate accidents registered at about the same time.
SERIALS_PER_BLOCK = 1_000_000


@dataclass(frozen=True)
class ParquetTable:
    """A directory of Parquet files with a fixed schema and a single writer.

    `partition_by` names a low-cardinality string or integer partition column. `blocks_of` names an accident number
    column whose blocks add another partition level. Rows are rebalanced by partition before a write, so a small
    partition gets one file and a skewed one is split across many tasks. With only a few partitions, disable
    `rebalance` to avoid that shuffle.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    rebalance: bool = True
    blocks_of: str | None = None

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to the blocks containing the accident numbers in `near`.

        An interrupted update is read as if it had completed.
        """
        df = self._read(self.path)
        if update := self._pending_update():
            df = df.filter(~self._in_folders(update["touched"])).union(
                self._read(self._staged)
            )
        return self._near(df, near).drop(BLOCK)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table, including partitions that have no rows in `df`."""
        if self._pending_update():
            write_marker(self.spark, self._pending, "")
        self._write(self._with_block(df.select(*self.schema.names)), "static")

    def upsert(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        deleted: Column | None = None,
        version: Sequence[str] = (),
    ) -> None:
        """Upsert `changes_df`, replacing all existing rows with the same `keys`. Rows matching `deleted` are deletes.

        Only the blocks of the changed accident numbers are scanned, and only partitions that gain or lose a row are
        rewritten. Their new content is first staged alongside the table, so the next upsert, from any process,
        completes an interrupted one. If keys are unique and the `version` columns identify a row's content,
        changes that are already applied are treated as no-ops.
        """
        self._finish_pending_update()
        with temporary_folder(self.spark, "upsert") as temp_dir:
            changes_df = write_and_read_back(changes_df, temp_dir)
            upserts_df = (
                changes_df if deleted is None else changes_df.filter(~deleted)
            ).select(*self.schema.names)
            if any(
                not name.startswith(("_", "."))
                for name in child_names(self.spark, self.path)
            ):
                self._replace(
                    changes_df.select(*keys).distinct(),
                    self._with_block(upserts_df),
                    version,
                )
            else:
                with stamping(
                    self.spark, self.path, read_fingerprint(self.spark, self.path)
                ):
                    self.overwrite(upserts_df)

    def _replace(
        self, changed_keys_df: DataFrame, upserts_df: DataFrame, version: Sequence[str]
    ) -> None:
        table_df = self._read(self.path)
        keys = changed_keys_df.columns
        existing_df = self._near(table_df, changed_keys_df)
        diff_cols = [*keys, *self._levels, *version]
        matched_df = null_safe_join(
            existing_df.select(*diff_cols).distinct(), changed_keys_df, keys, "semi"
        )
        diff_df = matched_df.union(upserts_df.select(*diff_cols))
        touched = self._folders(
            count_row_versions(diff_df).filter(F.col("n_rows") == 1)
            if version
            else diff_df
        )
        if not touched:
            return
        merged_df = null_safe_join(existing_df, changed_keys_df, keys, "anti").union(
            upserts_df
        )
        emptied = touched - self._folders(
            write_and_read_back(
                merged_df.filter(self._in_folders(touched)), self._staged
            )
        )
        if emptied:
            remaining = {
                partition[:1]
                for partition in (touched | self._folders(table_df)) - emptied
            }
            emptied = {
                partition if partition[:1] in remaining else partition[:1]
                for partition in emptied
                if partition
            }
        update = {
            "touched": list(touched),
            "emptied": list(emptied),
            "stamp": read_fingerprint(self.spark, self.path),
        }
        write_marker(self.spark, self._pending, json.dumps(update))
        self._finish_pending_update()

    @property
    def _levels(self) -> list[str]:
        return [name for name in (self.partition_by, self.blocks_of and BLOCK) if name]

    @property
    def _update_folder(self) -> str:
        """The staging directory: inside the table, or next to an unpartitioned one, which updates fully overwrite."""
        return f"{self.path}/_update" if self._levels else f"{self.path}.update"

    @property
    def _pending(self) -> str:
        return f"{self._update_folder}/_PENDING"

    @property
    def _staged(self) -> str:
        return f"{self._update_folder}/staged"

    def _pending_update(self) -> dict:
        return json.loads(read_marker(self.spark, self._pending) or "{}")

    def _finish_pending_update(self) -> None:
        update = self._pending_update()
        if not update:
            return
        with stamping(self.spark, self.path, update["stamp"], blank_first=False):
            self._write(self._read(self._staged), "dynamic")
            for partition in update["emptied"]:
                self._empty_folder(dict(zip(self._levels, partition)))
        write_marker(self.spark, self._pending, "")
        write_and_read_back(empty_dataframe(self.spark, self.schema), self._staged)

    def _read(self, path: str) -> DataFrame:
        """Read with an explicit schema so that a partition such as `dep=01` is not inferred as the integer 1."""
        return (
            self.spark.read.schema(self._stored_schema)
            .parquet(path)
            .select(*self._stored_schema.names)
        )

    @property
    def _stored_schema(self) -> StructType:
        return (
            StructType([*self.schema, StructField(BLOCK, IntegerType())])
            if self.blocks_of
            else self.schema
        )

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        if self._levels and self.rebalance:
            df = df.hint("rebalance", *self._levels)
        writer = df.write.partitionBy(self._levels).mode("overwrite")
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(self.path)

    def _empty_folder(self, partition_values: dict[str, str | int | None]) -> None:
        """Clear a partition with a static overwrite, since a dynamic overwrite skips partitions that get no rows."""
        reader = self.spark.read.schema(self._stored_schema).option(
            "partitionOverwriteMode", "static"
        )
        partition_spec = ", ".join(
            f"{name} = :{name}" if name in partition_values else name
            for name in self._levels
        )
        self.spark.sql(
            f"INSERT OVERWRITE {{table}} PARTITION ({partition_spec}) SELECT * FROM {{no_rows}}",
            args=partition_values,
            table=reader.parquet(self.path),
            no_rows=empty_dataframe(self.spark, self._stored_schema).drop(
                *partition_values
            ),
        )

    def _with_block(self, df: DataFrame) -> DataFrame:
        if not self.blocks_of:
            return df
        return df.withColumn(
            BLOCK, (F.pmod(self.blocks_of, 10**9) / SERIALS_PER_BLOCK).cast("int")
        )

    def _near(self, table_df: DataFrame, keys_df: DataFrame | None) -> DataFrame:
        if keys_df is None or not self.blocks_of:
            return table_df
        blocks = self._with_block(keys_df).select(BLOCK).distinct().collect()
        return table_df.filter(_null_safe_isin(BLOCK, {block for (block,) in blocks}))

    def _folders(self, df: DataFrame) -> set[tuple]:
        """Collect the distinct partition values. The result is no larger than Spark's own listing of the table."""
        return {tuple(row) for row in df.select(*self._levels).distinct().collect()}

    def _in_folders(self, partitions: Collection[Sequence]) -> Column:
        if not self._levels:
            return F.lit(True)

        def encode_partition(values: Sequence) -> str:
            return "/".join("" if value is None else f"={value}" for value in values)

        parts = (
            F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit(""))
            for name in self._levels
        )
        return F.concat_ws("/", *parts).isin(
            [encode_partition(values) for values in partitions]
        )


def _null_safe_isin(col_name: str, values: set) -> Column:
    in_values = F.col(col_name).isin([value for value in values if value is not None])
    return in_values | F.col(col_name).isNull() if None in values else in_values
