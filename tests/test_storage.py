"""Tests for Parquet tables, batch and change logs, feed files and the scratch directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from roadtoll.schemas import FEED_ROW, INT, TEXT, schema_of
from roadtoll.sources.batch_log import BatchLog, ChangeLog
from roadtoll.sources.feed import read_feed_files, write_feed_files
from roadtoll.sources.files import read_marker
from roadtoll.sources.parquet_table import ParquetTable
from roadtoll.sources.scratch import materialize, scratch_folder, temporary_folder
from roadtoll.sources.stamps import initialize_once
from tests.comparison import assert_same_rows
from tests.inspection import parquet_files

SCHEMA = schema_of(key=INT, dep=TEXT)


@pytest.fixture
def table(spark, tmp_path):
    parquet_table = ParquetTable(spark, str(tmp_path), SCHEMA, "dep")
    parquet_table.overwrite(
        spark.createDataFrame(
            [(1, "01"), (2, "02"), (3, "02"), (4, None), (5, "05")], SCHEMA
        )
    )
    return parquet_table


def test_numeric_partition_values_are_read_as_strings(table):
    assert_same_rows(table.read().filter("dep = '01'").collect(), [(1, "01")])


def test_upsert_moves_and_deletes_rows_without_rewriting_other_partitions(
    spark, table, tmp_path
):
    untouched_files = parquet_files(tmp_path / "dep=05")
    changes = [
        (1, "02", False),
        (3, None, True),
        (4, None, True),
        (9, "a/=b", False),
        (10, None, True),
    ]
    for _ in range(2):
        table.upsert(
            spark.createDataFrame(changes, "key int, dep string, gone boolean"),
            ["key"],
            F.col("gone"),
        )
        assert_same_rows(
            table.read().collect(), [(1, "02"), (2, "02"), (5, "05"), (9, "a/=b")]
        )
    assert parquet_files(tmp_path / "dep=05") == untouched_files
    assert not (tmp_path / "dep=01").exists()


@pytest.mark.concurrent
def test_deleting_partition_preserves_similarly_named_partitions(spark, tmp_path):
    deleted_deps = ["NULL", "01", " 02", "it's", "2a"]
    retained_deps = [None, "1", "02", "its", "2A"]
    rows = list(enumerate(deleted_deps + retained_deps))
    parquet_table = ParquetTable(spark, str(tmp_path), SCHEMA, "dep")
    parquet_table.overwrite(spark.createDataFrame(rows, SCHEMA))
    parquet_table.upsert(
        spark.createDataFrame(rows[: len(deleted_deps)], SCHEMA),
        ["key"],
        deleted=F.lit(True),
    )
    assert_same_rows(parquet_table.read().collect(), rows[len(deleted_deps) :])


def test_upsert_failure_during_partition_overwrite_loses_no_rows(
    spark, table, tmp_path, monkeypatch
):
    def clear_partition_and_fail(*_):
        for file in parquet_files(tmp_path / "dep=02"):
            file.unlink()
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ParquetTable, "_write", clear_partition_and_fail)
        table.upsert(spark.createDataFrame([(1, "02")], SCHEMA), ["key"])
    assert_same_rows(
        table.read().collect(), [(1, "02"), (2, "02"), (3, "02"), (4, None), (5, "05")]
    )
    assert all(str(tmp_path) in file for file in table.read().inputFiles())
    table.upsert(spark.createDataFrame([(6, "05")], SCHEMA), ["key"])
    assert_same_rows(
        table.read().collect(),
        [(1, "02"), (2, "02"), (3, "02"), (4, None), (5, "05"), (6, "05")],
    )


@pytest.mark.concurrent
def test_batch_log_skips_partially_written_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    assert log.read().isEmpty()
    for batch_id in (0, 0, 1):
        log.write(spark.createDataFrame([(batch_id, "01")], SCHEMA), batch_id)
    (tmp_path / "batch_id=1/_SUCCESS").unlink()
    assert log.read().collect() == [(0, "01")]


@pytest.mark.concurrent
def test_change_log_reads_latest_snapshot_and_subsequent_changes(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=2)
    for batch_id in (0, 1, 2, 3, 3, 4):
        log.write(
            spark.createDataFrame([(batch_id, "once"), (None, str(batch_id))], SCHEMA),
            batch_id,
        )
    assert_same_rows(
        log.current().collect(), [*((n, "once") for n in range(5)), (None, "4")]
    )
    assert_same_rows(
        log.current(before=3).collect(), [*((n, "once") for n in range(3)), (None, "2")]
    )
    input_dirs = {Path(file).parts[-3:-1] for file in log.current().inputFiles()}
    assert input_dirs == {("snapshots", "batch_id=3"), ("changes", "batch_id=4")}


@pytest.mark.concurrent
def test_change_log_expiry_preserves_data_needed_by_retained_batches(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=2, keep=2)
    for batch_id in (*range(8), 7):
        log.write(spark.sql(f"SELECT {batch_id} AS key, 'once' AS dep"), batch_id)
    assert (log.snapshots.batch_ids(), log.changes.batch_ids()) == (
        [5, 7],
        [4, 5, 6, 7],
    )
    assert_same_rows(log.current().collect(), [(n, "once") for n in range(8)])
    assert_same_rows(log.current(before=7).collect(), [(n, "once") for n in range(7)])


@pytest.mark.concurrent
@pytest.mark.parametrize("dep", ["01", ' a,"b" \\', "two\r\nlines"])
def test_feed_files_round_trip_all_values(spark, tmp_path, dep):
    rows = [(1, dep, -1, date(2022, 5, 1), 0, 2)] * 2
    rows += [(2**63 - 1, None, None, date(1000, 1, 1), None, 1), (None,) * 6]
    write_feed_files(spark.createDataFrame(rows, FEED_ROW), str(tmp_path))
    assert_same_rows(read_feed_files(spark, str(tmp_path)).collect(), rows)


@pytest.mark.concurrent
def test_marker_without_trailing_newline_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "_MARKER").write_text("cut sho")
    assert read_marker(spark, str(tmp_path / "_MARKER")) == ""


def test_initialize_once_reruns_only_after_failure_and_warns_on_changed_input(
    spark, tmp_path, caplog
):
    calls = []
    with pytest.raises(IndexError):
        initialize_once(spark, str(tmp_path), calls.pop, "input")
    for fingerprint in ("input", "input", "other input"):
        initialize_once(
            spark, str(tmp_path), lambda: calls.append("filled"), fingerprint
        )
    assert calls == ["filled"] and len(caplog.messages) == 1


@pytest.mark.concurrent
def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(
        conf={"spark.master": "yarn"}, sparkContext=context
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "anything")


@pytest.mark.concurrent
def test_temporary_folder_is_retained_only_on_failure(spark):
    with temporary_folder(spark, "succeeds") as success_dir:
        spark.range(1).write.parquet(success_dir)
    with pytest.raises(OSError), temporary_folder(spark, "fails") as failure_dir:
        spark.range(1).write.parquet(failure_dir)
        raise OSError("made-up failure")
    assert Path(failure_dir).exists() and not Path(success_dir).exists()
