"""Tests for streaming jobs across micro-batches, including restarts, replayed batches and late-arriving files."""

import os
from datetime import timedelta
from itertools import product
from pathlib import Path

import pytest

from roadtoll.catalog import QUERIES
from roadtoll.plain_sql import plain_sql
from roadtoll.sources.feed import read_message_stream
from roadtoll.streaming import delivery_totals, messages, silver_updates, time_windows
from roadtoll.streaming.runner import StreamJob
from tests import made_up
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.made_up import NOON, add_file, message, write_csv, write_tables

STREAMING_TABLES = (
    "person_feed",
    "outcome_notices",
    "accident_revisions",
    "delivery_lines",
)
FEED_HEADER = "num_acc,dep,atm,date_accident,heure,grav"


def make_feed_stream(spark, base_dir: Path, *batches: list[dict]):
    """Append each list of messages to the feed and return a stream that reads one list per micro-batch."""
    for batch in batches:
        add_file(base_dir / "data", "person_feed", batch)
    return read_message_stream(spark, str(base_dir / "data"), files_per_batch=1)


def delete_last_commits(job_dir: Path) -> None:
    """Delete each query's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in (
        first_commit.parent for first_commit in job_dir.glob("checkpoints/*/commits/0")
    ):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "name",
    [
        "stream_revision_merge",
        "stream_outcome_join",
        "stream_surge_alerts",
        "stream_accident_state",
        "stream_daily_upsert",
        "stream_hourly_windows",
        "stream_sliding_week",
        "stream_report_bursts",
        "stream_dedup",
        "stream_clean_persons",
        "stream_delivery_run",
    ],
)
def test_restarted_stream_matches_reference_sql(spark, tmp_path, name):
    tables = made_up.make_edge_case_tables(seed=3)
    data_dir = write_tables(tmp_path / "data", growing=STREAMING_TABLES, **tables)
    job = StreamJob(spark, str(tmp_path), files_per_batch=1)
    for parts in ([], [2, 0], [1]):
        delete_last_commits(tmp_path)
        for table, part in product(STREAMING_TABLES, parts):
            add_file(tmp_path / "data", table, tables[table][part::3])
        result = QUERIES[name](spark, data_dir, job)
    assert_matches_sql(result, data_dir, plain_sql(name))


def test_query_inherits_caller_session_config_without_modifying_it(
    spark, tmp_path, monkeypatch
):
    session, batch_conf = spark.newSession(), {}
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    # Mimic SparkSession.builder applying a cluster config after the session has started.
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.executor.memory", "3g"
    )
    for method in ("set", "unset"):
        monkeypatch.setattr(
            session.conf, method, lambda *setting: pytest.fail(f"changed {setting}")
        )
    feed = make_feed_stream(session, tmp_path, [message(1)])
    job = StreamJob(session, str(tmp_path))
    query = job.each_batch(
        feed,
        "probe",
        lambda batch, _: batch_conf.update(batch.sparkSession.conf.getAll),
        True,
    )
    query.awaitTermination()
    assert batch_conf["spark.sql.session.timeZone"] == "Asia/Tokyo"
    assert "RocksDB" in batch_conf["spark.sql.streaming.stateStore.providerClass"]
    assert (
        session.sql("SHOW VIEWS IN global_temp")
        .filter("namespace = 'global_temp'")
        .isEmpty()
    )


@pytest.mark.concurrent
def test_surge_alert_fires_once_in_batch_that_exceeds_threshold(spark, tmp_path):
    baseline = spark.createDataFrame([("01", 2.5)], "dep string, daily_mean double")
    first_five = [message(n) for n in range(5)]
    for batches in ([first_five * 2, [message(5)]], [[message(5), message(6)]]):
        delete_last_commits(tmp_path)
        feed = make_feed_stream(spark, tmp_path, *batches)
        surges = time_windows.start_surge_alerts(
            feed, baseline, StreamJob(spark, str(tmp_path))
        ).wait()
    assert surges.collect() == [("01", NOON.date(), 7, 2.5)]
    assert spark.read.parquet(f"{tmp_path}/alerts").select(
        "batch_id", "n_persons"
    ).collect() == [(1, 6)]


@pytest.mark.concurrent
def test_late_rows_and_rows_without_valid_hour_are_quarantined(spark, tmp_path):
    just_in_time = message(1, 24 * 60, grav=2)
    just_too_late = message(2, 24 * 60 + 1, grav=2)
    feed = make_feed_stream(
        spark, tmp_path, [just_in_time, just_too_late, message(3, heure=24)]
    )
    windows = time_windows.start_hourly_windows(
        feed, StreamJob(spark, str(tmp_path))
    ).wait()
    assert windows.collect() == [(NOON - timedelta(hours=1), 1, 1, 1)]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/set_aside").select("report_id").collect(),
        [(2,), (3,)],
    )


@pytest.mark.concurrent
def test_emits_only_accidents_updated_in_batch(spark, tmp_path):
    for batch in (
        [message(1, grav=3), message(2, num_acc=2)],
        [message(1, 10, grav=2)],
    ):
        messages.start_accident_records(
            make_feed_stream(spark, tmp_path, batch), StreamJob(spark, str(tmp_path))
        ).wait()
    emitted = spark.read.parquet(f"{tmp_path}/accident_records/changes")
    records = emitted.select(
        "batch_id", "num_acc", "n_persons", "n_killed", "worst_grav"
    )
    assert_same_rows(
        records.collect(), [(0, 1, 1, 0, 3), (0, 2, 1, 0, 1), (1, 1, 1, 1, 2)]
    )


@pytest.mark.concurrent
def test_late_message_merges_two_sessions(spark, tmp_path):
    feed = make_feed_stream(
        spark,
        tmp_path,
        [message(1, 0), message(2, 60), message(3, 90.5)],
        [message(4, 30)],
    )
    sessions = messages.start_report_sessions(
        feed, StreamJob(spark, str(tmp_path))
    ).wait()
    expected = [(NOON, 3), (NOON + timedelta(minutes=90.5), 1)]
    assert_same_rows(sessions.select("burst_start", "n_messages").collect(), expected)


@pytest.mark.concurrent
def test_person_intake_validates_files_and_appends_rows_exactly_once(spark, tmp_path):
    header = made_up.header_line("persons")
    input_dir = tmp_path / "inbox"
    write_csv(
        input_dir / "week [1] 100%.csv", [header, "1;a;;;;;2", "1;a;;;;;2", "1;b;;;;;0"]
    )
    assert (
        silver_updates.start_person_intake(
            str(input_dir), StreamJob(spark, str(tmp_path))
        )
        .wait()
        .count()
        == 1
    )

    delete_last_commits(tmp_path)
    write_csv(input_dir / "late/b.csv", [header, '01;"a";;;;;2', "2;c;;;;;1"])
    write_csv(
        input_dir / "refused.csv",
        [header.replace("grav;sexe", "sexe;grav"), "3;d;;;;;1;1"],
    )
    stream = silver_updates.start_person_intake(
        str(input_dir), StreamJob(spark, str(tmp_path), "100 milliseconds")
    )
    try:
        assert_same_rows(
            stream.catch_up().select("num_acc", "id_usager").collect(),
            [(1, "a"), (2, "c")],
        )
    finally:
        stream.stop()


@pytest.mark.concurrent
def test_delivery_totals_handle_late_accident_and_department_change(spark, tmp_path):
    def ingest(name: str, **tables: list[dict]) -> list:
        delete_last_commits(tmp_path)
        for kind in ("accidents", "persons"):
            lines = [
                made_up.header_line(kind),
                *(made_up.csv_line(kind, row) for row in tables.get(kind, [])),
            ]
            write_csv(tmp_path / f"bronze/{kind}/{name}.csv", lines)
        job = StreamJob(spark, str(tmp_path))
        return (
            delivery_totals.start_delivery_totals(f"{tmp_path}/bronze", job)
            .wait()
            .collect()
        )

    killed = made_up.person(1, "a", 2)
    uninjured = made_up.person(1, "b")
    assert ingest("first", persons=[killed]) == []
    assert ingest(
        "second", accidents=[made_up.accident(1, dep="02")], persons=[killed]
    ) == [("02", 1, 1, 1, 1)]
    assert ingest(
        "third", accidents=[made_up.accident(1, dep="01")], persons=[uninjured]
    ) == [("01", 1, 1, 2, 1)]
