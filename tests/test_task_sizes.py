"""Tests that audits grouping by high-cardinality keys scale task count, not task size, with their input."""

import uuid

import pytest

from roadtoll.quality.consistency import referential_integrity
from roadtoll.quality.profiling import column_profile, key_skew_report
from tests.made_up import person, write_tables

_ROWS_PER_TASK = 10


@pytest.fixture
def n_tasks(spark, monkeypatch) -> int:
    monkeypatch.setattr("roadtoll.operators.sizing.ROWS_PER_TASK", _ROWS_PER_TASK)
    return 5 * spark.sparkContext.defaultParallelism + 20


@pytest.fixture
def persons_dir(tmp_path, n_tasks) -> str:
    return write_tables(
        tmp_path, persons=[person(n, f"p{n}") for n in range(n_tasks * _ROWS_PER_TASK)]
    )


def collect_rows_and_max_tasks(spark, query, data_dir: str) -> tuple[list, int]:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    original_conf = spark.conf.getAll
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = query(spark, data_dir)
        rows = result.collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert result.sparkSession is spark and spark.conf.getAll == original_conf
    tracker = sc.statusTracker()
    stage_ids = [
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    return rows, max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


def test_referential_integrity_bounds_task_size(spark, persons_dir, n_tasks):
    rows, max_tasks = collect_rows_and_max_tasks(
        spark, referential_integrity, persons_dir
    )
    findings = ("person_without_accident", "person_without_vehicle")
    accident_ids = range(n_tasks * _ROWS_PER_TASK)
    assert sorted(rows) == [
        (finding, n, 1) for finding in findings for n in accident_ids
    ]
    assert max_tasks >= n_tasks


def test_column_profile_bounds_task_size(spark, persons_dir, n_tasks):
    rows, max_tasks = collect_rows_and_max_tasks(spark, column_profile, persons_dir)
    n_rows = n_tasks * _ROWS_PER_TASK
    assert (
        len(rows) == 60
        and ("persons", "num_acc", 0, n_rows, "0", str(n_rows - 1), "0", 1) in rows
    )
    assert max_tasks >= n_tasks


def test_key_skew_report_bounds_task_size(spark, persons_dir, n_tasks):
    rows, max_tasks = collect_rows_and_max_tasks(spark, key_skew_report, persons_dir)
    assert sorted(row[:4] for row in rows) == [
        ("persons.num_acc", n + 1, str(n), 1) for n in range(10)
    ]
    assert max_tasks >= n_tasks
