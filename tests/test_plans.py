"""Tests for the physical plan properties that matter most on large tables."""

import re

import pytest

from roadtoll.analyses.road_users import safety_equipment_effect
from roadtoll.analyses.timeline import yearly_trend
from roadtoll.plans import gold, silver
from roadtoll.plans.cleaning import CleanTables
from roadtoll.quality.profiling import key_skew_report
from tests.inspection import LARGE_DATA_SETTINGS, explain_plan, settings


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


def test_department_extract_prunes_partitions(spark, small_dir):
    scans = re.findall(
        r"PartitionFilters: \[.+\]",
        explain_plan(silver.department_extract(spark, small_dir)),
    )
    assert scans and all("= 01" in scan for scan in scans)


def test_cleaning_and_join_share_one_shuffle_and_prune_columns(spark, small_dir):
    counts = gold.department_road_counts(spark, small_dir)
    assert explain_plan(counts, "simple").count("Exchange") == 3
    assert "struct<num_acc:bigint,catr:int>" in explain_plan(
        counts
    ) and "adr:string" not in explain_plan(counts)


def test_roads_are_broadcast_only_within_row_limit(spark, small_dir):
    assert "BroadcastHashJoin" in explain_plan(
        gold.department_road_counts_broadcast(spark, small_dir)
    )
    assert "Broadcast" not in explain_plan(
        gold.department_road_counts_broadcast(spark, small_dir, max_rows=100)
    )


def test_yearly_trend_pushes_down_fatality_filter(spark, small_dir):
    assert "EqualTo(grav,2)" in explain_plan(yearly_trend(spark, small_dir))


def test_partial_window_group_limit_is_applied_before_shuffle(spark, small_dir):
    for df in (
        CleanTables.from_raw(spark, small_dir).accidents(),
        key_skew_report(spark, small_dir),
    ):
        assert re.search(r"WindowGroupLimit .*, Partial", explain_plan(df, "simple"))


@pytest.fixture
def as_if_many_tasks(monkeypatch):
    """Raise the task count so that the catch-all accident number is treated as a skewed key."""
    monkeypatch.setattr("roadtoll.operators.joins.task_count", lambda spark: 200)


def test_salted_join_filters_persons_by_department_before_aggregation(
    spark, small_dir, as_if_many_tasks
):
    plan = explain_plan(silver.department_extract(spark, small_dir), "simple")
    assert "Aggregate" not in re.split(r"Join \[num_acc#\w+, _salt", plan)[1]


def test_occupant_filter_is_pushed_down_below_salted_joins(
    spark, small_dir, as_if_many_tasks
):
    plan = explain_plan(safety_equipment_effect(spark, small_dir))
    assert "_salt" in plan and "In(catu, [1,2])" in plan
