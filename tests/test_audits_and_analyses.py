"""Tests that audits and analyses detect patterns injected into synthetic data without false positives."""

from datetime import timedelta

import pytest

from roadtoll.analyses.areas import compute_smoothed_fatal_shares
from roadtoll.analyses.road_users import compute_equipment_risk_ratios
from roadtoll.quality.drift import code_drift
from roadtoll.quality.repairs import coordinate_repairs, department_code_repairs
from roadtoll.quality.timeliness import feed_nowcast
from tests.comparison import assert_same_rows
from tests.made_up import NOON, accident, message, write_tables

pytestmark = pytest.mark.concurrent

DEPARTMENTS = [
    {"dep": dep, "dep_name": "Made-up", "region_code": "R1"} for dep in ("01", "2A")
]


def test_coordinate_errors_are_repaired_only_in_known_departments(spark, tmp_path):
    raw_coords = [("48,5", "2,25")] * 9 + [
        ("2,25", "48,5"),
        ("-48,5", "2,25"),
        ("48,5", "-2,25"),
        ("10", "10"),
    ]
    accidents = [
        accident(n, lat=lat, lon=lon) for n, (lat, lon) in enumerate(raw_coords)
    ]
    unknown_dep_rows = [
        row | {"accident_id": row["accident_id"] + 100, "dep": "999"}
        for row in accidents
    ]
    data_dir = write_tables(
        tmp_path, accidents=accidents + unknown_dep_rows, departments=DEPARTMENTS
    )
    repairs = coordinate_repairs(spark, data_dir).select(
        "num_acc", "slip", "lat_repaired", "lon_repaired"
    )
    expected_repairs = [
        (9, "swapped", 48.5, 2.25),
        (10, "lat_sign", 48.5, 2.25),
        (11, "lon_sign", 48.5, 2.25),
    ]
    assert_same_rows(repairs.collect(), [*expected_repairs, (12, None, None, None)])


def test_department_code_repair_prefers_commune_over_spelling(spark, tmp_path):
    places = [
        ("01", "a"),
        ("01", "a"),
        ("2A", "a"),
        ("1", "b"),
        (" 2a", "b"),
        ("2a", "a"),
        (None, "a"),
        ("999", "b"),
    ]
    accidents = [accident(n, dep=dep, com=com) for n, (dep, com) in enumerate(places)]
    data_dir = write_tables(tmp_path, accidents=accidents, departments=DEPARTMENTS)
    repairs = department_code_repairs(spark, data_dir).select(
        "num_acc", "dep_repaired", "evidence"
    )
    expected_repairs = [
        (3, "01", "spelling"),
        (4, "2A", "spelling"),
        (5, "01", "commune"),
        (6, "01", "commune"),
    ]
    assert_same_rows(repairs.collect(), [*expected_repairs, (7, None, None)])


def test_code_drift_flags_recoded_delivery_but_not_small_sample(spark):
    baseline = [1] * 160 + [2] * 38 + [None] * 2
    deliveries = {1: baseline, 2: [2] * 160 + [1] * 39 + [7], 3: [2, 2]}
    history = spark.createDataFrame([(code,) for code in baseline], "agg int")
    rows = [
        (delivery_id, code)
        for delivery_id, codes in deliveries.items()
        for code in codes
    ]
    drift = code_drift(
        spark.createDataFrame(rows, "delivery_id long, agg int"),
        history,
        ["agg"],
        0.001,
    )
    expected = [(1, 0, 0.0, False), (2, 1, 0.615, True), (3, 0, 0.81, False)]
    assert_same_rows(
        drift.select("delivery_id", "n_new_codes", "distance", "drifted").collect(),
        expected,
    )


def test_nowcast_is_fitted_only_on_settled_days(spark, tmp_path):
    # Reporting delays in days, per accident date. One report is also resent much later.
    delays = [[0, 0, 1, 9], [0, 2, 2, 2], [0] * 10]
    feed = [
        message(
            100 * day + n,
            (day + delay) * 24 * 60,
            date_accident=NOON.date() + timedelta(day),
        )
        for day, day_delays in enumerate(delays)
        for n, delay in enumerate(day_delays)
    ]
    data_dir = write_tables(
        tmp_path,
        person_feed=[*feed, message(0, 9 * 24 * 60), message(7, date_accident=None)],
    )
    nowcast = (
        feed_nowcast(spark, data_dir, days_to_settle=2)
        .orderBy("date_accident")
        .drop("date_accident")
    )
    assert nowcast.collect() == [(2, 3, None), (1, 4, None), (10, 10, 15.0)]


def test_seat_belt_risk_ratio_adjusts_for_confounding_by_road_type(spark):
    counts_by_group = {
        (1, 1): (400, 80),
        (1, 0): (50, 20),
        (4, 1): (100, 1),
        (4, 0): (400, 8),
    }
    rows = [
        (catr, secu1, 2 if n < n_killed else 1, 7, 1)
        for (catr, secu1), (n_persons, n_killed) in counts_by_group.items()
        for n in range(n_persons)
    ]
    persons = spark.createDataFrame(
        rows, "catr int, secu1 int, grav int, catv int, catu int"
    )
    [belt] = compute_equipment_risk_ratios(persons, ["catr"]).collect()
    assert belt.killed_with / belt.n_with > belt.killed_without / belt.n_without
    assert (
        belt.risk_ratio == pytest.approx(0.5)
        and belt.ratio_low < 0.5 < belt.ratio_high < 1
    )


def test_smoothing_prevents_single_accident_commune_from_ranking_worst(spark):
    counts_by_commune = {
        "unlucky": (1, 1),
        "dangerous": (200, 40),
        "town": (500, 20),
        "city": (900, 27),
    }
    rows = [
        ("01", com, int(n < fatal))
        for com, (total, fatal) in counts_by_commune.items()
        for n in range(total)
    ]
    communes = compute_smoothed_fatal_shares(
        spark.createDataFrame(rows, "dep string, com string, n_killed long")
    ).collect()
    assert max(communes, key=lambda commune: commune.pct_fatal).com == "unlucky"
    assert (
        max(communes, key=lambda commune: commune.pct_fatal_smoothed).com == "dangerous"
    )
