"""Tests for the cleaning rules and standard reports, using a dataset small enough to verify by hand."""

from datetime import date

import pytest

from roadtoll.plans import gold, reports, silver
from roadtoll.plans.cleaning import CleanTables
from roadtoll.schemas import KINDS
from tests.comparison import assert_same_rows
from tests.made_up import accident, person, write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    accidents = [
        accident(1, atm=2),
        accident(1, atm=1),
        accident(1, atm=0, hrmn="25:10"),
        accident(2, dep="2A", hrmn="xx:10", mois=2, jour=31),
        accident(3, dep="", atm=None, lat="x"),
        accident(4, hrmn="0830"),
        accident(5),
        accident(None, hrmn="25:10"),
    ]
    persons = [
        *[person(1, "a", 2)] * 3,
        person(1, "b", 3),
        person(1, "B", 1),
        person(2, "c", 2),
        person(3, "d", 4),
        person(3, "e", 0),
        person(3, "f", None),
        person(4, "g", 2),
        person(None, "h", 0),
    ]
    roads = [
        {"num_acc": 1, "catr": 3, "surf": 2, "vma": 80},
        {"num_acc": 1, "catr": None, "surf": 1, "vma": 30},
        {"num_acc": 2, "catr": 3, "surf": None, "vma": -1},
    ]
    return write_tables(
        tmp_path_factory.mktemp("by-hand"),
        accidents=accidents,
        persons=persons,
        roads=roads,
    )


@pytest.mark.concurrent
def test_clean_accidents(spark, data_dir):
    df = silver.silver_accidents(spark, data_dir).select(
        "num_acc", "dep", "atm", "heure", "date_accident"
    )
    day = date(2022, 5, 1)
    expected = [
        (1, "01", 1, 8, day),
        (2, "2A", 1, None, None),
        (3, None, None, 8, day),
        (5, "01", 1, 8, day),
    ]
    assert_same_rows(df.collect(), expected)


@pytest.mark.concurrent
def test_row_counts_reconcile_by_first_rejection_reason(spark, data_dir):
    expected = [
        ("accidents", 8, 4, 1, 2, 1, 4, 50.0),
        ("roads", 3, 2, 0, 0, 1, 1, 33.33),
        ("vehicles", 0, 0, 0, 0, 0, 0, None),
        ("persons", 11, 6, 1, 2, 2, 5, 45.45),
    ]
    assert_same_rows(silver.silver_build(spark, data_dir).collect(), expected)


@pytest.mark.concurrent
def test_quarantine_contains_exactly_the_rejected_rows_after_rerun(
    spark, data_dir, awkward_dir, tmp_path
):
    for input_dir in (data_dir, awkward_dir):
        silver.rejected_rows(spark, input_dir, str(tmp_path))
    tables = CleanTables.from_raw(spark, awkward_dir)
    for kind in KINDS:
        unchanged_cols = [
            name
            for name in tables.source(kind).columns
            if name not in ("dep", "lat", "lon")
        ]
        rejected_df = spark.read.parquet(f"{tmp_path}/quarantine/{kind}").select(
            *unchanged_cols
        )
        combined_df = rejected_df.union(tables.table(kind).select(*unchanged_cols))
        assert_same_rows(
            combined_df.collect(), tables.source(kind).select(*unchanged_cols).collect()
        )


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "query, expected",
    [
        (gold.severity_by_weather, [(1, 4, 2, 50.0), (None, 1, 0, 0.0)]),
        (gold.road_type_profile, [(3, 4, 59.8, 2, 75.0)]),
        (
            gold.department_ranking,
            [
                ("01", 3, 1, 1, 1, 50.0),
                ("2A", 1, 1, 0, 1, 100.0),
                (None, 1, 0, 0, 3, 100.0),
            ],
        ),
        (gold.hour_profile, [(None, 1, 1, 100.0, 2), (8, 4, 1, 25.0, 1)]),
        (gold.weekday_profile, [(None, 1, 1, 100.0), (1, 4, 1, 25.0)]),
        (gold.weekday_hour_cross, [(None, None, 1, 1), (1, 8, 4, 1)]),
    ],
)
def test_report(spark, data_dir, query, expected):
    assert_same_rows(query(spark, data_dir).collect(), expected, ordered=True)


@pytest.mark.concurrent
def test_cumulative_share_of_deaths(spark):
    def compute_shares(deaths: list[int]) -> list[float]:
        rows = [(f"{n:03}", 200, n_killed, 0) for n, n_killed in enumerate(deaths)]
        casualties = spark.createDataFrame(
            rows, "dep string, n_persons long, n_killed long, n_hospitalised long"
        )
        return [
            row.pct_cumul_tues
            for row in reports.ranked_departments(casualties).orderBy("dep").collect()
        ]

    top_ten = [117, 97, 87, 74, 73, 70, 64, 63, 61, 60]
    assert compute_shares(top_ten + [58] * 48)[:10] == [
        3.3,
        6.03,
        8.48,
        10.56,
        12.62,
        14.59,
        16.39,
        18.17,
        19.89,
        21.58,
    ]
    assert compute_shares([0, 0]) == [None, None]


@pytest.mark.concurrent
@pytest.mark.parametrize("dep, expected", [("01", [(1, 3, 1), (5, 0, 0)]), ("1", [])])
def test_department_extract(spark, data_dir, dep, expected):
    extract = silver.department_extract(spark, data_dir, dep)
    assert_same_rows(
        extract.select("num_acc", "n_persons", "n_killed").collect(), expected
    )
