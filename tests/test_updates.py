"""Tests for incrementally applying revisions and new deliveries to stored tables."""

from datetime import datetime

import pytest

from roadtoll.plans.cleaning import CleanTables
from roadtoll.plans.revisions import (
    IncrementalTotals,
    gold_refresh,
    revision_history,
    revision_merge,
)
from roadtoll.plans.silver import read_silver
from roadtoll.plans.update import update_run
from roadtoll.plans.years import YearlyHistory
from roadtoll.sources.parquet_table import SERIALS_PER_BLOCK, ParquetTable
from tests.comparison import assert_same_rows
from tests.inspection import parquet_files
from tests.made_up import (
    accident,
    csv_line,
    header_line,
    person,
    revision,
    write_tables,
)

HISTORY = {
    "accidents": [accident(1, dep="01"), accident(2, dep="02"), accident(3, dep="03")],
    "persons": [
        person(1, "a", 2),
        person(1, "b"),
        person(2, "c"),
        person(3, "d"),
        person(4, "e", 2),
    ],
}
REVISIONS = [
    revision(11, 1, day=5, dep="03"),
    revision(12, 1, day=4, dep="09"),
    revision(13, 1, day=6, hrmn="25:00"),
    revision(14, 2, day=1),
    revision(15, 2, day=1, withdrawn=True),
    revision(16, 4, day=1, dep="04"),
    revision(17, 99, day=1, withdrawn=True),
]


@pytest.mark.concurrent
def test_merge_applies_latest_valid_revision_and_is_idempotent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", **HISTORY, accident_revisions=REVISIONS * 2
    )
    for _ in range(2):
        merged = revision_merge(spark, data_dir, str(tmp_path / "out")).select(
            "num_acc", "dep", "revision_id"
        )
        assert_same_rows(
            merged.collect(), [(1, "03", 11), (3, "03", None), (4, "04", 16)]
        )
    assert {partition.name for partition in tmp_path.glob("out/accidents/dep=*")} == {
        "dep=03",
        "dep=04",
    }


@pytest.mark.concurrent
def test_incremental_merge_rewrites_only_affected_partitions(spark, tmp_path):
    def run_merge(revisions: list[dict]) -> list:
        data_dir = write_tables(
            tmp_path / "data", **HISTORY, accident_revisions=revisions
        )
        return (
            revision_merge(spark, data_dir, str(tmp_path))
            .select("num_acc", "dep", "revision_id")
            .collect()
        )

    run_merge(REVISIONS)
    untouched_files = parquet_files(tmp_path / "accidents/dep=04")
    new_revisions = [revision(18, 3, day=9, dep="05")]
    assert_same_rows(
        run_merge(REVISIONS + new_revisions),
        [(1, "03", 11), (3, "05", 18), (4, "04", 16)],
    )
    assert (
        untouched_files
        and parquet_files(tmp_path / "accidents/dep=04") == untouched_files
    )


@pytest.mark.concurrent
def test_revision_history_has_contiguous_validity_intervals(spark, tmp_path):
    data_dir = write_tables(tmp_path, **HISTORY, accident_revisions=REVISIONS * 2)
    versions = revision_history(spark, data_dir).filter("num_acc = 1")
    jan_4 = datetime(2023, 1, 4)
    jan_5 = datetime(2023, 1, 5)
    expected = [(1, None, jan_4, "01"), (2, jan_4, jan_5, "09"), (3, jan_5, None, "03")]
    assert_same_rows(
        versions.select("version_no", "valid_from", "valid_to", "dep").collect(),
        expected,
    )


@pytest.mark.concurrent
def test_incremental_totals_handle_replayed_and_out_of_order_revision_batches(
    spark, tmp_path
):
    totals = IncrementalTotals(spark, f"{tmp_path}/out/department_weather_totals")

    def refresh_totals(revisions: list[dict]) -> list:
        gold_refresh(
            spark,
            write_tables(tmp_path / "data", **HISTORY, accident_revisions=revisions),
            f"{tmp_path}/out",
        )
        return totals.latest().drop("atm").collect()

    for _ in range(2):
        assert_same_rows(refresh_totals(REVISIONS), [("03", 3, 1), ("04", 1, 1)])
    batch = [
        revision(21, 1, day=2, dep="08"),
        revision(22, 2, day=9, dep="04"),
        revision(23, 4, day=9, withdrawn=True),
    ]
    assert_same_rows(refresh_totals(batch), [("03", 3, 1), ("04", 1, 0)])

    # Simulate a crash after the refresh logged its changes but before it committed the totals.
    (tmp_path / "out/department_weather_totals/versions/batch_id=3/_SUCCESS").unlink()
    assert_same_rows(refresh_totals(batch), [("03", 3, 1), ("04", 1, 0)])


@pytest.mark.concurrent
def test_delivery_upserts_accidents_without_rewriting_other_years(spark, tmp_path):
    old_id = 2019_000_000_001
    moved_id = 2021_000_000_001
    unchanged_id = 2022_000_000_002
    new_id = 2023_000_000_001

    def make_tables(
        name: str, year_by_id: dict[int, int], persons: list[dict]
    ) -> CleanTables:
        accidents = [
            accident(accident_id, an=year) for accident_id, year in year_by_id.items()
        ]
        return CleanTables.from_raw(
            spark, write_tables(tmp_path / name, accidents=accidents, persons=persons)
        )

    history = YearlyHistory(spark, str(tmp_path / "history"))
    stored_persons = [
        person(old_id, "a"),
        person(moved_id, "b"),
        person(moved_id, "c"),
        person(unchanged_id, "d"),
    ]
    history.create(
        make_tables(
            "stored", {old_id: 2019, moved_id: 2021, unchanged_id: 2022}, stored_persons
        )
    )
    untouched_files = parquet_files(tmp_path / "history/accidents/accident_year=2019")
    untouched_files |= parquet_files(tmp_path / "history/persons/number_series=19")

    delivery = make_tables(
        "delivered", {moved_id: 2022, new_id: 2023}, [person(moved_id, "b", 2)]
    )
    for _ in range(2):
        history.add(delivery)
        expected = [(2019, 1, 0, 1, 0), (2022, 2, 1, 2, 1), (2023, 1, 1, 0, 0)]
        assert_same_rows(history.totals_by_year().collect(), expected)
    assert len(untouched_files) == 2 and untouched_files <= parquet_files(tmp_path)


@pytest.mark.concurrent
def test_merge_across_all_departments_rewrites_only_affected_files(spark, tmp_path):
    accidents = [
        accident(block * SERIALS_PER_BLOCK + n, dep=f"0{n % 4}")
        for block in range(10)
        for n in range(4)
    ]
    revision_merge(
        spark, write_tables(tmp_path / "data", accidents=accidents), str(tmp_path)
    )
    files_before = set(tmp_path.glob("accidents/dep=*/*/*.parquet"))
    revisions = [
        revision(n, n * SERIALS_PER_BLOCK + n, 1, withdrawn=n == 0, dep=f"0{n}", atm=5)
        for n in range(4)
    ]
    data_dir = write_tables(
        tmp_path / "data", accidents=accidents, accident_revisions=revisions
    )
    assert_same_rows(
        revision_merge(spark, data_dir, str(tmp_path)).groupBy("atm").count().collect(),
        [(1, 36), (5, 3)],
    )
    assert (len(files_before), len(files_before & parquet_files(tmp_path))) == (40, 36)


def test_update_quarantines_incomplete_deliveries_and_recovers_after_failure(
    spark, tmp_path, monkeypatch
):
    def to_lines(
        delivery_id: int, kind: str, *rows: dict, header: str | None = None
    ) -> list[dict]:
        csv_lines = enumerate(
            [header or header_line(kind), *(csv_line(kind, row) for row in rows)],
            start=1,
        )
        return [
            dict(delivery_id=delivery_id, kind=kind, line_no=number, line_text=text)
            for number, text in csv_lines
        ]

    def fail_dynamic_overwrite(table, df, mode, original_write=ParquetTable._write):
        original_write(table, df if mode == "static" else df.limit(0), mode)
        if mode == "dynamic":
            raise OSError("made-up failure")

    lines = to_lines(
        1, "accidents", accident(1, dep="05"), accident(3, dep="06")
    ) + to_lines(1, "persons", person(1, "z", 2))
    lines += to_lines(1, "roads", {"num_acc": 1}) + to_lines(
        1, "vehicles", {"num_acc": 1}
    )
    lines += (
        to_lines(2, "accidents", accident(7))
        + to_lines(2, "roads")
        + to_lines(2, "persons", person(3, "y"), header="wrong")
    )
    data_dir = write_tables(
        tmp_path / "data", **HISTORY, accident_revisions=REVISIONS, delivery_lines=lines
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ParquetTable, "_write", fail_dynamic_overwrite)
        update_run(spark, data_dir, str(tmp_path))

    metrics = update_run(spark, data_dir, str(tmp_path))
    ranking = metrics.filter("report = 'department_ranking' AND metric = 'nb_usagers'")
    assert_same_rows(
        ranking.select("key1", "amount").collect(),
        [("03", 1.0), ("04", 1.0), ("06", 1.0)],
    )
    assert {
        row.id_usager
        for row in read_silver(spark, f"{tmp_path}/silver").persons().collect()
    } == set("zcde")
    expected_errors = [
        (2, "roads", "empty"),
        (2, "vehicles", "missing"),
        (2, "persons", "refused"),
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/silver/audit/held_back").collect(),
        expected_errors,
    )
