"""Tests for the CLI, run in-process with the shared test Spark session."""

from datetime import date
from pathlib import Path

import pytest

from roadtoll.catalog import QUERIES
from roadtoll.cli import main
from roadtoll.plans.silver import clean_tables
from tests.made_up import (
    accident,
    csv_line,
    header_line,
    message,
    person,
    write_bronze,
    write_csv,
    write_tables,
)


@pytest.fixture
def data_dir(tmp_path):
    tables = {
        "accidents": [accident(1)],
        "persons": [person(1, "a", 2)],
        "person_feed": [message(1), message(1, 5)],
    }
    return write_tables(tmp_path / "data", **tables)


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = [
        line.split()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [words[0] for words in lines] == list(QUERIES) and all(
        len(words) > 4 for words in lines
    )


def test_batch_then_stream_from_silver_and_from_feed(spark, tmp_path, capsys):
    persons = [person(1, "a", " 2"), person(1, "b"), person(1, "c", 0)]
    write_bronze(tmp_path / "bronze", accidents=[accident(1)], persons=persons)
    layers = [str(tmp_path / layer) for layer in ("bronze", "silver", "gold")]
    main(["batch", *layers, "--trim", "--quarantine", f"{tmp_path}/dropped"])
    assert "pct_cumul_tues" in capsys.readouterr().out
    [rejected_row] = spark.read.parquet(f"{tmp_path}/dropped/persons").collect()
    assert (rejected_row.id_usager, rejected_row.reason) == ("c", "bad_severity")

    main(
        [
            "stream",
            "--silver",
            f"{tmp_path}/silver",
            "--files",
            "1",
            "--out",
            f"{tmp_path}/exported",
        ]
    )
    main(
        [
            "stream",
            "--feed",
            f"{tmp_path}/exported/feed",
            "--out",
            f"{tmp_path}/watched",
        ]
    )
    for job in ("exported", "watched"):
        assert spark.read.parquet(
            f"{tmp_path}/{job}/by_weather/batch_id=0"
        ).collect() == [(1, 2, 1, 50.0)]


def test_strict_batch_fails_on_invalid_header_before_writing_tables(
    spark, tmp_path, capsys
):
    write_bronze(tmp_path / "bronze", accidents=[accident(1)])
    write_csv(tmp_path / "bronze/usagers-2023.csv", ["made;up;header", "1;a"])
    with pytest.raises(SystemExit, match="1"):
        main(
            [
                "batch",
                *(str(tmp_path / layer) for layer in ("bronze", "silver", "gold")),
                "--strict",
            ]
        )
    assert "wrong header" in capsys.readouterr().err
    assert [path.name for path in (tmp_path / "silver").iterdir()] == ["audit"]


def test_intake_removes_duplicates(spark, tmp_path):
    write_csv(
        tmp_path / "inbox/a.csv",
        [header_line("persons"), *[csv_line("persons", person(1, "a"))] * 2],
    )
    main(["intake", f"{tmp_path}/inbox", "--out", f"{tmp_path}/clean"])
    assert spark.read.parquet(f"{tmp_path}/clean/persons").count() == 1


def test_query_with_parameters_on_prepared_tables(spark, data_dir, tmp_path):
    main(["prepare", data_dir])
    assert clean_tables(spark, data_dir).already_clean
    main(
        [
            "query",
            "daily_series",
            data_dir,
            "--set",
            "period=2022-05-01,2022-05-02",
            "--out",
            str(tmp_path),
        ]
    )
    daily_deaths = spark.read.parquet(f"{tmp_path}/results/daily_series").select(
        "calendar_date", "n_killed"
    )
    assert sorted(daily_deaths.collect()) == [
        (date(2022, 5, 1), 1),
        (date(2022, 5, 2), 0),
    ]


def test_query_writes_to_output_dir_and_removes_only_its_own_scratch_dir(
    spark, data_dir, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "another-job").mkdir(exist_ok=True)
    for name in ("stream_dedup", "rejected_rows"):
        main(["query", name, data_dir, "--out", str(tmp_path)])
    assert (
        spark.read.parquet(f"{tmp_path}/unique_reports").count() == 1
        and (tmp_path / "quarantine").exists()
    )
    assert (checkpoint_dir / "another-job").exists() and not list(
        checkpoint_dir.glob("roadtoll-*")
    )


@pytest.mark.parametrize(
    "setting, complaint",
    [("size=3", "it has: limit"), ("limit=ten", "not a value like 10")],
)
def test_invalid_parameter_exits_with_error_message(
    spark, data_dir, capsys, setting, complaint
):
    with pytest.raises(SystemExit):
        main(["query", "top_departments", data_dir, "--set", setting])
    assert complaint in capsys.readouterr().err
