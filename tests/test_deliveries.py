"""Tests for reading delivery files. All file contents, including the malformed lines, are synthetic."""

from pathlib import Path

import pytest

from roadtoll.plans.bronze import read_bronze
from roadtoll.sources.deliveries import Reading, read_delivery, write_delivery_files
from tests.comparison import assert_same_rows
from tests.inspection import settings
from tests.made_up import header_line, write_csv

ACCIDENTS = header_line("accidents")
PERSONS = header_line("persons")


def read(spark, base_dir: Path, kind: str, **reading):
    return read_delivery(
        spark,
        kind,
        [str(base_dir / "files")],
        str(base_dir / "headers"),
        Reading(**reading),
    )


@pytest.mark.concurrent
def test_strings_are_preserved_and_invalid_integers_are_null(spark, tmp_path):
    long_line = '1;05;+1;2022;08:05;;01;"";1;1; 3;2.0;" Rue de l\'Été; angle B";48,85;-0,5;extra'
    write_csv(
        tmp_path / "files/delivery_id=7/a.csv",
        [ACCIDENTS, long_line, "", "   ", "2;9999999999"],
    )
    full_row = (
        7,
        1,
        5,
        1,
        2022,
        "08:05",
        None,
        "01",
        None,
        1,
        1,
        None,
        None,
        " Rue de l'Été; angle B",
        "48,85",
        "-0,5",
    )
    assert_same_rows(
        read(spark, tmp_path, "accidents").rows.collect(),
        [full_row, (7, 2, *[None] * 14)],
    )


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "reading, expected",
    [
        ({}, (None, " a ", "  ")),
        ({"trim": True}, (3, "a", None)),
        ({"as_text": True}, (" 3", " a ", "  ")),
    ],
)
def test_trimming_is_optional(spark, tmp_path, reading, expected):
    write_csv(tmp_path / "files/a.csv", [PERSONS, '" 3"; a ;  '])
    assert read(spark, tmp_path, "persons", **reading).records.first()[:3] == expected


@pytest.mark.concurrent
def test_custom_separator(spark, tmp_path):
    write_csv(tmp_path / "files/a.csv", [PERSONS.replace(";", "|"), "1|a;b"])
    assert read(spark, tmp_path, "persons", separator="|").records.first()[:2] == (
        1,
        "a;b",
    )


def test_file_with_reordered_columns_is_rejected_and_logged(spark, tmp_path, caplog):
    write_csv(
        tmp_path / "files/good.csv",
        [PERSONS.replace("num_acc", '"Accident_Id"').upper(), "1;a"],
    )
    write_csv(
        tmp_path / "files/late 100%/bad.csv",
        [PERSONS.replace("catu;grav", "grav;catu"), "2;b"],
    )
    delivery = read(spark, tmp_path, "persons")
    assert [row[:2] for row in delivery.rows.collect()] == [(None, 1)]
    assert_same_rows(
        delivery.headers.select("accepted", "first_mismatch").collect(),
        [(True, None), (False, 6)],
    )
    [warning] = caplog.messages
    assert (
        "bad.csv" in warning
        and "'catu', 'grav'" in warning
        and "'grav', 'catu'" in warning
    )


def test_reads_files_split_across_partitions(spark, tmp_path):
    write_csv(tmp_path / "files/good.csv", [PERSONS, *(f"{n};é" for n in range(3000))])
    write_csv(tmp_path / "files/bad.csv", ["no header", *[PERSONS] * 200])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        rows = (
            read(spark, tmp_path, "persons")
            .records.select("num_acc", "id_usager")
            .collect()
        )
    assert_same_rows(rows, [(n, "é") for n in range(3000)])


@pytest.mark.concurrent
def test_large_archived_file_is_restored_in_parts_and_read_as_one_delivery(
    spark, tmp_path
):
    lines = [PERSONS, *(f"{n};é€" for n in range(100))]
    rows = [(5, line_no, text) for line_no, text in enumerate(lines, start=1)]
    archive = spark.createDataFrame(
        rows[::-1], "delivery_id long, line_no long, line_text string"
    )
    write_delivery_files(archive, str(tmp_path / "files"), lines_per_block=10)
    delivery = read(spark, tmp_path, "persons")
    assert delivery.headers.filter("accepted").count() > 1
    assert_same_rows(
        [row[:3] for row in delivery.rows.collect()], [(5, n, "é?") for n in range(100)]
    )


@pytest.mark.concurrent
def test_read_bronze_combines_yearly_files_and_table_directory(spark, tmp_path):
    write_csv(tmp_path / "bronze/usagers.csv", [PERSONS, "1;a"])
    write_csv(tmp_path / "bronze/usagers-2021.csv", [PERSONS, "4;c"])
    write_csv(tmp_path / "bronze/persons/delivery_id=3/a.csv", [PERSONS, "2;b"])
    deliveries = read_bronze(
        spark, str(tmp_path / "bronze"), str(tmp_path / "headers"), ["persons"]
    )
    assert_same_rows(
        [row[:2] for row in deliveries["persons"].rows.collect()],
        [(None, 1), (None, 4), (3, 2)],
    )
    with pytest.raises(FileNotFoundError, match="roads"):
        read_bronze(
            spark, str(tmp_path / "bronze"), str(tmp_path / "headers"), ["roads"]
        )


@pytest.mark.concurrent
def test_files_are_scanned_once_and_headerless_files_are_rejected(spark, tmp_path):
    for name, lines in {
        "good": [PERSONS, "1;a"],
        "empty": [],
        "headless": ["2;b", PERSONS, "3;c"],
    }.items():
        write_csv(tmp_path / f"files/{name}.csv", lines)
    delivery = read(spark, tmp_path, "persons")
    assert not any(
        file.endswith(".csv")
        for df in (delivery.rows, delivery.headers)
        for file in df.inputFiles()
    )
    assert [row[:2] for row in delivery.records.collect()] == [(1, "a")]
    accepted_by_file = {
        Path(row.file).stem: row.accepted for row in delivery.headers.collect()
    }
    assert accepted_by_file == {"good": True, "empty": False, "headless": False}
