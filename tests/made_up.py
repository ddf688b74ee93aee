"""Synthetic input tables for tests. All values are fictitious, and malformed values are intentional."""

import os
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from roadtoll.schemas import INPUT_TABLES, KINDS, TEXT
from roadtoll.sources.deliveries import ENCODING, YEARLY_FILES, expected_header

NOON = datetime(2023, 7, 1, 12)


def _write_parquet(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table_name])), path
    )


def write_tables(
    data_dir: Path, growing: Sequence[str] = (), **tables: list[dict]
) -> str:
    """Write the input tables as Parquet and return the directory. Omitted tables are empty and missing fields are null.

    Tables listed in `growing` are skipped so that `add_file` can populate them incrementally.
    """
    for table_name in INPUT_TABLES.keys() - growing:
        _write_parquet(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def add_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table, setting its modification time so a stream reads it after existing files."""
    file_index = len(list(data_dir.glob(f"{table_name}.parquet/*")))
    path = data_dir / f"{table_name}.parquet/{file_index}.parquet"
    _write_parquet(path, table_name, rows)
    os.utime(path, (NOON.timestamp() + file_index,) * 2)


def write_csv(path: Path, lines: list[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding=ENCODING)


def write_bronze(bronze_dir: Path, **tables: list[dict]) -> None:
    """Write the four yearly CSV files with the given rows."""
    for kind, name in YEARLY_FILES.items():
        write_csv(
            bronze_dir / f"{name}.csv",
            [header_line(kind), *(csv_line(kind, row) for row in tables.get(kind, []))],
        )


def accident(accident_number: int | None, **fields) -> dict:
    defaults = dict(
        jour=1,
        mois=5,
        an=2022,
        hrmn="08:05",
        lum=1,
        dep="01",
        atm=1,
        lat="48,85",
        lon="2,35",
    )
    return {"accident_id": accident_number} | defaults | fields


def person(
    accident_number: int | None, person_id: str, grav: int | None = 1, **fields
) -> dict:
    return {"num_acc": accident_number, "id_usager": person_id, "grav": grav} | fields


def revision(
    revision_id: int, accident_number: int, day: int, withdrawn: bool = False, **fields
) -> dict:
    row = (
        {"accident_id": accident_number}
        if withdrawn
        else accident(accident_number, **fields)
    )
    return row | {
        "revision_id": revision_id,
        "issued_at": datetime(2023, 1, day),
        "withdrawn": withdrawn,
    }


def message(report_id: int, minutes: float = 0, **fields) -> dict:
    defaults = dict(
        num_acc=1, dep="01", atm=1, date_accident=NOON.date(), heure=11, grav=1
    )
    return (
        {"report_id": report_id, "received_at": NOON + timedelta(minutes=minutes)}
        | defaults
        | fields
    )


def csv_line(kind: str, row: dict) -> str:
    return ";".join(
        "" if row.get(name) is None else str(row[name])
        for name in INPUT_TABLES[kind].names
    )


def header_line(kind: str) -> str:
    return ";".join(expected_header(kind))


_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
_CODES = [1, 1, 1, 2, 2, 3, -1, 0, None, _INT_MIN, _INT_MAX]
_DEPARTMENTS = (
    ["01"] * 6
    + ["47"] * 4
    + ["2A", "2a", "1", "", None, " 01", "é/=%", 'a,"b"', "NULL", "x\ny", "\\"]
)
_SEVERITIES = [1, 1, 2, 2, 3, 4, 4, 0, -1, 5, None]
_POSTS = [
    "0",
    "1",
    "1",
    "19",
    "20",
    "000020",
    "999",
    "1000",
    "999999",
    "1234567",
    "(1)",
    "-1",
    "1\n",
    "",
    None,
]
_VEHICLE_IDS = ["1\xa0001", "1\xa0001", "1 001", "2", "", None]
_EDGE_CASE_VALUES = {
    "jour": [1, 1, 1, 2, 8, 15, 22, 28, 29, 31, 31, 0, None, _INT_MAX],
    "mois": [1, 1, 1, 2, 3, 10, 12, 12, 13, None],
    "an": [
        2018,
        2019,
        2020,
        2021,
        2021,
        2022,
        2022,
        2022,
        2023,
        22,
        1000,
        1582,
        9999,
        10000,
        None,
    ],
    "hrmn": ["00:00", "0:05", "00:10", "00:21", "23:55", "23:59", "08:05"] * 3
    + [
        "25:10",
        "0830",
        "xx:10",
        " 7:45",
        "17",
        "",
        None,
        "-1:00",
        "-0:30",
        "+7:00",
        "7 :1",
        ":15",
        "8h30",
    ]
    + ["\t7:00", "7\n", "00:60", "00:05\n", "99999999999:00", "٧:00", "7.0:00"],
    "dep": _DEPARTMENTS,
    "com": ["01001", "01001", "01002", "É", "", None],
    "adr": [
        "12 Rue de l'Été",
        "RUE\xa0 DE L'ÉTÉ ",
        "12 13 rue A",
        "12",
        "12 ",
        " 7  a;b",
        "Ã©",
        "z" * 3000,
        "",
        " \xa0",
        "\U0001f697",
        "～",
        "#1",
        None,
    ],
    "lat": ["48,85", "48.8502", " 48,8506 ", "+48,851"] * 4
    + [
        "-48,85",
        "2,35",
        "0",
        "-0,0",
        "90",
        "90,1",
        "48,",
        ",5",
        "4,51,2",
        "1e1",
        "NaN",
        "48\n",
        " ",
        "",
        None,
    ],
    "lon": ["2,35", "2,3503", "2.351"] * 5
    + ["48,85", "0,0", "-0,001", "180", "-179,9999", "181", "x", "", None],
    "voie": ["7", "7", " 7 ", "A7", "a7", " ", "", None],
    "pr": _POSTS,
    "pr1": _POSTS,
    "vma": [50, 50, 80, 130, 10, 131, 0, -1, 900, None, _INT_MAX],
    "catv": [1, 7, 7, 33, -1, None],
    "id_vehicule": _VEHICLE_IDS,
    "id_usager": ["a", "b", "c", "A", "", None],
    "grav": _SEVERITIES,
    "an_nais": [1950, 1980, 1981, 2000, 2022, 1911, 1912, 85, 2091, None, _INT_MIN],
}


def make_edge_case_tables(seed: int, n_accidents: int = 150) -> dict[str, list[dict]]:
    """Generate small tables dominated by nulls, ties, duplicates, boundary values and malformed text."""
    rng = random.Random(seed)
    accident_ids = [*range(1, n_accidents), -5, 2**63 - 1, 2023000000001, None]

    def make_record(kind: str) -> dict:
        key, *fields = INPUT_TABLES[kind]
        use_hot_key = kind in ("persons", "vehicles") and rng.random() < 0.3
        return {key.name: 7 if use_hot_key else rng.choice(accident_ids)} | {
            f.name: rng.choice(
                _EDGE_CASE_VALUES.get(
                    f.name, ["A01", "", None] if f.dataType == TEXT else _CODES
                )
            )
            for f in fields
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    def make_records(kind: str, count: int) -> list[dict]:
        rows = [make_record(kind) for _ in range(count)]
        for row in rows[: count // 4]:
            changed_column = rng.choice(INPUT_TABLES[kind].names[1:])
            rows.append(row | {changed_column: make_record(kind)[changed_column]})
        return add_duplicates(rows)

    def make_timestamp() -> datetime:
        minutes = rng.choice([0, 30, 60, 61, 90, -60, 24 * 60, 25 * 60, 30 * 24 * 60])
        return NOON + timedelta(
            minutes=minutes, microseconds=rng.choice([0, 0, 0, 1, -1])
        )

    def make_feed_message() -> dict:
        return {
            "report_id": rng.randrange(60),
            "received_at": make_timestamp(),
            "num_acc": rng.choice([*range(40), None]),
            "dep": rng.choice(_DEPARTMENTS),
            "atm": rng.choice(_CODES),
            "date_accident": rng.choice(
                [NOON.date()] * 4 + [date(2024, 3, 31), date(1500, 3, 1), None]
            ),
            "heure": rng.choice([11, 11, 12, 2, 0, 23, 24, -1, None]),
            "grav": rng.choice(_SEVERITIES),
        }

    feed = [make_feed_message() for _ in range(300)]
    return {
        "accidents": make_records("accidents", n_accidents * 2),
        "roads": make_records("roads", n_accidents * 2),
        "vehicles": make_records("vehicles", n_accidents * 2),
        "persons": make_records("persons", n_accidents * 4),
        "delivery_lines": _make_edge_case_deliveries(rng, make_records),
        "accident_revisions": add_duplicates(
            [
                make_record("accidents")
                | {
                    "revision_id": n,
                    "issued_at": make_timestamp(),
                    "withdrawn": rng.random() < 0.3,
                }
                for n in range(n_accidents)
            ]
        ),
        "person_feed": add_duplicates(
            feed + [row | {"received_at": make_timestamp()} for row in feed[:50]]
        ),
        "outcome_notices": add_duplicates(
            [
                {
                    "notice_id": n,
                    "report_id": rng.choice([*range(70), None]),
                    "received_at": make_timestamp(),
                }
                | {"grav": rng.choice(_SEVERITIES)}
                for n in range(80)
            ]
        ),
        "departments": [
            {
                "dep": dep,
                "dep_name": "Made-up",
                "region_code": region,
                "population": population,
            }
            for dep, region, population in [
                ("01", "R1", 600_000),
                ("47", "R1", None),
                ("2A", "R2", 0),
                ("99", "R3", 1000),
                ("1", "R2", -4),
            ]
        ],
        "code_labels": [
            {"field_name": name, "code": code, "code_label": f"{name} {code}"}
            for name in ("lum", "agg", "atm", "catr", "catv", "grav", "sexe")
            for code in (1, 2)
        ],
    }


def _make_edge_case_deliveries(rng: random.Random, make_records) -> list[dict]:
    def format_cell(value: object, quote_all: bool) -> str:
        text = "" if value is None else str(value)
        if isinstance(value, int) and rng.random() < 0.1:
            text = rng.choice(
                [
                    f" {text}",
                    f"{text} ",
                    f"+{text}",
                    f"0{text}",
                    "2.0",
                    "3,5",
                    "  ",
                    "9" * 12,
                    "9" * 20,
                ]
            )
        text = "".join(
            character
            for character in text
            if character >= " " and character not in '"\\'
        )
        return f'"{text}"' if quote_all or ";" in text else text

    lines = []
    for kind in KINDS:
        columns = expected_header(kind)
        headers = [
            columns,
            ["Accident_Id", *(name.upper() for name in columns[1:])],
            [f'"{name}"' for name in columns],
            [columns[0], columns[2], columns[1], *columns[3:]],
            columns[:-1],
            [*columns, ""],
            [columns[0], f" {columns[1]}", *columns[2:]],
            [""],
        ]
        for delivery_id, header in enumerate(headers):
            body = ["", "   ", ";".join(header), ";", '""', "#1;2"]
            for row in make_records(kind, 60 if delivery_id < 3 else 4):
                cells = [
                    format_cell(value, quote_all=delivery_id == 2)
                    for value in row.values()
                ]
                body.append(
                    ";".join(rng.choice([cells] * 8 + [cells[:8], [*cells, "extra"]]))
                )
            csv_lines = [";".join(header), *rng.sample(body, len(body))]
            lines += [
                (delivery_id, kind, n, text)
                for n, text in enumerate(csv_lines, start=1)
            ]
        lines.append((2**40, kind, 1, ";".join(columns)))
    lines += [
        (0, "Accidents", 1, header_line("accidents")),
        (0, "Accidents", 2, "1;1;1;2023"),
    ]
    return [
        dict(zip(INPUT_TABLES["delivery_lines"].names, line))
        for line in rng.sample(lines, len(lines))
    ]
