"""Tests for the column expression builders. The malformed inputs are synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from roadtoll.functions import geo, measures, parsing


def assert_expression_cases(spark, builder, types: list[str], cases: dict) -> None:
    """Check `builder` against `cases`, which maps each input (a tuple for multiple arguments) to its expected value."""
    arguments = [case if isinstance(case, tuple) else (case,) for case in cases]
    df = spark.createDataFrame(
        arguments, ", ".join(f"c{n} {sql_type}" for n, sql_type in enumerate(types))
    )
    actual = [row[0] for row in df.select(builder(*map(F.col, df.columns))).collect()]
    assert dict(zip(cases, actual)) == cases


def test_parse_hour_returns_integer_before_first_colon(spark):
    valid = {
        "08:05": 8,
        " 7:45": 7,
        "17": 17,
        "+7:00": 7,
        "-1:00": -1,
        "25:10": 25,
        "0830": 830,
        "7 :1:2": 7,
    }
    invalid = [
        "xx:10",
        "",
        ":15",
        "8h30",
        "\t7:00",
        "7\n",
        "7.0:00",
        "٧:00",
        "99999999999:00",
        None,
    ]
    assert_expression_cases(
        spark, parsing.parse_hour, ["string"], valid | dict.fromkeys(invalid)
    )


def test_parse_decimal_accepts_only_plain_comma_or_point_notation(spark):
    valid = {
        "48,5": 48.5,
        "-0,5": -0.5,
        " 2.25 ": 2.25,
        "+3": 3.0,
        "48,": 48.0,
        ",5": 0.5,
        "1000": 1000.0,
    }
    invalid = [
        "x",
        "",
        ",",
        "4,5,6",
        "1e1",
        "NaN",
        "Infinity",
        "1f",
        "4 5",
        "48\n",
        None,
    ]
    assert_expression_cases(
        spark, parsing.parse_decimal, ["string"], valid | dict.fromkeys(invalid)
    )


def test_calendar_date_requires_valid_date_with_four_digit_year(spark):
    valid = {
        parts: date(*parts)
        for parts in [(2022, 5, 1), (2020, 2, 29), (1000, 1, 1), (1582, 10, 10)]
    }
    invalid = [
        (2022, 2, 31),
        (2021, 2, 29),
        (2022, 13, 1),
        (22, 5, 1),
        (10000, 1, 1),
        (2022, None, 1),
        (2022, 1, 101),
    ]
    assert_expression_cases(
        spark, parsing.calendar_date, ["int"] * 3, valid | dict.fromkeys(invalid)
    )


def test_minute_of_day_requires_strict_time_format(spark):
    cases = {"0:05": 5, "23:59": 1439} | dict.fromkeys(
        [" 7:45", "7:5", "00:60", "17", "07:45\n"]
    )
    assert_expression_cases(spark, parsing.minute_of_day, ["string"], cases)


def test_start_of_hour_ignores_daylight_saving(spark):
    dst_start = date(2024, 3, 31)
    cases = {
        (dst_start, 2): datetime(2024, 3, 31, 2),
        (dst_start, 24): None,
        (None, 2): None,
    }
    assert_expression_cases(spark, parsing.start_of_hour, ["date", "int"], cases)


def test_seconds_between_floors_positive_and_negative_intervals(spark):
    start = datetime(2024, 3, 31, 1)
    gaps = {
        timedelta(hours=3): 10800,
        timedelta(microseconds=-1): -1,
        timedelta(microseconds=999_999): 0,
    }
    assert_expression_cases(
        spark,
        parsing.seconds_between,
        ["timestamp_ntz"] * 2,
        {(start, start + gap): n for gap, n in gaps.items()},
    )


def test_out_of_range_age_is_null(spark):
    ages = {2022: 0, 1912: 110, 1911: None, 2091: None, -(2**31): None, None: None}
    assert_expression_cases(
        spark,
        parsing.age_on,
        ["date", "int"],
        {(date(2022, 1, 1), birth_year): age for birth_year, age in ages.items()},
    )


def test_street_name_normalizes_case_and_whitespace_and_strips_one_house_number(spark):
    cases = {
        " 12\xa0 RUE  de l'ÉTÉ ": "rue de l'été",
        "12 13 rue A": "13 rue a",
        "12 ": "12",
        "12b rue": "12b rue",
    }
    assert_expression_cases(spark, parsing.street_name, ["string"], cases)


def test_metres_along_road_requires_two_unsigned_integers(spark):
    invalid = [("(1)", "0"), ("-1", "0"), ("12+", "0"), ("1", "1234567"), ("1", None)]
    cases = {
        ("012", "345"): 12_345,
        ("999999", "999999"): 1_000_998_999,
    } | dict.fromkeys(invalid)
    assert_expression_cases(spark, parsing.metres_along_road, ["string"] * 2, cases)


def test_percent_rounds_half_up_and_is_null_for_zero_denominator(spark):
    cases = {
        (74, 1249): 5.92,
        (29, 534): 5.43,
        (2805, 103759): 2.7,
        (241, 126662): 0.19,
        (1, 32): 3.13,
        (0, 0): None,
    }
    assert_expression_cases(
        spark,
        lambda count, total: measures.percent(count, total, 2),
        ["long"] * 2,
        cases,
    )


def test_is_located_rejects_origin_and_out_of_range_coordinates(spark):
    cases = {
        (0.0, 0.0): False,
        (0.0, 2.0): True,
        (-90.0, 180.0): True,
        (90.5, 2.0): False,
        (48.0, -181.0): False,
    }
    assert_expression_cases(spark, geo.is_located, ["double"] * 2, cases)


def test_great_circle_distance(spark):
    metres_per_degree = pytest.approx(111_194.93)
    cases = {
        (48.0, 2.0, 49.0, 2.0): metres_per_degree,
        (0.0, 179.5, 0.0, -179.5): metres_per_degree,
        (48.0, 2.0, -48.0, -178.0): pytest.approx(20_015_086.8),
    }
    assert_expression_cases(spark, geo.great_circle_metres, ["double"] * 4, cases)
