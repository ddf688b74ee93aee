"""Tests for PII pseudonymisation. All addresses, numbers, dates and secrets are synthetic."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from roadtoll.llm.feistel import permute
from roadtoll.llm.pii import pseudonymise
from tests.inspection import explain_plan
from tests.llm.made_up import DOCS_SCHEMA, make_text

pytestmark = pytest.mark.concurrent

VALUES = {
    "email": ["Jo.Doe+7@mail.example.com", "zoë_1@example.org"],
    "card": ["4111111111111111", "5500 0000 0000 0004", "3782-822463-10005"],
    "iban": ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"],
    "ssn": ["123-45-6789", "667-01-0001"],
    "phone": [
        "+1 (202) 555-0143",
        "102-555-0143",
        "1-202-555-0143",
        "+33 1 99 00 12 34",
        "+442079460123",
    ],
    "ip": ["192.0.2.10", "203.000.113.255"],
    "date": ["1984-02-29", "31/12/1999", "12/31/1999", "01.02.2003"],
}


def pseudonymise_texts(spark, texts, secret="made-up secret") -> list:
    return sorted(
        pseudonymise(
            spark.createDataFrame(enumerate(texts), DOCS_SCHEMA), secret
        ).collect()
    )


def shape(text: str) -> str:
    return re.sub(
        "[A-Z]",
        "A",
        re.sub("[à-ý]", "é", re.sub("[a-z]", "a", re.sub(r"\d", "9", text))),
    )


def test_pseudonyms_are_valid_and_preserve_format(spark):
    kinds, texts = zip(
        *(
            (kind, f"«{value}», or {value}.")
            for kind, values in VALUES.items()
            for value in values
        )
    )
    first_pass = pseudonymise_texts(spark, texts)
    second_pass = pseudonymise_texts(spark, [row.text for row in first_pass])
    for kind, text, row, second_row in zip(kinds, texts, first_pass, second_pass):
        assert (
            row.text != text
            and shape(row.text) == shape(text)
            and re.fullmatch(r"«(.+)», or \1\.", row.text)
        )
        assert (
            (row.n_pii, row.pii_kinds)
            == (second_row.n_pii, second_row.pii_kinds)
            == (2, [kind])
        )


def test_pseudonyms_are_consistent_across_formats(spark):
    variants = [
        "4111111111111111",
        "4111 1111 1111 1111",
        "+1 (202) 555-0143",
        "202.555.0143",
        "+12025550143",
    ]
    texts = [
        *variants,
        "1999-12-31T08:00",
        "31/12/1999",
        "Jo@Example.org",
        "jo@example.org",
    ]
    actual = [row.text for row in pseudonymise_texts(spark, texts)]
    digits = [re.sub(r"\D", "", text) for text in actual]
    assert (
        digits[0] == digits[1]
        and digits[2] == f"1{digits[3]}" == digits[4]
        and actual[7].lower() == actual[8]
    )
    assert actual[5] == "-".join(reversed(actual[6].split("/"))) + "T08:00"
    assert set(actual).isdisjoint(
        row.text for row in pseudonymise_texts(spark, texts, "another made-up secret")
    )


def test_distinct_values_get_distinct_valid_pseudonyms(spark):
    def passes_luhn(number: str) -> bool:
        return (
            sum(
                sum(divmod(int(digit) << position % 2, 10))
                for position, digit in enumerate(number[::-1])
            )
            % 10
            == 0
        )

    cards = [
        str(number)
        for number in range(4 * 10**15, 4 * 10**15 + 20_000)
        if passes_luhn(str(number))
    ]
    dates = [str(date(1999, 1, 1) + timedelta(offset)) for offset in range(2000)]
    new_cards, new_dates = (
        set(row.text.split())
        for row in pseudonymise_texts(spark, [" ".join(cards), " ".join(dates)])
    )
    assert len(new_cards) == len(new_dates) == 2000 and all(map(passes_luhn, new_cards))
    assert {date.fromisoformat(iso_date).year // 100 for iso_date in new_dates} == {
        19,
        20,
    }


def test_feistel_network_is_an_invertible_permutation(spark):
    radices = F.lit([7, 10, 3])
    secret = F.lit("made-up secret")
    symbols = F.transform(radices, lambda radix: F.col("id") % radix)
    rows = spark.range(210).select(
        symbols.alias("plain"), permute(symbols, radices, secret).alias("hidden")
    )
    rows = rows.withColumn(
        "back", permute(F.col("hidden"), radices, secret, undo=True)
    ).collect()
    assert sorted(row.hidden for row in rows) == sorted(row.plain for row in rows)
    assert (
        all(row.back == row.plain for row in rows)
        and sum(row.hidden == row.plain for row in rows) < 10
    )


def test_non_pii_and_empty_texts_are_unchanged(spark):
    invalid = [
        "4111111111111112",
        "2023-02-30",
        "256.1.1.1",
        "1.2.3.4.5",
        "666-12-3456",
        "GB00 WEST 1234 5698 7654 32",
    ]
    texts = [
        None,
        "",
        "version 2.0 of 1999",
        "a@b",
        "x4111111111111111",
        "9" * 200_000,
        "a." * 100_000 + "@",
        *invalid,
    ]
    assert [
        (row.text, row.n_pii, row.pii_kinds) for row in pseudonymise_texts(spark, texts)
    ] == [(text, 0, []) for text in texts]


def test_replaces_only_pii_in_very_long_text(spark):
    prefix = f"{make_text(200_000, 'long')} 4111111111111112 😀 "
    long_row, standalone_row = pseudonymise_texts(
        spark, [f"{prefix}192.0.2.10", "192.0.2.10"]
    )
    assert long_row.text == prefix + standalone_row.text and long_row.n_pii == 1


def test_handles_duplicates_conflicting_columns_and_empty_input_without_udfs(spark):
    docs_df = spark.createDataFrame(
        [(None, "192.0.2.10", "old", "old")] * 2,
        f"{DOCS_SCHEMA}, n_pii string, pii_kinds string",
    )
    result_df = pseudonymise(docs_df, "made-up secret")
    first, second = result_df.collect()
    assert first == second and (first.n_pii, first.pii_kinds) == (1, ["ip"])
    assert not re.search("EvalPython|Arrow|Exchange", explain_plan(result_df, "simple"))
    assert pseudonymise_texts(spark, []) == []


def test_surrounding_text_does_not_affect_detection_or_pseudonym(spark):
    values = [
        "BE68 5390 0754 7034",
        "ES9121000418450200051332",
        "9792 0000 0000 0003",
        "jo@example.org",
        "192.0.2.10",
    ]
    templates = ["{}", "IBAN {} BIC", "请联系{}谢谢"]
    actual = pseudonymise_texts(
        spark, [template.format(value) for template in templates for value in values]
    )
    pseudonyms = [row.text for row in actual[: len(values)]]
    assert set(pseudonyms).isdisjoint(values)
    assert [row.text for row in actual] == [
        template.format(value) for template in templates for value in pseudonyms
    ]


def test_non_ascii_email_local_parts_keep_their_alphabet(spark):
    names = {"Иванов": "[Ѐ-Я][а-џ]{5}", "μαρία": "[ά-ώ]{5}", "żłśćę": "[ā-ž]{5}"}
    for (name, pattern), row in zip(
        names.items(),
        pseudonymise_texts(spark, [f"{name}@example.org" for name in names]),
    ):
        assert name not in row.text and re.fullmatch(
            rf"{pattern}@[a-z]{{7}}\.org", row.text
        )
