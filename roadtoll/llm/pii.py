"""Replacing personal data by pseudonyms of the same format, with built-in functions only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.llm.feistel import let, permute
from roadtoll.llm.pii_formats import PII_FORMATS, PiiFormat, interleave

# A value is no part of a longer word or dotted number, though a time may follow a date. Only letters that have a
# case make such a word: Chinese or Thai text sets no space before a value.
_LEFT_BOUNDARY = r"(?<![\p{LC}\p{N}])(?<!\d\.)"
_RIGHT_BOUNDARY = r"(?:(?![\p{LC}\p{N}]|\.\d)|(?=T\d\d:))"

# No value does without one of these, and most texts are spared the full search by lacking them.
_PREFILTER_PATTERN = "[0-9@]"


def pseudonymise(
    docs: DataFrame,
    secret: str,
    formats: Sequence[PiiFormat] = PII_FORMATS,
    text: str = "text",
) -> DataFrame:
    """Replace the valid values of `formats` in the whole `text`, and add their number `n_pii` and their `pii_kinds`.

    Each value is permuted under `secret` among the valid values of its format. Equal values thus get equal
    pseudonyms in every document, however they are spaced, and different ones stay different, with no table of values
    and no shuffle. Numbers that fail their check are left alone, as are e-mail addresses in scripts without capitals.
    Whoever has the secret can undo the permutation, and it shows in query plans, so guard event logs as you guard it.

    Every row stays, and repeated rows change alike. A null or empty text is unchanged and has no values. Columns of
    the two names are replaced.
    """
    if not secret:
        raise ValueError("Pseudonyms need a secret.")
    pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(each.pattern for each in formats)}){_RIGHT_BOUNDARY}"
    matches = F.when(
        F.col(text).rlike(_PREFILTER_PATTERN),
        F.regexp_extract_all(text, F.lit(pattern), 0),
    ).otherwise(F.array())
    found = F.col("pii_kinds")
    kinds = F.array_compact(found["kind"])
    rewritten = F.when(
        F.size(kinds) > 0, interleave(F.split(text, pattern), found["value"])
    ).otherwise(F.col(text))
    return (
        docs.withColumn(
            "pii_kinds",
            F.transform(
                matches, lambda match: _pseudonymise_match(match, secret, formats)
            ),
        )
        .withColumn(text, rewritten)
        .withColumn("n_pii", F.size(kinds))
        .withColumn("pii_kinds", F.array_sort(F.array_distinct(kinds)))
    )


def _pseudonymise_match(
    match: Column, secret: str, formats: Sequence[PiiFormat]
) -> Column:
    """The `kind` of a match and the `value` to put in its place: null and the match itself if it is not valid."""

    def read(number: int, each: PiiFormat) -> Column:
        reading = F.struct(
            F.lit(number).alias("number"),
            F.lit(each.kind).alias("kind"),
            each.symbols(match).alias("symbols"),
            each.radices(match).alias("radices"),
        )
        return F.when(
            match.rlike(f"^(?:{each.pattern})$"), F.when(each.is_valid(match), reading)
        )

    def replaced(reading: Column) -> Column:
        def write(symbols: Column) -> Column:
            written = (
                F.when(reading["number"] == n, each.write(match, symbols))
                for n, each in enumerate(formats)
            )
            return F.coalesce(*written)

        symbols = permute(
            reading["symbols"],
            reading["radices"],
            F.concat_ws(":", F.lit(secret), reading["kind"]),
        )
        value = F.when(reading.isNull(), match).otherwise(let(symbols, write))
        return F.struct(reading["kind"].alias("kind"), value.alias("value"))

    return let(
        F.coalesce(*(read(number, each) for number, each in enumerate(formats))),
        replaced,
    )
