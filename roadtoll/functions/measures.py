"""Counts, percentages and means shared by the batch and streaming reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtoll import codes

SEVERITY_COUNT_COLUMNS = {
    codes.UNINJURED: "n_unhurt",
    codes.KILLED: "n_killed",
    codes.HOSPITALISED: "n_hospitalised",
    codes.SLIGHTLY_INJURED: "n_light",
}
CASUALTY_COLUMNS = ("n_persons", *SEVERITY_COUNT_COLUMNS.values())


def count_severity(severity: int) -> Column:
    """Return an aggregate that counts person rows with the given severity."""
    return F.count_if(F.col("grav") == severity)


def count_casualties(*names: str) -> list[Column]:
    """Return count aggregates over person rows for the given `CASUALTY_COLUMNS` (all by default)."""
    severity_by_column = {
        name: severity for severity, name in SEVERITY_COUNT_COLUMNS.items()
    }
    return [
        (
            F.count("*")
            if name == "n_persons"
            else count_severity(severity_by_column[name])
        ).alias(name)
        for name in names or CASUALTY_COLUMNS
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def is_fatal() -> Column:
    """Check whether a row of casualty counts includes a fatality."""
    return F.col("n_killed") > 0


def worst_severity() -> Column:
    """Return the worst severity in a row of casualty counts, or null if no count is positive."""
    return F.coalesce(
        *(
            F.when(F.col(SEVERITY_COUNT_COLUMNS[code]) > 0, code)
            for code in codes.SEVERITIES_DESCENDING
        )
    )


def percent(
    numerator: Column | str, denominator: Column | str, decimals: int | None = None
) -> Column:
    """Return the percentage as a double, rounded half up to `decimals` if given, or null if `denominator` is 0."""
    percentage = F.try_divide(numerator, denominator) * 100
    return percentage if decimals is None else F.round(percentage, decimals)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return an aggregate for the weighted mean, ignoring null values."""
    return F.try_divide(
        F.sum(value.cast("double") * weight), F.sum(F.when(value.isNotNull(), weight))
    )


def explode_cases(label_col: str, cases: Mapping[str, Mapping[str, Column]]) -> Column:
    """Explode `cases` into one row per case, with the case name in `label_col` followed by its columns."""
    structs = (
        F.struct(
            F.lit(case).alias(label_col),
            *(column.alias(name) for name, column in columns.items())
        )
        for case, columns in cases.items()
    )
    return F.inline(F.array(*structs))
