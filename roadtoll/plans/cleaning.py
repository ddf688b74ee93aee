"""Cleaning rules, and access to the four clean tables that all reports and analyses are built on.

A row is invalid if it has a null accident ID, an hour outside 0 to 23 (accidents; an unparseable hour is
allowed) or no known severity (persons). Valid accidents and roads are deduplicated to one row per
accident, while vehicles and persons only have exact duplicates removed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll import codes
from roadtoll.functions.geo import is_located
from roadtoll.functions.measures import (
    SEVERITY_COUNT_COLUMNS,
    CASUALTY_COLUMNS,
    count_casualties,
)
from roadtoll.functions.parsing import (
    calendar_date,
    empty_to_null,
    is_valid_hour,
    parse_decimal,
    parse_hour,
)
from roadtoll.operators.dedup import min_row_per_key
from roadtoll.operators.joins import salted_join, union_all
from roadtoll.schemas import KEY
from roadtoll.sources.tables import read_records

ONE_ROW_PER_ACCIDENT = ("accidents", "roads")

_VALUE_REJECT_REASONS = {"accidents": "bad_hour", "persons": "bad_severity"}

# Maps each derived accident column to its parser and raw source columns.
_DERIVED = {
    "dep": (empty_to_null, ["dep"]),
    "lat": (parse_decimal, ["lat"]),
    "lon": (parse_decimal, ["lon"]),
    "heure": (parse_hour, ["hrmn"]),
    "date_accident": (calendar_date, ["an", "mois", "jour"]),
}


def derived_column(name: str) -> Column:
    """Return the expression that derives the clean accident column `name` from a raw row."""
    parser, source_cols = _DERIVED[name]
    return parser(*map(F.col, source_cols))


def source_columns(name: str) -> list[str]:
    """Return the raw columns that the clean column `name` is derived from."""
    return _DERIVED[name][1] if name in _DERIVED else [name]


def with_derived_columns(accidents: DataFrame) -> DataFrame:
    """Add every derived column whose source columns are present in the raw accidents."""
    available = set(accidents.columns)
    return accidents.withColumns(
        {
            name: derived_column(name)
            for name in _DERIVED
            if available >= {*source_columns(name)}
        }
    )


def has_valid_values(kind: str) -> Column:
    """Return whether a raw row passes its table's value check. Never null."""
    if kind == "accidents":
        return F.coalesce(is_valid_hour(derived_column("heure")), F.lit(True))
    if kind == "persons":
        return F.col("grav").isNotNull() & F.col("grav").isin(*codes.SEVERITIES)
    return F.lit(True)


def is_valid(kind: str) -> Column:
    """Return whether a raw row passes all validation rules. It may still be dropped as a duplicate."""
    return F.col(KEY).isNotNull() & has_valid_values(kind)


def reject_reason(kind: str) -> Column:
    """Return the first rule a raw row fails: "null_key", "bad_hour" or "bad_severity"; null if it is valid."""
    return F.when(F.col(KEY).isNull(), "null_key").when(
        ~has_valid_values(kind), _VALUE_REJECT_REASONS.get(kind)
    )


def clean(
    kind: str, raw_df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Validate and deduplicate a raw table. If `columns` is given, others may be pruned to reduce the scan."""
    valid_df = raw_df.filter(is_valid(kind))
    if kind not in ONE_ROW_PER_ACCIDENT:
        return valid_df.distinct()
    required_cols = (
        None
        if columns is None
        else [source for name in columns for source in source_columns(name)]
    )
    deduped_df = min_row_per_key(valid_df, [KEY], required_cols)
    return with_derived_columns(deduped_df) if kind == "accidents" else deduped_df


def tolls(persons: DataFrame, counts: Sequence[str] = CASUALTY_COLUMNS) -> DataFrame:
    """Count casualties per accident: `n_persons` and one count per severity, or only the given `counts`."""
    return persons.groupBy(KEY).agg(*count_casualties(*counts))


def with_casualty_counts(
    accidents: DataFrame,
    persons: DataFrame,
    keep_empty: bool = False,
    counts: Sequence[str] = CASUALTY_COLUMNS,
) -> DataFrame:
    """Join casualty counts by accident ID. Rows without persons are dropped, or zero-filled with `keep_empty`.

    Persons are aggregated before the join to avoid skew: even a hot key with a third of all persons is one row.
    """
    if not keep_empty:
        return accidents.join(tolls(persons, counts), KEY)
    return accidents.join(tolls(persons, counts), KEY, "left").fillna(0, list(counts))


@dataclass(frozen=True)
class CleanTables:
    """The clean tables, either computed from raw data on demand or read from a stored silver layer.

    `source` returns the DataFrame for a table kind. The accessors return the accident ID and the requested
    columns, or all columns if none are requested.
    """

    source: Callable[[str], DataFrame]
    already_clean: bool = False

    @classmethod
    def from_raw(cls, spark: SparkSession, data_dir: str) -> "CleanTables":
        """Create an instance that cleans the raw tables in `data_dir` on demand."""
        return cls(cache(partial(read_records, spark, data_dir)))

    def accidents(self, *columns: str) -> DataFrame:
        return self.table("accidents", *columns)

    def roads(self, *columns: str) -> DataFrame:
        return self.table("roads", *columns)

    def vehicles(self, *columns: str) -> DataFrame:
        return self.table("vehicles", *columns)

    def persons(self, *columns: str) -> DataFrame:
        return self.table("persons", *columns)

    def table(self, kind: str, *columns: str) -> DataFrame:
        df = self.source(kind)
        if not self.already_clean:
            df = clean(kind, df, columns or None)
        return df.select(*dict.fromkeys([KEY, *columns])) if columns else df

    def with_copies(self, kind: str) -> DataFrame:
        """Return the valid vehicles or persons without deduplicating them, which avoids a shuffle."""
        return self.source(kind).filter(is_valid(kind))

    def persons_counting(self, severities: Sequence[int], *columns: str) -> DataFrame:
        """Return the valid persons with `grav`, for jobs that count only the given severities.

        Other severities may contain duplicates, so most of the table skips full-row deduplication.
        """
        is_counted = F.col("grav").isin(*severities)
        parts = [
            self.persons().filter(is_counted),
            self.with_copies("persons").filter(~is_counted),
        ]
        return union_all(parts).select(KEY, "grav", *columns)

    def accident_tolls(self, *columns: str, keep_empty: bool = False) -> DataFrame:
        """Return the given accident columns with per-accident casualty counts; see `with_casualty_counts`."""
        return with_casualty_counts(
            self.accidents(KEY, *columns), self.persons(), keep_empty
        )

    def with_casualties(
        self, accidents: DataFrame, severities: Sequence[int] = (codes.KILLED,)
    ) -> DataFrame:
        """Add `n_killed`, or the counts for other severities, to rows keyed by accident; missing counts are 0.

        The severity filter is pushed down to the scan, so other persons are never shuffled.
        """
        casualties = self.persons().filter(F.col("grav").isin(*severities))
        return with_casualty_counts(
            accidents,
            casualties,
            keep_empty=True,
            counts=[SEVERITY_COUNT_COLUMNS[s] for s in severities],
        )

    def located_accidents(self, *columns: str) -> DataFrame:
        """Return the accidents with valid coordinates, with `lat` and `lon` cast to double."""
        fields = F.struct(
            *(F.col(name).cast("double").alias(name) for name in ("lat", "lon")),
            *columns
        )
        # The generator blocks predicate pushdown, so the strings are parsed once instead of in every condition.
        accidents = self.accidents("lat", "lon", *columns).select(
            KEY, F.inline(F.array(fields))
        )
        return accidents.filter(is_located(F.col("lat"), F.col("lon")))

    def join_persons(
        self,
        persons: DataFrame,
        attributes: DataFrame,
        join_keys: Sequence[str] = (KEY,),
        how: str = "inner",
    ) -> DataFrame:
        """Join persons to their accident or vehicle attributes, salting any skewed join keys."""
        return salted_join(
            persons, attributes, join_keys, how, sample=self.source("persons")
        )
