"""Parse raw strings into typed values. Malformed values become null, even in ANSI mode."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Spark casts also accept tabs, exponents, "NaN", etc., so validate the format before casting.
# The patterns end in \z because $ would allow a trailing newline.
_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"^ *[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+) *\z"
_TIME_PATTERN = r"^[0-9]{1,2}:[0-5][0-9]\z"
_MARKER_POST_PATTERN = r"^[0-9]{1,6}\z"

MAX_AGE = 110


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def parse_integer(text: Column, data_type: DataType | str = "int") -> Column:
    """Parse optionally signed ASCII digits that fit in `data_type`, ignoring leading and trailing spaces."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column, data_type: DataType | str = "float") -> Column:
    """Parse a plain decimal with a comma or point separator, ignoring leading and trailing spaces."""
    return F.when(
        text.rlike(_DECIMAL_PATTERN),
        F.replace(text, F.lit(","), F.lit(".")).try_cast(data_type),
    )


def parse_hour(time_text: Column) -> Column:
    """Parse the integer before the first colon. The result is not range-checked: "0830" returns 830."""
    return parse_integer(F.substring_index(time_text, ":", 1))


def is_valid_hour(hour: Column) -> Column:
    return hour.between(0, 23)


def minute_of_day(time_text: Column) -> Column:
    """Return minutes since midnight, or null unless the format is exactly H:MM or HH:MM."""
    hours = F.substring_index(time_text, ":", 1).try_cast("int")
    minutes = F.substring_index(time_text, ":", -1).try_cast("int")
    return F.when(time_text.rlike(_TIME_PATTERN), hours * 60 + minutes)


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, or return null unless it is a valid date with a four-digit year."""
    zero = F.lit(0)
    midnight = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return F.when(year.between(1000, 9999), midnight.cast("date"))


def start_of_hour(date: Column, hour: Column) -> Column:
    """Combine `date` and `hour` into a `timestamp_ntz`, or return null if the hour is outside 0-23."""
    return F.when(
        is_valid_hour(hour), date.cast("timestamp_ntz") + F.make_dt_interval(hours=hour)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two `timestamp_ntz` values, rounded down, regardless of session time zone."""
    return F.floor((end - start).cast("decimal(18, 6)")).cast("long")


def time_bucket(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the bucket index of a `timestamp_ntz` since the epoch. `bucket_size` is truncated to whole seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.floor(seconds_between(epoch, timestamp) / int(bucket_size.total_seconds()))


def age_on(date: Column, birth_year: Column) -> Column:
    """Return the year of `date` minus `birth_year`, or null if that is not between 0 and `MAX_AGE`."""
    age = F.year(date) - birth_year.cast("long")
    return F.when(age.between(0, MAX_AGE), age).cast("int")


def street_name(address: Column) -> Column:
    """Lowercase an address, normalise its spaces and strip the leading house number."""
    normalised = F.trim(F.regexp_replace(F.lower(address), r"[ \xA0]+", " "))
    return F.regexp_replace(normalised, "^[0-9]+ ", "")


def metres_along_road(kilometre_post: Column, metres_past: Column) -> Column:
    """Return the position in metres along a numbered road, or null unless both parts are 1-6 ASCII digits."""
    is_valid = kilometre_post.rlike(_MARKER_POST_PATTERN) & metres_past.rlike(
        _MARKER_POST_PATTERN
    )
    return F.when(
        is_valid, kilometre_post.try_cast("long") * 1000 + metres_past.try_cast("long")
    )
