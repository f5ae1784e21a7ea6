"""Parse log timestamps and extract calendar fields.

All functions use UTC regardless of the session or system time zone: strings get an explicit
offset before they are cast, and calendar fields are derived from epoch microseconds.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = HOURS_PER_DAY * MICROS_PER_HOUR
SATURDAY = 5

# Supported formats: ISO with or without an offset, and the spreadsheet format M/d/yy H:mm.
_ISO = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ISO_LOCAL = _ISO + r"\z"
_ISO_WITH_OFFSET = _ISO + r"(?:Z|[+-]\d\d:\d\d)\z"
_SPREADSHEET = r"\A(\d\d?)/(\d\d?)/(\d\d) (\d\d?:\d\d)\z"

# Regex fragments for datetime pattern fields and for the brackets around optional sections.
_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    **dict.fromkeys("MdHhms", r"\d\d?"),
    **dict.fromkeys(["yy", "MM", "dd", "HH", "hh", "mm", "ss"], r"\d\d"),
    "[": "(?:",
    "]": ")?",
}


def parse_time(text: Column, further_forms: Sequence[str] = ()) -> Column:
    """Parse the entire string as a timestamp; null for unsupported formats or invalid values.

    Spark's cast alone is too lenient: it parses `2025` as January 1 and `10:05` as a time today.
    `further_forms` are fallback patterns for `parse_time_as`, tried in order if parsing fails.
    """
    with_offset = (
        F.when(text.rlike(_ISO_LOCAL), F.concat(text, F.lit("Z")))
        .when(text.rlike(_ISO_WITH_OFFSET), text)
        .when(
            text.rlike(_SPREADSHEET),
            F.regexp_replace(text, _SPREADSHEET, "20$3-$1-$2 $4:00Z"),
        )
    )
    fallbacks = (parse_time_as(text, fmt) for fmt in further_forms)
    return F.coalesce(with_offset.try_cast("timestamp"), *fallbacks)


def parse_time_as(text: Column, fmt: str) -> Column:
    """Parse the entire string with a Spark datetime pattern, in UTC unless the pattern has a zone.

    A regex check rejects signed years, year 0 and extra leading zeros, which Spark would accept.
    """
    tokens = [match[0] for match in re.finditer(r"'[^']*'|([A-Za-z])\1*|.", fmt)]
    regex = "".join(
        _FIELD_PATTERNS.get(
            token, ".+" if token[0] == "'" or token.isalpha() else re.escape(token)
        )
        for token in tokens
    )
    has_zone = any(token[0] in "VzOXxZ" for token in tokens)
    zoned_text, zoned_fmt = (
        (text, fmt) if has_zone else (F.concat(text, F.lit(" Z")), f"{fmt} X")
    )
    return F.when(
        text.rlike(rf"\A{regex}\z"), F.try_to_timestamp(zoned_text, F.lit(zoned_fmt))
    )


def _floor_micros(time: Column, unit_micros: int) -> Column:
    micros = F.unix_micros(time)
    return micros - F.pmod(micros, F.lit(unit_micros))


def period_number(time: Column, length_micros: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the epoch."""
    return F.call_function(
        "div", _floor_micros(time, length_micros), F.lit(length_micros)
    )


def utc_date(time: Column) -> Column:
    """Return the calendar date in UTC."""
    return F.date_from_unix_date(period_number(time, MICROS_PER_DAY).cast("int"))


def utc_hour(time: Column) -> Column:
    """Return the hour of the day, 0 to 23."""
    return (F.pmod(F.unix_micros(time), F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast(
        "int"
    )


def utc_minute(time: Column) -> Column:
    """Return the minute of the hour, 0 to 59."""
    return (
        F.pmod(F.unix_micros(time), F.lit(MICROS_PER_HOUR)) / MICROS_PER_MINUTE
    ).cast("int")


def utc_weekday(time: Column) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(utc_date(time))


def is_weekend(time: Column) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for other days."""
    return (utc_weekday(time) >= SATURDAY).cast("int")


def floor_minute(time: Column) -> Column:
    """Truncate the timestamp to the minute."""
    return F.timestamp_micros(_floor_micros(time, MICROS_PER_MINUTE))


def format_minute(time: Column) -> Column:
    """Format the timestamp as `yyyy-MM-dd HH:mm`."""
    date = utc_date(time).cast("string")
    return F.format_string("%s %02d:%02d", date, utc_hour(time), utc_minute(time))


def seconds_between(start_micros: Column, end_micros: Column) -> Column:
    """Return the fractional seconds between two timestamps given in epoch microseconds."""
    return (end_micros - start_micros) / MICROS_PER_SECOND
