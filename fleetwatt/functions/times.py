"""Date and time parsing, and wall-clock arithmetic.

Timestamps are ``timestamp_ntz`` throughout. The parsers validate the exact format with a regex and
then use Spark's ISO cast, which is stricter and several times faster than format-string parsing.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    btrim,
    concat,
    concat_ws,
    convert_timezone,
    date_add,
    dayofmonth,
    expr,
    floor,
    format_string,
    left,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    split_part,
    substring,
    timestamp_seconds,
    trunc,
    unix_micros,
    when,
    year,
)

from fleetwatt.functions import ColumnLike, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Spanish month names and their abbreviations.
SPANISH_MONTH_NAMES = tuple(
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split()
)
SPANISH_MONTHS = tuple(name[:3] for name in SPANISH_MONTH_NAMES)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_DAY_FIRST_DATE_PATTERN = rf"\d\d/\d\d/{_YEAR_PATTERN}"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def _when_matches(text: ColumnLike, pattern: str, value: Column) -> Column:
    return when(as_column(text).rlike(rf"\A(?:{pattern})\z"), value)


def _reorder_to_year_first(text: ColumnLike) -> Column:
    iso_date = concat_ws(
        "-", substring(text, 7, 4), substring(text, 4, 2), substring(text, 1, 2)
    )
    return concat(iso_date, substring(text, 11, 13))


def _extract_time_part(text: ColumnLike, index: int) -> Column:
    return left(split_part(text, lit(":"), lit(index)), lit(2)).try_cast("int")


def iso_day(text: ColumnLike) -> Column:
    """Parse a ``yyyy-MM-dd`` date."""
    return _when_matches(text, _ISO_DATE_PATTERN, as_column(text).try_cast("date"))


def iso_time(text: ColumnLike) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp."""
    return _when_matches(
        text,
        f"{_ISO_DATE_PATTERN} {_TIME_PATTERN}",
        as_column(text).try_cast("timestamp_ntz"),
    )


def utc_to_local(text: ColumnLike, time_zone: str) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ss.SSSZ`` UTC timestamp and convert it to local time in ``time_zone``."""
    utc = _when_matches(
        text,
        rf"{_ISO_DATE_PATTERN}T{_TIME_PATTERN}\.\d{{3}}Z",
        substring(text, 1, 23).try_cast("timestamp_ntz"),
    )
    if re.fullmatch(r"[+-]\d\d:\d\d", time_zone):
        # Add fixed offsets directly to avoid Spark's per-row time zone lookup.
        return utc + expr(f"INTERVAL '{time_zone}' HOUR TO MINUTE")
    return convert_timezone(lit("UTC"), lit(time_zone), utc)


def day_first_day(text: ColumnLike, short_day: bool = False) -> Column:
    """Parse a ``dd/MM/yyyy`` date, also accepting ``d/MM/yyyy`` if ``short_day`` is set."""
    if short_day:
        text = regexp_replace(text, r"\A\d/", "0$0")
    return _when_matches(
        text, _DAY_FIRST_DATE_PATTERN, _reorder_to_year_first(text).try_cast("date")
    )


def day_first_time(text: ColumnLike, fraction: bool = False) -> Column:
    """Parse ``dd/MM/yyyy HH:mm:ss``, followed by a dot and 1 to 3 digits if ``fraction`` is set."""
    pattern = f"{_DAY_FIRST_DATE_PATTERN} {_TIME_PATTERN}" + (
        r"\.\d{1,3}" if fraction else ""
    )
    return _when_matches(
        text, pattern, _reorder_to_year_first(text).try_cast("timestamp_ntz")
    )


def compact_day(text: ColumnLike) -> Column:
    """Parse a ``yyyyMMdd`` date, as used in file names."""
    iso_date = concat_ws(
        "-", substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    )
    return _when_matches(text, rf"{_YEAR_PATTERN}\d{{4}}", iso_date.try_cast("date"))


def parse_spanish_month(name: ColumnLike) -> Column:
    """Return the month number for a Spanish month name or abbreviation, ignoring case."""
    normalized = lower(btrim(name, lit(" .")))
    position = array_position(lit([*SPANISH_MONTHS, *SPANISH_MONTH_NAMES]), normalized)
    return ((nullif(position, lit(0)) - 1) % 12 + 1).cast("int")


def spanish_day(text: ColumnLike) -> Column:
    """Parse a date with a Spanish month abbreviation, such as ``03 jul. 2023``."""
    month = parse_spanish_month(substring(text, 4, 3)).cast("string")
    iso_date = concat_ws("-", substring(text, 9, 4), month, substring(text, 1, 2))
    return _when_matches(
        text,
        rf"\d\d ({'|'.join(SPANISH_MONTHS)})\. {_YEAR_PATTERN}",
        iso_date.try_cast("date"),
    )


def add_days(day: ColumnLike, days: ColumnLike) -> Column:
    """Add days to a date. Return null if the result is outside the years 1 to 9999."""
    days = as_column(days)
    shifted_date = when(
        F.abs(days) < 4_000_000, date_add(day, floor(days).try_cast("int"))
    )
    return when(year(shifted_date).between(1, 9999), shifted_date)


def from_excel_serial_date(serial: ColumnLike) -> Column:
    """Convert an Excel serial number (days since 1899-12-30) to a date."""
    return add_days(expr("DATE '1899-12-30'"), serial)


def timetable_seconds(text: ColumnLike) -> Column:
    """Parse ``H:mm:ss`` as seconds since midnight. Timetable times can exceed 24 hours."""
    seconds = (
        _extract_time_part(text, 1) * SECONDS_PER_HOUR
        + _extract_time_part(text, 2) * 60
        + _extract_time_part(text, 3)
    )
    return _when_matches(text, r"\d\d?:[0-5]\d:[0-5]\d", seconds)


def clock_seconds(text: ColumnLike) -> Column:
    """Parse an ``HH:mm:ss`` time of day as seconds since midnight."""
    return _when_matches(text, r"([01]\d|2[0-3]):.*", timetable_seconds(text))


def twelve_hour_seconds(text: ColumnLike) -> Column:
    """Parse ``h:mm:ss a. m.`` or ``p. m.`` as seconds since midnight."""
    hour = _extract_time_part(text, 1) % 12 + when(
        as_column(text).endswith("p. m."), 12
    ).otherwise(0)
    seconds = (
        hour * SECONDS_PER_HOUR
        + _extract_time_part(text, 2) * 60
        + _extract_time_part(text, 3)
    )
    return _when_matches(text, r"(0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [ap]\. m\.", seconds)


def span_seconds(text: ColumnLike) -> Column:
    """Parse an ISO 8601 ``P[nD]T[nH][nM][nS]`` duration as seconds.

    Returns null if a component spans thousands of years, which could overflow the date range.
    """
    seconds = lit(0)
    for unit, seconds_per_unit in (
        ("D", SECONDS_PER_DAY),
        ("H", SECONDS_PER_HOUR),
        ("M", 60),
        ("S", 1),
    ):
        count = concat(lit("0"), regexp_extract(text, rf"(\d+){unit}", 1))
        seconds += count.try_cast("bigint") * seconds_per_unit
    return _when_matches(
        text, r"P(0*\d{1,6}D)?T(0*\d{1,7}H)?(0*\d{1,9}M)?(0*\d{1,11}S)?", seconds
    )


def date_key(day: ColumnLike) -> Column:
    """Convert a date to the ``yyyyMMdd`` integer key that joins fact tables to the date dimension."""
    day = as_column(day).cast("date")
    return year(day) * 10000 + F.month(day) * 100 + dayofmonth(day)


def from_date_key(key: ColumnLike) -> Column:
    """Convert a ``yyyyMMdd`` integer key to a date."""
    return compact_day(format_string("%08d", key))


def truncate_to_month(day: ColumnLike) -> Column:
    """Return the first day of the month."""
    return trunc(as_column(day).cast("date"), "month")


def calendar_months_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Count the month boundaries between two dates, ignoring the day of month."""
    return (year(end) - year(start)) * 12 + F.month(end) - F.month(start)


def second_of_day(timestamp: ColumnLike) -> Column:
    """Return the timestamp's time of day as whole seconds since midnight."""
    return pmod(to_epoch_seconds(timestamp), lit(SECONDS_PER_DAY))


def add_seconds_to_date(day: ColumnLike, seconds: ColumnLike) -> Column:
    """Add seconds to midnight on the given date, rolling over into later days as needed."""
    return as_column(day).cast("timestamp_ntz") + as_column(seconds).cast(
        "interval second"
    )


def combine_date_and_time(day: ColumnLike, timestamp: ColumnLike) -> Column:
    """Combine a date with the time of day from ``timestamp``."""
    timestamp = as_column(timestamp)
    return as_column(day).cast("timestamp_ntz") + (
        timestamp - timestamp.cast("date").cast("timestamp_ntz")
    )


def elapsed_seconds(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the time from ``start`` to ``end``, truncated to whole seconds."""
    return (as_column(end) - as_column(start)).cast("bigint")


def to_epoch_seconds(timestamp: ColumnLike) -> Column:
    """Return whole seconds since 0001-01-01 (not the Unix epoch). Differences count second boundaries crossed."""
    return elapsed_seconds(expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'"), timestamp)


def duration_seconds(timestamp: ColumnLike) -> Column:
    """Convert a duration stored as a timestamp relative to 1900-01-01 to whole seconds."""
    return to_epoch_seconds(timestamp) - to_epoch_seconds(
        expr("TIMESTAMP_NTZ '1900-01-01 00:00:00'")
    )


def operating_day(timestamp: ColumnLike, day_start_seconds: int) -> Column:
    """Return the operating date, where each day starts ``day_start_seconds`` after midnight."""
    return (as_column(timestamp) - lit(day_start_seconds).cast("interval second")).cast(
        "date"
    )


def to_instant(timestamp: ColumnLike) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC, for streaming operators that require ``TimestampType``."""
    return timestamp_seconds(
        (as_column(timestamp) - expr(_EPOCH)).cast("decimal(18,6)")
    )


def from_instant(instant: ColumnLike) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC. Inverse of :func:`to_instant`."""
    return expr(_EPOCH) + unix_micros(instant) * expr("INTERVAL '0.000001' SECOND")
