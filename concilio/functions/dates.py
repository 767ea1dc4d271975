"""Date and time helpers. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_format,
    expr,
    lit,
    regexp_replace,
    timestamp_seconds,
    trunc,
    unix_micros,
    when,
)

from concilio.functions.text import ColumnLike, column

# Date formats used in output names.
DATE_KEY_FORMAT = "yyyyMMdd"
MINUTE_TIMESTAMP_FORMAT = "%Y-%m-%d_%H-%M"

# Supported range of epoch seconds (years 1 to 9999).
_EPOCH_RANGE = (-62_135_510_400, 253_402_214_400)


def month_day_year(text: ColumnLike) -> Column:
    """Parse a date such as '3/7/2025' or '03/07/2025'. Return null for other formats and invalid dates."""
    return _parse_date(
        text, r"^([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z", "$3-$1-$2"
    )


def from_day_stamp(text: ColumnLike) -> Column:
    """Parse a date key such as '20251230'. Return null if it is invalid."""
    return _parse_date(text, r"^(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3")


def to_date_key(date_col: ColumnLike) -> Column:
    return date_format(date_col, DATE_KEY_FORMAT)


def format_date_key(day: date) -> str:
    """Format a Python date as a date key, matching ``to_date_key``."""
    return day.isoformat().replace("-", "")


def from_epoch_seconds(seconds: ColumnLike) -> Column:
    """Convert epoch seconds to a timestamp. Return null for out-of-range values."""
    seconds = column(seconds)
    return timestamp_seconds(when(seconds.between(*_EPOCH_RANGE), seconds))


def to_local_timestamp(timestamp: ColumnLike, time_zone: str) -> Column:
    """Convert a timestamp to local time in ``time_zone``, as ``timestamp_ntz``."""
    since_epoch = unix_micros(timestamp) * expr("INTERVAL '0.000001' SECOND")
    return convert_timezone(
        lit("UTC"), lit(time_zone), expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch
    )


def week_start(date_col: ColumnLike) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date_col, "week")


def list_mondays(year: int, as_of: date) -> list[date]:
    """Return the Mondays of ``year`` up to and including ``as_of`` (between 0 and 53 dates)."""
    year_start = date(year, 1, 1)
    first_monday = year_start + timedelta(days=-year_start.weekday() % 7)
    end_date = min(as_of, date(year, 12, 31))
    return [
        first_monday + timedelta(days=offset)
        for offset in range(0, (end_date - first_monday).days + 1, 7)
    ]


def _parse_date(text: ColumnLike, pattern: str, iso_replacement: str) -> Column:
    text = column(text)
    return when(
        text.rlike(pattern),
        regexp_replace(text, pattern, iso_replacement).try_cast("date"),
    )
