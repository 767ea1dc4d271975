"""Column expressions for parsing and formatting numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bround, ifnull, lit, when

from concilio.functions.text import ColumnLike, column


def parse_plain_number(text: ColumnLike, data_type: str) -> Column:
    """Parse digits with an optional sign and decimal point. Return null for exponents, separators and overflow.

    Decimal types round half up; integer types reject fractional input.
    """
    text = column(text)
    return when(
        text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*\z"),
        text.try_cast(data_type),
    )


def year_text(year: ColumnLike) -> Column:
    """Format the integer part of a number or numeric string: 2009.0 becomes '2009'. Other input becomes ''."""
    return ifnull(
        column(year).try_cast("double").try_cast("bigint").cast("string"), lit("")
    )


def as_percent(share: ColumnLike, decimals: int = 3) -> Column:
    """Convert a fraction to a percentage, rounding half to even."""
    return bround(column(share) * 100, decimals)
