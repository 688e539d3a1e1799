"""Lenient parsing of money and dates held as export text.

Money is parsed into exact decimals; text such as '--', '£5' or '1,234.50'
does not parse (the exports are read that strictly on purpose).  Dates
accept ISO, 'd MMM yyyy' and day-first 'd/M/yyyy', each optionally followed
by a time of day; the time is dropped.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from payledger.functions.text import col_of, utrim

AMOUNT = DecimalType(18, 4)
MONEY = DecimalType(18, 2)

# Optional sign, digits, optional decimal fraction.
_AMOUNT_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# An optional time of day after the date part.
_TIME = r"(?:[T ]+[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?"

# (regex capturing the date part, Spark datetime pattern for that part)
DATE_FORMATS = [
    (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})" + _TIME + "$", "yyyy-MM-dd"),
    (r"^([0-9]{1,2} [A-Za-z]{3} [0-9]{4})" + _TIME + "$", "d MMM yyyy"),
    (r"^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})" + _TIME + "$", "d/M/yyyy"),
]


def parse_amount(c: str | Column) -> Column:
    """Exact amount, or null when the trimmed text is not a plain number."""
    t = utrim(c)
    return F.when(t.rlike(_AMOUNT_TEXT), t.try_cast(AMOUNT))


def amount_or_zero(c: str | Column) -> Column:
    return F.coalesce(parse_amount(c), F.lit(Decimal(0)).cast(AMOUNT))


def parse_date(c: str | Column) -> Column:
    """Date part of a trimmed date text in one of DATE_FORMATS, else null."""
    t = utrim(c)
    options = [
        F.try_to_timestamp(F.regexp_extract(t, rx, 1), F.lit(fmt)).cast("date")
        for rx, fmt in DATE_FORMATS
    ]
    return F.when(t.isNotNull(), F.coalesce(*options))


def parse_day_first(c: str | Column) -> Column:
    """Settings dates are written dd/mm/yyyy."""
    return F.try_to_timestamp(utrim(c), F.lit("d/M/yyyy")).cast("date")


def money(c: str | Column) -> Column:
    """Round half-even to pennies, as exact decimal(18,2)."""
    return F.bround(col_of(c), 2).cast(MONEY)


def moment(x) -> Column:
    """A wall-clock moment as a timestamp_ntz literal, free of any time zone."""
    return F.lit(x.isoformat(sep=" ")).cast("timestamp_ntz")


def dec(x: float | int | str | Decimal) -> Column:
    """A parameter value as an exact decimal literal."""
    return F.lit(Decimal(repr(x)) if isinstance(x, float) else Decimal(x))
