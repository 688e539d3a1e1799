"""Reporting periods and display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payledger.functions.text import col_of

GRAINS = ("year", "month", "week", "day")


def period_label(d: str | Column, grain: str) -> Column:
    """Year '2025', month '2025-08', ISO week '2025-W01' or day '05/08/2025'.

    Null dates give null labels.  Month and week labels sort
    chronologically as text; day labels must be ordered by date.
    """
    d = col_of(d)
    if grain == "year":
        return F.date_format(d, "yyyy")
    if grain == "month":
        return F.date_format(d, "yyyy-MM")
    if grain == "week":
        iso_year = F.extract(F.lit("YEAROFWEEK"), d).cast("string")
        return F.when(
            d.isNotNull(),
            F.concat(iso_year, F.lit("-W"), F.lpad(F.weekofyear(d).cast("string"), 2, "0")),
        )
    if grain == "day":
        return F.date_format(d, "dd/MM/yyyy")
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def period_start(d: str | Column, grain: str) -> Column:
    """First day of the period holding d (ISO weeks start on Monday)."""
    d = col_of(d)
    if grain == "year":
        return F.trunc(d, "year")
    if grain == "month":
        return F.trunc(d, "month")
    if grain == "week":
        return F.date_trunc("week", d).cast("date")
    if grain == "day":
        return d
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def pounds(c: str | Column) -> Column:
    """'£1,234.50', '£-1,234.50', '£0.00'."""
    return F.concat(F.lit("£"), F.format_number(col_of(c), 2))


def percent(c: str | Column) -> Column:
    """'12.35%' from 12.345..."""
    return F.concat(F.format_number(col_of(c), 2), F.lit("%"))
