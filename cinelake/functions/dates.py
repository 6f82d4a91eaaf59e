"""Date expressions: lenient parsing, calendar parts and whole years elapsed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"
DAY_MONTH_YEAR = "dd/MM/yyyy"
WRITTEN_DATE = "MMMM d, yyyy"


def parse_date(c: Column, pattern: str = ISO_DATE) -> Column:
    """Text to date under ``pattern``; null when empty or not a date."""
    return F.try_to_date(c, pattern)


def year_of_text(c: Column, pattern: str = ISO_DATE) -> Column:
    """Calendar year of a date written as text, null when it does not parse."""
    return F.year(parse_date(c, pattern))


def month_name(c: Column) -> Column:
    """Full English month name (January ... December) of a date."""
    return F.date_format(c, "MMMM")


def calendar_parts(c: Column) -> dict[str, Column]:
    """The month number, English month name and day of month of a date."""
    return {"mes": F.month(c), "nome_mes": month_name(c), "dia": F.dayofmonth(c)}


def whole_years_between(start: Column, end: Column) -> Column:
    """Whole years from ``start`` to ``end``.

    The difference of the years, less one when the end's month and day come
    before the start's; null when either date is null.
    """
    years = F.year(end) - F.year(start)
    earlier = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start))
    )
    return (years - F.when(earlier, 1).otherwise(0)).cast("bigint")


def date_literal(value: dt.date | str) -> Column:
    """A date literal from a ``date`` or ``yyyy-MM-dd`` text."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def run_date_text(as_of: dt.date | str) -> Column:
    """The run date written as ``05 JULY, 2024``: day, upper-case English month, year."""
    return F.upper(F.date_format(date_literal(as_of), "dd MMMM, yyyy"))
