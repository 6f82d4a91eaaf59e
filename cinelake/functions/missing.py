"""Column expressions for the three spellings of "unknown" in the raw files.

Raw CSV exports write an unknown value as the two characters ``\\N``; other
sources leave an empty string or a true null.  These helpers keep the three
apart where a rule needs it (a scope filter lets ``\\N`` through but not null)
and treat them alike where a rule asks for "missing".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The CSV's own spelling of "unknown": a backslash followed by a capital N.
UNKNOWN = "\\N"

# Digits with an optional sign, decimal point and exponent; casts alone also read NaN, Infinity and 5d.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_unknown(c: Column) -> Column:
    """True when the text is exactly the ``\\N`` marker (null gives false)."""
    return F.coalesce(c == F.lit(UNKNOWN), F.lit(False))


def is_missing_text(c: Column) -> Column:
    """True for null, the empty string or the ``\\N`` marker."""
    return c.isNull() | (c == F.lit("")) | (c == F.lit(UNKNOWN))


def null_if_missing(c: Column) -> Column:
    """Null for a missing text value, the value itself otherwise."""
    return F.when(is_missing_text(c), F.lit(None)).otherwise(c)


def text_number(c: Column, type_name: str = "double") -> Column:
    """Reads text as a number after trimming spaces; null when it does not parse.

    Never raises, whatever the text: ``\\N``, ``''``, ``abc``, ``NaN`` and null all give null.
    """
    return F.when(F.trim(c).rlike(PLAIN_NUMBER), F.trim(c).try_cast(type_name))


def above_floor_or_unknown(c: Column, floor: float) -> Column:
    """The scope test of the trusted CSV jobs.

    A value passes when it is exactly ``\\N`` or, read as a number after
    trimming, strictly above ``floor``.  Null, empty and other text fail.
    """
    return is_unknown(c) | F.coalesce(text_number(c) > F.lit(floor), F.lit(False))


def contains_any(c: Column, terms: list[str]) -> Column:
    """Case-sensitive substring test on any of ``terms``; null text gives false."""
    test = F.lit(False)
    for term in terms:
        test = test | F.coalesce(c.contains(term), F.lit(False))
    return test
