"""Text and array expressions: multi-valued attributes, numbers in text, money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_names(arr: Column, field: str = "name", sep: str = ",") -> Column:
    """Joins one field of an array of structs, in array order; an empty array gives ''."""
    return F.concat_ws(sep, F.transform(arr, lambda x: x[field]))


def join_items(arr: Column, sep: str = ",") -> Column:
    """Joins an array of text, items unchanged; an empty array gives ''."""
    return F.concat_ws(sep, arr)


def split_trimmed(c: Column, sep: str = ",") -> Column:
    """Splits text on ``sep`` and trims each item; '' gives one empty item, null gives null."""
    return F.transform(F.split(c, sep), lambda x: F.trim(x))


def strip_chars(c: Column, chars: str) -> Column:
    """Deletes every occurrence of the listed characters."""
    pattern = "[" + "".join("\\" + ch for ch in chars) + "]"
    return F.regexp_replace(c, pattern, "")


def digits_only(c: Column) -> Column:
    """True when the text is non-empty and made of ASCII digits only."""
    return F.coalesce(c.rlike(r"^[0-9]+\z"), F.lit(False))


def dollars(c: Column) -> Column:
    """Money for display: ``$`` and the amount rounded half-up to cents, comma thousands."""
    return F.concat(F.lit("$"), F.format_number(F.round(c, 2), 2))


def sha1_hex(c: Column) -> Column:
    """Lower-case hex SHA-1 of the UTF-8 bytes of the value's text; null stays null.

    Unsalted on purpose, so equal values hash alike in every table and joins
    still match; guessable values can therefore be recovered by trial.
    """
    return F.sha1(c.cast("string"))


def file_name(path: Column) -> Column:
    """The part of a path after its last slash."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


# Deletes every character that is not a Unicode letter, digit, underscore or
# white space; (?U) makes \s Unicode-aware in Java regular expressions.
NON_WORD_CHARS = r"(?U)[^\p{L}\p{N}_\s]"
WHITESPACE_RUN = r"(?U)\s+"


def words(c: Column) -> Column:
    """Lower-cased words of a text: punctuation deleted, split on white-space runs."""
    cleaned = F.regexp_replace(c, NON_WORD_CHARS, "")
    pieces = F.split(cleaned, WHITESPACE_RUN)
    return F.transform(F.filter(pieces, lambda x: x != ""), lambda x: F.lower(x))
