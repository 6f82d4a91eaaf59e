"""Column-level expressions built only from Spark's built-in functions."""

from cinelake.functions.dates import (
    calendar_parts,
    date_literal,
    month_name,
    parse_date,
    run_date_text,
    whole_years_between,
    year_of_text,
)
from cinelake.functions.missing import (
    UNKNOWN,
    above_floor_or_unknown,
    contains_any,
    is_missing_text,
    is_unknown,
    null_if_missing,
    text_number,
)
from cinelake.functions.text import (
    digits_only,
    dollars,
    file_name,
    join_items,
    join_names,
    sha1_hex,
    split_trimmed,
    strip_chars,
    words,
)

__all__ = [
    "UNKNOWN",
    "above_floor_or_unknown",
    "calendar_parts",
    "contains_any",
    "date_literal",
    "digits_only",
    "dollars",
    "file_name",
    "is_missing_text",
    "is_unknown",
    "join_items",
    "join_names",
    "month_name",
    "null_if_missing",
    "parse_date",
    "run_date_text",
    "sha1_hex",
    "split_trimmed",
    "strip_chars",
    "text_number",
    "whole_years_between",
    "words",
    "year_of_text",
]
