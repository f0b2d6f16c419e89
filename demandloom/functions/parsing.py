"""Strict parsers for numbers and dates in string columns. Invalid values become null and never raise an error."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits, with only spaces around them. A cast alone would also accept tabs.
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def is_blank(text: str) -> Column:
    """Check whether the text is null, empty or all spaces."""
    return F.expr(f"{text} IS NULL OR trim({text}) = ''")


def read_integer(text: str) -> Column:
    """Parse a 32-bit integer."""
    return F.expr(_parse_integer_sql(text))


def is_malformed_integer(text: str) -> Column:
    """Check whether a field is non-blank but cannot be parsed as an integer."""
    return F.expr(
        f"coalesce(trim({text}), '') <> '' AND {_parse_integer_sql(text)} IS NULL"
    )


def parse_date(text: str, fmt: str) -> Column:
    """Parse a valid date that exactly matches the numeric format ``fmt``."""
    return F.expr(
        f"CASE WHEN {_matches_format_sql(text, fmt)} THEN try_to_date({text}, '{fmt}') END"
    )


def parse_utc_timestamp(text: str, fmt: str) -> Column:
    """Parse a valid UTC timestamp that exactly matches the numeric format ``fmt``."""
    return F.expr(
        f"CASE WHEN {_matches_format_sql(text, fmt)} THEN try_to_timestamp({text} || 'Z', '{fmt}X') END"
    )


def _parse_integer_sql(text: str) -> str:
    return (
        f"CASE WHEN {text} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({text} AS INT) END"
    )


def _matches_format_sql(text: str, fmt: str) -> str:
    nonzero_year_fmt = re.escape(fmt).replace("yyyy", "(?!0000)yyyy")
    pattern = re.sub("[A-Za-z]", "[0-9]", nonzero_year_fmt)
    return rf"{text} RLIKE r'\A{pattern}\z'"
