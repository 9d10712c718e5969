"""SQL expression builders for parsing source strings: null markers, numbers and dates.

Each function takes and returns SQL strings, so a wide table can be cast or validated in a single
``selectExpr``. The expressions never raise on malformed input, regardless of ANSI mode.
"""

from __future__ import annotations

from collections.abc import Iterable

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Case-sensitive strings the source uses to represent null.
NULL_MARKERS = ("", "N/A", "NA", "null", "NULL")

# Source dates use the M/D/YYYY format.
DATE_PATTERN = r"\d{1,2}/\d{1,2}/\d{4}"
INTEGER_PATTERN = r"[+-]?\d++"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

FLOATING_TYPES = ("float", "double")


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Build an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array_literal(values: Iterable[str]) -> str:
    """Build a SQL array of string literals."""
    return f"array({', '.join(map(literal, values))})"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches the regex. Avoids ``$``, which would accept a trailing newline."""
    return rf"({text} RLIKE r'^(?:{pattern})\z')"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes plain spaces."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def is_null_marker(text: str) -> str:
    """Check whether the string is a null marker after stripping whitespace.

    Stripping is slow, so it is skipped for strings that start with a visible ASCII character and match no marker prefix.
    """
    prefixes = ", ".join(literal(marker[:2]) for marker in NULL_MARKERS)
    is_candidate = f"{text} < '!' OR {text} > '~' OR left({text}, 2) IN ({prefixes})"
    return f"(({is_candidate}) AND {strip_whitespace(text)} IN ({', '.join(map(literal, NULL_MARKERS))}))"


def is_missing(value: str, dtype: str) -> str:
    """Check whether the value is null or NaN. Null markers do not count as missing."""
    return (
        f"({value} IS NULL OR isnan({value}))"
        if dtype in FLOATING_TYPES
        else f"({value} IS NULL)"
    )


def is_missing_or_marker(value: str, dtype: str) -> str:
    """Check whether the value is null, NaN or a null marker."""
    return (
        f"({value} IS NULL OR {is_null_marker(value)})"
        if dtype == "string"
        else is_missing(value, dtype)
    )


def parse_integer(text: str, dtype: str) -> str:
    """Parse optionally signed ASCII digits as ``dtype``, returning null if malformed or out of range.

    Surrounding ASCII whitespace is allowed. The regex runs first because a failed ``try_cast`` incurs the
    overhead of an exception per row.
    """
    is_integer = matches(text, rf"\s*+{INTEGER_PATTERN}\s*+")
    return f"CASE WHEN {is_integer} THEN try_cast({text} AS {dtype}) END"


def parse_number(text: str, dtype: str) -> str:
    """Parse like :func:`parse_integer`, but accept ``4.0`` as 4. Floating-point types accept ``NaN`` and any decimal."""
    if dtype in FLOATING_TYPES:
        pattern = f"(?:NaN|{DECIMAL_PATTERN})"
        number_expr = text
    else:
        pattern = rf"{INTEGER_PATTERN}(?:\.0++)?"
        number_expr = f"substring_index({text}, '.', 1)"
    return f"CASE WHEN {matches(text, rf'\s*+{pattern}\s*+')} THEN try_cast({number_expr} AS {dtype}) END"


def parse_date(text: str) -> str:
    """Parse an M/D/YYYY date, returning null for other formats and invalid dates.

    The parts are reordered to ISO format and cast, which, unlike ``to_date``, does not depend on a time zone.
    """
    iso_date = f"concat(substring_index({text}, '/', -1), '-', replace(substring_index({text}, '/', 2), '/', '-'))"
    return (
        f"CASE WHEN {matches(text, DATE_PATTERN)} THEN try_cast({iso_date} AS date) END"
    )


def date_key(date: str) -> str:
    """Convert a date to an integer key in yyyymmdd format."""
    return f"year({date}) * 10000 + month({date}) * 100 + day({date})"
