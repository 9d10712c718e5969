"""Validation rules as SQL predicates, derived from the catalog's field declarations.

Rules are selected by a column's actual type, so they apply to typed tables, all-string CSV files and
streams alike. A field's rules are mutually exclusive, so it has at most one error per row.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from creaseline.catalog import Dataset, Field, ValueFormat
from creaseline.functions.text import (
    DATE_PATTERN,
    DECIMAL_PATTERN,
    FLOATING_TYPES,
    INTEGER_PATTERN,
    is_missing_or_marker,
    matches,
    parse_number,
    quoted,
    strip_whitespace,
)
from creaseline.sources.csv_files import UNPARSED

UNEXPECTED_COLUMN = "extra_forbidden"
MISSING_COLUMN = "missing"

_TYPE_ERROR_BY_FORM = {
    ValueFormat.WHOLE_NUMBER: "int_type",
    ValueFormat.DECIMAL: "float_type",
    ValueFormat.TEXT: "string_type",
    ValueFormat.DATE: "string_type",
}
_WHOLE_NUMBER_PATTERN = INTEGER_PATTERN + r"(?:\.0++)?"
_INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint", "boolean")


@dataclass(frozen=True)
class Rule:
    """A field validation rule. ``broken`` (the violation predicate) and ``value`` are SQL expressions over the row."""

    field: str
    error_type: str
    message: str
    broken: str
    value: str = "NULL"


def _stripped_matches(expr: str, pattern: str) -> str:
    return matches(expr, rf"\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+")


def _text_checks(field: Field, expr: str) -> Iterator[tuple[str, str, str]]:
    if field.form is ValueFormat.WHOLE_NUMBER:
        yield "int_parsing", "not a whole number", "NOT " + _stripped_matches(
            expr, _WHOLE_NUMBER_PATTERN
        )
    elif field.form is ValueFormat.DECIMAL:
        yield "float_parsing", "not a decimal number", "NOT " + _stripped_matches(
            expr, DECIMAL_PATTERN
        )
    elif field.form is ValueFormat.DATE:
        yield "value_error", "not a date written as M/D/YYYY", "NOT " + matches(
            expr, DATE_PATTERN
        )
    if field.non_negative:
        is_negative = _stripped_matches(expr, r"-0*+[1-9]\d*+(?:\.0++)?")
        yield "value_error", "below zero", f"contains({expr}, '-') AND {is_negative}"


def _typed_checks(
    field: Field, expr: str, dtype: str
) -> Iterator[tuple[str, str, str]]:
    is_fractional = dtype in FLOATING_TYPES or dtype.startswith("decimal")
    if field.form in (ValueFormat.TEXT, ValueFormat.DATE) or not (
        is_fractional or dtype in _INTEGRAL_TYPES
    ):
        yield _TYPE_ERROR_BY_FORM[field.form], f"stored as {dtype}", "true"
    elif field.form is ValueFormat.WHOLE_NUMBER and is_fractional:
        is_infinite = f"abs({expr}) = double('inf')"
        yield "finite_number", "infinite", is_infinite
        yield "int_from_float", "has a fraction", f"NOT {is_infinite} AND {expr} % 1 != 0"
        if field.non_negative:
            yield "value_error", "below zero", f"{expr} < 0 AND {expr} % 1 = 0"
    elif field.non_negative and dtype != "boolean":
        yield "value_error", "below zero", f"{expr} < 0"


def build_value_rules(field: Field, expr: str, dtype: str) -> list[Rule]:
    """Build the rules for a field whose value is the SQL expression ``expr`` of Spark type ``dtype``."""
    is_missing = is_missing_or_marker(expr, dtype)
    if field.form is ValueFormat.DECIMAL and dtype == "string":
        is_missing = f"({is_missing} OR {_stripped_matches(expr, 'NaN')})"
    checks = (
        _text_checks(field, expr)
        if dtype == "string"
        else _typed_checks(field, expr, dtype)
    )
    rules = [
        Rule(
            field.name, error_type, message, f"({predicate} AND NOT {is_missing})", expr
        )
        for error_type, message, predicate in checks
    ]
    if field.required:
        rules.append(
            Rule(
                field.name,
                _TYPE_ERROR_BY_FORM[field.form],
                "a value is required",
                is_missing,
                expr,
            )
        )
    return rules


def _build_overflow_rule(field: Field, expr: str) -> Rule:
    """Build a rule that flags integers that overflow the declared type and would load as null."""
    is_large_int = f"coalesce(octet_length({expr}), 0) > 9 AND {_stripped_matches(expr, _WHOLE_NUMBER_PATTERN)}"
    predicate = f"({is_large_int} AND {parse_number(strip_whitespace(expr), field.dtype)} IS NULL)"
    return Rule(
        field.name, "int_overflow", f"too large for {field.dtype}", predicate, expr
    )


def build_row_rules(df: DataFrame, dataset: Dataset) -> list[Rule]:
    """Build all row-level rules for ``df``. An unexpected column, or a missing required one, fails every row.

    Column names must match the CSV header exactly. Tables, unlike files, may also use the lowercase name.
    """
    return _build_column_rules(
        {name: (quoted(name), dtype) for name, dtype in df.dtypes}, dataset
    )


def _build_column_rules(
    columns: Mapping[str, tuple[str, str]], dataset: Dataset
) -> list[Rule]:
    """Build the rules for ``columns``, a mapping of column name to SQL expression and type."""
    unmatched_columns = dict(columns)
    rules = []
    for field in dataset.fields:
        accepted_names = (
            [field.header] if dataset.in_file else [field.header, field.name]
        )
        column = next(
            (name for name in accepted_names if name in unmatched_columns), None
        )
        if column is not None:
            expr, dtype = unmatched_columns.pop(column)
            rules += build_value_rules(field, expr, dtype)
            if dataset.in_file and dtype == "string" and field.dtype in _INTEGRAL_TYPES:
                rules.append(_build_overflow_rule(field, expr))
        elif field.required:
            rules.append(
                Rule(field.name, MISSING_COLUMN, "the column is missing", "true")
            )
    for name, (expr, _) in unmatched_columns.items():
        rules.append(
            Rule(name, UNEXPECTED_COLUMN, "the column is not expected", "true", expr)
        )
    return rules


def any_violation_sql(rules: Sequence[Rule]) -> str:
    """Return a SQL predicate that is true for rows that violate at least one rule."""
    return " OR ".join(rule.broken for rule in rules) or "false"


def invalid_line_sql(df: DataFrame, dataset: Dataset) -> str:
    """Return :func:`any_violation_sql` for a CSV read with declared types; only unparsed rows run slow string rules."""
    parsed_df = df.drop(UNPARSED)
    string_rules = _build_column_rules(
        {name: (f"{UNPARSED}.{quoted(name)}", "string") for name in parsed_df.columns},
        dataset,
    )
    return f"if({UNPARSED} IS NULL, {any_violation_sql(build_row_rules(parsed_df, dataset))}, {any_violation_sql(string_rules)})"


def first_error_type_sql(rules: Sequence[Rule]) -> str:
    """Return SQL that evaluates to the error type of the first violated rule, or null if all rules pass."""
    when_clauses = " ".join(
        f"WHEN {rule.broken} THEN '{rule.error_type}'" for rule in rules
    )
    return f"CASE {when_clauses} END" if rules else "NULL"
