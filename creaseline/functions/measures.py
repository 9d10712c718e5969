"""Aggregation helpers that keep null handling consistent across reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from creaseline.functions.text import quoted


def sum_or_zero(column: Column | str, where: Column | None = None) -> Column:
    """Sum the non-null values, returning 0 instead of null if there are none."""
    if where is not None:
        column = F.when(where, F.col(column) if isinstance(column, str) else column)
    return F.coalesce(F.sum(column), F.lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name, to roll up pre-aggregated rows."""
    return [F.sum(name).alias(name) for name in columns]


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator * 100``, or null if the denominator is 0."""
    return F.try_divide(numerator, denominator) * 100


def count_nulls_in_row(columns: Sequence[str]) -> Column:
    """Count the nulls across the given columns in each row."""
    return F.expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in columns))
