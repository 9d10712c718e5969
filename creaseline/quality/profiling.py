"""Table profiling: shape, types, missing values, null markers and a preview. Each table is scanned once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions.text import (
    FLOATING_TYPES,
    is_null_marker,
    is_missing,
    literal,
    array_literal,
    quoted,
    strip_whitespace,
)
from creaseline.operators.frames import union_all

PREVIEW_ROWS = 5


def _profile_table(
    name: str, frame: DataFrame, declared_types: Mapping[str, str]
) -> DataFrame:
    def is_missing_sql(column: str, dtype: str) -> str:
        is_float_string = (
            dtype == "string" and declared_types.get(column) in FLOATING_TYPES
        )
        return is_missing(quoted(column), dtype) + (
            f" OR {quoted(column)} = 'NaN'" if is_float_string else ""
        )

    column_exprs = (
        f"named_struct('column_name', {literal(column)}, 'position', {position}, "
        f"'dtype', {literal(declared_types.get(column, dtype))}, 'n_missing', count_if({is_missing_sql(column, dtype)}))"
        for position, (column, dtype) in enumerate(frame.dtypes, start=1)
    )
    counts_df = frame.selectExpr(
        "count(*) AS row_count", f"array({', '.join(column_exprs)}) AS columns"
    )
    return counts_df.selectExpr(
        f"{literal(name)} AS dataset",
        "row_count",
        f"{len(frame.columns)} AS column_count",
        "inline(columns)",
    )


def profile_columns(
    frames: Mapping[str, DataFrame],
    declared_types: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """Return one row per table and column with its position, type, table shape and null or NaN count.

    ``declared_types`` maps each table to the intended types of its string columns.
    """
    declared_types = declared_types or {}
    return union_all(
        _profile_table(name, frame, declared_types.get(name, {}))
        for name, frame in frames.items()
    ).selectExpr(
        *(
            "dataset",
            "column_name",
            "position",
            "dtype",
            "row_count",
            "column_count",
            "n_missing",
        ),
        "coalesce(try_divide(n_missing, row_count) * 100, 0) AS missing_pct",
    )


def report_missing_values(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Return the profile rows for columns that have missing values."""
    return profile_columns(frames).filter("n_missing > 0").drop("position", "dtype")


def preview(frame: DataFrame, n_rows: int = PREVIEW_ROWS) -> list[str]:
    """Return up to ``n_rows`` arbitrary rows as untruncated JSON strings, reading only the input splits needed."""
    return [
        row[0]
        for row in frame.selectExpr(
            "to_json(struct(*), map('ignoreNullFields', 'false'))"
        ).take(n_rows)
    ]


def _find_null_markers(name: str, frame: DataFrame) -> DataFrame:
    """Return one row per occurrence of a null marker."""
    marker_exprs = {}
    for column, dtype in frame.dtypes:
        if dtype == "string":
            marker_exprs[column] = (
                f"CASE WHEN {is_null_marker(quoted(column))} THEN {strip_whitespace(quoted(column))} END"
            )
        elif dtype in FLOATING_TYPES:
            marker_exprs[column] = f"CASE WHEN isnan({quoted(column)}) THEN 'NaN' END"
    exploded_df = frame.selectExpr(
        f"posexplode(array({', '.join(marker_exprs.values())})) AS (place, marker)"
    )
    column_name_expr = f"{array_literal(marker_exprs)}[place] AS column_name"
    return exploded_df.filter("marker IS NOT NULL").selectExpr(
        f"{literal(name)} AS dataset", column_name_expr, "marker"
    )


def count_null_markers(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Count occurrences of each null marker per column. In floating-point columns the marker is NaN.

    Validation treats these as missing while cleaning keeps them, so they can appear in reports.
    """
    markers_df = union_all(
        _find_null_markers(name, frame) for name, frame in frames.items()
    )
    return markers_df.groupBy("dataset", "column_name", "marker").agg(
        F.count("*").alias("n_rows")
    )
