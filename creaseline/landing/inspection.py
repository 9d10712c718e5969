"""Profile and validate landing files before loading: sizes, column types, schema drift and rule violations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.catalog import DATASETS, Dataset
from creaseline.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    literal,
    array_literal,
    matches,
)
from creaseline.landing.lines import (
    cell_at,
    cell_count,
    explode_data_lines,
    split_files,
)
from creaseline.quality.rules import (
    MISSING_COLUMN,
    UNEXPECTED_COLUMN,
    first_error_type_sql,
    build_value_rules,
)

# Ordered from narrowest to widest; each type accepts all values of the preceding types.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def _dataset_lookup_expr(build_expr: Callable[[Dataset], str]) -> str:
    """Build a CASE expression mapping ``file_name`` to ``build_expr(dataset)``, or null for unknown file names."""
    cases = " ".join(
        f"WHEN {literal(dataset.file_name)} THEN {build_expr(dataset)}"
        for dataset in DATASETS.values()
    )
    return f"CASE file_name {cases} END"


_EXPECTED_HEADERS = _dataset_lookup_expr(
    lambda dataset: array_literal(field.header for field in dataset.fields)
)
_REQUIRED_HEADERS = _dataset_lookup_expr(
    lambda dataset: array_literal(
        field.header for field in dataset.fields if field.required
    )
)


def _split_dataset_files(files: DataFrame) -> DataFrame:
    return split_files(
        files.filter(
            F.col("file_name").isin(
                [dataset.file_name for dataset in DATASETS.values()]
            )
        )
    )


def file_manifest(files: DataFrame) -> DataFrame:
    """Return one row per file with its dataset, load status, and column, row and ragged row counts."""
    file_stats = split_files(files).selectExpr(
        "file_id",
        f"{_dataset_lookup_expr(lambda dataset: literal(dataset.name))} AS dataset",
        "coalesce(array_size(header), 0) AS column_count",
        f"transform(lines, line -> {cell_count('line')}) AS widths",
    )
    return file_stats.selectExpr(
        "file_id",
        "dataset",
        "CASE WHEN dataset IS NULL THEN 'unknown' WHEN size(widths) = 0 THEN 'empty' ELSE 'ready' END AS status",
        "column_count",
        "bigint(size(widths)) AS data_rows",
        "bigint(size(filter(widths, width -> width < column_count))) AS short_rows",
        "bigint(size(filter(widths, width -> width > column_count))) AS long_rows",
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values per file and column. Empty columns default to string."""
    lines = explode_data_lines(
        split_files(files), "file_id", "header", keep_empty_files=True
    )
    cells = lines.selectExpr(
        "file_id", "cells", "posexplode_outer(header) AS (place, column_name)"
    )
    type_index_expr = f"""CASE
        WHEN value IS NULL THEN NULL
        WHEN {matches("value", INTEGER_PATTERN)} THEN CASE
            WHEN octet_length(value) < 10 OR try_cast(value AS bigint) BETWEEN {-(2**31)} AND {2**31 - 1} THEN 0
            WHEN try_cast(value AS bigint) IS NOT NULL THEN 1
            ELSE 2 END
        WHEN {matches("value", f" *+(?:NaN|{DECIMAL_PATTERN}) *+")} THEN 2
        ELSE 3 END"""
    column_stats = (
        cells.filter("place IS NOT NULL")
        .withColumn("value", F.expr(cell_at("place")))
        .groupBy("file_id", "place", "column_name")
        .agg(
            F.max(F.expr(type_index_expr)).alias("widest"),
            F.count("value").alias("n_values"),
        )
    )
    inferred_type_expr = (
        f"{array_literal(INFERRED_TYPES)}[coalesce(widest, 3)] AS inferred_type"
    )
    return column_stats.selectExpr(
        "file_id",
        "place + 1 AS position",
        "column_name",
        inferred_type_expr,
        "n_values",
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Report unexpected columns and missing required columns in each dataset file's header."""
    issues_expr = f"""explode(map(
        '{UNEXPECTED_COLUMN}', array_except(header, {_EXPECTED_HEADERS}),
        '{MISSING_COLUMN}', array_except({_REQUIRED_HEADERS}, header))) AS (issue, names)"""
    issues = _split_dataset_files(files).selectExpr(
        "file_id", "file_name", "bigint(size(lines)) AS affected_rows", issues_expr
    )
    return issues.selectExpr(
        "file_id",
        "explode(names) AS column_name",
        "file_name",
        "issue",
        "affected_rows",
    )


def find_validation_errors(files: DataFrame) -> DataFrame:
    """Return one row per data line and invalid field, using the field name as it appears in the header.

    Fields share a small set of distinct checks. Each file's header is mapped to check IDs once, and a single
    expression then validates the cells of all datasets.
    """
    fields = [field for dataset in DATASETS.values() for field in dataset.fields]
    check_by_field = {
        field: first_error_type_sql(build_value_rules(field, "value", "string"))
        for field in fields
    }
    unexpected = literal(UNEXPECTED_COLUMN)
    missing = literal(MISSING_COLUMN)
    check_ids = {
        check: index
        for index, check in enumerate(
            dict.fromkeys([unexpected, missing, *check_by_field.values()])
        )
    }

    def build_check_map(dataset: Dataset) -> str:
        return f"map({', '.join(f'{literal(field.header)}, {check_ids[check_by_field[field]]}' for field in dataset.fields)})"

    checks_expr = f"""transform(fields, (name, place) -> CASE
        WHEN place >= size(header) THEN {check_ids[missing]}
        ELSE coalesce(try_element_at({_dataset_lookup_expr(build_check_map)}, name), {check_ids[unexpected]}) END)"""
    files_with_checks = (
        _split_dataset_files(files)
        .withColumn(
            "fields",
            F.expr(f"concat(header, array_except({_REQUIRED_HEADERS}, header))"),
        )
        .withColumn("checks", F.expr(checks_expr))
    )
    error_expr = f"CASE check_no {' '.join(f'WHEN {check_id} THEN {check}' for check, check_id in check_ids.items())} END"
    return (
        explode_data_lines(files_with_checks, "file_id", "fields", "checks")
        .selectExpr(
            "*",
            f"posexplode(zip_with(checks, cells, (check_no, value) -> {error_expr})) AS (place, error_type)",
        )
        .filter("error_type IS NOT NULL")
        .selectExpr("file_id", "row_index", "fields[place] AS field", "error_type")
    )
