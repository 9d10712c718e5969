"""Failure reporting that combines each validation error with its cleaning outcome in a single report."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from creaseline.catalog import (
    BALL_BY_BALL,
    DATASETS,
    DELIVERY_KEY,
    NO_PLAYER_ID,
    PLAYER_MATCH,
    TEAMS,
    Dataset,
    ValueFormat,
)
from creaseline.functions.text import literal, parse_date
from creaseline.quality.rules import Rule, build_row_rules
from creaseline.quality.validation import MAX_EXAMPLES, select_invalid_rows
from creaseline.warehouse.cleaning import TEAM_COLUMNS, clean_teams, resolve_teams

log = logging.getLogger(__name__)

FAILURE_REPORT = "failure_report"
FAILURE_REPORT_SCHEMA = (
    "dataset string, row_key bigint, innings_no int, over_id int, ball_id int, field string, error_type string, "
    "outcome string, repaired_value string, message string"
)
ROW_KEY = ("row_key", *DELIVERY_KEY[1:])


def error_list_sql(rules: Sequence[Rule]) -> str:
    """Return SQL for an array of (field, error_type, message) structs, one for each rule a row violates."""

    def build_error_sql(rule: Rule) -> str:
        struct_fields = ", ".join(
            f"{literal(getattr(rule, attr))} AS {attr}"
            for attr in ("field", "error_type", "message")
        )
        return f"if({rule.broken}, struct({struct_fields}), NULL)"

    return f"array_compact(array({', '.join(map(build_error_sql, rules))}))"


def get_failed_rows(raw_tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Return a dataset's invalid rows with their key, ``errors``, and cleaning results (``is_dropped``, ``retyped``)."""
    dataset = DATASETS[name]
    rules = build_row_rules(raw_tables[name], dataset)
    failed_df = select_invalid_rows(raw_tables[name], rules).withColumn(
        "errors", F.expr(error_list_sql(rules))
    )
    parsed_exprs = {
        field.name: parse_date(f"trim({field.name})")
        for field in dataset.fields
        if field.form is ValueFormat.DATE
    }
    is_dropped = (
        f"(player_id != {NO_PLAYER_ID}) IS NOT TRUE"
        if dataset is PLAYER_MATCH
        else "false"
    )
    if dataset is TEAMS:
        retained_df = clean_teams(raw_tables[name]).selectExpr(
            TEAMS.record_number, "true AS survives"
        )
        failed_df = failed_df.join(retained_df, TEAMS.record_number, "left")
        is_dropped = "survives IS NULL"
    elif dataset is BALL_BY_BALL:
        trimmed_df = failed_df.withColumns(
            {column: F.trim(column) for column in TEAM_COLUMNS}
        )
        failed_df = resolve_teams(
            trimmed_df, clean_teams(raw_tables[TEAMS.name]), *TEAM_COLUMNS
        )
        parsed_exprs |= {column: column for column in TEAM_COLUMNS}
    map_entries = ", ".join(
        f"{literal(field)}, string({expr})" for field, expr in parsed_exprs.items()
    )
    return failed_df.selectExpr(
        f"{literal(name)} AS dataset",
        *_row_key_exprs(dataset),
        "errors",
        f"{is_dropped} AS is_dropped",
        f"cast(map({map_entries}) AS map<string, string>) AS retyped",
    )


def _row_key_exprs(dataset: Dataset) -> list[str]:
    delivery_key_exprs = (
        name if dataset is BALL_BY_BALL else f"int(NULL) AS {name}"
        for name in ROW_KEY[1:]
    )
    return [f"{dataset.columns[0]} AS row_key", *delivery_key_exprs]


def failure_report(failed_df: DataFrame) -> DataFrame:
    """Return one row per error from :func:`get_failed_rows`, with an ``outcome`` of dropped, kept, repaired or nulled."""
    outcome_sql = """CASE WHEN is_dropped THEN 'dropped' WHEN NOT map_contains_key(retyped, field) THEN 'kept'
        WHEN retyped[field] IS NULL THEN 'nulled' ELSE 'repaired' END AS outcome"""
    repaired_value_sql = "if(is_dropped, NULL, retyped[field]) AS repaired_value"
    errors_df = failed_df.selectExpr("*", "inline(errors)")
    return errors_df.selectExpr(
        "dataset",
        *ROW_KEY,
        "field",
        "error_type",
        outcome_sql,
        repaired_value_sql,
        "message",
    )


def log_examples(name: str, examples: Iterable[Row], failed_count: int) -> None:
    """Log the key columns and ``errors`` of each example row, then the number of remaining invalid rows."""
    for row in examples:
        key = ", ".join(
            f"{column} {value}"
            for column, value in row.asDict().items()
            if column != "errors"
        )
        log.warning(
            "  %s, %s: %s",
            name,
            key,
            "; ".join(f"{error.field}: {error.message}" for error in row.errors),
        )
    if failed_count:
        log.warning(
            "  %d more rows of %s fail", max(failed_count - MAX_EXAMPLES, 0), name
        )
