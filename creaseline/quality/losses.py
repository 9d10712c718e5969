"""Data loss reports for values the warehouse discards: unparseable values and values in superseded records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.catalog import DATASETS, Dataset
from creaseline.functions.text import is_null_marker, literal
from creaseline.operators.frames import latest, union_all
from creaseline.operators.lookup import Lookup, join_lookups
from creaseline.warehouse.cleaning import PARSERS, TEAM_COLUMNS, resolve_teams


def unreadable_values(
    raw_tables: Mapping[str, DataFrame], teams: DataFrame
) -> DataFrame:
    """Return each trimmed value that cleaning cannot parse, excluding null markers, with its raw row count.

    Values are aggregated first, so each distinct value is parsed only once.
    """
    unpivoted_df = union_all(
        df.unpivot([], columns, "column_name", "raw_value").withColumn(
            "dataset", F.lit(name)
        )
        for name, df in raw_tables.items()
        if (
            columns := [
                column for column in df.columns if column in (*PARSERS, *TEAM_COLUMNS)
            ]
        )
    )
    value_counts_df = unpivoted_df.groupBy(
        "dataset", "column_name", F.trim("raw_value").alias("raw_value")
    ).count()
    when_clauses = " ".join(
        f"WHEN {literal(name)} THEN {parse('raw_value')} IS NULL"
        for name, parse in PARSERS.items()
    )
    is_unparseable = f"CASE column_name {when_clauses} ELSE team_id IS NULL END AND NOT {is_null_marker('raw_value')}"
    return (
        resolve_teams(
            value_counts_df.withColumn("team_id", F.col("raw_value")), teams, "team_id"
        )
        .selectExpr(
            "dataset",
            "column_name",
            "raw_value",
            f"if({is_unparseable}, count, 0) AS n_rows",
        )
        .filter("n_rows > 0")
    )


def _diff_against_latest(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    [key_col], version_col = dataset.key, dataset.record_number
    value_cols = [name for name in raw_df.columns if name not in (key_col, version_col)]
    latest_lookup = Lookup(latest(raw_df, [key_col], [version_col]), key_col)
    joined_df = join_lookups(
        raw_df,
        latest_lookup.by(
            key_col, **{f"current_{name}": name for name in (version_col, *value_cols)}
        ),
    )
    stack_args = ", ".join(
        f"{literal(name)}, string({name}), string(current_{name})"
        for name in value_cols
    )
    return joined_df.filter(f"{version_col} < current_{version_col}").selectExpr(
        f"{literal(dataset.name)} AS dataset",
        f"{key_col} AS business_key",
        f"{version_col} AS record_number",
        f"stack({len(value_cols)}, {stack_args}) AS (field, old_value, current_value)",
    )


def superseded_values(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return raw values that differ from the latest record for the same key. Datasets must have a single-column key."""
    comparisons_df = union_all(
        _diff_against_latest(df, DATASETS[name]) for name, df in raw_tables.items()
    )
    return comparisons_df.filter("old_value IS DISTINCT FROM current_value")
