"""Cross-row and cross-table audits for data quality issues that row-level rules cannot detect.

Audits aggregate the deliveries by key before joining, so hot keys do not cause join skew.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.catalog import DATASETS, Dataset
from creaseline.functions.cricket import (
    explode_player_ids,
    is_valid_player_id,
    team_runs,
)
from creaseline.functions.measures import sum_or_zero
from creaseline.functions.text import literal, parse_integer
from creaseline.operators.frames import union_all
from creaseline.operators.lookup import Lookup, estimate_hash_table_bytes, join_lookups
from creaseline.session import run_concurrently, create_local_frame
from creaseline.sources.workspace import checkpoint_with_metrics
from creaseline.warehouse.cleaning import TEAM_COLUMNS, resolve_teams
from creaseline.warehouse.star import FACT

# Maps each foreign key in the fact table to its (dimension table, dimension key).
FOREIGN_KEYS = {
    "match_id": ("dim_match", "match_id"),
    "batting_team_id": ("dim_team", "team_id"),
    "bowling_team_id": ("dim_team", "team_id"),
    "striker_id": ("dim_player", "player_id"),
    "non_striker_id": ("dim_player", "player_id"),
    "bowler_id": ("dim_player", "player_id"),
    "player_out_id": ("dim_player", "player_id"),
    "date_key": ("dim_date", "date_key"),
}


def audit_team_resolution(raw_deliveries: DataFrame, teams: DataFrame) -> DataFrame:
    """Report how each distinct value in the deliveries' two team columns resolves to an ID, with row counts."""
    team_text_counts = (
        raw_deliveries.select(*TEAM_COLUMNS)
        .unpivot([], list(TEAM_COLUMNS), "column_name", "team_text")
        .groupBy("column_name", F.trim("team_text").alias("team_text"))
        .agg(F.count("*").alias("n_rows"))
    )
    resolved = resolve_teams(
        team_text_counts.withColumn("team_id", F.col("team_text")), teams, "team_id"
    )
    resolution_expr = f"""CASE
        WHEN team_text IS NULL THEN 'absent'
        WHEN team_id IS NULL THEN 'unresolved'
        WHEN {parse_integer("team_text", "bigint")} IS NULL THEN 'name'
        WHEN is_known THEN 'id'
        ELSE 'unknown_id' END AS resolution"""
    joined = resolved.join(
        teams.selectExpr("team_id", "true AS is_known"), "team_id", "left"
    )
    return joined.selectExpr(
        "column_name", "team_text", resolution_expr, "team_id", "n_rows"
    )


def _count_duplicate_keys(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Count the duplicate and conflicting business keys in one dataset.

    Keys are counted first so that full rows are shuffled and compared only for duplicate keys.
    """
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in dataset.key)
    metric_exprs = {
        "total_rows": sum_or_zero("count"),
        "null_key_rows": sum_or_zero("count", where=~F.expr(key_not_null)),
        "distinct_keys": F.count_if(F.expr(key_not_null)),
        "repeated_keys": F.count_if(F.expr(f"{key_not_null} AND count > 1")),
    }
    key_counts, metrics = checkpoint_with_metrics(
        raw.groupBy(*dataset.key).count(), **metric_exprs
    )
    lookup_bytes = estimate_hash_table_bytes(
        metrics["repeated_keys"] * len(key_counts.columns)
    )
    duplicate_keys = Lookup(
        key_counts.filter(f"{key_not_null} AND count > 1"),
        *dataset.key,
        size_in_bytes=lookup_bytes,
    )
    content = raw.drop(dataset.record_number) if dataset.record_number else raw
    row_versions = (
        join_lookups(content, duplicate_keys.by(*dataset.key, _rows="count"))
        .filter("_rows > 1")
        .distinct()
    )
    return (
        row_versions.groupBy(*dataset.key)
        .count()
        .selectExpr(
            f"{literal(dataset.name)} AS dataset",
            *(f"{metrics[name]}L AS {name}" for name in metric_exprs),
            "count_if(count > 1) AS conflicting_keys",
        )
    )


def audit_duplicate_keys(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Count the duplicate business keys in each dataset, and how many of them have conflicting rows."""
    audits = {
        name: partial(_count_duplicate_keys, df, DATASETS[name])
        for name, df in raw.items()
    }
    return union_all(
        run_concurrently(next(iter(raw.values())).sparkSession, audits).values()
    )


def audit_foreign_keys(star: Mapping[str, DataFrame]) -> DataFrame:
    """Count the null, matched and orphaned rows for each foreign key in the fact table."""
    fact = star[FACT]
    fk_columns_sql = ", ".join(f"bigint({column})" for column in FOREIGN_KEYS)
    fk_counts = (
        fact.selectExpr(f"posexplode(array({fk_columns_sql})) AS (link, value)")
        .groupBy("link", "value")
        .count()
    )

    fk_indices_by_target: dict[tuple[str, str], list[str]] = {}
    for index, target in enumerate(FOREIGN_KEYS.values()):
        fk_indices_by_target.setdefault(target, []).append(str(index))
    dimension_keys = union_all(
        star[dimension].selectExpr(
            f"explode(array({', '.join(fk_indices)})) AS link",
            f"bigint({key}) AS value",
        )
        for (dimension, key), fk_indices in fk_indices_by_target.items()
    )

    is_orphan = F.expr("value IS NOT NULL AND is_known IS NULL")
    fk_metrics = (
        fk_counts.join(
            dimension_keys.withColumn("is_known", F.lit(True)),
            ["link", "value"],
            "left",
        )
        .groupBy("link")
        .agg(
            sum_or_zero("count", where=F.isnull("value")).alias("null_rows"),
            sum_or_zero("count", where=F.col("is_known")).alias("matched_rows"),
            sum_or_zero("count", where=is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_values"),
        )
    )
    fk_rows = [
        (index, column, dimension)
        for index, (column, (dimension, _)) in enumerate(FOREIGN_KEYS.items())
    ]
    fk_metadata = create_local_frame(
        fact.sparkSession, fk_rows, "link int, key_column string, dimension string"
    )
    return fk_metadata.join(fk_metrics, "link", "left").drop("link").fillna(0)


def lineup_mismatches(deliveries: DataFrame, player_match: DataFrame) -> DataFrame:
    """Return players who batted or bowled in a match but are missing from its cleaned lineup.

    Matches with no lineup are included, with `sheet_exists` set to false.
    """
    appearances = (
        deliveries.filter("match_id IS NOT NULL")
        .select(
            "match_id", explode_player_ids("striker_id", "non_striker_id", "bowler_id")
        )
        .filter(is_valid_player_id("player_id"))
        .groupBy("match_id", "player_id")
        .agg(F.count("*").alias("deliveries"))
    )
    lineups = player_match.selectExpr(
        "match_id", "player_id", "true AS is_listed"
    ).distinct()
    matches_with_lineup = player_match.selectExpr(
        "match_id", "true AS sheet_exists"
    ).distinct()
    # Use a left join and filter: Spark would push an anti join below the aggregation and shuffle every delivery.
    unlisted = (
        appearances.join(lineups, ["match_id", "player_id"], "left")
        .filter("is_listed IS NULL")
        .drop("is_listed")
    )
    return unlisted.join(matches_with_lineup, "match_id", "left").fillna(
        False, "sheet_exists"
    )


def find_margin_mismatches(deliveries: DataFrame, dim_match: DataFrame) -> DataFrame:
    """Return matches won by runs whose recorded margin disagrees with the innings totals or cannot be verified."""
    innings_totals = deliveries.groupBy("match_id").agg(
        *(
            F.sum(F.when(F.col("innings_no") == innings, team_runs())).alias(name)
            for innings, name in ((1, "first_total"), (2, "second_total"))
        )
    )
    return (
        dim_match.filter("match_id IS NOT NULL AND lower(win_type) = 'runs'")
        .selectExpr("match_id", "win_margin AS recorded_margin")
        .join(innings_totals, "match_id", "left")
        .withColumn("computed_margin", F.expr("first_total - second_total"))
        .filter("(recorded_margin = computed_margin) IS NOT TRUE")
    )
