"""Profiling, validation and audit queries over an export folder. Star schema audits also accept a warehouse.

Small reports that require a scan of every dataset are checkpointed eagerly, so reusing them needs no rescan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creaseline.catalog import (
    BALL_BY_BALL,
    DATASETS,
    DELIVERY_KEY,
    MATCHES,
    PLAYERS,
    TEAMS,
)
from creaseline.functions.text import literal
from creaseline.operators.frames import union_all
from creaseline.quality import (
    audits,
    consistency,
    losses,
    profiling,
    sides,
    sketches,
    validation,
)
from creaseline.quality.rules import build_row_rules
from creaseline.sources.exports import read_with_source_schema, read_export
from creaseline.sources.workspace import checkpoint
from creaseline.warehouse.star import build_team_sheets
from creaseline.warehouse.views import ExportViews, open_views

KEY_AND_CATEGORY_COLUMNS = (
    "striker",
    "non_striker",
    "bowler",
    "player_out",
    "team_batting",
    "team_bowling",
    "extra_type",
    "out_type",
    "season",
)


def marker_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null markers in each raw column."""
    return checkpoint(
        profiling.count_null_markers(read_with_source_schema(spark, folder))
    )


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of every raw column."""
    return checkpoint(
        sketches.estimate_distinct_counts(read_with_source_schema(spark, folder))
    )


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent values in the deliveries' key and categorical columns."""
    return sketches.find_frequent_values(
        read_export(spark, folder, "raw_ball_by_ball"), KEY_AND_CATEGORY_COLUMNS
    )


def delivery_validation_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return every rule violation in the raw deliveries, identified by delivery key."""
    raw_df = read_with_source_schema(spark, folder, [BALL_BY_BALL.name])[
        BALL_BY_BALL.name
    ]
    return validation.explode_row_errors(
        raw_df, build_row_rules(raw_df, BALL_BY_BALL), *DELIVERY_KEY
    )


def dimension_validation_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return every rule violation in the four raw dimension datasets, identified by surrogate key."""
    dfs = read_with_source_schema(
        spark,
        folder,
        [name for name, dataset in DATASETS.items() if dataset.record_number],
    )
    return union_all(
        validation.explode_row_errors(
            dfs[name],
            rules,
            f"{literal(name)} AS dataset",
            f"{DATASETS[name].record_number} AS row_key",
        )
        for name, rules in validation.build_rules_by_dataset(dfs).items()
    ).drop("bad_value")


def validate_sample(
    spark: SparkSession, folder: str, sample_size: int = validation.SAMPLE_SIZE
) -> DataFrame:
    """Validate the first ``sample_size`` rows of each dataset as a quick check of a new export."""
    return validation.build_validation_report(
        read_with_source_schema(spark, folder), sample_size
    )


def validation_failure_examples(
    spark: SparkSession, folder: str, max_examples: int = validation.MAX_EXAMPLES
) -> DataFrame:
    """Return the errors in each dataset's first invalid rows, with a count of the remaining invalid rows."""
    examples_df = validation.get_failure_examples(
        read_with_source_schema(spark, folder), max_examples
    )
    return examples_df.select(
        "dataset", "example_no", "field", "row_key", "error_type", "remaining"
    )


def team_reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each team reference in the deliveries resolves to a team ID."""
    views = ExportViews(spark, folder)
    return audits.audit_team_resolution(views.read("raw_ball_by_ball"), views.teams)


def repeated_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate and conflicting business keys in each raw dataset."""
    return checkpoint(
        audits.audit_duplicate_keys(read_with_source_schema(spark, folder))
    )


def star_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check the referential integrity of each foreign key in the fact table."""
    return audits.audit_foreign_keys(open_views(spark, folder).star_tables)


def lineup_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find players who took part in a match without being on its team sheet."""
    views = open_views(spark, folder)
    return audits.lineup_mismatches(views.deliveries(), views.player_match)


def result_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find matches won by runs whose recorded margin does not reconcile with their deliveries."""
    views = open_views(spark, folder)
    return audits.find_margin_mismatches(views.deliveries(), views.dim_match)


def delivery_contradictions(spark: SparkSession, folder: str) -> DataFrame:
    """Find delivery values that are inconsistent with the row's other columns or with its match."""
    views = open_views(spark, folder)
    return consistency.find_inconsistencies(views.ball_by_ball, views.dim_match)


def missing_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each over's ball numbers for the scorers to backfill."""
    return consistency.find_missing_deliveries(open_views(spark, folder).deliveries())


def record_number_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each delivery's surrogate keys resolve to the players and teams it references."""
    views = ExportViews(spark, folder)
    referenced_dfs = (
        views.read(table) for table in ("raw_teams", "raw_players", "raw_player_match")
    )
    return consistency.audit_surrogate_keys(views.ball_by_ball, *referenced_dfs)


def unreadable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find unparseable dates, margins and team references that cleaning converts to null."""
    views = ExportViews(spark, folder)
    return losses.unreadable_values(
        {name: views.read(f"raw_{name}") for name in DATASETS}, views.teams
    )


def superseded_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find values in earlier team, player and match records that the latest record supersedes."""
    dimension_names = (dataset.name for dataset in (TEAMS, PLAYERS, MATCHES))
    return losses.superseded_values(
        {name: read_export(spark, folder, f"raw_{name}") for name in dimension_names}
    )


def match_team_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Find teams in the match records that are unknown, play themselves, or win without playing."""
    views = open_views(spark, folder)
    return sides.match_team_faults(views.dim_match, views.dim_team)


def team_sheet_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Find team sheets that are missing, have wrong player, captain or keeper counts, or belong to no match side."""
    views = open_views(spark, folder)
    return sides.team_sheet_faults(
        build_team_sheets(views.player_match), views.dim_match, views.deliveries()
    )
