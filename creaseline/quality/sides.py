"""Checks for invalid match records and team sheets that would silently distort standings and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions.cricket import CAPTAIN_ROLES, KEEPER_ROLES, PLAYERS_PER_SIDE
from creaseline.functions.text import is_null_marker
from creaseline.operators.lookup import Lookup, join_lookups


def match_team_faults(dim_match: DataFrame, dim_team: DataFrame) -> DataFrame:
    """Find invalid team names in the match records, ignoring null markers.

    ``issue`` is the first that applies: ``not_playing`` (a winner is neither side), ``plays_itself`` (``team2``
    equals ``team1``) or ``unknown_team`` (the name is not in ``dim_team``).
    """
    team_columns = ["team1", "team2", "toss_winner", "match_winner"]
    team_names_df = dim_match.selectExpr(
        "*", "team1 AS first_side", "team2 AS second_side"
    ).unpivot(["match_id", "first_side", "second_side"], team_columns, "field", "team")
    team_lookup = Lookup(dim_team.select("team_name").distinct(), "team_name")
    issue_expr = """CASE
        WHEN team NOT IN (first_side, second_side) THEN 'not_playing'
        WHEN field = 'team2' AND team = first_side THEN 'plays_itself'
        WHEN known_name IS NULL THEN 'unknown_team' END AS issue"""
    joined_df = join_lookups(
        team_names_df.filter(f"NOT {is_null_marker('team')}"),
        team_lookup.by("team", known_name="team_name"),
    )
    return joined_df.selectExpr("match_id", "field", "team", issue_expr).filter(
        "issue IS NOT NULL"
    )


def team_sheet_faults(
    team_sheets: DataFrame, dim_match: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Check that each side has a team sheet of eleven players with one captain and one keeper, and flag orphan sheets.

    ``issue`` is the first that applies: ``unknown_match``, ``not_playing`` (the team is not in the match),
    ``no_sheet`` (only for matches with deliveries) or ``wrong_counts``.
    """
    role = F.lower("role_desc")
    count_exprs = {
        "players": F.count("*"),
        "captains": F.count_if(role.isin(*CAPTAIN_ROLES)),
        "keepers": F.count_if(role.isin(*KEEPER_ROLES)),
    }
    grouped_sheets = team_sheets.groupBy("match_id", F.col("player_team").alias("team"))
    sides_df = dim_match.selectExpr(
        "match_id",
        "explode(array_distinct(array(team1, team2))) AS team",
        "true AS is_side",
    )
    issue_expr = f"""CASE
        WHEN is_known IS NULL THEN 'unknown_match'
        WHEN is_side IS NULL THEN 'not_playing'
        WHEN players = 0 THEN if(was_played, 'no_sheet', NULL)
        WHEN players != {PLAYERS_PER_SIDE} OR captains != 1 OR keepers != 1 THEN 'wrong_counts' END AS issue"""
    return (
        grouped_sheets.agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .join(sides_df.dropna(), ["match_id", "team"], "full")
        .join(dim_match.selectExpr("match_id", "true AS is_known"), "match_id", "left")
        .join(
            deliveries.selectExpr("match_id", "true AS was_played").distinct(),
            "match_id",
            "left",
        )
        .fillna(0, list(count_exprs))
        .selectExpr("match_id", "team", *count_exprs, issue_expr)
        .filter("issue IS NOT NULL")
    )
