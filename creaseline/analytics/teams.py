"""Team performance analytics: wins, standings, head-to-head records and toss outcomes.

Teams and venues are identified by their names in the match dimension, using exact string comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.functions.cricket import (
    BALLS_PER_OVER,
    OVERS_PER_INNINGS,
    WICKETS_PER_INNINGS,
    in_powerplay,
    runs_per_over,
)
from creaseline.functions.measures import percent, sum_or_zero

# Lowercase outcome types for matches that were not completed.
VOID_OUTCOMES = ("no result", "abandoned")


def wins_per_team(dim_match: DataFrame) -> DataFrame:
    """Count wins per team, sorted by wins descending."""
    winners = dim_match.selectExpr("match_winner AS team").dropna()
    return (
        winners.groupBy("team")
        .agg(F.count("*").alias("wins"))
        .orderBy(F.desc("wins"), "team")
    )


def wins_per_season(dim_match: DataFrame) -> DataFrame:
    """Count wins per season and team, sorted by season and then by wins descending."""
    winners = dim_match.selectExpr(
        "season_year AS season", "match_winner AS team"
    ).dropna()
    return (
        winners.groupBy("season", "team")
        .agg(F.count("*").alias("wins"))
        .orderBy("season", F.desc("wins"), "team")
    )


def _toss_outcomes(dim_match: DataFrame, **group_exprs: str) -> DataFrame:
    """Compute the toss winner's win rate, grouped by the SQL expressions in ``group_exprs``.

    Matches with a null grouping key, toss winner or match winner are excluded.
    """
    toss_results = dim_match.selectExpr(
        *(f"{sql} AS {name}" for name, sql in group_exprs.items()),
        "toss_winner",
        "match_winner",
    )
    counts = (
        toss_results.dropna()
        .groupBy(*group_exprs)
        .agg(
            F.count("*").alias("matches"),
            F.expr("count_if(toss_winner = match_winner) AS toss_winner_wins"),
        )
    )
    return counts.withColumn("win_pct", percent("toss_winner_wins", "matches"))


def toss_win_correlation(dim_match: DataFrame) -> DataFrame:
    """Compute the percentage of matches won by the toss winner in each season."""
    outcomes = _toss_outcomes(dim_match, season="season_year")
    return outcomes.selectExpr("season", "win_pct AS toss_winner_won_pct").orderBy(
        "season"
    )


def venue_toss_outcomes(dim_match: DataFrame) -> DataFrame:
    """Compute the toss winner's win rate by venue and toss decision (bat or field)."""
    return _toss_outcomes(dim_match, venue="venue_name", decision="lower(toss_name)")


def unpivot_match_teams(dim_match: DataFrame) -> DataFrame:
    """Unpivot each match between two distinct teams into two rows, one per ``team`` with its ``opponent``."""
    unpivot_expr = "stack(2, team1, team2, team2, team1) AS (team, opponent)"
    return dim_match.filter("team1 != team2").selectExpr(
        "season_year AS season", "match_winner", unpivot_expr
    )


def season_standings(dim_match: DataFrame) -> DataFrame:
    """Compute the standings for each season. Teams tied on wins share a position.

    The window ranks only a season's distinct win counts, at most about sqrt(2n) rows for n matches.
    """
    records = (
        unpivot_match_teams(dim_match)
        .filter("season IS NOT NULL")
        .groupBy("season", "team")
        .agg(
            F.count("*").alias("played"),
            F.expr("count_if(match_winner = team) AS won"),
            F.expr("count_if(match_winner = opponent) AS lost"),
        )
    )
    teams_ahead = F.sum("count").over(
        Window.partitionBy("season").orderBy(F.desc("won"))
    ) - F.col("count")
    positions = (
        records.groupBy("season", "won")
        .count()
        .withColumn("position", (teams_ahead + 1).cast("int"))
    )
    metrics = F.expr("played - won - lost AS undecided"), percent(
        "won", "played"
    ).alias("win_pct")
    return records.join(positions, ["season", "won"]).select(
        *records.columns, *metrics, "position"
    )


def head_to_head(dim_match: DataFrame) -> DataFrame:
    """Compute the record for each pair of teams that have played; ``team_a`` is the name that sorts first."""
    pairs = dim_match.filter("team1 != team2").selectExpr(
        "least(team1, team2) AS team_a",
        "greatest(team1, team2) AS team_b",
        "match_winner",
    )
    records = pairs.groupBy("team_a", "team_b").agg(
        F.count("*").alias("played"),
        F.expr("count_if(match_winner = team_a) AS a_wins"),
        F.expr("count_if(match_winner = team_b) AS b_wins"),
    )
    return records.withColumn("undecided", F.expr("played - a_wins - b_wins"))


def powerplay_splits(fact: DataFrame, dim_team: DataFrame) -> DataFrame:
    """Aggregate deliveries and runs by season and batting team, inside and outside the powerplay."""
    is_powerplay = in_powerplay()
    splits = (
        fact.groupBy("season", F.col("batting_team_id").alias("team_id"))
        .agg(
            F.count_if(is_powerplay).alias("powerplay_deliveries"),
            sum_or_zero("runs_scored", where=is_powerplay).alias("powerplay_runs"),
            F.count_if(~is_powerplay).alias("other_deliveries"),
            sum_or_zero("runs_scored", where=~is_powerplay).alias("other_runs"),
        )
        .filter("season IS NOT NULL AND team_id IS NOT NULL")
    )
    powerplay_pct = percent(
        "powerplay_runs", F.expr("powerplay_runs + other_runs")
    ).alias("powerplay_pct")
    return splits.join(dim_team, "team_id", "left").select(
        "season", "team_id", "team_name", *splits.columns[2:], powerplay_pct
    )


def net_run_rates(
    innings_totals: DataFrame, dim_match: DataFrame, dim_team: DataFrame
) -> DataFrame:
    """Compute net run rate, the usual standings tiebreaker, by season and team.

    Net run rate is runs scored per over minus runs conceded per over. A team that was bowled out counts as having
    used all its overs. Super overs and matches recorded as abandoned or no result are excluded.
    """
    void_matches = dim_match.filter(F.lower("outcome_type").isin(*VOID_OUTCOMES))
    eligible_innings = innings_totals.filter("innings_no IN (1, 2)").join(
        void_matches, "match_id", "left_anti"
    )
    balls_expr = f"if(wickets >= {WICKETS_PER_INNINGS}, {OVERS_PER_INNINGS * BALLS_PER_OVER}, legal_balls) AS balls"
    unpivot_expr = (
        "stack(2, true, batting_team_id, false, bowling_team_id) AS (batted, team_id)"
    )
    batted = F.col("batted")
    metrics = {
        "runs_for": sum_or_zero("runs", where=batted),
        "balls_for": sum_or_zero("balls", where=batted),
        "runs_against": sum_or_zero("runs", where=~batted),
        "balls_against": sum_or_zero("balls", where=~batted),
    }
    grouped = (
        eligible_innings.selectExpr("season", "runs", balls_expr, unpivot_expr)
        .dropna()
        .groupBy("season", "team_id")
    )
    totals = grouped.agg(*(metric.alias(name) for name, metric in metrics.items()))
    net_run_rate = runs_per_over("runs_for", "balls_for") - runs_per_over(
        "runs_against", "balls_against"
    )
    with_team_names = totals.join(dim_team, "team_id", "left")
    return with_team_names.select(
        "season", "team_id", "team_name", *metrics, net_run_rate.alias("net_run_rate")
    )
