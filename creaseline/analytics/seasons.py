"""Season and venue trends. The season is read from the delivery row, not from its match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.analytics.batting import LEADERBOARD_SIZE, with_player_names
from creaseline.analytics.totals import Fact, aggregate_by_key
from creaseline.functions.cricket import team_runs
from creaseline.functions.measures import percent, sum_or_zero
from creaseline.operators.frames import top_n_per_group


def season_totals(fact: Fact) -> DataFrame:
    """Return total and powerplay runs off the bat per season."""
    return aggregate_by_key(fact, "season", "runs", "powerplay_runs").withColumnRenamed(
        "runs", "total_runs"
    )


def runs_per_season(fact: Fact) -> DataFrame:
    """Return total runs off the bat per season."""
    return season_totals(fact).select("season", "total_runs").orderBy("season")


def powerplay_run_share(fact: Fact) -> DataFrame:
    """Return the percentage of each season's runs scored in the powerplay, or null for a season with no runs."""
    share = percent("powerplay_runs", "total_runs").alias("powerplay_pct")
    return season_totals(fact).select("season", share).orderBy("season")


def top_scoring_venues(
    fact: Fact, dim_match: DataFrame, n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``n`` venues by runs off the bat. Runs are aggregated per match before the venue join."""
    per_match = aggregate_by_key(fact, "match_id", "runs")
    venues = dim_match.selectExpr("match_id", "venue_name AS venue").filter(
        "venue IS NOT NULL"
    )
    per_venue = (
        per_match.join(venues, "match_id")
        .groupBy("venue")
        .agg(F.sum("runs").alias("total_runs"))
    )
    return per_venue.orderBy(F.desc("total_runs"), "venue").limit(n)


def season_leaders(
    fact: DataFrame, dim_player: DataFrame, n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``n`` run scorers and wicket takers per season, among players in ``dim_player``."""
    unpivot_expr = (
        "stack(2, 'runs', striker_id, runs_scored, 'wickets', bowler_id, bowler_wicket)"
    )
    unpivoted = fact.filter("season IS NOT NULL").selectExpr(
        "season", f"{unpivot_expr} AS (board, player_id, amount)"
    )
    totals = unpivoted.groupBy("season", "board", "player_id").agg(
        sum_or_zero("amount").alias("total")
    )
    leaders = top_n_per_group(
        with_player_names(totals, dim_player),
        ["season", "board"],
        n,
        F.desc("total"),
        "player_id",
    )
    return leaders.select(
        "season", "board", "position", "player_id", "player_name", "total"
    )


def first_innings_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 of first-innings totals per season, using a mergeable sketch to avoid a sort."""
    totals = (
        fact.filter("innings_no = 1 AND season IS NOT NULL AND match_id IS NOT NULL")
        .groupBy("season", "match_id")
        .agg(F.sum(team_runs()).alias("runs"))
    )
    quantiles = totals.groupBy("season").agg(
        F.count("*").alias("innings"),
        F.percentile_approx("runs", [0.1, 0.5, 0.9]).alias("at"),
    )
    return quantiles.selectExpr(
        "season", "innings", "at[0] AS p10", "at[1] AS p50", "at[2] AS p90"
    )
