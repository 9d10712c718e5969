"""Bowling leaderboards and career statistics, dismissal types and fielding statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.analytics.batting import LEADERBOARD_SIZE, MIN_BALLS, with_player_names
from creaseline.analytics.totals import Fact, FactTotals, aggregate_by_key
from creaseline.functions.cricket import (
    is_valid_player_id,
    runs_per_over,
    runs_conceded,
)
from creaseline.functions.measures import sum_columns, sum_or_zero

# Placeholder dismissal type for deliveries without a wicket. Its casing varies in the source data.
NO_DISMISSAL = "not applicable"

FIELDING_COLUMNS = (
    "fielders",
    "caught",
    "caught_and_bowled",
    "keeper_catch",
    "stumped",
    "run_out",
)


def _bowling_aggregates(condition: Column | bool = True) -> list[Column]:
    condition = F.lit(condition)
    return [
        F.count(F.when(condition, F.col("ball_id"))).alias("balls"),
        sum_or_zero("bowler_wicket", condition).alias("wickets"),
        sum_or_zero(runs_conceded(), condition).alias("conceded"),
    ]


def aggregate_bowling_stats(is_bowler: Column) -> Column:
    """Aggregate rows matching ``is_bowler`` into a struct of bowling statistics, or null if none match."""
    return F.when(F.bool_or(is_bowler), F.struct(*_bowling_aggregates(is_bowler)))


def bowler_totals(fact: Fact, dim_player: DataFrame) -> DataFrame:
    """Return balls, wickets and runs conceded per bowler in ``dim_player``. Used by both leaderboards."""
    if isinstance(fact, FactTotals):
        return fact.players_in("bowling")
    return with_player_names(
        fact.groupBy(F.col("bowler_id").alias("player_id")).agg(*_bowling_aggregates()),
        dim_player,
    )


def top_wicket_takers(
    fact: Fact, dim_player: DataFrame, n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``n`` bowlers by credited wickets."""
    bowlers = bowler_totals(fact, dim_player).select(
        "player_id", "player_name", "wickets"
    )
    return bowlers.orderBy(F.desc("wickets"), "player_id").limit(n)


def best_economy_rates(
    fact: Fact,
    dim_player: DataFrame,
    n: int = LEADERBOARD_SIZE,
    min_balls: int = MIN_BALLS,
) -> DataFrame:
    """Return the ``n`` bowlers who concede the fewest runs per over, among those who bowled at least ``min_balls``."""
    qualified = bowler_totals(fact, dim_player).filter(F.col("balls") >= min_balls)
    economy = runs_per_over("conceded", "balls").alias("economy")
    rates = qualified.select("player_id", "player_name", economy, "conceded", "balls")
    return rates.orderBy(F.asc_nulls_last("economy"), "player_id").limit(n)


def careers(fact: DataFrame, dim_player: DataFrame) -> DataFrame:
    """Return career statistics per bowler. The best match is chosen by most wickets, then fewest runs conceded."""
    per_match = (
        fact.filter(is_valid_player_id("bowler_id"))
        .groupBy("bowler_id", "match_id")
        .agg(*_bowling_aggregates())
    )
    stats = per_match.groupBy(F.col("bowler_id").alias("player_id")).agg(
        F.count("match_id").alias("matches"),
        *sum_columns("balls", "wickets", "conceded"),
        F.expr(
            "max(struct(wickets, -conceded AS saved)) FILTER (WHERE match_id IS NOT NULL) AS best"
        ),
    )
    return with_player_names(stats, dim_player, "left").select(
        *("player_id", "player_name", "matches", "balls", "wickets", "conceded"),
        runs_per_over("conceded", "balls").alias("economy"),
        F.expr("best.wickets AS best_wickets"),
        F.expr("-best.saved AS best_conceded"),
    )


def dismissal_type_mix(fact: Fact) -> DataFrame:
    """Count dismissals by type, most frequent first. Spelling variants are counted separately."""
    counts = aggregate_by_key(fact, "out_type", "deliveries").toDF(
        "dismissal_type", "count"
    )
    return counts.filter(F.lower("dismissal_type") != NO_DISMISSAL).orderBy(
        F.desc("count"), "dismissal_type"
    )


def fielding_records(deliveries: DataFrame, dim_player: DataFrame) -> DataFrame:
    """Count catches, stumpings and run-outs per player. ``deliveries`` must be fact rows with ``FIELDING_COLUMNS``."""
    stats = (
        deliveries.filter(
            "caught = 1 OR caught_and_bowled = 1 OR stumped = 1 OR run_out = 1"
        )
        # The source omits the fielder for caught-and-bowled dismissals, so credit the bowler.
        .withColumn(
            "player_id", F.expr("if(caught_and_bowled = 1, bowler_id, fielders)")
        )
        .filter(is_valid_player_id("player_id"))
        .groupBy("player_id")
        .agg(
            F.expr("count_if(caught = 1 OR caught_and_bowled = 1) AS catches"),
            F.expr("count_if(caught = 1 AND keeper_catch = 1) AS keeper_catches"),
            F.expr("count_if(stumped = 1) AS stumpings"),
            F.expr("count_if(run_out = 1) AS run_outs"),
        )
    )
    return with_player_names(stats, dim_player, "left").select(
        "player_id", "player_name", *stats.columns[1:]
    )
