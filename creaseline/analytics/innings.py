"""Innings-level analytics: totals, scorecards, fall of wickets, partnerships and chase progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.catalog import DELIVERY_KEY
from creaseline.functions.cricket import (
    BALLS_PER_OVER,
    OVERS_PER_INNINGS,
    explode_player_ids,
    runs_scored_equals,
    is_legal_delivery,
    is_valid_player_id,
    runs_per_over,
    runs_conceded,
    team_runs,
)
from creaseline.functions.measures import sum_columns, sum_or_zero
from creaseline.operators.frames import aggregate_in_parts

INNINGS_KEY = ("match_id", "innings_no")
HAS_INNINGS_KEY = "match_id IS NOT NULL AND innings_no IS NOT NULL"

# A delivery's scoring columns, in order of precedence for ranking rows with the same key.
_SCORING_COLUMNS = (
    "player_out_id",
    "runs_scored",
    "extra_runs",
    "wides",
    "noballs",
    "bowler_wicket",
    "bowler_id",
    "striker_id",
)


def deduplicate_deliveries(fact: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep one source row per delivery, returning its key, scoring columns and ``extra_columns``.

    When duplicates conflict, prefer a row with a wicket, then the row with the most runs. Rows with an incomplete key
    are treated as duplicates only if their scoring columns also match.
    """
    fallback_key = f"if({' OR '.join(f'{name} IS NULL' for name in DELIVERY_KEY)}, struct({', '.join(_SCORING_COLUMNS)}), NULL)"

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*DELIVERY_KEY, F.expr(fallback_key)).agg(
            F.max(F.struct(*_SCORING_COLUMNS, *extra_columns)).alias("chosen")
        )

    return aggregate_in_parts(fact, INNINGS_KEY, deduplicate).select(
        *DELIVERY_KEY, "chosen.*"
    )


def batting_scorecards(fact: DataFrame) -> DataFrame:
    """Return one scorecard row per batter and innings, including batters who came in but never faced a ball."""
    is_striker = F.expr("player_id = striker_id")
    return (
        fact.filter(HAS_INNINGS_KEY)
        .select(
            "*", explode_player_ids("striker_id", "non_striker_id", "player_out_id")
        )
        .filter(is_valid_player_id("player_id"))
        .groupBy(*INNINGS_KEY, "player_id")
        .agg(
            sum_or_zero("runs_scored", where=is_striker).alias("runs"),
            F.count_if(is_striker & F.isnotnull("ball_id")).alias("balls"),
            F.count_if(is_striker & runs_scored_equals(4)).alias("fours"),
            F.count_if(is_striker & runs_scored_equals(6)).alias("sixes"),
            F.expr("bool_or(player_id <=> player_out_id) AS dismissed"),
        )
    )


def bowling_scorecards(fact: DataFrame) -> DataFrame:
    """Return figures per bowler and innings after :func:`deduplicate_deliveries`, treating null runs as 0.

    A maiden is a complete over by one bowler with no runs conceded.
    """
    per_over = (
        deduplicate_deliveries(fact.filter(HAS_INNINGS_KEY))
        .filter(is_valid_player_id("bowler_id"))
        .fillna(0, ["runs_scored", "wides", "noballs"])
        .groupBy(*INNINGS_KEY, F.col("bowler_id").alias("player_id"), "over_id")
        .agg(
            F.count_if(is_legal_delivery()).alias("legal_balls"),
            sum_or_zero(runs_conceded()).alias("conceded"),
            sum_or_zero("bowler_wicket").alias("wickets"),
        )
    )
    stats = per_over.groupBy(*INNINGS_KEY, "player_id").agg(
        *sum_columns("legal_balls", "conceded", "wickets"),
        F.expr(
            f"count_if(over_id IS NOT NULL AND legal_balls >= {BALLS_PER_OVER} AND conceded = 0) AS maidens"
        ),
    )
    return stats.withColumn("economy", runs_per_over("conceded", "legal_balls"))


def innings_totals(fact: DataFrame) -> DataFrame:
    """Return totals per innings after :func:`deduplicate_deliveries`, with its most frequent season and teams."""
    dimensions = ("season", "batting_team_id", "bowling_team_id")
    aggregates = {
        "deliveries": F.count("*"),
        "legal_balls": F.count_if(is_legal_delivery()),
        "runs": sum_or_zero(team_runs()),
        "extras": sum_or_zero("extra_runs"),
        "wickets": F.count_if(is_valid_player_id("player_out_id")),
    }
    grouped = deduplicate_deliveries(fact.filter(HAS_INNINGS_KEY), *dimensions).groupBy(
        *INNINGS_KEY, *dimensions
    )
    return (
        grouped.agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .groupBy(*INNINGS_KEY)
        .agg(
            F.max(F.struct("deliveries", *dimensions)).alias("most"),
            *sum_columns(*aggregates),
        )
        .select(
            *INNINGS_KEY,
            *(f"most.{dimension}" for dimension in dimensions),
            *aggregates,
        )
    )


def fall_of_wickets(fact: DataFrame) -> DataFrame:
    """Return the score at each wicket after :func:`deduplicate_deliveries`. Null over and ball IDs sort last."""
    innings_window = Window.partitionBy(*INNINGS_KEY).orderBy(
        *map(F.asc_nulls_last, ("over_id", "ball_id", *_SCORING_COLUMNS))
    )
    running_window = innings_window.rowsBetween(Window.unboundedPreceding, 0)
    scores = deduplicate_deliveries(fact.filter(HAS_INNINGS_KEY)).select(
        *INNINGS_KEY,
        F.count("player_out_id").over(running_window).alias("wicket_no"),
        *("over_id", "ball_id", "player_out_id"),
        F.sum(team_runs()).over(running_window).alias("score"),
    )
    return scores.filter("player_out_id IS NOT NULL")


def partnerships(fact: DataFrame) -> DataFrame:
    """Return partnership totals per innings and pair of batters. ``player_a`` is the smaller ID."""
    is_valid_pair = (
        is_valid_player_id("striker_id")
        & is_valid_player_id("non_striker_id")
        & F.expr("striker_id != non_striker_id")
    )
    pair_key = [
        F.expr("least(striker_id, non_striker_id) AS player_a"),
        F.expr("greatest(striker_id, non_striker_id) AS player_b"),
    ]
    return (
        fact.filter(F.expr(HAS_INNINGS_KEY) & is_valid_pair)
        .groupBy(*INNINGS_KEY, *pair_key)
        .agg(
            F.count("*").alias("deliveries"),
            F.sum(team_runs()).alias("runs"),
            sum_or_zero(
                "runs_scored", where=F.expr("striker_id < non_striker_id")
            ).alias("a_runs"),
            sum_or_zero(
                "runs_scored", where=F.expr("striker_id > non_striker_id")
            ).alias("b_runs"),
            F.expr(
                "count_if(player_out_id IN (striker_id, non_striker_id)) > 0 AS broken"
            ),
        )
    )


def chase_progress(fact: DataFrame) -> DataFrame:
    """Return the score, wickets, runs needed and required run rate after each over of every second innings."""
    # Aggregate the first innings into one row with a null over_id, which sorts before the second-innings overs.
    per_over = (
        fact.filter(
            "match_id IS NOT NULL AND (innings_no = 1 OR (innings_no = 2 AND over_id IS NOT NULL))"
        )
        .groupBy("match_id", F.expr("if(innings_no = 2, over_id, NULL) AS over_id"))
        .agg(
            F.sum(team_runs()).alias("over_runs"),
            F.count_if(is_valid_player_id("player_out_id")).alias("fallen"),
        )
    )
    running_window = Window.partitionBy("match_id").orderBy(
        F.asc_nulls_first("over_id")
    )
    return (
        per_over.select(
            *("match_id", "over_id", "over_runs"),
            F.expr("sum(if(over_id IS NULL, 0, over_runs))")
            .over(running_window)
            .alias("score"),
            F.expr("sum(if(over_id IS NULL, 0, fallen))")
            .over(running_window)
            .alias("wickets"),
            F.expr("sum(if(over_id IS NULL, over_runs + 1, NULL))")
            .over(running_window)
            .alias("target"),
        )
        .filter("over_id IS NOT NULL")
        .selectExpr(
            "*",
            "target - score AS runs_needed",
            f"{OVERS_PER_INNINGS} - bigint(over_id) AS overs_left",
        )
        .withColumn(
            "required_rate",
            F.expr(
                "if(runs_needed > 0 AND overs_left > 0, runs_needed / overs_left, NULL)"
            ),
        )
        .drop("overs_left")
    )
