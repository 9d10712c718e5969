"""Win probability added (WPA): how much each player's deliveries changed their team's win probability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseline.analytics.innings import deduplicate_deliveries
from creaseline.catalog import DELIVERY_KEY
from creaseline.functions.cricket import (
    BALLS_PER_OVER,
    OVERS_PER_INNINGS,
    WICKETS_PER_INNINGS,
    is_legal_delivery,
    is_valid_player_id,
    team_runs,
)
from creaseline.functions.measures import sum_or_zero
from creaseline.models.regression import LinearModel, fit_logistic
from creaseline.operators.lookup import Lookup, join_lookups
from creaseline.session import run_concurrently
from creaseline.sources.workspace import checkpoint, checkpoint_with_metrics

_TIE_BREAK_WICKETS = 2

# Match state from the batting team's perspective: run lead, wickets remaining and balls remaining.
_STATE_AFTER = ("lead", "wickets_left", "balls_left")
_STATE_BEFORE = ("(lead - runs)", "(wickets_left + fell)", "(balls_left + legal)")


def _feature_exprs(lead: str, wickets_left: str, balls_left: str) -> list[str]:
    """Return SQL features for the lead and remaining resources, both raw and scaled by the remaining uncertainty."""
    wickets = f"greatest({wickets_left}, 0)"
    balls = f"greatest({balls_left}, 0)"
    base_features = [lead, balls, f"sqrt({wickets}) * {balls}", f"{wickets} * {balls}"]
    return [
        *base_features,
        *(f"{feature} / sqrt({balls} + 1)" for feature in base_features),
    ]


def _build_match_states(fact: DataFrame) -> DataFrame:
    """Deduplicate deliveries and compute the match state after each one.

    A ``contest`` is a pair of innings in which one team ``chases`` the other's total: innings 1 and 2, then any
    tie-break pairs. Deliveries that can't be ordered within a match have a null ``contest``.
    """
    has_valid_key = f"innings_no > 0 AND {' AND '.join(f'{name} IS NOT NULL' for name in DELIVERY_KEY)}"
    deliveries = deduplicate_deliveries(fact, "season").withColumns(
        {
            "contest": F.expr(
                f"if({has_valid_key}, (bigint(innings_no) - 1) div 2, NULL)"
            ),
            "chases": F.expr("innings_no % 2 = 0"),
            "runs": team_runs(),
            "fell": F.when(is_valid_player_id("player_out_id"), 1).otherwise(0),
            "legal": is_legal_delivery().cast("int"),
        }
    )
    # Deliveries with a null contest need no ordering and may be numerous, so salt them to avoid partition skew.
    salt = F.expr(
        "if(contest IS NULL, hash(over_id, ball_id, striker_id, bowler_id), 0)"
    )
    window = Window.partitionBy("match_id", "contest", salt).orderBy(*DELIVERY_KEY[1:])

    def running_sum(value: str, condition: str) -> Column:
        return F.expr(f"sum(if({condition}, {value}, 0))").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def innings_running_sum(value: str) -> Column:
        return F.when(F.col("chases"), running_sum(value, "chases")).otherwise(
            running_sum(value, "NOT chases")
        )

    max_overs = F.expr(f"if(contest = 0, {OVERS_PER_INNINGS}, 1)")
    max_wickets = F.expr(
        f"if(contest = 0, {WICKETS_PER_INNINGS}, {_TIE_BREAK_WICKETS})"
    )
    states = deliveries.withColumns(
        {
            "lead": innings_running_sum("runs")
            - F.when(F.col("chases"), running_sum("runs", "NOT chases")).otherwise(0),
            "wickets_left": max_wickets - innings_running_sum("fell"),
            "balls_left": max_overs * BALLS_PER_OVER - innings_running_sum("legal"),
        }
    )
    measures = (
        f"double(coalesce({name}, 0)) AS {name}"
        for name in (*_STATE_AFTER, "runs", "fell", "legal")
    )
    dimensions = (
        "match_id",
        "innings_no",
        "contest",
        "chases",
        "season",
        "striker_id",
        "bowler_id",
    )
    return states.selectExpr(*dimensions, *measures)


def _fit_models(states: DataFrame, dim_match: DataFrame) -> dict[int, LinearModel]:
    """Fit the batting team's win probability model for each innings, on distinct states weighted by count."""
    # The team batting first wins by runs; the chasing team wins by wickets.
    winner = (
        "CASE lower(win_type) WHEN 'runs' THEN 1 WHEN 'wickets' THEN 2 END AS winner"
    )
    results = Lookup(dim_match.selectExpr("match_id", winner), "match_id")
    outcomes = checkpoint(
        join_lookups(
            states.filter("contest = 0"), results.by("match_id", winner="winner")
        )
        .filter("winner IS NOT NULL")
        .groupBy(
            "innings_no",
            *(
                F.expr(f"{sql} AS {name}")
                for sql, name in zip(_STATE_BEFORE, _STATE_AFTER, strict=True)
            ),
        )
        .agg(
            F.count("*").alias("cases"), F.expr("avg(int(winner = innings_no)) AS won")
        )
    )

    def fit(innings: int) -> LinearModel:
        train_df = outcomes.filter(F.col("innings_no") == innings)
        features = _feature_exprs(*_STATE_AFTER)
        if train_df.isEmpty():
            return LinearModel(0.0, (0.0,) * len(features))
        return fit_logistic(train_df, features, "won", "cases")

    return run_concurrently(states.sparkSession, {1: lambda: fit(1), 2: lambda: fit(2)})


def _win_probability(
    models: dict[int, LinearModel], state: tuple[str, str, str], tie_break_rate: float
) -> Column:
    """Return the batting team's win probability in ``state``, or the actual result once a chase has ended.

    Tie-breaks are too rare to train a separate model. For the team batting first in one, this is the probability
    that the opponent fails to chase its projected total, assuming ``tie_break_rate`` runs per ball.
    """
    lead, wickets_left, balls_left = state
    projected_total = f"({lead} + if({wickets_left} > 0, greatest({balls_left}, 0), 0) * {tie_break_rate:.17e}D)"
    chase_features = _feature_exprs(
        f"(-{projected_total})", str(_TIE_BREAK_WICKETS), str(BALLS_PER_OVER)
    )
    return (
        F.when(F.isnull("contest"), 0.0)
        .when(F.col("innings_no") == 1, models[1].probability(_feature_exprs(*state)))
        .when(~F.col("chases"), 1 - models[2].probability(chase_features))
        .when(
            F.expr(f"{lead} > 0 OR {wickets_left} <= 0 OR {balls_left} <= 0"),
            F.expr(f"(sign({lead}) + 1) / 2"),
        )
        .otherwise(models[2].probability(_feature_exprs(*state)))
    )


def win_contribution(fact: DataFrame, dim_match: DataFrame) -> DataFrame:
    """Compute batting and bowling wins added per season and player, where 1.0 equals one match win.

    Each delivery's change in the batting team's win probability is credited to the striker and debited to the bowler,
    including in tie-breaks. Unknown players are grouped under a null id, so ``wins_added`` sums to 0 in every season.
    Deliveries with an incomplete key contribute nothing and are counted in ``balls_unplaced``.
    """
    tie_break_rate = F.expr(
        "coalesce(try_divide(sum(if(contest > 0, runs, 0)), sum(if(contest > 0, legal, 0))), 0D)"
    )
    states, metrics = checkpoint_with_metrics(
        _build_match_states(fact), rate=tie_break_rate
    )
    models = _fit_models(states, dim_match)
    after, before = (
        F.sum(_win_probability(models, state, metrics["rate"]))
        for state in (_STATE_AFTER, _STATE_BEFORE)
    )
    matchups = states.groupBy("season", "striker_id", "bowler_id").agg(
        F.count("*").alias("balls"),
        F.count_if(F.isnull("contest")).alias("unplaced"),
        (after - before).alias("swing"),
    )
    unpivot_roles = "stack(2, true, striker_id, swing, false, bowler_id, -swing) AS (batted, player_id, gain)"
    batted = F.col("batted")
    return (
        matchups.selectExpr("season", "balls", "unplaced", unpivot_roles)
        .groupBy(
            "season",
            F.when(is_valid_player_id("player_id"), F.col("player_id")).alias(
                "player_id"
            ),
        )
        .agg(
            sum_or_zero("balls", where=batted).alias("balls_faced"),
            sum_or_zero("balls", where=~batted).alias("balls_bowled"),
            sum_or_zero("unplaced").alias("balls_unplaced"),
            sum_or_zero("gain", where=batted).alias("batting_wins_added"),
            sum_or_zero("gain", where=~batted).alias("bowling_wins_added"),
            F.sum("gain").alias("wins_added"),
        )
    )
