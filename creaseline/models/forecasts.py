"""Forecast models trained on earlier seasons and scored on the held-out latest season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.catalog import DELIVERY_KEY
from creaseline.functions.cricket import (
    OVERS_PER_INNINGS,
    WICKETS_PER_INNINGS,
    is_valid_player_id,
    team_runs,
)
from creaseline.functions.measures import sum_or_zero
from creaseline.models.regression import fit_linear, fit_logistic
from creaseline.operators.lookup import Lookup, join_lookups
from creaseline.sources.workspace import checkpoint_with_metrics
from creaseline.warehouse.incremental import get_latest_season

HALFWAY_OVER = OVERS_PER_INNINGS // 2

_CHASE_FEATURES = ("total_1", "runs_2", "wickets_2", "wickets_2 * wickets_2")
_FORECAST_FEATURES = (
    "runs_1",
    "wickets_1",
    "wickets_1 * wickets_1",
    "runs_1 * wickets_1",
)

# Prior strength: the number of expected wickets at which observed data and the average carry equal weight.
_PRIOR_WICKETS = 15


def _split_halfway_states(
    fact: DataFrame, match_filter: str
) -> tuple[DataFrame, DataFrame]:
    """Split eligible matches into (earlier seasons, latest season), with each innings' total and halfway state."""
    runs = team_runs()
    in_first_half = F.col("over_id") <= HALFWAY_OVER
    is_wicket = is_valid_player_id("player_out_id")
    aggs = [F.max("season").alias("season")]
    for innings_no in (1, 2):
        in_innings = F.col("innings_no") == innings_no
        aggs += [
            F.count_if(in_innings).alias(f"rows_{innings_no}"),
            F.count_if(in_innings & (F.col("over_id") == HALFWAY_OVER)).alias(
                f"halfway_rows_{innings_no}"
            ),
            sum_or_zero(runs, where=in_innings).alias(f"total_{innings_no}"),
            sum_or_zero(runs, where=in_innings & in_first_half).alias(
                f"runs_{innings_no}"
            ),
            F.least(
                F.count_if(in_innings & in_first_half & is_wicket),
                F.lit(WICKETS_PER_INNINGS),
            ).alias(f"wickets_{innings_no}"),
        ]
    matches, metrics = checkpoint_with_metrics(
        fact.groupBy("match_id").agg(*aggs), latest=F.max("season")
    )
    matches = matches.filter(f"match_id IS NOT NULL AND {match_filter}")
    return matches.filter(F.col("season") < metrics["latest"]), matches.filter(
        F.col("season") == metrics["latest"]
    )


def chase_win_probability(fact: DataFrame) -> DataFrame:
    """Return the win probability after ten overs and the actual outcome of each chase in the latest season."""
    train_df, test_df = _split_halfway_states(fact, "rows_1 > 0 AND halfway_rows_2 > 0")
    label = "total_2 > total_1"
    if train_df.isEmpty():
        probability = F.lit(0.5)
    else:
        probability = fit_logistic(train_df, _CHASE_FEATURES, label).probability(
            _CHASE_FEATURES
        )
    return test_df.select(
        "match_id", F.expr(label).alias("chase_won"), probability.alias("probability")
    )


def innings_score_forecast(fact: DataFrame) -> DataFrame:
    """Return the total predicted after ten overs and the actual total of each first innings in the latest season."""
    train_df, test_df = _split_halfway_states(fact, "halfway_rows_1 > 0")
    if train_df.isEmpty():
        forecast = F.col("runs_1") * 2.0
    else:
        forecast = fit_linear(train_df, _FORECAST_FEATURES, "total_1").predict(
            _FORECAST_FEATURES
        )
    scored = test_df.withColumn("predicted_total", forecast)
    return scored.selectExpr(
        "match_id",
        "runs_1 AS runs_at_ten",
        "total_1 AS actual_total",
        "predicted_total",
    )


def _estimate_risk_factors(df: DataFrame, *key: str) -> Lookup:
    """Estimate the ratio of observed to ``expected`` wickets per key, shrunk towards 1."""
    ratio = F.expr(
        f"(sum(wickets) + {_PRIOR_WICKETS}) / (sum(expected) + {_PRIOR_WICKETS}) AS factor"
    )
    return Lookup.saved(df.groupBy(*key).agg(ratio), *key)


def wicket_probability(deliveries: DataFrame) -> DataFrame:
    """Predict the wicket probability of each delivery in the latest season, using only pre-delivery information.

    The base rate is multiplied by learned factors for the over, batting position, striker and bowler. Player
    factors are adjusted for the overs and batting positions of their deliveries, and unseen values default to a
    factor of 1. ``deliveries`` are fact rows with ``striker_batting_position``.
    """
    latest_season = get_latest_season(deliveries)
    valid_df = deliveries.filter("bowler_wicket IN (0, 1)").withColumnRenamed(
        "striker_batting_position", "place"
    )
    train_df = valid_df.filter(F.col("season") < latest_season).withColumnRenamed(
        "bowler_wicket", "wickets"
    )

    situations, metrics = checkpoint_with_metrics(
        train_df.groupBy("over_id", "place").agg(
            F.count("*").alias("balls"), F.sum("wickets").alias("wickets")
        ),
        rate=(sum_or_zero("wickets") + 0.5) / (sum_or_zero("balls") + 10),
    )
    situations = situations.withColumn("expected", F.col("balls") * metrics["rate"])
    situation_lookups = [
        _estimate_risk_factors(situations, "over_id").by("over_id", by_over="factor"),
        _estimate_risk_factors(situations, "place").by("place", by_place="factor"),
    ]
    expected = F.expr("coalesce(by_over, 1) * coalesce(by_place, 1)") * metrics["rate"]

    unpivot_roles = F.expr(
        "stack(2, true, striker_id, false, bowler_id) AS (is_striker, player_id)"
    )
    player_outcomes = join_lookups(train_df, *situation_lookups).select(
        "wickets", expected.alias("expected"), unpivot_roles
    )
    player_factors = _estimate_risk_factors(player_outcomes, "is_striker", "player_id")
    scored = join_lookups(
        valid_df.filter(F.col("season") == latest_season).selectExpr(
            "*", "true AS striking", "false AS bowling"
        ),
        *situation_lookups,
        player_factors.by("striking", "striker_id", by_striker="factor"),
        player_factors.by("bowling", "bowler_id", by_bowler="factor"),
    )
    probability = F.least(
        expected * F.expr("coalesce(by_striker, 1) * coalesce(by_bowler, 1)"),
        F.lit(1.0),
    )
    return scored.select(
        *DELIVERY_KEY, "bowler_wicket", probability.alias("probability")
    )
