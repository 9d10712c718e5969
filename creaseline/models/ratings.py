"""Opponent-adjusted ratings, and the player pools within which they are comparable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.analytics.teams import unpivot_match_teams
from creaseline.functions.cricket import is_valid_player_id
from creaseline.functions.measures import sum_columns
from creaseline.operators.components import find_member_components
from creaseline.operators.fixed_point import (
    create_graph_session,
    iterate_to_convergence,
)
from creaseline.operators.linear_system import solve_linear
from creaseline.operators.lookup import Lookup, join_lookups
from creaseline.session import cached, bind_to_session
from creaseline.sources.workspace import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
    delete_checkpoints,
)

DAMPING = 0.85
# Ridge penalty on player effects, equivalent to adding this many average deliveries per player.
SHRINKAGE = 100

# Damp the updates: a full step would oscillate indefinitely for two teams that only played each other.
_STEP_SIZE = 0.8


def fit_team_strengths(
    dim_match: DataFrame, tolerance: float = 1e-12, max_steps: int = 2000
) -> DataFrame:
    """Fit Bradley-Terry team strengths, where P(A beats B) = strength(A) / (strength(A) + strength(B)).

    Each team gets one virtual win and loss against an opponent of strength 1, which fixes the scale and keeps
    unbeaten teams' strengths finite. At the solution, each team's wins and losses balance when weighted by the
    probability of the opposite result. Each iteration updates the log-strength by the damped log of that ratio
    (Newman, 2023), using totals per team pair. Raises ``ArithmeticError`` if not converged within ``max_steps``.
    """
    decided_matches = unpivot_match_teams(dim_match).filter(
        "match_winner IN (team, opponent)"
    )
    by_pair = decided_matches.groupBy("team", "opponent")
    pair_totals = by_pair.agg(
        F.count("*").alias("played"), F.expr("count_if(match_winner = team) AS wins")
    )
    head_to_head, edge_count = checkpoint_with_count(pair_totals)
    graph_session, num_partitions = create_graph_session(
        dim_match.sparkSession, edge_count
    )
    # A self-loop with zero matches carries each team's own value through the join.
    self_loops = head_to_head.selectExpr(
        "team", "team AS opponent", "0L AS played", "0L AS wins"
    ).distinct()
    edges = bind_to_session(graph_session, head_to_head.union(self_loops)).repartition(
        num_partitions, "opponent"
    )
    weighted_wins = "sum(wins / (1 + exp(value - other))) + 1 / (1 + exp(value))"
    weighted_losses = (
        "sum((played - wins) / (1 + exp(other - value))) + 1 / (1 + exp(-value))"
    )

    def update_strengths(log_strengths: DataFrame) -> DataFrame:
        joined_df = edges.join(
            log_strengths.toDF("opponent", "other").hint("shuffle_hash"), "opponent"
        )
        team_value = F.expr("max(if(played = 0, other, NULL)) OVER (PARTITION BY team)")
        by_team = joined_df.withColumn("value", team_value).groupBy("team", "value")
        updated_df = by_team.agg(
            F.expr(
                f"value + {_STEP_SIZE} * ln(({weighted_wins}) / ({weighted_losses})) AS moved"
            )
        )
        return updated_df.selectExpr("team", "moved AS value")

    with cached(edges):
        initial_values = edges.filter("played = 0").selectExpr(
            "opponent AS team", "0D AS value"
        )
        log_strengths = bind_to_session(
            dim_match.sparkSession,
            iterate_to_convergence(
                initial_values, update_strengths, tolerance, max_steps, reach=1.0
            ),
        )
    team_totals = head_to_head.groupBy("team").agg(*sum_columns("played", "wins"))
    return team_totals.join(log_strengths, "team").select(
        "team", "played", "wins", F.exp("value").alias("strength")
    )


def _filter_valid_matchups(fact: DataFrame) -> DataFrame:
    return fact.filter(
        is_valid_player_id("striker_id") & is_valid_player_id("bowler_id")
    )


def compute_matchup_pagerank(fact: DataFrame) -> DataFrame:
    """Compute PageRank over batter-bowler matchups, with edges directed from loser to winner.

    A wicket is a win for the bowler and a boundary is a win for the striker. Dangling nodes (unbeaten players)
    redistribute their score uniformly. This only rescales the scores, so it is done by normalising them to sum to 1.
    """
    matchups = checkpoint(
        _filter_valid_matchups(fact)
        .filter(
            "striker_id != bowler_id AND (bowler_wicket = 1 OR runs_scored IN (4, 6))"
        )
        .groupBy(
            F.expr("if(bowler_wicket = 1, striker_id, bowler_id) AS source"),
            F.expr("if(bowler_wicket = 1, bowler_id, striker_id) AS target"),
        )
        .count()
    )
    outcomes = matchups.selectExpr(
        "stack(2, target, count, 0L, source, 0L, count) AS (node, won, lost)"
    )
    players = Lookup.saved(
        outcomes.groupBy("node").agg(
            F.sum("won").alias("duels_won"), F.sum("lost").alias("duels_lost")
        ),
        "node",
    )
    edges = join_lookups(matchups, players.by("source", lost="duels_lost"))
    ranks = solve_linear(
        players.table.selectExpr("node", "1 AS constant"),
        edges.withColumn("weight", F.expr("count / lost") * DAMPING),
    )
    delete_checkpoints(matchups)
    total_rank = ranks.agg(F.sum("value")).collect()[0][0] or 1.0
    return players.table.join(ranks, "node").select(
        F.col("node").alias("player_id"),
        "duels_won",
        "duels_lost",
        (F.col("value") / total_rank).alias("score"),
    )


def compute_adjusted_rates(fact: DataFrame) -> DataFrame:
    """Compute runs scored or conceded per 100 deliveries against a neutral opponent.

    Runs per delivery are modelled as the global mean plus a batter effect and a bowler effect, fitted by ridge
    regression. At the optimum, a player's effect is their excess over the mean minus their opponents'
    effects, per delivery. This is solved as a linear system with an edge per batter-bowler matchup.
    """
    matchups, metrics = checkpoint_with_metrics(
        _filter_valid_matchups(fact)
        .filter("runs_scored IS NOT NULL")
        .groupBy("striker_id", "bowler_id")
        .agg(F.count("*").alias("met"), F.sum("runs_scored").alias("runs")),
        mean=F.expr("coalesce(sum(runs) / sum(met), 0D)"),
    )
    by_player_role = matchups.selectExpr(
        "stack(2, 'batter', striker_id, 'bowler', bowler_id) AS (role, player_id)",
        "met",
        "runs",
    ).groupBy("role", "player_id")
    totals = by_player_role.agg(
        F.sum("met").alias("deliveries"), F.sum("runs").alias("runs")
    )
    players = Lookup.saved(
        totals.withColumn("node", F.monotonically_increasing_id()), "role", "player_id"
    )

    edges = join_lookups(
        matchups.selectExpr("*", "'batter' AS batting", "'bowler' AS bowling"),
        players.by("batting", "striker_id", batter="node", faced="deliveries"),
        players.by("bowling", "bowler_id", bowler="node", bowled="deliveries"),
    ).selectExpr(
        f"stack(2, bowler, batter, -met / (faced + {SHRINKAGE}), batter, bowler, -met / (bowled + {SHRINKAGE}))"
        " AS (source, target, weight)"
    )
    excess_rate = (F.col("runs") - F.col("deliveries") * metrics["mean"]) / (
        F.col("deliveries") + SHRINKAGE
    )
    effects = solve_linear(
        players.table.select("node", excess_rate.alias("constant")), edges
    )
    delete_checkpoints(matchups)
    return players.table.join(effects, "node").select(
        "role",
        "player_id",
        "deliveries",
        ((F.col("value") + metrics["mean"]) * 100).alias("adjusted_rate"),
    )


def player_pools(player_match: DataFrame) -> DataFrame:
    """Group players into connected components by shared matches; ``pool_id`` is the pool's minimum player id."""
    appearances = player_match.filter("match_id IS NOT NULL").select(
        "player_id", "match_id"
    )
    return find_member_components(appearances, "player_id", ["match_id"]).toDF(
        "player_id", "pool_id", "pool_size"
    )
