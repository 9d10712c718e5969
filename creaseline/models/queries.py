"""Entry points that fit and apply each model to a ``folder`` containing a star schema warehouse or exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creaseline.models import (
    contribution,
    forecasts,
    identity,
    match_winner,
    ratings,
    styles,
)
from creaseline.warehouse.star import build_team_sheets
from creaseline.warehouse.views import ExportViews, open_views


def team_strength_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate team strengths from all results, adjusted for opponent strength."""
    return ratings.fit_team_strengths(open_views(spark, folder).dim_match)


def player_duel_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank players by PageRank over batter-bowler matchups, based on boundaries and dismissals."""
    return ratings.compute_matchup_pagerank(open_views(spark, folder).deliveries())


def opponent_adjusted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate batters' scoring rates and bowlers' economy against a neutral opponent."""
    return ratings.compute_adjusted_rates(open_views(spark, folder).deliveries())


def player_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of players linked by shared matches."""
    return ratings.player_pools(open_views(spark, folder).player_match)


def match_winner_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the pre-match probability that ``team1`` wins each match in the latest season."""
    views = open_views(spark, folder)
    return match_winner.forecast_match_winners(
        views.dim_match, build_team_sheets(views.player_match)
    )


def chase_win_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the win probability after ten overs for each chase in the latest season."""
    return forecasts.chase_win_probability(open_views(spark, folder).deliveries())


def innings_score_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each first-innings total in the latest season from the score after ten overs."""
    return forecasts.innings_score_forecast(open_views(spark, folder).deliveries())


def wicket_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the wicket probability of each delivery in the latest season."""
    return forecasts.wicket_probability(
        open_views(spark, folder).deliveries("striker_batting_position")
    )


def player_win_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute batting and bowling wins added per season and player."""
    views = open_views(spark, folder)
    return contribution.win_contribution(views.deliveries(), views.dim_match)


def similar_batters(spark: SparkSession, folder: str) -> DataFrame:
    """Find each regular batter's five nearest neighbours by scoring profile."""
    return styles.find_similar_batters(
        styles.build_scoring_profiles(open_views(spark, folder).deliveries())
    )


def batter_style_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster regular batters into four playing styles."""
    return styles.assign_style_clusters(
        styles.build_scoring_profiles(open_views(spark, folder).deliveries())
    )


def player_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve players registered more than once to one id per person. Requires the raw text from the exports."""
    views = ExportViews(spark, folder)
    return identity.resolve_identities(
        views.read("raw_players"), views.read("raw_player_match")
    )
