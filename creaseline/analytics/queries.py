"""Entry points for each analysis. ``folder`` is either a warehouse with a materialized star schema or raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creaseline.analytics import batting, bowling, histories, innings, seasons, teams
from creaseline.analytics.batting import LEADERBOARD_SIZE, MIN_BALLS
from creaseline.warehouse.star import build_team_sheets
from creaseline.warehouse.views import open_views


def wins_per_team(spark: SparkSession, folder: str) -> DataFrame:
    """Count matches won per team."""
    return teams.wins_per_team(open_views(spark, folder).dim_match)


def wins_per_season(spark: SparkSession, folder: str) -> DataFrame:
    """Count matches won per team and season."""
    return teams.wins_per_season(open_views(spark, folder).dim_match)


def toss_win_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the toss winner's match win rate per season."""
    return teams.toss_win_correlation(open_views(spark, folder).dim_match)


def venue_toss_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return match outcomes by venue and toss decision (bat or field)."""
    return teams.venue_toss_outcomes(open_views(spark, folder).dim_match)


def team_season_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Return team standings per season."""
    return teams.season_standings(open_views(spark, folder).dim_match)


def net_run_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the net run rate per team and season."""
    views = open_views(spark, folder)
    return teams.net_run_rates(
        innings.innings_totals(views.fact_deliveries), views.dim_match, views.dim_team
    )


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Return the head-to-head record for each pair of teams that have played each other."""
    return teams.head_to_head(open_views(spark, folder).dim_match)


def team_powerplay_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Return scoring inside and outside the powerplay per team and season."""
    views = open_views(spark, folder)
    return teams.powerplay_splits(views.fact_deliveries, views.dim_team)


def top_run_scorers(
    spark: SparkSession, folder: str, n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``n`` batters by runs scored."""
    views = open_views(spark, folder)
    return batting.top_run_scorers(views.deliveries(), views.dim_player, n).drop(
        "player_id"
    )


def top_strike_rates(
    spark: SparkSession,
    folder: str,
    n: int = LEADERBOARD_SIZE,
    min_balls: int = MIN_BALLS,
) -> DataFrame:
    """Return the top ``n`` batters by strike rate, among those who faced at least ``min_balls``."""
    views = open_views(spark, folder)
    return batting.top_strike_rates(
        views.deliveries(), views.dim_player, n, min_balls
    ).drop("player_id")


def boundary_counts(
    spark: SparkSession, folder: str, n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``n`` batters by boundary count (fours plus sixes)."""
    views = open_views(spark, folder)
    return batting.boundary_counts(views.deliveries(), views.dim_player, n).drop(
        "player_id"
    )


def batter_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Return career statistics per batter."""
    views = open_views(spark, folder)
    return batting.career_stats(views.deliveries(), views.dim_player)


def batter_bowler_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Return head-to-head totals for each batter-bowler pair."""
    return batting.bowler_matchups(open_views(spark, folder).deliveries())


def style_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate runs and wickets by batting hand and bowling style."""
    views = open_views(spark, folder)
    return batting.style_matchups(views.deliveries(), views.dim_player)


def batting_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate batting statistics by the striker's age."""
    views = open_views(spark, folder)
    return batting.stats_by_age(
        views.deliveries(), build_team_sheets(views.player_match)
    )


def top_wicket_takers(
    spark: SparkSession, folder: str, n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``n`` bowlers by wickets taken."""
    views = open_views(spark, folder)
    return bowling.top_wicket_takers(views.deliveries(), views.dim_player, n).drop(
        "player_id"
    )


def best_economy_rates(
    spark: SparkSession,
    folder: str,
    n: int = LEADERBOARD_SIZE,
    min_balls: int = MIN_BALLS,
) -> DataFrame:
    """Return the ``n`` bowlers who concede the fewest runs per over, among those who bowled at least ``min_balls``."""
    views = open_views(spark, folder)
    return bowling.best_economy_rates(
        views.deliveries(), views.dim_player, n, min_balls
    ).drop("player_id")


def bowler_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Return career statistics per bowler, including best match figures."""
    views = open_views(spark, folder)
    return bowling.careers(views.deliveries(), views.dim_player)


def dismissal_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count dismissals by type."""
    return bowling.dismissal_type_mix(open_views(spark, folder).deliveries())


def fielding_records(spark: SparkSession, folder: str) -> DataFrame:
    """Count catches, stumpings and run-outs per fielder."""
    views = open_views(spark, folder)
    return bowling.fielding_records(
        views.deliveries(*bowling.FIELDING_COLUMNS), views.dim_player
    )


def runs_per_season(spark: SparkSession, folder: str) -> DataFrame:
    """Return total runs off the bat per season."""
    return seasons.runs_per_season(open_views(spark, folder).deliveries())


def powerplay_run_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of each season's runs scored in the powerplay."""
    return seasons.powerplay_run_share(open_views(spark, folder).deliveries())


def top_scoring_venues(
    spark: SparkSession, folder: str, n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``n`` venues by runs scored."""
    views = open_views(spark, folder)
    return seasons.top_scoring_venues(views.deliveries(), views.dim_match, n)


def season_leaders(
    spark: SparkSession, folder: str, n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``n`` run scorers and wicket takers per season."""
    views = open_views(spark, folder)
    return seasons.season_leaders(views.deliveries(), views.dim_player, n)


def approx_innings_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate 10th, 50th and 90th percentiles of first-innings totals per season."""
    return seasons.first_innings_quantiles(open_views(spark, folder).deliveries())


def batting_scorecards(spark: SparkSession, folder: str) -> DataFrame:
    """Return one scorecard row per batter and innings."""
    return innings.batting_scorecards(open_views(spark, folder).deliveries())


def bowling_scorecards(spark: SparkSession, folder: str) -> DataFrame:
    """Return bowling figures per bowler and innings."""
    return innings.bowling_scorecards(open_views(spark, folder).deliveries())


def innings_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the teams, runs, wickets and balls for each innings."""
    return innings.innings_totals(open_views(spark, folder).fact_deliveries)


def fall_of_wickets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the score at which each wicket fell."""
    return innings.fall_of_wickets(open_views(spark, folder).deliveries())


def partnerships(spark: SparkSession, folder: str) -> DataFrame:
    """Return partnership totals per innings and pair of batters."""
    return innings.partnerships(open_views(spark, folder).deliveries())


def chase_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return the over-by-over progress of each run chase."""
    return innings.chase_progress(open_views(spark, folder).deliveries())


def batter_rolling_form(spark: SparkSession, folder: str) -> DataFrame:
    """Return each batter's statistics over a rolling five-match window."""
    views = open_views(spark, folder)
    return histories.rolling_form(views.deliveries(), views.dim_match)


def career_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Find when each batter first reached each multiple of 500 career runs."""
    return histories.career_milestones(open_views(spark, folder).deliveries())


def player_team_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's spells of consecutive matches for one team."""
    views = open_views(spark, folder)
    return histories.team_spells(build_team_sheets(views.player_match), views.dim_match)


def captain_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return matches, wins and awards per captain."""
    return histories.captain_records(
        build_team_sheets(open_views(spark, folder).player_match)
    )
