"""Batting leaderboards, career statistics and match-ups.

Runs are runs off the bat, and ball counts include wides and no-balls. Players are identified by ID,
never by name, and ranking ties are broken by ascending ID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.analytics.totals import Fact, FactTotals
from creaseline.functions.cricket import runs_scored_equals, is_valid_player_id
from creaseline.functions.measures import percent, sum_columns, sum_or_zero
from creaseline.operators.lookup import Lookup, join_lookups
from creaseline.sources.workspace import checkpoint

LEADERBOARD_SIZE = 10
MIN_BALLS = 500

_BATTING_STAT_COLUMNS = ("runs", "balls", "fours", "sixes")


def _batting_aggregates(condition: Column | bool = True) -> list[Column]:
    condition = F.lit(condition)
    return [
        sum_or_zero("runs_scored", condition).alias("runs"),
        F.count(F.when(condition, F.col("ball_id"))).alias("balls"),
        F.count_if(condition & runs_scored_equals(4)).alias("fours"),
        F.count_if(condition & runs_scored_equals(6)).alias("sixes"),
    ]


def aggregate_batting_stats(is_striker: Column) -> Column:
    """Aggregate rows matching ``is_striker`` into a struct of batting statistics, or null if none match."""
    return F.when(F.bool_or(is_striker), F.struct(*_batting_aggregates(is_striker)))


def with_player_names(
    per_player: DataFrame, dim_player: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``player_name`` to rows aggregated by ``player_id``. An inner join drops IDs not in ``dim_player``."""
    return per_player.join(
        dim_player.select("player_id", "player_name"), "player_id", how
    )


def batter_totals(fact: Fact, dim_player: DataFrame) -> DataFrame:
    """Return runs, balls, fours and sixes per batter in ``dim_player``. Used by all three leaderboards."""
    if isinstance(fact, FactTotals):
        return fact.players_in("batting")
    return with_player_names(
        fact.groupBy(F.col("striker_id").alias("player_id")).agg(
            *_batting_aggregates()
        ),
        dim_player,
    )


def top_run_scorers(
    fact: Fact, dim_player: DataFrame, n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``n`` batters by runs scored."""
    batters = batter_totals(fact, dim_player).select("player_id", "player_name", "runs")
    return batters.orderBy(F.desc("runs"), "player_id").limit(n)


def top_strike_rates(
    fact: Fact,
    dim_player: DataFrame,
    n: int = LEADERBOARD_SIZE,
    min_balls: int = MIN_BALLS,
) -> DataFrame:
    """Return the top ``n`` batters by strike rate (runs per 100 balls), among those who faced at least ``min_balls``."""
    qualified = batter_totals(fact, dim_player).filter(F.col("balls") >= min_balls)
    rates = qualified.select(
        "player_id",
        "player_name",
        percent("runs", "balls").alias("strike_rate"),
        "runs",
        "balls",
    )
    return rates.orderBy(F.desc("strike_rate"), "player_id").limit(n)


def boundary_counts(
    fact: Fact, dim_player: DataFrame, n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``n`` batters by boundary count (fours plus sixes)."""
    batters = batter_totals(fact, dim_player).selectExpr(
        "player_id", "player_name", "fours", "sixes", "fours + sixes AS boundaries"
    )
    return batters.orderBy(F.desc("boundaries"), "player_id").limit(n)


def career_stats(fact: DataFrame, dim_player: DataFrame) -> DataFrame:
    """Return career statistics for every player who faced a ball, including those not in ``dim_player``."""
    per_match = (
        fact.filter(is_valid_player_id("striker_id"))
        .groupBy("striker_id", "match_id")
        .agg(*_batting_aggregates())
    )
    per_player = per_match.groupBy(F.col("striker_id").alias("player_id")).agg(
        F.count("match_id").alias("matches"), *sum_columns(*_BATTING_STAT_COLUMNS)
    )
    dismissals = (
        fact.filter(is_valid_player_id("player_out_id"))
        .groupBy(F.col("player_out_id").alias("player_id"))
        .count()
    )
    stats = per_player.join(dismissals, "player_id", "left").withColumn(
        "dismissals", F.expr("coalesce(count, 0)")
    )
    return with_player_names(stats, dim_player, "left").select(
        *("player_id", "player_name", "matches", *_BATTING_STAT_COLUMNS, "dismissals"),
        percent("runs", "balls").alias("strike_rate"),
        F.try_divide("runs", "dismissals").alias("average"),
    )


def bowler_matchups(fact: DataFrame) -> DataFrame:
    """Return head-to-head totals for each batter-bowler pair."""
    per_match = (
        fact.filter(is_valid_player_id("striker_id") & is_valid_player_id("bowler_id"))
        .groupBy("striker_id", "bowler_id", "match_id")
        .agg(
            F.count("ball_id").alias("balls"),
            sum_or_zero("runs_scored").alias("runs"),
            sum_or_zero("bowler_wicket").alias("wickets"),
        )
    )
    matchups = per_match.groupBy("striker_id", "bowler_id").agg(
        F.count("match_id").alias("matches"), *sum_columns("balls", "runs", "wickets")
    )
    return matchups.withColumn("strike_rate", percent("runs", "balls"))


def style_matchups(fact: DataFrame, dim_player: DataFrame) -> DataFrame:
    """Aggregate runs and wickets by batting hand and bowling style. Unknown styles form their own group."""
    matchups = fact.groupBy("striker_id", "bowler_id").agg(
        F.count("*").alias("deliveries"),
        sum_or_zero("runs_scored").alias("runs"),
        sum_or_zero("bowler_wicket").alias("wickets"),
    )
    styles = Lookup(
        dim_player.selectExpr(
            "player_id", "lower(batting_hand) AS hand", "lower(bowling_skill) AS skill"
        ),
        "player_id",
    )
    if not styles.is_broadcast:
        # Splitting hot keys needs an extra pass over the rows, so checkpoint to avoid rescanning the fact table.
        matchups = checkpoint(matchups)
    enriched = join_lookups(
        matchups,
        styles.by("striker_id", batting_hand="hand"),
        styles.by("bowler_id", bowling_skill="skill"),
    )
    totals = enriched.groupBy("batting_hand", "bowling_skill").agg(
        *sum_columns("deliveries", "runs", "wickets")
    )
    return totals.withColumn("strike_rate", percent("runs", "deliveries"))


def stats_by_age(fact: DataFrame, team_sheets: DataFrame) -> DataFrame:
    """Aggregate batting statistics by the striker's age, as recorded on the match's team sheet."""
    per_match = fact.groupBy("match_id", F.col("striker_id").alias("player_id")).agg(
        F.count("*").alias("deliveries"),
        sum_or_zero("runs_scored").alias("runs"),
        F.expr("count_if(player_out_id = striker_id) AS dismissals"),
    )
    ages = team_sheets.selectExpr(
        "match_id", "player_id", "age_as_on_match AS age"
    ).filter("age IS NOT NULL")
    totals = (
        per_match.join(ages, ["match_id", "player_id"])
        .groupBy("age")
        .agg(
            F.countDistinct("player_id").alias("batters"),
            *sum_columns("deliveries", "runs", "dismissals"),
        )
    )
    return totals.withColumn("strike_rate", percent("runs", "deliveries"))
