"""Player histories: rolling form, career milestones, team spells and captaincy records.

The data can be skewed, with one player appearing in a large share of all matches, so no window here
spans a whole career. See :mod:`creaseline.operators.sequences`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.catalog import DELIVERY_KEY
from creaseline.functions.cricket import CAPTAIN_ROLES, is_valid_player_id
from creaseline.functions.measures import percent, sum_or_zero
from creaseline.operators.lookup import Lookup, join_lookups
from creaseline.operators.sequences import (
    number_runs,
    add_running_totals,
    add_rolling_totals,
)

FORM_MATCHES = 5
MILESTONE_RUNS = 500

_MATCH_ORDER = ["match_date", "match_id"]


def _with_match_date(df: DataFrame, dim_match: DataFrame) -> DataFrame:
    """Add ``match_date`` and drop rows where it is null. Expects one row per player and match."""
    dates = Lookup(dim_match.select("match_id", "match_date"), "match_id")
    return join_lookups(
        df, dates.by("match_id", match_date="match_date"), even=True
    ).filter("match_date IS NOT NULL")


def rolling_form(
    fact: DataFrame, dim_match: DataFrame, window_size: int = FORM_MATCHES
) -> DataFrame:
    """Return rolling runs, balls and strike rate over the last ``window_size`` matches, per batter and match."""
    per_match = (
        fact.filter(is_valid_player_id("striker_id"))
        .groupBy(F.col("striker_id").alias("player_id"), "match_id")
        .agg(
            sum_or_zero("runs_scored").alias("runs"), F.count("ball_id").alias("balls")
        )
    )
    numbered = add_running_totals(
        _with_match_date(per_match, dim_match),
        ["player_id"],
        _MATCH_ORDER,
        match_no=F.lit(1),
    )
    rolling_totals = add_rolling_totals(
        numbered,
        ["player_id"],
        "match_no",
        window_size,
        form_runs="runs",
        form_balls="balls",
    )
    return rolling_totals.select(
        *(
            "player_id",
            "match_id",
            "match_date",
            "match_no",
            "runs",
            "balls",
            "form_runs",
            "form_balls",
        ),
        percent("form_runs", "form_balls").alias("form_strike_rate"),
    )


def career_milestones(fact: DataFrame, interval: int = MILESTONE_RUNS) -> DataFrame:
    """Find the delivery on which each batter first reached each multiple of ``interval`` career runs.

    Running totals are computed per match first. Only the few matches in which a milestone could be
    reached are then evaluated ball by ball. Negative runs can drop a total back below a milestone,
    in which case only the first crossing is reported.
    """
    player_match_key = ["player_id", "date_key", "match_id"]
    ball_key = ["innings_no", "over_id", "ball_id"]

    def build_milestone_count_sql(runs_expr: str) -> str:
        return f"(greatest({runs_expr}, 0) div {interval})"

    # Drop rows with null dates after aggregating: filtering on the date would make Spark parse every date again.
    deliveries = (
        fact.filter(is_valid_player_id("striker_id"))
        .dropna(subset=DELIVERY_KEY)
        .selectExpr(
            "striker_id AS player_id", "date_key", *DELIVERY_KEY, "runs_scored AS runs"
        )
        .fillna(0, ["date_key", "runs"])
    )
    aggregates = [F.sum("runs").alias("runs"), F.expr("count_if(date_key > 0) AS rows")]
    per_match = (
        deliveries.groupBy(*player_match_key)
        .agg(*aggregates, F.expr("sum(greatest(runs, 0)) AS gained"))
        .filter("rows > 0")
    )
    candidate_matches = (
        add_running_totals(
            per_match,
            ["player_id"],
            player_match_key[1:],
            runs_after="runs",
            rows_after="rows",
        )
        .selectExpr(
            *player_match_key,
            "runs_after - runs AS runs_before",
            "rows_after - rows AS rows_before",
            "gained",
        )
        .filter(
            f"{build_milestone_count_sql('runs_before + gained')} > {build_milestone_count_sql('runs_before')}"
        )
    )

    prior_totals = Lookup.saved(candidate_matches, *player_match_key)
    # Aggregate per ball before any shuffle join, so a heavily duplicated row does not become a hot key.
    candidate_deliveries = (
        deliveries.join(prior_totals.for_join(), player_match_key, "left_semi")
        if prior_totals.is_broadcast
        else deliveries
    )
    per_ball = (
        candidate_deliveries.groupBy(*player_match_key, *ball_key)
        .agg(*aggregates)
        .join(prior_totals.for_join(), player_match_key)
    )
    running_window = Window.partitionBy(*player_match_key).orderBy(*ball_key)
    milestones_before = build_milestone_count_sql("career_runs - runs")
    milestones_after = build_milestone_count_sql("career_runs")
    crossings = (
        per_ball.withColumns(
            {
                "career_runs": F.col("runs_before")
                + F.sum("runs").over(running_window),
                "deliveries": F.col("rows_before") + F.sum("rows").over(running_window),
            }
        )
        .filter(f"{milestones_after} > {milestones_before}")
        .selectExpr(
            "*",
            f"explode(sequence(({milestones_before} + 1) * {interval}, career_runs, {interval})) AS milestone",
        )
    )
    first_crossing = F.min(
        F.struct("date_key", "match_id", *ball_key, "career_runs", "deliveries")
    ).alias("step")
    return (
        crossings.groupBy("player_id", "milestone")
        .agg(first_crossing)
        .selectExpr(
            "player_id",
            "milestone",
            "make_date(step.date_key div 10000, step.date_key div 100 % 100, step.date_key % 100) AS match_date",
            *("step.match_id", "step.career_runs", "step.deliveries"),
        )
    )


def team_spells(team_sheets: DataFrame, dim_match: DataFrame) -> DataFrame:
    """Group each player's consecutive matches for one team into spells. Returning to a team starts a new spell."""
    appearances = team_sheets.selectExpr(
        "player_id", "match_id", "player_team AS team"
    ).filter("team IS NOT NULL")
    numbered = number_runs(
        _with_match_date(appearances, dim_match),
        ["player_id"],
        _MATCH_ORDER,
        "team",
        "spell_no",
    )
    spells = numbered.groupBy("player_id", "spell_no", "team").agg(
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
        F.count("*").alias("matches"),
    )
    latest_spells = numbered.groupBy("player_id").agg(
        F.max("spell_no").alias("spell_no"), F.lit(True).alias("is_current")
    )
    return spells.join(latest_spells, ["player_id", "spell_no"], "left").fillna(
        False, "is_current"
    )


def captain_records(team_sheets: DataFrame) -> DataFrame:
    """Return matches captained, wins and player-of-the-match awards per captain."""
    stats = (
        team_sheets.filter(F.lower("role_desc").isin(*CAPTAIN_ROLES))
        .groupBy("player_id")
        .agg(
            F.count("*").alias("matches"),
            F.expr("count_if(isplayers_team_won = 1) AS wins"),
            F.expr("count_if(is_manofthematch = 1) AS awards"),
        )
    )
    return stats.withColumn("win_pct", percent("wins", "matches"))
