"""Delivery checks for issues that validation misses: conflicting values, sequence gaps and invalid surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.catalog import DELIVERY_KEY, NO_PLAYER_ID
from creaseline.functions.measures import sum_or_zero
from creaseline.functions.text import date_key, literal, array_literal
from creaseline.operators.frames import union_all
from creaseline.operators.lookup import Lookup, join_lookups

_BOWLERS_DISMISSALS = (
    "bigint(caught) + bowled + lbw + stumped + caught_and_bowled + hit_wicket"
)
_ALL_DISMISSALS = f"{_BOWLERS_DISMISSALS} + run_out + retired_hurt + obstructingfeild"

# Maps each check to (actual, expected) SQL. Expected values are derived from the delivery's other columns or its match.
CHECKS = {
    "extra_runs": ("extra_runs", "bigint(wides) + legbyes + byes + noballs + penalty"),
    "bowler_extras": ("bowler_extras", "bigint(wides) + noballs"),
    "bowler_wicket": ("bowler_wicket", _BOWLERS_DISMISSALS),
    "dismissal_flags": (_ALL_DISMISSALS, "if(player_out IS NULL, 0, 1)"),
    "player_out": ("player_out", "if(player_out = non_striker, non_striker, striker)"),
    "matchdatesk": ("matchdatesk", "own_date_key"),
    "match_date": ("own_date_key", "match_date_key"),
    "season": ("season", "match_season"),
}

# Maps each delivery surrogate key to its (referenced dataset, delivery column holding the expected ID).
SURROGATE_KEY_REFERENCES = {
    "strikersk": ("players", "striker"),
    "nonstriker_sk": ("players", "non_striker"),
    "bowler_sk": ("players", "bowler"),
    "fielder_sk": ("players", "fielders"),
    "player_out_sk": ("players", "player_out"),
    "striker_match_sk": ("player_match", "striker"),
    "nonstriker_match_sk": ("player_match", "non_striker"),
    "bowler_match_sk": ("player_match", "bowler"),
    "fielder_match_sk": ("player_match", "fielders"),
    "playerout_match_sk": ("player_match", "player_out"),
    "battingteam_sk": ("teams", "team_batting"),
    "bowlingteam_sk": ("teams", "team_bowling"),
}


def find_inconsistencies(ball_by_ball: DataFrame, dim_match: DataFrame) -> DataFrame:
    """Return one row per cleaned delivery and check where the actual and expected values are non-null and differ."""
    match_lookup = Lookup(
        dim_match.selectExpr(
            "match_id", f"{date_key('match_date')} AS day", "season_year"
        ),
        "match_id",
    )
    deliveries_df = ball_by_ball.withColumn(
        "own_date_key", F.expr(date_key("match_date"))
    )
    check_exprs = (
        f"{literal(name)}, bigint({actual}), bigint({expected})"
        for name, (actual, expected) in CHECKS.items()
    )
    return (
        join_lookups(
            deliveries_df,
            match_lookup.by(
                "match_id", match_date_key="day", match_season="season_year"
            ),
        )
        .selectExpr(
            *DELIVERY_KEY,
            f"stack({len(CHECKS)}, {', '.join(check_exprs)}) AS (check_name, stated, implied)",
        )
        .filter("stated != implied")
    )


def find_missing_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return gaps in each over's 1-based ball numbers. Balls missing from the end of an over are not detected."""
    over_key = DELIVERY_KEY[:-1]
    previous_ball = F.lag("ball_id", default=0).over(
        Window.partitionBy(*over_key).orderBy("ball_id")
    )
    balls_df = (
        deliveries.select(*DELIVERY_KEY).dropna().filter("ball_id > 0").distinct()
    )
    gaps_df = balls_df.select(
        *over_key,
        (previous_ball + 1).alias("first_missing"),
        F.expr("ball_id - 1 AS last_missing"),
    )
    return gaps_df.filter("first_missing <= last_missing")


def audit_surrogate_keys(
    ball_by_ball: DataFrame,
    raw_teams: DataFrame,
    raw_players: DataFrame,
    raw_player_match: DataFrame,
) -> DataFrame:
    """For each populated surrogate key column, count deliveries resolving to the expected ID, another ID or no record."""
    stack_args = ", ".join(
        f"{index}, {sk_col}, {id_col}"
        for index, (sk_col, (_, id_col)) in enumerate(SURROGATE_KEY_REFERENCES.items())
    )
    key_counts_df = (
        ball_by_ball.selectExpr(
            f"stack({len(SURROGATE_KEY_REFERENCES)}, {stack_args}) AS (pointer, record, expected_id)"
        )
        .filter(F.col("record") != NO_PLAYER_ID)
        .groupBy("pointer", "record", "expected_id")
        .count()
        .withColumn(
            "dataset",
            F.expr(
                f"{array_literal(dataset for dataset, _ in SURROGATE_KEY_REFERENCES.values())}[pointer]"
            ),
        )
    )
    reference_df = union_all(
        [
            raw_teams.selectExpr(
                "'teams' AS dataset", "team_sk AS record", "team_id AS id"
            ),
            raw_players.selectExpr(
                "'players' AS dataset", "player_sk AS record", "player_id AS id"
            ),
            raw_player_match.selectExpr(
                "'player_match' AS dataset",
                "player_match_sk AS record",
                "player_id AS id",
            ),
        ]
    )
    joined_df = join_lookups(
        key_counts_df,
        Lookup(reference_df, "dataset", "record").by(
            "dataset", "record", target="record", found_id="id"
        ),
    )
    is_expected_id = F.expr("found_id <=> expected_id")
    return joined_df.groupBy(
        F.expr(f"{array_literal(SURROGATE_KEY_REFERENCES)}[pointer] AS column_name"),
        "dataset",
    ).agg(
        sum_or_zero("count", where=F.isnotnull("target") & is_expected_id).alias(
            "matching_rows"
        ),
        sum_or_zero("count", where=F.isnotnull("target") & ~is_expected_id).alias(
            "other_id_rows"
        ),
        sum_or_zero("count", where=F.isnull("target")).alias("no_record_rows"),
    )
