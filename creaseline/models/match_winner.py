"""Pre-match winner prediction based on both teams' results in earlier seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.models.regression import fit_logistic
from creaseline.operators.lookup import Lookup, join_lookups
from creaseline.sources.workspace import checkpoint, checkpoint_with_metrics

# Categorical features of a team in a match, each target-encoded by its win/loss record.
FEATURES = ("team", "player", "team_at_venue", "toss_at_venue")

# Prior strength: each win/loss record is smoothed as if it included this many extra drawn matches.
_PRIOR_MATCHES = 20


def forecast_match_winners(dim_match: DataFrame, team_sheets: DataFrame) -> DataFrame:
    """Return the ``probability`` that ``team1`` wins and the actual outcome of each match in the latest season.

    Each feature is target-encoded from the decided matches of earlier seasons; unseen values are treated as average.
    A logistic regression is fitted on the differences between the two teams. Training uses leave-one-out encoding
    so that, as in the latest season, a match's own result never leaks into its features.
    """
    label = (
        "if(match_winner IN (team1, team2), match_winner = team1, NULL) AS team1_won"
    )
    valid_matches = dim_match.filter(
        "match_id IS NOT NULL AND season_year IS NOT NULL AND team1 != team2"
    )
    matches, metrics = checkpoint_with_metrics(
        valid_matches.selectExpr("*", label), latest=F.max("season_year")
    )
    is_latest = F.col("season_year") == metrics["latest"]

    match_teams = matches.withColumn(
        "known", F.when(~is_latest, F.expr("2 * int(team1_won) - 1"))
    ).selectExpr("*", "stack(2, team1, 1, team2, -1) AS (team, side)")
    team_features = """stack(3,
        'team', xxhash64(team),
        'team_at_venue', if(venue_name IS NULL, NULL, xxhash64(team, venue_name)),
        'toss_at_venue', if(toss_winner = team, xxhash64(lower(toss_name), venue_name), NULL)) AS (trait, id)"""
    players = match_teams.join(
        team_sheets.selectExpr("match_id", "player_team AS team", "player_id"),
        ["match_id", "team"],
    )
    common_cols = ("match_id", "side", "coalesce(known * side, 0) AS result")
    features = (
        match_teams.selectExpr(*common_cols, team_features)
        .union(players.selectExpr(*common_cols, "'player'", "player_id"))
        .dropna()
    )

    stats = features.groupBy("trait", "id").agg(
        F.sum("result").alias("net"), F.sum(F.abs("result")).alias("played")
    )
    with_stats = join_lookups(
        features,
        Lookup.saved(stats, "trait", "id").by(
            "trait", "id", net="net", played="played"
        ),
    )
    encoding = f"side * (net - result) / (played - abs(result) + {_PRIOR_MATCHES})"
    feature_diffs = with_stats.groupBy("match_id").agg(
        *(
            F.expr(f"sum(if(trait = '{name}', {encoding}, 0)) AS {name}")
            for name in FEATURES
        )
    )
    fixtures = matches.select("match_id", "season_year", "team1", "team2", "team1_won")
    dataset = checkpoint(fixtures.join(feature_diffs, "match_id"))

    train_df = dataset.filter(~is_latest & F.isnotnull("team1_won"))
    probability = (
        F.lit(0.5)
        if train_df.isEmpty()
        else fit_logistic(train_df, FEATURES, "team1_won").probability(FEATURES)
    )
    return dataset.filter(is_latest).select(
        "match_id", "team1", "team2", "team1_won", probability.alias("probability")
    )
