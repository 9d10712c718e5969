"""Test ratings against reference solutions and evaluate forecasts on a held-out season. All players are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from creaseline.models import (
    contribution,
    forecasts,
    identity,
    queries,
    ratings,
    styles,
)
from creaseline.models.match_winner import forecast_match_winners
from creaseline.models.regression import fit_logistic
from creaseline.plain_sql import load_statements
from creaseline.session import create_local_frame
from creaseline.warehouse.star import build_team_sheets
from creaseline.warehouse.views import ExportViews
from tests.dirty_exports import generate_dirty_tables
from tests.support import make_export_frame, collect_sorted, run_sql, write_exports


@pytest.fixture(scope="module")
def balls():
    """Return the deliveries in the dirty dataset where both the striker and bowler are known."""
    return [
        row
        for row in generate_dirty_tables()["raw_ball_by_ball"]
        if not {row["striker"], row["bowler"]} & {None, -1}
    ]


@pytest.fixture(scope="module")
def large_sample(spark, data_dir):
    return ExportViews(spark, str(data_dir / "sf0.1"))


@pytest.mark.parametrize(
    ("teams", "matches", "spread"), [(2, 1000, 50), (30, 20_000, 1), (5000, 40_000, 1)]
)
def test_team_strengths_converge_to_same_tolerance_at_every_scale(
    spark, teams, matches, spread
):
    rng = np.random.default_rng(teams)
    skill = rng.normal(0, spread, teams)
    team1 = rng.integers(teams, size=matches)
    team2 = (team1 + rng.integers(1, teams, size=matches)) % teams
    winner = np.where(
        rng.logistic(size=matches) < skill[team1] - skill[team2], team1, team2
    )
    rows = [
        (2023, *map(str, team_ids))
        for team_ids in zip(team1, team2, winner, strict=True)
    ]
    dim_match = create_local_frame(
        spark, rows, "season_year int, team1 string, team2 string, match_winner string"
    )
    strength = np.ones(teams)
    for row in ratings.fit_team_strengths(dim_match).collect():
        strength[int(row.team)] = row.strength
    win_probability = strength[team1] / (strength[team1] + strength[team2])
    expected_wins = np.bincount(team1, win_probability, teams) + np.bincount(
        team2, 1 - win_probability, teams
    )
    expected_wins += 2 * strength / (strength + 1)
    assert np.abs(expected_wins - np.bincount(winner, minlength=teams) - 1).max() < 1e-8


def test_raises_when_iteration_limit_is_reached(large_sample):
    with pytest.raises(ArithmeticError):
        ratings.fit_team_strengths(large_sample.dim_match, max_steps=8)
    with pytest.raises(ArithmeticError):
        styles.assign_style_clusters(
            styles.build_scoring_profiles(large_sample.deliveries()), max_iterations=1
        )
    with pytest.raises(ArithmeticError):
        fit_logistic(
            large_sample.dim_team.dropna(), ["team_id"], "team_id > 9", max_iterations=2
        )


@pytest.mark.parametrize("label", ["id > 9", "true"])
def test_logistic_fit_converges_with_separable_data_and_constant_features(spark, label):
    df = spark.range(20)
    features = ["id", "id * id", "7"]
    probability = fit_logistic(df, features, label).probability(features)
    assert df.where((probability > 0.5) != F.expr(label)).isEmpty()


def test_logistic_fit_recovers_coefficients_with_large_sample_weights(spark):
    model = fit_logistic(spark.range(20), ["id"], "1 / (1 + exp(3 - id / 4))", "1e9")
    assert (model.intercept, *model.weights) == pytest.approx((-3, 0.25), abs=1e-5)


def test_match_winner_forecast_is_predictive_without_target_leakage(large_sample):
    matches_df = large_sample.dim_match
    team_sheets_df = build_team_sheets(large_sample.player_match)
    forecast = (
        forecast_match_winners(matches_df, team_sheets_df)
        .toPandas()
        .set_index("match_id")
        .sort_index()
    )
    labeled = forecast.dropna()
    won = labeled.team1_won.to_numpy(bool)
    probability = labeled.probability.to_numpy()
    assert (probability[won, None] > probability[~won]).mean() > 0.65 and (
        (probability - won) ** 2
    ).mean() < 0.24

    masked_df = matches_df.withColumn(
        "match_winner", F.expr("if(season_year < 2023, match_winner, NULL)")
    )
    masked_forecast = (
        forecast_match_winners(masked_df, team_sheets_df)
        .toPandas()
        .set_index("match_id")
        .sort_index()
    )
    assert masked_forecast.probability.to_numpy() == pytest.approx(
        forecast.probability.to_numpy()
    )


def test_team_strengths_make_expected_wins_equal_observed_wins(spark, dirty_exports):
    sql = f"SELECT * FROM ({load_statements()['dim_match']}) WHERE team1 <> team2 AND match_winner IN (team1, team2)"
    matches = run_sql(sql, dirty_exports).to_pylist()
    teams = {
        row.team: row
        for row in queries.team_strength_ratings(spark, dirty_exports).collect()
    }
    assert teams.keys() == {
        match[column] for match in matches for column in ("team1", "team2")
    }
    for name, (_, played, wins, strength) in teams.items():
        team_matches = [
            match for match in matches if name in (match["team1"], match["team2"])
        ]
        expected = sum(
            strength / (teams[match["team1"]].strength + teams[match["team2"]].strength)
            for match in team_matches
        )
        assert (played, wins) == (
            len(team_matches),
            sum(match["match_winner"] == name for match in team_matches),
        )
        assert expected + 2 * strength / (strength + 1) == pytest.approx(
            wins + 1, abs=1e-6
        )


def test_duel_rank_matches_stationary_distribution(spark, tmp_path, balls):
    balls = [
        *balls,
        {"striker": 1, "bowler": 555, "bowler_wicket": 1, "runs_scored": 6},
    ]
    duels = Counter(
        (
            (ball["striker"], ball["bowler"])
            if ball["bowler_wicket"] == 1
            else (ball["bowler"], ball["striker"])
        )
        for ball in balls
        if ball["striker"] != ball["bowler"]
        and (ball["bowler_wicket"] == 1 or ball["runs_scored"] in (4, 6))
    )
    players = sorted({player for duel in duels for player in duel})
    win_matrix = np.array(
        [[duels[loser, winner] for loser in players] for winner in players]
    )
    losses = win_matrix.sum(axis=0)
    num_players = len(players)
    transition_matrix = np.where(
        losses > 0, win_matrix / np.maximum(losses, 1), 1 / num_players
    )
    scores = np.linalg.solve(
        np.eye(num_players) - 0.85 * transition_matrix,
        np.full(num_players, 0.15 / num_players),
    )

    actual = collect_sorted(
        queries.player_duel_rank(spark, write_exports(tmp_path, raw_ball_by_ball=balls))
    )
    assert [row[:3] for row in actual] == list(
        zip(players, win_matrix.sum(axis=1), losses, strict=True)
    )
    assert [row[3] for row in actual] == pytest.approx(scores.tolist(), rel=1e-8)


def test_adjusted_rates_match_ridge_solution(spark, dirty_exports, balls):
    balls = [ball for ball in balls if ball["runs_scored"] is not None]
    effect_pairs = [
        {("batter", ball["striker"]), ("bowler", ball["bowler"])} for ball in balls
    ]
    effects = sorted(set().union(*effect_pairs))
    design = np.array(
        [[effect in pair for effect in effects] for pair in effect_pairs], dtype=float
    )
    runs = np.array([ball["runs_scored"] for ball in balls])
    coefficients = np.linalg.solve(
        design.T @ design + 100 * np.eye(len(effects)), design.T @ (runs - runs.mean())
    )

    actual = collect_sorted(queries.opponent_adjusted_ratings(spark, dirty_exports))
    assert [row[:3] for row in actual] == [
        (*effect, n) for effect, n in zip(effects, design.sum(axis=0), strict=True)
    ]
    assert [row[3] for row in actual] == pytest.approx(
        (100 * (runs.mean() + coefficients)).tolist(), rel=1e-8
    )


def test_player_pools_are_not_linked_through_unknown_player_or_match_ids(
    spark, tmp_path
):
    team_sheets = {10: [5, 3, 3, -1], 11: [5, 8], 12: [2, -1, None], None: [2, 3, 9]}
    rows = [
        {"match_id": match, "player_id": player}
        for match, players in team_sheets.items()
        for player in players
    ]
    pools_df = queries.player_pools(
        spark, write_exports(tmp_path, raw_player_match=rows)
    )
    assert collect_sorted(pools_df) == [(2, 2, 1), (3, 3, 3), (5, 3, 3), (8, 3, 3)]


def _load_profiles(exports_dir):
    share_exprs = ", ".join(f"avg((runs_scored = {runs})::INT)" for runs in (0, 4, 6))
    sql = f"""SELECT striker, [{share_exprs}] AS profile FROM raw_ball_by_ball
        WHERE striker <> -1 AND runs_scored IS NOT NULL GROUP BY striker HAVING count(*) >= 100 ORDER BY striker"""
    table = run_sql(sql, exports_dir).to_pydict()
    return table["striker"], np.array(table["profile"])


@pytest.mark.parametrize("exports", ["sample_exports", "dirty_exports"])
def test_similar_batters_match_exact_nearest_neighbors(request, spark, exports):
    exports_dir = request.getfixturevalue(exports)
    batters, profiles = _load_profiles(exports_dir)
    distances = np.sort(
        np.linalg.norm(profiles[:, None] - profiles[None], axis=2), axis=1
    )[:, 1:6]
    actual = collect_sorted(queries.similar_batters(spark, exports_dir))
    assert [row[:2] for row in actual] == [
        (batter, i + 1) for batter in batters for i in range(distances.shape[1])
    ]
    assert [row[3] for row in actual] == pytest.approx(distances.ravel().tolist())


def test_style_clusters_converge_and_beat_quartile_baseline(spark, sample_exports):
    batters, profiles = _load_profiles(sample_exports)
    actual = collect_sorted(queries.batter_style_clusters(spark, sample_exports))
    assert [row[0] for row in actual] == batters
    assert np.allclose([row[1:4] for row in actual], profiles)

    def compute_inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    labels = np.array([row[4] for row in actual])
    clusters = [profiles[labels == label] for label in range(4)]
    centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    assert (
        np.linalg.norm(profiles[:, None] - centroids[None], axis=2).argmin(axis=1)
        == labels
    ).mean() >= 0.95
    assert compute_inertia(clusters) <= compute_inertia(
        np.array_split(profiles[np.argsort(profiles[:, 0], kind="stable")], 4)
    )


def test_identical_profiles_share_a_cluster(spark):
    rows = [(player, 0.5, 0.1, 0.0) for player in range(6)] + [(9, 0.1, 0.3, 0.3)]
    profiles_df = create_local_frame(
        spark,
        rows,
        "player_id bigint, dot_share double, four_share double, six_share double",
    )
    assert collect_sorted(
        styles.assign_style_clusters(profiles_df)
        .groupBy("cluster")
        .count()
        .select("count")
    ) == [(1,), (6,)]


def test_chase_probabilities_beat_base_rate_on_held_out_season(large_sample):
    predictions = forecasts.chase_win_probability(large_sample.deliveries()).toPandas()
    assert len(predictions) >= 200
    assert (
        (predictions.probability - predictions.chase_won) ** 2
    ).mean() <= 0.8 * predictions.chase_won.var(ddof=0)


def test_score_forecasts_beat_mean_baseline_on_held_out_season(large_sample):
    predictions = forecasts.innings_score_forecast(large_sample.deliveries()).toPandas()
    actual = predictions.actual_total
    assert len(predictions) >= 200
    assert (predictions.predicted_total - actual).abs().mean() <= 0.8 * (
        actual.mean() - actual
    ).abs().mean()


def test_wicket_probabilities_meet_auc_and_calibration_thresholds_on_held_out_season(
    large_sample,
):
    predictions = (
        forecasts.wicket_probability(
            large_sample.deliveries("striker_batting_position")
        )
        .toArrow()
        .to_pandas()
    )
    is_wicket = predictions.bowler_wicket == 1
    auc = (
        predictions.probability.rank()[is_wicket].mean() - (is_wicket.sum() + 1) / 2
    ) / (~is_wicket).sum()
    assert auc >= 0.6
    assert predictions.probability.mean() == pytest.approx(is_wicket.mean(), rel=0.2)


@pytest.mark.parametrize(
    ("model", "unseen", "outcome"),
    [
        (
            forecasts.chase_win_probability,
            "innings_no = 2 AND over_id > 10",
            "chase_won",
        ),
        (
            forecasts.innings_score_forecast,
            "innings_no = 2 OR over_id > 10",
            "actual_total",
        ),
        (forecasts.wicket_probability, "true", "bowler_wicket"),
    ],
)
def test_forecasts_have_no_target_leakage(spark, dirty_exports, model, unseen, outcome):
    deliveries_df = ExportViews(spark, dirty_exports).deliveries(
        "striker_batting_position"
    )
    overrides = {
        "runs_scored": "6",
        "player_out_id": "1",
        "bowler_wicket": "1 - bowler_wicket",
    }
    altered_df = deliveries_df.withColumns(
        {
            name: F.expr(f"if(season = 2023 AND ({unseen}), {value}, {name})")
            for name, value in overrides.items()
        }
    )
    before, after = (
        collect_sorted(model(df).drop(outcome)) for df in (deliveries_df, altered_df)
    )
    assert before
    assert [row[-1] for row in after] == pytest.approx([row[-1] for row in before])


@pytest.mark.parametrize("earlier_matches", [0, 1, 3])
def test_forecasts_stay_finite_with_little_or_no_training_data(
    spark, tmp_path, earlier_matches
):
    rows = [
        {
            "match_id": match,
            "season": 2023 if match == 0 else 2022,
            "innings_no": innings,
            "over_id": 10,
        }
        | {"runs_scored": 4, "bowler_wicket": 0}
        for match in range(earlier_matches + 1)
        for innings in (1, 2)
    ]
    exports_dir = write_exports(tmp_path, raw_ball_by_ball=rows)
    [chase] = queries.chase_win_probability(spark, exports_dir).collect()
    [forecast] = queries.innings_score_forecast(spark, exports_dir).collect()
    assert 0 <= chase.probability < 0.5 if earlier_matches else chase.probability == 0.5
    assert forecast.predicted_total == pytest.approx(4 if earlier_matches else 8)
    assert [
        0 < ball.probability < 1
        for ball in queries.wicket_probability(spark, exports_dir).collect()
    ] == [True, True]


def test_win_contribution_is_zero_sum_and_identifies_best_players(spark, tmp_path):
    rng = random.Random(6)
    deliveries = []
    matches = []
    best_batter, best_bowler = 0, 10
    for match in range(40):
        totals = {1: 0, 2: 0}
        for innings, ball in (
            (innings, ball) for innings in (1, 2) for ball in range(120)
        ):
            if totals[2] <= totals[1]:
                striker = rng.randrange(10)
                bowler = rng.randrange(10, 20)
                runs = (
                    0
                    if bowler == best_bowler
                    else rng.choice([4, 6] if striker == best_batter else [0, 1, 1, 4])
                )
                totals[innings] += runs
                key = {
                    "match_id": match,
                    "innings_no": innings,
                    "over_id": ball // 6 + 1,
                    "ball_id": ball % 6 + 1,
                }
                deliveries.append(
                    {
                        **key,
                        "season": 2023,
                        "striker": striker,
                        "bowler": bowler,
                        "runs_scored": runs,
                    }
                )
        win_type = "wickets" if totals[2] > totals[1] else "runs"
        matches.append({"match_sk": match, "match_id": match, "win_type": win_type})
    super_over_ball = {**deliveries[0], "innings_no": 3, "bowler": 40}
    edge_cases = [
        {"season": 2023, "striker": 1},
        {**super_over_ball, "striker": 30, "runs_scored": 6},
        {**super_over_ball, "ball_id": 2, "striker": 31, "runs_scored": 0},
        {**super_over_ball, "innings_no": 4, "striker": 32, "runs_scored": 7},
    ]
    dirty_rows = [
        *deliveries[:50],
        *edge_cases,
        {**super_over_ball, "striker": 99, "runs_scored": 1},
    ]
    views = ExportViews(
        spark,
        write_exports(
            tmp_path, raw_ball_by_ball=deliveries + dirty_rows, raw_matches=matches
        ),
    )

    players = (
        contribution.win_contribution(views.deliveries(), views.dim_match)
        .toPandas()
        .set_index("player_id")
    )
    assert (
        players.balls_faced.sum()
        == players.balls_bowled.sum()
        == len(deliveries) + len(edge_cases)
    )
    assert players.balls_unplaced[1] == 1 and 99 not in players.index
    assert np.sign(players.wins_added[[30, 31, 32]]).tolist() == [1, -1, 1]
    assert players.wins_added.sum() == pytest.approx(0, abs=1e-9)
    assert (
        players.batting_wins_added.idxmax(),
        players.bowling_wins_added.idxmax(),
    ) == (best_batter, best_bowler)


def test_identity_resolution_requires_extra_evidence_for_short_names_or_missing_dob(
    spark,
):
    defaults = {
        "dob": "4/8/1990",
        "batting_hand": "Left",
        "bowling_skill": "Legbreak",
        "player_team": "Herons",
    }
    records = {
        1: {"player_name": "Kim Reed"},
        2: {"player_name": "Kim Read"},
        3: {"player_name": "Tim Reed", "player_team": "Otters"},
        4: {"player_name": "Jim Reed", "bowling_skill": "Fast"},
        5: {"player_name": "REED Kim", "dob": "unknown"},
        6: {"player_name": "Kim Reed", "dob": None, "player_team": "Otters"},
        7: {"player_name": "Ana Vole"},
        8: {"player_name": "Ana Vole", "dob": "1/1/2001"},
        9: {"player_name": "Ana Vole", "dob": None},
        10: {"player_name": "Olu Finch", "dob": None},
        11: {"player_name": "Olu Fynch", "dob": None},
        12: {"player_name": "AB Stone"},
        13: {"player_name": "AC Stone"},
    }
    team_sheets = [
        {**defaults, **row, "player_match_sk": key, "match_id": key, "player_id": key}
        for key, row in records.items()
    ]
    resolved_df = identity.resolve_identities(
        make_export_frame(spark, "raw_players", []),
        make_export_frame(spark, "raw_player_match", team_sheets),
    )
    linked_df = resolved_df.where("player_id != person_id").select(
        "player_id", "person_id"
    )
    assert collect_sorted(linked_df) == [(2, 1), (5, 1), (11, 10)]


def test_identity_resolution_links_name_variants_but_not_distinct_players_with_same_name(
    spark,
):
    defaults = {
        "dob": "4/8/1990",
        "country_name": "Norland",
        "batting_hand": "Right-hand bat",
    }
    records = {
        1: {"player_name": "Anna Müller"},
        2: {"player_name": " MULLER, ANNA", "dob": "04/08/1990"},
        3: {"player_name": "Anna Müler", "dob": "1990-04-08"},
        4: {"player_name": "Anna Müller", "dob": "4/9/1990"},
        5: {"player_name": "A Finchley"},
        6: {"player_name": "B Finchley"},
        7: {"player_name": "Kim Heron"},
        8: {"player_name": "Kim Heron"},
        9: {"player_name": "N/A"},
        10: {"player_name": "N/A"},
        11: {"player_name": "Anna Müller", "dob": None},
        None: {"player_name": "Anna Müller"},
    }
    players = [
        {**defaults, **row, "player_id": key, "player_sk": i}
        for i, (key, row) in enumerate(records.items())
    ]
    team_sheets = [
        {"player_match_sk": key, "match_id": 1, "player_id": key} for key in (7, 8, -1)
    ]
    team_sheets.append(
        {
            **defaults,
            "player_match_sk": 20,
            "match_id": 2,
            "player_id": 12,
            "player_name": "Anna Mullre",
        }
    )
    resolved_rows = identity.resolve_identities(
        make_export_frame(spark, "raw_players", players),
        make_export_frame(spark, "raw_player_match", team_sheets),
    ).collect()
    assert {row.player_id: row.person_id for row in resolved_rows} == {
        n: n for n in range(1, 12)
    } | {2: 1, 3: 1, 12: 1}
    assert {row.player_id for row in resolved_rows if row.is_ambiguous} == {7, 8}
