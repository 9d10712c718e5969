"""Test tie-breaking, thresholds and null handling in the analytics queries on small synthetic matches."""

from __future__ import annotations

from datetime import date

import pytest

from creaseline.analytics import queries
from creaseline.quality.queries import delivery_contradictions, missing_deliveries
from tests.support import collect_sorted, write_exports

PLAYERS = [
    {"player_sk": key, "player_id": key, "player_name": name}
    for key, name in enumerate("ZAAB", start=1)
]


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query against the given deliveries."""

    def run_query(query, deliveries, **options):
        return query(
            spark,
            write_exports(tmp_path, raw_ball_by_ball=deliveries, raw_players=PLAYERS),
            **options,
        )

    return run_query


def _collect_in_order(df):
    return [tuple(row) for row in df.collect()]


def _make_over(innings, over, *balls):
    defaults = {
        "match_id": 1,
        "innings_no": innings,
        "over_id": over,
        "season": 2023,
        "striker": 1,
        "non_striker": 2,
    }
    defaults |= {
        "team_batting": str(innings),
        "team_bowling": str(3 - innings),
        "bowler": 4,
        "match_date": "4/9/2023",
    }
    defaults |= dict.fromkeys(["runs_scored", "extra_runs", "wides", "noballs"], 0)
    return [
        {**defaults, "ball_id": ball_id, **ball}
        for ball_id, ball in enumerate(balls, start=1)
    ]


def test_top_run_scorers_groups_and_breaks_ties_by_id_and_drops_unmatched_players(ask):
    striker_runs = [(3, 4), (2, 4), (1, 4), (4, None), (99, 6), (None, 6)]
    deliveries = [
        {"striker": striker, "runs_scored": runs} for striker, runs in striker_runs
    ]
    assert _collect_in_order(ask(queries.top_run_scorers, deliveries)) == [
        ("Z", 4),
        ("A", 4),
        ("A", 4),
        ("B", 0),
    ]


def test_economy_rates_use_inclusive_min_balls_and_exclude_byes(ask):
    deliveries = _make_over(
        1,
        1,
        {"runs_scored": 2, "byes": 4},
        {"wides": 1},
        {"runs_scored": 6, "wides": None},
    )
    deliveries += _make_over(
        1, 2, {"bowler": 3}, {"bowler": 3}, {"bowler": 3, "ball_id": None}
    )
    assert _collect_in_order(
        ask(queries.best_economy_rates, deliveries, min_balls=3)
    ) == [("B", 6.0, 3, 3)]


def test_powerplay_share_is_null_for_season_without_runs(ask):
    balls = [(2023, 6, 1), (2023, 7, 2), (2023, None, 1), (2022, 1, None), (None, 1, 4)]
    deliveries = [
        {"season": season, "over_id": over, "runs_scored": runs}
        for season, over, runs in balls
    ]
    assert _collect_in_order(ask(queries.powerplay_run_share, deliveries)) == [
        (2022, None),
        (2023, 25),
    ]


def test_dismissal_types_are_trimmed_and_case_sensitive(ask):
    out_types = [
        "caught",
        " caught ",
        "Caught",
        "Not Applicable",
        "NOT APPLICABLE",
        None,
    ]
    mix_df = ask(
        queries.dismissal_type_mix, [{"out_type": out_type} for out_type in out_types]
    )
    assert _collect_in_order(mix_df) == [("caught", 2), ("Caught", 1)]


def test_milestone_is_recorded_only_when_first_reached(ask):
    deliveries = _make_over(
        1, 1, *({"runs_scored": runs} for runs in (499, 1, -2, 1002))
    )
    match_date = date(2023, 4, 9)
    assert collect_sorted(ask(queries.career_milestones, deliveries)) == [
        (1, 500, match_date, 1, 500, 2),
        (1, 1000, match_date, 1, 1500, 4),
        (1, 1500, match_date, 1, 1500, 4),
    ]


MATCH = [
    *_make_over(
        1,
        1,
        {},
        {},
        {"extra_runs": 2, "byes": 2},
        {},
        {},
        {"player_out": 1, "bowler_wicket": 1},
    ),
    *_make_over(
        1,
        2,
        {"runs_scored": 6},
        {"extra_runs": 1, "wides": 1},
        {"player_out": 2},
        {},
        {},
        {},
        {"runs_scored": 1},
    ),
    *_make_over(2, 18, {"runs_scored": 4}, {}, {"ball_id": 5, "player_out": 3}),
]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            queries.innings_totals,
            [(1, 1, 2023, 1, 2, 13, 12, 10, 3, 2), (1, 2, 2023, 2, 1, 3, 3, 4, 0, 1)],
        ),
        (
            queries.bowling_scorecards,
            [(1, 1, 4, 12, 8, 1, 1, 4.0), (1, 2, 4, 3, 4, 0, 0, 8.0)],
        ),
        (
            queries.fall_of_wickets,
            [(1, 1, 1, 1, 6, 1, 2), (1, 1, 2, 2, 3, 2, 9), (1, 2, 1, 18, 5, 3, 4)],
        ),
        (queries.chase_progress, [(1, 18, 4, 4, 1, 11, 7, 3.5)]),
        (
            queries.net_run_rates,
            [(2023, 1, None, 10, 12, 4, 3, -3.0), (2023, 2, None, 4, 3, 10, 12, 3.0)],
        ),
        (missing_deliveries, [(1, 2, 18, 3, 4)]),
        (delivery_contradictions, [(1, 2, 18, 5, "player_out", 3, 1)]),
    ],
)
def test_single_match_results_equal_hand_computed_values(ask, query, expected):
    assert collect_sorted(ask(query, MATCH)) == expected
