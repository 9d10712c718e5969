"""Test queries against hand-computed results for synthetic matches with ties, nulls and duplicate rows."""

from __future__ import annotations

import pytest

from creaseline.registry import QUERIES
from tests.support import collect_sorted, write_exports

MATCH_COLUMNS = "match_id team1 team2 toss_winner match_winner venue_name season_year outcome_type".split()
MATCHES = [
    (1, "Herons", "Otters", "Herons", "Otters", "Mill Oval", 2023, "Result"),
    (1, "Herons", "Otters", "Herons", "Herons", "Mill Oval", 2023, "Result"),
    (2, "Herons", "Otters", "Otters", None, "Dock Field", 2023, "No Result"),
    (3, "Herons", "Otters", "Herons", " Otters ", None, 2023, "Result"),
    (4, "Voles", "Voles", "N/A", "Herons", None, None, "Result"),
]


def make_ball(
    match_id: int, innings: int, ball_id: int, runs: int | None, **overrides
) -> dict:
    innings_defaults = {
        1: {
            "team_batting": "1",
            "team_bowling": "2",
            "striker": 1,
            "non_striker": 2,
            "bowler": 3,
        },
        2: {
            "team_batting": "Otters",
            "team_bowling": "Herons",
            "striker": 3,
            "non_striker": 4,
            "bowler": 1,
        },
    }
    key = {
        "match_id": match_id,
        "innings_no": innings,
        "over_id": 1,
        "ball_id": ball_id,
    }
    return {
        **key,
        **innings_defaults[innings],
        "season": 2023,
        "runs_scored": runs,
        "wides": 0,
        "noballs": 0,
        **overrides,
    }


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    catch = make_ball(
        1, 1, 6, 0, player_out=1, bowler_wicket=1, caught=1, keeper_catch=1, fielders=4
    )
    run_out = make_ball(1, 1, 5, 0, extra_runs=1, player_out=2, run_out=1, fielders=-1)
    deliveries = [
        make_ball(1, 1, 1, 6, wides=None, strikersk=1),
        make_ball(1, 1, 2, 0, strikersk=2),
        make_ball(1, 1, 3, None, strikersk=77),
        make_ball(1, 1, 4, 0, strikersk=-1),
        *[run_out, catch] * 2,
        make_ball(1, 2, 1, 4),
        make_ball(1, 2, 2, 0, player_out=3, bowler_wicket=1, caught_and_bowled=1),
        make_ball(2, 2, 1, 10, player_out=3, bowler_wicket=1, stumped=1, fielders=2),
        make_ball(None, 1, 1, 6, striker=None, bowler=None, bowler_wicket=1),
    ]
    roles = ["Captain", "Keeper", *["Player"] * 9]
    lineup = [(1, "Herons", 100 + i, role) for i, role in enumerate(roles)]
    team_sheets = [
        *lineup,
        lineup[0],
        (1, "Otters", 3, "CaptainKeeper"),
        (1, "Voles", 5, None),
        (9, "Herons", 1, "Player"),
    ]
    return write_exports(
        tmp_path_factory.mktemp("hand_scored"),
        raw_teams=[
            {"team_sk": key, "team_id": key, "team_name": name}
            for key, name in [(1, "Herons"), (2, "Otters")]
        ],
        raw_players=[
            {"player_sk": player_sk, "player_id": player_id, "player_name": name}
            for player_sk, player_id, name in [
                (0, 1, "Old Zoe"),
                (1, 1, "Zoe"),
                (2, 2, "Ben"),
                (3, 3, "Ada"),
            ]
        ],
        raw_matches=[
            {"match_sk": i, **dict(zip(MATCH_COLUMNS, row, strict=True))}
            for i, row in enumerate(MATCHES)
        ],
        raw_player_match=[
            {
                "player_match_sk": i,
                "match_id": match_id,
                "player_team": team,
                "player_id": player_id,
                "role_desc": role,
            }
            for i, (match_id, team, player_id, role) in enumerate(team_sheets)
        ],
        raw_ball_by_ball=deliveries,
    )


EXPECTED = {
    "wins_per_season": [(2023, "Herons", 1), (2023, "Otters", 1)],
    "toss_win_correlation": [(2023, 50.0)],
    "boundary_counts": [("Ada", 1, 0, 1), ("Zoe", 0, 1, 1)],
    "top_wicket_takers": [("Ada", 2), ("Zoe", 2)],
    "top_scoring_venues": [("Dock Field", 10), ("Mill Oval", 10)],
    "batter_careers": [
        (1, "Zoe", 1, 6, 8, 0, 1, 2, 75.0, 3.0),
        (3, "Ada", 2, 14, 3, 1, 0, 2, 14 / 3 * 100, 7.0),
    ],
    "bowler_careers": [
        (1, "Zoe", 2, 3, 2, 14, 28.0, 1, 4),
        (3, "Ada", 1, 8, 2, 0, 0.0, 2, 0),
    ],
    "partnerships": [
        (1, 1, 1, 2, 8, 8, 6, 0, True),
        (1, 2, 3, 4, 2, 4, 4, 0, True),
        (2, 2, 3, 4, 1, 10, 10, 0, True),
    ],
    "fielding_records": [
        (1, "Zoe", 1, 0, 0, 0),
        (2, "Ben", 0, 0, 1, 0),
        (4, None, 2, 2, 0, 0),
    ],
    "innings_totals": [
        (1, 1, 2023, 1, 2, 6, 6, 7, 1, 2),
        (1, 2, 2023, 2, 1, 2, 2, 4, 0, 1),
        (2, 2, 2023, 2, 1, 1, 1, 10, 0, 1),
    ],
    "bowling_scorecards": [
        (1, 1, 3, 6, 6, 1, 0, 6.0),
        (1, 2, 1, 2, 4, 1, 0, 12.0),
        (2, 2, 1, 1, 10, 1, 0, 60.0),
    ],
    "fall_of_wickets": [
        (1, 1, 1, 1, 5, 2, 7),
        (1, 1, 2, 1, 6, 1, 7),
        (1, 2, 1, 1, 2, 3, 4),
        (2, 2, 1, 1, 1, 3, 10),
    ],
    "net_run_rates": [
        (2023, 1, "Herons", 7, 6, 4, 2, -5.0),
        (2023, 2, "Otters", 4, 2, 7, 6, 5.0),
    ],
    "record_number_audit": [("strikersk", "players", 1, 1, 1)],
    "superseded_values": [
        ("matches", 1, 0, "match_winner", "Otters", "Herons"),
        ("players", 1, 0, "player_name", "Old Zoe", "Zoe"),
    ],
    "match_team_faults": [
        (4, "match_winner", "Herons", "not_playing"),
        (4, "team1", "Voles", "unknown_team"),
        (4, "team2", "Voles", "plays_itself"),
    ],
    "team_sheet_faults": [
        (1, "Otters", 1, 1, 1, "wrong_counts"),
        (1, "Voles", 1, 0, 0, "not_playing"),
        (2, "Herons", 0, 0, 0, "no_sheet"),
        (2, "Otters", 0, 0, 0, "no_sheet"),
        (9, "Herons", 1, 0, 0, "unknown_match"),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, exports, name):
    assert collect_sorted(QUERIES[name](spark, exports)) == EXPECTED[name]


@pytest.mark.parametrize(
    ("name", "first"),
    [
        ("boundary_counts", "Zoe"),
        ("top_wicket_takers", "Zoe"),
        ("top_scoring_venues", "Dock Field"),
    ],
)
def test_ties_are_broken_by_ascending_id_or_name(spark, exports, name, first):
    assert [row[0] for row in QUERIES[name](spark, exports, n=1).collect()] == [first]


def test_innings_wicket_totals_match_fall_of_wickets(spark, dirty_exports):
    totals_df = QUERIES["innings_totals"](spark, dirty_exports).filter("wickets > 0")
    wickets_df = (
        QUERIES["fall_of_wickets"](spark, dirty_exports)
        .groupBy("match_id", "innings_no")
        .max("wicket_no")
    )
    assert collect_sorted(
        totals_df.select("match_id", "innings_no", "wickets")
    ) == collect_sorted(wickets_df)
