"""Test cleaning and the star schema against hand-written expected results. All names and data errors are synthetic."""

from __future__ import annotations

from datetime import date

from creaseline.warehouse import cleaning, star
from tests.support import make_export_frame, collect_sorted


def _build_cleaned_teams(spark):
    records = [
        (1, "Old Herons"),
        (1, " Herons "),
        (3, "Otters"),
        (2, "Otters"),
        (None, "Ibis"),
        (None, "\tIbis"),
    ]
    rows = [
        {"team_sk": team_sk, "team_id": team_id, "team_name": name}
        for team_sk, (team_id, name) in enumerate(records)
    ]
    return cleaning.clean_teams(make_export_frame(spark, "raw_teams", rows))


def test_clean_teams_keeps_latest_record_per_team_and_is_idempotent(spark):
    teams_df = _build_cleaned_teams(spark)
    assert collect_sorted(teams_df) == [
        (1, 1, "Herons"),
        (2, 3, "Otters"),
        (3, 2, "Otters"),
        (5, None, "\tIbis"),
    ]
    assert collect_sorted(cleaning.clean_teams(teams_df)) == collect_sorted(teams_df)


def test_team_references_resolve_to_ids_without_join_fanout(spark):
    expected_ids = {"3": 3, "007": 7, " Herons": 1, "Otters": 2} | dict.fromkeys(
        ["Old Herons", "otters", "7.0", "\tIbis", None]
    )
    raw_df = make_export_frame(
        spark,
        "raw_ball_by_ball",
        [
            {"ball_id": n, "team_batting": team_ref}
            for n, team_ref in enumerate(expected_ids)
        ],
    )
    cleaned_df = cleaning.clean_ball_by_ball(raw_df, _build_cleaned_teams(spark))
    assert collect_sorted(cleaned_df.select("ball_id", "team_batting")) == list(
        enumerate(expected_ids.values())
    )


def test_fact_deliveries_keeps_duplicates_and_nullifies_sentinel_only_in_optional_keys(
    spark,
):
    ball = {
        "striker": -1,
        "player_out": -1,
        "match_date": " 4/9/2022",
        "matchdatesk": 1,
        "out_type": " NULL ",
    }
    raw_df = make_export_frame(spark, "raw_ball_by_ball", [ball, ball])
    fact_df = star.fact_deliveries(
        cleaning.clean_ball_by_ball(raw_df, _build_cleaned_teams(spark))
    )
    expected = (-1, None, 20220409, "NULL")
    assert collect_sorted(
        fact_df.select("striker_id", "player_out_id", "date_key", "out_type")
    ) == [expected, expected]


def test_clean_player_match_drops_unused_columns_and_rows_without_player(spark):
    raw_df = make_export_frame(
        spark,
        "raw_player_match",
        [{"player_id": player_id} for player_id in (-1, None, 5, 5)],
    )
    cleaned_df = cleaning.clean_player_match(raw_df)
    assert collect_sorted(cleaned_df.select("player_id")) == [(5,), (5,)]
    assert set(raw_df.columns) - set(cleaned_df.columns) == {
        "batting_status",
        "bowling_status",
    }


def test_superseded_match_record_is_excluded_from_dim_match_but_included_in_dim_date(
    spark,
):
    records = [("1/1/2023", "7"), ("01/01/2023", "7"), ("1/2/2023", "7 runs")]
    rows = [
        {"match_sk": n, "match_id": 1, "match_date": match_date, "win_margin": margin}
        for n, (match_date, margin) in enumerate(records)
    ]
    matches_df = cleaning.clean_matches(make_export_frame(spark, "raw_matches", rows))
    assert collect_sorted(
        star.dim_match(matches_df).select("match_date", "win_margin")
    ) == [(date(2023, 1, 2), None)]
    dates_df = star.dim_date(matches_df).select("date_key", "day_of_week")
    assert collect_sorted(dates_df) == [(20230101, "Sunday"), (20230102, "Monday")]


def test_unknown_dataset_is_skipped_with_warning(spark, caplog):
    assert cleaning.clean_datasets({"umpires": spark.range(1)}) == {}
    assert "umpires is left out" in caplog.text
