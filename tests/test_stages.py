"""Test the batch stages and CLI on hand-written CSV files. All names and data errors are synthetic."""

from __future__ import annotations

import logging
from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from creaseline import cli
from creaseline.analytics import queries
from creaseline.catalog import BALL_BY_BALL
from creaseline.plans import stages
from creaseline.registry import QUERIES
from creaseline.sources.csv_files import load_datasets, cast_to_schema
from creaseline.sources.layout import Layout
from creaseline.sources.store import Store
from creaseline.warehouse import cleaning, star
from tests.support import explain_plan, collect_sorted, stop_at_move


def _build_deliveries_csv(*rows: dict) -> str:
    defaults = {field.name: "0" for field in BALL_BY_BALL.fields if field.required}
    defaults |= {
        "match_id": "1",
        "over_id": "1",
        "season": "2020",
        "match_date": "4/17/2020",
        "bowler": "3",
    }
    cells = [
        [(defaults | row).get(name, "") for name in BALL_BY_BALL.columns]
        for row in rows
    ]
    return "\n".join(
        map(",".join, [[field.header for field in BALL_BY_BALL.fields], *cells])
    )


SOURCE_FILES = {
    "Team.csv": '\ufeffTeam_SK,Team_Id,Team_Name\r\n0,1,Old Herons\r\n1,1, Herons \r\n2,2,"Ibis, ""B"""\r\n',
    "Player.csv": "Player_Name,Player_Id,PLAYER_SK,DOB\nA Reed,1,1,4/8/1990\nB Finch,2,2,1990-04-08\nC Vole,3,3\n",
    "Match.csv": (
        "Match_SK,match_id,Team1,Team2,match_date,Season_Year,Venue_Name,Toss_Winner,match_winner,Country_id\n"
        "1,1,Herons,Otters,4/17/2020,2020,Mill Oval,Herons,Herons,1\n"
        "2,2,Herons,Otters,2/30/2020,2020,Quay Park,Otters,NULL,1\n"
    ),
    "Player_match.csv": "Player_match_SK,PlayerMatch_key,Match_Id,Player_Id\n-1,-1,-1,-1\n1,1.0E5,1,1\n",
    "Ball_By_Ball.csv": _build_deliveries_csv(
        {"striker": "1", "runs_scored": "6", "team_batting": "1", "player_out": "-1"},
        {
            "striker": "1",
            "runs_scored": " 4 ",
            "team_batting": "Herons",
            "over_id": "7",
        },
        {
            "striker": "2",
            "runs_scored": "2",
            "team_batting": "99",
            "out_type": "Not Applicable",
        },
        {
            "striker": "2",
            "runs_scored": "x",
            "out_type": "bowled",
            "bowler_wicket": "1",
            "player_out": "2",
        },
    ),
}


def _build_warehouse(base_dir: Path, files: dict[str, str]) -> Layout:
    (base_dir / "raw").mkdir()
    for name, content in files.items():
        (base_dir / "raw" / name).write_bytes(content.encode())
    return Layout(str(base_dir))


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Run the full pipeline once and return the warehouse layout and run summary."""
    layout = _build_warehouse(tmp_path_factory.mktemp("warehouse"), SOURCE_FILES)
    return layout, collect_sorted(stages.run_all(spark, layout))


def test_pipeline_summary_reconciles_row_counts_and_runs_scored(built):
    summary = {
        (stage, name): (row_count, total) for stage, name, row_count, total in built[1]
    }
    assert len(summary) == 31
    assert (
        summary["raw", "ball_by_ball"]
        == summary["silver", "ball_by_ball"]
        == summary["gold", star.FACT]
        == (4, 12)
    )
    assert (summary["raw", "teams"], summary["silver", "teams"]) == (
        (3, None),
        (2, None),
    )
    invalid_counts = {
        name: row_count
        for (stage, name), (row_count, _) in summary.items()
        if stage == "invalid"
    }
    assert invalid_counts == {
        "teams": 0,
        "players": 1,
        "matches": 0,
        "player_match": 0,
        "ball_by_ball": 2,
    }
    assert summary["report", "top_run_scorers"] == (2, 12)
    assert summary["report", "top_strike_rates"] == (0, 0)


def test_gold_tables_contain_cleaned_values(spark, built):
    gold_tables = stages.read_gold(spark, built[0])
    assert collect_sorted(gold_tables["dim_team"]) == [(1, "Herons"), (2, 'Ibis, "B"')]
    assert collect_sorted(gold_tables["dim_player"].select("player_id", "dob")) == [
        (1, date(1990, 4, 8)),
        (2, None),
        (3, None),
    ]
    assert collect_sorted(gold_tables["dim_date"]) == [
        (20200417, date(2020, 4, 17), 2020, 4, 17, "Friday")
    ]
    fact_df = gold_tables[star.FACT].select(
        "runs_scored", "batting_team_id", "player_out_id"
    )
    assert collect_sorted(fact_df) == [
        (None, None, 2),
        (2, 99, None),
        (4, 1, None),
        (6, 1, None),
    ]


def test_stored_tables_are_plain_parquet_matching_declared_schemas(spark, built):
    for folder, schemas in (
        (built[0].silver, cleaning.SILVER_SCHEMAS),
        (built[0].gold, star.STAR_SCHEMAS),
    ):
        for name, schema in schemas.items():
            stored_df = spark.read.parquet(f"{folder}/{name}.parquet")
            assert dict(stored_df.dtypes) == dict(
                field.split() for field in schema.split(", ")
            )


def test_charts_contain_ordered_points_with_titles(spark, built):
    points_df = stages.read_charts(spark, built[0])
    assert points_df.filter("title IS NULL OR axis_label IS NULL").isEmpty()
    selected_df = points_df.filter(
        "chart IN ('top_run_scorers', 'dismissal_type_mix', 'powerplay_run_share')"
    )
    assert collect_sorted(
        selected_df.select("kind", "position", "label", "value", "share_pct")
    ) == [
        ("bar", 1, "B Finch", 2, None),
        ("bar", 2, "A Reed", 10, None),
        ("line", 1, "2020", 8 / 12 * 100, None),
        ("pie", 1, "bowled", 1, 100),
    ]


def test_rerun_after_interrupted_write_is_idempotent(spark, built):
    layout, summary = built
    with stop_at_move(1):
        Store(spark, layout.gold).write("dim_team", spark.range(1))
    assert collect_sorted(stages.run_all(spark, layout)) == summary


def test_validate_stores_each_error_with_row_key(spark, built):
    invalid_datasets_df = stages.validate(spark, built[0]).filter("NOT is_valid")
    assert collect_sorted(invalid_datasets_df) == [
        ("ball_by_ball", 4, 4, 2, 2, False),
        ("players", 3, 3, 2, 1, False),
    ]
    errors_df = Store(spark, built[0].quality).read(stages.VALIDATION_ERRORS)
    assert collect_sorted(
        errors_df.selectExpr(
            "field", "bad_value", "coalesce(row_key.over_id, row_key.player_sk)"
        )
    ) == [
        ("dob", "1990-04-08", 2),
        ("runs_scored", "x", 1),
        ("team_batting", "Herons", 7),
    ]


def test_first_failures_reports_invalid_values(spark, built):
    failures_df = stages.first_failures(spark, built[0], max_examples=1).select(
        "dataset", "bad_value", "remaining"
    )
    assert collect_sorted(failures_df) == [
        ("ball_by_ball", "x", 1),
        ("players", "1990-04-08", 0),
    ]


def test_explore_skips_missing_files_and_logs_untruncated_rows(spark, tmp_path, caplog):
    long_name = "long " * 100
    layout = _build_warehouse(
        tmp_path, {"Team.csv": f"Team_SK,Team_Id,Team_Name\n1,,{long_name}\n"}
    )
    with caplog.at_level(logging.INFO, "creaseline"):
        profile_df = stages.explore(spark, layout)
    assert collect_sorted(
        profile_df.select("position", "column_name", "dtype", "missing_pct")
    ) == [
        (1, "team_sk", "bigint", 0),
        (2, "team_id", "bigint", 100),
        (3, "team_name", "string", 0),
    ]
    assert all(
        fragment in caplog.text
        for fragment in ("players is left out", "team_id lacks 1", long_name)
    )
    inferred_df = stages.explore(spark, layout, infer_types=True)
    assert collect_sorted(inferred_df.select("position", "dtype")) == [
        (1, "int"),
        (2, "string"),
        (3, "string"),
    ]


def test_multi_line_option_allows_newlines_in_quoted_fields(spark, tmp_path):
    csv_text = _build_deliveries_csv({"out_type": '"run\nout"', "runs_scored": " 1 "})
    layout = _build_warehouse(tmp_path, {"Ball_By_Ball.csv": csv_text})
    raw_df = load_datasets(spark, layout.raw, "declared", multi_line="ball_by_ball")[
        "ball_by_ball"
    ]
    assert collect_sorted(
        cast_to_schema(raw_df, BALL_BY_BALL).select("out_type", "runs_scored")
    ) == [("run\nout", 1)]


def test_missing_teams_file_skips_deliveries_and_fails_gold_build(
    spark, tmp_path, caplog
):
    layout = _build_warehouse(
        tmp_path,
        {name: SOURCE_FILES[name] for name in ("Match.csv", "Ball_By_Ball.csv")},
    )
    assert list(stages.build_silver(spark, layout, null_markers=True).complete()) == [
        "matches"
    ]
    assert "ball_by_ball is left out" in caplog.text
    assert collect_sorted(
        Store(spark, layout.silver).read("matches").select("match_winner")
    ) == [(None,), ("Herons",)]
    with pytest.raises(FileNotFoundError, match="teams"):
        stages.build_gold(spark, layout)


def test_stages_tolerate_files_without_rows_or_known_columns(spark, tmp_path, caplog):
    files = {
        "Team.csv": "",
        "Player.csv": "PLAYER_SK,Player_Id\n",
        "Match.csv": "a.b,a.b\n1,2\n",
    }
    layout = _build_warehouse(tmp_path, files)
    expected = [("matches", 1, 1), ("players", 0, 0)]
    summary_df = stages.summarise_silver(spark, stages.build_silver(spark, layout))
    assert (
        collect_sorted(summary_df.select("dataset", "row_count", "rows_invalid"))
        == expected
    )
    for sample_size in (None, 5):
        report_df = stages.validate(spark, layout, sample_size=sample_size)
        assert (
            collect_sorted(report_df.select("dataset", "total", "failed")) == expected
        )
    profile_df = stages.explore(spark, layout).select("column_name", "column_count")
    assert collect_sorted(profile_df) == [
        ("a.b0", 2),
        ("a.b1", 2),
        ("player_id", 2),
        ("player_sk", 2),
    ]
    assert "teams is left out: not even a header" in caplog.text


def test_run_all_tolerates_missing_player_match_logs_invalid_rows_and_rejects_stale_silver(
    spark, tmp_path, caplog
):
    layout = _build_warehouse(
        tmp_path,
        {
            name: text
            for name, text in SOURCE_FILES.items()
            if name != "Player_match.csv"
        },
    )
    assert stages.run_all(spark, layout).count() == 28
    assert (
        "players, Player_Id 2, PLAYER_SK 2: dob: not a date written as M/D/YYYY"
        in caplog.text
    )
    assert (
        "runs_scored: not a whole number" in caplog.text
        and "0 more rows of players fail" in caplog.text
    )

    gold_files = set(Path(layout.gold).rglob("*.parquet"))
    Path(layout.raw, "Team.csv").write_text("")
    with pytest.raises(FileNotFoundError, match="teams, ball_by_ball"):
        stages.run_all(spark, layout)
    assert set(Path(layout.gold).rglob("*.parquet")) == gold_files


def test_loading_keeps_valid_numbers_and_extra_columns_and_reports_overflows(
    spark, tmp_path
):
    balls = [
        {"runs_scored": "4.0", "striker": "\u00a07.00"},
        {"runs_scored": "99999999999", "striker": "99999999999"},
    ]
    teams_csv = "Team_SK,Team_Id,Team_Name,Head Coach\n1,1.0,Herons, Ada \n"
    layout = _build_warehouse(
        tmp_path,
        {"Team.csv": teams_csv, "Ball_By_Ball.csv": _build_deliveries_csv(*balls)},
    )
    report = stages.build_silver(spark, layout)
    silver_store = Store(spark, layout.silver)
    assert report.complete()["ball_by_ball"].measures["failed"] == 1
    assert collect_sorted(
        silver_store.read("ball_by_ball").select("runs_scored", "striker")
    ) == [(None, 99999999999), (4, 7)]
    assert collect_sorted(
        silver_store.read("teams").select("team_id", "team_name", "head coach")
    ) == [(1, "Herons", "Ada")]
    errors_df = stages.first_failures(spark, layout).select("field", "error_type")
    assert collect_sorted(errors_df) == [
        ("Head Coach", "extra_forbidden"),
        ("runs_scored", "int_overflow"),
    ]


def test_delivery_team_ids_are_resolved_without_join_or_excess_projections(
    spark, tmp_path
):
    layout = _build_warehouse(
        tmp_path,
        {name: SOURCE_FILES[name] for name in ("Team.csv", "Ball_By_Ball.csv")},
    )
    with mock.patch.object(
        stages, "store_tables", side_effect=stages.store_tables
    ) as mock_store_tables:
        stages.build_silver(spark, layout).complete()
    plan = explain_plan(mock_store_tables.call_args.args[1]["ball_by_ball"], "simple")
    assert "Join" not in plan and plan.count("Project [") <= 4
    stored_df = Store(spark, layout.silver).read("ball_by_ball")
    assert stored_df.columns == BALL_BY_BALL.columns
    assert collect_sorted(stored_df.select("team_batting", "runs_scored")) == [
        (None, None),
        (1, 4),
        (1, 6),
        (99, 2),
    ]


def test_header_validation_is_case_sensitive_and_null_markers_are_not_counted_as_missing(
    spark, tmp_path
):
    layout = _build_warehouse(
        tmp_path, {"Team.csv": "team_sk,Team_Id,Team_Name\n1,1,Herons\n2,NULL,\n"}
    )
    assert stages.validate(spark, layout).first().failed == 2
    assert collect_sorted(
        stages.explore(spark, layout).select("position", "n_missing")
    ) == [(1, 0), (2, 0), (3, 1)]


def test_csv_directory_uses_per_file_headers_and_rejects_mismatched_columns(
    spark, tmp_path, caplog
):
    layout = _build_warehouse(tmp_path, {})
    folder = Path(layout.raw, "Team.csv")
    folder.mkdir()
    (folder / "a.csv").write_text("Team_SK,Team_Id,Team_Name\n1,10,Herons\n")
    (folder / "b [2].csv").write_text("\nTeam_Id,Team_SK,Team_Name\n20.0,2,Otters\n")
    (folder / "blank.csv").touch()
    assert cli.main(["silver", layout.base], spark) == 0
    assert collect_sorted(Store(spark, layout.silver).read("teams")) == [
        (1, 10, "Herons"),
        (2, 20, "Otters"),
    ]
    (folder / "c.csv").write_text("Team_SK,Coach,Team_Name\n3,30,Voles\n")
    assert cli.main(["silver", layout.base], spark) == 1
    assert "c.csv has other columns" in caplog.text


def test_cli_writes_remaining_tables_and_exits_nonzero_on_write_failure(
    spark, tmp_path, empty_exports
):
    (tmp_path / "gold" / "_staging").mkdir(parents=True)
    (tmp_path / "gold" / "_staging" / "dim_team").touch()
    assert (
        cli.main(["query", "build_gold", empty_exports, "--base", str(tmp_path)], spark)
        == 1
    )
    assert len(list((tmp_path / "gold").glob("*.parquet"))) == 4


def test_analytics_queries_read_stored_warehouse(spark, built):
    assert collect_sorted(queries.wins_per_team(spark, built[0].base)) == [
        ("Herons", 1),
        ("NULL", 1),
    ]
    assert collect_sorted(
        queries.top_strike_rates(spark, built[0].base, n=1, min_balls=2)
    ) == [("A Reed", 500, 10, 2)]


def test_gold_tables_are_queryable_with_spark_sql(spark, built):
    gold_tables = stages.read_gold(spark, built[0])
    assert collect_sorted(
        spark.sql(
            "SELECT season, count(*) FROM {fact_deliveries} GROUP BY season",
            **gold_tables,
        )
    ) == [(2020, 4)]


def test_cli_runs_stage(spark, built, capsys):
    assert cli.main(["gold", built[0].base], spark) == 0
    assert f"fact_deliveries: 4 rows in {built[0].gold}" in capsys.readouterr().out


def test_cli_passes_query_options_and_saves_result(spark, built, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            [
                "query",
                "top_run_scorers",
                built[0].base,
                "--n",
                "1",
                "--save",
                output_path,
            ],
            spark,
        )
        == 0
    )
    assert collect_sorted(spark.read.parquet(output_path)) == [("A Reed", 10)]


def test_raw_data_queries_read_exported_source_and_landing_files(spark, tmp_path):
    layout = _build_warehouse(tmp_path, SOURCE_FILES)
    Path(layout.drops).mkdir()
    Path(layout.drops, "Team.csv").write_text("Team_SK,Team_Id\n3,3\n")
    assert cli.main(["export", layout.base], spark) == 0
    assert collect_sorted(QUERIES["unreadable_values"](spark, layout.exports)) == [
        ("matches", "match_date", "2/30/2020", 1),
        ("players", "dob", "1990-04-08", 1),
    ]
    drift_df = QUERIES["landing_header_drift"](spark, layout.exports)
    assert collect_sorted(drift_df.drop("file_id")) == [
        ("Team_Name", "Team.csv", "missing", 1)
    ]


def test_cli_fails_without_source_files(spark, tmp_path, caplog):
    assert cli.main(["run", str(tmp_path)], spark) == 1
    assert "none of the datasets has a file" in caplog.text
