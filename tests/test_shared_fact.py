"""Test fact table consistency across builds, streams, corrections and reloads, using synthetic deliveries."""

from __future__ import annotations

from pathlib import Path

import pytest

from creaseline.plain_sql import load_statements
from creaseline.registry import QUERIES
from creaseline.sources.layout import Layout
from creaseline.sources.store import Store
from creaseline.warehouse import incremental
from creaseline.warehouse.fact_table import FactTable
from creaseline.warehouse.views import open_views
from tests.support import (
    IncrementalExport,
    assert_same_table,
    collect_sorted,
    run_sql,
    stop_at_move,
    write_exports,
)


def make_delivery(ball_id: int, season: int, runs: int, **overrides) -> dict:
    key = {"match_id": 1, "innings_no": 1, "over_id": 1, "ball_id": ball_id}
    return {**key, "season": season, "runs_scored": runs, "striker": 1, **overrides}


def make_correction(order: int, delivery: dict) -> dict:
    return {**delivery, "correction_id": order, "received_at": order}


def test_fact_stays_consistent_across_build_stream_interrupted_merge_and_append(
    spark, tmp_path
):
    layout = Layout(str(tmp_path / "warehouse"))

    def read_fact_rows() -> list[tuple]:
        fact_df = FactTable(Store(spark, layout.gold)).read()
        return collect_sorted(
            fact_df.select("ball_id", "season", "runs_scored", "correction_id")
        )

    catch = make_delivery(
        2, 2021, 0, caught=1, fielders=7, player_out=1, bowler_wicket=1
    )
    history_dir = write_exports(
        tmp_path / "history", raw_ball_by_ball=[make_delivery(1, 2021, 1), catch, catch]
    )
    QUERIES["build_gold"](spark, history_dir, layout.base)
    assert QUERIES["fielding_records"](spark, layout.base).count() == 1

    stream_source = IncrementalExport(
        tmp_path / "live", "raw_ball_by_ball", {"raw_teams": []}
    )
    stream_source.send([make_delivery(3, 2022, 3)])
    QUERIES["stream_fact_load"](spark, stream_source.folder, layout.gold)
    assert read_fact_rows() == [
        (1, 2021, 1, None),
        (2, 2021, 0, None),
        (2, 2021, 0, None),
        (3, 2022, 3, None),
    ]

    corrections = [
        make_correction(1, make_delivery(2, 2021, 2)),
        make_correction(2, make_delivery(5, 2022, 5)),
        make_correction(3, make_delivery(7, 2023, 7)),
    ]
    corrections_dir = write_exports(
        tmp_path / "corrections", ball_corrections=corrections
    )
    with stop_at_move(3):
        QUERIES["merge_ball_corrections"](spark, corrections_dir, layout.gold)
    QUERIES["merge_ball_corrections"](spark, corrections_dir, layout.gold)
    season_dir = write_exports(
        tmp_path / "season",
        raw_ball_by_ball=[make_delivery(4, 2023, 4), make_delivery(5, 2023, 0)],
    )
    QUERIES["append_new_season"](spark, season_dir, layout.gold)
    stream_source.send([make_delivery(6, 2023, 6), make_delivery(7, 2023, 0)])
    QUERIES["stream_fact_load"](spark, stream_source.folder, layout.gold)

    assert read_fact_rows() == [
        (1, 2021, 1, None),
        (2, 2021, 2, 1),
        (3, 2022, 3, None),
        (4, 2023, 4, None),
        (5, 2022, 5, 2),
        (6, 2023, 6, None),
        (7, 2023, 7, 3),
    ]
    assert collect_sorted(QUERIES["runs_per_season"](spark, layout.base)) == [
        (2021, 3),
        (2022, 8),
        (2023, 17),
    ]
    assert QUERIES["fielding_records"](spark, layout.base).isEmpty()
    ball_by_ball_df = open_views(spark, layout.base).ball_by_ball
    assert collect_sorted(
        ball_by_ball_df.select("ball_id", "season", "runs_scored")
    ) == [row[:3] for row in read_fact_rows()]


def test_non_fact_columns_stay_in_sync_across_streams_reloads_and_rebuilds(
    spark, tmp_path
):
    layout = Layout(str(tmp_path / "warehouse"))

    def make_catch(fielder: int, season: int | None) -> dict:
        return make_delivery(
            fielder,
            season,
            0,
            caught=1,
            fielders=fielder,
            player_out=1,
            bowler_wicket=1,
        )

    def read_fielders() -> list[int]:
        views = open_views(spark, layout.base)
        rows = collect_sorted(views.deliveries("fielders").select("fielders"))
        assert rows == collect_sorted(views.fact_deliveries.select("ball_id"))
        return [fielder for (fielder,) in rows]

    history_dir = write_exports(
        tmp_path / "history",
        raw_ball_by_ball=[
            make_catch(1, None),
            make_catch(2, 2022),
            make_catch(3, 2023),
        ],
    )
    QUERIES["build_gold"](spark, history_dir, layout.base)
    stream_source = IncrementalExport(
        tmp_path / "live", "raw_ball_by_ball", {"raw_teams": []}
    )
    stream_source.send([make_catch(4, 2022), make_catch(5, 2023)])
    QUERIES["stream_fact_load"](spark, stream_source.folder, layout.gold)
    assert read_fielders() == [1, 2, 3, 4, 5]
    assert QUERIES["fielding_records"](spark, layout.base).count() == 5

    export_dir = write_exports(
        tmp_path / "export", raw_ball_by_ball=[make_catch(6, 2023), make_catch(7, 2021)]
    )
    QUERIES["append_new_season"](spark, export_dir, layout.gold)
    assert read_fielders() == [1, 2, 4, 6]
    QUERIES["maintain_fact_table"](spark, export_dir, layout.gold, "build")
    assert read_fielders() == [7]
    QUERIES["build_gold"](spark, history_dir, layout.base)
    assert read_fielders() == [1, 2, 3]


def test_corrections_can_be_merged_before_build_and_stream(
    spark, tmp_path, dirty_exports
):
    QUERIES["maintain_fact_table"](
        spark, dirty_exports, str(tmp_path), "merge,build,stream"
    )
    fact_df = FactTable(Store(spark, tmp_path)).read().drop("received_at")
    assert_same_table(
        fact_df.toArrow(),
        run_sql(load_statements()["merge_ball_corrections"], dirty_exports),
    )


def test_correction_rewrites_only_file_containing_its_key(spark, tmp_path):
    gold_dir = tmp_path / "gold"
    stream_source = IncrementalExport(
        tmp_path / "live", "raw_ball_by_ball", {"raw_teams": []}
    )

    def run_and_list_files(query_name: str, folder: str) -> set[Path]:
        QUERIES[query_name](spark, folder, str(gold_dir))
        return set(gold_dir.glob("fact_deliveries.parquet/season=2023/*.parquet"))

    stream_source.send([make_delivery(1, 2023, 1)])
    first_batch_files = run_and_list_files("stream_fact_load", stream_source.folder)
    stream_source.send([make_delivery(2, 2023, 0), make_delivery(3, 2023, 3)])
    files_before_merge = run_and_list_files("stream_fact_load", stream_source.folder)
    corrections_dir = write_exports(
        tmp_path / "sent",
        ball_corrections=[make_correction(1, make_delivery(2, 2023, 2))],
    )
    assert (
        run_and_list_files("merge_ball_corrections", corrections_dir)
        & files_before_merge
        == first_batch_files
    )
    assert collect_sorted(
        FactTable(Store(spark, gold_dir)).read().select("runs_scored")
    ) == [(1,), (2,), (3,)]


@pytest.mark.parametrize("with_fact", [False, True])
def test_batter_totals_reflect_incremental_deliveries_and_corrections(
    spark, tmp_path, with_fact
):
    gold_dir = str(tmp_path / "gold")
    balls = [make_delivery(1, 2023, 1), make_delivery(2, 2023, 1)]
    new_batter_ball = make_delivery(3, 2023, 2, striker=9)
    exports = [
        {
            "raw_ball_by_ball": balls,
            "ball_corrections": [make_correction(1, make_delivery(1, 2023, 4))],
        },
        {
            "raw_ball_by_ball": [*balls, new_batter_ball],
            "ball_corrections": [make_correction(2, make_delivery(2, 2023, 6))],
        },
    ]
    for batch_id, tables in enumerate(exports):
        folder = write_exports(tmp_path / str(batch_id), **tables)
        if with_fact:
            QUERIES["append_new_season"](spark, folder, gold_dir)
        changes_df = QUERIES["refresh_batter_totals"](spark, folder, gold_dir)
    assert collect_sorted(changes_df) == [(2023, 1, 2, 5, 2, 10), (2023, 9, 0, 0, 1, 2)]
    totals_df = Store(spark, gold_dir).read(
        incremental.BATTER_TOTALS, incremental.BATTER_TOTALS_SCHEMA
    )
    assert collect_sorted(totals_df) == [(2023, 1, 2, 10), (2023, 9, 1, 2)]
