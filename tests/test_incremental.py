"""Test that incremental updates reach the same final state regardless of batching, reruns or interruptions."""

from __future__ import annotations

from pathlib import Path

import pytest

from creaseline.plain_sql import load_statements
from creaseline.sources.store import Store
from creaseline.warehouse import fact_table, incremental, queries, star
from tests.dirty_exports import generate_dirty_tables
from tests.support import (
    assert_same_table,
    collect_sorted,
    run_sql,
    stop_at_move,
    write_exports,
)

STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def tables():
    return generate_dirty_tables()


def _list_fact_files(gold_dir: Path, other_than: int) -> set[Path]:
    files = (gold_dir / f"{star.FACT}.parquet").glob("*/*.parquet")
    return {file for file in files if file.parent.name != f"season={other_than}"}


def test_append_new_season_is_idempotent_and_preserves_other_partitions(
    spark, tmp_path, tables, dirty_exports
):
    gold_dir = tmp_path / "gold"
    prior_rows = [row for row in tables["raw_ball_by_ball"] if row["season"] != 2023]
    queries.append_new_season(
        spark,
        write_exports(tmp_path / "old", **{**tables, "raw_ball_by_ball": prior_rows}),
        gold_dir,
    )
    files_before = _list_fact_files(gold_dir, other_than=2023)

    queries.append_new_season(spark, dirty_exports, gold_dir)
    with stop_at_move(1):
        queries.append_new_season(spark, dirty_exports, gold_dir)
    queries.append_new_season(spark, dirty_exports, gold_dir)

    assert _list_fact_files(gold_dir, other_than=2023) == files_before
    stored_df = Store(spark, gold_dir).read(star.FACT, star.STAR_SCHEMAS[star.FACT])
    assert_same_table(
        stored_df.toArrow(), run_sql(STATEMENTS[star.FACT], dirty_exports)
    )


def test_merge_corrections_is_order_independent_and_recovers_from_interruption(
    spark, tmp_path, tables, dirty_exports
):
    gold_dir = tmp_path / "gold"
    oldest_first = sorted(
        tables["ball_corrections"],
        key=lambda row: (row["received_at"], row["correction_id"]),
    )
    newer_dir = write_exports(
        tmp_path / "newer", **{**tables, "ball_corrections": oldest_first[80:]}
    )
    older_dir = write_exports(
        tmp_path / "older", **{**tables, "ball_corrections": oldest_first[:80]}
    )
    expected = run_sql(STATEMENTS["merge_ball_corrections"], dirty_exports)

    queries.merge_ball_corrections(spark, newer_dir, gold_dir)
    with stop_at_move(3):
        queries.merge_ball_corrections(spark, older_dir, gold_dir)
    assert_same_table(
        queries.merge_ball_corrections(spark, older_dir, gold_dir).toArrow(), expected
    )

    files_before = _list_fact_files(gold_dir, other_than=-1)
    assert_same_table(
        queries.merge_ball_corrections(spark, dirty_exports, gold_dir).toArrow(),
        expected,
    )
    assert _list_fact_files(gold_dir, other_than=-1) == files_before
    null_key_rows = [
        row
        for row in oldest_first
        if None in (row["match_id"], row["innings_no"], row["over_id"], row["ball_id"])
    ]
    rejected_df = (
        Store(spark, gold_dir)
        .read(fact_table.REJECTED_CORRECTIONS)
        .select("correction_id")
    )
    assert collect_sorted(rejected_df) == sorted(
        (row["correction_id"],) for row in null_key_rows
    )


def test_correction_rewrites_only_affected_season_partition(spark, tmp_path, tables):
    gold_dir = tmp_path / "gold"
    key = {"match_id": 1, "innings_no": 1, "over_id": 1, "ball_id": 1}
    deliveries = [{**key, "season": 2022, "runs_scored": 1}] * 2 + [
        {**key, "match_id": 2, "season": 2021}
    ]
    correction = {
        **tables["ball_corrections"][0],
        **key,
        "season": 2022,
        "runs_scored": 4,
    }
    queries.merge_ball_corrections(
        spark, write_exports(tmp_path / "before", raw_ball_by_ball=deliveries), gold_dir
    )
    files_before = _list_fact_files(gold_dir, other_than=2022)

    corrections_dir = write_exports(tmp_path / "sent", ball_corrections=[correction])
    merged_df = queries.merge_ball_corrections(spark, corrections_dir, gold_dir)
    assert collect_sorted(
        merged_df.select("season", "runs_scored", "correction_id")
    ) == [(2021, None, None), (2022, 4, 0)]
    assert _list_fact_files(gold_dir, other_than=2022) == files_before


def test_cross_partition_correction_is_reapplied_after_original_season_reload(
    spark, tmp_path, tables
):
    gold_dir = tmp_path / "gold"
    ball = {"match_id": 1, "innings_no": 1, "over_id": 1, "ball_id": 1, "season": 2023}
    correction = {**tables["ball_corrections"][0], **ball, "season": 2022}
    exports_dir = write_exports(
        tmp_path / "exports", raw_ball_by_ball=[ball], ball_corrections=[correction]
    )
    queries.merge_ball_corrections(spark, exports_dir, gold_dir)
    queries.append_new_season(spark, exports_dir, gold_dir)
    assert collect_sorted(
        queries.merge_ball_corrections(spark, exports_dir, gold_dir).select("season")
    ) == [(2022,)]


def test_refresh_batter_totals_matches_full_rebuild_and_is_idempotent(
    spark, tmp_path, tables, dirty_exports
):
    gold_dir = tmp_path / "gold"
    oldest_first = sorted(
        tables["ball_corrections"],
        key=lambda row: (row["received_at"], row["correction_id"]),
    )
    older_dir = write_exports(
        tmp_path / "older", **{**tables, "ball_corrections": oldest_first[:80]}
    )
    queries.refresh_batter_totals(spark, older_dir, gold_dir)
    assert not queries.refresh_batter_totals(spark, dirty_exports, gold_dir).isEmpty()

    rebuild_sql = f"""
        SELECT season, striker_id, count(*) AS deliveries, coalesce(sum(runs_scored), 0)::BIGINT AS runs
        FROM ({STATEMENTS["merge_ball_corrections"]})
        WHERE season IS NOT NULL AND striker_id IS NOT NULL GROUP BY ALL"""
    stored_df = Store(spark, gold_dir).read(
        incremental.BATTER_TOTALS, incremental.BATTER_TOTALS_SCHEMA
    )
    assert_same_table(stored_df.toArrow(), run_sql(rebuild_sql, dirty_exports))
    assert queries.refresh_batter_totals(spark, dirty_exports, gold_dir).isEmpty()


def test_refresh_batter_totals_reverts_superseded_correction(spark, tmp_path, tables):
    gold_dir = tmp_path / "gold"
    ball = {
        "match_id": 1,
        "innings_no": 1,
        "over_id": 1,
        "ball_id": 1,
        "season": 2022,
        "striker": 1,
        "runs_scored": 4,
    }
    defaults = {**ball, "received_at": tables["ball_corrections"][0]["received_at"]}
    corrections = [
        {**defaults, "correction_id": 1, "striker": 2},
        {**defaults, "correction_id": 2, "striker": 3},
    ]
    for count in (1, 2):
        exports_dir = write_exports(
            tmp_path / str(count),
            raw_ball_by_ball=[ball],
            ball_corrections=corrections[:count],
        )
        changes_df = queries.refresh_batter_totals(spark, exports_dir, gold_dir)
    assert collect_sorted(changes_df) == [(2022, 2, 1, 4, 0, 0), (2022, 3, 0, 0, 1, 4)]


def test_upsert_dim_match_is_order_independent(spark, tmp_path, tables, dirty_exports):
    gold_dir = tmp_path / "gold"
    newest_first = sorted(
        tables["landing_files"], key=lambda file: file["arrived_at"], reverse=True
    )
    newer_dir = write_exports(
        tmp_path / "newer", **{**tables, "landing_files": newest_first[:27]}
    )
    queries.upsert_dim_match(spark, newer_dir, gold_dir)
    older_dir = write_exports(tmp_path / "older", landing_files=newest_first[27:])
    expected = run_sql(STATEMENTS["upsert_dim_match"], dirty_exports)
    assert_same_table(
        queries.upsert_dim_match(spark, older_dir, gold_dir).toArrow(), expected
    )
    assert_same_table(
        queries.upsert_dim_match(spark, dirty_exports, gold_dir).toArrow(), expected
    )

    rejected_df = Store(spark, gold_dir).read(incremental.REJECTED_MATCH_LINES)
    assert collect_sorted(rejected_df.select("match_id", "reason").distinct()) == [
        (None, "no usable match id")
    ]
