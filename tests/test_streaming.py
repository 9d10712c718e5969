"""Test that streams match the batch result in any arrival order and resume without data loss or duplicates."""

from __future__ import annotations

import re
from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from creaseline.operators.frames import ROWS_PER_TASK_CONF
from creaseline.plain_sql import load_statements
from creaseline.registry import QUERIES
from creaseline.session import create_sibling_session
from creaseline.sources.exports import stream_export
from creaseline.sources.store import Store
from creaseline.streaming import deliveries, drops, queries, sinks
from creaseline.warehouse.views import ExportViews
from tests.dirty_exports import generate_dirty_tables
from tests.support import (
    IncrementalExport,
    assert_same_table,
    explain_plan,
    collect_sorted,
    run_sql,
)

SQL_STATEMENTS = load_statements()


def _remove_last_checkpoint_commit(output_dir: Path) -> None:
    """Simulate a failure after the last batch was written but before it was committed to the checkpoint."""
    [commits_dir] = output_dir.glob("**/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_stream_matches_batch_result_after_resume_and_replay(
    spark, tmp_path, monkeypatch, dirty_exports, name
):
    monkeypatch.setattr(sinks, "BATCHES_PER_FOLD", 1)
    tables = generate_dirty_tables()
    output_dir = tmp_path / "out"
    source_table = (
        "landing_files" if name == "stream_landing_ingest" else "raw_ball_by_ball"
    )
    source = IncrementalExport(tmp_path / "exports", source_table, tables)

    source.send(tables[source_table][2::3])
    QUERIES[name](spark, source.folder, str(output_dir))
    source.send(tables[source_table][1::3])
    QUERIES[name](spark, source.folder, str(output_dir))
    _remove_last_checkpoint_commit(output_dir)
    source.send(tables[source_table][0::3])
    result = QUERIES[name](spark, source.folder, str(output_dir))
    assert_same_table(result.toArrow(), run_sql(SQL_STATEMENTS[name], dirty_exports))


def test_running_leaderboard_updates_after_each_batch(spark, tmp_path):
    players = [
        {"player_sk": i, "player_id": i, "player_name": name}
        for i, name in enumerate("AB")
    ]
    source = IncrementalExport(
        tmp_path / "exports", "raw_ball_by_ball", {"raw_players": players}
    )
    store = Store(spark, tmp_path / "out")
    dim_player = ExportViews(spark, source.folder).dim_player
    raw_df = stream_export(spark, source.folder, "raw_ball_by_ball")
    query = deliveries.start_leaderboard(
        raw_df, dim_player, store, every="100 milliseconds", n=1
    )

    def send_and_get_leader(*balls):
        source.send(
            [{"striker": striker, "runs_scored": runs} for striker, runs in balls]
        )
        query.processAllAvailable()
        return collect_sorted(
            store.read(deliveries.LEADERBOARD).select("player_name", "runs")
        )

    try:
        assert send_and_get_leader((0, 6), (1, 4), (99, 50)) == [("A", 6)]
        assert send_and_get_leader((0, -3)) == [("B", 4)]
    finally:
        query.stop()


def test_ingestion_records_skipped_files(spark, tmp_path, dirty_exports):
    queries.stream_landing_ingest(spark, dirty_exports, str(tmp_path))
    skipped_df = drops.SKIPPED_FILES.read(Store(spark, tmp_path))
    assert collect_sorted(skipped_df.select("file_name")) == [
        ("notes.txt",),
        ("team.csv",),
    ]


def _make_file_arrival(file_id, file_name, content, day=None):
    arrived_at = day and datetime(2020, 4, day)
    return {
        "file_id": file_id,
        "file_name": file_name,
        "arrived_at": arrived_at,
        "content": content,
    }


def _collect_summary_rows(summary_df):
    return collect_sorted(
        summary_df.selectExpr(
            "dataset", "files", "row_count", "null_cells", "day(last_arrival)"
        )
    )


def test_ingest_summary_avoids_landing_table_scans_and_counts_distinct_file_ids(
    spark, tmp_path
):
    # These files are synthetic, and some are intentionally incomplete.
    teams_file = _make_file_arrival(
        1, "Team.csv", "Team_SK,Team_Id\n1,1\n\n2,\n", day=1
    )
    incomplete_files = [
        _make_file_arrival(None, "Team.csv", "Team_Name\nHerons"),
        _make_file_arrival(2, "Team.csv", "Team_SK\r\n\r\n", day=9),
        _make_file_arrival(3, "Player.csv", None, day=9),
        _make_file_arrival(4, "Match.csv", "", day=9),
        _make_file_arrival(5, None, "Team_SK\n1", day=9),
    ]
    source = IncrementalExport(tmp_path / "exports", "landing_files", {})
    steps = [
        ([], []),
        ([teams_file, teams_file, *incomplete_files], [("teams", 1, 5, 8, 1)]),
        ([teams_file], [("teams", 1, 7, 11, 1)]),
    ]
    for batch, expected in steps:
        source.send(batch)
        summary_df = queries.stream_landing_ingest(
            spark, source.folder, str(tmp_path / "out")
        )
        assert _collect_summary_rows(summary_df) == expected
        assert not any("landed_" in file for file in summary_df.inputFiles())
    store = Store(spark, tmp_path / "out")
    assert (
        drops.LANDING_TABLES["teams"].read(store).count(),
        drops.SKIPPED_FILES.read(store).count(),
    ) == (7, 0)


def test_ingest_summary_includes_batch_interrupted_before_counts_are_recorded(
    spark, tmp_path
):
    source = IncrementalExport(tmp_path / "exports", "landing_files", {})
    output_dir = str(tmp_path / "out")
    for file_count in (1, 2):
        source.send(
            [
                _make_file_arrival(
                    file_count, "Team.csv", "Team_SK,Team_Id\n1,1\n", day=file_count
                )
            ]
        )
        expected = [("teams", file_count, file_count, file_count, file_count)]
        failure_patch = mock.patch.object(
            drops, "_batch_tallies", side_effect=InterruptedError
        )
        with failure_patch, pytest.raises(StreamingQueryException):
            queries.stream_landing_ingest(spark, source.folder, output_dir)
        assert (
            _collect_summary_rows(drops.summarise_ingest(Store(spark, output_dir)))
            == expected
        )
        assert (
            _collect_summary_rows(
                queries.stream_landing_ingest(spark, source.folder, output_dir)
            )
            == expected
        )


def test_large_batch_is_shuffled_once_by_innings_and_deduplicated(spark, tmp_path):
    balls = [
        {"match_id": n // 50, "innings_no": 1, "over_id": n % 50, "runs_scored": n % 7}
        for n in range(6000)
    ]
    source = IncrementalExport(
        tmp_path / "exports", "raw_ball_by_ball", generate_dirty_tables()
    )
    session = create_sibling_session(spark, {ROWS_PER_TASK_CONF: "1500"})
    original_append = sinks.BatchTable.append
    shuffles = []

    def record_shuffles(table, store, batch, batch_id):
        if table is deliveries.SEEN_DELIVERIES:
            shuffles.append(
                re.findall(
                    r"hashpartitioning\(match_id\S+ innings_no\S+ \d+\)",
                    explain_plan(batch),
                )
            )
        original_append(table, store, batch, batch_id)

    with mock.patch.object(sinks.BatchTable, "append", record_shuffles):
        for rows in (
            balls[:4000] * 2,
            balls[2000:] + [{**balls[0], "fielders": 1}] * 5000,
        ):
            source.send(rows)
            scores_df = queries.stream_innings_scores(
                session, source.folder, str(tmp_path / "out")
            )
    assert_same_table(
        scores_df.toArrow(),
        run_sql(SQL_STATEMENTS["stream_innings_scores"], source.folder),
    )
    assert list(map(len, shuffles)) == [1, 1]


@pytest.mark.parametrize(("repeats", "sorts"), [(0, 1), (5000, 3)])
def test_deduplication_uses_one_sort_per_task_and_no_hash_aggregate(
    spark, tmp_path, repeats, sorts
):
    balls = [
        {"match_id": n // 50, "innings_no": 1, "over_id": -n % 50} for n in range(6000)
    ]
    source = IncrementalExport(tmp_path / "exports", "raw_ball_by_ball", {})
    source.send(balls + balls[:1] * repeats)
    with mock.patch.object(
        sinks.BatchTable, "append", autospec=True, side_effect=sinks.BatchTable.append
    ) as append_spy:
        queries.stream_innings_scores(
            create_sibling_session(spark, {ROWS_PER_TASK_CONF: "1500"}),
            source.folder,
            str(tmp_path / "out"),
        )
    table, store, new_deliveries_df, _ = append_spy.call_args_list[0].args
    plan = explain_plan(new_deliveries_df, "simple")
    # A skewed innings is processed in a separate branch, with a sort before and after its shuffle.
    assert (plan.count("Sort ["), plan.count("Aggregate")) == (sorts, 0)

    files = Path(store.path(table.name)).rglob("part-*.parquet")
    keys_per_file = [
        [(row["match_id"], row["over_id"]) for row in pq.read_table(file).to_pylist()]
        for file in files
    ]
    assert sum(map(len, keys_per_file)) == len(balls) and all(
        keys == sorted(keys) for keys in keys_per_file
    )


def test_delivery_backlog_is_not_coalesced_to_one_partition_per_core(spark, tmp_path):
    source = IncrementalExport(tmp_path / "exports", "raw_ball_by_ball", {})
    file_count = 3 * spark.sparkContext.defaultParallelism
    for match_id in range(file_count):
        source.send([{"match_id": match_id, "innings_no": 1}])
    with mock.patch.object(
        deliveries, "aggregate_in_parts", side_effect=deliveries.aggregate_in_parts
    ) as aggregate_spy:
        assert queries.stream_innings_scores(spark, source.folder).count() == file_count
    assert aggregate_spy.call_args.args[0].rdd.getNumPartitions() == file_count


def test_deduplication_is_null_safe_and_compares_strings_exactly(spark, tmp_path):
    balls = [
        {"match_id": 1, "innings_no": 1, "out_type": out_type}
        for out_type in (None, "", " ", "lbw", "LBW")
    ]
    null_key_rows = [{"match_id": 1}, {"innings_no": 1}, {}]
    source = IncrementalExport(tmp_path / "exports", "raw_ball_by_ball", {})
    for batch, expected_count in (
        (balls[:4] * 2 + null_key_rows, 4),
        ([], 4),
        (balls * 2, 5),
    ):
        source.send(batch)
        scores_df = queries.stream_innings_scores(
            spark, source.folder, str(tmp_path / "out")
        )
        assert collect_sorted(scores_df) == [(1, 1, expected_count, 0, 0, 0, None)]
