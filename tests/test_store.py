"""Test that stored tables remain consistent after failed and interrupted writes."""

from __future__ import annotations

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from creaseline.session import create_sibling_session, create_local_frame
from creaseline.sources.store import KEEP_REPLACED_CONF, Store, write_each
from creaseline.sources.workspace import (
    checkpoint,
    new_scratch_path,
    delete_checkpoints,
    get_scratch_folder,
)
from tests.support import explain_plan, collect_sorted, stop_at_move

SCHEMA = "season int, runs int"
EXISTING_ROWS = [(None, 1), (2021, 2), (2022, 3)]


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, tmp_path.as_uri())
    store.write("scores", create_local_frame(spark, EXISTING_ROWS, SCHEMA), "season")
    return store


def test_table_can_be_overwritten_from_its_own_data(store):
    write_result = store.write(
        "scores", store.read("scores", SCHEMA).filter("runs > 1")
    )
    assert (write_result.row_count, write_result.column_count) == (2, 2)
    assert collect_sorted(store.read("scores")) == EXISTING_ROWS[1:]


def test_read_all_raises_on_missing_table(store):
    with pytest.raises(FileNotFoundError, match="wickets"):
        store.read_all({"scores": SCHEMA, "wickets": None})


def test_write_partitions_overwrites_or_clears_only_specified_partitions(spark, store):
    store.write_partitions(
        "scores",
        create_local_frame(spark, [(None, 7), (2021, 8)], SCHEMA),
        "season",
        [None, 2022],
    )
    assert collect_sorted(store.read("scores", SCHEMA)) == [(None, 7), (2021, 2)]


def test_failed_write_preserves_table_and_does_not_abort_other_writes(
    spark, store, caplog
):
    failing_df = spark.range(3).selectExpr(
        "int(id) AS season", "int(raise_error('disk on fire')) AS runs"
    )
    writes = {
        "scores": partial(store.write, "scores", failing_df),
        "ids": partial(store.write, "ids", spark.range(3)),
    }
    report = write_each(spark, writes)
    assert list(report.written) == ["ids"]
    assert isinstance(report.failed["scores"], PySparkException)
    assert "scores was not written" in caplog.text
    assert collect_sorted(store.read("scores", SCHEMA)) == EXISTING_ROWS
    with pytest.raises(OSError, match="scores"):
        report.complete()


@pytest.mark.parametrize("moves_done", [0, 1])
def test_recover_completes_table_write_interrupted_between_renames(
    spark, store, moves_done
):
    with stop_at_move(moves_done):
        store.write("scores", create_local_frame(spark, [(2023, 9)], SCHEMA), "season")
    store.recover("scores")
    assert collect_sorted(store.read("scores", SCHEMA)) == [(2023, 9)]


@pytest.mark.parametrize("moves_done", [0, 1, 2, 3])
def test_recover_completes_interrupted_partition_write_exactly_once(
    spark, store, moves_done
):
    with stop_at_move(moves_done):
        store.write_partitions(
            "scores",
            create_local_frame(spark, [(2022, 5)], SCHEMA),
            "season",
            [2021, 2022],
        )
    store.recover("scores")
    assert collect_sorted(store.read("scores", SCHEMA)) == [(None, 1), (2022, 5)]

    store.write_partitions(
        "scores", create_local_frame(spark, [(2022, 6)], SCHEMA), "season", [2022]
    )
    store.recover("scores")
    assert collect_sorted(store.read("scores", SCHEMA)) == [(None, 1), (2022, 6)]


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert new_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_keeps_size_estimate_bounded_across_iterations(spark):
    df = spark.range(10)
    for _ in range(7):
        df = checkpoint(df.join(df, "id"))
    assert "sizeInBytes=8.0 EiB" in explain_plan(df, "cost") and df.count() == 10


def test_delete_checkpoints_removes_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(10))
    assert set(checkpoint_dir.glob("*/rdd-*")) > initial_paths
    delete_checkpoints(checkpointed_df)
    assert set(checkpoint_dir.glob("*/rdd-*")) == initial_paths


def test_get_scratch_folder_requires_shared_storage_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/home/me"}
            )
        )
    hdfs_session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:///tables"}
    )
    assert get_scratch_folder(hdfs_session) == "hdfs:///tables/_scratch"


@pytest.mark.parametrize("moves_done", [0, 1, 2, 3])
def test_retry_completes_interrupted_file_swap_exactly_once(
    spark, store, tmp_path, moves_done
):
    files_to_remove = [
        f"season=2021/{file.name}"
        for file in tmp_path.glob("**/scores.parquet/season=2021/*.parquet")
    ]
    unchanged_rows = [
        row for row in collect_sorted(store.read("scores", SCHEMA)) if row[0] != 2021
    ]
    new_df = create_local_frame(spark, [(2030, 1), (2031, 2)], SCHEMA)
    with stop_at_move(moves_done):
        store.swap_files(
            "scores", new_df, "season", files_to_remove, receipt="_receipts/1"
        )
    store.swap_files("scores", new_df, "season", files_to_remove, receipt="_receipts/1")
    assert collect_sorted(store.read("scores", SCHEMA)) == [
        *unchanged_rows,
        (2030, 1),
        (2031, 2),
    ]


def test_retention_limit_applies_only_to_versions_written_by_current_job(
    spark, tmp_path
):
    Store(spark, tmp_path).write("board", spark.range(100, 101))
    store = Store(create_sibling_session(spark, {KEEP_REPLACED_CONF: "1"}), tmp_path)
    for version in range(4):
        store.write("board", spark.range(version, version + 1))
    assert collect_sorted(
        spark.read.parquet(*map(str, tmp_path.glob("_replaced/board/*")))
    ) == [(2,), (100,)]
