"""Continuous ingestion of incoming CSV files into one string-typed landing table per dataset."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creaseline.catalog import DATASETS
from creaseline.functions.measures import count_nulls_in_row, sum_columns, sum_or_zero
from creaseline.landing.lines import split_files
from creaseline.landing.loading import parse_text_rows, text_schema
from creaseline.operators.frames import ensure_parallelism, union_all
from creaseline.session import cached, run_concurrently, create_local_frame
from creaseline.sources.store import Store
from creaseline.streaming.sinks import BatchTable, get_checkpoint_location, start

log = logging.getLogger(__name__)

LANDING_TABLES = {
    name: BatchTable(f"landed_{name}", text_schema(dataset))
    for name, dataset in DATASETS.items()
}
SKIPPED_FILES = BatchTable(
    "skipped_files", "file_id bigint, file_name string, arrived_at timestamp"
)
# Per-batch statistics for the landing tables. Written last, so a batch with statistics is fully stored.
INGEST_STATS = BatchTable(
    "ingest_tallies",
    "dataset string, file_id bigint, arrived_at timestamp, row_count bigint, null_cells bigint",
)

_DATASET_BY_FILE_NAME = {dataset.file_name: name for name, dataset in DATASETS.items()}


def _batch_tallies(
    files: DataFrame, dataset_metrics: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Return a line count per file and a null count per dataset, the latter attributed to any one of its files."""
    file_stats_df = split_files(files).selectExpr(
        "file_name AS dataset",
        "file_id",
        "arrived_at",
        "array_size(lines) AS row_count",
        "0 AS null_cells",
    )
    rows = [
        (name, metrics["file_id"], None, 0, metrics["null_cells"])
        for name, metrics in dataset_metrics.items()
    ]
    dataset_stats_df = create_local_frame(
        files.sparkSession, rows, INGEST_STATS.schema
    ).coalesce(1)
    return file_stats_df.replace(_DATASET_BY_FILE_NAME, subset="dataset").unionByName(
        dataset_stats_df
    )


def _compute_line_stats(store: Store, name: str, batch_ids: set[int]) -> DataFrame:
    """Derive statistics from a dataset's landing table, for batches with no recorded statistics."""
    lines_df = (
        LANDING_TABLES[name].read(store).filter(F.col("batch_id").isin(batch_ids))
    )
    exprs = {
        "dataset": F.lit(name),
        "row_count": F.lit(1),
        "null_cells": count_nulls_in_row(DATASETS[name].columns),
    }
    return lines_df.withColumns(exprs).select(
        "file_id", "arrived_at", "batch_id", *exprs
    )


def start_ingest(
    files: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each incoming file's lines to its dataset's table. Unrecognised files are recorded and skipped."""
    is_unknown = ~F.col("file_name").isin(*_DATASET_BY_FILE_NAME)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        def append_with_metrics(
            table: BatchTable, df: DataFrame, **measures: Column
        ) -> dict[str, Any]:
            observation = Observation()
            metric_exprs = [expr.alias(name) for name, expr in measures.items()]
            table.append(store, df.observe(observation, *metric_exprs), batch_id)
            return observation.get

        def ingest_dataset(name: str) -> dict[str, Any]:
            lines_df = parse_text_rows(batch_df, DATASETS[name])
            null_count = count_nulls_in_row(DATASETS[name].columns)
            return append_with_metrics(
                LANDING_TABLES[name],
                lines_df,
                null_cells=sum_or_zero(null_count),
                file_id=F.max("file_id"),
            )

        batch_df = ensure_parallelism(batch_df, "file_id")
        with cached(batch_df):
            # Run this write before the concurrent ones because it populates the cache.
            if skipped_count := append_with_metrics(
                SKIPPED_FILES,
                batch_df.filter(is_unknown).drop("content"),
                files=F.count("*"),
            )["files"]:
                log.warning(
                    "%d files belong to no dataset; see %s",
                    skipped_count,
                    store.path(SKIPPED_FILES.name),
                )
            metrics = run_concurrently(
                batch_df.sparkSession,
                {name: partial(ingest_dataset, name) for name in DATASETS},
            )
            INGEST_STATS.append(
                store, _batch_tallies(batch_df.filter(~is_unknown), metrics), batch_id
            )

    for table in (*LANDING_TABLES.values(), SKIPPED_FILES, INGEST_STATS):
        store.create(table.name)
    return start(
        files.writeStream.foreachBatch(route_batch),
        store,
        get_checkpoint_location(store, "ingest"),
        every,
    )


def summarise_ingest(store: Store) -> DataFrame:
    """Return file, row and null counts and the latest arrival time for each non-empty dataset.

    The landing tables are scanned only for batches without statistics, such as an interrupted batch.
    """
    landed_ids = [table.batch_ids(store) for table in LANDING_TABLES.values()]
    ids_with_stats = INGEST_STATS.batch_ids(store).intersection(*landed_ids)
    ids_without_stats = set().union(*landed_ids) - ids_with_stats
    stats_dfs = (
        [INGEST_STATS.read(store).filter(F.col("batch_id").isin(ids_with_stats))]
        if ids_with_stats
        else []
    )
    if ids_without_stats or not ids_with_stats:
        stats_dfs += [
            _compute_line_stats(store, name, ids_without_stats)
            for name in LANDING_TABLES
        ]
    combined_df = union_all(stats_dfs).filter("row_count > 0 OR null_cells > 0")
    return combined_df.groupBy("dataset").agg(
        F.countDistinct("file_id").alias("files"),
        *sum_columns("row_count", "null_cells"),
        F.max("arrived_at").alias("last_arrival"),
    )
