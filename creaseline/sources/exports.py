"""Readers for a folder of Parquet exports: ``raw_<dataset>``, ``ball_corrections`` and ``landing_files``.

Each table is stored as ``<name>.parquet``, either a single file or a folder of files.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creaseline.catalog import BALL_BY_BALL, DATASETS
from creaseline.session import run_concurrently
from creaseline.sources.filesystem import FileSystem, join_path

SCHEMAS = {
    **{f"raw_{name}": dataset.schema for name, dataset in DATASETS.items()},
    "ball_corrections": f"correction_id bigint, received_at timestamp, {BALL_BY_BALL.schema}",
    "landing_files": "file_id bigint, file_name string, arrived_at timestamp, content string",
}

BATCH_BYTES_PER_CORE = 128 * 2**20


def read_export(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an exported table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        join_path(folder, f"{table}.parquet")
    )


def read_with_source_schema(
    spark: SparkSession, folder: str, datasets: Iterable[str] = DATASETS
) -> dict[str, DataFrame]:
    """Return raw tables by dataset name, read with the files' own schemas so that schema drift is visible."""
    read_tasks = {
        name: partial(spark.read.parquet, join_path(folder, f"raw_{name}.parquet"))
        for name in datasets
    }
    return run_concurrently(spark, read_tasks)


def stream_export(
    spark: SparkSession, folder: str, table: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read an exported table as a file stream, processing any backlog in micro-batches of ``batch_bytes``."""
    path = join_path(folder, f"{table}.parquet")
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"no export at {path}")
    batch_bytes = (
        batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # A file stream needs a folder or glob, not a file path; this glob matches both single-file and folder tables.
    return reader.parquet(join_path(folder, f"{{{table}.parquet}}"))
