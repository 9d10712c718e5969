"""SparkSession configuration for these jobs, and helpers that work with any session."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# The JVM is slow to JIT-compile one method for a delivery's 48 columns, and skips methods over 8,000 bytes.
# These settings limit whole-stage codegen so that Spark generates smaller methods.
WIDE_ROW_SETTINGS = {
    "spark.sql.codegen.maxFields": "40",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

SESSION_SETTINGS = {
    **WIDE_ROW_SETTINGS,
    # A full run generates several hundred classes; any evicted from this cache must be recompiled and warmed up again.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the session used by the CLI. Jobs produce the same results in any other session."""
    conf = {**SESSION_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("creaseline").config(map=conf).getOrCreate()


def small_split_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that give each core several input partitions, reducing idle time while the last tasks finish."""
    return {
        "spark.sql.files.minPartitionNum": str(
            4 * spark.sparkContext.defaultParallelism
        )
    }


def run_concurrently(
    spark: SparkSession, tasks: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently so that a small job doesn't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(task))
            for name, task in tasks.items()
        }
        return {name: future.result() for name, future in futures.items()}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark settings, skipping any that the user has already set."""
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def create_sibling_session(
    spark: SparkSession, values: Mapping[str, str]
) -> SparkSession:
    """Create a session on the same SparkContext with isolated settings, so other queries are unaffected."""
    new_session = spark.newSession()
    for key, value in values.items():
        new_session.conf.set(key, value)
    return new_session


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a sibling session's DataFrame so that it is planned with the settings of ``spark``."""
    view_name = f"handover_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Persist the DataFrames on entry and unpersist them on exit."""
    for df in frames:
        df.persist()
    try:
        yield
    finally:
        for df in frames:
            df.unpersist()


def create_local_frame(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
