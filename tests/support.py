"""Shared test helpers for building small exports and comparing results with DuckDB."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from creaseline.operators.lookup import BROADCAST_LIMIT_CONF
from creaseline.sources.exports import SCHEMAS
from creaseline.sources.filesystem import FileSystem

# Disable broadcast joins so that every join is planned as if both sides were large.
NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_CONF: "-1",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_export_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the export's schema, filling omitted columns with nulls."""
    fields = [field.split() for field in SCHEMAS[table].split(", ")]
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def make_export_frame(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Return the result of :func:`make_export_table` as a DataFrame."""
    return spark.createDataFrame(make_export_table(table, rows), SCHEMAS[table])


def write_exports(export_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every export table as Parquet and return the directory. Omitted tables are written empty."""
    export_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_export_table(table, tables.get(table, [])),
            export_dir / f"{table}.parquet",
        )
    return str(export_dir)


class IncrementalExport:
    """An export directory in which one table is appended to, one part file at a time."""

    def __init__(
        self, export_dir: Path, incremental_table: str, tables: dict[str, list[dict]]
    ):
        self.folder = str(export_dir)
        self._growing = export_dir / f"{incremental_table}.parquet"
        self._growing.mkdir(parents=True)
        for table in tables.keys() - {incremental_table}:
            pq.write_table(
                make_export_table(table, tables[table]), export_dir / f"{table}.parquet"
            )

    def send(self, rows: list[dict]) -> None:
        filename = f"part-{len(list(self._growing.iterdir()))}.parquet"
        pq.write_table(
            make_export_table(self._growing.stem, rows), self._growing / filename
        )


def run_sql(sql: str, export_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in an export directory."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(export_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the query plan printed by ``df.explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def stop_at_move(moves_done: int) -> Iterator[None]:
    """Simulate a crash by failing the next directory rename after ``moves_done`` have succeeded."""
    original_move = FileSystem.move
    move_counter = count()

    def move_or_fail(fs: FileSystem, source: str, target: str) -> None:
        if next(move_counter) >= moves_done:
            raise InterruptedError
        original_move(fs, source, target)

    with mock.patch.object(FileSystem, "move", move_or_fail), pytest.raises(
        InterruptedError
    ):
        yield


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by dropping all shuffle outputs and cached blocks after every checkpoint."""
    df_class = type(spark.range(0))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_drop_executor_state(
        df: DataFrame, eager: bool = True
    ) -> DataFrame:
        checkpointed_df = original_checkpoint(df, eager)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return checkpointed_df

    with mock.patch.object(df_class, "checkpoint", checkpoint_and_drop_executor_state):
        yield


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, counting duplicates and ignoring row order."""
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(
        actual.schema, expected.schema, strict=True
    ):
        assert actual_field.type == expected_field.type or all(
            map(pa.types.is_timestamp, (actual_field.type, expected_field.type))
        ), (actual_field, expected_field)
    assert actual.num_rows == expected.num_rows
    sort_keys = [(name, "ascending") for name in expected.column_names]
    actual, expected = actual.cast(expected.schema).sort_by(
        sort_keys
    ), expected.sort_by(sort_keys)
    for name in expected.column_names:
        if not actual[name].equals(expected[name]):
            for row_index, pair in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
            ):
                assert _values_equal(*pair), (
                    name,
                    actual.slice(row_index, 1).to_pylist(),
                    expected.slice(row_index, 1).to_pylist(),
                )
