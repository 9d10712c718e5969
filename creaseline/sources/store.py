"""A directory of named Parquet tables with crash-recoverable writes.

New data is written to ``_staging``, given a commit marker and only then renamed into place, so a
failed write leaves the table unchanged and a job may read the table it overwrites. Replaced data is
archived under ``_replaced``. A job that repeatedly overwrites its own output, such as a stream, retains
only as many versions as ``KEEP_REPLACED_CONF`` specifies; data from earlier runs is never deleted.
The tables themselves are plain Parquet directories. Each table supports one writer at a time.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creaseline.session import WIDE_ROW_SETTINGS, run_concurrently, settings
from creaseline.sources.filesystem import FileSystem, join_path

log = logging.getLogger(__name__)

# Concurrent output writers let a task skip the sort when it writes only a few partitions.
WRITE_SETTINGS = {**WIDE_ROW_SETTINGS, "spark.sql.maxConcurrentOutputFileWriters": "16"}

KEEP_REPLACED_CONF = "spark.creaseline.keepReplaced"
DEFAULT_KEEP_REPLACED = 2

_TABLE_READY = "_TABLE_READY"
_FILES_READY = "_FILES_READY"
_PARTITIONS_READY = "_PARTITIONS_READY"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class WriteResult:
    """A written table's path and the metrics observed during the write."""

    path: str
    row_count: int
    column_count: int
    measures: Mapping[str, Any]


@dataclass(frozen=True)
class WriteReport:
    """The outcome of writing several tables."""

    written: dict[str, WriteResult]
    failed: dict[str, Exception]

    def complete(self) -> dict[str, WriteResult]:
        """Return the write results, or raise ``OSError`` if any write failed."""
        if self.failed:
            raise OSError(f"could not write {', '.join(self.failed)}") from next(
                iter(self.failed.values())
            )
        return self.written


class Store:
    """Reads and writes tables stored at ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._files = FileSystem(spark, self.folder)
        # Current files and archived version directories of each unpartitioned table this instance wrote.
        self._own_versions: dict[str, tuple[list[str], list[str]]] = {}

    def path(self, name: str) -> str:
        return join_path(self.folder, f"{name}.parquet")

    def exists(self, name: str) -> bool:
        return self._files.exists(self.path(name))

    def create(self, name: str) -> None:
        """Create an empty table if it does not exist."""
        self.recover(name)
        self._files.make_folder(self.path(name))

    def read(
        self, name: str, schema: str | None = None, files: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the table or the given ``files``. ``schema`` sets column types and order, even for an empty table."""
        if not self.exists(name):
            raise FileNotFoundError(f"no table {name} in {self.folder}")
        reader = self.spark.read.option("basePath", self.path(name))
        paths = (
            [self.path(name)]
            if files is None
            else [join_path(self.path(name), file) for file in files]
        )
        if schema is None:
            return reader.parquet(*paths)
        return (
            reader.schema(schema)
            .parquet(*paths)
            .selectExpr(*StructType.fromDDL(schema).names)
        )

    def read_all(self, schemas: Mapping[str, str | None]) -> dict[str, DataFrame]:
        """Read several tables by name, raising ``FileNotFoundError`` if any is missing."""
        return {name: self.read(name, schema) for name, schema in schemas.items()}

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        **measures: Column,
    ) -> WriteResult:
        """Overwrite the table, computing the row count and ``measures`` in the same pass."""
        observation = Observation()
        metric_exprs = [
            expr.alias(alias)
            for alias, expr in {"row_count": F.count("*"), **measures}.items()
        ]
        with self._staged(
            name, df.observe(observation, *metric_exprs), partition_by, _TABLE_READY
        ):
            metrics = observation.get
        result = WriteResult(
            self.path(name), metrics["row_count"], len(df.columns), metrics
        )
        log.info("wrote %d rows to %s", result.row_count, result.path)
        return result

    def write_partitions(
        self, name: str, df: DataFrame, column: str, values: Iterable[int | None]
    ) -> None:
        """Overwrite only the partitions in ``values`` with the matching rows of ``df``."""
        values = list(values)
        with self._staged(
            name, df.filter(null_safe_isin(column, values)), column, _PARTITIONS_READY
        ) as staging_dir:
            # A partition with no remaining rows is overwritten with an empty directory.
            for value in values:
                partition = f"{column}={_NULL_PARTITION if value is None else value}"
                self._files.make_folder(join_path(staging_dir, "data", partition))

    def swap_files(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        files_to_remove: Iterable[str] = (),
        receipt: str | None = None,
    ) -> None:
        """Append ``df`` as new files and remove ``files_to_remove`` from the table, leaving other files unchanged.

        File paths, including ``receipt``, are relative to the table. ``receipt`` is an empty idempotency marker
        committed with the data, in a directory that readers ignore; if it already exists, the write is skipped.
        """
        self.recover(name)
        if receipt and self._files.exists(join_path(self.path(name), receipt)):
            return
        with self._staged(name, df, partition_by, _FILES_READY) as staging_dir:
            for file in files_to_remove:
                self._files.touch(join_path(staging_dir, "retired", file))
            if receipt:
                self._files.touch(join_path(staging_dir, "data", receipt))

    def recover(self, name: str) -> None:
        """Finish publishing any interrupted commit. Call this before reading a table to update it."""
        for attempt_id in self._files.names_in(
            join_path(self.folder, "_staging", name)
        ):
            self._publish(name, attempt_id)

    @contextmanager
    def _staged(
        self, name: str, df: DataFrame, partition_by: str | None, commit_marker: str
    ) -> Iterator[str]:
        """Write ``df`` to a new staging directory, yield its path, then add ``commit_marker`` and publish."""
        self.recover(name)
        attempt_id = (
            f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex}"
        )
        staging_dir = join_path(self.folder, "_staging", name, attempt_id)
        try:
            with settings(df.sparkSession, WRITE_SETTINGS):
                df.write.parquet(
                    join_path(staging_dir, "data"), partitionBy=partition_by
                )
            yield staging_dir
        except Exception:
            self._files.remove(staging_dir)
            raise
        self._files.touch(join_path(staging_dir, commit_marker))
        self._publish(name, attempt_id)
        self._files.remove(staging_dir)
        if commit_marker == _TABLE_READY and partition_by is None:
            self._thin_out(name, join_path(self.folder, "_replaced", name, attempt_id))

    def _publish(self, name: str, attempt_id: str) -> None:
        """Move a committed attempt's remaining staged data into the table. This is idempotent."""
        staging_dir = join_path(self.folder, "_staging", name, attempt_id)
        data_dir = join_path(staging_dir, "data")
        entries = self._files.names_in(staging_dir)
        if _TABLE_READY in entries and "data" in entries:
            to_archive = to_publish = [()]
        elif _PARTITIONS_READY in entries:
            to_archive = to_publish = [
                (folder,) for folder in self._files.names_in(data_dir) if "=" in folder
            ]
        elif _FILES_READY in entries:
            to_archive = [
                (file,)
                for file in self._files.files_under(join_path(staging_dir, "retired"))
            ]
            to_publish = [
                (file,)
                for file in self._files.files_under(data_dir)
                if file != "_SUCCESS"
            ]
        else:
            return
        for path_parts in to_archive:
            current_path = join_path(self.path(name), *path_parts)
            if self._files.exists(current_path):
                self._files.move(
                    current_path,
                    join_path(self.folder, "_replaced", name, attempt_id, *path_parts),
                )
        for path_parts in to_publish:
            self._files.move(
                join_path(data_dir, *path_parts),
                join_path(self.path(name), *path_parts),
            )
        self.spark.catalog.refreshByPath(self.path(name))

    def _thin_out(self, name: str, archive_dir: str) -> None:
        """Track an archived version if it matches this instance's last write, then apply the retention limit."""
        last_written_files, versions = self._own_versions.get(name, (None, []))
        if last_written_files == self._files.files_under(archive_dir):
            versions.append(archive_dir)
        while len(versions) > int(
            self.spark.conf.get(KEEP_REPLACED_CONF, str(DEFAULT_KEEP_REPLACED))
        ):
            self._files.remove(versions.pop(0))
        self._own_versions[name] = self._files.files_under(self.path(name)), versions


def write_each(
    spark: SparkSession, writes: Mapping[str, Callable[[], WriteResult]]
) -> WriteReport:
    """Run table writes concurrently. A failed write is reported without stopping the others."""

    def try_write(name: str) -> WriteResult | Exception:
        try:
            return writes[name]()
        except Exception as error:
            log.error("table %s was not written: %s", name, error)
            return error

    results = run_concurrently(
        spark, {name: partial(try_write, name) for name in writes}
    )
    return WriteReport(
        written={
            name: result
            for name, result in results.items()
            if isinstance(result, WriteResult)
        },
        failed={
            name: result
            for name, result in results.items()
            if isinstance(result, Exception)
        },
    )


def null_safe_isin(column: str, values: Iterable[int | None]) -> Column:
    """Build an ``isin`` predicate in which ``None`` matches null. Supports partition pruning."""
    values = list(values)
    in_values = F.col(column).isin([value for value in values if value is not None])
    return in_values | F.isnull(column) if None in values else in_values
