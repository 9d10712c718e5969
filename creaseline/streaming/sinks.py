"""Idempotent streaming sinks: a micro-batch replayed after a restart overwrites its earlier output."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from creaseline.session import settings
from creaseline.sources.filesystem import FileSystem, join_path
from creaseline.sources.store import WRITE_SETTINGS, Store

BATCHES_PER_FOLD = 100


def get_checkpoint_location(store: Store, name: str) -> str:
    """Return a stream's checkpoint directory, located alongside its output."""
    return join_path(store.folder, "_progress", name)


def start(
    writer: DataStreamWriter, store: Store, checkpoint_location: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query, or resume it from ``checkpoint_location``.

    ``every`` is the trigger interval, such as ``"30 seconds"``. Without it, the query processes all
    available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with settings(store.spark, WRITE_SETTINGS):
        return (
            writer.option("checkpointLocation", checkpoint_location)
            .trigger(**trigger)
            .start()
        )


@dataclass(frozen=True)
class BatchTable:
    """A stored table with one partition per micro-batch."""

    name: str
    schema: str

    def append(self, store: Store, batch_df: DataFrame, batch_id: int) -> None:
        store.write_partitions(
            self.name,
            batch_df.withColumn("batch_id", F.lit(batch_id)),
            "batch_id",
            [batch_id],
        )

    def read(self, store: Store) -> DataFrame:
        return store.read(self.name, f"{self.schema}, batch_id bigint")

    def batch_ids(self, store: Store) -> set[int]:
        """Return the ids of all appended batches, including empty ones, without reading data files."""
        entries = FileSystem(store.spark, store.folder).names_in(store.path(self.name))
        return {
            int(entry.removeprefix("batch_id="))
            for entry in entries
            if entry.startswith("batch_id=")
        }

    def before(self, store: Store, batch_id: int) -> DataFrame:
        """Return rows from batches before ``batch_id``, so a replayed batch never reads its own output."""
        return self.read(store).filter(F.col("batch_id") < batch_id)


@dataclass(frozen=True)
class IncrementalAggregate(BatchTable):
    """An aggregate for which each batch writes only its changes. ``combine`` merges them into one row per key.

    Earlier batches are periodically compacted into one, so reads stay cheap however long the stream runs.
    """

    combine: Callable[[DataFrame], DataFrame]

    def append(self, store: Store, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % BATCHES_PER_FOLD == 0:
            compacted_df = self.combine(self.before(store, batch_id))
            store.write(
                self.name,
                compacted_df.withColumn("batch_id", F.lit(batch_id - 1)),
                "batch_id",
            )
        super().append(store, batch_df, batch_id)

    def start(
        self,
        stream: DataFrame,
        store: Store,
        every: str | None,
        write_batch: Callable[[DataFrame, int], None] | None = None,
    ) -> StreamingQuery:
        """Start appending the stream's updated rows, or use ``write_batch`` to compute and append the changes."""
        store.create(self.name)
        writer = stream.writeStream.outputMode("update").foreachBatch(
            write_batch or partial(self.append, store)
        )
        return start(writer, store, get_checkpoint_location(store, self.name), every)

    def current(self, store: Store) -> DataFrame:
        """Return the totals for each key as of the last stored batch."""
        return self.combine(self.read(store)).drop("batch_id")
