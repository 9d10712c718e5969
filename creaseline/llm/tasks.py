"""Helpers for running NumPy code inside Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use roughly 20 times as much memory as the input text.
TEXT_BYTES_PER_SLICE = 2 * 2**20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-tasks.zip"


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it was already shipped or was imported from an archive."""
    sc = spark.sparkContext
    archive = Path(SparkFiles.getRootDirectory(), "outgoing", _ARCHIVE_NAME)
    if archive.exists() or not _PACKAGE_DIR.is_dir():
        return
    archive.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in _PACKAGE_DIR.rglob("*.py"):
            zip_file.writestr(
                str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
            )
    sc.addPyFile(str(archive))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package available on the executors.

    Arrow batches are allocated off-heap, with a copy in each process. To bound memory use, set a small batch size
    limit if the session has none, and have each worker release unused memory before it waits for the next task.
    """
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, TEXT_BYTES_PER_SLICE)

    def run_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(run_and_release_memory, schema)


def alias_passthrough_columns(df: DataFrame, *input_cols: str) -> DataFrame:
    """Alias all columns except ``input_cols`` by position, because ``mapInArrow`` can't handle some column names."""
    return df.toDF(
        *(
            name if name in input_cols else f"_passed_{i}"
            for i, name in enumerate(df.columns)
        )
    )


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches into slices whose ``text`` totals at most ``TEXT_BYTES_PER_SLICE`` plus one document."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in runs((np.cumsum(sizes) - sizes) // TEXT_BYTES_PER_SLICE):
            yield batch.slice(start, stop - start)


def runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Return the (start, stop) indices of each run of consecutive equal values."""
    if len(values) == 0:
        return []
    boundaries = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return list(zip([0, *boundaries], [*boundaries, len(values)], strict=True))


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start, ..., start + length - 1`` of all spans."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a row-wise 64-bit hash of uint64 columns. The result depends on column order."""
    state = np.uint64(0)
    for column in columns:
        state = (state ^ column) * _GOLDEN_RATIO
        state ^= state >> 32
    return state


def iter_uint64_chunks(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, n_steps: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """At each step, yield the indices of spans with bytes left and their next eight bytes as zero-padded uint64s."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    for offset in range(0, 8 * n_steps, 8):
        indices = np.flatnonzero(lengths > offset)
        yield indices, windows[starts[indices] + offset] & _LOW_BYTES[
            np.minimum(lengths[indices] - offset, 8)
        ]


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of an Arrow list column, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from values and row offsets. Inverse of :func:`from_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary column whose rows are the bytes of ``values`` between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def from_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of an Arrow string or binary column, which must not contain nulls."""
    large_binary = column.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
