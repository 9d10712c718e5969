"""Store token ids in compressed binary files that support random access.

Ids are split into fixed-size *chunks*. Each chunk is transposed into planes, which hold one byte or one bit of
every id, and each plane is compressed separately with Zstandard: the high-order planes are nearly constant and
compress very well. A dataset is a folder of *shards*, in ascending ``doc_id`` order, and a Parquet ``manifest``
with one row per shard. The manifest is written last, so its presence marks the dataset as complete.

Shard layout (little-endian throughout)::

    planes of chunk 0, planes of chunk 1, ...
    chunk index       per chunk: byte offset, CRC-32 of its ids, size of each plane
    document index    per document: doc_id, doc_id validity flag, token count
    trailer           token count, document count, ids per chunk, bits per plane, magic bytes
"""

from __future__ import annotations

import math
import re
import struct
import zlib
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creaseline.llm.tables import select_id_and_text
from creaseline.llm.tasks import (
    Batches,
    map_batches,
    lengths_to_offsets,
    runs,
    slice_text_batches,
    to_binary,
)
from creaseline.llm.tokens import ID, library_encoder
from creaseline.sources.filesystem import FileSystem, join_path

MAGIC = b"IDPLANE1"
MANIFEST_SCHEMA = "shard int, file string, n_documents bigint, n_tokens bigint, n_bytes bigint, start bigint"

_TRAILER = struct.Struct("<QQII8s")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_IDS_PER_READ = 2**20


def _chunk_entry_dtype(plane_bits: int) -> np.dtype:
    return np.dtype(
        [("offset", "<u8"), ("crc32", "<u4"), ("sizes", "<u4", (32 // plane_bits,))]
    )


def to_planes(ids: np.ndarray, plane_bits: int) -> list[np.ndarray]:
    """Split ids into 4 byte planes or 32 bit planes, least significant first."""
    byte_planes = np.ascontiguousarray(ids.view(np.uint8).reshape(-1, ID.itemsize).T)
    if plane_bits == 8:
        return list(byte_planes)
    return [
        np.packbits(plane & (1 << bit), bitorder="little")
        for plane in byte_planes
        for bit in range(8)
    ]


def from_planes(planes: list[np.ndarray], plane_bits: int, count: int) -> np.ndarray:
    """Reconstruct ``count`` ids from their planes. Inverse of :func:`to_planes`."""
    ids = np.zeros(count, ID)
    for plane_index, plane in enumerate(planes):
        if plane.any():
            values = (
                plane
                if plane_bits == 8
                else np.unpackbits(plane, count=count, bitorder="little")
            )
            ids |= values.astype(ID) << (plane_index * plane_bits)
    return ids


class ShardWriter:
    """Writes one shard to a stream, buffering less than one chunk of ids between calls."""

    def __init__(self, stream: pa.NativeFile, chunk_ids: int, plane_bits: int):
        self._stream = stream
        self._chunk_ids = chunk_ids
        self._plane_bits = plane_bits
        self._compressor = zstandard.ZstdCompressor(level=1)
        self._pending = np.empty(0, ID)
        self._chunks: list[tuple[int, int, list[int]]] = []
        self._documents: list[bytes] = []
        self.n_tokens = self.n_documents = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        columns = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_valid().to_numpy(zero_copy_only=False),
            np.diff(offsets),
        ]
        self._documents.append(
            np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE).tobytes()
        )
        self.n_documents += len(doc_ids)
        self.n_tokens += len(ids)
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        if len(self._pending):
            self._write_chunk()
        self._stream.write(
            np.array(self._chunks, _chunk_entry_dtype(self._plane_bits)).tobytes()
        )
        self._stream.writelines(self._documents)
        self._stream.write(
            _TRAILER.pack(
                self.n_tokens,
                self.n_documents,
                self._chunk_ids,
                self._plane_bits,
                MAGIC,
            )
        )

    def _write_chunk(self) -> None:
        ids, self._pending = (
            self._pending[: self._chunk_ids],
            self._pending[self._chunk_ids :],
        )
        planes = [
            self._compressor.compress(plane)
            for plane in to_planes(ids, self._plane_bits)
        ]
        self._chunks.append(
            (self._stream.tell(), zlib.crc32(ids), [len(plane) for plane in planes])
        )
        self._stream.writelines(planes)


class ShardReader:
    """Reads any range of ids from a shard, decompressing only the chunks that overlap it.

    Training code needs only this class to read a shard.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = file.size() - _TRAILER.size
        if (
            trailer_offset < 0
            or file.read_at(len(MAGIC), file.size() - len(MAGIC)) != MAGIC
        ):
            raise ValueError("not a complete token shard")
        trailer = _TRAILER.unpack(file.read_at(_TRAILER.size, trailer_offset))
        self.n_tokens, n_documents, self._chunk_ids, self._plane_bits, _ = trailer
        self.documents = self._table(_DOCUMENT_DTYPE, n_documents, trailer_offset)
        n_chunks = math.ceil(self.n_tokens / self._chunk_ids)
        self._chunks = self._table(
            _chunk_entry_dtype(self._plane_bits),
            n_chunks,
            trailer_offset - self.documents.nbytes,
        )
        self._decompressor = zstandard.ZstdDecompressor()

    def ids(self, start: int, stop: int) -> np.ndarray:
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(f"the shard has {self.n_tokens} ids")
        first_chunk, offset = divmod(start, self._chunk_ids)
        chunks = [
            self._chunk(index)
            for index in range(first_chunk, math.ceil(stop / self._chunk_ids))
        ]
        return np.concatenate([np.empty(0, ID), *chunks])[
            offset : offset + stop - start
        ]

    def _table(self, dtype: np.dtype, n_rows: int, end_offset: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(
                n_rows * dtype.itemsize, end_offset - n_rows * dtype.itemsize
            ),
            dtype,
        )

    def _chunk(self, index: int) -> np.ndarray:
        entry = self._chunks[index]
        offsets = lengths_to_offsets(entry["sizes"])
        frames = np.split(
            np.frombuffer(self._file.read_at(offsets[-1], entry["offset"]), np.uint8),
            offsets[1:-1],
        )
        planes = [
            np.frombuffer(self._decompressor.decompress(frame), np.uint8)
            for frame in frames
        ]
        ids = from_planes(
            planes,
            self._plane_bits,
            min(self._chunk_ids, self.n_tokens - index * self._chunk_ids),
        )
        if zlib.crc32(ids) != entry["crc32"]:
            raise ValueError(f"chunk {index} is damaged")
        return ids


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    chunk_ids: int = 2**16,
    plane_bits: int = 8,
) -> DataFrame:
    """Write the token ids of each ``text``, followed by ``end_id``, to ``folder`` and return the manifest.

    ``folder`` must be new or empty, and accessible to all executors. Each task streams one ``doc_id`` range to a
    temporary file and renames it once the shard is complete. A retried task writes identical bytes, so the write
    tolerates executor loss.

    Null or empty text produces only the end id, and long text spans chunks. Every row is written: null ``doc_id``
    values sort first, and duplicates are ordered by text. Other columns are ignored, and empty input produces an
    empty manifest.
    """
    if plane_bits not in (1, 8) or chunk_ids < 1:
        raise ValueError("plane_bits must be 1 or 8, and chunk_ids positive")
    spark = documents.sparkSession
    driver_fs = FileSystem(spark, folder)
    if driver_fs.names_in(folder):
        raise FileExistsError(f"{folder} is not empty")
    driver_fs.make_folder(folder)
    folder_uri = _resolve_folder_uri(folder)

    def write_shard(batches: Batches) -> Batches:
        slices = slice_text_batches(batches)
        first_batch = next(slices, None)
        if first_batch is None:
            return
        task = TaskContext.get()
        encode = library_encoder(tokenizer)
        arrow_fs, root = fs.FileSystem.from_uri(folder_uri)
        file_name = f"shard-{task.partitionId():06d}.planes"
        temp_path = f"{root}/.{file_name}.{task.taskAttemptId()}"
        with arrow_fs.open_output_stream(temp_path, compression=None) as stream:
            writer = ShardWriter(stream, chunk_ids, plane_bits)
            for batch in chain([first_batch], slices):
                writer.add(batch["doc_id"], *encode(batch["text"], end_id))
            writer.finish()
            stats = {
                "n_documents": [writer.n_documents],
                "n_tokens": [writer.n_tokens],
                "n_bytes": [stream.tell()],
            }
        arrow_fs.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch(
            {
                "shard": pa.array([task.partitionId()], pa.int32()),
                "file": [file_name],
                **stats,
            }
        )

    sorted_df = (
        select_id_and_text(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    shards = map_batches(
        sorted_df, write_shard, MANIFEST_SCHEMA.removesuffix(", start bigint")
    )
    # The unpartitioned window is safe because it has only one row per write task.
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.withColumn("start", start).write.parquet(join_path(folder, "manifest"))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, which has one row per shard. ``start`` is the total token count of the preceding shards."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(join_path(folder, "manifest"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids`` (little-endian 32-bit)."""
    folder_uri = _resolve_folder_uri(folder)

    def read_shards(batches: Batches) -> Batches:
        arrow_fs, root = fs.FileSystem.from_uri(folder_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with arrow_fs.open_input_file(f"{root}/{entry['file']}") as file:
                reader = ShardReader(file)
                offsets = lengths_to_offsets(reader.documents["n_tokens"])
                for start, stop in runs(offsets[:-1] // _IDS_PER_READ):
                    rows, row_offsets = (
                        reader.documents[start:stop],
                        offsets[start : stop + 1],
                    )
                    columns = {
                        "doc_id": pa.array(rows["doc_id"].copy(), mask=~rows["has_id"]),
                        "start": entry["start"] + row_offsets[:-1],
                        "n_tokens": np.diff(row_offsets),
                        "ids": to_binary(
                            reader.ids(row_offsets[0], row_offsets[-1]),
                            row_offsets - row_offsets[0],
                        ),
                    }
                    yield pa.record_batch(columns)

    manifest = read_manifest(spark, folder).select("shard", "file", "start")
    partitioned_manifest = manifest.repartitionById(max(manifest.count(), 1), "shard")
    return map_batches(
        partitioned_manifest,
        read_shards,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _resolve_folder_uri(folder: str) -> str:
    """Convert a Spark folder path to the equivalent Arrow filesystem URI."""
    if re.match(r"(?!file:)\w+://", folder):
        return re.sub(r"^s3[an]:", "s3:", folder)
    return Path(re.sub(r"^file:(//)?", "", folder)).absolute().as_uri()
