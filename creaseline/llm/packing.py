"""Hierarchical multi-length packing of documents into training sequences.

Short documents are cheaper to train on in short context windows, so there are several *tiers* of window sizes. Each
document is assigned to the shortest tier it fits in. Starting with the longest tier, documents are bin-packed using
best-fit decreasing, and gaps are filled from the shorter tiers. Each tier's sequences are then grouped into training
*steps* that balance attention cost across devices.

Documents are hash-partitioned into pools, which mixes sources, and each pool is packed independently. This needs one
shuffle, bounds per-task memory, and makes the result independent of the input partitioning.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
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
from creaseline.llm.tokens import library_encoder

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "window bigint, step_id bigint, device bigint, ids binary"
)

# A pool of unusually long documents is packed in multiple buffers of roughly this many tokens.
_TOKENS_PER_BUFFER = 2**23
_IDS_PER_POOL = 2**32


class Piece(NamedTuple):
    """A span of ``length`` tokens at offset ``start`` in a buffer's ``row``-th document. Pieces sort by length."""

    length: int
    row: int
    start: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return Piece(length, self.row, self.start), Piece(
            self.length - length, self.row, self.start + length
        )


def pack(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    windows: Sequence[int] = (128, 512, 2048),
    devices: int = 8,
    documents_per_pool: int = 2048,
) -> DataFrame:
    """Pack documents into sequences, returning one row per piece with its position and ``ids`` (little-endian 32-bit).

    Each ``text`` is encoded with the ``tokenizer`` definition and terminated with the EOS token ``end_id``. Every
    token belongs to exactly one piece, and every sequence except the last in a buffer fills its ``window`` exactly.
    In each step, each of the ``devices`` receives sequences from one tier totalling the longest window size. Only a
    tier's last step in a buffer may be incomplete.

    Null or empty text encodes to just the EOS token. Text exceeding the longest window is split into full windows
    and a remainder. Every row is packed, even with a null or duplicate ``doc_id``. Length ties are broken by
    ``doc_id`` and text. Extra columns are ignored, and empty input yields no rows.
    """
    windows = sorted(set(windows))
    if not windows or min(windows[0], devices, documents_per_pool) < 1:
        raise ValueError("windows, devices and documents_per_pool must be positive")
    num_pools = max(1, math.ceil(documents.count() / documents_per_pool))
    num_partitions = min(
        num_pools, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = (
        select_id_and_text(documents)
        .withColumn(
            "pool", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_pools)).cast("int")
        )
        .repartitionById(num_partitions, "pool")
        .sortWithinPartitions("pool", "doc_id", "text")
    )

    def pack_pools(batches: Batches) -> Batches:
        for pool, rows in groupby(
            _encode_documents(batches, tokenizer, end_id), itemgetter(0)
        ):
            next_sequence_id = next_step_id = pool * _IDS_PER_POOL
            for doc_ids, token_ids in _buffer_documents(rows):
                pieces = _pack_buffer(
                    doc_ids, token_ids, windows, devices, next_sequence_id, next_step_id
                )
                next_sequence_id, next_step_id = (
                    pieces[name][-1].as_py() + 1 for name in ("sequence_id", "step_id")
                )
                yield pieces

    return map_batches(partitioned, pack_pools, PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate :func:`pack` output to one row per sequence, with unpadded ``ids`` and attention-mask ``lengths``."""
    sequences = pieces.groupBy("sequence_id", "window", "step_id", "device").agg(
        F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
            "pieces"
        )
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return sequences.withColumns(
        {"lengths": F.col("pieces.length"), "ids": token_ids}
    ).drop("pieces")


def _encode_documents(
    batches: Batches, tokenizer: str, end_id: int
) -> Iterator[tuple[int, int | None, np.ndarray]]:
    encode = library_encoder(tokenizer)
    for batch in slice_text_batches(batches):
        token_ids, offsets = encode(batch["text"], end_id)
        documents = np.split(token_ids, offsets[1:-1])
        yield from zip(
            batch["pool"].to_pylist(),
            batch["doc_id"].to_pylist(),
            documents,
            strict=True,
        )


def _buffer_documents(
    rows: Iterator[tuple[int, int | None, np.ndarray]],
) -> Iterator[tuple[list, list[np.ndarray]]]:
    doc_ids, documents, num_tokens = [], [], 0
    for _, doc_id, token_ids in rows:
        if num_tokens >= _TOKENS_PER_BUFFER:
            yield doc_ids, documents
            doc_ids, documents, num_tokens = [], [], 0
        doc_ids.append(doc_id)
        documents.append(token_ids)
        num_tokens += len(token_ids)
    yield doc_ids, documents


def _pack_buffer(
    doc_ids: list,
    token_ids: list[np.ndarray],
    windows: list[int],
    devices: int,
    sequence_id: int,
    step_id: int,
) -> pa.RecordBatch:
    """Pack one buffer into a batch of pieces, numbering sequences from ``sequence_id`` and steps from ``step_id``."""
    records, token_slices = [], []
    for window, sequences in plan_sequences(
        [len(document) for document in token_ids], windows
    ).items():
        for step in balance_across_devices(sequences, devices, windows[-1] // window):
            for device, sequence in step:
                offset = 0
                for length, row, start in sequence:
                    records.append(
                        (
                            row,
                            start,
                            length,
                            len(token_ids[row]),
                            sequence_id,
                            offset,
                            window,
                            step_id,
                            device,
                        )
                    )
                    token_slices.append(token_ids[row][start : start + length])
                    offset += length
                sequence_id += 1
            step_id += 1
    row_indices, *columns = np.array(records, np.int64).T
    token_bytes = to_binary(
        np.concatenate(token_slices), lengths_to_offsets(columns[1])
    )
    names = [field.split()[0] for field in PIECES_SCHEMA.split(", ")]
    return pa.record_batch(
        [pa.array(doc_ids, pa.int64()).take(row_indices), *columns, token_bytes], names
    )


def plan_sequences(
    lengths: Sequence[int], windows: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Return the packed sequences per window size for the given document lengths. ``windows`` must be ascending."""
    max_window = windows[-1]
    pending = sorted(
        Piece(min(max_window, length - start), row, start)
        for row, length in enumerate(lengths)
        for start in range(0, length, max_window)
    )
    tiers = {}
    for shorter_window, window in reversed(
        list(zip([0, *windows], windows, strict=False))
    ):
        boundary = bisect_right(pending, shorter_window, key=attrgetter("length"))
        pending, tier_pieces = pending[:boundary], pending[boundary:]
        tiers[window] = _fill_gaps(_pack_best_fit(tier_pieces, window), window, pending)
    return tiers


def _pack_best_fit(pieces: list[Piece], window: int) -> list[list[Piece]]:
    """Pack using best-fit decreasing: add each piece, longest first, to the fullest sequence with room for it."""
    sequences: list[list[Piece]] = []
    gaps: list[tuple[int, int]] = []
    for piece in reversed(pieces):
        gap_index = bisect_left(gaps, (piece.length, 0))
        gap, sequence_index = (
            gaps.pop(gap_index) if gap_index < len(gaps) else (window, len(sequences))
        )
        if sequence_index == len(sequences):
            sequences.append([])
        sequences[sequence_index].append(piece)
        insort(gaps, (gap - piece.length, sequence_index))
    return sequences


def _fill_gaps(
    sequences: list[list[Piece]], window: int, pending: list[Piece]
) -> list[list[Piece]]:
    """Fill gaps in ``sequences`` from ``pending``, a sorted list of shorter-tier pieces that is consumed in place.

    Each gap is filled with the longest whole pieces that fit before any piece is split. Once ``pending`` is empty,
    the pieces of the least-filled sequence are redistributed to the others.
    """
    unfilled = sorted(sequences, key=_count_tokens)
    filled = []
    unpacked = []
    while unfilled or unpacked:
        sequence = unfilled.pop() if unfilled else []
        while (gap := window - _count_tokens(sequence)) and (
            pending or unpacked or unfilled
        ):
            if not pending and not unpacked:
                unpacked = sorted(unfilled.pop(0))
            source = pending or unpacked
            piece = source.pop(
                max(bisect_right(source, gap, key=attrgetter("length")) - 1, 0)
            )
            if piece.length > gap:
                piece, remainder = piece.cut(gap)
                insort(source, remainder)
            sequence.append(piece)
        filled.append(sequence)
    return filled


def balance_across_devices(
    sequences: list[list[Piece]], devices: int, per_device: int
) -> Iterator[list[tuple[int, list[Piece]]]]:
    """Yield steps of (device, sequence) pairs, grouping sequences of similar cost and assigning them in snake order."""
    by_cost = sorted(sequences, key=attention_cost, reverse=True)
    device_order = [*range(devices), *reversed(range(devices))] * per_device
    for start, stop in runs(np.arange(len(by_cost)) // (devices * per_device)):
        yield list(zip(device_order, by_cost[start:stop], strict=False))


def attention_cost(sequence: list[Piece]) -> int:
    """Return the sum of squared piece lengths, since attention does not cross piece boundaries."""
    return sum(piece.length**2 for piece in sequence)


def _count_tokens(sequence: list[Piece]) -> int:
    return sum(piece.length for piece in sequence)
