"""Convert texts to sets of hashed word shingles, and define a global ordering that puts rare shingles first."""

from __future__ import annotations

from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame

from creaseline.llm.tasks import (
    Batches,
    iter_uint64_chunks,
    from_binary,
    map_batches,
    hash_columns,
    slice_text_batches,
)

_CELL_BITS = 22
_STRIPES = 256
_STRIPE_SCHEMA = "stripe bigint, counts binary"
_SHORT_WORD_STEPS = 4


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles, lowercasing ASCII letters.

    Words are split on ASCII whitespace. A text with fewer than ``width`` words yields one shingle, or none if it
    has no words.
    """
    word_hashes, offsets = _hash_words(texts)
    padded = np.concatenate([word_hashes, np.zeros(width, np.uint64)])
    shingle_hashes = hash_columns(
        padded[i : i + len(word_hashes)] for i in range(width)
    )
    shingle_sets = []
    for start, stop in pairwise(offsets.tolist()):
        if stop - start >= width:
            doc_shingles = np.sort(shingle_hashes[start : stop - width + 1])
            duplicate_indices = np.flatnonzero(doc_shingles[1:] == doc_shingles[:-1])
            shingle_sets.append(
                np.delete(doc_shingles, duplicate_indices)
                if len(duplicate_indices)
                else doc_shingles
            )
        else:
            shingle_sets.append(
                hash_columns(word_hashes[start:stop, None])
                if stop > start
                else word_hashes[:0]
            )
    return shingle_sets


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, text_offsets = from_binary(pc.ascii_lower(texts))
    is_word_byte = (data != 32) & ((data < 9) | (data > 13))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts

    hashes = lengths.astype(np.uint64)
    for word_indices, chunks in iter_uint64_chunks(
        data, starts, lengths, _SHORT_WORD_STEPS
    ):
        hashes[word_indices] = hash_columns([hashes[word_indices], chunks])
    for i in np.flatnonzero(lengths > 8 * _SHORT_WORD_STEPS):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hash_columns([hashes]), np.searchsorted(starts, text_offsets)


class FrequencySketch:
    """Sketch that gives an upper bound on the document frequency of any shingle.

    Shingles from all documents are counted in a fixed-size table (at most 32 MB), so it is safe to broadcast. Hash
    collisions make the frequency ordering less accurate, but the ordering does not affect join results.
    """

    def __init__(self, counts: np.ndarray):
        self._counts = counts.astype(np.min_scalar_type(counts.max()))
        # A shingle whose bound exceeds this may be frequent. Any other shingle has at most a millionth of the postings.
        self.rare_bound = int(2 * counts.mean()) + 64

    @classmethod
    def of(cls, documents: DataFrame, width: int) -> FrequencySketch:
        """Build a sketch by counting shingles per partition, then summing the partial counts by stripe."""

        def count_shingles(batches: Batches) -> Batches:
            counts = np.zeros(2**_CELL_BITS, np.int64)
            for batch in slice_text_batches(batches):
                np.add.at(
                    counts,
                    _cell_indices(
                        np.concatenate(compute_shingle_sets(batch["text"], width))
                    ),
                    1,
                )
            if counts.any():
                stripes = list(map(_compress_counts, np.split(counts, _STRIPES)))
                yield pa.record_batch(
                    {"stripe": np.arange(_STRIPES), "counts": stripes}
                )

        def merge_counts(batches: Batches) -> Batches:
            rows = (row for batch in batches for row in batch.to_pylist())
            for stripe, partials in groupby(rows, itemgetter("stripe")):
                totals = sum(
                    _decompress_counts(partial["counts"]) for partial in partials
                )
                yield pa.record_batch(
                    {"stripe": [stripe], "counts": [_compress_counts(totals)]}
                )

        partial_df = (
            map_batches(documents, count_shingles, _STRIPE_SCHEMA)
            .repartition("stripe")
            .sortWithinPartitions("stripe")
        )
        counts = np.zeros((_STRIPES, 2**_CELL_BITS // _STRIPES), np.int64)
        for stripe, compressed in map_batches(
            partial_df, merge_counts, _STRIPE_SCHEMA
        ).collect():
            counts[stripe] = _decompress_counts(compressed)
        return cls(counts.ravel())

    def rarest_first(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Reorder a hash-sorted shingle set by frequency bound, then hash, and return it with the bounds."""
        bounds = self._counts[_cell_indices(shingles)]
        order = np.argsort(bounds, kind="stable")
        return shingles[order], bounds[order]


def _cell_indices(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - _CELL_BITS)).view(np.int64)


def _compress_counts(counts: np.ndarray) -> bytes:
    return zstandard.compress(
        counts.astype(np.min_scalar_type(counts.max())).tobytes(), 1
    )


def _decompress_counts(compressed: bytes) -> np.ndarray:
    raw = zstandard.decompress(compressed)
    return np.frombuffer(raw, f"u{len(raw) * _STRIPES >> _CELL_BITS}").astype(np.int64)
