"""Batch tokenization with a per-word cache, so each distinct word is encoded only once.

For supported tokenizers, a token never spans a visible character and the whitespace after it, or a letter and the
punctuation after it. Text can therefore be split into *words* at those boundaries, and its token ids are the
concatenation of each word's ids. Words repeat so often in a corpus that caching their ids saves most of the work.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from creaseline.llm.tasks import (
    iter_uint64_chunks,
    from_binary,
    hash_columns,
    lengths_to_offsets,
    expand_spans,
    to_binary,
)

ID = np.dtype("<u4")

# Maps a list of words to (concatenated token ids, token count per word).
WordEncoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]

_PUNCTUATION = ".,;:!?"
_WORDS_PER_CALL = 256
_WORDS_PER_PROBE = 2**18
_KEY_WORDS = 3
_KEY_BYTES = 8 * _KEY_WORDS - 1
_PROBES = 4
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_WIDE_SPACE_ENDS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(128, 0x3001)
    if chr(code).isspace()
]


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``folder`` (default ``$TOKENIZER_DIR``). Executors don't need the file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def supports_wordwise_encoding(definition: dict) -> bool:
    """Return whether every tokenizer step is known to produce the same ids when text is encoded word by word."""
    normalizer = definition["normalizer"]
    pre_tokenizer = definition["pre_tokenizer"]
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    pre_tokenizers = (
        pre_tokenizer.get("pretokenizers", [pre_tokenizer]) if pre_tokenizer else []
    )
    byte_steps = [
        step
        for step in pre_tokenizers
        if step["type"] == "ByteLevel" and not step["add_prefix_space"]
    ]
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and len(byte_steps) == 1
        and pre_tokenizers
        == (
            byte_steps
            if byte_steps[0].get("use_regex", True)
            else [_WORDWISE_SPLIT, *byte_steps]
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or re.search(rf"[\s{_PUNCTUATION}]", token["content"])
            for token in definition["added_tokens"]
        )
    )


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find word boundaries in UTF-8 bytes: between texts, before ASCII whitespace, and at punctuation following A-Z."""
    candidates = np.flatnonzero((data[1:] < 64) & (data[:-1] > 32)) + 1
    current = data[candidates]
    previous = data[candidates - 1]
    follows_letter = ((previous | 32) >= ord("a")) & ((previous | 32) <= ord("z"))
    is_whitespace = (current == 32) | ((current >= 9) & (current <= 13))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = is_whitespace | (
        follows_letter & np.isin(current, list(_PUNCTUATION.encode()))
    )
    after_multibyte = candidates[previous >= 128]
    trailing_bytes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(trailing_bytes, _WIDE_SPACE_ENDS)]] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _word_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build cache keys, one uint64 column per word: its first ``_KEY_BYTES`` bytes followed by a length byte."""
    lengths = np.diff(offsets)
    keys = np.zeros((_KEY_WORDS, len(lengths)), np.uint64)
    for key, (selector, chunk) in zip(
        keys, iter_uint64_chunks(data, offsets, lengths, _KEY_WORDS), strict=True
    ):
        key[selector] = chunk
    keys[-1] |= np.minimum(lengths, 255).astype(np.uint64) << 56
    return keys


class BatchEncoder:
    """Tokenizes batches of text, calling ``encode`` on uncached words, or on whole texts if ``by_word`` is false.

    Words are cached in a hash table of ``2 ** slot_bits`` rows (100 MB in total by default) with vectorized
    probing. Each row holds a word's key, then the offset and count of its ids in a shared pool. Words too long for a
    key are never cached, so a hit is always exact. The cache is cleared when the pool is full.
    """

    def __init__(self, encode: WordEncoder, by_word: bool, slot_bits: int = 21):
        self._encode = encode
        self._by_word = by_word
        self._slot_bits = slot_bits
        self._forget()

    def __call__(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of the non-null texts and their offsets, appending ``end_id`` to each if given."""
        data, text_offsets = from_binary(texts)
        word_offsets = (
            _word_offsets(data, text_offsets)
            if self._by_word
            else np.unique(text_offsets)
        )
        chunks = (
            word_offsets[i : i + _WORDS_PER_PROBE + 1]
            for i in range(0, len(word_offsets), _WORDS_PER_PROBE)
        )
        encoded = [
            self._ids(data[bounds[0] : bounds[-1]], bounds - bounds[0])
            for bounds in chunks
        ]
        ids, counts = map(np.concatenate, zip(*encoded, strict=True))
        offsets = lengths_to_offsets(counts)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _forget(self) -> None:
        self._table = np.zeros(
            (2**self._slot_bits + _PROBES, _KEY_WORDS + 1), np.uint64
        )
        self._pool, self._used = np.empty(4 * 2**self._slot_bits, ID), 0

    def _ids(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the words delimited by ``offsets``, and the token count per word."""
        if self._used == len(self._pool):
            self._forget()
        starts, counts = np.divmod(self._places(data, offsets).view(np.int64), 2**32)
        return self._pool[expand_spans(starts, counts)], counts

    def _places(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each word's packed (offset, count) span in the pool, encoding and appending any cache misses."""
        keys = _word_keys(data, offsets)
        slots = (hash_columns(keys) >> (64 - self._slot_bits)).view(np.int64)
        spans = np.zeros(len(slots), np.uint64)
        is_miss = np.ones(len(slots), bool)
        pending = np.arange(len(slots))
        for probe in range(_PROBES):
            slots[pending] += probe > 0
            rows = self._table.take(slots[pending], axis=0).T
            mismatch = np.logical_or.reduce(
                [
                    stored != key[pending]
                    for stored, key in zip(rows, keys, strict=False)
                ]
            )
            spans[pending], is_miss[pending] = rows[-1], mismatch
            pending = pending[mismatch & (rows[-2] != 0)]

        misses = np.flatnonzero(is_miss)
        if len(misses):
            words = to_binary(data, offsets).take(misses).dictionary_encode()
            ids, counts = self._encode(
                [word.decode(errors="replace") for word in np.asarray(words.dictionary)]
            )
            spans[misses] = (
                (self._used + lengths_to_offsets(counts)[:-1]) << 32 | counts
            )[words.indices.to_numpy()]
            self._used += len(ids)
            if self._used > len(self._pool):
                self._pool = np.resize(self._pool, self._used)
            self._pool[self._used - len(ids) : self._used] = ids
            cacheable = misses[np.diff(offsets)[misses] <= _KEY_BYTES]
            self._table[slots[cacheable]] = np.column_stack(
                [*keys[:, cacheable], spans[cacheable]]
            )
        return spans


@lru_cache(maxsize=1)
def library_encoder(tokenizer: str) -> BatchEncoder:
    """Return an encoder for a tokenizer definition, backed by the ``tokenizers`` library and cached per process."""
    hf_tokenizer = Tokenizer.from_str(tokenizer)
    hf_tokenizer.no_truncation()
    hf_tokenizer.no_padding()

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for batch in batched(words, _WORDS_PER_CALL):
            encoding = hf_tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID))
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return np.concatenate(ids), np.concatenate(counts)

    return BatchEncoder(encode, supports_wordwise_encoding(json.loads(tokenizer)))
