"""Byte-pair encoding and decoding as streaming transducers.

BPE is defined on whole words, but future input can only affect tokens within a bounded distance: the *lookahead*
of the merge list (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder buffers about
twice that many symbols and emits the tokens that can no longer change, so memory use is independent of word
length. The decoder only buffers an incomplete UTF-8 sequence.

Normalization and pre-tokenization are delegated to the ``tokenizers`` library so that they use its Unicode tables.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from creaseline.llm.tables import select_id_and_text
from creaseline.llm.tasks import (
    Batches,
    from_binary,
    map_batches,
    lengths_to_offsets,
    alias_passthrough_columns,
    runs,
    slice_text_batches,
    to_lists,
)
from creaseline.llm.tokens import ID, BatchEncoder, supports_wordwise_encoding

_IDS_PER_FEED = 2**14
_IDS_PER_BATCH = 2**19


def encode(documents: DataFrame, tokenizer: str, and_decode: bool = False) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full ``text``, matching the ``tokenizers`` library's output.

    No special tokens are added, but those appearing literally in the text get their ids. ``and_decode`` applies
    :func:`decode` in the same task. Null or empty text yields no ids. Returns one row per input row, including
    duplicates, without a shuffle. Other columns are ignored.
    """

    def encode_partition(batches: Batches) -> Batches:
        encoded = _encode_batches(batches, tokenizer)
        return _decode_batches(encoded, tokenizer) if and_decode else encoded

    return map_batches(
        select_id_and_text(documents),
        encode_partition,
        "doc_id bigint, ids array<int>" + ", decoded string" * and_decode,
    )


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add or replace ``decoded`` with the text of ``ids``, matching the library's output with special tokens kept.

    Null and unknown ids are skipped, a null list is treated as empty, and invalid UTF-8 bytes become U+FFFD.
    """
    encoded = encoded.drop("decoded")
    aliased = alias_passthrough_columns(encoded, "ids")
    schema = f"{aliased.schema.toNullable().toDDL()}, decoded string"
    return map_batches(
        aliased, lambda batches: _decode_batches(batches, tokenizer), schema
    ).toDF(*encoded.columns, "decoded")


def _encode_batches(batches: Batches, tokenizer: str) -> Batches:
    encoder = _get_batch_encoder(tokenizer)
    for batch in slice_text_batches(batches):
        ids, offsets = encoder(batch["text"])
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": to_lists(ids.view(np.int32), offsets)}
        )


def _decode_batches(batches: Batches, tokenizer: str) -> Batches:
    decoder = _get_decoder(tokenizer)
    for batch in batches:
        lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        for start, end in runs(lengths_to_offsets(lengths)[:-1] // _IDS_PER_BATCH):
            chunk = batch.slice(start, end - start)
            ids = np.split(
                chunk["ids"].flatten().fill_null(-1).to_numpy(),
                lengths_to_offsets(lengths[start:end])[1:-1],
            )
            yield chunk.append_column(
                "decoded",
                pa.array([decoder.decode(row_ids) for row_ids in ids], pa.string()),
            )


def compute_lookahead(merges: Sequence[Sequence[str]]) -> int:
    """Return the number of trailing symbols whose tokenization may still change with more input.

    Merges apply in order. A change to token ``right`` propagates to the preceding token ``left`` only through the
    merge (left, right), and from there only through later merges. ``lookaheads`` tracks how far from the end each
    token can start and still change. This requires that no merge produces an operand of an earlier merge.
    """
    lookaheads: dict[str, int] = {}
    operands: set[str] = set()
    for left, right in merges:
        operands.update((left, right))
        if left + right in operands:
            raise ValueError(
                f"{left + right!r} is merged further before it is made, so no lookahead is sufficient"
            )
        lookaheads[left] = max(
            lookaheads.get(left, 0), lookaheads.get(right, 0) + len(left)
        )
        lookaheads[left + right] = max(
            lookaheads.get(left + right, 0), lookaheads[left]
        )
    return max(lookaheads.values(), default=0)


class MergeTransducer:
    """Applies BPE merges to one word's symbol stream, buffering at most ``window`` symbols."""

    def __init__(self, merges: Sequence[Sequence[str]], suffix: str = ""):
        self._ranks = {(left, right): rank for rank, (left, right) in enumerate(merges)}
        self._made = [left + right for left, right in merges]
        self.lookahead = compute_lookahead(merges) + len(suffix)
        self.window = 2 * self.lookahead + max(map(len, self._made), default=1)

    def __call__(self, symbols: Iterable[str]) -> Iterator[str]:
        symbols = iter(symbols)
        buffer = list(islice(symbols, self.window))
        while len(buffer) == self.window:
            consumed = 0
            for token in self._merged(buffer.copy()):
                if consumed + len(token) > self.window - self.lookahead:
                    break
                consumed += len(token)
                yield token
            buffer = [*buffer[consumed:], *islice(symbols, consumed)]
        yield from self._merged(buffer)

    def _merged(self, tokens: list[str]) -> list[str]:
        """Merge tokens in place, lowest rank first, breaking ties from the left."""
        get_rank = self._ranks.get
        sentinel_rank = len(self._made)
        ranks = [get_rank(pair, sentinel_rank) for pair in pairwise(tokens)]
        while ranks and (rank := min(ranks)) < sentinel_rank:
            index = ranks.index(rank)
            del ranks[index], tokens[index]
            tokens[index] = token = self._made[rank]
            if index > 0:
                ranks[index - 1] = get_rank((tokens[index - 1], token), sentinel_rank)
            if index < len(ranks):
                ranks[index] = get_rank((token, tokens[index + 1]), sentinel_rank)
        return tokens


class StreamEncoder:
    """Encodes text as a stream of token ids, given a ``tokenizers`` config with a plain BPE model."""

    def __init__(self, tokenizer: str):
        config = json.loads(tokenizer)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        flags = [
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
            or any(flags)
        ):
            raise ValueError(
                "only plain BPE models with literal added tokens are supported"
            )
        hf_tokenizer = Tokenizer.from_str(tokenizer)
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer
        self._vocabulary = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.transducer = MergeTransducer(merges, self._suffix)

    def __call__(self, text: str) -> Iterator[int]:
        for segment in self._added_pattern.split(text):
            if segment in self._added:
                yield self._added[segment]
                continue
            normalized = (
                self._normalizer.normalize_str(segment) if self._normalizer else segment
            )
            words = (
                [word for word, _ in self._splitter.pre_tokenize_str(normalized)]
                if self._splitter
                else [normalized]
            )
            for word in filter(None, words):
                symbols = filter(
                    self._vocabulary.__contains__,
                    chain(word[:-1], [word[-1] + self._suffix]),
                )
                yield from map(self._vocabulary.get, self.transducer(symbols))

    def encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each."""
        ids, end_offsets = array("I"), []
        for text in texts:
            ids.extend(self(text))
            end_offsets.append(len(ids))
        return np.array(ids, ID), np.diff(end_offsets, prepend=0)


class StreamDecoder:
    """Decodes token ids incrementally. A character whose bytes span tokens is buffered until it is complete.

    A byte-level tokenizer decodes to the original bytes. If no decoder is configured, the token strings are
    joined with spaces, matching the ``tokenizers`` library.
    """

    def __init__(self, tokenizer: str):
        config = json.loads(tokenizer)
        decoder_type = (config["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"the {decoder_type} decoder is not supported")
        tokens = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        tokens.update(
            {token["id"]: token["content"] for token in config["added_tokens"]}
        )
        self._separator = b"" if decoder_type else b" "
        to_bytes = _token_to_bytes if decoder_type else str.encode
        token_bytes = [
            self._separator + to_bytes(tokens[n]) if n in tokens else b""
            for n in range(max(tokens) + 1)
        ]
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._pending, self._started = b"", False

    def feed(self, ids: np.ndarray) -> str:
        """Decode the next chunk of ids and return the characters it completes."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._spellings))]
        data = from_binary(self._spellings.take(valid_ids))[0].tobytes()
        if data and not self._started:
            data, self._started = data.removeprefix(self._separator), True
        data = self._pending + data
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self._pending = data[consumed:]
        return text

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next text."""
        remaining, self._pending, self._started = self._pending, b"", False
        return remaining.decode(errors="replace")

    def decode(self, ids: np.ndarray) -> str:
        """Decode a complete sequence of token ids."""
        self.finish()
        chunks = [
            self.feed(ids[start : start + _IDS_PER_FEED])
            for start in range(0, len(ids), _IDS_PER_FEED)
        ]
        return "".join(chunks) + self.finish()


@lru_cache(maxsize=1)
def _byte_alphabet() -> dict[str, int]:
    """Map byte-level characters to bytes. Visible Latin-1 bytes represent themselves; the rest start at U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    visible = {chr(byte): byte for byte in range(256) if byte not in remapped_bytes}
    return visible | {
        chr(256 + index): byte for index, byte in enumerate(remapped_bytes)
    }


def _token_to_bytes(token: str) -> bytes:
    byte_values = list(map(_byte_alphabet().get, token))
    return token.encode() if None in byte_values else bytes(byte_values)


@lru_cache(maxsize=1)
def _get_batch_encoder(tokenizer: str) -> BatchEncoder:
    return BatchEncoder(
        StreamEncoder(tokenizer).encode_each,
        supports_wordwise_encoding(json.loads(tokenizer)),
    )


@lru_cache(maxsize=1)
def _get_decoder(tokenizer: str) -> StreamDecoder:
    return StreamDecoder(tokenizer)
