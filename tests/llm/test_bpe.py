"""Tests that the word cache and the streaming transducers match the ``tokenizers`` library."""

import hashlib
import itertools
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from creaseline.llm import bpe, queries
from creaseline.llm.tables import read_table
from creaseline.llm.tokens import (
    BatchEncoder,
    library_encoder,
    supports_wordwise_encoding,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_prose

FRAGMENTS = [
    *" \t\n\r\v.,!?;:'\"<|>-09aZé\u00a0\u2003\u0301\x1c\x85\x00ß日🙂",
    "'s",
    "'ll",
    "the",
    "  ",
    "<|endoftext|>",
]


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(count)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 40))) for _ in range(count)]


def encode_to_lists(encoder: BatchEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


def test_wordwise_encoding_matches_library_even_with_cache_overflow(tokenizer):
    reference = Tokenizer.from_str(tokenizer)
    small_cache_encoder = BatchEncoder(
        bpe.StreamEncoder(tokenizer).encode_each, by_word=True, slot_bits=8
    )
    assert supports_wordwise_encoding(json.loads(tokenizer))
    shared_prefix_texts = ["x" * 23 + "a", "x" * 23 + "b"]
    for texts in (
        list(EDGE_CASE_TEXTS[1:]),
        generate_random_texts(3000),
        generate_random_texts(3),
        generate_random_texts(3),
        [""],
        shared_prefix_texts,
    ):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode_to_lists(library_encoder(tokenizer), texts) == expected
        assert encode_to_lists(small_cache_encoder, texts) == expected


def test_encodes_text_larger_than_lookup_batch(byte_tokenizer):
    texts = ["first", generate_prose(50, 0) * 6000, "last"]
    reference = Tokenizer.from_str(byte_tokenizer)
    assert encode_to_lists(library_encoder(byte_tokenizer), texts) == [
        reference.encode(text).ids for text in texts
    ]


def test_unsupported_tokenizer_falls_back_to_full_text_encoding(byte_tokenizer):
    config = json.loads(byte_tokenizer)
    config["pre_tokenizer"]["add_prefix_space"] = True
    modified_tokenizer = json.dumps(config)
    texts = generate_random_texts(200)
    reference = Tokenizer.from_str(modified_tokenizer)
    assert encode_to_lists(library_encoder(modified_tokenizer), texts) == [
        reference.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(tokens[:6], k=2)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    word = "".join(rng.choices(tokens, k=400))
    expected = f" {'  '.join(word)} "
    for left, right in merges:
        expected = expected.replace(f" {left}  {right} ", f" {left}{right} ")
    assert list(bpe.MergeTransducer(merges)(word)) == expected.split()


def test_lookahead_follows_merge_chains_and_rejects_out_of_order_merges():
    assert bpe.compute_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3
    assert bpe.compute_lookahead([("a", "b"), ("b", "c"), ("c", "d")]) == 1
    with pytest.raises(ValueError, match="no lookahead"):
        bpe.compute_lookahead([("ab", "a"), ("a", "b")])


def test_transducer_buffers_at_most_one_window_of_unbounded_input(tokenizer):
    transducer = bpe.StreamEncoder(tokenizer).transducer
    read_counter = itertools.count(1)
    symbols = (
        symbol for symbol, _ in zip(itertools.cycle("thethingoftheother"), read_counter)
    )
    n_emitted = sum(map(len, itertools.islice(transducer(symbols), 5000)))
    assert next(read_counter) - 1 - n_emitted <= transducer.window


def test_incremental_decoding_matches_library(tokenizer):
    reference = Tokenizer.from_str(tokenizer)
    decoder = bpe.StreamDecoder(tokenizer)
    rng = random.Random(0)
    malformed_sequences = [
        [rng.choice([rng.randrange(256), rng.randrange(51_000)]) for _ in range(30)]
        for _ in range(200)
    ]
    for ids in [
        *malformed_sequences,
        *(reference.encode(text).ids for text in EDGE_CASE_TEXTS[1:]),
    ]:
        text = (
            "".join(decoder.feed(np.array([token_id])) for token_id in ids)
            + decoder.finish()
        )
        assert text == reference.decode(ids, skip_special_tokens=False)


def test_edge_case_documents_round_trip(spark, tokenizer):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(30_000, 1)]),
        (3, "one"),
        (None, "no id"),
    ]
    reference = Tokenizer.from_str(tokenizer)
    texts = dict(rows)
    result = bpe.decode(
        bpe.encode(make_documents(spark, rows).coalesce(1), tokenizer), tokenizer
    ).collect()
    assert len(result) == len(rows)
    for doc_id, ids, decoded in result:
        assert (
            ids == reference.encode(texts[doc_id] or "", add_special_tokens=False).ids
        )
        assert decoded == reference.decode(ids, skip_special_tokens=False)
    assert (
        bpe.decode(bpe.encode(make_documents(spark, []), tokenizer), tokenizer).count()
        == 0
    )


def test_null_and_unknown_ids_are_skipped(spark, byte_tokenizer):
    ids_df = spark.sql(
        "SELECT 'old' AS decoded, explode(array(array(64, NULL, -5, 9999999, 65), NULL)) AS ids"
    )
    assert [row.decoded for row in bpe.decode(ids_df, byte_tokenizer).collect()] == [
        "ab",
        "",
    ]


def test_sample_corpus_digests_match_library(spark, data_dir, word_tokenizer):
    sample_dir = str(data_dir / "sf0.001")
    reference = Tokenizer.from_str(word_tokenizer)
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    for doc_id, *digests in queries.bpe_round_trip(spark, sample_dir).collect():
        ids = reference.encode(texts.pop(doc_id), add_special_tokens=False).ids
        payloads = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        assert digests == [
            len(ids),
            *(hashlib.sha256(payload.encode()).hexdigest() for payload in payloads),
        ]
    assert not texts
