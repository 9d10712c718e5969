"""Tests that packing includes every token exactly once, minimizes padding and balances load across devices."""

import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from creaseline.llm import packing
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    unpack_token_ids,
    generate_prose,
)
from tests.support import collect_sorted

CONTEXT_LENGTHS = (128, 512, 2048)


def count_sequence_tokens(sequence) -> int:
    return sum(piece.length for piece in sequence)


@pytest.mark.parametrize(
    "lengths",
    [
        [int(random.Random(seed).lognormvariate(6, 1.2)) + 1 for seed in range(2000)],
        [1025] * 50,
        [1] * 1000,
        [2048, 4096, 512, 128],
        [100_000],
    ],
)
def test_plan_covers_every_token_once_with_at_most_one_partial_sequence(lengths):
    tiers = packing.plan_sequences(lengths, CONTEXT_LENGTHS)
    next_offsets = [0] * len(lengths)
    pieces = (
        piece
        for sequences in tiers.values()
        for sequence in sequences
        for piece in sequence
    )
    for length, row_index, start in sorted(pieces, key=lambda piece: piece.start):
        assert length > 0 and start == next_offsets[row_index]
        next_offsets[row_index] += length
    assert next_offsets == lengths
    padding = [
        window - count_sequence_tokens(sequence)
        for window, sequences in tiers.items()
        for sequence in sequences
    ]
    assert min(padding) >= 0 and sum(map(bool, padding)) <= 1


def test_unsplit_short_documents_fill_long_windows_and_the_rest_keep_their_tier():
    tiers = packing.plan_sequences([1500, 500, 48, 300, 212, 64, 64], CONTEXT_LENGTHS)
    lengths = {
        window: [[piece.length for piece in sequence] for sequence in sequences]
        for window, sequences in tiers.items()
    }
    assert lengths == {2048: [[1500, 500, 48]], 512: [[300, 212]], 128: [[64, 64]]}


def test_steps_balance_attention_cost_across_devices():
    rng = random.Random(0)
    sequences = packing.plan_sequences(
        [rng.randint(1, 512) for _ in range(4000)], CONTEXT_LENGTHS
    )[512]
    total_cost = total_capacity = 0
    for step in list(
        packing.balance_across_devices(sequences, devices=8, per_device=4)
    )[:-1]:
        costs = [
            sum(
                packing.attention_cost(sequence)
                for device, sequence in step
                if device == i
            )
            for i in range(8)
        ]
        assert sorted(device for device, _ in step) == sorted([*range(8)] * 4)
        total_cost = total_cost + sum(costs)
        total_capacity = total_capacity + 8 * max(costs)
    assert total_cost / total_capacity > 0.99


def test_edge_case_documents_round_trip_regardless_of_partitioning(
    spark, word_tokenizer
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(20_000, 0),
        *(generate_prose(3 * i, i) for i in range(150)),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    documents = make_documents(spark, rows)
    reference = Tokenizer.from_str(word_tokenizer)
    pieces = packing.pack(documents, word_tokenizer, end_id=1, documents_per_pool=60)
    ids_by_document = defaultdict(list)
    bytes_by_sequence = defaultdict(bytes)
    expected = defaultdict(list)
    piece_rows = pieces.collect()
    for piece in sorted(piece_rows, key=lambda piece: piece.start):
        ids_by_document[piece.doc_id] += unpack_token_ids(piece.ids)
    for piece in sorted(piece_rows, key=lambda piece: piece.offset):
        assert (
            4 * piece.offset == len(bytes_by_sequence[piece.sequence_id])
            and piece.offset + piece.length <= piece.window
        )
        bytes_by_sequence[piece.sequence_id] += piece.ids
    for doc_id, text in rows:
        expected[doc_id] += [*reference.encode(text or "").ids, 1]
    assert ids_by_document == expected
    assert {
        row.sequence_id: row.ids for row in packing.assemble_sequences(pieces).collect()
    } == bytes_by_sequence
    assert collect_sorted(
        packing.pack(documents.repartition(5), word_tokenizer, 1, documents_per_pool=60)
    ) == collect_sorted(pieces)


def test_empty_input_produces_no_pieces(spark, word_tokenizer):
    assert (
        packing.pack(make_documents(spark, []), word_tokenizer, end_id=1).count() == 0
    )
