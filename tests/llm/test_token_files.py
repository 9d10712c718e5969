"""Tests for token file round trips, random access and corruption detection."""

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from creaseline.llm import token_files
from creaseline.llm.tokens import ID
from creaseline.session import create_sibling_session
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    unpack_token_ids,
    generate_prose,
)


def make_shard(ids: np.ndarray, plane_bits: int, ids_per_chunk: int = 100) -> bytes:
    stream = pa.BufferOutputStream()
    writer = token_files.ShardWriter(stream, ids_per_chunk, plane_bits)
    writer.add(pa.array([7]), ids, np.array([0, len(ids)]))
    writer.finish()
    return stream.getvalue().to_pybytes()


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_range_reads_return_written_ids(plane_bits):
    ids = np.random.default_rng(0).integers(0, 2**32, 1003).astype(ID)
    reader = token_files.ShardReader(pa.BufferReader(make_shard(ids, plane_bits)))
    for start, stop in [
        (0, 1003),
        (0, 0),
        (99, 101),
        (100, 200),
        (1000, 1003),
        (1003, 1003),
    ]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        reader.ids(0, 1004)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_unused_high_planes_add_negligible_overhead(plane_bits):
    ids = np.random.default_rng(0).integers(0, 2**12, 2**16).astype(ID)
    assert len(make_shard(ids, plane_bits, 2**16)) < 1.55 * len(ids)


def test_rejects_truncated_or_corrupt_shard():
    # Simulate truncation and a single-bit flip.
    shard = bytearray(
        make_shard(np.random.default_rng(0).integers(0, 2**32, 100).astype(ID), 8)
    )
    with pytest.raises(ValueError, match="not a complete"):
        token_files.ShardReader(pa.BufferReader(bytes(shard[:-3])))
    shard[40] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_files.ShardReader(pa.BufferReader(bytes(shard))).ids(0, 1)


def test_edge_case_documents_round_trip_in_id_order_across_shards(
    spark, byte_tokenizer, tmp_path
):
    spark = create_sibling_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    rows = [
        (None, "no id"),
        (-4, "twice"),
        (-4, "twice"),
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(20_000, 0)]),
    ]
    output_dir = f"file:{tmp_path}/token files"
    reference = Tokenizer.from_str(byte_tokenizer)
    documents = make_documents(spark, reversed(rows))
    assert (
        token_files.write_tokens(
            documents, output_dir, byte_tokenizer, 0, chunk_ids=512, plane_bits=1
        ).count()
        > 1
    )
    start = 0
    stored_rows = token_files.read_tokens(spark, output_dir).orderBy("start").collect()
    for (doc_id, text), row in zip(rows, stored_rows, strict=True):
        ids = [*reference.encode(text or "").ids, 0]
        assert (row.doc_id, row.start, row.n_tokens, unpack_token_ids(row.ids)) == (
            doc_id,
            start,
            len(ids),
            ids,
        )
        start += len(ids)
    with pytest.raises(FileExistsError):
        token_files.write_tokens(documents, output_dir, byte_tokenizer, 0)


def test_empty_input_produces_empty_dataset(spark, byte_tokenizer, tmp_path):
    assert (
        token_files.write_tokens(
            make_documents(spark, []), str(tmp_path), byte_tokenizer, 0
        ).count()
        == 0
    )
    assert token_files.read_tokens(spark, str(tmp_path)).count() == 0
