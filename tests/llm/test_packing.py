"""Tests that sequence packing preserves every document and assigns contiguous sequence ids."""

import json
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tagtide.llm import packing, queries
from tests.llm.support import sort_rows, documents


def split_into_binary_chunks(
    doc_id: int | None, ids: list[int], max_length: int
) -> list[tuple]:
    chunks, start, length = [], 0, max_length
    while start < len(ids):
        if start + length > len(ids):
            length //= 2
            continue
        packed = np.array(ids[start : start + length], "<u4").tobytes()
        chunks.append((doc_id, len(ids), start, length, packed))
        start += length
    return chunks


def test_decompose_assigns_chunks_to_buckets_and_batches(awkward_spark, no_broadcast):
    docs = [
        (n, list(range(2, n + 2))) for n in (0, 1, 6, 7, 8, 15, 16, 23, 100, 30_000)
    ]
    docs += [docs[3], (None, [5, 5])]
    rows = [(doc_id, np.array(ids, "<u4").tobytes(), "extra") for doc_id, ids in docs]
    schema = "doc_id bigint, ids binary, start string"
    encoded_df = awkward_spark.createDataFrame([*rows, (-1, None, None)], schema)
    packed = packing.decompose(encoded_df, 1, max_length=8, batch_tokens=16).collect()

    expected = [
        chunk
        for doc_id, ids in [*docs, (-1, [])]
        for chunk in split_into_binary_chunks(doc_id, [*ids, 1], 8)
    ]
    assert sort_rows((*row[:4], bytes(row.ids)) for row in packed) == sort_rows(
        expected
    )
    packed.sort(key=lambda row: row.sequence_id)
    assert [row.sequence_id for row in packed] == list(range(len(packed)))
    assert [row.length for row in packed] == sorted(
        (row.length for row in packed), reverse=True
    )
    tokens_per_bucket = Counter()
    for row in packed:
        assert row.batch == tokens_per_bucket[row.length] // 16
        tokens_per_bucket[row.length] += row.length


def test_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (2, ""), (None, "word " * 1_000_000)]
    sequences_df = queries.training_sequences(documents(spark, rows))
    token_counts = sequences_df.groupBy("doc_id").sum("length").collect()
    assert sort_rows(token_counts) == [(1, 1), (2, 2), (None, 1_000_001)]


def test_empty_input(spark):
    assert queries.training_sequences(documents(spark, [])).collect() == []


@pytest.mark.parametrize("max_length", [0, -4, 1000, 1 << 20])
def test_rejects_invalid_max_length(spark, max_length):
    with pytest.raises(ValueError):
        packing.decompose(documents(spark, []), 1, max_length)


def test_packed_pieces_match_reference_on_full_dataset(spark, small_data, tokenizer):
    reference = Tokenizer.from_str(json.dumps(tokenizer))
    expected = []
    for doc in pq.read_table(f"{small_data}/documents.parquet").to_pylist():
        ids = [*reference.encode(doc["text"], add_special_tokens=False).ids, 1]
        for doc_id, n_tokens, start, length, packed in split_into_binary_chunks(
            doc["doc_id"], ids, 2048
        ):
            expected.append((doc_id, start, length, zlib.crc32(packed), n_tokens, 0))
    rows = queries.packed_pieces(spark, small_data).collect()
    assert sort_rows((*row[:5], row.offset) for row in rows) == sort_rows(expected)
    assert len({row.sequence_id for row in rows}) == len(rows)
