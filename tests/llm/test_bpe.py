"""Tests for byte-pair encoding, checked against `tokenizers` and a naive implementation."""

import hashlib
import json
import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tagtide.llm import bpe, queries
from tagtide.llm.batches import lengths_to_offsets
from tagtide.llm.bpe_merges import MergeTable
from tests.llm.support import sort_rows, documents

EDGE_CASE_TEXTS = [
    *(
        "",
        " \n",
        "It's 2024, isn't it?!",
        "'S 'tis''s",
        "a<|endoftext|>b <|startoftext|>",
    ),
    *(
        "<|ENDOFTEXT|> <|endoftext|",
        "ΟΔΟΣ Σ İstanbul ẞ ǅ",
        "e\u0301 \u0301x \u212b",
        "½ ² ٣ Ⅷ",
    ),
    *(
        "a\u00a0b\u0085c\u2003d\x1ce\x00f\u200bg",
        "日本語のテキスト 😀👍🏽",
        "a" * 1001,
        "!" * 300,
    ),
    "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyzé", k=20_000)),
]


@pytest.fixture(scope="module", params=[queries.TOKENIZER, "byte_bpe_50k.json"])
def codec(request):
    config = bpe.load_tokenizer(request.param)
    reference = Tokenizer.from_str(json.dumps(config))
    return bpe.Encoder(config), bpe.Decoder(config), reference


def assert_matches_reference_tokenizer(codec, texts: list[str]) -> None:
    encoder, decoder, reference = codec
    packed = encoder(pa.array(texts))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in packed.to_pylist()
    ] == expected
    assert decoder(packed).to_pylist() == [
        reference.decode(ids, False) for ids in expected
    ]


def test_edge_case_texts_match_reference_on_repeated_calls(codec):
    assert_matches_reference_tokenizer(codec, EDGE_CASE_TEXTS)
    assert_matches_reference_tokenizer(codec, EDGE_CASE_TEXTS[::-1])


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text() | st.text(st.characters(max_codepoint=0x24F)), min_size=1))
def test_arbitrary_text_matches_reference(codec, texts):
    assert_matches_reference_tokenizer(codec, texts)


def naive_merge(word: list[int], merges: list[tuple]) -> list[int]:
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(word)) if pair in ranks
    ]:
        rank, i = min(candidates)
        word = [*word[:i], merges[rank][2], *word[i + 2 :]]
    return word


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_tables_match_naive_merge(seed):
    rng = random.Random(seed)
    vocab = [[0], [1], [2]]
    merges = []
    while len(merges) < 25:
        left, right = (int(len(vocab) * rng.random() ** 2) for _ in range(2))
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    table = MergeTable(len(vocab), np.array(merges))

    reachable = [
        token
        for token, word in enumerate(vocab)
        if naive_merge(word, merges) == [token]
    ]
    pairs = list(product(reachable, reachable))
    expected = [naive_merge(vocab[a] + vocab[b], merges) == [a, b] for a, b in pairs]
    assert table.compatible(*np.array(pairs).T).tolist() == expected

    words = [
        rng.choices(range(3), k=rng.choice([1, 2, 5, 9, 30, 150])) for _ in range(60)
    ]
    tokens, offsets = table.encode(
        np.concatenate(words), lengths_to_offsets(list(map(len, words)))
    )
    encoded = [tokens[start:stop].tolist() for start, stop in pairwise(offsets)]
    assert encoded == [naive_merge(word, merges) for word in words]


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError):
        MergeTable(4, np.array([(3, 0, 2), (0, 1, 3)]))


def test_edge_case_rows_decode_to_readable_text(spark, tokenizer):
    long_text = "Many words. " * 800_000
    rows = [
        (1, None),
        (2, ""),
        (None, "Grüße,  Welt"),
        (3, "twice"),
        (3, "twice"),
        (4, long_text),
    ]
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, rows), tokenizer), tokenizer, readable=True
    )
    expected = [(1, ""), (2, ""), (None, "grüße , welt "), (3, "twice "), (3, "twice ")]
    assert sort_rows(decoded_df.drop("ids").collect()) == sort_rows(
        [*expected, (4, "many words . " * 800_000)]
    )


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    rows = [(1, None), (2, np.array([0, 4_000_000_000, 1], "<u4").tobytes())]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id int, ids binary"), tokenizer
    )
    assert sort_rows(decoded_df.drop("ids").collect()) == [(1, ""), (2, '! "')]


def test_empty_input(spark, tokenizer):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer).collect()
        == []
    )


def test_token_digests_match_reference_on_full_dataset(spark, small_data, tokenizer):
    reference = Tokenizer.from_str(json.dumps(tokenizer))
    expected = []
    for doc in pq.read_table(f"{small_data}/documents.parquet").to_pylist():
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        outputs = np.array(ids, "<u4").tobytes(), reference.decode(ids, False).encode()
        digests = [hashlib.sha256(output).hexdigest() for output in outputs]
        expected.append((doc["doc_id"], len(ids), *digests))
    assert sort_rows(queries.token_digests(spark, small_data).collect()) == sort_rows(
        expected
    )
