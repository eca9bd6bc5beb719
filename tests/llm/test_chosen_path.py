"""Tests for near-duplicate detection, checked against brute-force pairwise comparison."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm import chosen_path, node_comparison, queries, shingles
from tagtide.llm.chosen_path import Settings
from tests.llm.support import (
    sort_rows,
    documents,
    replace_random_words,
    generate_words,
    brute_force_near_duplicates,
    shingle_set,
)


def run_deduplication(spark, rows, options=Settings()) -> list[tuple]:
    result_df = chosen_path.find_near_duplicates(documents(spark, rows), options)
    return sort_rows(result_df.drop("record_key").collect())


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(1)
    base, chain, long_doc = (generate_words(rng, n) for n in (104, 160, 200_000))
    texts = [
        *(
            None,
            None,
            "",
            " \t\n",
            "one two",
            "ONE\vtwo ",
            "one\u00a0two",
            "É b",
            "é b",
        ),
        *("la " * 50, "la la la la la", "la la la la"),
        # Sharing 75 of 100 shingles is exactly at the similarity threshold; 74 is just below it.
        *(" ".join(base), " ".join(base[:79]), " ".join(base[-78:])),
        *(" ".join(chain[start : start + 100]) for start in range(60, -1, -12)),
        *(
            " ".join(long_doc),
            " ".join(long_doc[:180_000]),
            " ".join(long_doc[:90_000]),
        ),
    ]
    return [
        *enumerate(texts),
        (4, "one two"),
        (4, "another"),
        (None, "one two"),
        (None, "alone"),
    ]


def test_edge_case_rows(spark):
    assert run_deduplication(spark, make_edge_case_rows()) == sort_rows(
        brute_force_near_duplicates(make_edge_case_rows())
    )


def test_duplicate_cluster_and_shared_passage_with_small_nodes(
    awkward_spark, no_broadcast
):
    rng = random.Random(2)
    base = generate_words(rng, 150)
    passage = generate_words(rng, 40)
    cluster = [replace_random_words(rng, base, rng.randint(0, 7)) for _ in range(150)]
    passage_docs = [passage + generate_words(rng, 50) for _ in range(120)]
    texts = (
        cluster
        + passage_docs
        + [replace_random_words(rng, words, 2) for words in passage_docs[:30]]
    )
    rows = [(n, " ".join(words)) for n, words in enumerate(texts)]
    assert run_deduplication(awkward_spark, rows, Settings(small_node=16)) == sort_rows(
        brute_force_near_duplicates(rows)
    )


def test_finds_duplicates_in_cluster_just_below_threshold(spark):
    rng = random.Random(4)
    passage = generate_words(rng, 184)
    # Two texts with 31 unique words each fall below the threshold; with 30 they meet it exactly.
    texts = [passage + generate_words(rng, 31 if n % 40 else 30) for n in range(200)]
    rows = [(n, " ".join(words)) for n, words in enumerate(texts)]
    groups = run_deduplication(spark, rows, Settings(small_node=64))
    assert groups == sort_rows(brute_force_near_duplicates(rows))
    assert {doc_id for doc_id, *_, kept in groups if not kept} == {40, 80, 120, 160}


def test_recall_at_threshold(spark):
    rng = random.Random(3)
    originals = [generate_words(rng, 44) for _ in range(2000)]
    texts = [" ".join(words[:size]) for words in originals for size in (44, 34)]
    n_dropped = sum(
        not kept for *_, kept in run_deduplication(spark, list(enumerate(texts)))
    )
    assert 0.998 * len(originals) <= n_dropped <= len(originals)


def test_empty_input(spark):
    assert chosen_path.drop_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicate_groups_match_brute_force_on_full_dataset(spark, small_data):
    docs = pq.read_table(f"{small_data}/documents.parquet").to_pydict()
    expected = brute_force_near_duplicates(list(zip(docs["doc_id"], docs["text"])))
    assert sort_rows(
        queries.near_duplicate_groups(spark, small_data).collect()
    ) == sort_rows(expected)


def test_higher_recall_requires_more_trees():
    assert [Settings(recall=recall).trees for recall in (0.8, 0.99, 0.999999)] == [
        1,
        3,
        7,
    ]
    assert Settings(threshold=1).trees == 1
    with pytest.raises(ValueError):
        Settings(recall=1)


def test_spanning_forest_of_duplicates_has_fewer_edges_than_members():
    members = [node_comparison.Member(0, n, n, 10, b"") for n in range(50)]
    similarity = 1 - np.eye(50, dtype=np.float32)
    assert len(list(node_comparison.spanning_forest(members, similarity))) == 49


@settings(deadline=None)
@given(st.lists(st.text("abAÉé \n\x1c\u00a0", max_size=60), min_size=1, max_size=4))
def test_shingle_hashing_preserves_set_sizes_and_overlap(texts):
    hashed = list(shingles.shingle_sets(pa.array(texts), 5))
    unhashed = [shingle_set(text) for text in texts]
    assert list(map(len, hashed)) == list(map(len, unhashed))
    assert len(np.intersect1d(hashed[0], hashed[-1])) == len(unhashed[0] & unhashed[-1])


@pytest.mark.parametrize("size", [8, 256, 300, 5000])
def test_bitmap_filter_has_no_false_negatives(size):
    hashes = np.random.default_rng(size).integers(0, 1 << 63, size).astype(np.uint64)
    subset_bitmap = shingles.bitmap(hashes[: size * 3 // 4])
    xor_bitmap = shingles.fold_bitmap(
        shingles.bitmap(hashes), len(subset_bitmap)
    ) ^ shingles.fold_bitmap(subset_bitmap, len(subset_bitmap))
    assert shingles.meets_threshold(
        size * 7 // 4, int(np.bitwise_count(xor_bitmap).sum()), Fraction(3, 4)
    )
