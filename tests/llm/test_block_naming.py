"""Tests for exact deduplication, checked against a group-by on the full text."""

import hashlib
import random
from collections import defaultdict

import duckdb

from tagtide.llm import block_naming, queries
from tests.llm.support import ascii_lower, sort_rows, documents


def expected_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    groups, result = defaultdict(list), []
    for doc_id, text in rows:
        groups[ascii_lower(text)].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        result += [
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        ]
    return result


def run_deduplication(spark, rows, **options) -> list[tuple]:
    result_df = block_naming.find_exact_duplicates(documents(spark, rows), **options)
    return sort_rows(result_df.drop("record_key").collect())


def test_edge_case_rows(spark):
    long_text = "Ab" * 4_000_000
    rows = [
        *enumerate([None, "", " ", "Text", "tEXT", "text ", "Étude", "étude", "ÉTUDE"]),
        *[
            (20, long_text),
            (21, long_text.lower()),
            (22, long_text[:-1] + "c"),
            (23, long_text + "a"),
        ],
        *[
            (4, "tEXT"),
            (4, "another"),
            (None, "text"),
            (None, "no id"),
            (None, "NO id"),
        ],
    ]
    assert run_deduplication(spark, rows, block_bytes=1 << 20) == sort_rows(
        expected_duplicate_groups(rows)
    )


def test_lane_collisions_and_skewed_blocks_do_not_affect_results(
    awkward_spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(block_naming, "LANES", 3)
    monkeypatch.setattr(block_naming, "HOT_LANES", 1)
    monkeypatch.setattr(block_naming, "HOT_LANE_ROWS", 10)
    rng = random.Random(1)
    fragments = ["abc", "ABC", "abd", "é"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 7))) for _ in range(600)]
    rows = list(enumerate([*texts, *["abc" * 5] * 300, *("a" * n for n in range(24))]))
    assert run_deduplication(awkward_spark, rows, block_bytes=3) == sort_rows(
        expected_duplicate_groups(rows)
    )


def test_empty_input(spark):
    assert block_naming.drop_exact_duplicates(documents(spark, [])).collect() == []


def test_exact_duplicate_groups_match_duckdb(spark, small_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_data}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert sort_rows(
        queries.exact_duplicate_groups(spark, small_data).collect()
    ) == sort_rows(expected)
