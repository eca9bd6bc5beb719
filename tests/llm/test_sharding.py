"""Tests for shard assignment against a sequential prefix-sum reference implementation."""

import random
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tagtide.llm import queries, sharding
from tests.llm.support import sort_rows, documents


def expected_shard_assignments(rows: list[tuple], n_shards: int) -> list[tuple]:
    sizes = [len((text or "").encode()) + 16 for _, text in rows]
    assignments = []
    rows_per_shard = Counter()
    offset = 0
    for row, size in zip(rows, sizes):
        shard = (2 * offset + size) * n_shards // (2 * sum(sizes))
        assignments.append((*row, shard, rows_per_shard[shard]))
        rows_per_shard[shard] += 1
        offset += size
    return assignments


@pytest.mark.parametrize("n_shards", [1, 7, 1000])
def test_edge_case_rows_match_reference_across_partitions(awkward_spark, n_shards):
    rng = random.Random(1)
    regular_rows = [(n, "é" * rng.randint(0, 900)) for n in range(2, 200)]
    rows = [
        (None, "no id"),
        (0, None),
        *[(1, "repeated")] * 100,
        *regular_rows,
        (200, "x" * 50_000),
    ]
    docs = documents(awkward_spark, rng.sample(rows, len(rows))).withColumn(
        "slot", lit("old")
    )
    sharded_df = sharding.assign_shards(docs, n_shards, sharding.record_size())
    assert sharded_df.columns == [*docs.columns, "shard"]
    actual = sharded_df.select("doc_id", "text", "shard", "slot").collect()
    assert sort_rows(actual) == sort_rows(expected_shard_assignments(rows, n_shards))


def test_assign_shards_handles_large_and_null_sizes(spark):
    sizes = [(1, 1 << 60), (2, None), (3, 1 << 60), (4, 0)]
    df = spark.createDataFrame(sizes, "doc_id int, size bigint")
    sharded_df = sharding.assign_shards(df, 1000, col("size"))
    assert [row.shard for row in sorted(sharded_df.collect())] == [249, 499, 749, 999]


def test_assign_shards_handles_empty_input(spark):
    assert (
        sharding.assign_shards(
            documents(spark, []), 4, sharding.record_size()
        ).collect()
        == []
    )


def test_write_shards_writes_rows_in_order(awkward_spark, tmp_path):
    docs = documents(awkward_spark, [(n, "x" * n) for n in range(60, 0, -1)])
    sharded_df = sharding.assign_shards(docs, 3, sharding.record_size())
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    ids = [n for file in files for n in pq.read_table(file)["doc_id"].to_pylist()]
    assert len({file.parent for file in files}) == 3 and ids == list(range(1, 61))


def test_document_shards_matches_duckdb(spark, small_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_data}/documents.parquet").create_view("documents")
    actual_df = queries.document_shards(spark, small_data).select(
        "doc_id", "size", "shard", "slot"
    )
    assert sort_rows(actual_df.collect()) == sort_rows(
        connection.sql(queries.DOCUMENT_SHARDS_SQL).fetchall()
    )
