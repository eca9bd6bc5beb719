"""Tests for tables and topics: atomic writes, idempotency and partitioning."""

import random
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tagtide.sources import tables
from tagtide.sources.tables import AppendTable, KeyedTable, Table, by_hash, by_range
from tagtide.sources.topics import Topic
from tests.compare import assert_same_rows
from tests.support import create_df

SCHEMA = "key string, value bigint"


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "a table, with odd name")


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, SCHEMA, pairs)


def test_failed_write_leaves_table_unchanged(spark, path, rows):
    table = Table(spark, path, SCHEMA)
    table.replace(rows(("a", 1)))
    failing_df = spark.range(9).select(
        lit("b").alias("key"), when(col("id") == 8, raise_error("boom")).alias("value")
    )
    with pytest.raises(Exception, match="boom"):
        table.replace(failing_df)
    assert_same_rows(table.read(), [("a", 1)])


def test_plain_parquet_directory_is_not_overwritten(spark, path, rows):
    rows(("precious", 1)).write.parquet(path)
    with pytest.raises(FileExistsError):
        Table(spark, path, SCHEMA).replace(rows(("a", 1)))


def test_append_is_idempotent_per_token_and_prior_snapshot_is_readable(
    spark, path, rows
):
    table = AppendTable(spark, path, SCHEMA)
    table.append(rows(("a", 1)), "first")
    for _ in range(2):
        table.append(rows(("b", 2)), "second")
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])
    assert_same_rows(table.read(before="second"), [("a", 1)])


def test_upsert_replaces_all_rows_for_key_and_persists_seed(spark, path, rows):
    seed_df = rows(("a", 1), ("a", 2), ("A", 3), ("gone", 4))
    table = KeyedTable(spark, path, SCHEMA, ["key"], by_hash("key"), seed_df)
    table.upsert(rows(("a", 5)), clear=rows(("gone", 0)))
    assert_same_rows(Table(spark, path, SCHEMA).read(), [("a", 5), ("A", 3)])


def test_keyed_table_matches_dict_semantics(spark, path, rows, no_broadcast):
    rng, expected = random.Random(3), {}
    writers = [
        KeyedTable(spark, path, SCHEMA, ["key"], by_hash("key", 4)) for _ in range(2)
    ]
    for step in range(6):
        table = rng.choice(writers)
        updates, deleted_keys = dict.fromkeys(
            rng.sample("abcdefgh", 3), step
        ), rng.sample("abcdefgh", 2)
        table.upsert(
            rows(*updates.items()),
            f"step{step}",
            rows(*[(key, 0) for key in deleted_keys]),
        )
        previous, expected = expected, {
            k: v for k, v in expected.items() if k not in deleted_keys
        }
        expected |= updates
        assert_same_rows(table.read(), expected.items())
        assert_same_rows(table.read(before=f"step{step}"), previous.items())
    keys_df = rows(*[(key, 0) for key in "bdfx"]).select("key")
    assert_same_rows(
        table.lookup(keys_df), [item for item in expected.items() if item[0] in "bdf"]
    )


def test_writes_and_lookups_prune_partitions(spark, path, capsys):
    def list_partition_dirs(df):
        return sorted({"/".join(Path(file).parts[-3:-1]) for file in df.inputFiles()})

    table = KeyedTable(spark, path, "id bigint, step int", ["id"], by_range("id", 100))
    for step, id_range in enumerate([(0, 300), (150, 160), (250, 310), (299, 301)]):
        table.upsert(spark.range(*id_range).withColumn("step", lit(step)))
    first = "commit-000000000"
    second = "commit-000000001"
    last = "commit-000000003"
    active_dirs = [
        f"{first}/_part=0",
        f"{second}/_part=1",
        f"{last}/_part=2",
        f"{last}/_part=3",
    ]
    assert (
        list_partition_dirs(table.read()) == active_dirs and table.read().count() == 310
    )

    matched_df = table.lookup(spark.range(149, 151))
    assert list_partition_dirs(matched_df) == active_dirs[1:2]
    assert_same_rows(matched_df, [(149, 0), (150, 1)])
    assert tables.list_superseded_folders(spark, path) == [
        f"{path}/{first}/_part={n}" for n in (1, 2)
    ]

    table.read().explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Exchange" not in plan


def test_partitioning_change_is_rejected_until_table_is_replaced(spark, path, rows):
    KeyedTable(spark, path, SCHEMA, ["key"], by_hash("key", 2)).upsert(rows(("a", 1)))
    table = KeyedTable(spark, path, SCHEMA, ["key"], by_hash("key", 3))
    with pytest.raises(ValueError, match="partitioned by"):
        table.upsert(rows(("a", 2)))
    table.replace(table.read())
    table.upsert(rows(("a", 2)))
    assert_same_rows(table.read(), [("a", 2)])


def test_topic_offsets_are_contiguous_and_files_are_never_rewritten(spark, path, rows):
    topic = Topic(spark, path, f"msg_offset bigint, {SCHEMA}")
    for batch in ([], [("b", 2), ("a", 1)], [], [("c", 0)], [("d", 0)]):
        topic.publish(rows(*batch), ["value"])
    assert_same_rows(topic.read().drop("value"), enumerate("abcd"))
    assert not tables.list_superseded_folders(spark, path)


def test_active_writer_handles_expired_commits(spark, path, rows):
    table = AppendTable(spark, path, SCHEMA)
    for key in "abc":
        table.append(rows((key, 1)))
    shutil.rmtree(Path(path, "commit-000000000"))
    assert_same_rows(table.read(), [("b", 1), ("c", 1)])


@pytest.mark.parametrize("is_written", [False, True])
def test_lookup_keys_above_size_threshold_are_not_broadcast(
    spark, path, rows, no_broadcast, capsys, is_written
):
    table = KeyedTable(
        spark, path, SCHEMA, ["key"], by_hash("key"), rows(("a", 1), ("b", 2))
    )
    if is_written:
        table.upsert(rows(("c", 3)))
    matched_df = table.lookup(rows(("a", 0), ("a", 0), ("z", 0)).select("key"))
    matched_df.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out
    assert_same_rows(matched_df, [("a", 1)])
