"""Tests for merging updates into the article store: correctness and shuffle behavior.

Malformed JSON in this file is synthetic test data.
"""

import json
import random

import pytest
from pyspark.sql.functions import array, lit, struct, to_json

from tagtide.operators import joins, store
from tagtide.plans.store import apply_updates
from tagtide.sources import readers, schemas
from tagtide.sources.tables import KeyedTable, by_id, empty_frame
from tagtide.workspace import checkpoint_eagerly
from tests.compare import assert_same_rows
from tests.corpus import Article
from tests.support import create_df

UPDATES_SCHEMA = "id bigint, doc string, position array<bigint>"


def make_updates(ids_df):
    return ids_df.select(
        "id", to_json(struct("id")).alias("doc"), array("id").alias("position")
    )


def run_merge(spark, updates_df, stored_df=None):
    latest_df = checkpoint_eagerly(
        store.latest_fields(store.parse_verbatim(updates_df))
    )
    return store.merge_updates(
        stored_df or empty_frame(spark, schemas.ARTICLES), latest_df, "feed"
    )


@pytest.fixture
def write_plan(monkeypatch, capsys):
    """Provide a function that merges updates in small tasks and returns the write's query plan."""
    original_write = KeyedTable._write

    def explain_and_write(table, df, *partition_by):
        df.explain()
        return original_write(table, df, *partition_by)

    def apply_and_capture_plan(articles, updates_df):
        apply_updates(articles, updates_df, "feed")
        return capsys.readouterr().out

    monkeypatch.setattr(KeyedTable, "_write", explain_and_write)
    monkeypatch.setattr(store, "UPDATES_PER_TASK", 25)
    return apply_and_capture_plan


def make_small_store(spark, path, seed_ids_df=None):
    """Create a store that assigns ranges of 100 ids to four partitions in round-robin order."""
    seed_df = None
    if seed_ids_df is not None:
        seed_df = empty_frame(spark, schemas.ARTICLES).unionByName(
            seed_ids_df, allowMissingColumns=True
        )
    return KeyedTable(spark, path, schemas.ARTICLES, ["id"], by_id(100, 4), seed_df)


def test_hot_key_is_reduced_to_one_update_per_field_set(spark):
    docs = [
        '{"id":1,"a":1,"b":2,"c":3}',
        '{"c":null,"b":0,"a":0,"id":1}',
        '{"id":1,"a":5}',
    ]
    updates_df = create_df(
        spark, UPDATES_SCHEMA, [(1, docs[n % 3], [n]) for n in range(300)]
    )
    latest_df = store.latest_fields(store.parse_verbatim(updates_df))
    assert_same_rows(
        latest_df.select("position", "n_updates"), [([298], 200), ([299], 100)]
    )


@pytest.mark.parametrize(
    ("counts", "reduced"),
    [
        ({1: 1, 2: 2, None: 1}, []),
        ({1: 50, 2: 4, 3: 3, 4: 1, 5: 1}, [1, 2]),
        ({1: 50, 2: 4, 3: 3, 4: 3}, [1, 2, 3, 4]),
        ({1: 9, 2: 9, 3: 5, 4: 1, 5: 1, 6: 1}, [1, 2, 3, 4, 5, 6]),
        ({None: 5, 4: 1, 5: 1, 6: 1}, [None, 4, 5, 6]),
    ],
    ids=["few repeats", "two hot", "many repeats", "too many hot", "hot null"],
)
def test_updates_are_preaggregated_only_when_beneficial(
    spark, out, monkeypatch, counts, reduced
):
    def spy_latest_fields(updates_df):
        reduced_ids.extend(updates_df.select("id").distinct().collect())
        return store.latest_fields(updates_df)

    reduced_ids = []
    monkeypatch.setattr("tagtide.plans.store.latest_fields", spy_latest_fields)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    monkeypatch.setattr(store, "UPDATES_PER_TASK", 4)
    updates = [
        (key, f'{{"n":{n + 1}}}', [n])
        for key, count in counts.items()
        for n in range(count)
    ]
    articles = readers.article_store(spark, out("store"))
    apply_updates(articles, create_df(spark, UPDATES_SCHEMA, updates), "feed")
    assert_same_rows(reduced_ids, zip(reduced))
    expected = [(key, f'{{"n":{count}}}') for key, count in counts.items()]
    assert_same_rows(articles.read().select("id", "doc"), expected)


def test_documents_are_parsed_into_fields_after_single_shuffle(spark, capsys):
    run_merge(spark, make_updates(spark.range(9))).explain()
    post_shuffle, pre_shuffle = capsys.readouterr().out.split("Exchange")
    assert (
        "map<string,variant>" in post_shuffle
        and "map<string,variant>" not in pre_shuffle
    )


def test_merge_task_count_scales_with_update_count(spark, monkeypatch):
    monkeypatch.setattr(store, "UPDATES_PER_TASK", 10)
    for n_updates, n_tasks in [(10, 1), (90, 9)]:
        updates_df = make_updates(spark.range(n_updates, numPartitions=1))
        assert run_merge(spark, updates_df).rdd.getNumPartitions() == n_tasks


def test_merge_task_count_scales_with_document_size(spark, monkeypatch):
    monkeypatch.setattr(store, "BYTES_PER_TASK", 2500)
    short_docs_df = make_updates(spark.range(9, numPartitions=1))
    long_docs_df = short_docs_df.withColumn(
        "doc", lit(json.dumps({"body_text": "x" * 1000}))
    )
    stored_df = empty_frame(spark, schemas.ARTICLES).unionByName(
        long_docs_df, allowMissingColumns=True
    )
    assert run_merge(spark, long_docs_df).rdd.getNumPartitions() == 4
    assert run_merge(spark, short_docs_df, stored_df).rdd.getNumPartitions() == 4


@pytest.mark.parametrize("n_ids", [8, 120])
def test_partial_updates_keep_latest_field_values_regardless_of_batching(
    spark, out, n_ids
):
    rng = random.Random(5)
    updates = []
    expected_docs = {}
    expected_stamps = {}
    for position in range(200):
        article_id = rng.randrange(n_ids)
        field_names = rng.sample(["a", "A", "b", "a,b", ""], position % 4)
        update = {
            name: rng.choice([position, None, {"x": position}]) for name in field_names
        }
        updates.append((article_id, json.dumps(update), [position]))
        expected_docs.setdefault(article_id, {}).update(update)
        expected_stamps.setdefault(article_id, {}).update(
            dict.fromkeys(field_names, {"feed": [position]})
        )
    rng.shuffle(updates)
    articles = readers.article_store(spark, out("store"))
    for batch in (updates[:120], [], updates[80:]):
        apply_updates(articles, create_df(spark, UPDATES_SCHEMA, batch), "feed")
    stored = articles.read().collect()
    assert {row.id: json.loads(row.doc) for row in stored} == expected_docs and len(
        stored
    ) == len(expected_docs)
    assert {row.id: row.field_stamps for row in stored} == expected_stamps


def test_irregular_stored_documents_are_merged_only_when_updated(spark, land, out):
    edge_cases = [
        (1, None),
        (2, "[1]"),
        (3, '{"cut'),
        (4, '{ "a": 1.50 }'),
        (4, '{ "a": 1.50 }'),
    ]
    unchanged = [(article_id + 10, doc) for article_id, doc in edge_cases]
    seed_path = land(
        "articles",
        *[Article(key, None, doc=doc) for key, doc in edge_cases + unchanged],
    )
    updates = [(key, '{"b":2}', [key]) for key, _ in edge_cases] + [
        (5, "{}", [5]),
        (6, None, [6]),
    ]
    articles = readers.article_store(spark, out("store"), seed_path)
    apply_updates(articles, create_df(spark, UPDATES_SCHEMA, updates), "feed")
    changed = enumerate(['{"b":2}'] * 3 + ['{"a":1.50,"b":2}', "{}", "{}"], start=1)
    assert_same_rows(articles.read().select("id", "doc"), [*changed, *unchanged])


def test_merged_articles_and_sorted_seed_are_written_without_shuffle(
    spark, out, write_plan
):
    articles = make_small_store(spark, out("store"), spark.range(0, 200, 1, 4))
    assert (
        "Exchange"
        not in write_plan(articles, make_updates(spark.range(150, 400))).split()
    )
    assert_same_rows(articles.read().select("id"), zip(range(400)))


def test_updates_to_sparse_ids_are_range_partitioned_into_few_files(
    spark, out, write_plan
):
    articles = make_small_store(spark, out("store"))
    assert "rangepartitioning(_part" in write_plan(
        articles, make_updates(spark.range(0, 30000, 100))
    )
    assert_same_rows(articles.read().select("id"), zip(range(0, 30000, 100)))
    assert len(articles.read().inputFiles()) < 8


@pytest.mark.parametrize(
    ("step", "n_tasks"), [(100, 8), (1, 1)], ids=["scattered", "in one task"]
)
def test_seed_misaligned_with_table_partitions_is_rebalanced(
    spark, out, write_plan, step, n_tasks
):
    articles = make_small_store(
        spark, out("store"), spark.range(0, 400 * step, step, n_tasks)
    )
    assert "REBALANCE" in write_plan(articles, make_updates(spark.range(1)))
    assert_same_rows(articles.read().select("id"), zip(range(0, 400 * step, step)))


def test_seed_is_rebalanced_after_shuffle_join(spark, out, write_plan, no_broadcast):
    articles = make_small_store(spark, out("store"), spark.range(0, 200, 1, 4))
    plan = write_plan(articles, make_updates(spark.range(150, 400)))
    assert "REBALANCE" in plan and "rangepartitioning" not in plan
    assert_same_rows(articles.read().select("id"), zip(range(400)))


@pytest.mark.parametrize("ids", [[], [None], [None, 7, 7]])
def test_seeding_handles_empty_input_and_null_or_duplicate_ids(spark, out, ids):
    articles = make_small_store(
        spark, out("store"), create_df(spark, "id bigint", zip(ids))
    )
    apply_updates(articles, make_updates(spark.range(99, 101)), "feed")
    assert_same_rows(articles.read().select("id"), zip([*ids, 99, 100]))
