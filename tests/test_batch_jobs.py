"""Tests for batch job output, failure recovery and idempotency.

The malformed JSON and CSV in this file is synthetic test data.
"""

import csv
import json
from datetime import date, timedelta
from pathlib import Path

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tagtide.operators import feed, popularity, snapshots
from tagtide.plans import exchange, migration, store
from tagtide.plans.incremental import IncrementalTagCounts
from tagtide.plans.ingest import FeedIngest
from tagtide.plans.popularity import (
    analyse_popularity,
    backfill_history,
    upsert_latest_snapshots,
    read_dashboard,
)
from tagtide.queries import REPORTS
from tagtide.sources import ranking_csv, readers, schemas
from tagtide.sources.tables import Table
from tagtide.sources.topics import Topic
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.corpus import START, Article, CsvLine, Detail, Message, Page, Snapshot
from tests.model import MODELS, rules
from tests.support import create_df


def make_article(article_id, tags, published_at=None):
    doc = json.dumps({"id": article_id, "tags": tags})
    return Article(article_id, tags, None, published_at, doc)


def page(run_id, page_number, *records):
    return Page(run_id, page_number, 200, START, json.dumps(records))


def make_message(offset, **fields):
    return Message(offset, None, json.dumps(fields), 0, START)


def documents(spark, path):
    return {
        row.id: json.loads(row.doc)
        for row in readers.read_articles(spark, path).collect()
    }


def fail(*_args, **_options):
    raise OSError("disk full")


def test_ingest_recovers_from_failure_and_is_idempotent(spark, land, out, monkeypatch):
    first = {"id": 1, "tags": "a", "user": {"x": 1}}
    second = {"id": 1, "user": {"y": 2.0}}
    pages = land(
        "feed_pages", page(1, 1, first, "stray"), page(1, 2, second, {"id": 2})
    )
    ingest = FeedIngest(spark, out("store"), out("topic"), out("rejected"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Topic, "publish", fail)
        ingest.run(pages, limit=3)
    ingest.run(pages, limit=3)

    third = {"id": 1, "tags": None}
    ingest.run(land("feed_pages", page(2, 1, third)), limit=3)
    assert documents(spark, out("store")) == {
        1: {"id": 1, "tags": None, "user": {"y": 2.0}}
    }
    published = collect_sorted_rows(
        ingest.topic.read().select("msg_offset", "msg_key", "msg_value")
    )
    assert [(offset, key, json.loads(value)) for offset, key, value in published] == [
        (offset, None, record) for offset, record in enumerate([first, second, third])
    ]
    assert_same_rows(ingest.quarantine.read(), [(1, 1, 1, "not_object", '"stray"')])


def test_run_stop_condition_and_limit_persist_across_ingests(spark, land, out):
    pages = land("feed_pages", page(1, 1), page(2, 1, {"id": 1}, {"id": 2}))
    land("feed_pages", page(1, 2, {"id": 9}), page(2, 2, {"id": 3}, {"id": 4}))
    ingest = FeedIngest(spark, None, out("topic"), out("rejected"))
    for part in range(2):
        ingest.run(f"{pages}/{part}.parquet", limit=3)
    assert_same_rows(
        ingest.topic.read().select("msg_offset", "id"), enumerate([1, 2, 3])
    )


def test_replaying_older_log_leaves_documents_unchanged(spark, land, out):
    seed = land("articles", Article(1, None, doc='{"id":1,"unknown":[1,null]}'))
    log = land(
        "article_messages",
        make_message(1, id=1, tags="old"),
        make_message(2, tags="no id"),
    )
    land("article_messages", make_message(3, id=1, tags="new"))
    for replay_path in (log, f"{log}/0.parquet"):
        store.merge_message_log(spark, replay_path, out("store"), out("rejected"), seed)
        assert documents(spark, out("store")) == {
            1: {"id": 1, "tags": "new", "unknown": [1, None]}
        }
    assert_same_rows(
        readers.read_messages(spark, out("rejected")).select("msg_offset"), [(2,)]
    )


def test_log_replay_does_not_overwrite_later_enrichment(spark, land, out):
    log = land("article_messages", make_message(1, id=1, tags="old"))
    responses = land("article_details", Detail(1, 1, 200, START, '{"tags":"new"}'))
    store.merge_message_log(spark, log, out("store"), out("rejected"))
    store.enrich_with_details(spark, responses, out("store"), out("missing"))
    store.merge_message_log(spark, log, out("store"), out("rejected"))
    assert documents(spark, out("store")) == {1: {"id": 1, "tags": "new"}}

    land("article_messages", make_message(2, id=1, tags="newest"))
    store.merge_message_log(spark, log, out("store"), out("rejected"))
    store.enrich_with_details(spark, responses, out("store"), out("missing"))
    assert documents(spark, out("store")) == {1: {"id": 1, "tags": "newest"}}


def test_scan_publish_and_merge_preserve_edge_case_json_values(spark, land, out):
    fields = f'"a":"cut \\ud83d","b":9007199254740993.0,"c":[1e400],"d":{{"e":{"7" * 45}}},"id":1'
    pages = land("feed_pages", Page(1, 1, 200, START, f"[{{{fields}}}]"))
    assert (
        feed.explode_page_records(readers.read_pages(spark, pages)).first().doc
        == f"{{{fields}}}"
    )
    ingest = FeedIngest(spark, out("store"), out("topic"), out("rejected"))
    ingest.run(pages)
    assert ingest.topic.read().first().msg_value == f"{{{fields}}}"
    log = land("article_messages", make_message(1, id=1, tags="x"))
    store.merge_message_log(spark, log, out("store"), out("bad"))
    assert ingest.store.read().first().doc == f'{{{fields},"tags":"x"}}'


def test_import_keeps_last_line_for_duplicate_ids(spark, tmp_path, out):
    export = tmp_path / "articles.jsonl"
    export.write_text("".join(f'{{"id":{n % 5},"line":{n}}}\n' for n in range(50)))
    store.import_documents(spark, str(export), out("store"), out("rejected"))
    assert documents(spark, out("store")) == {
        n: {"id": n, "line": 45 + n} for n in range(5)
    }


def test_array_tags_are_not_split_and_lossy_migration_fails(spark, out):
    articles = [(1, ["a, b", "", None, "c"], '{"tags":[]}'), (2, None, "{}")]
    create_df(spark, "id bigint, tags array<string>, doc string", articles).write.orc(
        out("orc")
    )
    source = readers.ExternalStore(out("orc"), "orc", tags_as_array=True)
    report = analyse_popularity(spark, source, out("snapshots"), START)
    assert (report.n_articles, report.top_tags) == (2, [(1, "a, b", 1), (2, "c", 1)])
    with pytest.raises(migration.CopyMismatchError):
        migration.migrate_store(
            spark, source, readers.ExternalStore(out("text"), "json")
        )


def test_upsert_ignores_older_snapshot(spark, land, out):
    source = land("tag_snapshots", Snapshot(1, "t", START, 0, []))
    land("tag_snapshots", Snapshot(2, "t", START - timedelta(days=1), 0, []))
    for part in range(2):
        latest_df = upsert_latest_snapshots(
            spark, f"{source}/{part}.parquet", out("newest")
        )
        assert_same_rows(latest_df.select("snapshot_id"), [(1,)])


@pytest.mark.parametrize("name", ["tag_popularity_snapshot", "live_payload"])
def test_entries_per_row_does_not_affect_results(spark, corpus, corpus_dir, name):
    assert_same_rows(
        REPORTS[name](spark, corpus_dir, entries_per_row=7), MODELS[name](corpus)
    )


def test_analysis_counts_snapshot_table_rows(spark, corpus, corpus_dir):
    expected = list(MODELS["tag_popularity_job"](corpus))
    result_df = REPORTS["tag_popularity_job"](
        spark, corpus_dir, entries_per_row=len(expected) - 1
    )
    assert_same_rows(
        result_df, [(*row, n_snapshots + 1) for *row, n_snapshots in expected]
    )


def test_jsonl_import_is_idempotent(spark, tmp_path, out):
    exported = {"_id": {"$oid": "00ff"}, "id": 1, "tags": ["a", "b"]}
    export = tmp_path / "articles.jsonl"
    export.write_text(f'{json.dumps(exported)}\n\n{{"id": "2"}}\n')
    for _ in range(2):
        store.import_documents(spark, str(export), out("store"), out("rejected"))
    assert documents(spark, out("store")) == {1: exported}
    assert_same_rows(
        readers.read_articles(spark, out("store")).select("tags"), [("a, b",)]
    )
    assert_same_rows(
        Table(spark, out("rejected"), "doc string").read(), [('{"id": "2"}',)]
    )


def test_enrichment_records_articles_with_missing_details(spark, land, out):
    seed = land("articles", make_article(1, "a"), make_article(2, "b"))
    responses = land(
        "article_details",
        Detail(1, 1, 200, START, '{"tags":["x","y"],"body_text":"text"}'),
        Detail(2, 2, 404, START, "{}"),
        Detail(3, 3, 200, START, "{}"),
    )
    for _ in range(2):
        store.enrich_with_details(spark, responses, out("store"), out("missing"), seed)
    assert documents(spark, out("store")) == {
        1: {"id": 1, "tags": ["x", "y"], "body_text": "text"},
        2: {"id": 2, "tags": "b"},
    }
    assert_same_rows(Table(spark, out("missing"), "id bigint").read(), [(2,)])


def test_screening_routes_each_message_to_exactly_one_table(
    spark, corpus, corpus_dir, out
):
    log = f"{corpus_dir}/article_messages.parquet"
    for _ in range(2):
        store.screen_message_log(spark, log, out("ok"), out("bad"))
    combined_df = readers.read_messages(spark, out("ok")).union(
        readers.read_messages(spark, out("bad"))
    )
    assert_same_rows(combined_df, corpus.article_messages)


def test_analysis_replaces_only_snapshots_of_same_type(spark, land, out, monkeypatch):
    articles = land(
        "articles", make_article(1, "a, b"), make_article(2, "b"), make_article(3, None)
    )
    types = enumerate(["tag_popularity", "tag_popularity", "Tag_Popularity"])
    seed = land(
        "tag_snapshots",
        *[Snapshot(i, analysis_type, START, 0, []) for i, analysis_type in types],
    )
    for _ in range(2):
        report = analyse_popularity(spark, articles, out("snapshots"), START, seed)
    assert (report.n_articles, report.top_tags) == (3, [(1, "b", 2), (2, "a", 1)])

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("tagtide.sources.filesystem.Location.rename_to", fail)
        analyse_popularity(spark, articles, out("snapshots"), START + timedelta(days=1))
    stored_df = readers.read_snapshots(spark, out("snapshots"))
    expected = [("tag_popularity", START), ("Tag_Popularity", START)]
    assert_same_rows(stored_df.select("analysis_type", "analysis_date"), expected)


def test_analysis_is_skipped_without_a_tags_field(spark, land, out, caplog):
    articles = land(
        "articles", Article(1, "a", doc='{"title":"\\"tags\\":","team":{"tags":"a"}}')
    )
    assert (
        analyse_popularity(spark, articles, out("snapshots"), START).snapshot_id is None
    )
    assert read_dashboard(spark, out("snapshots")).isEmpty()
    assert "analysis skipped" in caplog.text and "no snapshot" in caplog.text


def test_multi_row_snapshot_is_read_as_single_snapshot(awkward_spark):
    counts = {f"tag{number}": number % 7 + 1 for number in range(25)}
    ranking_df = popularity.rank_tags(
        create_df(awkward_spark, "tag string, count bigint", counts.items())
    )
    snapshot_df = snapshots.nest_ranking(ranking_df, START, entries_per_row=10)
    assert snapshot_df.count() == 3 and snapshots.headers(snapshot_df).count() == 1
    columns = ["rank", "tag", "count"]
    assert_same_rows(
        snapshots.explode_snapshots(snapshot_df).select(columns),
        rules.rank_by_count(counts),
    )
    top_df = snapshots.get_top_entries(snapshots.get_latest_snapshot(snapshot_df))
    assert_same_rows(top_df.select(columns), rules.rank_by_count(counts)[:20])
    assert_same_rows(
        snapshots.audit_snapshots(snapshot_df), [(1, 25, 0, 0, True, True, True)]
    )


def test_audit_detects_errors_across_snapshot_rows(spark):
    rows = [(1, "t", START, 2, [{"tag": "a", "count": rank}], rank) for rank in (1, 2)]
    audit_df = snapshots.audit_snapshots(create_df(spark, schemas.SNAPSHOTS, rows))
    assert_same_rows(audit_df, [(1, 2, 0, 1, False, True, False)])


def test_single_month_backfill_leaves_other_months_unchanged(spark, land, out):
    january = "2024-01-05T00:00:00Z"
    february = "2024-02-05T00:00:00Z"
    articles = land(
        "articles", make_article(1, "a", january), make_article(2, "a", february)
    )
    backfill_history(spark, articles, out("history"))
    land("articles", make_article(3, "a", january))
    history_df = backfill_history(spark, articles, out("history"), [date(2024, 2, 1)])
    expected = [(date(2024, 1, 1), 1), (date(2024, 2, 1), 3)]
    assert_same_rows(history_df.select("month_start", "count"), expected)


def test_incremental_counts_recover_from_failure_and_are_idempotent(
    spark, land, out, monkeypatch
):
    job = IncrementalTagCounts(
        spark, land("articles", make_article(1, "a, b"), make_article(2, "b")), out("c")
    )
    log = land(
        "article_messages",
        make_message(1, id=1, tags="b, c"),
        make_message(2, id=3, tags="c"),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(job.counts, "upsert", fail)
        job.refresh(log)

    land("article_messages", make_message(3, id=3, tags="d"))
    job.refresh(log)
    assert job.refresh(log).isEmpty()
    assert_same_rows(job.counts.read(), [("b", 2), ("c", 1), ("d", 1)])


def test_read_tag_page_uses_partition_pruning(spark, land, out, capsys):
    articles = [
        make_article(i, f"Spark, x{i}", f"2024-01-0{i}T00:00:00Z") for i in range(1, 8)
    ]
    store.build_tag_index(spark, land("articles", *articles), out("index"))
    page_df = store.read_tag_page(spark, out("index"), " SPARK", page=2, per_page=3)
    assert_same_rows(page_df.select("position", "id"), [(4, 4), (5, 3), (6, 2)])
    page_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(tag,spark)" in plan
    )


_EDGE_CASE_TEXT = st.text(
    st.sampled_from(' ,"\\\r\n\t#\x00﻿a1é🧭'), min_size=1, max_size=5
)


@settings(max_examples=5, deadline=None, derandomize=True, phases=[Phase.generate])
@given(counts=st.dictionaries(_EDGE_CASE_TEXT, st.integers(1, 9), min_size=60))
def test_csv_export_is_sorted_and_lossless(spark, tmp_path_factory, counts):
    output_dir = str(tmp_path_factory.mktemp("csv") / "ranking")
    ranking_csv.write_ranking(
        create_df(spark, "tag string, count bigint", counts.items()), output_dir
    )
    assert_same_rows(ranking_csv.read_ranking(spark, output_dir), counts.items())

    records = []
    for part in sorted(Path(output_dir).glob("*.csv")):
        with part.open(encoding="utf-8", newline="") as lines:
            header, *body = csv.reader(lines)
        assert header == ["Tag", "Count"]
        records += body
    assert records == [
        [tag, str(count)] for _, tag, count in rules.rank_by_count(counts)
    ]


def test_csv_import_preserves_raw_text_of_invalid_lines(spark, land, out):
    lines = land("ranking_csv_lines", CsvLine(1, 1, "a,1"), CsvLine(1, 2, '"open,2\r'))
    exchange.import_rankings(spark, lines, out("rankings"), out("invalid"))
    assert_same_rows(
        readers.read_csv_lines(spark, out("invalid")), [(1, 2, '"open,2\r')]
    )
