"""Record-at-a-time reference implementations of feed ingestion and article store updates."""

import json
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from itertools import takewhile
from typing import NamedTuple

from tests.corpus import Corpus, Detail, Message, Page
from tests.model import rules, streams


class _Record(NamedTuple):
    run_id: int
    page: int
    pos: int
    id: int | None
    value: object
    fetched_at: datetime


def _parse_page_items(page: Page) -> list | None:
    body = rules.parse_json(page.body)
    return body if page.status == 200 and isinstance(body, list) else None


def _parse_records(pages: Iterable[Page]) -> list[_Record]:
    return [
        _Record(
            p.run_id,
            p.page,
            pos,
            rules.as_integer(rules.as_object(v).get("id")),
            v,
            p.fetched_at,
        )
        for p in pages
        for pos, v in enumerate(_parse_page_items(p) or [])
    ]


def _pages_by_run(corpus: Corpus) -> dict[int, list[Page]]:
    return rules.group_by(sorted(set(corpus.feed_pages)), lambda page: page.run_id)


def _capped_records(corpus: Corpus) -> list[_Record]:
    runs = _pages_by_run(corpus).values()
    return [
        record
        for pages in runs
        for record in _parse_records(takewhile(_parse_page_items, pages))[:5000]
    ]


def _published_records(corpus: Corpus) -> list[_Record]:
    return [record for record in _capped_records(corpus) if record.id is not None]


def _merged(
    corpus: Corpus, updates: Iterable[tuple[int, dict]]
) -> tuple[dict, Counter]:
    docs = {
        article.id: rules.parse_document(article.doc) for article in corpus.articles
    }
    update_counts = Counter()
    for article_id, update in updates:
        docs.setdefault(article_id, {}).update(update)
        update_counts[article_id] += 1
    return docs, update_counts


def _ingest_feed(corpus: Corpus) -> tuple[dict, Counter]:
    return _merged(
        corpus, [(record.id, record.value) for record in _published_records(corpus)]
    )


def _summarize_document(doc: dict) -> tuple:
    tag_list = rules.as_string_list(doc.get("tag_list"))
    published_at = doc.get("published_at")
    return (
        len(doc),
        rules.stored_tags(doc.get("tags")),
        None if tag_list is None else "|".join(tag_list),
        None if isinstance(published_at, bool) else rules.scalar_text(published_at),
    )


def _parse_updates(corpus: Corpus) -> list[tuple[int, int, dict]]:
    docs = [
        (m.msg_offset, rules.parse_document(m.msg_value))
        for m in sorted(corpus.article_messages)
    ]
    return [
        (offset, doc["id"], doc)
        for offset, doc in docs
        if rules.as_integer(doc.get("id")) is not None
    ]


def _valid_details(corpus: Corpus) -> list[Detail]:
    well_formed = {
        d for d in corpus.article_details if isinstance(rules.parse_json(d.doc), dict)
    }
    return sorted(
        (d for d in well_formed if d.status == 200),
        key=lambda d: (d.fetched_at, d.request_id),
    )


def article_page_scan(corpus):
    records = _parse_records(set(corpus.feed_pages))
    return [
        (*r[:3], isinstance(r.value, dict), r.id, rules.canonical_json(r.value))
        for r in records
    ]


def feed_until_empty_page(corpus):
    consumed_pages = [
        page
        for pages in _pages_by_run(corpus).values()
        for page in takewhile(_parse_page_items, pages)
    ]
    return [(*page[:3], page.body) for page in consumed_pages]


def ingest_cap(corpus):
    return [
        (*record[:4], rules.canonical_json(record.value))
        for record in _capped_records(corpus)
    ]


def ingest_run_report(corpus):
    for run_id, pages in _pages_by_run(corpus).items():
        stop_page = next((page for page in pages if not _parse_page_items(page)), None)
        available = _parse_records(takewhile(_parse_page_items, pages))
        ingested = available[:5000]
        ids = [record.id for record in ingested if record.id is not None]
        reason = (
            "open"
            if stop_page is None
            else "empty" if _parse_page_items(stop_page) == [] else "failed"
        )
        counts = (
            len(available),
            len(ingested),
            len(ids),
            len(set(ids)),
            len(ingested) - len(ids),
        )
        yield run_id, stop_page and stop_page.page, (
            "limit" if len(ingested) == 5000 else reason
        ), *counts


def feed_run_overlap(corpus):
    ids_by_run = rules.group_by(
        _published_records(corpus), lambda r: r.run_id, lambda r: r.id
    )
    stored_ids = {article.id for article in corpus.articles}
    seen_ids = set()
    previous_ids = set()
    for run_id in _pages_by_run(corpus):
        ids = set(ids_by_run[run_id])
        subsets = (
            ids,
            ids & stored_ids,
            (ids - stored_ids) & seen_ids,
            ids - stored_ids - seen_ids,
            ids & previous_ids,
        )
        yield run_id, *map(len, subsets)
        seen_ids, previous_ids = seen_ids | ids, ids


def article_publish(corpus):
    for offset, record in enumerate(_published_records(corpus)):
        yield offset, *record[:3], None, rules.canonical_json(
            record.value
        ), record.id, len(record.value)


def ingest_feed(corpus):
    docs, update_counts = _ingest_feed(corpus)
    stored_ids = {article.id for article in corpus.articles}
    for article_id, doc in docs.items():
        action = (
            "inserted"
            if article_id not in stored_ids
            else "updated" if update_counts[article_id] else "kept"
        )
        yield article_id, action, update_counts[article_id], *_summarize_document(doc)


def ingest_feed_stream(corpus):
    docs, _ = _ingest_feed(corpus)
    stored_ids = {article.id for article in corpus.articles}
    for article_id, runs in rules.group_by(
        _published_records(corpus), lambda r: r.id, lambda r: r.run_id
    ).items():
        yield article_id, article_id not in stored_ids, len(runs), min(runs), max(
            runs
        ), *_summarize_document(docs[article_id])[:2]


def ingest_fanout(corpus):
    docs, update_counts = _ingest_feed(corpus)
    n_rejected = len(_capped_records(corpus)) - update_counts.total()
    return [
        ("store", len(docs)),
        ("topic", update_counts.total()),
        ("quarantine", n_rejected),
    ]


def feed_to_dashboard(corpus):
    docs, _ = _ingest_feed(corpus)
    tag_strings = [rules.stored_tags(doc.get("tags")) for doc in docs.values()]
    counts = Counter(
        tag for text in tag_strings for tag in rules.split_nonempty_tags(text)
    )
    header = ("2025-07-08 00:00:00 UTC", len(counts), len(docs))
    return [(*entry, *header) for entry in rules.rank_by_count(counts)[:20]]


def feed_to_leaderboard(corpus):
    messages = [
        Message(
            offset,
            None,
            json.dumps(r.value),
            int(r.fetched_at.timestamp() // 5),
            r.fetched_at,
        )
        for offset, r in enumerate(_published_records(corpus))
    ]
    leaderboard = streams.messages_to_leaderboard(Corpus(article_messages=messages))
    for tag, count, _, last_batch, _, rank, *totals in leaderboard:
        if rank:
            yield rank, tag, count, datetime.fromtimestamp(5 * last_batch, UTC), *totals


def article_upsert(corpus):
    docs, update_counts = _merged(
        corpus, [update[1:] for update in _parse_updates(corpus)]
    )
    return [
        (
            article_id,
            update_counts[article_id],
            *_summarize_document(doc),
            rules.author(doc),
        )
        for article_id, doc in docs.items()
    ]


def enrich_store_with_details(corpus):
    stored_ids = {article.id for article in corpus.articles}
    updates = [
        (d.id, rules.parse_document(d.doc))
        for d in _valid_details(corpus)
        if d.id in stored_ids
    ]
    docs, update_counts = _merged(corpus, updates)
    for article_id, doc in docs.items():
        body = rules.string(doc.get("body_text"))
        yield article_id, update_counts[article_id], *_summarize_document(doc)[:3], (
            None if body is None else len(body)
        )


def article_detail_lookup(corpus):
    latest_by_id = {
        d.id: (True, d.request_id, d.fetched_at, d.doc) for d in _valid_details(corpus)
    }
    return [
        (a.id, *latest_by_id.get(a.id, (False, None, None, "{}")))
        for a in corpus.articles
    ]


def message_detail_join_stream(corpus):
    sent_at = {
        message.msg_offset: message.sent_at for message in corpus.article_messages
    }
    details_by_id = rules.group_by(_valid_details(corpus), lambda detail: detail.id)
    for offset, article_id, _ in _parse_updates(corpus):
        matches_in_window = (
            (d.request_id, d.fetched_at)
            for d in details_by_id[article_id]
            if 0 <= (d.fetched_at - sent_at[offset]).total_seconds() <= 3600
        )
        yield offset, article_id, *next(matches_in_window, (None, None))


def article_tag_history(corpus):
    history = {article.id: [(article.tags, None)] for article in corpus.articles}
    for offset, article_id, doc in _parse_updates(corpus):
        tags, versions = rules.stored_tags(doc.get("tags")), history.setdefault(
            article_id, []
        )
        if "tags" in doc and (not versions or versions[-1][0] != tags):
            versions.append((tags, offset))
    for article_id, versions in history.items():
        end_offsets = [offset for _, offset in versions[1:]] + [None]
        for version_number, (version, end_offset) in enumerate(
            zip(versions, end_offsets), 1
        ):
            yield article_id, version_number, *version, end_offset, end_offset is None


def incremental_tag_counts(corpus):
    old_tags = {article.id: article.tags for article in corpus.articles}
    new_tags = {row[0]: row[2] for row in article_tag_history(corpus) if row[-1]}
    columns = [Counter() for _ in range(4)]
    for article_id in new_tags:
        before = Counter(rules.split_nonempty_tags(old_tags.get(article_id)))
        after = Counter(rules.split_nonempty_tags(new_tags[article_id]))
        for column, counts in zip(
            columns, (before, after - before, before - after, after)
        ):
            column.update(counts)
    return [
        (tag, *(column[tag] for column in columns)) for tag in columns[0] | columns[3]
    ]


def batch_stream_reconciliation(corpus):
    docs, _ = _merged(Corpus(), [update[1:] for update in _parse_updates(corpus)])
    tag_strings = [rules.stored_tags(doc.get("tags")) for doc in docs.values()]
    batch_counts = Counter(
        tag for text in tag_strings for tag in rules.clean_tags(rules.split_tags(text))
    )
    occurrences_by_tag = rules.group_by(
        rules.uses(corpus), lambda occurrence: occurrence.tag
    )
    for tag in {*batch_counts, *occurrences_by_tag}:
        occurrences = occurrences_by_tag[tag]
        n_messages = len({o.offset for o in occurrences})
        ids = {o.id for o in occurrences} - {None}
        yield tag, len(occurrences), n_messages, len(ids), batch_counts[tag], len(
            occurrences
        ) - batch_counts[tag]
