"""Reference implementations of the article store, snapshot and CSV ranking reports."""

import math
import re
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from itertools import pairwise

from tests.corpus import Corpus, Snapshot
from tests.model import rules

_AS_OF = datetime(2025, 7, 8, tzinfo=UTC)


def _counts(corpus: Corpus) -> Counter:
    return Counter(
        tag
        for article in corpus.articles
        for tag in rules.split_nonempty_tags(article.tags)
    )


def _tag_date_pairs(corpus: Corpus) -> list[tuple[str, date]]:
    dated_tags = [
        (rules.parse_timestamp(article.published_at), article.tags)
        for article in corpus.articles
    ]
    return [
        (tag, time.date())
        for time, tags in dated_tags
        if time
        for tag in rules.split_nonempty_tags(tags)
    ]


def _days_by_tag(corpus: Corpus) -> dict[str, list[date]]:
    return rules.group_by(
        _tag_date_pairs(corpus), lambda pair: pair[0], lambda pair: pair[1]
    )


def _articles_by_tag(corpus: Corpus) -> dict:
    pairs = [
        (tag, article)
        for article in corpus.articles
        for tag in rules.tag_set(article.tags)
    ]
    return rules.group_by(pairs, lambda pair: pair[0], lambda pair: pair[1])


def _snapshots_by_type(corpus: Corpus) -> dict[str, list[Snapshot]]:
    sorted_snapshots = sorted(
        corpus.tag_snapshots, key=lambda s: (s.analysis_date, s.snapshot_id)
    )
    return rules.group_by(sorted_snapshots, lambda snapshot: snapshot.analysis_type)


def _entries(snapshot: Snapshot) -> list[tuple]:
    return [
        (e["tag"], e["count"]) if e else (None, None) for e in snapshot.tag_counts or []
    ]


def _complete_entries(snapshot: Snapshot) -> list[tuple]:
    return [entry for entry in _entries(snapshot) if None not in entry]


def _summarize_snapshot(s: Snapshot) -> tuple:
    timestamp = rules.format_timestamp(s.analysis_date)
    return s.analysis_type, s.snapshot_id, timestamp, s.total_tags, len(_entries(s))


def _parse_csv_fields(line: str) -> list[str] | None:
    """Parse a CSV line into unquoted fields, or return None if its quoting is malformed."""
    fields = []
    for token in line.split(","):
        if fields and fields[-1].count('"') % 2:
            fields[-1] += "," + token
        else:
            fields.append(token)
    unquoted = [
        f[1:-1] if len(f) > 1 and f[0] == f[-1] == '"' else None for f in fields
    ]
    if any(
        '"' in (f if u is None else u.replace('""', ""))
        for f, u in zip(fields, unquoted)
    ):
        return None
    return [f if u is None else u.replace('""', '"') for f, u in zip(fields, unquoted)]


def article_store_scan(corpus):
    return [
        (article.id, article.tags, article.published_at) for article in corpus.articles
    ]


def analysis_input_guard(corpus):
    n_with_tags = sum(
        "tags" in rules.parse_document(article.doc) for article in corpus.articles
    )
    return [(len(corpus.articles), n_with_tags, n_with_tags > 0)]


def corpus_totals(corpus):
    counts = _counts(corpus)
    n_tagged = sum(bool(rules.split_nonempty_tags(a.tags)) for a in corpus.articles)
    return [(*analysis_input_guard(corpus)[0], n_tagged, len(counts), counts.total())]


def explode_tags(corpus):
    return [(a.id, tag) for a in corpus.articles for tag in rules.split_tags(a.tags)]


def drop_empty_tags(corpus):
    return [row for row in explode_tags(corpus) if row[1]]


def split_tags_batch(corpus):
    return [
        (a.id, *entry)
        for a in corpus.articles
        for entry in enumerate(rules.split_nonempty_tags(a.tags))
    ]


def tag_counts(corpus):
    return list(_counts(corpus).items())


def tag_counts_csv(corpus):
    return tag_counts(corpus)


def tag_ranking(corpus):
    return rules.rank_by_count(_counts(corpus))


def top_tags(corpus):
    return tag_ranking(corpus)[:100]


def tag_concentration(corpus):
    counts = list(_counts(corpus).values())
    for threshold in set(counts):
        top_counts = [count for count in counts if count >= threshold]
        yield threshold, counts.count(threshold), len(top_counts), sum(
            top_counts
        ) / sum(counts)


def tag_popularity_snapshot(corpus):
    ranking = tag_ranking(corpus)
    return [("tag_popularity", _AS_OF, len(ranking), *entry) for entry in ranking]


def article_store_migration(corpus):
    for article_id, tags, tag_list, *unchanged in corpus.articles:
        parsed_tags = rules.split_nonempty_tags(tags)
        tag_list_str = (
            None if tag_list is None else "|".join(t for t in tag_list if t is not None)
        )
        yield "json", article_id, tags, len(parsed_tags), tag_list_str, *unchanged
        yield "orc", article_id, None if tags is None else ",".join(parsed_tags), len(
            parsed_tags
        ), tag_list_str, *unchanged


def snapshot_upsert(corpus):
    if not analysis_input_guard(corpus)[0][2]:
        return snapshot_summary(corpus)
    new_id = (
        max((snapshot.snapshot_id for snapshot in corpus.tag_snapshots), default=0) + 1
    )
    n_tags = len(_counts(corpus))
    other_snapshots = [
        row for row in snapshot_summary(corpus) if row[0] != "tag_popularity"
    ]
    return [
        *other_snapshots,
        ("tag_popularity", new_id, rules.format_timestamp(_AS_OF), n_tags, n_tags),
    ]


def tag_popularity_job(corpus):
    ranking = tag_ranking(corpus) if analysis_input_guard(corpus)[0][2] else []
    header = (_AS_OF, len(ranking), len(corpus.articles), len(snapshot_upsert(corpus)))
    return [(*entry, *header) for entry in ranking]


def ranking_csv_import(corpus):
    for export_id, line_no, text in set(corpus.ranking_csv_lines):
        line = (
            (text or "")
            .removesuffix("\r")
            .removeprefix("\ufeff" if line_no == 1 else "")
        )
        if line and (line_no, line) != (1, "Tag,Count"):
            match _parse_csv_fields(line):
                case [tag, count] if tag and re.fullmatch("[0-9]{1,18}", count):
                    yield export_id, line_no, True, tag, int(count)
                case _:
                    yield export_id, line_no, False, None, None


def snapshot_summary(corpus):
    return [_summarize_snapshot(snapshot) for snapshot in corpus.tag_snapshots]


def latest_snapshot(corpus):
    return [
        (*_summarize_snapshot(history[-1]), len(history) - 1)
        for history in _snapshots_by_type(corpus).values()
    ]


def dashboard_top_tags(corpus):
    for latest in _snapshots_by_type(corpus)["tag_popularity"][-1:]:
        entries = sorted(
            _complete_entries(latest), key=lambda entry: (-entry[1], entry[0])
        )
        for rank, entry in enumerate(entries[:20], 1):
            yield rank, *entry, rules.format_timestamp(
                latest.analysis_date
            ), latest.total_tags


def snapshot_top_tags(corpus):
    return [row[:3] for row in dashboard_top_tags(corpus)]


def unnest_snapshot(corpus):
    for snapshot in corpus.tag_snapshots:
        yield from (
            (*snapshot[:3], rank, *e) for rank, e in enumerate(_entries(snapshot), 1)
        )


def snapshot_audit(corpus):
    for snapshot in corpus.tag_snapshots:
        n_entries = len(_entries(snapshot))
        valid_entries = [
            (tag, count)
            for tag, count in _complete_entries(snapshot)
            if tag and count >= 1
        ]
        error_counts = (
            n_entries - len(valid_entries),
            len(valid_entries) - len(dict(valid_entries)),
        )
        checks = (
            all(a[1] >= b[1] for a, b in pairwise(valid_entries)),
            snapshot.total_tags == n_entries,
        )
        yield snapshot.snapshot_id, n_entries, *error_counts, *checks, all(
            checks
        ) and not any(error_counts)


def snapshot_rank_changes(corpus):
    def rank_entries(snapshot: Snapshot) -> dict:
        max_counts = dict(sorted(_complete_entries(snapshot)))
        return {
            tag: (rank, count) for rank, tag, count in rules.rank_by_count(max_counts)
        }

    for history in _snapshots_by_type(corpus).values():
        for previous, snapshot in pairwise(history):
            old_ranking = rank_entries(previous)
            new_ranking = rank_entries(snapshot)
            for tag in {*old_ranking, *new_ranking}:
                old = old_ranking.get(tag, (None, None))
                new = new_ranking.get(tag, (None, None))
                if tag in old_ranking and tag in new_ranking:
                    movement = (
                        "up"
                        if new[0] < old[0]
                        else "down" if new[0] > old[0] else "same"
                    )
                else:
                    movement = "entered" if tag in new_ranking else "left"
                yield snapshot.snapshot_id, previous.snapshot_id, tag, *new, *old, movement


def snapshot_plus_stream_counts(corpus):
    latest = _snapshots_by_type(corpus)["tag_popularity"][-1:]
    snapshot_counts = Counter()
    stream_counts = Counter()
    for tag, count in (
        entry for snapshot in latest for entry in _complete_entries(snapshot)
    ):
        snapshot_counts[rules.normalize(tag)] += count
    excluded_ids = {None, *(article.id for article in corpus.articles)}
    for article_id, occurrences in rules.group_by(
        rules.uses(corpus), lambda occ: occ.id
    ).items():
        if article_id not in excluded_ids and all(
            occurrences[0].sent_at > s.analysis_date for s in latest
        ):
            stream_counts.update(
                {occ.tag for occ in occurrences if occ.offset == occurrences[0].offset}
            )
    totals = {
        tag: snapshot_counts[tag] + stream_counts[tag]
        for tag in {*snapshot_counts, *stream_counts}
        if tag
    }
    return [
        (rank, tag, snapshot_counts[tag], stream_counts[tag], n)
        for rank, tag, n in rules.rank_by_count(totals)
    ]


def tag_ranking_by_period(corpus):
    periods = [
        (grain, date(day.year, (day.month - 1) // months * months + 1, 1), tag)
        for tag, day in _tag_date_pairs(corpus)
        for grain, months in (("month", 1), ("quarter", 3), ("year", 12))
    ]
    for period, tags in rules.group_by(
        periods, lambda row: row[:2], lambda row: row[2]
    ).items():
        yield from (
            (*period, *e, e[2] / len(tags)) for e in rules.rank_by_count(Counter(tags))
        )


def snapshot_backfill(corpus):
    timestamps = filter(
        None,
        (rules.parse_timestamp(article.published_at) for article in corpus.articles),
    )
    tag_dates = _tag_date_pairs(corpus)
    for month in {ts.date().replace(day=1) for ts in timestamps}:
        counts = Counter(tag for tag, day in tag_dates if day.replace(day=1) <= month)
        yield from (
            (month, *entry, len(counts)) for entry in rules.rank_by_count(counts)
        )


def tag_rolling_counts(corpus):
    for tag, days in _days_by_tag(corpus).items():
        for day in set(days):
            ages = [(day - other).days for other in days if other <= day]
            yield tag, day, *(
                sum(age < window_days for age in ages) for window_days in (1, 7, 28)
            ), len(ages)


def rising_tags(corpus):
    weekly_counts = Counter(
        (day - timedelta(day.weekday()), tag) for tag, day in _tag_date_pairs(corpus)
    )
    for week, keys in rules.group_by(weekly_counts, lambda key: key[0]).items():
        gains = {
            tag: weekly_counts[week, tag] - weekly_counts[week - timedelta(7), tag]
            for _, tag in keys
        }
        for rank, tag, gain in rules.rank_by_count(+Counter(gains))[:10]:
            prev_count = weekly_counts[week, tag] - gain
            yield week, rank, tag, prev_count + gain, prev_count, gain, (
                gain / prev_count if prev_count else None
            )


def tag_lifecycle(corpus):
    for tag, days in _days_by_tag(corpus).items():
        active_days = sorted(set(days))
        max_gap = max(
            ((next_day - day).days - 1 for day, next_day in pairwise(active_days)),
            default=0,
        )
        _, *peak = rules.rank_by_count(Counter(day.replace(day=1) for day in days))[0]
        yield tag, active_days[0], active_days[-1], len(active_days), len(
            days
        ), max_gap, *peak


def article_tag_index(corpus):
    min_timestamp = datetime.min.replace(tzinfo=UTC)
    for tag, articles in _articles_by_tag(corpus).items():
        entries = [
            (article.id, rules.parse_timestamp(article.published_at))
            for article in articles
        ]
        entries.sort(
            key=lambda entry: (entry[1] or min_timestamp, entry[0]), reverse=True
        )
        yield from (
            (tag, *entry, position) for position, entry in enumerate(entries, 1)
        )


def top_articles_per_tag(corpus):
    for tag, articles in _articles_by_tag(corpus).items():
        docs = {article.id: rules.parse_document(article.doc) for article in articles}
        scores = {
            article_id: rules.as_integer(doc.get("reactions"))
            for article_id, doc in docs.items()
        }
        valid_scores = {
            article_id: score
            for article_id, score in scores.items()
            if score is not None
        }
        for rank, article_id, reactions in rules.rank_by_count(valid_scores)[:3]:
            yield tag, rank, article_id, reactions, rules.string(
                docs[article_id].get("title")
            )


def tag_engagement(corpus):
    for tag, articles in _articles_by_tag(corpus).items():
        docs = [rules.parse_document(article.doc) for article in articles]
        values = [rules.as_integer(doc.get("reactions")) for doc in docs]
        reactions = sorted(value for value in values if value is not None)
        statistics = [None] * 3
        if reactions:
            percentiles = [
                reactions[math.ceil(len(reactions) * p / 100) - 1] for p in (50, 90)
            ]
            statistics = [sum(reactions) / len(reactions), *percentiles]
        yield tag, len(docs), len(set(map(rules.author, docs)) - {None}), len(
            reactions
        ), *statistics


def author_tag_profiles(corpus):
    by_author = rules.group_by(
        corpus.articles, lambda a: rules.author(rules.parse_document(a.doc))
    )
    by_author.pop(None, None)
    for user_id, articles in by_author.items():
        counts = Counter(
            tag for article in articles for tag in rules.tag_set(article.tags)
        )
        profile = (None, 0, None)
        if counts:
            herfindahl_index = (
                sum(count**2 for count in counts.values()) / counts.total() ** 2
            )
            profile = (*rules.rank_by_count(counts)[0][1:], herfindahl_index)
        yield user_id, len(articles), len(counts), *profile


def tag_field_conflicts(corpus):
    for article in corpus.articles:
        if article.tags is not None and article.tag_list is not None:
            string_tags, list_tags = rules.tag_set(article.tags), set(
                rules.clean_tags(article.tag_list)
            )
            if string_tags != list_tags:
                diffs = (
                    "|".join(sorted(diff))
                    for diff in (string_tags - list_tags, list_tags - string_tags)
                )
                yield article.id, *diffs, len(string_tags & list_tags)


def tag_spelling_variants(corpus):
    for tag, rows in rules.group_by(
        tag_ranking(corpus), lambda r: rules.normalize(r[1])
    ).items():
        if tag and len(rows) > 1:
            total = sum(row[2] for row in rows)
            yield from ((tag, *row[1:], total, row is rows[0]) for row in rows)
