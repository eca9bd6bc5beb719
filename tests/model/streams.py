"""Reference implementations of the reports on either topic, computed over the full log at once."""

from collections import Counter
from datetime import timedelta
from itertools import groupby

from tests.corpus import Corpus
from tests.model import rules

_HOUR = timedelta(hours=1)
_JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}


def _occurrences_by_tag(corpus: Corpus) -> dict[str, list[rules.TagOccurrence]]:
    return rules.group_by(rules.uses(corpus), lambda occ: occ.tag)


def _count_distinct_messages(occurrences: list[rules.TagOccurrence]) -> int:
    return len({occ.offset for occ in occurrences})


def _tag_counts_by_batch(corpus: Corpus) -> dict[int, Counter]:
    tags = rules.group_by(
        rules.uses(corpus), lambda occ: occ.batch_id, lambda occ: occ.tag
    )
    return {batch_id: Counter(tags[batch_id]) for batch_id in sorted(tags)}


def _explode_raw_tags(corpus: Corpus, *sources: str) -> list[tuple]:
    return [
        (m.msg_offset, *entry)
        for m in corpus.article_messages
        for entry in enumerate(
            tag for name in sources for tag in rules.raw_tags(m.msg_value)[name]
        )
    ]


def _replay_leaderboard(updates: list[tuple]) -> list[tuple]:
    """Replay `(seq, tag, count)` updates into a dict, which preserves first-seen tag order."""
    state = {}
    for seq, tag, count in updates:
        state[tag] = (count, state[tag][1] if tag in state else seq, seq)
    top_tags = sorted(state, key=lambda tag: -state[tag][0])[:10]
    totals = (len(state), sum(entry[0] for entry in state.values()))
    return [
        (
            tag,
            *entry,
            position,
            top_tags.index(tag) + 1 if tag in top_tags else None,
            *totals,
        )
        for position, (tag, entry) in enumerate(state.items(), 1)
    ]


def decode_articles(corpus):
    for message in corpus.article_messages:
        value = rules.parse_json(message.msg_value)
        doc = rules.as_object(value)
        yield (
            message.msg_offset,
            *(isinstance(value, dict), "tags" in doc, "tag_list" in doc),
            *(
                rules.as_integer(doc.get("id")),
                rules.author(doc),
                rules.as_integer(doc.get("reactions")),
            ),
            *(
                rules.string(doc.get("title")),
                rules.parse_timestamp(doc.get("published_at")),
            ),
        )


def article_field_profile(corpus):
    values = {
        m.msg_offset: rules.parse_json(m.msg_value) for m in corpus.article_messages
    }
    docs = {offset: doc for offset, doc in values.items() if isinstance(doc, dict)}
    fields = [
        (k, _JSON_TYPES[type(v)], offset)
        for offset, doc in docs.items()
        for k, v in doc.items()
    ]
    for key, offsets in rules.group_by(
        fields, lambda row: row[:2], lambda row: row[2]
    ).items():
        yield *key, len(offsets), min(offsets), max(offsets), len(offsets) / len(docs)


def reject_malformed_articles(corpus):
    for message in corpus.article_messages:
        if reason := rules.reject_reason(message.msg_value):
            yield message.msg_offset, message.batch_id, reason, message.msg_value


def tags_from_list(corpus):
    return _explode_raw_tags(corpus, "tag_list")


def tags_from_string(corpus):
    return _explode_raw_tags(corpus, "tags")


def merge_tag_sources(corpus):
    return _explode_raw_tags(corpus, "tag_list", "tags")


def normalize_tags(corpus):
    return [(*row, rules.normalize(row[-1])) for row in merge_tag_sources(corpus)]


def extract_tags(corpus):
    for message in corpus.article_messages:
        sources = rules.raw_tags(message.msg_value).items()
        cleaned_tags = [
            (source, tag) for source, tags in sources for tag in rules.clean_tags(tags)
        ]
        yield from (
            (message.msg_offset, pos, *entry) for pos, entry in enumerate(cleaned_tags)
        )


def article_stream_source(corpus):
    for day, messages in rules.group_by(
        corpus.article_messages, lambda m: m.sent_at.date()
    ).items():
        values, offsets = [m.msg_value for m in messages], [
            m.msg_offset for m in messages
        ]
        n_bytes = sum(len(value.encode()) for value in values if value)
        yield day, len(messages), values.count(None), n_bytes, min(offsets), max(
            offsets
        )


def microbatch_tag_counts(corpus):
    groups = rules.group_by(rules.uses(corpus), lambda occ: (occ.batch_id, occ.tag))
    return [
        (*key, len(group), _count_distinct_messages(group))
        for key, group in groups.items()
    ]


def microbatch_summary(corpus):
    batches = _tag_counts_by_batch(corpus)
    for batch_id, messages in rules.group_by(
        corpus.article_messages, lambda m: m.batch_id
    ).items():
        counts = batches.get(batch_id, Counter())
        n_rejected = sum(
            bool(rules.reject_reason(message.msg_value)) for message in messages
        )
        yield batch_id, len(messages), n_rejected, len(counts), counts.total()


def microbatch_top_tags(corpus):
    batches = _tag_counts_by_batch(corpus).items()
    return [
        (batch, *entry)
        for batch, counts in batches
        for entry in rules.rank_by_count(counts)[:10]
    ]


def trending_tags_stream(corpus):
    for batch_id, rank, tag, count in microbatch_top_tags(corpus):
        yield batch_id, rank, tag, count, rules.compact_json(
            {"tag": tag, "count": count}
        )


def tag_count_publish(corpus):
    return [
        (offset, row[2], row[4])
        for offset, row in enumerate(trending_tags_stream(corpus))
    ]


def messages_to_leaderboard(corpus):
    return _replay_leaderboard(
        [(batch, tag, count) for batch, _, tag, count in microbatch_top_tags(corpus)]
    )


def trending_streaks(corpus):
    batches = list(_tag_counts_by_batch(corpus))
    for tag, rows in rules.group_by(
        microbatch_top_tags(corpus), lambda row: row[2]
    ).items():
        entries = {batch_id: (rank, count) for batch_id, rank, _, count in rows}
        for is_trending, streak in groupby(batches, entries.__contains__):
            if is_trending:
                streak = list(streak)
                ranks, counts = zip(*(entries[batch_id] for batch_id in streak))
                yield tag, streak[0], streak[-1], len(streak), min(ranks), sum(counts)


def leaderboard_staleness(corpus):
    batches = _tag_counts_by_batch(corpus)
    for tag, rows in rules.group_by(
        microbatch_top_tags(corpus), lambda row: row[2]
    ).items():
        last_batch, _, _, published_count = rows[-1]
        batch_lag = sum(batch > last_batch for batch in batches)
        current_count = batches[max(batches)][tag]
        true_total = sum(counts[tag] for counts in batches.values())
        yield tag, last_batch, published_count, batch_lag, current_count, sum(
            row[3] for row in rows
        ), true_total


def tag_count_stream_source(corpus):
    for message in sorted(corpus.tag_count_messages):
        doc = rules.parse_document(message.msg_value)
        tag = rules.string(doc.get("tag"))
        count = rules.as_integer(doc.get("count"))
        if tag is not None and count is not None:
            yield message.msg_offset, tag, count, message.sent_at


def live_leaderboard_stream(corpus):
    return _replay_leaderboard([row[:3] for row in tag_count_stream_source(corpus)])


def live_tag_state(corpus):
    return [row[:4] for row in live_leaderboard_stream(corpus)]


def live_totals(corpus):
    state = live_tag_state(corpus)
    return [(len(state), sum(row[1] for row in state))]


def live_top_tags(corpus):
    return sorted(
        (row[5], *row[:2]) for row in live_leaderboard_stream(corpus) if row[5]
    )


def live_payload(corpus):
    return [(row[4], *row[:2], *row[5:]) for row in live_leaderboard_stream(corpus)]


def live_totals_history(corpus):
    state = {}
    for offset, tag, count, _ in tag_count_stream_source(corpus):
        previous, state[tag] = state.get(tag), count
        yield offset, tag, count, previous, len(state), sum(state.values())


def expiring_leaderboard_stream(corpus):
    updates = list(tag_count_stream_source(corpus))
    counts, updated_at = ({row[1]: row[index] for row in updates} for index in (2, 3))
    max_event_time = max((row[3] for row in updates), default=None)
    unexpired_counts = {
        tag: counts[tag]
        for tag in counts
        if max_event_time - updated_at[tag] <= 24 * _HOUR
    }
    return [
        (rank, tag, count, updated_at[tag])
        for rank, tag, count in rules.rank_by_count(unexpired_counts)
    ]


def running_tag_totals_stream(corpus):
    for tag, occurrences in _occurrences_by_tag(corpus).items():
        batches = [occ.batch_id for occ in occurrences]
        yield tag, len(occurrences), _count_distinct_messages(occurrences), min(
            batches
        ), max(batches)


def current_tag_counts_stream(corpus):
    tags_by_article = {}
    for _, _, value, _, _ in sorted(corpus.article_messages):
        doc = rules.parse_document(value)
        if not rules.reject_reason(value) and doc.keys() & {"tags", "tag_list"}:
            tags_by_article[rules.as_integer(doc.get("id"))] = set(
                rules.message_tags(value)
            )
    tags_by_article.pop(None, None)
    return rules.rank_by_count(
        Counter(tag for tags in tags_by_article.values() for tag in tags)
    )


def decayed_tag_scores_stream(corpus):
    max_event_time = max((occ.sent_at for occ in rules.uses(corpus)), default=None)
    for tag, occurrences in _occurrences_by_tag(corpus).items():
        score = sum(
            0.5 ** ((max_event_time - occ.sent_at) / (6 * _HOUR)) for occ in occurrences
        )
        yield tag, score, len(occurrences), max(occ.sent_at for occ in occurrences)


def first_seen_articles_stream(corpus):
    seen_ids = {None}
    for offset, _, value, batch_id, sent_at in sorted(corpus.article_messages):
        article_id = rules.as_integer(rules.parse_document(value).get("id"))
        if article_id not in seen_ids and not rules.reject_reason(value):
            seen_ids.add(article_id)
            yield article_id, offset, batch_id, sent_at, "|".join(
                sorted(set(rules.message_tags(value)))
            )


def new_tag_alerts_stream(corpus):
    list_tags = {
        tag
        for article in corpus.articles
        for tag in rules.clean_tags(article.tag_list or [])
    }
    known_tags = list_tags.union(
        *(rules.tag_set(article.tags) for article in corpus.articles)
    )
    return [
        occurrences[0][:5]
        for tag, occurrences in _occurrences_by_tag(corpus).items()
        if tag not in known_tags
    ]


def hourly_tag_counts_stream(corpus):
    event_times = rules.group_by(
        corpus.article_messages, lambda m: m.batch_id, lambda m: m.sent_at
    )
    max_event_times = {batch_id: max(times) for batch_id, times in event_times.items()}

    def is_late(occ: rules.TagOccurrence) -> bool:
        return any(
            b < occ.batch_id and time - occ.sent_at > _HOUR
            for b, time in max_event_times.items()
        )

    groups = rules.group_by(
        rules.uses(corpus), lambda occ: (occ.hour, occ.tag), is_late
    )
    return [
        (*key, late_flags.count(False), late_flags.count(True))
        for key, late_flags in groups.items()
    ]


def sliding_trending_stream(corpus):
    windowed_tags = [
        (occ.hour - lag * _HOUR, occ.tag)
        for occ in rules.uses(corpus)
        for lag in range(6)
    ]
    for window_start, tags in rules.group_by(
        windowed_tags, lambda row: row[0], lambda row: row[1]
    ).items():
        yield from (
            (window_start, *entry) for entry in rules.rank_by_count(Counter(tags))[:10]
        )


def tag_burst_alerts_stream(corpus):
    for tag, occurrences in _occurrences_by_tag(corpus).items():
        hourly_counts = Counter(
            hour for hour, _ in {(occ.hour, occ.offset) for occ in occurrences}
        )
        for hour, count in hourly_counts.items():
            baseline_count = sum(
                hourly_counts[hour - lag * _HOUR] for lag in range(1, 25)
            )
            if count >= 3 and count * 24 > 5 * baseline_count:
                yield tag, hour, count, baseline_count


def tag_sessions_stream(corpus):
    for tag, occurrences in _occurrences_by_tag(corpus).items():
        sessions = []
        for occ in sorted(occurrences, key=lambda occ: occ.sent_at):
            if not sessions or occ.sent_at - sessions[-1][-1].sent_at > 2 * _HOUR:
                sessions.append([])
            sessions[-1].append(occ)
        yield from (
            (tag, s[0].sent_at, s[-1].sent_at, _count_distinct_messages(s), len(s))
            for s in sessions
        )
