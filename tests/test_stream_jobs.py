"""Tests for streaming job output between micro-batches. Malformed messages here are synthetic."""

import json
import os
import time
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from tagtide.operators import leaderboard
from tagtide.sources import schemas
from tagtide.sources.topics import Topic
from tagtide.streaming.archive import ArticleArchiveJob, CountArchiveJob
from tagtide.streaming.chains import MessagesToLeaderboard
from tagtide.streaming.firsts import FirstSeenJob, NewTagAlertsJob
from tagtide.streaming.job import Schedule
from tagtide.streaming.live import ExpiringLeaderboardJob, LeaderboardJob, read_payload
from tagtide.streaming.matching import DetailMatchJob
from tagtide.streaming.trending import TrendingJob
from tagtide.streaming.windows import BurstAlertsJob, HourlyCountsJob, SessionsJob
from tagtide.workspace import new_temp_path
from tests.compare import assert_same_rows
from tests.corpus import START, Article, CountMessage, Detail, Message
from tests.support import create_df


@pytest.fixture
def drain(out):
    return Schedule(out("progress"), drain=True)


def timestamp_at_hour(hours):
    return START + timedelta(hours=hours)


def make_message(offset, tags, batch_id=0, hours=0):
    return Message(
        offset,
        None,
        json.dumps({"id": 1, "tags": tags}),
        batch_id,
        timestamp_at_hour(hours),
    )


def make_count_message(offset, tag, count, hours=0):
    return CountMessage(
        offset, tag, json.dumps({"tag": tag, "count": count}), timestamp_at_hour(hours)
    )


def test_trending_publishes_in_rank_order_and_republishes_only_changes(
    spark, land, out, drain
):
    malformed = Message(3, None, '{"cut', 2, START)
    topic = land(
        "article_messages",
        make_message(1, "b,a,b,c", 1),
        make_message(2, 'x"y,x"y,z', 2),
        malformed,
    )
    job = TrendingJob(spark, topic, out("counts"), out("tables"), top=2)
    job.run(drain)
    job.run(drain)
    land("article_messages", make_message(4, "a", 2), make_message(5, "a", 3))
    job.run(drain)
    assert_same_rows(
        job.count_topic.read().select(
            "msg_offset", "batch_id", "rank", "msg_key", "msg_value"
        ),
        [
            (0, 1, 1, "b", '{"tag":"b","count":2}'),
            (1, 1, 2, "a", '{"tag":"a","count":1}'),
            (2, 2, 1, 'x"y', '{"tag":"x\\"y","count":2}'),
            (3, 2, 2, "z", '{"tag":"z","count":1}'),
            (4, 2, 2, "a", '{"tag":"a","count":1}'),
            (5, 3, 1, "a", '{"tag":"a","count":1}'),
        ],
    )
    assert job.published.read().count() == 5
    assert_same_rows(job.rejected.read(), [(3, 2, "invalid_json", '{"cut')])


def test_live_view_starts_empty_and_keeps_state_across_restarts(
    spark, land, out, drain
):
    malformed = CountMessage(9, "a", '{"tag":"a"', START)
    topic = land(
        "tag_count_messages",
        make_count_message(1, "b", 5),
        make_count_message(2, "a", 3),
        malformed,
    )
    job = LeaderboardJob(spark, topic, out("live"))
    assert read_payload(spark, out("live")).drop("timestamp").collect() == [
        (1, [], [], [], 0, 0)
    ]

    job.run(drain)
    land("tag_count_messages", make_count_message(10, "b", 2))
    LeaderboardJob(spark, topic, out("live")).run(drain)
    [(*payload, refreshed_at)] = job.payload.read().collect()
    assert (
        payload == [1, ["b", "a"], [2, 3], [("a", 3), ("b", 2)], 2, 5]
        and refreshed_at > 0
    )
    assert_same_rows(job.invalid.read(), [malformed])


def test_trigger_rewrites_only_changed_partitions(spark, land, out, drain):
    counts = zip("cabde", (1, 3, 2, 3, 1))
    topic = land(
        "tag_count_messages",
        *[make_count_message(n, *c) for n, c in enumerate(counts, 5)],
    )
    job = LeaderboardJob(spark, topic, out("live"), entries_per_row=2)
    job.run(drain)
    land(
        "tag_count_messages",
        *[make_count_message(n, tag, n) for n, tag in enumerate("fbg", 10)],
    )
    job.run(drain)

    for table in ("entries", "payload"):
        rewritten_dirs = Path(out("live"), table, "commit-000000001").glob("_part=*")
        assert sorted(partition_dir.name[-1] for partition_dir in rewritten_dirs) == [
            "1",
            "2",
            "3",
        ]
    top_tags = [("g", 12), ("b", 11), ("f", 10), ("a", 3), ("d", 3), ("c", 1), ("e", 1)]
    assert sorted(read_payload(spark, out("live")).drop("timestamp").collect()) == [
        (1, ["c", "a"], [1, 3], top_tags, 7, 41),
        (3, ["b", "d"], [11, 3], top_tags, 7, 41),
        (5, ["e", "f"], [1, 10], top_tags, 7, 41),
        (7, ["g"], [12], top_tags, 7, 41),
    ]

    land("tag_count_messages", make_count_message(0, "e", 99))
    job.run(drain)
    assert_same_rows(job.board().select("position", "tag"), enumerate("ecabdfg", 1))


def test_replaying_topic_does_not_duplicate_tags(spark, land, out):
    job = LeaderboardJob(
        spark, land("tag_count_messages", make_count_message(1, "a", 5)), out("live")
    )
    for checkpoint_name in ("first", "second"):
        job.run(Schedule(out(checkpoint_name), drain=True))
    assert_same_rows(job.board(), [("a", 5, 1, 1, 1, 1, 1, 5)])


def test_bigint_overflow_is_handled_by_live_view_but_raises_in_totals(
    spark, land, out, drain
):
    topic = land(
        "tag_count_messages",
        make_count_message(1, "a", 2**63 - 1),
        make_count_message(2, "b", 1),
    )
    job = LeaderboardJob(spark, topic, out("live"))
    job.run(drain)
    assert read_payload(spark, out("live")).first().total_occurrences == 2**63
    with pytest.raises(Exception, match="does not fit into 64 bits"):
        leaderboard.totals(job.entries.read()).collect()


def test_expired_tags_are_evicted_from_state_and_can_be_reinserted(
    spark, land, out, drain
):
    topic = land(
        "tag_count_messages",
        make_count_message(1, "a", 5),
        make_count_message(2, "b", 1, hours=1),
    )
    job = ExpiringLeaderboardJob(spark, topic, out("live"))
    job.run(drain)
    land("tag_count_messages", make_count_message(3, "c", 2, hours=25))
    job.run(drain)
    assert_same_rows(job.entries.read().select("tag"), ["b", "c"])
    land(
        "tag_count_messages",
        make_count_message(4, "a", 3, hours=2),
        make_count_message(5, "c", 9),
    )
    job.run(drain)
    assert_same_rows(
        job.board(),
        [(1, "a", 3, timestamp_at_hour(2)), (2, "b", 1, timestamp_at_hour(1))],
    )


def test_file_with_month_old_mtime_is_archived(spark, land, out, drain):
    job = ArticleArchiveJob(
        spark, land("article_messages", make_message(1, "a")), out("archive")
    )
    job.run(drain)
    month_ago = time.time() - timedelta(days=30).total_seconds()
    os.utime(
        f"{land('article_messages', make_message(2, 'b'))}/1.parquet",
        (month_ago, month_ago),
    )
    job.run(drain)
    assert_same_rows(job.read().select("msg_offset"), [(1,), (2,)])


def test_files_within_commit_are_consumed_in_offset_order(
    spark, awkward_spark, out, drain
):
    messages = [Message(0, None, f'{{"id":{n // 150}}}', n, START) for n in range(400)]
    topic = Topic(awkward_spark, out("topic"), schemas.ARTICLE_MESSAGES)
    topic.publish(
        create_df(awkward_spark, topic.schema, messages).drop("msg_offset"),
        ["batch_id"],
    )
    mtimes = [
        file.stat().st_mtime for file in sorted(Path(out("topic")).rglob("*.parquet"))
    ]
    assert len(mtimes) == 4 and mtimes == sorted(set(mtimes))

    job = FirstSeenJob(spark, out("topic"), out("first"))
    job.run(replace(drain, files_per_trigger=1))
    assert_same_rows(job.passed.read().select("msg_offset"), [(0,), (150,), (300,)])


def test_tag_stored_during_downtime_still_triggers_alert(spark, land, out, drain):
    topic = land("article_messages", make_message(1, "old"))
    store = land("articles", Article(1, "old"))
    NewTagAlertsJob(spark, topic, store, out("alerts")).run(drain)
    land("articles", Article(2, "new"))
    land("article_messages", make_message(2, "new, old"))
    job = NewTagAlertsJob(spark, topic, store, out("alerts"))
    job.run(drain)
    assert_same_rows(job.alerts.read().select("tag", "msg_offset"), [("new", 2)])


def test_triggers_clean_up_scratch_tables(spark, land, out, drain):
    scratch_dir = Path(new_temp_path(spark, "probe").removeprefix("file:")).parent
    paths_before = set(scratch_dir.glob("*"))
    HourlyCountsJob(
        spark, land("article_messages", make_message(1, "a")), out("hours")
    ).run(drain)
    assert scratch_dir.exists() and set(scratch_dir.glob("*")) == paths_before


def test_chained_jobs_run_with_processing_time_trigger(spark, land, out):
    chain = MessagesToLeaderboard(
        spark, land("article_messages", make_message(1, "a,a", 1)), out("c")
    )
    queries = chain.start(Schedule(out("progress"), interval="200 milliseconds"))
    try:
        land("article_messages", make_message(2, "a,b\\", 2))
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_same_rows(
        chain.leaderboard.board().select("tag", "count"), [("a", 1), ("b\\", 1)]
    )


def test_only_first_start_skips_to_latest_offset(spark, land, out):
    job = ArticleArchiveJob(
        spark, land("article_messages", make_message(1, "old")), out("archive")
    )
    from_latest = Schedule(out("progress"), drain=True, from_latest=True)
    job.run(from_latest)
    new_messages = [make_message(2, "a", hours=-1), Message(3, "key", None, 0, START)]
    land("article_messages", *new_messages)
    job.run(from_latest)
    job.run(from_latest)
    assert_same_rows(job.read(), [(*row, row.sent_at.date()) for row in new_messages])


def test_count_archive_quarantines_malformed_messages(spark, land, out, drain):
    malformed = CountMessage(2, 'a"b', '{"tag":"a"b","count":1}', START)
    topic = land("tag_count_messages", make_count_message(1, "", 0), malformed)
    job = CountArchiveJob(spark, topic, out("archive"))
    job.run(drain)
    job.run(drain)
    assert_same_rows(job.read(), [(1, "", 0, START)])
    assert_same_rows(job.read_invalid(), [malformed])


def test_late_messages_are_routed_to_side_table(spark, land, out, drain):
    same_batch = make_message(2, "a", 1, hours=0)
    at_watermark = make_message(3, "a", 2, hours=4)
    late = make_message(4, "a", 2, hours=3.99)
    topic = land("article_messages", make_message(1, "a", 1, hours=5))
    job = HourlyCountsJob(spark, topic, out("hours"))
    job.run(drain)
    land("article_messages", same_batch, at_watermark, late)
    job.run(drain)
    assert_same_rows(job.late.read(), [late])


def test_late_message_merges_two_sessions(spark, land, out, drain):
    topic = land(
        "article_messages", make_message(1, "a"), make_message(2, "a", hours=4)
    )
    job = SessionsJob(spark, topic, out("sessions"))
    job.run(drain)
    assert job.sessions.read().count() == 2
    land("article_messages", make_message(3, "a,A", hours=2))
    job.run(drain)
    assert_same_rows(
        job.sessions.read(), [("a", timestamp_at_hour(0), timestamp_at_hour(4), 3, 4)]
    )


def test_late_messages_retract_burst_alert(spark, land, out, drain):
    topic = land(
        "article_messages",
        *[make_message(offset, "a", hours=24) for offset in range(3)],
    )
    job = BurstAlertsJob(spark, topic, out("bursts"))
    job.run(drain)
    assert_same_rows(job.alerts.read(), [("a", timestamp_at_hour(24), 3, 0)])
    land("article_messages", *[make_message(offset, "a") for offset in range(3, 18)])
    job.run(drain)
    assert_same_rows(job.alerts.read(), [("a", timestamp_at_hour(0), 15, 0)])


def test_match_is_replaced_only_by_earlier_response(spark, land, out, drain):
    responses = land("article_details", Detail(1, 1, 200, timestamp_at_hour(1), "{}"))
    job = DetailMatchJob(
        spark, land("article_messages", make_message(7, "a")), responses, out("match")
    )
    job.run(drain)
    for request_id, hours in ((2, 0.5), (3, 0.75)):
        land(
            "article_details",
            Detail(request_id, 1, 200, timestamp_at_hour(hours), "{}"),
        )
        job.run(drain)
        assert_same_rows(
            job.matches.read().select("msg_offset", "request_id"), [(7, 2)]
        )
