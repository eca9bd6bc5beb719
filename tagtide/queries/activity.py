"""Reports from the stateful streaming jobs that consume the article topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagtide.functions import tags
from tagtide.operators import messages
from tagtide.operators.ordering import ranking_order, with_rank
from tagtide.queries import sql
from tagtide.queries.inputs import Inputs
from tagtide.streaming.firsts import FirstSeenJob, NewTagAlertsJob
from tagtide.streaming.matching import DetailMatchJob
from tagtide.streaming.totals import (
    CurrentCountsJob,
    DecayedScoresJob,
    RunningTotalsJob,
)
from tagtide.streaming.windows import (
    BurstAlertsJob,
    HourlyCountsJob,
    SessionsJob,
    SlidingTrendingJob,
)


def running_tag_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact tag totals across all batches, which the published top tens cannot provide."""
    job = Inputs(spark, data_dir).drained(RunningTotalsJob, "article_messages")
    return job.totals.read()


RUNNING_TAG_TOTALS_STREAM_SQL = f"""WITH {sql.MESSAGE_TAGS}
SELECT tag, count(*) AS count, count(DISTINCT msg_offset) AS n_messages,
       min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM uses GROUP BY tag"""


def current_tag_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tags by current article count, retracting tags that were removed by edits."""
    job = Inputs(spark, data_dir).drained(CurrentCountsJob, "article_messages")
    counts = job.counts.read()
    return with_rank(counts, ranking_order("n_articles")).select(
        "rank", "tag", "n_articles"
    )


CURRENT_TAG_COUNTS_STREAM_SQL = f"""WITH {sql.MESSAGE_TAGS}
SELECT row_number() OVER (ORDER BY count(DISTINCT id) DESC, tag) AS rank, tag,
       count(DISTINCT id) AS n_articles
FROM uses
WHERE msg_offset IN (
    SELECT max(msg_offset) FROM screened
    WHERE reject_reason IS NULL AND id IS NOT NULL
      AND list_has_any(json_keys(parsed), ['tags', 'tag_list'])
    GROUP BY id)
GROUP BY tag"""


def decayed_tag_scores_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a trending score per tag using exponential decay with a six-hour half-life."""
    job = Inputs(spark, data_dir).drained(DecayedScoresJob, "article_messages")
    return job.read()


def first_seen_articles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by article ID, returning the first valid message and its distinct tags."""
    job = Inputs(spark, data_dir).drained(FirstSeenJob, "article_messages")
    first_messages = messages.with_tags(job.passed.read())
    distinct_tags = tags.join_distinct(col("tags")).alias("tags")
    return first_messages.select(
        "id", "msg_offset", "batch_id", "sent_at", distinct_tags
    )


FIRST_SEEN_ARTICLES_STREAM_SQL = f"""WITH {sql.MESSAGE_TAGS}
SELECT id, msg_offset, batch_id, sent_at,
       (SELECT coalesce(string_agg(DISTINCT tag, '|' ORDER BY tag), '')
        FROM uses WHERE uses.msg_offset = screened.msg_offset) AS tags
FROM screened WHERE reject_reason IS NULL AND id IS NOT NULL
QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY id)"""


def new_tag_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each tag in the stream that is not in the article store."""
    job = Inputs(spark, data_dir).drained(
        NewTagAlertsJob, "article_messages", "articles"
    )
    return job.alerts.read()


NEW_TAG_ALERTS_STREAM_SQL = f"""WITH {sql.MESSAGE_TAGS},
known AS (
    SELECT {sql.normalize_tag("piece")} AS tag
    FROM (SELECT unnest(list_concat(string_split(tags, ','), tag_list)) AS piece FROM articles))
SELECT DISTINCT tag, msg_offset, batch_id, sent_at, id FROM uses ANTI JOIN known USING (tag)
QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY tag)"""


def hourly_tag_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tags per event-time hour, with a separate count for data over an hour late."""
    job = Inputs(spark, data_dir).drained(HourlyCountsJob, "article_messages")
    return job.counts.read()


HOURLY_TAG_COUNTS_STREAM_SQL = f"""WITH {sql.MESSAGE_TAGS},
clocks AS (
    SELECT batch_id, max(max(sent_at)) OVER (
               ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM article_messages GROUP BY batch_id)
SELECT {sql.HOUR_START} AS hour_start, tag,
       count(*) FILTER (clock IS NULL OR sent_at >= clock - INTERVAL 1 HOUR) AS count,
       count(*) FILTER (sent_at < clock - INTERVAL 1 HOUR) AS late_count
FROM uses JOIN clocks USING (batch_id) GROUP BY 1, 2"""


def sliding_trending_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tags per six-hour sliding window, with a one-hour slide."""
    job = Inputs(spark, data_dir).drained(SlidingTrendingJob, "article_messages")
    return job.leaders.read()


SLIDING_TRENDING_STREAM_SQL = f"""WITH {sql.MESSAGE_TAGS}
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, tag) AS rank,
       tag, count(*) AS count
FROM (SELECT {sql.HOUR_START} - to_hours(unnest(range(6))) AS window_start, tag FROM uses)
GROUP BY window_start, tag QUALIFY rank <= 10"""


def tag_burst_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a tag exceeds five times its hourly average of the previous 24 hours."""
    job = Inputs(spark, data_dir).drained(BurstAlertsJob, "article_messages")
    return job.alerts.read()


TAG_BURST_ALERTS_STREAM_SQL = f"""WITH {sql.MESSAGE_TAGS}
SELECT *, coalesce(sum(n_messages) OVER (
              PARTITION BY tag ORDER BY epoch(hour_start)
              RANGE BETWEEN 24 * 3600 PRECEDING AND 3600 PRECEDING), 0)::BIGINT AS previous_messages
FROM (SELECT tag, {sql.HOUR_START} AS hour_start, count(DISTINCT msg_offset) AS n_messages
      FROM uses GROUP BY 1, 2)
QUALIFY n_messages >= 3 AND n_messages * 24 > previous_messages * 5"""


def tag_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session windows per tag, using a two-hour inactivity gap."""
    job = Inputs(spark, data_dir).drained(SessionsJob, "article_messages")
    return job.sessions.read()


TAG_SESSIONS_STREAM_SQL = f"""WITH {sql.MESSAGE_TAGS},
marked AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY tag ORDER BY sent_at) + INTERVAL 2 HOURS
                  AS opens
    FROM uses)
SELECT tag, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       count(DISTINCT msg_offset) AS n_messages, count(*) AS count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY tag ORDER BY sent_at) AS wave
      FROM marked)
GROUP BY tag, wave"""


def message_detail_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each article message to the first full document fetched within the next hour."""
    job = Inputs(spark, data_dir).drained(
        DetailMatchJob, "article_messages", "article_details"
    )
    matches = job.matches.read()
    return matches.select("msg_offset", "id", "request_id", "fetched_at")


MESSAGE_DETAIL_JOIN_STREAM_SQL = f"""WITH {sql.MESSAGE_TAGS}, {sql.VALID_RESPONSES}
SELECT msg_offset, screened.id, request_id, fetched_at
FROM screened LEFT JOIN responses
    ON responses.id = screened.id AND fetched_at BETWEEN sent_at AND sent_at + INTERVAL 1 HOUR
WHERE screened.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_offset ORDER BY fetched_at, request_id) = 1"""
