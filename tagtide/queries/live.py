"""Reports on the live leaderboard and its upstream streaming pipelines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagtide.functions import utc
from tagtide.operators import leaderboard, trending
from tagtide.queries import sql
from tagtide.queries.inputs import Inputs
from tagtide.sources.topics import BATCH_INTERVAL
from tagtide.streaming.chains import FeedToLeaderboard, MessagesToLeaderboard
from tagtide.streaming.live import ExpiringLeaderboardJob, LeaderboardJob


def live_leaderboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the leaderboard job on the count topic and return the final leaderboard."""
    return _run_leaderboard_job(spark, data_dir).board()


_TOTALS = (
    "count(*) OVER () AS total_tags, (sum(count) OVER ())::BIGINT AS total_occurrences"
)

LIVE_LEADERBOARD_STREAM_SQL = f"""WITH {sql.LIVE_STATE}
SELECT *, row_number() OVER (ORDER BY first_offset) AS position,
       CASE WHEN row_number() OVER best <= 10 THEN row_number() OVER best END AS top_rank,
       {_TOTALS}
FROM state WINDOW best AS (ORDER BY count DESC, first_offset)"""


def live_tag_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaderboard state: each tag's latest count and its first and last offsets."""
    return _run_leaderboard_job(spark, data_dir).entries.read().drop("position")


LIVE_TAG_STATE_SQL = f"WITH {sql.LIVE_STATE} SELECT * FROM state"


def live_payload(
    spark: SparkSession,
    data_dir: str,
    entries_per_row: int = leaderboard.ENTRIES_PER_ROW,
) -> DataFrame:
    """Return the leaderboard's latest chart payload, exploded to one row per label."""
    payload = _run_leaderboard_job(spark, data_dir, entries_per_row).payload.read()
    return leaderboard.board(leaderboard.explode_payload_entries(payload), payload)


LIVE_PAYLOAD_SQL = f"""SELECT position, tag, count, top_rank, total_tags, total_occurrences
FROM ({LIVE_LEADERBOARD_STREAM_SQL})"""


def live_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of tags on the leaderboard and the sum of their latest counts."""
    return leaderboard.totals(leaderboard.get_latest_counts(_counts(spark, data_dir)))


LIVE_TOTALS_SQL = f"""WITH {sql.LIVE_STATE}
SELECT count(*) AS total_tags, coalesce(sum(count), 0)::BIGINT AS total_occurrences FROM state"""


def live_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten leaderboard entries, including stale ones."""
    latest_counts = leaderboard.get_latest_counts(_counts(spark, data_dir))
    return leaderboard.leaders(latest_counts, "first_offset").select(
        "rank", "tag", "count"
    )


LIVE_TOP_TAGS_SQL = f"""WITH {sql.LIVE_STATE}
SELECT row_number() OVER (ORDER BY count DESC, first_offset) AS rank, tag, count
FROM state QUALIFY rank <= 10"""


def live_totals_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaderboard totals as of each message in the count topic."""
    return leaderboard.compute_totals_history(_counts(spark, data_dir))


LIVE_TOTALS_HISTORY_SQL = f"""WITH {sql.LIVE_STATE}
SELECT *, count(*) FILTER (previous_count IS NULL) OVER so_far AS total_tags,
       (sum(count - coalesce(previous_count, 0)) OVER so_far)::BIGINT AS total_occurrences
FROM (SELECT msg_offset, tag, count,
             lag(count) OVER (PARTITION BY tag ORDER BY msg_offset) AS previous_count
      FROM counts)
WINDOW so_far AS (ORDER BY msg_offset)"""


def expiring_leaderboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a live leaderboard in which tags expire 24 hours after their last update."""
    job = Inputs(spark, data_dir).drained(ExpiringLeaderboardJob, "tag_count_messages")
    return job.board()


EXPIRING_LEADERBOARD_STREAM_SQL = f"""WITH {sql.LIVE_STATE}
SELECT row_number() OVER (ORDER BY count DESC, tag) AS rank, tag, count, sent_at
FROM counts
WHERE msg_offset IN (SELECT last_offset FROM state)
  AND sent_at >= (SELECT max(sent_at) FROM counts) - INTERVAL 24 HOURS"""


def messages_to_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain the trending and leaderboard jobs through the count topic and return the result."""
    pipeline = Inputs(spark, data_dir).drained(
        MessagesToLeaderboard, "article_messages"
    )
    return pipeline.leaderboard.board().drop("first_rank")


MESSAGES_TO_LEADERBOARD_SQL = f"""WITH {sql.MESSAGE_TAGS},
state AS (
    SELECT tag, arg_max(count, batch_id) AS count, min(batch_id) AS first_batch_id,
           max(batch_id) AS last_batch_id,
           row_number() OVER (ORDER BY min([batch_id, rank])) AS position
    FROM leaders GROUP BY tag)
SELECT *, CASE WHEN row_number() OVER best <= 10 THEN row_number() OVER best END AS top_rank,
       {_TOTALS}
FROM state WINDOW best AS (ORDER BY count DESC, position)"""


def feed_to_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end streaming pipeline on the feed pages and return the top ten tags."""
    pipeline = Inputs(spark, data_dir).drained(FeedToLeaderboard, "feed_pages")
    top_tags = pipeline.leaderboard.board().dropna(subset="top_rank")
    return top_tags.select(
        col("top_rank").alias("rank"),
        "tag",
        "count",
        utc.interval_start(col("last_batch_id"), BATCH_INTERVAL).alias("batch_start"),
        "total_tags",
        "total_occurrences",
    )


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending.valid_counts(Inputs(spark, data_dir).count_messages())


def _run_leaderboard_job(
    spark: SparkSession,
    data_dir: str,
    entries_per_row: int = leaderboard.ENTRIES_PER_ROW,
) -> LeaderboardJob:
    job_factory = partial(LeaderboardJob, entries_per_row=entries_per_row)
    return Inputs(spark, data_dir).drained(job_factory, "tag_count_messages")
