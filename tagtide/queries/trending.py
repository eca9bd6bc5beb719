"""Reports on trending tags in each micro-batch of the article stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from tagtide.operators import trending
from tagtide.queries import sql
from tagtide.queries.inputs import Inputs, drain
from tagtide.sources import schemas
from tagtide.sources.topics import Topic
from tagtide.streaming.trending import BatchCountsJob, BatchMonitorJob, TrendingJob
from tagtide.workspace import new_temp_path


def microbatch_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's occurrence and message counts per micro-batch."""
    job = Inputs(spark, data_dir).drained(BatchCountsJob, "article_messages")
    return job.counts.read()


MICROBATCH_TAG_COUNTS_SQL = f"""WITH {sql.MESSAGE_TAGS}
SELECT batch_id, tag, count, n_messages FROM batch_counts"""


def microbatch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of received messages, rejected messages and tags per micro-batch."""
    job = Inputs(spark, data_dir).drained(BatchMonitorJob, "article_messages")
    return job.summaries.read()


MICROBATCH_SUMMARY_SQL = f"""WITH {sql.MESSAGE_TAGS},
intake AS (
    SELECT batch_id, count(*) AS n_articles, count(reject_reason) AS n_rejected
    FROM screened GROUP BY batch_id)
SELECT intake.*, count(DISTINCT tag) AS unique_tags, count(tag) AS n_occurrences
FROM intake LEFT JOIN uses USING (batch_id) GROUP BY ALL"""


def microbatch_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 tags per micro-batch, computed from the stored message log."""
    return trending.get_top_tags_per_batch(
        trending.count_tags_per_batch(Inputs(spark, data_dir).messages())
    )


MICROBATCH_TOP_TAGS_SQL = f"WITH {sql.MESSAGE_TAGS} SELECT * FROM leaders"


def tag_count_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the count topic from the stored article log and return its messages."""
    messages = trending.encode_counts(microbatch_top_tags(spark, data_dir))
    topic = Topic(
        spark, new_temp_path(spark, "count-topic"), schemas.RANKED_COUNT_MESSAGES
    )
    topic.publish(
        messages.withColumn("sent_at", current_timestamp()), ["batch_id", "rank"]
    )
    return topic.read().select("msg_offset", "msg_key", "msg_value")


_COUNT_MESSAGE = "json_object('tag', tag, 'count', count)::VARCHAR"

TAG_COUNT_PUBLISH_SQL = f"""WITH {sql.MESSAGE_TAGS}
SELECT row_number() OVER (ORDER BY batch_id, rank) - 1 AS msg_offset, tag AS msg_key,
       {_COUNT_MESSAGE} AS msg_value
FROM leaders"""


def trending_tags_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trending job on the article topic and return the published messages."""
    topic_path = Inputs(spark, data_dir).path("article_messages")
    output_path = new_temp_path(spark, "trending")
    job = TrendingJob(spark, topic_path, f"{output_path}/count_topic", output_path)
    drain(job, output_path)
    published = trending.decode_counts(
        trending.get_current_messages(job.count_topic.read())
    )
    return published.select("batch_id", "rank", "msg_key", "count", "msg_value")


TRENDING_TAGS_STREAM_SQL = f"""WITH {sql.MESSAGE_TAGS}
SELECT batch_id, rank, tag AS msg_key, count, {_COUNT_MESSAGE} AS msg_value FROM leaders"""


def trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of consecutive micro-batches in which a tag stayed in the top 10."""
    return trending.find_streaks(
        trending.count_tags_per_batch(Inputs(spark, data_dir).messages())
    )


TRENDING_STREAKS_SQL = f"""WITH {sql.MESSAGE_TAGS}
SELECT tag, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
       count(*) AS n_batches, min(rank) AS best_rank, sum(count)::BIGINT AS count
FROM (SELECT *, dense_rank() OVER (ORDER BY batch_id)
                - row_number() OVER (PARTITION BY tag ORDER BY batch_id) AS streak
      FROM leaders)
GROUP BY tag, streak"""


def leaderboard_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each leaderboard entry's staleness and the undercount from the top-10 cutoff."""
    return trending.compute_staleness(
        trending.count_tags_per_batch(Inputs(spark, data_dir).messages())
    )


LEADERBOARD_STALENESS_SQL = f"""WITH {sql.MESSAGE_TAGS},
shown AS (
    SELECT tag, max(batch_id) AS last_batch_id, arg_max(count, batch_id) AS shown_count,
           sum(count)::BIGINT AS published_total
    FROM leaders GROUP BY tag)
SELECT tag, last_batch_id, shown_count,
       (SELECT count(DISTINCT batch_id) FROM leaders WHERE batch_id > last_batch_id)
           AS batches_behind,
       count(*) FILTER (batch_id = (SELECT max(batch_id) FROM leaders)) AS current_count,
       published_total, count(*) AS true_total
FROM shown JOIN uses USING (tag) GROUP BY tag, last_batch_id, shown_count, published_total"""
