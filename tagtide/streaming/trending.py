"""Count tags per batch and publish each batch's trending tags.

A batch is all messages with the same `batch_id`, and need not match a Spark micro-batch: after a
pause one micro-batch holds many batches, and a large batch can span several micro-batches. Counts
are therefore stored per batch in a table, and each micro-batch increments the affected batches.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, when
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions import utc
from tagtide.operators import messages, trending
from tagtide.sources import schemas
from tagtide.sources.tables import AppendTable, KeyedTable, by_range
from tagtide.sources.topics import BATCH_INTERVAL, Topic
from tagtide.streaming.job import (
    Schedule,
    TopicJob,
    increment_counters,
    add_stored_counts,
)
from tagtide.workspace import checkpoint_eagerly, run_concurrently

BATCH_COUNTS_SCHEMA = "batch_id bigint, tag string, count bigint, n_messages bigint"
BATCH_SUMMARIES_SCHEMA = (
    "batch_id bigint, n_articles bigint, n_rejected bigint, unique_tags bigint, "
    "n_occurrences bigint"
)
BATCH_TOP_TAGS_SCHEMA = "batch_id bigint, rank bigint, tag string, count bigint"
REJECTED_SCHEMA = (
    "msg_offset bigint, batch_id bigint, reject_reason string, msg_value string"
)
# The table with a row per batch and tag uses finer partitions than those with few rows per batch.
BY_HOUR_OF_BATCH = by_range("batch_id", utc.HOUR // BATCH_INTERVAL)
BY_DAY_OF_BATCH = by_range("batch_id", utc.DAY // BATCH_INTERVAL)


class BatchCountsJob(TopicJob):
    """Maintains per-batch tag counts in the `counts` table."""

    def __init__(
        self, spark: SparkSession, topic: str, output: str, dedupe: bool = False
    ):
        """With `dedupe`, a tag counts once per message even if it appears in both tag fields."""
        super().__init__(spark, topic)
        self.dedupe = dedupe
        self.counts = KeyedTable(
            spark,
            f"{output}/counts",
            BATCH_COUNTS_SCHEMA,
            ["batch_id", "tag"],
            BY_HOUR_OF_BATCH,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        rejected_value = when(col("reject_reason").isNotNull(), col("msg_value"))
        return messages.with_tags(stream, self.dedupe).select(
            "msg_offset",
            "batch_id",
            "tags",
            "reject_reason",
            rejected_value.alias("msg_value"),
        )

    def apply(self, micro_batch: DataFrame, token: str) -> None:
        increment_counters(
            self.counts,
            checkpoint_eagerly(messages.count_tags(micro_batch, "batch_id")),
            token,
        )


class BatchMonitorJob(BatchCountsJob):
    """Maintains counts, one row per batch in `summaries`, and invalid messages in `rejected`."""

    def __init__(
        self, spark: SparkSession, topic: str, output: str, dedupe: bool = False
    ):
        super().__init__(spark, topic, output, dedupe)
        self.summaries = KeyedTable(
            spark,
            f"{output}/summaries",
            BATCH_SUMMARIES_SCHEMA,
            ["batch_id"],
            BY_DAY_OF_BATCH,
        )
        self.rejected = AppendTable(spark, f"{output}/rejected", REJECTED_SCHEMA)

    def apply(self, micro_batch: DataFrame, token: str) -> None:
        micro_batch = checkpoint_eagerly(micro_batch)
        message_counts = trending.count_messages_per_batch(micro_batch)
        counts, prior_summaries = run_concurrently(
            self.spark,
            lambda: checkpoint_eagerly(messages.count_tags(micro_batch, "batch_id")),
            lambda: self._earlier_summaries(micro_batch, token),
        )
        # Most micro-batches contain only new batches and need no further reads of stored state.
        if prior_summaries is not None:
            stored = self.counts.lookup(
                prior_summaries.select("batch_id"), before=token
            )
            counts = checkpoint_eagerly(
                add_stored_counts(stored, counts, self.counts.key)
            )
            message_counts = add_stored_counts(
                prior_summaries, message_counts, self.summaries.key
            )
        run_concurrently(
            self.spark,
            lambda: self.counts.upsert(counts, token),
            lambda: self.summaries.upsert(
                trending.summarize_batches(message_counts, counts), token
            ),
            lambda: self.rejected.append(
                micro_batch.dropna(subset="reject_reason"), token
            ),
            *self._further_writes(counts, prior_summaries, token),
        )

    def _earlier_summaries(
        self, micro_batch: DataFrame, token: str
    ) -> DataFrame | None:
        """Return the stored summaries for the batches in `micro_batch`, or None if all are new."""
        stored = self.summaries.lookup(
            micro_batch.select("batch_id").distinct(), before=token
        )
        return None if stored.isEmpty() else checkpoint_eagerly(stored)

    def _further_writes(
        self, counts: DataFrame, prior_summaries: DataFrame | None, token: str
    ) -> list[Callable[[], None]]:
        """Return additional write actions, given the cumulative counts of the affected batches."""
        return []


class TrendingJob(BatchMonitorJob):
    """Monitors batches, publishes their top tags to the count topic and stores them in `published`.

    If more messages arrive for an already published batch, the changed ranks are republished.
    Each new message supersedes the earlier one with the same `batch_id` and `rank` headers.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: str,
        count_topic: str,
        output: str,
        top: int = trending.TRENDING_SIZE,
        dedupe: bool = False,
    ):
        super().__init__(spark, topic, output, dedupe)
        self.top = top
        self.count_topic = Topic(spark, count_topic, schemas.RANKED_COUNT_MESSAGES)
        self.published = KeyedTable(
            spark,
            f"{output}/published",
            BATCH_TOP_TAGS_SCHEMA,
            ["batch_id"],
            BY_DAY_OF_BATCH,
        )

    def start(self, schedule: Schedule) -> list[StreamingQuery]:
        self.count_topic.create()
        return super().start(schedule)

    def _further_writes(
        self, counts: DataFrame, prior_summaries: DataFrame | None, token: str
    ) -> list[Callable[[], None]]:
        top_tags = to_publish = trending.get_top_tags_per_batch(counts, self.top)
        if prior_summaries is not None:
            published = self.published.lookup(
                prior_summaries.select("batch_id"), before=token
            )
            to_publish = top_tags.join(published, top_tags.columns, "left_anti")
        outgoing = trending.encode_counts(to_publish).withColumn(
            "sent_at", current_timestamp()
        )
        return [
            lambda: self.count_topic.publish(outgoing, ["batch_id", "rank"], token),
            lambda: self.published.upsert(top_tags, token),
        ]
