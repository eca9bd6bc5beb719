"""Running per-tag aggregates over the whole article stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    max_by,
    struct,
)

from tagtide.functions import jsontext
from tagtide.operators import activity, messages
from tagtide.sources.tables import KeyedTable, by_hash, by_id
from tagtide.streaming.job import (
    TopicJob,
    add_stored_counts,
    materialize_stateful_batch,
)
from tagtide.workspace import checkpoint_eagerly, run_concurrently

RUNNING_TOTALS_SCHEMA = "tag string, count bigint, n_messages bigint, first_batch_id bigint, last_batch_id bigint"
CURRENT_COUNTS_SCHEMA = "tag string, n_articles bigint"
VERSIONS_SCHEMA = "id bigint, msg_offset bigint, tags array<string>"
SCORES_SCHEMA = "tag string, score double, count bigint, last_sent_at timestamp"


class RunningTotalsJob(TopicJob):
    """Maintains exact per-tag totals in Spark's state store and upserts changes into `totals`."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, topic: str, output: str):
        super().__init__(spark, topic)
        self.totals = KeyedTable(
            spark, f"{output}/totals", RUNNING_TOTALS_SCHEMA, ["tag"], by_hash("tag")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            messages.explode_tag_occurrences(messages.with_tags(stream), "batch_id")
            .groupBy("tag")
            .agg(
                count("*").alias("count"),
                count_if("is_first").alias("n_messages"),
                F.min("batch_id").alias("first_batch_id"),
                F.max("batch_id").alias("last_batch_id"),
            )
        )

    def apply(self, micro_batch: DataFrame, token: str) -> None:
        self.totals.upsert(materialize_stateful_batch(self.spark, micro_batch), token)


class CurrentCountsJob(TopicJob):
    """Maintains the current article count per tag in `counts`, retracting tags removed by edits.

    `versions` holds each article's current tags and the offset of the message that set them.
    """

    def __init__(self, spark: SparkSession, topic: str, output: str):
        super().__init__(spark, topic)
        self.counts = KeyedTable(
            spark, f"{output}/counts", CURRENT_COUNTS_SCHEMA, ["tag"], by_hash("tag")
        )
        self.versions = KeyedTable(
            spark, f"{output}/versions", VERSIONS_SCHEMA, ["id"], by_id()
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        doc = col(messages.DOC)
        has_tag_field = jsontext.has_field(doc, "tags") | jsontext.has_field(
            doc, "tag_list"
        )
        return (
            messages.with_tags(stream, dedupe=True)
            .filter(
                col("reject_reason").isNull() & col("id").isNotNull() & has_tag_field
            )
            .select(*self.versions.columns)
        )

    def apply(self, micro_batch: DataFrame, token: str) -> None:
        latest = checkpoint_eagerly(
            micro_batch.groupBy("id").agg(
                F.max("msg_offset").alias("msg_offset"),
                max_by("tags", "msg_offset").alias("tags"),
            )
        )
        existing = self.versions.lookup(latest.select("id"), before=token)
        updates = latest.join(
            existing.select("id", struct("msg_offset", "tags").alias("old")),
            "id",
            "left",
        ).filter(col("old").isNull() | (col("msg_offset") > col("old.msg_offset")))
        run_concurrently(
            self.spark,
            lambda: self.versions.upsert(updates, token),
            lambda: self._move_counts(updates, token),
        )

    def _move_counts(self, updates: DataFrame, token: str) -> None:
        tags_by_delta = create_map(lit(1), "tags", lit(-1), "old.tags")
        deltas = checkpoint_eagerly(
            updates.select(explode(tags_by_delta).alias("step", "tags"))
            .select("step", explode("tags").alias("tag"))
            .groupBy("tag")
            .agg(F.sum("step").alias("n_articles"))
            .filter(col("n_articles") != 0)
        )
        stored = self.counts.lookup(deltas.select("tag"), before=token)
        counts = add_stored_counts(stored, deltas, self.counts.key)
        self.counts.upsert(counts.filter(col("n_articles") > 0), token, clear=deltas)


class DecayedScoresJob(TopicJob):
    """Maintains a trending score per tag in which each occurrence decays with a fixed half-life.

    `scores` holds each score as of the tag's last use, so a micro-batch only updates its own tags.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: str,
        output: str,
        half_life: timedelta = activity.HALF_LIFE,
    ):
        super().__init__(spark, topic)
        self.half_life = half_life
        self.scores = KeyedTable(
            spark, f"{output}/scores", SCORES_SCHEMA, ["tag"], by_hash("tag")
        )

    def apply(self, micro_batch: DataFrame, token: str) -> None:
        new_scores = checkpoint_eagerly(
            activity.partial_scores(messages.with_tags(micro_batch), self.half_life)
        )
        stored = self.scores.lookup(new_scores.select("tag").distinct(), before=token)
        merged = activity.merge_scores(new_scores.unionByName(stored), self.half_life)
        self.scores.upsert(merged, token)

    def read(self) -> DataFrame:
        """Return all scores decayed to the latest event time across all tags."""
        scores = self.scores.read()
        as_of = scores.agg(F.max("last_sent_at")).scalar()
        return activity.decay_scores(scores, as_of, self.half_life)
