"""Trending tags: the top tags per message batch and their encoding on the count topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, to_json, when

from tagtide.functions import jsontext
from tagtide.operators import messages
from tagtide.operators.ordering import ranking_order, top_k, with_rank
from tagtide.workspace import checkpoint_eagerly

# Number of tags published per batch.
TRENDING_SIZE = 10


def count_tags_per_batch(log: DataFrame) -> DataFrame:
    """Compute `count` and `n_messages` per tag and batch of a message log."""
    return messages.count_tags(messages.with_tags(log), "batch_id")


def get_top_tags_per_batch(counts: DataFrame, k: int = TRENDING_SIZE) -> DataFrame:
    """Return the top `k` tags of each batch."""
    return top_k(counts, k, ranking_order(), ["batch_id"]).select(
        "batch_id", "rank", "tag", "count"
    )


def count_messages_per_batch(validated: DataFrame) -> DataFrame:
    """Count received and rejected messages per batch."""
    return validated.groupBy("batch_id").agg(
        F.count("*").alias("n_articles"), F.count("reject_reason").alias("n_rejected")
    )


def summarize_batches(batch_totals: DataFrame, tag_counts: DataFrame) -> DataFrame:
    """Add the number of distinct tags and tag occurrences to each batch's message totals."""
    tag_stats = tag_counts.groupBy("batch_id").agg(
        F.count("*").alias("unique_tags"), F.sum("count").alias("n_occurrences")
    )
    return batch_totals.join(tag_stats, "batch_id", "left").fillna(
        0, ["unique_tags", "n_occurrences"]
    )


def encode_counts(top_tags: DataFrame) -> DataFrame:
    """Add the tag as `msg_key` and the JSON string `{"tag":"x","count":n}` as `msg_value`."""
    return top_tags.withColumns(
        {"msg_key": col("tag"), "msg_value": to_json(struct("tag", "count"))}
    )


def decode_counts(count_messages: DataFrame) -> DataFrame:
    """Add `tag`, `count` and `is_valid`; a valid message has a string tag and an integer count."""
    doc = col(messages.DOC)
    tag = jsontext.as_string(jsontext.field(doc, "tag"))
    count = jsontext.as_integer(jsontext.field(doc, "count"))
    return messages.parse_messages(count_messages).select(
        *count_messages.columns,
        tag.alias("tag"),
        count.alias("count"),
        (tag.isNotNull() & count.isNotNull()).alias("is_valid"),
    )


def valid_counts(count_messages: DataFrame) -> DataFrame:
    """Return the valid count messages with their decoded `tag` and `count`."""
    return (
        decode_counts(count_messages)
        .filter("is_valid")
        .drop("is_valid", "msg_key", "msg_value")
    )


def invalid_counts(count_messages: DataFrame) -> DataFrame:
    """Return the count messages that fail to decode, unchanged."""
    return (
        decode_counts(count_messages)
        .filter(~col("is_valid"))
        .select(*count_messages.columns)
    )


def get_current_messages(ranked_messages: DataFrame) -> DataFrame:
    """Return the latest message per `batch_id` and `rank`, dropping superseded ones."""
    latest = max_by(struct(*ranked_messages.columns), "msg_offset").alias("newest")
    return ranked_messages.groupBy("batch_id", "rank").agg(latest).select("newest.*")


def compute_staleness(counts: DataFrame, k: int = TRENDING_SIZE) -> DataFrame:
    """For each tag ever published, return its lag in batches and published vs. actual counts."""
    counts = checkpoint_eagerly(counts.select("batch_id", "tag", "count"))
    batch_lag = _number_batches(counts).select(
        col("batch_id").alias("last_batch_id"),
        (col("n_batches") - col("batch_no")).alias("batches_behind"),
    )
    published_counts = (
        get_top_tags_per_batch(counts, k)
        .groupBy("tag")
        .agg(
            F.max("batch_id").alias("last_batch_id"),
            max_by("count", "batch_id").alias("shown_count"),
            F.sum("count").alias("published_total"),
        )
    )
    is_latest = col("batch_id") == counts.agg(F.max("batch_id")).scalar()
    actual_counts = (
        counts.withColumn("latest", when(is_latest, col("count")).otherwise(0))
        .groupBy("tag")
        .agg(F.sum("latest").alias("current_count"), F.sum("count").alias("true_total"))
    )
    return (
        published_counts.join(batch_lag, "last_batch_id")
        .join(actual_counts, "tag")
        .select(
            "tag",
            "last_batch_id",
            "shown_count",
            "batches_behind",
            "current_count",
            "published_total",
            "true_total",
        )
    )


def find_streaks(counts: DataFrame, k: int = TRENDING_SIZE) -> DataFrame:
    """Find runs of consecutive batches in which a tag trended, ignoring batches without tags."""
    top_tags = checkpoint_eagerly(get_top_tags_per_batch(counts, k))
    numbered = top_tags.join(_number_batches(top_tags), "batch_id")
    appearances = with_rank(numbered, ["batch_id"], ["tag"], name="appearance")
    # Gaps and islands: the difference between the two sequence numbers is constant within a streak.
    streak_key = (col("batch_no") - col("appearance")).alias("missed")
    return (
        appearances.groupBy("tag", streak_key)
        .agg(
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
            F.count("*").alias("n_batches"),
            F.min("rank").alias("best_rank"),
            F.sum("count").alias("count"),
        )
        .drop("missed")
    )


def _number_batches(counts: DataFrame) -> DataFrame:
    batches = counts.select("batch_id").distinct()
    return with_rank(batches, ["batch_id"], name="batch_no", total="n_batches")
