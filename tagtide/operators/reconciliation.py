"""Reconcile and merge the batch and streaming views of tag popularity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    size,
    struct,
    zeroifnull,
)

from tagtide.functions import article, jsontext, tags
from tagtide.operators import messages, snapshots
from tagtide.operators.ordering import ranking_order, with_rank
from tagtide.workspace import checkpoint_eagerly


def reconcile_batch_and_stream(log: DataFrame) -> DataFrame:
    """Reconcile each tag's streaming count with its count in a store built from the same log.

    Occurrences are deduplicated by message (tags in both fields), then by article (repeated
    messages). Any remaining difference is due to edits and rejected messages.
    """
    doc = col(messages.DOC)
    decoded = checkpoint_eagerly(
        messages.with_tags(log).select(
            "msg_offset",
            "id",
            "tags",
            jsontext.has_field(doc, "tags").alias("sets_tags"),
            article.tags_text(doc).alias("stored_tags"),
        )
    )
    stream_counts = (
        messages.count_tags(decoded, "id")
        .groupBy("tag")
        .agg(
            F.sum("count").alias("stream_count"),
            F.sum("n_messages").alias("stream_messages"),
            count("id").alias("stream_articles"),
        )
    )
    batch_counts = (
        decoded.filter(col("sets_tags") & col("id").isNotNull())
        .groupBy("id")
        .agg(max_by("stored_tags", "msg_offset").alias("stored_tags"))
        .select(explode(tags.split_and_normalize(col("stored_tags"))).alias("tag"))
        .groupBy("tag")
        .agg(count("*").alias("batch_count"))
    )
    joined = stream_counts.join(batch_counts, "tag", "full").fillna(0)
    return joined.withColumn("difference", col("stream_count") - col("batch_count"))


def merge_snapshot_with_stream(
    snapshot: DataFrame, log: DataFrame, articles: DataFrame
) -> DataFrame:
    """Rank tags by a snapshot's counts plus the counts from new articles in the stream.

    An article is new if it is not in the store and its first tagged message follows the snapshot.
    """
    snapshot_counts = snapshots.explode_snapshots(snapshot).select(
        tags.normalize(col("tag")).alias("tag"), col("count").alias("snapshot_count")
    )
    snapshot_counts = snapshot_counts.filter(
        (col("tag") != "") & col("snapshot_count").isNotNull()
    )

    snapshot_time = snapshot.agg(F.max("analysis_date")).scalar()
    stream_tags = (
        messages.with_tags(log)
        .filter(col("id").isNotNull() & (size("tags") > 0))
        .groupBy("id")
        .agg(min_by(struct("sent_at", "tags"), "msg_offset").alias("first"))
        .filter(coalesce(col("first.sent_at") > snapshot_time, lit(True)))
        .join(articles.select("id"), "id", "left_anti")
        .select(explode(array_distinct("first.tags")).alias("tag"))
    )
    counts = (
        snapshot_counts.unionByName(stream_tags, allowMissingColumns=True)
        .groupBy("tag")
        .agg(
            zeroifnull(F.sum("snapshot_count")).alias("snapshot_count"),
            count_if(col("snapshot_count").isNull()).alias("stream_count"),
        )
        .withColumn("count", col("snapshot_count") + col("stream_count"))
    )
    return with_rank(counts, ranking_order()).select("rank", *counts.columns)
