"""Incrementally maintain tag counts from an article update log without recounting the store."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when, zeroifnull

from tagtide.operators import messages, popularity
from tagtide.sources import readers
from tagtide.sources.tables import KeyedTable, by_hash, by_id
from tagtide.workspace import checkpoint_eagerly

_COUNTS_SCHEMA = "tag string, count bigint"
_EDITS_SCHEMA = (
    "id bigint, msg_offset bigint, old_tags string, new_tags string, refresh string"
)


class IncrementalTagCounts:
    """Maintains a tag count table and a table of the last edit applied to each article.

    A refresh records its edits first and then updates the counts. Edits at or below an article's
    recorded offset are ignored, and a refresh interrupted between the two writes is completed by
    the next one. Replaying a log is therefore idempotent.
    """

    def __init__(self, spark: SparkSession, store: str, output: str):
        """`store` holds the baseline articles from before the log and must not be modified."""
        self.spark = spark
        self.articles = readers.read_articles(spark, store)
        self.counts = KeyedTable(
            spark, f"{output}/counts", _COUNTS_SCHEMA, ["tag"], by_hash("tag")
        )
        self.edits = KeyedTable(
            spark, f"{output}/edits", _EDITS_SCHEMA, ["id"], by_id()
        )

    def initialize(self) -> None:
        """Compute the initial tag counts from the store if they do not exist yet."""
        if self.counts.last_token() is None:
            self.counts.replace(popularity.tag_counts(self.articles))

    def refresh(self, log: str) -> DataFrame:
        """Apply a message log and return the occurrences `added` and `removed` per tag."""
        self.initialize()
        last_refresh_id = self.edits.last_token()
        if last_refresh_id and not self.counts.has_written(last_refresh_id):
            self._move_counts(last_refresh_id)

        refresh_id = uuid.uuid4().hex
        edits = self._new_edits(readers.read_messages(self.spark, log))
        self.edits.upsert(edits.withColumn("refresh", lit(refresh_id)), refresh_id)
        return self._move_counts(refresh_id)

    def _new_edits(self, log: DataFrame) -> DataFrame:
        latest_edits = checkpoint_eagerly(
            messages.extract_tag_edits(log)
            .groupBy("id")
            .agg(
                F.max("msg_offset").alias("msg_offset"),
                max_by("tags", "msg_offset").alias("new_tags"),
            )
        )
        applied_edits = self.edits.lookup(latest_edits.select("id")).select(
            "id", struct("msg_offset", "new_tags").alias("applied")
        )
        is_first_edit = col("applied").isNull()
        old_tags = when(is_first_edit, col("tags")).otherwise(col("applied.new_tags"))
        return (
            latest_edits.join(applied_edits, "id", "left")
            .filter(is_first_edit | (col("msg_offset") > col("applied.msg_offset")))
            .join(
                self.articles.select("id", "tags").join(
                    latest_edits, "id", "left_semi"
                ),
                "id",
                "left",
            )
            .withColumn("old_tags", old_tags)
        )

    def _move_counts(self, refresh_id: str) -> DataFrame:
        edits = self.edits.read().filter(col("refresh") == refresh_id)
        deltas = checkpoint_eagerly(popularity.compute_count_deltas(edits))
        nonzero_deltas = deltas.filter(col("added") != col("removed"))
        new_count = zeroifnull("count") + col("added") - col("removed")
        joined = nonzero_deltas.join(
            self.counts.lookup(nonzero_deltas.select("tag")), "tag", "left"
        )
        positive_counts = joined.withColumn("count", new_count).filter(col("count") > 0)
        self.counts.upsert(positive_counts, refresh_id, clear=nonzero_deltas)
        return deltas
