"""Jobs that process only the first occurrence of an article or a tag.

`dropDuplicates` would keep an arbitrary row per key within a micro-batch. These jobs keep the row
with the lowest offset, so messages must arrive in offset order. That holds for a folder written by
`Topic` and for a single-partition Kafka topic. Across partitions, the first to arrive is kept.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions import tags
from tagtide.operators import messages
from tagtide.sources import readers, schemas
from tagtide.sources.tables import AppendTable, KeyedTable, Table, by_id
from tagtide.sources.topics import Topic
from tagtide.streaming.job import Schedule, TopicJob
from tagtide.workspace import checkpoint_eagerly, run_concurrently

NEW_TAG_ALERTS_SCHEMA = (
    "tag string, msg_offset bigint, batch_id bigint, sent_at timestamp, id bigint"
)


class FirstSeenJob(TopicJob):
    """Deduplicates by article id, forwarding the first valid message unchanged to `passed`."""

    def __init__(self, spark: SparkSession, topic: str, output: str):
        super().__init__(spark, topic)
        self.passed = Topic(spark, f"{output}/passed", schemas.ARTICLE_MESSAGES)
        self.seen = KeyedTable(spark, f"{output}/seen", "id bigint", ["id"], by_id())

    def start(self, schedule: Schedule) -> list[StreamingQuery]:
        self.passed.create()
        return super().start(schedule)

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_df = messages.validate_messages(stream).filter(
            col("reject_reason").isNull()
        )
        return valid_df.select("id", *stream.columns).dropna(subset="id")

    def apply(self, batch_df: DataFrame, token: str) -> None:
        first_seen_df = _get_first_seen_rows(batch_df, "id", self.seen, token)
        run_concurrently(
            self.spark,
            lambda: self.passed.append(first_seen_df, token),
            lambda: self.seen.upsert(first_seen_df, token),
        )


class NewTagAlertsJob(TopicJob):
    """Appends a row to `alerts` for each tag that was not in the store when the job first started.

    The store is not reread on restart, because by then it includes the tags that arrived since.
    """

    def __init__(self, spark: SparkSession, topic: str, store: str, output: str):
        super().__init__(spark, topic)
        self.store = store
        self.known = Table(spark, f"{output}/known", "tag string")
        self.alerts = AppendTable(spark, f"{output}/alerts", NEW_TAG_ALERTS_SCHEMA)

    def start(self, schedule: Schedule) -> list[StreamingQuery]:
        all_tags = concat(
            tags.split_and_normalize(col("tags")), tags.normalize_all(col("tag_list"))
        )
        articles = readers.read_articles(self.spark, self.store)
        self.known.replace(
            articles.select(explode(all_tags).alias("tag")).distinct(), "first-start"
        )
        return super().start(schedule)

    def prepare(self, stream: DataFrame) -> DataFrame:
        exploded_df = messages.with_tags(stream, dedupe=True).withColumn(
            "tag", explode("tags")
        )
        return exploded_df.select(*self.alerts.columns)

    def apply(self, batch_df: DataFrame, token: str) -> None:
        first_seen_df = _get_first_seen_rows(batch_df, "tag", self.alerts, token)
        self.alerts.append(
            first_seen_df.join(self.known.read(), "tag", "left_anti"), token
        )


def _get_first_seen_rows(
    batch_df: DataFrame, key: str, seen_table: Table, token: str
) -> DataFrame:
    """Return the lowest-offset row for each key not in `seen_table` before this micro-batch."""
    first_row = min_by(struct(*batch_df.columns), "msg_offset").alias("first")
    deduplicated_df = checkpoint_eagerly(
        batch_df.groupBy(key).agg(first_row).select("first.*")
    )
    return seen_table.lacks(deduplicated_df, [key], before=token)
