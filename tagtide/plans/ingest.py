"""Ingest landed feed pages into the article store and the article topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tagtide.operators import feed
from tagtide.operators.joins import hint_shuffle_join
from tagtide.plans.store import apply_updates
from tagtide.sources import readers, schemas
from tagtide.sources.tables import AppendTable
from tagtide.sources.topics import Topic
from tagtide.workspace import checkpoint_eagerly, run_concurrently

REJECTED_RECORDS_SCHEMA = (
    "run_id bigint, page bigint, pos bigint, reject_reason string, doc string"
)
PAGE_SIZES_SCHEMA = "run_id bigint, page bigint, n_records int"


class FeedIngest:
    """Routes each record selected from a fetch run to the store and topic, or to quarantine.

    Records are keyed by run, page and position. Records already on the topic are skipped, so
    re-ingesting the same pages is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str | None,
        topic: str,
        quarantine: str,
        seed: str | None = None,
    ):
        """Configure the output directories; without a `store`, records are only published.

        `seed` holds the initial articles for a new store.
        """
        self.spark = spark
        self.store = readers.article_store(spark, store, seed) if store else None
        self.topic = Topic(spark, topic, schemas.FEED_MESSAGES)
        self.quarantine = AppendTable(spark, quarantine, REJECTED_RECORDS_SCHEMA)
        # Persist page sizes so each run's stop condition and record limit apply across ingests.
        self._pages = AppendTable(spark, f"{self.topic.path}/_pages", PAGE_SIZES_SCHEMA)

    def run(self, pages_path: str, limit: int = feed.RECORD_LIMIT) -> None:
        """Ingest the pages at `pages_path`, taking at most `limit` records per run."""
        self.ingest(readers.read_pages(self.spark, pages_path), limit)

    def ingest(self, pages: DataFrame, limit: int = feed.RECORD_LIMIT) -> None:
        """Ingest pages. Runs may arrive in any order, but a split run must arrive in page order."""
        parsed_pages = checkpoint_eagerly(feed.parse_pages(pages))
        page_sizes = checkpoint_eagerly(feed.get_parsed_page_sizes(parsed_pages))
        known_pages = self._pages.lookup(page_sizes.select("run_id").distinct())
        new_pages = page_sizes.join(known_pages, feed.PAGE_KEY, "left_anti")
        prior_pages = known_pages.join(
            hint_shuffle_join(page_sizes), feed.PAGE_KEY, "left_anti"
        )
        quotas = feed.with_page_quotas(
            page_sizes.unionByName(prior_pages, allowMissingColumns=True), limit
        )
        records = feed.take(parsed_pages, quotas)
        run_concurrently(
            self.spark,
            lambda: self._accept(records),
            lambda: self._reject(records),
            lambda: self._pages.append(new_pages),
        )

    def _accept(self, records: DataFrame) -> None:
        # Publish last. If the job fails between the two writes, the records remain unpublished
        # and are merged again on retry, which is idempotent.
        unpublished = checkpoint_eagerly(
            self.topic.lacks(records.dropna(subset="id"), feed.RECORD_KEY)
        )
        if self.store is not None:
            apply_updates(self.store, feed.to_store_updates(unpublished), "feed")
        self.topic.publish(feed.to_messages(unpublished), feed.RECORD_KEY)

    def _reject(self, records: DataFrame) -> None:
        reason = when(col("is_object"), "no_integer_id").otherwise("not_object")
        rejected = records.filter(col("id").isNull()).withColumn(
            "reject_reason", reason
        )
        self.quarantine.append_new(rejected, feed.RECORD_KEY)
