"""Streaming ingestion of feed fetch runs."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tagtide.operators import feed
from tagtide.plans.ingest import FeedIngest
from tagtide.sources import readers, schemas
from tagtide.streaming.job import Schedule, StreamJob, foreach_batch_with_token


class FeedIngestJob(StreamJob):
    """Ingests each micro-batch of feed pages. Replaying a micro-batch is a no-op."""

    def __init__(self, ingest: FeedIngest, pages: str, limit: int = feed.RECORD_LIMIT):
        self.ingest = ingest
        self.pages = pages
        self.limit = limit

    def start(self, schedule: Schedule) -> list[StreamingQuery]:
        if schedule.from_latest:
            raise ValueError(
                "feed pages have no offsets, so there is no latest one to start from"
            )
        self.ingest.topic.create()
        pages = readers.stream_files(
            self.ingest.spark,
            self.pages,
            schemas.FEED_PAGES,
            schedule.files_per_trigger,
        )
        writer = foreach_batch_with_token(
            readers.repartition_for_parsing(pages, self.pages), self._apply
        )
        return [self.launch(writer, schedule)]

    def _apply(self, pages: DataFrame, _token: str) -> None:
        self.ingest.ingest(pages, self.limit)
