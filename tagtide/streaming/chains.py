"""Pipelines of streaming jobs connected by topics."""

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagtide.operators import feed
from tagtide.plans.ingest import FeedIngest
from tagtide.streaming.ingest import FeedIngestJob
from tagtide.streaming.job import Schedule, StreamJob
from tagtide.streaming.live import BatchLeaderboardJob
from tagtide.streaming.trending import TrendingJob


class MessagesToLeaderboard(StreamJob):
    """Streaming pipeline: article topic -> count topic -> live leaderboard.

    The stages share only their topics and have separate checkpoints, so each can also be
    stopped and resumed independently.
    """

    def __init__(self, spark: SparkSession, topic: str, output: str):
        count_topic = f"{output}/count_topic"
        self.trending = TrendingJob(spark, topic, count_topic, f"{output}/trending")
        self.leaderboard = BatchLeaderboardJob(
            spark, count_topic, f"{output}/leaderboard"
        )
        self.stages: dict[str, StreamJob] = {
            "trending": self.trending,
            "leaderboard": self.leaderboard,
        }

    def start(self, schedule: Schedule) -> list[StreamingQuery]:
        """Start all stages concurrently or, when draining, run each to completion in order."""
        queries = []
        for name, job in self.stages.items():
            if schedule.drain:
                job.run(schedule.within(name))
            else:
                queries += job.start(schedule.within(name))
            # Intermediate topics only hold this pipeline's output, so read them from the beginning.
            schedule = replace(schedule, from_latest=False)
        return queries


class FeedToLeaderboard(MessagesToLeaderboard):
    """Streaming pipeline: raw feed pages -> article topic -> count topic -> live leaderboard."""

    def __init__(
        self,
        spark: SparkSession,
        pages: str,
        output: str,
        store: str | None = None,
        limit: int = feed.RECORD_LIMIT,
    ):
        """If `store` is given, the ingest stage also merges the records into it."""
        topic = f"{output}/article_topic"
        super().__init__(spark, topic, output)
        self.ingest = FeedIngest(spark, store, topic, f"{output}/rejected_records")
        self.stages = {
            "ingest": FeedIngestJob(self.ingest, pages, limit),
            **self.stages,
        }
