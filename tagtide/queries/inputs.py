"""Helpers for reading report input tables and running streaming jobs on them."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tagtide.sources import readers
from tagtide.streaming.job import Schedule, StreamJob
from tagtide.workspace import new_temp_path

_Job = TypeVar("_Job", bound=StreamJob)


@dataclass(frozen=True)
class Inputs:
    """Reader for the input tables in a data directory."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path to a table's Parquet file or directory."""
        return f"{self.folder.rstrip('/')}/{table_name}.parquet"

    def articles(self) -> DataFrame:
        """Read the article store."""
        return readers.read_articles(self.spark, self.path("articles"))

    def documents(self) -> DataFrame:
        """Read the article store for a report that parses every document."""
        return readers.read_documents(self.spark, self.path("articles"))

    def pages(self) -> DataFrame:
        """Read the landed feed pages."""
        return readers.read_pages(self.spark, self.path("feed_pages"))

    def details(self) -> DataFrame:
        """Read the landed article detail responses."""
        return readers.read_details(self.spark, self.path("article_details"))

    def messages(self) -> DataFrame:
        """Read the article topic."""
        return readers.read_messages(self.spark, self.path("article_messages"))

    def count_messages(self) -> DataFrame:
        """Read the count topic."""
        return readers.read_count_messages(self.spark, self.path("tag_count_messages"))

    def snapshots(self) -> DataFrame:
        """Read the tag ranking snapshots."""
        return readers.read_snapshots(self.spark, self.path("tag_snapshots"))

    def drained(self, job_factory: Callable[..., _Job], *table_names: str) -> _Job:
        """Run a streaming job on the given tables, writing to a new directory, and return it."""
        output_dir = new_temp_path(self.spark, "stream")
        job = job_factory(
            self.spark, *map(self.path, table_names), f"{output_dir}/tables"
        )
        drain(job, output_dir)
        return job


def drain(job: StreamJob, output_dir: str) -> None:
    """Run a streaming job on all available input, checkpointing under `output_dir`."""
    job.run(Schedule(f"{output_dir}/progress", drain=True))
