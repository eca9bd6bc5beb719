"""Persisted sketches that answer approximate queries without rescanning the article topic."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import sketches
from tagtide.sources import readers
from tagtide.sources.tables import Table

HOURLY_SUMMARIES_SCHEMA = (
    "hour_start timestamp, n_occurrences bigint, articles binary, tags binary"
)
FREQUENCY_SUMMARY_SCHEMA = "depth int, cell int, count bigint"


def summarize_hours(spark: SparkSession, log: str, summaries_path: str) -> None:
    """Write one summary row of bounded size for each hour of a message log."""
    hourly_summaries = sketches.build_hourly_summaries(
        readers.read_messages(spark, log)
    )
    Table(spark, summaries_path, HOURLY_SUMMARIES_SCHEMA).replace(hourly_summaries)


def estimate_distinct(spark: SparkSession, summaries_path: str) -> DataFrame:
    """Estimate distinct articles and tags per hour and day from `summarize_hours` output."""
    return sketches.estimate_distinct_by_period(
        Table(spark, summaries_path, HOURLY_SUMMARIES_SCHEMA).read()
    )


def summarize_frequencies(spark: SparkSession, log: str, sketch_path: str) -> None:
    """Write a fixed-size count-min sketch of the tag frequencies in a message log."""
    sketch = sketches.build_count_min_sketch(readers.read_messages(spark, log))
    Table(spark, sketch_path, FREQUENCY_SUMMARY_SCHEMA).replace(sketch)


def estimate_frequencies(sketch_path: str, query_tags: DataFrame) -> DataFrame:
    """Estimate the count of each `tag` in `query_tags` from `summarize_frequencies` output."""
    sketch = Table(
        query_tags.sparkSession, sketch_path, FREQUENCY_SUMMARY_SCHEMA
    ).read()
    return sketches.estimate_counts(sketch, query_tags)
