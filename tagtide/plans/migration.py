"""Migrate the article store to another format and reconcile the copy with its source."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tagtide.operators import popularity, snapshots
from tagtide.plans.popularity import analyse_popularity
from tagtide.sources import readers
from tagtide.sources.readers import ExternalStore
from tagtide.workspace import new_temp_path


class CopyMismatchError(RuntimeError):
    """Raised when the analysis results of a copied store differ from those of its source."""


def migrate_store(
    spark: SparkSession, source: str | ExternalStore, target: ExternalStore
) -> DataFrame:
    """Copy all articles from `source` to the new store `target` and read them back.

    Only `tags` may be converted, between a delimited string and an array. Runs the batch analysis
    on the copy and raises `CopyMismatchError` if its article count or ranking differs.
    """
    articles = readers.read_articles(spark, source)
    converted = articles.withColumn(
        "tags", popularity.convert_tags(articles, target.tags_as_array)
    )
    converted.write.format(target.format).options(**target.options).save(target.path)
    validate_copy(spark, source, target)
    return readers.read_articles(spark, target)


def validate_copy(
    spark: SparkSession, source: str | ExternalStore, target: ExternalStore
) -> None:
    """Raise `CopyMismatchError` if `target` and `source` differ in article or tag counts."""
    articles = readers.read_articles(spark, source)
    snapshot_path = new_temp_path(spark, "copy-analysis")
    report = analyse_popularity(spark, target, snapshot_path, datetime.now(UTC))
    if report.n_articles != (expected := articles.count()):
        raise CopyMismatchError(
            f"the copy has {report.n_articles} articles, the source {expected}"
        )
    if report.snapshot_id is None:
        target_counts = popularity.tag_counts(readers.read_articles(spark, target))
    else:
        target_counts = snapshots.explode_snapshots(
            readers.read_snapshots(spark, snapshot_path)
        ).select("tag", "count")
    grouped = target_counts.union(popularity.tag_counts(articles)).groupBy(
        "tag", "count"
    )
    if mismatch := grouped.agg(count("*").alias("sides")).filter("sides = 1").first():
        raise CopyMismatchError(
            f"the copy and the source disagree on the tag {mismatch.tag!r}"
        )
