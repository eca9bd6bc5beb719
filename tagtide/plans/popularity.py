"""Batch analysis: rank all tags in the store, save the ranking as a snapshot and serve it."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, zeroifnull

from tagtide.operators import feed, popularity, snapshots, timeline
from tagtide.operators.store import has_tags_field
from tagtide.plans.ingest import FeedIngest
from tagtide.sources import readers, schemas
from tagtide.sources.filesystem import Location
from tagtide.sources.tables import KeyedTable, Partitioning, empty_frame

MONTHLY_RANKINGS_SCHEMA = (
    "month_start date, rank bigint, tag string, count bigint, total_tags bigint"
)
_BY_MONTH = Partitioning("month_start", "unix_date(month_start)")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PopularityReport:
    """Result of a popularity analysis. `snapshot_id` is None if there was nothing to analyse."""

    n_articles: int
    snapshot_id: int | None = None
    top_tags: Sequence[Row] = ()


def analyse_popularity(
    spark: SparkSession,
    store: str | readers.ExternalStore,
    snapshot_path: str,
    as_of: datetime,
    seed: str | None = None,
    entries_per_row: int = snapshots.ENTRIES_PER_ROW,
) -> PopularityReport:
    """Replace all popularity snapshots with the store's full ranking, preserving other types.

    If the store is empty or no document has a `tags` field, existing snapshots are unchanged.
    `seed` holds the initial snapshots for a new snapshot table. Each stored row holds at most
    `entries_per_row` entries; this chunking is transparent to this library's readers.
    """
    articles = readers.read_articles(spark, store)
    n_articles = articles.count()
    # `isEmpty` short-circuits on the first match, so normally very few documents are parsed.
    if articles.filter(has_tags_field()).isEmpty():
        logger.warning(
            "analysis skipped: none of the %d articles has a tags field", n_articles
        )
        return PopularityReport(n_articles)

    table = readers.snapshot_table(spark, snapshot_path, seed)
    snapshot_id = table.read().agg(zeroifnull(F.max("snapshot_id"))).first()[0] + 1
    ranking = popularity.rank_tags(popularity.tag_counts(articles))
    table.upsert(
        snapshots.nest_ranking(
            ranking,
            as_of,
            snapshots.POPULARITY_ANALYSIS_TYPE,
            snapshot_id,
            entries_per_row,
        )
    )

    top_tags = ranking.filter(col("rank") <= popularity.REPORT_SIZE).select(
        "rank", "tag", "count"
    )
    logger.info("stored snapshot %d over %d articles", snapshot_id, n_articles)
    return PopularityReport(n_articles, snapshot_id, sorted(top_tags.collect()))


def read_dashboard(
    spark: SparkSession,
    snapshot_path: str,
    analysis_type: str = snapshots.POPULARITY_ANALYSIS_TYPE,
) -> DataFrame:
    """Return the top tags of a type's latest snapshot, or warn and return no rows if none exists."""
    if Location(spark, snapshot_path).exists():
        stored = readers.read_snapshots(spark, snapshot_path)
    else:
        stored = empty_frame(spark, schemas.SNAPSHOTS)
    if stored.filter(col("analysis_type") == analysis_type).isEmpty():
        logger.warning("%s holds no snapshot of type %r", snapshot_path, analysis_type)
    return snapshots.get_top_entries(
        snapshots.get_latest_snapshot(stored, analysis_type)
    )


def refresh_dashboard(
    spark: SparkSession,
    pages_path: str,
    output_dir: str,
    as_of: datetime,
    seed: str | None = None,
    limit: int = feed.RECORD_LIMIT,
    entries_per_row: int = snapshots.ENTRIES_PER_ROW,
) -> DataFrame:
    """Run ingestion and analysis and return the dashboard, writing all tables under `output_dir`.

    Each stage reads the previous stage's output and is safe to rerun.
    """
    store = f"{output_dir}/store"
    snapshot_path = f"{output_dir}/snapshots"
    ingest = FeedIngest(
        spark,
        store,
        f"{output_dir}/article_topic",
        f"{output_dir}/rejected_records",
        seed,
    )
    ingest.run(pages_path, limit)
    report = analyse_popularity(
        spark, store, snapshot_path, as_of, None, entries_per_row
    )
    n_articles = lit(report.n_articles).cast("bigint")
    return read_dashboard(spark, snapshot_path).withColumn("n_articles", n_articles)


def upsert_latest_snapshots(
    spark: SparkSession, source_path: str, snapshot_path: str
) -> DataFrame:
    """Upsert the latest snapshot of each type in `source_path` and summarise those types.

    An existing snapshot is only replaced by a newer one.
    """
    candidates = readers.read_snapshots(spark, source_path)
    table = readers.snapshot_table(spark, snapshot_path)
    table.upsert(
        snapshots.filter_newer_than(
            snapshots.get_latest_per_type(candidates), table.read()
        )
    )
    n_replaced = (count("*") - 1).alias("n_replaced")
    replaced_counts = (
        snapshots.headers(candidates).groupBy("analysis_type").agg(n_replaced)
    )
    return snapshots.summarize_snapshots(table.read()).join(
        replaced_counts, "analysis_type"
    )


def backfill_history(
    spark: SparkSession, store: str, history: str, months: Sequence[date] = ()
) -> DataFrame:
    """Write the ranking as of each month end and return the history table.

    If `months` is given (as month start dates), only those months are overwritten.
    """
    rankings = timeline.compute_cumulative_rankings(readers.read_articles(spark, store))
    table = KeyedTable(
        spark, history, MONTHLY_RANKINGS_SCHEMA, ["month_start"], _BY_MONTH
    )
    if months:
        target_months = spark.range(1).select(
            explode(lit(list(months))).alias("month_start")
        )
        table.upsert(
            rankings.filter(col("month_start").isin(*months)), clear=target_months
        )
    else:
        table.replace(rankings)
    return table.read()
