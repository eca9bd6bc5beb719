"""Reports on the paginated feed and its ingestion."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from tagtide.functions import article
from tagtide.operators import feed, messages, store
from tagtide.operators.joins import hint_shuffle_join
from tagtide.plans.ingest import FeedIngest
from tagtide.queries import sql
from tagtide.queries.inputs import Inputs, drain
from tagtide.streaming.ingest import FeedIngestJob
from tagtide.workspace import new_temp_path


def article_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all readable pages, including pages after a run's stopping point."""
    return feed.explode_page_records(Inputs(spark, data_dir).pages())


def feed_until_empty_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages of each run that precede its first failed or empty page."""
    reached_pages = feed.filter_reached_pages(Inputs(spark, data_dir).pages())
    return reached_pages.select("run_id", "page", "status", "body")


FEED_UNTIL_EMPTY_PAGE_SQL = f"""WITH {sql.FEED_RECORDS}
SELECT run_id, page, status, body FROM reached"""


def ingest_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records each run ingests up to its record limit, which may fall mid-page."""
    ingested_records = feed.select_ingested_records(Inputs(spark, data_dir).pages())
    return ingested_records.select(*feed.RECORD_KEY, "id", "doc")


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's stop page, stop reason, and published and rejected record counts."""
    return feed.build_run_report(Inputs(spark, data_dir).pages())


INGEST_RUN_REPORT_SQL = f"""WITH {sql.FEED_RECORDS},
stops AS (
    SELECT run_id, min(page) AS stop_page,
           arg_min(CASE WHEN n_records = 0 THEN 'empty' ELSE 'failed' END, page) AS kind
    FROM sized WHERE coalesce(n_records, 0) = 0 GROUP BY run_id),
offers AS (SELECT run_id, sum(n_records) AS n_offered FROM reached GROUP BY run_id)
SELECT run_id, stop_page,
       CASE WHEN count(pos) = 5000 THEN 'limit' ELSE coalesce(kind, 'open') END AS stop_reason,
       coalesce(offers.n_offered, 0)::BIGINT AS n_offered, count(pos) AS n_taken,
       count(id) AS n_published, count(DISTINCT id) AS n_ids, count(pos) - count(id) AS n_rejected
FROM (SELECT DISTINCT run_id FROM feed_pages)
LEFT JOIN stops USING (run_id) LEFT JOIN offers USING (run_id) LEFT JOIN taken USING (run_id)
GROUP BY run_id, stop_page, kind, offers.n_offered"""


def feed_run_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles in each run that are new, already stored or fetched by an earlier run."""
    inputs = Inputs(spark, data_dir)
    return feed.compute_run_overlap(inputs.pages(), inputs.articles())


FEED_RUN_OVERLAP_SQL = f"""WITH {sql.FEED_RECORDS},
runs AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run
    FROM (SELECT DISTINCT run_id FROM feed_pages)),
fetched AS (
    SELECT run_id, id, id IN (SELECT id FROM articles) AS is_stored,
           lag(run_id) OVER (PARTITION BY id ORDER BY run_id) AS last_run
    FROM (SELECT DISTINCT run_id, id FROM published))
SELECT run_id, count(id) AS n_ids, count(id) FILTER (is_stored) AS n_stored,
       count(id) FILTER (NOT is_stored AND last_run IS NOT NULL) AS n_refetched,
       count(id) FILTER (NOT is_stored AND last_run IS NULL) AS n_new,
       count(id) FILTER (last_run = previous_run) AS n_in_previous
FROM runs LEFT JOIN fetched USING (run_id) GROUP BY run_id"""


def article_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the article topic from landed pages and return its messages."""
    output = new_temp_path(spark, "article-topic")
    ingest = FeedIngest(spark, None, f"{output}/topic", f"{output}/rejected")
    ingest.run(Inputs(spark, data_dir).path("feed_pages"))
    n_fields = article.field_count(col(messages.DOC)).alias("n_fields")
    return messages.parse_messages(ingest.topic.read()).select(
        "msg_offset", *feed.RECORD_KEY, "msg_key", "msg_value", "id", n_fields
    )


def ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed pages and return the upsert action for each article in the store."""
    inputs = Inputs(spark, data_dir)
    ingest = _create_ingest(inputs, new_temp_path(spark, "ingest"))
    ingest.run(inputs.path("feed_pages"))
    action = when(col("is_new"), "inserted").when(col("n_published") > 0, "updated")
    return _read_ingest_result(inputs, ingest).select(
        "id",
        action.otherwise("kept").alias("action"),
        zeroifnull("n_published").alias("n_published"),
        "n_fields",
        "tags",
        "tag_list_text",
        "published_at",
    )


_INGESTED = f"""{sql.FEED_RECORDS},
updates AS (SELECT id, parsed, [run_id, page, pos] AS position FROM published),
{sql.MERGED_STORE}"""

INGEST_FEED_SQL = f"""WITH {_INGESTED}
SELECT id, CASE WHEN is_new THEN 'inserted' WHEN n_updates > 0 THEN 'updated' ELSE 'kept' END
           AS action,
       n_updates AS n_published, n_fields, tags, tag_list_text, published_at
FROM merged"""


def ingest_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pages as a stream and return the final state of each published article."""
    inputs = Inputs(spark, data_dir)
    output = new_temp_path(spark, "ingest-stream")
    ingest = _create_ingest(inputs, output)
    drain(FeedIngestJob(ingest, inputs.path("feed_pages")), output)
    published_articles = _read_ingest_result(inputs, ingest).filter(
        col("n_published") > 0
    )
    return published_articles.select(
        "id", "is_new", "n_published", "first_run_id", "last_run_id", "n_fields", "tags"
    )


INGEST_FEED_STREAM_SQL = f"""WITH {_INGESTED}
SELECT id, is_new, count(*) AS n_published, min(run_id) AS first_run_id,
       max(run_id) AS last_run_id, n_fields, tags
FROM merged JOIN published USING (id) GROUP BY ALL"""


def ingest_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed pages and count the rows in each sink. Only the store deduplicates."""
    inputs = Inputs(spark, data_dir)
    ingest = _create_ingest(inputs, new_temp_path(spark, "ingest"))
    ingest.run(inputs.path("feed_pages"))
    sinks = {
        "store": ingest.store,
        "topic": ingest.topic,
        "quarantine": ingest.quarantine,
    }
    row_counts = [
        table.read().agg(lit(name).alias("sink"), count("*").alias("n_rows"))
        for name, table in sinks.items()
    ]
    return reduce(DataFrame.unionByName, row_counts)


INGEST_FANOUT_SQL = f"""WITH {sql.FEED_RECORDS}
SELECT 'store' AS sink, count(*) AS n_rows
FROM (SELECT id FROM articles UNION SELECT id FROM published)
UNION ALL SELECT 'topic', count(*) FROM published
UNION ALL SELECT 'quarantine', count(*) FROM taken WHERE id IS NULL"""


def _create_ingest(inputs: Inputs, output: str) -> FeedIngest:
    sink_paths = (f"{output}/{name}" for name in ("store", "topic", "rejected"))
    return FeedIngest(inputs.spark, *sink_paths, seed=inputs.path("articles"))


def _read_ingest_result(inputs: Inputs, ingest: FeedIngest) -> DataFrame:
    """Read the output store, adding per-article topic statistics and an `is_new` flag."""
    publish_stats = (
        ingest.topic.read()
        .groupBy("id")
        .agg(
            count("*").alias("n_published"),
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
        )
    )
    existing_ids = inputs.articles().select("id", lit(False).alias("is_new"))
    return (
        store.with_summary(ingest.store.read())
        .join(hint_shuffle_join(publish_stats), "id", "left")
        .join(hint_shuffle_join(existing_ids), "id", "left")
        .fillna({"is_new": True})
    )
