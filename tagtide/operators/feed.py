"""Parse landed feed pages and select the records that each fetch run ingests.

A run reads its pages in order and stops before the first failed or empty page, or on reaching its
record limit. Short pages and gaps in page numbers do not stop a run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode_outer,
    when,
    zeroifnull,
)

from tagtide.functions import article, jsontext, utc
from tagtide.operators.joins import hint_join_by_size
from tagtide.operators.ordering import RowFrame, RunningAggregate, with_running
from tagtide.sources.topics import BATCH_INTERVAL
from tagtide.workspace import checkpoint_eagerly, stage

# Maximum number of records ingested per fetch run.
RECORD_LIMIT = 5000
HTTP_OK = 200

PAGE_KEY = ["run_id", "page"]
RECORD_KEY = ["run_id", "page", "pos"]


def explode_page_records(pages: DataFrame) -> DataFrame:
    """Return one row per element of every readable page, whether or not a run would reach it."""
    records = parse_pages(
        pages.filter(col("status") == HTTP_OK).dropDuplicates(PAGE_KEY)
    )
    return records.dropna(subset="pos").select(*RECORD_KEY, "is_object", "id", "doc")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each landed page once into a row per record, or one null-`pos` row if it has none.

    `landing` distinguishes duplicates of a page. It is only stable once the result is checkpointed.
    """
    elements = jsontext.elements(jsontext.parse_verbatim(col("body")))
    elements_if_ok = jsontext.evaluate_once(
        when(col("status") == HTTP_OK, elements)
    ).alias("elements")
    parsed_pages = pages.withColumn("landing", monotonically_increasing_id()).select(
        "*", elements_if_ok
    )
    with_counts = parsed_pages.withColumn("n_records", array_size("elements"))
    element = col("element")
    return with_counts.select(
        "*", posexplode_outer("elements").alias("pos", "element")
    ).select(
        *(*PAGE_KEY, "fetched_at", "landing", "n_records"),
        col("pos").cast("bigint"),
        jsontext.is_object(element).alias("is_object"),
        article.article_id(element).alias("id"),
        jsontext.serialize_verbatim(element).alias("doc"),
    )


def get_parsed_page_sizes(records: DataFrame) -> DataFrame:
    """Return page sizes from checkpointed `parse_pages` rows, with each page's lowest `landing`."""
    first_rows = records.filter(zeroifnull("pos") == 0)
    return first_rows.groupBy(*PAGE_KEY, "n_records").agg(
        F.min("landing").alias("landing")
    )


def get_page_sizes(pages: DataFrame) -> DataFrame:
    """Return each page's key and `n_records`, which is null if the page failed."""
    length = jsontext.array_length(jsontext.parse(col("body")))
    n_records = when(col("status") == HTTP_OK, length).alias("n_records")
    return pages.select(*PAGE_KEY, n_records).distinct()


def with_page_quotas(page_sizes: DataFrame, limit: int = RECORD_LIMIT) -> DataFrame:
    """Add each page's ingestion quota to `page_sizes`.

    `is_reached` flags the pages before the run's first failed or empty page, and `n_taken` is the
    number of records from such a page that fit within the run's `limit`.
    """
    running_totals = with_running(
        page_sizes,
        order_by=["page"],
        group_by=["run_id"],
        stops=RunningAggregate(F.sum, (zeroifnull("n_records") == 0).cast("int")),
        earlier=RunningAggregate(F.sum, col("n_records"), RowFrame.BEFORE),
    )
    is_reached = col("stops") == 0
    remaining_quota = greatest(limit - zeroifnull("earlier"), lit(0))
    return running_totals.select(
        *page_sizes.columns,
        is_reached.alias("is_reached"),
        when(is_reached, least("n_records", remaining_quota))
        .otherwise(0)
        .alias("n_taken"),
    )


def filter_reached_pages(pages: DataFrame) -> DataFrame:
    """Keep the pages that precede each run's first failed or empty page."""
    reached = with_page_quotas(get_page_sizes(pages)).filter("is_reached")
    return pages.dropDuplicates(PAGE_KEY).join(reached, PAGE_KEY, "left_semi")


def take(records: DataFrame, quotas: DataFrame) -> DataFrame:
    """Keep the parsed records within each page's quota. Those with a null `id` cannot be stored."""
    nonzero_quotas = stage(
        quotas.filter(col("n_taken") > 0).select("landing", "n_taken")
    )
    candidates = records.join(hint_join_by_size(nonzero_quotas), "landing")
    ingested = candidates.filter(col("pos") < col("n_taken"))
    return ingested.drop("landing", "n_records", "n_taken")


def select_ingested_records(pages: DataFrame, limit: int = RECORD_LIMIT) -> DataFrame:
    """Return the records that each run ingests. `pages` must include all pages of those runs."""
    records = checkpoint_eagerly(parse_pages(pages))
    return take(records, with_page_quotas(get_parsed_page_sizes(records), limit))


def to_store_updates(records: DataFrame) -> DataFrame:
    """Convert accepted records to store updates, with run, page and record index as `position`."""
    return records.select("id", "doc", array(*RECORD_KEY).alias("position"))


def to_messages(records: DataFrame) -> DataFrame:
    """Convert accepted records to unkeyed messages, using the page's fetch time as `sent_at`."""
    return records.select(
        lit(None).cast("string").alias("msg_key"),
        col("doc").alias("msg_value"),
        utc.interval_index(col("fetched_at"), BATCH_INTERVAL).alias("batch_id"),
        col("fetched_at").alias("sent_at"),
        *RECORD_KEY,
        "id",
    )


def build_run_report(pages: DataFrame, limit: int = RECORD_LIMIT) -> DataFrame:
    """Report each run's stop page, stop reason and record counts by outcome."""
    records = checkpoint_eagerly(parse_pages(pages).drop("doc"))
    quotas = with_page_quotas(get_parsed_page_sizes(records), limit)
    stop_page = when(zeroifnull("n_records") == 0, col("page"))
    stop_kind = when(col("n_records") == 0, "empty").otherwise("failed")
    runs = quotas.groupBy("run_id").agg(
        F.min(stop_page).alias("stop_page"),
        min_by(stop_kind, stop_page).alias("stop_kind"),
        F.sum(when(col("is_reached"), col("n_records")).otherwise(0)).alias(
            "n_offered"
        ),
        F.sum("n_taken").alias("n_taken"),
    )
    published_counts = (
        take(records, quotas)
        .groupBy("run_id")
        .agg(count("id").alias("n_published"), count_distinct("id").alias("n_ids"))
    )
    reason = when(col("n_taken") == limit, "limit").otherwise(col("stop_kind"))
    return runs.join(published_counts, "run_id", "left").select(
        "run_id",
        "stop_page",
        coalesce(reason, lit("open")).alias("stop_reason"),
        "n_offered",
        "n_taken",
        zeroifnull("n_published").alias("n_published"),
        zeroifnull("n_ids").alias("n_ids"),
        (col("n_taken") - zeroifnull("n_published")).alias("n_rejected"),
    )


def compute_run_overlap(
    pages: DataFrame, articles: DataFrame, limit: int = RECORD_LIMIT
) -> DataFrame:
    """Count each run's articles that are stored, were fetched by an earlier run, or are new."""
    runs = with_running(
        pages.select("run_id").distinct(),
        order_by=["run_id"],
        next_run_id=RunningAggregate(F.min, col("run_id"), RowFrame.AFTER),
    )
    run_articles = checkpoint_eagerly(
        select_ingested_records(pages, limit).select("run_id", "id").dropna().distinct()
    )
    stored_ids = articles.select("id")
    first_runs = run_articles.groupBy("id").agg(F.min("run_id").alias("run_id"))
    previous_run_articles = run_articles.join(runs, "run_id").select(
        col("next_run_id").alias("run_id"), "id"
    )
    articles_by_metric = {
        "n_ids": run_articles,
        "n_stored": run_articles.join(stored_ids, "id", "left_semi"),
        "n_new": first_runs.join(stored_ids, "id", "left_anti"),
        "n_in_previous": run_articles.join(
            previous_run_articles, ["run_id", "id"], "left_semi"
        ),
    }
    metric_rows = runs.select("run_id", lit(None).cast("string").alias("group"))
    for metric, metric_articles in articles_by_metric.items():
        metric_rows = metric_rows.unionByName(
            metric_articles.select("run_id", lit(metric).alias("group"))
        )
    run_counts = metric_rows.groupBy("run_id").agg(
        *[
            count_if(col("group") == metric).alias(metric)
            for metric in articles_by_metric
        ]
    )
    n_refetched = col("n_ids") - col("n_stored") - col("n_new")
    return run_counts.select(
        "run_id",
        "n_ids",
        "n_stored",
        n_refetched.alias("n_refetched"),
        "n_new",
        "n_in_previous",
    )
