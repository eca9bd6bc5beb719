"""Reports on the article store and its updates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, lit, size

from tagtide.operators import details, popularity, store
from tagtide.plans.migration import migrate_store
from tagtide.plans.store import (
    build_tag_history,
    enrich_with_details,
    merge_message_log,
)
from tagtide.queries import sql
from tagtide.queries.inputs import Inputs
from tagtide.sources import readers
from tagtide.workspace import new_temp_path, run_concurrently


def article_store_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three article columns the analysis needs, pruning `doc` from the scan."""
    return Inputs(spark, data_dir).articles().select("id", "tags", "published_at")


ARTICLE_STORE_SCAN_SQL = "SELECT id, tags, published_at FROM articles"


def article_store_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the store to JSON Lines and ORC (tags as arrays), and union the validated copies."""

    def migrate(file_format: str, tags_as_array: bool) -> DataFrame:
        target = readers.ExternalStore(
            new_temp_path(spark, file_format), file_format, tags_as_array=tags_as_array
        )
        migrated = migrate_store(
            spark, Inputs(spark, data_dir).path("articles"), target
        )
        return migrated.select(
            lit(file_format).alias("format"),
            "id",
            array_join("tags", ",").alias("tags") if tags_as_array else "tags",
            size(popularity.raw_tags(migrated)).cast("bigint").alias("n_tags"),
            array_join("tag_list", "|").alias("tag_list_text"),
            "published_at",
            "doc",
        )

    json_df, orc_df = run_concurrently(
        spark, partial(migrate, "json", False), partial(migrate, "orc", True)
    )
    return json_df.unionByName(orc_df)


ARTICLE_STORE_MIGRATION_SQL = """
WITH cut AS (
    SELECT *, [tag FOR tag IN regexp_split_to_array(tags, ',[[:space:]]*') IF tag <> ''] AS kept
    FROM articles)
SELECT format, id,
       CASE WHEN format = 'json' OR tags IS NULL THEN tags
            ELSE coalesce(array_to_string(kept, ','), '') END AS tags,
       coalesce(len(kept), 0) AS n_tags,
       CASE WHEN tag_list IS NOT NULL THEN coalesce(array_to_string(tag_list, '|'), '') END
           AS tag_list_text,
       published_at, doc
FROM (SELECT *, unnest(['json', 'orc']) AS format FROM cut)"""


def analysis_input_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether any stored document has a `tags` field. Analysis is skipped if none does."""
    return store.check_analysis_input(Inputs(spark, data_dir).documents())


ANALYSIS_INPUT_GUARD_SQL = f"""WITH {sql.DOCUMENT_FIELDS}
SELECT count(*) AS n_articles, count(*) FILTER (has_tags) AS n_with_tags,
       n_with_tags > 0 AS runnable
FROM fields"""


def corpus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's article, tag and occurrence counts, and whether it can be analysed."""
    return store.compute_corpus_totals(Inputs(spark, data_dir).documents())


CORPUS_TOTALS_SQL = f"""WITH {sql.DOCUMENT_FIELDS}, {sql.RAW_TAGS}
SELECT (SELECT count(*) FROM articles) AS n_articles,
       (SELECT count(*) FROM fields WHERE has_tags) AS n_with_tags,
       EXISTS (SELECT 1 FROM fields WHERE has_tags) AS runnable,
       count(DISTINCT id) AS n_tagged, count(DISTINCT tag) AS total_tags,
       count(*) AS total_occurrences
FROM written"""


def article_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full message log into the store and summarise each resulting document."""
    inputs = Inputs(spark, data_dir)
    output_path = new_temp_path(spark, "upsert")
    update_counts = merge_message_log(
        spark,
        log=inputs.path("article_messages"),
        store=f"{output_path}/store",
        quarantine=f"{output_path}/rejected",
        seed=inputs.path("articles"),
    )
    return _summarize_store(f"{output_path}/store", update_counts).select(
        "id",
        "n_updates",
        "n_fields",
        "tags",
        "tag_list_text",
        "published_at",
        "user_id",
    )


ARTICLE_UPSERT_SQL = f"""WITH {sql.MESSAGE_TAGS},
updates AS (SELECT id, parsed, [msg_offset] AS position FROM screened WHERE id IS NOT NULL),
{sql.MERGED_STORE}
SELECT id, n_updates, n_fields, tags, tag_list_text, published_at, user_id FROM merged"""


def enrich_store_with_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich stored articles with fetched details and summarise each resulting document."""
    inputs = Inputs(spark, data_dir)
    output_path = new_temp_path(spark, "enrich")
    update_counts = enrich_with_details(
        spark,
        responses=inputs.path("article_details"),
        store=f"{output_path}/store",
        missing=f"{output_path}/missing",
        seed=inputs.path("articles"),
    )
    return _summarize_store(f"{output_path}/store", update_counts).select(
        "id", "n_details", "n_fields", "tags", "tag_list_text", "body_chars"
    )


ENRICH_STORE_WITH_DETAILS_SQL = f"""WITH {sql.VALID_RESPONSES},
updates AS (
    SELECT id, parsed, [epoch_us(fetched_at), request_id] AS position
    FROM responses WHERE id IN (SELECT id FROM articles)),
{sql.MERGED_STORE}
SELECT id, n_updates AS n_details, n_fields, tags, tag_list_text, body_chars FROM merged"""


def article_detail_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored article to its latest detail document, or an empty one if unmatched."""
    inputs = Inputs(spark, data_dir)
    return details.join_latest_details(inputs.articles(), inputs.details())


ARTICLE_DETAIL_LOOKUP_SQL = f"""WITH {sql.VALID_RESPONSES}
SELECT id, request_id IS NOT NULL AS found, request_id, fetched_at,
       coalesce(responses.doc, '{{}}') AS doc
FROM articles LEFT JOIN responses USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, request_id DESC) = 1"""


def article_tag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of article tags, keeping the versions that upserts overwrite."""
    inputs = Inputs(spark, data_dir)
    output_path = new_temp_path(spark, "tag-history")
    store_path = inputs.path("articles")
    log_path = inputs.path("article_messages")
    return build_tag_history(spark, store_path, log_path, output_path)


ARTICLE_TAG_HISTORY_SQL = f"""WITH {sql.MESSAGE_TAGS},
changes AS (
    SELECT * FROM (SELECT * FROM edits UNION ALL SELECT id, NULL, tags FROM articles)
    WINDOW w AS (PARTITION BY id ORDER BY msg_offset NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR tags IS DISTINCT FROM lag(tags) OVER w)
SELECT id, row_number() OVER v AS version, tags, msg_offset AS from_offset,
       lead(msg_offset) OVER v AS to_offset, to_offset IS NULL AS is_current
FROM changes WINDOW v AS (PARTITION BY id ORDER BY msg_offset NULLS FIRST)"""


def _summarize_store(store_path: str, update_counts: DataFrame) -> DataFrame:
    """Read the store and add each document's summary columns and applied update count."""
    articles = store.with_summary(
        readers.read_articles(update_counts.sparkSession, store_path)
    )
    return articles.join(update_counts, "id", "left").fillna(0, update_counts.columns)
