"""Reports on tag data quality and on reconciling batch and stream counts."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import catalog, hygiene, popularity, reconciliation
from tagtide.plans.store import fold_typos
from tagtide.queries import sql
from tagtide.queries.inputs import Inputs
from tagtide.workspace import new_temp_path


def tag_field_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored articles whose `tags` and `tag_list` fields contain different tags."""
    return hygiene.find_field_conflicts(Inputs(spark, data_dir).articles())


TAG_FIELD_CONFLICTS_SQL = f"""
WITH complete AS (SELECT * FROM articles WHERE tags IS NOT NULL AND tag_list IS NOT NULL),
sides AS (
    SELECT id, {sql.normalize_tag("piece")} AS tag, bool_and(listed) AS list_only,
           NOT bool_or(listed) AS tags_only
    FROM (SELECT id, unnest(string_split(tags, ',')) AS piece, false AS listed FROM complete
          UNION ALL SELECT id, unnest(tag_list), true FROM complete)
    WHERE tag <> '' GROUP BY 1, 2)
SELECT id, coalesce(string_agg(tag, '|' ORDER BY tag) FILTER (tags_only), '') AS only_in_tags,
       coalesce(string_agg(tag, '|' ORDER BY tag) FILTER (list_only), '') AS only_in_list,
       count(*) FILTER (NOT tags_only AND NOT list_only) AS n_shared
FROM sides GROUP BY id HAVING n_shared < count(*)"""


def tag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags that appear under multiple spellings in the popularity ranking."""
    return hygiene.find_spelling_variants(
        popularity.tag_counts(Inputs(spark, data_dir).articles())
    )


TAG_SPELLING_VARIANTS_SQL = f"""WITH {sql.RAW_TAGS},
spellings AS (SELECT {sql.normalize_tag("tag")} AS tag, tag AS spelling, count, rank FROM popularity)
SELECT tag, spelling, count, (sum(count) OVER same)::BIGINT AS tag_total,
       rank = min(rank) OVER same AS is_preferred
FROM spellings WHERE tag <> '' WINDOW same AS (PARTITION BY tag) QUALIFY count(*) OVER same > 1"""


def tag_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each tag, suggest the most frequent tag at edit distance 1 that has a higher count."""
    return hygiene.suggest_typo_corrections(
        catalog.count_articles_per_tag(Inputs(spark, data_dir).articles())
    )


def canonical_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tag popularity after mapping likely typos to their canonical tags."""
    store_path = Inputs(spark, data_dir).path("articles")
    return fold_typos(spark, store_path, new_temp_path(spark, "canonical-tags"))


def batch_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the per-tag batch and stream counts computed from the same messages."""
    return reconciliation.reconcile_batch_and_stream(Inputs(spark, data_dir).messages())


BATCH_STREAM_RECONCILIATION_SQL = f"""WITH {sql.MESSAGE_TAGS},
stored AS (
    SELECT {sql.normalize_tag("piece")} AS tag, count(*) AS n
    FROM (SELECT unnest(string_split(arg_max_null(tags, msg_offset), ',')) AS piece
          FROM edits GROUP BY id)
    WHERE tag <> '' GROUP BY 1)
SELECT tag, count(msg_offset) AS stream_count, count(DISTINCT msg_offset) AS stream_messages,
       count(DISTINCT id) AS stream_articles, coalesce(max(n), 0) AS batch_count,
       stream_count - batch_count AS difference
FROM uses FULL JOIN stored USING (tag) GROUP BY tag"""
