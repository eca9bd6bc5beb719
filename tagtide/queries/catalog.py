"""Reports on articles and authors by normalised tag."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import catalog, related
from tagtide.plans.store import build_tag_index
from tagtide.queries import sql
from tagtide.queries.inputs import Inputs
from tagtide.workspace import new_temp_path


def article_tag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the inverted index from each tag to its articles, newest first."""
    store_path = Inputs(spark, data_dir).path("articles")
    return build_tag_index(spark, store_path, new_temp_path(spark, "tag-index"))


ARTICLE_TAG_INDEX_SQL = f"""WITH {sql.NORMALIZED_TAGS}
SELECT tag, id, ({sql.parse_timestamp("published_at")}) AT TIME ZONE 'UTC' AS published_time,
       row_number() OVER (PARTITION BY tag ORDER BY published_time DESC NULLS LAST, id DESC)
           AS position
FROM tagged JOIN articles USING (id)"""


def top_articles_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three articles per tag by reaction count."""
    return catalog.top_articles(Inputs(spark, data_dir).documents())


TOP_ARTICLES_PER_TAG_SQL = f"""WITH {sql.NORMALIZED_TAGS}, {sql.DOCUMENT_FIELDS}
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY reactions DESC, id) AS rank,
       id, reactions, title
FROM tagged JOIN fields USING (id) WHERE reactions IS NOT NULL QUALIFY rank <= 3"""


def tag_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reaction statistics and distinct author counts per tag."""
    return catalog.engagement_stats(Inputs(spark, data_dir).documents())


TAG_ENGAGEMENT_SQL = f"""WITH {sql.NORMALIZED_TAGS}, {sql.DOCUMENT_FIELDS}
SELECT tag, count(*) AS n_articles, count(DISTINCT user_id) AS n_authors,
       count(reactions) AS n_rated, avg(reactions) AS mean_reactions,
       list(reactions ORDER BY reactions NULLS LAST)[(n_rated * 50 + 99) // 100]
           AS median_reactions,
       list(reactions ORDER BY reactions NULLS LAST)[(n_rated * 90 + 99) // 100] AS p90_reactions
FROM tagged JOIN fields USING (id) GROUP BY tag"""


def author_tag_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's most frequent tag and tag concentration."""
    return catalog.author_profiles(Inputs(spark, data_dir).documents())


AUTHOR_TAG_PROFILES_SQL = f"""WITH {sql.NORMALIZED_TAGS}, {sql.DOCUMENT_FIELDS},
authors AS (
    SELECT user_id, count(*) AS n_articles FROM fields WHERE user_id IS NOT NULL GROUP BY user_id),
weights AS (
    SELECT user_id, tag, count(*) AS weight FROM tagged JOIN fields USING (id) GROUP BY ALL)
SELECT user_id, n_articles, count(tag) AS n_tags, first(tag ORDER BY weight DESC, tag) AS top_tag,
       coalesce(max(weight), 0) AS top_tag_articles,
       sum(weight * weight) / (sum(weight) * sum(weight)) AS focus
FROM authors LEFT JOIN weights USING (user_id) GROUP BY user_id, n_articles"""


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three related articles per article, ranked by number of shared tags."""
    return related.find_related_articles(Inputs(spark, data_dir).articles())


RELATED_ARTICLES_SQL = f"""WITH {sql.NORMALIZED_TAGS}
SELECT a.id, row_number() OVER (PARTITION BY a.id ORDER BY count(*) DESC, b.id DESC) AS rank,
       b.id AS related_id, count(*) AS n_shared
FROM tagged a JOIN tagged b ON a.tag = b.tag AND a.id <> b.id
GROUP BY a.id, b.id HAVING count(*) >= 2 QUALIFY rank <= 3"""
