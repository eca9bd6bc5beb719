"""Reports on the tag co-occurrence graph."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import catalog, cooccurrence, graph
from tagtide.queries import sql
from tagtide.queries.inputs import Inputs


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of tags."""
    return cooccurrence.lift(Inputs(spark, data_dir).articles())


TAG_COOCCURRENCE_SQL = f"""WITH {sql.NORMALIZED_TAGS}
SELECT *, n_both * (SELECT count(DISTINCT id) FROM tagged) / (n_a * n_b) AS lift
FROM pairs WHERE tag_a < tag_b"""


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five related tags per tag by Jaccard similarity of their article sets."""
    return cooccurrence.related_tags(Inputs(spark, data_dir).articles())


RELATED_TAGS_SQL = f"""WITH {sql.NORMALIZED_TAGS}
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY similarity DESC, related_tag) AS rank,
       related_tag, n_both, similarity
FROM (SELECT tag_a AS tag, tag_b AS related_tag, n_both, n_both / (n_a + n_b - n_both) AS similarity
      FROM pairs WHERE n_both >= 2)
QUALIFY rank <= 5"""


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of two to four tags with at least 0.1% support among tagged articles."""
    return cooccurrence.frequent_itemsets(Inputs(spark, data_dir).articles())


FREQUENT_TAG_SETS_SQL = f"""WITH RECURSIVE {sql.NORMALIZED_TAGS},
subsets AS (
    SELECT id, tag AS last, tag AS tag_set, 1 AS set_size FROM tagged
    UNION ALL
    SELECT id, tag, tag_set || ',' || tag, set_size + 1
    FROM subsets JOIN tagged USING (id) WHERE tag > last AND set_size < 4)
SELECT tag_set, set_size, count(*) AS n_articles,
       count(*) / (SELECT count(DISTINCT id) FROM tagged) AS support
FROM subsets WHERE set_size >= 2 GROUP BY tag_set, set_size
HAVING count(*) >= 3 AND count(*) * 1000 >= (SELECT count(DISTINCT id) FROM tagged)"""


def tag_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's weighted PageRank in the co-occurrence graph."""
    return graph.compute_pagerank(
        cooccurrence.build_tag_edges(Inputs(spark, data_dir).articles())
    )


def tag_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the tag graph, using only strong co-occurrence edges."""
    articles = Inputs(spark, data_dir).articles()
    strong_edges = cooccurrence.build_tag_edges(articles, min_both=2, min_percent=1)
    components = graph.find_connected_components(
        catalog.count_articles_per_tag(articles), strong_edges
    )
    return components.toDF("tag", "family", "family_size")


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of tags that co-occur more with each other than with other tags."""
    edges = cooccurrence.build_tag_edges(Inputs(spark, data_dir).articles(), min_both=2)
    return graph.communities(edges).toDF("tag", "community", "community_size")
