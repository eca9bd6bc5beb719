"""Co-occurrence analysis of normalised tags.

Pairs are generated within each article's tag array, so a tag on a third of all articles costs no
more per article than any other. Articles with identical tag arrays are exploded only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
)

from tagtide.functions import jsontext, tags
from tagtide.operators import catalog
from tagtide.operators.ordering import ranking_order, top_k
from tagtide.workspace import checkpoint_eagerly, stage

# Very long tag arrays are exploded in blocks of this many tags to spread the work across tasks.
_BLOCK_SIZE = 64


def tag_sets(articles: DataFrame) -> DataFrame:
    """Return articles with two or more normalised tags, with `tags` sorted by code point."""
    sorted_tags = sort_array(tags.tag_set(col("tags")))
    return articles.select(
        "id", jsontext.evaluate_once(sorted_tags).alias("tags")
    ).filter(size("tags") >= 2)


def slice_after(items: Column | str, index: Column) -> Column:
    """Return the array elements after the zero-based `index`."""
    return F.slice(items, index + 2, size(items))


def pair_counts(articles: DataFrame, min_both: int = 1) -> DataFrame:
    """Count articles per pair `tag_a` < `tag_b`, keeping pairs with at least `min_both`."""
    block_start = explode(sequence(lit(1), size("tags") - 1, lit(_BLOCK_SIZE))).alias(
        "start"
    )
    return (
        tag_sets(articles)
        .select("tags", block_start)
        .groupBy(F.slice("tags", col("start"), size("tags")).alias("tags"))
        .count()
        .select(
            "*", posexplode(F.slice("tags", 1, _BLOCK_SIZE)).alias("index", "tag_a")
        )
        .select(
            "tag_a", explode(slice_after("tags", col("index"))).alias("tag_b"), "count"
        )
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("count").alias("n_both"))
        .filter(col("n_both") >= min_both)
    )


def pair_overlaps(articles: DataFrame, min_both: int = 1) -> DataFrame:
    """Add article counts for each tag (`n_a`, `n_b`) and their union (`n_either`) to `pair_counts`."""
    tag_counts = stage(catalog.count_articles_per_tag(articles))
    return (
        pair_counts(articles, min_both)
        .join(tag_counts.toDF("tag_a", "n_a"), "tag_a")
        .join(tag_counts.toDF("tag_b", "n_b"), "tag_b")
        .withColumn("n_either", col("n_a") + col("n_b") - col("n_both"))
    )


def lift(articles: DataFrame) -> DataFrame:
    """Compute each co-occurring pair's lift: its observed count over that expected by chance."""
    n_tagged = _filter_tagged(articles).agg(count("*").cast("double")).scalar()
    ratio = col("n_both") * n_tagged / (col("n_a").cast("double") * col("n_b"))
    return pair_overlaps(articles).select(
        "tag_a", "tag_b", "n_both", "n_a", "n_b", ratio.alias("lift")
    )


def symmetrize_pairs(pairs: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Emit each `tag_a, tag_b` row in both directions, as `source_col` and `target_col`."""
    directions = [
        struct(col(source).alias(source_col), col(target).alias(target_col))
        for source, target in (("tag_a", "tag_b"), ("tag_b", "tag_a"))
    ]
    return pairs.select(inline(array(*directions)), "*").drop("tag_a", "tag_b")


def related_tags(articles: DataFrame, k: int = 5, min_both: int = 2) -> DataFrame:
    """Return each tag's top `k` related tags by Jaccard similarity of their article sets."""
    scored = pair_overlaps(articles, min_both).withColumn(
        "similarity", col("n_both") / col("n_either")
    )
    directed = symmetrize_pairs(scored, "tag", "related_tag")
    top_related = top_k(
        directed, k, ranking_order("similarity", "related_tag"), ["tag"]
    )
    return top_related.select("tag", "rank", "related_tag", "n_both", "similarity")


def build_tag_edges(
    articles: DataFrame, min_both: int = 1, min_percent: int = 0
) -> DataFrame:
    """Build the tag graph as a symmetric `tag, target, weight` edge list.

    Two tags share an edge if at least `min_both` articles have both, and these make up at least
    `min_percent` percent of the articles that have either.
    """
    if min_percent:
        meets_min_overlap = col("n_both") * 100 >= col("n_either") * min_percent
        pairs = pair_overlaps(articles, min_both).filter(meets_min_overlap)
    else:
        pairs = pair_counts(articles, min_both)
    weighted = pairs.select("tag_a", "tag_b", col("n_both").alias("weight"))
    return symmetrize_pairs(weighted, "tag", "target")


def frequent_itemsets(
    articles: DataFrame,
    max_size: int = 4,
    min_articles: int = 3,
    inverse_min_support: int = 1000,
) -> DataFrame:
    """Find frequent itemsets of 2 to `max_size` tags.

    An itemset is frequent if it occurs in at least `min_articles` articles and its support among
    tagged articles is at least 1 / `inverse_min_support`.

    Itemsets are extended one tag at a time, pruning infrequent ones at each level. FP-growth has no
    size limit, so a few articles sharing dozens of tags would make it enumerate every subset.
    """
    n_tagged = _filter_tagged(articles).count()
    n_articles = col("n_articles")
    is_frequent = (n_articles >= min_articles) & (
        n_articles * inverse_min_support >= n_tagged
    )

    frequent_tags = stage(catalog.count_articles_per_tag(articles).filter(is_frequent))
    baskets = checkpoint_eagerly(
        catalog.explode_article_tags(articles, "id")
        .join(frequent_tags, "tag", "left_semi")
        .groupBy("id")
        .agg(sort_array(collect_list("tag")).alias("rest"))
        .groupBy("rest")
        .count()
    )
    candidates = _extend_itemsets(
        baskets.withColumn("items", array().cast("array<string>"))
    )
    itemsets = None
    for _ in range(2, max_size + 1):
        # Rebalance so that the candidates from one large basket are spread across all tasks.
        candidates = _extend_itemsets(
            stage(candidates.filter(size("rest") > 0).hint("rebalance"))
        )
        level_itemsets = stage(
            candidates.groupBy("items")
            .agg(F.sum("count").alias("n_articles"))
            .filter(is_frequent)
        )
        candidates = candidates.join(level_itemsets, "items", "left_semi")
        itemsets = (
            level_itemsets if itemsets is None else itemsets.unionByName(level_itemsets)
        )
    return itemsets.select(
        array_join("items", ",").alias("tag_set"),
        size("items").alias("set_size"),
        n_articles,
        try_divide(n_articles, lit(n_tagged)).alias("support"),
    )


def _filter_tagged(articles: DataFrame) -> DataFrame:
    return articles.filter(size(tags.split_and_normalize(col("tags"))) > 0)


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Emit one row per tag in `rest`, appending it to `items` and keeping later tags in `rest`."""
    return candidates.select("*", posexplode("rest").alias("index", "tag")).select(
        concat("items", array("tag")).alias("items"),
        slice_after("rest", col("index")).alias("rest"),
        "count",
    )
