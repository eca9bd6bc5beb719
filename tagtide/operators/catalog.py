"""Article views by normalised tag: tag index, top articles, engagement and author profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    lit,
    min_by,
    pmod,
    posexplode_outer,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tagtide.functions import article, tags, utc
from tagtide.operators import store
from tagtide.operators.ordering import (
    RowFrame,
    RunningAggregate,
    top_k,
    with_rank,
    with_running,
)
from tagtide.workspace import checkpoint_eagerly

# Number of directories in the tag index, which is hash-partitioned by tag.
INDEX_BUCKETS = 16


def explode_article_tags(articles: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per article and distinct normalised tag, with the given `columns`."""
    selected = articles.select(*columns, "tags")
    return selected.withColumn("tag", explode(tags.tag_set(col("tags")))).drop("tags")


def count_articles_per_tag(articles: DataFrame) -> DataFrame:
    """Count the articles for each normalised tag."""
    return (
        explode_article_tags(articles)
        .groupBy("tag")
        .agg(count("*").alias("n_articles"))
    )


def extract_features(articles: DataFrame) -> DataFrame:
    """Return one row per article with its distinct normalised `tags` and typed `doc` fields."""
    doc = col(store.DOC)
    return store.parse_documents(articles).select(
        "id",
        tags.tag_set(col("tags")).alias("tags"),
        utc.parse_instant(col("published_at")).alias("published_time"),
        article.author_id(doc).alias("user_id"),
        article.title(doc).alias("title"),
        article.reactions(doc).alias("reactions"),
        article.reading_minutes(doc).alias("reading_minutes"),
    )


def index_bucket(tag: Column) -> Column:
    """Return a tag's hash bucket in the tag index."""
    return pmod(xxhash64(tag), lit(INDEX_BUCKETS)).cast("int")


def tag_index(articles: DataFrame) -> DataFrame:
    """Build an index of each tag's articles, ranked newest first, with the tag's `bucket`."""
    published = utc.parse_instant(col("published_at")).alias("published_time")
    entries = explode_article_tags(articles, "id", published)
    entries = entries.withColumn("bucket", index_bucket(col("tag")))
    newest_first = [desc_nulls_last("published_time"), desc("id")]
    return with_rank(entries, newest_first, ["bucket", "tag"], name="position")


def top_articles(articles: DataFrame, k: int = 3) -> DataFrame:
    """Return the `k` articles with the most reactions for each tag."""
    rated = extract_features(articles).dropna(subset="reactions")
    entries = rated.select(explode("tags").alias("tag"), "id", "reactions", "title")
    ranked = top_k(entries, k, [desc("reactions"), "id"], ["tag"])
    return ranked.select("tag", "rank", "id", "reactions", "title")


def engagement_stats(articles: DataFrame) -> DataFrame:
    """Compute article and author counts and mean, median and 90th percentile reactions per tag.

    The percentiles are exact. They are computed from a cumulative histogram, because Spark's exact
    `percentile` would collect all of a tag's distinct values in one aggregation buffer.
    """
    article_tags = checkpoint_eagerly(
        extract_features(articles).select("tags", "user_id", "reactions")
    ).select(explode("tags").alias("tag"), "user_id", "reactions")
    tag_counts = article_tags.groupBy("tag").agg(
        count("*").alias("n_articles"), count_distinct("user_id").alias("n_authors")
    )
    histogram = with_running(
        article_tags.dropna(subset="reactions").groupBy("tag", "reactions").count(),
        order_by=["reactions"],
        group_by=["tag"],
        at_or_below=RunningAggregate(F.sum, col("count")),
        above=RunningAggregate(F.sum, col("count"), RowFrame.AFTER),
    )

    def percentile(percent: int) -> Column:
        n_rated = col("at_or_below") + zeroifnull("above")
        return F.min(
            when(col("at_or_below") * 100 >= n_rated * percent, col("reactions"))
        )

    total = F.sum(col("reactions").cast("double") * col("count"))
    reaction_stats = histogram.groupBy("tag").agg(
        F.sum("count").alias("n_rated"),
        (total / F.sum("count")).alias("mean_reactions"),
        percentile(50).alias("median_reactions"),
        percentile(90).alias("p90_reactions"),
    )
    return tag_counts.join(reaction_stats, "tag", "left").fillna(0, "n_rated")


def author_profiles(articles: DataFrame) -> DataFrame:
    """Return each author's most used tag and `focus`, the Herfindahl index of their tag counts.

    `focus` is 1 for a single tag and decreases as usage spreads over more tags.
    """
    tag, weight = col("tag"), col("weight")
    weights = (
        extract_features(articles)
        .dropna(subset="user_id")
        .select("user_id", posexplode_outer("tags").alias("index", "tag"))
        .groupBy("user_id", "tag")
        .agg(
            count("tag").alias("weight"),
            count_if(zeroifnull("index") == 0).alias("n_articles"),
        )
    )
    return weights.groupBy("user_id").agg(
        F.sum("n_articles").alias("n_articles"),
        count(tag).alias("n_tags"),
        min_by(tag, struct(-weight, tag)).alias("top_tag"),
        F.max(weight).alias("top_tag_articles"),
        try_divide(F.sum(F.pow(weight, 2)), F.pow(F.sum(weight), 2)).alias("focus"),
    )
