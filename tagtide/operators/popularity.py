"""All-time tag popularity over the article store, based on raw (unnormalised) tags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from tagtide.functions import tags
from tagtide.operators.ordering import (
    RowFrame,
    RunningAggregate,
    ranking_order,
    top_k,
    with_rank,
    with_running,
)

# Number of tags in the popularity report.
REPORT_SIZE = 100


def raw_tags(articles: DataFrame) -> Column:
    """Return an article's non-empty tags, splitting `tags` on commas unless it is an array."""
    if _has_tag_arrays(articles):
        return F.filter(tags.or_empty(col("tags")), lambda tag: tag != "")
    return tags.as_written(col("tags"))


def convert_tags(articles: DataFrame, as_array: bool) -> Column:
    """Convert `tags` to an array or a comma-separated string, preserving nulls."""
    if as_array == _has_tag_arrays(articles):
        return col("tags")
    tag_array = when(col("tags").isNotNull(), raw_tags(articles))
    return tag_array if as_array else array_join(tag_array, ", ")


def explode_raw_tags(articles: DataFrame) -> DataFrame:
    """Return one row per raw tag, with its position in the article's tag list."""
    occurrences = articles.select(
        "id", posexplode(raw_tags(articles)).alias("pos", "tag")
    )
    return occurrences.withColumn("pos", col("pos").cast("bigint"))


def tag_counts(articles: DataFrame) -> DataFrame:
    """Count occurrences per tag, including duplicates within an article."""
    return explode_raw_tags(articles).groupBy("tag").count()


def rank_tags(counts: DataFrame) -> DataFrame:
    """Add each tag's `rank` and the number of tags, `total_tags`."""
    return with_rank(counts, ranking_order(), total="total_tags")


def top_tags(counts: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Return the top `k` tags without a full sort."""
    return top_k(counts, k, ranking_order()).select("rank", "tag", "count")


def compute_concentration(counts: DataFrame) -> DataFrame:
    """Count tags per frequency, with the cumulative tags and occurrence share at or above it."""
    n_occurrences = col("count") * col("n_tags")
    distribution = with_running(
        counts.groupBy("count").agg(count("*").alias("n_tags")),
        order_by=[desc("count")],
        cumulative_tags=RunningAggregate(F.sum, col("n_tags")),
        above=RunningAggregate(F.sum, n_occurrences),
        below=RunningAggregate(F.sum, n_occurrences, RowFrame.AFTER),
    )
    share = col("above") / (col("above") + zeroifnull("below"))
    return distribution.select(
        "count", "n_tags", "cumulative_tags", share.alias("cumulative_share")
    )


def compute_count_deltas(edits: DataFrame) -> DataFrame:
    """Count the occurrences `added` and `removed` per tag by `id, old_tags, new_tags` edits."""
    increments = edits.select("id", col("new_tags").alias("tags"), lit(1).alias("step"))
    decrements = edits.select(
        "id", col("old_tags").alias("tags"), lit(-1).alias("step")
    )
    return (
        increments.unionByName(decrements)
        .select("id", "step", explode(tags.as_written(col("tags"))).alias("tag"))
        .groupBy("id", "tag")
        .agg(F.sum("step").alias("net"))
        .groupBy("tag")
        .agg(
            F.sum(greatest("net", lit(0))).alias("added"),
            F.sum(greatest(-col("net"), lit(0))).alias("removed"),
        )
    )


def _has_tag_arrays(articles: DataFrame) -> bool:
    return dict(articles.dtypes)["tags"].startswith("array")
