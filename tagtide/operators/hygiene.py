"""Detect and correct inconsistent tags: conflicting fields, spelling variants and typos."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    left,
    length,
    lit,
    min_by,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    when,
    zeroifnull,
)

from tagtide.functions import jsontext, tags
from tagtide.operators import catalog, graph
from tagtide.operators.ordering import ranking_order, with_rank
from tagtide.workspace import checkpoint_eagerly

# Shorter tags are too often within edit distance 1 of an unrelated tag.
MIN_TYPO_LENGTH = 4
# Edit patterns keep a block of this many characters around the wildcard and hash the rest.
_PATTERN_BLOCK = 128


def find_field_conflicts(articles: DataFrame) -> DataFrame:
    """Find articles whose `tags` and `tag_list` contain different sets of normalised tags."""
    tag_sets = articles.dropna(subset=["tags", "tag_list"]).select(
        "id",
        tags.tag_set(col("tags")).alias("in_tags"),
        array_distinct(tags.normalize_all(col("tag_list"))).alias("in_list"),
    )
    return tag_sets.filter(sort_array("in_tags") != sort_array("in_list")).select(
        "id",
        tags.join_distinct(array_except("in_tags", "in_list")).alias("only_in_tags"),
        tags.join_distinct(array_except("in_list", "in_tags")).alias("only_in_list"),
        size(array_intersect("in_tags", "in_list")).cast("bigint").alias("n_shared"),
    )


def find_spelling_variants(raw_counts: DataFrame) -> DataFrame:
    """Find normalised tags that have multiple spellings in the raw tag counts."""
    spellings = checkpoint_eagerly(
        raw_counts.select(
            tags.normalize(col("tag")).alias("tag"),
            col("tag").alias("spelling"),
            "count",
        ).filter(col("tag") != "")
    )
    tags_with_variants = (
        spellings.groupBy("tag")
        .agg(
            count("*").alias("n_spellings"),
            F.sum("count").alias("tag_total"),
            min_by("spelling", struct(-col("count"), "spelling")).alias("preferred"),
        )
        .filter(col("n_spellings") > 1)
    )
    is_preferred = (col("spelling") == col("preferred")).alias("is_preferred")
    return spellings.join(checkpoint_eagerly(tags_with_variants), "tag").select(
        "tag", "spelling", "count", "tag_total", is_preferred
    )


def suggest_typo_corrections(
    tag_counts: DataFrame, min_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """For each `tag, n_articles` row, suggest the most frequent tag at edit distance 1.

    A suggestion must have more articles than the tag it corrects.

    Two tags are one edit apart if and only if they share a single-wildcard pattern. Only a pattern's
    top-ranked tag can be suggested, so no candidate pairs are generated, and the number of tags per
    pattern is bounded by the alphabet size.
    """
    ranked = with_rank(
        tag_counts.filter(length("tag") >= min_length), ranking_order("n_articles")
    )
    best_matches = (
        _generate_edit_patterns(ranked)
        .withColumn("best", F.min("rank").over(Window.partitionBy("pattern")))
        .filter(col("best") < col("rank"))
        .groupBy("rank")
        .agg(F.min("best").alias("best"))
    )
    suggestions = ranked.select(
        col("rank").alias("best"),
        col("tag").alias("suggestion"),
        col("n_articles").alias("suggestion_articles"),
    )
    return (
        ranked.join(best_matches, "rank")
        .join(suggestions, "best")
        .filter(col("suggestion_articles") > col("n_articles"))
        .select("tag", "n_articles", "suggestion", "suggestion_articles")
    )


def build_canonical_map(articles: DataFrame) -> DataFrame:
    """Map each tag to the `canonical` tag ending its suggestion chain, `steps` hops away."""
    tag_counts = checkpoint_eagerly(catalog.count_articles_per_tag(articles))
    pointers = suggest_typo_corrections(tag_counts).select(
        "tag", col("suggestion").alias("target")
    )
    return tag_counts.join(graph.resolve_pointers(pointers), "tag", "left").select(
        "tag",
        coalesce("target", "tag").alias("canonical"),
        zeroifnull("steps").alias("steps"),
    )


def count_canonical_tags(articles: DataFrame, mapping: DataFrame) -> DataFrame:
    """Count the tags mapped to each canonical tag and the distinct articles with any of them."""
    mapping_stats = mapping.groupBy("canonical").agg(
        count("*").alias("n_tags"), F.max("steps").alias("longest_chain")
    )
    article_counts = (
        catalog.explode_article_tags(articles, "id")
        .join(mapping, "tag")
        .groupBy("canonical")
        .agg(count_distinct("id").alias("n_articles"))
    )
    return mapping_stats.join(article_counts, "canonical").withColumnRenamed(
        "canonical", "tag"
    )


def _generate_edit_patterns(ranked: DataFrame) -> DataFrame:
    """Generate a `rank, pattern` row for every single-wildcard insertion or substitution in a tag.

    The wildcard is a comma, which no tag contains. Text outside the wildcard's block is replaced by
    one SHA-256 digest shared by the block's patterns, so a very long tag is not copied per pattern.
    """
    start = col("start")
    n_inserted = col("inserts")
    blocks = ranked.withColumn(
        "start", explode(sequence(lit(0), length("tag"), lit(_PATTERN_BLOCK)))
    ).withColumn("inserts", explode(lit([0, 1])))
    width = _PATTERN_BLOCK - n_inserted
    context_text = concat(
        left("tag", start), lit(","), substr("tag", start + width + 1)
    )
    context_hash = when((start == 0) & (length("tag") <= width), "").otherwise(
        sha2(context_text, 256)
    )
    block_text = substr("tag", start + 1, width).alias("inside")
    segments = blocks.select(
        "rank",
        "inserts",
        block_text,
        jsontext.evaluate_once(context_hash).alias("context"),
    )

    position = col("at")
    n_positions = length("inside") + n_inserted
    edits = segments.filter(n_positions > 0).withColumn(
        "at", explode(sequence(lit(0), n_positions - 1))
    )
    parts = (
        left("inside", position),
        substr("inside", position + 2 - n_inserted),
        "context",
    )
    return edits.select("rank", concat_ws(",", *parts).alias("pattern"))
