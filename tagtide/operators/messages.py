"""Decode and validate messages from the article topic, and extract their tags.

All functions except `profile_fields` are stateless and shuffle-free, so they work on both batch
and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_if,
    get,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tagtide.functions import article, jsontext, tags
from tagtide.workspace import checkpoint_eagerly

# Name of the column holding the parsed `msg_value`, added by `parse_messages`.
DOC = "parsed"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse `msg_value` into the `DOC` column, which is null for invalid JSON."""
    return messages.withColumn(
        DOC, jsontext.evaluate_once(jsontext.parse(col("msg_value")))
    )


def decode(messages: DataFrame) -> DataFrame:
    """Extract each message's typed fields and flag whether `tags` and `tag_list` are present."""
    doc = col(DOC)
    return parse_messages(messages).select(
        "msg_offset",
        jsontext.is_object(doc).alias("is_object"),
        jsontext.has_field(doc, "tags").alias("has_tags"),
        jsontext.has_field(doc, "tag_list").alias("has_tag_list"),
        article.article_id(doc).alias("id"),
        article.author_id(doc).alias("user_id"),
        article.reactions(doc).alias("reactions"),
        article.title(doc).alias("title"),
        article.published_time(doc).alias("published_time"),
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse messages and add `id` and `reject_reason`, which is null for a valid message.

    An invalid `tag_list` rejects the whole message, even if its `tags` field is valid.
    """
    doc = col(DOC)
    tag_list = jsontext.field(doc, "tag_list")
    is_json = jsontext.is_well_formed(col("msg_value"), doc)
    reject_reason = (
        when(
            ~jsontext.is_object(doc),
            when(is_json, "not_object").otherwise("invalid_json"),
        )
        .when(tag_list.isNull() | jsontext.is_string_array(tag_list), None)
        .when(jsontext.array_length(tag_list).isNull(), "tag_list_not_array")
        .otherwise("tag_list_element")
    )
    validated = parse_messages(messages).withColumn(
        "reject_reason", jsontext.evaluate_once(reject_reason)
    )
    return validated.withColumn("id", article.article_id(doc))


def with_raw_tags(messages: DataFrame) -> DataFrame:
    """Validate messages and add the unnormalised tag arrays `from_list` and `from_text`.

    They come from `tag_list` and `tags` respectively, and are empty for a rejected message.
    """
    doc = col(DOC)
    is_valid = col("reject_reason").isNull()
    tag_list = jsontext.field(doc, "tag_list").try_cast("array<string>")
    return validate_messages(messages).withColumns(
        {
            "from_list": tags.or_empty(when(is_valid, tag_list)),
            "from_text": tags.or_empty(when(is_valid, article.split_stream_tags(doc))),
        }
    )


def with_tags(messages: DataFrame, dedupe: bool = False) -> DataFrame:
    """Validate messages and add `tags`: the normalised tags from `tag_list`, then from `tags`.

    A tag present in both fields appears twice unless `dedupe` is set.
    """
    raw_tags = jsontext.evaluate_once(concat("from_list", "from_text"))
    normalized = tags.normalize_all(col("raw_tags"))
    return (
        with_raw_tags(messages)
        .withColumn("raw_tags", raw_tags)
        .withColumn(
            "tags",
            jsontext.evaluate_once(
                array_distinct(normalized) if dedupe else normalized
            ),
        )
    )


def explode_tag_occurrences(
    tagged_messages: DataFrame, *keep_cols: Column | str
) -> DataFrame:
    """Explode `tags` into one row per occurrence, retaining `keep_cols`.

    `is_first` flags one occurrence per message and tag, so messages can be counted in the same
    aggregation as occurrences, without a distinct count.
    """
    projected = tagged_messages.select(*keep_cols, sort_array("tags").alias("_sorted"))
    exploded = projected.select("*", posexplode("_sorted").alias("_index", "tag"))
    is_first = ~col("tag").eqNullSafe(get("_sorted", col("_index") - 1))
    return exploded.withColumn("is_first", is_first).drop("_sorted", "_index")


def count_tags(tagged_messages: DataFrame, *group_by: Column | str) -> DataFrame:
    """Count occurrences (`count`) and messages (`n_messages`) per group and tag."""
    occurrences = explode_tag_occurrences(tagged_messages, *group_by)
    return occurrences.groupBy(*occurrences.columns[: len(group_by)], "tag").agg(
        count("*").alias("count"), count_if("is_first").alias("n_messages")
    )


def extract_tags(messages: DataFrame) -> DataFrame:
    """Return one row per tag occurrence, with its position in the message and its source field."""
    sources = struct(col("from_list"), col("from_text"))
    raw_tags = with_raw_tags(messages).select(
        "msg_offset", jsontext.evaluate_once(sources).alias("raw")
    )
    normalized = raw_tags.select(
        "msg_offset",
        tags.normalize_all(col("raw.from_list")).alias("from_list"),
        tags.normalize_all(col("raw.from_text")).alias("from_text"),
    )
    exploded_tags = posexplode(concat("from_list", "from_text")).alias("pos", "tag")
    source = when(col("pos") < size("from_list"), "tag_list").otherwise("tags")
    return normalized.select("*", exploded_tags).select(
        "msg_offset", col("pos").cast("bigint"), source.alias("source"), "tag"
    )


def extract_tag_edits(messages: DataFrame) -> DataFrame:
    """Return messages that set an article's `tags`, as `id, msg_offset, tags` in store format."""
    doc = col(DOC)
    tag_edits = parse_messages(messages).filter(jsontext.has_field(doc, "tags"))
    return tag_edits.select(
        article.article_id(doc).alias("id"),
        "msg_offset",
        article.tags_text(doc).alias("tags"),
    ).dropna(subset="id")


def profile_fields(messages: DataFrame) -> DataFrame:
    """Profile the top-level fields of JSON object messages by type and frequency."""
    doc = col(DOC)
    exploded_fields = posexplode_outer(jsontext.as_map(doc)).alias(
        "index", "field", "value"
    )
    # Count each object once, using its first field or, for an empty object, its null row.
    profile = checkpoint_eagerly(
        parse_messages(messages)
        .filter(jsontext.is_object(doc))
        .select("msg_offset", exploded_fields)
        .groupBy("field", jsontext.json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("n_messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count_if(zeroifnull("index") == 0).alias("n_objects"),
        )
    )
    share = col("n_messages") / profile.agg(F.sum("n_objects")).scalar()
    return profile.dropna(subset="field").withColumn("share", share).drop("n_objects")
