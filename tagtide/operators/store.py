"""Merge updates into the article store and compute store-level statistics."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_first,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    desc,
    explode_outer,
    first,
    length,
    lit,
    map_concat,
    map_filter,
    map_from_entries,
    map_keys,
    max_by,
    nvl2,
    octet_length,
    posexplode_outer,
    struct,
    to_json,
    to_variant_object,
    try_element_at,
    when,
    zeroifnull,
)

from tagtide.functions import article, jsontext, tags
from tagtide.operators import joins
from tagtide.operators.ordering import RowFrame, RunningAggregate, with_running
from tagtide.workspace import checkpoint_eagerly, stage

# Name of the column holding the parsed `doc`, added by `parse_documents`.
DOC = "parsed"
# Approximate limits on updates and JSON bytes per merge task. Spark would size these tasks by
# shuffle bytes, but a document grows several times larger once it is exploded into fields.
UPDATES_PER_TASK = 10_000
BYTES_PER_TASK = 8 << 20
# `latest_fields` output is shuffled twice, so it only pays off above this many updates per id.
_BREAK_EVEN = 2


def parse_documents(rows: DataFrame) -> DataFrame:
    """Parse `doc` into the `DOC` column, which is null for invalid JSON."""
    return rows.withColumn(DOC, jsontext.evaluate_once(jsontext.parse(col("doc"))))


def split_hot_key_updates(
    updates: DataFrame, counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split checkpointed updates into those worth compacting before a merge and the rest.

    `counts` is a staged `count` of updates per `id`. Hot keys are always compacted. The other keys
    are too if their mean update count is high or any one of them exceeds the per-task limit.
    """
    frequent_keys = counts.filter(col("count") > _BREAK_EVEN).orderBy(desc("count"))
    hot_keys = broadcast(stage(frequent_keys.limit(joins.HOT_KEYS).select("id")))
    avg_count, max_count = (
        counts.join(hot_keys, "id", "left_anti")
        .agg(avg("count"), F.max("count"))
        .first()
    )
    if avg_count is None or avg_count > _BREAK_EVEN or max_count > UPDATES_PER_TASK:
        return updates, updates.limit(0)
    return updates.join(hot_keys, "id", "left_semi"), updates.join(
        hot_keys, "id", "left_anti"
    )


def latest_fields(updates: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Compact updates to the latest one per article and set of top-level field names.

    An update fully overwrites an earlier one with the same field names, so the remaining rows hold
    the latest value of every field. They are not exploded, as a row per field inflates the shuffle.

    The input needs `id`, `position` and the columns added by `parse_verbatim`. The output also has
    `n_updates`, the number of updates compacted into each row. Partial aggregation runs before the
    shuffle, so an article with a million updates does not cause skew.
    """
    field_names = to_json(map_keys(jsontext.as_map(col(DOC)))).alias("names")
    latest = updates.groupBy("id", field_names, *extra_group_cols).agg(
        max_by(DOC, "position").alias(DOC),
        F.max("n_bytes").alias("n_bytes"),
        F.max("position").alias("position"),
        count("*").alias("n_updates"),
    )
    return latest.drop("names")


def parse_verbatim(rows: DataFrame, text: str = "doc") -> DataFrame:
    """Add `DOC` and the raw text size `n_bytes` for documents that will be serialised again."""
    with_size = rows.withColumn("n_bytes", octet_length(text))
    return with_size.withColumn(
        DOC, jsontext.evaluate_once(jsontext.parse_verbatim(col(text)))
    )


def merge_updates(stored: DataFrame, updates: DataFrame, source: str) -> DataFrame:
    """Merge checkpointed updates, optionally compacted by `latest_fields`, into `stored` articles.

    The merge is shallow: fields present in an update overwrite stored values, even with null.
    Absent fields are preserved, and nested values are replaced entirely.

    Each field tracks the last position applied per source, and only a higher position overwrites
    it. Updates can therefore be duplicated, late or batched arbitrarily, and replaying one source
    does not revert later writes from another.

    The result is range-partitioned by id, so it can be written without another shuffle.
    """
    stamps = col("stamps")
    source_key = lit(source)
    existing = checkpoint_eagerly(
        parse_verbatim(stored).select("id", DOC, "n_bytes", "field_stamps")
    )
    combined = existing.unionByName(updates, allowMissingColumns=True)
    n_updates, n_bytes = combined.agg(
        count("position"), zeroifnull(F.sum("n_bytes"))
    ).first()
    min_partitions = math.ceil(
        max(1, n_updates / UPDATES_PER_TASK, n_bytes / BYTES_PER_TASK)
    )
    documents = combined.repartitionByRange(
        max(min_partitions, updates.rdd.getNumPartitions()), "id"
    )
    candidates = _fields(documents).withColumn(
        "stamps", try_element_at("field_stamps", "name")
    )
    position = col("position")
    applied_position = try_element_at(stamps, source_key)
    precedence = struct(coalesce(position, applied_position), position.isNull())
    resolved_fields = candidates.groupBy("id", "name").agg(
        max_by(struct("value", position), precedence).alias("winner"),
        first(stamps, ignorenulls=True).alias("stamps"),
    )

    def collect_field_map(value: Column) -> Column:
        is_entry = col("name").isNotNull() & value.isNotNull()
        return map_from_entries(collect_list(when(is_entry, struct("name", value))))

    stamp = create_map(source_key, "winner.position")
    updated_stamps = coalesce(
        map_concat(map_filter(stamps, lambda key, _: key != source_key), stamp), stamp
    )
    merged = resolved_fields.groupBy("id").agg(
        collect_field_map(col("winner.value")).alias("fields"),
        collect_field_map(nvl2("winner.position", updated_stamps, stamps)).alias(
            "field_stamps"
        ),
    )
    doc = jsontext.serialize_verbatim(to_variant_object("fields")).alias("doc")
    parsed = parse_documents(merged.select("id", doc, "field_stamps"))
    return parsed.withColumns(article.store_columns(col(DOC))).drop(DOC)


def with_summary(articles: DataFrame) -> DataFrame:
    """Add flat summary columns for each stored document."""
    doc = col(DOC)
    return parse_documents(articles).withColumns(
        {
            "n_fields": article.field_count(doc),
            "tag_list_text": array_join("tag_list", "|"),
            "user_id": article.author_id(doc),
            "body_chars": length(article.body_text(doc)).cast("bigint"),
        }
    )


def has_tags_field() -> Column:
    """Return whether a stored document has a top-level `tags` field, even if it is null."""
    return jsontext.has_field(jsontext.parse(col("doc")), "tags")


def check_analysis_input(articles: DataFrame) -> DataFrame:
    """Return one row indicating whether the store has any input for a tag analysis."""
    counts = articles.agg(
        count("*").alias("n_articles"), count_if(has_tags_field()).alias("n_with_tags")
    )
    return counts.withColumn("runnable", col("n_with_tags") > 0)


def compute_corpus_totals(articles: DataFrame) -> DataFrame:
    """Return one row with article and tag totals and the `runnable` flag, using a single scan."""
    occurrences = articles.select(has_tags_field().alias("has_field"), "tags").select(
        "has_field", posexplode_outer(tags.as_written(col("tags"))).alias("pos", "tag")
    )
    is_first_row = zeroifnull("pos") == 0
    partial_aggs = {
        "n_articles": count_if(is_first_row),
        "n_with_tags": count_if(is_first_row & col("has_field")),
        "n_tagged": count_if(col("pos") == 0),
        "total_occurrences": count("tag"),
    }
    totals = (
        occurrences.groupBy("tag")
        .agg(*[expr.alias(name) for name, expr in partial_aggs.items()])
        .agg(
            count("tag").alias("total_tags"),
            *[zeroifnull(F.sum(name)).alias(name) for name in partial_aggs],
        )
    )
    return totals.withColumn("runnable", col("n_with_tags") > 0).select(
        "n_articles",
        "n_with_tags",
        "runnable",
        "n_tagged",
        "total_tags",
        "total_occurrences",
    )


def tag_history(articles: DataFrame, edits: DataFrame) -> DataFrame:
    """Return every version of each article's `tags` with its valid offset range (SCD Type 2).

    The stored value comes first and has no offset. `edits` are `id, msg_offset, tags` rows.
    """
    stored = articles.select("id", "tags")
    edited_ids = stage(edits.select("id").distinct())
    unedited = stored.join(edited_ids, "id", "left_anti").withColumn("version", lit(1))
    tag_values = stored.join(edited_ids, "id", "left_semi").unionByName(
        edits, allowMissingColumns=True
    )
    window_args = {"order_by": [asc_nulls_first("msg_offset")], "group_by": ["id"]}
    with_previous = with_running(
        tag_values,
        **window_args,
        previous=RunningAggregate(F.max, struct("msg_offset", "tags"), RowFrame.BEFORE),
    )
    is_change = col("previous").isNull() | ~col("previous.tags").eqNullSafe(col("tags"))
    versions = with_running(
        with_previous.filter(is_change).drop("previous"),
        **window_args,
        version=RunningAggregate(F.sum, lit(1)),
        to_offset=RunningAggregate(F.min, col("msg_offset"), RowFrame.AFTER),
    )
    return versions.unionByName(unedited, allowMissingColumns=True).select(
        "id",
        "version",
        "tags",
        col("msg_offset").alias("from_offset"),
        "to_offset",
        col("to_offset").isNull().alias("is_current"),
    )


def _fields(rows: DataFrame) -> DataFrame:
    """Explode to one row per top-level field, or one row with a null name if there are none."""
    field_map = jsontext.as_map(col(DOC))
    return rows.select("*", explode_outer(field_map).alias("name", "value"))
