"""Jobs that maintain the article store and the tables derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tagtide.functions import article, jsontext, tags
from tagtide.operators import catalog, details, hygiene, messages
from tagtide.operators.store import (
    DOC,
    latest_fields,
    merge_updates,
    parse_verbatim,
    split_hot_key_updates,
    tag_history,
)
from tagtide.sources import readers, schemas
from tagtide.sources.tables import AppendTable, KeyedTable, Table
from tagtide.workspace import checkpoint_eagerly, stage, run_concurrently

TAG_HISTORY_SCHEMA = (
    "id bigint, version bigint, tags string, from_offset bigint, to_offset bigint, "
    "is_current boolean"
)
TAG_INDEX_SCHEMA = (
    "tag string, id bigint, published_time timestamp, position bigint, bucket int"
)
CANONICAL_TAGS_SCHEMA = "tag string, canonical string, steps bigint"
REJECTED_MESSAGES_SCHEMA = f"{schemas.ARTICLE_MESSAGES}, reject_reason string"


def apply_updates(articles: KeyedTable, updates: DataFrame, source: str) -> None:
    """Upsert checkpointed `id, doc, position` updates, parsing only the affected articles."""
    update_counts = stage(updates.groupBy("id").count())
    to_compact, passthrough = split_hot_key_updates(updates, update_counts)
    compacted = latest_fields(parse_verbatim(to_compact)).drop("n_updates")
    parsed_updates = checkpoint_eagerly(
        compacted.unionByName(parse_verbatim(passthrough).select(compacted.columns))
    )
    _upsert_fields(articles, parsed_updates, update_counts, source)


def merge_message_log(
    spark: SparkSession, log: str, store: str, quarantine: str, seed: str | None = None
) -> DataFrame:
    """Merge an entire message log into the store and return each article's `n_updates`.

    Messages that are not JSON objects with an integer id are written to `quarantine`.
    """
    raw = readers.read_messages(spark, log)
    updates = parse_verbatim(raw, "msg_value").withColumn(
        "id", article.article_id(col(DOC))
    )
    is_valid = col("id").isNotNull()
    # Compact the log in a single pass, passing rejected messages through unchanged.
    classified = updates.select(
        "id",
        when(is_valid, col(DOC)).alias(DOC),
        "n_bytes",
        array("msg_offset").alias("position"),
        when(~is_valid, struct(*raw.columns)).alias("rejected"),
    )
    compacted = checkpoint_eagerly(latest_fields(classified, "rejected"))
    latest = compacted.filter(is_valid)
    rejected = compacted.filter(~is_valid).select("rejected.*")
    update_counts = stage(
        latest.groupBy("id").agg(F.sum("n_updates").alias("n_updates"))
    )
    quarantine_table = AppendTable(spark, quarantine, schemas.ARTICLE_MESSAGES)
    run_concurrently(
        spark,
        lambda: _upsert_fields(
            readers.article_store(spark, store, seed), latest, update_counts, "log"
        ),
        lambda: quarantine_table.append_new(rejected, ["msg_offset"]),
    )
    return update_counts


def import_documents(
    spark: SparkSession, export: str, store: str, quarantine: str
) -> None:
    """Merge a JSON Lines article export from a document database into the store.

    On conflict, the most recently modified file takes precedence, then the later line within a
    file. Lines without an integer id are written to `quarantine`.
    """
    file_order = unix_micros("_metadata.file_modification_time"), xxhash64(
        "_metadata.file_path"
    )
    line_order = col("_metadata.file_block_start"), monotonically_increasing_id()
    lines = spark.read.text(export).select(
        col("value").alias("doc"),
        article.article_id(jsontext.parse(col("value"))).alias("id"),
        array(*file_order, *line_order).alias("position"),
    )
    lines = checkpoint_eagerly(lines.filter(col("doc") != ""))
    apply_updates(
        readers.article_store(spark, store), lines.dropna(subset="id"), "export"
    )
    rejected = lines.filter(col("id").isNull())
    AppendTable(spark, quarantine, "doc string").append_new(rejected, ["doc"])


def enrich_with_details(
    spark: SparkSession,
    responses: str,
    store: str,
    missing: str,
    seed: str | None = None,
) -> DataFrame:
    """Merge full documents into the stored articles and return each article's `n_details`.

    Only existing articles are updated. Ids that still need fetching are written to `missing`.
    """
    articles = readers.article_store(spark, store, seed)
    stored_ids = articles.read().select("id")
    fetched = readers.read_details(spark, responses).dropDuplicates(["request_id"])
    updates = checkpoint_eagerly(
        details.as_updates(fetched).join(stored_ids, "id", "left_semi")
    )
    detail_counts = updates.groupBy("id").agg(count("*").alias("n_details"))
    missing_ids = stored_ids.join(detail_counts, "id", "left_anti")
    run_concurrently(
        spark,
        lambda: apply_updates(articles, updates, "details"),
        lambda: Table(spark, missing, "id bigint").replace(missing_ids),
    )
    return detail_counts


def screen_message_log(
    spark: SparkSession, log: str, accepted: str, rejected: str
) -> DataFrame:
    """Route each message to either `accepted` or `rejected` and return the rejected messages."""
    validated = checkpoint_eagerly(
        messages.validate_messages(readers.read_messages(spark, log)).drop(
            messages.DOC, "id"
        )
    )
    is_valid = col("reject_reason").isNull()
    accepted_table = AppendTable(spark, accepted, schemas.ARTICLE_MESSAGES)
    rejected_table = AppendTable(spark, rejected, REJECTED_MESSAGES_SCHEMA)
    run_concurrently(
        spark,
        lambda: accepted_table.append_new(validated.filter(is_valid), ["msg_offset"]),
        lambda: rejected_table.append_new(validated.filter(~is_valid), ["msg_offset"]),
    )
    return rejected_table.read()


def build_tag_history(
    spark: SparkSession, store: str, log: str, history: str
) -> DataFrame:
    """Write and return each article's tag history, using `store` as the state before `log`."""
    edits = checkpoint_eagerly(
        messages.extract_tag_edits(readers.read_messages(spark, log))
    )
    table = Table(spark, history, TAG_HISTORY_SCHEMA)
    table.replace(tag_history(readers.read_articles(spark, store), edits))
    return table.read()


def build_tag_index(spark: SparkSession, store: str, index: str) -> DataFrame:
    """Write and return an inverted index from each normalised tag to its articles, newest first.

    The index is partitioned by bucket and sorted by tag within files, so `read_tag_page` benefits
    from partition pruning and from data skipping based on Parquet statistics.
    """
    entries = catalog.tag_index(readers.read_articles(spark, store))
    table = Table(spark, index, TAG_INDEX_SCHEMA)
    clustered = entries.sortWithinPartitions("bucket", "tag", "position")
    table.replace(clustered, partition_by=["bucket"])
    return table.read().drop("bucket")


def read_tag_page(
    spark: SparkSession, index: str, tag: str, page: int = 1, per_page: int = 30
) -> DataFrame:
    """Return one page (1-based) of a tag's articles. The tag is normalised before lookup."""
    normalized_tag = tags.normalize(lit(tag))
    return (
        Table(spark, index, TAG_INDEX_SCHEMA)
        .read()
        .filter(
            (col("bucket") == catalog.index_bucket(normalized_tag))
            & (col("tag") == normalized_tag)
        )
        .filter(col("position").between((page - 1) * per_page + 1, page * per_page))
        .drop("bucket")
    )


def fold_typos(spark: SparkSession, store: str, mapping: str) -> DataFrame:
    """Write the mapping from each tag to its canonical tag and return counts per canonical tag."""
    articles = readers.read_articles(spark, store)
    table = Table(spark, mapping, CANONICAL_TAGS_SCHEMA)
    table.replace(hygiene.build_canonical_map(articles))
    return hygiene.count_canonical_tags(articles, table.read())


def _upsert_fields(
    articles: KeyedTable, updates: DataFrame, updated_ids: DataFrame, source: str
) -> None:
    existing = articles.lookup(updated_ids.select("id"))
    articles.upsert(merge_updates(existing, updates, source), in_key_ranges=True)
