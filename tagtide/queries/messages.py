"""Message-level reports on both topics: decoding, validation, tag extraction and archiving."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    octet_length,
    posexplode,
    zeroifnull,
)

from tagtide.functions import tags
from tagtide.operators import messages
from tagtide.plans.store import screen_message_log
from tagtide.queries import sql
from tagtide.queries.inputs import Inputs
from tagtide.streaming.archive import ArticleArchiveJob, CountArchiveJob
from tagtide.workspace import new_temp_path


def decode_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode article messages into typed columns and flag which tag fields are present."""
    return messages.decode(Inputs(spark, data_dir).messages())


DECODE_ARTICLES_SQL = f"""WITH {sql.MESSAGE_TAGS}
SELECT msg_offset, coalesce(json_type(parsed) = 'OBJECT', false) AS is_object,
       {sql.field("tags")} IS NOT NULL AS has_tags,
       {sql.field("tag_list")} IS NOT NULL AS has_tag_list,
       id, {sql.json_integer(sql.field("user.user_id"))} AS user_id,
       {sql.json_integer(sql.field("reactions"))} AS reactions,
       {sql.string(sql.field("title"))} AS title,
       ({sql.parse_timestamp(sql.string(sql.field("published_at")))}) AT TIME ZONE 'UTC' AS published_time
FROM screened"""


def article_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed schema of article messages: fields, JSON types and frequencies."""
    return messages.profile_fields(Inputs(spark, data_dir).messages())


ARTICLE_FIELD_PROFILE_SQL = f"""WITH {sql.MESSAGE_TAGS},
objects AS (SELECT msg_offset, parsed FROM screened WHERE json_type(parsed) = 'OBJECT')
SELECT member.key AS field,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS n_messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) / (SELECT count(*) FROM objects) AS share
FROM objects, json_each(parsed) member GROUP BY 1, 2"""


def reject_malformed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the article topic into valid and rejected messages and return the rejected ones."""
    log_path = Inputs(spark, data_dir).path("article_messages")
    output = new_temp_path(spark, "screening")
    rejected = screen_message_log(
        spark, log_path, f"{output}/accepted", f"{output}/rejected"
    )
    return rejected.select("msg_offset", "batch_id", "reject_reason", "msg_value")


REJECT_MALFORMED_ARTICLES_SQL = f"""WITH {sql.MESSAGE_TAGS}
SELECT msg_offset, batch_id, reject_reason, msg_value
FROM screened WHERE reject_reason IS NOT NULL"""


def tags_from_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid message's `tag_list` without splitting or normalising its elements."""
    return _explode_raw_tags(Inputs(spark, data_dir), col("from_list"))


TAGS_FROM_LIST_SQL = f"""WITH {sql.MESSAGE_TAGS}
SELECT msg_offset, place AS pos, raw AS tag FROM raw_tags WHERE source = 'tag_list'"""


def tags_from_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each valid message's `tags` string on commas and return one row per raw tag."""
    return _explode_raw_tags(Inputs(spark, data_dir), col("from_text"))


TAGS_FROM_STRING_SQL = f"""WITH {sql.MESSAGE_TAGS}
SELECT msg_offset, place AS pos, raw AS tag FROM raw_tags WHERE source = 'tags'"""


def merge_tag_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw tags from both tag fields of each valid message, keeping duplicates."""
    return _explode_raw_tags(Inputs(spark, data_dir), concat("from_list", "from_text"))


_POSITION = "row_number() OVER (PARTITION BY msg_offset ORDER BY source, place) - 1"

MERGE_TAG_SOURCES_SQL = f"""WITH {sql.MESSAGE_TAGS}
SELECT msg_offset, {_POSITION} AS pos, raw AS tag FROM raw_tags"""


def normalize_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid message's raw and normalised tags, including those that become empty."""
    raw_tags = merge_tag_sources(spark, data_dir).withColumnRenamed("tag", "raw_tag")
    return raw_tags.withColumn("tag", tags.normalize(col("raw_tag")))


NORMALIZE_TAGS_SQL = f"""WITH {sql.MESSAGE_TAGS}
SELECT msg_offset, {_POSITION} AS pos, raw AS raw_tag, {sql.normalize_tag("raw")} AS tag
FROM raw_tags"""


def extract_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every normalised tag occurrence in the article topic with its source field."""
    return messages.extract_tags(Inputs(spark, data_dir).messages())


EXTRACT_TAGS_SQL = f"""WITH {sql.MESSAGE_TAGS}
SELECT msg_offset, {_POSITION} AS pos, source, tag FROM uses"""


def article_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the article topic by date and return daily summary statistics."""
    job = Inputs(spark, data_dir).drained(ArticleArchiveJob, "article_messages")
    grouped_by_date = job.read().groupBy("sent_date")
    return grouped_by_date.agg(
        count("*").alias("n_messages"),
        count_if(col("msg_value").isNull()).alias("n_null_values"),
        zeroifnull(F.sum(octet_length("msg_value"))).alias("value_bytes"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


ARTICLE_STREAM_SOURCE_SQL = """
SELECT CAST(sent_at AT TIME ZONE 'UTC' AS DATE) AS sent_date, count(*) AS n_messages,
       count(*) - count(msg_value) AS n_null_values,
       coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM article_messages GROUP BY 1"""


def tag_count_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the count topic into a typed table and return its rows."""
    job = Inputs(spark, data_dir).drained(CountArchiveJob, "tag_count_messages")
    return job.read()


TAG_COUNT_STREAM_SOURCE_SQL = f"WITH {sql.LIVE_STATE} SELECT * FROM counts"


def _explode_raw_tags(inputs: Inputs, tags_col: Column) -> DataFrame:
    exploded = messages.with_raw_tags(inputs.messages()).select(
        "msg_offset", posexplode(tags_col).alias("pos", "tag")
    )
    return exploded.withColumn("pos", col("pos").cast("bigint"))
