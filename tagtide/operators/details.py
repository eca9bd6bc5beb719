"""Transformations for landed article detail responses."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from tagtide.functions import jsontext, utc
from tagtide.operators.feed import HTTP_OK
from tagtide.operators.ordering import RowFrame, RunningAggregate, with_running


def filter_valid_responses(details: DataFrame) -> DataFrame:
    """Keep successful responses that contain a JSON object."""
    is_json_object = jsontext.is_object(jsontext.parse(col("doc")))
    return details.filter((col("status") == HTTP_OK) & is_json_object)


def get_latest_responses(details: DataFrame) -> DataFrame:
    """Return the latest valid response for each article, ignoring any later failures."""
    latest = max_by(
        struct("request_id", "fetched_at", "doc"), struct("fetched_at", "request_id")
    )
    return (
        filter_valid_responses(details)
        .groupBy("id")
        .agg(latest.alias("latest"))
        .select("id", "latest.*")
    )


def join_latest_details(articles: DataFrame, details: DataFrame) -> DataFrame:
    """Left join each article to its latest detail document, defaulting to `{}`."""
    return (
        articles.select("id")
        .join(get_latest_responses(details), "id", "left")
        .select(
            "id",
            col("request_id").isNotNull().alias("found"),
            "request_id",
            "fetched_at",
            coalesce("doc", lit("{}")).alias("doc"),
        )
    )


def as_updates(details: DataFrame) -> DataFrame:
    """Convert valid responses to store updates, with fetch time and request ID as `position`."""
    position = array(unix_micros("fetched_at"), "request_id")
    return filter_valid_responses(details).select(
        "id", "doc", position.alias("position")
    )


def join_next_response(
    messages: DataFrame, responses: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Join each message to the next response for its `id` (a forward as-of join).

    The match is the first response fetched from `sent_at` to `sent_at + tolerance`, inclusive.

    A range join would pair every message of a popular article with every one of its responses.
    Instead, both are unioned into one timeline per article and each message scans forward.
    """
    timeline = messages.select("msg_offset", "id", "sent_at").unionByName(
        responses.select("id", "fetched_at", "request_id").distinct(),
        allowMissingColumns=True,
    )
    is_response = col("request_id").isNotNull()
    event_time = coalesce("sent_at", "fetched_at")
    with_next_response = with_running(
        timeline,
        order_by=[event_time, asc_nulls_first("request_id"), "msg_offset"],
        group_by=["id"],
        ahead=RunningAggregate(
            F.min, when(is_response, struct("fetched_at", "request_id")), RowFrame.AFTER
        ),
    )
    is_within_tolerance = col("ahead.fetched_at") <= utc.shift(
        col("sent_at"), tolerance
    )
    matched = with_next_response.filter(~is_response).withColumn(
        "match", when(is_within_tolerance, col("ahead"))
    )
    return matched.select(
        "msg_offset", "id", "sent_at", "match.request_id", "match.fetched_at"
    )
