"""Build the live leaderboard from the latest published count of each tag.

Counts are overwritten rather than accumulated, so a tag that drops off the trending list keeps its
last published count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    current_timestamp,
    desc,
    isnull,
    lit,
    max_by,
    min_by,
    nullifzero,
    posexplode,
    raise_error,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from tagtide.operators.ordering import RowFrame, RunningAggregate, top_k, with_running
from tagtide.workspace import checkpoint_eagerly

# Number of top tags highlighted in the live view.
LEADERBOARD_SIZE = 10
# Chart arrays are stored in chunks of this many tags, so an update rewrites only the affected chunk.
ENTRIES_PER_ROW = 10_000

# Counts are external input and may be very large, so sum them as decimals to avoid overflow.
_WIDE_DECIMAL = "decimal(28, 0)"


def get_latest_counts(counts: DataFrame) -> DataFrame:
    """Return each tag's latest count by offset, with its first and last offset. Supports streaming."""
    return counts.groupBy("tag").agg(
        max_by("count", "msg_offset").alias("count"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def merge_entries(
    entries: DataFrame, first_seen: Sequence[str], last_seen: str
) -> DataFrame:
    """Deduplicate by tag, keeping the last `count` and the first entry's `position` and `first_seen`."""
    first_seen_order = struct(*first_seen, isnull("position"))
    first_entry = min_by(struct(*first_seen, "position"), first_seen_order).alias(
        "first"
    )
    latest_aggs = max_by("count", last_seen).alias("count"), F.max(last_seen).alias(
        last_seen
    )
    return (
        entries.groupBy("tag")
        .agg(first_entry, *latest_aggs)
        .select("tag", "count", "first.*", last_seen)
    )


def totals(state: DataFrame) -> DataFrame:
    """Return one row with the number of tags and the sum of their counts, or zeros if empty."""
    return state.agg(
        F.count("*").alias("total_tags"),
        _to_bigint_checked(zeroifnull(F.sum(_to_wide_decimal("count")))).alias(
            "total_occurrences"
        ),
    )


def leaders(state: DataFrame, *first_seen: str, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top `k` tags by count with their `rank`, breaking ties by first appearance."""
    return top_k(state, k, [desc("count"), *first_seen])


def payload(entries: DataFrame, entries_per_row: int = ENTRIES_PER_ROW) -> DataFrame:
    """Build the chart payload from `tag, count, position` rows.

    Returns one row per chunk of `entries_per_row` positions, with the ordered arrays, top tags,
    totals and timestamp for that chunk only. If all tags fit in one chunk, that row is the whole
    payload.
    """
    position = col("position")
    count = col("count")
    by_position = sort_array(collect_list(struct(position, "tag", count)))
    by_count = sort_array(
        collect_list(struct(bitwise_not(count), position, "tag", count))
    )
    top_entries = F.slice(by_count, 1, LEADERBOARD_SIZE)
    first_position = (position - (position - 1) % entries_per_row).alias(
        "first_position"
    )
    return entries.groupBy(first_position).agg(
        by_position["tag"].alias("labels"),
        by_position["count"].alias("values"),
        transform(top_entries, _tag_and_count).alias("top_tags"),
        F.count("*").alias("total_tags"),
        F.sum(_to_wide_decimal("count")).alias("total_occurrences"),
        current_timestamp().cast("double").alias("timestamp"),
    )


def summarize_leaderboard(chunks: DataFrame) -> DataFrame:
    """Aggregate `payload` chunks into one row with the overall top tags, totals and timestamp."""
    candidates = chunks.select("first_position", posexplode("top_tags")).select(
        "*", "col.*"
    )
    by_rank = sort_array(collect_list(struct("rank", "tag", "count")))
    top_tags = leaders(candidates, "first_position", "pos").agg(
        transform(by_rank, _tag_and_count)
    )
    sums = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("total_tags", "total_occurrences")
    ]
    grand_totals = chunks.agg(*sums, F.max("timestamp").alias("timestamp"))
    return grand_totals.select(top_tags.scalar().alias("top_tags"), "*")


def build_full_payload(chunks: DataFrame) -> DataFrame:
    """Add the leaderboard summary to each `payload` chunk's arrays; empty input gives empty arrays."""
    chart_arrays = chunks.select("first_position", "labels", "values")
    empty_fallback = (
        chunks.groupBy().count().filter("count = 0").select(lit(1), array(), array())
    )
    return _with_leaderboard_summary(chart_arrays.union(empty_fallback), chunks)


def board(entries: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add each entry's `top_rank` (null outside the top tags) and the totals of all `payload` chunks."""
    return _with_leaderboard_summary(entries, chunks).select(
        *entries.columns,
        nullifzero(array_position("top_tags.tag", col("tag"))).alias("top_rank"),
        "total_tags",
        _to_bigint_checked(col("total_occurrences")).alias("total_occurrences"),
    )


def explode_payload_entries(chunks: DataFrame) -> DataFrame:
    """Explode `payload` chunks into one `position, tag, count` row per entry."""
    exploded = chunks.select(
        "first_position", posexplode(arrays_zip("labels", "values"))
    )
    return exploded.selectExpr(
        "first_position + pos AS position", "col.labels AS tag", "col.values AS count"
    )


def compute_totals_history(counts: DataFrame) -> DataFrame:
    """Compute the totals shown in the live view after each count message."""
    with_previous_count = with_running(
        checkpoint_eagerly(counts.select("msg_offset", "tag", "count")),
        order_by=["msg_offset"],
        group_by=["tag"],
        previous=RunningAggregate(
            F.max, struct("msg_offset", "count"), RowFrame.BEFORE
        ),
    ).select(
        "msg_offset", "tag", "count", col("previous.count").alias("previous_count")
    )
    history = with_running(
        with_previous_count,
        order_by=["msg_offset"],
        total_tags=RunningAggregate(F.sum, col("previous_count").isNull().cast("int")),
        total_occurrences=RunningAggregate(
            F.sum,
            _to_wide_decimal("count") - zeroifnull(_to_wide_decimal("previous_count")),
        ),
    )
    return history.withColumn(
        "total_occurrences", _to_bigint_checked(col("total_occurrences"))
    )


def get_latest_timed_counts(counts: DataFrame) -> DataFrame:
    """Return each tag's latest count and `sent_at` by offset, and its maximum `sent_at` as `clock`."""
    return counts.groupBy("tag").agg(
        max_by("count", "msg_offset").alias("count"),
        max_by("sent_at", "msg_offset").alias("sent_at"),
        F.max("msg_offset").alias("msg_offset"),
        F.max("sent_at").alias("clock"),
    )


def _with_leaderboard_summary(df: DataFrame, chunks: DataFrame) -> DataFrame:
    summary = summarize_leaderboard(chunks).select(struct("*")).scalar()
    return df.withColumn("headline", summary).select(*df.columns, "headline.*")


def _tag_and_count(entry: Column) -> Column:
    return struct(entry["tag"].alias("tag"), entry["count"].alias("count"))


def _to_bigint_checked(total: Column) -> Column:
    """Cast a total to bigint, failing the report with a descriptive error on overflow."""
    error_message = concat(
        lit("the sum of the counts does not fit into 64 bits: "), total
    )
    return coalesce(total.try_cast("bigint"), raise_error(error_message))


def _to_wide_decimal(column: str) -> Column:
    return col(column).cast(_WIDE_DECIMAL)
