"""Tag activity in event time: lateness, windows, bursts, sessions and time-decayed scores.

Each result can be merged with the result for new messages, so streaming jobs can update it
incrementally, even when messages arrive arbitrarily late.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    unix_micros,
    zeroifnull,
)

from tagtide.functions import utc
from tagtide.operators import messages
from tagtide.operators.ordering import (
    RowFrame,
    RunningAggregate,
    ranking_order,
    top_k,
    with_running,
)

ALLOWED_LATENESS = timedelta(hours=1)
WINDOW_HOURS = 6
SESSION_GAP = timedelta(hours=2)
HALF_LIFE = timedelta(hours=6)

# An hour is a burst if it has at least BURST_MIN_MESSAGES messages and more than BURST_FACTOR times
# the hourly mean of the preceding BURST_BASELINE_HOURS hours.
BURST_MIN_MESSAGES = 3
BURST_FACTOR = 5
BURST_BASELINE_HOURS = 24


def sent_hour() -> Column:
    """Truncate `sent_at` to the start of its UTC hour."""
    return utc.truncate(col("sent_at"), utc.HOUR).alias("hour_start")


def explode_hours(hour_col: str, first: int, last: int) -> Column:
    """Generate one row per hour from `first` to `last` hours after `hour_col`, inclusive."""
    offsets = range(first, last + 1)
    return explode(array(*[utc.shift(col(hour_col), n * utc.HOUR) for n in offsets]))


def compute_batch_clocks(latest_times: DataFrame) -> DataFrame:
    """Add `clock`, the maximum event time of all earlier batches, to `batch_id, latest` rows."""
    return with_running(
        latest_times,
        order_by=["batch_id"],
        clock=RunningAggregate(F.max, col("latest"), RowFrame.BEFORE),
    )


def mark_late(df: DataFrame, clocks: DataFrame, max_delay: timedelta) -> DataFrame:
    """Add `is_late`: whether a message was sent more than `max_delay` before its batch's clock."""
    is_late = coalesce(col("sent_at") < utc.shift(col("clock"), -max_delay), lit(False))
    with_clock = df.join(clocks.select("batch_id", "clock"), "batch_id")
    return with_clock.withColumn("is_late", is_late).drop("clock")


def hourly_counts(flagged_messages: DataFrame) -> DataFrame:
    """Count occurrences per hour and tag, separately for on-time and late messages."""
    return (
        messages.explode_tag_occurrences(flagged_messages, sent_hour(), "is_late")
        .groupBy("hour_start", "tag")
        .agg(
            count_if(~col("is_late")).alias("count"),
            count_if("is_late").alias("late_count"),
        )
    )


def window_counts(hourly: DataFrame, hours: int = WINDOW_HOURS) -> DataFrame:
    """Sum `hour_start, tag, count` rows over sliding windows of `hours` with a one-hour slide."""
    return (
        hourly.select(
            explode_hours("hour_start", 1 - hours, 0).alias("window_start"),
            "tag",
            "count",
        )
        .groupBy("window_start", "tag")
        .agg(F.sum("count").alias("count"))
    )


def top_tags_per_window(counts: DataFrame, k: int) -> DataFrame:
    """Return the `k` most frequent tags in each window."""
    top_tags = top_k(counts, k, ranking_order(), ["window_start"])
    return top_tags.select("window_start", "rank", "tag", "count")


def detect_bursts(hourly: DataFrame) -> DataFrame:
    """Return the `hour_start, tag, n_messages` rows that spike above the tag's rolling baseline."""
    baseline = (
        Window.partitionBy("tag")
        .orderBy(utc.interval_index(col("hour_start"), utc.HOUR))
        .rangeBetween(-BURST_BASELINE_HOURS, -1)
    )
    current = col("n_messages")
    previous = col("previous_messages")
    with_baseline = hourly.withColumn(
        "previous_messages", zeroifnull(F.sum(current).over(baseline))
    )
    is_burst = (current >= BURST_MIN_MESSAGES) & (
        current * BURST_BASELINE_HOURS > previous * BURST_FACTOR
    )
    return with_baseline.filter(is_burst).select("tag", "hour_start", current, previous)


def activity_spans(tagged: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Pre-aggregate each tag's messages into one span per tumbling window of length `gap`.

    A tag's messages within a window always share a session, so one row per window is enough.
    """
    return (
        messages.explode_tag_occurrences(tagged, "sent_at")
        .groupBy("tag", utc.interval_index(col("sent_at"), gap).alias("slot"))
        .agg(
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            count_if("is_first").alias("n_messages"),
            count("*").alias("count"),
        )
        .drop("slot")
    )


def merge_sessions(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each tag's spans or existing sessions that are at most `gap` apart."""
    window = Window.partitionBy("tag").orderBy("first_sent_at", "last_sent_at")
    previous_end = F.max("last_sent_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("first_sent_at") > utc.shift(previous_end, gap))
        .withColumn("session", count_if("opens").over(window))
        .groupBy("tag", "session")
        .agg(
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
            F.sum("n_messages").alias("n_messages"),
            F.sum("count").alias("count"),
        )
        .drop("session")
    )


def partial_scores(tagged: DataFrame, half_life: timedelta = HALF_LIFE) -> DataFrame:
    """Compute the decayed `score` per tag and half-life interval, as of its last occurrence.

    Weights are summed relative to the start of the interval to avoid overflow and underflow.
    """
    sent_at = col("sent_at")
    anchor = col("anchor")
    return (
        messages.explode_tag_occurrences(
            tagged, "sent_at", utc.truncate(sent_at, half_life).alias("anchor")
        )
        .groupBy("tag", "anchor")
        .agg(
            F.sum(_decay_factor(sent_at, anchor, half_life)).alias("score"),
            count("*").alias("count"),
            F.max(sent_at).alias("last_sent_at"),
        )
        .withColumn(
            "score",
            col("score") * _decay_factor(anchor, col("last_sent_at"), half_life),
        )
        .drop("anchor")
    )


def merge_scores(scores: DataFrame, half_life: timedelta = HALF_LIFE) -> DataFrame:
    """Merge each tag's partial scores into one, as of the tag's last occurrence."""
    max_sent_at = F.max("last_sent_at").over(Window.partitionBy("tag"))
    return (
        decay_scores(scores, max_sent_at, half_life)
        .groupBy("tag")
        .agg(
            F.sum("score").alias("score"),
            F.sum("count").alias("count"),
            F.max("last_sent_at").alias("last_sent_at"),
        )
    )


def decay_scores(
    scores: DataFrame, as_of: Column, half_life: timedelta = HALF_LIFE
) -> DataFrame:
    """Apply exponential decay to each score from its `last_sent_at` to `as_of`."""
    decayed = col("score") * _decay_factor(col("last_sent_at"), as_of, half_life)
    # No weight exceeds 1, so anything above the count is floating-point error.
    return scores.withColumn("score", least(decayed, col("count").cast("double")))


def _decay_factor(since: Column, until: Column, half_life: timedelta) -> Column:
    return F.pow(
        0.5, (unix_micros(until) - unix_micros(since)) / utc.to_micros(half_life)
    )
