"""Tag activity by event time (`sent_at`): hourly counts, sliding windows, bursts and sessions.

Spark's windowed aggregates either drop data older than the watermark or keep every window in the
state store indefinitely. These jobs store aggregated history in tables instead. Each micro-batch
reads and rewrites only the affected time range, and late messages are never dropped.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tagtide.functions import utc
from tagtide.operators import activity, messages
from tagtide.operators.trending import TRENDING_SIZE
from tagtide.sources import schemas
from tagtide.sources.tables import AppendTable, KeyedTable, Table, by_time
from tagtide.streaming.job import TopicJob, increment_counters
from tagtide.workspace import checkpoint_eagerly, stage, run_concurrently

HOURLY_COUNTS_SCHEMA = (
    "hour_start timestamp, tag string, count bigint, late_count bigint"
)
HOURLY_USAGE_SCHEMA = (
    "hour_start timestamp, tag string, count bigint, n_messages bigint"
)
WINDOW_TOP_TAGS_SCHEMA = "window_start timestamp, rank bigint, tag string, count bigint"
BURSTS_SCHEMA = (
    "tag string, hour_start timestamp, n_messages bigint, previous_messages bigint"
)
SESSIONS_SCHEMA = "tag string, first_sent_at timestamp, last_sent_at timestamp, n_messages bigint, count bigint"
_HOUR_AND_TAG = ["hour_start", "tag"]
# Tables with a row per hour and tag use finer partitions than those with few rows per hour.
_BY_QUARTER_DAY = by_time("hour_start", 6 * utc.HOUR)


class HourlyCountsJob(TopicJob):
    """Counts tags per hour in `counts`; late messages are counted separately and copied to `late`.

    Lateness is measured against the batches before a message's own, not against the last trigger,
    so the result does not depend on micro-batch boundaries. Batches must arrive in order.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: str,
        output: str,
        allowed_lateness: timedelta = activity.ALLOWED_LATENESS,
    ):
        super().__init__(spark, topic)
        self.allowed_lateness = allowed_lateness
        self.counts = KeyedTable(
            spark,
            f"{output}/counts",
            HOURLY_COUNTS_SCHEMA,
            _HOUR_AND_TAG,
            _BY_QUARTER_DAY,
        )
        self.late = AppendTable(spark, f"{output}/late", schemas.ARTICLE_MESSAGES)
        self.clock = Table(
            spark, f"{output}/clock", "batch_id bigint, latest timestamp"
        )

    def apply(self, micro_batch: DataFrame, token: str) -> None:
        micro_batch = checkpoint_eagerly(micro_batch)
        event_times = micro_batch.select("batch_id", col("sent_at").alias("latest"))
        latest = F.max("latest").alias("latest")
        per_batch = (
            event_times.unionByName(self.clock.read(before=token))
            .groupBy("batch_id")
            .agg(latest)
        )
        clocks = activity.compute_batch_clocks(per_batch)
        # The last batch may continue in the next micro-batch; compact earlier ones into one row.
        is_last_batch = col("batch_id") == clocks.agg(F.max("batch_id")).scalar()
        clock_state = (
            clocks.withColumn("is_highest", is_last_batch)
            .groupBy("is_highest")
            .agg(F.max("batch_id").alias("batch_id"), latest)
        )

        flagged = activity.mark_late(micro_batch, stage(clocks), self.allowed_lateness)
        counts = activity.hourly_counts(messages.with_tags(flagged))
        run_concurrently(
            self.spark,
            lambda: increment_counters(self.counts, checkpoint_eagerly(counts), token),
            lambda: self.late.append(flagged.filter("is_late"), token),
            lambda: self.clock.replace(clock_state, token),
        )


class _HourlyUsageJob(TopicJob):
    """Maintains hourly tag counts in `hours`, for jobs that aggregate over several hours."""

    def __init__(self, spark: SparkSession, topic: str, output: str):
        super().__init__(spark, topic)
        self.hours = KeyedTable(
            spark,
            f"{output}/hours",
            HOURLY_USAGE_SCHEMA,
            _HOUR_AND_TAG,
            _BY_QUARTER_DAY,
        )

    def _record(self, micro_batch: DataFrame, token: str) -> DataFrame:
        """Add a micro-batch's counts to `hours` and return the affected `hour_start, tag` keys."""
        counts = checkpoint_eagerly(
            messages.count_tags(messages.with_tags(micro_batch), activity.sent_hour())
        )
        increment_counters(self.hours, counts, token)
        return counts.select(*_HOUR_AND_TAG)


class SlidingTrendingJob(_HourlyUsageJob):
    """Maintains the top tags per window in `leaders`, using multi-hour windows that slide hourly."""

    def __init__(
        self,
        spark: SparkSession,
        topic: str,
        output: str,
        window_hours: int = activity.WINDOW_HOURS,
        top: int = TRENDING_SIZE,
    ):
        super().__init__(spark, topic, output)
        self.window_hours = window_hours
        self.top = top
        self.leaders = _daily_table(
            spark, f"{output}/leaders", WINDOW_TOP_TAGS_SCHEMA, "window_start"
        )

    def apply(self, micro_batch: DataFrame, token: str) -> None:
        max_offset = self.window_hours - 1
        updated_keys = self._record(micro_batch, token)
        windows = _hours_in_offset_range(updated_keys, -max_offset, 0).toDF(
            "window_start"
        )
        hourly_counts = self.hours.lookup(
            _hours_in_offset_range(updated_keys, -max_offset, max_offset)
        )
        counts = activity.window_counts(hourly_counts, self.window_hours)
        changed = counts.join(windows, "window_start", "left_semi")
        self.leaders.upsert(activity.top_tags_per_window(changed, self.top), token)


class BurstAlertsJob(_HourlyUsageJob):
    """Maintains `alerts` for the hours in which a tag's usage far exceeds its recent baseline.

    A late message raises the baseline of the following hours, so it can also retract an alert.
    """

    def __init__(self, spark: SparkSession, topic: str, output: str):
        super().__init__(spark, topic, output)
        self.alerts = _daily_table(
            spark, f"{output}/alerts", BURSTS_SCHEMA, *_HOUR_AND_TAG
        )

    def apply(self, micro_batch: DataFrame, token: str) -> None:
        lookback = activity.BURST_BASELINE_HOURS
        updated_keys = self._record(micro_batch, token)
        tags = updated_keys.select("tag").distinct()
        affected_hours = _hours_in_offset_range(updated_keys, 0, lookback)
        hourly_counts = self.hours.lookup(
            _hours_in_offset_range(updated_keys, -lookback, lookback)
        )
        bursts = activity.detect_bursts(hourly_counts.join(tags, "tag", "left_semi"))
        existing = self.alerts.lookup(affected_hours, before=token).join(
            tags, "tag", "left_semi"
        )
        self.alerts.upsert(
            bursts.join(affected_hours, "hour_start", "left_semi"),
            token,
            clear=existing,
        )


class SessionsJob(TopicJob):
    """Sessionizes each tag's activity into `sessions`; a late message can merge two sessions."""

    def __init__(
        self,
        spark: SparkSession,
        topic: str,
        output: str,
        gap: timedelta = activity.SESSION_GAP,
    ):
        super().__init__(spark, topic)
        self.gap = gap
        self.sessions = _daily_table(
            spark, f"{output}/sessions", SESSIONS_SCHEMA, "last_sent_at", "tag"
        )

    def apply(self, micro_batch: DataFrame, token: str) -> None:
        spans = checkpoint_eagerly(
            activity.activity_spans(messages.with_tags(micro_batch), self.gap)
        )
        # Sessions ending before the cutoff cannot be extended. The global cutoff prunes files.
        cutoff = utc.shift(F.min("first_sent_at"), -self.gap).alias("horizon")
        candidates = (
            self.sessions.read(before=token)
            .filter(col("last_sent_at") >= spans.agg(cutoff).scalar())
            .join(spans.groupBy("tag").agg(cutoff), "tag")
            .filter(col("last_sent_at") >= col("horizon"))
            .drop("horizon")
        )
        merged = activity.merge_sessions(spans.unionByName(candidates), self.gap)
        self.sessions.upsert(merged, token, clear=candidates)


def _daily_table(
    spark: SparkSession, path: str, schema: str, time_col: str, *key_cols: str
) -> KeyedTable:
    return KeyedTable(
        spark, path, schema, [time_col, *key_cols], by_time(time_col, utc.DAY)
    )


def _hours_in_offset_range(
    df: DataFrame, min_offset: int, max_offset: int
) -> DataFrame:
    """Return the distinct hours `min_offset` to `max_offset` hours after any row's `hour_start`."""
    hours = activity.explode_hours("hour_start", min_offset, max_offset).alias(
        "hour_start"
    )
    return df.select("hour_start").distinct().select(hours).distinct()
