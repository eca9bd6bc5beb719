"""Live leaderboards over the count topic.

Each trigger sorts only new tags and rewrites only the affected partitions.
Leaderboard-wide aggregates are computed at read time from small per-partition summaries.
"""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tagtide.functions import utc
from tagtide.operators import leaderboard, trending
from tagtide.operators.ordering import ranking_order, with_rank
from tagtide.sources import schemas
from tagtide.sources.tables import AppendTable, KeyedTable, Table, by_range, by_time
from tagtide.streaming.job import TopicJob
from tagtide.streaming.trending import BATCH_TOP_TAGS_SCHEMA, BY_DAY_OF_BATCH
from tagtide.workspace import checkpoint_eagerly, run_concurrently

PAYLOAD_SCHEMA = (
    "first_position bigint, labels array<string>, values array<bigint>, "
    "top_tags array<struct<tag: string, count: bigint>>, total_tags bigint, "
    "total_occurrences decimal(38, 0), timestamp double"
)
COUNT_UPDATES_SCHEMA = "tag string, count bigint, sent_at timestamp, msg_offset bigint"


def read_payload(spark: SparkSession, view_path: str) -> DataFrame:
    """Read a live view's chart payload, which is empty lists and zeros until data arrives."""
    return leaderboard.build_full_payload(
        Table(spark, f"{view_path}/payload", PAYLOAD_SCHEMA).read()
    )


class _LiveView(TopicJob):
    """Maintains a leaderboard as one row per tag in `entries` and as chart data in `payload`.

    Both tables are partitioned into ranges of `entries_per_row` positions, and the payload has one
    row per partition. Messages that fail to decode are written to `invalid`.
    """

    default_interval = "2 seconds"
    parses_documents = False
    state_schema: str
    first_seen: list[str]
    last_seen: str

    def __init__(
        self,
        spark: SparkSession,
        topic: str,
        output: str,
        entries_per_row: int = leaderboard.ENTRIES_PER_ROW,
    ):
        super().__init__(spark, topic)
        self.entries_per_row = entries_per_row
        self.entries = KeyedTable(
            spark,
            f"{output}/entries",
            f"{self.state_schema}, position bigint",
            ["tag"],
            by_range("position", entries_per_row, first=1),
        )
        partitioning = by_range("first_position", entries_per_row, first=1)
        self.payload = KeyedTable(
            spark, f"{output}/payload", PAYLOAD_SCHEMA, ["first_position"], partitioning
        )
        self.invalid = AppendTable(spark, f"{output}/invalid", schemas.COUNT_MESSAGES)

    def board(self) -> DataFrame:
        """Return every tag with its `position`, `top_rank` (top tags only) and overall totals."""
        return leaderboard.board(self.entries.read(), self.payload.read())

    def prepare(self, stream: DataFrame) -> DataFrame:
        return trending.decode_counts(stream)

    def apply(self, micro_batch: DataFrame, token: str) -> None:
        decoded = checkpoint_eagerly(micro_batch)
        run_concurrently(
            self.spark,
            lambda: self.invalid.append(decoded.filter("NOT is_valid"), token),
            lambda: self._take_in(decoded.filter("is_valid"), token),
        )

    @abstractmethod
    def _take_in(self, counts: DataFrame, token: str) -> None:
        """Update the leaderboard with a micro-batch's valid messages."""

    def _update(self, updates: DataFrame, token: str) -> None:
        """Upsert `state_schema` rows. Existing tags keep their positions; new tags are appended."""
        stored = self.entries.read(before=token)
        sort_key = array(self.first_seen)
        changed, (n_stored, max_stored_key) = run_concurrently(
            self.spark,
            lambda: self._changed(updates, token),
            lambda: stored.agg(count("*"), F.max(sort_key)).first(),
        )
        is_new = col("position").isNull()
        updated_partitions, n_new, min_new_key = changed.agg(
            collect_set(expr(self.entries.partitioning.expression)),
            count_if(is_new),
            F.min(when(is_new, sort_key)),
        ).first()
        if n_new and n_stored and min_new_key < max_stored_key:
            # Out-of-order messages can insert a tag before existing ones, shifting their positions.
            self._rebuild(
                changed.unionByName(stored.join(changed, "tag", "left_anti")), token
            )
        elif updated_partitions or n_new:
            size = self.entries_per_row
            insert_partitions = (
                range(n_stored // size, (n_stored + n_new - 1) // size + 1)
                if n_new
                else ()
            )
            positioned = changed.filter(~is_new)
            if n_new:
                numbered = self._numbered(changed.filter(is_new))
                new_entries = numbered.withColumn(
                    "position", col("position") + n_stored
                )
                positioned = positioned.unionByName(new_entries)
            self._rewrite(positioned, {*updated_partitions, *insert_partitions}, token)

    def _changed(self, updates: DataFrame, token: str) -> DataFrame:
        existing = self.entries.lookup(updates.select("tag"), before=token)
        combined = updates.unionByName(existing, allowMissingColumns=True)
        return checkpoint_eagerly(
            leaderboard.merge_entries(combined, self.first_seen, self.last_seen)
        )

    def _numbered(self, state: DataFrame) -> DataFrame:
        return with_rank(state.drop("position"), self.first_seen, name="position")

    def _rewrite(self, changed: DataFrame, partitions: set[int], token: str) -> None:
        stored = self.entries.read_partitions(partitions, before=token)
        rows = changed.unionByName(stored.join(changed, "position", "left_anti"))
        payload = leaderboard.payload(rows, self.entries_per_row)
        run_concurrently(
            self.spark,
            lambda: self.entries.overwrite(rows, partitions, token),
            lambda: self.payload.overwrite(payload, partitions, token),
        )

    def _rebuild(self, state: DataFrame, token: str) -> None:
        rows = self._numbered(state)
        run_concurrently(
            self.spark,
            lambda: self.entries.replace(rows, token),
            lambda: self.payload.replace(
                leaderboard.payload(rows, self.entries_per_row), token
            ),
        )


class LeaderboardJob(_LiveView):
    """Maintains each tag's latest count by offset, regardless of message arrival order."""

    schema = schemas.COUNT_MESSAGES
    state_schema = "tag string, count bigint, first_offset bigint, last_offset bigint"
    first_seen = ["first_offset"]
    last_seen = "last_offset"

    def _take_in(self, counts: DataFrame, token: str) -> None:
        offset_exprs = "msg_offset AS first_offset", "msg_offset AS last_offset"
        self._update(counts.selectExpr("tag", "count", *offset_exprs), token)


class BatchLeaderboardJob(_LiveView):
    """Maintains each tag's latest count by batch, from the topic that `TrendingJob` writes.

    It uses the `batch_id` and `rank` headers, so correcting a rank retracts its previous tag.
    `slots` stores the current message per batch and rank, and is only fully scanned on correction.
    """

    schema = schemas.RANKED_COUNT_MESSAGES
    state_schema = "tag string, count bigint, first_batch_id bigint, first_rank bigint, last_batch_id bigint"
    first_seen = ["first_batch_id", "first_rank"]
    last_seen = "last_batch_id"

    def __init__(
        self,
        spark: SparkSession,
        topic: str,
        output: str,
        entries_per_row: int = leaderboard.ENTRIES_PER_ROW,
    ):
        super().__init__(spark, topic, output, entries_per_row)
        slot_schema = f"{BATCH_TOP_TAGS_SCHEMA}, msg_offset bigint"
        key = ["batch_id", "rank"]
        self.slots = KeyedTable(
            spark, f"{output}/slots", slot_schema, key, BY_DAY_OF_BATCH
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        has_headers = col("batch_id").isNotNull() & col("rank").isNotNull()
        return (
            super()
            .prepare(stream)
            .withColumn("is_valid", col("is_valid") & has_headers)
        )

    def _take_in(self, counts: DataFrame, token: str) -> None:
        def to_state_rows(slots: DataFrame) -> DataFrame:
            exprs = (
                "batch_id AS first_batch_id",
                "rank AS first_rank",
                "batch_id AS last_batch_id",
            )
            return slots.selectExpr("tag", "count", *exprs)

        def update_leaderboard() -> None:
            if existing_slots.isEmpty():
                self._update(to_state_rows(latest), token)
                return
            unchanged = self.slots.read(before=token).join(
                latest, self.slots.key, "left_anti"
            )
            state = to_state_rows(latest.unionByName(unchanged))
            state = state.withColumn("position", lit(None).cast("bigint"))
            self._rebuild(
                leaderboard.merge_entries(state, self.first_seen, self.last_seen), token
            )

        updates = counts.select(*self.slots.columns)
        existing_slots = self.slots.lookup(
            updates.select(*self.slots.key), before=token
        )
        latest = checkpoint_eagerly(
            trending.get_current_messages(updates.unionByName(existing_slots))
        )
        run_concurrently(
            self.spark, lambda: self.slots.upsert(latest, token), update_leaderboard
        )


class ExpiringLeaderboardJob(TopicJob):
    """Retains in `entries` only the tags published within `lifetime` of the latest message.

    Expired tags are deleted without a tombstone, so messages must arrive in offset order.
    """

    default_interval = "2 seconds"
    parses_documents = False
    schema = schemas.COUNT_MESSAGES

    def __init__(
        self,
        spark: SparkSession,
        topic: str,
        output: str,
        lifetime: timedelta = timedelta(days=1),
    ):
        super().__init__(spark, topic)
        self.lifetime = lifetime
        by_hour = by_time("sent_at", utc.HOUR)
        self.entries = KeyedTable(
            spark, f"{output}/entries", COUNT_UPDATES_SCHEMA, ["tag"], by_hour
        )
        self.clock = Table(spark, f"{output}/clock", "clock timestamp")

    def board(self) -> DataFrame:
        """Return the unexpired tags with their `rank`."""
        ranked = with_rank(self.entries.read(), ranking_order())
        return ranked.select("rank", "tag", "count", "sent_at")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return trending.valid_counts(stream)

    def apply(self, micro_batch: DataFrame, token: str) -> None:
        updates = checkpoint_eagerly(leaderboard.get_latest_timed_counts(micro_batch))
        event_times = updates.select("clock").union(self.clock.read(before=token))
        as_of = timestamp_micros(
            lit(event_times.agg(unix_micros(F.max("clock"))).first()[0])
        )
        is_active = col("sent_at") >= utc.shift(as_of, -self.lifetime)

        existing = self.entries.lookup(updates.select("tag"), before=token)
        latest = leaderboard.get_latest_timed_counts(
            updates.drop("clock").unionByName(existing)
        )
        stale = existing.union(self.entries.read(before=token).filter(~is_active))
        run_concurrently(
            self.spark,
            lambda: self.entries.upsert(latest.filter(is_active), token, clear=stale),
            lambda: self.clock.replace(
                self.spark.range(1).select(as_of.alias("clock")), token
            ),
        )
