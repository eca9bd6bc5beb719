"""Match article messages to the full documents fetched shortly after them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode

from tagtide.functions import article, utc
from tagtide.operators import details, messages
from tagtide.sources import readers, schemas
from tagtide.sources.tables import KeyedTable, by_range
from tagtide.streaming.job import Schedule, TopicJob
from tagtide.workspace import checkpoint_eagerly, run_concurrently

RESPONSES_SCHEMA = "slot bigint, id bigint, request_id bigint, fetched_at timestamp"
MATCHES_SCHEMA = f"msg_offset bigint, sent_at timestamp, {RESPONSES_SCHEMA}"
_BY_SLOT = by_range("slot", 6)


class DetailMatchJob(TopicJob):
    """Joins each message to the first valid response in the `within` interval after it.

    A stream-stream join would delay unmatched messages until the watermark passes, drop late
    rows and emit every match instead of the first. This job writes each message to `matches`
    immediately and updates it if a better response arrives. Both tables are partitioned by time
    slot, so a micro-batch only reads its own and adjacent slots.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: str,
        responses: str,
        output: str,
        within: timedelta = utc.HOUR,
    ):
        super().__init__(spark, topic)
        self.response_source = responses
        self.within = within
        self.responses = KeyedTable(
            spark, f"{output}/responses", RESPONSES_SCHEMA, ["request_id"], _BY_SLOT
        )
        self.matches = KeyedTable(
            spark, f"{output}/matches", MATCHES_SCHEMA, ["msg_offset"], _BY_SLOT
        )

    def subscribe(self, schedule: Schedule) -> DataFrame:
        """Union both inputs into one stream of narrow rows; only responses have a `request_id`."""
        article_id = article.article_id(col(messages.DOC)).alias("id")
        parsed = messages.parse_messages(super().subscribe(schedule))
        message_stream = parsed.select("msg_offset", "sent_at", article_id)
        raw_responses = readers.stream_files(
            self.spark,
            self.response_source,
            schemas.ARTICLE_DETAILS,
            schedule.files_per_trigger,
        )
        response_stream = details.filter_valid_responses(raw_responses).select(
            "id", "request_id", "fetched_at"
        )
        combined = message_stream.dropna(subset="id").unionByName(
            response_stream, allowMissingColumns=True
        )
        return combined.withColumn(
            "slot", utc.interval_index(coalesce("sent_at", "fetched_at"), self.within)
        )

    def apply(self, micro_batch: DataFrame, token: str) -> None:
        micro_batch = checkpoint_eagerly(micro_batch)
        new_messages = micro_batch.filter(col("request_id").isNull())
        new_responses = (
            micro_batch.dropna(subset="request_id")
            .select(*self.responses.columns)
            .distinct()
        )

        to_rematch = self.matches.lookup(
            _adjacent_slot_keys(new_responses, -1), before=token
        )
        # New messages need the stored responses; rematched ones only need their current match.
        stored_responses = self.responses.lookup(
            _adjacent_slot_keys(new_messages, 1), before=token
        )
        matched_responses = to_rematch.dropna(subset="request_id").select(
            *self.responses.columns
        )
        candidates = new_responses.unionByName(stored_responses).unionByName(
            matched_responses
        )
        matched = details.join_next_response(
            new_messages.unionByName(to_rematch), candidates, self.within
        )
        slot = utc.interval_index(col("sent_at"), self.within)
        run_concurrently(
            self.spark,
            lambda: self.matches.upsert(matched.withColumn("slot", slot), token),
            lambda: self.responses.upsert(new_responses, token),
        )


def _adjacent_slot_keys(df: DataFrame, offset: int) -> DataFrame:
    """Return the distinct `slot, id` keys of `df`, plus those keys shifted by `offset` slots."""
    slots = explode(array("slot", col("slot") + offset)).alias("slot")
    return df.select(slots, "id").distinct()
