"""Message topics: file-based ordered logs and their Kafka counterparts.

Jobs read from either kind. They always publish to a file-based topic, where a replayed write can
be detected, and `tagtide.streaming.relay` forwards that topic to Kafka. Kafka support requires the
`spark-sql-kafka` connector on the classpath.
"""

import time
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    lit,
    struct,
    try_element_at,
)
from pyspark.sql.types import StructType

from tagtide.functions import utc
from tagtide.operators.ordering import Order, with_rank
from tagtide.sources.filesystem import Location
from tagtide.sources.tables import AppendTable
from tagtide.workspace import run_concurrently

# Messages that arrive within the same interval are counted as one batch.
BATCH_INTERVAL = timedelta(seconds=5)

KAFKA_SCHEME = "kafka://"
# Kafka offsets are per partition. Interleaving them with this stride makes them unique per topic.
MAX_KAFKA_PARTITIONS = 1 << 16
# Headers on each published count, used to distinguish a correction from a new count.
COUNT_HEADERS = ("batch_id", "rank")


class Topic(AppendTable):
    """A file-based message log with increasing `msg_offset`, readable as a stream."""

    def create(self) -> None:
        """Create the folder so that consumers can subscribe before the first message."""
        Location(self.spark, self.path).make_folder()

    def publish(
        self, messages: DataFrame, order_by: Order, token: str | None = None
    ) -> None:
        """Append `messages`, assigning the next consecutive offsets in the given order."""
        if self.has_written(token):
            return
        self.create()
        ranked_df, last_offset = run_concurrently(
            self.spark,
            lambda: with_rank(messages, order_by, name="msg_offset"),
            self._last_offset,
        )
        super().append(
            ranked_df.withColumn("msg_offset", col("msg_offset") + last_offset), token
        )

    def append(self, df: DataFrame, token: str | None = None) -> None:
        """Append messages that already have offsets."""
        super().append(df.orderBy("msg_offset"), token)

    def _add(self, df: DataFrame, token: str | None) -> None:
        """Commit sorted rows with increasing file mtimes, since streams read the oldest first."""
        commits = self._commits()
        staging_path = self._write(df)
        mtime_ms = max(
            self._note(commits).get("dated_until", 0), time.time_ns() // 1_000_000
        )
        file_names = [
            name
            for name in Location(self.spark, staging_path).children()
            if name[0] not in "._"
        ]
        for name in sorted(file_names, key=lambda name: (len(name), name)):
            mtime_ms += 1
            Location(self.spark, f"{staging_path}/{name}").date(mtime_ms)
        self._publish(staging_path, commits, token, dated_until=mtime_ms)

    def _last_offset(self) -> int:
        """Return the highest offset, found in the latest commit, or -1 if there are no commits."""
        latest_commits = self._commits()[-1:]
        return (
            self._scan(latest_commits).agg(F.max("msg_offset")).first()[0]
            if latest_commits
            else -1
        )


def is_kafka(address: str) -> bool:
    """Return whether `address` is a Kafka address (`kafka://host:port[,host:port]/topic`)."""
    return address.startswith(KAFKA_SCHEME)


def split_kafka_address(address: str) -> tuple[str, str]:
    """Split a Kafka address into its bootstrap servers and topic name."""
    servers, _, topic = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not (is_kafka(address) and servers and topic):
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, not {address!r}")
    return servers, topic


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Offset order is only preserved within each partition.

    `batch_id` is derived from the trigger that reads the message. In a stream, `current_timestamp`
    is the trigger's recorded time, so a replayed micro-batch gets the same `batch_id`. Records read
    with headers take `batch_id` and `rank` from the headers instead.
    """
    metadata_columns = {
        "batch_id": utc.interval_index(current_timestamp(), BATCH_INTERVAL)
    }
    if "headers" in records.columns:
        metadata_columns = {name: _parse_header(name) for name in COUNT_HEADERS}
    return records.select(
        (col("offset") * MAX_KAFKA_PARTITIONS + col("partition")).alias("msg_offset"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        col("timestamp").alias("sent_at"),
        *[column.alias(name) for name, column in metadata_columns.items()],
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, partitioned by key and sorted by offset in each partition.

    Any non-null `COUNT_HEADERS` columns become record headers, encoded as decimal strings.
    """
    partition_key = coalesce("msg_key", col("msg_offset").cast("string"))
    sorted_df = messages.repartition(partition_key).sortWithinPartitions("msg_offset")
    header_names = [name for name in COUNT_HEADERS if name in messages.columns]
    pairs = array(
        [struct(lit(name), col(name).cast("string")) for name in header_names]
    )
    headers = pairs.cast("array<struct<key: string, value: binary>>")
    return sorted_df.select(
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        F.filter(headers, lambda header: header["value"].isNotNull()).alias("headers"),
    )


def subscribe_kafka(
    spark: SparkSession, address: str, schema: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a Kafka topic as a stream conforming to `schema`, passing `options` to the connector."""
    servers, topic = split_kafka_address(address)
    struct_type = StructType.fromDDL(schema)
    reader_options = {**options, "kafka.bootstrap.servers": servers, "subscribe": topic}
    if set(COUNT_HEADERS) <= set(struct_type.names):
        reader_options["includeHeaders"] = "true"
    return from_kafka(
        spark.readStream.format("kafka").options(**reader_options).load()
    ).to(struct_type)


def _parse_header(name: str) -> Column:
    matches = F.filter("headers", lambda header: header["key"] == name)
    return try_element_at(matches, lit(-1))["value"].cast("string").try_cast("bigint")
