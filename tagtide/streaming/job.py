"""Base classes and helpers for streaming jobs: triggers, checkpoints and idempotent restarts."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagtide.sources import readers, schemas, topics
from tagtide.sources.filesystem import Location
from tagtide.sources.tables import KeyedTable, Table, empty_frame
from tagtide.workspace import checkpoint_eagerly, scratch_scope

_QUERY_ID_KEY = "sql.streaming.queryId"


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location (`progress`) and trigger settings for a streaming job.

    With `drain`, the job processes all available input and stops. Otherwise it triggers every
    `interval`, falling back to the job's default. `files_per_trigger` limits the files per
    micro-batch for file sources. With `from_latest`, the first run skips existing messages.
    `kafka_options` are passed through to the Kafka connector: `maxOffsetsPerTrigger`,
    `kafka.group.id`, security settings and so on.
    """

    progress: str
    drain: bool = False
    interval: str | None = None
    files_per_trigger: int | None = None
    from_latest: bool = False
    kafka_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def within(self, name: str) -> "Schedule":
        """Return a copy of this schedule for a stage or query, with its own checkpoint folder."""
        return replace(self, progress=f"{self.progress}/{name}")


class StreamJob(ABC):
    """One or more streaming queries that are started and awaited together."""

    default_interval = "5 seconds"

    @abstractmethod
    def start(self, schedule: Schedule) -> list[StreamingQuery]:
        """Start the job's queries, resuming from the schedule's checkpoint location."""

    def run(self, schedule: Schedule) -> None:
        """Run until all queries terminate. If one fails, stop the others and raise its error."""
        queries = self.start(schedule)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()

    def launch(self, writer: DataStreamWriter, schedule: Schedule) -> StreamingQuery:
        """Start one query with the schedule's checkpoint location and trigger."""
        writer = writer.option("checkpointLocation", schedule.progress)
        if schedule.drain:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=schedule.interval or self.default_interval
        ).start()


class TopicJob(StreamJob):
    """A job that consumes one topic and updates its tables on every micro-batch."""

    schema = schemas.ARTICLE_MESSAGES
    output_mode = "append"
    # Whether parsing is expensive enough to justify repartitioning an input with few files.
    parses_documents = True

    def __init__(self, spark: SparkSession, topic: str):
        """`topic` is a folder of Parquet files or a `kafka://` address."""
        self.spark = spark
        self.topic = topic

    def subscribe(self, schedule: Schedule) -> DataFrame:
        """Read the topic's raw messages as a stream."""
        stream = subscribe_topic(self.spark, self.topic, self.schema, schedule)
        if self.parses_documents and not topics.is_kafka(self.topic):
            return readers.repartition_for_parsing(stream, self.topic, "msg_offset")
        return stream

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before `foreachBatch`."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, token: str) -> None:
        """Update the tables with one micro-batch, which a restart may replay with the same token."""

    def start(self, schedule: Schedule) -> list[StreamingQuery]:
        writer = foreach_batch_with_token(
            self.prepare(self.subscribe(schedule)), self.apply
        )
        return [self.launch(writer.outputMode(self.output_mode), schedule)]


def subscribe_topic(
    spark: SparkSession, topic: str, schema: str, schedule: Schedule
) -> DataFrame:
    """Subscribe to a topic from the earliest or latest offset, as set by the schedule."""
    if topics.is_kafka(topic):
        starting_offsets = {
            "startingOffsets": "latest" if schedule.from_latest else "earliest"
        }
        return topics.subscribe_kafka(
            spark, topic, schema, {**starting_offsets, **schedule.kafka_options}
        )
    stream = readers.stream_files(spark, topic, schema, schedule.files_per_trigger)

    # Persist the topic's end offset on the first run so that a restart skips no further messages.
    starting_offsets = Table(spark, f"{schedule.progress}/start", "msg_offset bigint")
    if (
        schedule.from_latest
        and not Location(spark, f"{schedule.progress}/offsets").exists()
    ):
        existing_df = spark.read.schema(schema).parquet(topic, recursiveFileLookup=True)
        starting_offsets.replace(
            existing_df.agg(F.max("msg_offset").alias("msg_offset")),
            token="first-start",
        )
    last_skipped_offset = (
        starting_offsets.read().first().msg_offset
        if starting_offsets.last_token()
        else None
    )
    return (
        stream
        if last_skipped_offset is None
        else stream.filter(col("msg_offset") > last_skipped_offset)
    )


def foreach_batch_with_token(
    stream: DataFrame, batch_fn: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Call `batch_fn` on each micro-batch with an idempotency token that is stable across replays.

    The token includes the query id, because a query with a new checkpoint location restarts its
    batch ids at 0, and those must not be mistaken for batches that were already written. Tables
    staged by `batch_fn` are released when it returns.
    """

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_KEY)
        with scratch_scope(stream.sparkSession):
            batch_fn(batch_df, f"{query_id}-{epoch_id}")

    return stream.writeStream.foreachBatch(process_batch)


def materialize_stateful_batch(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Materialize a stateful query's output exactly once and bind it to the `spark` session.

    The state store only commits if the output is computed, even when the write is then skipped.
    The query's own session disables adaptive query execution, which later steps should not inherit.
    """
    checkpointed_df = checkpoint_eagerly(
        batch_df.coalesce(spark.sparkContext.defaultParallelism)
    )
    return empty_frame(spark, batch_df.schema.toNullable().toDDL()).unionByName(
        checkpointed_df
    )


def add_stored_counts(
    stored_counts: DataFrame, batch_counts: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Sum the stored counts and the micro-batch's counts by key."""
    sums = [F.sum(name).alias(name) for name in batch_counts.columns if name not in key]
    return (
        batch_counts.unionByName(stored_counts.select(*batch_counts.columns))
        .groupBy(*key)
        .agg(*sums)
    )


def increment_counters(table: KeyedTable, batch_counts: DataFrame, token: str) -> None:
    """Add a micro-batch's counts to the counters in `table`, exactly once."""
    stored_counts = table.lookup(batch_counts.select(*table.key), before=token)
    table.upsert(add_stored_counts(stored_counts, batch_counts, table.key), token)
