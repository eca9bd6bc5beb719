"""Forward a file-based topic to Kafka."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagtide.sources import schemas, topics
from tagtide.streaming.job import Schedule, TopicJob


class KafkaRelayJob(TopicJob):
    """Sends every message of a file-based topic to Kafka, preserving per-key order.

    Delivery is at-least-once: Spark's Kafka sink is not transactional, so an interrupted
    micro-batch is sent again.
    """

    schema = schemas.RANKED_COUNT_MESSAGES
    parses_documents = False

    def __init__(self, spark: SparkSession, topic: str, destination: str):
        super().__init__(spark, topic)
        servers, kafka_topic = topics.split_kafka_address(destination)
        self.options = {"kafka.bootstrap.servers": servers, "topic": kafka_topic}

    def start(self, schedule: Schedule) -> list[StreamingQuery]:
        self.options = {**schedule.kafka_options, **self.options}
        return super().start(schedule)

    def apply(self, micro_batch: DataFrame, token: str) -> None:
        topics.to_kafka(micro_batch).write.format("kafka").options(
            **self.options
        ).save()
