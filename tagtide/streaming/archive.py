"""Jobs that archive topics to plain Parquet tables exactly once, using Spark's file sink."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions import utc
from tagtide.operators import trending
from tagtide.sources import schemas
from tagtide.streaming.job import Schedule, StreamJob, subscribe_topic

DECODED_COUNTS_SCHEMA = "msg_offset bigint, tag string, count bigint, sent_at timestamp"


class ArticleArchiveJob(StreamJob):
    """Archives every raw article message, partitioned by the UTC date on which it was sent."""

    def __init__(self, spark: SparkSession, topic: str, output: str):
        self.spark = spark
        self.topic = topic
        self.output = output

    def start(self, schedule: Schedule) -> list[StreamingQuery]:
        stream = subscribe_topic(
            self.spark, self.topic, schemas.ARTICLE_MESSAGES, schedule
        )
        dated_df = stream.withColumn("sent_date", utc.to_date(col("sent_at")))
        writer = dated_df.writeStream.format("parquet").partitionBy("sent_date")
        return [self.launch(writer.option("path", self.output), schedule)]

    def read(self) -> DataFrame:
        """Read the archived messages, including `sent_date`."""
        schema = f"{schemas.ARTICLE_MESSAGES}, sent_date date"
        return self.spark.read.schema(schema).parquet(self.output)


class CountArchiveJob(StreamJob):
    """Decodes the count topic into a typed table and quarantines invalid messages in another."""

    def __init__(self, spark: SparkSession, topic: str, output: str):
        self.spark = spark
        self.topic = topic
        self.output = output

    def start(self, schedule: Schedule) -> list[StreamingQuery]:
        queries = []
        for name, transform in (
            ("counts", trending.valid_counts),
            ("invalid", trending.invalid_counts),
        ):
            query_schedule = schedule.within(name)
            df = transform(
                subscribe_topic(
                    self.spark, self.topic, schemas.COUNT_MESSAGES, query_schedule
                )
            )
            writer = df.writeStream.format("parquet").option(
                "path", f"{self.output}/{name}"
            )
            queries.append(self.launch(writer, query_schedule))
        return queries

    def read(self) -> DataFrame:
        """Read the decoded messages."""
        return self.spark.read.schema(DECODED_COUNTS_SCHEMA).parquet(
            f"{self.output}/counts"
        )

    def read_invalid(self) -> DataFrame:
        """Read the raw messages that failed to decode."""
        return self.spark.read.schema(schemas.COUNT_MESSAGES).parquet(
            f"{self.output}/invalid"
        )
