"""Test the Kafka source and sink, with the final load and save calls redirected to Parquet."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tagtide.sources import schemas, topics
from tagtide.streaming.job import Schedule
from tagtide.streaming.relay import KafkaRelayJob
from tagtide.streaming.trending import TrendingJob
from tests.compare import assert_same_rows
from tests.corpus import START
from tests.support import create_df

KAFKA_RECORDS_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)


@pytest.fixture
def connector(monkeypatch, out):
    """Stub the Kafka source and sink with the `in` and `sent` directories and capture options."""
    captured_options = {}

    def capture_options(self, **options):
        captured_options.update(options)
        return self

    for io_class in (DataStreamReader, DataFrameWriter):
        monkeypatch.setattr(io_class, "options", capture_options)
    monkeypatch.setattr(
        DataStreamReader,
        "load",
        lambda r: r.schema(KAFKA_RECORDS_SCHEMA).parquet(out("in")),
    )
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda w: w.parquet(out("sent"), mode="append")
    )
    return captured_options


def test_trending_from_kafka_to_kafka(spark, out, connector):
    values = [b'{"tags":"a, b"}', '{"tag_list":["a","É"]}'.encode(), None]
    records = [
        (None, value, partition, 7, START) for partition, value in enumerate(values)
    ]
    create_df(spark, KAFKA_RECORDS_SCHEMA, records).write.parquet(out("in"))

    job = TrendingJob(
        spark, "kafka://broker:9092/articles", out("counts"), out("tables")
    )
    read_options = {"kafka.group.id": "trends", "maxOffsetsPerTrigger": "500"}
    job.run(
        Schedule(
            out("progress"), drain=True, from_latest=True, kafka_options=read_options
        )
    )
    relay = KafkaRelayJob(spark, out("counts"), "kafka://broker:9092/trends")
    relay.run(
        Schedule(
            out("relay"), drain=True, kafka_options={"kafka.security.protocol": "SSL"}
        )
    )

    expected = {"a": 2, "b": 1, "é": 1}.items()
    assert_same_rows(
        spark.read.parquet(out("sent")).drop("headers"),
        [(tag, f'{{"tag":"{tag}","count":{count}}}') for tag, count in expected],
    )
    assert connector == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "articles",
        "startingOffsets": "latest",
        "topic": "trends",
        "kafka.security.protocol": "SSL",
        **read_options,
    }


def test_batch_id_and_rank_round_trip_through_headers(spark):
    messages = [(1, "a", "{}", START, 70, 2), (2, "b", "{}", START, None, None)]
    records_df = topics.to_kafka(
        create_df(spark, schemas.RANKED_COUNT_MESSAGES, messages)
    )
    headers = {row.key: row.headers for row in records_df.collect()}
    assert headers == {"a": [("batch_id", b"70"), ("rank", b"2")], "b": []}
    delivered_df = records_df.selectExpr(
        "*", "0 AS partition", "0 AS offset", "now() AS timestamp"
    )
    consumed_df = topics.from_kafka(delivered_df).select("msg_key", "batch_id", "rank")
    assert_same_rows(consumed_df, [("a", 70, 2), ("b", None, None)])


def test_offsets_are_unique_across_partitions_and_preserve_per_key_order(spark):
    records = [(b"k", b"second", 1, 8), (b"k", b"first", 1, 7), (None, b"other", 0, 7)]
    consumed_df = topics.from_kafka(
        create_df(spark, KAFKA_RECORDS_SCHEMA, [(*record, START) for record in records])
    )
    assert consumed_df.select("msg_offset").distinct().count() == 3
    produced_records = topics.to_kafka(consumed_df).collect()
    assert [value for key, value, _ in produced_records if key == "k"] == [
        "first",
        "second",
    ]


def test_split_kafka_address():
    assert topics.split_kafka_address("kafka://a:1,b:2/articles") == (
        "a:1,b:2",
        "articles",
    )
    for address in ("kafka://a:1", "folder/articles"):
        with pytest.raises(ValueError):
            topics.split_kafka_address(address)
