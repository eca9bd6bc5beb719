"""Range-partitioned ranks and running aggregates match plain windows and split skewed groups."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from tagtide.operators.ordering import (
    RowFrame,
    RunningAggregate,
    top_k,
    with_rank,
    with_running,
)
from tests.compare import assert_same_rows
from tests.support import create_df, settings

SCHEMA = "key string, step bigint, value bigint"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None] * 3 + ["a", "z"]
    return [
        (rng.choice(keys), step, rng.choice([None, *range(-5, 50)]))
        for step in range(300)
    ]


@pytest.mark.parametrize("partitions", [1, 16])
def test_running_aggregates(awkward_spark, rows, partitions):
    def get_frame_values(key, in_frame):
        return [
            v for k, step, v in rows if k == key and in_frame(step) and v is not None
        ]

    expected = []
    for key, step, value in rows:
        cumulative, preceding, following = (
            get_frame_values(key, f) for f in (step.__ge__, step.__gt__, step.__lt__)
        )
        extremes = (max(preceding, default=None), min(following, default=None))
        expected.append(
            (key, step, value, sum(cumulative) if cumulative else None, *extremes)
        )

    with settings(awkward_spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        result_df = with_running(
            create_df(awkward_spark, SCHEMA, rows),
            order_by=["step"],
            group_by=["key"],
            total=RunningAggregate(F.sum, col("value")),
            highest=RunningAggregate(F.max, col("value"), RowFrame.BEFORE),
            lowest=RunningAggregate(F.min, col("value"), RowFrame.AFTER),
        )
        assert_same_rows(result_df, expected)


def test_global_rank_with_more_partitions_than_rows(awkward_spark, rows):
    for sample in (rows, rows[:3]):
        with settings(awkward_spark, {"spark.sql.shuffle.partitions": "16"}):
            ranked_df = with_rank(
                create_df(awkward_spark, SCHEMA, sample), [desc("step")], total="n"
            )
            assert_same_rows(
                ranked_df, [(*row, len(sample) - row[1], len(sample)) for row in sample]
            )


def test_skewed_group_is_spread_across_partitions(awkward_spark):
    skewed_df = awkward_spark.range(8000).withColumn("key", col("id") * 0)
    with settings(awkward_spark, {"spark.sql.shuffle.partitions": "16"}):
        ranked_df = with_rank(skewed_df, ["id"], ["key"])
        partition_sizes = (
            ranked_df.groupBy(spark_partition_id())
            .agg(count("rank").alias("rows"))
            .collect()
        )
    assert max(partition.rows for partition in partition_sizes) < 8000 / 3


def test_top_k_breaks_ties_by_remaining_sort_keys(spark):
    scores_df = create_df(
        spark, SCHEMA, [("a", 1, 5), ("a", 2, 5), ("a", 3, 5), ("b", 4, 1)]
    )
    order_by = [desc("value"), "step"]
    assert_same_rows(
        top_k(scores_df, 2, order_by).select("step", "rank"), [(1, 1), (2, 2)]
    )
    assert_same_rows(
        top_k(scores_df, 1, order_by, ["key"]).select("step", "rank"), [(1, 1), (4, 1)]
    )
