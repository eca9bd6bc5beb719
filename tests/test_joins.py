"""Skew-aware joins return the same rows as a plain join, whether broadcast or shuffled."""

import pytest
from pyspark.sql.functions import (
    array_repeat,
    col,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from tagtide.operators import joins
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_above_broadcast_threshold_matches_plain_join(spark, no_broadcast, how):
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 7 != 0, col("id") % 40)
    skewed_df = spark.range(300).withColumn("key", join_key)
    lookup_df = spark.range(0, 40, 2).selectExpr("id AS key", "-id AS value")
    joined_df = joins.lookup(skewed_df, lookup_df, ["key"], how)
    assert_same_rows(
        joined_df, collect_sorted_rows(skewed_df.join(lookup_df, "key", how))
    )


def test_salted_join_matches_plain_join_and_spreads_hot_key_across_partitions(spark):
    shuffle_session = spark.newSession()
    shuffle_session.conf.set("spark.sql.adaptive.enabled", "false")
    shuffle_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 7 != 0, col("id") % 40)
    left_df = shuffle_session.range(300).withColumn("key", join_key)
    right_df = shuffle_session.range(60).selectExpr(
        "nullif(id % 30, 29) AS key", "-id AS value"
    )
    joined_df = joins.salted_join(left_df, right_df, ["key"], block_rows=5)
    assert_same_rows(joined_df, collect_sorted_rows(left_df.join(right_df, "key")))
    key_partitions = joined_df.select("key", spark_partition_id()).collect()
    assert (
        len(
            {partition_id for join_key, partition_id in key_partitions if join_key == 0}
        )
        > 1
    )


def test_is_broadcastable_accounts_for_string_and_array_sizes(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert joins.is_broadcastable(spark.range(10))
    assert not joins.is_broadcastable(
        spark.range(10).withColumn("text", repeat(lit("x"), 100))
    )
    assert not joins.is_broadcastable(
        spark.range(10).withColumn("list", array_repeat("id", 12))
    )
