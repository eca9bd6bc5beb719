"""Contiguous, size-balanced sharding based on a global prefix sum.

Rows are range-partitioned by sort key. Per-partition totals give each partition's starting
offset, so partitions can compute the global byte offsets of their rows independently.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
)

from tagtide.llm.columns import or_empty, integer_divide
from tagtide.workspace import stage, stage_result

# Storage overhead per record: an 8-byte ID and an 8-byte length.
RECORD_OVERHEAD_BYTES = 16


def record_size(text: Column | str = "text") -> Column:
    """Return a document's stored size in bytes, including overhead. Null text counts as empty."""
    return octet_length(or_empty(text)).cast("bigint") + RECORD_OVERHEAD_BYTES


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add zero-based `shard` and `slot` (row index within the shard) columns.

    Rows are sorted ascending and their cumulative size is split into equal ranges. Each row goes
    to the shard containing its midpoint, so a shard deviates from its target size by at most the
    largest row. A row larger than the target can leave adjacent shards empty.

    Nulls sort first. Tied rows, including duplicates, stay in storage order and get distinct slots.
    Sizes that are null or below 1 count as 1. Empty input returns no rows. All input columns are
    preserved, except that an existing `shard` or `slot` is overwritten.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    sort_keys = [col(name).alias(f"key_{index}") for index, name in enumerate(order_by)]
    indexed = stage(
        df.select(
            struct("*").alias("record"),
            struct(*sort_keys, monotonically_increasing_id().alias("row")).alias(
                "place"
            ),
            greatest(size.cast("bigint"), lit(1)).alias("size"),
        )
    )
    sizes = indexed.select("place.*", "size")
    layout = stage_result(
        df.sparkSession, lambda: _compute_shard_layout(sizes, n_shards)
    )
    record_with_shard = (
        col("record").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    joined = indexed.select("record", "place.row").join(layout, "row")
    return joined.select(record_with_shard.alias("record")).select("record.*")


def write_shards(df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard.

    A large shard is written by several tasks; reading its files in name order preserves slot order.
    """
    df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _compute_shard_layout(sizes: DataFrame, n_shards: int) -> DataFrame:
    """Compute `shard` and `slot` for each `row`, sorting only keys and sizes, not the text."""
    sort_cols = sizes.columns[:-1]
    # Every job resamples the range boundaries, so stage the result to keep partition IDs stable.
    partitioned = stage(
        sizes.repartitionByRange(*sort_cols).withColumn("part", spark_partition_id())
    )
    totals = sorted(
        partitioned.groupBy("part").agg(F.sum("size"), F.count("*")).collect()
    )
    byte_offsets = list(accumulate((size for _, size, _ in totals), initial=0))
    row_offsets = accumulate((count for _, _, count in totals), initial=0)
    partition_offsets = sizes.sparkSession.createDataFrame(
        list(
            zip(
                (partition_id for partition_id, _, _ in totals),
                byte_offsets,
                row_offsets,
            )
        ),
        "part int, bytes_before bigint, rows_before bigint",
    )

    window = (
        Window.partitionBy("part")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = col("bytes_before") + F.sum("size").over(window)
    twice_midpoint = (2 * end_offset - col("size")).cast("decimal(20, 0)")
    shard = integer_divide(
        twice_midpoint * n_shards, max(2 * byte_offsets[-1], 1)
    ).cast("int")
    index = col("rows_before") + F.count("*").over(window)
    with_offsets = partitioned.join(broadcast(partition_offsets), "part")
    assignments = stage(
        with_offsets.select("row", shard.alias("shard"), index.alias("index"))
    )
    shard_starts = assignments.groupBy("shard").agg(F.min("index").alias("first"))
    slot = col("index") - col("first")
    return assignments.join(broadcast(shard_starts), "shard").select(
        "row", "shard", slot.alias("slot")
    )
