"""Skew-resistant ranking and running aggregates.

A standard window sends each group to a single task, which fails when one tag or article accounts
for a third of the rows, or when the window is unpartitioned. Here the rows are range-partitioned
on both the grouping *and* sort keys, so a large group spans consecutive partitions. Each partition
is aggregated locally, then merged with partial aggregates from the preceding or following ones.

Sampling the range bounds takes an extra pass, so callers should checkpoint expensive inputs.
"""

from collections.abc import Callable, Sequence
from enum import Enum, auto
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from tagtide.workspace import checkpoint_eagerly

Order = Sequence[Column | str]

_PARTITION_ID = "_slice"
_SEQUENCE = "_sequence"
# `monotonically_increasing_id` stores the row index within a partition in its lowest 33 bits.
_INDEX_MASK = (1 << 33) - 1
# How each supported aggregate merges two partial results, either of which may be null.
_MERGE_FUNCTIONS = {
    F.sum: lambda left, right: coalesce(left + right, left, right),
    F.min: least,
    F.max: greatest,
}


class RowFrame(Enum):
    """The window frame of a running aggregate, relative to the current row within its group."""

    SO_FAR = auto()
    BEFORE = auto()
    AFTER = auto()


class RunningAggregate(NamedTuple):
    """`F.sum`, `F.min` or `F.max` of a value over a window frame; null if the frame is empty."""

    aggregate: Callable[[Column], Column]
    value: Column
    rows: RowFrame = RowFrame.SO_FAR


def ranking_order(count_col: str = "count", tag_col: str = "tag") -> list[Column]:
    """Return the sort order for all rankings: count descending, then tag by code point."""
    return [desc(count_col), asc(tag_col)]


def top_k(
    rows: DataFrame, k: int, order_by: Order, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based `rank`.

    Spark limits each group to `k` rows per task before the shuffle.
    """
    if not group_by:
        rows = rows.orderBy(*order_by).limit(k)
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    ranked = rows.withColumn("rank", F.row_number().over(window)).filter(
        col("rank") <= k
    )
    return ranked.withColumn("rank", col("rank").cast("bigint"))


def with_rank(
    rows: DataFrame,
    order_by: Order,
    group_by: Sequence[str] = (),
    name: str = "rank",
    total: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as `name` and, optionally, the group size as `total`."""
    if not group_by:
        return _with_global_rank(rows, order_by, name, total)
    aggregates = {name: RunningAggregate(F.sum, lit(1))}
    if total:
        aggregates[total] = RunningAggregate(F.sum, lit(1), RowFrame.AFTER)
    ranked = with_running(rows, order_by, group_by, **aggregates)
    return ranked.withColumn(total, col(name) + zeroifnull(total)) if total else ranked


def with_running(
    rows: DataFrame,
    order_by: Order,
    group_by: Sequence[str] = (),
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates ordered by `order_by`, which must be unique within each group."""
    partitioned = _range_partition(rows, [*group_by, *order_by])
    partition_window = Window.partitionBy(_PARTITION_ID, *group_by)
    local_results = partitioned.withColumns(
        {
            name: spec.aggregate(spec.value).over(
                _build_window_frame(partition_window, _SEQUENCE, spec.rows)
            )
            for name, spec in aggregates.items()
        }
    )
    passthrough_cols = [name for name in rows.columns if name not in aggregates]
    if partitioned.rdd.getNumPartitions() <= 1:
        return local_results.select(*passthrough_cols, *aggregates)

    local = local_results.alias("own")
    other = _aggregate_other_partitions(partitioned, group_by, aggregates).alias(
        "other"
    )
    join_keys = [_PARTITION_ID, *group_by]
    join_conditions = [
        col(f"own.{key}").eqNullSafe(col(f"other.{key}")) for key in join_keys
    ]
    merged_cols = [
        _MERGE_FUNCTIONS[spec.aggregate](
            col(f"own.{name}"), col(f"other.{name}")
        ).alias(name)
        for name, spec in aggregates.items()
    ]
    joined = local.join(broadcast(other), reduce(and_, join_conditions), "left")
    return joined.select(*[f"own.{name}" for name in passthrough_cols], *merged_cols)


def _range_partition(rows: DataFrame, keys: Order) -> DataFrame:
    """Range-partition and sort rows, then checkpoint because range bounds are resampled per job."""
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    position_cols = {
        _PARTITION_ID: spark_partition_id(),
        _SEQUENCE: monotonically_increasing_id(),
    }
    return checkpoint_eagerly(ordered.withColumns(position_cols))


def _build_window_frame(
    window: WindowSpec, order_col: str, rows: RowFrame
) -> WindowSpec:
    # Spark recomputes a following frame for every row, so reverse the sort and use a preceding one.
    sort_order = desc(order_col) if rows is RowFrame.AFTER else asc(order_col)
    frame_end = Window.currentRow if rows is RowFrame.SO_FAR else -1
    return window.orderBy(sort_order).rowsBetween(Window.unboundedPreceding, frame_end)


def _aggregate_other_partitions(
    partitioned: DataFrame,
    group_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """For each partition and group, aggregate the group's preceding or following partitions.

    Only the first and last groups in a partition can cross its boundaries, so the result has at
    most two rows per partition.
    """
    partials = partitioned.groupBy(_PARTITION_ID, *group_by).agg(
        *[spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()]
    )
    group_window = Window.partitionBy(*group_by)
    cross_partition_cols = {}
    for name, spec in aggregates.items():
        frame = RowFrame.AFTER if spec.rows is RowFrame.AFTER else RowFrame.BEFORE
        cross_partition_cols[name] = spec.aggregate(col(name)).over(
            _build_window_frame(group_window, _PARTITION_ID, frame)
        )
    all_null = reduce(and_, [col(name).isNull() for name in aggregates])
    return partials.withColumns(cross_partition_cols).filter(~all_null)


def _with_global_rank(
    rows: DataFrame, order_by: Order, name: str, total: str | None
) -> DataFrame:
    """Rank all rows in one shuffle, offsetting each local index by earlier partitions' sizes."""
    partitioned = _range_partition(rows, order_by)
    row_number = col(_SEQUENCE).bitwiseAND(_INDEX_MASK) + 1
    total_cols = {total: lit(partitioned.count()).cast("bigint")} if total else {}
    if partitioned.rdd.getNumPartitions() > 1:
        offsets = _aggregate_other_partitions(
            partitioned, (), {"_earlier": RunningAggregate(F.sum, lit(1))}
        )
        partitioned = partitioned.join(broadcast(offsets), _PARTITION_ID, "left")
        row_number += zeroifnull("_earlier")
    return partitioned.select(*rows.columns, row_number.alias(name)).withColumns(
        total_cols
    )
