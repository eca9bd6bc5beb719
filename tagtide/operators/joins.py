"""Join helpers that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tagtide.workspace import stage

# Broadcast threshold, in bytes of uncompressed rows.
BROADCAST_BYTES = 16 << 20
# A key is hot if it has more than HOT_ROWS rows and is among the HOT_KEYS most frequent keys. Any
# other key has few rows, or at most a ten-thousandth of the total.
HOT_ROWS = 10_000
HOT_KEYS = 10_000


def estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the in-memory size of each row of `table`, in bytes."""
    return sum(
        (
            _estimate_value_bytes(col(field.name), field.dataType)
            for field in table.schema
        ),
        lit(8),
    )


def fits_broadcast(n_bytes: int | None) -> bool:
    """Return whether a sum of `estimate_row_bytes` is within the broadcast threshold."""
    return (n_bytes or 0) <= BROADCAST_BYTES


def is_broadcastable(table: DataFrame) -> bool:
    """Measure whether a staged or checkpointed table is small enough to broadcast."""
    return fits_broadcast(table.agg(F.sum(estimate_row_bytes(table))).first()[0])


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a staged or checkpointed table if it is small enough."""
    return broadcast(table) if is_broadcastable(table) else table


def hint_shuffle_join(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast, regardless of Spark's size estimate.

    Spark assumes 2 KB per parsed document and scales down its table size estimate when that column
    is dropped. Millions of rows can then appear small enough to collect on the driver.
    """
    return table.hint("merge")


def hint_join_by_size(table: DataFrame) -> DataFrame:
    """Hint a broadcast or sort-merge join based only on the table's measured size."""
    return broadcast(table) if is_broadcastable(table) else hint_shuffle_join(table)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a staged or checkpointed lookup `table` that has one row per key.

    A small table is broadcast. Otherwise, only its hot-key entries are broadcast, so rows with hot
    keys avoid the shuffle and the rest use a shuffle join. Finding the hot keys requires a count:
    pass `census` to run it on a table that has the same keys as `rows` but is cheaper to read.
    """
    on = list(on)
    if is_broadcastable(table):
        return rows.join(broadcast(table), on, how)
    key_counts = (
        (rows if census is None else census).groupBy(on).agg(count("*").alias("uses"))
    )
    top_key_counts = (
        key_counts.filter(col("uses") > HOT_ROWS).orderBy(desc("uses")).limit(HOT_KEYS)
    )
    hot_keys = stage(top_key_counts.select(on))
    if hot_keys.isEmpty():
        return rows.join(table, on, how)
    hot_keys = broadcast_if_small(hot_keys)
    hot_entries = broadcast_if_small(stage(table.join(hot_keys, on, "semi")))
    hot_joined = rows.join(hot_keys, on, "semi").join(hot_entries, on, how)
    return hot_joined.unionByName(rows.join(hot_keys, on, "anti").join(table, on, how))


def salted_join(
    rows: DataFrame,
    other_rows: DataFrame,
    on: Sequence[str],
    block_rows: int = HOT_ROWS,
) -> DataFrame:
    """Perform a many-to-many inner join, salting keys that are hot in `rows`.

    Each key's `rows` are split by content hash into buckets of about `block_rows`, and its
    `other_rows` are replicated to every bucket. Keys with a single bucket are not replicated.
    """
    on = list(on)
    bucket_counts = rows.groupBy(on).agg(ceil(count("*") / block_rows).alias("_blocks"))
    hot_keys = stage(bucket_counts.filter("_blocks > 1"))
    if hot_keys.isEmpty():
        return rows.join(other_rows, on)
    n_buckets = coalesce("_blocks", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            lookup(df, hot_keys, on, "left").withColumn("_block", salt).drop("_blocks")
        )

    salted = add_salt(rows, pmod(xxhash64(*rows.columns), n_buckets))
    replicated = add_salt(other_rows, explode(sequence(lit(0), n_buckets - 1)))
    return salted.join(replicated, [*on, "_block"]).drop("_block")


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    match kind:
        case StringType() | BinaryType():
            content_bytes = octet_length(value)
        case ArrayType(elementType=NumericType()):
            content_bytes = 8 * array_size(value).cast("bigint")
        case ArrayType(elementType=element_type):
            zero = lit(0).cast("bigint")
            content_bytes = aggregate(
                value, zero, lambda acc, x: acc + _estimate_value_bytes(x, element_type)
            )
        case StructType():
            content_bytes = sum(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            )
        case MapType():
            content_bytes = octet_length(to_json(value))
        case _:
            return lit(8)
    return zeroifnull(content_bytes) + 8
