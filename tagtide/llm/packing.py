"""Sequence packing by power-of-two decomposition, without padding or cross-document sequences.

Each document is split into sequences according to the binary representation of its length, and
sequences are bucketed by length. A training batch draws from a single bucket, so it needs no
padding (Pouransari et al., 2024).
"""

from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    substring,
    when,
    zeroifnull,
)

from tagtide.llm.bpe import ID_TYPE, token_count
from tagtide.llm.columns import integer_divide
from tagtide.operators.joins import lookup
from tagtide.operators.ordering import RowFrame, RunningAggregate, with_running
from tagtide.workspace import stage

MAX_LENGTH = 2048


def decompose(
    encoded: DataFrame,
    eos_id: int,
    max_length: int = MAX_LENGTH,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """Append `eos_id` to each row's `ids` and split them into sequences, one per output row.

    The columns are `doc_id`, `doc_tokens`, `start` (token offset within the document), `length`,
    `ids`, `sequence_id` and `batch`. Sequence IDs are consecutive, longest bucket first and in
    storage order within a bucket. `batch` is numbered per bucket; every batch except a bucket's
    last has exactly `batch_tokens` tokens.

    Every token belongs to exactly one sequence, regardless of document length. Null or empty `ids`
    produce one sequence containing only `eos_id`, duplicate rows get their own sequences, empty
    input returns no rows, and all other columns are ignored. Sequence IDs are derived from counts,
    which avoids a global sort of the token data.
    """
    if max_length.bit_count() != 1 or max_length < 1 or batch_tokens % max_length:
        raise ValueError("max_length must be a power of two that divides batch_tokens")
    sequences = _split_into_sequences(encoded, eos_id, max_length).sortWithinPartitions(
        "length", "doc_id", "start"
    )
    # Stage these non-deterministic IDs so that a task retry cannot renumber its rows.
    id_cols = {"part": spark_partition_id(), "row": monotonically_increasing_id()}
    sequences = stage(sequences.withColumns(id_cols))
    partition_stats = stage(
        sequences.groupBy("length", "part").agg(
            F.min("row").alias("first"), count("*").alias("n")
        )
    )
    rows_before = RunningAggregate(F.sum, col("n"), RowFrame.BEFORE)
    offsets = with_running(
        partition_stats, ["part"], ["length"], earlier=rows_before
    ).select("length", "part", (zeroifnull("earlier") - col("first")).alias("shift"))
    index_in_bucket = col("row") + col("shift")
    return lookup(sequences, stage(offsets), ["length", "part"]).select(
        *("doc_id", "doc_tokens", "start", "length", "ids"),
        (_bucket_start(partition_stats) + index_in_bucket).alias("sequence_id"),
        integer_divide(index_in_bucket * col("length"), batch_tokens).alias("batch"),
    )


def _split_into_sequences(
    encoded: DataFrame, eos_id: int, max_length: int
) -> DataFrame:
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    ids = concat(coalesce("ids", lit(b"")), lit(eos_bytes))
    n_tokens = token_count("ids")
    # Split at multiples of `max_length`, then at `n_tokens` rounded down by each smaller power of 2.
    full_starts = sequence(
        lit(0).cast("bigint"), n_tokens, lit(max_length).cast("bigint")
    )
    tail_starts = [
        n_tokens - n_tokens % (1 << bit)
        for bit in reversed(range(max_length.bit_length()))
    ]
    starts = array_remove(array_union(full_starts, array(*tail_starts)), n_tokens)
    exploded = encoded.select("doc_id", ids.alias("ids")).select(
        "*", explode(starts).alias("start")
    )

    remaining = least(n_tokens - col("start"), lit(max_length))
    length = F.pow(2, F.length(F.bin(remaining)) - 1).cast("bigint")
    bytes_per_id = ID_TYPE.itemsize
    return exploded.select(
        "doc_id",
        n_tokens.alias("doc_tokens"),
        "start",
        length.alias("length"),
        substring("ids", col("start") * bytes_per_id + 1, length * bytes_per_id).alias(
            "ids"
        ),
    )


def _bucket_start(partition_stats: DataFrame) -> Column:
    """Return the number of sequences in longer buckets. There is one bucket per power of two."""
    bucket_sizes = sorted(
        partition_stats.groupBy("length").agg(F.sum("n")).collect(), reverse=True
    )
    start = lit(0).cast("bigint")
    for (length, _), offset in zip(
        bucket_sizes, accumulate((n for _, n in bucket_sizes), initial=0)
    ):
        start = when(col("length") == length, offset).otherwise(start)
    return start
