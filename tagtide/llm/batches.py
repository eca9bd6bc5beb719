"""Helpers for Spark tasks that process text in Arrow record batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tagtide.workspace import ship_library

Batches = Iterator[pa.RecordBatch]

# Memory usage is a multiple of the input size, so tasks process this many bytes of text at a time.
SLICE_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text `i` is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and cap the Arrow batch size unless already configured.

    Spark's default batch is tens of megabytes of text, held off-heap by both the JVM and Python.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)


@contextmanager
def task_memory() -> Iterator[None]:
    """Make Arrow share NumPy's allocator during a task and release unused memory on exit.

    Separate allocators cannot reuse each other's freed memory. Python workers are reused across
    tasks, so they would retain both peak allocations through all later stages of a job.
    """
    original_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()
        system_pool.release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `mapInArrow` with a function that depends on this library."""

    def process_partition(record_batches: Batches) -> Batches:
        with task_memory():
            yield from func(record_batches)

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def slice_by_bytes(values: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous slices of `values`, each exceeding `target_bytes` by at most one value."""
    start_offsets = lengths_to_offsets(
        pc.binary_length(values).fill_null(0).to_numpy()
    )[:-1]
    boundaries = np.flatnonzero(
        np.diff(start_offsets // target_bytes, prepend=-1)
    ).tolist()
    return [slice(start, stop) for start, stop in pairwise([*boundaries, len(values)])]


def split_batches(record_batches: Batches, column: str) -> Batches:
    """Split record batches so that each holds about `SLICE_BYTES` of `column`."""
    for batch in record_batches:
        for row_slice in slice_by_bytes(batch[column]):
            yield batch[row_slice]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    dict_encoded = word_lists.flatten().dictionary_encode()
    counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    return TokenizedTexts(
        dict_encoded.dictionary,
        dict_encoded.indices.to_numpy(),
        lengths_to_offsets(counts),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to cumulative start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and offsets of a string or binary array without nulls."""
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of `data` between consecutive `offsets`."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
