"""Tests for size-bounded batching and for switching and restoring the worker's memory pool."""

import pyarrow as pa
import pytest

from tagtide.llm import batches


def test_slices_cover_every_value_once():
    values = pa.array(["abc", None, "", "x" * 20, "de", "fgh", "ijk"])
    chunks = [
        values[row_slice].to_pylist() for row_slice in batches.slice_by_bytes(values, 8)
    ]
    assert chunks == [["abc", None, "", "x" * 20], ["de"], ["fgh", "ijk"]]
    assert batches.slice_by_bytes(values[:0]) == []


def test_failed_task_restores_allocator():
    original_backend = pa.default_memory_pool().backend_name
    with pytest.raises(LookupError), batches.task_memory():
        raise LookupError
    assert pa.default_memory_pool().backend_name == original_backend


def test_tasks_use_system_allocator(spark):
    def report_allocator(input_batches):
        for _ in input_batches:
            yield pa.record_batch({"name": [pa.default_memory_pool().backend_name]})

    rows = batches.map_batches(
        spark.range(8), report_allocator, "name string"
    ).collect()
    assert {row.name for row in rows} == {"system"}
