"""Intermediate results that outlive an executor, kept under `spark.checkpoint.dir`."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tagtide.sources.filesystem import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class _Scope(NamedTuple):
    folder: str
    cached: list[DataFrame]


_scope: ContextVar[_Scope | None] = ContextVar("scope", default=None)
_shipped_to: set[str] = set()
_shipping_lock = threading.Lock()


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and set it as the checkpoint dir if unset.

    Only local mode falls back to a temporary directory; on a cluster it must be configured.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster"
            )
        shared_dir = tempfile.mkdtemp(prefix="tagtide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for this application under the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{ensure_shared_dir(spark)}/tagtide-{app_id}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in a reliable checkpoint, freezing their content and partitioning."""
    ensure_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read them back.

    Unlike `checkpoint_eagerly`, this gives the optimizer accurate size statistics. It then
    broadcasts the rows only if they are small, and otherwise plans a plain shuffle join whose
    skewed partitions it can split. Within a `scratch_scope`, the table is deleted on exit.
    """
    return _materialize_to_parquet(rows, _scratch_path(rows.sparkSession))


def cache_in_scope(rows: DataFrame) -> DataFrame:
    """Cache `rows` until the current `scratch_scope` exits, or stage them if there is none.

    This avoids the file writes of `stage`, but partitions lost with an executor are recomputed.
    The rows must therefore be deterministic and have a short lineage from staged tables.
    """
    scope = _scope.get()
    if scope is None:
        return stage(rows)
    scope.cached.append(rows.persist())
    return rows


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up everything staged or cached inside this block on exit."""
    scope = _Scope(new_temp_path(spark, "scope"), [])
    token = _scope.set(scope)
    try:
        yield
    finally:
        _scope.reset(token)
        for df in reversed(scope.cached):
            df.unpersist()
        Location(spark, scope.folder).remove()


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `compute` and delete the intermediate tables that it staged."""
    path = _scratch_path(spark)
    with scratch_scope(spark):
        return _materialize_to_parquet(compute(), path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently; wait for all and raise the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so Python tasks can import it without an install."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _shipping_lock:
        # A package that is not a directory came from `--py-files`, so the executors already get it.
        if sc.applicationId in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.write(source, source.relative_to(package_dir.parent))
        path = f"{new_temp_path(spark, 'library')}.zip"
        Location(spark, path).write(buffer.getvalue())
        sc.addPyFile(path)
        _shipped_to.add(sc.applicationId)


def _scratch_path(spark: SparkSession) -> str:
    scope = _scope.get()
    return (
        f"{scope.folder}/{uuid.uuid4().hex}" if scope else new_temp_path(spark, "stage")
    )


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
