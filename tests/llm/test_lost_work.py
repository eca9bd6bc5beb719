"""Tests that results are unchanged when an executor's shuffle output and cached blocks are lost."""

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tagtide.llm import queries
from tests.llm.support import sort_rows


def run_with_executor_loss(
    spark: SparkSession, action: Callable[[], list]
) -> tuple[list, int]:
    """Run `action` under simulated executor loss and return its result and the number of losses.

    Each job is disrupted at most once, so none exhausts its retries.
    """
    sc, done = spark.sparkContext, threading.Event()
    spark_env = sc._jsc.sc().env()
    status_tracker = sc.statusTracker()

    def inject_failures() -> int:
        disrupted_jobs, n_losses = set(), 0
        while not done.wait(0.02):
            if (
                active_jobs := set(status_tracker.getActiveJobsIds())
            ) and not active_jobs & disrupted_jobs:
                spark_env.mapOutputTracker().removeOutputsOnExecutor("driver")
                for rdd_id in list(sc._jsc.getPersistentRDDs()):
                    spark_env.blockManager().master().removeRdd(rdd_id, False)
                disrupted_jobs = active_jobs
                n_losses = n_losses + 1
        return n_losses

    with ThreadPoolExecutor(1) as pool:
        injection_future = pool.submit(inject_failures)
        try:
            result = action()
        finally:
            done.set()
    return result, injection_future.result()


@pytest.mark.parametrize(
    "report",
    [
        queries.packed_pieces,
        queries.document_shards,
        queries.archived_pages,
        queries.exact_duplicate_groups,
        queries.near_duplicate_groups,
    ],
)
def test_report_is_unchanged_after_executor_loss(spark, data_root, report):
    def collect_report() -> list[tuple]:
        return sort_rows(report(spark, str(data_root / "sf0.001")).collect())

    recovered_rows, n_losses = run_with_executor_loss(spark, collect_report)
    assert n_losses > 0 and recovered_rows == collect_report()
