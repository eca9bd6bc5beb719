"""Check that streaming jobs produce the same results with chunked input and crash recovery."""

from dataclasses import replace
from itertools import count
from os import utime

import pytest
from pyspark.errors import StreamingQueryException

from tagtide.queries import REPORTS
from tagtide.sources.filesystem import Location
from tagtide.streaming.job import StreamJob
from tests.compare import assert_same_rows
from tests.corpus import write_rows
from tests.model import MODELS

STREAM_REPORTS = [
    *(
        name
        for name in MODELS
        if name.endswith(("_stream", "_stream_source", "_to_leaderboard"))
    ),
    "microbatch_summary",
    "microbatch_tag_counts",
]
# These reports depend on log order; all others receive their input chunks out of order.
ORDER_DEPENDENT_REPORTS = {
    "first_seen_articles_stream",
    "hourly_tag_counts_stream",
    "new_tag_alerts_stream",
}
SIMULATED_CRASH_MESSAGE = "crash made up for the test"


def write_stream_chunks(corpus, data_dir, chunk_order):
    """Write each streamed table as three files. A batch may span files, but a feed run may not."""
    write_rows(data_dir / "articles.parquet", "articles", corpus.articles)
    table_chunks = {
        "feed_pages": [
            [p for p in corpus.feed_pages if p.run_id % 3 == n] for n in range(3)
        ]
    }
    for table in ("article_messages", "tag_count_messages", "article_details"):
        rows = getattr(corpus, table)
        table_chunks[table] = [
            rows[n * len(rows) // 3 : (n + 1) * len(rows) // 3] for n in range(3)
        ]
    for table, chunks in table_chunks.items():
        for file_index, chunk_index in enumerate(chunk_order):
            path = data_dir / f"{table}.parquet" / f"{file_index}.parquet"
            write_rows(path, table, chunks[chunk_index])
            utime(path, (1e9 + file_index, 1e9 + file_index))
    return str(data_dir)


@pytest.fixture
def crashes(monkeypatch):
    """Run jobs with one file per trigger, inject pre- and post-commit failures, and restart."""
    original_rename = Location.rename_to
    original_run = StreamJob.run
    commit_counter = count(1)
    failures = []

    def flaky_rename(location, target):
        commit_number = next(commit_counter)
        if commit_number != 4:
            original_rename(location, target)
        if commit_number in (2, 4, 8):
            raise OSError(SIMULATED_CRASH_MESSAGE)

    def run_with_restarts(job, schedule):
        while True:
            try:
                return original_run(job, replace(schedule, files_per_trigger=1))
            except StreamingQueryException as error:
                if SIMULATED_CRASH_MESSAGE not in str(error):
                    raise
                failures.append(error)

    monkeypatch.setattr(Location, "rename_to", flaky_rename)
    monkeypatch.setattr(StreamJob, "run", run_with_restarts)
    return failures


@pytest.mark.parametrize("name", STREAM_REPORTS)
def test_result_is_unchanged_by_chunked_input_and_crashes(
    spark, corpus, tmp_path, crashes, name
):
    data_dir = write_stream_chunks(
        corpus, tmp_path, (0, 1, 2) if name in ORDER_DEPENDENT_REPORTS else (2, 0, 1)
    )
    assert_same_rows(REPORTS[name](spark, data_dir), MODELS[name](corpus))
    assert crashes or name.endswith("_stream_source")
