"""Shared fixtures for Spark sessions and test data directories."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tagtide.operators import joins
from tagtide.session import build_session
from tests.corpus import Corpus, build_edge_case_corpus, write_rows


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "tagtide-tests",
        "local[4]",
        {
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_spark(spark: SparkSession) -> SparkSession:
    """Return a session with an unusual time zone and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Australia/Lord_Howe")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def no_broadcast(monkeypatch: pytest.MonkeyPatch) -> None:
    """Treat every non-empty table as too large to broadcast, to simulate a large corpus."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    monkeypatch.setattr(joins, "HOT_ROWS", 2)


@pytest.fixture(scope="module")
def run_ahead(
    request: pytest.FixtureRequest,
) -> Iterator[Callable[[Callable], dict[str, Future]]]:
    """Yield a function that submits a thread pool task per `name` in the module's selected tests.

    On small data a report spends most of its time in single-threaded query planning.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(4)
    yield lambda task: {name: pool.submit(task, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def corpus() -> Corpus:
    return build_edge_case_corpus()


@pytest.fixture(scope="session")
def corpus_dir(corpus: Corpus, tmp_path_factory: pytest.TempPathFactory) -> str:
    return corpus.write(tmp_path_factory.mktemp("corpus"))


@pytest.fixture
def land(tmp_path: Path) -> Callable[..., str]:
    """Return a function that appends a Parquet file to an input table and returns the table path."""

    def append_rows(table: str, *rows: tuple) -> str:
        table_dir = tmp_path / table
        staging_path = table_dir / "_landing"
        write_rows(staging_path, table, rows)
        staging_path.rename(
            table_dir / f"{len(list(table_dir.glob('*.parquet')))}.parquet"
        )
        return str(table_dir)

    return append_rows


@pytest.fixture
def out(tmp_path: Path) -> Callable[[str], str]:
    """Return a function that builds an output directory path for the test."""
    return lambda name: str(tmp_path / "out" / name)
