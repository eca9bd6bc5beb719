"""Every report handles empty input tables."""

import pytest

from tagtide.queries import REPORTS
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.corpus import Corpus
from tests.model import MODELS


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, run_ahead):
    folder = Corpus().write(tmp_path_factory.mktemp("empty"))
    return run_ahead(lambda name: collect_sorted_rows(REPORTS[name](spark, folder)))


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_empty_tables(results, name):
    expected = MODELS[name](Corpus()) if name in MODELS else []
    assert_same_rows(results[name].result(), expected)
