"""Check every exact report against its brute-force reference on an edge-case dataset."""

import pytest

from tests.compare import assert_same_rows
from tests.model import MODELS
from tests.reports import report_rows


@pytest.fixture(scope="module")
def results(awkward_spark, corpus_dir, run_ahead):
    return run_ahead(lambda name: report_rows(awkward_spark, name, corpus_dir))


@pytest.mark.parametrize("name", MODELS)
def test_report_matches_brute_force(results, corpus, name):
    expected = list(MODELS[name](corpus))
    assert expected, "the dataset should give every report something to show"
    assert_same_rows(results[name].result(), expected)
