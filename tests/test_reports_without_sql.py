"""The exact reports that have no SQL agree with their brute-force versions on a full dataset."""

import pytest

from tests.compare import assert_same_rows
from tests.corpus import TABLES, Corpus
from tests.model import MODELS
from tests.reports import SQL_STATEMENTS, report_rows


@pytest.fixture(scope="module")
def tables(data_root):
    return Corpus.read(data_root / "sf0.01", *TABLES)


@pytest.fixture(scope="module")
def results(spark, data_root, run_ahead):
    return run_ahead(lambda name: report_rows(spark, name, str(data_root / "sf0.01")))


@pytest.mark.parametrize("name", sorted(MODELS.keys() - SQL_STATEMENTS.keys()))
def test_report_matches_brute_force(results, tables, name):
    assert_same_rows(results[name].result(), MODELS[name](tables))
