"""Every report with a DuckDB reference query returns the same columns and rows as that query."""

import duckdb
import pytest

from tagtide.queries import REPORTS
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.corpus import TABLES
from tests.reports import SQL_STATEMENTS


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def database(folder):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(str(folder / f"{table}.parquet")).create_view(table)
        yield connection


@pytest.fixture(scope="module")
def results(spark, folder, run_ahead):
    def collect_report(name):
        report_df = REPORTS[name](spark, str(folder))
        return report_df.columns, collect_sorted_rows(report_df)

    return run_ahead(collect_report)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_report_matches_sql(results, database, name):
    (columns, rows), expected = results[name].result(), database.sql(
        SQL_STATEMENTS[name]
    )
    assert columns == expected.columns
    assert_same_rows(rows, expected.fetchall())
