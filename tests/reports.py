"""Run reports by name for comparison with their reference implementations and SQL equivalents."""

import json
from inspect import getmodule

from tagtide.queries import REPORTS
from tests.compare import collect_sorted_rows
from tests.model import rules

SQL_STATEMENTS = {
    name: statement
    for name, report in REPORTS.items()
    if (statement := getattr(getmodule(report), f"{name.upper()}_SQL", None))
}

# JSON columns whose whitespace and key order are unspecified.
JSON_COLUMNS = {
    "article_page_scan": "doc",
    "ingest_cap": "doc",
    "article_publish": "msg_value",
}


def report_rows(spark, name, data_dir):
    """Run a report and return its rows, canonicalizing any column listed in JSON_COLUMNS."""
    result_df = REPORTS[name](spark, data_dir)
    json_mask = [column == JSON_COLUMNS.get(name) for column in result_df.columns]
    return [
        [
            rules.canonical_json(json.loads(value)) if is_json else value
            for value, is_json in zip(row, json_mask)
        ]
        for row in collect_sorted_rows(result_df)
    ]
