"""Properties of the physical plans that the jobs rely on at scale."""

import re

import pytest

from tagtide.queries import REPORTS


@pytest.fixture
def plan(spark, corpus_dir, capsys):
    def explain(name):
        REPORTS[name](spark, corpus_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan_text, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}", plan_text, re.MULTILINE))


def test_top_tags_reads_one_column_and_shuffles_partial_counts_once(plan):
    plan_text = plan("top_tags")
    assert (
        "ReadSchema: struct<tags:string>" in plan_text and "partial_count" in plan_text
    )
    assert (
        count_plan_nodes(plan_text, "Exchange") == 1
        and count_plan_nodes(plan_text, "TakeOrderedAndProject") == 1
    )


@pytest.mark.parametrize(
    "name",
    ["decode_articles", "extract_tags", "microbatch_top_tags", "top_articles_per_tag"],
)
def test_json_is_parsed_once_without_python_udfs(plan, name):
    plan_text = plan(name)
    assert plan_text.count("parseJson") == 1 and "Python" not in plan_text


@pytest.mark.parametrize(
    "name", ["microbatch_top_tags", "top_articles_per_tag", "rising_tags"]
)
def test_top_k_applies_partial_limit_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


def test_dashboard_pushes_snapshot_filter_down_to_scan(plan):
    assert "EqualTo(analysis_type,tag_popularity)" in plan("dashboard_top_tags")


@pytest.mark.parametrize("name", ["ingest_feed", "ingest_feed_stream"])
def test_ingest_report_does_not_broadcast_store_or_topic(plan, name):
    assert count_plan_nodes(plan(name), "BroadcastExchange") == 0
