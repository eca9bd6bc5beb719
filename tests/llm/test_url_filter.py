"""Tests for URL rules and path templates using synthetic sites."""

import pytest
from pyspark.sql.functions import col, lit

from tagtide.llm import queries, url_filter
from tagtide.llm.url_filter import ALLOW, BLOCK, Rule, Settings
from tests.llm.support import sort_rows, pages


def apply_url_rules(spark, urls, rules=()):
    rows = [(n, url, None) for n, url in enumerate(urls)]
    return url_filter.apply_rules(pages(spark, rows), rules)


def test_parses_host_and_path_and_matches_rules(spark):
    cases = {
        None: ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        "example.org/es/1": ("", "", None, ALLOW),
        "HTTP://WWW.Éx.ORG/A?b#c": ("www.Éx.org", "/A", "org/", ALLOW),
        "http://example.org": ("example.org", "", None, ALLOW),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "http://a.example.org/es/5#x": (
            "a.example.org",
            "/es/5",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/en/71": ("example.org", "/en/71", "org/", ALLOW),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", ALLOW),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, ALLOW),
        "x://com/de/\n?u=http://b.org/": ("com", "/de/\n", "com/de/", BLOCK),
        "http://a.net" + "/b" * 50_000: ("a.net", "/b" * 50_000, None, ALLOW),
    }
    urls = apply_url_rules(spark, cases, queries.URL_RULES)
    tree = url_filter.learn_templates(
        urls, col("rule_verdict") == BLOCK, Settings(depth=2)
    )
    assert [
        row[1:5] for row in sorted(url_filter.classify_urls(urls, tree).collect())
    ] == [*cases.values()]


def test_apply_rules_breaks_length_ties_and_preserves_duplicates(spark):
    rules = [
        Rule(BLOCK, "c", "/xy"),
        Rule(ALLOW, "b.c"),
        Rule(ALLOW, "d"),
        Rule(BLOCK, "d"),
    ]
    rows = [(None, "s://b.c/xy", None), (None, "s://b.c/xy", None), (1, "s://d/", None)]
    matched_df = url_filter.apply_rules(pages(spark, rows), rules).select(
        "rule", "rule_verdict"
    )
    assert sort_rows(matched_df.collect()) == [
        ("b.c/", ALLOW),
        ("b.c/", ALLOW),
        ("d/", BLOCK),
    ]


def test_templates_generalize_to_unseen_urls(spark):
    # (path pattern, total URL count, bad URL count)
    path_specs = [
        ("/news/{}.html", 40, 1),
        ("/blog/{}.html", 30, 0),
        ("/tag/topic-{}", 40, 40),
        ("/search/word{}", 6, 6),
        ("/forum/{}/", 60, 30),
        ("/news/print/{}", 20, 19),
    ]
    rows = [
        ("a.test", path.format(n), n < n_bad)
        for path, n_urls, n_bad in path_specs
        for n in range(n_urls)
    ]
    rows += [("a.test", f"/about/{n}", None) for n in range(9)] + [
        ("once.test", "/x/1", True)
    ]
    rows += [("spam.test", f"/{n}", True) for n in range(30)]
    labelled_df = spark.createDataFrame(
        rows, "host string, path string, is_bad boolean"
    )
    tree = url_filter.learn_templates(labelled_df, col("is_bad"))

    cases = {
        "a.test/news/900.html": ("/news/{n}.html", ALLOW),
        "a.test/news/print/900": ("/news/print/{n}", BLOCK),
        "a.test/tag/unseen": ("/{search..tag}/*", BLOCK),
        "a.test/search/unseen": ("/{search..tag}/*", BLOCK),
        "a.test/forum/900/": ("/forum/{n}/", ALLOW),
        "a.test/about/0f3a9c2e-77": ("/about/{id}", ALLOW),
        "b.test/tag/unseen": ("/*/*", ALLOW),
        "once.test/x/2": ("/*/{n}", ALLOW),
        "spam.test/new/kind/of/page": ("/*/*/*/*", BLOCK),
    }
    predictions = sorted(
        url_filter.classify_urls(
            apply_url_rules(spark, [f"s://{u}" for u in cases]), tree
        ).collect()
    )
    assert [(row.template, row.verdict) for row in predictions] == [*cases.values()]
    assert predictions[7].purity == pytest.approx((1 + 2 * 0.1) / (1 + 2))


def test_blocks_when_purity_equals_threshold(spark):
    urls = apply_url_rules(spark, ["s://a/1", "s://a/2"])
    tree = url_filter.learn_templates(
        urls, lit(True), Settings(prior=0.5, min_purity=0.75)
    )
    assert {row[-3:] for row in url_filter.classify_urls(urls, tree).collect()} == {
        (BLOCK, "/{n}", 0.75)
    }


def test_classify_urls_handles_empty_input(spark):
    urls = apply_url_rules(spark, [])
    assert (
        url_filter.classify_urls(
            urls, url_filter.learn_templates(urls, lit(None))
        ).collect()
        == []
    )


def test_url_verdicts_classifies_all_pages_without_python_udfs(spark, small_data):
    verdicts = queries.url_verdicts(spark, small_data)
    assert "Python" not in verdicts._jdf.queryExecution().executedPlan().toString()
    rows = verdicts.collect()
    verdict_by_rule = {r.host + r.path: r.verdict for r in queries.URL_RULES}
    assert len(rows) == queries.read_table(spark, small_data, "pages").count()
    for row in rows:
        assert row.verdict == verdict_by_rule.get(
            row.rule, BLOCK if row.purity >= 0.8 else ALLOW
        )
