"""The estimates stay within their error bounds, on odd rows and on a full dataset."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations
from typing import NamedTuple

import pytest
from pyspark.sql.functions import format_string

from tagtide.operators import sketches
from tagtide.queries import estimates
from tagtide.queries.inputs import Inputs
from tests.compare import collect_sorted_rows
from tests.corpus import Corpus
from tests.model import rules


class Dataset(NamedTuple):
    folder: str
    tables: Corpus
    uses: list[rules.TagOccurrence]


@pytest.fixture(scope="module", params=["odd rows", "sf0.1"])
def data(request, corpus, corpus_dir, data_root):
    if request.param == "odd rows":
        return Dataset(corpus_dir, corpus, rules.uses(corpus))
    tables = Corpus.read(data_root / request.param, "articles", "article_messages")
    return Dataset(str(data_root / request.param), tables, rules.uses(tables))


def distinct(occurrences, field):
    return len({getattr(occurrence, field) for occurrence in occurrences} - {None})


def assert_close(approx_exact_pairs, slack):
    errors = [(abs(estimate - exact), exact) for estimate, exact in approx_exact_pairs]
    assert all(error <= max(0.15 * exact, 3) for error, exact in errors)
    assert sum(
        error <= max(0.05 * exact, slack) for error, exact in errors
    ) >= 0.95 * len(errors)


def test_approx_distinct_by_period(awkward_spark, data):
    periods = rules.group_by(data.uses, lambda occurrence: ("hour", occurrence.hour))
    periods |= rules.group_by(
        data.uses, lambda occurrence: ("day", occurrence.hour.replace(hour=0))
    )
    rows = collect_sorted_rows(
        estimates.approx_distinct_by_period(awkward_spark, data.folder)
    )
    assert [row[:3] for row in rows] == sorted(
        (*key, len(group)) for key, group in periods.items()
    )
    assert_close([(row[3], distinct(periods[row[:2]], "id")) for row in rows], slack=2)
    assert_close([(row[4], distinct(periods[row[:2]], "tag")) for row in rows], slack=2)


def test_approx_tag_reach(spark, data):
    by_tag = rules.group_by(data.uses, lambda occurrence: occurrence.tag)
    rows = collect_sorted_rows(estimates.approx_tag_reach(spark, data.folder))
    assert [row[:2] for row in rows] == sorted(
        (tag, len(group)) for tag, group in by_tag.items()
    )
    assert_close([(row[2], distinct(by_tag[row[0]], "id")) for row in rows], slack=1)
    assert_close(
        [(row[3], distinct(by_tag[row[0]], "user_id")) for row in rows], slack=1
    )


def test_duplicate_messages_do_not_change_reach_estimates(spark, data):
    messages_df = Inputs(spark, data.folder).messages()
    duplicated_df = (
        messages_df.filter("msg_offset % 10 = 0").union(messages_df).repartition(3)
    )
    expected_df, actual_df = (
        sketches.estimate_tag_reach(df).drop("count")
        for df in (messages_df, duplicated_df)
    )
    assert collect_sorted_rows(expected_df) == collect_sorted_rows(actual_df)


def test_reach_is_accurate_when_cardinality_far_exceeds_register_count(spark):
    value = format_string('{"id":%d,"tags":"a"}', "id").alias("msg_value")
    _, count, n_articles, n_authors = sketches.estimate_tag_reach(
        spark.range(150_000).select(value)
    ).first()
    assert (count, n_authors) == (150_000, 0) and n_articles == pytest.approx(
        count, rel=0.03
    )


def test_approx_heavy_tags(awkward_spark, data):
    totals = Counter(occurrence.sent_at.date() for occurrence in data.uses)
    counts = Counter(
        (occurrence.sent_at.date(), occurrence.tag) for occurrence in data.uses
    )
    rows = collect_sorted_rows(estimates.approx_heavy_tags(awkward_spark, data.folder))
    assert {key for key, n in counts.items() if n * 100 >= totals[key[0]]} <= {
        r[:2] for r in rows
    }
    for day, tag, estimate, total in rows:
        assert total == totals[day] and counts[day, tag] >= 0.005 * total
        assert abs(estimate - counts[day, tag]) <= 0.0025 * total


def test_approx_tag_frequencies(spark, data):
    counts = Counter(occurrence.tag for occurrence in data.uses)
    total = len(data.uses)
    rows = collect_sorted_rows(estimates.approx_tag_frequencies(spark, data.folder))
    stored_tags = {
        tag for article in data.tables.articles for tag in rules.tag_set(article.tags)
    }
    assert [(tag, n) for tag, _, n in rows] == [
        (tag, total) for tag in sorted(stored_tags)
    ]
    overcounts = [estimate - counts[tag] for tag, estimate, _ in rows]
    assert 0 <= min(overcounts) and max(overcounts) <= math.ceil(0.001 * total)
    assert sum(error <= 0.0001 * total for error in overcounts) >= 0.99 * len(rows)


def test_approx_publish_lag_quantiles(awkward_spark, data):
    lags = {}
    for message in data.tables.article_messages:
        if published_at := rules.parse_timestamp(
            rules.parse_document(message.msg_value).get("published_at")
        ):
            lag = message.sent_at.replace(microsecond=0) - published_at
            lags.setdefault(message.sent_at.date(), []).append(lag.total_seconds())
    rows = collect_sorted_rows(
        estimates.approx_publish_lag_quantiles(awkward_spark, data.folder)
    )
    expected = [
        (day, percentile, len(lags[day]))
        for day in sorted(lags)
        for percentile in (50, 90, 99)
    ]
    assert [row[:3] for row in rows] == expected
    for day, percentile, total, estimate in rows:
        sorted_lags = sorted(lags[day])
        assert bisect_right(sorted_lags, estimate) >= (percentile - 0.5) / 100 * total
        assert bisect_left(sorted_lags, estimate) <= (percentile + 0.5) / 100 * total


def test_approx_tag_author_overlap(spark, data):
    tag_author_pairs = [
        (tag, rules.author(rules.parse_document(article.doc)))
        for article in data.tables.articles
        for tag in rules.tag_set(article.tags)
    ]
    authors_by_tag = rules.group_by(
        tag_author_pairs, lambda pair: pair[0], lambda pair: pair[1]
    )
    top_tags = sorted(
        tag
        for _, tag, _ in rules.rank_by_count(
            Counter(tag for tag, _ in tag_author_pairs)
        )[:20]
    )
    rows = collect_sorted_rows(estimates.approx_tag_author_overlap(spark, data.folder))
    assert [row[:2] for row in rows] == list(combinations(top_tags, 2))
    for tag_a, tag_b, n_intersection, n_union in rows:
        authors_a = set(authors_by_tag[tag_a]) - {None}
        authors_b = set(authors_by_tag[tag_b]) - {None}
        tolerance = max(0.05 * len(authors_a | authors_b), 2)
        assert 0 <= n_intersection <= n_union
        assert (
            abs(n_intersection - len(authors_a & authors_b)) <= tolerance
            and abs(n_union - len(authors_a | authors_b)) <= tolerance
        )
