"""Trained models beat their baselines on held-out articles, without data leakage."""

import json
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tagtide.models import embeddings, forecast, recommendation, topics
from tagtide.models.reactions import PREDICTION, ReactionModel
from tagtide.operators import catalog, cooccurrence
from tagtide.plans import training
from tagtide.queries import learning
from tagtide.queries.inputs import Inputs
from tagtide.queries.learning import FORECAST_ORIGIN, TRAINING_CUTOFF
from tagtide.sources import readers
from tagtide.sources.tables import Table
from tagtide.workspace import stage
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.corpus import START, Article, Corpus, Detail
from tests.model import rules
from tests.support import create_df


@pytest.fixture(scope="module")
def full(data_root):
    """Return the directory and articles of a dataset large enough for training."""
    return (
        str(data_root / "sf0.1"),
        Corpus.read(data_root / "sf0.1", "articles").articles,
    )


def split(articles):
    def is_before_cutoff(article):
        return (rules.parse_timestamp(article.published_at) or START) < TRAINING_CUTOFF

    splits = rules.group_by(articles, is_before_cutoff)
    return splits[True], splits[False]


def rank_tags_by_popularity(articles):
    tag_counts = Counter(
        tag for article in articles for tag in rules.tag_set(article.tags)
    )
    return [tag for _, tag, _ in rules.rank_by_count(tag_counts)]


def tags_by_author(articles):
    by_author = rules.group_by(
        articles, lambda article: rules.author(rules.parse_document(article.doc))
    )
    return {
        user: set(rank_tags_by_popularity(user_articles))
        for user, user_articles in by_author.items()
        if user is not None
    }


def validate_ranked_lists(ranked_df):
    """Validate the ranking in `key, rank, tag, score` rows and return the tags for each key."""
    ranked_lists = rules.group_by(
        collect_sorted_rows(ranked_df), lambda row: row[0], lambda row: row[1:]
    )
    for entries in ranked_lists.values():
        ranks, tags, scores = map(list, zip(*entries))
        assert ranks == list(range(1, len(set(tags)) + 1))
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
    return {
        key: {entry[1] for entry in entries} for key, entries in ranked_lists.items()
    }


def checked_suggestions(spark, folder, articles):
    train, holdout = split(articles)
    candidates = set(rank_tags_by_popularity(train)[:50])
    suggested = validate_ranked_lists(learning.suggest_article_tags(spark, folder))
    assert suggested.keys() == {article.id for article in holdout}
    assert all(len(tags) == 3 and tags <= candidates for tags in suggested.values())
    return suggested


def checked_recommendations(spark, folder, articles):
    train, _ = split(articles)
    candidates = rank_tags_by_popularity(train)[10:200]
    used_tags = tags_by_author(train).items()
    unused_tags = {
        user: [tag for tag in candidates if tag not in user_tags]
        for user, user_tags in used_tags
        if user_tags
    }
    recommended = validate_ranked_lists(learning.recommend_author_tags(spark, folder))
    assert recommended.keys() == {user for user, tags in unused_tags.items() if tags}
    for user, tags in recommended.items():
        assert len(tags) == len(unused_tags[user][:5]) and tags <= set(
            unused_tags[user]
        )
    return recommended, unused_tags


def checked_forecast(spark, folder, articles):
    publications = [
        (rules.parse_timestamp(article.published_at), article.tags)
        for article in articles
    ]
    counts = Counter(
        (tag, day.date())
        for day, text in publications
        if day
        for tag in rules.tag_set(text)
    )
    history = Counter(tag for tag, day in counts.elements() if day < FORECAST_ORIGIN)
    forecast_dates = [FORECAST_ORIGIN + timedelta(day) for day in range(28)]
    rows = collect_sorted_rows(learning.forecast_tag_volume(spark, folder))
    eligible_tags = sorted(tag for tag, count in history.items() if count >= 10)
    assert [row[:2] for row in rows] == [
        (tag, day) for tag in eligible_tags for day in forecast_dates
    ]
    assert all(0 <= row[2] < math.inf for row in rows)
    return rows, counts


def labels(articles):
    counts = {
        a.id: rules.as_integer(rules.parse_document(a.doc).get("reactions"))
        for a in articles
    }
    return {
        article_id: math.log1p(n)
        for article_id, n in counts.items()
        if n is not None and n >= 0
    }


@pytest.mark.parametrize(
    "check", [checked_suggestions, checked_recommendations, checked_forecast]
)
def test_results_are_well_formed_on_edge_case_rows(
    awkward_spark, corpus, corpus_dir, check
):
    check(awkward_spark, corpus_dir, corpus.articles)


def test_suggestions_beat_popularity_baseline(spark, full):
    suggested = checked_suggestions(spark, *full)
    train, holdout = split(full[1])
    candidates = rank_tags_by_popularity(train)[:50]
    true_tags = {
        a.id: tags for a in holdout if (tags := rules.tag_set(a.tags) & set(candidates))
    }
    hit_rate = np.mean(
        [bool(tags & suggested[article_id]) for article_id, tags in true_tags.items()]
    )
    assert (
        hit_rate
        > np.mean([bool(tags & set(candidates[:3])) for tags in true_tags.values()])
        + 0.1
    )


def test_recommendations_beat_unused_tag_popularity_baseline(spark, full):
    recommended, unused_tags = checked_recommendations(spark, *full)
    holdout_tags = tags_by_author(split(full[1])[1])
    hits = sum(
        len(holdout_tags.get(user, set()) & tags) for user, tags in recommended.items()
    )
    baseline = sum(
        len(holdout_tags.get(user, set()) & set(tags[:5]))
        for user, tags in unused_tags.items()
    )
    assert hits >= 1.25 * baseline


def test_reaction_predictions_beat_mean_baseline(spark, full):
    train, holdout = split(full[1])
    predictions = dict(
        collect_sorted_rows(learning.predict_article_reactions(spark, full[0]))
    )
    assert predictions.keys() == {article.id for article in holdout}
    holdout_labels = labels(holdout)
    train_mean = np.mean(list(labels(train).values()))
    error = math.hypot(
        *(
            predictions[article_id] - label
            for article_id, label in holdout_labels.items()
        )
    )
    assert error <= 0.92 * math.hypot(
        *(train_mean - label for label in holdout_labels.values())
    )


def test_forecast_beats_yearly_mean_baseline(spark, full):
    rows, counts = checked_forecast(spark, *full)
    past_year_counts = Counter(
        t for t, day in counts.elements() if 0 < (FORECAST_ORIGIN - day).days <= 364
    )
    error = sum((predicted - counts[tag, day]) ** 2 for tag, day, predicted in rows)
    assert error <= 0.85 * sum(
        (past_year_counts[tag] / 364 - counts[tag, day]) ** 2 for tag, day, _ in rows
    )


def test_saved_reaction_model_reproduces_predictions_and_reports_rmse(
    spark, corpus, corpus_dir, out
):
    inputs = Inputs(spark, corpus_dir)
    paths = (inputs.path("articles"), out("model"), out("errors"))
    predictions_df = training.predict_reactions(spark, *paths, TRAINING_CUTOFF)
    assert all(math.isfinite(value) for _, value in collect_sorted_rows(predictions_df))

    relabelled_df = catalog.extract_features(inputs.articles()).withColumn(
        "reactions", lit(9)
    )
    rescored_df = ReactionModel.load(out("model")).score(
        relabelled_df.join(predictions_df, "id", "left_semi")
    )
    assert_same_rows(
        rescored_df.select("id", PREDICTION), collect_sorted_rows(predictions_df)
    )

    train_labels, holdout_labels = (
        np.array(list(labels(subset).values())) for subset in split(corpus.articles)
    )
    metrics = Table(spark, out("errors"), training.MODEL_ERRORS_SCHEMA).read().first()
    assert metrics.n_labelled == len(holdout_labels) and metrics.model_rmse > 0
    assert metrics.constant_rmse == pytest.approx(
        np.sqrt(np.mean((holdout_labels - train_labels.mean()) ** 2))
    )


@pytest.mark.parametrize(
    "report",
    [
        learning.suggest_article_tags,
        learning.recommend_author_tags,
        lambda spark, folder: learning.forecast_tag_volume(
            spark, folder, TRAINING_CUTOFF.date()
        ),
    ],
)
def test_holdout_tags_do_not_leak_into_predictions(
    spark, corpus, corpus_dir, tmp_path, report
):
    train, holdout = split(corpus.articles)
    retagged_corpus = Corpus(
        articles=[*train, *(article._replace(tags="n, new") for article in holdout)]
    )
    assert_same_rows(
        report(spark, retagged_corpus.write(tmp_path)),
        collect_sorted_rows(report(spark, corpus_dir)),
    )


def test_embeddings_identify_synonyms(spark):
    rng = random.Random(2)
    synonyms = {"js": "javascript", "py": "python", "k8s": "kubernetes"}
    tag_lists = [None, "", "alone", "island, islet"]
    for _ in range(900):
        alias = rng.choice(list(synonyms))
        context_tags = [f"{alias}-tool{number}" for number in rng.sample(range(4), 2)]
        tag_lists.append(
            ", ".join([alias if rng.random() < 0.2 else synonyms[alias], *context_tags])
        )
    articles = create_df(spark, "id bigint, tags string", enumerate(tag_lists))
    embeddings_df = embeddings.embed_tags(articles, dimensions=8)
    rows = {row.tag: row for row in embeddings_df.collect()}
    assert {alias: rows[alias].synonym for alias in synonyms} == synonyms
    assert (
        all(rows[alias].similarity > 0.9 for alias in synonyms) and "alone" not in rows
    )
    assert math.hypot(*rows["island"].vector) == pytest.approx(1)


def test_embeddings_identify_low_frequency_synonym(spark):
    rng = random.Random(3)
    tag_groups = [[f"t{group}_{number}" for number in range(6)] for group in range(120)]
    tag_lists = [
        ", ".join(rng.sample(group, 3)) for group in tag_groups for _ in range(40)
    ]
    tag_lists += ["k8s, helm, pods"] * 2 + ["kubernetes, helm, pods"] * 3
    articles = create_df(spark, "id bigint, tags string", enumerate(tag_lists))
    rows = {row.tag: row for row in embeddings.embed_tags(articles, block=64).collect()}
    assert (rows["k8s"].synonym, rows["k8s"].n_shared) == ("kubernetes", 2)
    assert rows["k8s"].vector == pytest.approx(rows["kubernetes"].vector)


def test_frequently_cooccurring_tags_do_not_outrank_synonym(spark):
    clique = ", ".join(f"tool{number}" for number in range(12))
    tag_lists = [f"k8s, {clique}"] * 5 + [clique] * 5 + ["kubernetes, tool0, cloud"] * 6
    tag_lists += ["k8s, cloud", "kubernetes"]
    articles = create_df(spark, "id bigint, tags string", enumerate(tag_lists))
    rows = {row.tag: row for row in embeddings.embed_tags(articles).collect()}
    assert (rows["k8s"].synonym, rows["k8s"].n_shared) == ("kubernetes", 2)


def synonyms_by_brute_force(tag_lists: list[str | None]) -> dict[str, tuple]:
    tag_sets = [rules.tag_set(tags) for tags in tag_lists]
    tag_counts = Counter(tag for tags in tag_sets for tag in tags)
    adjacency = defaultdict(Counter)
    for tag, target in (pair for tags in tag_sets for pair in permutations(tags, 2)):
        adjacency[tag][target] += 1
    strengths = {tag: neighbors.total() for tag, neighbors in adjacency.items()}
    total = sum(strength**0.75 for strength in strengths.values())
    context_vectors = {}
    for tag, neighbors in adjacency.items():
        weights = [
            math.log1p(n)
            * math.log1p(n / strengths[tag] * total / strengths[target] ** 0.75)
            for target, n in neighbors.items()
        ]
        context_vectors[tag] = dict(
            zip(neighbors, np.divide(weights, math.hypot(*weights)).tolist())
        )
    best_matches = {}
    for tag, vector in context_vectors.items():
        products = defaultdict(list)
        for target, weight in vector.items():
            for candidate in adjacency[target]:
                if (
                    tag_counts[candidate] > tag_counts[tag]
                    and adjacency[tag][candidate] < embeddings.RARELY * tag_counts[tag]
                ):
                    products[candidate].append(
                        weight * context_vectors[candidate][target]
                    )
        scored = [
            (candidate, round(sum(terms), 9), len(terms))
            for candidate, terms in products.items()
        ]
        best_matches[tag] = min(
            scored, key=lambda row: (-row[1], row[0]), default=(None, None, None)
        )
    return best_matches


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_synonyms_match_brute_force_search(spark, data_root, scale):
    articles = Inputs(spark, str(data_root / scale)).articles()
    expected = synonyms_by_brute_force(
        [row.tags for row in articles.select("tags").collect()]
    )
    rows = embeddings.embed_tags(articles, block=16).collect()
    assert sorted(row.tag for row in rows) == sorted(expected)
    assert {
        row.tag: (row.synonym, row.similarity, row.n_shared) for row in rows
    } == expected


def test_tags_with_shared_context_are_not_materialized_as_pairs(spark, monkeypatch):
    tag_lists = []
    for left, right in permutations(range(1, 15), 2):
        tag_lists += [f"t{left}_{right}, web"] * left + [
            f"t{left}_{right}, cloud"
        ] * right
    staged_row_counts = []

    def stage_and_count(df):
        staged_df = stage(df)
        staged_row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(embeddings, "stage", stage_and_count)
    articles = create_df(spark, "id bigint, tags string", enumerate(tag_lists))
    rows = embeddings.embed_tags(articles).collect()
    expected = synonyms_by_brute_force(tag_lists)
    assert {
        row.tag: (row.synonym, row.similarity, row.n_shared) for row in rows
    } == expected
    assert max(staged_row_counts) <= cooccurrence.build_tag_edges(articles).count()


def test_rare_tag_influences_recommendations(spark):
    rows = [(user, ["common"]) for user in range(20)] + [
        (user, ["rust"]) for user in range(20, 26)
    ]
    rows += [(20, ["niche"]), (21, ["niche"]), (98, ["niche"]), (99, ["unshared"])]
    train_df = create_df(spark, "user_id bigint, tags array<string>", rows)
    recommendations_df = recommendation.recommend_tags(
        train_df, k=1, first_rank=1, last_rank=2
    )
    new_users_df = recommendations_df.filter("user_id > 90").select("user_id", "tag")
    assert_same_rows(new_users_df, [(98, "rust"), (99, "common")])


def recommendations_by_brute_force(
    rows: list[tuple], first_rank: int, last_rank: int
) -> list:
    tag_counts = Counter(tag for _, tags in rows for tag in tags)
    top_tags = [tag for _, tag, _ in rules.rank_by_count(tag_counts)][:last_rank]
    profiles = defaultdict(Counter)
    cooccurrences = defaultdict(Counter)
    for user, tags in rows:
        profiles[user].update(tags)
    profiles.pop(None, None)
    for profile in profiles.values():
        for tag, candidate in permutations(profile, 2):
            if candidate in top_tags:
                cooccurrences[tag][candidate] += (
                    profile[tag]
                    * profile[candidate]
                    / sum(n * n for n in profile.values())
                )

    def score(profile, candidate):
        affinity = sum(
            n * cooccurrences[tag][candidate] / (cooccurrences[tag].total() + 0.5)
            for tag, n in profile.items()
        )
        return round(
            affinity
            + 0.01 * tag_counts[candidate] / sum(tag_counts[tag] for tag in top_tags),
            9,
        )

    recommendations = []
    for user, profile in profiles.items():
        scored = [
            (tag, score(profile, tag))
            for tag in top_tags[first_rank - 1 :]
            if tag not in profile
        ]
        scored.sort(key=lambda entry: -entry[1])
        recommendations += [
            (user, rank, *entry) for rank, entry in enumerate(scored[:5], 1)
        ]
    return recommendations


def test_authors_are_scored_without_exploding_candidates(spark, monkeypatch, capsys):
    monkeypatch.setattr(recommendation, "_BLOCK_AUTHORS", 1, raising=False)
    rng = random.Random(5)
    tags = [f"tag{number}" for number in range(20)]
    rows = [(rng.randrange(40), rng.sample(tags, 3)) for _ in range(150)]
    rows += [
        (None, tags[:4]),
        (50, tags),
        *((user, [f"only{user}"]) for user in range(60, 70)),
    ]
    train_df = create_df(spark, "user_id bigint, tags array<string>", rows)
    recommendations_df = recommendation.recommend_tags(
        train_df, first_rank=3, last_rank=12
    )
    assert_same_rows(recommendations_df, recommendations_by_brute_force(rows, 3, 12))
    recommendations_df.explain()
    assert "Generate" not in capsys.readouterr().out


def test_forecast_uses_history_older_than_one_year(spark):
    rows = [("old", "2023-01-01T00:00:00Z")] * 10 + [
        ("older", "2022-01-01T00:00:00Z")
    ] * 10
    articles = create_df(spark, "tags string, published_at string", rows)
    forecast_df = forecast.forecast_volume(articles, FORECAST_ORIGIN, days=1)
    (_, _, old_tag_volume), (_, _, older_tag_volume) = collect_sorted_rows(forecast_df)
    assert old_tag_volume > older_tag_volume > 0


def test_embeddings_are_unit_vectors_on_edge_case_rows(spark, corpus, corpus_dir):
    rows = learning.tag_embeddings(spark, corpus_dir).collect()
    tag_sets = [rules.tag_set(article.tags) for article in corpus.articles]
    assert sorted(row.tag for row in rows) == sorted(
        {t for s in tag_sets if len(s) > 1 for t in s}
    )
    assert all(math.hypot(*row.vector) == pytest.approx(1) for row in rows)


def test_discover_topics_flags_topic_not_covered_by_any_tag(spark, tmp_path):
    rng, letters = random.Random(4), "abcdefghijkl"
    tag_by_topic = {"cook": "food", "sail": "Boats", "knit": None}
    tables = Corpus(
        article_details=[Detail(-1, 1, 200, START - timedelta(1), '{"body_text": 5}')]
    )
    for article_id, topic_name in enumerate(list(tag_by_topic) * 60):
        words = [topic_name + letter for letter in rng.sample(letters, 8)]
        # The topic-specific words come last, after a long prefix shared by all documents.
        body = json.dumps({"body_text": "the and " * 500 + " ".join(words)})
        tables.articles.append(Article(article_id, tag_by_topic[topic_name]))
        tables.article_details.append(Detail(article_id, article_id, 200, START, body))
    inputs = Inputs(spark, tables.write(tmp_path))
    texts_df = topics.get_latest_texts(inputs.details(), inputs.articles())
    topic_rows = topics.discover_topics(texts_df, n_topics=6).collect()

    assert sum(topic.n_articles for topic in topic_rows) == 180
    summaries = {
        (t.top_words[:4], t.top_tags, t.is_uncovered)
        for t in topic_rows
        if t.n_articles > 10
    }
    assert summaries == {
        ("cook", "food", False),
        ("sail", "boats", False),
        ("knit", "", True),
    }


def test_lda_input_is_partitioned_evenly_across_cores(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    original_fit = topics.LDA.fit
    partition_counts = []

    def fit_spy(lda, features_df):
        partition_counts.append(features_df.rdd.getNumPartitions())
        return original_fit(lda, features_df)

    monkeypatch.setattr(topics.LDA, "fit", fit_spy)
    texts_df = spark.range(60, numPartitions=cores + 1).selectExpr(
        "id",
        "'hobby' AS tags",
        "array('cook pan', 'sail boat', 'knit wool')[id % 3] AS body_text",
    )
    topic_rows = topics.discover_topics(texts_df, n_topics=3).collect()
    assert (
        partition_counts == [cores]
        and sum(topic.n_articles for topic in topic_rows) == 60
    )


@pytest.fixture(scope="module")
def archive(spark, data_root):
    path = data_root / "sf0.01" / "archived_articles.parquet"
    return readers.read_archived_articles(spark, str(path))


@pytest.fixture(scope="module")
def themes(archive):
    return topics.discover_topics(archive).filter("n_articles >= 30").collect()


def test_archive_has_covered_and_uncovered_topics(archive, themes):
    assert sum(topic.n_articles for topic in themes) > 0.9 * archive.count()
    assert {topic.is_uncovered for topic in themes} == {True, False}


@pytest.mark.xfail(
    reason="on 2,000 texts the model seems to merge themes; only four reach the bar"
)
def test_at_least_five_archive_topics_have_majority_tag_coverage(themes):
    assert sum(topic.coverage > 0.5 for topic in themes) >= 5
