"""Test the graph and overlap algorithms on worst-case inputs."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations, pairwise

import pytest

from tagtide.operators import catalog, cooccurrence, graph, hygiene, related
from tagtide.queries import network
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.corpus import Article, Corpus
from tests.model import network as model
from tests.model import rules
from tests.support import create_df


def make_articles_and_corpus(spark, tag_lists):
    """Build the same articles as a DataFrame and as a corpus for the brute-force model."""
    rows = [
        (article_id, ",".join(map(str, tags)))
        for article_id, tags in enumerate(tag_lists)
    ]
    corpus = Corpus(articles=[Article(*row) for row in rows])
    return create_df(spark, "id bigint, tags string", rows), corpus


def weighted_edges(corpus):
    tag_lists = [sorted(rules.tag_set(article.tags)) for article in corpus.articles]
    pair_counts = Counter(pair for tags in tag_lists for pair in combinations(tags, 2))
    return {pair: weight for pair, weight in pair_counts.items() if weight >= 2}


def compute_community_weights(edges, community_by_tag):
    """Return edge weight per community pair and strength per community, each normalized to 1."""
    total = sum(edges.values())
    weights = Counter()
    strengths = Counter()
    for pair, weight in edges.items():
        community_pair = tuple(sorted(map(community_by_tag.get, pair)))
        weights[community_pair] += weight / total
        for community in community_pair:
            strengths[community] += weight / total / 2
    return weights, strengths


def modularity(edges, community_by_tag):
    weights, strengths = compute_community_weights(edges, community_by_tag)
    return sum(
        weights[community, community] - strength**2
        for community, strength in strengths.items()
    )


def greedy_modularity(edges):
    """Greedily merge community pairs until no merge improves modularity, and return that score."""
    community_by_tag = {tag: tag for pair in edges for tag in pair}
    while True:
        weights, strengths = compute_community_weights(edges, community_by_tag)
        gains = [
            (w - 2 * strengths[a] * strengths[b], a, b)
            for (a, b), w in weights.items()
            if a != b
        ]
        gain, target, source = max(gains, default=(0, None, None))
        if gain <= 0:
            return modularity(edges, community_by_tag)
        community_by_tag = {
            tag: target if community == source else community
            for tag, community in community_by_tag.items()
        }


def assert_good_communities(communities_df, corpus):
    rows = collect_sorted_rows(communities_df)
    edges = weighted_edges(corpus)
    assert [row[0] for row in rows] == sorted({tag for pair in edges for tag in pair})
    members = rules.group_by(rows, lambda row: row[1:], lambda row: row[0])
    assert all(key == (min(tags), len(tags)) for key, tags in members.items())
    actual_modularity = modularity(
        edges, {tag: community for tag, community, _ in rows}
    )
    assert actual_modularity >= 0.75 * greedy_modularity(edges) - 1e-12
    return members.values()


def path_of_rising_weights():
    path = [
        pair for step, pair in enumerate(pairwise(range(60))) for _ in range(20 + step)
    ]
    return [*path, "xy", "xy"]


def triangles_around_a_hub():
    triangles = [[f"{name}{vertex}" for vertex in range(3)] for name in "abcd"]
    spokes = [("hub", vertex) for triangle in triangles for vertex in triangle]
    return 2 * triangles + 12 * spokes


def random_hub_graph(seed):
    rng, tag_lists = random.Random(seed), []
    for name in "abcdef":
        members = [f"{name}{number}" for number in range(rng.randint(2, 5))]
        tag_lists += [members] * rng.randint(2, 5)
        for tag in members:
            tag_lists += [(rng.choice(["hub", "hub", "other"]), tag)] * rng.randint(
                2, 20
            )
    return tag_lists


GRAPHS = {
    "a path and an island": path_of_rising_weights(),
    "triangles around a hub": triangles_around_a_hub(),
    "random hubs": random_hub_graph(1),
    "other random hubs": random_hub_graph(2),
}


@pytest.fixture(scope="module")
def divisions(spark, corpus, corpus_dir, data_root):
    """Return a (communities future, corpus) pair for each graph.

    The graphs run concurrently because query planning dominates each iteration.
    """
    dataset_dir = data_root / "sf0.01"
    datasets = {
        "odd rows": (corpus_dir, corpus),
        "a full dataset": (str(dataset_dir), Corpus.read(dataset_dir, "articles")),
    }
    with ThreadPoolExecutor(len(datasets) + len(GRAPHS)) as pool:
        runs = {
            name: (pool.submit(network.tag_communities, spark, folder), tables)
            for name, (folder, tables) in datasets.items()
        }
        for name, tag_lists in GRAPHS.items():
            articles, tables = make_articles_and_corpus(spark, tag_lists)
            edges_df = cooccurrence.build_tag_edges(articles, min_both=2)
            runs[name] = pool.submit(graph.communities, edges_df), tables
    return runs


@pytest.mark.parametrize("name", ["odd rows", "a full dataset", *GRAPHS])
def test_community_modularity_is_close_to_greedy_baseline(divisions, name):
    future, tables = divisions[name]
    assert_good_communities(future.result(), tables)


def test_communities_do_not_merge_disconnected_components(divisions):
    future, tables = divisions["a path and an island"]
    assert ["x", "y"] in assert_good_communities(future.result(), tables)


def test_typos_are_detected_at_any_position_in_long_tags(spark):
    tag = "".join(random.Random(6).choices("abcdefghijklmnopqrstuvwxyzé", k=30_000))
    originals, typos = [tag, tag[:127], tag[200:328], tag[400:656]], {}
    for original in originals:
        for position in (0, 126, 127, 128, 129, len(original) - 1, len(original)):
            head = original[:position]
            tail = original[position:]
            edits = {head + "#" + tail, head + "#" + tail[1:], head + tail[1:]} - {
                original
            }
            typos |= dict.fromkeys(edits, original)
    two_edits = "#" + tag[1:-1] + "#"
    tag_counts = [
        *((text, 2) for text in originals),
        *((text, 1) for text in [*typos, two_edits]),
    ]
    corrections_df = hygiene.suggest_typo_corrections(
        create_df(spark, "tag string, n_articles bigint", tag_counts)
    )
    assert_same_rows(corrections_df.select("tag", "suggestion"), typos.items())


def test_connected_components_of_long_paths(spark):
    articles, corpus = make_articles_and_corpus(
        spark, 2 * [*pairwise(range(300)), *pairwise(range(400, 450)), "z"]
    )
    components_df = graph.find_connected_components(
        catalog.count_articles_per_tag(articles), cooccurrence.build_tag_edges(articles)
    )
    assert_same_rows(components_df, model.tag_components(corpus))


def test_resolve_pointers_reaches_root_of_long_chain(spark):
    pointers_df = create_df(
        spark, "tag string, target string", pairwise(map(str, range(201)))
    )
    expected = [(str(start), "200", 200 - start) for start in range(200)]
    assert_same_rows(graph.resolve_pointers(pointers_df), expected)


def test_pagerank_with_hub_edges_split_across_salt_buckets(spark):
    articles, corpus = make_articles_and_corpus(
        spark, [*(("hub", leaf % 17) for leaf in range(40)), "xy"]
    )
    ranks_df = graph.compute_pagerank(
        cooccurrence.build_tag_edges(articles), links_per_lane=4
    )
    assert_same_rows(ranks_df, model.tag_pagerank(corpus))


def test_cooccurrence_counts_all_pairs_for_article_with_hundreds_of_tags(spark):
    articles, corpus = make_articles_and_corpus(
        spark, [range(200), range(135, 200), range(0, 258, 2), [1], []]
    )
    assert_same_rows(cooccurrence.lift(articles), model.tag_cooccurrence(corpus))


@pytest.mark.parametrize(
    "limits", [(2, 12), (related.MAX_SHORT_LIST_LENGTH, related.MAX_BLOCK_SIZE)]
)
def test_related_articles_with_duplicate_near_duplicate_and_long_tag_lists(
    awkward_spark, limits
):
    rng = random.Random(5)
    tag_lists = [
        rng.sample(range(40), rng.choice([2, 3, 4, 7, 9, 25])) for _ in range(120)
    ]
    tag_lists += [[0, 1, 2]] * 30 + [range(100, 140)] * 2
    tag_lists += [
        [*range(200, 230), rng.randrange(20), f"own{index}"] for index in range(30)
    ]
    rng.shuffle(tag_lists)
    articles, corpus = make_articles_and_corpus(awkward_spark, tag_lists)
    related_df = related.find_related_articles(articles, 3, *limits)
    assert_same_rows(related_df, model.related_articles(corpus))
