"""All-pairs reference implementations of the reports that compare tags or articles."""

from collections import Counter
from itertools import combinations, permutations

import numpy as np

from tests.corpus import Corpus
from tests.model import rules


def _tag_sets_by_article(corpus: Corpus) -> dict[int, set[str]]:
    return {a.id: tags for a in corpus.articles if (tags := rules.tag_set(a.tags))}


def _article_counts_by_tag(corpus: Corpus) -> Counter:
    return Counter(
        tag for tags in _tag_sets_by_article(corpus).values() for tag in tags
    )


def _cooccurrence_counts(corpus: Corpus) -> Counter:
    return Counter(
        pair
        for tags in _tag_sets_by_article(corpus).values()
        for pair in permutations(tags, 2)
    )


def _one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    deletions = (longer[:index] + longer[index + 1 :] for index in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def tag_cooccurrence(corpus):
    tag_counts = _article_counts_by_tag(corpus)
    n_articles = len(_tag_sets_by_article(corpus))
    for (a, b), pair_count in _cooccurrence_counts(corpus).items():
        if a < b:
            yield a, b, pair_count, tag_counts[a], tag_counts[
                b
            ], pair_count * n_articles / (tag_counts[a] * tag_counts[b])


def related_tags(corpus):
    tag_counts = _article_counts_by_tag(corpus)
    pair_counts = _cooccurrence_counts(corpus)
    for tag, neighbors in rules.group_by(
        pair_counts, lambda pair: pair[0], lambda pair: pair[1]
    ).items():
        overlaps = {
            neighbor: pair_counts[tag, neighbor]
            for neighbor in neighbors
            if pair_counts[tag, neighbor] >= 2
        }
        scores = {
            neighbor: n / (tag_counts[tag] + tag_counts[neighbor] - n)
            for neighbor, n in overlaps.items()
        }
        for rank, neighbor, score in rules.rank_by_count(scores)[:5]:
            yield tag, rank, neighbor, overlaps[neighbor], score


def related_articles(corpus):
    tag_sets = _tag_sets_by_article(corpus)
    for article_id, tags in tag_sets.items():
        overlaps = [
            (len(tags & tag_sets[other_id]), other_id)
            for other_id in tag_sets
            if other_id != article_id
        ]
        top_matches = sorted(
            (overlap for overlap in overlaps if overlap[0] >= 2), reverse=True
        )[:3]
        yield from (
            (article_id, rank, other_id, n)
            for rank, (n, other_id) in enumerate(top_matches, 1)
        )


def frequent_tag_sets(corpus):
    tag_sets = [sorted(tags) for tags in _tag_sets_by_article(corpus).values()]
    counts = Counter(
        s for tags in tag_sets for size in (2, 3, 4) for s in combinations(tags, size)
    )
    for itemset, count in counts.items():
        if count >= 3 and count * 1000 >= len(tag_sets):
            yield ",".join(itemset), len(itemset), count, count / len(tag_sets)


def tag_typo_candidates(corpus):
    ranking = [
        (tag, count)
        for _, tag, count in rules.rank_by_count(_article_counts_by_tag(corpus))
        if len(tag) >= 4
    ]
    for tag, count in ranking:
        candidates = (
            entry
            for entry in ranking
            if entry[1] > count and _one_edit_apart(tag, entry[0])
        )
        if suggestion := next(candidates, None):
            yield tag, count, *suggestion


def canonical_tag_counts(corpus):
    corrections = {row[0]: row[2] for row in tag_typo_candidates(corpus)}
    resolved = {}
    for tag in _article_counts_by_tag(corpus):
        canonical, depth = tag, 0
        while canonical in corrections:
            canonical, depth = corrections[canonical], depth + 1
        resolved[tag] = (canonical, depth)
    article_counts = Counter(
        canonical
        for tags in _tag_sets_by_article(corpus).values()
        for canonical in {resolved[t][0] for t in tags}
    )
    depths_by_canonical = rules.group_by(
        resolved.values(), lambda entry: entry[0], lambda entry: entry[1]
    )
    return [
        (canonical, len(depths), max(depths), article_counts[canonical])
        for canonical, depths in depths_by_canonical.items()
    ]


def tag_pagerank(corpus):
    edges = _cooccurrence_counts(corpus)
    index = {tag: i for i, tag in enumerate({pair[0] for pair in edges})}
    weights = np.zeros((len(index), len(index)))
    for (a, b), weight in edges.items():
        weights[index[a], index[b]] = weight
    weighted_degrees = weights.sum(axis=0)
    coefficients = np.eye(len(index)) - 0.85 * weights / weighted_degrees
    scores = np.linalg.solve(coefficients, np.full(len(index), 0.15) / len(index))
    return zip(
        index, np.count_nonzero(weights, axis=1), weighted_degrees.astype(int), scores
    )


def tag_components(corpus):
    tag_counts = _article_counts_by_tag(corpus)
    components = {tag: {tag} for tag in tag_counts}
    for (a, b), pair_count in _cooccurrence_counts(corpus).items():
        if (
            pair_count >= 2
            and pair_count * 100 >= tag_counts[a] + tag_counts[b] - pair_count
            and b not in components[a]
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (tag, min(component), len(component)) for tag, component in components.items()
    ]
