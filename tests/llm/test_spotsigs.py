"""Tests for SpotSigs signatures and matching against a pure-Python reference implementation."""

import random
from itertools import combinations

import pytest
import regex
from pyspark.sql.functions import col

from tagtide.llm import spotsigs
from tests.llm.support import documents, replace_random_words, generate_words


def reference_spot_signatures(text: str | None) -> set[tuple]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    content_words = [word for word in words if word not in spotsigs.COMMON_WORDS]
    if not words:
        return {(text,)} if text else set()
    positions = [i for i, word in enumerate(words) if word not in spotsigs.COMMON_WORDS]
    run_starts = [
        n
        for n in range(len(content_words) - 11)
        if positions[n + 11] - positions[n] <= 12
    ]
    shingle_starts = (
        range(len(words))
        if content_words == words
        else {n + k for n in run_starts for k in range(12)}
    )
    chains = {
        (
            word,
            *[token for token in words[i:] if token not in spotsigs.COMMON_WORDS][:2],
        )
        for i, word in enumerate(words)
        if word in spotsigs.COMMON_WORDS
    }
    chains |= {tuple(content_words[i : i + 3]) for i in shingle_starts}
    return chains | {("^", *content_words[:2]), ("$", *content_words[-2:])}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0


def generate_words_with_stopwords(rng: random.Random, n: int) -> list[str]:
    words = generate_words(rng, n)
    return [
        rng.choice(["the", "of", "und"]) if rng.random() < 0.3 else w for w in words
    ]


def collect_signature_sets(spark, texts, **options) -> list[set]:
    signatures_df = documents(spark, enumerate(texts)).select(
        "doc_id", spotsigs.signatures("text", **options)
    )
    return [set(signatures) for _, signatures in sorted(signatures_df.collect())]


def test_signatures_match_reference_on_edge_cases(spark):
    texts = [
        *(None, "", "?!", "...", "the", "the of the", "solo", "no anchors", "無 空 格"),
        *(
            "The cat and the old dog sat.",
            "the CAT, and the old dog sat",
            "Über die Straße für",
        ),
    ]
    sets = collect_signature_sets(spark, texts)
    assert list(map(len, sets)) == [
        len(reference_spot_signatures(text)) for text in texts
    ]
    for i, j in combinations(range(len(texts)), 2):
        assert jaccard(sets[i], sets[j]) == jaccard(
            reference_spot_signatures(texts[i]), reference_spot_signatures(texts[j])
        )


def test_signatures_are_robust_to_boilerplate_without_stopwords(spark):
    article = " ".join(generate_words_with_stopwords(random.Random(1), 300))
    original, with_boilerplate = collect_signature_sets(
        spark, [article, f"Home News Sport {article} Imprint Contact"]
    )
    assert jaccard(original, with_boilerplate) > 0.9


@pytest.mark.parametrize("length", [5, 11, 12, 200])
def test_list_signatures_overlap_after_stopword_insertion(spark, length):
    words = [f"item{i}" for i in range(length)]
    variants = [[*words[:i], "the", *words[i:]] for i in (0, 1, length // 2, length)]
    original, *variant_sets = collect_signature_sets(
        spark, map(" ".join, [words, *variants])
    )
    assert all(original & variant for variant in variant_sets)
    if length >= 12:
        assert all(
            original < variant and len(variant - original) == 1
            for variant in variant_sets
        )


def test_signatures_cover_long_list_embedded_in_prose(spark):
    article = " ".join(generate_words_with_stopwords(random.Random(1), 100))
    lists = [
        " ".join(f"{prefix}{i}" for i in range(100)) for prefix in ("item", "part")
    ]
    texts = [lists[0], *(f"{article} {items} {article}" for items in lists)]
    list_only, with_list, with_other_list = collect_signature_sets(spark, texts)
    assert (
        len(list_only & with_list) == 98 and jaccard(with_list, with_other_list) < 0.5
    )


def test_signatures_respect_distance_and_chain_length(spark):
    texts = [
        "v w x the a1 a2 a3 a4 p q",
        "v w x the b1 a2 b3 a4 p q",
        "v w x the a1 b2 a3 a4 p q",
    ]
    original, same_chain, different_chain = collect_signature_sets(
        spark, texts, distance=2, chain_length=1
    )
    assert original == same_chain != different_chain


def test_long_text_signatures_are_not_truncated(spark):
    text = " ".join(f"the w{n} v{n}" for n in range(200_000))
    assert len(collect_signature_sets(spark, [text])[0]) == 200_002


def test_long_list_signatures_are_not_truncated(spark):
    text = "the " + " ".join(f"w{n}" for n in range(200_000))
    assert len(collect_signature_sets(spark, [text])[0]) == 200_003


def test_similarity_is_exact_unless_pruned_by_length_filter(spark):
    sizes = [(0, 0), (0, 3), (8, 4), (9, 4), (4, 3)]
    pairs = [(list(range(n_left)), list(range(n_right))) for n_left, n_right in sizes]
    pairs_df = spark.createDataFrame(pairs, "one array<bigint>, other array<bigint>")
    scores = pairs_df.select(spotsigs.likeness(col("one"), col("other"), 0.5)).collect()
    assert [value for (value,) in scores] == [1.0, 0.0, 0.5, 0.0, 0.75]


@pytest.mark.parametrize("threshold", [0.5, 0.75])
def test_matching_finds_all_similar_signature_class_pairs(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(spotsigs, "_POSTINGS_PER_BLOCK", 3)
    rng = random.Random(2)
    originals = [
        generate_words_with_stopwords(rng, rng.randint(10, 120)) for _ in range(25)
    ]
    variants = [
        replace_random_words(rng, words, n)
        for words in originals
        for n in (0, 0, 1, 3, 9)
    ]
    variants += [words[: len(words) * 4 // 5] for words in originals]
    texts = [None, "", *map(" ".join, variants)]
    rows = [*enumerate(texts), (None, texts[5]), (5, texts[5])]
    members_df, edges_df = spotsigs.match_documents(documents(spark, rows), threshold)
    assert members_df.count() == len(rows)
    class_by_doc = dict(members_df.collect())
    assert class_by_doc[0] == class_by_doc[1] and class_by_doc[None] == class_by_doc[5]
    classes = sorted(
        {
            class_by_doc[n]: reference_spot_signatures(text)
            for n, text in enumerate(texts)
        }.items()
    )
    all_pairs = [
        (a, b, jaccard(left, right))
        for (a, left), (b, right) in combinations(classes, 2)
    ]
    assert sorted(map(tuple, edges_df.collect())) == [
        p for p in all_pairs if p[2] >= threshold
    ]


def test_matching_handles_empty_input(spark):
    assert [df.count() for df in spotsigs.match_documents(documents(spark, []))] == [
        0,
        0,
    ]
