"""Tests for language identification: held-out accuracy, mixture proportions and edge cases."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tagtide.llm import language, queries
from tests.llm.support import documents, table

SCHEMA = "doc_id bigint, text string, lang string"
# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi na tu re".split(),
    "bb": "sch ün ach ber tz ei".split(),
    "cc": "до ве жи ру ля ны".split(),
}


def generate_text(lang: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(lang, 200, n), lang)
        for n in range(1, 6)
        for lang in SYLLABLES
    ]
    invalid_rows = [
        (None, None, "dd"),
        (7, "123 ...", "ee"),
        (8, generate_text("aa", 50), None),
    ]
    return language.train(table(spark, rows + invalid_rows, SCHEMA))


def judged(spark, model, texts: list[str | None]) -> list:
    return sorted(
        language.identify_languages(documents(spark, enumerate(texts)), model).collect()
    )


def test_training_ignores_rows_without_label_or_letters(model):
    assert model.languages == ("aa", "bb", "cc")


def test_recovers_known_mixture_proportions(spark, model):
    bilingual = f"{generate_text('aa', 70)} {generate_text('cc', 30)}"
    trilingual = (
        f"{generate_text('aa', 20)} {generate_text('bb', 50)} {generate_text('cc', 30)}"
    )
    bilingual_row, trilingual_row = judged(spark, model, [bilingual, trilingual])
    assert bilingual_row.mixture == pytest.approx({"aa": 0.7, "cc": 0.3}, abs=0.01)
    assert trilingual_row.mixture == pytest.approx(
        {"aa": 0.2, "bb": 0.5, "cc": 0.3}, abs=0.01
    )
    assert (bilingual_row.lang_pred, trilingual_row.lang_pred) == ("aa", "bb")
    assert bilingual_row.score == pytest.approx(0.7, abs=0.01)


def test_single_loanword_does_not_add_language(spark, model):
    (row,) = judged(
        spark, model, [f"{generate_text('aa', 40)} {generate_text('bb', 1)}"]
    )
    assert row.mixture == {"aa": 1.0}


def test_long_text_is_not_truncated(spark, model):
    (row,) = judged(
        spark,
        model,
        [f"{generate_text('aa', 1000)} " * 300 + f"{generate_text('bb', 1000)} " * 500],
    )
    assert row.mixture == pytest.approx({"aa": 0.375, "bb": 0.625}, abs=0.01)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = judged(spark, model, [None, "", " \n", "12 + 34 = ?", "\u0301 ½ 😀"])
    assert [tuple(row)[1:] for row in rows] == [("und", 0.0, {})] * 5


def test_ties_resolve_to_first_language_for_all_duplicate_rows(spark):
    tied_model = language.train(
        table(spark, [(1, "same words", "y"), (1, "same words", "x")], SCHEMA)
    )
    rows = language.identify_languages(
        documents(spark, [(None, "same")] * 2), tied_model
    ).collect()
    assert [tuple(row)[:3] for row in rows] == [(None, "x", 0.5)] * 2


def test_filter_keeps_high_scoring_rows_unchanged(spark, model):
    even_mix = " ".join(generate_text(lang, 30) for lang in SYLLABLES)
    docs_df = documents(
        spark, [(1, generate_text("bb", 9)), (2, "404"), (3, None), (4, even_mix)]
    )
    assert (
        language.filter_by_language_score(docs_df, model).collect()
        == docs_df.filter("doc_id = 1").collect()
    )


def test_empty_input_and_empty_training_set(spark, model):
    empty_model = language.train(table(spark, [], SCHEMA))
    assert judged(spark, model, []) == []
    assert judged(spark, empty_model, ["words"])[0].lang_pred == "und"
    assert (
        language.filter_by_language_score(
            documents(spark, [(1, "a"), (2, "7")]), empty_model
        ).count()
        == 1
    )


def test_expectation_maximisation_matches_grid_search():
    rng = np.random.default_rng(1)
    is_first = rng.random(500) < 0.3
    likelihoods = np.where([is_first, ~is_first], 1, rng.random((2, 500)) / 20)
    grid = np.linspace(0, 1, 1001)
    log_likelihoods = np.log(np.column_stack([grid, 1 - grid]) @ likelihoods).sum(
        axis=1
    )
    mixtures, _ = language.infer_mixtures(
        likelihoods.astype(np.float32), np.array([500])
    )
    assert mixtures[0, 0] == pytest.approx(grid[log_likelihoods.argmax()], abs=0.002)


def test_held_out_accuracy(spark, small_data):
    docs = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    labels = {
        doc["doc_id"]: doc["lang"] for doc in docs if any(map(str.isalpha, doc["text"]))
    }
    rows = queries.document_languages(spark, small_data).collect()
    assert len(rows) == len(docs) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [
        row.lang_pred == labels.get(row.doc_id, "und") for row in rows if row.held_out
    ]
    assert np.mean(is_correct) >= 0.97
