"""Tests for the corpus pipeline, stage by stage and end to end."""

import random

import pytest

import corpus_pipeline
from tagtide.workspace import stage
from tests.llm.support import sort_rows, replace_random_words, generate_words, table

SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    words_a, words_b, words_c, words_d, words_e = (
        generate_words(rng, 100) for _ in range(5)
    )
    return [
        *[(1, None, "en"), (2, "", None), (3, "12 34", "en")],
        *[(4, " ".join(words_a), "en"), (5, " ".join(words_a).upper(), None)],
        *[
            (6, " ".join(words_b), "en"),
            (7, " ".join(replace_random_words(rng, words_b, 1)), "en"),
        ],
        *[(8, " ".join(words_c), "en")] * 2,
        *[(8, " ".join(words_d), "en"), (None, " ".join(words_e * 30), "en")],
    ]


def test_each_stage_processes_previous_stage_output(spark, rows):
    docs = source_df = table(spark, rows, SCHEMA)
    expected_ids_by_stage = [
        [4, 5, 6, 7, 8, 8, 8, None],
        [5, 6, 7, 8, 8, None],
        [5, 6, 8, 8, None],
    ]
    for (_, transform), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        docs = stage(transform(spark, docs, ""))
        output_rows = docs.collect()
        assert docs.dtypes == source_df.dtypes and set(output_rows) <= set(
            source_df.collect()
        )
        assert [row[0] for row in sort_rows(output_rows)] == expected_ids
    first_chunks = corpus_pipeline.pack_sequences(spark, docs, "").filter("start = 0")
    assert [
        row[0] for row in sort_rows(first_chunks.collect())
    ] == expected_ids_by_stage[-1]


def test_pipeline_handles_empty_input(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
