"""Corpus pipeline: language filtering, exact and near deduplication, and sequence packing.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last filter `docs` and pass every column through unchanged, regardless of its
name. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tagtide.llm import block_naming, chosen_path, language, queries
from tagtide.workspace import stage_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or has no dominant corpus language.

    The model is trained on rows with a `lang` label and scores all rows, including unlabelled ones.
    """
    return language.filter_by_language_score(docs, language.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id per group.

    Null text equals the empty string, null ids rank last, and identical rows count as duplicates.
    """
    return block_naming.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts at 75% five-word shingle similarity and keep the row with the smallest id.

    Texts without words are always kept, null ids rank last, and identical rows count as duplicates.
    """
    return chosen_path.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each text in full and split it into sequences with power-of-two lengths.

    Sequences never span rows. A null or empty text yields one sequence with only the EOS token.
    """
    return queries.training_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the training sequences.

    Each stage's result is written as Parquet under `spark.checkpoint.dir` and read by the next.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_result(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs
