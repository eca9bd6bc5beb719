"""DataFrame builders and helpers for the corpus operator tests. All test text is synthetic."""

import random
import re
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally, added to their inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "record",
        "record_key",
        "kept",
        "name",
        "size",
        "ids",
        "score",
        "part",
        "vertex",
    ),
    *("host", "path", "template", "payload", "signatures", "length", "start", "a.b"),
)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with extra columns that collide with the operators' internal names."""
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return spark.createDataFrame(list(rows), schema).select("*", *extra_columns)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "page_id bigint, url string, html string")


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return rows as tuples in a deterministic order, keeping nulls and duplicates."""
    return sorted((tuple(row) for row in rows), key=repr)


def generate_words(rng: random.Random, n: int) -> list[str]:
    return [
        "".join(rng.choices("bcdfgklmprvwz", k=rng.randint(4, 8))) for _ in range(n)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    """Return a copy of `words` with `n_edits` randomly chosen words replaced."""
    edited = list(words)
    for i in rng.sample(range(len(words)), n_edits):
        edited[i] = generate_words(rng, 1)[0]
    return edited


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_near_duplicates(
    rows: list[tuple], threshold_pct: int = 75
) -> list[tuple]:
    """Return `(doc_id, n_shingles, component_id, kept)` rows using all-pairs Jaccard similarity."""
    shingles = [shingle_set(text) for _, text in rows]
    labels = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_pct * len(
            shingles[left] | shingles[right]
        ):
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    representatives = {}
    for i in sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0])):
        representatives.setdefault(labels[i], i)
    return [
        (
            doc_id,
            len(shingles[i]),
            rows[representatives[labels[i]]][0],
            representatives[labels[i]] == i,
        )
        for i, (doc_id, _) in enumerate(rows)
    ]
