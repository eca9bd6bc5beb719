"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008), using only built-in functions.

Stop words are frequent in prose but rare in menus or adverts. A spot signature combines a stop
word (the anchor) with the chain of content words after it, so the signature set captures a page's
prose and ignores short boilerplate. Long spans without stop words, such as lists or text in other
languages, get one signature per word. Sets are compared by Jaccard similarity, which is bounded by
their lengths, so only sets in the same or adjacent length partitions are intersected.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
    when,
    xxhash64,
)

from tagtide.llm.columns import let, or_empty
from tagtide.operators.joins import lookup
from tagtide.workspace import stage, stage_result

# Articles, conjunctions, prepositions and auxiliaries of English, German, French and Spanish.
COMMON_WORDS = tuple("""
    a an and are as at be by for from has have in is it of on or that the this to was were with
    auf das dem den der des die ein eine für im ist mit nicht sich sind und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las los no para por se su una y
    """.split())
_WORD = r"[\p{L}\p{M}\p{N}]+"
# Spans of this many content words with at most one anchor are too sparse for anchored signatures.
_BARE_STRETCH = 12
# Posting lists are joined in blocks of about this many sets, one task per block.
_POSTINGS_PER_BLOCK = 1000
# Floating-point tolerance for comparing a product such as 0.7 * 10 with an integer.
_SLACK = 1e-9


class Matches(NamedTuple):
    """Documents grouped by identical fingerprint, and the pairs of similar groups."""

    members: DataFrame
    links: DataFrame


def signatures(
    text: Column | str,
    anchors: Sequence[str] = COMMON_WORDS,
    chain_length: int = 2,
    distance: int = 1,
) -> Column:
    """Compute the sorted set of 64-bit spot signatures for the full text, in linear time.

    A chain takes every `distance`-th content word after its anchor, ignoring case and punctuation.
    The start and end of the text also count as anchors, as does every word in a text without stop
    words or in a span of 12 or more content words with at most one stop word. A text without words
    is hashed into a single signature; a null or empty text has no signatures.
    """
    offsets = [i * distance - 1 for i in range(1, chain_length + 1)]

    def hash_chain(anchor: Column, content: Column, start: Column) -> Column:
        return xxhash64(anchor, *[get(content, start + offset) for offset in offsets])

    def find_sparse_positions(content: Column, starts: Column) -> Column:
        """Return `content` indices in anchor-sparse spans, given the index after each anchor."""

        def get_sparse_span(n: Column) -> Column:
            start = coalesce(get(starts, n - 1), lit(0))
            end = coalesce(get(starts, n + 1), size(content))
            return when(end - start >= _BARE_STRETCH, sequence(start, end - 1))

        spans = array_compact(transform(starts, lambda _, n: get_sparse_span(n)))
        all_positions = sequence(lit(0), size(content) - 1)
        return when(size(starts) > 0, flatten(spans)).otherwise(all_positions)

    def build_signatures(words: Column, content: Column, starts: Column) -> Column:
        anchored = transform(
            starts, lambda i, n: hash_chain(get(words, i + n), content, i)
        )
        boundaries = array(
            hash_chain(lit("^"), content, lit(0)),
            hash_chain(lit("$"), content, size(content) - chain_length * distance),
        )
        per_word = transform(
            find_sparse_positions(content, starts),
            lambda i: hash_chain(get(content, i), content, i + 1),
        )
        return (
            when(size(words) > 0, concat(anchored, boundaries, per_word))
            .when(or_empty(text) != "", array(xxhash64(text)))
            .otherwise(array().cast("array<bigint>"))
        )

    def extract_signatures(words: Column) -> Column:
        content = F.filter(words, lambda word: ~word.isin(*anchors))
        anchor_positions = transform(
            words, lambda word, pos: when(word.isin(*anchors), pos)
        )
        # The n-th anchor, at position `pos`, has `pos - n` content words before it.
        starts = transform(array_compact(anchor_positions), lambda pos, n: pos - n)
        return let(
            content, lambda c: let(starts, lambda s: build_signatures(words, c, s))
        )

    all_words = regexp_extract_all(lower(or_empty(text)), lit(_WORD), 0)
    return sort_array(array_distinct(let(all_words, extract_signatures)))


def fingerprint(signature_set: Column | str) -> Column:
    """Return the SHA-256 hash of a signature set; identical texts get identical fingerprints."""
    return sha2(to_json(signature_set), 256)


def length_partition(length: Column, threshold: float) -> Column:
    """Bucket lengths on a log scale so sets meeting `threshold` are at most one partition apart."""
    return floor(log(greatest(length, lit(1))) / (math.log(1 / threshold) + _SLACK))


def likeness(left: Column, right: Column, threshold: float) -> Column:
    """Compute the Jaccard similarity of two signature sets, with length-based pruning.

    The result is 0 if the lengths alone rule out reaching `threshold`, and exact otherwise. Two
    empty sets are equal and have similarity 1.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    sizes = size(left), size(right)
    gap = F.abs(
        length_partition(sizes[0], threshold) - length_partition(sizes[1], threshold)
    )
    can_match = (gap <= 1) & (least(*sizes) >= threshold * greatest(*sizes) - _SLACK)
    jaccard = let(
        size(array_intersect(left, right)), lambda n: n / (sizes[0] + sizes[1] - n)
    )
    return when(greatest(*sizes) == 0, 1.0).when(can_match, jaccard).otherwise(0.0)


def match_documents(docs: DataFrame, threshold: float = 0.75) -> Matches:
    """Find all documents whose signature sets have a Jaccard similarity of at least `threshold`.

    `members` has `doc_id` and `fingerprint` for each row of `docs`, so duplicate texts and rows
    share a group and are never expanded into pairs; null and empty texts form one group. `links`
    has `fingerprint`, `other_fingerprint` and `likeness` for every pair of groups at or above the
    threshold. Empty input gives empty output; all other columns are ignored.
    """
    hashed_docs = docs.select("doc_id", signatures("text").alias("signatures"))
    hashed_docs = stage(
        hashed_docs.withColumn("fingerprint", fingerprint("signatures"))
    )

    def find_similar_pairs() -> DataFrame:
        groups = hashed_docs.select("fingerprint", "signatures").dropDuplicates(
            ["fingerprint"]
        )
        groups = stage(groups.select(monotonically_increasing_id().alias("id"), "*"))
        others = groups.toDF("other_id", "other_fingerprint", "other_signatures")
        pairs = (
            _generate_candidate_pairs(groups, threshold)
            .join(groups, "id")
            .join(others, "other_id")
        )
        similarity = likeness(col("signatures"), col("other_signatures"), threshold)
        return pairs.select(
            least("fingerprint", "other_fingerprint").alias("fingerprint"),
            greatest("fingerprint", "other_fingerprint").alias("other_fingerprint"),
            similarity.alias("likeness"),
        ).filter(col("likeness") >= threshold)

    return Matches(
        hashed_docs.select("doc_id", "fingerprint"),
        stage_result(docs.sparkSession, find_similar_pairs),
    )


def _generate_candidate_pairs(groups: DataFrame, threshold: float) -> DataFrame:
    """Pair sets in the same or adjacent partitions that share one of their rarest signatures.

    Uses prefix filtering: a set missing more than `1 - threshold` of another's signatures cannot
    match it, so only that many, plus one, are indexed. This excludes boilerplate signatures.
    """
    postings = groups.select(
        "id",
        size("signatures").alias("length"),
        explode("signatures").alias("signature"),
    )
    shared = (
        postings.groupBy("signature").agg(count("*").alias("sets")).filter("sets > 1")
    )
    frequency_window = Window.partitionBy("id").orderBy(desc("sets"), "signature")
    index = stage(
        lookup(postings, stage(shared), ["signature"])
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") >= threshold * col("length") - _SLACK)
        .select(
            *("signature", "id", "length"),
            length_partition(col("length"), threshold).alias("partition"),
            ceil(col("sets") / _POSTINGS_PER_BLOCK).alias("blocks"),
        )
    )
    longer = index.selectExpr(
        "signature",
        "partition",
        "pmod(xxhash64(id), blocks) AS block",
        "id AS other_id",
        "length AS other_length",
    )
    probe_partitions = array("partition", col("partition") + 1)
    shorter = index.withColumn("partition", explode(probe_partitions))
    shorter = shorter.withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
    is_ordered = array("length", "id") < array("other_length", "other_id")
    can_match = col("length") >= threshold * col("other_length") - _SLACK
    pairs = shorter.join(longer, ["signature", "partition", "block"]).filter(
        is_ordered & can_match
    )
    return pairs.select("id", "other_id").distinct()
