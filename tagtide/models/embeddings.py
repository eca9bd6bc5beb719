"""Tag embeddings learned from co-occurrence, and synonym suggestions.

A tag's context vector measures how much more often than chance it co-occurs with each other tag.
The full sparse matrix is factorised by randomised subspace iteration (Halko, Martinsson and Tropp,
2011), in which every step is a join and an aggregation. Synonyms have similar contexts but rarely
co-occur, since an author picks only one of them.

The synonym search is exact and uses the full context vectors. It multiplies the matrix by its
transpose, tile by tile. Each tile emits only the best match per tag, so the pairwise similarities
are never materialised.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    lit,
    log1p,
    pandas_udf,
    pmod,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tagtide.operators import catalog, cooccurrence
from tagtide.operators.joins import lookup, hint_shuffle_join
from tagtide.operators.ordering import ranking_order, top_k
from tagtide.workspace import ship_library, stage, stage_result

# Two tags rarely co-occur if less than this fraction of the first tag's articles have both.
RARELY = 0.05

# Smoothing the context frequencies keeps the rarest context tags from dominating.
_CONTEXT_SMOOTHING = 0.75
# Approximate maximum number of tags, and of non-zero matrix entries, on either side of a tile.
_BLOCK = 1 << 16
_BLOCK_CELLS = 1 << 21
# Number of most frequent context tags multiplied as dense matrices; also the row batch size.
_DENSE = 64
_PLACES = 9


def embed_tags(
    articles: DataFrame, dimensions: int = 32, block: int = _BLOCK
) -> DataFrame:
    """Compute a unit-length embedding for every tag that co-occurs with another.

    Tags with identical contexts get identical embeddings. Among the more popular tags that rarely
    co-occur with a tag, `synonym` is the one with the most similar context. Ties are broken by code
    point, and it is null if no candidate shares a context tag. `similarity` is the cosine
    similarity of the two context vectors. Interpret it alongside its support: the tag's
    `n_articles` and the `n_shared` context tags. Tags are compared in blocks of up to about
    `block`, which distributes the work without affecting the result.
    """

    def build_embeddings() -> DataFrame:
        edges = stage(cooccurrence.build_tag_edges(articles))
        entries = stage(_build_context_vectors(edges))
        tags = stage(
            _with_canonical_tag(catalog.count_articles_per_tag(articles), edges)
        )
        canonical = stage(tags.where("tag = twin").drop("twin"))
        synonyms = stage(
            _find_synonyms(canonical, entries, block).withColumnRenamed("tag", "twin")
        )
        vectors = _factorise(entries, dimensions).join(tags, "tag")
        joined = lookup(vectors, synonyms, ["twin"], "left", census=tags)
        return joined.select(
            "tag", "n_articles", "vector", "synonym", "similarity", "n_shared"
        )

    ship_library(articles.sparkSession)
    return stage_result(articles.sparkSession, build_embeddings)


def _build_context_vectors(edges: DataFrame) -> DataFrame:
    """Add a positive association score, `value`, to each edge, L2-normalised per `tag`."""
    strengths = stage(edges.groupBy("tag").agg(F.sum("weight").alias("strength")))
    total = (
        strengths.agg(F.sum(F.pow("strength", _CONTEXT_SMOOTHING))).first()[0] or 1.0
    )
    joined = lookup(edges, strengths, ["tag"])
    joined = lookup(joined, strengths.toDF("target", "target_strength"), ["target"])
    context_prob = F.pow("target_strength", _CONTEXT_SMOOTHING) / total
    value = log1p("weight") * log1p(col("weight") / col("strength") / context_prob)
    entries = stage(joined.select("tag", "target", "weight", value.alias("value")))
    norms = entries.groupBy("tag").agg(sqrt(F.sum(F.pow("value", 2))).alias("length"))
    with_norms = lookup(entries, stage(norms), ["tag"])
    return with_norms.selectExpr("tag", "target", "weight", "value / length AS value")


def _factorise(entries: DataFrame, dimensions: int) -> DataFrame:
    """Project each context vector onto an orthonormal basis of the matrix's dominant subspace."""

    def weighted_sum(weight: Column, components: list[Column]) -> Column:
        return array([F.sum(weight * component) for component in components]).alias(
            "vector"
        )

    value = col("value")
    vec = [col("vector")[index] for index in range(dimensions)]
    probes = [xxhash64("target", lit(index)) / 2.0**63 for index in range(dimensions)]
    sketch = stage(entries.groupBy("tag").agg(weighted_sum(value, probes)))
    basis = stage(
        lookup(entries, sketch, ["tag"]).groupBy("target").agg(weighted_sum(value, vec))
    )
    columns = basis.select("vector", posexplode("vector")).groupBy("pos")
    gram = np.zeros((dimensions, dimensions))
    for index, row in columns.agg(weighted_sum(col("col"), vec)).collect():
        gram[index] = row
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_nonzero = eigenvalues > 1e-10 * eigenvalues.max()
    to_orthonormal = (
        eigenvectors * is_nonzero / np.sqrt(np.where(is_nonzero, eigenvalues, 1))
    )

    @pandas_udf("array<double>")
    def project_and_normalise(raw: pd.Series) -> pd.Series:
        vectors = np.stack(raw) @ to_orthonormal
        return pd.Series(list(vectors / np.linalg.norm(vectors, axis=1, keepdims=True)))

    projected = (
        lookup(entries, basis, ["target"]).groupBy("tag").agg(weighted_sum(value, vec))
    )
    return projected.withColumn("vector", project_and_normalise("vector"))


def _with_canonical_tag(tag_counts: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each `tag` with edges to `twin`, the first tag with the same `n_articles` and edges.

    Such tags have the same synonym and tie as synonyms of others, so one canonical tag represents
    them all. This avoids comparing the many rare tags that only co-occur with one popular tag.
    """
    hashes = [bit_xor(xxhash64(lit(seed), "target", "weight")) for seed in range(2)]
    hashed = stage(
        edges.groupBy("tag").agg(array(hashes).alias("company")).join(tag_counts, "tag")
    )
    dedup_keys = ["company", "n_articles"]
    canonical = stage(hashed.groupBy(dedup_keys).agg(F.min("tag").alias("twin")))
    return lookup(hashed, canonical, dedup_keys).select("tag", "n_articles", "twin")


def _find_synonyms(tag_counts: DataFrame, entries: DataFrame, block: int) -> DataFrame:
    """Find each tag's best `synonym` within `tag_counts`, omitting tags that have none."""
    often_cooccurs = col("weight") >= RARELY * col("n_articles")
    by_tag = lookup(entries, tag_counts, ["tag"]).groupBy("tag", "n_articles")
    vectors = stage(
        by_tag.agg(
            collect_list(struct("target", "value")).alias("company"),
            collect_list(when(often_cooccurs, col("target"))).alias("together"),
        ).select("tag", "n_articles", "company.target", "company.value", "together")
    )
    n_tags, n_entries = vectors.agg(
        count("*"), zeroifnull(F.sum(size("value")))
    ).first()
    cores = tag_counts.sparkSession.sparkContext.defaultParallelism
    n_blocks = math.ceil(
        max(n_tags / block, n_entries / _BLOCK_CELLS, math.sqrt(2 * cores))
    )
    block_id = pmod(xxhash64("tag"), lit(n_blocks)).cast("int")
    all_blocks = explode(sequence(lit(0), lit(n_blocks - 1)))
    left = vectors.select("*", block_id.alias("row"), all_blocks.alias("column"))
    right = vectors.drop("together").select(
        "*", all_blocks.alias("row"), block_id.alias("column")
    )
    tiles = left.groupBy("row", "column").cogroup(right.groupBy("row", "column"))
    matches = tiles.applyInArrow(
        _find_best_synonyms_in_tile, "tag string, synonym string, similarity double"
    )
    best_matches = top_k(matches, 1, ranking_order("similarity", "synonym"), ["tag"])
    return _score_pairs(stage(best_matches.select("tag", "synonym")), entries)


def _find_best_synonyms_in_tile(own: pa.Table, theirs: pa.Table) -> pa.Table:
    """Match each query tag in `own` to the most similar candidate in `theirs`.

    A candidate must be more popular than the query tag and rarely co-occur with it.
    """
    schema = pa.schema(
        {"tag": pa.string(), "synonym": pa.string(), "similarity": pa.float64()}
    )
    if not (len(own) and len(theirs)):
        return schema.empty_table()
    own, theirs = (
        side.sort_by([("n_articles", "descending")]) for side in (own, theirs)
    )
    candidates = theirs["tag"].to_pylist()
    candidate_index = {name: index for index, name in enumerate(candidates)}
    lexical_ranks = pc.rank(theirs["tag"]).to_numpy()
    tags = own["tag"].to_pylist()
    cooccurring = own["together"].to_pylist()
    matches = []
    for row, cosines in enumerate(_cosine_similarities(own, theirs)):
        excluded = (
            candidate_index.get(name, len(candidates)) for name in cooccurring[row]
        )
        cosines[[index for index in excluded if index < len(cosines)]] = 0
        if max_cosine := cosines.max(initial=0):
            near_max = np.flatnonzero(cosines > max(max_cosine - 2 * 10.0**-_PLACES, 0))
            similarity = max_cosine.round(_PLACES)
            tied = near_max[cosines[near_max].round(_PLACES) == similarity]
            synonym = candidates[tied[lexical_ranks[tied].argmin()]]
            matches.append(
                {"tag": tags[row], "synonym": synonym, "similarity": similarity}
            )
    return pa.Table.from_pylist(matches, schema)


def _cosine_similarities(own: pa.Table, theirs: pa.Table) -> Iterator[np.ndarray]:
    """Yield the cosine similarities of each tag in `own` to the more popular tags in `theirs`.

    Both tables must be sorted by descending popularity. The most frequent context tags contribute
    to nearly all pairs, so a dense product is fastest for them. The rest are accumulated sparsely,
    only for the tags that have them.
    """
    frequencies = pc.value_counts(pc.list_flatten(theirs["target"]))
    contexts = frequencies.field("values").take(
        np.argsort(-frequencies.field("counts").to_numpy())
    )
    query_dense, query_rows, query_columns, query_values = _as_matrix(own, contexts)
    dense, rows, columns, values = _as_matrix(theirs, contexts)
    by_column = np.argsort(columns, kind="stable")
    rows, values = rows[by_column], values[by_column]
    keys = columns[by_column] * len(dense) + rows
    limits = np.searchsorted(
        -theirs["n_articles"].to_numpy(), -own["n_articles"].to_numpy()
    )
    starts = np.searchsorted(keys, query_columns * len(dense))
    stops = np.searchsorted(keys, query_columns * len(dense) + limits[query_rows])
    row_offsets = np.searchsorted(query_rows, np.arange(len(own) + 1))
    for offset in range(0, len(own), _DENSE):
        batch = slice(offset, offset + _DENSE)
        for row, cosines in enumerate(
            query_dense[batch] @ dense[: limits[batch].max()].T, offset
        ):
            for entry in range(row_offsets[row], row_offsets[row + 1]):
                postings = slice(starts[entry], stops[entry])
                cosines[rows[postings]] += query_values[entry] * values[postings]
            yield cosines[: limits[row]]


def _as_matrix(vectors: pa.Table, contexts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return a dense matrix for the first `_DENSE` contexts and COO arrays for the rest."""
    rows = pc.list_parent_indices(vectors["target"]).to_numpy()
    columns = pc.index_in(pc.list_flatten(vectors["target"]), contexts)
    columns = columns.fill_null(-1).to_numpy().astype(np.int64)
    values = pc.list_flatten(vectors["value"]).to_numpy()
    is_rare = columns >= _DENSE
    is_common = (columns >= 0) & ~is_rare
    dense = np.zeros((len(vectors), _DENSE))
    dense[rows[is_common], columns[is_common]] = values[is_common]
    return dense, rows[is_rare], columns[is_rare], values[is_rare]


def _score_pairs(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    synonym_entries = entries.selectExpr(
        "tag AS synonym", "target", "value AS their_value"
    )
    return (
        pairs.join(hint_shuffle_join(entries), "tag")
        .join(hint_shuffle_join(synonym_entries), ["synonym", "target"])
        .groupBy("tag", "synonym")
        .agg(
            F.round(F.sum(col("value") * col("their_value")), _PLACES).alias(
                "similarity"
            ),
            count("*").alias("n_shared"),
        )
    )
