"""Recommend niche tags to authors using item-to-item collaborative filtering.

Two tags have high affinity if the same authors use them. Each author is recommended the unused
candidates with the highest affinity to the tags they already use, however rare those are. The model
is a sparse matrix of all tags by top tags, so it grows with the vocabulary while its row length
stays bounded. Authors are scored in blocks, and each block emits only their top candidates.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    collect_list,
    count,
    element_at,
    explode,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from tagtide.operators.joins import lookup, hint_shuffle_join
from tagtide.operators.ordering import ranking_order
from tagtide.sources.tables import empty_frame
from tagtide.workspace import ship_library, stage

_SCHEMA = "user_id bigint, rank bigint, tag string, score double"
# A small popularity term breaks ties and is the fallback for authors whose tags nobody else uses.
_POPULARITY_WEIGHT = 0.01
# Pseudocount added to a tag's total co-occurrence, to shrink affinities with low support.
_SHRINKAGE = 0.5
# Approximate maximum number of authors, and of author-tag pairs, scored per block.
_BLOCK_AUTHORS = 1 << 15
_BLOCK_USES = 1 << 18


def recommend_tags(
    training: DataFrame, k: int = 5, first_rank: int = 11, last_rank: int = 200
) -> DataFrame:
    """Recommend each author's top `k` unused tags from `user_id, tags` rows.

    Candidates are the tags ranked `first_rank` to `last_rank` by popularity.
    """
    usage = training.select("user_id", explode("tags").alias("tag"))
    usage = stage(usage.groupBy("user_id", "tag").count())
    tag_counts = usage.groupBy("tag").agg(F.sum("count").alias("size"))
    top_tags = dict(
        tag_counts.orderBy(*ranking_order("size")).limit(last_rank).collect()
    )
    if len(top_tags) < first_rank:
        return empty_frame(training.sparkSession, _SCHEMA)
    # A tag's `place` is its rank among the top tags, or 0 if it is not one of them.
    names = lit(list(top_tags))
    usage = usage.dropna(subset="user_id").withColumn(
        "place", array_position(names, col("tag"))
    )
    popularity = (
        _POPULARITY_WEIGHT * np.array(list(top_tags.values())) / sum(top_tags.values())
    )

    def score_block(block: pa.Table, model: pa.Table) -> pa.Table:
        return _top_k_unused_tags(block, model, popularity, k, first_rank)

    # Send each tag's model row to a block only once, however many of its authors use that tag.
    bucketed = usage.withColumn(
        "block", pmod(xxhash64("user_id"), lit(_block_count(usage)))
    )
    affinities = (
        bucketed.select("block", "tag")
        .distinct()
        .join(hint_shuffle_join(stage(_compute_tag_affinity(usage))), "tag")
    )
    model = affinities.select("block", "tag", "close_to.place", "close_to.share")
    ship_library(training.sparkSession)
    blocks = bucketed.groupBy("block").cogroup(
        model.toDF(*model.columns).groupBy("block")
    )
    id_ddl = usage.select("user_id").schema.toNullable().toDDL()
    ranked = blocks.applyInArrow(
        score_block, f"{id_ddl}, rank bigint, place bigint, score double"
    )
    tag = element_at(names, col("place").cast("int")).alias("tag")
    return ranked.select("user_id", "rank", tag, "score")


def _block_count(usage: DataFrame) -> int:
    n_pairs, n_authors = usage.agg(count("*"), approx_count_distinct("user_id")).first()
    cores = usage.sparkSession.sparkContext.defaultParallelism
    return math.ceil(max(cores, n_pairs / _BLOCK_USES, n_authors / _BLOCK_AUTHORS))


def _top_k_unused_tags(
    usage: pa.Table, model: pa.Table, popularity: np.ndarray, k: int, first_rank: int
) -> pa.Table:
    """Multiply a block's `usage` counts by `model` and return each author's top `k` unused tags."""
    authors, author_idx = np.unique(usage["user_id"].to_numpy(), return_inverse=True)
    # The last column stays zero and is used for tags that have no model row.
    affinities = np.zeros((len(popularity) + 1, len(model) + 1))
    tag_ranks, values = (
        pc.list_flatten(model[name]).to_numpy() for name in ("place", "share")
    )
    affinities[tag_ranks, pc.list_parent_indices(model["place"]).to_numpy()] = values
    tag_idx = pc.index_in(usage["tag"], model["tag"]).fill_null(len(model)).to_numpy()
    counts = usage["count"].to_numpy()
    scores = np.stack(
        [
            np.bincount(author_idx, counts * affinity[tag_idx])
            for affinity in affinities
        ],
        axis=1,
    )
    scores[:, 1:] += popularity
    # Round so that scores do not depend on the summation order, which varies between runs.
    scores = np.floor(scores * 1e9 + 0.5) / 1e9
    scores[:, : max(first_rank, 1)] = -np.inf
    scores[author_idx, usage["place"].to_numpy()] = -np.inf
    top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    row, rank = np.nonzero(np.isfinite(np.take_along_axis(scores, top_idx, axis=1)))
    tag_rank = top_idx[row, rank]
    user_id = pa.array(authors[row], usage["user_id"].type)
    return pa.table(
        {
            "user_id": user_id,
            "rank": rank + 1,
            "place": tag_rank,
            "score": scores[row, tag_rank],
        }
    )


def _compute_tag_affinity(usage: DataFrame) -> DataFrame:
    """List each tag's related top tags in `close_to`, by rank (`place`) and affinity (`share`)."""
    top_tag_usage = when(col("place") > 0, struct("place", "count"))
    profiles = usage.groupBy("user_id").agg(
        F.sum(F.pow("count", 2)).alias("squared_length"),
        collect_list(top_tag_usage).alias("profile"),
    )
    # L2-normalise the profiles to down-weight authors who use many different tags.
    cooccurrence = F.sum(col("count") * col("other.count") / col("squared_length"))
    entries = (
        lookup(usage, stage(profiles), ["user_id"])
        .withColumn("other", explode("profile"))
        .filter(col("other.place") != col("place"))
        .groupBy("tag", col("other.place").alias("place"))
        .agg(cooccurrence.alias("share"))
    )
    rows = entries.groupBy("tag").agg(
        collect_list(struct("place", "share")).alias("cells"),
        F.sum("share").alias("total"),
    )

    def normalise(entry: Column) -> Column:
        return entry.withField("share", entry["share"] / (col("total") + _SHRINKAGE))

    return rows.select("tag", transform("cells", normalise).alias("close_to"))
