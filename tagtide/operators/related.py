"""Find related articles with an exact top-k set similarity join on tag overlap.

A self-join on tags would produce every pair of articles with a popular tag. Three properties
avoid that while keeping the result exact:

* Articles with identical tag sets have the same matches, and only the latest few of them can be
  another article's top match.
* A top match that shares the tags S is among the latest few articles containing all of S. It is
  therefore enough to keep those few per subset, and short tag lists have few subsets.
* A long list has too many subsets to enumerate, but its overlap with a short list is a subset of
  the short list. Between long lists, shared subsets are extended one tag at a time, and only while
  they occur in many lists.

A *candidate* row records that the articles in `ids` share at least `n_shared` tags with a `group`
of articles with identical tags. Every top match appears in a candidate with its exact overlap.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_join,
    array_max,
    arrays_zip,
    bit_count,
    bit_get,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    forall,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    xxhash64,
)

from tagtide.operators.cooccurrence import slice_after, tag_sets
from tagtide.operators.joins import lookup, salted_join
from tagtide.operators.ordering import top_k, with_rank
from tagtide.workspace import checkpoint_eagerly, ship_library, run_concurrently

MIN_SHARED_TAGS = 2
# The longest tag list whose subsets are enumerated. Affects performance only, not the result.
MAX_SHORT_LIST_LENGTH = 8
# A subset with at most this many distinct tails is processed in one task and not extended further.
MAX_BLOCK_SIZE = 2048
_TAG_CHUNK_SIZE = 2048
_BLOCK_MATCHES_SCHEMA = "subset array<bigint>, tail array<bigint>, partners array<bigint>, shared array<int>"


def find_related_articles(
    articles: DataFrame,
    k: int = 3,
    max_short_length: int = MAX_SHORT_LIST_LENGTH,
    block_size: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Return each article's top `k` matches by shared tags (at least two); higher ids win ties."""
    # An article can match itself, so keep one extra match until self-matches are removed.
    limit = k + 1
    article_tags = tag_sets(articles).withColumn("tags", array_join("tags", ","))
    groups = checkpoint_eagerly(
        _collect_latest_ids(article_tags, "tags", limit).withColumn(
            "group", array_max("ids")
        )
    )
    encoded = checkpoint_eagerly(_encode_tags(groups))
    short_lists = encoded.filter(size("codes") <= max_short_length)
    long_lists = encoded.filter(size("codes") > max_short_length)

    short_candidates, long_candidates = run_concurrently(
        articles.sparkSession,
        lambda: _find_short_list_candidates(short_lists, long_lists, limit, block_size),
        lambda: _find_long_list_candidates(long_lists, limit, block_size),
    )
    top_matches = _select_top_matches(
        short_candidates.unionByName(long_candidates), limit
    )
    matches_by_tags = checkpoint_eagerly(
        top_matches.join(groups, "group").select("tags", "best")
    )
    non_self_matches = F.filter("best", lambda match: match["id"] != col("id"))
    return (
        lookup(article_tags, matches_by_tags, ["tags"])
        .select(
            "id", posexplode(F.slice(non_self_matches, 1, k)).alias("index", "partner")
        )
        .select(
            "id",
            (col("index") + 1).cast("bigint").alias("rank"),
            col("partner.id").alias("related_id"),
            col("partner.n_shared").cast("bigint").alias("n_shared"),
        )
    )


def _top_k_per_key(df: DataFrame, key: str, limit: int, *order_by: Column) -> DataFrame:
    """Return the top `limit` rows per key. Sorting by hash first avoids most key comparisons."""
    return top_k(df.withColumn("hash", xxhash64(key)), limit, order_by, ["hash", key])


def _collect_latest_ids(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Collect the `limit` highest `id` values per key into `ids`."""
    latest = _top_k_per_key(df.select(key, "id"), key, limit, desc("id"))
    return latest.groupBy("hash", key).agg(collect_list("id").alias("ids")).drop("hash")


def _explode_ids(df: DataFrame) -> DataFrame:
    return df.withColumn("id", explode("ids")).drop("ids")


def _select_top_matches(candidates: DataFrame, limit: int) -> DataFrame:
    """Collect each group's top `limit` matches into `best` as descending `n_shared, id` structs."""
    matches = (
        _explode_ids(candidates.repartition("group"))
        .groupBy("group", "id")
        .agg(F.max("n_shared").alias("n_shared"))
    )
    top_matches = top_k(matches, limit, [desc("n_shared"), desc("id")], ["group"])
    sorted_matches = sort_array(collect_list(struct("n_shared", "id")), asc=False)
    return top_matches.groupBy("group").agg(sorted_matches.alias("best"))


def _encode_tags(groups: DataFrame) -> DataFrame:
    """Encode each group's tags as integer `codes`, rarest first, dropping single-article tags."""
    occurrences = groups.select(
        "group", "ids", explode(split("tags", ",")).alias("tag")
    )
    frequencies = occurrences.groupBy("tag").agg(F.sum(size("ids")).alias("n_holders"))
    codes = with_rank(
        frequencies.filter(col("n_holders") > 1), ["n_holders", "tag"], name="code"
    )
    return (
        lookup(occurrences, codes, ["tag"])
        .groupBy("group", "ids")
        .agg(sort_array(collect_list("code")).alias("codes"))
        .filter(size("codes") >= MIN_SHARED_TAGS)
    )


def _find_short_list_candidates(
    short_lists: DataFrame, long_lists: DataFrame, limit: int, block_size: int
) -> DataFrame:
    """Generate candidates for pairs in which at least one article has a short tag list."""
    mask = col("mask")
    max_mask = call_function("shiftleft", lit(1), size("codes")) - 1
    subset = F.filter("codes", lambda _, index: bit_get(mask, index) == 1)
    short_list_subsets = (
        short_lists.withColumn("mask", explode(sequence(lit(1), max_mask)))
        .filter(bit_count(mask) >= MIN_SHARED_TAGS)
        .select("group", "ids", subset.alias("subset"))
    )

    # Join long lists to those subsets, using each subset's two rarest tags as the join key.
    tag_pairs = long_lists.select(
        "*", posexplode("codes").alias("index", "first")
    ).select(
        "group", "first", explode(slice_after("codes", col("index"))).alias("second")
    )
    join_keys = {"first": col("subset")[0], "second": col("subset")[1]}
    subsets = short_list_subsets.select("subset").distinct().withColumns(join_keys)
    long_list_subsets = (
        salted_join(tag_pairs, subsets, list(join_keys), block_size)
        .join(long_lists, "group")
        .filter(forall("subset", lambda code: array_contains("codes", code)))
        .select("group", "ids", "subset")
    )

    return _find_latest_subset_candidates(
        checkpoint_eagerly(short_list_subsets.unionByName(long_list_subsets)), limit
    )


def _find_latest_subset_candidates(group_subsets: DataFrame, limit: int) -> DataFrame:
    """Pair each group containing a `subset` with the latest articles that also contain it."""
    latest_ids = checkpoint_eagerly(
        _collect_latest_ids(_explode_ids(group_subsets), "subset", limit).filter(
            size("ids") > 1
        )
    )
    candidates = lookup(group_subsets.select("group", "subset"), latest_ids, ["subset"])
    return candidates.select("group", "ids", size("subset").alias("n_shared"))


def _find_long_list_candidates(
    long_lists: DataFrame, limit: int, block_size: int
) -> DataFrame:
    """Generate candidates for pairs in which both articles have long tag lists.

    The overlap found through a `subset` is bounded by the subset plus its `tail`, the tags after
    the subset's last tag. Each subset's rows are split into blocks, and top matches are computed
    per block. A subset with a single block is then complete. The rest are extended by each tail
    tag, but only while some group's top matches can still improve.
    """
    group_subsets = long_lists.select(
        "group", "ids", F.slice("codes", 1, 0).alias("subset"), "codes"
    )
    group_subsets = checkpoint_eagerly(
        _extend_subsets(group_subsets.withColumnRenamed("codes", "tail")).filter(
            _max_possible_overlap() >= MIN_SHARED_TAGS
        )
    )
    candidates = None
    while True:
        keyed = _explode_ids(group_subsets).withColumn("key", struct("subset", "tail"))
        latest_ids = checkpoint_eagerly(
            _collect_latest_ids(keyed, "key", limit).select("key.*", "ids")
        )
        block_counts = latest_ids.groupBy("subset").agg(
            ceil(count("*") / block_size).alias("blocks"),
            F.sum(size("ids")).alias("size"),
        )
        block_counts = checkpoint_eagerly(block_counts.filter("size > 1").drop("size"))
        block_candidates = _find_block_candidates(
            group_subsets, lookup(latest_ids, block_counts, ["subset"]), limit
        )
        candidates = (
            block_candidates
            if candidates is None
            else candidates.unionByName(block_candidates)
        )
        multi_block_subsets = block_counts.filter("blocks > 1")
        if multi_block_subsets.isEmpty():
            return candidates
        group_subsets = lookup(group_subsets, multi_block_subsets, ["subset"], "semi")
        subset_candidates = _find_latest_subset_candidates(
            group_subsets.filter(size("subset") >= MIN_SHARED_TAGS), limit
        )
        top_matches = checkpoint_eagerly(
            _select_top_matches(candidates.unionByName(subset_candidates), limit)
        )
        candidates = top_matches.select("group", inline("best")).selectExpr(
            "group", "array(id) AS ids", "n_shared"
        )
        thresholds = top_matches.select(
            "group", get("best.n_shared", limit - 1).alias("floor")
        )
        group_subsets = checkpoint_eagerly(
            _prune_by_overlap_bound(
                checkpoint_eagerly(
                    _extend_subsets(
                        lookup(group_subsets, thresholds, ["group"], "left")
                    )
                )
            )
        )


def _max_possible_overlap() -> Column:
    return size("subset") + size("tail")


def _extend_subsets(group_subsets: DataFrame) -> DataFrame:
    """Emit one row per `tail` tag, appending it to `subset` and keeping later tags as `tail`."""
    exploded = group_subsets.select("*", posexplode("tail").alias("index", "code"))
    subset = array_append("subset", col("code"))
    tail = slice_after("tail", col("index"))
    return exploded.withColumns({"subset": subset, "tail": tail}).drop("index", "code")


def _prune_by_overlap_bound(group_subsets: DataFrame) -> DataFrame:
    """Keep rows whose maximum overlap could improve the matches of a group with the same subset."""
    threshold = coalesce("floor", lit(MIN_SHARED_TAGS))
    min_thresholds = (
        group_subsets.filter(_max_possible_overlap() >= threshold)
        .groupBy("subset")
        .agg(F.min(threshold).alias("need"))
    )
    eligible = lookup(
        group_subsets, checkpoint_eagerly(min_thresholds), ["subset"]
    ).filter(_max_possible_overlap() >= col("need"))
    return eligible.drop("floor", "need")


def _find_block_candidates(
    group_subsets: DataFrame, latest_ids: DataFrame, limit: int
) -> DataFrame:
    """Generate candidates within each block of a subset, computing identical tails only once."""
    ship_library(group_subsets.sparkSession)
    blocks = latest_ids.groupBy(
        "subset", pmod(xxhash64("subset", "tail"), col("blocks"))
    )
    block_matches = checkpoint_eagerly(
        blocks.applyInArrow(
            lambda block: _top_matches_in_block(block, limit), _BLOCK_MATCHES_SCHEMA
        )
    )
    return (
        lookup(group_subsets.drop("ids"), block_matches, ["subset", "tail"])
        .select("group", inline(arrays_zip("partners", "shared")))
        .filter(col("shared") >= MIN_SHARED_TAGS)
        .selectExpr("group", "array(partners) AS ids", "shared AS n_shared")
    )


def _top_matches_in_block(block: pa.Table, limit: int) -> pa.Table:
    """Find each tail's top `limit` matches in a block, computing overlaps as a matrix product."""
    tails = block["tail"].combine_chunks()
    ids = block["ids"].combine_chunks()
    row_indices = tails.value_parent_indices().to_numpy()
    codes, col_indices = np.unique(tails.flatten().to_numpy(), return_inverse=True)
    overlap = np.full((len(block), len(block)), len(block["subset"][0]), np.float32)
    for start in range(0, len(codes), _TAG_CHUNK_SIZE):
        has_tag = np.zeros(
            (len(block), min(_TAG_CHUNK_SIZE, len(codes) - start)), np.float32
        )
        in_chunk = (col_indices >= start) & (col_indices < start + _TAG_CHUNK_SIZE)
        has_tag[row_indices[in_chunk], col_indices[in_chunk] - start] = 1
        overlap += has_tag @ has_tag.T

    article_ids = ids.flatten().to_numpy()
    descending_order = np.argsort(article_ids)[::-1]
    overlap = overlap.take(
        ids.value_parent_indices().to_numpy()[descending_order], axis=1
    )
    rows = np.arange(len(block))
    match_ids = []
    shared_counts = []
    for _ in range(min(limit, len(article_ids))):
        best_indices = overlap.argmax(axis=1)
        match_ids.append(article_ids[descending_order[best_indices]])
        shared_counts.append(overlap[rows, best_indices].astype(np.int32))
        overlap[rows, best_indices] = -1
    match_cols = {
        "partners": list(np.transpose(match_ids)),
        "shared": list(np.transpose(shared_counts)),
    }
    key_cols = {
        name: block[name].cast(pa.list_(pa.int64())) for name in ("subset", "tail")
    }
    return pa.table(key_cols | match_cols)
