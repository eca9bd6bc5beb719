"""Exact deduplication by deterministic block naming, using only built-in Spark functions.

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer
id (the `name` column). Adjacent ids are paired and the pairs are assigned ids in the same way,
level by level, until one id remains per text (Karp, Miller and Rosenberg, 1972). Two texts end at
the same level with the same id if and only if they are equal. Hashes only partition the sort and
never determine equality.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    shiftleft,
    struct,
    substring,
    when,
    xxhash64,
)

from tagtide.llm.columns import ascii_lower, document_key, or_empty, integer_divide
from tagtide.llm.selection import filter_by_decisions
from tagtide.operators.joins import lookup
from tagtide.workspace import stage, stage_result

# Each hash bucket (`lane`) is sorted independently. An id is the bucket followed by a 32-bit rank.
LANES = 1 << 31
# To limit skew, the largest buckets (at most HOT_LANES, each with more than HOT_LANE_ROWS rows)
# are deduplicated before the shuffle.
HOT_LANES = 4096
HOT_LANE_ROWS = 256


def find_exact_duplicates(
    docs: DataFrame,
    block_bytes: int = 1024,
    normalize: Callable[[Column], Column] = ascii_lower,
) -> DataFrame:
    """Group documents whose texts are equal after `normalize`, returning one row per input row.

    The output columns are `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` (of the
    normalised text) and `record_key`. Exactly one row per group is marked `kept`, even among
    identical rows: the one with the largest `doc_id`, treating null as the smallest. Null text
    equals the empty string, and longer texts only require more levels. Empty input produces empty
    output. Other input columns are ignored.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")

    def group_duplicates() -> DataFrame:
        blocks_df = stage(_blocks(docs, block_bytes, normalize))
        metadata_df = blocks_df.filter("position = 0").select("row", "head.*")
        content_ids_df = stage(
            metadata_df.join(_reduce_to_content_ids(blocks_df.drop("head")), "row")
        )
        groups_df = content_ids_df.groupBy("level", "name").agg(
            F.max(struct("doc_id", "row")).alias("keeper"), count("*").alias("size")
        )
        duplicate_groups_df = groups_df.filter("size > 1").selectExpr(
            "level",
            "name",
            "size",
            "keeper.doc_id AS keep_id",
            "keeper.row AS keep_row",
        )
        return lookup(
            content_ids_df, stage(duplicate_groups_df), ["level", "name"], "left"
        ).selectExpr(
            "doc_id",
            "if(size IS NULL, doc_id, keep_id) AS keep_id",
            "coalesce(size, 1) AS group_size",
            "coalesce(row = keep_row, true) AS kept",
            "text_sha256",
            "record_key",
        )

    return stage_result(docs.sparkSession, group_duplicates)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of `docs` that `find_exact_duplicates` marks as kept, with all columns."""
    return filter_by_decisions(docs, document_key(), find_exact_duplicates(docs))


def _blocks(
    docs: DataFrame, block_bytes: int, normalize: Callable[[Column], Column]
) -> DataFrame:
    """Split each text into `width` blocks (at least one), with document metadata on the first."""
    texts_df = docs.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        document_key().alias("record_key"),
        normalize(or_empty("text")).cast("binary").alias("content"),
    )
    n_blocks = greatest(
        integer_divide(octet_length("content") - 1, block_bytes) + 1, lit(1)
    )
    exploded_df = texts_df.select(
        "*", explode(sequence(lit(0), n_blocks - 1)).alias("position")
    )
    metadata = struct("doc_id", "record_key", sha2("content", 256).alias("text_sha256"))
    return exploded_df.select(
        "row",
        "position",
        n_blocks.alias("width"),
        when(col("position") == 0, metadata).alias("head"),
        substring("content", col("position") * block_bytes + 1, block_bytes).alias(
            "block"
        ),
    ).withColumn("lane", _hash_bucket("block"))


def _reduce_to_content_ids(blocks_df: DataFrame) -> DataFrame:
    """Reduce the blocks of each `row` to a single id (`name`) and the `level` that produced it."""
    max_width = blocks_df.agg(F.max("width")).first()[0] or 1
    level_dfs = [_assign_value_ids(blocks_df, "block")]
    for _ in range((max_width - 1).bit_length()):
        level_dfs.append(
            _assign_value_ids(
                _pairs(level_dfs[-1].filter("width > 1")), "left", "right"
            )
        )
    content_id_dfs = [
        ids_df.filter("width = 1").select("row", lit(level).alias("level"), "name")
        for level, ids_df in enumerate(level_dfs)
    ]
    return reduce(DataFrame.unionByName, content_id_dfs)


def _pairs(ids_df: DataFrame) -> DataFrame:
    """Pair adjacent ids, padding an unpaired last id with -1, which is never a valid id."""
    is_left = col("position") % 2 == 0
    grouped_pairs = ids_df.groupBy(
        "row",
        integer_divide(col("position"), 2).alias("position"),
        integer_divide(col("width") + 1, 2).alias("width"),
    )
    return grouped_pairs.agg(
        F.max(when(is_left, col("name")).otherwise(-1)).alias("left"),
        F.max(when(~is_left, col("name")).otherwise(-1)).alias("right"),
    ).withColumn("lane", _hash_bucket("left", "right"))


def _hash_bucket(*value: str) -> Column:
    return pmod(xxhash64(*value), lit(LANES))


def _assign_value_ids(df: DataFrame, *value: str) -> DataFrame:
    """Replace the `value` columns with an id (`name`) that is unique per distinct value.

    Most rows are ranked directly in a single shuffle. For hot buckets, only the distinct values
    are ranked, and a lookup join attaches the ids to avoid shuffling the skewed rows.
    """
    hot_counts_df = df.groupBy("lane").count().filter(col("count") > HOT_LANE_ROWS)
    hot_buckets = [
        bucket
        for bucket, _ in hot_counts_df.orderBy(desc("count")).limit(HOT_LANES).collect()
    ]
    rank = dense_rank().over(Window.partitionBy("lane").orderBy(*value))
    value_id = shiftleft("lane", 32) + rank
    is_hot = col("lane").isin(hot_buckets)
    with_ids_df = df.filter(~is_hot).withColumn("name", value_id)
    if hot_buckets:
        hot_values_df = df.filter(is_hot).select("lane", *value).distinct()
        hot_ids_df = stage(hot_values_df.withColumn("name", value_id))
        with_ids_df = with_ids_df.unionByName(
            lookup(df.filter(is_hot), hot_ids_df, ["lane", *value])
        )
    return stage(with_ids_df.select("row", "position", "width", "name"))
