"""Near-duplicate detection by Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each tree node selects a few MinHash signature positions and assigns every set to one child per
position, keyed by the set's MinHash value there. Similar sets keep colliding at any depth while
dissimilar sets separate quickly, and small nodes are compared exhaustively. Enough independent
trees are built to reach the target recall, and every edge is verified on the full shingle sets.

Cost is linear in the size of a duplicate cluster. Identical sets are deduplicated before building
the trees. The first pass verifies only a spanning forest of each node's candidate pairs; the
second compares all pairs that those edges left unconnected, with no cap on their number.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    flatten,
    get,
    getbit,
    greatest,
    isnull,
    least,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tagtide.llm import batches, shingles
from tagtide.llm.columns import document_key, or_empty, integer_divide
from tagtide.llm.components import connected_components
from tagtide.llm.node_comparison import (
    PairSelector,
    across_components,
    generate_candidate_pairs,
    verify_pairs,
    spanning_forest,
)
from tagtide.llm.selection import filter_by_decisions
from tagtide.operators.joins import broadcast_if_small, lookup
from tagtide.workspace import cache_in_scope, stage, stage_result

# A set gains one unit of weight per this many shingles, which bounds a small node's size in bytes.
_SHINGLES_PER_WEIGHT = 16_384
_DENSITY_BITS = 48
_SKETCH_SCHEMA = (
    "doc_id bigint, record_key binary, n_shingles bigint, digest binary, "
    "signature array<int>, bitmap binary"
)


@dataclass(frozen=True)
class Settings:
    """Similarity criteria and search parameters for near-duplicate detection."""

    shingle_words: int = 5
    threshold: float = 0.75
    # Probability of finding a pair exactly at the threshold; higher for more similar pairs.
    recall: float = 0.999
    # Nodes of up to this many sets are compared exhaustively.
    small_node: int = 1024

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        if self.shingle_words < 1 or self.small_node < 2:
            raise ValueError(
                "shingle_words must be at least 1 and small_node at least 2"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as a fraction, so comparisons at the boundary are exact."""
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def branches(self) -> int:
        """The branching factor needed for a similar pair to share 1.5 children on average."""
        return math.ceil(1.5 / self.threshold)

    @property
    def trees(self) -> int:
        """The number of trees needed for the target recall, given the per-tree miss probability."""
        miss_prob = 0.0
        for _ in range(100):
            miss_prob = (1 - self.threshold * (1 - miss_prob)) ** self.branches
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1


def find_near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Cluster documents by word-shingle similarity, returning one row per row of `docs`.

    The columns are `doc_id`, `n_shingles`, `component_id` (the smallest `doc_id` in the connected
    component), `kept` and `record_key`. The similarity threshold is inclusive. Exactly one row per
    component is kept, even among duplicate rows: the one with the smallest `doc_id`, nulls last.
    Texts that are null or have no words match nothing, and long texts are not truncated. Empty
    input produces empty output. Input columns other than `doc_id` and `text` are ignored.
    """
    return stage_result(
        docs.sparkSession, lambda: _SimilarityJoin(docs, settings).result()
    )


def drop_near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicates` keeps, preserving all columns."""
    return filter_by_decisions(
        docs, document_key(), find_near_duplicates(docs, settings)
    )


class _SimilarityJoin:
    """A single run of the similarity join. Each input row gets a unique `vertex` id."""

    def __init__(self, docs: DataFrame, settings: Settings):
        self.spark = docs.sparkSession
        self.settings = settings
        self.texts = docs.select(
            col("doc_id").cast("bigint"),
            document_key().alias("record_key"),
            or_empty("text").alias("text"),
        )
        sketches = _compute_sketches(self.texts, settings.shingle_words)
        self.sketches = stage(
            sketches.withColumn("vertex", monotonically_increasing_id())
        )
        self.sets = self.sketches.filter("n_shingles > 0")
        digest_groups = self.sets.groupBy("digest").agg(
            F.min("vertex").alias("first"), count("*").alias("copies")
        )
        self.equal_sets = cache_in_scope(
            digest_groups.filter("copies > 1").drop("copies")
        )

    def result(self) -> DataFrame:
        """Build the trees, verify candidate pairs and label the connected components."""
        leaves = stage_result(self.spark, self._leaves)
        first_pass = self._tried(self._first_cells(leaves), spanning_forest)
        components = connected_components(first_pass.filter("similar"))
        second_pass = self._tried(
            self._remaining_cells(leaves, first_pass, components), across_components
        )
        if not second_pass.filter("similar").isEmpty():
            components = connected_components(
                first_pass.union(second_pass).filter("similar")
            )
        return self._decisions(components)

    def _leaves(self) -> DataFrame:
        """Return the `vertex`, `node` and node `size` for every set in a leaf node.

        A large node is not split if its mean similarity is so high that its children would
        contain more pairs in total than the node itself.
        """
        is_large = col("size") > self.settings.small_node
        leaf_cols = ["vertex", "node", "size"]
        leaves, frontier = [], self._top_levels()
        while True:
            node_stats = frontier.groupBy("node").agg(
                F.sum("weight").alias("size"), count("*").alias("sets")
            )
            members = stage(
                lookup(
                    frontier,
                    cache_in_scope(node_stats.filter("sets > 1").drop("sets")),
                    ["node"],
                )
            )
            leaves.append(members.filter(~is_large).select(leaf_cols))
            if members.filter(is_large).isEmpty():
                return reduce(DataFrame.union, leaves)
            sketches = self.sets.join(
                broadcast_if_small(members.filter(is_large)), "vertex"
            )
            children = array(self._children(col("node"))).alias("children")
            large_nodes = stage(
                sketches.select(
                    *leaf_cols, "weight", children, _low_bits().alias("bits")
                )
            )
            is_dense = (
                _estimate_mean_similarity() * self.settings.branches >= 1
            ).alias("is_dense")
            large_nodes = lookup(
                large_nodes,
                cache_in_scope(large_nodes.groupBy("node").agg(is_dense)),
                ["node"],
            )
            leaves.append(large_nodes.filter("is_dense").select(leaf_cols))
            frontier = large_nodes.filter("NOT is_dense").select(
                "vertex", "weight", explode("children").alias("node")
            )

    def _top_levels(self) -> DataFrame:
        """Assign each distinct set to its depth-2 nodes; shallower nodes are not worth counting."""
        settings = self.settings
        roots = [
            lit(tree * settings.branches).cast("bigint")
            for tree in range(settings.trees)
        ]
        children = array([child for root in roots for child in self._children(root)])
        nodes = flatten(transform(children, lambda child: array(self._children(child))))
        weight = 1 + integer_divide(col("n_shingles"), _SHINGLES_PER_WEIGHT)
        assignments = self.sets.select(
            "vertex", "digest", weight.alias("weight"), nodes.alias("nodes")
        )
        with_representative = lookup(assignments, self.equal_sets, ["digest"], "left")
        return with_representative.filter("first IS NULL OR first = vertex").select(
            "vertex", "weight", explode_outer("nodes").alias("node")
        )

    def _children(self, node: Column) -> list[Column]:
        """Return a set's child node ids. The node id, a hash, selects the signature positions."""
        length = shingles.SIGNATURE_LENGTH
        positions = [
            (pmod(node, length) + n) % length for n in range(self.settings.branches)
        ]
        return [
            xxhash64(node, pos, get("signature", pos.cast("int"))) for pos in positions
        ]

    def _first_cells(self, leaves: DataFrame) -> DataFrame:
        """Assign first-pass comparison cells: one per small node or per block of a large node.

        Block assignment uses only two hash salts, so the spanning forests of different nodes
        mostly overlap while still connecting the blocks.
        """
        min_blocks = greatest(col("size") / self.settings.small_node, lit(1.0))
        num_blocks = F.pow(2, ceil(log2(min_blocks))).cast("bigint")
        block_id = pmod(xxhash64("vertex", pmod("node", 2)), num_blocks)
        return leaves.select(
            xxhash64("node", block_id).alias("cell"),
            "vertex",
            col("vertex").alias("component"),
        )

    def _remaining_cells(
        self, leaves: DataFrame, checked_pairs: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Build cells covering all pairs in a node that the first pass may have left unconnected.

        This applies to large nodes and to small nodes in which a pair failed verification. A
        node's largest component is its core; core blocks need not be compared with each other.
        """
        max_size = self.settings.small_node
        failed = broadcast_if_small(
            checked_pairs.filter("NOT similar").selectExpr("left AS vertex")
        )
        to_recheck = leaves.join(failed, "vertex", "semi").union(
            leaves.filter(col("size") > max_size)
        )
        members = lookup(
            leaves,
            cache_in_scope(to_recheck.select("node").distinct()),
            ["node"],
            "semi",
        )
        members = stage(_with_component(members, components))

        component_counts = members.groupBy("node", "size", "component").count()
        num_sets = F.sum("count")
        core_size = F.max("count")
        blocks_per_set = col("size") / num_sets / max_size
        node_stats = component_counts.groupBy("node", "size").agg(
            max_by("component", struct("count", "component")).alias("core"),
            ceil((num_sets - core_size) * blocks_per_set).alias("outer_blocks"),
            ceil(core_size * blocks_per_set).alias("core_blocks"),
        )
        members = lookup(
            members,
            cache_in_scope(node_stats.filter("outer_blocks > 0").drop("size")),
            ["node"],
        )

        in_core = col("component") == col("core")
        vertex_hash = xxhash64("vertex")
        num_outer = col("outer_blocks")
        num_core = col("core_blocks")
        block_id = when(in_core, num_outer + pmod(vertex_hash, num_core)).otherwise(
            pmod(vertex_hash, num_outer)
        )
        blocks = sequence(
            lit(0), when(in_core, num_outer).otherwise(num_outer + num_core) - 1
        )
        partners = array_remove(blocks, col("own"))
        block_pairs = members.withColumn("own", block_id).withColumn(
            "partner", explode(partners)
        )
        cell = xxhash64("node", least("own", "partner"), greatest("own", "partner"))
        return block_pairs.select(cell.alias("cell"), "vertex", "component")

    def _tried(self, cells: DataFrame, selector: PairSelector) -> DataFrame:
        """Return the pairs `selector` picks per cell, with `similar` verified on the full sets."""
        threshold = self.settings.fraction

        def verify_candidates() -> DataFrame:
            cell_sketches = self.sets.join(broadcast_if_small(stage(cells)), "vertex")
            pairs = cache_in_scope(
                generate_candidate_pairs(cell_sketches, threshold, selector)
            )
            if pairs.isEmpty():
                return pairs.select("left", "right", lit(False).alias("similar"))
            vertices = broadcast_if_small(
                pairs.selectExpr("explode(array(left, right)) AS vertex")
            )
            keys = cache_in_scope(
                self.sets.select("vertex", "record_key").join(
                    vertices, "vertex", "semi"
                )
            )
            texts = lookup(self.texts, keys, ["record_key"], census=self.sketches)
            texts = texts.select("vertex", "text").dropDuplicates(["vertex"])
            return verify_pairs(pairs, texts, self.settings.shingle_words, threshold)

        return stage_result(self.spark, verify_candidates)

    def _decisions(self, components: DataFrame) -> DataFrame:
        docs = lookup(self.sketches, self.equal_sets, ["digest"], "left").selectExpr(
            "doc_id",
            "n_shingles",
            "record_key",
            "vertex AS row",
            "nvl(first, vertex) AS vertex",
        )
        docs = stage(_with_component(docs, components))
        sort_key = struct(isnull("doc_id"), "doc_id", "record_key", "row")
        component_stats = docs.groupBy("component").agg(
            F.min(sort_key).alias("keeper"), count("*").alias("size")
        )
        representatives = component_stats.filter("size > 1").selectExpr(
            "component", "keeper.doc_id AS keep_id", "keeper.row AS keep_row"
        )
        return lookup(
            docs, cache_in_scope(representatives), ["component"], "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(keep_id, doc_id) AS component_id",
            "coalesce(row = keep_row, true) AS kept",
            "record_key",
        )


def _low_bits() -> Column:
    """Pack the lowest bit of the first `_DENSITY_BITS` signature entries into one integer."""
    bits = transform(
        F.slice("signature", 1, _DENSITY_BITS), lambda minhash: pmod(minhash, 2)
    )
    return aggregate(bits, lit(0).cast("bigint"), lambda acc, bit: 2 * acc + bit)


def _estimate_mean_similarity() -> Column:
    """Build an aggregate that estimates mean pairwise similarity from per-bit counts of `bits`.

    Low bits differ half as often as full MinHash values, so pairs need not be enumerated.
    """
    num_sets = count("*").cast("double")
    bit_counts = array(
        [F.sum(getbit("bits", lit(pos))) for pos in range(_DENSITY_BITS)]
    )
    mismatches = aggregate(
        bit_counts, lit(0.0), lambda acc, n: acc + n * (num_sets - n)
    )
    return 1 - 4 * mismatches / (_DENSITY_BITS * num_sets * (num_sets - 1))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup(df, components, ["vertex"], "left")
    return joined.withColumn("component", coalesce("component", "vertex"))


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batches(input_batches: batches.Batches) -> batches.Batches:
        for batch in batches.split_batches(input_batches, "text"):
            shingle_sets = list(shingles.shingle_sets(batch["text"], shingle_words))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "record_key": batch["record_key"],
                    "n_shingles": [len(hashes) for hashes in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets
                    ],
                    "signature": [
                        shingles.minhash_signature(hashes) for hashes in shingle_sets
                    ],
                    "bitmap": [shingles.bitmap(hashes) for hashes in shingle_sets],
                }
            )

    return batches.map_batches(texts, sketch_batches, _SKETCH_SCHEMA)
