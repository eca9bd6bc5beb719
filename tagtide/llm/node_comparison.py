"""All-pairs comparison of shingle sets within a cell: bitmap filtering, then exact verification.

A cell is a small tree node, or one or two blocks of a large one, so it always fits in one task.
"""

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

from tagtide.llm import batches, shingles

_WORDS_PER_CHUNK = 1 << 18
_PAIRS_PER_BATCH = 50_000


class Member(NamedTuple):
    """A shingle set in a cell, with its currently known connected component."""

    cell: int
    vertex: int
    component: int
    n_shingles: int
    bitmap: bytes


# Selects pairs of member indices, given a cell's members and their similarity matrix.
PairSelector = Callable[[Sequence[Member], np.ndarray], Iterator[tuple[int, int]]]


def generate_candidate_pairs(
    cells: DataFrame, threshold: Fraction, selector: PairSelector
) -> DataFrame:
    """Return distinct pairs (`left` < `right`) chosen by `selector`, each with one source `cell`."""

    def compare_members(batch_iter: batches.Batches) -> batches.Batches:
        rows = (
            Member(*row)
            for batch in batch_iter
            for row in zip(*batch.to_pydict().values())
        )
        pairs: dict[tuple[int, int], int] = {}
        for cell, group in groupby(rows, attrgetter("cell")):
            members = list(group)
            for i, j in selector(members, _similarity_upper_bounds(members, threshold)):
                endpoints = members[i].vertex, members[j].vertex
                pairs.setdefault((min(endpoints), max(endpoints)), cell)
                if len(pairs) >= _PAIRS_PER_BATCH:
                    yield _flush_pairs(pairs)
        if pairs:
            yield _flush_pairs(pairs)

    partitioned = cells.select(*Member._fields).repartition("cell")
    ordered = partitioned.sortWithinPartitions("cell", "n_shingles", "vertex")
    candidates = batches.map_batches(
        ordered, compare_members, "left bigint, right bigint, cell bigint"
    )
    return candidates.groupBy("left", "right").agg(F.min("cell").alias("cell"))


def verify_pairs(
    pairs: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Flag candidate pairs as `similar` by exact Jaccard similarity of their shingle sets.

    `pairs` comes from `generate_candidate_pairs`, and `texts` holds the `text` of each `vertex`.
    Each text is shuffled and shingled once per cell in which it is paired, not once per pair.
    """

    def verify_batches(batch_iter: batches.Batches) -> batches.Batches:
        current_cell, sets = None, {}
        for batch in batches.split_batches(batch_iter, "text"):
            rows = zip(
                *batch.select(["cell", "vertex", "partners"]).to_pydict().values()
            )
            batch_sets = shingles.shingle_sets(batch["text"], width)
            pair_stats = []
            for (cell, vertex, partners), shingle_set in zip(rows, batch_sets):
                if cell != current_cell:
                    current_cell, sets = cell, {}
                sets[vertex] = shingle_set
                for partner in partners:
                    common = np.intersect1d(
                        shingle_set, sets[partner], assume_unique=True
                    )
                    pair_stats.append(
                        (
                            partner,
                            vertex,
                            len(shingle_set) + len(sets[partner]),
                            len(common),
                        )
                    )
            left, right, n_total, n_common = (
                np.array(pair_stats, np.int64).reshape(-1, 4).T
            )
            similar = shingles.meets_threshold(
                n_total, n_total - 2 * n_common, threshold
            )
            yield pa.record_batch({"left": left, "right": right, "similar": similar})

    # Attach each pair to its higher vertex, which is processed after the lower one in its cell.
    endpoints = pairs.selectExpr(
        "cell", "stack(2, right, left, left, NULL) AS (vertex, partner)"
    )
    adjacency = endpoints.groupBy("cell", "vertex").agg(
        collect_list("partner").alias("partners")
    )
    partitioned = adjacency.join(texts, "vertex").repartition("cell")
    ordered = partitioned.sortWithinPartitions("cell", "vertex")
    return batches.map_batches(
        ordered, verify_batches, "left bigint, right bigint, similar boolean"
    )


def spanning_forest(
    members: Sequence[Member], likeness: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a maximum spanning forest of the similarity graph (Prim's algorithm)."""
    unvisited = likeness.any(axis=0)
    best_weight = np.zeros(len(members), likeness.dtype)
    parent = np.zeros(len(members), np.int64)
    for _ in range(np.count_nonzero(unvisited)):
        current = np.where(unvisited, best_weight, -1).argmax()
        if best_weight[current] > 0:
            yield parent[current], current
        unvisited[current] = False
        parent[likeness[current] > best_weight] = current
        np.maximum(best_weight, likeness[current], out=best_weight)


def across_components(
    members: Sequence[Member], likeness: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Return all candidate pairs whose members are in different connected components."""
    component = np.array([member.component for member in members])
    return zip(*np.nonzero((likeness > 0) & (component[:, None] < component)))


def _similarity_upper_bounds(
    members: Sequence[Member], threshold: Fraction
) -> np.ndarray:
    """Return pairwise upper bounds on Jaccard similarity, with 0 for those below the threshold.

    `members` must be sorted by ascending set size, so sets too large to match can be skipped.
    """
    sizes = np.array([member.n_shingles for member in members])
    window_ends = np.searchsorted(
        sizes, sizes * threshold.denominator // threshold.numerator, "right"
    )
    bounds = np.zeros((len(members), len(members)), np.float32)
    for n_bytes, group in groupby(
        range(len(members)), lambda i: len(members[i].bitmap)
    ):
        indices = list(group)
        start, stop = indices[0], indices[-1] + 1
        candidates = members[start : window_ends[stop - 1]]
        if len(candidates) == 1:
            continue
        bitmaps = np.array(
            [shingles.fold_bitmap(member.bitmap, n_bytes) for member in candidates]
        )
        chunk_size = max(1, _WORDS_PER_CHUNK // bitmaps.size)
        for low in range(start, stop, chunk_size):
            high = min(low + chunk_size, stop)
            end = window_ends[high - 1]
            xor = (
                bitmaps[low - start : high - start, None]
                ^ bitmaps[low - start : end - start]
            )
            n_differing = np.bitwise_count(xor).sum(axis=2, dtype=np.int64)
            n_total = sizes[low:high, None] + sizes[low:end]
            bound = (n_total - n_differing) / (n_total + n_differing)
            bounds[low:high, low:end] = bound * shingles.meets_threshold(
                n_total, n_differing, threshold
            )
    np.fill_diagonal(bounds, 0)
    return np.maximum(bounds, bounds.T)


def _flush_pairs(pairs: dict[tuple[int, int], int]) -> pa.RecordBatch:
    (left, right), cells = zip(*pairs), list(pairs.values())
    pairs.clear()
    return pa.record_batch(
        {"left": pa.array(left), "right": pa.array(right), "cell": cells}
    )
