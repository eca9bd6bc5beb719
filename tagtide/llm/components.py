"""Connected components by iterative graph contraction, with a bounded number of edges per task."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from tagtide.llm import batches
from tagtide.operators.joins import lookup
from tagtide.workspace import stage, stage_result

EDGES_PER_TASK = 500_000
_LOCAL_COMPONENTS_SCHEMA = "vertex bigint, component bigint, lot bigint"


def connected_components(
    input_edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `vertex` in the staged `input_edges` (`left`, `right`) to its `component` root.

    Edges are range-partitioned, and each task contracts its local components to the vertex with
    the lowest seeded hash. Vertices shared by several partitions connect those components in the
    next, smaller graph, until at most `links_per_task` edges remain. The number of passes is at
    worst logarithmic in component size, and the edges of a high-degree vertex are split across
    tasks like any other range.
    """

    def contract(edges: DataFrame, seed: int) -> DataFrame:
        num_partitions = math.ceil(edges.count() / links_per_task)
        directed_edges = edges.select("left", "right").union(
            edges.select("right", "left")
        )
        hash_cols = {
            f"{side}_lot": xxhash64(side, lit(seed)) for side in directed_edges.columns
        }
        directed_edges = directed_edges.withColumns(hash_cols)
        if num_partitions <= 1:
            return batches.map_batches(
                directed_edges.coalesce(1),
                _find_local_components,
                _LOCAL_COMPONENTS_SCHEMA,
            ).drop("lot")
        partitioned = directed_edges.repartitionByRange(num_partitions, "left", "right")
        local_components = stage(
            batches.map_batches(
                partitioned, _find_local_components, _LOCAL_COMPONENTS_SCHEMA
            )
        )
        parents = stage(
            local_components.groupBy("vertex").agg(
                min_by("component", "lot").alias("parent")
            )
        )
        next_edges = local_components.join(parents, "vertex").filter(
            "component != parent"
        )
        next_edges = stage(
            next_edges.selectExpr("component AS left", "parent AS right").distinct()
        )
        roots = stage_result(
            input_edges.sparkSession, partial(contract, next_edges, seed + 1)
        )
        joined = lookup(parents, roots.toDF("parent", "component"), ["parent"], "left")
        return joined.select(
            "vertex", coalesce("component", "parent").alias("component")
        )

    return stage_result(input_edges.sparkSession, partial(contract, input_edges, 0))


def _find_local_components(incoming: batches.Batches) -> batches.Batches:
    edge_batches = list(incoming)
    if not edge_batches:
        return
    edges = pa.Table.from_batches(edge_batches)
    endpoints = np.concatenate([edges["left"], edges["right"]])
    hashes = np.concatenate([edges["left_lot"], edges["right_lot"]])
    vertices, first_idx, inverse_idx = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    hash_order = np.argsort(hashes[first_idx], kind="stable")
    vertices = vertices[hash_order]
    hashes = hashes[first_idx][hash_order]
    left, right = np.argsort(hash_order)[inverse_idx].reshape(2, -1)

    root = np.arange(len(vertices))
    while (roots_differ := left != right).any():
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        left, right = root[left], root[right]
    yield pa.record_batch(
        {"vertex": vertices, "component": vertices[root], "lot": hashes[root]}
    )
