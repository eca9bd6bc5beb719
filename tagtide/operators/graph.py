"""Algorithms on the tag graph, given as a symmetric `tag, target, weight` edge list.

Every pass stages its result in the shared directory. This truncates lineage, limits recomputation
after executor loss to one pass, and gives the optimizer accurate sizes for choosing join strategies
and splitting skewed joins.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tagtide.operators.ordering import RowFrame, RunningAggregate, with_running
from tagtide.workspace import stage, stage_result, run_concurrently

# A hub's edges are salted into buckets of about this size, so no single task holds them all.
LINKS_PER_BUCKET = 200_000
_STEPS_PER_PASS = 6
_HOPS_PER_PASS = 4
# A move is accepted if it retains at least this fraction of its gain after higher-ranked moves.
_MIN_REMAINING_GAIN_RATIO = 0.5
# Gains below this fraction of a tag's strength (weighted degree) are treated as rounding errors.
_GAIN_EPSILON = 1e-9


def resolve_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve acyclic `tag, target` pointers to their roots, with the path length as `steps`.

    Uses pointer jumping, so the number of passes is logarithmic in the length of the longest
    chain.
    """
    current = stage(
        pointers.select("tag", "target", lit(1).cast("bigint").alias("steps"))
    )
    while True:
        next_hops = current.select("tag", "target", "steps").toDF(
            "target", "beyond", "more"
        )
        for _ in range(_HOPS_PER_PASS):
            current = current.join(next_hops, "target", "left").select(
                "tag",
                coalesce("beyond", "target").alias("target"),
                (col("steps") + zeroifnull("more")).alias("steps"),
                col("beyond").isNotNull().alias("moved"),
            )
        current = stage(current)
        if current.filter("moved").isEmpty():
            return current.drop("moved")


def find_connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each `tag` in `nodes` with its component's lowest tag (`group`) and `group_size`.

    Each tag points to its lowest neighbour in hash order, if that neighbour precedes it. Contracting
    the resulting trees at least halves the linked tags every two passes, regardless of path length.
    """

    def hash_order_key(column: str) -> Column:
        return struct(xxhash64(column).alias("hash"), col(column).alias("tag"))

    links, merges = stage(links), []
    while not links.isEmpty():
        descending_links = links.filter(
            hash_order_key("target") < hash_order_key("tag")
        )
        pointers = descending_links.groupBy("tag").agg(
            F.min(hash_order_key("target"))["tag"].alias("target")
        )
        merges.append(resolve_pointers(pointers).drop("steps"))
        links = stage(
            _contract_graph(links, merges[-1]).filter(col("tag") != col("target"))
        )
    return _resolve_communities(nodes, merges)


def communities(links: DataFrame) -> DataFrame:
    """Detect high-modularity communities, returning each linked `tag`'s `group` and `group_size`.

    Alternates between merging whole communities and moving individual tags, running each phase to
    convergence, until neither improves modularity. Every applied pass is guaranteed to increase it.
    """
    spark, links = links.sparkSession, stage(links)
    total_weight = links.agg(F.sum("weight")).first()[0] or 1
    assignments = stage(_init_singleton_communities(links))
    contracted = links

    def find_moves(
        graph: DataFrame, node_assignments: DataFrame, merging: bool
    ) -> DataFrame | None:
        proposals = stage_result(
            spark,
            partial(_propose_moves, graph, node_assignments, total_weight, merging),
        )
        return (
            None
            if proposals.isEmpty()
            else stage(_select_compatible_moves(proposals, total_weight))
        )

    while True:
        while merges := find_moves(
            contracted, _init_singleton_communities(contracted), merging=True
        ):
            remapped = _remap_tags(assignments, "home", merges), _contract_graph(
                contracted, merges
            )
            assignments, contracted = run_concurrently(
                spark, *[partial(stage, df) for df in remapped]
            )
        assignments_before_moves = assignments
        while moves := find_moves(links, assignments, merging=False):
            assignments = assignments.join(moves, "tag", "left").withColumn(
                "home", coalesce("goal", "home")
            )
            assignments = stage(assignments.drop("goal"))
        if assignments is assignments_before_moves:
            return _resolve_communities(
                assignments, [assignments.select("tag", "home")]
            )
        contracted = stage(_contract_graph(links, assignments.select("tag", "home")))


def compute_pagerank(
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    links_per_lane: int = LINKS_PER_BUCKET,
) -> DataFrame:
    """Compute weighted PageRank for linked tags until every relative change is within `tolerance`.

    Edges are symmetric, so the transition matrix has real eigenvalues and Chebyshev acceleration
    applies. It needs under a third of the steps of plain power iteration and no global aggregation.
    """
    links = stage(links)
    nodes = stage(
        links.groupBy("tag")
        .agg(count("*").alias("n_neighbours"), F.sum("weight").alias("strength"))
        .withColumn("lanes", ceil(col("n_neighbours") / links_per_lane))
        .withColumn("node", monotonically_increasing_id())
    )
    transitions = stage(_build_transitions(links, nodes, damping))
    n_nodes, total_strength = nodes.agg(count("*"), F.sum("strength")).first()
    restart_prob = (1 - damping) / max(n_nodes, 1)

    def self_loop_value(column: str) -> Column:
        return F.max(when(col("share").isNull(), col(column)))

    salt = explode(sequence(lit(0), col("lanes") - 1))
    propagated_score = restart_prob + F.sum(col("score") * col("share"))
    state_cols = [
        self_loop_value("score").alias("previous"),
        self_loop_value("lanes").alias("lanes"),
    ]
    exceeds_tolerance = F.abs(col("score") - col("previous")) > tolerance * col("score")

    # Without restarts, a random walk would visit each tag in proportion to its strength.
    initial_score = restart_prob + damping * col("strength") / total_strength
    scores = nodes.withColumns({"score": initial_score, "previous": initial_score})
    weights = _chebyshev_weights(damping)
    while True:
        for weight in islice(weights, _STEPS_PER_PASS):
            score = weight * propagated_score + (1 - weight) * self_loop_value(
                "previous"
            )
            scores = (
                scores.withColumn("lane", salt)
                .join(transitions, ["node", "lane"])
                .groupBy(col("destination").alias("node"))
                .agg(score.alias("score"), *state_cols)
            )
        scores = stage(scores)
        if scores.filter(exceeds_tolerance).isEmpty():
            return nodes.join(scores, "node").select(
                "tag", "n_neighbours", "strength", "score"
            )


def _build_transitions(links: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Compute the `share` of each `node`'s score sent to each `destination`, salted by `lane`.

    Each node also gets a self-loop with a null `share` that carries its state forward. Each step
    then reads the previous result only once, so several steps fit into one linear plan.
    """
    destinations = nodes.select("tag", "node").toDF("target", "destination")
    outgoing = (
        links.join(nodes, "tag")
        .join(destinations, "target")
        .select(
            "node",
            pmod(xxhash64("destination"), "lanes").alias("lane"),
            "destination",
            (damping * col("weight") / col("strength")).alias("share"),
        )
    )
    self_loops = nodes.select(
        "node", lit(0).alias("lane"), col("node").alias("destination")
    )
    return outgoing.unionByName(self_loops, allowMissingColumns=True)


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        # Two decimals are enough, and identical weights let later passes reuse the generated code.
        yield math.ceil(weight * 100) / 100


def _init_singleton_communities(links: DataFrame) -> DataFrame:
    """Compute each `tag`'s `strength` and assign it to its own community (`home`)."""
    strengths = links.groupBy("tag").agg(
        F.sum("weight").cast("double").alias("strength")
    )
    return strengths.withColumn("home", col("tag"))


def _propose_moves(
    links: DataFrame, homes: DataFrame, total_weight: int, merging: bool
) -> DataFrame:
    """Propose the best target community (`goal`) for each tag whose move would increase modularity.

    `homes` holds the current community assignments, and each gain assumes that no other tag moves.
    When `merging`, each tag represents a whole community, and the one with lower strength moves.
    """
    if merging:
        assignments = stage(homes.withColumn("mass", col("strength")))
    else:
        community_strengths = homes.groupBy("home").agg(F.sum("strength").alias("mass"))
        assignments = stage(homes.join(stage(community_strengths), "home"))
    community_links = (
        links.filter(col("tag") != col("target"))
        .join(
            assignments.selectExpr(
                "tag AS target", "home AS goal", "mass AS goal_mass"
            ),
            "target",
        )
        .groupBy("tag", "goal", "goal_mass")
        .agg(F.sum("weight").alias("weight"))
        .join(assignments, "tag")
    )
    strength = col("strength")
    target_strength = col("goal_mass")
    is_current = col("goal") == col("home")
    insertion_gain = col("weight") - strength * target_strength / total_weight
    # Normalise the gain by the strengths so that hubs do not absorb every node.
    scale = sqrt(strength * target_strength)
    tiebreaker = xxhash64("goal")
    is_eligible = (
        struct(strength, xxhash64("home")) < struct(target_strength, tiebreaker)
        if merging
        else ~is_current
    )
    score = insertion_gain / scale if merging else insertion_gain
    candidate = struct(
        score, tiebreaker, "goal", insertion_gain.alias("pull"), scale.alias("scale")
    )
    internal_weight = zeroifnull(F.sum(when(is_current, col("weight"))))
    removal_cost = internal_weight - strength * (col("mass") - strength) / total_weight
    return (
        community_links.groupBy("tag", "strength", "home", "mass")
        .agg(
            F.max(when(is_eligible, candidate)).alias("best"),
            removal_cost.alias("stay"),
        )
        .withColumn("gain", col("best.pull") - col("stay"))
        .select("tag", "strength", "home", "best.goal", "best.scale", "gain")
        .filter(col("gain") > _GAIN_EPSILON * strength)
    )


def _select_compatible_moves(proposals: DataFrame, total_weight: int) -> DataFrame:
    """Select `tag, goal` moves that are guaranteed to increase modularity when applied together.

    The top-ranked proposal overall is always selected. Each community's top proposal determines
    whether it gains or loses tags, so no tag moves towards one that is leaving. Tags that join or
    leave the same community reduce each other's gain in proportion to the product of their
    strengths, so each proposal is penalised for the cumulative strength of higher-ranked ones.
    """
    rank = struct(col("gain") / col("scale"), xxhash64("tag"), "tag").alias("rank")
    endpoints = posexplode(array("home", "goal")).alias("joins", "group")
    community_proposals = with_running(
        proposals.select("*", rank, endpoints),
        order_by=[desc("rank")],
        group_by=["group"],
        best=RunningAggregate(F.max, struct("rank", "joins")),
        ahead=RunningAggregate(F.sum, col("strength"), RowFrame.BEFORE),
    )
    penalty = col("strength") * zeroifnull(F.sum("ahead")) / total_weight
    matches_direction = bool_and(col("joins") == col("best.joins"))
    is_accepted = (
        matches_direction & (penalty <= (1 - _MIN_REMAINING_GAIN_RATIO) * col("gain"))
    ).alias("is_admitted")
    evaluated = community_proposals.groupBy("tag", "goal", "strength", "gain").agg(
        is_accepted
    )
    return evaluated.filter("is_admitted").select("tag", "goal")


def _remap_tags(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each tag in `column` with the tag it was merged into, if any."""
    joined = df.join(merges.toDF(column, "merged_into"), column, "left")
    return joined.withColumn(column, coalesce("merged_into", column)).select(
        *df.columns
    )


def _contract_graph(links: DataFrame, merges: DataFrame) -> DataFrame:
    remapped = _remap_tags(_remap_tags(links, "tag", merges), "target", merges)
    return remapped.groupBy("tag", "target").agg(F.sum("weight").alias("weight"))


def _resolve_communities(nodes: DataFrame, merges: Sequence[DataFrame]) -> DataFrame:
    """Apply the merges from every pass in order, then label each group with its lowest tag."""
    members = nodes.select("tag", col("tag").alias("root"))
    for mapping in merges:
        members = _remap_tags(members, "root", mapping)
    members = stage(members)
    groups = members.groupBy("root").agg(
        F.min("tag").alias("group"), count("*").alias("group_size")
    )
    return members.join(stage(groups), "root").select("tag", "group", "group_size")
