"""Graph algorithms implemented as iterative joins that run to convergence, with no iteration cap.

Intermediate results are checkpointed to shared storage, so losing an executor costs only one step.
Each checkpoint is deleted once the next one is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ordermart.operators.joins import join_groups
from ordermart.session import IterationCheckpoint, scratch_table

_CHECKPOINT_INTERVAL = 6


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return the transitive closure of ``(node, parent)`` edges as ``(node, ancestor)`` pairs.

    Every node is its own ancestor. Path lengths double with each iteration. Cycles and multiple
    parents are supported, and either endpoint of an edge may be null.
    """
    checkpoint = IterationCheckpoint("reach")
    closure = checkpoint.advance(
        edges.selectExpr(
            "stack(3, node, node, parent, parent, node, parent) AS (node, ancestor)"
        )
        .dropna()
        .distinct()
    )
    previous_count, current_count = 0, closure.count()
    while current_count > previous_count:
        left = closure.toDF("node", "via")
        right = closure.toDF("via", "ancestor")
        closure = checkpoint.advance(
            left.join(right, "via").select("node", "ancestor").distinct()
        )
        previous_count = current_count
        current_count = closure.count()
    return closure


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two columns and is undirected. This alternates the large-star and small-star
    steps of Kiveris et al. (2014), which never add edges and shorten chains exponentially.
    """
    endpoints = ", ".join(edges.columns)
    oriented = edges.selectExpr(
        f"greatest({endpoints}) AS node", f"least({endpoints}) AS root"
    )
    checkpoint = IterationCheckpoint("links")
    root_edges = checkpoint.advance(oriented.where("node <> root"))
    while not _is_star_forest(root_edges):
        min_roots = _min_root_per_node(root_edges).toDF("root", "smallest")
        large_star = join_groups(root_edges, min_roots, ["root"], "left").selectExpr(
            "node", "coalesce(smallest, root) AS root"
        )
        small_star = join_groups(
            large_star, _min_root_per_node(large_star), ["node"]
        ).selectExpr("if(root = smallest, node, root) AS node", "smallest AS root")
        root_edges = checkpoint.advance(small_star.distinct())
    return root_edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    node_status = endpoints.groupBy("id").agg(
        expr("any(points) AND count(*) > 1 AS unsettled")
    )
    return node_status.where("unsettled").isEmpty()


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute weighted PageRank on an undirected graph, returning ``node``, ``links``, ``score``.

    ``edges`` has one row per edge, with two endpoints and a positive weight. The scores sum to 1,
    and each has a relative error of at most ``tolerance``.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must be in [0, 1) and tolerance above 0")
    both_directions = "stack(2, a, b, b, a) AS (node, target)"
    directed_edges = scratch_table(
        edges.toDF("a", "b", "weight").selectExpr(both_directions, "weight"), "arcs"
    )
    nodes = directed_edges.groupBy("node").agg(F.sum("weight").alias("strength"))
    # Scores are scaled to a mean of 1 until the final normalization.
    initial_state = nodes.selectExpr("*", "1D AS score", "1D AS before", "1D AS boost")
    state = scratch_table(initial_state, "scores")
    # A null-weight self-loop passes each node's state through the same join as its messages.
    message_edges = directed_edges.union(state.selectExpr("node", "node", "NULL"))
    node_count = state.count()
    checkpoint = IterationCheckpoint("scores")
    while True:
        for _ in range(_CHECKPOINT_INTERVAL):
            state = _pagerank_step(message_edges, state, damping)
        state = checkpoint.advance(state)
        if _relative_error_bound(state, damping) <= tolerance:
            return state.select(
                "node", "links", (col("plain") / node_count).alias("score")
            )


def _relative_error_bound(state: DataFrame, damping: float) -> float:
    """Return a guaranteed upper bound on the relative error of every score.

    Errors are a non-negative linear map of the residuals. That map turns a constant into a
    multiple of the exact scores, and the node strengths (weighted degrees) into a multiple of
    themselves. Each gives a bound, and the second is much tighter on graphs with hubs.
    """
    strength_bound = "max(residual / strength) * max(try_divide(strength, abs(plain)))"
    bound = state.selectExpr(f"least(max(residual), {strength_bound})").collect()[0][0]
    return (bound or 0.0) / (1 - damping)


def _pagerank_step(edges: DataFrame, state: DataFrame, damping: float) -> DataFrame:
    """Run one power iteration (``plain``) and extrapolate by the Chebyshev weight ``boost``.

    An undirected graph has a real spectrum, so this saves about two thirds of the iterations.
    """
    state_aggs = (
        expr(f"max(if(weight IS NULL, {name}, NULL)) AS {name}")
        for name in ("score", "before", "boost")
    )
    messages = join_groups(edges, state, ["node"])
    aggregated = messages.groupBy(col("target").alias("node")).agg(
        expr("count(weight) AS links"),
        expr("sum(weight) AS strength"),
        expr(f"{1 - damping}D + {damping}D * sum(score * weight / strength) AS plain"),
        *state_aggs,
    )
    return aggregated.selectExpr(
        "node",
        "links",
        "strength",
        "plain",
        "abs(plain - score) AS residual",
        "before + boost * (plain - before) AS score",
        "score AS before",
        f"1 / (1 - {damping**2}D * if(boost = 1, 2, boost) / 4) AS boost",
    )
