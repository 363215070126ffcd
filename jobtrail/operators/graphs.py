"""Iterative graph computations.

Each iteration is a join and an aggregation with a map-side combine, so high-degree nodes are
distributed across tasks. State is checkpointed to the shared directory, so losing an executor
only requires recomputing the iterations since the last checkpoint.
"""

from functools import reduce

from pyspark.sql import DataFrame

from jobtrail.functions.sql import double_array_literal, parse_exprs
from jobtrail.operators.joins import skew_join, tiled_join, with_group_totals
from jobtrail.sources.workspace import IterationCheckpointer, materialize

_STEPS_PER_WRITE = 5


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has no other neighbour."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(*parse_exprs("min(other) AS low", "count(*) AS n"))
    )
    return degrees.filter("low < node AND n > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for undirected ``(node, other)`` edges.

    A component is identified by its smallest node, which itself has no row. This alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which converge in few iterations even on long chains.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession, "components")
    oriented_edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = checkpointer.save(oriented_edges.filter("node != other").distinct())
    while not _is_star_forest(edges):
        large_star_edges = checkpointer.save(
            with_group_totals(_symmetrize_edges(edges), "node", "min(other) AS low")
            .filter("other > node")
            .selectExpr("other AS node", "least(node, low) AS other")
        )
        edges = checkpointer.save(
            with_group_totals(large_star_edges, "node", "min(other) AS low")
            .selectExpr("IF(other = low, node, other) AS node", "low AS other")
            .distinct()
        )
    return edges.selectExpr("node", "other AS component")


def tree_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root, depth)`` for a forest of ``(node, parent)`` edges; roots have no row.

    Uses pointer jumping, so depth *d* takes about log2(*d*) iterations.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession, "roots")
    initial_state = edges.selectExpr(
        "node", "parent AS root", "1 AS depth", "false AS settled"
    )
    state = checkpointer.save(initial_state)
    while not (unresolved := state.filter("NOT settled")).isEmpty():
        ancestors = state.selectExpr(
            "node AS root", "struct(root, depth, settled) AS above"
        )
        updated = skew_join(unresolved, ancestors, "root", how="left").selectExpr(
            "node",
            "coalesce(above.root, root) AS root",
            "depth + coalesce(above.depth, 0) AS depth",
            "coalesce(above.settled, true) AS settled",
        )
        state = checkpointer.save(state.filter("settled").union(updated))
    return state.drop("settled")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return all-pairs shortest paths ``(source, target, hops)`` over ``(source, target)`` edges.

    Self-pairs are excluded. Once all distances up to *d* are known, any longer shortest path has a
    prefix of exactly *d* hops. Extending only those prefixes doubles *d* in each iteration.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession, "paths")
    direct_paths = (
        edges.filter("source != target")
        .distinct()
        .selectExpr("source", "target", "1 AS hops")
    )
    paths = checkpointer.save(direct_paths)
    max_hops = 1
    while not (frontier := paths.filter(f"hops = {max_hops}")).isEmpty():
        prefixes = frontier.selectExpr("source", "target AS via")
        suffixes = paths.selectExpr(
            "source AS via", "target", f"hops + {max_hops} AS hops"
        )
        extended_paths = (
            tiled_join(prefixes, suffixes, "via").filter("source != target").drop("via")
        )
        grouped_paths = paths.unionByName(extended_paths).groupBy("source", "target")
        paths = checkpointer.save(grouped_paths.agg(*parse_exprs("min(hops) AS hops")))
        max_hops = 2 * max_hops
    return paths


def _propagate_walk_mass(
    nodes: DataFrame, transitions: DataFrame, num_steps: int
) -> DataFrame:
    """Return ``(node, length, mass)`` per node and walk length, starting from unit mass per node."""
    # Only the longest walks are extended. A zero-length self-loop preserves their existing rows.
    transitions = materialize(
        transitions.selectExpr(
            "node", "true AS longest", "target", "share", "1 AS gain"
        ).union(nodes.selectExpr("node", "true", "node", "1D", "0"))
    )
    walk_batches = [
        transitions.filter("gain = 0").selectExpr("node", "0 AS length", "1D AS mass")
    ]
    for start_step in range(0, num_steps, _STEPS_PER_WRITE):
        walks = walk_batches[-1].filter(f"length = {start_step}")
        if walks.isEmpty():
            break
        for length in range(start_step, min(start_step + _STEPS_PER_WRITE, num_steps)):
            flagged_walks = walks.selectExpr("*", f"length = {length} AS longest")
            walks = (
                skew_join(flagged_walks, transitions, "node", "longest", how="left")
                .groupBy(
                    *parse_exprs(
                        "nvl(target, node) AS node", "length + nvl(gain, 0) AS length"
                    )
                )
                .agg(*parse_exprs("sum(mass * nvl(share, 1)) AS mass"))
            )
        walk_batches.append(materialize(walks.filter(f"length > {start_step}")))
    return reduce(DataFrame.union, walk_batches)


def page_rank(
    nodes: DataFrame,
    transitions: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Return PageRank ``(node, score)`` for ``(node, copies)`` groups of equivalent nodes.

    In ``transitions``, ``(node, target, share)`` means that every copy of ``target`` receives
    ``share`` times the score of ``node``. Score that is not propagated is redistributed uniformly,
    so the scores of all copies sum to 1.

    The result matches standard power iteration, which gives every node a uniform teleport weight
    in each iteration and then propagates it. Here propagation runs once with unit mass, and the
    actual weights are applied afterwards. No step therefore waits for a global aggregate, and each
    processes only the nodes still reachable by a walk of that length.
    """
    damped = transitions.selectExpr(
        "node", "target", f"{float(damping)}D * share AS share"
    )
    walks = _propagate_walk_mass(nodes, damped, iterations)
    # Total mass per walk length. Mass that is not propagated sets the next teleport weight.
    totals = (
        walks.join(nodes, "node")
        .groupBy("length")
        .agg(*parse_exprs("sum(mass * copies)"))
    )
    mass_by_length = dict(totals.collect())
    weights = []
    for _ in range(iterations + 1):
        propagated = sum(
            weight * mass_by_length.get(length, 0)
            for length, weight in enumerate(weights, start=1)
        )
        weights.insert(0, (1 - propagated) / mass_by_length.get(0, 1))
    return walks.groupBy("node").agg(
        *parse_exprs(f"sum(mass * {double_array_literal(weights)}[length]) AS score")
    )
