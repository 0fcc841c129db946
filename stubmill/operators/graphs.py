"""Graph algorithms implemented as iterative joins.

Each iteration is materialized to the shared folder, which truncates lineage, so a lost executor costs one iteration.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from stubmill.operators.joins import SALT, HotKeys, lookup
from stubmill.operators.scratch import materialize, materialize_with_metrics, release

# Once at most this fraction of nodes has been unconverged for this many iterations, PageRank continues with only those.
_ACTIVE_NODE_FRACTION = 0.01
_MIN_TAIL_ITERATIONS = 5


def _get_min_parent(links: DataFrame, key: str) -> DataFrame:
    return links.groupBy(col("node").alias(key)).agg(F.min("parent").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Repoint every link from its parent to that parent's smallest neighbour."""
    with_min_parent = lookup(links, _get_min_parent(links, "parent"), "parent")
    return with_min_parent.selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node, and its other parents, to its smallest parent."""
    with_min_parent = lookup(links, _get_min_parent(links, "node"), "node")
    return with_min_parent.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = links.selectExpr("posexplode(array(node, parent)) AS (is_parent, id)")
    degrees = endpoints.groupBy("id").agg(
        expr("count_if(is_parent = 0) + max(is_parent) AS tangle")
    )
    return degrees.filter("tangle > 1").isEmpty()


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` with the smallest id in its ``component``; that smallest node itself has no row.

    Uses the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014): the number of links never grows, and the iteration count is logarithmic in the length of a chain.
    """
    endpoint_exprs = (
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS parent",
    )
    links = materialize(
        edges.filter(col(src_col) != col(dst_col))
        .selectExpr(*endpoint_exprs)
        .distinct()
    )
    while not _is_star_forest(links):
        for star_step in (_large_star, _small_star):
            previous = links
            links = materialize(star_step(links))
            release(previous)
    return links.withColumnRenamed("parent", "component")


def find_roots(parents: DataFrame) -> DataFrame:
    """Add each node's ``root`` and ``depth`` to a forest given as ``node`` and ``parent``.

    Uses pointer jumping: each iteration moves an unresolved node to its ancestor's ancestor, so the
    iteration count is logarithmic in the depth. Resolved nodes are not rewritten.
    """
    unresolved_count = expr("count_if(NOT done) AS unfinished")
    initial_state = parents.selectExpr(
        "node", "parent", "parent AS root", "1 AS depth", "false AS done"
    )
    state, metrics = materialize_with_metrics(initial_state, unresolved_count)
    resolved = state.filter("false")
    while metrics["unfinished"]:
        ancestors = resolved.union(state).selectExpr(
            "node AS root", "root AS next", "depth AS steps", "done AS next_done"
        )
        next_state = lookup(state.filter("NOT done"), ancestors, "root").selectExpr(
            "node",
            "parent",
            "coalesce(next, root) AS root",
            "depth + coalesce(steps, 0) AS depth",
            "coalesce(next_done, true) AS done",
        )
        resolved = resolved.union(state.filter("done"))
        state, metrics = materialize_with_metrics(next_state, unresolved_count)
    return resolved.union(state).drop("done")


def _get_partition_keys(hot_keys: HotKeys) -> list[str]:
    """Return the edges' partition and join keys. A constant salt is omitted, as Spark would fold it and reshuffle."""
    return ["node", SALT] if hot_keys.hashes else ["node"]


def _propagate_terms(
    edges: DataFrame, hot_keys: HotKeys, state: DataFrame, damping: float
) -> DataFrame:
    """Propagate each node's ``term`` along its outgoing edges."""
    joined = edges.join(
        hot_keys.replicate(state.select("node", "term")), _get_partition_keys(hot_keys)
    )
    return joined.selectExpr("target AS node", f"term * share * {damping}D AS received")


def _compute_next_term(
    edges: DataFrame, hot_keys: HotKeys, state: DataFrame, damping: float, ratio: float
) -> DataFrame:
    """Propagate each node's ``term``, and add the previous term to the running total in ``earlier``.

    ``residual`` is the error that remains if every later term is assumed to be ``ratio`` times the one before.
    """
    return (
        _propagate_terms(edges, hot_keys, state, damping)
        .unionByName(state.select("node", "term", "earlier"), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            expr("coalesce(sum(received), 0D) AS term"),
            expr("sum(earlier + term) AS earlier"),
            expr(
                f"float((coalesce(sum(received), 0D) - {ratio}D * sum(term)) / {1 - ratio}D) AS residual"
            ),
        )
    )


def _propagate_residuals(
    edges: DataFrame,
    hot_keys: HotKeys,
    residuals: DataFrame,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Return the ``weight`` added by residuals above ``tolerance``. Only the nodes they reach are shuffled and stored."""
    is_active = f"abs(term) > {tolerance}D"
    active_count = expr(f"count_if({is_active}) AS unsettled")
    # A node's weight already includes its own residual; only the downstream contributions are missing.
    initial_state = residuals.selectExpr(
        "node", "double(residual) AS term", "-double(residual) AS weight"
    ).filter(is_active)
    state, metrics = materialize_with_metrics(initial_state, active_count)
    while metrics["unsettled"]:
        carried_over = state.selectExpr(
            "node",
            f"IF({is_active}, 0, term) AS received",
            f"weight + IF({is_active}, term, 0) AS weight",
        )
        contributions = carried_over.union(
            _propagate_terms(
                edges, hot_keys, state.filter(is_active), damping
            ).withColumn("weight", lit(0.0))
        )
        next_state = contributions.groupBy("node").agg(
            F.sum("received").alias("term"), F.sum("weight").alias("weight")
        )
        previous, (state, metrics) = state, materialize_with_metrics(
            next_state, active_count
        )
        release(previous)
    return state.select("node", "weight")


def compute_page_rank_weights(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 4e-4
) -> DataFrame:
    """Compute unnormalized PageRank for edges given as ``source``, ``target`` and transition probability ``share``.

    Returns the ``weight`` of each ``node`` with an incoming edge; every other node has weight 1. Weights are
    the series 1 + A1 + AA1 + ..., where A is the damped transition matrix. Its terms soon decay at a steady
    ratio, so the tail is extrapolated as a geometric series. Iteration stops when that estimate leaves a residual
    below ``tolerance`` at every node, which bounds each weight's relative error by the same value.
    A few nodes, such as those in closed cycles, can converge far more slowly; their residuals are propagated separately.
    """
    first_term = edges.groupBy(col("target").alias("node")).agg(
        (F.sum("share") * damping).alias("term")
    )
    state, metrics = materialize_with_metrics(
        first_term.withColumn("earlier", lit(1.0)), F.sum("term").alias("mass")
    )
    mass, ratio = metrics["mass"], 0.0

    # Only nodes with incoming edges have anything to propagate. Their outgoing edges are partitioned just once.
    active_edges = lookup(
        edges.withColumnRenamed("source", "node"), state.select("node"), "node", "semi"
    )
    active_edges = materialize(active_edges)
    hot_keys = HotKeys.of(active_edges, ["node"])
    partitioned_edges = (
        hot_keys.scatter(active_edges)
        .repartition(hot_keys.salts, *_get_partition_keys(hot_keys))
        .sortWithinPartitions(*_get_partition_keys(hot_keys))
    )
    partitioned_edges.persist(StorageLevel.MEMORY_AND_DISK)
    metric_exprs = (
        expr("sum(term) AS mass"),
        expr("max(abs(residual)) AS residual"),
        expr(f"avg(int(abs(residual) > {tolerance / 2}D)) AS unsettled"),
    )
    corrections, tail_iterations = None, 0
    try:
        while mass:
            previous, next_state = state, _compute_next_term(
                partitioned_edges, hot_keys, state, damping, ratio
            )
            state, metrics = materialize_with_metrics(next_state, *metric_exprs)
            release(previous)
            if metrics["residual"] <= tolerance:
                break
            tail_iterations = (
                tail_iterations + 1
                if metrics["unsettled"] <= _ACTIVE_NODE_FRACTION
                else 0
            )
            if tail_iterations == _MIN_TAIL_ITERATIONS:
                # Split the tolerance: half for residuals that are not propagated, half for those left by the corrections.
                corrections = _propagate_residuals(
                    partitioned_edges, hot_keys, state, damping, tolerance / 2
                )
                break
            mass, ratio = metrics["mass"], metrics["mass"] / mass
    finally:
        partitioned_edges.unpersist()
        release(active_edges)
    weights = state.select(
        "node", (col("earlier") + col("term") / (1 - ratio)).alias("weight")
    )
    if corrections is None:
        return weights
    return (
        weights.union(corrections).groupBy("node").agg(F.sum("weight").alias("weight"))
    )
