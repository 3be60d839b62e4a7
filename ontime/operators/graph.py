"""Iterative, join-based graph algorithms. Iterations are written to shared storage to truncate lineage."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
)

from ontime.operators.columns import union_by_name
from ontime.operators.dedup import keep_first
from ontime.operators.lookup import Salting, lookup_join
from ontime.sources.scratch import materialize, write_through

_ITERATIONS_PER_WRITE = 4
_POWER_STEPS = 8
_NUM_HUB_SALTS = 32


def _checkpoint_iteration(df: DataFrame, iteration: int) -> DataFrame:
    """Checkpoint an iteration. Periodically write a table instead, which costs more but resets the size estimate."""
    return materialize(df) if iteration % _ITERATIONS_PER_WRITE else write_through(df)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected component (``group``), given undirected ``source``-``target`` edges.

    Each iteration relabels every component as its neighbour with the lowest hash, itself included. This removes a
    constant fraction of the labels in expectation, so even a chain takes O(log n) iterations (Bögeholz, Brand
    and Todor, "In-database connected component analysis", 2020). Pass isolated nodes as self-loops.
    """
    both_directions = "inline(array(struct(source, target), struct(target AS source, source AS target)))"
    edges = materialize(edges.selectExpr(both_directions).distinct())
    components = edges.selectExpr("source AS node", "source AS group").distinct()
    edges = edges.filter("source <> target")
    for seed in count(1):
        if edges.isEmpty():
            return components
        hashed_nodes = (
            expr(f"struct(xxhash64({c}, {seed}) AS draw, {c} AS node)")
            for c in ["source", "target"]
        )
        new_labels = materialize(
            edges.groupBy("source").agg(F.min(least(*hashed_nodes))["node"])
        )
        components = _relabel_components(components, "group", new_labels)
        if seed % _ITERATIONS_PER_WRITE == 0:
            components = write_through(components)
        contracted = _relabel_components(
            _relabel_components(edges, "source", new_labels), "target", new_labels
        )
        edges = _checkpoint_iteration(
            contracted.filter("source <> target").distinct(), seed
        )


def _relabel_components(df: DataFrame, column: str, new_labels: DataFrame) -> DataFrame:
    joined = lookup_join(df, new_labels.toDF(column, "moved"), [column])
    return joined.withColumn(column, coalesce("moved", column)).drop("moved")


def find_roots(parents: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node``, given its ``parent`` (null for a root).

    Pointer jumping doubles the distance covered in each iteration. If an iteration resolves no nodes, the
    remaining ones are in a cycle or descend from one; their root and depth are null.
    """
    roots = parents.filter("parent IS NULL").selectExpr(
        "node", "node AS root", "0 AS depth"
    )
    state = parents.filter("parent IS NOT NULL").selectExpr(
        "node", "parent AS above", "1L AS steps", "true AS open"
    )
    pending_count = None
    for iteration in count(1):
        pending = state.filter("open")
        ancestors = state.toDF("above", "further", "further_steps", "further_open")
        updated = lookup_join(
            pending,
            ancestors,
            ["above"],
            salting=Salting.of(pending, ["above"], "node"),
        ).selectExpr(
            "node",
            "coalesce(further, above) AS above",
            "steps + coalesce(further_steps, 0) AS steps",
            "coalesce(further_open, false) AS open",
        )
        state = _checkpoint_iteration(
            union_by_name(state.filter("NOT open"), updated).hint("rebalance", "node"),
            iteration,
        )
        prev_pending_count = pending_count
        pending_count = state.filter("open").count()
        if pending_count in (0, prev_pending_count):
            non_roots = state.selectExpr(
                "node",
                "if(open, NULL, above) AS root",
                "int(if(open, NULL, steps)) AS depth",
            )
            return union_by_name(roots, non_roots)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` from ``source``-``target``-``weight`` edges. Scores sum to 1.

    Dangling nodes distribute their rank uniformly, as teleportation does. That only scales the solution, so
    this solves ``mass = 1 + damping * inflow(mass)`` and normalises once at the end. Each iteration propagates
    the residual several steps along the edges and adds the best linear combination of those terms to the
    mass. ``tolerance`` bounds the L1 error of the scores.
    """
    outflow = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    share = (col("weight") / col("outflow") * damping).alias("share")
    transitions = lookup_join(edges, outflow, ["source"]).select(
        col("source").alias("node"), "target", share
    )
    # Self-loops with a null share carry each node's earlier terms forward, avoiding a second join.
    transitions = materialize(
        union_by_name(transitions, nodes.withColumn("target", col("node")))
    )
    state = transitions.filter("share IS NULL").selectExpr(
        "node", "0D AS mass", "1D AS term_0"
    )
    prev_residual, extrapolate = 1.0, True
    while True:
        series = materialize(_add_power_series_terms(state, transitions))
        weights = (
            _solve_extrapolation_weights(series)
            if extrapolate
            else [1.0] * _POWER_STEPS
        )
        mass_delta = " + ".join(
            f"{weight!r}D * term_{i}" for i, weight in enumerate(weights)
        )
        residual_delta = " + ".join(
            f"{weight!r}D * (term_{i + 1} - term_{i})"
            for i, weight in enumerate(weights)
        )
        state = series.selectExpr(
            "node",
            f"mass + {mass_delta} AS mass",
            f"term_0 + {residual_delta} AS term_0",
        )
        residual, total_mass = state.agg(avg(F.abs("term_0")), F.sum("mass")).first()
        if residual is None or 2 * residual / (1 - damping) <= tolerance:
            return state.select("node", (col("mass") / lit(total_mass)).alias("score"))
        # Power iteration guarantees this convergence rate, so fall back to it if extrapolation is slower.
        extrapolate = extrapolate and residual <= prev_residual * damping**_POWER_STEPS
        prev_residual = residual


def _add_power_series_terms(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Add ``term_1``, ``term_2``, etc., where ``term_k`` is the residual ``term_0`` after ``k`` propagation steps."""
    for step in range(_POWER_STEPS):
        passthrough = [
            expr(f"sum(if(share IS NULL, {name}, 0)) AS {name}")
            for name in state.columns[1:]
        ]
        inflow = expr(f"sum(coalesce(share, 0) * term_{step}) AS term_{step + 1}")
        state = (
            transitions.join(state, "node")
            .groupBy("target")
            .agg(*passthrough, inflow)
            .withColumnRenamed("target", "node")
        )
    return state


def _solve_extrapolation_weights(series: DataFrame) -> list[float]:
    """Solve for the term weights that minimise the residual (reduced rank extrapolation)."""
    size = _POWER_STEPS
    columns = [*(f"(term_{i} - term_{i + 1})" for i in range(size)), "term_0"]
    products = ", ".join(
        f"{left} * {right}" for left in columns[:size] for right in columns
    )
    gram = np.zeros((size, size + 1))
    for i, value in (
        series.selectExpr(f"posexplode(array({products}))")
        .groupBy("pos")
        .sum("col")
        .collect()
    ):
        gram.flat[i] = value
    scale = np.sqrt(gram.diagonal())
    scale[scale == 0] = 1
    scaled_weights, *_ = np.linalg.lstsq(
        gram[:, :size] / np.outer(scale, scale), gram[:, size] / scale, rcond=1e-13
    )
    return (scaled_weights / scale).tolist()


def find_best_shortest_paths(edges: DataFrame) -> DataFrame:
    """Find the minimum hop count (``legs``) for each reachable ``source``-``target`` pair, and the maximum
    ``weight`` product among its shortest paths. Edges are directed and must be distinct, with positive weights.

    Runs a breadth-first search from all nodes at once. Only the best product per pair is kept between
    iterations, so paths are never enumerated. Each iteration extends the frontier by known paths of up to a third
    of its distance, so the iteration count is logarithmic in the graph's diameter. The join is salted by source
    to distribute the pairs that pass through a hub across many tasks.
    """
    keys = ["source", "target"]
    frontier = visited = materialize(
        edges.filter("source <> target").withColumn("legs", lit(1))
    )
    distance = 1
    for iteration in count(1):
        if frontier.isEmpty():
            return visited
        step = max(1, distance // 3)
        extensions = visited.filter(col("legs") <= step).selectExpr(
            "source AS target",
            "target AS beyond",
            "weight AS factor",
            "legs AS more_legs",
            f"explode(sequence(0, {_NUM_HUB_SALTS - 1})) AS salt",
        )
        salted = frontier.withColumn("salt", pmod(F.hash("source"), _NUM_HUB_SALTS))
        extended = salted.join(extensions, ["target", "salt"]).selectExpr(
            "source",
            "beyond AS target",
            "weight * factor AS weight",
            "legs + more_legs AS legs",
        )
        best = (
            extended.filter("source <> target")
            .groupBy(*keys, "legs")
            .agg(F.max("weight").alias("weight"))
        )
        new_paths = _checkpoint_iteration(
            keep_first(best.join(visited, keys, "left_anti"), keys, ["legs"]), iteration
        )
        visited = union_by_name(visited, new_paths)
        distance = distance + step
        if iteration % _ITERATIONS_PER_WRITE == 0:
            visited = write_through(visited)
        frontier = new_paths.filter(col("legs") == distance)
