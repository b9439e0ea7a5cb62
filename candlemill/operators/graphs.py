"""Graph algorithms as iterative joins. The iteration count is logarithmic in the longest path."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.salting import salted_join
from candlemill.sources.scratch import materialize, short_lived_tables


def component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the minimum node of its connected component.

    That ``root`` has no row of its own. The method alternates the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neighbours are only
    ever aggregated to their minimum, so nodes can have any degree.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = materialize(edges.filter(F.col("node") != F.col("root")).distinct())
    if _is_star_forest(edges):
        return edges
    # No step adds edges, so the initial count is an upper bound.
    max_edges = edges.count()
    with short_lived_tables(edge_list.sparkSession) as checkpoint:
        while True:
            edges = checkpoint(_small_star(_large_star(edges, max_edges), max_edges))
            if _is_star_forest(edges):
                return materialize(edges)


def _large_star(edges: DataFrame, max_edges: int) -> DataFrame:
    """Redirect each edge from its root to the minimum node that the root itself points to."""
    min_roots = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    new_root = F.coalesce("least", "root").alias("root")
    return salted_join(edges, min_roots, "root", "node", "left", max_edges).select(
        "node", new_root
    )


def _small_star(edges: DataFrame, max_edges: int) -> DataFrame:
    """Connect each node, and all the nodes it points to, to the minimum of those nodes."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = salted_join(edges, min_roots, "node", "root", "inner", max_edges)
    return joined.select(new_node, "least").toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no ``node`` has multiple roots or is itself a root."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "node")
    )
    is_unresolved = F.sum("has_root") + F.max(1 - F.col("has_root")) > 1
    return (
        endpoints.groupBy("node")
        .agg(is_unresolved.alias("is_open"))
        .filter("is_open")
        .isEmpty()
    )


def local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to its component's minimum node, within one task."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        min_roots, max_roots = np.sort([roots[src], roots[dst]], axis=0)
        np.minimum.at(roots, max_roots, min_roots)
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def resolve_chain_ends(steps: DataFrame) -> DataFrame:
    """Follow ``step`` to ``next_step`` until it is null; the steps must not form a cycle.

    Returns each step with its chain's ``last_step`` and the ``length`` of the path to it. Uses
    pointer jumping: each iteration appends the successor's path, doubling the distance covered.
    """
    has_next = F.col("next_step").isNotNull()
    initial_state = {"last_step": F.col("step"), "length": F.lit(1).cast("bigint")}
    with short_lived_tables(steps.sparkSession) as checkpoint:
        paths = checkpoint(steps.select("step", "next_step").withColumns(initial_state))
        while not paths.filter(has_next).isEmpty():
            extended = (
                paths.filter(has_next)
                .alias("near")
                .join(paths.alias("far"), F.col("near.next_step") == F.col("far.step"))
                .select(
                    "near.step",
                    "far.next_step",
                    "far.last_step",
                    F.col("near.length") + F.col("far.length"),
                )
            )
            paths = checkpoint(paths.filter(~has_next).union(extended))
        return materialize(paths.drop("next_step"))
