"""Connected components for small in-memory graphs and distributed edge DataFrames."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least

from tillcast.sources.scratch import ScratchFolder


def local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node ID in the component of each node from 0 to `n_nodes` - 1."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def component_roots(edges_df: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Reduce edges to one per non-root node, pointing to the minimum node ID in its component.

    Input edges must point from a `node` to a smaller `root`. The algorithm alternates the
    large-star and small-star operations of Kiveris et al., "Connected components in MapReduce and
    beyond" (2014), and converges in a few iterations even for long chains. Neighbours are reduced
    to their minimum and joined back, so no task has to hold all of a node's edges in memory.
    """
    while True:
        edges_df = scratch.table(edges_df.filter("node != root").distinct())
        undirected_df = edges_df.union(edges_df.select("root", "node"))
        node_stats_df = undirected_df.groupBy("node").agg(
            least(F.min("root"), "node").alias("least"), count("*").alias("degree")
        )
        if not node_stats_df.filter("least < node AND degree > 1").count():
            return edges_df
        min_by_root_df = node_stats_df.selectExpr("node AS root", "least")
        large_star_df = edges_df.join(min_by_root_df, "root").selectExpr(
            "node", "least AS root"
        )
        large_star_df = scratch.table(large_star_df)
        min_by_node_df = large_star_df.groupBy("node").agg(F.min("root").alias("least"))
        edges_df = (
            large_star_df.join(min_by_node_df, "node")
            .select("root", "least")
            .union(min_by_node_df)
        )
        edges_df = edges_df.toDF("node", "root")
