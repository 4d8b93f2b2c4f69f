"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path of length n
converges in about log n iterations, compared with n for label propagation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseledger.scratch import checkpoint
from doseledger.session import get_shuffle_partitions


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.count("*").alias("degree"), F.min("neighbour").alias("smallest")
    )


def with_min_neighbour(
    edges: DataFrame, neighbourhoods: DataFrame, hub_degree: float
) -> DataFrame:
    """Add the node's `smallest` neighbour to each distinct (`node`, `neighbour`) edge.

    To avoid skew, hubs (nodes with `degree` above `hub_degree`) are resolved by a broadcast join,
    and their edges are keyed by neighbour in the shuffle join. If `hub_degree` is the total degree
    divided by the partition count, fewer nodes are broadcast than there are partitions.
    """
    is_hub = F.col("degree") > hub_degree
    hubs = neighbourhoods.filter(is_hub).selectExpr("node", "smallest AS of_hub")
    non_hubs = neighbourhoods.filter(~is_hub).selectExpr("node AS other", "smallest")
    return (
        edges.join(F.broadcast(hubs), "node", "left")
        .join(non_hubs, F.expr("if(of_hub IS NULL, node, neighbour) = other"), "left")
        .selectExpr("node", "neighbour", "coalesce(of_hub, smallest) AS smallest")
    )


def _large_star(edges: DataFrame, hub_degree: float) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    adjacency = _symmetrize_edges(edges)
    larger = with_min_neighbour(
        adjacency.filter("neighbour > node"),
        _aggregate_neighbourhoods(adjacency),
        hub_degree,
    )
    return larger.selectExpr(
        "neighbour AS node", "least(node, smallest) AS root"
    ).distinct()


def _small_star(edges: DataFrame, hub_degree: float) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smaller = edges.selectExpr("node", "root AS neighbour")
    rewired = with_min_neighbour(
        smaller, _aggregate_neighbourhoods(smaller), hub_degree
    ).selectExpr(
        "if(neighbour = smallest, node, neighbour) AS node", "smallest AS root"
    )
    return rewired.distinct()


def _compute_convergence_stats(edges: DataFrame) -> tuple[int, int]:
    """Return the number of nodes with a smaller neighbour and degree > 1, and the total degree."""
    n_unconverged = F.expr("count_if(smallest < node AND degree > 1)")
    return (
        _aggregate_neighbourhoods(_symmetrize_edges(edges))
        .agg(n_unconverged, F.sum("degree"))
        .first()
    )


def find_component_roots(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Roots get no row."""
    edges = df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = checkpoint(edges.filter("node != root").distinct())
    while True:
        n_unconverged, total_degree = _compute_convergence_stats(edges)
        if not n_unconverged:
            return edges
        # Neither step adds edges, so this threshold bounds the number of hubs in both.
        hub_degree = total_degree / get_shuffle_partitions(df.sparkSession)
        edges = checkpoint(_small_star(_large_star(edges, hub_degree), hub_degree))
