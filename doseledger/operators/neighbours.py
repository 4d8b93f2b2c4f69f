"""Exact k-nearest-neighbour search for low-dimensional data, without a cross join.

Points are sorted along a Z-order curve and split into equal-sized leaves, regardless of density.
Each point's own leaf gives a search radius guaranteed to contain its neighbours. The search then
traverses a bounding-box tree, with one equi-join per level, pruning nodes outside that radius.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doseledger.operators.ordered import with_row_number
from doseledger.scratch import materialize
from doseledger.session import get_shuffle_partitions

_CURVE_BITS = 60
_MAX_BROADCAST_BOXES = 100_000


def _z_order(dims: Sequence[str]) -> Column:
    """Interleave the coordinate bits, after applying a sigmoid to distribute z-scores evenly."""
    bits = min(_CURVE_BITS // len(dims), 20)
    cells = [f"CAST({2**bits - 1} / (1 + exp(-1.7 * {dim})) AS BIGINT)" for dim in dims]
    digit = " + ".join(
        f"{2**idx} * getbit({cell}, bit)" for idx, cell in enumerate(cells)
    )
    return F.expr(
        f"aggregate(sequence({bits - 1}, 0), 0L, (code, bit) -> code * {2 ** len(dims)} + {digit})"
    )


def _first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the top `n` rows per group, ranked in `place`. Spark applies the limit pre-shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def _find_candidate_leaves(
    queries: DataFrame,
    indexed_points: DataFrame,
    dims: Sequence[str],
    n_leaves: int,
    fan_out: int,
) -> DataFrame:
    """Pair each query with every `leaf` whose bounding box is within `reach` (squared radius)."""
    leaf_boxes = materialize(
        indexed_points.groupBy("leaf").agg(
            *(F.min(dim).alias(f"low_{dim}") for dim in dims),
            *(F.max(dim).alias(f"high_{dim}") for dim in dims),
        )
    )
    deltas = (f"greatest(low_{dim} - {dim}, {dim} - high_{dim}, 0)" for dim in dims)
    within_radius = F.expr(
        " + ".join(f"{delta} * {delta}" for delta in deltas)
    ) <= F.col("reach")
    leaves_per_node = fan_out
    while leaves_per_node < n_leaves:
        leaves_per_node *= fan_out
    queries = queries.selectExpr(*dims, "reach", f"leaf div {leaves_per_node} AS node")
    while leaves_per_node > 1:
        leaves_per_node //= fan_out
        boxes = leaf_boxes.groupBy(
            F.expr(f"leaf div {leaves_per_node}").alias("child")
        ).agg(
            *(F.min(f"low_{dim}").alias(f"low_{dim}") for dim in dims),
            *(F.max(f"high_{dim}").alias(f"high_{dim}") for dim in dims),
        )
        # Broadcast the few nodes near the root to avoid skew. Deeper levels have enough to shuffle.
        if n_leaves <= _MAX_BROADCAST_BOXES * leaves_per_node:
            boxes = F.broadcast(boxes)
        queries = (
            queries.join(boxes.selectExpr("*", f"child div {fan_out} AS node"), "node")
            .filter(within_radius)
            .selectExpr(*dims, "reach", "child AS node")
        )
    return queries.withColumnRenamed("node", "leaf")


def find_nearest_neighbours(
    points: DataFrame,
    key: str,
    dims: Sequence[str],
    k: int,
    leaf_size: int = 32,
    fan_out: int = 16,
) -> DataFrame:
    """Return each point's `k` nearest neighbours as `key`, `place`, `neighbour` and `distance`.

    `points` must have one row per `key`, with finite coordinates on a z-score scale. `place` is
    the rank by Euclidean distance, with ties broken by the neighbour's key.
    """
    points = materialize(points.select(key, *dims))
    # Search once per distinct location, for k + 1 points because each point also matches itself.
    # Only the first k + 1 points at a location can be returned as neighbours.
    eligible = _first(points, dims, [key], k + 1).withColumn("curve", _z_order(dims))
    indexed_points = with_row_number(eligible, [], ["curve", *dims, key], "position")
    n_leaves = max(indexed_points.count() // max(leaf_size, k + 1), 1)
    leaf_expr = (
        f"least((position - 1) div {max(leaf_size, k + 1)}, {n_leaves - 1}) AS leaf"
    )
    indexed_points = materialize(
        indexed_points.selectExpr(key, *dims, "place", leaf_expr)
    )

    targets = indexed_points.selectExpr(
        "leaf", f"{key} AS neighbour", *(f"{dim} AS other_{dim}" for dim in dims)
    )
    deltas = (f"({dim} - other_{dim})" for dim in dims)
    squared_dist = F.expr(" + ".join(f"{delta} * {delta}" for delta in deltas))
    locations = indexed_points.filter("place = 1").select(*dims, "leaf")
    nearest_in_leaf = F.slice(F.sort_array(F.collect_list(squared_dist)), 1, k + 1)
    queries = (
        locations.repartition(get_shuffle_partitions(points.sparkSession), "leaf")
        .join(targets, "leaf")
        .groupBy("leaf", *dims)
        .agg(F.array_max(nearest_in_leaf).alias("reach"))
    )
    candidates = (
        _find_candidate_leaves(queries, indexed_points, dims, n_leaves, fan_out)
        .join(targets, "leaf")
        .filter(squared_dist <= F.col("reach"))
        .select(*dims, "neighbour", F.sqrt(squared_dist).alias("distance"))
    )
    by_location = _first(candidates, dims, ["distance", "neighbour"], k + 1)
    by_point = points.join(by_location, list(dims)).filter(
        F.col(key) != F.col("neighbour")
    )
    nearest = _first(by_point, [key], ["distance", "neighbour"], k)
    return nearest.select(key, "place", "neighbour", "distance")
