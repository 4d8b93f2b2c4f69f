"""Link 64-bit fingerprints within a small Hamming distance using a range join on popcounts.

Each fingerprint is embedded as the popcounts of its segments. Flipping one bit changes one count by
at most one, so the Manhattan distance between embeddings is a lower bound on the Hamming distance.
A range join on that bound has no false negatives, and its candidate pairs are then verified.

Segments are two bits wide because the popcounts of wider segments concentrate around their mean: at
radius 4, one random pair in 50,000 is in range with four-bit segments, versus one in 300 million
with two-bit segments.

A grid over all 32 axes would have too many neighbouring cells to probe. However, points in range
differ on at most `radius` axes, so the axes are split into groups, with one grid of unit cells for
each way of omitting `radius` groups. Any two points in range share a cell in at least one grid.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseledger.operators.joins import broadcast_if_small
from doseledger.scratch import materialize

STRIP_ROWS = 512

_BITS = 64
_SEGMENTS = 32
_EVEN_BITS_MASK = 0x5555_5555_5555_5555
# Probability that two random two-bit segments have the same popcount.
_SAME_COUNT_PROBABILITY = 3 / 8
_TARGET_CELL_ROWS = 256
_KEPT_GROUPS = range(2, 7)


def embedding(fingerprint: Column) -> Column:
    """Replace each two-bit segment with its unary-encoded popcount: 00, 01 or 11.

    With this encoding, the Manhattan distance between two embeddings is the popcount of their XOR.
    """
    low_bits = fingerprint.bitwiseAND(_EVEN_BITS_MASK)
    high_bits = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(_EVEN_BITS_MASK)
    return low_bits.bitwiseOR(high_bits).bitwiseOR(
        F.shiftleft(low_bits.bitwiseAND(high_bits), 1)
    )


def grid_masks(n_points: int, radius: int) -> list[int]:
    """Return each grid's axes as a signed bitmask. Larger inputs get more, finer grids."""
    for n_kept in _KEPT_GROUPS:
        n_groups = n_kept + radius
        if (
            n_points * _SAME_COUNT_PROBABILITY ** (_SEGMENTS * n_kept / n_groups)
            <= _TARGET_CELL_ROWS
        ):
            break
    group_masks = [
        sum(0b11 << 2 * axis for axis in range(group, _SEGMENTS, n_groups))
        for group in range(n_groups)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(group_masks, n_kept)], np.uint64
    )
    return masks.view(np.int64).tolist()


def _build_tiles(points_df: DataFrame, radius: int, strip_rows: int) -> DataFrame:
    """Group points into tiles so that any two points in range share at least one tile.

    Each cell is salted into strips, and each pair of strips forms a tile of up to roughly
    `2 * strip_rows` points. Most cells produce a single tile.
    """
    embedded_df = points_df.select(
        "fingerprint", embedding(F.col("fingerprint")).alias("counts")
    )
    cell_keys = [
        F.xxhash64(F.lit(grid), F.col("counts").bitwiseAND(mask))
        for grid, mask in enumerate(grid_masks(points_df.count(), radius))
    ]
    assigned_df = embedded_df.withColumn("cell", F.explode(F.array(*cell_keys)))
    strip_counts_df = assigned_df.groupBy("cell").agg(
        F.ceil(F.count("*") / strip_rows).alias("strips")
    )
    skewed_cells_df = broadcast_if_small(
        materialize(strip_counts_df.filter("strips > 2"))
    )

    n_strips = F.coalesce("strips", F.lit(2))
    salt = F.pmod(F.xxhash64("fingerprint"), n_strips)
    other_salts = F.array_remove(F.sequence(F.lit(0), n_strips - 1), salt)
    replicated_df = assigned_df.join(skewed_cells_df, "cell", "left").withColumn(
        "partner", F.explode(other_salts)
    )
    tile_key = F.xxhash64("cell", F.least(salt, "partner"), F.greatest(salt, "partner"))
    point = F.struct(F.bit_count("counts").alias("total"), "counts", "fingerprint")
    tiles_df = replicated_df.groupBy(tile_key).agg(
        F.sort_array(F.collect_list(point)).alias("points")
    )
    return tiles_df.select("points").filter(F.size("points") > 1)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find roots of `nodes`, applying path compression in place."""
    while not np.array_equal(
        node_parents := parents[nodes], grandparents := parents[node_parents]
    ):
        parents[nodes] = grandparents
    return grandparents


def _union_pairs(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each pair of nodes in place."""
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left, right = (
            np.maximum(left, right)[is_disjoint],
            np.minimum(left, right)[is_disjoint],
        )
        np.minimum.at(parents, left, right)


def _sweep(tiles: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Compute a spanning forest of the matching pairs within each tile, vectorised across tiles.

    Points are sorted by total popcount, so each is compared only with a short window of successors.
    """
    points = tiles.flatten()
    counts = points.field("counts").to_numpy().view(np.uint64)
    bits = points.field("fingerprint").to_numpy().view(np.uint64)
    tile_offsets = pc.list_parent_indices(tiles).to_numpy() * (_BITS + radius + 1)
    sort_keys = tile_offsets + points.field("total").to_numpy()
    window_ends = np.searchsorted(sort_keys, sort_keys + radius, "right")
    fingerprints, nodes = np.unique(bits.view(np.int64), return_inverse=True)
    parents = np.arange(len(fingerprints))

    active, step = np.arange(len(points)), 1
    while len(active := active[active + step < window_ends[active]]):
        candidates = active[
            np.bitwise_count(counts[active] ^ counts[active + step]) <= radius
        ]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + step]) <= radius
        ]
        _union_pairs(parents, nodes[matches], nodes[matches + step])
        step += 1

    roots = fingerprints[_find_roots(parents, np.arange(len(parents)))]
    is_non_root = roots != fingerprints
    return pa.record_batch(
        {"one": fingerprints[is_non_root], "other": roots[is_non_root]}
    )


def find_spanning_edges(
    points_df: DataFrame, radius: int, strip_rows: int = STRIP_ROWS
) -> DataFrame:
    """Return edges (`one`, `other`) spanning the connected components of pairs within `radius` bits.

    `points_df` must be materialized and unique on `fingerprint`. A dense cluster produces a few
    edges per member rather than all pairs.
    """

    def sweep_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_sweep(batch["points"], radius) for batch in batches)

    return _build_tiles(points_df, radius, strip_rows).mapInArrow(
        sweep_batches, "one bigint, other bigint"
    )
