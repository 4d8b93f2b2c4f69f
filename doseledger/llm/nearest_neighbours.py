"""Approximate nearest neighbour search using low-dimensional stable projections.

Based on Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional
Euclidean Space with a Tiny Index" (2014). Under m Gaussian projections, a squared distance is
scaled by a chi-square variable with m degrees of freedom. The search visits candidates in order of
projected distance and computes their exact distances. It terminates once any point as close as the
current k-th neighbour would already have been visited, at the requested confidence.

The top levels of the kd-tree are fitted on a sample and partition the vectors into cells. Each cell
builds its own subtree within a task. A query searches its home cell first, then uses the k-th
distance found there to prune the other cells and searches only those that remain.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from doseledger.llm.kd_tree import KdTree, PointIndex, required_depth, squared_norms
from doseledger.llm.sampling import bounded_sample
from doseledger.llm.texts import broadcast
from doseledger.scratch import materialize
from doseledger.session import get_shuffle_partitions

_QUERY_KEY = ["query_id", "query_digest"]
_TILE_KEY = ["cell", "part", "block"]
_RESULT_SCHEMA = pa.schema(
    {**dict.fromkeys([*_QUERY_KEY, "id"], pa.int64()), "score": pa.float64()}
)
# Initial number of candidates per search, as a multiple of k.
_FIRST_SHELL = 16
_PAIRS_PER_BATCH = 1 << 20
_COMPONENTS_PER_BATCH = 1 << 17
_MIN_SAMPLED_PER_CELL = 8
_QUERIES_PER_BLOCK = 4096
# Larger components would overflow when squared.
_MAX_COMPONENT = 1e150


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""

    def cdf(value: float) -> float:
        powers = (degrees / 2 + term for term in range(int(value) + 100))
        log_terms = (
            power * math.log(value / 2) - value / 2 - math.lgamma(power + 1)
            for power in powers
        )
        return sum(map(math.exp, log_terms))

    low, high = 0.0, 4.0 * degrees + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def _to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().astype(np.float64).reshape(-1, width)


def _filter_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero vector."""
    vectors_df = df.select(
        F.col(vec_id).cast("bigint").alias("id"), F.col(vector).alias("vector")
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("vector", lambda component: component != 0)
    return vectors_df.where(F.col("id").isNotNull() & is_finite & is_nonzero)


def _validate_dimension(df: DataFrame) -> int:
    """Return the vector dimension, raising if lengths differ or a component could overflow."""
    size = F.size("vector")
    max_abs = F.array_max(F.transform("vector", lambda x: F.abs(x)))
    min_dim, max_dim, max_component = df.agg(
        F.min(size), F.max(size), F.max(max_abs)
    ).first()
    if min_dim != max_dim:
        raise ValueError(f"the vectors differ in length, from {min_dim} to {max_dim}")
    if (max_component or 0) >= _MAX_COMPONENT:
        raise ValueError(f"a component of {max_component} is too large to square")
    return max_dim or 1


def _project_vectors(df: DataFrame, projection: np.ndarray) -> DataFrame:
    """Deduplicate the rows, add `digest` and the projected `point`, and materialize the result."""
    dim, n_projections = projection.shape

    def project(vectors: pa.Array) -> pa.Array:
        # Unlike matmul, einsum gives bit-identical results for equal vectors at any row position.
        points = np.einsum("ij,jk->ik", _to_matrix(vectors, dim), projection)
        return pa.ListArray.from_arrays(
            np.arange(len(points) + 1) * n_projections, points.ravel()
        )

    point = F.arrow_udf(project, "array<double>")("vector")
    derived_cols = {"digest": F.xxhash64("vector"), "point": point}
    return materialize(df.distinct().withColumns(derived_cols))


class _TopKNeighbours:
    """Running top-k neighbours per query, with the distance `bounds` new candidates must meet."""

    def __init__(self, bounds: np.ndarray, k: int):
        self.bounds, self._k = bounds.copy(), k
        self.ids = np.zeros((len(bounds), k), np.int64)
        self.distances = np.full((len(bounds), k), np.inf)

    def add(
        self, query_idx: np.ndarray, ids: np.ndarray, distances: np.ndarray
    ) -> None:
        if not len(updated := np.unique(query_idx)):
            return
        query_idx = np.concatenate([query_idx, updated.repeat(self._k)])
        ids = np.concatenate([ids, self.ids[updated].ravel()])
        distances = np.concatenate([distances, self.distances[updated].ravel()])
        order = np.lexsort((ids, distances, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], updated)[:, None] + np.arange(self._k)
        ]
        self.ids[updated], self.distances[updated] = ids[top_k], distances[top_k]
        self.bounds[updated] = np.minimum(
            self.bounds[updated], self.distances[updated, -1]
        )


@dataclass(frozen=True)
class _CellSearch:
    """Nearest neighbour search for one block of queries in one salted partition of a cell.

    `stretch` is the chi-square quantile: a probabilistic upper bound on the factor by which
    projection scales a squared distance.
    """

    k: int
    stretch: float
    length: int
    n_projections: int

    def _contenders(self, partition: pa.Table) -> pa.Table:
        """Keep the k + 1 smallest ids per duplicate vector, as the rest cannot be in any top k."""
        partition = partition.sort_by([("digest", "ascending"), ("id", "ascending")])
        vectors = _to_matrix(partition["vector"], self.length)
        max_copies = self.k + 1
        is_redundant = np.zeros(len(partition), bool)
        is_redundant[max_copies:] = (vectors[max_copies:] == vectors[:-max_copies]).all(
            axis=1
        )
        return partition.filter(~is_redundant)

    def _nearest(
        self, queries: pa.Table, index: PointIndex, ids: np.ndarray, vectors: np.ndarray
    ) -> pa.Table:
        query_ids = queries["query_id"].to_numpy()
        top_k = _TopKNeighbours(queries["bound"].to_numpy(), self.k)
        query_vectors = _to_matrix(queries["query_vector"], self.length)
        limits = self.stretch * top_k.bounds**2
        points = _to_matrix(queries["query_point"], self.n_projections)
        for shell in index.nearest_first(points, limits, _FIRST_SHELL * self.k):
            n_batches = len(shell[0]) * self.length // _COMPONENTS_PER_BATCH + 1
            for query_idx, row_idx in np.array_split(
                np.stack(shell), n_batches, axis=1
            ):
                distances = np.sqrt(
                    squared_norms(vectors[row_idx] - query_vectors[query_idx])
                )
                mask = (distances <= top_k.bounds[query_idx]) & (
                    ids[row_idx] != query_ids[query_idx]
                )
                top_k.add(query_idx[mask], ids[row_idx[mask]], distances[mask])
            # Early termination: shells beyond these limits are unlikely to contain a closer point.
            limits[:] = self.stretch * top_k.bounds**2
        query_idx, rank_idx = np.nonzero(np.isfinite(top_k.distances))
        result_cols = [
            top_k.ids[query_idx, rank_idx],
            top_k.distances[query_idx, rank_idx],
        ]
        return pa.table(
            [*queries.select(_QUERY_KEY).take(query_idx).columns, *result_cols],
            schema=_RESULT_SCHEMA,
        )

    def run(self, queries: pa.Table, partition: pa.Table) -> pa.Table:
        """Return each query's nearest neighbours in this partition that are within its `bound`."""
        if not len(queries) or not len(partition):
            return _RESULT_SCHEMA.empty_table()
        partition = self._contenders(partition)
        index = PointIndex(_to_matrix(partition["point"], self.n_projections))
        ids = partition["id"].to_numpy()
        vectors = _to_matrix(partition["vector"], self.length)
        batch_size = _PAIRS_PER_BATCH // len(partition) + 1
        batches = (
            queries.slice(start, batch_size)
            for start in range(0, len(queries), batch_size)
        )
        return pa.concat_tables(
            self._nearest(batch, index, ids, vectors) for batch in batches
        )


def _search_cells(
    probes_df: DataFrame, index_df: DataFrame, search: _CellSearch
) -> DataFrame:
    """Search each probe's cell partition, splitting the queries of hot cells into blocks."""
    blocks_per_part = F.sum(1 / F.col("n_parts")) / _QUERIES_PER_BLOCK
    block_counts_df = F.broadcast(
        materialize(
            probes_df.groupBy("cell").agg(F.ceil(blocks_per_part).alias("n_blocks"))
        )
    )
    queries_df = probes_df.join(block_counts_df, "cell").withColumn(
        "block", F.pmod(F.xxhash64("cell", *_QUERY_KEY), "n_blocks")
    )
    replicated_df = index_df.join(block_counts_df, "cell").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    n_partitions = get_shuffle_partitions(probes_df.sparkSession)
    left, right = (
        df.toDF(*df.columns).repartition(n_partitions, *_TILE_KEY).groupBy(_TILE_KEY)
        for df in (queries_df, replicated_df)
    )
    schema = from_arrow_schema(_RESULT_SCHEMA)
    return left.cogroup(right).applyInArrow(
        lambda queries, partition: search.run(queries, partition), schema
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    confidence: float = 0.97,
    n_projections: int = 24,
    cell_rows: int = 4096,
    sample_rows: int = 131_072,
    seed: int = 0,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Find the `k` nearest `vectors` for each query, excluding those with the query's own id.

    Each true neighbour is found with probability at least `confidence`. The top levels of the tree
    are fitted on at most `sample_rows` projected points, which also caps the number of cells at
    `sample_rows / 4`. Every vector is indexed: cells with more than `2 * cell_rows` vectors are
    salted into multiple partitions.

    Returns `query_id`, `rank` (1-based), the neighbour's id, and `score`, the exact Euclidean
    distance in double precision. Ties are broken by ascending id. If there are fewer than `k`
    candidates, all are returned.

    Rows are dropped if their id is null, or if their vector is null, empty, zero, or contains a
    null or non-finite component. Raises ValueError if the remaining vectors differ in length or
    have a component too large to square. Duplicate rows are removed, while different vectors that
    share an id are searched separately. The result is empty if either input is empty. Other columns
    are ignored.
    """
    if k < 1 or n_projections < 1 or not 0 < confidence < 1:
        raise ValueError(
            "k and n_projections must be positive, and confidence between 0 and 1"
        )
    candidates, queries = (
        _filter_valid_vectors(df, vec_id, vector) for df in (vectors, queries)
    )
    dim = _validate_dimension(candidates.union(queries))
    projection = np.random.default_rng(seed).standard_normal((dim, n_projections))
    search = _CellSearch(
        k, chi_square_quantile(confidence, n_projections), dim, n_projections
    )

    projected_df = _project_vectors(candidates, projection)
    sample = bounded_sample(projected_df.select("point"), sample_rows).toArrow()[
        "point"
    ]
    depth = min(
        required_depth(projected_df.count(), cell_rows),
        required_depth(len(sample), _MIN_SAMPLED_PER_CELL),
    )
    load_tree = broadcast(
        vectors.sparkSession, KdTree(_to_matrix(sample, n_projections), depth)
    )

    @F.arrow_udf("bigint")
    def assign_cell(points: pa.Array) -> pa.Array:
        return pa.array(load_tree().leaves_of(_to_matrix(points, n_projections)))

    @F.arrow_udf("array<bigint>")
    def find_candidate_cells(points: pa.Array, bounds: pa.Array) -> pa.Array:
        regions = zip(
            _to_matrix(points, n_projections), search.stretch * bounds.to_numpy() ** 2
        )
        tree = load_tree()
        return pa.array(
            [tree.leaves_near(*region)[0] for region in regions], pa.list_(pa.int64())
        )

    assigned_df = projected_df.withColumn("cell", assign_cell("point"))
    n_parts = F.ceil(F.count("*") / (2 * cell_rows)).alias("n_parts")
    cells_df = F.broadcast(materialize(assigned_df.groupBy("cell").agg(n_parts)))
    index_df = assigned_df.join(cells_df, "cell").withColumn(
        "part", F.pmod(F.xxhash64("id", "digest"), "n_parts")
    )

    query_points_df = _project_vectors(queries, projection)
    query_points_df = query_points_df.toDF(
        *(f"query_{name}" for name in query_points_df.columns)
    )
    query_points_df = query_points_df.withColumn("home", assign_cell("query_point"))
    home_part = F.pmod(F.xxhash64(*_QUERY_KEY), "n_parts")
    home_probes_df = query_points_df.withColumns(
        {"cell": F.col("home"), "bound": F.lit(math.inf)}
    )
    home_probes_df = home_probes_df.join(cells_df, "cell").withColumn("part", home_part)
    home_matches_df = materialize(_search_cells(home_probes_df, index_df, search))

    bounds_df = home_matches_df.groupBy(_QUERY_KEY).agg(
        F.when(F.count("*") == k, F.max("score")).alias("bound")
    )
    bounded_df = query_points_df.join(bounds_df, _QUERY_KEY, "left").fillna(
        {"bound": math.inf}
    )
    routed_df = materialize(
        bounded_df.withColumn("cell", find_candidate_cells("query_point", "bound"))
    )
    remaining_probes_df = (
        routed_df.withColumn("cell", F.explode("cell"))
        .join(cells_df, "cell")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)))
        .where((F.col("cell") != F.col("home")) | (F.col("part") != home_part))
    )
    matches_df = home_matches_df.unionByName(
        _search_cells(remaining_probes_df, index_df, search)
    )

    rank = F.row_number().over(Window.partitionBy(_QUERY_KEY).orderBy("score", "id"))
    ranked_df = matches_df.select(
        "query_id", rank.alias("rank"), F.col("id").alias(vec_id), "score"
    )
    return ranked_df.where(F.col("rank") <= k)
