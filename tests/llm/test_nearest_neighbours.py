"""Test the k-d tree and projection-based nearest neighbour search against brute force."""

import numpy as np
import pytest

from doseledger.llm.kd_tree import PointIndex
from doseledger.llm.nearest_neighbours import chi_square_quantile, nearest_neighbours
from tests.builders import INF, NAN
from tests.comparison import assert_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(neighbours_df, ids, vectors, k=10):
    """Validate ranks and scores, then return the mean recall@k and the number of queries."""
    recalls = []
    for query_id, rows in (
        neighbours_df.toPandas().sort_values("rank").groupby("query_id")
    ):
        distances = dict(
            zip(ids, np.linalg.norm(vectors - vectors[ids == query_id], axis=1))
        )
        nearest = sorted(
            distances.keys() - {query_id},
            key=lambda vec_id: (distances[vec_id], vec_id),
        )
        assert (
            list(rows["rank"]) == list(range(1, k + 1))
            and rows.score.is_monotonic_increasing
        )
        np.testing.assert_allclose(
            rows.score, [distances[vec_id] for vec_id in rows.vec_id], 1e-13
        )
        recalls.append(len(set(nearest[:k]) & set(rows.vec_id)) / k)
    return np.mean(recalls), len(recalls)


def test_chi_square_quantiles_match_published_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.8415, abs=1e-4)
    assert chi_square_quantile(0.99, 10) == pytest.approx(23.2093, abs=1e-4)
    assert chi_square_quantile(0.5, 7) == pytest.approx(6.3458, abs=1e-4)


@pytest.mark.parametrize("limit", [0.0, 2.0, np.inf])
def test_index_yields_points_within_limit_in_distance_order(limit):
    points = np.random.default_rng(0).standard_normal((3000, 4)).round(1)
    points[:1000] = points[0]
    queries = points[[0, 1500, 2999]]
    batches = list(
        PointIndex(points).nearest_first(queries, np.full(3, limit + 1e-9), 50)
    )
    for i, query in enumerate(queries):
        sq_distances = ((points - query) ** 2).sum(axis=1)
        query_batches = [rows[query_indices == i] for query_indices, rows in batches]
        assert sorted(np.concatenate(query_batches)) == list(
            np.flatnonzero(sq_distances <= limit + 1e-9)
        )
        assert (
            np.diff(
                np.concatenate([np.sort(sq_distances[rows]) for rows in query_batches])
            )
            > -1e-9
        ).all()


def test_search_stops_early_when_distance_limit_is_lowered():
    points = np.random.default_rng(0).standard_normal((3000, 4))
    limits, seen = np.full(2, np.inf), []
    for query_indices, _ in PointIndex(points).nearest_first(points[:2], limits, 50):
        seen.extend(query_indices)
        limits[0] = 0
    assert np.bincount(seen).tolist() == [50, 3000]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("spread, sample_rows", [(0, 1000), (20, 1000), (20, 16)])
def test_recall_across_many_cells_with_duplicate_vectors(table, spread, sample_rows):
    rng = np.random.default_rng(1)
    centres = spread * rng.standard_normal((9, 24))
    vectors = rng.standard_normal((1800, 24)) + centres.repeat(200, 0)
    vectors[::3] = vectors[0]
    ids = np.arange(len(vectors))
    vectors_df = table(VECTOR_SCHEMA, zip(ids, vectors))
    queries_df = vectors_df.where("vec_id % 20 = 0")
    neighbours_df = nearest_neighbours(
        vectors_df, queries_df, cell_rows=100, sample_rows=sample_rows
    )
    recall, n_queries = compute_recall(neighbours_df, ids, vectors)
    assert recall >= 0.97 and n_queries == 90


def test_handles_edge_case_rows_ties_and_fewer_than_k_candidates(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [NAN, 1.0],
        [INF, 1.0],
        [0.0] * 3,
    ]
    rows = [
        (1, [1.0, 0.0]),
        (9, [1.0, 2.0]),
        (9, [1.0, 2.0]),
        (4, [1.0, -2.0]),
        (7, [1.0, 0.0]),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, 20)]
    vectors_df = table(f"{VECTOR_SCHEMA}, score int, cell int, id int", rows)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("NOT vec_id <=> 4 AND NOT vec_id <=> 7")
    )
    query_1_neighbours = [(1, 1, 7, 0.0), (1, 2, 4, 2.0), (1, 3, 9, 2.0)]
    assert_rows(
        neighbours_df,
        [*query_1_neighbours, (9, 1, 1, 2.0), (9, 2, 7, 2.0), (9, 3, 4, 4.0)],
    )


@pytest.mark.parametrize(
    ("odd", "reason"), [([1.0] * 3, "length"), ([-1e200, 1.0], "too large")]
)
def test_raises_on_dimension_mismatch_or_excessive_magnitude(table, odd, reason):
    vectors_df = table(VECTOR_SCHEMA, [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, odd)])
    with pytest.raises(ValueError, match=reason):
        nearest_neighbours(vectors_df, vectors_df.limit(1))


def test_empty_input_returns_no_neighbours(table):
    empty_df = table(VECTOR_SCHEMA, [])
    single_row_df = table(VECTOR_SCHEMA, [(1, [1.0])])
    assert (
        nearest_neighbours(empty_df, single_row_df).isEmpty()
        and nearest_neighbours(single_row_df, empty_df).isEmpty()
    )
