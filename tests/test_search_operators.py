"""Tests for operators that avoid all-pairs comparisons, checked against brute-force results."""

import random
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from doseledger.operators import edit_distance
from doseledger.operators.components import find_component_roots, with_min_neighbour
from doseledger.operators.edit_distance import (
    generate_candidate_pairs,
    match_within_two_edits,
)
from doseledger.operators.neighbours import find_nearest_neighbours
from tests.comparison import assert_rows


def test_finds_connected_components_in_chain_and_star_graphs(table):
    rng = random.Random(4)
    chain = rng.sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(300, 400)),
        (1, 2),
        (2, 1),
        (7, 7),
    ]
    expected = [(n, 100) for n in range(101, 160)] + [
        (n, 300) for n in [*range(301, 400), 500]
    ]
    assert_rows(
        find_component_roots(table("a int, b int", edges), "a", "b"),
        [*expected, (2, 1)],
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_high_degree_node_edges_are_spread_across_partitions(table):
    edges = [*((0, n) for n in range(1, 701)), (5, 3), (5, 9)]
    degrees = table("node int, degree int, smallest int", [(0, 700, 1), (5, 2, 3)])
    result = with_min_neighbour(
        table("node int, neighbour int", edges), degrees, hub_degree=100
    )
    assert_rows(
        result, [(node, neighbour, 3 if node else 1) for node, neighbour in edges]
    )
    partition_assignments = result.withColumn("task", F.spark_partition_id()).toPandas()
    assert partition_assignments["task"].value_counts().max() < 150


def levenshtein(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, start=1):
        previous, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(previous[j] + (a != b), previous[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize("pairs_per_text", [16, 0.9])
def test_finds_all_matches_within_two_edits_regardless_of_blocking_key_refinement(
    table, monkeypatch, pairs_per_text
):
    monkeypatch.setattr(edit_distance, "_PAIRS_PER_TEXT", pairs_per_text)
    rng = random.Random(5)

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", "a", "b"])
            n_deleted = rng.randrange(2)
            text = text[:position] + inserted + text[position + n_deleted :]
        return text

    lengths = [1, 2, 3, 4, 7, 12, 31, 32, 33, 34, 70] * 3
    targets = {"".join(rng.choices("abc", k=length)) for length in lengths}
    probes = {apply_random_edits(target) for target in sorted(targets) * 12}
    candidates = [(p, t) for p in probes for t in targets if abs(len(p) - len(t)) <= 2]
    expected = [
        (p, t, distance) for p, t in candidates if (distance := levenshtein(p, t)) <= 2
    ]
    input_dfs = (
        table("text string", [(text,) for text in texts]) for texts in (probes, targets)
    )
    assert_rows(match_within_two_edits(*input_dfs), expected)


def test_long_common_prefix_does_not_generate_all_candidate_pairs(table):
    rng = random.Random(6)
    names = [
        "republicof" * 13 + "".join(rng.choices(ascii_lowercase, k=8))
        for _ in range(600)
    ]
    probes = [*names[:300], f"x{names[-1][1:-1]}"]
    targets = names[300:]
    input_dfs = [
        table("text string", [(text,) for text in texts]) for texts in (probes, targets)
    ]
    assert generate_candidate_pairs(*input_dfs).count() < 1_000
    assert_rows(match_within_two_edits(*input_dfs), [(probes[-1], names[-1], 2)])


@pytest.mark.parametrize("count", [0, 1, 4, 400])
def test_nearest_neighbours_are_exact_with_duplicate_points_and_outliers(table, count):
    coords = np.random.default_rng(6).normal(size=(count, 3)).round(1)
    coords[: count // 3] = 0.5
    coords[count - 1 :] = 40
    names = [f"P{i * 7919 % 1000:03}" for i in range(count)]
    expected = []
    for name, point in zip(names, coords):
        distances = np.sqrt(((coords - point) ** 2).sum(axis=1))
        neighbours = sorted(pair for pair in zip(distances, names) if pair[1] != name)
        expected += [
            (name, rank, neighbour, d)
            for rank, (d, neighbour) in enumerate(neighbours[:5], start=1)
        ]
    points = table("name string, x double, y double, z double", zip(names, *coords.T))
    assert_rows(
        find_nearest_neighbours(points, "name", "xyz", 5, leaf_size=8, fan_out=4),
        expected,
    )
