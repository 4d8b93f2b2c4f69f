"""Test SimHash fingerprints, the grid join and connected components against brute force."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from doseledger.llm.popcount_grid import embedding, grid_masks, find_spanning_edges
from doseledger.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.comparison import assert_rows, to_tuples
from tests.llm.corpus import TEXT_SCHEMA, EDGE_CASE_TEXTS, random_text


def plain_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def flip_random_bits(rng, bits, n_flips, positions=range(64)):
    return bits ^ sum(1 << position for position in rng.sample(positions, n_flips))


def test_fingerprint_does_not_truncate_very_long_text():
    text = f"{'early words repeat ' * 90_000} {'later ones outnumber them ' * 120_000}"
    assert fingerprint(text.encode()) % 2**64 == plain_fingerprint(text)


def test_embedding_encodes_popcount_of_each_segment(table):
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(50))]
    fingerprints_df = table(
        "bits bigint", [(to_signed_int64(bits),) for bits in fingerprints]
    )
    for bits, popcounts in to_tuples(
        fingerprints_df.select("bits", embedding(F.col("bits")))
    ):
        for offset in range(0, 64, 2):
            assert (
                popcounts >> offset & 3
                == (0b00, 0b01, 0b11)[(bits >> offset & 3).bit_count()]
            )


@pytest.mark.parametrize("n_points", [0, 10**7, 10**9, 10**12])
def test_any_four_axes_are_excluded_by_some_grid_mask(n_points):
    rng = random.Random(0)
    masks = grid_masks(n_points, 4)
    assert len(masks) <= 210
    for _ in range(2000):
        changed_bits = sum(3 << 2 * axis for axis in rng.sample(range(32), 4))
        assert any(mask & changed_bits == 0 for mask in masks)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "radius, strip_rows", [(0, 512), (2, 512), (4, 512), (4, 8), (6, 16)]
)
def test_spanning_edges_yield_same_components_as_brute_force(table, radius, strip_rows):
    rng, fingerprints = random.Random(radius), set()
    for _ in range(60):
        bits = rng.getrandbits(64)
        fingerprints |= {
            bits := flip_random_bits(rng, bits, rng.randint(1, radius + 2))
            for _ in range(6)
        }
    fingerprints |= {
        flip_random_bits(rng, bits, rng.randint(0, 5), range(50, 64))
        for _ in range(400)
    }
    # These fingerprints share an embedding, although most are far apart in Hamming distance.
    fingerprints |= {
        sum(rng.choice([1, 2]) << 2 * axis for axis in range(32)) for _ in range(50)
    }
    fingerprints = [to_signed_int64(bits) for bits in fingerprints]
    fingerprints_df = table("fingerprint bigint", [(bits,) for bits in fingerprints])
    edges = to_tuples(find_spanning_edges(fingerprints_df, radius, strip_rows))
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, pairs_within_radius(fingerprints, radius)
    )
    assert len(edges) <= 7 * len(fingerprints)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_near_duplicate_groups_match_brute_force(table):
    rng = random.Random(0)
    words = random_text(0, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, 30) for seed in range(20)),
        *["A b C d e"] * 600,
        "a B  c\nd E",
    ]
    for edit in range(60):
        words[rng.randrange(len(words))] = f"edit{edit}"
        texts.append(" ".join(words))
    rows = [(1000 - i, text) for i, text in enumerate(texts)]
    rows += [rows[10], (rows[11][0], "another text under a taken id")]
    fingerprints = [plain_fingerprint(text) for _, text in rows]
    groups = reference_connected_components(
        fingerprints, pairs_within_radius(set(fingerprints), 4)
    )
    assert max(map(len, groups.values())) > 10
    member_ids = {
        bits: [
            row[0]
            for row, row_bits in zip(rows, fingerprints)
            if row_bits in groups[bits]
        ]
        for bits in groups
    }
    assert_rows(
        near_duplicate_groups(
            table(f"{TEXT_SCHEMA}, fingerprint int, id int, root int", rows)
        ),
        [
            (row[0], f"{bits:016x}", min(member_ids[bits]), len(member_ids[bits]))
            for row, bits in zip(rows, fingerprints)
        ],
    )


def test_component_id_is_null_only_when_all_member_ids_are_null(table):
    groups_df = near_duplicate_groups(
        table(TEXT_SCHEMA, [(None, "a"), (5, "a"), (None, "b")])
    )
    assert_rows(
        groups_df.select("doc_id", "component_id"), [(None, 5), (5, 5), (None, None)]
    )


def test_deduplication_keeps_exactly_one_row_per_group(table):
    rows = [(3, "a b"), (2, "A  B"), (None, "a b"), (None, "alone"), (7, None), (8, "")]
    rows += [(4, "twice")] * 2 + [
        (5, "tie", 1),
        (5, "tie", 2),
        (5, "same id, other text"),
    ]
    docs = table(f"{TEXT_SCHEMA}, identity int, document map<int, int>", rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(2, "A  B"), (None, "alone"), (7, None), (4, "twice"), (5, "tie"), rows[-1]],
    )


def test_texts_are_shuffled_once_and_never_aggregated(table):
    deduplicated_df = drop_near_duplicates(
        table(TEXT_SCHEMA, [(1, "a b"), (2, "A b"), (2, "A b"), (3, "c")])
    )
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange hashpartitioning") == 2
    ), "one for texts and one for decisions"
    assert "Aggregate" not in plan
    assert_rows(deduplicated_df.select("doc_id"), [(1,), (3,)])


def test_empty_input_returns_no_groups(table):
    assert near_duplicate_groups(table(TEXT_SCHEMA, [])).isEmpty()
