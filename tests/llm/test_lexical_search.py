"""Tests for dual-tree ranking against brute-force scoring of every item-document pair."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from doseledger.llm import dual_tree, lexical_search
from doseledger.llm.dual_tree import MaximaTree, TopKSearch, SparseRows
from doseledger.llm.lexical_search import Bm25, rank_documents
from doseledger.llm.runs import lengths_to_offsets
from tests.comparison import assert_rows
from tests.llm.corpus import TEXT_SCHEMA, EDGE_CASE_TEXTS, random_text
from tests.plans import intercept_plans

ITEM_SCHEMA = "item_id string, text string"


def extract_terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_bm25_ranking(docs, items, k=10, k1=8, b=75):
    docs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    total_terms = sum(tf.total() for _, tf in docs)
    doc_freq = Counter(term for _, tf in docs for term in tf)

    def score(terms, tf):
        length_norm = 100 - b + b * tf.total() * len(docs) // total_terms
        return sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term in terms
            if term in tf
        )

    for item_id, text in set(items):
        scores = sorted(
            (-score(extract_terms(text), tf), n) for n, tf in docs if n is not None
        )
        yield from (
            (item_id, rank, n, -s) for rank, (s, n) in enumerate(scores[:k], 1) if s
        )


def to_sparse_rows(matrix):
    rows, columns = np.nonzero(matrix)
    return SparseRows(
        lengths_to_offsets(np.bincount(rows)), columns, matrix[rows, columns]
    )


def make_topic_vectors(rng, n_rows):
    """Generate vectors that are each nonzero only in the dimensions of one of 20 disjoint topics."""
    topic_mask = np.arange(200) // 10 == rng.integers(20, size=(n_rows, 1))
    return topic_mask * rng.integers(1, 4, size=(n_rows, 200))


@pytest.mark.parametrize("portion", [50, 1 << 20])
def test_bounds_prune_most_pairs_and_preserve_exact_top_k(monkeypatch, portion):
    monkeypatch.setattr(dual_tree, "_PORTION", portion)
    rng = np.random.default_rng(5)
    items = make_topic_vectors(rng, 37)
    documents = make_topic_vectors(rng, 1001)
    ids = rng.permutation(1001) - 500
    search = TopKSearch(
        MaximaTree(to_sparse_rows(items), 200), 5, np.zeros(37, np.int64)
    )
    for rows in np.split(np.arange(1001), [1, 400]):
        search.offer(to_sparse_rows(documents[rows]), ids[rows])
    expected = {
        (item, ids[row], scores[row])
        for item, scores in enumerate(items @ documents.T)
        for row in np.lexsort((ids, -scores))[:5]
    }
    assert set(zip(*search.results())) == expected
    assert search.n_scored < 0.1 * 37 * 1001


@pytest.mark.parametrize(
    ("k", "bm25", "block"), [(10, Bm25(), 10**6), (2, Bm25(12, 100), 900)]
)
def test_rankings_match_reference_across_waves_and_blocks(
    table, monkeypatch, k, bm25, block
):
    monkeypatch.setattr(lexical_search, "_MIN_WAVE_DOCUMENTS", 20)
    monkeypatch.setattr(lexical_search, "_COUNTS_PER_TREE", 2000)
    texts = [random_text(n, 1 + n % 60, "abcD") for n in range(500)] + [
        random_text(7, 30, "abcD")
    ] * 250
    docs = list(enumerate(texts + EDGE_CASE_TEXTS, -20))
    queries = [random_text(n, 1 + n % 9, "Abcd") for n in range(20)] + [
        "unheard",
        "same SAME",
        *EDGE_CASE_TEXTS,
    ]
    items = [(f"item {n}", text) for n, text in enumerate(queries)]
    result = rank_documents(
        table(TEXT_SCHEMA, docs).repartition(3),
        table(ITEM_SCHEMA, items),
        k=k,
        bm25=bm25,
        block_bytes=block,
    )
    assert_rows(
        result, reference_bm25_ranking(docs, items, k, bm25.k1_tenths, bm25.b_percent)
    )


@pytest.mark.parametrize(("terms_per_scan", "n_scans"), [(1000, 1), (1, 3)])
def test_blocks_share_scan_within_term_limit(
    table, monkeypatch, terms_per_scan, n_scans
):
    docs = [(n, f"t{n % 12} " * (1 + n % 3) + f"other{n}") for n in range(40)]
    items = [(f"item {n}", f"t{n} absent{n}") for n in range(12)]
    plans = []
    limits = {"k": 2, "block_bytes": 200, "terms_per_scan": terms_per_scan}
    intercept_plans(monkeypatch, plans.append)
    result = rank_documents(
        table(TEXT_SCHEMA, docs), table(ITEM_SCHEMA, items), **limits
    )
    assert_rows(result, reference_bm25_ranking(docs, items, 2))
    assert sum("analyse_texts" in plan for plan in plans) == n_scans


def test_handles_long_text_duplicates_null_ids_and_column_collisions(table):
    docs = [
        (1, random_text(1, 800_000) + " needle"),
        (2, "needle"),
        (2, "needle"),
        (None, "needle hay"),
    ]
    items = [("a", "needle"), ("a", "needle"), (None, "NEEDLE, needle!"), ("b", "hay")]
    result = rank_documents(
        table(f"{TEXT_SCHEMA}, score int, tier int, vector int", docs),
        table(f"{ITEM_SCHEMA}, rank int, doc_id int", items),
    )
    assert_rows(result, reference_bm25_ranking(docs, items))
    assert result.count() == 6


@pytest.mark.parametrize(
    ("docs", "items"), [([], [("a", "x")]), ([(1, "x")], []), ([(1, "")], [("a", "x")])]
)
def test_inputs_without_terms_return_empty_result(table, docs, items):
    result = rank_documents(table(TEXT_SCHEMA, docs), table(ITEM_SCHEMA, items))
    assert result.isEmpty() and result.columns == ["item_id", "rank", "doc_id", "score"]
