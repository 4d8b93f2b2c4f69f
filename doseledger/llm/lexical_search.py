"""Exact top-k BM25 retrieval over a whole corpus for many query items, using dual-tree search.

Scores are integers, so they do not depend on summation order. Given N documents with at least one
term, L terms in total, a document of length n, term frequency tf and document frequency df:

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    m      = 100 - b_percent + (b_percent * n * N) div L
    score  = the sum over the item's terms of weight * ((10^9 * tf) div (1000 * tf + k1_tenths * m))

One scan reduces each document to a vector of query term frequencies. For each block of items, tasks
then search the item tree against trees of their local documents, so documents are never shuffled.
The search runs in waves, each with sixteen times as many documents as the previous one. The current
k-th best scores are the pruning thresholds for every task in the next wave, which keeps the number
of emitted rows from growing with the number of tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doseledger.llm.dual_tree import MaximaTree, TopKSearch, SparseRows
from doseledger.llm.runs import to_list_array, lengths_to_offsets
from doseledger.llm.sampling import deterministic_uniform
from doseledger.llm.texts import (
    Analysis,
    alphanumeric_words,
    analyse_text,
    broadcast,
    whole_text,
)
from doseledger.operators.reshape import collect_distinct_values
from doseledger.scratch import materialize

_TERM_CHAR_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WAVE_GROWTH = 16
_MIN_WAVE_DOCUMENTS = 2000
_COUNTS_PER_TREE = 1 << 20
_RESULT_SCHEMA = "item bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters for term frequency saturation (k1) and document length normalisation (b)."""

    k1_tenths: int = 8
    b_percent: int = 75


@dataclass(frozen=True)
class _Bm25Scorer:
    """Computes IDF weights and saturated term frequencies from corpus statistics."""

    bm25: Bm25
    n_documents: int
    n_terms: int

    def weight(self, doc_freq: int) -> int:
        return math.floor(
            1000 * math.log((2 * self.n_documents + 2) / (2 * doc_freq + 1))
        )

    def saturated(self, counts: SparseRows, doc_lengths: np.ndarray) -> SparseRows:
        b, k1 = self.bm25.b_percent, self.bm25.k1_tenths
        # Use Python integers because the product can overflow 64 bits on a very large corpus.
        m = np.array(
            [
                100 - b + b * n * self.n_documents // self.n_terms
                for n in doc_lengths.tolist()
            ]
        )
        tf = counts.values.astype(np.int64)
        m = m.repeat(np.diff(counts.edges))
        return counts._replace(values=10**9 * tf // (1000 * tf + k1 * m))


def _term_counts(
    text_indices: np.ndarray, term_ids: np.ndarray, n_texts: int
) -> SparseRows:
    keys, counts = np.unique(text_indices << 32 | term_ids, return_counts=True)
    row_lengths = np.bincount(keys >> 32, minlength=n_texts)
    return SparseRows(
        lengths_to_offsets(row_lengths), keys.astype(np.int32), counts.astype(np.int32)
    )


def _find_term_indices(terms: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index in `vocabulary` of each of the distinct `terms`, or -1 if it is absent.

    The hash table is built only on `terms`, which is expected to be the smaller array.
    """
    matches = pc.index_in(vocabulary, terms)
    indices = np.full(len(terms), -1, np.int32)
    indices[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
    return indices


def _build_document_vectors(
    docs: DataFrame, terms: pa.Array, doc_id: str, text: str
) -> DataFrame:
    """Materialise each document's `n_terms` and its counts of `terms`, partitioned by `tier`.

    Tiers are sampled deterministically by id. Each is about a sixteenth the size of the one below.
    """
    load_terms = broadcast(docs.sparkSession, terms)

    def build_analyser() -> Analysis:
        query_terms = load_terms()

        def count_terms(texts: pa.Array) -> list:
            words = alphanumeric_words(texts)
            term_ids = _find_term_indices(words.vocabulary, query_terms)[words.ids]
            in_query = term_ids >= 0
            offsets, *arrays = _term_counts(
                words.owner[in_query], term_ids[in_query], len(texts)
            )
            doc_lengths = np.bincount(words.owner, minlength=len(texts))
            return [doc_lengths, *(to_list_array(array, offsets) for array in arrays)]

        return count_terms

    vector = analyse_text(
        text, "n_terms bigint, terms array<int>, counts array<int>", build_analyser
    )
    tier = F.floor(-F.log(float(_WAVE_GROWTH), 1 - deterministic_uniform(doc_id))).cast(
        "int"
    )
    vectors = docs.select(F.col(doc_id).cast("bigint"), vector, tier).toDF(
        "doc_id", "vector", "tier"
    )
    return materialize(vectors.select("doc_id", "vector.*", "tier"), "tier")


def _iter_wave_filters(tier_sizes: Mapping[int, int]) -> Iterator[Column]:
    """Yield a tier filter for each wave, smallest tiers first. Very small tiers share a wave."""
    tiers = []
    for tier in sorted(tier_sizes, reverse=True):
        tiers.append(tier)
        if tier_sizes[tier] >= _MIN_WAVE_DOCUMENTS or tier == min(tier_sizes):
            yield F.col("tier").isin(tiers)
            tiers = []


class _Corpus:
    """Materialised document vectors over `terms`, with the corpus statistics needed for scoring."""

    def __init__(
        self, docs: DataFrame, terms: pa.Array, bm25: Bm25, doc_id: str, text: str
    ):
        vectors = _build_document_vectors(docs, terms, doc_id, text).filter(
            "n_terms > 0"
        )
        tier_stats = (
            vectors.groupBy("tier").agg(F.count("*"), F.sum("n_terms")).collect()
        )
        self._terms, self._vectors = terms, vectors
        self._tier_sizes = {tier: size for tier, size, _ in tier_stats}
        self._scoring = _Bm25Scorer(
            bm25, sum(self._tier_sizes.values()), sum(n for *_, n in tier_stats)
        )

        # This collects at most one row per term to the driver.
        doc_freqs = (
            vectors.select(F.explode("terms").alias("term"))
            .groupBy("term")
            .count()
            .toArrow()
        )
        self._weights = np.zeros(len(terms), np.int64)
        weights = map(self._scoring.weight, doc_freqs["count"].to_pylist())
        self._weights[doc_freqs["term"].to_numpy()] = list(weights)

    def ranking(self, queries: pa.Array, k: int) -> DataFrame:
        """Return the top `k` documents for each query, with the query's index as `item`.

        Queries must contain only terms that this corpus was built with.
        """
        words = alphanumeric_words(queries)
        weights = self._weights[_find_term_indices(words.vocabulary, self._terms)]
        counts = _term_counts(words.owner, words.ids, len(queries))
        weighted = counts._replace(values=counts.values * weights[counts.coordinates])
        item_tree = MaximaTree(weighted, len(weights))
        thresholds = np.zeros(len(queries), np.int64)
        coordinates = (
            pc.index_in(self._terms, words.vocabulary).fill_null(-1).to_numpy()
        )

        rank = F.row_number().over(
            Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        )
        top_k = self._vectors.limit(0).selectExpr(
            "0L AS item", "doc_id", "0L AS score", "0 AS rank"
        )
        for wave_filter in _iter_wave_filters(self._tier_sizes):
            kth_results = top_k.filter(F.col("rank") == k).toArrow()
            thresholds[kth_results["item"].to_numpy()] = kth_results["score"].to_numpy()
            candidates = self._best_in_each_task(
                wave_filter, coordinates, item_tree, k, thresholds
            )
            ranked = candidates.union(top_k.drop("rank")).withColumn("rank", rank)
            top_k = materialize(ranked.filter(F.col("rank") <= k))
        return top_k

    def _best_in_each_task(
        self,
        wave_filter: Column,
        coordinates: np.ndarray,
        items: MaximaTree,
        k: int,
        thresholds: np.ndarray,
    ) -> DataFrame:
        """Return each partition's top `k` candidates per item for one wave.

        `coordinates` maps each term to its index in the item tree, or -1 if it is absent.
        """
        load_state = broadcast(
            self._vectors.sparkSession, (coordinates, items, k, thresholds)
        )
        scorer = self._scoring

        def search_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            term_mapping, *search_args = load_state()
            search = TopKSearch(*search_args)
            for batch in batches:
                row_lengths = pc.list_value_length(batch["terms"]).to_numpy()
                flattened = (
                    batch[name].flatten().to_numpy() for name in ("terms", "counts")
                )
                counts = SparseRows(
                    lengths_to_offsets(row_lengths), *flattened
                ).renumbered(term_mapping)
                doc_ids = batch["doc_id"].to_numpy()
                doc_lengths = batch["n_terms"].to_numpy()
                matching_rows = np.flatnonzero(np.diff(counts.edges))
                tree_ids = counts.edges[matching_rows] // _COUNTS_PER_TREE
                for tree_id in np.unique(tree_ids):
                    rows = matching_rows[tree_ids == tree_id]
                    search.offer(
                        scorer.saturated(counts.take(rows), doc_lengths[rows]),
                        doc_ids[rows],
                    )
            yield pa.record_batch(list(search.results()), ["item", "doc_id", "score"])

        candidates = self._vectors.filter(wave_filter).filter(
            "doc_id IS NOT NULL AND size(terms) > 0"
        )
        return candidates.mapInArrow(search_documents, _RESULT_SCHEMA)


def _partition_items(queries: DataFrame, k: int, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the items into materialised blocks and return the non-empty ones."""
    # Include the memory that each item's top-k results use in every task.
    total_bytes = queries.agg(F.sum(F.octet_length("text") + 16 * k)).first()[0] or 1
    block = F.pmod(F.xxhash64("item_id", "text"), math.ceil(total_bytes / block_bytes))
    partitioned = materialize(queries.withColumn("block", block), "block")
    return [
        partitioned.filter(F.col("block") == block_id)
        for block_id in collect_distinct_values(partitioned, "block")
    ]


def _plan_scans(
    blocks: Iterable[DataFrame], max_terms: int
) -> Iterator[tuple[pa.Array, list[DataFrame]]]:
    """Group consecutive blocks into corpus scans and yield each scan's distinct terms and blocks.

    A scan has at most `max_terms` terms, unless a single block exceeds that limit.
    """
    terms = pa.array([], pa.large_string())
    scan_blocks = []
    for block in blocks:
        block_terms = alphanumeric_words(
            block.toArrow()["text"].combine_chunks()
        ).vocabulary
        merged_terms = pc.unique(pa.concat_arrays([terms, block_terms]))
        if scan_blocks and len(merged_terms) > max_terms:
            yield terms, scan_blocks
            merged_terms, scan_blocks = block_terms, []
        terms = merged_terms
        scan_blocks = [*scan_blocks, block]
    if scan_blocks:
        yield terms, scan_blocks


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    *,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    block_bytes: int = 16 << 20,
    terms_per_scan: int = 4_000_000,
    item_id: str = "item_id",
    item_text: str = "text",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each item's top `k` documents with a positive score: item_id, rank, doc_id and score.

    Terms are sequences of letters, digits and non-ASCII characters, with A-Z lowercased. A term
    repeated in an item counts each time. Ranks start at 1, and ties are broken by ascending
    `doc_id`, which must be an integer. Items are broadcast in blocks of about `block_bytes` of
    text. The blocks share one corpus scan, with an additional scan only for every
    `terms_per_scan` distinct item terms.

    Null and empty texts have no terms, and long texts are not truncated. `docs` is not
    deduplicated; a document with a null id counts towards corpus statistics but is not ranked.
    `items` is deduplicated by id and text. Other columns are not read, and the result is empty if
    either input is empty.
    """
    if k < 1 or bm25.k1_tenths < 0 or not 0 <= bm25.b_percent <= 100:
        raise ValueError(
            "k must be positive, k1 not negative, and b between 0 and 100 percent"
        )
    queries = items.select(
        F.col(item_id).alias("item_id"), whole_text(item_text).alias("text")
    )
    blocks = _partition_items(
        queries.filter(F.col("text").rlike(_TERM_CHAR_PATTERN)).distinct(),
        k,
        block_bytes,
    )

    rankings = [
        queries.limit(0).selectExpr(
            "item_id", "0 AS rank", "0L AS doc_id", "0L AS score"
        )
    ]
    for terms, scan_blocks in _plan_scans(blocks, terms_per_scan):
        corpus = _Corpus(docs, terms, bm25, doc_id, text)
        for block in (block_df.toArrow() for block_df in scan_blocks):
            ranked = corpus.ranking(block["text"].combine_chunks(), k)
            id_mapping = pa.table(
                {"item": np.arange(len(block)), "item_id": block["item_id"]}
            )
            ranked_with_ids = ranked.join(
                docs.sparkSession.createDataFrame(id_mapping), "item"
            )
            rankings.append(materialize(ranked_with_ids.select(rankings[0].columns)))
    return reduce(DataFrame.union, rankings)
