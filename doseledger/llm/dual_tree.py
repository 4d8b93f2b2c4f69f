"""Exact maximum inner product search between two sets of sparse, non-negative integer vectors.

Each set is indexed in a tree whose nodes store the element-wise maximum of their subtree. The inner
product of an item node and a document node is therefore an upper bound on the score of every pair
below them. If it is less than the lowest k-th best score among those items, all those pairs are
pruned (Ram and Gray, "Maximum Inner-Product Search Using Cone Trees", 2012, with maxima in place of
cones).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from doseledger.llm.runs import lengths_to_offsets, lengths_to_run_ids, ranges, run_sums

_FAN_OUT = 4
# Odd multipliers, each giving a different pseudo-random permutation of the coordinates.
_MINHASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
# Approximate batch size for computing node pair bounds, counted in products and dense table cells.
_PORTION = 1 << 20


class SparseRows(NamedTuple):
    """Vectors in compressed sparse row (CSR) format, with distinct coordinates in each row."""

    edges: np.ndarray
    coordinates: np.ndarray
    values: np.ndarray

    def sizes(self, rows: np.ndarray) -> np.ndarray:
        """Return the number of stored entries in each of the given rows."""
        return self.edges[rows + 1] - self.edges[rows]

    def take(self, rows: np.ndarray) -> SparseRows:
        """Select the given rows, in the given order."""
        sizes = self.sizes(rows)
        indices = ranges(self.edges[rows], sizes)
        return SparseRows(
            lengths_to_offsets(sizes), self.coordinates[indices], self.values[indices]
        )

    def renumbered(self, numbers: np.ndarray) -> SparseRows:
        """Remap coordinates through the `numbers` lookup array, dropping those mapped to -1."""
        coordinates = numbers[self.coordinates]
        keep_mask = coordinates >= 0
        return SparseRows(
            lengths_to_offsets(keep_mask)[self.edges],
            coordinates[keep_mask],
            self.values[keep_mask],
        )


class MaximaTree:
    """A tree stored as `levels`, from the leaf vectors up to the root. Vectors must be non-empty.

    Vectors are sorted by the MinHash of their coordinates, so similar vectors share a node and its
    maxima give tight bounds. `order` holds each vector's original row index.
    """

    def __init__(self, rows: SparseRows, n_coordinates: int):
        self.n_coordinates = n_coordinates
        hashes = (rows.coordinates.astype(np.uint32) + 1) * _MINHASH_MULTIPLIERS[
            :, None
        ]
        self.order = np.lexsort(np.minimum.reduceat(hashes, rows.edges[:-1], axis=1))
        self.levels = [rows.take(self.order)]
        while self.n_nodes(-1) > 1:
            self.levels.append(self._parents(self.levels[-1]))

    def n_nodes(self, level: int) -> int:
        """Return the number of nodes at `level`."""
        return len(self.levels[level].edges) - 1

    def children(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of `nodes` and the number of children per node."""
        counts = np.minimum(self.n_nodes(level - 1) - nodes * _FAN_OUT, _FAN_OUT)
        return ranges(nodes * _FAN_OUT, counts), counts

    def _parents(self, nodes: SparseRows) -> SparseRows:
        keys = (
            lengths_to_run_ids(np.diff(nodes.edges)) // _FAN_OUT * self.n_coordinates
            + nodes.coordinates
        )
        sort_order = np.argsort(keys, kind="stable")
        group_starts = np.flatnonzero(np.diff(keys[sort_order], prepend=-1))
        parents, coordinates = np.divmod(
            keys[sort_order[group_starts]], self.n_coordinates
        )
        maxima = np.maximum.reduceat(nodes.values[sort_order], group_starts)
        return SparseRows(lengths_to_offsets(np.bincount(parents)), coordinates, maxima)


class _NodePairs(NamedTuple):
    """Pairs of an item node and a document node, from one level of each tree."""

    item_level: int
    document_level: int
    items: np.ndarray
    documents: np.ndarray


class TopKSearch:
    """Tracks the top-k documents seen so far for each item, breaking ties by smallest id.

    `floors` holds the minimum accepted score for each item, indexed by original row.
    `n_scored` counts the item-document pairs that could not be pruned.
    """

    def __init__(self, items: MaximaTree, k: int, floors: np.ndarray):
        self._items, self._k = items, k
        self._floors = np.maximum(floors[items.order], 1)
        self._scores, self._ids = np.zeros((2, len(floors), k), np.int64)
        self.n_scored = 0

    def offer(self, rows: SparseRows, doc_ids: np.ndarray) -> None:
        """Update the top-k with a batch of documents, using a depth-first dual-tree traversal."""
        documents = MaximaTree(rows, self._items.n_coordinates)
        doc_ids = doc_ids[documents.order]
        root = np.zeros(1, np.int64)
        stack = [
            _NodePairs(
                len(self._items.levels) - 1, len(documents.levels) - 1, root, root
            )
        ]
        while stack:
            pairs = stack.pop()
            bounds = self._products(pairs, documents)
            keep_mask = bounds >= self._weakest(pairs.item_level)[pairs.items]
            pairs = pairs._replace(
                items=pairs.items[keep_mask], documents=pairs.documents[keep_mask]
            )
            if pairs.item_level == pairs.document_level == 0:
                self.n_scored += len(bounds)
                self._record(pairs.items, doc_ids[pairs.documents], bounds[keep_mask])
            elif keep_mask.any():
                stack.extend(self._portions(self._split(pairs, documents)))

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the original item row, document id and score of every match."""
        items, ranks = np.nonzero(self._scores)
        return (
            self._items.order[items],
            self._ids[items, ranks],
            self._scores[items, ranks],
        )

    def _products(self, pairs: _NodePairs, documents: MaximaTree) -> np.ndarray:
        width = self._items.n_coordinates
        nodes, node_indices = np.unique(pairs.documents, return_inverse=True)
        doc_vectors = documents.levels[pairs.document_level].take(nodes)
        dense_docs = np.zeros(len(nodes) * width, np.int64)
        dense_docs[
            lengths_to_run_ids(np.diff(doc_vectors.edges)) * width
            + doc_vectors.coordinates
        ] = doc_vectors.values
        item_vectors = self._items.levels[pairs.item_level].take(pairs.items)
        flat_indices = (
            np.repeat(node_indices * width, np.diff(item_vectors.edges))
            + item_vectors.coordinates
        )
        return run_sums(
            dense_docs[flat_indices] * item_vectors.values, item_vectors.edges
        )

    def _weakest(self, level: int) -> np.ndarray:
        return np.minimum.reduceat(
            self._floors, np.arange(0, len(self._floors), _FAN_OUT**level)
        )

    def _split(self, pairs: _NodePairs, documents: MaximaTree) -> _NodePairs:
        """Descend one level in one tree, favouring items because they are short and overlap little."""
        item_level, document_level = pairs[:2]
        if item_level > 0 and item_level + 1 >= document_level:
            items, counts = self._items.children(item_level, pairs.items)
            return _NodePairs(
                item_level - 1, document_level, items, pairs.documents.repeat(counts)
            )
        nodes, counts = documents.children(document_level, pairs.documents)
        sort_order = np.argsort(nodes, kind="stable")
        items = pairs.items.repeat(counts)
        return _NodePairs(
            item_level, document_level - 1, items[sort_order], nodes[sort_order]
        )

    def _portions(self, pairs: _NodePairs) -> Iterator[_NodePairs]:
        is_new_node = np.diff(pairs.documents, prepend=-1) > 0
        n_products = self._items.levels[pairs.item_level].sizes(pairs.items)
        batch_ids = (
            np.cumsum(n_products + is_new_node * self._items.n_coordinates) // _PORTION
        )
        split_indices = np.flatnonzero(np.diff(batch_ids)) + 1
        for items, documents in zip(
            np.split(pairs.items, split_indices),
            np.split(pairs.documents, split_indices),
        ):
            yield pairs._replace(items=items, documents=documents)

    def _record(
        self, items: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        unique_items = np.unique(items)
        items = np.concatenate([items, unique_items.repeat(self._k)])
        doc_ids = np.concatenate([doc_ids, self._ids[unique_items].ravel()])
        scores = np.concatenate([scores, self._scores[unique_items].ravel()])
        sort_order = np.lexsort((doc_ids, -scores, items))
        top_k = sort_order[
            np.searchsorted(items[sort_order], unique_items)[:, None]
            + np.arange(self._k)
        ]
        self._ids[unique_items], self._scores[unique_items] = (
            doc_ids[top_k],
            scores[top_k],
        )
        self._floors[unique_items] = np.maximum(
            self._floors[unique_items], self._scores[unique_items, -1]
        )
