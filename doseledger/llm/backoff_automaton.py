"""A weighted automaton for the part of an n-gram model reachable from one block of texts.

A state is a history of words. Its arcs are the words seen after that history, and its failure arc
leads to the history one word shorter. Probabilities are smoothed with a Dirichlet prior based on
the shorter history (MacKay and Peto, "A Hierarchical Dirichlet Language Model", 1995):

    P(w | h) = (count(h w) + prior * P(w | shorter h)) / (count(h) + prior)

The backoff weight is therefore prior / (count(h) + prior), every state's probabilities sum to one,
and a block's automaton needs only the corpus counts of the n-grams in that block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from doseledger.llm.runs import argsort_keys
from doseledger.llm.texts import split_words, encode_utf8

# The end-of-text token. It is also the history of the next text's first word.
END_TOKEN = 1

_ROOT = 0
_LANE_TOKENS = 256
_NGRAMS_PER_BATCH = 1 << 16
_ODD_MULTIPLIER = np.uint64(0x9E37_79B9_7F4A_7C15)


def _dense_rank_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense rank of each key, and the index of one occurrence of each rank."""
    sort_order = argsort_keys(keys).astype(np.int32)
    keys = keys[sort_order]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    ranks = np.empty_like(sort_order)
    ranks[sort_order] = np.cumsum(is_first, dtype=np.int32) - 1
    return ranks, sort_order[is_first]


class NgramTrie:
    """A trie of the distinct n-grams in a block of texts, concatenated into `tokens`.

    `END_TOKEN` precedes the first text and follows each text, and no n-gram crosses it. Node 0 is
    the empty n-gram. The others are ordered by length, then by `prefix` and last `word`, so a
    word's ID equals its node ID. `prefix` and `suffix` are the nodes without the last and the
    first word, respectively.
    """

    def __init__(self, texts: pa.Array, in_training: np.ndarray, order: int):
        self._read(texts)
        # Arrow's pool would retain the memory of the split words, which the next steps need.
        pa.default_memory_pool().release_unused()
        train_mask = np.concatenate([[False], np.repeat(in_training, self.n_tokens)])
        self.word = np.arange(len(self._word_hashes), dtype=np.int32)
        self.prefix = self.suffix = np.full_like(self.word, _ROOT)
        self.train_count = np.bincount(
            self.tokens[train_mask], minlength=len(self)
        ).astype(np.int32)
        self.level_ends = [len(self)]

        nodes = self.tokens.copy()
        can_extend = np.ones(len(self.tokens), bool)
        can_extend[0] = False
        for _ in range(1, order):
            self._add_level(
                nodes, np.flatnonzero(can_extend).astype(np.int32), train_mask
            )
            can_extend[1:] = can_extend[:-1] & (self.tokens[:-1] != END_TOKEN)

    def __len__(self) -> int:
        return len(self.word)

    def _read(self, texts: pa.Array) -> None:
        words = split_words(pc.ascii_lower(texts))
        n_words = np.bincount(words.owner, minlength=len(texts))
        self.tokens = np.insert(
            words.ids + END_TOKEN + 1, np.append(0, np.cumsum(n_words)), END_TOKEN
        )
        self.n_tokens = n_words + 1
        word_bytes = [b"", b" ", *encode_utf8(words.vocabulary)]
        self._word_hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, word_bytes), np.uint64
        )

    def _add_level(
        self, nodes: np.ndarray, positions: np.ndarray, train_mask: np.ndarray
    ) -> None:
        """Add the next-order n-grams ending at `positions`, and update `nodes` there in place."""
        ranks, first_indices = _dense_rank_keys(
            self.label(nodes[positions - 1], self.tokens[positions])
        )
        first_node = len(self)
        ngram_ends = positions[first_indices]
        counts = np.bincount(
            ranks[train_mask[positions]], minlength=len(ngram_ends)
        ).astype(np.int32)
        self.train_count = np.append(self.train_count, counts)
        self.prefix = np.append(self.prefix, nodes[ngram_ends - 1])
        self.suffix = np.append(self.suffix, nodes[ngram_ends])
        self.word = np.append(self.word, self.tokens[ngram_ends])
        self.level_ends.append(len(self))
        nodes[positions] = first_node + ranks

    def label(self, prefixes: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Encode each (prefix node, next word) pair as one integer that sorts in node order."""
        return prefixes.astype(np.int64) * len(self._word_hashes) + words

    def longer_ngrams(self) -> Iterator[slice]:
        """Yield batches of nodes with two or more words, each after its prefixes and suffixes."""
        for start, end in pairwise(self.level_ends):
            for batch_start in range(start, end, _NGRAMS_PER_BATCH):
                yield slice(batch_start, min(batch_start + _NGRAMS_PER_BATCH, end))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each n-gram that is stable across blocks."""
        hashes = self._word_hashes[self.word]
        for nodes in self.longer_ngrams():
            prefix_hashes = hashes[self.prefix[nodes]] * _ODD_MULTIPLIER
            hashes[nodes] += prefix_hashes ^ prefix_hashes >> np.uint64(32)
        return hashes

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values within each text."""
        return np.add.reduceat(values[1:], np.cumsum(self.n_tokens) - self.n_tokens)


class BackoffAutomaton:
    """A weighted automaton built from a trie's n-grams and their corpus `counts`.

    Each n-gram seen in the corpus is an arc from its prefix, and also a state unless it is of the
    highest order. The root has an arc for every word, with a pseudocount of 0.5. Out-of-vocabulary
    words share one more pseudocount of 0.5 and lead back to the root.
    """

    def __init__(
        self,
        trie: NgramTrie,
        counts: np.ndarray,
        n_tokens: int,
        n_words: int,
        prior: float,
    ):
        self._order = len(trie.level_ends)
        self._counts = counts
        self._prior = prior
        self._label = trie.label
        self._labels = trie.label(trie.prefix, trie.word)
        self._failure_targets = trie.suffix
        self._is_arc = (counts > 0) | (trie.prefix == _ROOT)
        self._probabilities = (counts + 0.5) / (n_tokens + 0.5 * (n_words + 1))

        is_state = (counts > 0) & ((trie.word != END_TOKEN) | (trie.prefix == _ROOT))
        is_state[[0, *trie.level_ends][-2] :] = False
        self._targets = np.where(is_state, np.arange(len(trie), dtype=np.int32), _ROOT)
        for nodes in trie.longer_ngrams():
            suffixes = trie.suffix[nodes]
            history_counts = counts[trie.prefix[nodes]]
            smoothed_counts = counts[nodes] + prior * self._probabilities[suffixes]
            self._probabilities[nodes] = smoothed_counts / (history_counts + prior)
            np.copyto(
                self._targets[nodes], self._targets[suffixes], where=~is_state[nodes]
            )

    def root_weights(self, words: np.ndarray) -> np.ndarray:
        """Return the unigram log10 probability of each word."""
        return np.log10(self._probabilities[words])

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance `states` in place, backing off until arcs match; return summed log10 weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            # Looking up arcs in sorted order is much faster because of cache locality.
            pending = pending[
                argsort_keys(self._label(states[pending], words[pending]))
            ]
            current_states = states[pending]
            labels = self._label(current_states, words[pending])
            arc = np.searchsorted(self._labels, labels).clip(max=len(self._labels) - 1)
            has_arc = (self._labels[arc] == labels) & self._is_arc[arc]
            backoff_weights = self._prior / (self._counts[current_states] + self._prior)
            weights[pending] += np.log10(
                np.where(has_arc, self._probabilities[arc], backoff_weights)
            )
            states[pending] = np.where(
                has_arc, self._targets[arc], self._failure_targets[current_states]
            )
            pending = pending[~has_arc]
        return weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a stream, given the preceding tokens.

        The stream is split into vectorized lanes. A state depends only on the last `order - 1`
        tokens, so each lane recovers its initial state by starting that many tokens early.
        """
        overlap = self._order - 1
        padded = np.pad(
            tokens, (overlap, -len(tokens) % _LANE_TOKENS), constant_values=END_TOKEN
        )
        lanes = sliding_window_view(padded, overlap + _LANE_TOKENS)[::_LANE_TOKENS]
        states = np.full(len(lanes), _ROOT)
        weights = np.empty((len(lanes), _LANE_TOKENS))
        for position, words in enumerate(lanes.T, -overlap):
            weights[:, max(position, 0)] = self._step(states, words)
        return weights.ravel()[: len(tokens)]
