"""An array-backed Aho-Corasick automaton over word IDs that matches sliding windows of passages.

Windows overlap, so an explicit trie would store every word many times. Instead, the passages are
stored once as a single sequence, and a state is an n-gram identified by the `start` and `depth`
(length) of its first occurrence. Every n-gram up to the window size is a state, so:

- The goto function either advances in the sequence or follows a *branch* to the first occurrence
  of the extended n-gram. There is at most one branch per position.
- The failure link drops the first word. It only has to look up whether the suffix occurs earlier.

Memory use is about 40 bytes per passage word.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from doseledger.llm.runs import lengths_to_offsets, lengths_to_run_ids, ranges

# Sentinel for out-of-vocabulary words in scanned text. Also separates consecutive texts.
UNKNOWN = -1

_PASSAGE_SEPARATOR = -2
_LANE_WORDS = 128


def _find_repeated_ngrams(
    words: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to `window`, yield repeated n-gram positions and their first occurrences."""
    positions = np.flatnonzero(words >= 0)
    first_pos = np.zeros_like(positions)
    for depth in range(window):
        in_passage = words[positions + depth] >= 0
        positions, keys = (
            positions[in_passage],
            (first_pos << 32 | words[positions + depth])[in_passage],
        )
        _, indices, inverse, counts = np.unique_all(keys)
        positions, first_pos = (
            positions[counts[inverse] > 1],
            positions[indices[inverse]][counts[inverse] > 1],
        )
        yield positions[first_pos < positions].astype(np.int32), first_pos[
            first_pos < positions
        ].astype(np.int32)


class WordAutomaton:
    """Matches *patterns*: `window` consecutive words of a passage, or an entire shorter passage."""

    def __init__(self, arrays: Mapping[str, np.ndarray], window: int):
        self.arrays, self._window = dict(arrays), window

    @classmethod
    def build(
        cls, words: np.ndarray, lengths: np.ndarray, window: int
    ) -> WordAutomaton:
        """Build an automaton from the concatenated `words` of passages with the given `lengths`."""
        sequence = np.insert(
            words.astype(np.int32), lengths_to_offsets(lengths), _PASSAGE_SEPARATOR
        )
        if len(sequence) ** 2 * (window + 1) >= 2**63:
            raise ValueError("the passages are too long for windows of this length")
        automaton = cls({"words": sequence}, window)
        automaton._add_links()
        automaton._add_patterns(lengths_to_offsets(lengths + 1)[:-1] + 1, lengths)
        return automaton

    def _add_links(self) -> None:
        words = self.arrays["words"]
        repeats = list(_find_repeated_ngrams(words, self._window))
        n_repeated = np.zeros(len(words), np.int32)
        for positions, _ in repeats:
            n_repeated[positions] += 1
        offsets = lengths_to_offsets(n_repeated)
        first_occurrences = np.zeros(offsets[-1], np.int32)
        for depth, (positions, first_pos) in enumerate(repeats):
            first_occurrences[offsets[positions] + depth] = first_pos
        self.arrays |= {
            "earlier": first_occurrences,
            "earlier_edges": offsets.astype(np.uint32),
        }

        positions = np.flatnonzero(n_repeated < self._window)
        positions = positions[words[positions + n_repeated[positions]] >= 0]
        depths = n_repeated[positions]
        keys = self._arc(
            self._first(positions, depths), depths, words[positions + depths]
        )
        sort_order = np.argsort(keys)
        self.arrays |= {
            "branches": keys[sort_order],
            "targets": positions[sort_order].astype(np.int32),
        }

    def _add_patterns(self, starts: np.ndarray, lengths: np.ndarray) -> None:
        sizes = np.minimum(lengths, self._window)
        n_patterns = np.where(lengths > 0, lengths - sizes + 1, 0)
        depths = sizes.repeat(n_patterns)
        states = self._state(self._first(ranges(starts, n_patterns), depths), depths)
        sort_order = np.argsort(states, kind="stable")
        passage_ids = lengths_to_run_ids(n_patterns)[sort_order].astype(np.int32)
        self.arrays |= {"patterns": states[sort_order], "passages": passage_ids}

        # Store the minimum pattern length per end position so most states skip their output chain.
        positions = np.arange(len(self.arrays["words"]))
        min_lengths = np.full(
            len(positions) + 1, self._window, np.min_scalar_type(self._window)
        )
        for size in np.unique(sizes[(0 < sizes) & (sizes < self._window)])[::-1]:
            states = self._state(self._first(positions, size), size)
            min_lengths[positions[self._is_pattern(states)] + size] = size
        self.arrays["shortest"] = min_lengths

    def _state(self, starts: np.ndarray, depths: np.ndarray) -> np.ndarray:
        return starts * (self._window + 1) + depths

    def _arc(
        self, starts: np.ndarray, depths: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        return self._state(starts, depths) * len(self.arrays["words"]) + words

    def _first(self, starts: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return each n-gram's first position. The empty n-gram is the root, at position 0."""
        offsets = self.arrays["earlier_edges"]
        indices = offsets[starts] + (depths - 1)
        first_pos = starts * (depths > 0)
        is_repeated = (depths > 0) & (indices < offsets[starts + 1])
        first_pos[is_repeated] = self.arrays["earlier"][indices[is_repeated]]
        return first_pos

    def _failed(
        self, starts: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._first(starts + 1, depths - 1), depths - 1

    def _find(self, name: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = np.searchsorted(self.arrays[name], keys).clip(
            max=len(self.arrays[name]) - 1
        )
        return indices, self.arrays[name][indices] == keys

    def _is_pattern(self, states: np.ndarray) -> np.ndarray:
        return self._find("patterns", states)[1]

    def _step(self, starts: np.ndarray, depths: np.ndarray, words: np.ndarray) -> None:
        """Advance each state by one word in place, following failure links as needed.

        The loop terminates because the root has a transition for every known word.
        """
        starts[words == UNKNOWN] = depths[words == UNKNOWN] = 0
        pending = np.flatnonzero(words != UNKNOWN)
        while len(pending):
            start = starts[pending]
            depth = depths[pending]
            word = words[pending]
            branch_indices, has_branch = self._find(
                "branches", self._arc(start, depth, word)
            )
            matches_next = (depth < self._window) & (
                self.arrays["words"][start + depth] == word
            )
            can_advance = matches_next | has_branch
            starts[pending[has_branch]] = self.arrays["targets"][
                branch_indices[has_branch]
            ]
            depths[pending[can_advance]] += 1
            pending = pending[~can_advance]
            starts[pending], depths[pending] = self._failed(
                start[~can_advance], depth[~can_advance]
            )

    def scan(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the exclusive end position, length and state of every pattern match in `words`.

        The input is split into lanes that advance in lockstep. A state depends on at most `window`
        words, so each lane recovers its initial state by overlapping the preceding `window - 1`.
        """
        matches = [np.zeros((3, 0), np.int64)]
        if not len(words) or not len(self.arrays["patterns"]):
            return tuple(matches[0])
        overlap = self._window - 1
        padded = np.pad(
            words, (overlap, -len(words) % _LANE_WORDS), constant_values=UNKNOWN
        )
        lanes = sliding_window_view(padded, overlap + _LANE_WORDS)[::_LANE_WORDS]
        current_states = np.zeros((2, len(lanes)), np.int64)
        visited_states = np.empty((2, len(lanes), _LANE_WORDS), np.int64)
        for position, column in enumerate(lanes.T, -overlap):
            self._step(*current_states, np.ascontiguousarray(column))
            visited_states[:, :, max(position, 0)] = current_states

        starts, depths = visited_states.reshape(2, -1)
        ends = np.arange(1, len(starts) + 1)
        min_lengths = self.arrays["shortest"][starts + depths]
        while len(active := np.flatnonzero(depths >= min_lengths)):
            ends = ends[active]
            min_lengths = min_lengths[active]
            starts, depths = starts[active], depths[active]
            states = self._state(starts, depths)
            matches.append(
                np.stack([ends, depths, states])[:, self._is_pattern(states)]
            )
            starts, depths = self._failed(starts, depths)
        return tuple(np.concatenate(matches, axis=1))

    def passages_of(self, states: np.ndarray) -> np.ndarray:
        """Return the distinct IDs of passages that have any of `states` as a pattern."""
        states = np.unique(states)
        patterns = self.arrays["patterns"]
        starts = np.searchsorted(patterns, states)
        ends = np.searchsorted(patterns, states, "right")
        return np.unique(self.arrays["passages"][ranges(starts, ends - starts)])
