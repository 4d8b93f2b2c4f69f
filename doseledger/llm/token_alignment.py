"""Aligning two tokenizers' tokens of the same text, by pointer jumping.

Tokens that share a byte belong to one *group*, and so a group ends wherever both tokenizers end a
token. Each token points to the farthest-right token of the other tokenizer that it overlaps. These
pointers lead to the end of the group, and replacing every pointer by its target's pointer halves
the way there. A few such passes over all tokens at once label even a very long group.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from doseledger.llm.runs import (
    to_list_array,
    lengths_to_offsets,
    concat_runs,
    lengths_to_run_ids,
    ranges,
    run_sums,
)
from doseledger.llm.texts import broadcast, with_analysis
from doseledger.llm.token_links import ID_BITS, merge_links, pack_links
from doseledger.llm.vocabularies import TokenizerFile, Tokens, encode_with_vocabularies

COLUMNS = {
    "n_a": "bigint",
    "n_b": "bigint",
    "n_groups": "bigint",
    "n_links": "bigint",
    "groups": "array<struct<start: bigint, end: bigint, a: array<int>, b: array<int>>>",
    "notation": "string",
    "links": "binary",
}

# What follows an id in the notation: within a side, between sides, between groups, and at the end.
_MARKS = (",", "|", ";", "")
_SLICE_BYTES = 512 << 10
_WORD_SEPARATOR_PATTERN = re.compile(r"(?<=\S) (?=\S)")
_ID_MASK = (1 << ID_BITS) - 1


def group_labels(
    a_lengths: np.ndarray, b_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The group, from 0, of each token of two sequences that cover the same bytes."""
    n_a = len(a_lengths)
    a_to_b = lengths_to_run_ids(b_lengths)[np.cumsum(a_lengths) - 1]
    b_to_a = lengths_to_run_ids(a_lengths)[np.cumsum(b_lengths) - 1]
    # A group's last two tokens point at each other. That of the first sequence is its terminal.
    own = np.arange(n_a)
    is_terminal = b_to_a[a_to_b] == own
    successors = np.concatenate([np.where(is_terminal, own, a_to_b + n_a), b_to_a])
    moving = np.flatnonzero(successors[successors] != successors)
    while len(moving):
        successors[moving] = reached = successors[successors[moving]]
        moving = moving[successors[reached] != reached]
    labels = (np.cumsum(is_terminal) - 1)[successors]
    return labels[:n_a], labels[n_a:]


class _GroupedTokens:
    """One tokenizer's tokens, by group."""

    def __init__(self, tokens: Tokens, labels: np.ndarray):
        self.tokens, self.labels = tokens, labels
        self.sizes = np.bincount(labels)
        self.edges = lengths_to_offsets(self.sizes)

    def members(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each distinct group and id, and how often the id occurs in that group."""
        keys, times = np.unique(
            self.labels << ID_BITS | self.tokens.ids, return_counts=True
        )
        return keys >> ID_BITS, keys & _ID_MASK, times


class _Alignment:
    """The groups of some texts, with one attribute for each of `COLUMNS`.

    Byte positions are counted from `offset`.
    """

    def __init__(self, a: Tokens, b: Tokens, marked_ids: pa.Array, offset: int):
        self._a, self._b = map(
            _GroupedTokens, (a, b), group_labels(a.byte_lengths, b.byte_lengths)
        )
        self._text_edges = np.searchsorted(self._a.edges, a.edges)
        self._marked_ids = marked_ids
        self._offset = offset
        self.n_a, self.n_b, self.n_groups = map(
            np.diff, (a.edges, b.edges, self._text_edges)
        )
        self.n_links = run_sums(self._a.sizes * self._b.sizes, self._text_edges)

    @cached_property
    def groups(self) -> pa.Array:
        places = lengths_to_offsets(self._a.tokens.byte_lengths)[self._a.edges]
        origins = (
            np.repeat(places[self._text_edges[:-1]], self.n_groups)
            + len(" ")
            - self._offset
        )
        fields = {
            "start": np.maximum(places[:-1] - origins, 0),
            "end": places[1:] - origins,
            "a": to_list_array(self._a.tokens.ids, self._a.edges),
            "b": to_list_array(self._b.tokens.ids, self._b.edges),
        }
        return to_list_array(
            pa.StructArray.from_arrays(fields.values(), list(fields)), self._text_edges
        )

    @cached_property
    def notation(self) -> pa.Array:
        a, b = self._a, self._b
        entries = np.empty(len(a.labels) + len(b.labels), np.int32)
        entries[np.arange(len(a.labels)) + b.edges[a.labels]] = a.tokens.ids
        entries[np.arange(len(b.labels)) + a.edges[1:][b.labels]] = b.tokens.ids
        marks = np.zeros(len(entries), np.int32)
        marks[a.edges[1:] + b.edges[:-1] - 1] = _MARKS.index("|")
        marks[a.edges[1:] + b.edges[1:] - 1] = _MARKS.index(";")
        edges = a.tokens.edges + b.tokens.edges
        marks[edges[edges > 0] - 1] = _MARKS.index("")
        return concat_runs(
            self._marked_ids.take(entries * len(_MARKS) + marks), edges
        ).cast(pa.string())

    @cached_property
    def links(self) -> list[bytes]:
        # Equal ids of a group are paired once, so a long run of one letter costs only a few pairs.
        a_groups, a_ids, a_times = self._a.members()
        b_groups, b_ids, b_times = self._b.members()
        b_sizes = np.bincount(b_groups)
        n_partners = b_sizes[a_groups]
        partners = ranges(lengths_to_offsets(b_sizes)[a_groups], n_partners)
        text_and_id = lengths_to_run_ids(self.n_groups)[a_groups] << ID_BITS | a_ids
        keys = np.repeat(text_and_id << ID_BITS, n_partners) | b_ids[partners]
        times = np.repeat(a_times, n_partners) * b_times[partners]

        distinct, n_links = np.unique(keys, return_counts=True)
        several = times > 1
        np.add.at(n_links, np.searchsorted(distinct, keys[several]), times[several] - 1)
        texts, pairs = np.divmod(distinct, 1 << 2 * ID_BITS)
        edges = np.searchsorted(texts, np.arange(len(self._text_edges)))
        return [
            pack_links(pairs[start:end], n_links[start:end])
            for start, end in pairwise(edges)
        ]


def _split_into_chunks(text: str) -> Iterator[str]:
    """A text in stretches of moderate length, without the single spaces between them."""
    start = 0
    while cut := _WORD_SEPARATOR_PATTERN.search(text, start + _SLICE_BYTES):
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]


def _merge_chunk_values(column: str, parts: Sequence[Sequence]) -> Sequence:
    """One text's value in a column, from those of its stretches."""
    match column:
        case "groups":
            groups = pa.concat_arrays([part.flatten() for part in parts])
            return to_list_array(groups, [0, len(groups)])
        case "notation":
            return [";".join(part[0].as_py() for part in parts)]
        case "links":
            return [merge_links([part[0] for part in parts])]
    return sum(parts)


class _Aligner:
    """Aligns a task's texts."""

    def __init__(self, files: Sequence[TokenizerFile], columns: Sequence[str]):
        self._vocabularies = [file.load() for file in files]
        self._columns = columns
        n_ids = max(len(vocabulary.lengths) for vocabulary in self._vocabularies)
        if n_ids > 1 << ID_BITS:
            raise ValueError(f"a vocabulary may have {1 << ID_BITS:,} ids at most")
        self._marked_ids = pa.array(
            [f"{token}{mark}" for token in range(n_ids) for mark in _MARKS]
        )

    def _aligned(self, texts: pa.Array, offset: int = 0) -> tuple[list, bool]:
        """The chosen columns, and whether any text has tokens."""
        alignment = _Alignment(
            *encode_with_vocabularies(self._vocabularies, texts),
            self._marked_ids,
            offset,
        )
        return [
            getattr(alignment, name) for name in self._columns
        ], alignment.n_groups.any()

    def __call__(self, texts: pa.Array) -> list:
        if len(texts) > 1 or not all(
            each.keeps_words_apart for each in self._vocabularies
        ):
            return self._aligned(texts)[0]
        # A text that comes alone may be very long. No group reaches across a space between words.
        parts, offset = [], 0
        for stretch in _split_into_chunks(texts[0].as_py()):
            values, has_tokens = self._aligned(pa.array([stretch]), offset)
            if not has_tokens:
                return values
            parts.append(values)
            offset += len(f"{stretch} ".encode())
        return list(map(_merge_chunk_values, self._columns, zip(*parts)))


def align_tokens(
    docs: DataFrame,
    a_file: str | Path,
    b_file: str | Path,
    *,
    columns: Sequence[str] = ("n_a", "n_b", "groups"),
    text: str = "text",
) -> DataFrame:
    """Encode a space and each text with tokenizers A and B, and add the chosen `columns`.

    The files are on the submitting machine: byte-level `.json` files of `tokenizers`, or `.model`
    files of SentencePiece. No special token is added or recognised.

    - `n_a`, `n_b`, `n_groups`: the numbers of tokens and groups.
    - `groups`: each group's ids in `a` and `b`, and its `start` and exclusive `end` in the bytes of
      the text.
    - `notation`: the same ids as text, such as `a1,a2|b1;a3|b2,b3`.
    - `n_links`, `links`: the pairs of an A and a B token in one group; see `token_links`.

    A text has no tokens if it is null or empty, or if either tokenizer's tokens do not spell it. A
    very long text is aligned whole, half a megabyte at a time; only a stretch without any space
    between words needs up to a hundred times its size in memory. The new columns replace any of the
    same name, repeated rows get equal results, and an empty table gives no rows. Nothing is
    shuffled.
    """
    schema = ", ".join(f"`{name}` {COLUMNS[name]}" for name in columns)
    files = broadcast(
        docs.sparkSession, [TokenizerFile.read(a_file), TokenizerFile.read(b_file)]
    )
    return with_analysis(
        docs, text, schema, lambda: _Aligner(files(), columns), _SLICE_BYTES
    )
