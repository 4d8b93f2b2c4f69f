"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Benchmark items and documents are normalised the same way: A-Z is lowercased, and words are split on
runs of non-alphanumeric ASCII characters. The word n-grams of all items are compiled into a single
automaton, which scans each document once. Documents are never shuffled or copied.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doseledger import files
from doseledger.llm.runs import lengths_to_offsets, flatten_bytes
from doseledger.llm.texts import (
    alphanumeric_words,
    normalise_texts,
    whole_text,
    with_analysis,
)
from doseledger.llm.word_automaton import UNKNOWN, WordAutomaton
from doseledger.scratch import make_scratch_path

WINDOW_WORDS = 10

_SPANS_TYPE = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, end_word: bigint>>"
)
_CONTAMINATION_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, hit_spans {_SPANS_TYPE}"
)


def _distribute_arrays(
    spark: SparkSession, arrays: Mapping[str, object]
) -> Callable[[], dict[str, pa.Array]]:
    """Ship arrays to each executor as one file and return a loader that memory-maps it."""
    directory, filename = posixpath.split(make_scratch_path(spark, "automaton"))
    path = f"{files.resolve_path(spark, directory)}/{filename}"
    columns = (
        pa.LargeListArray.from_arrays([0, len(array)], array)
        for array in arrays.values()
    )
    batch, (fs, fs_path) = pa.record_batch(
        list(columns), list(arrays)
    ), files.arrow_path(path)
    with fs.open_output_stream(fs_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write(batch)
    spark.sparkContext.addFile(files.qualify_path(spark, path))

    def load_arrays() -> dict[str, pa.Array]:
        mapped_batch = pa.ipc.open_file(
            pa.memory_map(SparkFiles.get(filename))
        ).get_batch(0)
        return {
            column: mapped_batch[column].values for column in mapped_batch.schema.names
        }

    return load_arrays


def _word_offsets(text: pa.Array) -> np.ndarray:
    """Return each word's start and end offsets in a single original text, in code points."""
    normalised_bytes, _ = flatten_bytes(normalise_texts(text))
    is_char_start = normalised_bytes >> 6 != 0b10
    in_word = normalised_bytes[is_char_start] != ord(" ")
    return np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2)


class _ContaminationScanner:
    """Runs the automaton over a task's texts."""

    def __init__(self, arrays: dict[str, pa.Array], window_words: int):
        self._vocabulary = arrays.pop("vocabulary")
        self._item_ids = arrays.pop("item_ids")
        automaton_arrays = {name: array.to_numpy() for name, array in arrays.items()}
        self._automaton = WordAutomaton(automaton_arrays, window_words)

    def _findings(
        self, text: pa.Array, starts: np.ndarray, ends: np.ndarray, states: np.ndarray
    ) -> tuple[int, list[str], list[tuple]]:
        """Return one text's matched word count, matched item ids and merged match spans."""
        offsets = _word_offsets(text)
        start_counts, end_counts = (
            np.bincount(indices, minlength=len(offsets) + 1)
            for indices in (starts, ends)
        )
        is_hit = np.cumsum(start_counts - end_counts) > 0
        runs = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2)
        spans = [
            (offsets[start, 0], offsets[end - 1, 1], start, end) for start, end in runs
        ]
        item_ids = (
            self._item_ids.take(self._automaton.passages_of(states))
            .drop_null()
            .unique()
        )
        return is_hit.sum(), sorted(item_ids.to_pylist()), spans

    def __call__(self, texts: pa.Array) -> list:
        words = alphanumeric_words(texts)
        vocab_ids = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(UNKNOWN)
            .to_numpy()
        )
        n_words = np.bincount(words.owner, minlength=len(texts))
        token_stream = np.insert(vocab_ids[words.ids], np.cumsum(n_words), UNKNOWN)
        ends, lengths, states = self._automaton.scan(token_stream)

        text_offsets = lengths_to_offsets(n_words + 1)
        results = [(0, [], [])] * len(texts)
        text_indices = np.searchsorted(text_offsets, ends) - 1
        for text_idx in np.unique(text_indices):
            in_text = text_indices == text_idx
            local_ends = ends[in_text] - text_offsets[text_idx]
            matches = (local_ends - lengths[in_text], local_ends, states[in_text])
            results[text_idx] = self._findings(texts.slice(text_idx, 1), *matches)
        return [n_words, *zip(*results)]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    fields: Sequence[str] = ("text",),
    max_benchmark_bytes: int = 256 << 20,
    item_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Flag the words in each document that are covered by a benchmark n-gram match.

    An n-gram is `window_words` consecutive words from one of an item's `fields`, such as its
    question or answer, or the whole field if it is shorter. The automaton uses about seven times
    the benchmark's size in memory on each executor, and thirty times on the driver while being
    built. A benchmark larger than `max_benchmark_bytes` is rejected before it is collected.

    Adds `n_words`, `n_hit`, `item_ids` (sorted as strings) and `hit_spans`, replacing any existing
    columns with those names. A span is a maximal run of matched words. Its `start` and `end` are
    code point offsets into the original text, and `first_word` and `end_word` are word offsets.
    End offsets are exclusive.

    Null or empty texts and fields have no words. Long texts are not truncated. Duplicate documents
    get identical results, and duplicate items count once. An item with a null id still flags words
    but is omitted from `item_ids`. An empty benchmark matches nothing, and empty `docs` produces
    no rows.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    passages_df = benchmark.select(
        F.col(item_id).cast("string").alias("item_id"),
        F.explode(F.array(*map(whole_text, fields))).alias("text"),
    ).distinct()
    n_bytes = (
        passages_df.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
        ).first()[0]
        or 0
    )
    if n_bytes > max_benchmark_bytes:
        raise ValueError(
            f"the benchmark has {n_bytes:,} bytes; raise max_benchmark_bytes or split it"
        )

    item_ids, texts = (
        column.combine_chunks() for column in passages_df.toArrow().columns
    )
    words = alphanumeric_words(texts)
    lengths = np.bincount(words.owner, minlength=len(texts))
    arrays = WordAutomaton.build(words.ids, lengths, window_words).arrays
    arrays |= {"vocabulary": words.vocabulary, "item_ids": item_ids}
    load_arrays = _distribute_arrays(docs.sparkSession, arrays)
    return with_analysis(
        docs,
        text,
        _CONTAMINATION_SCHEMA,
        lambda: _ContaminationScanner(load_arrays(), window_words),
    )
