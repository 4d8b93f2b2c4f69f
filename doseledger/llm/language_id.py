"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context in which it was observed, after an escape from each longer one. Escapes use method C with
exclusion (Moffat, "Implementing the PPM Data Compression Scheme", 1990). Counts are frozen after
training, and the predicted language is the one that encodes the text in the fewest bits.

A byte n-gram is packed into one integer with nine bits per symbol, with the last symbol in the
lowest bits. Symbols are nonzero, so n-grams of different lengths never collide and the empty
context is 0.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseledger.llm.sampling import bounded_sample_per_group
from doseledger.llm.texts import (
    broadcast,
    byte_lengths,
    iter_text_slices,
    encode_utf8,
    whole_text,
    with_analysis,
)
from doseledger.scratch import materialize

UNDETERMINED = "und"

_SYMBOL_BITS = 9
_BYTE_VALUES = 256
_START_SYMBOL = _BYTE_VALUES + 1
_MAX_ORDER = 6
_BYTES_PER_BATCH = 3 << 20


def _gram_suffixes(grams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    return grams & ((1 << _SYMBOL_BITS * length) - 1)


def _grams(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of n-grams (each byte plus `order` context symbols) and their text indices."""
    lengths = byte_lengths(texts)
    symbols = (
        np.frombuffer(b"".join(encode_utf8(texts)), np.uint8).astype(np.uint16) + 1
    )
    symbols = np.insert(
        symbols, np.repeat(np.cumsum(lengths) - lengths, order), _START_SYMBOL
    )
    offsets = np.concatenate([[0], np.cumsum(lengths + order)])
    for start in range(order, len(symbols), _BYTES_PER_BATCH):
        stop = min(start + _BYTES_PER_BATCH, len(symbols))
        grams = np.zeros(stop - start, np.int64)
        for lag in range(order, -1, -1):
            grams <<= _SYMBOL_BITS
            grams |= symbols[start - lag : stop - lag]
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(start, stop))
        )
        is_byte = symbols[start:stop] != _START_SYMBOL
        yield grams[is_byte], text_indices[is_byte]


def _find(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(sorted_keys, queries).clip(max=len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == queries


class ContextTree:
    """N-gram counts for one language. Every suffix of each n-gram must also be present."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        sort_order = np.argsort(grams)
        self._grams = grams[sort_order]
        self._counts = counts[sort_order]
        self._contexts, context_indices = np.unique(
            self._grams >> _SYMBOL_BITS, return_inverse=True
        )
        self._totals = np.bincount(context_indices, self._counts)
        self._escapes = np.bincount(context_indices)
        # An escape rules out this context's bytes, so exclude their counts from the backoff context.
        orders = sum(
            self._grams >> _SYMBOL_BITS * n > 0 for n in range(1, _MAX_ORDER + 1)
        )
        suffix_indices, found = _find(self._grams, _gram_suffixes(self._grams, orders))
        self._excluded = np.bincount(
            context_indices, self._counts[suffix_indices] * found
        )

    def code_lengths(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Return the number of bits needed to encode the last byte of each n-gram."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        excluded = np.zeros(len(grams))
        for length in range(order + 1, 0, -1):
            suffixes = _gram_suffixes(grams[pending], length)
            context_indices, has_context = _find(
                self._contexts, suffixes >> _SYMBOL_BITS
            )
            gram_indices, has_gram = _find(self._grams, suffixes)
            escapes = self._escapes[context_indices]
            symbol_counts = np.where(has_gram, self._counts[gram_indices], escapes)
            inverse_probs = np.where(
                has_context,
                (self._totals[context_indices] - excluded + escapes) / symbol_counts,
                1.0,
            )
            bits[pending] += np.log2(inverse_probs)
            pending = pending[~has_gram]
            excluded = (self._excluded[context_indices] * has_context)[~has_gram]
        if len(pending):
            bits[pending] += np.log2(_BYTE_VALUES - self._escapes[0])
        return bits


@dataclass(frozen=True)
class LanguageProfiles:
    """The context trees of all trained languages, in alphabetical order."""

    order: int
    trees: Mapping[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (rows) in each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for grams, text_indices in _grams(texts, self.order):
            encoded = pa.array(grams).dictionary_encode()
            unique_grams, inverse = np.unique(
                encoded.dictionary.to_numpy(), return_inverse=True
            )
            gram_indices = inverse[encoded.indices.to_numpy()]
            for language_idx, tree in enumerate(self.trees.values()):
                lengths = tree.code_lengths(unique_grams, self.order)[gram_indices]
                bits[:, language_idx] += np.bincount(text_indices, lengths, len(texts))
        return bits

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, pa.Array]:
        """Return each text's predicted language, its posterior probability and the code length."""
        if not self.trees:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                pa.nulls(len(texts)),
            )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        predictions = np.array(list(self.trees), object)[bits.argmin(axis=1)]
        return (
            np.where(has_letter, predictions, UNDETERMINED).tolist(),
            posterior * has_letter,
            pa.array(min_bits, mask=~has_letter),
        )


def _count_grams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for grams, _ in _grams(texts, order):
        unique_grams, counts = np.unique(grams, return_counts=True)
        for length in range(1, order + 2):
            suffixes, suffix_indices = np.unique(
                _gram_suffixes(unique_grams, length), return_inverse=True
            )
            yield suffixes, np.bincount(suffix_indices, counts).astype(np.int64)


def train_language_profiles(
    docs: DataFrame,
    *,
    order: int = 4,
    texts_per_language: int = 2000,
    max_grams: int = 20_000_000,
    lang: str = "lang",
    text: str = "text",
) -> LanguageProfiles:
    """Train a PPM model per language on sampled full texts, with contexts of up to `order` bytes.

    Each sample has at most `texts_per_language` distinct texts, so duplicate rows count once. No
    n-grams are pruned. The model is broadcast at about 50 bytes per n-gram, and is rejected before
    being collected if it has more than `max_grams` n-grams. Rows with a null language or a null or
    empty text contribute no counts.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be between 0 and {_MAX_ORDER}")

    def count_partition_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                for texts in iter_text_slices(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    for grams, counts in _count_grams(texts, order):
                        labels = pa.repeat(language, len(grams))
                        yield pa.record_batch(
                            {"lang": labels, "gram": grams, "n": counts}
                        )

    labelled_df = docs.select(
        F.col(lang).cast("string").alias("lang"), whole_text(text).alias("text")
    )
    sample_df = bounded_sample_per_group(
        labelled_df.where("lang IS NOT NULL"), "lang", texts_per_language
    )
    counts_df = sample_df.mapInArrow(
        count_partition_grams, "lang string, gram bigint, n bigint"
    )
    totals_df = materialize(
        counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    if (n_grams := totals_df.count()) > max_grams:
        raise ValueError(
            f"the sample has {n_grams:,} grams, too many to broadcast;"
            " lower texts_per_language or order, or raise max_grams"
        )
    trees = {
        language: ContextTree(rows["gram"].to_numpy(), rows["n"].to_numpy())
        for language, rows in totals_df.toArrow().to_pandas().groupby("lang")
    }
    return LanguageProfiles(order, trees)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, *, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its posterior probability `score`, and the text's code length `code_bits`.

    Existing columns with those names are replaced. Predictions use the full, untruncated text and
    no other column, so duplicate rows get identical results. Ties between languages are broken
    alphabetically. The result is `und` with score 0 and a null code length if the text is null or
    has no letters, or if `profiles` has no languages. Empty input produces no rows.
    """
    load_profiles = broadcast(docs.sparkSession, profiles)
    schema = "lang_pred string, score double, code_bits double"
    return with_analysis(docs, text, schema, lambda: load_profiles().predict)
