"""Exact token counts for texts of any length, using overlap resynchronisation.

A tokenizer needs on the order of 100 times a text's size in memory, so every text is encoded in
overlapping chunks; a short text is a single chunk. Chunks are cut at arbitrary positions, so their
first and last tokens may be wrong. Two chunks are spliced at an offset in their overlap where both
start a pre-token with the same token, far enough from the left chunk's end to be unaffected by the
cut. This boundary is stable because:

- The left chunk is correct up to that offset, by induction from the start of the text.
- Pre-tokenizers have no lookbehind, so from a true boundary the right chunk splits the same way as
  the full text.
- Merges never cross pre-token boundaries, so identical pre-tokens produce identical tokens.

If one pre-token spans the whole overlap, as in a long run of letters, a property of byte-pair
encoding applies instead: a token sequence is the encoding of its text if and only if each adjacent
pair is the encoding of that pair's text (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). The chunks can therefore be spliced at any shared token. If no stable boundary
is found, the overlap is doubled.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Encoding, Tokenizer
from tokenizers.models import BPE

from doseledger.llm.byte_pairs import make_id_encoder, load_plain_tokenizer
from doseledger.llm.texts import Analysis, byte_lengths, with_analysis

# Maximum lookahead a split pattern may need to determine a boundary.
_LOOKAHEAD_CHARS = 8
_MAX_OVERLAP_CHARS = 1 << 19


class _Chunk:
    """A tokenized chunk of text. Token offsets are computed lazily, when a splice needs them."""

    def __init__(self, tokenizer: Tokenizer, content: str, start: int, ids: np.ndarray):
        self._tokenizer = tokenizer
        self._content = content
        self.start = start
        self.end = start + len(content)
        self.ids = ids

    @cached_property
    def _encoding(self) -> Encoding:
        return self._tokenizer.encode(self._content, add_special_tokens=False)

    def _span(self, index: int) -> tuple[int, int]:
        start, end = self._encoding.token_to_chars(index)
        return self.start + start, self.start + end

    def _tokens_until(self, offset: int) -> int:
        return bisect_right(
            range(len(self.ids)), offset, key=lambda index: self._span(index)[0]
        )

    def token_start_near(self, offset: int, max_distance: int) -> int:
        """Return the start of the token at `offset` if within `max_distance`, else `offset`."""
        start = (
            self._span(n_tokens - 1)[0]
            if (n_tokens := self._tokens_until(offset))
            else offset
        )
        return start if offset - start <= max_distance else offset

    def boundaries(
        self, after: int, until: int
    ) -> tuple[dict[tuple, int], dict[tuple, int]]:
        """Return two maps of (text offset, token id) to token index for the range (after, until].

        The first holds tokens that start a pre-token, the second those that only start a character.
        """
        pre_token_starts, char_starts = {}, {}
        ids = self.ids
        get_pre_token = self._encoding.token_to_word
        for index in range(
            max(self._tokens_until(after), 1), self._tokens_until(until)
        ):
            offset = self._span(index)[0]
            if get_pre_token(index) != get_pre_token(index - 1):
                pre_token_starts[offset, ids[index]] = index
            elif offset >= self._span(index - 1)[1]:
                char_starts[offset, ids[index]] = index
        return pre_token_starts, char_starts


class ChunkedEncoder:
    """Encodes a text in chunks, producing exactly the same tokens as encoding it in one pass."""

    def __init__(self, tokenizer: Tokenizer, chunk_chars: int, overlap_chars: int):
        self._tokenizer = tokenizer
        self._chunk_chars = chunk_chars
        self._overlap = overlap_chars
        self._encode = make_id_encoder(tokenizer)
        added = tokenizer.get_added_tokens_decoder().values()
        model = tokenizer.model
        self._margin = _LOOKAHEAD_CHARS + max(
            (len(token.content) for token in added), default=0
        )
        self._pairwise = isinstance(model, BPE) and not (
            model.dropout or model.fuse_unk
        )

    def stretches(self, text: str) -> Iterator[list[int]]:
        """Yield the text's token ids, one list per segment between splices."""
        return (
            chunk.ids[start:end].tolist() for chunk, start, end in self._settled(text)
        )

    def count(self, text: str) -> tuple[int, int]:
        """Return the text's token count and the number of splices needed."""
        lengths = [end - start for _, start, end in self._settled(text)]
        return sum(lengths), len(lengths) - 1

    def _chunk(self, text: str, start: int, end: int) -> _Chunk:
        return _Chunk(
            self._tokenizer, text[start:end], start, self._encode(text[start:end])
        )

    def _splice(self, left: _Chunk, right: _Chunk) -> tuple[int, int] | None:
        """Return each chunk's token index at the first stable boundary in the overlap, or None."""
        window = (right.start, left.end - self._margin)
        left_starts, left_char_starts = left.boundaries(*window)
        right_starts, right_char_starts = right.boundaries(*window)
        if (
            self._pairwise
            and not left_starts
            and not right_starts
            and window[1] - window[0] > self._margin
        ):
            left_starts = left_char_starts
            right_starts = right_char_starts
        boundary = min(left_starts.keys() & right_starts.keys(), default=None)
        return boundary and (left_starts[boundary], right_starts[boundary])

    def _settled(self, text: str) -> Iterator[tuple[_Chunk, int, int]]:
        """Yield each chunk with the token index range it contributes to the full encoding."""
        left = self._chunk(text, 0, self._chunk_chars)
        start_index = 0
        overlap = self._overlap
        while left.end < len(text):
            # Start on a token boundary to keep both chunks aligned within a run of one letter.
            right_start = left.token_start_near(
                left.end - overlap, self._chunk_chars - self._overlap
            )
            right = self._chunk(text, right_start, left.end + self._chunk_chars)
            if splice := self._splice(left, right):
                yield left, start_index, splice[0]
                left = right
                start_index = splice[1]
                overlap = self._overlap
            elif overlap < _MAX_OVERLAP_CHARS:
                left = self._chunk(text, left.start, left.end + overlap)
                overlap *= 2
            else:
                raise ValueError(
                    f"no token boundary is stable in characters {right_start} to {left.end}"
                )
        yield left, start_index, len(left.ids)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    *,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    text: str = "text",
) -> DataFrame:
    """Add `n_bytes` (UTF-8 length), `n_tokens` and `n_splices` columns for each text.

    `tokenizer_file` is a `tokenizers` JSON file on the driver. No BOS or EOS token is added, no
    truncation or padding is applied, and a special token's string within a text counts as that
    single token. Token counts do not depend on `chunk_chars` or `overlap_chars`.

    Memory use is bounded regardless of text length. With byte-pair encoding this also holds for
    unbroken runs. Half a million characters without a stable boundary fail the job with a
    descriptive error.

    The new columns replace existing columns of the same name. A null text is treated as empty, with
    zero bytes and tokens. Duplicate rows are counted separately, and empty input returns no rows.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must be between 1 and chunk_chars")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def make_analysis() -> Analysis:
        encoder = ChunkedEncoder(
            load_plain_tokenizer(definition.value), chunk_chars, overlap_chars
        )
        return lambda texts: [
            byte_lengths(texts),
            *zip(*map(encoder.count, texts.to_pylist())),
        ]

    return with_analysis(
        docs, text, "n_bytes bigint, n_tokens bigint, n_splices bigint", make_analysis
    )
