"""A common byte-level interface to tokenizers, for encoding texts with a leading space."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers.decoders import ByteLevel

from doseledger.llm.byte_pairs import (
    entry_bytes,
    make_id_encoder,
    is_plain_byte_level,
    load_plain_tokenizer,
)
from doseledger.llm.runs import lengths_to_offsets, concat_runs


class Tokens(NamedTuple):
    """Flattened tokens of a batch of texts, in order. `edges` holds the per-text token offsets."""

    ids: np.ndarray
    byte_lengths: np.ndarray
    edges: np.ndarray

    def only(self, text_mask: np.ndarray) -> Tokens:
        """Keep the tokens of texts selected by `text_mask`. Other texts remain, with no tokens."""
        sizes = np.diff(self.edges)
        token_mask = text_mask.repeat(sizes)
        return Tokens(
            self.ids[token_mask],
            self.byte_lengths[token_mask],
            lengths_to_offsets(sizes * text_mask),
        )


class Vocabulary:
    """A mapping from token ids to bytes, with a function that encodes a text with a leading space.

    `keeps_words_apart` is true if a single space between two words always restarts tokenization.
    """

    def __init__(
        self,
        token_bytes: Sequence[bytes],
        encode: Callable[[str], Sequence],
        splits_on_spaces: bool,
    ):
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._encode = encode
        self.lengths = np.array(list(map(len, token_bytes)))
        self.keeps_words_apart = splits_on_spaces

    def encode(self, texts: Sequence[str]) -> Tokens:
        """Tokenize each text in full."""
        encoded = [np.asarray(self._encode(text), np.int32) for text in texts]
        ids = np.concatenate(encoded)
        return Tokens(
            ids, self.lengths[ids], lengths_to_offsets(list(map(len, encoded)))
        )

    def spelled(self, tokens: Tokens) -> pa.Array:
        """Decode each text by concatenating the bytes of its tokens."""
        return concat_runs(self._spellings.take(tokens.ids), tokens.edges)


def _load_byte_level_vocabulary(definition: bytes) -> Vocabulary:
    tokenizer = load_plain_tokenizer(definition)
    if not isinstance(tokenizer.decoder, ByteLevel):
        raise ValueError(
            "a .json tokenizer must be byte-level for its tokens to have bytes"
        )
    tokenizer.encode_special_tokens = True
    entries = [
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    ]
    encode = make_id_encoder(tokenizer)
    is_plain = is_plain_byte_level(json.loads(tokenizer.to_str()))
    return Vocabulary(
        list(map(entry_bytes, entries)), lambda text: encode(f" {text}"), is_plain
    )


def _load_sentencepiece_vocabulary(model: bytes) -> Vocabulary:
    processor = SentencePieceProcessor(model_proto=model)

    def decode_token(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        if processor.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()

    token_bytes = list(map(decode_token, range(len(processor))))
    spans_words = any(re.search(b"[^ ] ", token) for token in token_bytes)
    # SentencePiece adds the leading space itself.
    return Vocabulary(token_bytes, processor.encode, not spans_words)


class TokenizerFile(NamedTuple):
    """The contents of a `tokenizers` `.json` file or a SentencePiece `.model` file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str | Path) -> TokenizerFile:
        """Read a tokenizer file from the local filesystem."""
        path = Path(path)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        return cls(path.suffix, path.read_bytes())

    def load(self) -> Vocabulary:
        """Load the tokenizer as a `Vocabulary` that treats special token strings as plain text."""
        return (
            _load_byte_level_vocabulary(self.content)
            if self.suffix == ".json"
            else _load_sentencepiece_vocabulary(self.content)
        )


def encode_with_vocabularies(
    vocabularies: Sequence[Vocabulary], texts: pa.Array
) -> list[Tokens]:
    """Encode the texts with each tokenizer, returning token sequences that cover the same bytes.

    A text has no tokens if it is empty or if any tokenizer fails to round-trip it.
    """
    strings = texts.to_pylist()
    expected = pa.array([f" {text}" for text in strings], pa.large_binary())
    encoded = [vocabulary.encode(strings) for vocabulary in vocabularies]
    is_valid = np.array([text != "" for text in strings])
    for vocabulary, tokens in zip(vocabularies, encoded):
        is_valid &= pc.equal(vocabulary.spelled(tokens), expected).to_numpy(
            zero_copy_only=False
        )
    return [tokens.only(is_valid) for tokens in encoded]
