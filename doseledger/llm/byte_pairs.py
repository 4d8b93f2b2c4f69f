"""Loading a JSON tokenizer, and getting its ids as fast as they can be had.

`tiktoken` encodes about four times as fast as `tokenizers`, but merges by the id of the result
where the JSON file lists pairs. The two agree if ids follow the order of the merges and every
merged token is its own encoding, since a token can then only ever be formed from its listed pair.
Whether that holds is checked on the file itself.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from itertools import count, permutations

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split pattern of byte-level tokenizers.
_PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# That pattern overflows the stack of `tiktoken` on a run of about a million blanks.
_MAX_WHITESPACE_RUN = 100_000
_LONG_WHITESPACE_PATTERN = re.compile(rf"(?<!\s)\s{{{_MAX_WHITESPACE_RUN}}}")
# In a byte-level vocabulary, visible Latin-1 bytes stand for themselves, and the characters from
# U+0100 on for the others.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_CODE_POINT_TO_BYTE = dict(zip(count(0x100), _NON_PRINTABLE_BYTES))


def load_plain_tokenizer(definition: str | bytes) -> Tokenizer:
    """A tokenizer that adds, truncates and pads nothing, and keeps to its task's one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    plain = {"truncation": None, "padding": None, "post_processor": None}
    return Tokenizer.from_str(json.dumps(json.loads(definition) | plain))


def entry_bytes(entry: str) -> bytes:
    """The bytes that an entry of a byte-level vocabulary stands for."""
    return entry.translate(_CODE_POINT_TO_BYTE).encode("latin-1", "replace")


def is_plain_byte_level(settings: dict) -> bool:
    """Whether a tokenizer only splits by the usual pattern and then merges byte pairs."""
    model = settings["model"]
    splitter = settings["pre_tokenizer"]
    added = settings["added_tokens"]
    plain_splitter = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    return (
        settings["normalizer"] is None
        and plain_splitter.items() <= (splitter or {}).items()
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(token["special"] for token in added)
        and not any(
            token[way] for token in added for way in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            one["content"] in other["content"] for one, other in permutations(added, 2)
        )
    )


def get_merge_ranks(tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """The id of each token's bytes, if merging by those ids gives the same tokens; else None."""
    settings = json.loads(tokenizer.to_str())
    if not is_plain_byte_level(settings):
        return None
    ids = settings["model"]["vocab"]
    merged = list(map("".join, settings["model"]["merges"]))
    single = [entry for entry in ids if len(entry) == 1]
    in_order = (np.diff([ids[entry] for entry in merged]) > 0).all()
    whole = all(len(tokens) == 1 for tokens in map(tokenizer.model.tokenize, merged))
    if len(single) == 256 and in_order and whole:
        return {entry_bytes(entry): ids[entry] for entry in single + merged}
    return None


def make_id_encoder(tokenizer: Tokenizer) -> Callable[[str], np.ndarray]:
    """A function from a text to the ids that the tokenizer gives it, without any added."""

    def by_listed_pairs(text: str) -> np.ndarray:
        (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)

    if (ranks := get_merge_ranks(tokenizer)) is None:
        return by_listed_pairs
    added = {
        each.content: number
        for number, each in tokenizer.get_added_tokens_decoder().items()
    }
    recognised = set() if tokenizer.encode_special_tokens else set(added)
    ranked = tiktoken.Encoding(
        "", pat_str=_PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens=added
    )

    def by_rank(text: str) -> np.ndarray:
        if len(text) >= _MAX_WHITESPACE_RUN and _LONG_WHITESPACE_PATTERN.search(text):
            return by_listed_pairs(text)
        return ranked.encode_to_numpy(
            text, allowed_special=recognised, disallowed_special=()
        )

    return by_rank
