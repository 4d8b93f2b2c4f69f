"""Test chunked tokenization against the tokenizer's encoding of the full text."""

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer
from tokenizers.models import BPE, WordLevel
from tokenizers.pre_tokenizers import ByteLevel

from doseledger.llm import token_counts
from doseledger.llm.byte_pairs import make_id_encoder, get_merge_ranks
from doseledger.llm.token_counts import ChunkedEncoder, count_tokens
from tests.comparison import assert_rows
from tests.llm.corpus import (
    TEXT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    random_text,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\xa0",
    "\x1c",
    "'",
    "'re",
    "'ll",
    "s",
    "The",
    " the",
    "12345",
    "!?",
]
TEXT_FRAGMENTS += [
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "漢字",
    "😀",
    "<|endoftext|>",
    "<|end",
    "a" * 70,
    " " * 70,
]


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def make_edge_case_texts(n_texts, n_fragments):
    rng = random.Random(n_fragments)
    return ["".join(rng.choices(TEXT_FRAGMENTS, k=n_fragments)) for _ in range(n_texts)]


def whole(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_rank_based_bpe_matches_tokenizer_across_unicode():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(TOKENIZER_FILES[0])))
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    texts = [
        "",
        " " * 1_100_000 + "x",
        "".join(f"1{chr(cp)}'s\n\n{chr(cp)}" for cp in code_points),
    ]
    encode = make_id_encoder(tokenizer)
    assert len(get_merge_ranks(tokenizer)) == 50_256
    assert all(encode(text).tolist() == whole(tokenizer, text) for text in texts)


def test_falls_back_to_pair_merges_for_rank_incompatible_vocabulary():
    vocab = [*ByteLevel.alphabet(), "bc", "ab", "abc"]
    merges = [("b", "c"), ("a", "b"), ("ab", "c")]
    tokenizer = Tokenizer(
        BPE({token: token_id for token_id, token in enumerate(vocab)}, merges)
    )
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    assert (
        get_merge_ranks(tokenizer) is None
        and len(make_id_encoder(tokenizer)("abc")) == 2
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize(
    "chunk_chars, overlap_chars", [(1, 1), (30, 4), (64, 64), (200, 40)]
)
def test_chunked_encoding_matches_full_text_encoding(name, chunk_chars, overlap_chars):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    encoder = ChunkedEncoder(tokenizer, chunk_chars, overlap_chars)
    for text in [
        "",
        "a" * 3000,
        " " * 3000 + "x",
        "<|endoftext|>" * 90,
        *make_edge_case_texts(60, 80),
    ]:
        assert sum(encoder.stretches(text), []) == whole(tokenizer, text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_text_without_whitespace_is_encoded_in_small_chunks(name):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    rng = random.Random(1)
    texts = [
        f"x{pattern * (20_000 // len(pattern))}"
        for pattern in ("a", "rn", "-", "7", "😀", "the")
    ]
    texts += [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in ("ab", "etaoin", "漢字の", "01")
    ]
    for text in texts:
        token_chunks = list(ChunkedEncoder(tokenizer, 1001, 256).stretches(text))
        assert (
            sum(token_chunks, []) == whole(tokenizer, text) and len(token_chunks) > 10
        )


def test_raises_when_no_token_boundary_is_stable(monkeypatch):
    monkeypatch.setattr(token_counts, "_MAX_OVERLAP_CHARS", 1000)
    encoder = ChunkedEncoder(Tokenizer(WordLevel({"?": 0}, unk_token="?")), 200, 50)
    assert encoder.count("a" * 900) == (1, 0)
    with pytest.raises(ValueError, match="no token boundary is stable"):
        encoder.count("a" * 9000)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_tokens_in_edge_case_short_and_very_long_texts(table, name):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    texts = [random_text(0, 60_000), *EDGE_CASE_TEXTS, *make_edge_case_texts(1500, 8)]
    counts_df = count_tokens(
        table(TEXT_SCHEMA, enumerate(texts)), get_tokenizer_path(name)
    )
    actual = collect_by_doc_id(counts_df, "n_bytes", "n_tokens", "n_splices")
    assert actual[0][2] >= 6
    for doc_id, text in enumerate(texts):
        assert actual[doc_id][:2] == (
            len((text or "").encode()),
            len(whole(tokenizer, text)),
        )


def test_ignores_truncation_and_padding_in_tokenizer_file(table, tmp_path):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(TOKENIZER_FILES[0])))
    tokenizer.enable_truncation(2)
    tokenizer.enable_padding(length=9)
    tokenizer.save(str(tmp_path / "limited.json"))
    counts_df = count_tokens(
        table(TEXT_SCHEMA, [(1, "a,b,c d")]), tmp_path / "limited.json"
    )
    assert collect_by_doc_id(counts_df, "n_tokens") == {1: 6}


def test_handles_duplicate_rows_column_name_collision_and_empty_input(table):
    docs = table(f"{TEXT_SCHEMA}, n_tokens string", [(None, "two words", "old")] * 2)
    assert_rows(
        count_tokens(docs, get_tokenizer_path(TOKENIZER_FILES[0])),
        [(None, "two words", 2, 9, 0)] * 2,
    )
    assert count_tokens(
        table(TEXT_SCHEMA, []), get_tokenizer_path(TOKENIZER_FILES[0])
    ).isEmpty()
