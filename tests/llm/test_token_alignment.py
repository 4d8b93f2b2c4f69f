"""Test token alignments and link counts against each tokenizer's encoding of the full text."""

import os
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from doseledger.llm import token_alignment
from doseledger.llm.token_alignment import COLUMNS, align_tokens, group_labels
from doseledger.llm.token_links import (
    ID_BITS,
    count_links,
    unpack_links,
    with_link_support,
)
from tests.llm.corpus import (
    TEXT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    random_text,
)


def files():
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    return tokenizer_dir / "byte_bpe_50k.json", tokenizer_dir / "piece_bpe_32k.model"


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(str(files()[0]))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=str(files()[1]))


def plain_groups(text):
    """Return each alignment group's end byte offset and its token IDs from both tokenizers."""
    tokenizer_a, tokenizer_b = libraries()
    b_ids = tokenizer_b.encode(text or "")
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(tokenizer_b.id_to_piece, b_ids))
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return []
    encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    a_id_by_end = dict(zip(accumulate(map(len, encoding.tokens)), encoding.ids))
    b_id_by_end = dict(zip(accumulate(map(len, b_bytes)), b_ids))
    groups, a_group, b_group = [], [], []
    for end in sorted(a_id_by_end.keys() | b_id_by_end.keys()):
        a_group += [a_id_by_end[end]] if end in a_id_by_end else []
        b_group += [b_id_by_end[end]] if end in b_id_by_end else []
        if end in a_id_by_end and end in b_id_by_end:
            groups.append((end - 1, a_group, b_group))
            a_group, b_group = [], []
    return groups


def reference_notation(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in id_lists) for _, *id_lists in groups
    )


def plain_links(groups):
    return Counter(pair for _, a_ids, b_ids in groups for pair in product(a_ids, b_ids))


def reference_support(links_per_doc):
    doc_freqs = Counter(pair for links in links_per_doc for pair in links)
    max_doc_freq = defaultdict(int)
    for (a_id, _), count in doc_freqs.items():
        max_doc_freq[a_id] = max(max_doc_freq[a_id], count)
    return [
        (
            sum(
                n
                for pair, n in links.items()
                if doc_freqs[pair] == max_doc_freq[pair[0]]
            ),
            sum(n * doc_freqs[pair] for pair, n in links.items()),
        )
        for links in links_per_doc
    ]


def make_edge_case_texts():
    rng = random.Random(3)
    fragments = [
        *"     \n\t\r\xa0 　\x85\x1c'.,1é漢😀ж—",
        "'s",
        "the",
        "ing",
        "<|endoftext|>",
    ]
    fragments += ["<s>", "<0x41>", "<unk>", "�"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(400)]
    return [
        *texts,
        *EDGE_CASE_TEXTS,
        " ",
        "a ",
        "holds ▁ itself",
        "a" * 999,
        *[random_text(1, 500)] * 2,
    ]


def test_pointer_jumping_labels_groups_between_shared_boundaries():
    rng = np.random.default_rng(4)
    cases = [
        [
            np.flatnonzero(rng.random(300) < probability) + 1
            for probability in probabilities
        ]
        for probabilities in rng.random((50, 2))
    ]
    for boundaries in [*cases, [np.arange(1, 300, 2), np.arange(2, 300, 2)]]:
        end_offsets = [np.append(offsets, 301) for offsets in boundaries]
        labels = group_labels(*(np.diff(offsets, prepend=0) for offsets in end_offsets))
        for actual, offsets in zip(labels, end_offsets):
            assert (
                actual == np.searchsorted(np.intersect1d(*end_offsets), offsets)
            ).all()


@pytest.mark.parametrize("slice_bytes", [1, 5000])
def test_all_columns_match_reference_alignment(table, monkeypatch, slice_bytes):
    monkeypatch.setattr(token_alignment, "_SLICE_BYTES", slice_bytes)
    result = align_tokens(
        table(TEXT_SCHEMA, enumerate(make_edge_case_texts())),
        *files(),
        columns=list(COLUMNS),
    )
    for row in result.collect():
        groups = plain_groups(row.text)
        assert [(group.end, group.a, group.b) for group in row.groups] == groups, repr(
            row.text
        )
        assert [group.start for group in row.groups] == [
            0,
            *(end for end, *_ in groups),
        ][:-1]
        assert (row.n_a, row.n_b) == tuple(
            sum(len(group[i]) for group in groups) for i in (1, 2)
        )
        assert (row.n_groups, row.notation) == (len(groups), reference_notation(groups))
        links = {
            divmod(pair, 1 << ID_BITS): n for pair, n in zip(*unpack_links(row.links))
        }
        assert links == plain_links(groups) and row.n_links == sum(links.values())


@pytest.mark.parametrize("max_broadcast_pairs", [0, 100, 10**6])
def test_link_support_is_independent_of_broadcast_limit(table, max_broadcast_pairs):
    texts = make_edge_case_texts()
    aligned_df = align_tokens(
        table(TEXT_SCHEMA, enumerate(texts)), *files(), columns=["links"]
    ).cache()
    result = with_link_support(aligned_df, max_broadcast_pairs=max_broadcast_pairs)
    expected = reference_support([plain_links(plain_groups(text)) for text in texts])
    assert collect_by_doc_id(result, "n_best", "count_sum") == dict(enumerate(expected))


def test_aligns_very_long_texts_and_groups_without_enumerating_links(table):
    # The tokenizers merge the second text's letters differently, so they share no boundaries in it.
    texts = [random_text(2, 200_000), "x" + "rn" * 100_000, "a" * 300_000]
    result = align_tokens(
        table(TEXT_SCHEMA, enumerate(texts)), *files(), columns=["notation", "links"]
    )
    link_counts = []
    for row in result.collect():
        groups = plain_groups(row.text)
        link_counts.append(unpack_links(row.links)[1].sum())
        assert row.notation == reference_notation(groups)
        assert link_counts[-1] == sum(
            len(a_ids) * len(b_ids) for _, a_ids, b_ids in groups
        )
    assert max(link_counts) > 2**32


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(table):
    schema = f"{TEXT_SCHEMA}, n_a string, links int, n_best string, row int"
    docs = table(schema, [(None, "the", "x", 1, "y", 7)] * 3)
    aligned_df = align_tokens(docs, *files(), columns=["n_a", "links"])
    assert [tuple(row)[2:] for row in count_links(aligned_df).collect()] == [(3, True)]
    assert (
        list(map(tuple, with_link_support(aligned_df).collect()))
        == [(None, "the", 1, 7, 1, 3)] * 3
    )
    assert with_link_support(
        align_tokens(table(TEXT_SCHEMA, []), *files(), columns=["links"])
    ).isEmpty()
    null_text_df = align_tokens(
        table(TEXT_SCHEMA, [(1, None)]), *files(), columns=list(COLUMNS)
    )
    assert tuple(with_link_support(null_text_df).first()) == (
        1,
        None,
        0,
        0,
        0,
        0,
        [],
        "",
        0,
        0,
    )
