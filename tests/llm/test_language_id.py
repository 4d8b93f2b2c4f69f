"""Tests for PPM code lengths against a reference coder, and predictions on held-out documents."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from doseledger.llm.language_id import identify_languages, train_language_profiles
from tests.comparison import assert_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    random_text,
)

TRAINING_TEXTS = {
    "aa": [random_text(seed, 80, "abcd") for seed in range(5)],
    "bb": [random_text(seed, 80, "cdéf") for seed in range(5)],
}


def iter_contexts(text, order):
    padded = (*[None] * order, *text.encode())
    for pos in range(order, len(padded)):
        yield [padded[pos - length : pos] for length in range(order, -1, -1)], padded[
            pos
        ]


def reference_code_length(training_texts, text, order):
    tree = defaultdict(Counter)
    for contexts, byte in (
        pair
        for training_text in training_texts
        for pair in iter_contexts(training_text, order)
    ):
        for context in contexts:
            tree[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_contexts(text, order):
        excluded = set()
        for counts in filter(None, map(tree.get, contexts)):
            total = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if counts[byte]:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture
def training(table):
    rows = [(0, text, lang) for lang, texts in TRAINING_TEXTS.items() for text in texts]
    return table(
        DOCUMENT_SCHEMA,
        [*rows, rows[0], (1, None, "aa"), (2, "", "cc"), (3, "zzz", None)],
    )


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference(training, order):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        TRAINING_TEXTS["aa"][0],
        random_text(9, 60, "abcdéfxy"),
    ]
    expected = [
        [
            reference_code_length(TRAINING_TEXTS[lang], text, order)
            for lang in TRAINING_TEXTS
        ]
        for text in texts
    ]
    bits = train_language_profiles(training, order=order).code_lengths(pa.array(texts))
    np.testing.assert_allclose(bits, expected, rtol=1e-12)


def test_predictions_and_scores_match_reference(table, training):
    texts = [random_text(seed, 1 + seed % 3, "bcdé") for seed in range(40)]
    result = identify_languages(
        table(DOCUMENT_SCHEMA, enumerate(texts)), train_language_profiles(training)
    )
    for row in result.collect():
        likelihoods = {
            lang: 2 ** -reference_code_length(TRAINING_TEXTS[lang], row.text, 4)
            for lang in TRAINING_TEXTS
        }
        assert row.lang_pred == max(likelihoods, key=likelihoods.get)
        assert row.score == pytest.approx(
            max(likelihoods.values()) / sum(likelihoods.values())
        )


def test_low_resource_language_is_not_pruned_and_oversized_model_raises(table):
    docs = table(
        DOCUMENT_SCHEMA, [(0, "xyz zy", "small"), (1, random_text(1, 50_000), "large")]
    )
    bits = train_language_profiles(docs).code_lengths(pa.array(["zyx xyz"]))
    assert bits[0, 1] == pytest.approx(reference_code_length(["xyz zy"], "zyx xyz", 4))
    with pytest.raises(ValueError, match="too many to broadcast"):
        train_language_profiles(docs, max_grams=40)


def test_next_byte_probabilities_sum_to_one(training):
    tree = train_language_profiles(training, order=2).trees["aa"]
    for first_byte, second_byte in (b"ab", b" a", b"za", b"zz"):
        ngrams = (first_byte + 1) << 18 | (second_byte + 1) << 9 | np.arange(1, 257)
        assert np.exp2(-tree.code_lengths(ngrams, 2)).sum() == pytest.approx(1)


def test_handles_edge_case_rows_and_long_text(table, training):
    long_text = (
        f"{random_text(7, 200, 'abcd')} " * 2000
        + f"{random_text(7, 200, 'cdéf')} " * 6000
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        (4, long_text, "aa"),
        (None, "abba"),
        (None, "abba"),
    ]
    docs = table(f"{DOCUMENT_SCHEMA}, score string, lang_pred int", rows)
    result = identify_languages(docs, train_language_profiles(training))
    assert result.count() == 6 and result.columns == [*docs.columns, "code_bits"]
    predictions = collect_by_doc_id(result, "lang_pred", "score")
    assert predictions[1] == predictions[2] == predictions[3] == ("und", 0)
    assert predictions[4] == ("bb", 1) and predictions[None][0] == "aa"


def test_ties_are_broken_alphabetically(table):
    docs = table(DOCUMENT_SCHEMA, [(1, "same", "zz"), (2, "same", "yy")])
    result = identify_languages(docs, train_language_profiles(docs))
    assert_rows(result.select("lang_pred", "score"), [("yy", 0.5)] * 2)


def test_empty_model_predicts_undetermined(table, training):
    empty_profiles = train_language_profiles(table(DOCUMENT_SCHEMA, []))
    assert set(
        collect_by_doc_id(
            identify_languages(training, empty_profiles), "lang_pred"
        ).values()
    ) == {"und"}
    assert identify_languages(table(DOCUMENT_SCHEMA, []), empty_profiles).isEmpty()
