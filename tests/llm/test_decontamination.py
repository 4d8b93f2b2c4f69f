"""Tests for benchmark contamination detection against a brute-force reference search."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doseledger.llm.decontamination import find_contamination
from doseledger.llm.word_automaton import UNKNOWN, WordAutomaton
from tests.comparison import assert_rows
from tests.llm.corpus import (
    TEXT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    random_text,
)
from tests.plans import plan_of, intercept_plans

ITEM_SCHEMA = "item_id bigint, text string"


def find_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def reference_search(text, items, window_size):
    matches = find_words(text)
    words = [match[0] for match in matches]
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = [match[0] for match in find_words(item_text)]
        length = min(window_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + length])
            for i in range(len(item_words) - length + 1)
            if item_words
        }
        for start in range(len(words)):
            if tuple(words[start : start + length]) in ngrams:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    span_starts, span_ends = (
        sorted(pos for pos in hit_positions if pos + step not in hit_positions)
        for step in (-1, 1)
    )
    spans = [
        (matches[a].start(), matches[b].end(), a, b + 1)
        for a, b in zip(span_starts, span_ends)
    ]
    return (
        len(words),
        len(hit_positions),
        sorted(str(item) for item in matched_ids - {None}),
        spans,
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=9), max_size=5),
    st.lists(st.integers(0, 3), max_size=40),
    st.integers(1, 6),
)
def test_automaton_finds_all_ngram_occurrences(passages, text, window):
    words = sum(passages, [])
    text = [word if word in words else UNKNOWN for word in text + words] * 4
    lengths = np.array(list(map(len, passages)), int)
    automaton = WordAutomaton.build(np.array(words, int), lengths, window)
    matches = [
        (end, length, passage)
        for end, length, state in zip(*automaton.scan(np.array(text, int)))
        for passage in automaton.passages_of([state])
    ]
    assert sorted(matches) == sorted(
        (end, size, passage_id)
        for passage_id, passage in enumerate(passages)
        if (size := min(len(passage), window))
        for end in range(size, len(text) + 1)
        if any(
            passage[start : start + size] == text[end - size : end]
            for start in range(len(passage))
        )
    )


@pytest.mark.parametrize("size", [1, 4, 10])
def test_hits_items_and_offsets_match_reference(table, size):
    items = [
        (item_id, random_text(item_id, item_id, "abé")) for item_id in range(2, 13)
    ]
    items += [
        (20, None),
        (21, "?!"),
        (None, "x"),
        items[3],
        (2, "😀 İi"),
        (100, items[7][1]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, 200, "abéAB-") for seed in range(30)),
    ]
    texts += [
        f"😀é, {text.upper()}...{text.replace(' ', ' -- ')}" for _, text in items[:11]
    ]
    docs = table(TEXT_SCHEMA, enumerate(texts))
    result = find_contamination(docs, table(ITEM_SCHEMA, items), window_words=size)
    assert collect_by_doc_id(result, "n_words", "n_hit", "item_ids", "hit_spans") == {
        doc_id: reference_search(text, items, size) for doc_id, text in enumerate(texts)
    }


def test_questions_and_answers_are_separate_passages(table):
    # The question and answer are synthetic.
    items = table(
        "item_id string, question string, answer string", [("q", "a b c d", "x y")]
    )
    docs = table(
        TEXT_SCHEMA, [(1, "c d x"), (2, "so X, y!"), (3, "b c d"), (4, "ab c d xx y")]
    )
    result = find_contamination(
        docs, items, window_words=3, fields=["question", "answer"]
    )
    assert collect_by_doc_id(result, "n_hit") == {1: 0, 2: 2, 3: 3, 4: 0}


def test_handles_long_text_duplicates_null_ids_and_column_collisions(table):
    passage = random_text(1, 12, "xyz")
    rows = [(1, f"{'filler ' * 500_000}{passage}"), (None, passage), (None, passage)]
    result = find_contamination(
        table(f"{TEXT_SCHEMA}, n_hit string", rows), table(ITEM_SCHEMA, [(1, passage)])
    )
    assert result.columns.count("n_hit") == 1
    expected = [(1, 500_012, 12), (None, 12, 12), (None, 12, 12)]
    assert_rows(result.select("doc_id", "n_words", "n_hit"), expected)


def test_large_benchmark_scans_documents_once_without_materializing_them(
    table, monkeypatch
):
    items = [
        (item_id, random_text(item_id, 100, "abcdefghijklmnop"))
        for item_id in range(8_000)
    ]
    docs = table(
        f"{TEXT_SCHEMA}, marker int", [(n, f"x {items[n][1]}") for n in (0, 7_999)]
    )
    plans, benchmark = [], table(ITEM_SCHEMA, items)
    intercept_plans(monkeypatch, plans.append)
    result = find_contamination(docs, benchmark)
    assert (
        "marker" not in "".join(plans) and plan_of(result).count("analyse_texts(") == 1
    )
    assert collect_by_doc_id(result, "n_hit", "item_ids") == {
        0: (100, ["0"]),
        7_999: (100, ["7999"]),
    }
    with pytest.raises(ValueError, match="raise max_benchmark_bytes"):
        find_contamination(docs, benchmark, max_benchmark_bytes=10**6)


def test_empty_tables(table):
    assert find_contamination(
        table(TEXT_SCHEMA, []), table(ITEM_SCHEMA, [(1, "a")])
    ).isEmpty()
    result = find_contamination(
        table(TEXT_SCHEMA, [(1, "a b")]), table(ITEM_SCHEMA, [])
    )
    assert collect_by_doc_id(result, "n_words", "n_hit") == {1: (2, 0)}
