"""Tests for license detection against brute-force search and a reference edit distance."""

import random
import re

import pytest

from doseledger.llm.license_templates import FAMILY_NAMES, NOTICES, PHRASES, Template
from doseledger.llm.licenses import find_licenses
from tests.llm.corpus import (
    TEXT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    random_text,
)
from tests.plans import plan_of


def extract_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_matches(text, templates):
    words = extract_words(text)
    return sorted(
        (start, start + len(phrase), template.label, template_id, 1.0)
        for template_id, template in enumerate(templates)
        for phrase in [extract_words(template.text)]
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_word in source:
        prev_row, row = row, [row[0] + 1]
        for pos, target_word in enumerate(target):
            row.append(
                min(
                    prev_row[pos] + (source_word != target_word),
                    prev_row[pos + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for pos in sorted(rng.sample(range(4, len(words) - 4), n_edits), reverse=True):
        words[pos : pos + 1] = rng.choice([[], ["zzz"], ["zzz", words[pos]]])
    return words


def collect_license_matches(result):
    return {
        doc_id: list(map(tuple, matches))
        for doc_id, matches in collect_by_doc_id(result, "licenses").items()
    }


def test_finds_all_exact_phrase_occurrences(table, as_on_a_cluster):
    rng = random.Random(1)
    tokens = "GNU general public License mit MIT apache cc by-nc all rights reserved é İ K".split()
    texts = [rng.choice(" _\n-").join(rng.choices(tokens, k=200)) for _ in range(30)]
    texts += [
        "cc cc cc cc",
        "gnu general public",
        "GNU General\nPublic  License",
        *EDGE_CASE_TEXTS,
    ]
    templates = (
        *FAMILY_NAMES,
        *PHRASES,
        Template("twice", "cc cc"),
        Template("one", "é"),
    )
    result = find_licenses(table(TEXT_SCHEMA, enumerate(texts)), templates)
    assert collect_license_matches(result) == {
        n: reference_matches(text, templates) for n, text in enumerate(texts)
    }
    assert collect_by_doc_id(result, "n_words") == {
        n: len(extract_words(text)) for n, text in enumerate(texts)
    }


def test_notices_match_once_despite_insertions_deletions_and_substitutions(table):
    rng, cases = random.Random(2), []
    for template_id, notice in enumerate(NOTICES):
        words = extract_words(notice.text)
        max_edits = int(len(words) * round(1 - notice.min_similarity, 9))
        cases += [
            (template_id, words, apply_random_edits(words, n_edits, rng))
            for n_edits in range(max_edits + 1)
        ]
    texts = [
        f"{random_text(n, 30)} {' '.join(edited)} {random_text(n, 9)}"
        for n, (*_, edited) in enumerate(cases)
    ]
    matches = collect_license_matches(
        find_licenses(table(TEXT_SCHEMA, enumerate(texts)), NOTICES)
    )
    for doc_id, (template_id, words, edited) in enumerate(cases):
        score = pytest.approx(1 - edit_distance(words, edited) / len(words))
        assert matches[doc_id] == [
            (30, 30 + len(edited), NOTICES[template_id].label, template_id, score)
        ]


def test_candidates_must_meet_similarity_threshold(table):
    words = extract_words(NOTICES[0].text)
    texts = [words[: len(words) // 2], words[30:] + words[:30], words[3:-3], words * 3]
    matches = collect_license_matches(
        find_licenses(table(TEXT_SCHEMA, enumerate(map(" ".join, texts))), NOTICES[:1])
    )
    n = len(words)
    assert matches[0] == matches[1] == []
    assert matches[2] == [(0, n - 6, "mit", 0, pytest.approx(1 - 6 / n))]
    assert matches[3] == [(n * i, n * i + n, "mit", 0, 1.0) for i in range(3)]


def test_long_text_with_many_matches_is_not_truncated(table):
    text = "under the MIT License and so on. " * 60_000
    result = find_licenses(table(TEXT_SCHEMA, [(1, text)]), FAMILY_NAMES)
    summary = result.selectExpr(
        "n_words", "size(licenses)", "array_max(licenses.first_word)"
    )
    assert tuple(summary.first()) == (420_000, 60_000, 419_995)


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(table):
    schema = f"{TEXT_SCHEMA}, words string, template int, licenses int, id int"
    rows = [(1, "CC BY", "x", 1, 2, 3)] * 50 + [
        (1, "nothing"),
        (None, "an MIT license"),
    ]
    result = find_licenses(table(schema, rows), FAMILY_NAMES)
    actual = result.selectExpr(
        "doc_id", "n_words", "array_join(licenses.label, ',')"
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == [
        (1, 1, ""),
        (1, 2, "cc-by"),
        (None, 3, "mit"),
    ]
    assert find_licenses(table(schema, [])).isEmpty()


@pytest.mark.parametrize(
    "templates", [[], [Template("x", "--")], [Template("x", "a b", 0)]]
)
def test_rejects_invalid_templates(table, templates):
    with pytest.raises(ValueError):
        find_licenses(table(TEXT_SCHEMA, []), templates)


def test_plan_scans_texts_once_and_stays_in_jvm(spark, data_dir):
    plan = plan_of(find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet")))
    assert plan.count("FileScan") == plan.count("regexp_extract_all") == 1
    assert not re.search("Python|Arrow|Pandas|RDD|SortMergeJoin|NestedLoop", plan)
