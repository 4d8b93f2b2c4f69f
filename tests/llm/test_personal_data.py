"""Test plain PII spans against reference regexes and obfuscated spans against source offsets.

All addresses and numbers in this module are synthetic.
"""

import random
import re

import pytest

from doseledger.llm.deobfuscation import standard_transducers
from doseledger.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    find_spans,
)
from tests.comparison import assert_rows
from tests.llm.corpus import TEXT_SCHEMA, EDGE_CASE_TEXTS, collect_by_doc_id

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OBFUSCATED_PII = [
    ("email", "ann [at] example [dot] org"),
    ("email", "ann(AT)mail(.)example(DOT)org"),
    ("email", "ann dot lee at mail.example dot com"),
    ("email", "ann AT example.com"),
    ("email", "ann @ example.com"),
    ("email", "\N{CYRILLIC SMALL LETTER A}nn\N{FULLWIDTH COMMERCIAL AT}example．org"),
    ("email", "an\N{ZERO WIDTH SPACE}n\N{SOFT HYPHEN}@example.org"),
    ("ip", "one nine two dot zero dot two dot Seven"),
    ("ip", "192[.]0[.]2[.]17"),
    ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("card", "four one one one 1111 𝟏𝟏𝟏𝟏 one-one-one-one"),
    ("phone", "plus one (five five five) 010-٠١٢٣"),
]
NON_PII_TEXTS = [
    "Look at the dot com bubble, or at example.com, at one or two o'clock.",
    "Someone at home put a dot on line nine. Two plus two is four.",
    "Version 1.2.3 costs 1 000 000, as of 2024-01-02. Привет, как дела?",
]


def is_luhn_valid(digits):
    return (
        sum(d if i % 2 == 0 else (2 * d) % 9 or d for i, d in enumerate(digits[::-1]))
        % 10
        == 0
    )


def reference_spans(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card" and 14 <= len(digits) <= 19 and is_luhn_valid(digits)
                )
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def test_plain_spans_match_reference_regexes_and_no_text_is_skipped(table):
    rng = random.Random(0)
    fragments = [
        "a",
        "@",
        "b.c",
        ".",
        "1.",
        "255",
        "256",
        "0",
        " ",
        "-",
        "+1",
        "(",
        "é",
        "😀",
        "5550100",
    ]
    fragments += [
        "4111111111111111",
        "1.2.3.4",
        " at ",
        " dot ",
        "[at]",
        "com",
        " one ",
        "＠",
        " AT ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(3, 14))) for _ in range(6000)),
    ]
    spans_by_doc = collect_by_doc_id(
        find_personal_data(table(TEXT_SCHEMA, enumerate(texts))), "personal_data"
    )
    transducers = standard_transducers()
    for doc_id, text in enumerate(texts):
        assert [
            span[:3] for span in spans_by_doc[doc_id] if not span.disguised
        ] == reference_spans(text)
        assert spans_by_doc[doc_id] == find_spans(text or "", transducers)
    assert (
        len(
            {
                (span.kind, span.disguised)
                for spans in spans_by_doc.values()
                for span in spans
            }
        )
        == 8
    )


def test_obfuscated_spans_map_to_source_offsets(table):
    prefix = "😀 Ｆｉｒｓｔ\N{ZERO WIDTH SPACE} [dot] seven, then: "
    texts = [f"{prefix}{obfuscated}; that is all" for _, obfuscated in OBFUSCATED_PII]
    spans_by_doc = collect_by_doc_id(
        find_personal_data(table(TEXT_SCHEMA, enumerate(texts))), "personal_data"
    )
    for doc_id, (kind, obfuscated) in enumerate(OBFUSCATED_PII):
        assert spans_by_doc[doc_id] == [
            (kind, len(prefix), len(prefix + obfuscated), True)
        ], obfuscated


def test_masking_replaces_only_pii(table):
    homoglyph_email = "j\N{CYRILLIC SMALL LETTER O}e@example.org"
    pii_cases = {
        "é a@b.org, 10.0.0.1 or bo [at] c [dot] de!": (
            "é [EMAIL], [IP] or [EMAIL]!",
            3,
        ),
        f"<{homoglyph_email}> 4111111111111111@c.de": ("<[EMAIL]> [EMAIL]", 4),
    }
    non_pii_cases = {text: (text, 0) for text in [*EDGE_CASE_TEXTS, *NON_PII_TEXTS]}
    rows = [(None, text) for text in pii_cases | non_pii_cases] * 2
    masked_df = mask_personal_data(table(f"{TEXT_SCHEMA}, n_masked string", rows))
    assert_rows(masked_df.drop("doc_id"), [*(pii_cases | non_pii_cases).values()] * 2)


@pytest.mark.parametrize(
    "filler", ["a", "1", "0.", "a@", "+1", "1 ", "a dot ", " at a"]
)
def test_very_long_text_is_fully_scanned_in_linear_time(filler):
    text = f"{filler * 100_000}; 0{'0' * 5000}.1.2.3; x@y.z"
    last_spans = find_spans(text, standard_transducers())[-2:]
    assert [span.kind for span in last_spans] == ["ip", "email"] and last_spans[
        1
    ].end == len(text)


def test_handles_empty_input_and_column_name_collision(table):
    assert find_personal_data(table(TEXT_SCHEMA, [])).isEmpty()
    result = find_personal_data(
        table(f"{TEXT_SCHEMA}, personal_data int", [(1, "a@b.c", 5)])
    )
    assert collect_by_doc_id(result, "personal_data") == {1: [("email", 0, 5, False)]}
