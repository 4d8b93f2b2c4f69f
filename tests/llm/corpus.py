"""Synthetic texts and edge cases for the corpus tests."""

from __future__ import annotations

import random

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang string, source string, n_chars bigint"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Ünï çödé\xa0ΑΒΓ 漢字 😀 İI",
    "nul\x00and\x1cseparators\x85inside",
    "same " * 50,
]


def random_text(seed: int, n_words: int, alphabet: str = "abcdefgh") -> str:
    """Generate a text of random words, each one to four letters long."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def collect_by_doc_id(df, *columns: str) -> dict:
    """Map each `doc_id` to a tuple of the given columns, or to a scalar for a single column."""
    rows = df.select("doc_id", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
