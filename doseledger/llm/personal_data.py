"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the raw text and again after deobfuscation. Matches in the deobfuscated text
are mapped back to offsets in the original, so masking leaves all other characters unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseledger.llm.deobfuscation import (
    NormalisedText,
    Transducer,
    standard_transducers,
)
from doseledger.llm.texts import analyse_text, with_analysis

_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>"
)


class Span(NamedTuple):
    """A detected identifier, with code point offsets into the original text (end exclusive)."""

    kind: str
    start: int
    end: int
    disguised: bool


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    """Return whether the number has a valid card length and passes the Luhn check."""
    digits = _extract_digits(found)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(found: str) -> bool:
    return 10 <= len(_extract_digits(found)) <= 15


# If a match fails after its leading run of characters, any match starting inside that run fails too.
# (*SKIP) avoids those retries, keeping the search linear on a single long word or number.
_DETECTORS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)+"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
KINDS = tuple(_DETECTORS)


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield leftmost non-overlapping matches per kind. Invalid matches are skipped, not retried."""
    for kind, (pattern, is_valid) in _DETECTORS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def find_spans(text: str, transducers: Sequence[Transducer]) -> list[Span]:
    """Return plain and obfuscated identifier spans, sorted by start offset, then KINDS order."""
    plain_matches, deobfuscated_matches = set(_find_identifiers(text)), set()
    normalised = NormalisedText(text, transducers)
    if normalised.text != text:
        deobfuscated_matches = {
            (kind, *normalised.source_span(start, end))
            for kind, start, end in _find_identifiers(normalised.text)
        }
    spans = (
        Span(*match, disguised=match not in plain_matches)
        for match in plain_matches | deobfuscated_matches
    )
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace spans with placeholders such as [EMAIL]. Overlapping spans merge into the first."""
    pieces, last_end = [], 0
    for span in spans:
        if span.start >= last_end:
            pieces += [text[last_end : span.start], f"[{span.kind.upper()}]"]
        last_end = max(last_end, span.end)
    return "".join(pieces) + text[last_end:]


def _find_spans_batch(
    texts: pa.Array, transducers: Sequence[Transducer]
) -> list[list[Span]]:
    """Find spans per text. Texts with no digit, @ or transducer trigger cannot match, so skip them."""
    prefilter = "|".join(
        ["(?i)[0-9@]", *(transducer.trigger for transducer in transducers)]
    )
    candidate_mask = pc.match_substring_regex(texts, prefilter).to_pylist()
    return [
        find_spans(text.as_py(), transducers) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def find_personal_data(
    docs: DataFrame,
    *,
    transducers: Sequence[Transducer] | None = None,
    text: str = "text",
) -> DataFrame:
    """Add or overwrite the `personal_data` column with each text's list of `Span`s.

    A span is `disguised` if it matches only after applying `transducers` (the standard ones by
    default). These spans are returned in addition to the plain matches, so spans may overlap.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows get
    identical results. Empty input produces an empty result.
    """
    cascade = standard_transducers() if transducers is None else transducers

    def detect_batch(texts: pa.Array) -> list[list[list[Span]]]:
        return [_find_spans_batch(texts, cascade)]

    return with_analysis(
        docs, text, f"personal_data {_SPANS_TYPE}", lambda: detect_batch
    )


def mask_personal_data(
    docs: DataFrame,
    *,
    transducers: Sequence[Transducer] | None = None,
    text: str = "text",
) -> DataFrame:
    """Replace the spans detected by `find_personal_data` with placeholders.

    Adds or overwrites `n_masked` with the span count. All rows are kept, and texts without personal
    data, including nulls, are unchanged. Long texts are not truncated. Empty input produces an
    empty result.
    """
    cascade = standard_transducers() if transducers is None else transducers

    def mask_batch(texts: pa.Array) -> list[list]:
        batch_spans = _find_spans_batch(texts, cascade)
        masked_texts = [
            mask_spans(value.as_py(), spans) if spans else None
            for value, spans in zip(texts, batch_spans)
        ]
        return [masked_texts, [len(spans) for spans in batch_spans]]

    result = analyse_text(text, "text string, n_masked bigint", lambda: mask_batch)
    return docs.withColumns(
        {text: F.coalesce(result["text"], text), "n_masked": result["n_masked"]}
    )
