"""Transducers that deobfuscate addresses and numbers while tracking source offsets."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

# Homoglyphs that Unicode normalisation does not map to ASCII.
_LOOKALIKES = {
    "АВЕКМНОРСТХІЈЅ": "ABEKMHOPCTXIJS",  # Cyrillic capitals
    "аеорсухіјѕһԁ": "aeopcyxijshd",  # Cyrillic
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",  # Greek capitals
    "αικνορυ": "aikvopu",  # Greek
    "‐‑‒–−。": "-----.",  # Hyphens, dashes, the minus sign and the ideographic full stop
}
# The soft hyphen, zero-width spaces and joiners, and direction marks.
_INVISIBLE_PATTERN = "[\u00ad\u200b\u200c\u200d\u200e\u200f\u2060\ufeff]+"
# Higher Unicode planes contain only ideographs and non-printing characters.
_SCRIPT_CODE_POINTS = range(0x80, 0x20000)

_OPEN, _CLOSE = r" ?[\[({<] ?", r" ?[\])}>] ?"
_DOMAIN_LABEL = "[a-z0-9-]{1,63}"
_OBFUSCATED_DOT = rf"(?:{_OPEN}(?:dot|\.){_CLOSE}|(?<=[a-z0-9]) dot (?=[a-z0-9]))"
_COMMON_TLD = (
    r"(?:com|org|net|edu|gov|info|io|co|uk|de|fr|es|nl|ru|cn|jp|br|ca|au|eu)\b"
)
# A bare "at" is common in prose, so only match it when an email domain clearly follows.
_OBFUSCATED_AT = "|".join(
    [
        rf"{_OPEN}(?:at|@){_CLOSE}",
        rf" at (?!(?:the|an?|this|that) )(?=(?:{_DOMAIN_LABEL}(?:\.|{_OBFUSCATED_DOT})){{0,4}}"
        rf"{_DOMAIN_LABEL}{_OBFUSCATED_DOT}{_COMMON_TLD})",
        rf" (?-i:AT|@) (?=(?:{_DOMAIN_LABEL}(?:\.|{_OBFUSCATED_DOT})){{1,5}}{_COMMON_TLD})",
    ]
)


@dataclass(frozen=True)
class Transducer:
    """Replaces each match of `pattern` with the result of `output`.

    `trigger` is a case-insensitive prefilter that must match every text that `pattern` matches. It
    has no lookarounds, so a linear-time regex engine can use it to skip unobfuscated texts.
    """

    pattern: re.Pattern[str]
    output: Callable[[re.Match[str]], str]
    trigger: str


def _compile_ignore_case(pattern: str) -> re.Pattern[str]:
    return re.compile(pattern, re.ASCII | re.IGNORECASE)


def _build_homoglyph_map() -> dict[str, str]:
    """Map full-width, styled and circled characters, non-ASCII digits and lookalikes to ASCII."""
    homoglyphs = {}
    for character in map(chr, _SCRIPT_CODE_POINTS):
        normalised = str(
            unicodedata.decimal(character, unicodedata.normalize("NFKC", character))
        )
        if len(normalised) == 1 and normalised.isascii():
            homoglyphs[character] = normalised
    for lookalikes, normalised in _LOOKALIKES.items():
        homoglyphs.update(zip(lookalikes, normalised, strict=True))
    return homoglyphs


def standard_transducers(digit_words: Sequence[str] = DIGIT_WORDS) -> list[Transducer]:
    """Build transducers for invisible characters, homoglyphs, digit words, "plus", "at" and "dot"."""
    homoglyphs = _build_homoglyph_map()
    to_ascii = str.maketrans(homoglyphs)
    word_to_digit = {word.lower(): str(value) for value, word in enumerate(digit_words)}
    digit_pattern = f"({'|'.join(word_to_digit)})"
    return [
        Transducer(re.compile(_INVISIBLE_PATTERN), lambda _: "", _INVISIBLE_PATTERN),
        Transducer(
            re.compile(r"[^\x00-\x7F]+"),
            lambda match: match[0].translate(to_ascii),
            f"(?-i:[{''.join(homoglyphs)}])",
        ),
        Transducer(
            _compile_ignore_case(rf"\b{digit_pattern}\b(?:[ -](?={digit_pattern}\b))?"),
            lambda match: word_to_digit[match[1].lower()],
            rf"\b{digit_pattern}\b",
        ),
        Transducer(
            _compile_ignore_case(r"\bplus ?(?=[0-9])"), lambda _: "+", "plus ?[0-9]"
        ),
        Transducer(
            _compile_ignore_case(_OBFUSCATED_AT),
            lambda _: "@",
            rf"@|{_OPEN}(at|dot|\.)| dot | at {_DOMAIN_LABEL}\.\w",
        ),
        Transducer(
            _compile_ignore_case(_OBFUSCATED_DOT),
            lambda _: ".",
            rf"{_OPEN}(dot|\.)| dot ",
        ),
    ]


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


def _get_source_span(edits: Sequence[_Edit], offset: int) -> tuple[int, int]:
    """Map the character at `offset` in a transducer's output to its span in the input."""
    n_preceding = bisect_right(edits, offset, key=lambda edit: edit.start)
    if n_preceding:
        edit = edits[n_preceding - 1]
        if offset < edit.end:
            return edit.source_start, edit.source_end
        offset += edit.source_end - edit.end
    return offset, offset + 1


class NormalisedText:
    """Text rewritten by a sequence of transducers, with an offset mapping back to the source."""

    def __init__(self, source: str, transducers: Sequence[Transducer]):
        self.text = source
        self._passes = [self._apply(transducer) for transducer in transducers]

    def _apply(self, transducer: Transducer) -> list[_Edit]:
        edits: list[_Edit] = []

        def replace(match: re.Match[str]) -> str:
            replacement = transducer.output(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(_Edit(start, start + len(replacement), *match.span()))
            return replacement

        self.text = transducer.pattern.sub(replace, self.text)
        return edits

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span that corresponds to `text[start:end]`."""
        for edits in reversed(self._passes):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end
