"""Parse numbers and normalise names in manually edited text."""

from __future__ import annotations

import unicodedata
from functools import cache
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from doseledger.functions.numbers import as_column

# Whole-cell markers in the economic export for missing values and values too small to display.
MISSING_MARKERS = ("", "n/a", "NA")
ZERO_MARKER = "--"

# Spark's cast is too permissive: it also accepts "1d", "0x1p3", "NaN" and "Infinity".
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_YEAR_PATTERN = r"\A *[0-9]{1,4} *\z"

# No code point at or above this has a canonical decomposition containing a Latin letter.
_LATIN_END = 0x2200


def resolve_markers(cell: Column | str) -> Column:
    """Replace missing-value markers with null and the zero marker with "0"."""
    cell = as_column(cell)
    return F.when(cell == ZERO_MARKER, "0").when(~cell.isin(*MISSING_MARKERS), cell)


def strip_thousands_separators(cell: Column | str) -> Column:
    """Remove commas used as thousands separators."""
    return F.replace(cell, F.lit(","))


def to_number(text: Column | str) -> Column:
    """Parse a decimal number with optional sign, fraction and exponent, or null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double")


def to_year(text: Column | str) -> Column:
    """Parse a year of one to four digits, or null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_YEAR_PATTERN), text).try_cast("int")


def cell_value(cell: Column | str) -> Column:
    """Parse a cell of the economic export as a double, or null if missing or invalid."""
    return to_number(strip_thousands_separators(resolve_markers(cell)))


@cache
def _build_base_letter_map() -> dict[str, str]:
    """Map characters to their base letter a-z using NFD decomposition and lowercasing."""
    base_chars = {
        c: unicodedata.normalize("NFD", c).lower()[0]
        for c in map(chr, range(_LATIN_END))
    }
    return {
        character: base
        for character, base in base_chars.items()
        if base in ascii_lowercase
    }


def normalise_name(name: Column | str) -> Column:
    """Lowercase a name and strip accents, spaces and punctuation, keeping only a-z and 0-9.

    Spark has no Unicode normalisation, but `translate` has the same effect for these letters.
    """
    letter_map = _build_base_letter_map()
    translated = F.translate(name, "".join(letter_map), "".join(letter_map.values()))
    return F.regexp_replace(translated, "[^a-z0-9]", "")
