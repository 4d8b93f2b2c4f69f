"""Vectorized parsing of delimited text, applied to raw bytes before decoding.

A quote opens a quoted field only as its first character, and within that field two quotes are an
escaped quote. Outside quotes, the separator ends a field and CR or LF ends a record. Parsing works
on whole code units, so half of a UTF-16 unit is never mistaken for a line break, and an
undecodable byte cannot consume the separator that follows it.
"""

from __future__ import annotations

from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_QUOTE, _LINE_FEED, _RETURN = b'"\n\r'
# NumPy dtype of an encoding's code units, keyed by its encoded line feed.
_CODE_UNIT_DTYPES = {b"\n": "u1", b"\n\0": "<u2", b"\0\n": ">u2"}


class ParsedRecords(NamedTuple):
    """Parsed records, with their fields stored in `cells` as a flat array of unquoted bytes.

    Each record has `n_cells` fields from index `first_cell` and spans input bytes `start` to `end`.
    """

    cells: pa.Array
    first_cell: np.ndarray
    n_cells: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def column(self, index: int) -> pa.Array:
        """Return each record's field at `index`, or null if it is empty or missing."""
        null_mask = ~self.has_content(index, index + 1)
        return self.cells.take(pa.array(self.first_cell + index, mask=null_mask))

    def has_content(self, start: int, end: int | np.ndarray) -> np.ndarray:
        """Return whether each record has a non-empty field in the index range `[start, end)`."""
        offsets = np.frombuffer(self.cells.buffers()[1], np.int32)
        low, high = (
            offsets[self.first_cell + np.minimum(i, self.n_cells)] for i in (start, end)
        )
        return high > low


def _is_line_break(units: np.ndarray) -> np.ndarray:
    return (units == _LINE_FEED) | (units == _RETURN)


class _QuoteRuns:
    """Runs of consecutive quotes in complete lines, with the quoting state before each run.

    An even-length run leaves the state unchanged. An odd-length run toggles it where a field could
    start, and resets it to unquoted anywhere else.
    """

    def __init__(self, units: np.ndarray, sep: int, starts_in_quotes: bool):
        quotes = np.flatnonzero(units == _QUOTE)
        run_indices = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
        self._starts = quotes[run_indices]
        self._lengths = np.diff(run_indices, append=len(quotes))
        prev_units = units[self._starts - 1]
        self._could_open = (
            (self._starts == 0) | (prev_units == sep) | _is_line_break(prev_units)
        )
        is_odd = self._lengths % 2 == 1
        toggles = starts_in_quotes + np.cumsum(is_odd & self._could_open)
        toggles_at_reset = np.maximum.accumulate(
            np.where(is_odd & ~self._could_open, toggles, 0)
        )
        self._inside = np.concatenate(
            [[starts_in_quotes], (toggles - toggles_at_reset) % 2 == 1]
        )

    @property
    def ends_inside(self) -> bool:
        return bool(self._inside[-1])

    def outside(self, positions: np.ndarray) -> np.ndarray:
        """Return the `positions` outside quoted fields. No input position may point to a quote."""
        return positions[~self._inside[np.searchsorted(self._starts, positions)]]

    def markup(self) -> np.ndarray:
        """Return the positions of opening, closing and escape quotes, which are not field data."""
        lengths = self._lengths
        n_literal_if_outside = np.where(self._could_open, (lengths - 1) // 2, lengths)
        n_dropped = lengths - np.where(
            self._inside[:-1], lengths // 2, n_literal_if_outside
        )
        shifts = self._starts - (np.cumsum(n_dropped) - n_dropped)
        return np.repeat(shifts, n_dropped) + np.arange(n_dropped.sum())


@dataclass(frozen=True)
class Dialect:
    """A field separator and encoding: UTF-8, UTF-16LE, UTF-16BE or a single-byte ASCII superset.

    `fallback` is a second encoding, such as cp1252, that some pasted-in fields are known to use.
    """

    sep: str = ","
    encoding: str = "UTF-8"
    fallback: str | None = None

    def __post_init__(self) -> None:
        if len(self.sep) != 1 or not self.sep.isascii() or self.sep in '"\n\r':
            raise ValueError(f"{self.sep!r} cannot separate cells")
        if "\n".encode(self.encoding) not in _CODE_UNIT_DTYPES:
            raise ValueError(
                f"{self.encoding} has no fixed code units of one or two bytes"
            )

    @property
    def width(self) -> int:
        """The size of one code unit in bytes."""
        return len("\n".encode(self.encoding))

    @property
    def byte_order_mark(self) -> bytes:
        """The encoding's byte-order mark (BOM), or empty bytes if it has none."""
        return "\N{BYTE ORDER MARK}".encode(self.encoding, "ignore")

    def decoded(self, data: bytes, lenient: bool = False) -> str | None:
        """Decode `data`, or return None if it is invalid. If `lenient`, also try the fallback."""
        for encoding in filter(None, (self.encoding, lenient and self.fallback)):
            with suppress(UnicodeDecodeError):
                return data.decode(encoding)
        return None

    def line_starts(self, data: bytes) -> np.ndarray:
        """Return the byte offset immediately after each line break."""
        return (np.flatnonzero(_is_line_break(self._units(data))) + 1) * self.width

    def ends_inside(self, lines: bytes, starts_in_quotes: bool) -> bool:
        """Return whether `lines` ends inside a quoted field, given the initial quoting state."""
        return _QuoteRuns(
            self._units(lines), ord(self.sep), starts_in_quotes
        ).ends_inside

    def record_starts(self, lines: bytes, starts_in_quotes: bool) -> np.ndarray:
        """Return the byte offsets in `lines`, including its end, where a record could start."""
        units = self._units(lines)
        quote_runs = _QuoteRuns(units, ord(self.sep), starts_in_quotes)
        line_breaks = np.concatenate([[-1], np.flatnonzero(_is_line_break(units))])
        return (quote_runs.outside(line_breaks) + 1) * self.width

    def split(self, records: bytes) -> ParsedRecords:
        """Split complete records into fields, skipping blank lines. A final newline is optional."""
        units = self._units(records)
        quote_runs = _QuoteRuns(units, ord(self.sep), False)
        is_break = _is_line_break(units)
        delimiters = quote_runs.outside(
            np.flatnonzero(is_break | (units == ord(self.sep)))
        )
        markup = quote_runs.markup()
        is_content = np.ones(len(units), bool)
        is_content[delimiters] = is_content[markup] = False
        # If the file was truncated within a code unit, keep the trailing bytes in the last field.
        content = units[is_content].tobytes() + records[units.nbytes :]
        cell_ends = (
            delimiters
            - np.arange(len(delimiters))
            - np.searchsorted(markup, delimiters)
        )
        offsets = np.concatenate([[0], cell_ends * self.width, [len(content)]]).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
        cells = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

        last_cells = np.flatnonzero(is_break[delimiters])
        first_cell = np.concatenate([[0], last_cells + 1])
        start = np.concatenate([[0], delimiters[last_cells] + 1]) * self.width
        end = np.concatenate([delimiters[last_cells] * self.width, [len(records)]])
        columns = (first_cell, np.diff(first_cell, append=len(cells)), start, end)
        return ParsedRecords(cells, *(column[end > start] for column in columns))

    def _units(self, data: bytes) -> np.ndarray:
        dtype = _CODE_UNIT_DTYPES["\n".encode(self.encoding)]
        return np.frombuffer(data, dtype, len(data) // self.width)
