"""Parallel byte-range reader for delimited files with multiline quoted fields.

All files use the same code path regardless of size. Ranges are aligned to code unit boundaries. A
task cannot tell from its range alone whether it starts inside a quoted field, so a first job
computes each range's end quote state for both cases, and the results are chained to resolve the
actual state at each range start. That job also reads the headers. Each task then parses the records
that start in its range, reading past the end only to complete the last one. No records are shuffled.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from doseledger.files import is_compressed, open_at
from doseledger.session import in_tasks
from doseledger.sources.dialect import Dialect, ParsedRecords

# Null for valid records. For a record that cannot be decoded or has a value past the last column,
# holds its location, the reason, the first bad field and the raw bytes without the line terminator.
CORRUPT_RECORD_COLUMN = "_damage"

_CORRUPT_RECORD_TYPE = pa.struct(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "reason": pa.string(),
        "heading": pa.string(),
        "cell": pa.binary(),
        "record": pa.binary(),
    }
)
_RANGE_METADATA_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "ends_inside": pa.list_(pa.bool_()),
        "headings": pa.list_(pa.string()),
        "header_end": pa.int64(),
    }
)
_FILE_END = sys.maxsize
_FIRST_READ_BYTES = 16 << 10
_MAX_READ_BYTES = 4 << 20
_MAX_RECORD_BYTES = 256 << 20
# Estimated cost of opening a file, and the minimum input size that justifies a separate task.
_FILE_OPEN_COST_BYTES = 64 << 10
_MIN_TASK_BYTES = 2 << 20


class ByteRange(NamedTuple):
    """A file split covering the lines that start in it. The first may start in a quoted field."""

    path: str
    start: int = 0
    end: int = _FILE_END
    starts_inside: bool = False


def _check_record_length(byte_range: ByteRange, offset: int, length: int) -> None:
    if length > _MAX_RECORD_BYTES:
        raise ValueError(
            f"{byte_range.path}: the record at byte {offset} never ends; is a quote open?"
        )


def _iter_line_blocks(
    byte_range: ByteRange, dialect: Dialect
) -> Iterator[tuple[int, bytes]]:
    """Yield (offset, block) pairs of complete lines, from the range's first line to EOF."""
    offset = max(byte_range.start - dialect.width, 0)
    buffer = b""
    read_size = _FIRST_READ_BYTES
    at_line_start = byte_range.start == 0
    with open_at(byte_range.path, offset) as stream:
        while data := stream.read(read_size):
            if offset + len(buffer) == byte_range.start == 0:
                offset = len(data) - len(
                    data := data.removeprefix(dialect.byte_order_mark)
                )
            starts, buffer = len(buffer) + dialect.line_starts(data), buffer + data
            if len(starts):
                first = 0 if at_line_start else starts[0]
                yield offset + first, buffer[first : starts[-1]]
                offset, buffer, at_line_start = (
                    offset + starts[-1],
                    buffer[starts[-1] :],
                    True,
                )
            _check_record_length(byte_range, offset, len(buffer))
            read_size = min(read_size * 4, _MAX_READ_BYTES)
    if buffer and at_line_start:
        yield offset, buffer


def _iter_record_blocks(
    byte_range: ByteRange, dialect: Dialect
) -> Iterator[tuple[int, bytes]]:
    """Yield (offset, block) pairs of the records that start in the range."""
    in_quotes = byte_range.starts_inside
    record_offset = None
    buffer = b""
    for offset, lines in _iter_line_blocks(byte_range, dialect):
        starts = dialect.record_starts(lines, in_quotes)
        in_quotes = dialect.ends_inside(lines, in_quotes)
        if len(starts):
            first = starts[0] if record_offset is None else 0
            last = starts[
                min(np.searchsorted(offset + starts, byte_range.end), len(starts) - 1)
            ]
            yield int(offset + first) - len(buffer), buffer + lines[first:last]
            record_offset = offset + last
            buffer = lines[last:]
        elif record_offset is not None:
            buffer += lines
            _check_record_length(byte_range, record_offset, len(buffer))
        if (
            offset + len(lines) if record_offset is None else record_offset
        ) >= byte_range.end:
            return
    if buffer:
        yield int(record_offset), buffer


def _scan_end_quote_states(byte_range: ByteRange, dialect: Dialect) -> list[bool]:
    """Return whether the range ends in a quoted field, for an unquoted and a quoted start."""
    states = [False, True]
    for offset, lines in _iter_line_blocks(byte_range, dialect):
        starts = np.concatenate([[0], dialect.line_starts(lines), [len(lines)]])
        range_lines = lines[
            : starts[
                min(np.searchsorted(offset + starts, byte_range.end), len(starts) - 1)
            ]
        ]
        states = [dialect.ends_inside(range_lines, in_quotes) for in_quotes in states]
        if offset + len(lines) >= byte_range.end:
            break
    return states


def _read_header(path: str, dialect: Dialect) -> dict:
    """Return the fields of a file's first record and the offset just past its line terminator."""
    for offset, block in _iter_record_blocks(ByteRange(path), dialect):
        records = dialect.split(block)
        if len(records.start):
            fields = records.cells.slice(
                records.first_cell[0], records.n_cells[0]
            ).to_pylist()
            header = [dialect.decoded(field) or "" for field in fields]
            return {
                "headings": header,
                "header_end": offset + records.end[0] + dialect.width,
            }
    return {}


def _scan_range_metadata(byte_range: ByteRange, dialect: Dialect) -> dict:
    """Scan a range for its header (first range only) and end quote states (all but the last)."""
    header = _read_header(byte_range.path, dialect) if byte_range.start == 0 else {}
    end_states = (
        _scan_end_quote_states(byte_range, dialect)
        if byte_range.end != _FILE_END
        else [False, False]
    )
    return byte_range._asdict() | header | {"ends_inside": end_states}


def _compute_split_size(
    spark: SparkSession, sizes: Mapping[str, int], dialect: Dialect
) -> int:
    max_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    bytes_per_core = max(
        sum(sizes.values()) // spark.sparkContext.defaultParallelism, _MIN_TASK_BYTES
    )
    # The first range must extend past any byte-order mark to include the start of the first line.
    return (
        max(
            min(max_bytes, bytes_per_core) // dialect.width,
            len(dialect.byte_order_mark) + 1,
        )
        * dialect.width
    )


def _build_corrupt_row(
    record: bytes, dialect: Dialect, columns: Sequence[str], origin: dict
) -> dict:
    fields = dialect.split(record).cells.to_pylist()
    undecodable_indices = [
        i for i, field in enumerate(fields) if dialect.decoded(field) is None
    ]
    extra_indices = [i for i in range(len(columns), len(fields)) if fields[i]]
    error_index = (undecodable_indices or extra_indices)[0]
    error_details = origin | {
        "reason": "undecodable" if undecodable_indices else "surplus_cell",
        "heading": columns[error_index] if error_index < len(columns) else None,
        "cell": fields[error_index],
        "record": record,
    }
    values = (dialect.decoded(field, lenient=True) or None for field in fields)
    return dict(zip(columns, values)) | {CORRUPT_RECORD_COLUMN: error_details}


def _split_corrupt_records(
    path: str, offset: int, block: bytes, dialect: Dialect, columns: Sequence[str]
) -> tuple[ParsedRecords, list[dict]]:
    """Split a block into valid records, transcoded to UTF-8, and one row per corrupt record."""
    utf8_dialect = Dialect(dialect.sep)
    if (text := dialect.decoded(block)) is not None:
        records = utf8_dialect.split(text.encode())
        if not records.has_content(len(columns), records.n_cells).any():
            return records, []

    valid_records = []
    corrupt_rows = []
    records = dialect.split(block)
    extra_field_mask = records.has_content(len(columns), records.n_cells)
    for start, end, has_extra_fields in zip(
        records.start.tolist(), records.end.tolist(), extra_field_mask
    ):
        if has_extra_fields or (text := dialect.decoded(block[start:end])) is None:
            origin = {"file": path, "offset": offset + start}
            corrupt_rows.append(
                _build_corrupt_row(block[start:end], dialect, columns, origin)
            )
        else:
            valid_records.append(text)
    return utf8_dialect.split("\n".join(valid_records).encode()), corrupt_rows


def _parse_range(
    byte_range: ByteRange, dialect: Dialect, columns: Sequence[str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for offset, block in _iter_record_blocks(byte_range, dialect):
        records, corrupt_rows = _split_corrupt_records(
            byte_range.path, offset, block, dialect, columns
        )
        arrays = [
            records.column(columns.index(name)).view(pa.string())
            for name in schema.names[:-1]
        ]
        yield pa.record_batch(
            [*arrays, pa.nulls(len(records.start), _CORRUPT_RECORD_TYPE)], schema=schema
        )
        if corrupt_rows:
            yield pa.RecordBatch.from_pylist(corrupt_rows, schema)


class DelimitedFiles:
    """Splits files of known size into byte ranges that tasks can parse independently.

    `ranges` groups the byte ranges by file header. A file with no records has no ranges, and a
    compressed file is read as a single range.
    """

    def __init__(self, spark: SparkSession, sizes: Mapping[str, int], dialect: Dialect):
        self._spark = spark
        self._sizes = sizes
        self._dialect = dialect
        self._step = _compute_split_size(spark, sizes, dialect)
        self.ranges: dict[tuple[str, ...], list[ByteRange]] = defaultdict(list)
        for row in self._outlines():
            if row["start"] == 0:
                header = row["headings"]
                header_end = row["header_end"]
                in_quotes = False
            if header and row["end"] > header_end:
                start = max(row["start"], header_end)
                byte_range = ByteRange(
                    row["path"], start, row["end"], in_quotes and start > header_end
                )
                self.ranges[tuple(header)].append(byte_range)
            in_quotes = row["ends_inside"][in_quotes]

    def read(
        self,
        ranges: Sequence[ByteRange],
        columns: Sequence[str],
        selected_columns: Sequence[str],
    ) -> DataFrame:
        """Read `selected_columns` as strings, plus `CORRUPT_RECORD_COLUMN`.

        `columns` names all of a record's fields in file order.
        """
        schema = pa.schema(
            {
                **dict.fromkeys(selected_columns, pa.string()),
                CORRUPT_RECORD_COLUMN: _CORRUPT_RECORD_TYPE,
            }
        )
        dialect = self._dialect

        def parse_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                yield from _parse_range(ByteRange(**row), dialect, columns, schema)

        return self._in_tasks(ranges).mapInArrow(
            parse_ranges, from_arrow_schema(schema)
        )

    def _outlines(self) -> list[dict]:
        """Collect one metadata row per range, sorted by path and start offset.

        This is no more than Spark itself keeps on the driver to plan a scan.
        """
        ranges, dialect = [], self._dialect
        for path, size in self._sizes.items():
            starts = [0] if is_compressed(path) else range(0, size, self._step)
            ranges += [
                ByteRange(path, *bounds)
                for bounds in zip(starts, [*starts[1:], _FILE_END])
            ]

        def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    _scan_range_metadata(ByteRange(**row), dialect)
                    for row in batch.to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(rows, _RANGE_METADATA_SCHEMA)

        if not ranges:
            return []
        metadata_df = self._in_tasks(ranges).mapInArrow(
            scan_ranges, from_arrow_schema(_RANGE_METADATA_SCHEMA)
        )
        return (
            metadata_df.toArrow()
            .sort_by([("path", "ascending"), ("start", "ascending")])
            .to_pylist()
        )

    def _in_tasks(self, ranges: Sequence[ByteRange]) -> DataFrame:
        lengths = np.array(
            [min(end, self._sizes[path]) - start for path, start, end, _ in ranges]
        )
        costs = lengths.clip(min(_FILE_OPEN_COST_BYTES, self._step))
        range_table = pa.Table.from_pylist(
            [byte_range._asdict() for byte_range in ranges]
        )
        return in_tasks(
            self._spark, range_table, (np.cumsum(costs) - costs) // self._step
        )
