"""Extract leaf values from JSON records by dotted path, preserving their raw text.

Spark's parsers discard the original formatting of numbers and arrays and mishandle duplicate keys,
so jobs that need lossless parsing use this module. Pages have already been validated in Spark, so
their syntax is not checked again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Container, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

# A flattened record: the raw JSON text of each non-object value, keyed by dotted path.
Leaves = dict[str, str]

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SCALAR = rf"{_STRING}|[^\s,\[\]{{}}]++"
_MEMBER_OR_END = re.compile(rf"[\s,]*+(?:({_STRING})\s*+:\s*+({_SCALAR})?|\}})")
_TOKEN = re.compile(rf"{_SCALAR}|[\[\]{{}}]")
_NORMALIZABLE_TOKEN = re.compile(rf"{_STRING}|NaN|\s+")
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")
_DEPTH_CHANGE = {"[": 1, "{": 1, "]": -1, "}": -1}
# A bare NaN is invalid JSON, but services send it for missing numbers.
_TYPE_BY_START = {
    '"': "string",
    "[": "array",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "N": "null",
}
_CELLS_PER_BATCH = 100_000


def json_type(spelling: str) -> str:
    """Return the type of a raw JSON value. Numbers are 'integer' or 'float' based on notation."""
    if spelling[0] in _TYPE_BY_START:
        return _TYPE_BY_START[spelling[0]]
    return "integer" if spelling.lstrip("-").isdigit() else "float"


def decode_json_string(spelling: str) -> str:
    """Decode a JSON string, replacing lone surrogates (invalid in UTF-8) with U+FFFD."""
    if "\\" not in spelling:
        return spelling[1:-1]
    return _LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", json.loads(spelling))


def _escape_surrogates(text: str) -> str:
    return text.encode(errors="backslashreplace").decode()


def _decode_member_name(spelling: str) -> str:
    """Decode an object key, leaving lone surrogates escaped so distinct keys do not collide."""
    return (
        _escape_surrogates(json.loads(spelling)) if "\\" in spelling else spelling[1:-1]
    )


def compact_json(spelling: str) -> str:
    """Minify JSON whitespace and escapes, and replace NaN with null. Numbers are kept verbatim."""

    def normalize_token(token: re.Match) -> str:
        if token[0].startswith('"'):
            return _escape_surrogates(
                json.dumps(json.loads(token[0]), ensure_ascii=False)
            )
        return "null" if token[0] == "NaN" else ""

    return _NORMALIZABLE_TOKEN.sub(normalize_token, spelling)


def _find_value_end(text: str, pos: int) -> int:
    depth = 0
    for token in _TOKEN.finditer(text, pos):
        if not (depth := depth + _DEPTH_CHANGE.get(token[0], 0)):
            return token.end()
    raise ValueError(f"the JSON value at {pos} does not end")


def _record(text: str, pos: int, whole: Container[str]) -> tuple[Leaves, int]:
    """Parse the value at `pos` into (leaves, end offset). Duplicate paths keep the last value."""
    if text[pos] != "{":
        end = _find_value_end(text, pos)
        return {"": text[pos:end]}, end
    leaves, prefixes, pos = {}, [""], pos + 1
    while prefixes:
        member = _MEMBER_OR_END.match(text, pos)
        (name, scalar), pos = member.groups(), member.end()
        if name is None:
            prefixes.pop()
            continue
        path = prefixes[-1] + _decode_member_name(name)
        if scalar:
            leaves[path] = scalar
        elif text[pos] == "{" and path not in whole:
            prefixes.append(f"{path}.")
            pos += 1
        else:
            leaves[path] = text[pos : (pos := _find_value_end(text, pos))]
    return leaves, pos


def parse_page_records(body: str, whole: Container[str] = ()) -> list[Leaves]:
    """Parse a valid page's `value` array. Objects at the paths in `whole` are not flattened."""
    records, pos = [], body.index("{") + 1
    while (member := _MEMBER_OR_END.match(body, pos))[1]:
        pos = member.end()
        if member[2]:
            continue
        if _decode_member_name(member[1]) != "value" or body[pos] != "[":
            pos = _find_value_end(body, pos)
            continue
        records, pos = [], pos + 1
        while (token := _TOKEN.search(body, pos))[0] != "]":
            leaves, pos = _record(body, token.start(), whole)
            records.append(leaves)
        pos = token.end()
    return records


def sanitize_page_bodies(pages: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 bytes in `body` so that Python workers can decode it."""
    return pages.withColumn("body", F.make_valid_utf8("body"))


def map_records(
    valid_pages: DataFrame,
    convert: Callable[[Leaves], Sequence],
    columns: Iterable[StructField],
    whole: Container[str] = (),
) -> DataFrame:
    """Explode valid pages into one row per record, applying `convert` to each record's leaves.

    Each row contains the page's columns except `body`, the 0-based `record_no` within the page,
    and the `columns` produced by `convert`.
    """
    record_schema = StructType([StructField("record_no", LongType()), *columns])
    schema = StructType([*valid_pages.drop("body").schema, *record_schema])
    row_type = pa.struct(to_arrow_schema(record_schema))
    names = schema.names

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page_indices, rows = [], []
            for page_idx, body in enumerate(batch["body"]):
                records = parse_page_records(body.as_py(), whole)
                page_indices += [page_idx] * len(records)
                rows += [
                    (record_no, *convert(leaves))
                    for record_no, leaves in enumerate(records)
                ]
                if rows and (
                    len(rows) * len(names) > _CELLS_PER_BATCH
                    or page_idx == len(batch) - 1
                ):
                    page_cols = batch.drop_columns("body").take(page_indices).columns
                    yield pa.record_batch(
                        [*page_cols, *pa.array(rows, row_type).flatten()], names
                    )
                    page_indices, rows = [], []

    return sanitize_page_bodies(valid_pages).mapInArrow(parse_batches, schema)
