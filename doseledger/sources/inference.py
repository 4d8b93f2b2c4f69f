"""Infer a schema for JSON records and flatten them into one typed column per dotted path.

Each task collects the `TypeFlag`s observed at each path. The flags form a bitmask, so per-task
schemas can be merged in any order with a bitwise OR, covering every record without sampling. A
second pass then parses each value as the narrowest type that fits its entire column.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StringType, StructField, StructType

from doseledger.schemas import SchemaError, make_unique_column_names, quoted
from doseledger.sources.leaves import (
    Leaves,
    json_type,
    map_records,
    parse_page_records,
    decode_json_string,
    sanitize_page_bodies,
)

MAX_COLUMNS = 5_000


class TypeFlag:
    """Bit flags for observed value types. Null sets no flag."""

    INTEGER, OTHER_NUMBER, BOOLEAN, TEXT_LIST, NOT_AVAILABLE, OTHER = 1, 2, 4, 8, 16, 32
    NUMBER = INTEGER | OTHER_NUMBER
    ANY = 63


# Column types, narrowest first, mapped to their accepted type flags and Spark SQL type.
COLUMN_TYPES = {
    "integer": (TypeFlag.INTEGER, "bigint"),
    "double": (TypeFlag.NUMBER, "double"),
    "boolean": (TypeFlag.BOOLEAN, "boolean"),
    "list": (TypeFlag.TEXT_LIST, "array<string>"),
    "text": (TypeFlag.ANY, "string"),
}

# Sentinel that services send for a missing numeric value.
_NOT_AVAILABLE = "n/a"
_LIST_ELEMENT = re.compile(r'"(?:[^"\\]++|\\.)*+"|null|NaN')
_TEXT_LIST = re.compile(rf"\[(?:[\s,]++|{_LIST_ELEMENT.pattern})*+\]")


def _infer_type_flags(raw_json: str) -> int:
    match json_type(raw_json):
        case "string":
            return (
                TypeFlag.NOT_AVAILABLE
                if decode_json_string(raw_json) == _NOT_AVAILABLE
                else TypeFlag.OTHER
            )
        case "integer" if len(raw_json) <= 20 and -(2**63) <= int(raw_json) < 2**63:
            return TypeFlag.INTEGER
        case "integer" | "float":
            return TypeFlag.OTHER_NUMBER
        case "boolean":
            return TypeFlag.BOOLEAN
        case "array":
            return (
                TypeFlag.TEXT_LIST if _TEXT_LIST.fullmatch(raw_json) else TypeFlag.OTHER
            )
    return 0


@dataclass(frozen=True)
class Field:
    """An inferred field: its dotted `path`, column `name` and observed type flags (`kinds`)."""

    path: str
    name: str
    kinds: int

    @cached_property
    def holds_numbers(self) -> bool:
        """Whether any value is numeric, in which case 'n/a' is treated as null."""
        return bool(self.kinds & TypeFlag.NUMBER)

    @cached_property
    def column_type(self) -> str:
        """The narrowest type in `COLUMN_TYPES` that fits all observed values."""
        flags = (
            self.kinds & ~TypeFlag.NOT_AVAILABLE if self.holds_numbers else self.kinds
        )
        return next(
            name
            for name, (accepted, _) in COLUMN_TYPES.items()
            if not flags & ~accepted
        )

    @property
    def stored_type(self) -> str:
        """The column's Spark SQL type."""
        return COLUMN_TYPES[self.column_type][1]

    def read(self, raw_json: str | None) -> object:
        """Parse raw JSON as the column's type. Text columns keep non-string values verbatim."""
        if raw_json is None or (value_type := json_type(raw_json)) == "null":
            return None
        if value_type == "string":
            text = decode_json_string(raw_json)
            return None if self.holds_numbers and text == _NOT_AVAILABLE else text
        match self.column_type:
            case "integer" | "boolean":
                return json.loads(raw_json)
            case "double":
                return float(raw_json)
            case "list":
                items = _LIST_ELEMENT.findall(raw_json)
                return [
                    decode_json_string(item) if item.startswith('"') else None
                    for item in items
                ]
        return raw_json

    def widened_from(self, previous: Field | None) -> Column:
        """Cast the column stored under a previously inferred schema to this field's type."""
        column = (
            F.col(quoted(previous.name)) if previous and previous.kinds else F.lit(None)
        )
        if previous and (previous.column_type, self.column_type) == ("list", "text"):
            column = F.to_json(column)
        elif previous and previous.column_type == "text" and self.holds_numbers:
            column = F.nullif(column, F.lit(_NOT_AVAILABLE))
        return column.cast(self.stored_type)


def infer_field_types(
    valid_pages: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the merged type flags (`kinds`) for each `path`, grouped by `group_cols`."""
    pages = sanitize_page_bodies(valid_pages.select(*group_cols, "body"))
    flag_fields = [
        StructField("path", StringType()),
        StructField("kinds", IntegerType()),
    ]
    schema = StructType([*pages.drop("body").schema, *flag_fields])

    def infer_batch_types(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups: dict[tuple, dict[str, int]] = defaultdict(lambda: defaultdict(int))
            for *group, body in zip(*batch.to_pydict().values()):
                flags = groups[tuple(group)]
                for leaves in parse_page_records(body):
                    for path, raw_json in leaves.items():
                        flags[path] |= _infer_type_flags(raw_json)
            rows = [
                (*group, *entry)
                for group, flags in groups.items()
                for entry in flags.items()
            ]
            fields = [*batch.schema][:-1] + [
                ("path", pa.string()),
                ("kinds", pa.int32()),
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))

    flags_df = pages.mapInArrow(infer_batch_types, schema)
    return flags_df.groupBy(*group_cols, "path").agg(F.bit_or("kinds").alias("kinds"))


def build_fields(
    flags_by_path: Mapping[str, int],
    reserved: Iterable[str] = (),
    max_columns: int = MAX_COLUMNS,
) -> list[Field]:
    """Build a `Field` for each path and its type flags, sorted by path in code point order."""
    if len(flags_by_path) > max_columns:
        raise SchemaError(
            f"the records have over {max_columns} distinct fields, which is too many for columns;"
            " a strict ingest keeps any number of them as a list"
        )
    names = make_unique_column_names(flags_by_path, reserved)
    return [
        Field(path, names[path], flags_by_path[path]) for path in sorted(flags_by_path)
    ]


def parse_typed_records(valid_pages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one row per record, replacing `body` with a 0-based page `record_no` and `fields`."""

    def parse_values(leaves: Leaves) -> list:
        return [field.read(leaves.get(field.path)) for field in fields]

    spark_types = {ddl: DataType.fromDDL(ddl) for _, ddl in COLUMN_TYPES.values()}
    columns = (
        StructField(field.name, spark_types[field.stored_type]) for field in fields
    )
    return map_records(valid_pages, parse_values, columns)


def flatten_records(
    valid_pages: DataFrame, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Infer all fields, then parse them with `parse_typed_records`. Scans the pages twice.

    Nested objects are flattened; all other values are leaves. Integers mixed with other numbers
    widen to double, and other mixed types to string. For a duplicate path within a record, the
    last value is kept.
    """
    flags_by_path = dict(
        infer_field_types(valid_pages).limit(max_columns + 1).collect()
    )
    reserved = [*valid_pages.drop("body").columns, "record_no"]
    return parse_typed_records(
        valid_pages, build_fields(flags_by_path, reserved, max_columns)
    )
