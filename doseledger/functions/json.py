"""Parse only the declared fields of JSON records."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql import functions as F

from doseledger.functions.numbers import as_column
from doseledger.schemas import to_ddl

_NUMERIC_TYPES = ("int", "bigint", "double")


def _split_nested_fields(
    fields: Mapping[str, str],
) -> tuple[dict[str, str], dict[str, dict[str, str]]]:
    """Split dotted paths into top-level fields and nested fields grouped by parent."""
    top_level, nested = {}, defaultdict(dict)
    for path, data_type in fields.items():
        name, _, subpath = path.partition(".")
        if subpath:
            nested[name][subpath] = data_type
        else:
            top_level[name] = data_type
    return top_level, nested


def record_type(fields: Mapping[str, str]) -> str:
    """Build the struct DDL that `json_field` expects from a mapping of dotted paths to types."""
    top_level, nested = _split_nested_fields(fields)
    schema = {
        name: "variant" if data_type in _NUMERIC_TYPES else data_type
        for name, data_type in top_level.items()
    }
    schema |= {name: record_type(subfields) for name, subfields in nested.items()}
    return f"struct<{to_ddl(schema)}>"


def json_field(record: Column | str, path: str, data_type: str) -> Column:
    """Extract a field from a parsed record by dotted path, or null if missing or mistyped.

    Numeric types accept only JSON numbers; a plain cast would also accept "5", true and NaN.
    """
    field = reduce(getitem, path.split("."), as_column(record))
    if data_type not in _NUMERIC_TYPES:
        return field
    return F.nullif(F.to_json(field), F.lit("NaN")).try_cast(data_type)
