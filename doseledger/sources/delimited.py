"""Delimited text readers for the economic export and manually maintained national income files."""

from __future__ import annotations

import re
from collections import ChainMap, Counter
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doseledger import files
from doseledger.functions.text import to_number
from doseledger.operators.reshape import union_all
from doseledger.schemas import MACRO_EXPORT, SchemaError, quoted, require_columns
from doseledger.scratch import materialize
from doseledger.sources.dialect import Dialect
from doseledger.sources.records import CORRUPT_RECORD_COLUMN, DelimitedFiles

# Maps the headers of the raw economic export to column names.
EXPORT_COLUMN_MAP = {
    "WEO Country Code": "country_no",
    "ISO": "iso",
    "WEO Subject Code": "subject_code",
    "Country": "country",
    "Subject Descriptor": "subject_descriptor",
    "Subject Notes": "subject_notes",
    "Units": "units",
    "Scale": "scale",
    "Country/Series-specific Notes": "series_notes",
    "Estimates Start After": "estimates_start_after",
}
EXPORT_FORMAT = {"sep": "\t", "encoding": "UTF-16LE"}

_BLANK_HEADER_PATTERN = r"_c\d+\Z"


class ValidatedRecords(NamedTuple):
    """Input records split into three disjoint DataFrames by validation result.

    `accepted` holds valid records cast to the declared types. `rejected` holds records without a
    valid mandatory field, with all fields as strings. `damaged` holds corrupt records, cast like
    `accepted` where possible, and also includes `CORRUPT_RECORD_COLUMN`.
    """

    accepted: DataFrame
    rejected: DataFrame
    damaged: DataFrame


def _make_unique_headers(headers: Sequence[str]) -> list[str]:
    """Make blank or duplicate headers unique by appending their column index."""
    counts = Counter([CORRUPT_RECORD_COLUMN, *(header.lower() for header in headers)])
    return [
        header if header and counts[header.lower()] == 1 else f"{header or '_c'}{index}"
        for index, header in enumerate(headers)
    ]


def read_records(
    spark: SparkSession,
    paths: str | Sequence[str],
    dialect: Dialect = Dialect(),
    required: Sequence[str] = (),
    rename: Callable[[str], str] = str,
    keep: Callable[[str], bool] = bool,
) -> DataFrame:
    """Read files or directories as string columns, matching columns by each file's header.

    Values are returned exactly as written. Fields that are empty or missing from a short record
    are null. Quoted fields may span lines. The result does not depend on file extensions,
    byte-order marks, or the size and number of files.

    A field that is invalid in the encoding is also null, unless the dialect's fallback can decode
    it. Other fields are unaffected, and no replacement characters are inserted.
    `CORRUPT_RECORD_COLUMN` holds the raw bytes of such records, and of records with a field beyond
    the last header, since their fields may be misaligned.

    `rename` maps headers to column names, and only columns that satisfy `keep` are built.
    Every file must contain the `required` columns.
    """
    patterns = [paths] if isinstance(paths, str) else paths
    file_sizes = dict(
        ChainMap(*(files.get_file_sizes(spark, pattern) for pattern in patterns))
    )
    reader = DelimitedFiles(spark, file_sizes, dialect)
    dfs = []
    for headers, ranges in reader.ranges.items():
        column_names = _make_unique_headers(list(map(rename, headers)))
        df = reader.read(ranges, column_names, list(filter(keep, column_names)))
        dfs.append(require_columns(df, dict.fromkeys(required, "string"), str(paths)))
    if not dfs:
        raise SchemaError(f"{paths}: no file has a header")
    return union_all(dfs)


def read_cells(
    spark: SparkSession,
    paths: str | Sequence[str],
    sep: str = ",",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read all records with `read_records` and drop the corrupt record column."""
    return read_records(spark, paths, Dialect(sep, encoding)).drop(
        CORRUPT_RECORD_COLUMN
    )


def read_export_records(
    spark: SparkSession,
    paths: str | Sequence[str],
    required: Sequence[str] = tuple(MACRO_EXPORT.required),
    keep: Callable[[str], bool] = bool,
) -> DataFrame:
    """Read the economic export with `read_records`. It is UTF-16LE TSV despite its `.xls` name."""
    return read_records(
        spark,
        paths,
        Dialect(**EXPORT_FORMAT),
        required,
        lambda name: (
            f"y{name}" if name.isdigit() else EXPORT_COLUMN_MAP.get(name, name)
        ),
        lambda name: name.lower() in required
        or keep(name)
        and not re.match(_BLANK_HEADER_PATTERN, name),
    )


def read_export(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read an edition of the economic export. Fields that cannot be decoded are null."""
    return read_export_records(spark, paths).drop(CORRUPT_RECORD_COLUMN)


def _cast_column(name: str, dtype: str) -> Column:
    raw_col = F.col(quoted(name))
    if dtype == "double":
        return to_number(raw_col)
    if dtype in ("int", "bigint"):
        # Spreadsheets write integers as "2020.0" when the column has missing values.
        return F.regexp_replace(raw_col, r"\.0* *\z", "").try_cast(dtype)
    return raw_col.try_cast(dtype)


def read_typed_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    mandatory: str | None = None,
    dialect: Dialect = Dialect(),
) -> ValidatedRecords:
    """Read the CSV once, cast `columns` by header name and separate out invalid records.

    A record is invalid if it is corrupt or has no valid value in the `mandatory` column.
    """
    raw_df = materialize(read_records(spark, path, dialect, list(columns)))
    parsed_df = raw_df.filter(F.isnull(CORRUPT_RECORD_COLUMN)).drop(
        CORRUPT_RECORD_COLUMN
    )
    is_valid = (
        _cast_column(mandatory, columns[mandatory]).isNotNull()
        if mandatory
        else F.lit(True)
    )
    casts = [_cast_column(name, dtype).alias(name) for name, dtype in columns.items()]
    corrupt_df = raw_df.filter(F.isnotnull(CORRUPT_RECORD_COLUMN)).select(
        *casts, CORRUPT_RECORD_COLUMN
    )
    return ValidatedRecords(
        parsed_df.filter(is_valid).select(*casts),
        parsed_df.filter(~is_valid),
        corrupt_df,
    )
