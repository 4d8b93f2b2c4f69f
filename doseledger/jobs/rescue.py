"""Ingest records with strict types, keeping nonconforming values in a rescued data column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doseledger.jobs.ingest import fetches_of, report_errors
from doseledger.operators.reshape import union_all
from doseledger.schemas import LANDING_SCHEMAS, to_ddl
from doseledger.scratch import materialize
from doseledger.session import run_concurrently
from doseledger.sources.landed import LandedTable
from doseledger.sources.leaves import (
    Leaves,
    compact_json,
    json_type,
    map_records,
    decode_json_string,
)

_RECORD_KEY_SCHEMA = {"request_year": "int", "feed_id": "bigint", "record_no": "bigint"}
_RESCUED_TYPE = (
    "array<struct<path: string, reason: string, text_value: string, number_value: double,"
    " json_value: string>>"
)


def _get_declared_types(table: str) -> dict[str, str]:
    return {
        column.upper(): dtype
        for column, dtype in LANDING_SCHEMAS[table].required.items()
    }


def _columns(table: str) -> dict[str, str]:
    return _RECORD_KEY_SCHEMA | _get_declared_types(table) | {"rescued": _RESCUED_TYPE}


def _parse_typed_value(raw_json: str, dtype: str) -> str | float | int | None:
    """Parse a JSON value as a string, double or 32-bit integer; return None on a type mismatch."""
    if dtype == "string":
        return decode_json_string(raw_json) if json_type(raw_json) == "string" else None
    if json_type(raw_json) not in ("integer", "float"):
        return None
    number = float(raw_json)
    if dtype == "double":
        return number
    return int(number) if -(2**31) <= number < 2**31 and number.is_integer() else None


def _split_declared_and_rescued(
    leaves: Leaves, declared_types: Mapping[str, str]
) -> list:
    """Return a record's typed declared fields, followed by the list of its rescued values."""
    typed_values = {
        name: _parse_typed_value(leaves.get(name, "null"), dtype)
        for name, dtype in declared_types.items()
    }
    rescued = [
        {
            "path": path,
            "reason": "mistyped" if path in declared_types else "undeclared",
            "text_value": _parse_typed_value(raw_json, "string"),
            "number_value": _parse_typed_value(raw_json, "double"),
            "json_value": compact_json(raw_json),
        }
        for path, raw_json in leaves.items()
        if typed_values.get(path) is None and json_type(raw_json) != "null"
    ]
    return [*typed_values.values(), rescued]


def _parse_strict_records(pages: DataFrame, table: str) -> DataFrame:
    declared_types = _get_declared_types(table)
    records = map_records(
        pages.selectExpr("year AS request_year", "feed_id", "skip_rows", "body"),
        lambda leaves: _split_declared_and_rescued(leaves, declared_types),
        StructType.fromDDL(to_ddl(declared_types | {"rescued": _RESCUED_TYPE})),
        whole=declared_types,
    )
    return records.withColumn("record_no", F.expr("skip_rows + record_no")).drop(
        "skip_rows"
    )


def _fail_on_type_mismatch(records: DataFrame, table: str) -> DataFrame:
    mismatch = F.get(
        F.filter("rescued", lambda value: value["reason"] == "mistyped"), 0
    )
    error_message = F.format_string(
        f"{table}: %s is %s in year %d, feed %d, record %d",
        mismatch.path,
        mismatch.json_value,
        *_RECORD_KEY_SCHEMA,
    )
    rescued_or_error = F.when(mismatch.isNull(), F.col("rescued")).otherwise(
        F.raise_error(error_message)
    )
    return records.withColumn("rescued", rescued_or_error)


def ingest_strict(
    pages: DataFrame,
    tables: Sequence[str],
    years: Sequence[int],
    folder: str,
    run_no: int = 1,
    fail_on_mistyped: bool = False,
) -> int:
    """Ingest one run of a page log without data loss; return the number of incomplete fetches.

    String columns accept only JSON strings, doubles only numbers, and the year only whole 32-bit
    numbers. Any other value of a declared field goes to the record's `rescued` array as 'mistyped',
    or fails the job if `fail_on_mistyped` is set. All other fields are rescued by dotted path as
    'undeclared'. Null and bare NaN are dropped, and a duplicate path keeps its last value. In
    `json_value`, numbers keep their original formatting and lone surrogates stay escaped.
    """
    spark = pages.sparkSession
    fetches = fetches_of(pages, tables, years, run_no)
    landing_pages = materialize(fetches.landing_pages(), "source_table")

    def ingest_table(table: str) -> None:
        records = _parse_strict_records(
            landing_pages.filter(F.col("source_table") == table), table
        )
        if fail_on_mistyped:
            records = _fail_on_type_mismatch(records, table)
        LandedTable(spark, folder, table, _columns(table)).replace_years(records)

    run_concurrently(spark, ingest_table, tables)
    return report_errors(fetches.errors(), f"{folder}/incomplete_fetches/run-{run_no}")


def read_rescued_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row for each value rescued by `ingest_strict`."""
    return union_all(
        LandedTable(spark, folder, table, _columns(table))
        .read()
        .select(
            F.lit(table).alias("source_table"), *_RECORD_KEY_SCHEMA, F.inline("rescued")
        )
        for table in LANDING_SCHEMAS
    ).withColumnRenamed("request_year", "year")
