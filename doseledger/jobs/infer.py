"""Ingest remote tables with schema inference, so every source field becomes a column.

All year partitions of a table share one schema and are stored as plain Parquet in
`<folder>/<table>/request_year=<year>`. Column metadata records each field's exact path and observed
value types. This supports schema evolution: a later run can add a year with new fields or wider
types, and the retained partitions are widened to match.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doseledger.jobs.ingest import fetches_within, report_errors
from doseledger.operators.reshape import union_all
from doseledger.schemas import SchemaError, quoted
from doseledger.scratch import materialize
from doseledger.session import run_concurrently
from doseledger.sources.inference import (
    MAX_COLUMNS,
    Field,
    infer_field_types,
    build_fields,
    parse_typed_records,
)
from doseledger.sources.landed import LandedTable
from doseledger.sources.parquet import empty_table

_RECORD_KEY_SCHEMA = {"request_year": "int", "feed_id": "bigint", "record_no": "bigint"}
_VALUE_SCHEMA = {
    "number_value": "double",
    "list_value": "array<string>",
    "text_value": "string",
}
_VALUE_COLUMN_BY_TYPE = {
    "integer": "number_value",
    "double": "number_value",
    "list": "list_value",
}


def get_stored_fields(df: DataFrame) -> list[Field]:
    """Read the fields from the column metadata of a table written by `ingest_inferred`."""
    data_columns = [
        column for column in df.schema if column.name not in _RECORD_KEY_SCHEMA
    ]
    if not all("path" in column.metadata for column in data_columns):
        raise SchemaError(
            "this table was landed under a declared schema; use another folder"
        )
    return [
        Field(column.metadata["path"], column.name, column.metadata["kinds"])
        for column in data_columns
    ]


def _select_with_metadata(
    fields: Sequence[Field], df: DataFrame, columns: Sequence[Column]
) -> DataFrame:
    annotated_columns = (
        column.alias(field.name, metadata={"path": field.path, "kinds": field.kinds})
        for field, column in zip(fields, columns)
    )
    return df.select(*_RECORD_KEY_SCHEMA, *annotated_columns)


def _widen_schema(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    stored_fields = {field.path: field for field in get_stored_fields(df)}
    return _select_with_metadata(
        fields,
        df,
        [field.widened_from(stored_fields.get(field.path)) for field in fields],
    )


def _land(
    pages_df: DataFrame,
    type_masks: dict[str, int],
    years: list[int],
    table: LandedTable,
    max_columns: int,
) -> None:
    """Overwrite the `years` partitions from `pages_df` and widen others with an outdated schema."""
    table.recover()
    retained_dfs = [
        table.read_year(year) for year in table.years() if year not in years
    ]
    merged_masks = defaultdict(int, type_masks)
    for field in (field for df in retained_dfs for field in get_stored_fields(df)):
        merged_masks[field.path] |= field.kinds
    fields = build_fields(
        merged_masks, [*_RECORD_KEY_SCHEMA, "_skip_rows"], max_columns
    )

    pages_df = pages_df.selectExpr(
        "year AS request_year", "feed_id", "skip_rows AS _skip_rows", "body"
    )
    records_df = parse_typed_records(pages_df, fields).withColumn(
        "record_no", F.expr("_skip_rows + record_no")
    )
    incoming_df = _select_with_metadata(
        fields, records_df, [F.col(quoted(field.name)) for field in fields]
    )
    if widened_dfs := [
        _widen_schema(df, fields)
        for df in retained_dfs
        if get_stored_fields(df) != fields
    ]:
        table.merge_years(union_all([incoming_df, *widened_dfs]))
    else:
        table.replace_years(incoming_df)


def ingest_inferred(
    pages_df: DataFrame,
    tables: Sequence[str],
    years: Sequence[int],
    folder: str,
    run_no: int = 1,
    max_columns: int = MAX_COLUMNS,
) -> int:
    """Ingest arbitrary tables from one page log run and return the number of incomplete fetches.

    Each dotted path becomes a column, with its type inferred across all feeds and years by
    `sources.inference`. Year partitions that receive records are overwritten. A table with more
    than `max_columns` paths is rejected and left unchanged.
    """
    spark = pages_df.sparkSession
    fetches = fetches_within(pages_df, tables, years, run_no)
    landing_df = fetches.landing_pages().select(
        "source_table", "year", "feed_id", "skip_rows", "body"
    )
    landing_df = materialize(landing_df, "source_table")
    field_types_df = materialize(infer_field_types(landing_df, ["source_table"]))
    by_table = fetches.delivered().groupBy("source_table")
    years_by_table = dict(by_table.agg(F.collect_set("year")).collect())

    def ingest_table(table: str) -> None:
        table_filter = F.col("source_table") == table
        type_masks = dict(
            field_types_df.filter(table_filter)
            .select("path", "kinds")
            .limit(max_columns + 1)
            .collect()
        )
        landed_table = LandedTable(spark, folder, table)
        _land(
            landing_df.filter(table_filter),
            type_masks,
            years_by_table[table],
            landed_table,
            max_columns,
        )

    run_concurrently(spark, ingest_table, years_by_table)
    return report_errors(fetches.errors(), f"{folder}/incomplete_fetches/run-{run_no}")


def read_inferred(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read all years and fields of a table, or return an empty DataFrame if none were ingested."""
    landed_table = LandedTable(spark, folder, table)
    return (
        landed_table.read()
        if landed_table.years()
        else empty_table(spark, _RECORD_KEY_SCHEMA)
    )


def _cell_struct(field: Field) -> Column:
    value_column = _VALUE_COLUMN_BY_TYPE.get(field.column_type, "text_value")
    values = (
        F.expr(
            f"CAST({quoted(field.name) if name == value_column else 'NULL'} AS {data_type}) AS {name}"
        )
        for name, data_type in _VALUE_SCHEMA.items()
    )
    labels = (
        F.lit(field.path).alias("path"),
        F.lit(field.column_type).alias("column_type"),
    )
    return F.struct(*labels, *values)


def read_inferred_cells(
    spark: SparkSession, folder: str, tables: Sequence[str]
) -> DataFrame:
    """Union tables with different schemas by unpivoting them to one row per non-null cell."""
    id_schema = {
        "source_table": "string",
        **_RECORD_KEY_SCHEMA,
        "path": "string",
        "column_type": "string",
    }
    unpivoted_dfs = [empty_table(spark, id_schema | _VALUE_SCHEMA)]
    table_dfs = run_concurrently(
        spark, lambda table: read_inferred(spark, folder, table), tables
    )
    for table, df in zip(tables, table_dfs):
        if cells := list(map(_cell_struct, get_stored_fields(df))):
            unpivoted_dfs.append(
                df.select(F.lit(table), *_RECORD_KEY_SCHEMA, F.inline(F.array(*cells)))
            )
    combined_df = union_all(df.toDF(*unpivoted_dfs[0].columns) for df in unpivoted_dfs)
    return combined_df.dropna("all", subset=list(_VALUE_SCHEMA)).withColumnRenamed(
        "request_year", "year"
    )
