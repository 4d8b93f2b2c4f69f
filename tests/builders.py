"""Builders for small synthetic test rows and tables."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doseledger import schemas
from doseledger.sources.tables import Tables

NAN, INF = float("nan"), float("inf")

_INPUTS = (
    *schemas.LANDING_SCHEMAS.values(),
    schemas.GNI_CURRENT,
    schemas.GNI_CONSTANT,
    schemas.MACRO_PANEL,
    schemas.INDICATOR_PANEL,
    schemas.API_PAGES,
    schemas.SPENDING_REVISIONS,
)


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing fields with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Build a DataFrame from tuples or dicts, filling missing fields with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def inputs(spark: SparkSession, **rows: Sequence[tuple | dict]) -> Tables:
    """Build the input tables from the given rows. Tuples follow the schema's column order."""
    dataframes = {
        schema.name: table(
            spark, schemas.to_ddl(schema.columns), rows.pop(schema.name, [])
        )
        for schema in _INPUTS
    }
    assert not rows, f"unknown tables: {list(rows)}"
    return Tables(spark, **dataframes)


def write_inputs(data_dir: Path, **rows: Sequence[tuple | dict]) -> str:
    """Write the input tables as Parquet, inferring macro export year columns from the rows."""
    columns_by_table = {schema.name: schema.columns for schema in _INPUTS}
    for name in ("macro_export", "macro_update"):
        export_columns = sorted(
            {key for row in rows.get(name, [{"y2024": None}]) for key in row}
        )
        columns_by_table[name] = {
            **schemas.MACRO_EXPORT.required,
            **dict.fromkeys(export_columns, "string"),
        }
    for name, columns in columns_by_table.items():
        arrow_table = make_arrow_table(schemas.to_ddl(columns), rows.pop(name, []))
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    assert not rows, f"unknown tables: {list(rows)}"
    return str(data_dir)


def timestamp_at(minutes: float) -> datetime:
    """Return the timestamp `minutes` after midnight UTC on a fixed date."""
    return datetime(2026, 11, 2, tzinfo=UTC) + timedelta(minutes=minutes)


def spending_row(
    code: str | None,
    spending_type: str | None,
    amount: float | None,
    year=2020,
    **other,
) -> dict:
    """Build a spending row with a name derived from `code` and default region and income group."""
    return {
        "country": code,
        "nameworken": f"Land {code}",
        "whoregionc": "AFRO",
        "gavi_income_status": "High income",
        "year": year,
        "type": spending_type,
        "value_transformed": amount,
        "updated_at": timestamp_at(0),
    } | other


def revision_row(
    revision_id: int, minutes: float, amount: float | None, code="A", **other
) -> dict:
    """Build a revision row, defaulting to spending type TEV and year 2020."""
    metadata = {
        "revision_id": revision_id,
        "revised_at": timestamp_at(minutes),
        "withdrawn": False,
    }
    return spending_row(code, "TEV", amount) | metadata | other


def infant_population_row(code: str, count: float | None, year=2020) -> tuple:
    """Build a populations row for the surviving-infant cohort."""
    return code, year, "UNPD2022", "BOTH", "SURVIVING_INFANT", count


def first_dose_row(
    code: str | None, percentage: float, target: float, year=2022, minutes=0
) -> tuple:
    """Build a coverage row with a national first-dose estimate."""
    return (
        code,
        year,
        "DTPCV1",
        "WUENIC",
        percentage,
        target,
        None,
        timestamp_at(minutes),
    )


def page_row(
    page_id: int, offset: int, records: list[dict] | str | None, **other
) -> dict:
    """Build an API page log row from records or a raw body, defaulting to table `bop` for 2020."""
    return {
        "page_id": page_id,
        "feed_id": 1,
        "run_no": 1,
        "source_table": "bop",
        "year": 2020,
        "skip_rows": offset,
        "top_rows": 10_000,
        "status": 200,
        "fetched_at": timestamp_at(page_id),
        "body": (
            json.dumps({"value": records}) if isinstance(records, list) else records
        ),
    } | other


def complete_fetch_rows(first_page_id: int, records: list[dict], **other) -> list[dict]:
    """Build a complete fetch: one page of records followed by an empty final page."""
    return [
        page_row(first_page_id, 0, records, **other),
        page_row(first_page_id + 1, len(records), [], **other),
    ]


def export(
    spark: SparkSession, years: Sequence[int], rows: Iterable[tuple]
) -> DataFrame:
    """Build a macro export from rows of country, subject and one value per year."""
    columns = [
        "iso",
        "subject_code",
        *(f"y{year}" for year in years),
        "estimates_start_after",
    ]
    return table(spark, schemas.to_ddl(dict.fromkeys(columns, "string")), rows)


def series(code: str, subject: str, **values: str | None) -> dict:
    """Build a macro export row."""
    return {"iso": code, "subject_code": subject, **values}


def list_parquet_files(directory: Path) -> set[Path]:
    """List Parquet files recursively. Spark generates new file names on every write."""
    return set(directory.rglob("*.parquet"))
