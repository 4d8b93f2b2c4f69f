"""Build and write the base tables used by reports and analyses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from doseledger import files, schemas
from doseledger.jobs.salvage import quarantine_records
from doseledger.plans import macro
from doseledger.plans.coverage import get_latest_coverage
from doseledger.plans.fiscal import indicator_panel
from doseledger.plans.indicators import build_indicator_map
from doseledger.plans.mart import country_year_mart
from doseledger.scratch import materialize
from doseledger.sources.delimited import read_export_records, read_typed_csv
from doseledger.sources.parquet import write_partitions, write_table
from doseledger.sources.records import CORRUPT_RECORD_COLUMN
from doseledger.sources.tables import Tables
from doseledger.vocabulary import (
    ANCHOR_YEAR,
    BASE_YEAR,
    COUNTRY_YEAR,
    MACRO_FIRST_YEAR,
    ZERO_DOSE_YEAR,
)

MAX_SUBJECT_COLUMNS = 500


def store_series_panel(
    series: DataFrame, path: str, max_columns: int = MAX_SUBJECT_COLUMNS
) -> DataFrame:
    """Overwrite and return the macro panel from a stored series table, sorted by country and year.

    Every subject that has values is written, in the layout of `macro.build_full_panel`.
    """
    return write_table(
        macro.build_full_panel(series, max_columns).orderBy(*COUNTRY_YEAR), path
    )


def store_macro_panel(
    export: DataFrame, path: str, first_year: int = MACRO_FIRST_YEAR
) -> DataFrame:
    """Overwrite the macro panel from the export DataFrame and return the written table."""
    # Materialize: the series are read twice (subjects and panel), and parsing text is slow.
    series = materialize(
        macro.build_series_table(schemas.MACRO_EXPORT.check(export), first_year)
    )
    return store_series_panel(series, path)


def import_macro_export(
    spark: SparkSession,
    export_path: str,
    panel_path: str,
    first_year: int = MACRO_FIRST_YEAR,
) -> DataFrame:
    """Overwrite the macro panel from the text export and return the written table.

    Undecodable cells become null. Corrupt records are copied to `<panel_path>_damaged`.
    """
    column_filter = partial(macro.is_year_column, first_year=first_year)
    records = read_export_records(spark, export_path, keep=column_filter)
    observation = Observation()
    observed_records = records.observe(
        observation, F.count(CORRUPT_RECORD_COLUMN).alias("n_damaged")
    )
    panel = store_macro_panel(observed_records, panel_path, first_year)
    quarantine_path = f"{panel_path.rstrip('/')}_damaged"
    if (
        panel.isEmpty()
        or observation.get["n_damaged"]
        or files.exists(spark, quarantine_path)
    ):
        quarantine_records(
            records.filter(F.isnotnull(CORRUPT_RECORD_COLUMN)), quarantine_path
        )
    return panel


def store_indicator_panel(
    tables: Tables,
    path: str,
    base_year: int = BASE_YEAR,
    anchor_year: int = ANCHOR_YEAR,
    zero_dose_year: int = ZERO_DOSE_YEAR,
) -> DataFrame:
    """Overwrite and return the indicator panel, built from the stored macro panel and coverage."""
    panel = indicator_panel(
        tables.macro_panel, tables.coverage, base_year, anchor_year, zero_dose_year
    )
    return write_table(panel, path)


def with_stored_panels(tables: Tables, folder: str) -> Tables:
    """Write the fiscal and indicator panels to `folder` and return `tables` with both added."""
    fiscal_panel = write_table(
        macro.build_fiscal_panel(tables.macro_export), f"{folder}/fiscal_panel.parquet"
    )
    tables = tables.replacing(macro_panel=fiscal_panel)
    indicators = store_indicator_panel(tables, f"{folder}/indicator_panel.parquet")
    return tables.replacing(indicator_panel=indicators)


def store_all_indicators(tables: Tables, path: str) -> DataFrame:
    """Overwrite the table of all indicators per country and year and return the written table."""
    return write_table(build_indicator_map(tables), path)


def store_mart(tables: Tables, path: str) -> DataFrame:
    """Overwrite the country-year mart, partitioned by year, and return the written table."""
    return write_table(country_year_mart(tables), path, "year")


def compact_coverage(coverage: DataFrame, path: str) -> DataFrame:
    """Write the latest row per key, sorted, overwriting only the year partitions in `coverage`."""
    return write_partitions(
        get_latest_coverage(coverage).sortWithinPartitions("year", "row_no"),
        path,
        "year",
    )


def load_gni_files(
    spark: SparkSession, current_path: str, constant_path: str, rejected_folder: str
) -> dict[str, DataFrame]:
    """Load both gross national income (GNI) tables, keyed by table name.

    Corrupt records and records without a year are written to `rejected_folder`.
    """
    gni_tables = {}
    sources = (
        (schemas.GNI_CURRENT, current_path),
        (schemas.GNI_CONSTANT, constant_path),
    )
    for schema, path in sources:
        records = read_typed_csv(spark, path, schema.required, "year")
        write_table(records.rejected, f"{rejected_folder}/{schema.name}")
        quarantine_records(records.damaged, f"{rejected_folder}/{schema.name}_damaged")
        gni_tables[schema.name] = records.accepted
    return gni_tables
