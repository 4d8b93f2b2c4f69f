"""Queries on the macroeconomic export, its editions and the derived fiscal indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doseledger.jobs.merges import ObservationStore
from doseledger.jobs.panels import with_stored_panels
from doseledger.models.breaks import detect_level_shifts
from doseledger.plans import editions, fiscal, macro
from doseledger.scratch import make_scratch_path
from doseledger.sources.tables import Tables
from doseledger.vocabulary import COUNTRY_YEAR


def macro_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export into one value per series and year, flagged as observed or estimated."""
    return macro.parse_observations(Tables(spark, data_dir).macro_export)


def macro_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit how the export's cells parse, so new malformed values are not mistaken for missing."""
    return macro.audit_cells(Tables(spark, data_dir).macro_export)


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute gaps in each series by forward fill, backward fill and linear interpolation."""
    return macro.impute_series(Tables(spark, data_dir).macro_export)


def detect_series_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the years in which a series has a persistent level shift."""
    return detect_level_shifts(
        macro.compute_series_values(Tables(spark, data_dir).macro_export)
    )


def indicator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the spending index, constant USD and zero-dose count per country-year."""
    tables = with_stored_panels(
        Tables(spark, data_dir), make_scratch_path(spark, "panels")
    )
    return tables.indicator_panel


def constant_usd_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each step from government spending net of interest to constant USD per capita."""
    return fiscal.with_fiscal_measures(
        macro.build_fiscal_panel(Tables(spark, data_dir).macro_export)
    ).select(
        *COUNTRY_YEAR,
        "primary_share",
        "real_per_capita",
        "nominal_per_capita",
        "coefficient",
        "rebased",
        "fx",
        "anchor_fx",
        "usd",
    )


def backfill_across_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which country supplies each deflator and exchange rate in an unpartitioned backfill."""
    return fiscal.backfill_anchors(
        macro.build_fiscal_panel(Tables(spark, data_dir).macro_export)
    )


def macro_edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values added, removed and revised in the next edition."""
    tables = Tables(spark, data_dir)
    return editions.diff_editions(tables.macro_export, tables.macro_update)


def macro_edition_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both editions, replacing reissued series, and return the stored observations."""
    tables = Tables(spark, data_dir)
    store = ObservationStore(spark, make_scratch_path(spark, "observations"))
    store.merge(tables.macro_export, edition=1)
    store.merge(tables.macro_update, edition=2)
    return store.read()


def edition_impact_on_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fiscal bands before and after the next edition for the countries it covers."""
    tables = Tables(spark, data_dir)
    return editions.compare_fiscal_bands(tables.macro_export, tables.macro_update)
