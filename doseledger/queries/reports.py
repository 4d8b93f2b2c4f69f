"""Queries for the five published reports and their underlying datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doseledger.jobs.panels import store_indicator_panel
from doseledger.jobs.publish import publish_documents, publish_reports
from doseledger.jobs.share_report import ShareReport
from doseledger.plans import (
    fiscal,
    health_budget,
    per_infant,
    protection,
    reports,
    sustainability,
)
from doseledger.plans.macro import build_fiscal_panel
from doseledger.plans.report_review import (
    blank_cells,
    missing_code_impact,
    settings_impact,
)
from doseledger.scratch import make_scratch_path
from doseledger.sources.documents import read_numbered_documents
from doseledger.sources.tables import Tables

PROPOSED_SETTINGS = reports.Settings("CENSUS", 102, 10, (0.25, 0.5, 0.75, 1))


def _publish_report(tables: Tables, report: reports.Report) -> DataFrame:
    return publish_documents(
        tables, make_scratch_path(tables.spark, "documents"), [report]
    )


def _with_indicators(tables: Tables) -> Tables:
    tables = tables.replacing(macro_panel=build_fiscal_panel(tables.macro_export))
    panel_df = store_indicator_panel(
        tables, make_scratch_path(tables.spark, "indicator_panel")
    )
    return tables.replacing(indicator_panel=panel_df)


def report_fin_sus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the government-funded percentage of vaccine spending at all three levels."""
    return _publish_report(Tables(spark, data_dir), reports.GOVERNMENT_SHARE)


def report_vaccine_spent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vaccine spending per surviving infant at all three levels."""
    return _publish_report(Tables(spark, data_dir), reports.VACCINE_SPENDING)


def report_bop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report breadth of protection at all three levels."""
    return _publish_report(Tables(spark, data_dir), reports.PROTECTION)


def report_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-interest government spending per capita in constant USD at all three levels."""
    return _publish_report(
        _with_indicators(Tables(spark, data_dir)), reports.CONSTANT_DOLLARS
    )


def report_gghed_gge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report health spending as a share of government spending at all three levels."""
    return _publish_report(Tables(spark, data_dir), reports.HEALTH_SHARE)


def report_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cells of all five reports, partitioned by metric and level."""
    tables = _with_indicators(Tables(spark, data_dir))
    return publish_reports(tables, make_scratch_path(spark, "reports"))


def publish_chart_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fifteen chart documents and return each label's position, years and values."""
    output_dir = make_scratch_path(spark, "documents")
    publish_documents(_with_indicators(Tables(spark, data_dir)), output_dir)
    documents_df = read_numbered_documents(spark, output_dir)
    array_exprs = ["map_keys(by_year) AS years", "map_values(by_year) AS year_values"]
    return documents_df.selectExpr("metric", "level", "label", "label_no", *array_exprs)


def report_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each government-share report cell before and after applying spending revisions."""
    tables = Tables(spark, data_dir)
    report = ShareReport(make_scratch_path(spark, "share_report"), tables.labels)
    report.build(tables.spending)
    return report.refresh(tables.spending_revisions)


def report_country_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's weight in the published regional means, which are row-weighted."""
    return reports.compute_country_weights(_with_indicators(Tables(spark, data_dir)))


def report_settings_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report cells and band counts that census populations and wider bands would change."""
    return settings_impact(_with_indicators(Tables(spark, data_dir)), PROPOSED_SETTINGS)


def report_missing_key_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cell of three reports under standard and null-safe joins on country code."""
    return missing_code_impact(Tables(spark, data_dir))


def explain_blank_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason for each blank cell in the country charts, to trace the missing input."""
    return blank_cells(_with_indicators(Tables(spark, data_dir)))


def government_share_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of total and government vaccine spending with its percentage and band."""
    tables = Tables(spark, data_dir)
    return sustainability.compute_government_shares(tables.spending, tables.labels)


def vaccine_spent_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows averaged by the spending report, joined with national income."""
    tables = Tables(spark, data_dir)
    return per_infant.join_per_infant_with_income(
        tables.spending,
        tables.populations,
        tables.gni_current,
        tables.gni_constant,
        tables.labels,
    )


def risk_opportunity_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows averaged by the protection report, with weights and the spending index."""
    tables = Tables(spark, data_dir)
    measures = fiscal.with_fiscal_measures(build_fiscal_panel(tables.macro_export))
    return protection.join_protection_with_index(
        tables.spending, tables.bop, measures, tables.labels
    )


def fiscal_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each country's real government spending as shrinking, flat or growing."""
    tables = _with_indicators(Tables(spark, data_dir))
    return fiscal.fiscal_bands(tables.spending, tables.indicator_panel, tables.labels)


def health_budget_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot four spending types and seven finance indicators by country name and year.

    Missing values are filled with zero.
    """
    tables = Tables(spark, data_dir)
    return health_budget.build_budget_matrix(
        tables.spending, tables.populations, tables.finance, tables.labels
    )


def financing_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nine ratios of vaccine and routine spending to population, GDP and budgets."""
    tables = Tables(spark, data_dir)
    return health_budget.compute_financing_ratios(
        tables.spending, tables.populations, tables.finance, tables.labels
    )
