"""Queries on vaccine coverage and zero-dose children."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doseledger.jobs.panels import compact_coverage
from doseledger.plans import coverage, fiscal, zero_dose
from doseledger.plans.countries import build_country_dimension
from doseledger.plans.macro import build_fiscal_panel
from doseledger.plans.mart import country_year_mart
from doseledger.scratch import make_scratch_path
from doseledger.sources.tables import Tables


def zero_dose_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top 20 countries by zero-dose count, with their share of the total."""
    return zero_dose.rank_top_countries(Tables(spark, data_dir).coverage)


def zero_dose_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly zero-dose totals by region, by income group, by both and worldwide."""
    tables = Tables(spark, data_dir)
    return zero_dose.build_rollup(
        tables.coverage, build_country_dimension(tables.spending, tables.labels)
    )


def zero_dose_by_fiscal_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate zero-dose counts by fiscal band (projected change in government spending)."""
    tables = Tables(spark, data_dir)
    indicators = fiscal.indicator_panel(
        build_fiscal_panel(tables.macro_export), tables.coverage
    )
    return fiscal.zero_dose_by_fiscal_band(indicators)


def zero_dose_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fewest districts containing half of each country's zero-dose children."""
    return zero_dose.compute_district_concentration(Tables(spark, data_dir).coverage)


def zero_dose_funding_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of vaccinating zero-dose children at each country's cost per child."""
    tables = Tables(spark, data_dir)
    return zero_dose.estimate_funding_gap(
        country_year_mart(tables, ["teri", "infants"]), tables.coverage
    )


def coverage_source_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country-reported coverage more than ten percentage points from the estimate."""
    return coverage.find_source_discrepancies(Tables(spark, data_dir).coverage)


def district_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage inequality across each country's districts, with the national estimate."""
    return coverage.district_equity(Tables(spark, data_dir).coverage)


def dropout_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dropout rates between the first and third dose."""
    return coverage.compute_dropout_rates(Tables(spark, data_dir).coverage)


def coverage_comparators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean coverage per vaccine and category by country, region and income group."""
    tables = Tables(spark, data_dir)
    dimension = build_country_dimension(tables.spending, tables.labels)
    return coverage.coverage_comparators(tables.coverage, dimension)


def coverage_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest coverage row per key, stored sorted and partitioned by year."""
    return compact_coverage(
        Tables(spark, data_dir).coverage, make_scratch_path(spark, "coverage")
    )


def approx_coverage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the 10th, 50th and 90th coverage percentiles per vaccine, category and year."""
    return coverage.estimate_coverage_quantiles(Tables(spark, data_dir).coverage)


def approx_distinct_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the number of distinct countries and districts reporting each vaccine."""
    return coverage.estimate_distinct_reporters(Tables(spark, data_dir).coverage)
