"""Queries that compare spending across countries and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doseledger.jobs.panels import store_all_indicators, store_mart
from doseledger.plans import benchmarks, countries, mart, per_infant, spending
from doseledger.scratch import make_scratch_path
from doseledger.sources.tables import Tables


def _load_mart(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return mart.country_year_mart(Tables(spark, data_dir), columns)


def country_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per country with its latest name, region and income group."""
    tables = Tables(spark, data_dir)
    return countries.build_country_dimension(tables.spending, tables.labels)


def income_group_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's income group membership periods."""
    tables = Tables(spark, data_dir)
    return countries.build_income_group_periods(tables.spending, tables.labels)


def country_year_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the country-year mart of spending, infant counts, income and coverage."""
    return store_mart(Tables(spark, data_dir), make_scratch_path(spark, "mart"))


def spending_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly growth, three-year rolling mean and index of each spending series."""
    return spending.spending_growth(Tables(spark, data_dir).spending)


def per_infant_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spending per infant using the latest infant count as of each year."""
    tables = Tables(spark, data_dir)
    return per_infant.compute_per_infant_as_of(tables.spending, tables.populations)


def country_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's spending per infant with the rest of its region and income group."""
    return benchmarks.compare_country_to_peers(
        _load_mart(spark, data_dir, "region", "gavi", "per_infant")
    )


def weighted_comparators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median and pooled spending per infant by group, counting each country once."""
    columns = ("region", "gavi", "tev", "infants", "per_infant")
    return benchmarks.weighted_comparators(_load_mart(spark, data_dir, *columns))


def spending_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the infant-weighted Gini coefficient of vaccine spending, by region and worldwide."""
    return benchmarks.compute_spending_gini(
        _load_mart(spark, data_dir, "region", "infants", "per_infant")
    )


def share_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count countries' year-over-year transitions between government share bands."""
    return benchmarks.share_band_transitions(
        _load_mart(spark, data_dir, "gavi", "gov_share")
    )


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly correlations between spending, government share, income and coverage."""
    measures = _load_mart(spark, data_dir, *benchmarks.CORRELATED_MEASURES)
    return benchmarks.compute_indicator_correlations(measures)


def spending_income_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the income elasticity of spending per infant for each region."""
    return benchmarks.fit_income_elasticity(
        _load_mart(spark, data_dir, "region", "gni", "per_infant")
    )


def pivot_all_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all indicators per country and year, without a predefined code list."""
    indicators = store_all_indicators(
        Tables(spark, data_dir), make_scratch_path(spark, "indicators")
    )
    return indicators.selectExpr(
        "country_code",
        "year",
        "map_keys(by_code) AS codes",
        "map_values(by_code) AS code_values",
        "size(by_code) AS n_codes",
    )
