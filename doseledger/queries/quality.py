"""Data quality checks for input errors that would otherwise silently distort the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doseledger.jobs.validate import validate_tables
from doseledger.plans import countries, quality, spending
from doseledger.scratch import make_scratch_path
from doseledger.sources.tables import Tables


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, empty and quarantined rows per landed table and year, with reasons."""
    return validate_tables(
        Tables(spark, data_dir), make_scratch_path(spark, "validated")
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the input tables, which cause join fan-out."""
    return quality.find_duplicate_keys(Tables(spark, data_dir))


def reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the input tables and years missing for each country."""
    return quality.compute_reporting_completeness(Tables(spark, data_dir))


def spending_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country-years where a spending component exceeds its total."""
    return spending.find_components_exceeding_totals(Tables(spark, data_dir).spending)


def spending_unit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spending amounts far enough from their series median to suggest a unit error."""
    return spending.detect_unit_errors(Tables(spark, data_dir).spending)


def match_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest matches for breadth-of-protection country names absent from the spending table."""
    tables = Tables(spark, data_dir)
    return countries.suggest_name_matches(tables.bop, tables.spending)


def country_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster country codes linked by shared names, which reports grouped by name conflate."""
    return countries.cluster_country_codes(Tables(spark, data_dir).spending)
