"""Standalone queries for the reports' row-level steps: reading, selecting, parsing and rounding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doseledger.functions import numbers, text
from doseledger.operators.groups import exclude_value
from doseledger.operators.joins import recode
from doseledger.operators.reshape import cast_strictly, drop_matching_columns
from doseledger.plans import macro
from doseledger.plans.health_budget import filter_budget_spending
from doseledger.plans.per_infant import union_gni, filter_surviving_infants
from doseledger.sources.tables import Tables
from doseledger.vocabulary import (
    COUNTRY_LABELS,
    COUNTRY_YEAR,
    INFANT_FIRST_YEAR,
    MACRO_FIRST_YEAR,
)

COVERAGE_BAND_EDGES = (50, 80, 90)


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return macro.cells(Tables(spark, data_dir).macro_export).drop("last_observed")


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the finance table, validating its schema and converting NaN to null."""
    return Tables(spark, data_dir).finance


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the country, year, coverage percentage and target population."""
    return Tables(spark, data_dir).coverage.select(
        *COUNTRY_YEAR, "percentage", "targetnumber"
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the populations table with the library's standard column names."""
    return Tables(spark, data_dir).populations


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop descriptive, unnamed and early-year columns from the macroeconomic export."""
    export = Tables(spark, data_dir).macro_export
    year_columns = macro.get_year_columns(export, first_year=0)
    early_year_columns = (
        name for name, year in year_columns.items() if year < MACRO_FIRST_YEAR
    )
    description_patterns = [
        "country.*",
        "subject_descriptor",
        ".*_notes",
        "units",
        "scale",
    ]
    return drop_matching_columns(
        export, *description_patterns, "unnamed.*", *early_year_columns
    )


def add_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the two GNI tables, tagging each row with its series."""
    tables = Tables(spark, data_dir)
    return union_gni(tables.gni_current, tables.gni_constant)


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter population rows to surviving infant counts."""
    return filter_surviving_infants(Tables(spark, data_dir).populations)


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter population rows to `INFANT_FIRST_YEAR` and later."""
    return Tables(spark, data_dir).populations.filter(
        F.col("year") >= INFANT_FIRST_YEAR
    )


def filter_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter spending rows to the four types used in reports."""
    return filter_budget_spending(Tables(spark, data_dir).spending).select(
        *COUNTRY_YEAR, "type", "amount"
    )


def filter_not_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop spending rows with a zero amount, keeping null amounts."""
    nonzero = exclude_value(Tables(spark, data_dir).spending, ["amount"], 0)
    return nonzero.select(*COUNTRY_YEAR, "type", "amount")


def replace_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the sentinels for missing and zero values in the export's cells."""
    return _cells(spark, data_dir).withColumn("resolved", text.resolve_markers("cell"))


def strip_thousands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip thousands separators from the export's cells."""
    return _cells(spark, data_dir).withColumn(
        "ungrouped", text.strip_thousands_separators("cell")
    )


def parse_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's raw cells with their parsed numeric values."""
    return _cells(spark, data_dir).withColumn("value", text.cell_value("cell"))


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the next edition and cast its year headers to integers, failing on invalid ones."""
    series = macro.filter_valid_series(Tables(spark, data_dir).macro_update)
    year_columns = [name for name in series.columns if name.startswith("y")]
    cells = series.unpivot(macro.SERIES_KEY, year_columns, "year", "cell")
    return cast_strictly(
        cells.withColumn("year", F.expr("substring(year, 2)")), {"year": "int"}
    )


def flag_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which cells in the export's next edition are estimates."""
    return macro.parse_observations(Tables(spark, data_dir).macro_update).drop("value")


def recode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the spending table's labels to their published values."""
    tables = Tables(spark, data_dir)
    return recode(
        tables.spending.select(*COUNTRY_LABELS, "year"), tables.labels, COUNTRY_LABELS
    )


def derive_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of children reached and missed for each coverage row."""
    return select_columns(spark, data_dir).selectExpr(
        *COUNTRY_YEAR,
        "percentage / 100 * targetnumber AS reached",
        "targetnumber - reached AS missed",
    )


def divide_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the odds of vaccination, which are infinite at full coverage."""
    odds = numbers.divide("reached", "missed")
    return derive_arithmetic(spark, data_dir).withColumn("odds", odds)


def replace_infinite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace infinite vaccination odds with null in one column and zero in another."""
    return divide_columns(spark, data_dir).select(
        *COUNTRY_YEAR,
        numbers.finite("odds").alias("odds_or_null"),
        numbers.finite("odds", otherwise=0.0).alias("odds_or_zero"),
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the finance table's `value` column with zero."""
    return Tables(spark, data_dir).finance.fillna(0, ["value"])


def round_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round breadth of protection to its intermediate precision of three decimals."""
    return Tables(spark, data_dir).bop.withColumn("bop", numbers.round_scaled("bop", 3))


def round_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intermediate breadth of protection with its published two-decimal value."""
    return round_columns(spark, data_dir).withColumn(
        "published", numbers.round_published("bop")
    )


def bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin coverage into bands 1 to 4 with edges at 50, 80 and 90 percent, or 0 if missing."""
    band = numbers.assign_band("percentage", COVERAGE_BAND_EDGES, [1, 2, 3, 4])
    return select_columns(spark, data_dir).withColumn("band", band)
