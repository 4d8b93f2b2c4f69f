"""Standalone queries for each report measure and its inputs, for tracing reported values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doseledger.functions.numbers import round_scaled
from doseledger.operators.joins import expand_duplicates
from doseledger.plans import fiscal, sustainability
from doseledger.plans.macro import build_fiscal_panel
from doseledger.plans.per_infant import compute_per_infant_values
from doseledger.plans.zero_dose import build_zero_dose_rows
from doseledger.sources.tables import Tables
from doseledger.vocabulary import BASE_YEAR, COUNTRY_YEAR, ZERO_DOSE_YEAR


def _load_fiscal_measures(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    panel = build_fiscal_panel(Tables(spark, data_dir).macro_export)
    return fiscal.with_fiscal_measures(panel).select(*COUNTRY_YEAR, *columns)


def _load_spending_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = sustainability.build_spending_pairs(Tables(spark, data_dir).spending)
    return expand_duplicates(pairs.drop("country", "region", "gavi"))


def primary_spending_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute primary spending (government spending net of interest) as a percentage of GDP."""
    return _load_fiscal_measures(
        spark, data_dir, "ggx_ngdp", "ggxonlb_ngdp", "ggxcnl_ngdp", "primary_share"
    )


def primary_spending_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute primary spending per capita in constant and current local currency."""
    return _load_fiscal_measures(
        spark, data_dir, "ngdprpc", "ngdppc", "real_per_capita", "nominal_per_capita"
    )


def real_spending_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index real spending per capita from the base year on, with each country's first row = 100."""
    return _load_fiscal_measures(spark, data_dir, "real_per_capita", "lcu").filter(
        F.col("year") >= BASE_YEAR
    )


def deflator_rebase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase spending per capita in local currency to anchor-year prices."""
    return _load_fiscal_measures(spark, data_dir, "ngdp_d", "coefficient", "rebased")


def implied_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly and anchor-year exchange rates implied by GDP per capita."""
    return _load_fiscal_measures(
        spark, data_dir, "ngdpdpc", "ngdppc", "fx", "anchor_fx"
    )


def constant_usd_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spending per capita in USD at the anchor year's prices and exchange rate."""
    return _load_fiscal_measures(spark, data_dir, "rebased", "anchor_fx", "usd")


def fiscal_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the real spending index with its fiscal band."""
    index = real_spending_index(spark, data_dir)
    return index.select(*COUNTRY_YEAR, "lcu", fiscal.fiscal_band("lcu").alias("band"))


def zero_dose_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the zero-dose count for each first-dose coverage estimate in `ZERO_DOSE_YEAR`."""
    rows = build_zero_dose_rows(Tables(spark, data_dir).coverage).filter(
        F.col("year") == ZERO_DOSE_YEAR
    )
    return rows.select(*COUNTRY_YEAR, "percentage", "targetnumber", "zerodose")


def spend_per_infant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each total spending amount by each infant count for the same country and year."""
    tables = Tables(spark, data_dir)
    per_infant_values = expand_duplicates(
        compute_per_infant_values(tables.spending, tables.populations)
    )
    return per_infant_values.withColumn("per_infant", round_scaled("per_infant", 3))


def government_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute government vaccine spending as a percentage of the total."""
    return _load_spending_pairs(spark, data_dir).withColumn(
        "share_pct", sustainability.share_percent()
    )


def government_share_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded government-funded fraction with its band."""
    pairs = _load_spending_pairs(spark, data_dir).withColumn(
        "fraction", sustainability.government_fraction()
    )
    return pairs.withColumn("band", sustainability.share_band("fraction"))
