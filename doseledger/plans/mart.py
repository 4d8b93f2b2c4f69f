"""The country-year mart: a wide table of the main measures, with each country counted once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseledger.plans.countries import build_country_dimension
from doseledger.plans.coverage import filter_national_estimates
from doseledger.plans.per_infant import filter_surviving_infants
from doseledger.sources.tables import Tables
from doseledger.vocabulary import COUNTRY_YEAR, SPENDING_TYPES, THIRD_DOSE

MART_COLUMNS = (
    "region",
    "gavi",
    "tev",
    "gev",
    "teri",
    "geri",
    "infants",
    "gni",
    "dtp3",
    "per_infant",
    "gov_share",
)

_DERIVED_COLUMN_SQL = {
    "per_infant": "CASE WHEN tev > 0 AND infants > 0 THEN tev / infants END",
    "gov_share": "CASE WHEN tev > 0 AND gev >= 0 THEN gev / tev END",
}


def _with_mean(
    mart: DataFrame, source: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    means = source.groupBy(*COUNTRY_YEAR).agg(F.avg(value_col).alias(output_col))
    return mart.join(means, COUNTRY_YEAR, "left")


def country_year_mart(
    tables: Tables, columns: Sequence[str] = MART_COLUMNS
) -> DataFrame:
    """Build one row per country and year in spending, reading only the tables `columns` requires.

    Each input is averaged by country and year before joining, which prevents fan-out and lets
    the joins reuse the partitioning of those aggregates.
    """
    requested = set(columns)
    amounts = (
        F.expr(
            f"avg(amount) FILTER (WHERE type = '{spending_type}') AS {spending_type.lower()}"
        )
        for spending_type in SPENDING_TYPES
    )
    mart = (
        tables.spending.filter("country_code IS NOT NULL")
        .groupBy(*COUNTRY_YEAR)
        .agg(*amounts)
    )
    if requested & {"infants", "per_infant"}:
        mart = _with_mean(
            mart, filter_surviving_infants(tables.populations), "infants", "infants"
        )
    if "gni" in requested:
        mart = _with_mean(mart, tables.gni_constant, "constant_gni_2015_usd", "gni")
    if "dtp3" in requested:
        third_dose = filter_national_estimates(tables.coverage).filter(
            F.col("vaccinecode") == THIRD_DOSE
        )
        mart = _with_mean(mart, third_dose, "percentage", "dtp3")
    if requested & {"region", "gavi"}:
        mart = mart.join(
            build_country_dimension(tables.spending, tables.labels),
            "country_code",
            "left",
        )
    select_exprs = (
        f"{_DERIVED_COLUMN_SQL.get(name, name)} AS {name}" for name in columns
    )
    return mart.selectExpr(*COUNTRY_YEAR, *select_exprs)
