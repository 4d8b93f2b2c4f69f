"""Indicators from all tables combined by country and year, for an arbitrary set of codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from doseledger.operators.reshape import project_codes, union_all, pivot_codes
from doseledger.plans.macro import compute_series_values
from doseledger.schemas import make_unique_column_names
from doseledger.sources.tables import Tables
from doseledger.vocabulary import COUNTRY_YEAR


def union_indicator_values(tables: Tables) -> DataFrame:
    """Union spending, finance, national coverage and macro data into `code` and `value` rows.

    Codes are prefixed with their table, as in `spending.TEV`, `finance.LP`, `coverage.WUENIC.DTPCV1`
    and `macro.NGDP_D`. They are not normalized, and are null if any component is null.
    """
    national_coverage = tables.coverage.filter("district_id IS NULL")
    sources = (
        (tables.spending, "'spending.' || type", "amount"),
        (tables.finance, "'finance.' || indcode", "value"),
        (
            national_coverage,
            "'coverage.' || coverage_category || '.' || vaccinecode",
            "percentage",
        ),
        (
            compute_series_values(tables.macro_export),
            "'macro.' || subject_code",
            "value",
        ),
    )
    return union_all(
        df.selectExpr(*COUNTRY_YEAR, f"{code_expr} AS code", f"{value_col} AS value")
        for df, code_expr, value_col in sources
    )


def build_indicator_map(tables: Tables) -> DataFrame:
    """Build one row per country-year with data, where `by_code` maps each code to its mean."""
    return pivot_codes(union_indicator_values(tables), COUNTRY_YEAR, "code", "value")


def select_indicators(indicators: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Select `codes` from the output of `build_indicator_map` as columns, null where missing."""
    return project_codes(indicators, make_unique_column_names(codes, COUNTRY_YEAR))
