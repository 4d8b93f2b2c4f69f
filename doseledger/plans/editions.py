"""Upserts and change detection for series reissued in a new edition of the economic export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseledger.functions.numbers import round_scaled
from doseledger.operators.reshape import union_all
from doseledger.plans.fiscal import fiscal_band, with_fiscal_measures
from doseledger.plans.macro import (
    SERIES_KEY,
    macro_panel,
    build_series_table,
    get_year_columns,
)
from doseledger.vocabulary import BASE_YEAR, COUNTRY_YEAR

_RELATIVE_TOLERANCE = 1e-9


def upsert_series(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert `updates_df` into `existing_df`, fully replacing each series with a matching key."""
    unchanged_df = existing_df.join(
        updates_df.select(*SERIES_KEY).distinct(), SERIES_KEY, "anti"
    )
    return union_all([unchanged_df, updates_df])


def diff_editions(export: DataFrame, update: DataFrame) -> DataFrame:
    """Return the added, removed and revised values for the series present in `update`."""
    return diff_series(build_series_table(export), build_series_table(update))


def diff_series(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Diff the series in `updates_df` against `existing_df`, joining before unpivoting years."""
    year_columns = get_year_columns(existing_df) | get_year_columns(updates_df)

    def pack_year_values(series: DataFrame, output_col: str) -> DataFrame:
        value_exprs = (
            column if column in series.columns else "double(NULL)"
            for column in year_columns
        )
        return series.selectExpr(
            *SERIES_KEY, f"array({', '.join(value_exprs)}) AS {output_col}"
        )

    joined_df = pack_year_values(updates_df, "_new").join(
        pack_year_values(existing_df, "_old"), SERIES_KEY, "left"
    )
    stack_args = ", ".join(
        f"{year}, _old[{i}], _new[{i}]" for i, year in enumerate(year_columns.values())
    )
    unpivot_expr = F.expr(f"stack({len(year_columns)}, {stack_args})").alias(
        "year", "old_value", "new_value"
    )
    old, new = F.col("old_value"), F.col("new_value")
    tolerance = _RELATIVE_TOLERANCE * F.greatest(F.abs(old), F.abs(new))
    change_type = (
        F.when(old.isNull() & new.isNotNull(), "added")
        .when(new.isNull() & old.isNotNull(), "removed")
        .when(F.abs(new - old) > tolerance, "revised")
    )
    return (
        joined_df.select(*SERIES_KEY, unpivot_expr)
        .withColumns({"change": change_type, "ratio": F.try_divide(new, old)})
        .filter("change IS NOT NULL")
    )


def compare_fiscal_bands(
    export: DataFrame, update: DataFrame, base_year: int = BASE_YEAR
) -> DataFrame:
    """Compare each updated country's spending index and fiscal band before and after `update`."""
    old_series = build_series_table(
        export.join(update.select("iso").distinct(), "iso", "semi"), base_year
    )
    new_series = upsert_series(old_series, build_series_table(update, base_year))

    def compute_spending_index(series: DataFrame, output_col: str) -> DataFrame:
        measures = with_fiscal_measures(macro_panel(series), base_year)
        return measures.select(*COUNTRY_YEAR, round_scaled("lcu", 3).alias(output_col))

    return (
        compute_spending_index(old_series, "old_lcu")
        .join(compute_spending_index(new_series, "new_lcu"), COUNTRY_YEAR, "full")
        .withColumns(
            {"old_band": fiscal_band("old_lcu"), "new_band": fiscal_band("new_lcu")}
        )
        .withColumn("moved", F.col("old_band") != F.col("new_band"))
    )
