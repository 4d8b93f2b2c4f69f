"""Government spending net of interest: per capita, in constant dollars and as an index.

Preserve the order of operations in each formula: last-bit differences affect later rounding ties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doseledger.functions.numbers import assign_band, divide, nan_to_null, round_scaled
from doseledger.operators.joins import (
    COPIES,
    full_outer_join_skewed,
    collapse_duplicates,
    join_counted,
    recode,
    expand_duplicates,
)
from doseledger.operators.reshape import stack_groups, union_all
from doseledger.operators.series import Series, fill_from_next_entity
from doseledger.plans.zero_dose import build_zero_dose_rows
from doseledger.scratch import materialize
from doseledger.vocabulary import (
    ANCHOR_YEAR,
    BASE_YEAR,
    COUNTRY_LABELS,
    COUNTRY_YEAR,
    ZERO_DOSE_YEAR,
)

PROJECTION_YEARS = range(2024, 2030)
# Real spending is classified as flat when its index is within FISCAL_WIDTH of FISCAL_CENTRE.
FISCAL_CENTRE, FISCAL_WIDTH = 100.0, 5.0


def fiscal_band(
    index: Column | str, centre: float = FISCAL_CENTRE, width: float = FISCAL_WIDTH
) -> Column:
    """Classify real spending as 1 (shrinking), 3 (flat), 5 (growing) or 0 (missing index)."""
    return assign_band(
        round_scaled(index, 3), [centre - width, centre + width], [1, 3, 5]
    )


def exchange_rate() -> Column:
    """Return USD per local currency unit, as implied by GDP per capita in both currencies."""
    return divide("ngdpdpc", "ngdppc")


def with_fiscal_measures(
    panel: DataFrame, base_year: int = BASE_YEAR, anchor_year: int = ANCHOR_YEAR
) -> DataFrame:
    """Add the `lcu` index, constant-dollar `usd` and their intermediate columns to the macro panel.

    The index is based on each country's first row in or after `base_year`. A missing deflator or
    exchange rate in `anchor_year` yields null and is never filled from another country.
    """
    country_series = Series("country_code")
    share = F.col("primary_share") / 100
    return (
        panel.withColumn(
            "primary_share",
            nan_to_null(F.expr("ggx_ngdp - (ggxonlb_ngdp - ggxcnl_ngdp)")),
        )
        .withColumns(
            {
                "real_per_capita": nan_to_null(share * F.col("ngdprpc")),
                "nominal_per_capita": nan_to_null(share * F.col("ngdppc")),
                "fx": exchange_rate(),
            }
        )
        .withColumns(
            {
                "lcu": country_series.index_to_first(
                    "real_per_capita", since=base_year
                ),
                "coefficient": divide(
                    country_series.in_year("ngdp_d", anchor_year), "ngdp_d"
                ),
                "anchor_fx": country_series.in_year("fx", anchor_year),
            }
        )
        .withColumn("rebased", nan_to_null(F.expr("nominal_per_capita * coefficient")))
        .withColumn("usd", nan_to_null(F.expr("rebased * anchor_fx")))
    )


def indicator_panel(
    panel: DataFrame,
    coverage: DataFrame,
    base_year: int = BASE_YEAR,
    anchor_year: int = ANCHOR_YEAR,
    zero_dose_year: int = ZERO_DOSE_YEAR,
) -> DataFrame:
    """Full outer join `lcu` and `usd` with one year's zero-dose counts on country and year."""
    measures = with_fiscal_measures(panel, base_year, anchor_year)
    fiscal_df = materialize(measures.select(*COUNTRY_YEAR, "lcu", "usd"))
    # Rows from other years cannot match, so exclude them from the join.
    is_zero_dose_year = F.col("year").eqNullSafe(zero_dose_year)
    zero_dose_df = build_zero_dose_rows(coverage.filter(is_zero_dose_year)).selectExpr(
        *COUNTRY_YEAR, "targetnumber", "percentage AS dtpcv1", "zerodose"
    )
    joined_df = full_outer_join_skewed(
        fiscal_df.filter(is_zero_dose_year), zero_dose_df, COUNTRY_YEAR
    )
    return union_all([joined_df, fiscal_df.filter(~is_zero_dose_year)])


def build_counted_fiscal_rows(spending: DataFrame, indicators: DataFrame) -> DataFrame:
    """Join distinct `spending` label sets to country indicators, storing duplicates as counts."""
    label_sets = (
        spending.select(*COUNTRY_LABELS).distinct().withColumn(COPIES, F.lit(1))
    )
    counted_indicators = collapse_duplicates(indicators, *COUNTRY_YEAR, "lcu", "usd")
    return join_counted(label_sets, counted_indicators, ["country_code"], "left")


def fiscal_bands(
    spending: DataFrame,
    indicators: DataFrame,
    labels: DataFrame,
    centre: float = FISCAL_CENTRE,
    width: float = FISCAL_WIDTH,
) -> DataFrame:
    """Return each label set in `spending` with its country's rounded indicators and fiscal band."""
    recoded_df = recode(
        build_counted_fiscal_rows(spending, indicators), labels, COUNTRY_LABELS
    )
    return expand_duplicates(recoded_df).select(
        *COUNTRY_LABELS,
        "year",
        round_scaled("lcu", 3).alias("lcu"),
        round_scaled("usd", 3).alias("usd"),
        fiscal_band("lcu", centre, width).alias("band"),
    )


def backfill_anchors(panel: DataFrame, anchor_year: int = ANCHOR_YEAR) -> DataFrame:
    """Backward-fill deflators and exchange rates across countries and report each value's source.

    A backward fill over the whole sorted panel takes a missing anchor value from the next country
    code. `with_fiscal_measures` does not do this; the result shows which countries would differ.
    """
    is_anchor_year = F.col("year") == anchor_year
    anchors = panel.groupBy("country_code").agg(
        F.max(F.when(is_anchor_year, F.col("ngdp_d"))).alias("deflator"),
        F.max(F.when(is_anchor_year, exchange_rate())).alias("fx"),
    )
    unpivot_expr = stack_groups(
        "anchor", {name: {"own_value": name} for name in ("deflator", "fx")}
    )
    filled_df = fill_from_next_entity(
        anchors.select("country_code", unpivot_expr),
        ["anchor"],
        "country_code",
        "own_value",
        "donor",
    )
    return filled_df.selectExpr(
        "country_code",
        "anchor",
        "own_value",
        "donor.country_code AS donor_code",
        "donor.own_value AS filled_value",
        "coalesce(donor.country_code != country_code, false) AS borrowed",
    )


def zero_dose_by_fiscal_band(
    indicators: DataFrame, years: range = PROJECTION_YEARS
) -> DataFrame:
    """Count countries and sum their zero-dose children per projection year and fiscal band."""
    countries = (
        indicators.dropna(subset=["country_code"])
        .groupBy("country_code")
        .agg(
            F.avg("zerodose").alias("zerodose"),
            F.array(
                *(F.expr(f"max(lcu) FILTER (WHERE year = {year})") for year in years)
            ).alias("lcu"),
        )
    )
    unpivot_expr = F.explode(F.map_from_arrays(F.lit(list(years)), "lcu")).alias(
        "year", "lcu"
    )
    band_totals = (
        countries.dropna(subset=["zerodose"])
        .select("zerodose", unpivot_expr)
        .groupBy("year", fiscal_band("lcu").alias("band"))
        .agg(F.count("*").alias("n_countries"), F.sum("zerodose").alias("zerodose"))
    )
    year_total = F.sum("zerodose").over(Window.partitionBy("year"))
    return band_totals.withColumn("share", F.try_divide("zerodose", year_total))
