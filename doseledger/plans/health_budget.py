"""Immunization spending relative to population, GDP and health expenditure."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseledger.functions.numbers import round_scaled
from doseledger.functions.tally import SumCount
from doseledger.operators.joins import (
    join_multiplicity,
    row_multiplicity,
    join_skewed,
    join_lookup,
    recode,
)
from doseledger.operators.reshape import stack_groups
from doseledger.plans.per_infant import filter_surviving_infants
from doseledger.vocabulary import (
    COUNTRY_LABELS,
    COUNTRY_YEAR,
    FINANCE_INDICATORS,
    INFANT_SOURCE,
    SPENDING_TYPES,
)

# Total (te) and government (ge) spending columns for each scope.
SCOPES = {"TEV": {"te": "tev", "ge": "gev"}, "TERI": {"te": "teri", "ge": "geri"}}

# Each ratio's numerator and denominator. Units are not converted.
RATIOS = {
    "vaccine_share_of_routine": ("tev", "teri"),
    "per_infant": ("te", "infants"),
    "per_capita": ("te", "lp"),
    "government_funded": ("ge", "te"),
    "to_gdp": ("te", "ngdpd"),
    "to_health_spend": ("te", "che_usd"),
    "to_primary_care": ("te", "phc_usd"),
    "to_government_health": ("te", "gghed_usd"),
    "to_external_health": ("te", "ext_usd"),
}


def filter_budget_spending(spending: DataFrame) -> DataFrame:
    """Filter spending to the four `SPENDING_TYPES`."""
    return spending.filter(F.col("type").isin(*SPENDING_TYPES))


def _tally_by_code(code_col: str, value_col: str, codes: Sequence[str]) -> list[Column]:
    return [
        SumCount.of(F.when(F.col(code_col) == code, F.col(value_col)), 3)
        .merged()
        .to_column(code)
        for code in codes
    ]


def build_budget_matrix(
    spending: DataFrame,
    populations: DataFrame,
    finance: DataFrame,
    labels: DataFrame,
    spending_types: Sequence[str] = SPENDING_TYPES,
    indicators: Sequence[str] = FINANCE_INDICATORS,
    population_source: str = INFANT_SOURCE,
    null_safe_keys: Collection[str] = (),
) -> DataFrame:
    """Build one row per country name and year that has non-null spending and finance values.

    Each code in `spending_types` and `indicators` becomes a column holding its mean over the join
    of the three tables, defaulting to 0. The row-level join is avoided: each table is
    pre-aggregated by country and year, and its sums and counts are weighted by the row counts of
    the other two.
    """
    spending_agg = (
        filter_budget_spending(spending)
        .filter("country IS NOT NULL")
        .groupBy(*COUNTRY_YEAR, "country")
        .agg(
            F.sum(row_multiplicity(spending)).alias("n_spending"),
            F.count("amount").alias("known_spending"),
            *_tally_by_code("type", "amount", spending_types),
        )
    )
    finance_agg = (
        finance.filter(F.col("indcode").isin(*FINANCE_INDICATORS))
        .groupBy(*COUNTRY_YEAR)
        .agg(
            F.count("*").alias("n_finance"),
            F.count("value").alias("known_finance"),
            *_tally_by_code("indcode", "value", indicators),
        )
    )
    infants_agg = (
        filter_surviving_infants(populations, population_source)
        .groupBy(*COUNTRY_YEAR)
        .agg(F.count("*").alias("n_infants"))
    )
    joined = join_lookup(spending_agg, finance_agg, COUNTRY_YEAR, null_safe_keys)
    joined = join_lookup(joined, infants_agg, COUNTRY_YEAR, null_safe_keys)
    weights = {
        **dict.fromkeys(spending_types, join_multiplicity("n_infants", "n_finance")),
        **dict.fromkeys(indicators, join_multiplicity("n_infants", "n_spending")),
    }
    weighted_aggs = (
        SumCount.from_column(code).repeated(weight).merged().to_column(code)
        for code, weight in weights.items()
    )
    means = F.transform(
        "tallies", lambda x: F.zeroifnull(SumCount.from_column(x).mean(3))
    )
    mean_exprs = (f"means[{i}] AS {code.lower()}" for i, code in enumerate(weights))
    return (
        recode(joined, labels, ["country"])
        .groupBy("country", "year")
        .agg(
            F.expr("sum(known_spending) > 0 AND sum(known_finance) > 0 AS reported"),
            F.array(*weighted_aggs).alias("tallies"),
        )
        .filter("reported")
        .withColumn("means", means)
        .selectExpr("country", "year", *mean_exprs)
    )


def compute_financing_ratios(
    spending: DataFrame, populations: DataFrame, finance: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute `RATIOS` per scope for each label set and infant count of a budget matrix row."""
    original_code = F.col("country_code").alias("filed_code")
    infants = filter_surviving_infants(populations).select(
        original_code, "year", round_scaled("infants", 3).alias("infants")
    )
    label_sets = (
        filter_budget_spending(spending)
        .select(original_code, *COUNTRY_LABELS, "year")
        .distinct()
    )
    # Join the matrix first to avoid shuffling on a skewed key after the rows fan out.
    matrix = build_budget_matrix(spending, populations, finance, labels)
    labeled_matrix = recode(label_sets, labels, COUNTRY_LABELS).join(
        matrix, ["country", "year"]
    )
    ratios = (
        round_scaled(F.try_divide(*operands), 3).alias(name)
        for name, operands in RATIOS.items()
    )
    return (
        join_skewed(labeled_matrix, infants.distinct(), ["filed_code", "year"], "left")
        .drop("filed_code")
        .distinct()
        .select("*", stack_groups("scope", SCOPES))
        .select(*COUNTRY_LABELS, "year", "scope", "infants", *ratios)
    )
