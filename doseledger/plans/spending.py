"""Spending time series, consistency checks and outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseledger.operators.joins import COPIES, collapse_duplicates
from doseledger.operators.ordered import ranked_quantile, compute_value_ranks
from doseledger.operators.series import Series
from doseledger.vocabulary import COUNTRY_YEAR, SPENDING_TYPES

SPENDING_SERIES_KEY = ["country_code", "type"]

# (component, total) pairs of spending types, where the total includes the component.
COMPONENT_TOTAL_PAIRS = (
    ("GEV", "TEV"),
    ("GERI", "TERI"),
    ("TEV", "TERI"),
    ("GEV", "GERI"),
)


def compute_yearly_amounts(spending: DataFrame) -> DataFrame:
    """Compute the mean `amount` per country, type and year, or null if all amounts are null."""
    valid_spending = spending.dropna(subset=SPENDING_SERIES_KEY)
    return valid_spending.groupBy(*SPENDING_SERIES_KEY, "year").agg(
        F.avg("amount").alias("amount")
    )


def spending_growth(spending: DataFrame) -> DataFrame:
    """Compute each series' yearly growth, three-year rolling mean and index to its first value."""
    series = Series(*SPENDING_SERIES_KEY)
    return compute_yearly_amounts(spending).withColumns(
        {
            "growth_factor": F.try_divide("amount", series.shifted("amount", -1)),
            "mean_3y": F.avg("amount").over(series.years(-2, 0)),
            "index_to_first": series.index_to_first("amount"),
        }
    )


def find_components_exceeding_totals(spending: DataFrame) -> DataFrame:
    """Find country-years where a component exceeds its total, using the maximum amount of each."""
    max_amounts = (
        F.expr(
            f"max(amount) FILTER (WHERE type = '{spending_type}') AS {spending_type}"
        )
        for spending_type in SPENDING_TYPES
    )
    rules = ", ".join(
        f"struct('{component}', '{total}', {component} AS part, {total} AS whole)"
        for component, total in COMPONENT_TOTAL_PAIRS
    )
    explode_expr = (
        f"inline(array({rules})) AS (part_type, whole_type, part_value, whole_value)"
    )
    return (
        spending.filter(
            F.isnotnull("country_code") & F.col("type").isin(*SPENDING_TYPES)
        )
        .groupBy(*COUNTRY_YEAR)
        .agg(*max_amounts)
        .selectExpr(*COUNTRY_YEAR, explode_expr)
        .filter("part_value > whole_value")
        .selectExpr("*", "if(whole_value > 0, part_value / whole_value, NULL) AS ratio")
    )


def detect_unit_errors(
    spending: DataFrame, factor: float = 10, min_values: int = 4
) -> DataFrame:
    """Find positive amounts more than `factor` times above or below their series median."""
    positive_spending = spending.filter("amount > 0").dropna(subset=SPENDING_SERIES_KEY)
    medians = (
        compute_value_ranks(positive_spending, SPENDING_SERIES_KEY, "amount")
        .filter(F.expr("n_below + n_equal + n_above") >= min_values)
        .groupBy(*SPENDING_SERIES_KEY)
        .agg(ranked_quantile("amount", 0.5).alias("median_value"))
    )
    outliers = (
        positive_spending.join(medians, SPENDING_SERIES_KEY)
        .selectExpr(*SPENDING_SERIES_KEY, "year", "amount AS value", "median_value")
        .withColumn("ratio", F.col("value") / F.col("median_value"))
        .filter(~F.col("ratio").between(1 / factor, factor))
    )
    return collapse_duplicates(outliers).withColumnRenamed(COPIES, "n_rows")
