"""Spending per surviving infant."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseledger.functions.numbers import divide
from doseledger.functions.tally import SumCount
from doseledger.operators.groups import exclude_value
from doseledger.operators.joins import (
    COPIES,
    collapse_duplicates,
    join_counted,
    recode,
    expand_duplicates,
)
from doseledger.operators.reshape import union_all
from doseledger.operators.series import Series
from doseledger.vocabulary import (
    COUNTRY_LABELS,
    COUNTRY_YEAR,
    INFANT_COHORT,
    INFANT_FIRST_YEAR,
    INFANT_GENDER,
    INFANT_SOURCE,
)

TOTAL_TYPES = ("TEV", "TERI")
_MEAN_COLUMNS = ["tev_per_infant", "teri_per_infant"]


def filter_surviving_infants(
    populations: DataFrame, population_source: str = INFANT_SOURCE
) -> DataFrame:
    """Filter populations to surviving infants of both sexes, with the count as `infants`."""
    return populations.filter(
        (F.col("source") == population_source)
        & (F.col("gender") == INFANT_GENDER)
        & (F.col("cohort") == INFANT_COHORT)
        & (F.col("year") >= INFANT_FIRST_YEAR)
    ).selectExpr(*COUNTRY_YEAR, "persons AS infants")


def filter_total_spending(spending: DataFrame) -> DataFrame:
    """Filter to total spending on vaccines and on routine immunization."""
    return spending.filter(F.col("type").isin(*TOTAL_TYPES))


def compute_per_infant_values(
    spending: DataFrame,
    populations: DataFrame,
    population_source: str = INFANT_SOURCE,
    null_safe_keys: Collection[str] = (),
) -> DataFrame:
    """Divide each spending total by each infant count for the same country and year.

    Duplicate rows are collapsed, with their count in `COPIES`. `per_infant` is null if the infant
    count is missing and infinite if it is zero.
    """
    totals = collapse_duplicates(
        filter_total_spending(spending), *COUNTRY_YEAR, "country", "type", "amount"
    )
    infants = collapse_duplicates(
        filter_surviving_infants(populations, population_source)
    )
    joined = join_counted(totals, infants, COUNTRY_YEAR, "left", null_safe_keys)
    return joined.withColumn("per_infant", divide("amount", "infants"))


def compute_per_infant_means(
    spending: DataFrame,
    populations: DataFrame,
    labels: DataFrame,
    population_source: str = INFANT_SOURCE,
    null_safe_keys: Collection[str] = (),
) -> DataFrame:
    """Compute mean spending per infant by country name and year, with one row per label set.

    A year is dropped if both means are null or either is zero. Labels are not joined by year, so a
    country that changed income group appears in both groups in every year. `tev` and `teri` hold
    the `SumCount` aggregates for the two means.
    """
    per_infant = compute_per_infant_values(
        spending, populations, population_source, null_safe_keys
    )
    sum_count = SumCount.of("per_infant", 3).repeated(COPIES).to_column("figure")
    by_type = {
        code.lower(): F.when(F.col("type") == code, F.col("figure"))
        for code in TOTAL_TYPES
    }
    means = (
        recode(per_infant, labels, ["country"])
        .select("*", sum_count)
        .groupBy("country", "year")
        .agg(
            *(
                SumCount.from_column(col).merged().to_column(name)
                for name, col in by_type.items()
            )
        )
        .withColumns(
            {
                f"{name}_per_infant": SumCount.from_column(name).mean(3)
                for name in by_type
            }
        )
    )
    valid_means = exclude_value(
        means.dropna(how="all", subset=_MEAN_COLUMNS), _MEAN_COLUMNS, 0
    )
    label_sets = recode(
        filter_total_spending(spending).select(*COUNTRY_LABELS), labels, COUNTRY_LABELS
    )
    return label_sets.distinct().join(valid_means, "country")


def join_per_infant_with_income(
    spending: DataFrame,
    populations: DataFrame,
    gni_current: DataFrame,
    gni_constant: DataFrame,
    labels: DataFrame,
) -> DataFrame:
    """Left join the output of `compute_per_infant_means` to both GNI tables, keeping all matches."""
    rows = compute_per_infant_means(spending, populations, labels)
    rows = rows.select(*COUNTRY_LABELS, "year", *_MEAN_COLUMNS, F.lit(1).alias(COPIES))
    for income in (gni_current, gni_constant):
        rows = join_counted(rows, collapse_duplicates(income), COUNTRY_YEAR, "left")
    return expand_duplicates(rows).select(
        *COUNTRY_LABELS,
        "year",
        *_MEAN_COLUMNS,
        "current_gni_usd",
        "constant_gni_2015_usd",
    )


def union_gni(gni_current: DataFrame, gni_constant: DataFrame) -> DataFrame:
    """Union the current and constant GNI tables, with `series` identifying the source."""
    current = gni_current.select(F.lit("current"), *COUNTRY_YEAR, "current_gni_usd")
    constant = gni_constant.select(
        F.lit("constant"), *COUNTRY_YEAR, "constant_gni_2015_usd"
    )
    return current.union(constant).toDF("series", *COUNTRY_YEAR, "gni_usd")


def compute_per_infant_as_of(spending: DataFrame, populations: DataFrame) -> DataFrame:
    """Divide mean spending totals by the country's latest infant count as of each year."""
    amounts = (
        filter_total_spending(spending)
        .groupBy(*COUNTRY_YEAR, "type")
        .agg(F.avg("amount").alias("amount"))
    )
    infant_counts = (
        filter_surviving_infants(populations)
        .filter("infants > 0")
        .groupBy(*COUNTRY_YEAR)
        .agg(F.struct("year", F.avg("infants").alias("infants")).alias("census"))
    )
    # Implement the as-of join as a union followed by a forward fill.
    timeline = union_all([amounts, infant_counts]).filter("country_code IS NOT NULL")
    return (
        timeline.withColumn("census", Series("country_code").filled_forward("census"))
        .filter("type IS NOT NULL")
        .selectExpr(
            *amounts.columns,
            "census.year AS population_year",
            "census.infants AS infants",
            "amount / census.infants AS per_infant",
        )
    )
