"""Metrics for zero-dose children, i.e. those who did not receive the first vaccine dose."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doseledger.functions.numbers import nan_to_null
from doseledger.operators.ordered import (
    agg_following,
    agg_preceding,
    compute_value_ranks,
    with_row_number,
)
from doseledger.plans.countries import with_country_groups
from doseledger.vocabulary import ADMINISTRATIVE, COUNTRY_YEAR, ESTIMATED, FIRST_DOSE


def zero_dose_count() -> Column:
    """Return the number of unvaccinated children, which is negative if coverage exceeds 100%."""
    return nan_to_null(F.expr("rint(((100 - percentage) / 100) * targetnumber)"))


def build_zero_dose_rows(
    coverage: DataFrame, vaccine: str = FIRST_DOSE, category: str = ESTIMATED
) -> DataFrame:
    """Filter coverage to one vaccine and category and add the `zerodose` count."""
    condition = (F.col("vaccinecode") == vaccine) & (
        F.col("coverage_category") == category
    )
    return coverage.filter(condition).withColumn("zerodose", zero_dose_count())


def aggregate_zero_dose_by_country(coverage: DataFrame) -> DataFrame:
    """Average `zerodose` per country and year, dropping null country codes and null means."""
    means = (
        build_zero_dose_rows(coverage)
        .groupBy(*COUNTRY_YEAR)
        .agg(F.avg("zerodose").alias("zerodose"))
    )
    return means.filter("country_code IS NOT NULL AND zerodose IS NOT NULL")


def rank_top_countries(coverage: DataFrame, places: int = 20) -> DataFrame:
    """Return each year's top countries by zero-dose count, with shares and prior-year rank."""
    order = [F.desc("zerodose"), F.asc("country_code")]
    ranking = with_row_number(
        aggregate_zero_dose_by_country(coverage), ["year"], order, "place"
    )
    totals = ranking.groupBy("year").agg(F.sum("zerodose").alias("total"))
    previous_ranking = ranking.selectExpr(
        "country_code", "year + 1 AS year", "place AS previous_place"
    )
    cumulative_window = Window.partitionBy("year").orderBy("place")
    return (
        ranking.filter(F.col("place") <= places)
        .join(totals, "year")
        .join(previous_ranking, COUNTRY_YEAR, "left")
        .select(
            "year",
            F.col("place").cast("int"),
            "country_code",
            "zerodose",
            F.try_divide("zerodose", "total").alias("share"),
            F.try_divide(F.sum("zerodose").over(cumulative_window), "total").alias(
                "cumulative_share"
            ),
            "previous_place",
        )
    )


def build_rollup(coverage: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute yearly zero-dose totals by region, by income group, by both and worldwide."""
    totals = (
        with_country_groups(aggregate_zero_dose_by_country(coverage), dimension)
        .groupingSets(
            [
                ["year", "region", "gavi"],
                ["year", "region"],
                ["year", "gavi"],
                ["year"],
            ],
            "year",
            "region",
            "gavi",
        )
        .agg(F.count("*").alias("n_countries"), F.sum("zerodose").alias("zerodose"))
    )
    level = (
        F.when(F.isnull("region") & F.isnull("gavi"), "world")
        .when(F.isnull("gavi"), "region")
        .when(F.isnull("region"), "gavi")
        .otherwise("region_gavi")
    )
    rollup = totals.select(
        "year", level.alias("level"), "region", "gavi", "n_countries", "zerodose"
    )
    return rollup.fillna("All", ["region", "gavi"])


def compute_district_concentration(
    coverage: DataFrame, target_share: float = 0.5
) -> DataFrame:
    """Count the fewest districts containing `target_share` of a country-year's zero-dose children.

    Each district uses its maximum zero-dose count from administrative data. Districts without a
    positive count are excluded.
    """
    districts = (
        build_zero_dose_rows(coverage, category=ADMINISTRATIVE)
        .filter("country_code IS NOT NULL AND district_id IS NOT NULL")
        .filter("percentage >= 0 AND targetnumber > 0 AND zerodose > 0")
        .groupBy(*COUNTRY_YEAR, "district_id")
        .agg(F.max("zerodose").alias("children"))
    )
    rank_total = F.expr("children * n_equal")
    ranks = compute_value_ranks(
        districts,
        COUNTRY_YEAR,
        "children",
        below=agg_preceding("sum", rank_total),
        above=agg_following("sum", rank_total),
    )
    # Among tied districts, count only those needed to reach the target after all larger ones.
    shortfall = target_share * (F.col("below") + rank_total + F.col("above")) - F.col(
        "above"
    )
    districts_needed = F.least(
        F.greatest(F.ceil(shortfall / F.col("children")), F.lit(0)), "n_equal"
    )
    return ranks.groupBy(*COUNTRY_YEAR).agg(
        F.sum(rank_total).alias("zerodose"),
        F.sum("n_equal").alias("n_districts"),
        F.sum(districts_needed).alias("n_priority_districts"),
    )


def estimate_funding_gap(mart: DataFrame, coverage: DataFrame) -> DataFrame:
    """Estimate the cost of vaccinating zero-dose children at each country's cost per child reached.

    This is a lower bound, because unvaccinated children tend to be the hardest to reach. Rows with
    a negative percentage or target are excluded, as those are sentinels for missing values.
    """
    valid_coverage = coverage.filter("percentage >= 0 AND targetnumber >= 0")
    return (
        mart.join(aggregate_zero_dose_by_country(valid_coverage), COUNTRY_YEAR)
        .filter("teri > 0 AND zerodose >= 0 AND infants > zerodose")
        .withColumn("per_child_reached", F.expr("teri / (infants - zerodose)"))
        .withColumn("gap_usd", F.expr("per_child_reached * zerodose"))
        .select(*COUNTRY_YEAR, "zerodose", "per_child_reached", "gap_usd")
    )
