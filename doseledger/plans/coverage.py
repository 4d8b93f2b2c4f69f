"""National and district vaccine coverage. District data may be heavily skewed to one country."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doseledger.operators.comparators import (
    nullify_other_years,
    build_comparators,
    unnest_years,
)
from doseledger.operators.groups import get_max_row_per_key
from doseledger.operators.ordered import (
    ranked_quantile,
    compute_value_ranks,
    with_row_number,
)
from doseledger.scratch import materialize
from doseledger.vocabulary import (
    ADMINISTRATIVE,
    COUNTRY_YEAR,
    ESTIMATED,
    FIRST_DOSE,
    OFFICIAL,
    THIRD_DOSE,
)

MEASUREMENT_KEY = ["vaccinecode", "coverage_category"]
COMPARATOR_YEARS = range(2018, 2024)
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# The rank error of a quantile is at most 1/2,000 of the group's row count.
_QUANTILE_ACCURACY = 2_000
# 2**14 HyperLogLog registers give distinct counts with a standard error of 0.8 percent.
_SKETCH_BITS = 14


def filter_national_estimates(coverage: DataFrame) -> DataFrame:
    """Keep only national-level coverage estimates."""
    return coverage.filter(
        (F.col("coverage_category") == ESTIMATED) & F.isnull("district_id")
    )


def get_latest_coverage(coverage: DataFrame) -> DataFrame:
    """Deduplicate to the latest row per key, adding input count `n_rows` and per-year `row_no`."""
    required_keys = [*COUNTRY_YEAR, *MEASUREMENT_KEY]
    latest_df = get_max_row_per_key(
        coverage.dropna(subset=required_keys),
        [*required_keys, "district_id"],
        ["updated_at", "percentage", "targetnumber"],
        F.count("*").alias("n_rows"),
    )
    order = ["country_code", *MEASUREMENT_KEY, F.asc_nulls_last("district_id")]
    return with_row_number(latest_df, ["year"], order, "row_no").selectExpr(
        "year",
        "row_no",
        "country_code AS country",
        *MEASUREMENT_KEY,
        "district_id",
        "percentage",
        "targetnumber",
        "updated_at",
        "n_rows",
    )


def district_equity(coverage: DataFrame) -> DataFrame:
    """Summarise district coverage per country, year and vaccine, and join the national estimate."""
    group_keys = [*COUNTRY_YEAR, "vaccinecode"]
    districts = (
        coverage.filter(
            (F.col("coverage_category") == ADMINISTRATIVE) & F.isnotnull("district_id")
        )
        .dropna(subset=group_keys)
        .groupBy(*group_keys, "district_id")
        .agg(F.max("percentage").alias("percentage"))
    )
    district_stats = (
        compute_value_ranks(districts, group_keys, "percentage")
        .groupBy(*group_keys)
        .agg(
            F.sum("n_equal").alias("n_districts"),
            *(
                ranked_quantile("percentage", quantile).alias(name)
                for name, quantile in QUANTILES.items()
            ),
            F.expr(
                "sum(if(percentage >= 80, n_equal, 0)) / sum(n_equal) AS share_at_80"
            ),
        )
    )
    national_estimates = (
        filter_national_estimates(coverage)
        .groupBy(*group_keys)
        .agg(F.avg("percentage").alias("national_estimate"))
    )
    return district_stats.join(national_estimates, group_keys, "left")


def compute_dropout_rates(coverage: DataFrame) -> DataFrame:
    """Compute the DTP1-to-DTP3 dropout percentage and rank districts by it."""
    group_keys = [*COUNTRY_YEAR, "coverage_category"]
    doses = {"dtp1": FIRST_DOSE, "dtp3": THIRD_DOSE}
    max_exprs = (
        F.max(F.when(F.col("vaccinecode") == code, F.col("percentage"))).alias(name)
        for name, code in doses.items()
    )
    dropout_rates = materialize(
        coverage.filter(F.col("vaccinecode").isin(*doses.values()))
        .dropna(subset=group_keys)
        .groupBy(*group_keys, "district_id")
        .agg(*max_exprs)
        .filter("dtp1 > 0 AND dtp3 IS NOT NULL")
        .withColumn("dropout_pct", F.expr("100 * ((dtp1 - dtp3) / dtp1)"))
    )
    ranks = compute_value_ranks(
        dropout_rates.filter("district_id IS NOT NULL"), group_keys, "dropout_pct"
    )
    return dropout_rates.join(ranks, [*group_keys, "dropout_pct"], "left").selectExpr(
        *dropout_rates.columns,
        "if(district_id IS NULL, NULL, n_above + 1) AS district_rank",
    )


def find_source_discrepancies(coverage: DataFrame, tolerance: float = 10) -> DataFrame:
    """Find national figures where reported and estimated coverage differ by over `tolerance`."""
    sources = {
        "estimated": ESTIMATED,
        "administrative": ADMINISTRATIVE,
        "official": OFFICIAL,
    }
    max_exprs = (
        F.max(
            F.when(F.col("coverage_category") == category, F.col("percentage"))
        ).alias(name)
        for name, category in sources.items()
    )
    gap = F.expr("greatest(abs(administrative - estimated), abs(official - estimated))")
    return (
        coverage.filter("district_id IS NULL AND percentage >= 0")
        .dropna(subset=["country_code", "vaccinecode"])
        .groupBy(*COUNTRY_YEAR, "vaccinecode")
        .agg(*max_exprs)
        .withColumn("gap", gap)
        .filter(F.col("gap") > tolerance)
    )


def coverage_comparators(
    coverage: DataFrame, country_dim: DataFrame, years: Sequence[int] = COMPARATOR_YEARS
) -> DataFrame:
    """Compute mean coverage per vaccine and category, by country, region and income group."""
    # Pre-aggregate districts so that a country with many of them is not a hot key in the join.
    country_totals = (
        nullify_other_years(coverage.dropna(subset=MEASUREMENT_KEY), years)
        .groupBy(*COUNTRY_YEAR, *MEASUREMENT_KEY)
        .agg(F.sum("percentage").alias("total"), F.count("percentage").alias("n"))
    )
    mean = F.try_divide(F.sum("total"), F.sum("n"))
    enriched_df = country_totals.join(country_dim, "country_code")
    series = build_comparators(
        enriched_df, years, MEASUREMENT_KEY, n=F.sum("n"), mean=mean
    )
    return unnest_years(series).selectExpr(
        *MEASUREMENT_KEY,
        "level",
        "label",
        "year",
        "zeroifnull(value.n) n_values",
        "value.mean value",
    )


def estimate_coverage_quantiles(coverage: DataFrame) -> DataFrame:
    """Estimate coverage quantiles per vaccine, category and year using mergeable sketches."""
    estimates = F.percentile_approx(
        "percentage", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        coverage.dropna(subset=[*MEASUREMENT_KEY, "percentage"])
        .groupBy(*MEASUREMENT_KEY, "year")
        .agg(
            F.count("*").alias("n_values"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def _estimate_cardinality(sketch: Column) -> Column:
    # An unmerged sketch's estimate depends on insertion order. A self-union makes it depend only
    # on the set of values, so it is deterministic regardless of row order and partitioning.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def estimate_distinct_reporters(coverage: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct reporting countries and districts per vaccine."""
    reporter_hash = F.xxhash64("country_code", "district_id")
    yearly_sketches = (
        coverage.dropna(subset=["country_code", "vaccinecode", "percentage"])
        .groupBy("vaccinecode", "year")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(reporter_hash, _SKETCH_BITS).alias("sketch"),
        )
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("vaccinecode").orderBy("year")
    )
    return yearly_sketches.withColumn("to_date", cumulative_sketch).select(
        "vaccinecode",
        "year",
        "n_rows",
        _estimate_cardinality(F.col("sketch")).alias("reporters"),
        _estimate_cardinality(F.col("to_date")).alias("reporters_to_date"),
    )
