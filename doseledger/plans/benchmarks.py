"""Cross-country comparisons built on the country-year mart."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doseledger.functions.numbers import has_multiple_values
from doseledger.operators.ordered import (
    agg_following,
    agg_preceding,
    ranked_quantile,
    compute_value_ranks,
    with_running_aggregates,
)
from doseledger.operators.reshape import stack_groups
from doseledger.operators.series import Series
from doseledger.plans.sustainability import share_band
from doseledger.scratch import materialize
from doseledger.vocabulary import UNKNOWN_LABEL

CORRELATED_MEASURES = ("dtp3", "gni", "gov_share", "per_infant")

_GROUP_KEYS = ["level", "label", "year"]


def _materialize_known_spending(mart: DataFrame) -> DataFrame:
    """Materialize the rows with a non-null `per_infant`.

    The value is used as a shuffle key. If recomputed after an executor loss, it could differ in
    its last bit, causing the row to be duplicated or dropped.
    """
    return materialize(mart.filter("per_infant IS NOT NULL"))


def _explode_group_levels(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Explode each row into one row per grouping level, dropping null labels."""
    groups = {
        name: {"label": F.lit("World") if name == "world" else name} for name in levels
    }
    return df.select("*", stack_groups("level", groups)).filter("label IS NOT NULL")


def compare_country_to_peers(mart: DataFrame) -> DataFrame:
    """Compare each country's spending per infant with its region and income group peer means."""
    countries = _materialize_known_spending(mart)
    weighted_spending = F.expr("per_infant * n_equal")
    # Sum the peers directly: subtracting a large outlier from the group total loses precision.
    peer_stats = compute_value_ranks(
        _explode_group_levels(countries, ["region", "gavi"]),
        _GROUP_KEYS,
        "per_infant",
        spent_below=agg_preceding("sum", weighted_spending),
        spent_above=agg_following("sum", weighted_spending),
    ).selectExpr(
        *_GROUP_KEYS,
        "per_infant",
        "n_below + n_equal + n_above - 1 AS n_peers",
        "try_divide(spent_below + per_infant * (n_equal - 1) + spent_above, n_peers) AS peer_mean",
        "n_above + 1 AS rank",
    )
    joined_df = countries
    for level in ("region", "gavi"):
        level_stats = peer_stats.filter(F.col("level") == level).selectExpr(
            f"label AS {level}",
            "year",
            "per_infant",
            f"struct(n_peers, peer_mean, rank) AS in_{level}",
        )
        joined_df = joined_df.join(level_stats, [level, "year", "per_infant"], "left")
    return joined_df.selectExpr(
        *countries.columns,
        "in_region.peer_mean AS region_peer_mean",
        "in_gavi.peer_mean AS gavi_peer_mean",
        "zeroifnull(in_region.n_peers) AS n_region_peers",
        "in_region.rank AS region_rank",
    )


def weighted_comparators(mart: DataFrame) -> DataFrame:
    """Compute mean, median and pooled spending per infant by region, income group and globally."""
    value_counts = (
        _explode_group_levels(
            _materialize_known_spending(mart), ["region", "gavi", "world"]
        )
        .groupBy(*_GROUP_KEYS, "per_infant")
        .agg(
            F.count("*").alias("n_equal"),
            F.sum("tev").alias("tev"),
            F.sum("infants").alias("infants"),
        )
    )
    ranks = with_running_aggregates(
        value_counts,
        _GROUP_KEYS,
        ["per_infant"],
        n_below=agg_preceding("sum", "n_equal"),
        n_above=agg_following("sum", "n_equal"),
    )
    return ranks.groupBy(*_GROUP_KEYS).agg(
        F.sum("n_equal").alias("n_countries"),
        F.expr("sum(per_infant * n_equal) / sum(n_equal) AS mean_per_infant"),
        ranked_quantile("per_infant", 0.5).alias("median_per_infant"),
        F.expr("sum(tev) / sum(infants) AS pooled_per_infant"),
    )


def compute_spending_gini(mart: DataFrame) -> DataFrame:
    """Compute the infant-weighted Gini coefficient of vaccine spending, by region and globally.

    In the sum of |xi - xj| over all pairs, a value is added once for each infant below it and
    subtracted once for each above, so running sums give the coefficient without a self-join.
    """
    value_counts = (
        _explode_group_levels(_materialize_known_spending(mart), ["region", "world"])
        .groupBy(*_GROUP_KEYS, "per_infant")
        .agg(F.count("*").alias("n_countries"), F.sum("infants").alias("infants"))
    )
    ranked_df = with_running_aggregates(
        value_counts,
        _GROUP_KEYS,
        ["per_infant"],
        below=agg_preceding("sum", "infants"),
        above=agg_following("sum", "infants"),
    )
    weighted_spending = F.expr("infants * per_infant")
    gini = F.sum(weighted_spending * F.expr("below - above")) / (
        F.sum("infants") * F.sum(weighted_spending)
    )
    return ranked_df.groupBy(*_GROUP_KEYS).agg(
        F.sum("n_countries").alias("n_countries"), gini.alias("gini")
    )


def share_band_transitions(mart: DataFrame) -> DataFrame:
    """Count the countries making each funding band transition between consecutive years."""
    origin_keys = ["gavi", "year", "from_band"]
    transitions = (
        mart.withColumn("to_band", share_band("gov_share"))
        .withColumn("from_band", Series("country_code").shifted("to_band", -1))
        .filter("from_band IS NOT NULL")
        .fillna(UNKNOWN_LABEL, ["gavi"])
        .groupBy(*origin_keys, "to_band")
        .agg(F.count("*").alias("n_countries"))
    )
    origin_total = F.sum("n_countries").over(Window.partitionBy(*origin_keys))
    return transitions.withColumn("probability", F.col("n_countries") / origin_total)


def _correlation(x: str, y: str) -> Column:
    # `F.corr` raises an error for a constant column under ANSI mode.
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def _when_fit_defined(x: str, y: str, statistic: Column) -> Column:
    return F.when(
        (F.count(x) >= 3) & has_multiple_values(x) & has_multiple_values(y), statistic
    )


def compute_indicator_correlations(
    mart: DataFrame, measures: Sequence[str] = CORRELATED_MEASURES
) -> DataFrame:
    """Compute yearly Pearson and Spearman correlations per measure pair where both are non-null."""
    pair_keys = ["year", "measure_a", "measure_b"]
    pair_structs = ", ".join(
        f"struct('{a}', '{b}', if({b} IS NULL, NULL, {a}), if({a} IS NULL, NULL, {b}))"
        for a, b in combinations(sorted(measures), 2)
    )
    observations = materialize(mart.select("year", *measures)).selectExpr(
        "year", f"inline(array({pair_structs})) AS (measure_a, measure_b, a, b)"
    )
    ranked_df = observations.filter("a IS NOT NULL")
    unpivoted_df = ranked_df.select(
        *pair_keys, stack_groups("side", {side: {"value": side} for side in "ab"})
    )
    ranks = compute_value_ranks(unpivoted_df, [*pair_keys, "side"], "value")
    for side in "ab":
        mean_ranks = ranks.filter(F.col("side") == side).selectExpr(
            *pair_keys,
            f"value AS {side}",
            f"n_below + (n_equal + 1) / 2 AS rank_{side}",
        )
        ranked_df = ranked_df.join(mean_ranks, [*pair_keys, side])
    correlations = ranked_df.groupBy(*pair_keys).agg(
        F.count("*").alias("n_countries"),
        _when_fit_defined("a", "b", _correlation("a", "b")).alias("pearson"),
        _when_fit_defined("a", "b", _correlation("rank_a", "rank_b")).alias("spearman"),
    )
    return (
        observations.select(*pair_keys)
        .distinct()
        .join(correlations, pair_keys, "left")
        .fillna(0, ["n_countries"])
    )


def fit_income_elasticity(mart: DataFrame) -> DataFrame:
    """Fit an OLS regression of log spending per infant on log national income for each region."""
    observations = mart.filter(
        "region IS NOT NULL AND per_infant IS NOT NULL AND gni > 0"
    ).selectExpr("region", "ln(gni) AS x", "ln(per_infant) AS y")
    regression_stats = {
        "intercept": F.regr_intercept("y", "x"),
        "elasticity": F.regr_slope("y", "x"),
        "r_squared": _correlation("x", "y") ** 2,
    }
    return observations.groupBy("region").agg(
        F.count("*").alias("n_rows"),
        *(
            _when_fit_defined("x", "y", statistic).alias(name)
            for name, statistic in regression_stats.items()
        ),
    )
