"""Regional estimates that account for sampling noise and changes in which countries report."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseledger.functions.numbers import clamp
from doseledger.operators.bootstrap import bootstrap_mean_intervals
from doseledger.operators.series import Series
from doseledger.vocabulary import LANDED_YEARS

_TREND_SCHEMA = (
    "region string, year int, base_year int, n_countries bigint, trend_index double"
)


def bootstrap_share_intervals(mart: DataFrame) -> DataFrame:
    """Average the government share (capped at 1) by region and year, with a 95% bootstrap CI."""
    shares = mart.withColumn("share", clamp("gov_share", high=1))
    intervals = bootstrap_mean_intervals(shares, ["region", "year"], "share")
    return intervals.withColumnsRenamed({"n": "n_countries", "mean": "mean_share"})


def _solve_year_effects(links: pd.DataFrame) -> pd.DataFrame:
    """Solve one region's normal equations, with the base year's effect fixed at zero."""
    years = links[links["year"] == links["other_year"]].sort_values(
        "year", ignore_index=True
    )
    overlap = (
        links.pivot(index="year", columns="other_year", values="overlap")
        .fillna(0)
        .to_numpy()
    )
    is_connected = np.linalg.matrix_power(overlap > 0, len(years))[0]
    is_estimated = is_connected & (years.index > 0)
    normal_matrix = (np.diag(years["n_countries"]) - overlap)[
        np.ix_(is_estimated, is_estimated)
    ]
    effects = np.where(is_connected, 0.0, np.nan)
    effects[is_estimated] = np.linalg.solve(
        normal_matrix, years["deviation"][is_estimated]
    )
    trend = years.assign(base_year=years["year"][0], trend_index=100 * np.exp(effects))
    return trend[["region", "year", "base_year", "n_countries", "trend_index"]]


def fit_composition_adjusted_trend(
    mart: DataFrame, years: Sequence[int] = LANDED_YEARS
) -> DataFrame:
    """Estimate each region's per-infant spending index, adjusted for which countries report.

    Fits log spending with country and year fixed effects. Demeaning by country eliminates the
    country effects, leaving a small system with one equation per year. Years not connected to the
    region's first year through a chain of shared countries have no index.
    """
    country_window = Series("region", "country_code").whole
    log_spending = F.ln("per_infant")
    return (
        mart.where(F.col("year").isin(*years))
        .dropna(subset=["region", "per_infant"])
        .select(
            "region",
            "year",
            (log_spending - F.avg(log_spending).over(country_window)).alias(
                "deviation"
            ),
            F.collect_list("year").over(country_window).alias("reported"),
        )
        .withColumn("other_year", F.explode("reported"))
        .groupBy("region", "year", "other_year")
        .agg(
            F.count("*").alias("n_countries"),
            F.sum(1 / F.size("reported")).alias("overlap"),
            F.sum("deviation").alias("deviation"),
        )
        .groupBy("region")
        .applyInPandas(_solve_year_effects, _TREND_SCHEMA)
    )
