"""Queries that return model-based estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doseledger.models import decline_risk, forecast, imputation, peers, regions
from doseledger.plans.mart import country_year_mart
from doseledger.sources.tables import Tables


def _load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = country_year_mart(Tables(spark, data_dir), peers.PROFILE_MEASURES)
    return peers.build_country_profiles(mart)


def nearest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's five nearest peers by financing, income and coverage."""
    return peers.find_nearest_peers(_load_profiles(spark, data_dir))


def peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster countries into five groups by financing, income and coverage."""
    return peers.cluster_peers(_load_profiles(spark, data_dir))


def comparator_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regional mean government shares with bootstrap intervals to quantify uncertainty."""
    mart = country_year_mart(Tables(spark, data_dir), ["region", "gov_share"])
    return regions.bootstrap_share_intervals(mart)


def composition_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each region's spending trend, controlling for which countries report each year."""
    mart = country_year_mart(Tables(spark, data_dir), ["region", "per_infant"])
    return regions.fit_composition_adjusted_trend(mart)


def forecast_vaccine_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's spending per infant two years ahead, with prediction intervals."""
    return forecast.forecast_per_infant(
        country_year_mart(Tables(spark, data_dir), ["per_infant"])
    )


def coverage_decline_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a country's third-dose coverage falls in the following year."""
    mart = country_year_mart(
        Tables(spark, data_dir), ["dtp3", "per_infant", "gov_share", "gni"]
    )
    return decline_risk.predict_decline_risk(mart)


def impute_government_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the government-funded share per country-year, imputing unreported values."""
    mart = country_year_mart(
        Tables(spark, data_dir), ["region", "gavi", "gni", "gov_share"]
    )
    return imputation.impute_government_share(mart)


def impute_health_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all finance indicators per country-year, imputing missing values with intervals."""
    tables = Tables(spark, data_dir)
    return imputation.impute_health_accounts(tables.finance, tables.gni_constant)
