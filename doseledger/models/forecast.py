"""Forecast vaccine spending per infant.

Each country has only a few noisy observations, too few to fit its own trend. The model therefore
uses a smoothed level per country and one shared yearly drift, both on a log scale. Prediction
intervals come from backtesting the same method on the most recent known years.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseledger.functions.numbers import clamp, round_scaled
from doseledger.operators.series import Series
from doseledger.scratch import materialize
from doseledger.vocabulary import COUNTRY_YEAR

log = logging.getLogger(__name__)

LAST_REPORTED_YEAR = 2023

# Exponential decay factor: the weight of a year relative to the following year.
_DECAY = 0.6
# Clamp values to this distance from the country median to limit the effect of unit errors.
_OUTLIER_BOUND = math.log(1.6)
# Fallback interval half-width when there are too few backtest forecasts to estimate it.
_DEFAULT_SPREAD = 0.5
_MIN_BACKTEST_FORECASTS = 20
_BACKTEST_FORECASTS_PER_COUNTRY = 3
_MAX_EXPONENT = 700


def _quantile(value: Column | str, fraction: float) -> Column:
    # Rounding log values to three decimals bounds their cardinality, and so the aggregation buffer.
    return F.percentile(round_scaled(value, 3), fraction)


def _estimate_yearly_drift(history: DataFrame) -> float:
    change = F.col("logged") - Series("country_code").shifted("logged", -1)
    return (
        history.select(change.alias("change")).agg(_quantile("change", 0.5)).first()[0]
        or 0.0
    )


def _estimate_levels(history: DataFrame, origins: range, drift: float) -> DataFrame:
    """Estimate each country's `level` at each `origin` year, using only data up to that year."""
    origin_window = Series("country_code", "origin").whole
    drift_adjusted = F.col("logged") + drift * (F.col("origin") - F.col("year"))
    weight = F.pow(F.lit(_DECAY), F.col("latest") - F.col("year"))
    deviation = clamp(drift_adjusted - F.col("median"), -_OUTLIER_BOUND, _OUTLIER_BOUND)
    return (
        history.repartition("country_code")
        .withColumn("origin", F.explode(F.lit(list(origins))))
        .filter("year <= origin")
        .withColumn("median", F.median(drift_adjusted).over(origin_window))
        .withColumn("latest", F.max("year").over(origin_window))
        .groupBy("country_code", "origin")
        .agg(
            F.count("*").cast("int").alias("n_history"),
            (F.max("median") + F.sum(weight * deviation) / F.sum(weight)).alias(
                "level"
            ),
        )
    )


def _compute_backtest_error_bounds(
    levels: DataFrame, actuals: DataFrame, drift: float, coverage: float
) -> dict[int, tuple[float, float]]:
    """Return the bounds of the central `coverage` interval of backtest errors, by horizon."""
    error = F.col("logged") - F.col("level") - drift * F.col("ahead")
    tail_probability = (1 - coverage) / 2
    error_stats = (
        levels.join(actuals, "country_code")
        .withColumn("ahead", F.col("year") - F.col("origin"))
        .filter("ahead > 0")
        .groupBy("ahead")
        .agg(
            F.count("*"),
            _quantile(error, tail_probability),
            _quantile(error, 1 - tail_probability),
        )
    )
    return {
        years_ahead: (min(low, 0.0), max(high, 0.0))
        for years_ahead, count, low, high in error_stats.collect()
        if count >= _MIN_BACKTEST_FORECASTS
    }


def forecast_per_infant(
    mart: DataFrame,
    last_year: int = LAST_REPORTED_YEAR,
    horizon: int = 2,
    coverage: float = 0.8,
    min_history: int = 3,
) -> DataFrame:
    """Forecast the `horizon` years after `last_year`. Later data is only used to fill `actual`."""
    actuals = materialize(
        mart.select(*COUNTRY_YEAR, F.col("per_infant").alias("actual")).dropna()
    )
    history = actuals.filter(F.col("year") <= last_year).withColumn(
        "logged", F.ln("actual")
    )
    drift = _estimate_yearly_drift(history)
    first_origin = last_year - horizon - _BACKTEST_FORECASTS_PER_COUNTRY + 1
    levels = _estimate_levels(history, range(first_origin, last_year + 1), drift)
    levels = materialize(levels.filter(F.col("n_history") >= min_history))
    error_bounds = _compute_backtest_error_bounds(levels, history, drift, coverage)

    def build_forecast(years_ahead: int) -> Column:
        if years_ahead not in error_bounds:
            log.warning(
                "too few past forecasts %d years ahead, so the intervals are %.1f in logs",
                years_ahead,
                _DEFAULT_SPREAD,
            )
        low, high = error_bounds.get(years_ahead, (-_DEFAULT_SPREAD, _DEFAULT_SPREAD))
        log_forecast = F.col("level") + drift * years_ahead
        amounts = (
            F.exp(clamp(log_forecast + offset, -_MAX_EXPONENT, _MAX_EXPONENT)).alias(
                name
            )
            for name, offset in (("predicted", 0.0), ("lower", low), ("upper", high))
        )
        return F.struct(F.lit(last_year + years_ahead).alias("year"), *amounts)

    forecasts = F.inline(F.array(*map(build_forecast, range(1, horizon + 1))))
    return (
        levels.filter(F.col("origin") == last_year)
        .select("country_code", "n_history", forecasts)
        .join(actuals, COUNTRY_YEAR, "left")
        .select(*COUNTRY_YEAR, "n_history", "actual", "predicted", "lower", "upper")
    )
