"""Detect persistent level shifts in economic series, e.g. a new currency or a rebased deflator."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doseledger.functions.numbers import finite
from doseledger.operators.series import Series
from doseledger.plans.macro import SERIES_KEY

# Converts a median absolute deviation to a standard deviation, assuming Gaussian noise.
_MAD_TO_STDDEV = 1.4826
_MIN_YEARS = 8


def detect_level_shifts(
    df: DataFrame, min_score: float = 8, min_factor: float = 1.5, window_size: int = 3
) -> DataFrame:
    """Return the years in which a series shifts to a new level and stays there.

    Non-negative series are compared by ratio, excluding zeros, and all others by difference. After
    detrending by the median yearly change, the `window_size` values starting at the break must all
    be above, or all below, the `window_size` values before it. The gap between the two windows must
    be at least `min_score` times the series' noise and, for ratios, at least `min_factor`. This
    excludes single outliers and steady inflation. `shift` is the change as a ratio or a difference.
    """
    series = Series(*SERIES_KEY)
    series_window = series.whole
    ordered_window = series.in_order
    # Order the first window so that the others can reuse its sort.
    all_years = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    before = ordered_window.rowsBetween(-window_size, -1)
    after = ordered_window.rowsBetween(0, window_size - 1)
    by_ratio = F.col("by_ratio")
    level = F.col("level")
    detrended = F.col("flat")
    slope = (level - F.lag(level).over(ordered_window)) / (
        F.col("year") - F.lag("year").over(ordered_window)
    )
    shift = detrended - F.lag(detrended).over(ordered_window)
    gap = F.greatest(
        F.min(detrended).over(after) - F.max(detrended).over(before),
        F.min(detrended).over(before) - F.max(detrended).over(after),
    )
    has_enough_data = (
        (F.count("*").over(series_window) >= _MIN_YEARS)
        & (F.count("*").over(before) >= 2)
        & (F.count("*").over(after) >= 2)
    )
    # Assume at least 1% noise, even for a perfectly smooth series.
    noise_floor = 0.01 * F.when(by_ratio, 1).otherwise(
        F.avg(F.abs("value")).over(series_window)
    )
    mad = F.median(F.abs(F.col("step") - F.col("drift"))).over(series_window)
    scored = (
        df.filter(finite("value").isNotNull())
        .withColumn("by_ratio", F.min("value").over(all_years) >= 0)
        .withColumn("level", F.when(by_ratio, F.ln("value")).otherwise(F.col("value")))
        .filter(level.isNotNull())
        .withColumn("step", slope)
        .withColumn("drift", F.median("step").over(series_window))
        .withColumn("flat", level - F.col("drift") * F.col("year"))
        .select(
            *SERIES_KEY,
            "year",
            F.lag("value").over(ordered_window).alias("value_before"),
            F.col("value").alias("value_after"),
            F.when(by_ratio, "ratio").otherwise("difference").alias("kind"),
            F.when(by_ratio, F.exp(shift)).otherwise(shift).alias("shift"),
            F.when(has_enough_data, gap).alias("gap"),
            F.greatest(_MAD_TO_STDDEV * mad, noise_floor).alias("noise"),
        )
        .withColumn("score", F.try_divide("gap", "noise"))
    )
    is_large_enough = (F.col("kind") == "difference") | (
        F.col("gap") >= math.log(min_factor)
    )
    return scored.filter(is_large_enough & (F.col("score") >= min_score)).drop(
        "gap", "noise"
    )
