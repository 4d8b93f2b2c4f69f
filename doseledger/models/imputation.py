"""Impute the government shares and health accounts that countries did not report."""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseledger.functions.numbers import clamp, round_scaled
from doseledger.operators.gaussian import with_conditional_expectations
from doseledger.operators.reshape import (
    collect_distinct_values,
    stack_groups,
    union_all,
)
from doseledger.scratch import materialize
from doseledger.session import run_concurrently
from doseledger.vocabulary import COUNTRY_YEAR, FINANCE_INDICATORS

# Per capita income knots for the piecewise linear fit of government share.
_INCOME_KNOTS = (1_000, 3_000, 8_000, 20_000)
_LABEL_HASH_BUCKETS = 256
_DEFAULT_SHARE = 0.5


def _with_share_features(mart: DataFrame) -> DataFrame:
    """Add `features`. Categoricals are hashed so model size is independent of their cardinality."""
    log_income = F.ln("gni")
    numeric = [
        F.zeroifnull(log_income),
        *(
            F.greatest(log_income - math.log(knot), F.lit(0.0))
            for knot in _INCOME_KNOTS
        ),
        log_income.isNull().cast("double"),
        F.zeroifnull("year").cast("double"),
    ]
    # Income group is more informative when income is missing, so cross it with the null indicator.
    categorical = F.array(
        F.concat_ws(":", F.lit("region"), "region"),
        F.concat_ws(":", F.lit("gavi"), log_income.isNull().cast("string"), "gavi"),
    )
    input_df = mart.withColumns(
        {"numbers": array_to_vector(F.array(*numeric)), "labels": categorical}
    )
    hashing_tf = HashingTF(
        numFeatures=_LABEL_HASH_BUCKETS, inputCol="labels", outputCol="buckets"
    )
    assembler = VectorAssembler(inputCols=["numbers", "buckets"], outputCol="features")
    return assembler.transform(hashing_tf.transform(input_df))


def impute_government_share(mart: DataFrame, n_folds: int = 5) -> DataFrame:
    """Predict each row's government share from income, region, income group and year.

    Countries are split into folds, and each fold is predicted by a regression trained on the rest.
    A country's own shares never leak into its predictions, so the errors are out-of-sample.
    """
    examples = materialize(
        mart.withColumns(
            {
                "observed": clamp("gov_share", high=1),
                "fold": F.pmod(F.xxhash64("country_code"), F.lit(n_folds)),
            }
        )
    )
    labeled_folds = set(
        collect_distinct_values(examples.dropna(subset=["observed"]), "fold")
    )
    features_df = _with_share_features(examples) if labeled_folds else examples

    def predict_fold(fold: int) -> DataFrame:
        holdout_df = features_df.filter(F.col("fold") == fold)
        if not labeled_folds - {fold}:
            return holdout_df.withColumn("prediction", F.lit(_DEFAULT_SHARE))
        train_df = features_df.filter((F.col("fold") != fold) & F.isnotnull("observed"))
        regression = LinearRegression(
            labelCol="observed", regParam=1e-3, solver="normal"
        )
        return regression.fit(train_df).transform(holdout_df)

    predicted = round_scaled(clamp("prediction", 0, 1), 6)
    return union_all(
        run_concurrently(mart.sparkSession, predict_fold, range(n_folds))
    ).select(
        *COUNTRY_YEAR,
        "observed",
        predicted.alias("predicted"),
        F.coalesce("observed", predicted).alias("filled"),
        F.isnull("observed").alias("is_imputed"),
    )


def _pivot_health_accounts(
    finance: DataFrame, gni: DataFrame, indicators: Sequence[str]
) -> DataFrame:
    """Pivot `finance` to one row per country and year, with a column per indicator plus `gni`."""
    means = (
        F.expr(f"avg(value) FILTER (WHERE indcode = '{code}') AS {code}")
        for code in indicators
    )
    income = gni.groupBy(*COUNTRY_YEAR).agg(F.avg("constant_gni_2015_usd").alias("gni"))
    accounts = finance.dropna(subset=COUNTRY_YEAR).groupBy(*COUNTRY_YEAR).agg(*means)
    return accounts.join(income, COUNTRY_YEAR, "left")


def impute_health_accounts(
    finance: DataFrame,
    gni: DataFrame,
    indicators: Sequence[str] = FINANCE_INDICATORS,
    coverage: float = 0.9,
) -> DataFrame:
    """Return every indicator per country and year in `finance`, with intervals for imputed values.

    On a log scale, each value is modeled as a country level plus a yearly deviation. A missing
    level is inferred from the country's other levels, and a missing deviation from the year and
    its other deviations. If a country has only ever reported zero, zero is imputed.
    """
    measures = [*indicators, "gni"]
    accounts = materialize(_pivot_health_accounts(finance, gni, indicators))
    country_stats = materialize(
        accounts.groupBy("country_code").agg(
            F.avg("year").alias("middle_year"),
            *(F.avg(F.ln(name)).alias(f"{name}_level") for name in measures),
            *(F.count(F.ln(code)).alias(f"{code}_years") for code in indicators),
            *(F.expr(f"max({code}) <= 0 AS {code}_nil") for code in indicators),
        )
    )
    levels = with_conditional_expectations(
        country_stats, [f"{name}_level" for name in measures]
    )
    deviations = {
        f"{name}_off": F.expr(f"ln({name}) - {name}_level") for name in measures
    }
    deviations["year_off"] = F.expr("year - middle_year")
    estimates = with_conditional_expectations(
        accounts.join(levels, "country_code").withColumns(deviations), list(deviations)
    )

    def impute_indicator(code: str) -> dict[str, Column | str]:
        # Include the level's sampling variance, which is larger when it is based on few years.
        noise_variance = (
            f"{code}_off_variance * (1 + zeroifnull(try_divide(1, {code}_years)))"
        )
        point_estimate = f"exp({code}_level_expected + {code}_off_expected)"
        return {
            "observed": code,
            "filled": F.expr(f"coalesce({code}, if({code}_nil, 0, {point_estimate}))"),
            "variance": F.expr(
                f"if({code} IS NULL, {code}_level_variance + {noise_variance}, 0)"
            ),
        }

    unpivoted = stack_groups(
        "indcode", {code: impute_indicator(code) for code in indicators}
    )
    interval_factor = F.exp(
        NormalDist().inv_cdf((1 + coverage) / 2) * F.sqrt("variance")
    )
    return estimates.select(*COUNTRY_YEAR, unpivoted).select(
        *COUNTRY_YEAR,
        "indcode",
        "observed",
        "filled",
        (F.col("filled") / interval_factor).alias("lower"),
        (F.col("filled") * interval_factor).alias("upper"),
        F.isnull("observed").alias("is_imputed"),
    )
