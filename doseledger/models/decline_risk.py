"""Predict the risk that a country's third-dose (DTP3) coverage declines in the following year."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doseledger.functions.numbers import clamp, round_scaled
from doseledger.operators.series import Series
from doseledger.scratch import materialize
from doseledger.vocabulary import COUNTRY_YEAR

LAST_TRAINING_YEAR = 2022
DECLINE_THRESHOLD_POINTS = 3


def _build_features() -> list[Column]:
    """Build features from data up to each row's year, clamped to limit the effect of bad values."""
    series = Series("country_code")
    prior_years = series.in_order.rowsBetween(Window.unboundedPreceding, -1)

    def subtract_prior_median(value: Column, bound: float) -> Column:
        return clamp(value - F.percentile(value, 0.5).over(prior_years), -bound, bound)

    log_spending = F.ln("per_infant")
    log_income = series.filled_forward(F.ln("gni"))
    gov_share = series.filled_forward(clamp("gov_share", high=1))
    return [
        F.log1p(100 - clamp("dtp3", 0, 100)),
        F.col("dtp3") < 2 * DECLINE_THRESHOLD_POINTS,
        subtract_prior_median(F.col("dtp3"), 10),
        subtract_prior_median(log_spending, 0.7),
        clamp(log_spending - series.shifted(log_spending, -1), -0.7, 0.7),
        log_income,
        log_income.isNull(),
        gov_share,
        gov_share.isNull(),
    ]


def predict_decline_risk(
    mart: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Train a logistic regression on data through `last_training_year` and score later years.

    `declined` indicates whether coverage fell by 3 or more points the next year (null if unknown).
    """
    decline = F.col("dtp3") - Series("country_code").shifted("dtp3", 1)
    features = F.array(
        *(F.zeroifnull(feature.cast("double")) for feature in _build_features())
    )
    examples = materialize(
        mart.select(
            *COUNTRY_YEAR,
            "dtp3",
            (decline >= DECLINE_THRESHOLD_POINTS).alias("declined"),
            features.alias("x"),
        ).filter("dtp3 IS NOT NULL")
    ).withColumns(
        {"features": array_to_vector(F.col("x")), "label": F.expr("double(declined)")}
    )
    train_df = examples.filter(
        (F.col("year") <= last_training_year) & F.isnotnull("declined")
    )
    scoring_df = examples.filter(F.col("year") > last_training_year)

    n_train, n_declined = train_df.agg(F.count("*"), F.count_if("declined")).first()
    if 0 < n_declined < n_train:
        model = LogisticRegression(regParam=0.01, tol=1e-5).fit(train_df)
        # Score manually: the model references its session, which can no longer be serialized to
        # tasks once it has observed a metric.
        weights = enumerate(model.coefficients.toArray().tolist())
        margin = (
            sum(F.col("x")[index] * weight for index, weight in weights)
            + model.intercept
        )
        # Round because the last digits depend on task completion order.
        risk = round_scaled(1 / (1 + F.exp(-margin)), 6)
    else:
        risk = F.lit((n_declined + 1) / (n_train + 2))
    return scoring_df.select(*COUNTRY_YEAR, "dtp3", "declined", risk.alias("risk"))
