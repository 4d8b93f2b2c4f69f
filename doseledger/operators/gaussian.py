"""Impute missing values in a few numeric columns using a multivariate normal model.

Rows with the same missingness pattern share one regression. A single pass aggregates sums of
cross-products per pattern, expectation-maximisation (EM) runs on those sufficient statistics, and
the regression coefficients are joined back on the pattern. There are at most 2**d patterns for d
columns, regardless of the row count.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

_MAX_COLUMNS = 12
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6
# Weight of the diagonal covariance prior, in pseudo-observations. It keeps the covariance
# invertible, but must be small to preserve near-exact relationships such as a total and its parts.
_PRIOR_ROWS = 0.01


def _seen(pattern: int, size: int) -> np.ndarray:
    return (pattern >> np.arange(size) & 1).astype(bool)


def _compute_conditional_params(
    pattern: int, mean: np.ndarray, covariance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix mapping (1, observed values) to expectations, and the error covariance."""
    mask = _seen(pattern, len(mean))
    slopes = np.zeros_like(covariance)
    slopes[:, mask] = np.linalg.solve(
        covariance[np.ix_(mask, mask)], covariance[mask]
    ).T
    return (
        np.column_stack([mean - slopes @ mean, slopes]),
        covariance - slopes @ covariance,
    )


def _fit_gaussian(
    products: Mapping[int, np.ndarray], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the mean and covariance by EM from per-pattern cross-product sums of (1, values)."""
    totals = sum(products.values())
    counts = sum(
        sums[0, 0] * _seen(pattern, size) for pattern, sums in products.items()
    )
    mean = totals[0, 1:] / np.maximum(counts, 1)
    variances = np.diag(totals)[1:] / np.maximum(counts, 1) - mean**2
    covariance = prior = np.diag(np.maximum(variances, _TOLERANCE))
    n = totals[0, 0]
    for _ in range(_MAX_ITERATIONS):
        sum_x = np.zeros(size)
        sum_xx = np.zeros((size, size))
        for pattern, sums in products.items():
            weights, error_covariance = _compute_conditional_params(
                pattern, mean, covariance
            )
            sum_x += weights @ sums[0]
            sum_xx += weights @ sums @ weights.T + sums[0, 0] * error_covariance
        mean, previous_covariance = sum_x / n, covariance
        scatter = (sum_xx + sum_xx.T) / 2 - n * np.outer(mean, mean)
        covariance = (scatter + _PRIOR_ROWS * prior) / (n + _PRIOR_ROWS)
        if np.abs(covariance - previous_covariance).max() < _TOLERANCE:
            break
    else:
        log.warning(
            "the joint model has not converged after %d iterations", _MAX_ITERATIONS
        )
    return mean, covariance


def with_conditional_expectations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `<column>_expected` and `<column>_variance`, conditional on each row's observed values.

    An observed value is its own expectation, with zero variance. Both outputs are null for a
    column that is null in every row.
    """
    size = len(columns)
    if size > _MAX_COLUMNS:
        raise ValueError(f"at most {_MAX_COLUMNS} columns can be filled jointly")
    bit_exprs = (
        f"if({name} IS NULL, 0, {2**index})" for index, name in enumerate(columns)
    )
    with_pattern_df = rows.withColumn("_pattern", F.expr(" + ".join(bit_exprs)))
    terms = ["1D", *(f"zeroifnull({name})" for name in columns)]
    upper_indices = np.triu_indices(size + 1)
    sums_sql = ", ".join(
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(*upper_indices)
    )
    pattern_stats_df = with_pattern_df.groupBy("_pattern").agg(
        F.expr(f"array({sums_sql})")
    )
    products = {}
    for pattern, values in sorted(pattern_stats_df.collect()):
        products[pattern] = np.zeros((size + 1, size + 1))
        products[pattern][upper_indices] = products[pattern].T[upper_indices] = values

    fitted_params = _fit_gaussian(products, size) if products else None
    regressions = [
        _compute_conditional_params(pattern, *fitted_params) for pattern in products
    ]
    regression_table = pa.table(
        {
            "_pattern": pa.array(products, pa.int32()),
            "_weights": pa.array(
                [coef.ravel() for coef, _ in regressions], pa.list_(pa.float64())
            ),
            "_errors": pa.array(
                [np.diag(cov) for _, cov in regressions], pa.list_(pa.float64())
            ),
        }
    )
    new_columns = {}
    for index, name in enumerate(columns):
        observed = F.lit(any(pattern >> index & 1 for pattern in products))
        weighted = (
            f"_weights[{index * len(terms) + j}] * {term}"
            for j, term in enumerate(terms)
        )
        new_columns[f"{name}_expected"] = F.when(observed, F.expr(" + ".join(weighted)))
        new_columns[f"{name}_variance"] = F.when(
            observed, F.expr(f"greatest(_errors[{index}], 0)")
        )
    regressions_df = F.broadcast(rows.sparkSession.createDataFrame(regression_table))
    result_df = with_pattern_df.join(regressions_df, "_pattern").withColumns(
        new_columns
    )
    return result_df.drop(*regression_table.column_names)
