"""Arithmetic with explicit handling of nulls, zeros and infinities.

Null is the only missing value in the library. Spark propagates NaN through means and orders it
above all other values, so any expression that can produce NaN is wrapped in `nan_to_null`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Coerce a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def finite(value: Column | str, otherwise: float | None = None) -> Column:
    """Replace positive and negative infinity with `otherwise`."""
    return F.when(F.abs(value) == math.inf, F.lit(otherwise)).otherwise(
        as_column(value)
    )


def divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning infinity for nonzero / 0 and null for undefined results.

    The infinity has the numerator's sign. Use `F.try_divide` if a zero divisor should give null.
    """
    zero_divisor_case = F.when(
        as_column(denominator) == 0, as_column(numerator) * math.inf
    )
    return nan_to_null(
        zero_divisor_case.otherwise(F.try_divide(numerator, denominator))
    )


def round_scaled(value: Column | str, digits: int) -> Column:
    """Round an intermediate value: scale, round half to even, then unscale. 2.675 gives 2.68."""
    scale = float(10**digits)
    return F.rint(as_column(value) * scale) / scale


def round_published(
    value: Column | str, digits: int = 2, percent: bool = False
) -> Column:
    """Round a final result half to even using its exact binary value. 2.675 gives 2.67.

    `percent` multiplies by 100 first. Spark's `round` and `bround` use the shortest decimal
    representation instead, and give a different result for about half of all ties.
    """
    value = as_column(value) * 100 if percent else as_column(value)
    rounded = F.replace(F.format_number(value, digits), F.lit(",")).try_cast("double")
    # Infinity is formatted as a symbol that does not parse, so it falls through unchanged.
    return F.coalesce(rounded, value)


def assign_band(
    value: Column | str,
    edges: Sequence[float],
    codes: Sequence[int],
    null_code: int = 0,
) -> Column:
    """Return the code of the first band whose upper edge is greater than or equal to the value.

    Values above every edge get the last code, and nulls get `null_code`.
    """
    if len(codes) != len(edges) + 1 or list(edges) != sorted(edges):
        raise ValueError("bands need ascending edges and one more code than edges")
    value = as_column(value)
    band_expr = F.when(value.isNull(), null_code)
    for edge, code in zip(edges, codes):
        band_expr = band_expr.when(value <= edge, code)
    return band_expr.otherwise(codes[-1])


def clamp(
    value: Column | str, low: float = -math.inf, high: float = math.inf
) -> Column:
    """Clamp the value to [low, high]. Unlike `least` and `greatest`, this preserves nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def has_multiple_values(value: Column | str) -> Column:
    """Aggregate: return whether the group has multiple distinct values. Exact, unlike variance."""
    return F.min(value) < F.max(value)
