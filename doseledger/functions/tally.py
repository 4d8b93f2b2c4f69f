"""Exact means of rounded values.

Values with three decimal places often average to an exact rounding tie at two, where floating-point
summation order would determine the published digit. The partial aggregates in this module sum
scaled integers instead, so the mean is independent of partitioning. They can also be weighted and
merged, which lets a report pre-aggregate each input before a join.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from doseledger.functions.numbers import as_column, nan_to_null

INTEGER_DECIMAL_TYPE = "decimal(38,0)"
_MAX_EXACT_DOUBLE_INT = float(2**53)
_FRACTION_DIGITS = 22


@dataclass(frozen=True)
class _Sums:
    """Base class for partial aggregates whose fields are all sums over the same values."""

    @classmethod
    def from_column(cls, struct: Column | str) -> Self:
        """Unpack an aggregate from a struct column created by `to_column`."""
        struct = as_column(struct)
        return cls(*(struct[field.name] for field in fields(cls)))

    def to_column(self, name: str) -> Column:
        """Pack this aggregate into a struct column."""
        return F.struct(
            *(expr.alias(field) for field, expr in vars(self).items())
        ).alias(name)

    def repeated(self, weight: Column | str) -> Self:
        """Scale this aggregate as if each value occurred `weight` times."""
        weight = as_column(weight)
        return type(self)(*(expr * weight for expr in vars(self).values()))

    def merged(self) -> Self:
        """Aggregate: merge the group's partial aggregates by summing each field."""
        return type(self)(*map(F.sum, vars(self).values()))


@dataclass(frozen=True)
class SumCount(_Sums):
    """A partial aggregate that represents a sum and count as three column expressions.

    `units` is the fixed-point sum, in units of the last decimal place. `excess` is the
    floating-point sum of values that overflow it, including infinities. `n` is the non-null count.
    """

    units: Column
    excess: Column
    n: Column

    @classmethod
    def of(cls, value: Column | str, digits: int) -> SumCount:
        """Create an aggregate from one value, rounded half to even to `digits` decimal places."""
        value = as_column(value)
        units = F.rint(value * float(10**digits)).try_cast("bigint")
        excess = F.when(units.isNull(), value)
        return cls(
            units.cast(INTEGER_DECIMAL_TYPE), excess, value.isNotNull().cast("bigint")
        )

    def mean(self, digits: int) -> Column:
        """Return the mean as the nearest double, treating `units` as having a scale of `digits`.

        The result is null if there are no non-null values, or if they include both +inf and -inf.
        """
        count = self.n.cast("double")
        total = F.zeroifnull(self.units.cast("double"))
        divisor = count * float(10**digits)
        # A single division of exactly representable operands is correctly rounded.
        exact_part = F.when(
            (total == 0) | (F.greatest(F.abs(total), divisor) < _MAX_EXACT_DOUBLE_INT),
            F.try_divide(total, divisor),
        ).otherwise(_decimal_mean(self.units, self.n, digits))
        return nan_to_null(exact_part + F.zeroifnull(F.try_divide(self.excess, count)))


@dataclass(frozen=True)
class SumCountOfMeans(_Sums):
    """A partial aggregate of `SumCount` means, which are rarely whole fixed-point units.

    `units` sums the integer parts and `fractions` sums the fractional parts, each rounded to 22
    decimal places. The mean rounding error is at most half a unit in the last place, so dropping
    that digit recovers the exact result when it terminates, which includes every rounding tie.
    """

    units: Column
    fractions: Column
    excess: Column
    n: Column

    @classmethod
    def of(cls, sum_count: SumCount) -> SumCountOfMeans:
        """Create an aggregate whose single value is the mean of `sum_count`."""
        units, remainder = _floor_divmod(sum_count.units, sum_count.n)
        fraction = F.try_divide(
            _scale_by_power_of_ten(remainder, _FRACTION_DIGITS), sum_count.n
        ).cast(INTEGER_DECIMAL_TYPE)
        return cls(
            units,
            fraction,
            F.try_divide(sum_count.excess, sum_count.n),
            (sum_count.n > 0).cast("bigint"),
        )

    def mean(self, digits: int) -> Column:
        """Return the mean of means, treating `units` as having a scale of `digits`."""
        units, remainder = _floor_divmod(self.units, self.n)
        fraction_sum = (
            _scale_by_power_of_ten(remainder, _FRACTION_DIGITS) + self.fractions
        )
        fraction = F.try_divide(fraction_sum, self.n * 10).cast(INTEGER_DECIMAL_TYPE)
        scale = _FRACTION_DIGITS - 1
        mean_str = F.concat(
            F.try_add(_scale_by_power_of_ten(units, scale), fraction),
            F.lit(f"E-{scale + digits}"),
        )
        # If the scaled mean overflows, its fractional part is below double precision anyway.
        exact_part = F.coalesce(
            mean_str.cast("double"), units.cast("double") / 10**digits, F.lit(0.0)
        )
        return nan_to_null(
            exact_part + F.try_divide(F.zeroifnull(self.excess), self.n.cast("double"))
        )


def _floor_divmod(dividend: Column, divisor: Column) -> tuple[Column, Column]:
    """Return the floor quotient and remainder of two integers, or nulls if `divisor` is zero."""
    remainder = F.pmod(dividend, F.nullifzero(divisor))
    return (
        F.try_divide(dividend - remainder, divisor).cast(INTEGER_DECIMAL_TYPE),
        remainder,
    )


def _scale_by_power_of_ten(value: Column, exponent: int) -> Column:
    return F.try_multiply(value, F.lit(f"1E{exponent}").cast(INTEGER_DECIMAL_TYPE))


def _decimal_mean(units: Column, n: Column, digits: int) -> Column:
    """Compute the mean in decimal arithmetic for sums a double cannot represent exactly.

    Spark keeps six decimal places of the quotient, so the sum is first scaled by the largest power
    of ten that fits. Parsing the quotient from a string undoes the scaling without double rounding.
    """
    exponent = F.greatest(
        F.least(F.lit(38), 31 + F.length(n)) - F.length(units), F.lit(0)
    )
    scaled_sum = F.concat_ws("E", units, exponent).try_cast(INTEGER_DECIMAL_TYPE)
    return F.concat(F.try_divide(scaled_sum, n), F.lit("E-"), exponent + digits).cast(
        "double"
    )
