"""Window expressions for annual time series.

Inputs must have one row per series and year. Window size is then bounded by the number of years,
regardless of how many rows the series had before aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from doseledger.functions.numbers import as_column, divide
from doseledger.operators.ordered import agg_following, with_running_aggregates


class Series:
    """Annual time series partitioned by the `keys` columns and ordered by `year`."""

    def __init__(self, *keys: str):
        self.whole: WindowSpec = Window.partitionBy(*keys)
        self.in_order: WindowSpec = self.whole.orderBy("year")

    def years(self, start: int, end: int) -> WindowSpec:
        """Return a window from `start` to `end` calendar years relative to the current row."""
        return self.in_order.rangeBetween(start, end)

    def shifted(self, value: Column | str, offset: int) -> Column:
        """Return the value `offset` years later (earlier if negative); null for a missing year."""
        return F.max(value).over(self.years(offset, offset))

    def in_year(self, value: Column | str, year: int) -> Column:
        """Return the value for `year` on every row of the series."""
        return F.max(F.when(F.col("year") == year, as_column(value))).over(self.whole)

    def index_to_first(self, value: Column | str, since: int | None = None) -> Column:
        """Return the value as a percentage of the earliest row's value, even if that is null.

        Years before `since`, if given, are excluded from the base and get a null index.
        """
        eligible_year = F.col("year")
        if since is not None:
            eligible_year = F.when(eligible_year >= since, eligible_year)
        base = F.min_by(value, eligible_year).over(self.whole)
        return F.when(eligible_year.isNotNull(), 100 * divide(value, base))

    def filled_forward(self, value: Column | str) -> Column:
        """Forward-fill nulls with the most recent non-null value."""
        return F.last(value, ignorenulls=True).over(self.in_order)

    def filled_backward(self, value: Column | str) -> Column:
        """Backward-fill nulls with the next non-null value."""
        return F.last(value, ignorenulls=True).over(self.whole.orderBy(F.desc("year")))

    def interpolated(self, value: Column | str) -> Column:
        """Fill nulls by linear interpolation between the surrounding non-null values."""
        value, year = as_column(value), F.col("year")
        observed_year = F.when(value.isNotNull(), year)
        prev_year = self.filled_forward(observed_year)
        next_year = self.filled_backward(observed_year)
        prev_value = self.filled_forward(value)
        next_value = self.filled_backward(value)
        return F.coalesce(
            value,
            prev_value
            + (next_value - prev_value)
            * F.try_divide(year - prev_year, next_year - prev_year),
        )


def fill_from_next_entity(
    df: DataFrame, by: Sequence[str], entity_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Backward-fill across entities, adding the source entity and value as struct `output_col`.

    `df` must have one row per entity within each `by` group.
    """
    current_entry = F.when(
        F.col(value_col).isNotNull(), F.struct(entity_col, value_col)
    )
    with_next_df = with_running_aggregates(
        df, by, [entity_col], **{output_col: agg_following("min", current_entry)}
    )
    return with_next_df.withColumn(
        output_col, F.coalesce(current_entry, F.col(output_col))
    )
