"""Group-wise row selection and filtering without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's maximum row by the `order_by` columns, plus any extra `aggregates`.

    Nulls rank lowest, and the remaining columns break ties. Unlike a window, an aggregate reduces
    a hot key to one row per task before the shuffle and works on streaming DataFrames. Spark uses
    sort-based aggregation here, which is fastest with the highest-cardinality key first.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_row"), *aggregates
    )
    return max_rows.select("*", "_row.*").drop("_row")


def filter_by_group_size(
    df: DataFrame, keys: Sequence[str], min_rows: int
) -> DataFrame:
    """Keep rows in groups with at least `min_rows` rows. Rows with a null key are dropped."""
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    return df.join(group_sizes.filter(F.col("_size") >= min_rows), list(keys), "semi")


def exclude_value(df: DataFrame, columns: Sequence[str], value: object) -> DataFrame:
    """Drop rows where any of `columns` equals `value`. Unlike `!=`, this keeps nulls."""
    for column in columns:
        df = df.filter(~F.col(column).eqNullSafe(value))
    return df
