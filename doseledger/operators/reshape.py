"""DataFrame reshaping: pivoting, unpivoting, unions and dropping columns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseledger.functions.numbers import as_column
from doseledger.schemas import quoted
from doseledger.session import get_shuffle_partitions

BY_CODE = "by_code"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, null-filling missing columns and widening numeric types."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def drop_matching_columns(df: DataFrame, *patterns: str) -> DataFrame:
    """Drop columns whose name fully matches a regex. Patterns with no match are ignored."""
    return df.drop(
        *(
            name
            for name in df.columns
            if any(re.fullmatch(pattern, name) for pattern in patterns)
        )
    )


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Collect sorted distinct non-null values, such as years, for column or directory names."""
    return sorted(value for (value,) in df.select(column).dropna().distinct().collect())


def cast_strictly(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns, preserving nulls. An invalid value raises an error that names the column."""

    def cast_or_raise(column: str, data_type: str) -> Column:
        value = F.col(column)
        error_message = F.format_string(
            "column '%s' holds '%s', not %s", F.lit(column), value, F.lit(data_type)
        )
        return F.coalesce(
            value.try_cast(data_type),
            F.when(value.isNotNull(), F.raise_error(error_message)),
        )

    return df.withColumns(
        {
            column: cast_or_raise(column, data_type)
            for column, data_type in types.items()
        }
    )


def pivot_codes(
    df: DataFrame,
    keys: Sequence[str],
    code_col: str,
    value_col: str,
    columns: Mapping[str, str] | None = None,
    fill: float | None = None,
) -> DataFrame:
    """Pivot to one row per key, with the mean value of each code.

    `columns` maps codes to output column names, and missing values default to `fill`. This takes
    one shuffle where `pivot` takes two. Without `columns`, any number of codes is supported and
    none need be known in advance: each row stores its non-null values in the `by_code` map, sorted
    by ascending code. Use `project_codes` to extract them into columns later.

    Rows with a null key, code or value are dropped.
    """
    non_null_df = df.dropna(subset=[*keys, code_col, value_col])
    if columns is None:
        if fill is not None:
            raise ValueError("a map has no empty cells; give the fill to project_codes")
        code_means = non_null_df.groupBy(*keys, code_col).agg(
            F.avg(value_col).alias(value_col)
        )
        # A key's rows are now spread across tasks, so partial aggregation would only add shuffle
        # bytes. Tasks sort both the rows and the collected lists, so double the partition count.
        partitioned_df = code_means.repartition(
            2 * get_shuffle_partitions(df.sparkSession), *keys
        )
        entries = F.sort_array(F.collect_list(F.struct(code_col, value_col)))
        return partitioned_df.groupBy(*keys).agg(
            F.map_from_entries(entries).alias(BY_CODE)
        )
    mean_exprs = (
        F.avg(F.when(F.col(code_col) == code, F.col(value_col))).alias(name)
        for code, name in columns.items()
    )
    wide_df = non_null_df.groupBy(*keys).agg(*mean_exprs)
    return wide_df if fill is None else wide_df.fillna(fill, list(columns.values()))


def project_codes(
    sparse_df: DataFrame, columns: Mapping[str, str], fill: float | None = None
) -> DataFrame:
    """Replace the `by_code` map with one column per requested code, defaulting to `fill`."""
    value_cols = (
        F.coalesce(F.try_element_at(BY_CODE, F.lit(code)), F.lit(fill)).alias(name)
        for code, name in columns.items()
    )
    return sparse_df.select(*map(quoted, sparse_df.drop(BY_CODE).columns), *value_cols)


def unpivot_year_columns(
    df: DataFrame,
    id_cols: Sequence[Column | str],
    year_columns: Mapping[str, int],
    value_col: str,
) -> DataFrame:
    """Unpivot per-year columns into rows of `year` and `value_col`, keeping null values."""
    stack_args = ", ".join(
        f"{year}, `{column}`" for column, year in year_columns.items()
    )
    return df.select(
        *id_cols,
        F.expr(f"stack({len(year_columns)}, {stack_args})").alias("year", value_col),
    )


def stack_groups(
    label_col: str, groups: Mapping[str, Mapping[str, Column | str]]
) -> Column:
    """Return a generator expression that emits each group's name in `label_col` and its columns.

    `stack_groups("dose", {"first": {"n": "dtp1"}, "third": {"n": "dtp3"}})` produces two rows of
    `dose` and `n` for each input row.
    """
    structs = (
        F.struct(
            F.lit(name).alias(label_col),
            *(as_column(v).alias(k) for k, v in columns.items()),
        )
        for name, columns in groups.items()
    )
    return F.inline(F.array(*structs))
