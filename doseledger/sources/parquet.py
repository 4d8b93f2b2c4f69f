"""Read and write plain Parquet: full tables, yearly partitions and standalone yearly files."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from doseledger import files
from doseledger.operators.reshape import union_all
from doseledger.schemas import to_ddl
from doseledger.session import run_concurrently
from doseledger.sources.footers import group_by_schema


def empty_table(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Return an empty DataFrame with the given columns."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{column}`" for column, dtype in columns.items()
    )
    # The filter lets the optimizer prune this DataFrame from a union.
    return spark.range(0).selectExpr(*null_exprs).filter("false")


def read_table_or_empty(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read the given columns of a table, or return an empty DataFrame if it does not exist."""
    if not files.exists(spark, path):
        return empty_table(spark, columns)
    df = spark.read.schema(to_ddl(columns)).parquet(path)
    return df.select(*(f"`{column}`" for column in columns))


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite an entire table and read it back."""
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=list(partition_by)
    )
    return read_table_or_empty(df.sparkSession, path, dict(df.dtypes))


def replace_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite the partitions present in `df`, leaving all others unchanged."""
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy=list(partition_by)
    )


def write_partitions(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the partitions present in `df` and read back the entire table."""
    replace_partitions(df, path, *partition_by)
    return read_table_or_empty(df.sparkSession, path, dict(df.dtypes))


def read_by_schema(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """Read Parquet files or directories into one DataFrame per distinct schema.

    The number of Spark jobs scales with the number of schemas, not the number of files.
    """

    def read_group(group: Sequence[str]) -> DataFrame:
        return spark.read.parquet(*map(files.literal, group), mergeSchema=False)

    return run_concurrently(spark, read_group, group_by_schema(spark, paths))


def read_by_prefix(
    spark: SparkSession,
    directory: str,
    prefix: str,
    suffix: str = "",
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Union the Parquet files or directories whose names have the given prefix and suffix.

    Columns may be missing, reordered or of different type widths. Spark's schema merging rejects
    an integer column that later became a double, so each distinct schema is read separately and
    the union widens the types. NaN is read as null. Any given `columns` come first and are included
    even if no file contains them.
    """
    paths = [
        f"{directory}/{name}"
        for name in files.list_names(spark, directory)
        if name.startswith(prefix) and name.endswith(suffix)
    ]
    if not paths:
        raise FileNotFoundError(f"nothing in {directory} is named {prefix}*{suffix}")
    dfs = read_by_schema(spark, paths)
    # A year with no text may store a string column as numeric. Cast it first, or the union would
    # try to coerce the other years' strings to numbers.
    string_cols = {
        f.name.lower() for df in dfs for f in df.schema if f.dataType == StringType()
    }
    aligned_dfs = [empty_table(spark, columns or {})]
    for df in dfs:
        names = [name for name in df.columns if name.lower() in string_cols]
        aligned_dfs.append(
            df.withColumns({name: df[f"`{name}`"].cast("string") for name in names})
        )
    return union_all(aligned_dfs).replace(math.nan, None)
