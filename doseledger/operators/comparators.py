"""Build comparators by aggregating a measure by country, region and income group in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = ("region", "gavi", "country")


def aggregate_levels(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    levels: Sequence[str] = LEVELS,
) -> DataFrame:
    """Aggregate by `keys` plus each column in `levels`, using grouping sets for a single shuffle.

    In the result, `level` holds the column name and `label` its value. A row with a null label is
    excluded from that level only.
    """
    grouped = df.groupingSets([[*keys, level] for level in levels], *keys, *levels).agg(
        *aggregates
    )
    level = F.coalesce(*(F.when(F.col(name).isNotNull(), name) for name in levels))
    labelled = grouped.select(
        level.alias("level"), F.coalesce(*levels).alias("label"), "*"
    )
    return labelled.filter(F.col("label").isNotNull()).drop(*levels)


def nullify_other_years(df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Set `year` to null outside `years`. Filtering would drop labels with no rows in `years`."""
    return df.withColumn("year", F.when(F.col("year").isin(*years), F.col("year")))


def nest_years(
    df: DataFrame, keys: Sequence[str], years: Sequence[int], dense: Column
) -> DataFrame:
    """Return one row per key with `by_year`, a map from year to value, ordered by year.

    `df` must have one row per key and year. Multiple value columns are packed into a struct. Keys
    where `dense` is true get all `years`, padded with nulls; other keys get only the years present.
    """
    columns = [name for name in df.columns if name not in (*keys, "year")]

    def build_entry(year: int) -> Column:
        fields = [
            F.expr(f"max({name}) FILTER (WHERE year = {year}) AS {name}")
            for name in columns
        ]
        value = F.struct(*fields) if len(fields) > 1 else fields[0]
        return F.when(
            dense | F.expr(f"bool_or(year = {year})"), F.struct(F.lit(year), value)
        )

    entries = F.array_compact(F.array(*map(build_entry, sorted(set(years)))))
    return df.groupBy(*keys).agg(F.map_from_entries(entries).alias("by_year"))


def build_comparators(
    df: DataFrame, years: Sequence[int], keys: Sequence[str] = (), **metrics: Column
) -> DataFrame:
    """Return one row per `keys`, level and label, with `metrics` aggregated for each report year.

    `df` must have `country`, `region`, `gavi` and `year`. Labels are included even if they have no
    rows in `years`. Countries get every report year; other levels get only years with data.
    """
    aggregates = (metric.alias(name) for name, metric in metrics.items())
    yearly = aggregate_levels(
        nullify_other_years(df, years), [*keys, "year"], *aggregates
    )
    return nest_years(
        yearly, [*keys, "level", "label"], years, dense=F.col("level") == "country"
    )


def unnest_years(df: DataFrame) -> DataFrame:
    """Explode `by_year` into one row per entry, with `year` and `value` columns."""
    return df.select("*", F.explode("by_year").alias("year", "value")).drop("by_year")
