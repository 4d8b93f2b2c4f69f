"""Parse the macroeconomic export's text cells into numeric series and a country-year panel."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseledger.functions.text import MISSING_MARKERS, ZERO_MARKER, cell_value, to_year
from doseledger.operators.reshape import BY_CODE, unpivot_year_columns, pivot_codes
from doseledger.operators.series import Series
from doseledger.schemas import MACRO_PANEL, SchemaError
from doseledger.session import repartition_for_sort
from doseledger.vocabulary import (
    ANCHOR_YEAR,
    COUNTRY_YEAR,
    FISCAL_SUBJECTS,
    MACRO_FIRST_YEAR,
)

SERIES_KEY = ["country_code", "subject_code"]
OTHER_SUBJECTS = "other_subjects"

_RESERVED_COLUMNS = (*COUNTRY_YEAR, "n_subjects", OTHER_SUBJECTS)


def is_year_column(name: str, first_year: int = MACRO_FIRST_YEAR) -> bool:
    """Return whether `name` is a year column for `first_year` or later."""
    return bool(re.fullmatch(r"y\d{4}", name)) and int(name[1:]) >= first_year


def get_year_columns(
    export: DataFrame, first_year: int = MACRO_FIRST_YEAR
) -> dict[str, int]:
    """Return a mapping of column name to year, for `first_year` and later."""
    names = sorted(name for name in export.columns if is_year_column(name, first_year))
    year_cols = {name: int(name[1:]) for name in names}
    if not year_cols:
        raise SchemaError(
            f"the economic export has no year column from {first_year} on"
        )
    return year_cols


def filter_valid_series(export: DataFrame) -> DataFrame:
    """Keep rows with both a country and a subject code, dropping blank and footer rows."""
    valid_rows = export.filter("iso != '' AND subject_code != ''")
    return valid_rows.withColumnRenamed("iso", "country_code")


def build_series_catalogue(
    export: DataFrame, sample_year: int = ANCHOR_YEAR
) -> DataFrame:
    """List the metadata, sample cell and populated cell count of each row with a country code."""
    cell_exprs = (
        f"nullif(nullif({name}, ''), 'n/a')"
        for name in get_year_columns(export, first_year=0)
    )
    return export.filter("iso != ''").selectExpr(
        "iso",
        "subject_code",
        "country",
        "units",
        "series_notes",
        "estimates_start_after",
        f"y{sample_year}",
        f"size(array_compact(array({', '.join(cell_exprs)}))) AS n_cells",
    )


def cells(export: DataFrame, first_year: int = MACRO_FIRST_YEAR) -> DataFrame:
    """Unpivot to one row per valid series and year, with the raw `cell` and `last_observed` year."""
    series = filter_valid_series(export).withColumn(
        "last_observed", to_year("estimates_start_after")
    )
    year_cols = get_year_columns(export, first_year)
    return unpivot_year_columns(
        series, [*SERIES_KEY, "last_observed"], year_cols, "cell"
    )


def parse_observations(
    export: DataFrame, first_year: int = MACRO_FIRST_YEAR
) -> DataFrame:
    """Parse each cell into a numeric `value` (null if missing or invalid) and flag estimates."""
    return cells(export, first_year).select(
        *SERIES_KEY,
        "year",
        cell_value("cell").alias("value"),
        "last_observed",
        F.expr("coalesce(year > last_observed, false) AS is_estimate"),
    )


def _means_in_bounded_tasks(
    parsed: DataFrame, year_cols: Sequence[str], n_rows: int
) -> DataFrame:
    """Average `_values` per series and year, scaling the partition count with `n_rows`.

    Each series is pre-aggregated by input partition, so that no single task has to process all
    rows of a heavily duplicated series.
    """
    n_cells = n_rows * len(year_cols)
    partial_key = [*SERIES_KEY, "_part"]
    rows = parsed.select(*SERIES_KEY, "_values", F.spark_partition_id().alias("_part"))
    partial_aggs = (
        F.expr(f"{agg_func}(_values[{i}]) AS {agg_func}_{name}")
        for i, name in enumerate(year_cols)
        for agg_func in ("sum", "count")
    )
    partials = (
        repartition_for_sort(rows, partial_key, n_cells)
        .groupBy(*partial_key)
        .agg(*partial_aggs)
    )
    means = (
        F.expr(f"try_divide(sum(sum_{name}), sum(count_{name})) AS {name}")
        for name in year_cols
    )
    return (
        repartition_for_sort(partials, SERIES_KEY, n_cells)
        .groupBy(*SERIES_KEY)
        .agg(*means)
    )


def build_series_table(
    export: DataFrame, first_year: int = MACRO_FIRST_YEAR, n_rows: int | None = None
) -> DataFrame:
    """Build one row per series with a column for each year's mean, null if it has no values.

    Series stay in wide format until after the last shuffle, so each key is shuffled once rather
    than once per year. Passing the export's `n_rows` bounds the number of series per task
    regardless of the session's shuffle partition count, at the cost of a second shuffle.
    """
    year_cols = get_year_columns(export, first_year)
    parsed = filter_valid_series(export).withColumn(
        "_values", F.transform(F.array(*year_cols), cell_value)
    )
    if n_rows is not None:
        return _means_in_bounded_tasks(parsed, list(year_cols), n_rows)
    means = (F.expr(f"avg(_values[{i}]) AS {name}") for i, name in enumerate(year_cols))
    return parsed.groupBy(*SERIES_KEY).agg(*means)


def compute_series_values(export: DataFrame) -> DataFrame:
    """Compute the mean `value` per series and year, null if there are no values.

    Each partition holds complete series, and few enough that a window sort needs little memory.
    """
    series = build_series_table(export, n_rows=export.count())
    return unpivot_year_columns(series, SERIES_KEY, get_year_columns(export), "value")


def collect_top_subjects(series: DataFrame, limit: int) -> list[str]:
    """Return up to `limit` subjects with non-null values, by descending country count."""
    non_empty = series.dropna(
        how="all", subset=list(get_year_columns(series, first_year=0))
    )
    ranked = (
        non_empty.groupBy("subject_code")
        .count()
        .orderBy(F.desc("count"), "subject_code")
    )
    return [row.subject_code for row in ranked.limit(limit).collect()]


def subject_column_name(subject: str) -> str:
    """Return the lowercase panel column name for a subject code.

    Spark column names are case-insensitive, so a code that is not a plain uppercase identifier, or
    that matches a reserved column, gets a hash suffix to avoid collisions.
    """
    name = subject.lower()
    if re.fullmatch("[A-Z][A-Z0-9_]*", subject) and name not in _RESERVED_COLUMNS:
        return name
    return f"{re.sub('[^a-z0-9]', '_', name)}__{hashlib.sha256(subject.encode()).hexdigest()[:12]}"


def macro_panel(
    series: DataFrame, subjects: Sequence[str] = FISCAL_SUBJECTS
) -> DataFrame:
    """Pivot a series table to one column per subject and one row per country-year with data.

    `n_subjects` counts non-null values across all subjects, including those not in `subjects`.
    """
    year_cols = get_year_columns(series, first_year=0)
    subject_array = F.lit(np.array(subjects, str))
    position = F.nullif(
        F.array_position(subject_array, F.col("subject_code")), F.lit(0)
    )
    entry = F.when(
        position.isNotNull(),
        F.struct(position, F.expr(f"array({', '.join(year_cols)})")),
    )
    counts = (
        f"struct({year} AS year, int(count({name})) AS n)"
        for name, year in year_cols.items()
    )
    by_country = series.groupBy("country_code").agg(
        F.expr(f"array({', '.join(counts)}) AS _years"),
        F.map_from_entries(F.collect_list(entry)).alias("_series"),
    )
    subject_exprs = (
        f"_series[{position}][_place] AS `{subject_column_name(subject)}`"
        for position, subject in enumerate(subjects, 1)
    )
    return (
        by_country.selectExpr(
            "country_code", "_series", "posexplode(_years) AS (_place, _year)"
        )
        .filter("_year.n > 0")
        .selectExpr(
            "country_code", "_year.year", *subject_exprs, "_year.n AS n_subjects"
        )
    )


def build_full_panel(series: DataFrame, max_columns: int) -> DataFrame:
    """Build a panel of all subjects that have values, with a bounded number of columns.

    The fiscal subjects and the `max_columns` most widely reported subjects get their own columns.
    The rest go into the `other_subjects` map. Use `project_subjects` to read from either.
    """
    top_subjects = collect_top_subjects(series, max_columns + 1)
    subjects = list(
        dict.fromkeys([*FISCAL_SUBJECTS, *sorted(top_subjects[:max_columns])])
    )
    panel = macro_panel(series, subjects)
    empty_map = F.expr("CAST(map() AS map<string, double>)")
    if len(top_subjects) <= max_columns:
        return panel.withColumn(OTHER_SUBJECTS, empty_map)
    overflow = series.filter(~F.col("subject_code").isin(subjects))
    values = unpivot_year_columns(
        overflow, SERIES_KEY, get_year_columns(series, first_year=0), "value"
    )
    joined = panel.join(
        pivot_codes(values, COUNTRY_YEAR, "subject_code", "value"), COUNTRY_YEAR, "left"
    )
    return joined.withColumn(OTHER_SUBJECTS, F.coalesce(BY_CODE, empty_map)).drop(
        BY_CODE
    )


def project_subjects(panel: DataFrame, subjects: Sequence[str]) -> DataFrame:
    """Select `subjects` from a full panel as columns, null where missing."""

    def resolve_column(subject: str) -> Column:
        name = subject_column_name(subject)
        map_value = F.try_element_at(OTHER_SUBJECTS, F.lit(subject))
        return F.col(name) if name in panel.columns else map_value.alias(name)

    return panel.select(*COUNTRY_YEAR, *map(resolve_column, subjects))


def build_fiscal_panel(export: DataFrame) -> DataFrame:
    """Build the panel of subjects required by the fiscal indicators directly from the export."""
    return macro_panel(build_series_table(export))


def summarize_panel(panel: DataFrame) -> DataFrame:
    """Select a panel's fiscal subjects and `n_subjects`, the non-null count across all subjects."""
    return panel.select(*MACRO_PANEL.required, "n_subjects")


def impute_series(export: DataFrame) -> DataFrame:
    """Add forward-filled, backward-filled and linearly interpolated values to each series."""
    series = Series(*SERIES_KEY)
    return compute_series_values(export).withColumns(
        {
            "forward_value": series.filled_forward("value"),
            "backward_value": series.filled_backward("value"),
            "interpolated": series.interpolated("value"),
        }
    )


def audit_cells(export: DataFrame) -> DataFrame:
    """Count numeric, dash, missing and invalid cells per subject and year."""
    cell = F.col("cell")
    kind = (
        F.when(cell.isNull() | cell.isin(*MISSING_MARKERS), "missing")
        .when(cell == ZERO_MARKER, "dashes")
        .when(cell_value(cell).isNotNull(), "numbers")
        .otherwise("invalid")
    )
    counts = (
        F.expr(f"sum(if(kind = '{name}', count, 0)) AS n_{name}")
        for name in ("numbers", "dashes", "missing", "invalid")
    )
    # min() on strings forces a sort-based aggregation, so count by kind first to shrink its input.
    return (
        cells(export)
        .withColumn("kind", kind)
        .groupBy(
            "subject_code",
            "year",
            "kind",
            F.expr("if(kind = 'invalid', cell, NULL) AS junk"),
        )
        .count()
        .groupBy("subject_code", "year")
        .agg(*counts, F.min("junk").alias("first_invalid"))
    )
