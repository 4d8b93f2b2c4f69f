"""Standalone queries for each table-level report step: joins, reshaping, windows and sinks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doseledger.functions.numbers import round_published
from doseledger.functions.tally import SumCount
from doseledger.operators import comparators, joins
from doseledger.operators.groups import filter_by_group_size
from doseledger.operators.ordered import with_row_number
from doseledger.operators.reshape import (
    unpivot_year_columns,
    stack_groups,
    union_all,
    pivot_codes,
)
from doseledger.operators.series import Series
from doseledger.plans import macro
from doseledger.plans.health_budget import SCOPES, filter_budget_spending
from doseledger.plans.per_infant import filter_surviving_infants, filter_total_spending
from doseledger.plans.protection import NAME_YEAR
from doseledger.plans.reports import VACCINE_SPENDING
from doseledger.plans.spending import SPENDING_SERIES_KEY, compute_yearly_amounts
from doseledger.plans.sustainability import build_spending_pairs
from doseledger.scratch import make_scratch_path
from doseledger.sources.documents import read_documents, write_documents
from doseledger.sources.parquet import write_partitions, write_table
from doseledger.sources.tables import Tables
from doseledger.vocabulary import (
    ANCHOR_YEAR,
    COUNTRY_LABELS,
    COUNTRY_YEAR,
    FINANCE_INDICATORS,
    SPENDING_TYPES,
)


def _load_vaccine_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return joins.recode(
        tables.spending.filter("type = 'TEV'"), tables.labels, comparators.LEVELS
    )


def _mean_amount() -> Column:
    return round_published(SumCount.of("amount", 3).merged().mean(3))


def _compute_mean_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    totals_df = _load_vaccine_totals(spark, data_dir)
    return comparators.build_comparators(
        totals_df, VACCINE_SPENDING.years, value=_mean_amount()
    )


def _load_spending_series_with_column(
    spark: SparkSession, data_dir: str, name: str, value: Column
) -> DataFrame:
    return compute_yearly_amounts(Tables(spark, data_dir).spending).withColumn(
        name, value
    )


def join_left_panel(
    spark: SparkSession, data_dir: str, null_safe: bool = False
) -> DataFrame:
    """Left join total spending to surviving infants and national income on country and year."""
    tables = Tables(spark, data_dir)
    totals_df = filter_total_spending(tables.spending).select(
        *COUNTRY_YEAR, "type", "amount"
    )
    right_dfs = [filter_surviving_infants(tables.populations), tables.gni_current]
    return joins.join_many_to_many(
        totals_df, right_dfs, COUNTRY_YEAR, null_safe=null_safe
    )


def join_left_by_name(
    spark: SparkSession, data_dir: str, null_safe: bool = False
) -> DataFrame:
    """Left join spending to breadth of protection on exact country name and year."""
    tables = Tables(spark, data_dir)
    spending_df = tables.spending.select(*NAME_YEAR, "country_code", "type")
    return joins.join_many_to_many(
        spending_df, [tables.bop], NAME_YEAR, null_safe=null_safe
    )


def join_series_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export cell with the last observed year of its series, without a join."""
    return macro.cells(Tables(spark, data_dir).macro_export)


def join_left_fanout(
    spark: SparkSession, data_dir: str, null_safe: bool = False
) -> DataFrame:
    """Left join spending to finance on country and year, fanning out to one row per indicator."""
    tables = Tables(spark, data_dir)
    spending_df = filter_budget_spending(tables.spending).select(
        *COUNTRY_YEAR, "type", "amount"
    )
    indicators_df = tables.finance.filter(F.col("indcode").isin(*FINANCE_INDICATORS))
    return joins.join_many_to_many(
        spending_df, [indicators_df], COUNTRY_YEAR, null_safe=null_safe
    )


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the pivoted spending and finance tables on country and year."""
    return pivot_mean(spark, data_dir).join(
        pivot_mean_fill(spark, data_dir), COUNTRY_YEAR
    )


def join_self_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of total and government vaccine spending for each country and year."""
    return joins.expand_duplicates(
        build_spending_pairs(Tables(spark, data_dir).spending)
    )


def join_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join pivoted spending and national income on country and year."""
    income_df = Tables(spark, data_dir).gni_current
    return joins.full_outer_join_skewed(
        pivot_mean(spark, data_dir), income_df, COUNTRY_YEAR
    )


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the non-null amounts by country, spending type and year."""
    return compute_yearly_amounts(Tables(spark, data_dir).spending)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of code, name, region and income group in spending."""
    return Tables(spark, data_dir).spending.select(*COUNTRY_LABELS).distinct()


def pivot_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot spending to one column per type."""
    columns = {spending_type: spending_type.lower() for spending_type in SPENDING_TYPES}
    return pivot_codes(
        Tables(spark, data_dir).spending, COUNTRY_YEAR, "type", "amount", columns
    )


def pivot_mean_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot finance to one column per indicator, filling missing values with zero."""
    columns = {code: code.lower() for code in FINANCE_INDICATORS}
    return pivot_codes(
        Tables(spark, data_dir).finance,
        COUNTRY_YEAR,
        "indcode",
        "value",
        columns,
        fill=0,
    )


def unpivot_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the year columns of the export's next edition into rows."""
    update_df = Tables(spark, data_dir).macro_update
    return unpivot_year_columns(
        update_df, ["iso", "subject_code"], macro.get_year_columns(update_df), "cell"
    )


def stack_measure_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack total and government spending as one row each for vaccines and routine immunization."""
    return pivot_mean(spark, data_dir).select(
        *COUNTRY_YEAR, stack_groups("scope", SCOPES)
    )


def comparator_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean total vaccine spending per year by country, region and income group."""
    totals_df = _load_vaccine_totals(spark, data_dir)
    return comparators.aggregate_levels(
        totals_df, ["year"], _mean_amount().alias("value")
    )


def filter_year_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vaccine spending rows by label and report year, grouping other years under null."""
    totals_df = comparators.nullify_other_years(
        _load_vaccine_totals(spark, data_dir), VACCINE_SPENDING.years
    )
    return comparators.aggregate_levels(
        totals_df, ["year"], F.count("*").alias("n_rows")
    )


def densify_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean total vaccine spending, densified so each country has every report year."""
    return comparators.unnest_years(_compute_mean_totals(spark, data_dir))


def nest_year_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean total vaccine spending per label as ordered arrays of years and values."""
    return _compute_mean_totals(spark, data_dir).selectExpr(
        "level",
        "label",
        "map_keys(by_year) AS years",
        "map_values(by_year) AS year_values",
    )


def index_to_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express each spending series as a percentage of its first year's amount."""
    index_col = Series(*SPENDING_SERIES_KEY).index_to_first("amount")
    return _load_spending_series_with_column(spark, data_dir, "indexed", index_col)


def anchor_year_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the anchor-year amount to each row of a spending series."""
    anchor_col = Series(*SPENDING_SERIES_KEY).in_year("amount", ANCHOR_YEAR)
    return _load_spending_series_with_column(spark, data_dir, "anchor", anchor_col)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill null amounts within each spending series."""
    filled_col = Series(*SPENDING_SERIES_KEY).filled_forward("amount")
    return _load_spending_series_with_column(spark, data_dir, "filled", filled_col)


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill null amounts within each spending series."""
    filled_col = Series(*SPENDING_SERIES_KEY).filled_backward("amount")
    return _load_spending_series_with_column(spark, data_dir, "filled", filled_col)


def filter_group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep spending rows whose (country name, year) group has at least two rows."""
    spending_df = Tables(spark, data_dir).spending.select(*NAME_YEAR, "type", "amount")
    return filter_by_group_size(spending_df, NAME_YEAR, min_rows=2)


def sort_gni_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate national income rows and number them by country, year and amount, nulls last."""
    income_df = Tables(spark, data_dir).gni_current
    distinct_df = joins.collapse_duplicates(income_df)
    return with_row_number(
        distinct_df, [], [*map(F.asc_nulls_last, income_df.columns)], "position"
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both national income tables by column name, filling missing columns with null."""
    tables = Tables(spark, data_dir)
    return union_all([tables.gni_current, tables.gni_constant])


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the protection table as unpartitioned Parquet and read it back."""
    return write_table(Tables(spark, data_dir).bop, make_scratch_path(spark, "bop"))


def sink_parquet_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the finance table as Parquet partitioned by year and read it back."""
    return write_partitions(
        Tables(spark, data_dir).finance, make_scratch_path(spark, "finance"), "year"
    )


def sink_nested_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write mean total vaccine spending as JSON chart documents and read it back."""
    output_dir = make_scratch_path(spark, "documents")
    write_documents(_compute_mean_totals(spark, data_dir), output_dir, "vaccine_total")
    return comparators.unnest_years(read_documents(spark, output_dir).drop("metric"))
