"""The five published reports: one metric each, averaged by country, region and income group.

Means are weighted by row, not by country or population. Row selection and weighting vary by
report and are documented on each report's function.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseledger import schemas
from doseledger.functions.numbers import round_published
from doseledger.functions.tally import SumCount, SumCountOfMeans
from doseledger.operators.comparators import build_comparators
from doseledger.operators.joins import join_multiplicity, join_lookup, recode
from doseledger.operators.reshape import union_all
from doseledger.plans.fiscal import FISCAL_CENTRE, FISCAL_WIDTH
from doseledger.plans.health_budget import build_budget_matrix, filter_budget_spending
from doseledger.plans.per_infant import compute_per_infant_means
from doseledger.plans.protection import tally_protection
from doseledger.plans.sustainability import SHARE_BAND_EDGES, tally_shares
from doseledger.schemas import TableSchema
from doseledger.scratch import materialize
from doseledger.session import run_concurrently
from doseledger.sources.tables import Tables
from doseledger.vocabulary import COUNTRY_LABELS, COUNTRY_YEAR, INFANT_SOURCE


@dataclass(frozen=True)
class Settings:
    """Report settings for the population source and the fiscal and share band boundaries.

    By default, null country codes never match in joins, since they may be different countries.
    With `match_missing_codes` they all match each other within a year, as in a pandas merge.
    """

    population_source: str = INFANT_SOURCE
    fiscal_centre: float = FISCAL_CENTRE
    fiscal_width: float = FISCAL_WIDTH
    share_edges: Sequence[float] = SHARE_BAND_EDGES
    match_missing_codes: bool = False

    @property
    def null_safe(self) -> tuple[str, ...]:
        """The join keys compared with null-safe equality."""
        return ("country_code",) if self.match_missing_codes else ()


@dataclass(frozen=True)
class Report:
    """Definition of a published metric.

    `figures` reads the tables in `inputs` and returns country, region, gavi, year and a `figures`
    column holding an aggregate of type `tally`, scaled to `digits` decimal places. Inputs also in
    `looked_up` only add values to existing labels, so they can be filtered to the report years.
    """

    metric: str
    years: range
    inputs: tuple[TableSchema, ...]
    figures: Callable[[Tables, Settings], DataFrame]
    digits: int = 3
    tally: type[SumCount | SumCountOfMeans] = SumCount
    looked_up: tuple[TableSchema, ...] = ()

    def series(
        self,
        tables: Tables,
        years: Sequence[int] | None = None,
        settings: Settings = Settings(),
    ) -> DataFrame:
        """Build the report as one row per level and label, with published values in `by_year`."""
        year_filter = F.col("year").isin(*(years or self.years))
        if lookups := {
            schema.name: tables.stored(schema).where(year_filter)
            for schema in self.looked_up
        }:
            tables = tables.replacing(**lookups)
        return self.summarize(self.figures(tables, settings), years)

    def summarize(
        self, figures: DataFrame, years: Sequence[int] | None = None
    ) -> DataFrame:
        """Build the same output as `series` from precomputed `figures`."""
        value = round_published(
            self.tally.from_column("figures").merged().mean(self.digits)
        )
        return build_comparators(figures, years or self.years, value=value)


def _tally_vaccine_spending(tables: Tables, settings: Settings) -> DataFrame:
    """Weight each country name's mean by its label sets and the matching rows in each GNI table."""
    inputs = (tables.counted_spending, tables.populations, tables.labels)
    rows = compute_per_infant_means(
        *inputs, settings.population_source, settings.null_safe
    )
    for count_col, income in (
        ("n_current", tables.gni_current),
        ("n_constant", tables.gni_constant),
    ):
        match_counts = income.groupBy(*COUNTRY_YEAR).agg(F.count("*").alias(count_col))
        rows = join_lookup(rows, match_counts, COUNTRY_YEAR, settings.null_safe)
    mean = SumCountOfMeans.of(SumCount.from_column("tev"))
    weight = join_multiplicity("n_current", "n_constant")
    return rows.select(
        *COUNTRY_LABELS, "year", mean.repeated(weight).to_column("figures")
    )


def _tally_protection(tables: Tables, _: Settings) -> DataFrame:
    """Weight each country by its number of spending rows in the year."""
    return tally_protection(tables.counted_spending, tables.bop, tables.labels)


def _tally_constant_dollars(tables: Tables, _: Settings) -> DataFrame:
    """Weight each country by its number of distinct label sets across all years, before recoding."""
    usd_agg = tables.indicator_panel.groupBy(*COUNTRY_YEAR).agg(
        SumCount.of("usd", 3).merged().to_column("figures")
    )
    label_sets = tables.counted_spending.select(*COUNTRY_LABELS).distinct()
    recoded = recode(label_sets, tables.labels, ["country", "region", "gavi"])
    return recoded.join(usd_agg, "country_code", "left")


def _tally_health_share(tables: Tables, settings: Settings) -> DataFrame:
    """Weight each country name by its label sets in the year, treating a missing share as 0."""
    spending = tables.counted_spending
    labels = tables.labels
    source = settings.population_source
    inputs = (spending, tables.populations, tables.finance, labels)
    shares = build_budget_matrix(*inputs, [], ["GGHED_GGE"], source, settings.null_safe)
    label_sets = filter_budget_spending(spending).select(*COUNTRY_LABELS, "year")
    rows = (
        recode(label_sets, labels, COUNTRY_LABELS)
        .distinct()
        .join(shares, ["country", "year"])
    )
    return rows.select(
        *COUNTRY_LABELS, "year", SumCount.of("gghed_gge", 3).to_column("figures")
    )


def _tally_government_share(tables: Tables, settings: Settings) -> DataFrame:
    """Count each pair of total and government spending rows once, using the total's labels."""
    return tally_shares(tables.counted_spending, tables.labels, settings.null_safe)


VACCINE_SPENDING = Report(
    "vaccine_spent",
    range(2018, 2024),
    (schemas.SPENDING, schemas.POPULATIONS, schemas.GNI_CURRENT, schemas.GNI_CONSTANT),
    _tally_vaccine_spending,
    tally=SumCountOfMeans,
    looked_up=(schemas.GNI_CURRENT, schemas.GNI_CONSTANT),
)
PROTECTION = Report(
    "bop", range(2018, 2024), (schemas.SPENDING, schemas.BOP), _tally_protection
)
CONSTANT_DOLLARS = Report(
    "usd",
    range(2023, 2030),
    (schemas.SPENDING, schemas.INDICATOR_PANEL),
    _tally_constant_dollars,
    looked_up=(schemas.INDICATOR_PANEL,),
)
HEALTH_SHARE = Report(
    "gghed_gge",
    range(2018, 2022),
    (schemas.SPENDING, schemas.POPULATIONS, schemas.FINANCE),
    _tally_health_share,
)
GOVERNMENT_SHARE = Report(
    "fin_sus", range(2018, 2024), (schemas.SPENDING,), _tally_government_share, digits=2
)

REPORTS = (
    VACCINE_SPENDING,
    PROTECTION,
    CONSTANT_DOLLARS,
    HEALTH_SHARE,
    GOVERNMENT_SHARE,
)
# Reports affected by `Settings.match_missing_codes`.
REPORTS_JOINED_BY_CODE = (VACCINE_SPENDING, HEALTH_SHARE, GOVERNMENT_SHARE)
CELL_KEY = ["level", "label", "year"]


def compute_country_weights(
    tables: Tables, reports: Sequence[Report] = REPORTS
) -> DataFrame:
    """Compute each country's weight in its region's published mean, per metric and year.

    `weight` is the country's share of the non-null values averaged. `overweight` is the ratio of
    that share to an equal share. Rows with a null country share one `weight` but do not count as a
    country, so their `overweight` is null.
    """
    tables, region_key = tables.with_spending_counted(), ["metric", "region", "year"]

    def get_value_counts(report: Report) -> DataFrame:
        figures = report.figures(tables, Settings()).where(
            F.col("year").isin(*report.years)
        )
        return figures.select(
            F.lit(report.metric).alias("metric"),
            "region",
            "year",
            "country",
            "figures.n",
        )

    country_counts = materialize(
        union_all(run_concurrently(tables.spark, get_value_counts, reports))
        .where("region IS NOT NULL AND n > 0")
        .groupBy(*region_key, "country")
        .agg(F.sum("n").cast("double").alias("n_figures"))
    )
    named_count_expr = "if(country IS NULL, NULL, n_figures)"
    region_stats = country_counts.groupBy(*region_key).agg(
        F.sum("n_figures").alias("total"), F.expr(f"avg({named_count_expr}) AS usual")
    )
    return country_counts.join(region_stats, region_key).selectExpr(
        *country_counts.columns,
        "n_figures / total AS weight",
        f"{named_count_expr} / usual AS overweight",
    )


def diff_cells(old: DataFrame, new: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare two report versions, marking each cell 'added', 'removed', 'changed' or 'same'."""
    key = [*by, *CELL_KEY]
    before = old.selectExpr(*key, "value AS old_value", "true AS was_there")
    after = new.selectExpr(*key, "value AS new_value", "true AS is_there")
    change_type = (
        F.when(F.isnull("was_there"), "added")
        .when(F.isnull("is_there"), "removed")
        .when(F.equal_null("old_value", "new_value"), "same")
        .otherwise("changed")
    )
    joined = before.join(after, key, "full")
    return joined.select(*key, "old_value", "new_value", change_type.alias("change"))
