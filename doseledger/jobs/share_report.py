"""Incrementally maintain the government-share report as spending is revised."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseledger.functions.tally import SumCount
from doseledger.operators.comparators import unnest_years
from doseledger.operators.reshape import collect_distinct_values
from doseledger.plans.reports import GOVERNMENT_SHARE, diff_cells
from doseledger.plans.revisions import (
    SPENDING_KEY,
    has_spending_key,
    get_latest_revisions,
)
from doseledger.plans.sustainability import SHARE_TYPES, tally_shares
from doseledger.sources.versioned import YearlyTable
from doseledger.vocabulary import COUNTRY_LABELS, COUNTRY_YEAR


def _filter_share_rows(df: DataFrame) -> DataFrame:
    return df.filter(has_spending_key() & F.col("type").isin(*SHARE_TYPES))


class ShareReport:
    """The materialized report, with its source filings and partial aggregates per country-year.

    A refresh recomputes only the revised country-years and then re-aggregates the stored
    contributions. Each step is idempotent, so an interrupted refresh can simply be rerun.
    """

    def __init__(
        self, folder: str, labels: DataFrame, years: Sequence[int] | None = None
    ):
        spark = labels.sparkSession
        self._labels = labels
        self._years = years
        self._filings = YearlyTable(spark, f"{folder}/filings")
        self._contributions = YearlyTable(spark, f"{folder}/contributions")
        self._cells = YearlyTable(spark, f"{folder}/cells")

    def build(self, spending: DataFrame) -> None:
        """Build the report from scratch."""
        unrevised = _filter_share_rows(spending).selectExpr(
            "* EXCEPT (updated_at)",
            "timestamp(NULL) AS revised_at",
            "bigint(NULL) AS revision_id",
            "false AS withdrawn",
        )
        self._filings.overwrite(unrevised)
        self._contributions.overwrite(self._contributions_of(spending))
        self._add_up()

    def refresh(self, revisions: DataFrame) -> DataFrame:
        """Apply revisions, and return every cell with its old and new value.

        The latest revision for a key replaces all rows with that key, including their labels.
        """
        previous_cells = self.read()
        revisions = _filter_share_rows(revisions)
        affected_years = collect_distinct_values(revisions, "year")
        year_filter = F.col("year").isin(affected_years)

        filings = self._filings.read().filter(year_filter)
        latest_revisions = get_latest_revisions(
            filings.filter("revision_id IS NOT NULL").unionByName(revisions)
        )
        unrevised = filings.filter("revision_id IS NULL").join(
            latest_revisions, SPENDING_KEY, "anti"
        )
        self._filings.replace_years(
            unrevised.unionByName(latest_revisions), affected_years
        )

        affected_keys = revisions.select(*COUNTRY_YEAR).distinct()
        active_filings = self._filings.read().filter(year_filter & ~F.col("withdrawn"))
        recomputed = self._contributions_of(
            active_filings.join(affected_keys, COUNTRY_YEAR, "semi")
        )
        unchanged = (
            self._contributions.read()
            .filter(year_filter)
            .join(affected_keys, COUNTRY_YEAR, "anti")
        )
        self._contributions.replace_years(
            unchanged.unionByName(recomputed), affected_years
        )

        self._add_up()
        return diff_cells(previous_cells, self.read())

    def read(self) -> DataFrame:
        """Return the report's cells: level, label, year and value."""
        return self._cells.read()

    def _contributions_of(self, filings: DataFrame) -> DataFrame:
        shares = tally_shares(filings, self._labels)
        figures_agg = SumCount.from_column("figures").merged().to_column("figures")
        return shares.groupBy(*COUNTRY_LABELS, "year").agg(figures_agg)

    def _add_up(self) -> None:
        series = GOVERNMENT_SHARE.summarize(self._contributions.read(), self._years)
        self._cells.overwrite(unnest_years(series))
