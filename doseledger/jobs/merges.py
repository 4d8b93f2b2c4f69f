"""Stored tables that accept later corrections. Merges are idempotent and safe to interrupt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doseledger.operators.groups import get_max_row_per_key
from doseledger.operators.reshape import collect_distinct_values, unpivot_year_columns
from doseledger.plans.editions import upsert_series
from doseledger.plans.macro import SERIES_KEY, build_series_table, get_year_columns
from doseledger.plans.revisions import SPENDING_KEY, has_spending_key
from doseledger.schemas import MACRO_EXPORT
from doseledger.sources.parquet import write_table
from doseledger.sources.versioned import KeyedTable, SnapshotTable, YearlyTable


class ObservationStore:
    """Stores each economic series from the latest edition that contains it.

    A series is replaced in full, so it is stored as one row with a column per year. A merge then
    joins each key once rather than once per year, and no task has to sort its rows by year.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = SnapshotTable(spark, folder)

    def merge(self, export: DataFrame, edition: int) -> None:
        """Upsert an edition's series over older ones. Any years and column order are accepted."""
        # An all-null series is stored too, so that its edition is still recorded.
        series = build_series_table(MACRO_EXPORT.check(export)).withColumn(
            "edition", F.lit(edition)
        )
        if self._table.exists():
            existing_series = self._table.read()
            newer_series = existing_series.filter(F.col("edition") > edition)
            series = upsert_series(
                existing_series, series.join(newer_series, SERIES_KEY, "anti")
            )
        self._table.overwrite(series)

    def read(self) -> DataFrame:
        """Return one row per series and year with a non-null value, plus its source `edition`."""
        wide_df = self._table.read()
        long_df = unpivot_year_columns(
            wide_df, [*SERIES_KEY, "edition"], get_year_columns(wide_df), "value"
        )
        return long_df.filter("value IS NOT NULL").select(
            *SERIES_KEY, "year", "value", "edition"
        )


class SpendingStore:
    """Stores the current spending figure for each country, year and type.

    A withdrawn figure is kept as a tombstone, so that a late-arriving older revision cannot
    restore it. Rows with an incomplete key are written to `rejected/`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = YearlyTable(spark, f"{folder}/figures")
        self._rejected_spending = f"{folder}/rejected/spending"
        self.rejected_revisions = KeyedTable(
            spark, f"{folder}/rejected/revisions", ["revision_id"]
        )

    def load(self, spending: DataFrame) -> None:
        """Overwrite the table with the most recently updated row for each key."""
        write_table(spending.filter(~has_spending_key()), self._rejected_spending)
        figures = spending.filter(has_spending_key()).selectExpr(
            *SPENDING_KEY,
            "false AS revised",
            "updated_at AS changed_at",
            "bigint(NULL) AS revision_id",
            "amount AS value",
            "false AS withdrawn",
        )
        self._table.overwrite(self._in_force(figures))

    def merge(self, revisions: DataFrame) -> None:
        """Apply updates, inserts and withdrawals, rewriting only the affected years."""
        self.rejected_revisions.upsert(revisions.filter(~has_spending_key()))
        changes = revisions.filter(has_spending_key()).selectExpr(
            *SPENDING_KEY,
            "true AS revised",
            "revised_at AS changed_at",
            "revision_id",
            "amount AS value",
            "withdrawn",
        )
        affected_years = collect_distinct_values(changes, "year")
        existing = self._table.read().filter(F.col("year").isin(affected_years))
        self._table.replace_years(
            self._in_force(existing.unionByName(changes)), affected_years
        )

    def read(self) -> DataFrame:
        """Return the figures that are not withdrawn, with their revision ID and change time."""
        active_figures = self._table.read().filter("NOT withdrawn")
        return active_figures.select(
            *SPENDING_KEY, "value", "revision_id", "changed_at"
        )

    @staticmethod
    def _in_force(figures: DataFrame) -> DataFrame:
        precedence = ["revised", "changed_at", "revision_id", "value"]
        return get_max_row_per_key(figures, SPENDING_KEY, precedence)
