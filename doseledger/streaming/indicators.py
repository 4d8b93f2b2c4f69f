"""Streaming jobs that incrementally update indicators as new data arrives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from doseledger import schemas
from doseledger.operators.groups import get_max_row_per_key
from doseledger.operators.joins import (
    COPIES,
    collapse_duplicates,
    join_counted,
    expand_duplicates,
)
from doseledger.plans.countries import with_country_groups
from doseledger.plans.sustainability import SHARE_TYPES, share_percent
from doseledger.plans.zero_dose import build_zero_dose_rows
from doseledger.scratch import materialize
from doseledger.sources.parquet import read_table_or_empty, write_table
from doseledger.sources.versioned import KeyedTable
from doseledger.streaming.job import StreamJob, build_update_writer
from doseledger.vocabulary import COUNTRY_YEAR

_FIGURE_COLUMNS = [*COUNTRY_YEAR, "type", "amount", "updated_at"]
_SHARE_COLUMNS = {
    "country_code": "string",
    "year": "int",
    "tev": "double",
    "gev": "double",
    "share_pct": "double",
    "paired_at": "timestamp",
}


class GovernmentShare(StreamJob):
    """Appends a share for each pair of total and government spending records once both arrive.

    Each record is stored once, with its duplicate count and batch ID. A micro-batch looks up the
    records for its countries and years and joins them in tiles, so a hot key is spread across
    tasks according to its size. Each batch writes to its own partition, which is overwritten on
    retry.
    """

    source = schemas.SPENDING

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        keys = [*_FIGURE_COLUMNS, "batch_id"]
        self._figures = KeyedTable(
            spark, f"{folder}/figures", keys, bucket_by=COUNTRY_YEAR
        )

    def outputs(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        spending_df = stream_df.filter(F.col("type").isin(*SHARE_TYPES)).dropna(
            subset=COUNTRY_YEAR
        )
        return {
            "shares": spending_df.select(*_FIGURE_COLUMNS).writeStream.foreachBatch(
                self._pair
            )
        }

    def _pair(self, batch_df: DataFrame, batch_id: int) -> None:
        upserted_df = self._figures.upsert(
            collapse_duplicates(batch_df).withColumn("batch_id", F.lit(batch_id))
        )
        spending_df = materialize(
            self._figures.read(matching=upserted_df.select(COUNTRY_YEAR).distinct())
        )
        is_new = F.col("batch_id") == batch_id

        def select_spending(spending_type: str, total_is_new: Column) -> DataFrame:
            return spending_df.filter(F.col("type") == spending_type.upper()).select(
                *COUNTRY_YEAR,
                COPIES,
                F.col("amount").alias(spending_type),
                F.col("updated_at").alias(f"{spending_type}_at"),
                total_is_new.alias("total_is_new"),
            )

        # Join new totals to all government records, and existing totals only to new ones.
        government_df = select_spending(
            "gev", F.explode(F.array_distinct(F.array(F.lit(True), ~is_new)))
        )
        pairs_df = join_counted(
            select_spending("tev", is_new),
            government_df,
            [*COUNTRY_YEAR, "total_is_new"],
        )
        shares_df = expand_duplicates(pairs_df).withColumns(
            {"share_pct": share_percent(), "paired_at": F.greatest("tev_at", "gev_at")}
        )
        write_table(
            shares_df.select(*_SHARE_COLUMNS),
            f"{self.folder}/shares/batch_id={batch_id}",
        )

    def result(self) -> DataFrame:
        """Return one row per pair of total and government spending records."""
        return read_table_or_empty(self.spark, f"{self.folder}/shares", _SHARE_COLUMNS)


class ZeroDoseTotals(StreamJob):
    """Maintains zero-dose totals per region and year from each country's latest record."""

    source = schemas.COVERAGE

    def __init__(self, spark: SparkSession, folder: str, dimension_df: DataFrame):
        super().__init__(spark, folder)
        self._dimension = dimension_df
        self._countries = KeyedTable(
            spark, f"{folder}/countries", COUNTRY_YEAR, bucket_by=["year"]
        )
        self._totals = KeyedTable(spark, f"{folder}/totals", ["region", "year"])

    def outputs(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        dimension_df = materialize(self._dimension)
        order_by = ["updated_at", "percentage", "targetnumber"]
        zero_dose_df = build_zero_dose_rows(stream_df).select(
            *COUNTRY_YEAR, *order_by, "zerodose"
        )
        valid_df = zero_dose_df.filter(
            "country_code IS NOT NULL AND zerodose IS NOT NULL"
        )
        latest_df = get_max_row_per_key(valid_df, COUNTRY_YEAR, order_by)
        return {
            "totals": build_update_writer(
                latest_df, lambda batch_df: self._update(batch_df, dimension_df)
            )
        }

    def _update(self, updates_df: DataFrame, dimension_df: DataFrame) -> None:
        upserted_df = self._countries.upsert(
            with_country_groups(updates_df, dimension_df).drop("gavi")
        )
        countries_df = self._countries.read(
            matching=upserted_df.select("year").distinct()
        )
        self._totals.upsert(
            countries_df.groupBy("region", "year").agg(
                F.count("*").alias("n_countries"),
                F.sum("zerodose").alias("zerodose"),
                F.avg("percentage").alias("mean_coverage"),
            )
        )

    def result(self) -> DataFrame:
        """Return one row per region and year."""
        return self._totals.read()
