"""Streaming jobs that consume the request log of the paginated API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from doseledger.schemas import API_PAGES, LANDING_SCHEMAS
from doseledger.session import run_concurrently
from doseledger.sources.pages import (
    PAGE_KEYS,
    get_all_record_fields,
    column_for_role,
    explode_records,
    flatten_fields,
    record_count,
)
from doseledger.sources.parquet import read_table_or_empty, write_partitions
from doseledger.sources.versioned import KeyedTable
from doseledger.streaming.job import StreamJob, build_update_writer

_RUN_TABLE_YEAR = {"run_no": "int", "source_table": "string", "year": "int"}


class PageLandingJob(StreamJob):
    """Deduplicates pages, lands the records of valid ones and quarantines the rest.

    Records go to `records/source_table=<table>/year=<year>`, unreadable pages to `quarantine`, and
    page counts to `receipts`. Writes are idempotent: each micro-batch has its own partitions and
    overwrites them if replayed after a restart. A record's YEAR field is stored as RECORD_YEAR.
    """

    source = API_PAGES

    def outputs(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        pages = self.once(stream_df, PAGE_KEYS, "fetched_at")
        return {"landing": pages.writeStream.foreachBatch(self._land)}

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        metadata_columns = {"batch_id": F.lit(batch_id), "n_records": record_count()}
        pages = batch_df.withColumns(metadata_columns).persist()
        fields = get_all_record_fields()
        columns = dict(zip(fields, flatten_fields(fields)))
        columns["YEAR"] = columns["YEAR"].alias("RECORD_YEAR")
        # Cluster pages by output partition, or every task would write a file to each partition.
        # Range partitioning does this while still spreading a large table-year over many tasks.
        valid_pages = pages.filter("n_records > 0").repartitionByRange(
            "source_table", "year", "page_id"
        )
        records = explode_records(valid_pages, fields).select(
            *_RUN_TABLE_YEAR,
            "batch_id",
            "feed_id",
            "page_id",
            "record_no",
            *columns.values(),
        )
        page_counts = pages.groupBy(*_RUN_TABLE_YEAR, "batch_id").agg(
            F.count("n_records").alias("n_good"),
            F.count_if(F.isnull("n_records")).alias("n_bad"),
        )
        write_args = [
            (records, f"{self.folder}/records", "source_table", "year", "batch_id"),
            (
                pages.filter("n_records IS NULL"),
                f"{self.folder}/quarantine",
                "batch_id",
            ),
        ]
        try:
            write_partitions(page_counts, f"{self.folder}/receipts", "batch_id")
            run_concurrently(
                batch_df.sparkSession, lambda args: write_partitions(*args), write_args
            )
        finally:
            pages.unpersist()

    def result(self) -> DataFrame:
        """Return good and bad page counts, and record and value totals, per run, table and year."""
        measure_types = {
            schema.measure: "double" for schema in LANDING_SCHEMAS.values()
        }
        measure = column_for_role("measure")
        records = read_table_or_empty(
            self.spark, f"{self.folder}/records", _RUN_TABLE_YEAR | measure_types
        )
        record_stats = records.groupBy(*_RUN_TABLE_YEAR).agg(
            F.count("*").alias("n_records"),
            F.count(measure).alias("n_values"),
            F.sum(measure).alias("value_sum"),
        )
        count_columns = {"n_good": "bigint", "n_bad": "bigint"}
        return (
            read_table_or_empty(
                self.spark, f"{self.folder}/receipts", _RUN_TABLE_YEAR | count_columns
            )
            .groupBy(*_RUN_TABLE_YEAR)
            .agg(*(F.sum(name).alias(name) for name in count_columns))
            .join(record_stats, list(_RUN_TABLE_YEAR), "left")
            .fillna(0, ["n_records", "n_values"])
        )


class FetchHealth(StreamJob):
    """Counts failed and throttled requests per table in one-hour windows sliding by 15 minutes."""

    source = API_PAGES

    def __init__(
        self, spark: SparkSession, output_dir: str, max_lateness: str | None = None
    ):
        super().__init__(spark, output_dir, max_lateness)
        self._windows = KeyedTable(
            spark, f"{output_dir}/windows", ["window_start", "source_table"]
        )

    def outputs(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        requests = stream_df.select(*PAGE_KEYS, "fetched_at", "source_table", "status")
        health_metrics = (
            self.once(requests, PAGE_KEYS, "fetched_at")
            .groupBy(F.window("fetched_at", "60 minutes", "15 minutes"), "source_table")
            .agg(
                F.count("*").alias("n_requests"),
                F.count_if(~F.col("status").eqNullSafe(200)).alias("n_failed"),
                F.count_if(F.col("status") == 429).alias("n_throttled"),
            )
            .selectExpr(
                "window.start window_start", "*", "n_failed / n_requests failure_rate"
            )
            .drop("window")
        )
        return {"windows": build_update_writer(health_metrics, self._windows.upsert)}

    def result(self) -> DataFrame:
        """Return one row per window and source table."""
        return self._windows.read()
