"""Validate the landed tables, splitting their rows into accepted and quarantined."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseledger.operators.reshape import union_all
from doseledger.plans.quality import QUARANTINED_OUTCOMES, classify_row
from doseledger.schemas import LANDING_SCHEMAS
from doseledger.session import run_concurrently
from doseledger.sources.parquet import write_table
from doseledger.sources.tables import Tables
from doseledger.vocabulary import LANDED_YEARS


def validate_tables(
    tables: Tables, folder: str, years: Sequence[int] = LANDED_YEARS
) -> DataFrame:
    """Write every row with its `validation_outcome` and return the row counts per outcome.

    Rows are written in full, including extra columns, to `<table>/validation=accepted` or
    `<table>/validation=quarantined`. All schemas are validated before anything is written.
    """
    source_dfs = dict(
        zip(
            LANDING_SCHEMAS,
            run_concurrently(tables.spark, tables.stored, LANDING_SCHEMAS.values()),
        )
    )
    is_quarantined = F.col("validation_outcome").isin(*QUARANTINED_OUTCOMES)
    # Use two filtered writes: one partitioned write would buffer and sort all of a task's rows.
    status_filters = {"accepted": ~is_quarantined, "quarantined": is_quarantined}

    def write_partition(partition: tuple[str, str]) -> DataFrame:
        status, table = partition
        classified_df = source_dfs[table].withColumn(
            "validation_outcome", classify_row(LANDING_SCHEMAS[table], years)
        )
        path = f"{folder}/{table}/validation={status}"
        return write_table(classified_df.filter(status_filters[status]), path).select(
            F.lit(table).alias("source_table"),
            F.col("year").cast("int").alias("year"),
            F.col("validation_outcome").alias("outcome"),
            is_quarantined.alias("quarantined"),
        )

    outcomes = union_all(
        run_concurrently(
            tables.spark, write_partition, product(status_filters, LANDING_SCHEMAS)
        )
    )
    return outcomes.groupBy(*outcomes.columns).agg(F.count("*").alias("n_rows"))
