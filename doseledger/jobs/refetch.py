"""Apply refetched source data to the stored tables and republish the affected charts."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseledger.jobs.ingest import apply_fetches, fetches_of
from doseledger.jobs.panels import store_indicator_panel
from doseledger.jobs.progress import ProgressTracker
from doseledger.jobs.publish import publish_reports, published_cells
from doseledger.jobs.rebuild import stored_tables
from doseledger.operators.reshape import collect_distinct_values
from doseledger.plans.reports import REPORTS, diff_cells
from doseledger.schemas import (
    COVERAGE,
    GNI_CONSTANT,
    GNI_CURRENT,
    INDICATOR_PANEL,
    LANDING_SCHEMAS,
)
from doseledger.sources.parquet import write_table
from doseledger.sources.tables import Tables
from doseledger.vocabulary import LANDED_YEARS

log = logging.getLogger(__name__)


def refetch(
    inputs: Tables, folder: str, years: Sequence[int] = LANDED_YEARS, after_run: int = 1
) -> DataFrame:
    """Apply later page log runs to a completed rebuild; return each cell's old and new value.

    A complete, non-empty fetch replaces the records of its feed, table and year; any other fetch
    changes nothing. Only outputs downstream of a refetched table are recomputed. The changes
    are written to `<folder>/refetches/<number>`.

    The previous cells and the names of the affected tables are checkpointed before any data is
    modified. After an interruption, the next call therefore resumes the work and still compares
    against the last complete publication.
    """
    spark = inputs.spark
    progress = ProgressTracker(inputs.spark, folder)
    completed_steps = progress.finished()
    documents_folder = f"{folder}/reports/documents"
    if "reports" not in completed_steps:
        raise FileNotFoundError(f"{folder} holds no finished rebuild")
    for schema in (GNI_CURRENT, GNI_CONSTANT):
        inputs.stored(schema)
    refetch_no = next(n for n in count(1) if f"refetch-{n}" not in completed_steps)
    step = f"refetch-{refetch_no}"
    history_folder = f"{folder}/refetches/{refetch_no}"
    if f"{step}-begun" not in completed_steps:
        write_table(
            published_cells(spark, documents_folder), f"{history_folder}/previous_cells"
        )
        progress.finish(f"{step}-begun")

    fetches = fetches_of(
        inputs.api_pages.filter(F.col("run_no") > after_run),
        list(LANDING_SCHEMAS),
        years,
    )
    changed_tables = {
        table
        for table in LANDING_SCHEMAS
        if f"{step}-changes-{table}" in completed_steps
    }
    for table in (
        set(collect_distinct_values(fetches.delivered(), "source_table"))
        - changed_tables
    ):
        progress.finish(f"{step}-changes-{table}")
        changed_tables.add(table)
    apply_fetches(fetches, f"{folder}/landed")

    if COVERAGE.name in changed_tables:
        tables = stored_tables(inputs, folder, "macro_panel")
        store_indicator_panel(tables, f"{folder}/{INDICATOR_PANEL.name}")
        changed_tables.add(INDICATOR_PANEL.name)
    stale_reports = [
        report
        for report in REPORTS
        if any(source.name in changed_tables for source in report.inputs)
    ]
    log.info(
        "changed: %s; republishing %s",
        sorted(changed_tables),
        [report.metric for report in stale_reports],
    )
    if stale_reports:
        tables = stored_tables(inputs, folder, INDICATOR_PANEL.name)
        publish_reports(tables, f"{folder}/reports", stale_reports)

    previous_cells = spark.read.parquet(f"{history_folder}/previous_cells")
    cell_diff = diff_cells(
        previous_cells, published_cells(spark, documents_folder), by=["metric"]
    )
    changes = write_table(cell_diff, f"{history_folder}/changes")
    progress.finish(step)
    return changes
