"""Run the end-to-end pipeline, from raw API pages and the text export to published reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from doseledger.jobs.ingest import ingest_tables, read_landed
from doseledger.jobs.panels import import_macro_export, store_indicator_panel
from doseledger.jobs.progress import ProgressTracker
from doseledger.jobs.publish import publish_reports, published_cells
from doseledger.schemas import GNI_CONSTANT, GNI_CURRENT, LANDING_SCHEMAS
from doseledger.session import run_concurrently
from doseledger.sources.tables import Tables
from doseledger.vocabulary import LANDED_YEARS

log = logging.getLogger(__name__)


def stored_tables(inputs: Tables, folder: str, panel: str) -> Tables:
    """Return `inputs` with the landed tables and the named panel read from a rebuild's folder."""
    landed_tables = {
        table: read_landed(inputs.spark, f"{folder}/landed", table)
        for table in LANDING_SCHEMAS
    }
    return inputs.replacing(
        **landed_tables, **{panel: inputs.spark.read.parquet(f"{folder}/{panel}")}
    )


def rebuild(
    inputs: Tables,
    export_path: str,
    folder: str,
    years: Sequence[int] = LANDED_YEARS,
    run_no: int = 1,
    progress: ProgressTracker | None = None,
) -> DataFrame:
    """Run all stages, writing to `folder`, and return the published cells.

    `inputs` supplies the page log, both GNI tables and the labels. Stages exchange data only
    through stored output, so a rerun skips the completed stages and runs the rest.
    Use a new folder to rebuild from new inputs.
    """
    spark = inputs.spark
    # Validate the GNI tables up front to fail fast, since only the last stage uses them.
    for schema in (GNI_CURRENT, GNI_CONSTANT):
        inputs.stored(schema)
    progress = progress or ProgressTracker(spark, folder)
    landing_folder = f"{folder}/landed"
    load_tables = partial(stored_tables, inputs, folder)
    stages = {
        "ingest": lambda: ingest_tables(
            inputs.api_pages, list(LANDING_SCHEMAS), years, landing_folder, run_no
        ),
        "macro_panel": lambda: import_macro_export(
            spark, export_path, f"{folder}/macro_panel"
        ),
        "indicator_panel": lambda: store_indicator_panel(
            load_tables("macro_panel"), f"{folder}/indicator_panel"
        ),
        "reports": lambda: publish_reports(
            load_tables("indicator_panel"), f"{folder}/reports"
        ),
    }
    completed_stages = progress.finished()

    def run_stage(name: str) -> None:
        if name in completed_stages:
            log.info("stage %s is already finished", name)
            return
        stages[name]()
        progress.finish(name)

    for parallel_stages in (
        ["ingest", "macro_panel"],
        ["indicator_panel"],
        ["reports"],
    ):
        run_concurrently(spark, run_stage, parallel_stages)
    return published_cells(spark, f"{folder}/reports/documents")
