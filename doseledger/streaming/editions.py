"""Streaming jobs that ingest editions of the macroeconomic export from a landing folder."""

from __future__ import annotations

from abc import abstractmethod
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from doseledger import files
from doseledger.jobs.panels import store_indicator_panel, store_series_panel
from doseledger.jobs.publish import publish_documents, published_cells
from doseledger.operators.comparators import unnest_years
from doseledger.operators.reshape import union_all
from doseledger.plans.editions import upsert_series, diff_series
from doseledger.plans.macro import (
    SERIES_KEY,
    is_year_column,
    build_series_table,
    get_year_columns,
)
from doseledger.plans.reports import CONSTANT_DOLLARS, diff_cells
from doseledger.schemas import TableSchema, require_columns
from doseledger.sources.delimited import read_export_records
from doseledger.sources.parquet import (
    read_by_prefix,
    read_by_schema,
    read_table_or_empty,
    write_table,
)
from doseledger.sources.records import CORRUPT_RECORD_COLUMN
from doseledger.sources.tables import Tables
from doseledger.sources.versioned import KeyedTable
from doseledger.streaming.job import StreamJob, read_file_stream

_EDITION_PATH_PATTERN = r".*edition[-_=](\d+)"
_BINARY_FILE_COLUMNS = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "long",
    "content": "binary",
}
_KEY_COLUMNS = {"iso": "string", "subject_code": "string"}
_CELL_COLUMNS = {"level": "string", "label": "string", "year": "int", "value": "double"}


class _EditionStream(StreamJob):
    """Ingests each edition file with its own schema, so new editions can add year columns.

    The edition number is parsed from the path, e.g. `edition-2.xls` or `edition-2/0.parquet`.
    Files without a `.parquet` extension are read as raw delimited text. The rows of an edition, or
    of a single series, may span any number of files and micro-batches.
    """

    source = TableSchema(
        name="edition_files", required={"edition": "int", "path": "string"}
    )

    def watch(self, folder: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the `path` and `edition` of each new file under `folder`."""
        edition = F.regexp_extract("path", _EDITION_PATH_PATTERN, 1).try_cast("int")
        missing_edition_error = F.raise_error(
            F.concat(F.lit("no edition number in "), "path")
        )
        stream_df = read_file_stream(
            self.spark, folder, _BINARY_FILE_COLUMNS, files_per_batch, "binaryFile"
        )
        return stream_df.select(
            F.coalesce(edition, missing_edition_error).alias("edition"), "path"
        )

    def outputs(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"editions": stream_df.writeStream.foreachBatch(self._take_in)}

    @abstractmethod
    def _update(self, editions: Sequence[int]) -> None:
        """Refresh the job's tables after `editions` receive new rows. Must be idempotent."""

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        paths_by_edition = defaultdict(list)
        for edition, path in batch_df.collect():
            paths_by_edition[edition].append(path)
        for edition, paths in paths_by_edition.items():
            write_table(
                self._read(paths), f"{self.folder}/delivered/{edition}/batch-{batch_id}"
            )
        if paths_by_edition:
            self._update(sorted(paths_by_edition))

    def _read(self, paths: Sequence[str]) -> DataFrame:
        """Read the key and year columns, plus `CORRUPT_RECORD_COLUMN` if any file is text."""
        text_paths = [
            files.literal(path) for path in paths if not path.endswith(".parquet")
        ]
        exports = read_by_schema(
            self.spark, [path for path in paths if path.endswith(".parquet")]
        )
        if text_paths:
            exports.append(
                read_export_records(
                    self.spark, text_paths, list(_KEY_COLUMNS), is_year_column
                )
            )
        df = union_all(
            require_columns(export_df, _KEY_COLUMNS, "edition") for export_df in exports
        )
        string_columns = [
            F.col(name).cast("string")
            for name in [*_KEY_COLUMNS, *get_year_columns(df)]
        ]
        return df.select(
            *string_columns, *([CORRUPT_RECORD_COLUMN] if text_paths else [])
        )

    def _editions(self) -> list[int]:
        return sorted(
            map(int, files.list_names(self.spark, f"{self.folder}/delivered"))
        )

    def _series_of(self, edition: int) -> DataFrame:
        """Build the series table from all rows ingested so far for an edition."""
        df = read_by_prefix(self.spark, f"{self.folder}/delivered/{edition}", "batch-")
        return build_series_table(df).withColumn("edition", F.lit(edition))


class MacroEditions(_EditionStream):
    """Maintains each macroeconomic series at the latest edition that contains it."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.series = KeyedTable(
            spark, f"{folder}/series", SERIES_KEY, precedence=["edition"]
        )

    def _update(self, editions: Sequence[int]) -> None:
        series_df = union_all(map(self._series_of, editions))
        entries_sql = ", ".join(
            f"if({name} IS NULL, NULL, struct({year} AS year, {name} AS value))"
            for name, year in get_year_columns(series_df).items()
        )
        observations_sql = f"array_compact(array({entries_sql})) AS known"
        self.series.upsert(
            series_df.selectExpr(*SERIES_KEY, "edition", observations_sql)
        )

    def result(self) -> DataFrame:
        """Return one row per series: its edition, non-null year count and latest observation."""
        return self.series.read().selectExpr(
            *SERIES_KEY,
            "edition",
            "size(known) AS n_years",
            "array_max(known).year AS last_year",
            "array_max(known).value AS last_value",
        )


class ExportToCharts(_EditionStream):
    """Processes each edition end to end and publishes the constant-dollar charts to `documents`.

    `editions/<number>` stores the edition's `changes`, plus snapshots of the `observations`, both
    panels and the report `cells`. Each edition depends only on the previous one, so a failure
    leaves earlier editions intact, and a late file triggers reprocessing from its edition onward.
    """

    def __init__(self, tables: Tables, folder: str):
        super().__init__(tables.spark, folder)
        self._tables = tables

    def _path(self, edition: int | None, name: str) -> str:
        return f"{self.folder}/editions/{edition}/{name}"

    def _update(self, editions: Sequence[int]) -> None:
        all_editions = self._editions()
        for previous, edition in zip([None, *all_editions], all_editions):
            if edition >= editions[0]:
                self._report(
                    edition,
                    self._merge(previous, edition),
                    publish=edition == all_editions[-1],
                )

    def _merge(self, previous: int | None, edition: int) -> DataFrame:
        updates_df = self._series_of(edition)
        previous_df = updates_df.limit(0)
        if previous is not None:
            previous_df = self.spark.read.parquet(self._path(previous, "observations"))
        merged_df = write_table(
            upsert_series(previous_df, updates_df), self._path(edition, "observations")
        )
        changes_df = diff_series(
            previous_df, merged_df.filter(F.col("edition") == edition)
        )
        write_table(changes_df, self._path(edition, "changes"))
        return merged_df

    def _report(self, edition: int, observations_df: DataFrame, publish: bool) -> None:
        panel_df = store_series_panel(
            observations_df, self._path(edition, "macro_panel")
        )
        tables = self._tables.replacing(macro_panel=panel_df)
        indicators_df = store_indicator_panel(
            tables, self._path(edition, "indicator_panel")
        )
        tables = tables.replacing(indicator_panel=indicators_df)
        if publish:
            publish_documents(tables, f"{self.folder}/documents", [CONSTANT_DOLLARS])
            cells_df = published_cells(self.spark, f"{self.folder}/documents")
        else:
            cells_df = unnest_years(CONSTANT_DOLLARS.series(tables))
        write_table(cells_df.select(*_CELL_COLUMNS), self._path(edition, "cells"))

    def result(self) -> DataFrame:
        """Return each report cell before and after the latest edition, and how it changed."""
        last_two = [None, None, *self._editions()][-2:]
        return diff_cells(
            *(
                read_table_or_empty(
                    self.spark, self._path(edition, "cells"), _CELL_COLUMNS
                )
                for edition in last_two
            )
        )
