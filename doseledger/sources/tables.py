"""Catalog of the input tables used by plans and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doseledger import files, schemas
from doseledger.operators.joins import collapse_duplicates
from doseledger.schemas import TableSchema
from doseledger.scratch import materialize
from doseledger.vocabulary import COUNTRY_LABELS, PUBLISHED_LABELS, SPENDING_TYPES

_COUNTED_SPENDING = "counted_spending"
_LABELS = "conformed_labels"
# Maps each input to the derived table that is invalidated when that input is replaced.
_DERIVED_TABLES = {
    schemas.SPENDING.name: _COUNTED_SPENDING,
    schemas.LABEL_MAP.name: _LABELS,
}


def build_default_label_map(spark: SparkSession) -> DataFrame:
    """Build the default label lookup table."""
    labels = F.map_from_arrays(
        F.lit([*PUBLISHED_LABELS]), F.lit([*PUBLISHED_LABELS.values()])
    )
    return spark.range(0, 1, 1, 1).select(F.explode(labels).alias("raw_label", "label"))


def _conformed_table_property(schema: TableSchema) -> property:
    return property(
        lambda tables: tables.conformed(schema), doc=f"The {schema.name} table."
    )


class Tables:
    """Named input tables, loaded lazily and validated against their schemas.

    Tables passed as keyword arguments are used directly; the rest are read from
    `folder/<name>.parquet`. The properties return tables with the canonical column names that the
    plans expect.
    """

    spending = _conformed_table_property(schemas.SPENDING)
    populations = _conformed_table_property(schemas.POPULATIONS)
    bop = _conformed_table_property(schemas.BOP)
    finance = _conformed_table_property(schemas.FINANCE)
    coverage = _conformed_table_property(schemas.COVERAGE)
    gni_current = _conformed_table_property(schemas.GNI_CURRENT)
    gni_constant = _conformed_table_property(schemas.GNI_CONSTANT)
    macro_panel = _conformed_table_property(schemas.MACRO_PANEL)
    indicator_panel = _conformed_table_property(schemas.INDICATOR_PANEL)
    api_pages = _conformed_table_property(schemas.API_PAGES)
    spending_revisions = _conformed_table_property(schemas.SPENDING_REVISIONS)

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **frames: DataFrame
    ):
        self.spark = spark
        self._folder = folder
        self._frames = frames

    def replacing(self, **frames: DataFrame) -> Tables:
        """Return a copy with the given tables replaced and their derived tables invalidated."""
        stale_names = {_DERIVED_TABLES.get(name) for name in frames}
        retained_frames = {
            name: df for name, df in self._frames.items() if name not in stale_names
        }
        return Tables(self.spark, self._folder, **retained_frames | frames)

    def with_spending_counted(self) -> Tables:
        """Return a copy with spending pre-aggregated, in one pass, by the columns reports use."""
        is_reported_type = F.col("type").isin(*SPENDING_TYPES)
        masked_columns = (
            F.when(is_reported_type, F.col(name)).alias(name)
            for name in ("type", "amount")
        )
        counted_df = materialize(
            collapse_duplicates(self.spending, *COUNTRY_LABELS, "year", *masked_columns)
        )
        return self.replacing(**{_COUNTED_SPENDING: counted_df})

    @property
    def counted_spending(self) -> DataFrame:
        """Spending for reports: the pre-aggregated table if available, otherwise the input rows."""
        counted_df = self._frames.get(_COUNTED_SPENDING)
        return self.spending if counted_df is None else counted_df

    def stored(self, schema: TableSchema) -> DataFrame:
        """Load and validate a table, keeping all of its source columns."""
        if schema.name not in self._frames:
            if not self._has(schema):
                raise FileNotFoundError(
                    f"no input table '{schema.name}' in {self._folder}"
                )
            self._frames[schema.name] = self.spark.read.parquet(self._path(schema))
        return schema.check(self._frames[schema.name])

    def conformed(self, schema: TableSchema) -> DataFrame:
        """Return a table's declared columns under their canonical names."""
        return schema.conform(self.stored(schema))

    @property
    def macro_export(self) -> DataFrame:
        """The macroeconomic export, with one string column per year."""
        return self.stored(schemas.MACRO_EXPORT)

    @property
    def macro_update(self) -> DataFrame:
        """The series reissued in the next edition of the export."""
        return self.stored(schemas.MACRO_UPDATE)

    @property
    def labels(self) -> DataFrame:
        """The label lookup table, falling back to the default labels if none is provided."""
        if _LABELS not in self._frames:
            has_label_map = self._has(schemas.LABEL_MAP)
            labels_df = (
                self.conformed(schemas.LABEL_MAP)
                if has_label_map
                else build_default_label_map(self.spark)
            )
            self._frames[_LABELS] = labels_df
        return self._frames[_LABELS]

    def _path(self, schema: TableSchema) -> str:
        return f"{self._folder}/{schema.name}.parquet"

    def _has(self, schema: TableSchema) -> bool:
        if schema.name in self._frames:
            return True
        return self._folder is not None and files.exists(self.spark, self._path(schema))
