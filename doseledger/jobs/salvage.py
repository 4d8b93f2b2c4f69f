"""Load manually maintained CSV files that contain encoding errors."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doseledger import schemas
from doseledger.operators.reshape import union_all
from doseledger.session import run_concurrently
from doseledger.sources.delimited import read_typed_csv
from doseledger.sources.dialect import Dialect
from doseledger.sources.parquet import write_table
from doseledger.sources.records import CORRUPT_RECORD_COLUMN

log = logging.getLogger(__name__)

_INCOME_SERIES = {"current": schemas.GNI_CURRENT, "constant": schemas.GNI_CONSTANT}


class SalvageResult(NamedTuple):
    """The written records, split into valid (`sound`) and quarantined (`damaged`)."""

    sound: DataFrame
    damaged: DataFrame


def quarantine_records(corrupt_df: DataFrame, path: str) -> DataFrame:
    """Overwrite and return the quarantine table at `path`, warning if it has any records."""
    quarantined_df = write_table(corrupt_df, path)
    if count := quarantined_df.count():
        log.warning(
            "%d records have undecodable bytes or too many cells; see %s", count, path
        )
    return quarantined_df


def salvage_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    folder: str,
    dialect: Dialect = Dialect(),
) -> SalvageResult:
    """Write the typed `columns` of CSV files to the `sound` and `damaged` tables in `folder`.

    A corrupt record keeps its decodable cells. Its `CORRUPT_RECORD_COLUMN` holds the file, offset
    and raw bytes needed to repair it. If the dialect has a fallback encoding, the remaining
    cells are decoded with it, and the record is still quarantined for review.
    """
    records = read_typed_csv(spark, path, columns, dialect=dialect)
    valid_df = write_table(records.accepted, f"{folder}/sound")
    return SalvageResult(
        valid_df, quarantine_records(records.damaged, f"{folder}/damaged")
    )


def salvage_income_files(
    spark: SparkSession, current_path: str, constant_path: str, folder: str
) -> DataFrame:
    """Load both GNI files into `folder` and return all written records, valid or corrupt.

    `damaged` flags a quarantined record, and `bad_hex` holds its first undecodable cell as hex.
    """
    paths = dict(zip(_INCOME_SERIES, (current_path, constant_path)))

    def load_series(series: str) -> DataFrame:
        schema = _INCOME_SERIES[series]
        columns = {**schema.required, "country_name": "string", "remark": "string"}
        result = salvage_csv(spark, paths[series], columns, f"{folder}/{schema.name}")
        return union_all(result).select(
            F.lit(series).alias("series"),
            "country_code",
            "country_name",
            "year",
            F.col(schema.measure).alias("gni_usd"),
            "remark",
            F.isnotnull(CORRUPT_RECORD_COLUMN).alias("damaged"),
            F.hex(f"{CORRUPT_RECORD_COLUMN}.cell").alias("bad_hex"),
        )

    return union_all(run_concurrently(spark, load_series, paths))
