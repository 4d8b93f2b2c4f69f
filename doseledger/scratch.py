"""Scratch storage for intermediate results that must survive executor loss.

Results are written to the shared directory configured in `spark.checkpoint.dir`.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from doseledger import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_application_folders: dict[str, str] = {}
_lock = RLock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subdirectory of the shared directory."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            app_dir = files.create_temp_folder(spark, get_shared_dir(spark))
            _application_folders[app_id] = app_dir
    return f"{_application_folders[app_id]}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back to avoid recomputation.

    Downstream steps benefit from column and partition pruning, and Spark has accurate size
    statistics when deciding whether to broadcast the table.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, "table")
    rows.write.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a reliable checkpoint, preserving partitioning and row order."""
    spark = rows.sparkSession
    with _lock:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(make_scratch_path(spark, "checkpoints"))
    # Re-alias the columns to avoid ambiguous references if the result is joined back to `rows`.
    return rows.toDF(*rows.columns).checkpoint()
