"""Spark session setup for the CLI, and helpers for concurrent jobs and repartitioning."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A long-running stream would otherwise retain the checkpoints of every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Push filters down to lazily read remote tables to limit which pages are requested.
    "spark.sql.python.filterPushdown.enabled": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs have many short stages that would otherwise spend much of their time repeating codegen.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_MAX_PARALLEL_JOBS = 8
# About 50 MB of narrow rows in a sort.
_SORTED_ROWS_PER_TASK = 500_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, which do not affect query results."""
    builder = SparkSession.builder.appName("doseledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on the items concurrently so straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor(_MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, for sizing CPU-bound steps."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame, *range_columns: str) -> DataFrame:
    """Repartition `df` only if it is too small for its scan to use all cores.

    Spark splits files by compressed size, which is a poor estimate of the cost of parsing their
    text. If `range_columns` are given, range partitioning keeps rows with nearby values together.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    min_split_bytes = spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    if (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        > (cores - 1) * min_split_bytes
    ):
        return df
    return (
        df.repartitionByRange(cores, *range_columns)
        if range_columns
        else df.repartition(cores)
    )


def repartition_for_sort(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Repartition `df` by `keys` before it is expanded to at most `max_rows` rows and sorted.

    Spark sizes tasks by shuffle bytes, which ignores any later row expansion. Scaling the
    partition count with `max_rows` keeps the rows per task from growing with the table.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(cores, math.ceil(max_rows / _SORTED_ROWS_PER_TASK)), *keys
    )


def in_tasks(spark: SparkSession, work: pa.Table, task_of_row: np.ndarray) -> DataFrame:
    """Distribute work items, such as files to read, into one partition per `task_of_row` value."""
    task_ids, partition_ids = np.unique(task_of_row, return_inverse=True)
    df = spark.createDataFrame(
        work.append_column("_task", [partition_ids.astype(np.int32)])
    )
    return df.repartitionById(len(task_ids), "_task").drop("_task")
