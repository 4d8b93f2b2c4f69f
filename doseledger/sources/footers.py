"""Group Parquet files by schema, reading their footers on the executors."""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from doseledger import files
from doseledger.files import arrow_path, list_visible_files
from doseledger.session import in_tasks

_MAX_PATHS_PER_TASK = 256
# Footer key for Spark's schema, which distinguishes types that look identical in Parquet.
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"


def _schema_fingerprint(path: str) -> str:
    """Return a hash of a file's column names and types."""
    filesystem, fs_path = arrow_path(path)
    try:
        footer = pq.read_metadata(fs_path, filesystem=filesystem)
    except pa.ArrowInvalid as error:
        raise ValueError(f"{path} is not a Parquet file") from error
    columns = [
        (
            column.path,
            column.physical_type,
            str(column.logical_type),
            column.max_repetition_level,
        )
        for column in footer.schema
    ]
    signature = (columns, (footer.metadata or {}).get(_SPARK_SCHEMA_KEY))
    return hashlib.sha256(repr(signature).encode()).hexdigest()


def _iter_schema_fingerprints(path: str, located: str) -> Iterator[tuple[str, str]]:
    """Yield (fingerprint, path) for a file or directory, or per file if the schemas differ."""
    suffixes = [
        name.removeprefix(located)
        for name in list_visible_files(located, recursive=True)
    ]
    if any(name.count("/") > 1 for name in suffixes):
        # A partitioned table encodes columns in directory names, so Spark must read it separately.
        yield path, path
        return
    fingerprints = {name: _schema_fingerprint(located + name) for name in suffixes}
    if len(set(fingerprints.values())) == 1:
        fingerprints = {"": fingerprints[suffixes[0]]}
    yield from (
        (fingerprint, path + name) for name, fingerprint in fingerprints.items()
    )


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if entries := [
            entry
            for row in batch.to_pylist()
            for entry in _iter_schema_fingerprints(**row)
        ]:
            yield pa.record_batch(list(map(list, zip(*entries))), ["layout", "path"])


def group_by_schema(spark: SparkSession, paths: Sequence[str]) -> list[list[str]]:
    """Group Parquet files or directories by schema in a single query.

    Directories with mixed schemas are expanded into their files. Empty directories are skipped.
    """
    if not paths:
        return []
    parts = list(map(posixpath.split, paths))
    resolved_dirs = {
        parent: files.resolve_path(spark, parent)
        for parent in {part[0] for part in parts}
    }
    resolved_paths = [f"{resolved_dirs[parent]}/{name}" for parent, name in parts]
    n_tasks = max(
        spark.sparkContext.defaultParallelism, len(paths) // _MAX_PATHS_PER_TASK
    )
    path_table = pa.table({"path": paths, "located": resolved_paths})
    paths_df = in_tasks(spark, path_table, np.arange(len(paths)) % n_tasks)
    fingerprints = paths_df.mapInArrow(
        _read_footers, "layout string, path string"
    ).toArrow()
    groups = fingerprints.group_by("layout").aggregate([("path", "list")])["path_list"]
    return sorted(map(sorted, groups.to_pylist()))
