"""Versioned Parquet tables with atomic updates.

Overwriting a table while a merge reads from it loses data if the job fails. Instead, each update
writes to a new folder under `data/`, then adds a small commit file under `commits/` listing the
active folders. Readers use the latest commit. A table supports only one writer at a time and never
deletes files.
"""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doseledger import files
from doseledger.operators.groups import get_max_row_per_key
from doseledger.operators.reshape import collect_distinct_values, union_all
from doseledger.schemas import to_ddl
from doseledger.sources.parquet import empty_table

# Maps each data folder, oldest first, to its active bucket folders.
Parts = dict[str, list[str]]

_BUCKET_COLUMN = "key_bucket"


def _commit_filename(version: int) -> str:
    return f"{version:012d}.json"


class _CommittedTable(ABC):
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._commits = f"{folder}/commits"
        self._seen = 0

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._version() > 0

    def superseded_folders(self) -> list[str]:
        """List unreferenced data folders, which are safe to delete when no jobs are running."""
        active_parts = set(self._in_force())
        all_parts = (
            f"data/{name}"
            for name in files.list_names(self.spark, f"{self.folder}/data")
        )
        return [
            f"{self.folder}/{part}" for part in all_parts if part not in active_parts
        ]

    @abstractmethod
    def _in_force(self) -> Iterable[str]:
        """Return the data folders referenced by the latest commit."""

    def _version(self) -> int:
        # Long-running streams have many commits, so list them once and then probe for newer ones.
        if not self._seen:
            filenames = files.list_names(self.spark, self._commits)
            self._seen = int(filenames[-1].removesuffix(".json")) if filenames else 0
        while files.exists(
            self.spark, f"{self._commits}/{_commit_filename(self._seen + 1)}"
        ):
            self._seen += 1
        return self._seen

    def _head(self) -> dict:
        version = self._version()
        if not version:
            raise FileNotFoundError(f"no table has been stored in {self.folder}")
        return json.loads(
            files.read_text(self.spark, f"{self._commits}/{_commit_filename(version)}")
        )

    def _write(self, df: DataFrame, *partition_by: str) -> str:
        part = f"data/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.folder}/{part}", partitionBy=list(partition_by))
        return part

    def _commit(self, df: DataFrame, parts: dict | list) -> None:
        commit = json.dumps({"columns": dict(df.dtypes), "parts": parts})
        files.write_text_atomically(
            self.spark, self._commits, _commit_filename(self._version() + 1), commit
        )


class SnapshotTable(_CommittedTable):
    """A table that is fully overwritten on each update, possibly with a different schema."""

    def read(self) -> DataFrame:
        """Read a snapshot at the latest commit. Later updates do not affect the result."""
        head = self._head()
        paths = (f"{self.folder}/{part}" for part in head["parts"])
        return self.spark.read.schema(to_ddl(head["columns"])).parquet(*paths)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self._commit(df, [self._write(df)])

    def _in_force(self) -> Iterable[str]:
        return self._head()["parts"]


class YearlyTable(_CommittedTable):
    """A table partitioned by `year`, for merges that overwrite individual partitions."""

    def read(self) -> DataFrame:
        """Read a snapshot at the latest commit. Later updates do not affect the result."""
        head = self._head()
        paths_by_base = defaultdict(list)
        for year, part in head["parts"].items():
            paths_by_base[f"{self.folder}/{part}"].append(
                f"{self.folder}/{part}/{year}"
            )
        frames = (
            self.spark.read.schema(to_ddl(head["columns"]))
            .option("basePath", base)
            .parquet(*paths)
            for base, paths in paths_by_base.items()
        )
        return union_all([empty_table(self.spark, head["columns"]), *frames])

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._commit(df, self._write_years(df))

    def replace_years(self, df: DataFrame, years: Iterable[int]) -> None:
        """Overwrite the `years` partitions with `df`, even if some end up empty; keep the rest."""
        replaced_partitions = {f"year={year}" for year in years}
        retained_parts = {
            year: part
            for year, part in self._head()["parts"].items()
            if year not in replaced_partitions
        }
        self._commit(df, retained_parts | self._write_years(df))

    def _in_force(self) -> Iterable[str]:
        return self._head()["parts"].values()

    def _write_years(self, df: DataFrame) -> dict[str, str]:
        part = self._write(df, "year")
        return dict.fromkeys(
            files.list_names(self.spark, f"{self.folder}/{part}"), part
        )


class KeyedTable(_CommittedTable):
    """A merge-on-read table with one row per key, for frequent small upserts.

    An upsert writes only the changed rows. Reads deduplicate by key, keeping the row with the
    highest `precedence` values and breaking ties by latest write. Upserts are therefore idempotent,
    which makes this an exactly-once streaming sink.

    Rows are hashed into `n_buckets` folders on the key columns in `bucket_by`, and lookups read
    only the buckets they need. Both settings must stay fixed for the lifetime of the table. A
    bucket is compacted into a single part once it has more than `max_parts` parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        max_parts: int = 32,
        bucket_by: Sequence[str] = (),
        n_buckets: int = 32,
    ):
        super().__init__(spark, folder)
        self._keys = keys
        self._precedence = precedence
        self._max_parts = max_parts
        self._bucket_by = bucket_by
        self._n_buckets = n_buckets

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert `df` by key and return the rows as they were written."""
        new_parts = self._write_buckets(df)
        parts = (self._head()["parts"] if self.exists() else {}) | new_parts
        self._commit(df, parts)
        part_counts = Counter(
            bucket for buckets in parts.values() for bucket in buckets
        )
        if buckets_to_compact := {
            bucket for bucket, count in part_counts.items() if count > self._max_parts
        }:
            compacted_df = self._winners(
                self._changes(
                    _filter_parts_by_bucket(parts, buckets_to_compact), dict(df.dtypes)
                )
            )
            retained_parts = _filter_parts_by_bucket(
                parts, part_counts.keys() - buckets_to_compact
            )
            self._commit(df, retained_parts | self._write_buckets(compacted_df))
        return self._changes(new_parts, dict(df.dtypes)).drop("_written")

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by a semi join on the keys in `matching`.

        `matching` must include the `bucket_by` columns.
        """
        head = self._head()
        if matching is None:
            return self._winners(self._changes(head["parts"], head["columns"]))
        bucket_ids = collect_distinct_values(
            self._with_bucket(matching), _BUCKET_COLUMN
        )
        parts = _filter_parts_by_bucket(
            head["parts"], {f"{_BUCKET_COLUMN}={bucket_id}" for bucket_id in bucket_ids}
        )
        changes_df = self._changes(parts, head["columns"])
        return self._winners(
            changes_df.join(matching, matching.columns, "semi").select(
                changes_df.columns
            )
        )

    def _in_force(self) -> Iterable[str]:
        return self._head()["parts"]

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        key_hash = F.xxhash64(
            F.lit(0), *(F.col(name).cast("string") for name in self._bucket_by)
        )
        return df.withColumn(_BUCKET_COLUMN, F.pmod(key_hash, F.lit(self._n_buckets)))

    def _write_buckets(self, df: DataFrame) -> Parts:
        part = self._write(self._with_bucket(df), _BUCKET_COLUMN)
        buckets = files.list_names(self.spark, f"{self.folder}/{part}")
        return {part: buckets} if buckets else {}

    def _changes(self, parts: Parts, columns: Mapping[str, str]) -> DataFrame:
        frames = (
            self.spark.read.schema(to_ddl(columns))
            .parquet(*(f"{self.folder}/{part}/{bucket}" for bucket in buckets))
            .select(*columns, F.lit(write_order).alias("_written"))
            for write_order, (part, buckets) in enumerate(parts.items())
        )
        return union_all(
            [empty_table(self.spark, {**columns, "_written": "int"}), *frames]
        )

    def _winners(self, changes_df: DataFrame) -> DataFrame:
        current_df = get_max_row_per_key(
            changes_df, self._keys, [*self._precedence, "_written"]
        )
        return current_df.select(changes_df.columns).drop("_written")


def _filter_parts_by_bucket(parts: Parts, buckets: Collection[str]) -> Parts:
    filtered = {
        part: [b for b in part_buckets if b in buckets]
        for part, part_buckets in parts.items()
    }
    return {
        part: part_buckets for part, part_buckets in filtered.items() if part_buckets
    }
