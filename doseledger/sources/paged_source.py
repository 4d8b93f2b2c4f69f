"""A lazy Spark data source for remote tables that requests only the pages a query needs.

Nothing is fetched or stored until an action runs, and every action refetches. This suits ad hoc
queries over a few years or feeds. To persist a table, or if a single feed-year is too large for one
task, use `paged_api.fetch_pages`, which stores responses and splits large fetches.
"""

from __future__ import annotations

import logging
import operator
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, datasource
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, Filter, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from doseledger.functions.json import record_type
from doseledger.sources.paged_api import PagedService
from doseledger.sources.pages import flatten_fields, get_record_fields

log = logging.getLogger(__name__)

PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"

_SHARED_SCAN_MESSAGE = (
    "a query uses this scan twice with different filters; open the table once for each"
)
_PAGE_SCHEMA = pa.schema(
    {
        "feed_id": pa.int64(),
        "year": pa.int32(),
        "skip_rows": pa.int64(),
        "body": pa.string(),
        "error": pa.string(),
    }
)
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.EqualNullSafe: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, allowed: value in allowed,
}


class IncompleteFetchError(OSError):
    """Raised when the service returns no valid page for an offset in a fetch."""


def _filter_to_predicate(condition: Filter) -> tuple[str, Callable[[int], bool]] | None:
    """Convert a Spark filter to (column name, predicate), or return None if it is unsupported."""
    if isinstance(condition, datasource.Not):
        inner = _filter_to_predicate(condition.child)
        return inner and (inner[0], lambda value: not inner[1](value))
    if compare := _COMPARISONS.get(type(condition)):
        return ".".join(condition.attribute), lambda value: compare(
            value, condition.value
        )
    return None


class _PageReader(DataSourceReader):
    """Reader that fetches every combination of the available feeds and years."""

    def __init__(
        self,
        service: PagedService,
        table: str,
        key_values: dict,
        n_tasks: int,
        keep_errors: bool,
    ):
        self._service = service
        self._table = table
        self._offered = key_values
        self._wanted = dict(key_values)
        self._n_tasks = n_tasks
        self._keep_errors = keep_errors

    def partitions(self) -> list[InputPartition]:
        fetches = list(product(*self._wanted.values()))
        n_tasks = min(self._n_tasks, len(fetches))
        bounds = [len(fetches) * task // n_tasks for task in range(n_tasks)] + [
            len(fetches)
        ]
        return [InputPartition(fetches[start:end]) for start, end in pairwise(bounds)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for feed_id, year in partition.value:
            for request, body in self._service.answers(feed_id, self._table, year):
                error = None if body else f"no good page at offset {request.skip_rows}"
                if error and not self._keep_errors:
                    raise IncompleteFetchError(
                        f"{self._table}, {year}, feed {feed_id}: {error}"
                    )
                page = request._asdict() | {"body": body, "error": error}
                yield pa.RecordBatch.from_pylist([page], _PAGE_SCHEMA)


class _PruningPageReader(_PageReader):
    """Reader that prunes feeds and years using filter pushdown.

    Spark 4.1 reuses one reader for all scans of a source, even if their filters differ. To detect
    this, each pruned fetch emits a placeholder page and Spark reapplies every filter. A placeholder
    that passes the filters means the scan is using another scan's reader.
    """

    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        for column, predicate in filter(None, map(_filter_to_predicate, filters)):
            if column in self._wanted:
                self._wanted[column] = list(filter(predicate, self._wanted[column]))
        return filters

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(None), *super().partitions()]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is not None:
            return super().read(partition)
        pruned = set(product(*self._offered.values())) - set(
            product(*self._wanted.values())
        )
        placeholders = [
            {"feed_id": feed, "year": year, "skip_rows": 0} for feed, year in pruned
        ]
        return iter([pa.RecordBatch.from_pylist(placeholders, _PAGE_SCHEMA)])


def _pages(spark: SparkSession, reader_factory: Callable[[], _PageReader]) -> DataFrame:
    """Register and load a page source. A closure keeps the token out of options and query plans."""
    source_name = f"paged_{uuid.uuid4().hex}"

    class PagedSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> StructType:
            return from_arrow_schema(_PAGE_SCHEMA)

        def reader(self, schema: StructType) -> DataSourceReader:
            return reader_factory()

    spark.dataSource.register(PagedSource)
    # This filter is always true. Without a filter, Spark would reuse the previous query's reader.
    return spark.read.format(source_name).load().where("skip_rows >= 0")


def scan_paged_table(
    spark: SparkSession,
    service: PagedService,
    table: str,
    years: Sequence[int],
    feeds: Sequence[int] = (1,),
    fields: Mapping[str, str] | None = None,
    keep_errors: bool = False,
) -> DataFrame:
    """Lazily scan a table as `feed_id`, `year`, `record_no` and `fields`, named by dotted path.

    `years` and `feeds` list what is available from the service. If `PUSHDOWN_SETTING` is enabled,
    downstream filters on `year` and `feed_id` prune the requests. The service filters records by
    year, so `year` replaces that record field. A query that applies two different filters to the
    table must open it twice, or it will fail.

    An incomplete fetch fails the query with `IncompleteFetchError`. With `keep_errors`, a single
    `error` row replaces all of that fetch's records, which requires shuffling the pages by fetch.
    """
    reader_cls = _PruningPageReader
    if spark.conf.get(PUSHDOWN_SETTING) != "true":
        log.warning(
            "%s is off, so all years and feeds will be requested", PUSHDOWN_SETTING
        )
        reader_cls = _PageReader
    key_values = {"feed_id": sorted(set(feeds)), "year": sorted(set(years))}
    n_tasks = service.connections or spark.sparkContext.defaultParallelism
    pages = _pages(
        spark, lambda: reader_cls(service, table, key_values, n_tasks, keep_errors)
    )
    if keep_errors:
        fetch_error = F.max("error").over(Window.partitionBy(*key_values))
        pages = pages.withColumn("failure", fetch_error).where("error <=> failure")

    declared_fields = fields or get_record_fields(table)
    fields = {
        path: dtype for path, dtype in declared_fields.items() if path.lower() != "year"
    }
    body = F.coalesce(
        "body", F.when(F.isnull("error"), F.raise_error(_SHARED_SCAN_MESSAGE))
    )
    records = F.from_json(body, f"value array<{record_type(fields)}>")["value"]
    return pages.select(
        "*", F.posexplode_outer(records).alias("place", "record")
    ).select(
        *key_values,
        F.expr("skip_rows + place AS record_no"),
        *flatten_fields(fields),
        *(["error"] if keep_errors else []),
    )
