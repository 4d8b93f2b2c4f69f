"""Read tables from a paginated API.

Executors handle pagination and write every request and response to a page log. Records are then
extracted from the log, so a downstream failure never requires refetching.
"""

from __future__ import annotations

import itertools
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from http.client import HTTPException
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from doseledger.schemas import API_PAGES
from doseledger.scratch import materialize, make_scratch_path
from doseledger.sources.pages import (
    FETCH_KEYS,
    FetchIndex,
    extract_records,
    get_record_fields,
)
from doseledger.sources.parquet import read_table_or_empty

PAGE_SIZE = 10_000

# API table names for the five landing tables.
REMOTE_TABLES = {
    "spending": "MT_AD_IA2030_FINANCING",
    "populations": "REF_POPULATIONS",
    "bop": "V_AD_COV_BOP_LONG",
    "finance": "REF_FINANCING",
    "coverage": "AD_COVERAGES",
}

# Services send bare NaN, the only non-standard JSON constant allowed in a valid page.
_BARE_CONSTANTS = {"NaN": None}
# HTTP statuses that a retry will not resolve.
_NON_RETRYABLE_STATUSES = (400, 401, 403, 404, 410)
_CHARACTERS_PER_BATCH = 8_000_000
_WAVE_GROWTH_FACTOR = 8
_MAX_SEGMENTS_PER_WAVE = 32_768
_PAGE_IDS_PER_WAVE = 2**50
_PAGE_LOG_SCHEMA = pa.schema(
    {
        "feed_id": pa.int64(),
        "source_table": pa.string(),
        "year": pa.int32(),
        "skip_rows": pa.int64(),
        "top_rows": pa.int32(),
        "status": pa.int32(),
        "body": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "fills_segment": pa.bool_(),
    }
)


class PageRequest(NamedTuple):
    """A request for up to `top_rows` records of one table and year, from offset `skip_rows`."""

    feed_id: int
    source_table: str
    year: int
    skip_rows: int
    top_rows: int


class Reply(NamedTuple):
    """An HTTP response status and body. `status` is None if no response was received."""

    status: int | None
    body: str | None = None

    def record_count(self) -> int | None:
        """Return the number of records, or None if the page is invalid."""
        if self.status != 200:
            return None
        try:
            records = json.loads(self.body, parse_constant=_BARE_CONSTANTS.__getitem__)[
                "value"
            ]
        except (ValueError, KeyError, TypeError):
            return None
        return len(records) if isinstance(records, list) else None


class Exchange(NamedTuple):
    """A request, its response, and whether the response reached the segment's end offset."""

    request: PageRequest
    reply: Reply
    fills_segment: bool


Transport = Callable[[PageRequest, str | None], Reply]


@dataclass(frozen=True)
class ODataTransport:
    """HTTP transport that requests pages with OData's `$top`, `$skip` and `$filter`.

    `url` is the service root and may contain `{feed_id}`. Offset pagination needs a stable sort
    order, so set each table's key in `order_by` if the service does not guarantee one.
    """

    url: str
    remote_tables: Mapping[str, str] = field(default_factory=REMOTE_TABLES.copy)
    order_by: Mapping[str, str] = field(default_factory=dict)
    timeout_seconds: float = 120

    def address(self, request: PageRequest) -> str:
        """Build the URL for a page request."""
        query = {
            "$filter": f"YEAR eq {request.year}",
            "$skip": request.skip_rows,
            "$top": request.top_rows,
        }
        if request.source_table in self.order_by:
            query["$orderby"] = self.order_by[request.source_table]
        base_url = self.url.format(feed_id=request.feed_id).rstrip("/")
        table = self.remote_tables.get(request.source_table, request.source_table)
        query_string = urllib.parse.urlencode(
            query, safe="$,", quote_via=urllib.parse.quote
        )
        return f"{base_url}/{urllib.parse.quote(table)}?{query_string}"

    def __call__(self, request: PageRequest, token: str | None) -> Reply:
        http_request = urllib.request.Request(self.address(request))
        if token:
            # Do not forward the token on redirects.
            http_request.add_unredirected_header("Authorization", f"Bearer {token}")
        try:
            with urllib.request.urlopen(
                http_request, timeout=self.timeout_seconds
            ) as response:
                return Reply(response.status, response.read().decode("utf-8-sig"))
        except urllib.error.HTTPError as http_error:
            return Reply(http_error.code)
        except (OSError, HTTPException, UnicodeDecodeError):
            return Reply(None)


class PagedTable(NamedTuple):
    """Typed records from complete fetches, and one error row per incomplete fetch."""

    records: DataFrame
    errors: DataFrame


@dataclass(frozen=True)
class PagedService:
    """Client for a paginated API, using the caller's `transport` and `token`.

    The token is serialized only in the task closure, so it never appears in a plan, option or
    table. Each page is tried up to `attempts` times with exponential backoff. `connections` limits
    concurrent requests and defaults to the cluster's parallelism. Fetches are split into segments
    of at most `segment_rows` records, each read by a single task.
    """

    transport: Transport
    token: str | None = field(default=None, repr=False)
    page_size: int = PAGE_SIZE
    attempts: int = 4
    pause_seconds: float = 1.0
    connections: int | None = None
    segment_rows: int = 100 * PAGE_SIZE

    def exchanges(
        self, feed_id: int, source_table: str, year: int, start: int = 0
    ) -> Iterator[Exchange]:
        """Paginate the segment that begins at `start`, yielding an `Exchange` for every attempt.

        The offset advances by the records received, as a service may return fewer than requested.
        """
        offset = start
        end = start + self.segment_rows
        failures = 0
        while offset < end:
            limit = min(self.page_size, end - offset)
            request = PageRequest(feed_id, source_table, year, offset, limit)
            response = self._ask(request)
            n_records = response.record_count()
            offset += n_records or 0
            failures = 0 if n_records else failures + 1
            yield Exchange(request, response, fills_segment=offset >= end)
            if (
                n_records == 0
                or failures >= self.attempts
                or response.status in _NON_RETRYABLE_STATUSES
            ):
                return
            if failures:
                time.sleep(self.pause_seconds * 2 ** (failures - 1))

    def answers(
        self, feed_id: int, source_table: str, year: int
    ) -> Iterator[tuple[PageRequest, str | None]]:
        """Paginate an entire fetch, yielding (request, body) for each page that has records.

        If the fetch is incomplete, the failed request is yielded last with a body of None.
        """
        unsegmented = replace(self, segment_rows=sys.maxsize)
        for request, response, _ in unsegmented.exchanges(feed_id, source_table, year):
            if n_records := response.record_count():
                yield request, response.body
        if n_records is None:
            yield request, None

    def log_batches(
        self, segments: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Fetch a task's segments and yield their log entries in batches of bounded size."""
        entries, n_chars = [], 0
        for segment in (row for batch in segments for row in batch.to_pylist()):
            for request, response, fills_segment in self.exchanges(**segment):
                metadata = {
                    "fetched_at": datetime.now(UTC),
                    "fills_segment": fills_segment,
                }
                entries.append(request._asdict() | response._asdict() | metadata)
                n_chars += len(response.body or "")
                if n_chars > _CHARACTERS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(entries, _PAGE_LOG_SCHEMA)
                    entries, n_chars = [], 0
        yield pa.RecordBatch.from_pylist(entries, _PAGE_LOG_SCHEMA)

    def _ask(self, request: PageRequest) -> Reply:
        response = self.transport(request, self.token)
        # Redact the token, since error responses often echo the rejected credentials.
        if (
            self.token
            and self.token in (response.body or "")
            and response.record_count() is None
        ):
            return response._replace(body=response.body.replace(self.token, "[token]"))
        return response


def _fetch_segments(
    service: PagedService, segments: DataFrame, first_page_id: int
) -> DataFrame:
    n_tasks = (
        service.connections or segments.sparkSession.sparkContext.defaultParallelism
    )
    return (
        segments.repartitionByRange(n_tasks, *segments.columns)
        .sortWithinPartitions(*segments.columns)
        .mapInArrow(service.log_batches, from_arrow_schema(_PAGE_LOG_SCHEMA))
        .withColumn("page_id", first_page_id + F.monotonically_increasing_id())
    )


def _plan_next_segments(
    service: PagedService, page_log: DataFrame, n_segments: int
) -> DataFrame:
    """Plan the next `n_segments` segments of each fetch whose end offset is not yet requested."""
    multi_segment_fetches = (
        page_log.where("fills_segment").select(*FETCH_KEYS).distinct()
    )
    pages = page_log.join(multi_segment_fetches, FETCH_KEYS, "semi")
    requested_offsets = pages.selectExpr(*FETCH_KEYS, "skip_rows AS end_offset")
    return (
        FetchIndex(pages)
        .outcomes()
        .join(requested_offsets, requested_offsets.columns, "anti")
        .withColumn(
            "ahead",
            F.explode(F.sequence(F.lit(0), F.lit(n_segments - 1).cast("bigint"))),
        )
        .withColumn(
            "start", F.col("end_offset") + F.col("ahead") * service.segment_rows
        )
        .select("feed_id", "source_table", "year", "start")
    )


def fetch_pages(
    service: PagedService,
    feeds: DataFrame,
    tables: Sequence[str],
    years: Sequence[int],
    log_dir: str,
    run_no: int = 1,
) -> DataFrame:
    """Fetch `tables` and `years` from each `feed_id` in `feeds`, and return the run's page log.

    The log is written to `log_dir`, partitioned by run, table and year. The first wave of tasks
    reads one segment per fetch. For longer fetches, each later wave reads eight times as many
    segments in parallel, so even a very large fetch needs few waves and is spread across tasks.
    """
    segments = (
        feeds.select(F.col("feed_id").cast("bigint"))
        .distinct()
        .withColumn("source_table", F.explode(F.lit(list(tables))))
        .withColumn("year", F.explode(F.lit(list(years))))
    )
    path = f"{log_dir}/run_no={run_no}"
    for wave in itertools.count():
        first_page_id = wave * _PAGE_IDS_PER_WAVE
        pages = _fetch_segments(service, segments, first_page_id)
        writer = pages.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            path, "append" if wave else "overwrite", ["source_table", "year"]
        )
        page_log = read_table_or_empty(feeds.sparkSession, path, dict(pages.dtypes))
        page_log = page_log.withColumn("run_no", F.lit(run_no))
        if page_log.where(
            F.col("fills_segment") & (F.col("page_id") >= first_page_id)
        ).isEmpty():
            return page_log.select(*API_PAGES.columns)
        n_segments = min(_WAVE_GROWTH_FACTOR ** (wave + 1), _MAX_SEGMENTS_PER_WAVE)
        segments = materialize(_plan_next_segments(service, page_log, n_segments))


def read_paged_table(
    service: PagedService,
    feeds: DataFrame,
    table: str,
    years: Sequence[int],
    fields: Mapping[str, str] | None = None,
) -> PagedTable:
    """Read one table. `fields` maps dotted paths to types and is optional for landing tables."""
    log_dir = make_scratch_path(feeds.sparkSession, "pages")
    fetch_index = FetchIndex(fetch_pages(service, feeds, [table], years, log_dir))
    records = extract_records(
        fetch_index.landing_pages(), fields or get_record_fields(table)
    )
    return PagedTable(records.drop("source_table", "run_no"), fetch_index.errors())
