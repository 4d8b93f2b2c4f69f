"""Read and write WARC archives, including segmented records.

A large record is stored as a first segment plus `continuation` records, which may be in any file.
Only segments are shuffled on read: they are grouped by origin record ID, sorted, validated against
the declared total length, and then decoded like any other record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from doseledger import files
from doseledger.files import arrow_path
from doseledger.llm import warc_records
from doseledger.llm.lookup import N_ROWS, lookup
from doseledger.llm.runs import lengths_to_offsets
from doseledger.llm.warc_records import CorruptRecordError
from doseledger.scratch import materialize
from doseledger.session import in_tasks
from doseledger.sources.parquet import empty_table

# Maps each string column to its WARC header. WARC-Page-ID is this library's own extension.
_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "page_id": "warc-page-id",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
    "content_type": "content-type",
}
_METADATA_FIELDS = [(name, pa.string()) for name in ["archive", *_HEADERS]]
_RECORD_SCHEMA = pa.schema(
    [*_METADATA_FIELDS, ("payload", pa.binary()), ("problem", pa.string())]
)
# A part is either a complete record or a segment whose `payload` holds the undecoded block.
_PART_SCHEMA = pa.schema(
    [
        *_RECORD_SCHEMA,
        *((name, pa.string()) for name in ("origin", "segment_number", "total_length")),
    ]
)
_MEMBER_SCHEMA = pa.schema([("member", pa.binary())])
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 4096
_TASK_BYTES = 64 << 20
# Spark's text writer appends a separator to each row. A gzip member ends with the most significant
# byte of its length, which is almost always zero, so that byte is written as the separator.
_MEMBER_END = b"\0"


def _batch_rows(
    rows: Iterable[dict], schema: pa.Schema, payload_col: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches, bounded by row count and by the bytes in `payload_col`."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get(payload_col) or b"")
        if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _record_id(identity: str, segment_number: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{identity}.{segment_number}').urn}>"


@dataclass(frozen=True)
class _RecordLayout:
    """Serializes pages as WARC records with a given date, segment size and chunk size."""

    date: str
    segment_bytes: int
    chunk_bytes: int

    def records(self, page: Mapping) -> Iterator[tuple[dict, bytes]]:
        """Yield (headers, block) for a page's revisit, response, or response segments."""
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": _record_id(page["identity"]),
            "WARC-Date": self.date,
            "WARC-Target-URI": quote(
                page["url"] or "about:blank", safe=string.punctuation
            ),
        }
        first_headers = headers | {
            "WARC-Page-ID": page["page_id"],
            "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
            "Content-Type": "application/http; msgtype=response",
        }
        if page["original"] not in (None, page["identity"]):
            revisit_headers = {
                "WARC-Refers-To": _record_id(page["original"]),
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            }
            yield first_headers | {
                "WARC-Type": "revisit"
            } | revisit_headers, warc_records.RESPONSE_HEAD
            return

        block = warc_records.build_chunked_response(page["payload"], self.chunk_bytes)
        starts = range(0, len(block), self.segment_bytes)
        yield first_headers | {"WARC-Segment-Number": 1 if starts[1:] else None}, block[
            : starts.step
        ]
        for segment_number, start in enumerate(starts[1:], 2):
            continuation_headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(page["identity"], segment_number),
                "WARC-Segment-Origin-ID": headers["WARC-Record-ID"],
                "WARC-Segment-Number": segment_number,
                "WARC-Segment-Total-Length": (
                    len(block) if start == starts[-1] else None
                ),
            }
            yield headers | continuation_headers, block[start : start + starts.step]

    def members(self, page: Mapping) -> Iterator[dict]:
        """Yield each record of a page as a gzip member with its last byte stripped."""
        for headers, block in self.records(page):
            member = warc_records.build_gzip_record(headers, block)
            if not member.endswith(_MEMBER_END):
                member += gzip.compress(b"", mtime=0)
            yield {"member": member.removesuffix(_MEMBER_END)}


def _mark_duplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `original`, the canonical page's identity, for duplicates of at least the minimum size."""
    dedup_key = F.when(F.length("payload") >= min_revisit_bytes, F.col("digest"))
    keyed_pages = pages.withColumn("key", F.coalesce(dedup_key, F.unhex("identity")))
    payload_groups = keyed_pages.groupBy("key").agg(
        F.max(F.struct("page_id", "identity"))["identity"].alias("original"),
        F.count("*").alias(N_ROWS),
    )
    return lookup(
        keyed_pages, payload_groups.where(F.col(N_ROWS) > 1), "key", "identity"
    ).drop("key")


def _partition_files_by_size(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the `path` of each file matching `pattern`, in partitions balanced by file size."""
    sizes = files.get_file_sizes(spark, pattern)
    if not sizes:
        return empty_table(spark, {"path": "string"})
    offsets = lengths_to_offsets(list(sizes.values()))
    bytes_per_task = min(
        offsets[-1] // spark.sparkContext.defaultParallelism + 1, _TASK_BYTES
    )
    return in_tasks(
        spark, pa.table({"path": list(sizes)}), offsets[:-1] // bytes_per_task
    )


def _add_warc_extensions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rename Spark's committed files to `.warc.gz`. A retry skips files already renamed."""
    for batch in batches:
        for filesystem, file_path in map(arrow_path, batch["path"].to_pylist()):
            if filesystem.get_file_info(file_path).is_file:
                filesystem.move(file_path, f"{file_path.removesuffix('.txt')}.warc.gz")
        yield batch


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 1000,
    segment_bytes: int = 32 << 10,
    chunk_bytes: int = 4 << 10,
    records_per_file: int = 8192,
    captured_at: datetime | None = None,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> None:
    """Write one record per page to `.warc.gz` files in `output_dir`, which must not exist yet.

    The payload is the UTF-8 encoded page, in HTTP chunks of `chunk_bytes`. Records are split into
    segments of `segment_bytes`, which bounds a file at `records_per_file` times that size. Payloads
    of at least `min_revisit_bytes` are deduplicated: the page with the largest ID is written as the
    `response` and the rest as `revisit` records. All records are dated `captured_at` (default: now).

    Null HTML is written as an empty payload and a null URL as `about:blank`. A null ID is omitted
    and sorts lowest. Ties on ID are broken by hash. Duplicate rows are each written, as identical
    records. Empty input produces an empty archive. Other columns are ignored.
    """
    if min(segment_bytes, chunk_bytes, records_per_file) < 1:
        raise ValueError(
            "segment_bytes, chunk_bytes and records_per_file must be positive"
        )
    date = (captured_at or datetime.now()).astimezone(UTC)
    layout = _RecordLayout(f"{date:%Y-%m-%dT%H:%M:%SZ}", segment_bytes, chunk_bytes)

    def as_bytes(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")

    hashed_pages = (
        pages.select(
            F.col(page_id).cast("bigint").alias("page_id"),
            as_bytes(url).alias("url"),
            as_bytes(html).alias("payload"),
        )
        .withColumn("digest", F.unhex(F.sha1("payload")))
        .withColumn(
            "identity",
            F.md5(F.concat("digest", as_bytes("page_id"), F.lit(b" "), "url")),
        )
    )

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (member for page in _rows(batches) for member in layout.members(page))
        return _batch_rows(members, _MEMBER_SCHEMA, "member")

    members = _mark_duplicate_payloads(hashed_pages, min_revisit_bytes).mapInArrow(
        serialize, "member binary"
    )
    writer = members.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", _MEMBER_END.decode()
    )
    output_files = _partition_files_by_size(
        pages.sparkSession, files.literal(output_dir)
    )
    output_files.mapInArrow(_add_warc_extensions, output_files.schema).write.save(
        format="noop", mode="append"
    )


def _extract_metadata(archive: str, headers: Mapping[str, str]) -> dict:
    return {"archive": archive} | {
        name: headers.get(header) for name, header in _HEADERS.items()
    }


def _decode_record(metadata: Mapping, block: bytes) -> dict:
    """Decode a complete record, returning its metadata with any `payload` or `problem`."""
    if metadata["record_type"] == "revisit":
        return {**metadata}
    try:
        is_http = (metadata["content_type"] or "").startswith("application/http")
        payload = warc_records.extract_response_payload(block) if is_http else block
    except CorruptRecordError as error:
        return {**metadata, "problem": str(error)}
    algorithm, _, declared_digest = (
        (metadata["declared_digest"] or "").upper().partition(":")
    )
    if algorithm == "SHA1":
        digest = hashlib.sha1(payload).digest()
        if declared_digest.encode() not in (
            base64.b32encode(digest),
            base64.b16encode(digest),
        ):
            return {**metadata, "problem": "wrong payload digest"}
    return {**metadata, "payload": payload}


def _read_records_and_segments(path: str) -> Iterator[dict]:
    """Yield complete records and segments, stopping with an error row if the file is corrupt."""
    filesystem, file_path = arrow_path(path)
    with filesystem.open_input_stream(file_path, compression=None) as stream:
        try:
            for headers, block in warc_records.iter_records(stream):
                if "warc-segment-number" in headers:
                    yield _extract_metadata(path, headers) | {
                        "origin": headers.get("warc-segment-origin-id"),
                        "segment_number": headers["warc-segment-number"],
                        "total_length": headers.get("warc-segment-total-length"),
                        "payload": block,
                    }
                else:
                    yield _decode_record(_extract_metadata(path, headers), block)
        except CorruptRecordError as error:
            yield {"archive": path, "problem": str(error)}


def _reassemble_segments(record: Mapping) -> dict:
    """Reassemble a record from its segments, which must be deduplicated and sorted by number."""
    segments = record["segments"]
    metadata = record["description"]
    total_length = segments[-1]["total_length"]
    is_contiguous = all(
        segment["number"] == number for number, segment in enumerate(segments, 1)
    )
    if not (metadata and is_contiguous and total_length is not None):
        return {
            **(metadata or {"record_id": record["origin"]}),
            "problem": "missing segments",
        }
    block = b"".join(segment["block"] for segment in segments)
    if len(block) != total_length:
        return {**metadata, "problem": "wrong total length"}
    return _decode_record(metadata, block)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files matching `path`, one row per logical record.

    Returns the string columns `archive`, `record_id`, `record_type`, `url`, `captured_at`,
    `page_id`, `refers_to`, `declared_digest` and `content_type`, plus the decoded `payload`.
    Revisits have no payload; see `resolve_revisits`. A record stored several times is returned
    once per copy.

    Corrupt records have a null payload and an error in `problem`: missing or conflicting segments,
    a total length or SHA-1 digest mismatch, or invalid framing. A truncated file yields the records
    before the truncation plus one error row. An empty file or directory yields no rows.

    Each file is streamed once, so it can be any size. Its contents are materialized in scratch
    storage, and only the segments are shuffled.
    """

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for archive in _rows(batches)
            for part in _read_records_and_segments(archive["path"])
        )
        return _batch_rows(parts, _PART_SCHEMA, "payload")

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with_counts = (
            (_reassemble_segments(record), record["n_stored"])
            for record in _rows(batches)
        )
        records = (
            record for record, n_copies in with_counts for _ in range(max(n_copies, 1))
        )
        return _batch_rows(records, _RECORD_SCHEMA, "payload")

    parts = _partition_files_by_size(spark, path).mapInArrow(
        read_parts, from_arrow_schema(_PART_SCHEMA)
    )
    parts = materialize(
        parts.withColumn("is_whole", F.isnull("segment_number")), "is_whole"
    )
    segment = F.struct(
        F.col("segment_number").try_cast("bigint").alias("number"),
        F.col("total_length").try_cast("bigint").alias("total_length"),
        F.col("payload").alias("block"),
    )
    segment_groups = (
        parts.where("NOT is_whole")
        .withColumn(
            "description", F.when(F.isnull("origin"), F.struct("archive", *_HEADERS))
        )
        .groupBy(
            F.coalesce("origin", "record_id").alias("origin"), segment.alias("segment")
        )
    )
    deduplicated = segment_groups.agg(
        F.min("description").alias("first"), F.count("description").alias("n")
    )
    segments_by_origin = deduplicated.groupBy("origin").agg(
        F.min("first").alias("description"),
        F.sum("n").alias("n_stored"),
        F.sort_array(F.collect_list("segment")).alias("segments"),
    )
    reassembled = segments_by_origin.mapInArrow(
        reassemble, from_arrow_schema(_RECORD_SCHEMA)
    )
    return parts.where("is_whole").select(_RECORD_SCHEMA.names).union(reassembled)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add `revisited`, a struct of the given `columns` from the record each revisit refers to.

    The struct is null for non-revisits and unresolved references, and replaces any existing
    `revisited` column. All rows are preserved, and empty input returns no rows. `records` is
    scanned three times, so it should be materialized first.
    """
    join_key = F.coalesce("refers_to", "record_id", "archive")
    keyed_records = records.drop("revisited").select(
        F.struct("*").alias("record"), join_key.alias("target")
    )
    repeated_keys = (
        keyed_records.groupBy("target")
        .agg(F.count("*").alias(N_ROWS))
        .where(F.col(N_ROWS) > 1)
    )
    originals = records.select(
        F.col("record_id").alias("target"), F.struct(*columns).alias("found")
    )
    lookup_table = repeated_keys.join(
        originals.dropDuplicates(["target"]), "target", "left"
    )
    return lookup(keyed_records, lookup_table, "target", "record.record_id", 0).select(
        "record.*",
        F.when(F.col("record.refers_to").isNotNull(), F.col("found")).alias(
            "revisited"
        ),
    )
