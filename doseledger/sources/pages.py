"""Extract records from the paginated API's page log.

A *valid* page has status 200 and a body that is a JSON object with a `value` array. A *fetch* is
all requests for one run, feed, table and year. It is traversed from offset 0, advancing by the
number of records received, and is *complete* if the traversal reaches an empty array.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseledger.functions.json import json_field, record_type
from doseledger.functions.members import parsed_members, with_fields
from doseledger.operators.paths import hops_taken
from doseledger.operators.reshape import union_all
from doseledger.schemas import LANDING_SCHEMAS
from doseledger.scratch import materialize
from doseledger.session import repartition_if_small

FETCH_KEYS = ["feed_id", "run_no", "source_table", "year"]
PAGE_KEYS = ["page_id", "run_no"]

# Optional fields that any record may have in addition to its table's columns.
ANNOTATIONS = {
    "SOURCE.CODE": "string",
    "SOURCE.REVIEW.STATE": "string",
    "SOURCE.REVIEW.ROUND": "int",
    "FLAGS": "array<string>",
    "NOTE": "string",
}


def get_record_fields(table: str) -> dict[str, str]:
    """Return a landing table's declared field types, keyed by dotted path."""
    return {
        column.upper(): dtype
        for column, dtype in LANDING_SCHEMAS[table].required.items()
    } | ANNOTATIONS


def get_all_record_fields() -> dict[str, str]:
    """Return the union of the fields declared by all landing tables."""
    return {
        path: dtype
        for table in LANDING_SCHEMAS
        for path, dtype in get_record_fields(table).items()
    }


def record_count() -> Column:
    """Return the number of records on a page, or null if the page is invalid."""
    # The parser stops after the first value and would ignore trailing text. To detect it, append a
    # sentinel that the body cannot forge and require it to follow the body directly.
    # Services do send bare NaN, so replace it with a value that is valid wherever null is.
    sentinel = F.xxhash64("body").cast("string")
    body = F.replace("body", F.lit("NaN"), F.lit("{}"))
    parsed = F.from_json(
        F.concat(
            F.lit('{"parts":['), body, F.lit(',{"value":['), sentinel, F.lit("]}]}")
        ),
        "parts array<struct<value array<string>>>, fault string",
        {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
            "columnNameOfCorruptRecord": "fault",
        },
    )

    def count_if_valid(envelope: Column) -> Column:
        parts = envelope["parts"]["value"]
        is_valid = envelope["fault"].isNull() & (F.get(F.get(parts, 1), 0) == sentinel)
        return F.when(is_valid, F.array_size(F.get(parts, 0)))

    # Transform a single-element array to access several fields while parsing the body only once.
    return F.when(
        F.col("status") == 200, F.transform(F.array(parsed), count_if_valid)[0]
    )


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate the page log on `PAGE_KEYS`."""
    return pages.dropDuplicates(PAGE_KEYS)


def get_valid_pages(pages: DataFrame) -> DataFrame:
    """Return the valid pages, deduplicated."""
    return deduplicate_pages(pages.filter(record_count().isNotNull()))


def explode_records(valid_pages: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Explode valid pages into one `record` struct of `fields` per row, with 0-based `record_no`."""
    records = F.from_json("body", f"value array<{record_type(fields)}>")["value"]
    return valid_pages.select(
        "*", F.posexplode(records).alias("record_no", "record")
    ).drop("body")


def flatten_fields(fields: Mapping[str, str]) -> list[Column]:
    """Return the given fields of `record` as columns named by dotted path."""
    return [
        json_field("record", path, dtype).alias(path) for path, dtype in fields.items()
    ]


def _lineage_columns() -> list[Column | str]:
    """Return the lineage columns, aliasing `year` to avoid colliding with a record's own YEAR."""
    record_no = F.expr("skip_rows + record_no AS record_no")
    return [
        "source_table",
        "feed_id",
        "run_no",
        F.col("year").alias("request_year"),
        record_no,
    ]


def extract_records(landing_pages: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Extract `fields` from each record, with its 0-based `record_no` within the fetch."""
    return explode_records(landing_pages, fields).select(
        *_lineage_columns(), *flatten_fields(fields)
    )


def extract_full_records(landing_pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Extract records from pages of any landing table, using the union of all tables' fields.

    Fields not declared by a record's own table are collected in `other_fields` in the same parse.
    """
    exploded = F.posexplode(parsed_members("body")).alias("record_no", "members")
    records = landing_pages.select("*", exploded).select(
        *_lineage_columns(), *extra_cols, "members"
    )
    paths_json = json.dumps(
        {table: list(get_record_fields(table)) for table in LANDING_SCHEMAS}
    )
    declared_paths = F.from_json(F.lit(paths_json), "map<string, array<string>>")[
        F.col("source_table")
    ]
    return with_fields(records, "members", get_all_record_fields(), declared_paths)


def column_for_role(role: str) -> Column:
    """Return the flattened 'entity', 'code' or 'measure' field for each row's source table."""
    fields = {table: getattr(schema, role) for table, schema in LANDING_SCHEMAS.items()}
    return F.coalesce(
        *(
            F.when(F.col("source_table") == table, F.col(field))
            for table, field in fields.items()
            if field
        )
    )


class FetchIndex:
    """An index of the fetches in a page log, each traversed from offset 0.

    Bodies are parsed once to get their record counts. The traversal then runs on this small index.
    """

    def __init__(self, pages: DataFrame):
        self.spark = pages.sparkSession
        self._pages = pages
        n_records = record_count().alias("size")
        # If an offset has multiple responses, use the earliest valid page.
        valid_page_id = F.when(F.isnotnull("size"), F.col("page_id"))
        self._offsets = materialize(
            repartition_if_small(pages)
            .select(
                *FETCH_KEYS, F.col("skip_rows").alias("start"), "page_id", n_records
            )
            .groupBy(*FETCH_KEYS, "start", "page_id", "size")
            .count()
            .groupBy(*FETCH_KEYS, "start")
            .agg(
                F.count("*").alias("n_requests"),
                F.count("size").alias("n_good"),
                F.min(valid_page_id).alias("page_id"),
                F.min_by("size", valid_page_id).alias("size"),
                F.min_by(F.col("count") > 1, valid_page_id).alias("repeated"),
            )
        )
        page_ranges = self._offsets.filter("n_good > 0").selectExpr(
            *FETCH_KEYS,
            "start",
            "try_add(start, nullif(size, 0)) AS end",
            "page_id",
            "repeated",
        )
        self._followed = materialize(hops_taken(page_ranges, FETCH_KEYS))
        self._landing = self._followed.filter("finished AND end IS NOT NULL")

    def outcomes(self) -> DataFrame:
        """Return one row per fetch with its request counts, end offset and completion status."""
        request_counts = self._offsets.select(*FETCH_KEYS, "n_requests", "n_good")
        return (
            union_all([request_counts, self._followed])
            .groupBy(*FETCH_KEYS)
            .agg(
                F.expr("sum(n_requests) AS n_requests"),
                F.expr("sum(n_requests - n_good) AS n_bad"),
                F.expr("count(page_id) AS n_followed"),
                F.expr("sum(n_good) - count(page_id) AS n_unused"),
                F.expr("coalesce(max(end), 0) AS end_offset"),
                F.expr("coalesce(bool_or(finished), false) AS complete"),
            )
        )

    def errors(self) -> DataFrame:
        """Return one row per incomplete fetch, with the offset at which it failed."""
        incomplete_fetches = self.outcomes().filter(~F.col("complete"))
        error = F.format_string("no good page at offset %d", "end_offset").alias(
            "error"
        )
        return incomplete_fetches.select(*FETCH_KEYS, "end_offset", error)

    def delivered(self) -> DataFrame:
        """Return the keys of complete, non-empty fetches."""
        return self._followed.filter("end IS NULL AND start > 0").select(*FETCH_KEYS)

    def landing_entries(self) -> DataFrame:
        """Return log entries holding the records of complete fetches, using one scan and one join.

        Duplicate entries are retained and flagged as `repeated`.
        """
        pages = repartition_if_small(self._pages, "source_table", "year", "page_id")
        return pages.join(self._landing.select(*PAGE_KEYS, "repeated"), PAGE_KEYS)

    def landing_pages(self) -> DataFrame:
        """Return the same pages as `landing_entries`, deduplicated.

        Only pages known to have duplicates go through the deduplication shuffle.
        """
        unique_pages = self._pages.join(
            self._landing.filter("NOT repeated"), PAGE_KEYS, "semi"
        )
        duplicate_pages = self._pages.join(
            self._landing.filter("repeated"), PAGE_KEYS, "semi"
        )
        return unique_pages.unionByName(deduplicate_pages(duplicate_pages))
