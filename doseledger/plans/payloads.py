"""Parse and profile the response bodies in a page log, and compare them across years and runs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from doseledger.scratch import materialize
from doseledger.sources.leaves import (
    json_type,
    parse_page_records,
    sanitize_page_bodies,
)
from doseledger.sources.pages import (
    ANNOTATIONS,
    FetchIndex,
    get_all_record_fields,
    column_for_role,
    explode_records,
    extract_records,
    flatten_fields,
    get_valid_pages,
)

_TABLE_YEAR = ["source_table", "year"]
_LEAF_COUNTS_SCHEMA = pa.schema(
    {
        "source_table": pa.string(),
        "year": pa.int32(),
        "path": pa.string(),
        "json_type": pa.string(),
        "n_records": pa.int64(),
    }
)


def parse_annotated_records(pages: DataFrame) -> DataFrame:
    """Parse valid pages into one row per record, with its entity and flattened annotations."""
    fields = dict.fromkeys(["COUNTRY", "COUNTRY_FK", "NAME"], "string") | ANNOTATIONS
    id_cols = ["page_id", "record_no", *_TABLE_YEAR]
    records = explode_records(get_valid_pages(pages), fields).select(
        *id_cols, *flatten_fields(fields)
    )
    return records.selectExpr(
        *id_cols,
        "coalesce(COUNTRY, COUNTRY_FK, NAME) AS entity",
        "`SOURCE.CODE` AS source_code",
        "`SOURCE.REVIEW.STATE` AS review_state",
        "`SOURCE.REVIEW.ROUND` AS review_round",
        "FLAGS AS flags",
        "NOTE AS note",
    )


def _count_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each batch's records by leaf path and JSON type, with totals under a null path."""
    for batch in batches:
        counts: Counter[tuple] = Counter()
        for table, year, body in zip(*batch.to_pydict().values()):
            for leaves in parse_page_records(body):
                path_types = [
                    (None, None),
                    *zip(leaves, map(json_type, leaves.values())),
                ]
                counts.update((table, year, *path_type) for path_type in path_types)
        rows = [(*key, count) for key, count in counts.items()]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_LEAF_COUNTS_SCHEMA))
        )


def profile_schema_drift(pages: DataFrame) -> DataFrame:
    """Count the records containing each leaf path and JSON type, per table and year."""
    bodies = sanitize_page_bodies(get_valid_pages(pages).select(*_TABLE_YEAR, "body"))
    counts = materialize(
        bodies.mapInArrow(_count_leaves, from_arrow_schema(_LEAF_COUNTS_SCHEMA))
        .groupBy(*_TABLE_YEAR, "path", "json_type")
        .agg(F.sum("n_records").alias("n_records"))
    )
    totals = counts.where("path IS NULL").selectExpr(
        *_TABLE_YEAR, "n_records AS n_total"
    )
    return counts.where("path IS NOT NULL").join(totals, _TABLE_YEAR)


def diff_fetch_runs(pages: DataFrame, old_run: int, new_run: int) -> DataFrame:
    """Return records whose counts differ between two runs, for fetches delivered in both."""
    fetches = FetchIndex(pages.where(F.col("run_no").isin(old_run, new_run)))
    fetch_key = ["feed_id", *_TABLE_YEAR]
    common_fetches = fetches.delivered().groupBy(*fetch_key).count().where("count = 2")
    records = extract_records(fetches.landing_pages(), get_all_record_fields()).drop(
        "YEAR"
    )
    normalized = records.withColumnRenamed("request_year", "year").select(
        *fetch_key,
        "run_no",
        column_for_role("entity").alias("entity"),
        column_for_role("code").alias("code"),
        column_for_role("measure").alias("value"),
    )
    return (
        normalized.join(common_fetches, fetch_key, "semi")
        .groupBy(*fetch_key, "entity", "code", "value")
        .agg(
            F.count_if(F.col("run_no") == old_run).alias("n_old"),
            F.count_if(F.col("run_no") == new_run).alias("n_new"),
        )
        .where("n_old != n_new")
    )
