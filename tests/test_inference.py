"""Test lossless JSON record parsing and schema inference."""

import json

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doseledger.jobs.infer import (
    read_inferred_cells,
    ingest_inferred,
    read_inferred,
    get_stored_fields,
)
from doseledger.schemas import SchemaError
from doseledger.sources import leaves
from doseledger.sources.inference import flatten_records
from tests.builders import INF, complete_fetch_rows, page_row
from tests.comparison import assert_rows

NAMES = st.text('ab. "\\{}[],:é', max_size=3)
VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e300, 1e300) | NAMES,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(NAMES, children, max_size=3),
    max_leaves=8,
)


def reference_leaves(record, prefix=""):
    for name, value in record.items():
        if isinstance(value, dict):
            yield from reference_leaves(value, f"{prefix}{name}.")
        else:
            yield prefix + name, value


@settings(deadline=None, database=None)
@given(
    st.lists(st.dictionaries(NAMES, VALUES, max_size=3), max_size=3),
    VALUES,
    st.booleans(),
)
def test_page_parsing_round_trips_leaf_values(records, extra_value, pretty_print):
    payload = {
        "before": {"value": [extra_value]},
        "value": records,
        "after": extra_value,
    }
    body = json.dumps(
        payload, indent=1 if pretty_print else None, ensure_ascii=pretty_print
    )
    actual = [
        {
            path: json.loads(leaves.compact_json(raw_json))
            for path, raw_json in record.items()
        }
        for record in leaves.parse_page_records(body)
    ]
    assert actual == [dict(reference_leaves(record)) for record in records]


def test_infers_narrowest_column_type_across_partitions(table):
    cases = {
        "a.whole": ("-0", "9223372036854775807", "bigint", 0, 2**63 - 1),
        "beyond": ("1", "9223372036854775808", "double", 1, 2.0**63),
        "flag": ("true", "null", "boolean", True, None),
        "flag_or_marker": ("false", '"n/a"', "string", "false", "n/a"),
        "list": (
            '["\\u00e9", NaN, "null"]',
            "[ ]",
            "array<string>",
            ["é", None, "null"],
            [],
        ),
        "marked": ('"n/a"', "7", "bigint", None, 7),
        "mixed": ("1.50", '"5"', "string", "1.50", "5"),
        "nested": (
            '[ 1, {"a": "\\/"} ]',
            '["x"]',
            "string",
            '[ 1, {"a": "\\/"} ]',
            '["x"]',
        ),
        "nothing": ("null", "NaN", "bigint", None, None),
        "widened": ("2", "1e400", "double", 2, INF),
    }
    records = (
        ", ".join(f'"{path}": {case[n]}' for path, case in cases.items())
        for n in (0, 1)
    )
    pages = table(
        "body string", [(f'{{"value": [{{{record}}}]}}',) for record in records]
    )
    flattened_df = flatten_records(pages.repartition(2)).drop("record_no")
    assert flattened_df.dtypes == [(path, case[2]) for path, case in cases.items()]
    assert_rows(
        flattened_df, [tuple(case[n] for case in cases.values()) for n in (3, 4)]
    )


def test_colliding_field_paths_get_unique_columns(spark, inputs, tmp_path):
    paths = [
        "",
        "Feed_ID",
        "NOTE",
        "a `b`,(c)",
        "body",
        "note",
        "request_year",
        "x.y",
        "year",
    ]
    record = json.dumps({"x": {"y": -1}} | {path: n for n, path in enumerate(paths)})
    page_log = [page_row(1, 0, f'{{"value": [{record}, {{}}]}}'), page_row(2, 2, [])]
    pages = inputs(
        api_pages=[entry | {"source_table": "weather"} for entry in page_log * 2]
    ).api_pages
    assert ingest_inferred(pages, ["weather", "absent"], [2020], str(tmp_path)) == 0
    stored = read_inferred(spark, str(tmp_path), "weather")
    assert (
        stored.count() == 2
        and [field.path for field in get_stored_fields(stored)] == paths
    )
    assert {"NOTE", "x.y", "year"} < set(stored.columns)
    cells = read_inferred_cells(spark, str(tmp_path), ["weather", "absent"])
    assert_rows(cells.select("number_value", "path"), enumerate(paths))


def test_table_exceeding_max_columns_is_rejected_before_write(inputs, tmp_path):
    pages = inputs(
        api_pages=complete_fetch_rows(1, [{str(n): n} for n in range(4)])
    ).api_pages
    with pytest.raises(SchemaError, match="over 3 distinct fields"):
        ingest_inferred(pages, ["bop"], [2020], str(tmp_path), max_columns=3)
    assert not (tmp_path / "bop").exists()
