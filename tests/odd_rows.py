"""Copy the sample tables and append synthetic edge-case rows.

Each column is sampled from a small set of values to force frequent key collisions. Numeric
values sum exactly in binary floating point, so results do not depend on summation order.
"""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import NAN, timestamp_at

# "AFR" and "AFRO" are also raw labels. The last two values sort differently in UTF-8 and UTF-16.
_CODES = ["A", "a", "A ", "B", "C", "", None, "AFR", "AFRO", "Ω", "𝔸", "～"]
_NAMES = [
    "Land",
    "land",
    "Lend",
    "Lands",
    "Côte",
    "Côte",
    '"q",\n',
    "𝔸x",
    "～x",
    "",
    None,
]
_NUMBERS = [
    0.0,
    -0.0,
    1.0,
    2.0,
    4.0,
    5.0,
    -1.0,
    0.25,
    2.5,
    80.0,
    100.0,
    125.0,
    1e9,
    NAN,
    None,
]
_CELLS = [
    "1",
    "2",
    "4",
    "0.5",
    "-2",
    "8e0",
    " 1,024 ",
    "--",
    " --",
    "n/a",
    ",",
    " ",
    "",
    None,
]
_VALUES = {
    **dict.fromkeys(["country", "country_fk", "country_code", "iso"], _CODES),
    **dict.fromkeys(["nameworken", "name"], [*_NAMES, "AFR", "African Region"]),
    "whoregionc": ["AFR", "AFRO", "afro", "African Region", "Unknown", "All", "", None],
    "gavi_income_status": ["High income", "High Income", "Unknown", None],
    "year": [2010, 2011, *range(2017, 2027)],
    "type": ["TEV", "TEV", "GEV", "GEV", "TERI", "GERI", "tev", "", None],
    "vaccinecode": ["DTPCV1", "DTPCV3", "dtpcv1", "a|", " ", None],
    "district_id": [None, None, 1, 2, 3, -1],
    "updated_at": [timestamp_at(0), timestamp_at(1), timestamp_at(2)],
    "revised_at": [timestamp_at(15 * step) for step in range(60)],
    "feed_id": [-1, -2],
    "skip_rows": [0, 0, 1, 2, 3, -1],
    "body": [
        '{"value": []}',
        '{"value": [{}]}',
        '{"value": [{"NAME": "A", "BOP": NaN, "VALUE": "7"}, {"COUNTRY": "A", "VALUE": 7}]}',
        '{"value": [{}',
    ],
}
_EDGE_CASE_ROW_COUNTS = {
    **dict.fromkeys(
        ["bop", "gni_current", "gni_constant", "macro_export", "macro_update"], 150
    ),
    **dict.fromkeys(["spending", "populations", "finance", "spending_revisions"], 500),
    "api_pages": 1_000,
    "coverage": 3_000,
    "label_map": 0,
}


def _make_edge_case_row(
    template: dict, schema: pa.Schema, row_number: int, rng: random.Random
) -> dict:
    row = dict(template)
    for field in schema:
        if field.name in ("revision_id", "page_id"):
            row[field.name] = -row_number
        elif field.name in _VALUES:
            row[field.name] = rng.choice(_VALUES[field.name])
        elif field.type == pa.float64():
            row[field.name] = rng.choice(_NUMBERS)
        elif re.fullmatch(r"y\d{4}", field.name):
            row[field.name] = rng.choice(_CELLS)
    return row


def copy_with_edge_case_rows(source: str, target: Path) -> None:
    """Copy input tables from `source` to `target`, appending edge-case rows, some duplicated."""
    rng = random.Random(9)
    for name, count in _EDGE_CASE_ROW_COUNTS.items():
        table = pq.read_table(f"{source}/{name}.parquet")
        templates = rng.choices(table.to_pylist(), k=count)
        rows = [
            _make_edge_case_row(template, table.schema, n, rng)
            for n, template in enumerate(templates, start=1)
        ]
        edge_cases = pa.Table.from_pylist(rows + rows[::4], table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target / f"{name}.parquet"
        )
