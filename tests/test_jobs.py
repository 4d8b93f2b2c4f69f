"""Test batch job outputs, idempotency and failure recovery."""

import json
import re
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from doseledger.jobs import panels, rescue
from doseledger.jobs.merges import ObservationStore, SpendingStore
from doseledger.jobs.rebuild import rebuild
from doseledger.jobs.share_report import ShareReport
from doseledger.jobs.validate import validate_tables
from doseledger.plans import macro
from doseledger.plans.indicators import select_indicators
from doseledger.schemas import SchemaError
from tests.builders import (
    NAN,
    timestamp_at,
    list_parquet_files,
    export,
    complete_fetch_rows,
    first_dose_row,
    page_row,
    revision_row,
    spending_row,
)
from tests.comparison import assert_rows, to_tuples


def protection_records(value):
    return [{"NAME": "Land A", "YEAR": 2020, "BOP": value}]


def test_strict_ingest_rescues_values_from_edge_case_json(spark, inputs, tmp_path):
    records = [
        r'{"NOTE": "cut \ud83d", "\ud83d": 1, "NAME": "\ude00"}',
        '{"a.b": 1, "a": {"b": 2}, "a.b": 3}',
        '{"a": {"b": 1}, "a": {"c": 2}}',
        '{"x": 1e400, "y": [NaN, 1.10, "NaN"]}',
    ]
    tables = inputs(
        api_pages=[
            page_row(1, 0, f'{{"value": [{",".join(records)}]}}'),
            page_row(2, 4, []),
        ]
    )
    rescue.ingest_strict(tables.api_pages, ["bop"], [2020], str(tmp_path))
    rescued_df = rescue.read_rescued_values(spark, str(tmp_path))
    assert_rows(
        rescued_df.select("text_value").dropna(), [("cut \N{REPLACEMENT CHARACTER}",)]
    )
    assert_rows(
        rescued_df.select("record_no", "path", "json_value"),
        [
            (0, "NOTE", r'"cut \ud83d"'),
            (0, r"\ud83d", "1"),
            (1, "a.b", "3"),
            (2, "a.b", "1"),
            (2, "a.c", "2"),
            (3, "x", "1e400"),
            (3, "y", '[null,1.10,"NaN"]'),
        ],
    )


def test_macro_panel_is_sorted_with_one_column_per_non_empty_subject(spark, tmp_path):
    subjects = ["LP", "LP", "lp", "YEAR", "a.b `c`"]
    rows = [("B", subject, str(n), "n/a") for n, subject in enumerate(subjects)]
    rows += [("B", "RETIRED", "NA", None), ("A", "NGDP_D", "1", "2")]
    panel = panels.store_macro_panel(export(spark, [2020, 2021], rows), str(tmp_path))
    assert "retired" not in panel.columns
    assert pq.read_table(tmp_path).select(
        ["country_code", "year", "lp"]
    ).to_pydict() == {
        "country_code": ["A", "A", "B"],
        "year": [2020, 2021, 2020],
        "lp": [None, None, 0.5],
    }
    assert_rows(macro.summarize_panel(panel).select("n_subjects"), [(1,), (1,), (4,)])


def test_indicator_panel_handles_high_subject_cardinality(spark, inputs, tmp_path):
    rows = [("A", f"S{n}", "1") for n in range(10_001)]
    tables = inputs().replacing(macro_export=export(spark, [2024], rows))
    tables = panels.with_stored_panels(tables, str(tmp_path))
    assert_rows(
        tables.indicator_panel.select("country_code", "year", "usd"),
        [("A", 2024, None)],
    )


def test_macro_panel_stores_and_projects_subjects_beyond_column_limit(spark, tmp_path):
    rows = [("A", f"S{n}", str(n), None) for n in range(10_001)] + [
        ("B", "S9999", "1", "2")
    ]
    panel = panels.store_macro_panel(export(spark, [2023, 2024], rows), str(tmp_path))
    row = panel.filter("country_code = 'A'").first().asDict()
    pivoted_values = {
        name.upper(): row[name] for name in row if re.fullmatch(r"s\d+", name)
    }
    assert (
        len(pivoted_values) == panels.MAX_SUBJECT_COLUMNS and "S9999" in pivoted_values
    )
    assert pivoted_values | row["other_subjects"] == {f"S{n}": n for n in range(10_001)}
    assert row["n_subjects"] == 10_001
    assert_rows(
        macro.project_subjects(panel, ["S9999", "S9998", "absent"]),
        [
            ("A", 2023, 9999, 9998, None),
            ("B", 2023, 1, None, None),
            ("B", 2024, 2, None, None),
        ],
    )


def test_all_indicators_are_stored_and_selectable_by_exact_code(
    spark, inputs, tmp_path
):
    amounts = [
        ("GEV", 1),
        ("GEV", 1),
        ("GEV", 4),
        ("gev", 5),
        ("GEV ", 6),
        (None, 7),
        ("TEV", NAN),
    ]
    tables = inputs(
        spending=[
            spending_row(code, *entry) for entry in amounts for code in ("A", None)
        ],
        finance=[("B", 2020, f"F{n}", n) for n in range(10_001)],
        coverage=[
            first_dose_row("A", 80, 1, 2020),
            ("A", 2020, "DTPCV1", "WUENIC", 0, 1, 7),
        ],
    ).replacing(macro_export=export(spark, [2020], [("A", "LP", "1,000")]))
    stored = panels.store_all_indicators(tables, str(tmp_path))
    assert_rows(
        stored.selectExpr("country_code", "size(by_code)"), [("A", 5), ("B", 10_001)]
    )
    codes = [
        "spending.GEV",
        "spending.gev",
        "coverage.WUENIC.DTPCV1",
        "macro.LP",
        "finance.F77",
    ]
    selected_df = select_indicators(stored, codes)
    assert_rows(
        selected_df, [("A", 2020, 2, 5, 80, 1000, None), ("B", 2020, *[None] * 4, 77)]
    )
    assert len({name.lower() for name in selected_df.columns}) == 7


def test_coverage_compaction_sorts_rows_and_overwrites_by_year(
    inputs, tmp_path, as_on_a_cluster
):
    rows = [first_dose_row(f"C{n * 37 % 60:02}", n, 1, 2021 + n % 2) for n in range(60)]
    panels.compact_coverage(inputs(coverage=rows).coverage, str(tmp_path))
    files_2021 = list_parquet_files(tmp_path / "year=2021")
    assert len(files_2021) > 1
    assert pq.read_table(sorted(files_2021))["row_no"].to_pylist() == list(range(1, 31))

    corrected_rows = [
        first_dose_row("A", 99, 1),
        first_dose_row("A", NAN, 9, minutes=5),
        first_dose_row("A", 7, 1, minutes=5),
    ]
    stored = panels.compact_coverage(
        inputs(coverage=corrected_rows).coverage, str(tmp_path)
    )
    assert_rows(
        stored.filter("year = 2022").select("row_no", "percentage", "n_rows"),
        [(1, 7, 3)],
    )
    assert list_parquet_files(tmp_path / "year=2021") == files_2021


def test_validation_quarantines_full_rows_with_first_failed_check(
    inputs, table, tmp_path
):
    rows = [
        (" ", 2010, -1),
        ("A", 2010, -1),
        ("A", 2020, -1),
        ("A", 2020, NAN),
        ("A", 2020, 120),
    ]
    bop = table(
        "name string, year int, bop double, extra int", [(*row, 7) for row in rows]
    )
    counts = validate_tables(inputs().replacing(bop=bop), str(tmp_path))
    errors = ["missing_key", "bad_year", "negative"]
    expected = [
        (outcome, outcome in errors, 1) for outcome in [*errors, "missing_value", "ok"]
    ]
    assert_rows(counts.select("outcome", "quarantined", "n_rows"), expected)
    quarantined = pq.read_table(tmp_path / "bop" / "validation=quarantined")
    assert_rows(
        quarantined.select(["extra", "validation_outcome"]),
        [(7, error) for error in errors],
    )


def test_validation_overwrites_both_outputs_without_partitioned_write(
    inputs, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet
    partition_columns = []

    def spy_write(writer, path, **options):
        partition_columns.extend(options["partitionBy"])
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    for value, status in ((-1, "quarantined"), (1, "accepted")):
        validate_tables(inputs(bop=[("A", 2020, value)]), str(tmp_path))
        stored = pq.read_table(tmp_path / "bop").select(["bop", "validation"])
        assert stored.to_pydict() == {"bop": [value], "validation": [status]}
    assert not partition_columns


def test_merge_replaces_entire_series_and_ignores_older_editions(spark, tmp_path):
    first_edition = export(
        spark, [2028, 2029], [(code, "LP", "1", "1") for code in "ABC"]
    )
    second_edition = export(
        spark,
        [2030, 2029],
        [("A", "LP", "2", None), ("B", "LP", "NA", ""), ("D", "LP", "2")],
    )
    store = ObservationStore(spark, str(tmp_path))
    for export_df, edition in (
        (first_edition, 1),
        (second_edition, 2),
        (second_edition, 2),
        (first_edition, 1),
    ):
        store.merge(export_df, edition)
    assert_rows(
        store.read().drop("subject_code"),
        [("A", 2030, 2, 2), ("C", 2028, 1, 1), ("C", 2029, 1, 1), ("D", 2030, 2, 2)],
    )


def test_merge_stores_one_row_per_series_and_recovers_from_failure(spark, tmp_path):
    years = range(2011, 2030)
    first_edition = export(
        spark, years, [(code, "LP", *["1"] * len(years)) for code in "ABC"]
    )
    store = ObservationStore(spark, str(tmp_path))
    store.merge(first_edition, 1)
    with pytest.raises(Exception, match="stopped"):
        store.merge(
            first_edition.withColumn("y2029", F.raise_error("stopped").cast("string")),
            2,
        )
    assert_rows(store.read().groupBy("edition").count(), [(1, 3 * len(years))])
    store.merge(export(spark, [2030], [("A", "LP", "2")]), 2)
    assert_rows(store.read().groupBy("edition").count(), [(1, 2 * len(years)), (2, 1)])
    assert spark.read.parquet(*store.read().inputFiles()).count() == 3


def test_out_of_order_revisions_merge_without_rewriting_other_years(
    spark, inputs, tmp_path
):
    initial_rows = [
        spending_row("A", "TEV", 1, updated_at=timestamp_at(99)),
        spending_row("A", "TEV", 5, 2019),
        spending_row(None, "TEV", 1),
    ]
    store = SpendingStore(spark, str(tmp_path))
    store.load(inputs(spending=initial_rows).spending)
    files_2019 = {path for path in store.read().inputFiles() if "year=2019" in path}
    newer_batch = [
        revision_row(1, 9, 0, withdrawn=True),
        revision_row(2, 1, NAN, "B"),
        revision_row(3, 1, 1, None),
    ]
    for batch in (newer_batch, [revision_row(4, 5, 7)], newer_batch):
        store.merge(inputs(spending_revisions=batch).spending_revisions)
    assert_rows(
        store.read(),
        [
            ("A", 2019, "TEV", 5, None, timestamp_at(0)),
            ("B", 2020, "TEV", None, 2, timestamp_at(1)),
        ],
    )
    assert files_2019 < set(store.read().inputFiles())
    assert_rows(store.rejected_revisions.read().select("revision_id"), [(3,)])
    assert pq.read_table(tmp_path / "rejected" / "spending").num_rows == 1


def test_share_report_refresh_is_incremental_and_idempotent(inputs, tmp_path):
    tables = inputs(
        spending=[
            spending_row(c, k, v) for c in "AB" for k, v in (("TEV", 100), ("GEV", 10))
        ]
    )
    report = ShareReport(str(tmp_path), tables.labels, [2020])
    report.build(tables.spending)

    def refresh(*revisions):
        cells = report.refresh(inputs(spending_revisions=revisions).spending_revisions)
        return {
            label: rest
            for _, label, _, *rest in to_tuples(cells.filter("level = 'country'"))
        }

    first_batch = [
        revision_row(1, 5, 50, nameworken="New A"),
        revision_row(2, 5, None, "B", withdrawn=True),
    ]
    removed = [10, None, "removed"]
    assert refresh(*first_batch) == {
        "Land A": removed,
        "Land B": removed,
        "New A": [None, 20, "added"],
    }
    second_batch = [revision_row(3, 9, 25, type="GEV"), revision_row(4, 1, 999)]
    assert refresh(*second_batch) == {"New A": [20, 50, "changed"]}
    assert refresh(*first_batch) == {"New A": [50, 50, "same"]}


def test_rebuild_resumes_after_failed_stage(inputs, tmp_path):
    records = [
        {
            "COUNTRY": "A",
            "NAMEWORKEN": "Land A",
            "YEAR": 2020,
            "TYPE": kind,
            "VALUE_TRANSFORMED": v,
        }
        for kind, v in (("TEV", 8), ("GEV", 1))
    ]
    tables = inputs(
        api_pages=[
            *complete_fetch_rows(1, records, source_table="spending"),
            *complete_fetch_rows(3, protection_records(70)),
        ]
    )
    export_path = tmp_path / "outlook.xls"
    output_dir = tmp_path / "out"
    export_path.write_text("ISO\t2024\nA\t1\n", "utf-16-le")
    with pytest.raises(SchemaError):
        rebuild(tables, str(export_path), str(output_dir))
    ingested_files = list_parquet_files(output_dir / "landed")

    export_path.write_text(
        "ISO\tWEO Subject Code\t2024\tEstimates Start After\nA\tLP\t1\t\n", "utf-16-le"
    )
    cells = rebuild(tables, str(export_path), str(output_dir)).dropna()
    assert_rows(
        cells.select("metric", "year", "value"),
        [("fin_sus", 2020, 12.5), ("bop", 2020, 70)],
    )
    assert list_parquet_files(output_dir / "landed") == ingested_files
