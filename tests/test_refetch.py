"""Tests for incrementally applying later fetch runs to a completed rebuild and its charts."""

import pytest

from doseledger.jobs import refetch as job
from doseledger.jobs.rebuild import rebuild
from tests.builders import list_parquet_files, complete_fetch_rows, page_row
from tests.comparison import assert_rows


def spending_fetch_rows(first_page, country_code, government_spending, **kwargs):
    common_fields = {
        "COUNTRY": country_code,
        "NAMEWORKEN": f"Land {country_code}",
        "YEAR": 2020,
    }
    amounts = {"TEV": 8, "GEV": government_spending}
    records = [
        common_fields | {"TYPE": kind, "VALUE_TRANSFORMED": amounts[kind]}
        for kind in amounts
    ]
    return complete_fetch_rows(first_page, records, source_table="spending", **kwargs)


def protection_fetch_rows(first_page, value, **kwargs):
    return complete_fetch_rows(
        first_page, [{"NAME": "Land A", "YEAR": 2020, "BOP": value}], **kwargs
    )


def filter_changed_cells(changes):
    return changes.filter("change != 'same' AND year = 2020").drop("level", "year")


def test_refetch_republishes_only_changes_and_recovers_from_failure(
    inputs, tmp_path, monkeypatch
):
    pages = [
        *spending_fetch_rows(1, "A", 1),
        *spending_fetch_rows(3, "B", 2, feed_id=2),
        *protection_fetch_rows(5, 70),
    ]
    export_path = tmp_path / "outlook.xls"
    output_dir = tmp_path / "out"
    export_path.write_text(
        "ISO\tWEO Subject Code\t2024\tEstimates Start After\nA\tLP\t1", "utf-16-le"
    )
    with pytest.raises(FileNotFoundError, match="no finished rebuild"):
        job.refetch(inputs(api_pages=pages), str(output_dir))
    rebuild(inputs(api_pages=pages), str(export_path), str(output_dir))
    unchanged_files = list_parquet_files(
        output_dir / "indicator_panel"
    ) | list_parquet_files(output_dir / "landed/spending")
    unchanged_files |= list_parquet_files(output_dir / "reports/cells/metric=fin_sus")

    pages += [
        *protection_fetch_rows(10, 75, run_no=2),
        spending_fetch_rows(12, "A", 7, run_no=2)[0],
    ]
    pages += [page_row(14, 0, [], source_table="spending", feed_id=2, run_no=2)]
    changes = job.refetch(inputs(api_pages=pages), str(output_dir))
    assert_rows(filter_changed_cells(changes), [("bop", "Land A", 70, 75, "changed")])
    assert unchanged_files < list_parquet_files(output_dir)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(job, "publish_reports", lambda *_: 1 / 0)
        job.refetch(
            inputs(api_pages=spending_fetch_rows(20, "C", 4, feed_id=2, run_no=3)),
            str(output_dir),
        )
    recovered_changes = filter_changed_cells(
        job.refetch(inputs(api_pages=pages), str(output_dir))
    )
    assert_rows(
        recovered_changes.filter("metric = 'fin_sus'").drop("metric"),
        [("Land B", 25, None, "removed"), ("Land C", None, 50, "added")],
    )
    assert filter_changed_cells(
        job.refetch(inputs(api_pages=pages), str(output_dir))
    ).isEmpty()
