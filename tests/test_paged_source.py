"""Test the lazy paged source's filter pushdown, error handling and token confidentiality."""

import json

import pytest

from doseledger.sources.paged_api import PagedService, Reply
from doseledger.sources.paged_source import PUSHDOWN_SETTING, scan_paged_table
from tests.comparison import assert_rows

# Dummy token used only in these tests.
TOKEN = "not-a-real-token"


@pytest.fixture
def scan(spark, tmp_path):
    """Return a function that scans a fake service with three records per feed and year.

    The service writes a marker file for each feed and year requested.
    """

    def transport(request, token):
        (tmp_path / f"{request.feed_id} {request.year}").touch()
        if token != TOKEN or (request.feed_id == 9 and request.skip_rows):
            return Reply(401, f"{token} has expired")
        records = [{"NAME": f"n{n}", "YEAR": request.year} for n in range(3)]
        return Reply(200, json.dumps({"value": records[request.skip_rows :][:2]}))

    def open_table(feeds=(1, 2), **options):
        service = PagedService(transport, TOKEN, connections=2, segment_rows=1)
        return scan_paged_table(
            spark, service, "bop", range(2020, 2025), feeds, **options
        )

    return open_table


def read_logged_requests(log_dir):
    return sorted(tuple(map(int, path.name.split())) for path in log_dir.iterdir())


@pytest.mark.parametrize(
    ("condition", "fetches"),
    [
        ("year = 2023", [(1, 2023), (2, 2023)]),
        (
            "YEAR > 2020 AND year <= 2023 AND year != 2022 AND feed_id = 2",
            [(2, 2021), (2, 2023)],
        ),
        (
            "year IN (2020, 2024, 1999) AND feed_id NOT IN (2, 3)",
            [(1, 2020), (1, 2024)],
        ),
        ("year < 2000", []),
    ],
)
def test_filter_pushdown_prunes_requests(scan, tmp_path, condition, fetches):
    df = scan()
    assert read_logged_requests(tmp_path) == []
    assert_rows(
        df.filter(condition).select("feed_id", "year", "record_no", "NAME"),
        [(*fetch, n, f"n{n}") for fetch in fetches for n in range(3)],
    )
    assert read_logged_requests(tmp_path) == fetches


def test_pushed_filters_do_not_silently_leak_between_scans(scan):
    df = scan()
    assert df.filter("year = 2023").count() == 6
    assert df.count() == 30
    assert df.filter("year = 2020 OR NAME = 'n0'").count() == 14
    assert df.filter("year = 2020").union(scan().filter("year > 2022")).count() == 18
    with pytest.raises(Exception, match="open the table once for each"):
        df.filter("year = 2020").union(df.filter("year > 2022")).count()


def test_returns_same_rows_with_pushdown_disabled(scan, configure, tmp_path, caplog):
    configure(PUSHDOWN_SETTING, False)
    assert scan().filter("year = 2023").count() == 6
    assert (
        len(read_logged_requests(tmp_path)) == 10
        and "all years and feeds" in caplog.text
    )


def test_incomplete_fetch_raises_or_reports_error_without_leaking_token(scan):
    with pytest.raises(
        Exception, match="bop, 2020, feed 9: no good page at offset 2"
    ) as exc_info:
        scan([9]).filter("year = 2020").collect()
    df = scan([1, 9], keep_errors=True).filter("year = 2020")
    assert_rows(
        df.select("feed_id", "NAME", "error"),
        [
            (1, "n0", None),
            (1, "n1", None),
            (1, "n2", None),
            (9, None, "no good page at offset 2"),
        ],
    )
    assert TOKEN not in f"{exc_info.value} {df._jdf.queryExecution().toString()}"
