"""Tests for streaming jobs with late data, duplicates, restarts and mid-batch failures."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from doseledger.schemas import to_ddl
from doseledger.sources.versioned import KeyedTable
from doseledger.streaming import pages
from doseledger.streaming.copies import drop_local_duplicates
from doseledger.streaming.editions import MacroEditions
from doseledger.streaming.indicators import GovernmentShare, ZeroDoseTotals
from doseledger.streaming.revisions import (
    RevisionAlerts,
    RevisionSessions,
    SpendingUpsert,
)
from tests.builders import (
    NAN,
    make_arrow_table,
    timestamp_at,
    list_parquet_files,
    first_dose_row,
    page_row,
    revision_row,
    series,
    spending_row,
)
from tests.comparison import assert_rows


@pytest.fixture
def folder(tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 2)
    return str(tmp_path / "job")


@pytest.fixture
def deliver(tmp_path):
    """Write rows to a new input file and run the job until all available data is processed."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run(job, *rows, name="rows"):
        path = input_dir / f"{len(list(input_dir.iterdir()))}-{name}.parquet"
        pq.write_table(make_arrow_table(to_ddl(job.source.columns), rows), path)
        job.run(job.watch(str(input_dir)))
        return job.result()

    return run


@pytest.fixture
def crash_after(monkeypatch, deliver):
    """Run a job on the rows and inject a failure after a write, before Spark commits the batch."""

    def run(target, method_name, job, *rows):
        original_write = getattr(target, method_name)

        def write_then_fail(*args):
            original_write(*args)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(target, method_name, write_then_fail)
            deliver(job, *rows)

    return run


def test_page_landing_is_idempotent_across_duplicates_and_crash(
    spark, folder, deliver, crash_after
):
    valid_page = page_row(1, 0, [{"BOP": 2}, {"BOP": "n/a"}])
    malformed_page = page_row(2, 0, "<html>")
    crash_after(
        pages.PageLandingJob,
        "_land",
        pages.PageLandingJob(spark, folder),
        valid_page,
        malformed_page,
    )
    result = deliver(
        pages.PageLandingJob(spark, folder),
        valid_page,
        malformed_page,
        page_row(3, 2, []),
    )
    assert_rows(result, [(1, "bop", 2020, 2, 1, 2, 1, 2)])
    assert_rows(
        spark.read.parquet(f"{folder}/quarantine").select("body"), [("<html>",)]
    )


def test_drop_local_duplicates_emits_hot_keys_once_and_keeps_all_keys(table, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    hot_key_rows = [(-1, timestamp_at(0), "again"), (None, None, "no key")]
    rows = [
        row for n in range(100) for row in (*hot_key_rows, (n, timestamp_at(n), "once"))
    ]
    events_df = table("id int, sent timestamp, body string", rows).coalesce(1)
    assert_rows(drop_local_duplicates(events_df, ["id", "sent"]), set(rows))
    assert_rows(drop_local_duplicates(events_df.filter("id < -1"), ["id"]), [])


def test_duplicate_requests_are_dropped_before_shuffle(spark, folder, tmp_path):
    job = pages.FetchHealth(spark, folder)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    rows = [page_row(0, 0, [])] * 25_000 + [page_row(1, 0, [])]
    pq.write_table(
        make_arrow_table(to_ddl(job.source.columns), rows), input_dir / "rows.parquet"
    )
    (query,) = job.start(job.watch(str(input_dir)))
    query.awaitTermination()
    (state,) = (
        op
        for op in query.recentProgress[0].stateOperators
        if op.operatorName == "dedupe"
    )
    assert (
        state.numRowsTotal == 2 and state.customMetrics["numDroppedDuplicateRows"] == 0
    )
    assert_rows(job.result().select("n_requests"), [(2,)] * 4)


def test_late_request_is_counted_in_all_four_sliding_windows(spark, folder, deliver):
    throttled = page_row(15, 0, None, status=429)
    deliver(
        pages.FetchHealth(spark, folder),
        throttled,
        page_row(100_000, 0, [], source_table="finance"),
    )
    result = deliver(pages.FetchHealth(spark, folder), throttled, page_row(14, 0, []))
    shared_windows = [
        (timestamp_at(start), "bop", 2, 1, 1, 0.5) for start in (-30, -15, 0)
    ]
    edge_windows = [
        (timestamp_at(-45), "bop", 1, 0, 0, 0),
        (timestamp_at(15), "bop", 1, 1, 1, 1),
    ]
    assert_rows(result.filter("source_table = 'bop'"), shared_windows + edge_windows)


def test_late_revision_does_not_overwrite_newer_withdrawal(
    spark, folder, deliver, crash_after
):
    withdrawal = revision_row(1, 50, 5, withdrawn=True)
    null_key_row = revision_row(2, 0, 5, code=None)
    crash_after(
        KeyedTable, "upsert", SpendingUpsert(spark, folder), withdrawal, null_key_row
    )
    job = SpendingUpsert(spark, folder)
    result = deliver(job, withdrawal, null_key_row, revision_row(3, 10, 7))
    assert_rows(result, [("A", 2020, "TEV", 1, timestamp_at(50), True, None, 2)])
    assert_rows(job.rejected.read().select("revision_id"), [(2,)])


def test_late_revision_retracts_invalidated_alert(spark, inputs, folder, deliver):
    job = RevisionAlerts(
        spark, folder, inputs(spending=[spending_row("A", "TEV", 10)]).spending
    )
    alerts = deliver(
        job, revision_row(1, 20, 30), revision_row(2, 30, 15), revision_row(3, 40, 7)
    )
    assert_rows(
        alerts.select("revision_id", "old_value", "new_value"),
        [(1, 10, 30), (3, 15, 7)],
    )
    alerts = deliver(job, revision_row(4, 10, 18), revision_row(3, 40, 7))
    assert_rows(alerts.select("revision_id"), [(3,)])


@pytest.mark.parametrize("max_lateness", [None, "1 day"])
def test_late_revision_merges_two_sessions(spark, folder, deliver, max_lateness):
    job = RevisionSessions(spark, folder, max_lateness)
    assert (
        deliver(
            job,
            revision_row(1, 1, 1),
            revision_row(2, 61, 1),
            revision_row(3, 91.001, 1),
        ).count()
        == 3
    )
    sessions = deliver(
        job, revision_row(4, 31, 1, withdrawn=True, year=2018), revision_row(1, 1, 1)
    )
    unmerged_session = (
        "A",
        timestamp_at(91.001),
        timestamp_at(91.001),
        1,
        0,
        2020,
        2020,
    )
    assert_rows(
        sessions,
        [("A", timestamp_at(1), timestamp_at(61), 3, 1, 2018, 2020), unmerged_session],
    )


def test_government_share_appends_each_pair_once_when_match_arrives(
    spark, folder, deliver
):
    job = GovernmentShare(spark, folder)
    total_row = spending_row("A", "TEV", 8)
    assert_rows(
        deliver(
            job, total_row, spending_row(None, "TEV", 1), spending_row("B", "GEV", 1)
        ),
        [],
    )
    shares = deliver(
        job,
        total_row,
        spending_row("A", "GEV", 1, updated_at=timestamp_at(9e5)),
        spending_row(None, "GEV", 1),
    )
    assert_rows(shares, [("A", 2020, 8, 1, 12.5, timestamp_at(9e5))] * 2)


def test_correction_replaces_previous_country_zero_dose_count(
    spark, table, folder, deliver, crash_after
):
    country_dim_df = table(
        "country_code string, region string, gavi string", [("A", "North")]
    )
    job = ZeroDoseTotals(spark, folder, country_dim_df)
    crash_after(
        KeyedTable,
        "upsert",
        job,
        first_dose_row("A", 50, 100),
        first_dose_row("B", 10, 10, 2021, 5),
    )
    corrections = [
        first_dose_row("A", 90, 100, minutes=1),
        first_dose_row("A", NAN, 100, minutes=2),
    ]
    totals = deliver(job, *corrections, first_dose_row("B", 99, 10, 2021))
    assert_rows(totals, [("North", 2022, 1, 10, 90), ("Unknown", 2021, 1, 9, 10)])


def test_macro_editions_keep_latest_edition_and_new_years(spark, folder, tmp_path):
    rows_by_file = {
        "edition-2-a": [
            series("A", "LP", y2029="n/a", y2031="10"),
            series("B", "LP", y2031="junk"),
        ],
        "edition-1": [series(code, "LP", y2029="1") for code in "ABC"],
        "edition-2-b": [series("A", "LP", y2031="20")],
    }
    (tmp_path / "inbox").mkdir()
    for name, rows in rows_by_file.items():
        pq.write_table(
            pa.Table.from_pylist(rows), tmp_path / "inbox" / f"{name}.parquet"
        )
        job = MacroEditions(spark, folder)
        job.run(job.watch(str(tmp_path / "inbox")))
    expected = [("A", 2, 1, 2031, 15), ("B", 2, 0, None, None), ("C", 1, 1, 2029, 1)]
    assert_rows(job.result().drop("subject_code"), expected)


def test_skewed_country_year_is_joined_across_tasks_exactly_once_after_crash(
    spark, folder, deliver, crash_after, configure, tmp_path
):
    configure("spark.sql.shuffle.partitions", 9)
    job = GovernmentShare(spark, folder)
    hot_key_rows = [
        spending_row("A", indicator, n)
        for indicator in ("TEV", "GEV")
        for n in range(200)
    ]
    crash_after(GovernmentShare, "_pair", job, *hot_key_rows)
    shares = deliver(job, spending_row("A", "TEV", -1), spending_row("A", "GEV", -1))
    assert shares.count() == shares.distinct().count() == 201 * 201
    assert len(list_parquet_files(tmp_path / "job" / "shares" / "batch_id=0")) == 9
