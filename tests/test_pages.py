"""Tests for API pagination and page log parsing."""

import io
import json
import urllib.error
import urllib.request

import pytest

from doseledger.plans import payloads
from doseledger.sources import paged_api
from doseledger.sources.paged_api import (
    ODataTransport,
    PagedService,
    PageRequest,
    Reply,
)
from doseledger.sources.pages import FetchIndex, extract_records, record_count
from tests.builders import complete_fetch_rows, page_row
from tests.comparison import assert_rows, to_tuples

# Dummy token used only in these tests.
TOKEN = "not-a-real-token"


def named_records(*names):
    return [{"NAME": name} for name in names]


def test_valid_page_requires_json_object_with_value_array(inputs):
    valid = ['{"value": []}', ' {"value": [{"BOP": NaN}]}\n']
    # Intentionally malformed response bodies.
    invalid = [
        None,
        "",
        "<html>",
        '{"value": [',
        '{"value": []',
        '{"value": []} x',
        '[{"value": []}]',
    ]
    invalid += ['{"value": "[]"}', '{"value": null}', '{"Value": []}', "{'value': []}"]
    invalid += [
        '{"value":[]}}',
        '{"value":[]},"x":1',
        '{"value":[{"NAME":"a"}]}} <html>',
    ]
    invalid += [
        '{"value":[]}]}',
        '{"value":[]},{"value":[1]}',
        '{"value":[]},{"value":[1]}]}',
    ]
    invalid += [
        '{"value":[{"BOP":+INF}]}',
        '{"value":[{"BOP":Infinity}]}',
        '{"value":NaN}',
        "NaN",
    ]
    pages = [page_row(n, 0, body) for n, body in enumerate(valid + invalid)] + [
        page_row(-1, 0, [], status=500)
    ]
    valid_df = inputs(api_pages=pages).api_pages.filter(record_count().isNotNull())
    assert_rows(valid_df.select("body"), [(body,) for body in valid])
    assert [Reply(200, body).record_count() for body in valid + invalid] == [0, 1] + [
        None
    ] * len(invalid)


def test_fetch_uses_earliest_valid_page_per_offset(inputs):
    complete = [
        page_row(1, 0, None, status=None),
        page_row(2, 0, named_records("a", "a")),
        page_row(2, 0, named_records("a", "a")),
        page_row(3, 0, named_records("retry")),
        page_row(4, 1, named_records("off the path")),
        page_row(5, 2, named_records("b")),
        page_row(6, 3, []),
        page_row(7, 9, named_records("past the end")),
    ]
    incomplete = [
        page_row(8, 0, named_records("lost"), feed_id=2),
        page_row(9, 5, [], feed_id=2),
    ]
    never_started = [page_row(10, 0, [], status=429, feed_id=3)]
    fetches = FetchIndex(
        inputs(api_pages=complete + incomplete + never_started).api_pages
    )
    records = extract_records(fetches.landing_pages(), {"NAME": "string"})
    assert_rows(records.select("record_no", "NAME"), [(0, "a"), (1, "a"), (2, "b")])
    assert_rows(
        fetches.outcomes().drop("run_no", "source_table", "year"),
        [
            (1, 7, 1, 3, 3, 3, True),
            (2, 2, 0, 1, 1, 1, False),
            (3, 1, 1, 0, 0, 0, False),
        ],
    )
    assert_rows(fetches.errors().select("feed_id", "end_offset"), [(2, 1), (3, 0)])


def test_type_mismatch_nulls_only_the_affected_field(inputs):
    edge_cases = [
        {"SOURCE": "x"},
        {"SOURCE": {"REVIEW": [1], "CODE": "c"}},
        {"FLAGS": {"a": 1}},
    ]
    edge_cases += [{"FLAGS": []}, {"SOURCE": {"REVIEW": {"ROUND": "two"}}}]
    pages = [page_row(1, 0, [fields | {"NAME": 'Î\t"𝔸'} for fields in edge_cases])]
    records = payloads.parse_annotated_records(inputs(api_pages=pages).api_pages)
    assert_rows(records.select("entity", "review_round"), [('Î\t"𝔸', None)] * 5)
    assert_rows(
        records.select("source_code", "flags").dropna("all"), [("c", None), (None, [])]
    )


def test_schema_drift_profiles_nested_fields_and_distinguishes_integers_from_floats(
    inputs,
):
    body = (
        '{"value": [{"a": 5, "n": {"m": {"k": {"z": null}}, "e": {}}, "l": [{"x": 1}]},'
    )
    body += ' {"a": 5.0, "A": true}, {"a": 5e0}, {"a": 100000000000000000000}, {}]}'
    drift = payloads.profile_schema_drift(
        inputs(api_pages=[page_row(1, 0, body)] * 2).api_pages
    )
    leaves = [
        ("a", "integer", 2),
        ("a", "float", 2),
        ("A", "boolean", 1),
        ("l", "array", 1),
    ]
    assert_rows(
        drift, [("bop", 2020, *leaf, 5) for leaf in [*leaves, ("n.m.k.z", "null", 1)]]
    )


def test_schema_drift_infers_numeric_types_from_literals_and_counts_paths_once_per_record(
    inputs,
):
    records = [
        '{"a": 1, "a": 2}',
        f'{{"b": {"9" * 40}}}',
        '{"b": 10000000000000000000.0}',
    ]
    records += ['{"c.d": 1, "c": {"d": 1}}']
    pages = [page_row(1, 0, f'{{"value": [{",".join(records)}]}}')]
    leaves = [("a", "integer"), ("b", "integer"), ("b", "float"), ("c.d", "integer")]
    drift = payloads.profile_schema_drift(inputs(api_pages=pages).api_pages)
    assert_rows(drift, [("bop", 2020, *leaf, 1, 4) for leaf in leaves])


def test_schema_drift_handles_unpaired_surrogates_and_deep_nesting(inputs):
    nested_json = '{"d":' * 900 + "1" + "}" * 900
    pages = [
        page_row(
            1, 0, rf'{{"value": [{{"\ud83d": "\ud83d", "n": NaN}}, {nested_json}]}}'
        )
    ]
    drift = payloads.profile_schema_drift(inputs(api_pages=pages).api_pages).select(
        "path", "json_type"
    )
    assert_rows(
        drift, [(r"\ud83d", "string"), ("n", "null"), (".".join("d" * 900), "integer")]
    )


def test_schema_drift_does_not_widen_integers_to_floats_across_years(inputs):
    pages = [page_row(1, 0, [{"BOP": 5}], year=2019), page_row(2, 0, [{"BOP": 5.5}])]
    drift = payloads.profile_schema_drift(inputs(api_pages=pages).api_pages)
    assert_rows(drift.select("year", "json_type"), [(2019, "integer"), (2020, "float")])


def test_run_diff_compares_by_value_where_both_runs_returned_records(inputs):
    old = complete_fetch_rows(1, [{"NAME": "a", "BOP": 5}, {"NAME": "b", "BOP": 1}, {}])
    new = complete_fetch_rows(
        3, [{}, {"NAME": "b", "BOP": 2}, {"NAME": "a", "BOP": 5.0}], run_no=2
    )
    emptied_feed = [
        *complete_fetch_rows(5, named_records("c"), feed_id=2),
        page_row(7, 0, [], feed_id=2, run_no=2),
    ]
    changes = payloads.diff_fetch_runs(
        inputs(api_pages=old + new + emptied_feed).api_pages, 1, 2
    )
    assert_rows(
        changes.select("entity", "value", "n_old", "n_new"),
        [("b", 1, 1, 0), ("b", 2, 0, 1)],
    )


def test_pagination_handles_short_pages_and_does_not_leak_token(spark, tmp_path):
    def transport(request, token):
        if request.year == 2021 and request.skip_rows:
            return Reply(401, f"{token} has expired")
        rows = [{"N": {"V": n}} for n in range(5)][request.skip_rows :][
            : request.top_rows - 1
        ]
        return Reply(200, json.dumps({"value": rows}))

    service = PagedService(transport, TOKEN, page_size=3)
    feeds = spark.range(1).toDF("feed_id")
    result = paged_api.read_paged_table(
        service, feeds, "any", [2020, 2021], {"N.V": "int"}
    )
    assert_rows(result.records, [(0, 2020, n, n) for n in range(5)])
    assert_rows(
        result.errors.select("year", "error"), [(2021, "no good page at offset 2")]
    )

    pages = paged_api.fetch_pages(service, feeds, ["any"], [2021], str(tmp_path))
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(2)
    )
    assert "MapInArrow" in executions.head().physicalPlanDescription()
    assert (
        TOKEN
        not in f"{service} {to_tuples(pages)} {executions.head().physicalPlanDescription()}"
    )


@pytest.mark.parametrize(("n_rows", "fixed_pages"), [(200, False), (17, True)])
def test_fetch_split_across_tasks_returns_all_records(spark, n_rows, fixed_pages):
    def transport(request, token):
        if fixed_pages and request.skip_rows not in (*range(0, n_rows, 4), n_rows):
            return Reply(404)
        rows = range(n_rows)[request.skip_rows :][
            : 4 if fixed_pages else request.top_rows
        ]
        return Reply(200, json.dumps({"value": [{"N": n} for n in rows]}))

    service = PagedService(transport, page_size=3, segment_rows=7)
    feeds = spark.range(1).toDF("feed_id")
    result = paged_api.read_paged_table(service, feeds, "any", [2020], {"N": "int"})
    assert_rows(
        result.records.select("record_no", "N"), [(n, n) for n in range(n_rows)]
    )


@pytest.mark.parametrize(
    ("statuses", "n_requests"), [([503, None, 200], 3), ([429] * 9, 3), ([404, 200], 1)]
)
def test_retries_only_transient_errors_up_to_attempt_limit(statuses, n_requests):
    replies = (Reply(status, '{"value": []}') for status in statuses)
    service = PagedService(lambda *_: next(replies), attempts=3, pause_seconds=0)
    assert len(list(service.exchanges(1, "bop", 2020))) == n_requests


def test_http_transport_builds_request_and_converts_errors_to_replies(monkeypatch):
    response = io.BytesIO('\ufeff{"value": []}'.encode())
    response.status = 200
    outcomes = [
        response,
        urllib.error.HTTPError("", 503, "busy", {}, None),
        TimeoutError(),
    ]
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        if isinstance(outcome := outcomes.pop(0), Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = ODataTransport(
        "https://example.org/{feed_id}/", {"bop": "B"}, {"bop": "NAME,YEAR"}
    )
    replies = [transport(PageRequest(7, "bop", 2020, 30, 10), TOKEN) for _ in range(3)]
    assert replies == [Reply(200, '{"value": []}'), Reply(503), Reply(None)]
    query = "$filter=YEAR%20eq%202020&$skip=30&$top=10&$orderby=NAME,YEAR"
    assert sent_requests[0].full_url == f"https://example.org/7/B?{query}"
    assert sent_requests[0].unredirected_hdrs == {"Authorization": f"Bearer {TOKEN}"}
