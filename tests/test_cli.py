"""End-to-end CLI tests, from raw input files to chart JSON documents."""

import json

import pyarrow.parquet as pq
import pytest

from doseledger import cli
from doseledger.schemas import API_PAGES, LANDING_SCHEMAS, to_ddl
from doseledger.sources.paged_api import REMOTE_TABLES, Reply
from tests.builders import (
    make_arrow_table,
    complete_fetch_rows,
    infant_population_row,
    page_row,
    spending_row,
    write_inputs,
)
from tests.comparison import assert_rows

pytestmark = pytest.mark.usefixtures("spark")


def run(command, base_dir):
    return cli.main([arg.format(base_dir) for arg in command.split()])


def test_builds_chart_files_from_yearly_files_and_macro_export(tmp_path):
    rows = {
        "spending": [spending_row("A", "TEV", 100)],
        "populations": [infant_population_row("A", 8)],
    }
    for name, schema in LANDING_SCHEMAS.items():
        arrow_table = make_arrow_table(to_ddl(schema.required), rows.get(name, []))
        uppercased = arrow_table.rename_columns(
            [column.upper() for column in arrow_table.column_names]
        )
        pq.write_table(uppercased, tmp_path / f"{REMOTE_TABLES[name]}_2020.parquet")
    subjects = {
        "GGX_NGDP": 30,
        "GGXONLB_NGDP": -1,
        "GGXCNL_NGDP": -6,
        "NGDPPC": "1,200",
        "NGDP_D": 125,
        "NGDPDPC": 600,
    }
    lines = [f"A\t{subject}\t{value}\t2022" for subject, value in subjects.items()]
    header = "ISO\tWEO Subject Code\t2024\tEstimates Start After"
    (tmp_path / "outlook.xls").write_text("\r\n".join([header, *lines]), "utf-16-le")
    (tmp_path / "gni.csv").write_text(
        "country_code,year,current_gni_usd,constant_gni_2015_usd\nA,2020,1,1\n"
    )

    input_args = "--data {0} --yearly-files {0}"
    run("macro-panel --export {0}/outlook.xls --out {0}/macro_panel.parquet", tmp_path)
    run(f"indicator-panel {input_args} --out {{0}}/indicator_panel.parquet", tmp_path)
    output_args = (
        "--out {0}/reports --chart-files {0}/charts --metrics usd vaccine_spent"
    )
    assert (
        run(
            f"reports {input_args} --gni {{0}}/gni.csv {{0}}/gni.csv {output_args}",
            tmp_path,
        )
        == 0
    )

    charts = {
        path.stem: json.loads(path.read_text())
        for path in tmp_path.glob("charts/*.json")
    }
    assert len(charts) == 6
    assert charts["usd_region"] == {"African Region": {"2024": 150}}
    assert charts["vaccine_spent_gavi"] == {"High Income": {"2020": 12.5}}


def test_ingest_exit_code_reports_incomplete_fetches(tmp_path, monkeypatch):
    def fake_transport(request, token):
        status = 200 if (request.year, token) == (2020, "made-up") else 404
        return Reply(
            status, json.dumps({"value": [{"NAME": "Land A"}][request.skip_rows :]})
        )

    monkeypatch.setattr(
        cli.paged_api, "ODataTransport", lambda url, order_by: fake_transport
    )
    # Dummy token used only by this test.
    (tmp_path / "token").write_text("made-up\n")
    scope_args = "--tables bop --years 2020-2021"
    run(
        f"fetch --url unused --token-file {{0}}/token --out {{0}}/pages {scope_args}",
        tmp_path,
    )
    assert (
        run(f"ingest --pages {{0}}/pages --out {{0}}/landed {scope_args}", tmp_path)
        == cli.EXIT_INCOMPLETE
    )
    assert pq.read_table(tmp_path / "landed" / "bop")["NAME"].to_pylist() == ["Land A"]


def test_fetch_sends_order_by_and_rescues_mistyped_values(tmp_path, monkeypatch):
    class EchoTransport(cli.paged_api.ODataTransport):
        def __call__(self, request, token):
            records = [{"BOP": self.address(request)}][request.skip_rows :]
            return Reply(200, json.dumps({"value": records}))

    monkeypatch.setattr(cli.paged_api, "ODataTransport", EchoTransport)
    options = "--tables bop --years 2020 --order-by bop=NAME,YEAR --land {0}/landed --mistyped keep"
    assert run(f"fetch --url unused --out {{0}}/pages {options}", tmp_path) == 0
    ((rescued,),) = pq.read_table(tmp_path / "landed" / "bop")["rescued"].to_pylist()
    assert rescued["reason"] == "mistyped" and rescued["text_value"].endswith(
        "$orderby=NAME,YEAR"
    )


def test_ingest_preserves_undeclared_fields(tmp_path):
    write_inputs(tmp_path, api_pages=complete_fetch_rows(1, [{"UNIT": "%"}]))
    assert (
        run(
            "ingest --pages {0}/api_pages.parquet --tables bop --out {0}/landed",
            tmp_path,
        )
        == 0
    )
    other_fields = pq.read_table(tmp_path / "landed" / "bop")["other_fields"]
    assert other_fields.to_pylist() == [[{"path": "UNIT", "value": "%"}]]


def test_reports_apply_population_source_and_band_options(tmp_path):
    write_inputs(
        tmp_path,
        spending=[spending_row("A", "TEV", 100), spending_row("A", "GEV", 45)],
        populations=[
            infant_population_row("A", 8),
            ("A", 2020, "CENSUS", "BOTH", "SURVIVING_INFANT", 5),
        ],
        indicator_panel=[("A", 2024, 110)],
    )
    options = "--population-source CENSUS --fiscal-centre 102 --fiscal-width 10 --share-edges 0.5"
    run(
        f"reports --data {{0}} --out {{0}}/out --metrics vaccine_spent --bands {options}",
        tmp_path,
    )
    chart = json.loads(
        (tmp_path / "out" / "documents" / "vaccine_spent_gavi.json").read_text()
    )
    assert chart == {"High Income": {"2020": 20}}
    assert pq.read_table(tmp_path / "out" / "fiscal_bands")["band"].to_pylist() == [3]
    assert pq.read_table(tmp_path / "out" / "share_bands")["band"].to_pylist() == [1]


def test_streamed_editions_update_charts_regardless_of_column_order(tmp_path):
    write_inputs(tmp_path, spending=[spending_row("A", "TEV", 1)])
    subjects = dict.fromkeys(
        ["GGX_NGDP", "GGXONLB_NGDP", "GGXCNL_NGDP", "NGDPPC", "NGDP_D"], 50
    )
    initial_lines = [
        f"A\t{subject}\t{value}"
        for subject, value in (subjects | {"NGDPDPC": 600}).items()
    ]
    editions = {
        2: ["2031\tISO\tWEO Subject Code\t2024\t", "7\tA\tNGDPDPC\t800\t"],
        1: ["ISO\tWEO Subject Code\t2024", *initial_lines],
    }
    (tmp_path / "inbox").mkdir()
    for edition, lines in editions.items():
        (tmp_path / "inbox" / f"WEO edition-{edition}.xls").write_text(
            "\r\n".join(lines), "utf-16"
        )
        run(
            "stream export-to-charts --data {0} --inbox {0}/inbox --out {0}/out",
            tmp_path,
        )

    chart = json.loads((tmp_path / "out" / "documents" / "usd_region.json").read_text())
    assert chart == {"African Region": {"2024": 400}}
    assert_rows(
        pq.read_table(tmp_path / "out" / "editions" / "2" / "changes").select(
            ["year", "change"]
        ),
        [(2024, "revised"), (2031, "added")],
    )
    first_edition_cells = pq.read_table(tmp_path / "out" / "editions" / "1" / "cells")
    assert set(first_edition_cells["value"].to_pylist()) == {None, 300}


def test_max_lateness_sets_watermark_only_for_supported_streams(tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table(to_ddl(API_PAGES.columns), [page_row(1, 0, [])]),
        tmp_path / "inbox" / "1",
    )
    options = [
        "--inbox",
        f"{tmp_path}/inbox",
        "--out",
        f"{tmp_path}/out",
        "--max-lateness",
        "1 day",
    ]
    cli.main(["stream", "fetch-health", *options])
    commit = (
        tmp_path / "out" / "checkpoints" / "windows" / "commits" / "0"
    ).read_text()
    assert json.loads(commit.splitlines()[1])["nextBatchWatermarkMs"] > 0
    with pytest.raises(SystemExit, match="applies only to"):
        cli.main(["stream", "macro-editions", *options])


def test_stream_and_query_commands_write_results(tmp_path):
    (tmp_path / "api_pages.parquet").mkdir()
    pq.write_table(
        make_arrow_table(to_ddl(API_PAGES.columns), [page_row(1, 0, [])]),
        tmp_path / "api_pages.parquet" / "1.parquet",
    )
    run("stream land-pages --inbox {0}/api_pages.parquet --out {0}/stream", tmp_path)
    run("query fetch_audit --data {0} --out {0}/audit", tmp_path)
    assert pq.read_table(tmp_path / "stream" / "receipts")["n_good"].to_pylist() == [1]
    assert pq.read_table(tmp_path / "audit")["complete"].to_pylist() == [True]


def test_rejects_reversed_year_range(tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("validate --years 2025-2018 --out {0}", tmp_path)
    assert "--years" in capsys.readouterr().err


def test_ingest_infer_salvage_and_all_indicators_commands_write_results(tmp_path):
    pages = complete_fetch_rows(1, [{"RAIN": {"MM": 3}}], source_table="weather")
    write_inputs(tmp_path, api_pages=pages, spending=[spending_row("A", "TEV", 100)])
    run(
        "ingest --pages {0}/api_pages.parquet --tables weather --infer --out {0}/landed",
        tmp_path,
    )
    assert pq.read_table(tmp_path / "landed" / "weather")["RAIN.MM"].to_pylist() == [3]

    # Synthetic data, deliberately corrupted.
    (tmp_path / "kept.csv").write_bytes(b"year;name\n2020;A\n2021;\xc5\n")
    run(
        "salvage --files {0}/kept.csv --separator ; --columns year=int --out {0}/kept",
        tmp_path,
    )
    for subdir, year in (("sound", 2020), ("damaged", 2021)):
        assert pq.read_table(tmp_path / "kept" / subdir)["year"].to_pylist() == [year]

    run("all-indicators --data {0} --codes spending.TEV --out {0}/wide", tmp_path)
    assert_rows(pq.read_table(tmp_path / "wide" / "chosen"), [("A", 2020, 100)])


def test_reports_match_null_country_codes_only_when_enabled(tmp_path):
    write_inputs(
        tmp_path, spending=[spending_row(None, "TEV", 8), spending_row(None, "GEV", 2)]
    )
    for option, expected in (
        ("", {}),
        ("--match-missing-codes", {"High Income": {"2020": 25}}),
    ):
        run(
            f"reports --data {{0}} --metrics fin_sus --out {{0}}/reports {option}",
            tmp_path,
        )
        chart_path = tmp_path / "reports" / "documents" / "fin_sus_gavi.json"
        assert json.loads(chart_path.read_text()) == expected
