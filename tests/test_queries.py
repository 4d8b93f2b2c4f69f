"""Tests for catalogue queries on sample and edge-case data: SQL parity and query plans."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from doseledger.plans.mart import country_year_mart
from doseledger.queries import build_catalogue, sql
from doseledger.sources.tables import Tables
from tests.comparison import assert_matches_sql, build_cell_diff_sql
from tests.odd_rows import copy_with_edge_case_rows
from tests.plans import plan_of, intercept_plans

QUERIES = build_catalogue()


def assert_scales(plan):
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan), plan


@pytest.fixture(scope="module")
def checks(request, spark, data_dir, tmp_path_factory):
    """Run the selected query checks concurrently, since each one leaves most cores idle."""
    tables_dir = tmp_path_factory.mktemp("tables")
    copy_with_edge_case_rows(data_dir, tables_dir)

    def check_query(name):
        result = QUERIES[name](spark, str(tables_dir))
        if sql.has_statement(name):
            assert_matches_sql(result, sql.load_statement(name), tables_dir)
        else:
            assert not result.isEmpty()

    tests = (item for item in request.session.items if "checks" in item.fixturenames)
    pool = ThreadPoolExecutor(4)
    with pytest.MonkeyPatch.context() as patch:
        intercept_plans(patch, assert_scales)
        yield {
            name: pool.submit(check_query, name)
            for name in (test.callspec.id for test in tests)
        }
        pool.shutdown(cancel_futures=True)


def test_settings_impact_matches_sql_with_substituted_settings(spark, data_dir):
    band_queries = {
        "fiscal_band": "fiscal_bands",
        "share_band": "government_share_bands",
    }
    old_sql = new_sql = f"FROM ({sql.load_statement('report_all')})" + "".join(
        f" UNION ALL SELECT '{metric}', 'band', band::TEXT, year, count(*)::DOUBLE"
        f" FROM ({sql.load_statement(name)}) WHERE year IS NOT NULL GROUP BY band, year"
        for metric, name in band_queries.items()
    )
    replacements = {"UNPD2022": "CENSUS", "<= 95": "<= 92", "<= 105": "<= 112"}
    replacements |= {f"<= {band / 5} ": f"<= {band / 4} " for band in range(1, 5)}
    for default, proposed in replacements.items():
        new_sql = new_sql.replace(default, proposed)
    diff_sql = (
        build_cell_diff_sql(old_sql, new_sql, "metric, level, label, year")
        + " WHERE change != 'same'"
    )
    assert_matches_sql(
        QUERIES["report_settings_impact"](spark, data_dir), diff_sql, data_dir
    )


def test_missing_key_impact_matches_sql_with_null_keys_coalesced(
    spark, data_dir, tmp_path
):
    copy_with_edge_case_rows(data_dir, tmp_path)
    metrics = "('vaccine_spent', 'gghed_gge', 'fin_sus')"
    strict_sql = f"FROM ({sql.load_statement('report_all')}) WHERE metric IN {metrics}"
    join_keys = {
        "spending": "country",
        "populations": "country_fk",
        "finance": "country",
    }
    join_keys |= dict.fromkeys(["gni_current", "gni_constant"], "country_code")
    coalesced_ctes = ", ".join(
        f"{name} AS (SELECT * REPLACE (coalesce({key}, 'no code') AS {key}) FROM main.{name})"
        for name, key in join_keys.items()
    )
    diff_sql = build_cell_diff_sql(
        strict_sql, f"WITH {coalesced_ctes} {strict_sql}", "metric, level, label, year"
    )
    expected_sql = f"SELECT * RENAME (old_value AS strict_value, new_value AS legacy_value) FROM ({diff_sql})"
    impact = QUERIES["report_missing_key_impact"](spark, str(tmp_path))
    assert_matches_sql(impact, expected_sql, tmp_path)
    assert impact.filter("change != 'same'").select("metric").distinct().count() == 3


@pytest.mark.parametrize(
    "name", ["join_left_panel", "join_left_by_name", "join_left_fanout"]
)
def test_left_joins_support_null_safe_matching(spark, data_dir, tmp_path, name):
    copy_with_edge_case_rows(data_dir, tmp_path)
    statement = sql.load_statement(name).replace(
        "s.country AS raw_code", "[s.country] AS raw_code"
    )
    replacements = {
        "country_fk AS raw_code": "[country_fk] AS raw_code",
        "SELECT raw_code AS": "SELECT raw_code[1] AS",
        "g.country_code = raw_code": "[g.country_code] = raw_code",
        "b.name = nameworken": "[b.name] = [nameworken]",
        "raw_code = country_code": "[raw_code] = [country_code]",
    }
    for original_sql, null_safe_sql in replacements.items():
        statement = statement.replace(original_sql, null_safe_sql)
    assert_matches_sql(
        QUERIES[name](spark, str(tmp_path), null_safe=True), statement, tmp_path
    )


def test_mart_scans_only_required_tables_with_column_pruning_and_pushdown(
    spark, data_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = plan_of(country_year_mart(Tables(spark, data_dir), ["dtp3"]))
    assert plan.count("FileScan") == 2
    assert "EqualTo(vaccinecode,DTPCV3)" in plan and "IsNull(district_id)" in plan
    assert "targetnumber" not in plan and "value_transformed" not in plan


def test_report_all_scans_spending_and_coverage_once(
    spark, data_dir, configure, monkeypatch
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plans = []
    intercept_plans(monkeypatch, plans.append)
    QUERIES["report_all"](spark, data_dir)
    scanned_tables = re.findall(r"sf0\.01/(\w+)\.parquet", "".join(plans))
    assert scanned_tables.count("spending") == scanned_tables.count("coverage") == 1


def test_missing_key_impact_scans_shared_inputs_once(
    spark, data_dir, configure, monkeypatch
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plans = []
    intercept_plans(monkeypatch, plans.append)
    QUERIES["report_missing_key_impact"](spark, data_dir)
    scanned_tables = re.findall(r"sf0\.01/(\w+)\.parquet", "".join(plans))
    assert scanned_tables.count("spending") == scanned_tables.count("populations") == 1
    assert sum("finance.parquet" in plan for plan in plans) == 1


def test_settings_impact_scans_each_input_once(spark, data_dir, configure, monkeypatch):
    configure("spark.sql.maxMetadataStringLength", 1000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    # Disable AQE so that reused exchanges appear in the plan before execution.
    configure("spark.sql.adaptive.enabled", False)
    plans = []
    monkeypatch.setattr(
        "tests.plans.plan_of",
        lambda df: df._jdf.queryExecution().executedPlan().toString(),
    )
    intercept_plans(monkeypatch, plans.append)
    QUERIES["report_settings_impact"](spark, data_dir)
    scanned_tables = re.findall(r"sf0\.01/(\w+)\.parquet", "".join(plans))
    for name in ("spending", "populations", "finance", "gni_current", "gni_constant"):
        assert scanned_tables.count(name) == 1, name
