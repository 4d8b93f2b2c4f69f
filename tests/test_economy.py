"""Tests for the macro export, edition diffs and fiscal indicators against hand-computed values."""

import pytest

from doseledger.plans import editions, fiscal, macro
from doseledger.schemas import SchemaError
from tests.builders import INF, export, first_dose_row
from tests.comparison import assert_rows, to_tuples
from tests.plans import plan_of, intercept_plans


def macro_panel_row(code, year, deflator=100, gdp_per_capita=1000, dollars=None):
    return code, year, 30, -1, -6, 800, gdp_per_capita, deflator, dollars


def test_constant_usd_uses_anchor_year_prices_and_exchange_rate(inputs):
    panel = inputs(
        macro_panel=[
            macro_panel_row("A", 2020),
            macro_panel_row("A", 2024, 125, 1200, 600),
        ]
    ).macro_panel
    measures = fiscal.with_fiscal_measures(panel).filter("year = 2020")
    columns = [
        "primary_share",
        "nominal_per_capita",
        "coefficient",
        "anchor_fx",
        "usd",
        "lcu",
    ]
    assert_rows(measures.select(columns), [(25, 250, 1.25, 0.5, 156.25, None)])


def test_missing_anchor_yields_null_usd_and_is_reported_in_backfill(inputs):
    rows = [
        macro_panel_row("A", 2020),
        macro_panel_row("B", 2024, 125, 0, 600),
        macro_panel_row("C", 2024, None, 0, 0),
    ]
    panel = inputs(macro_panel=rows).macro_panel
    assert_rows(fiscal.with_fiscal_measures(panel).select("usd"), [(None,)] * 3)
    backfilled = (
        fiscal.backfill_anchors(panel).filter("country_code != 'B'").drop("own_value")
    )
    filled_from_b = [("A", "deflator", "B", 125, True), ("A", "fx", "B", INF, True)]
    assert_rows(
        backfilled,
        [
            *filled_from_b,
            ("C", "deflator", None, None, False),
            ("C", "fx", None, None, False),
        ],
    )


def test_indicator_panel_uses_full_outer_join_and_rounds_zero_dose_half_to_even(inputs):
    coverage = [
        first_dose_row("A", 50, 5, 2021),
        first_dose_row("A", 50, 7, 2021),
        first_dose_row("A", 1, 1),
    ]
    tables = inputs(
        macro_panel=[
            macro_panel_row("A", 2021, dollars=1000),
            macro_panel_row("B", 2020),
        ],
        coverage=[*coverage, first_dose_row(None, 125, 8, 2021)],
    )
    panel = fiscal.indicator_panel(
        tables.macro_panel, tables.coverage, 2021, 2021, 2021
    )
    assert_rows(
        panel.select("country_code", "lcu", "usd", "zerodose"),
        [
            ("A", 100, 250, 2),
            ("A", 100, 250, 4),
            ("B", None, None, None),
            (None, None, None, -2),
        ],
    )


def test_fiscal_measures_are_computed_once_and_materialized_before_joins(
    inputs, monkeypatch
):
    tables = inputs(
        macro_panel=[macro_panel_row("A", year) for year in (2022, 2023, None)],
        coverage=[first_dose_row("A", 50, 8)],
    )
    plans = []
    intercept_plans(monkeypatch, plans.append)
    panel = fiscal.indicator_panel(tables.macro_panel, tables.coverage).toArrow()
    (window_plan,) = [plan for plan in plans if "Window" in plan]
    assert "Join" not in window_plan
    assert_rows(
        panel.select(["year", "zerodose"]), [(2022, 4), (2023, None), (None, None)]
    )


def test_fiscal_band_uses_rounded_index(table):
    indices = table(
        "lcu double", [(None,), (95,), (95.0004,), (95.001,), (105,), (105.001,)]
    )
    bands = [band for (band,) in to_tuples(indices.select(fiscal.fiscal_band("lcu")))]
    assert bands == [0, 1, 1, 3, 3, 5]


def test_parse_observations_skips_early_years_and_missing_keys_and_flags_estimates(
    spark,
):
    rows = [
        ("A", "LP", "9", "1", "--", "2022"),
        ("B", "LP", "9", "x", "2", "n/a"),
        ("", "LP", "9", "9"),
    ]
    observations = macro.parse_observations(export(spark, [2010, 2022, 2023], rows))
    assert_rows(
        observations.select("country_code", "year", "value", "is_estimate"),
        [
            ("A", 2022, 1, False),
            ("A", 2023, 0, True),
            ("B", 2022, None, False),
            ("B", 2023, 2, False),
        ],
    )
    with pytest.raises(SchemaError, match="no year column"):
        macro.parse_observations(export(spark, [2010], []))


def test_diff_editions_compares_values_and_ignores_formatting(spark):
    old = export(
        spark, [2027, 2028, 2029], [("A", "LP", "1,200.0", "--", "3"), ("B", "LP", "1")]
    )
    new = export(
        spark, [2030, 2029, 2028, 2027], [("A", "LP", "4", "n/a", "2", "1.2E+03")]
    )
    assert_rows(
        editions.diff_editions(old, new).drop("country_code", "subject_code"),
        [
            (2028, 0, 2, "revised", None),
            (2029, 3, None, "removed", None),
            (2030, None, 4, "added", None),
        ],
    )


def test_diff_editions_joins_once_before_unpivoting_years(spark):
    old = export(spark, [2028, 2029], [("A", "LP", "1", "2"), ("B", "LP", "1", "2")])
    new = export(spark, [2029], [("A", "LP", "4"), ("C", "LP", "5")])
    changes = editions.diff_editions(old, new)
    plan = plan_of(changes)
    assert plan.count("Join") == 1 and plan.index("Generate") < plan.index("Join")
    assert_rows(
        changes.drop("subject_code"),
        [
            ("A", 2028, 1, None, "removed", None),
            ("A", 2029, 2, 4, "revised", 2),
            ("C", 2029, None, 5, "added", None),
        ],
    )
