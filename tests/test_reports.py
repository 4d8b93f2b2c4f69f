"""Tests for reports and their panels against hand-calculated results."""

import pytest
from pyspark.sql import functions as F

from doseledger import schemas
from doseledger.operators.comparators import unnest_years
from doseledger.plans import fiscal, health_budget, per_infant, reports, sustainability
from tests.builders import INF, NAN, infant_population_row, spending_row
from tests.comparison import assert_rows, to_tuples
from tests.plans import plan_of

AFRICA = "African Region"


def get_report_values(report, tables, year=2020):
    cells = to_tuples(unnest_years(report.series(tables)))
    return {label: value for _, label, cell_year, value in cells if cell_year == year}


def test_government_shares_and_bands_handle_zero_totals_and_shares_over_100_percent(
    inputs,
):
    amounts = [(20, 100), (20.004, 100), (5, 0), (0, 0), (NAN, 0), (150, 100)]
    rows = [
        spending_row(str(n), k, v)
        for n, pair in enumerate(amounts)
        for k, v in zip(("GEV", "TEV"), pair)
    ]
    tables = inputs(
        spending=[
            *rows,
            spending_row(None, "TEV", 1),
            spending_row(None, "GEV", 1),
            spending_row("0", "gev", 1),
        ]
    )
    shares = sustainability.compute_government_shares(tables.spending, tables.labels)
    expected = [(20, 1), (20, 2), (0, 1), (None, 0), (None, 0), (150, 5)]
    assert_rows(shares.select("share_pct", "band"), expected)


def test_duplicate_rows_multiply_country_weight_in_share_report(inputs):
    duplicate_rows = [spending_row("A", "TEV", 100)] * 3 + [
        spending_row("A", "GEV", 10)
    ] * 2
    unique_rows = [
        spending_row("B", "TEV", 100, whoregionc="AFR"),
        spending_row("B", "GEV", 80, whoregionc="EUR"),
    ]
    values = get_report_values(
        reports.GOVERNMENT_SHARE, inputs(spending=duplicate_rows + unique_rows)
    )
    assert values == {"Land A": 10, "Land B": 80, AFRICA: 20, "High Income": 20}


def test_share_report_avoids_join_explosion_on_duplicate_rows(inputs):
    tables = inputs(spending=[spending_row("A", "TEV", 8), spending_row("A", "GEV", 1)])
    duplicated_df = tables.stored(schemas.SPENDING).selectExpr(
        "*", "explode(sequence(1, 1000000))"
    )
    assert (
        get_report_values(
            reports.GOVERNMENT_SHARE, tables.replacing(spending=duplicated_df)
        )["Land A"]
        == 12.5
    )


def test_mean_at_rounding_tie_is_independent_of_row_order(inputs, as_on_a_cluster):
    values = [2.675 + step / 1000 for step in range(-40, 41)]
    spending = [spending_row(str(n), "TEV", 1) for n in range(len(values))]
    for permutation in (values, values[::-1], values[::2] + values[1::2]):
        indicators = [(str(n), 2024, None, usd) for n, usd in enumerate(permutation)]
        tables = inputs(spending=spending, indicator_panel=indicators)
        assert get_report_values(reports.CONSTANT_DOLLARS, tables, 2024)[AFRICA] == 2.67


def test_protection_report_weights_by_spending_row_count_and_rounds_twice(inputs):
    row_counts = {"A": 4, "B": 2, "C": 1}
    spending = [
        spending_row(code, "OTHER", None)
        for code, count in row_counts.items()
        for _ in range(count)
    ]
    spending += [spending_row("D", "TEV", 1, whoregionc=None, gavi_income_status=None)]
    bop = [
        ("Land A", 2020, 90),
        ("Land B", 2020, 60),
        ("Land C", 2020, 10),
        ("land a", 2020, 0),
    ]
    bop += [("Land D", 2020, 1071 / 13)] * 2
    values = get_report_values(reports.PROTECTION, inputs(spending=spending, bop=bop))
    assert values == {
        "Land A": 90,
        "Land B": 60,
        "Land D": 82.39,
        AFRICA: 80,
        "High Income": 80,
    }


def test_spending_per_infant_drops_zeros_and_keeps_nulls_and_infinity(inputs):
    amounts = {
        "A": (100, None),
        "B": (100, 0),
        "C": (0.001, 100),
        "D": (None, 100),
        "E": (100, 8),
    }
    spending = [
        spending_row(c, k, v)
        for c, pair in amounts.items()
        for k, v in zip(("TEV", "TERI"), pair)
    ]
    populations = [
        *(infant_population_row(code, 4) for code in "ABCD"),
        infant_population_row("E", 0),
    ]
    tables = inputs(
        spending=[*spending, spending_row("F", "TEV", 100)], populations=populations
    )
    values = get_report_values(reports.VACCINE_SPENDING, tables)
    assert values == {
        "Land A": 25,
        "Land D": None,
        "Land E": INF,
        AFRICA: INF,
        "High Income": INF,
    }


def test_mean_of_repeating_decimals_rounds_as_exact_tie(inputs):
    amounts = {"A": (134, 134, 135), "B": (134, 134, 135), "C": (136, 136, 137)}
    tables = inputs(
        spending=[
            spending_row(code, "TEV", value)
            for code, values in amounts.items()
            for value in values
        ],
        populations=[infant_population_row(code, 1000) for code in amounts],
    )
    assert get_report_values(reports.VACCINE_SPENDING, tables)[AFRICA] == 0.14


@pytest.mark.usefixtures("as_on_a_cluster")
def test_join_key_skewed_on_both_sides_is_spread_across_partitions(inputs):
    tables = inputs(
        spending=[spending_row("A", "TEV", 1, whoregionc=str(n)) for n in range(400)],
        populations=[infant_population_row("A", n) for n in range(400)],
        finance=[("A", 2020, "LP", 3)],
        indicator_panel=[("A", 2022, 100, 1, n) for n in range(400)],
    )
    bands = fiscal.fiscal_bands(tables.spending, tables.indicator_panel, tables.labels)
    ratios = health_budget.compute_financing_ratios(
        tables.spending, tables.populations, tables.finance, tables.labels
    )
    assert "_left#" in plan_of(ratios)
    for df, total in ((bands, 400 * 400), (ratios, 2 * 400 * 400)):
        partition_sizes = [
            n for _, n in to_tuples(df.groupBy(F.spark_partition_id()).count())
        ]
        assert sum(partition_sizes) == total and max(partition_sizes) < total / 3


def test_duplicate_gni_keys_reweight_spending_per_infant(inputs):
    tables = inputs(
        spending=[spending_row("A", "TEV", 10), spending_row("B", "TEV", 60)],
        populations=[infant_population_row("A", 1), infant_population_row("B", 1)],
        gni_current=[("A", 2020, 1), ("A", 2020, 2)],
        gni_constant=[("A", 2020, 3), ("A", 2020, 3)],
    )
    assert (
        get_report_values(reports.VACCINE_SPENDING, tables)[AFRICA] == (4 * 10 + 60) / 5
    )


def test_country_in_two_income_groups_counts_twice_in_its_region(inputs):
    reclassified_rows = [
        spending_row("A", "TEV", 1),
        spending_row("A", "TEV", 1, 2021, gavi_income_status="Gavi low income"),
    ]
    tables = inputs(
        spending=[
            *reclassified_rows,
            spending_row("B", "TEV", 1),
            spending_row("C", "TEV", 1),
        ],
        indicator_panel=[("A", 2024, None, 100), ("B", 2024, None, 400)],
    )
    countries = {"Land A": 100, "Land B": 400, "Land C": None}
    groups = {AFRICA: 200, "Low Income": 100, "High Income": 250}
    assert (
        get_report_values(reports.CONSTANT_DOLLARS, tables, 2024) == countries | groups
    )


def test_missing_health_share_defaults_to_zero_if_any_indicator_is_present(inputs):
    finance = [
        ("A", 2020, "GGHED_GGE", 10),
        ("B", 2020, "LP", 5),
        ("C", 2020, "GGHED_GGE", NAN),
    ]
    spending = [
        spending_row(code, "GERI", 1, gavi_income_status=None) for code in "ABC"
    ]
    values = get_report_values(
        reports.HEALTH_SHARE, inputs(spending=spending, finance=finance)
    )
    assert values == {"Land A": 10, "Land B": 0, AFRICA: 5}


def test_country_codes_with_same_name_are_weighted_by_joined_row_count(inputs):
    tables = inputs(
        spending=[
            spending_row("A", "TEV", 10),
            spending_row("B", "TEV", 60, nameworken="Land A"),
        ],
        populations=[infant_population_row("A", 1), infant_population_row("A", 2)],
        finance=[
            ("A", 2020, "LP", 1),
            ("A", 2020, "NGDPD", None),
            ("B", 2020, "LP", 4),
        ],
    )
    matrix = health_budget.build_budget_matrix(
        tables.spending, tables.populations, tables.finance, tables.labels
    )
    assert_rows(
        matrix.select("tev", "gev", "lp", "ngdpd"),
        [((4 * 10 + 60) / 5, 0, (2 + 4) / 3, 0)],
    )


def test_ratios_with_missing_or_zero_denominator_are_null(inputs):
    spending = [
        spending_row("A", "TEV", 40),
        spending_row("A", "GEV", 10),
        spending_row("A", "TERI", 80),
    ]
    tables = inputs(spending=spending, finance=[("A", 2020, "LP", 3)])
    ratios = health_budget.compute_financing_ratios(
        tables.spending, tables.populations, tables.finance, tables.labels
    )
    assert_rows(
        ratios.select("scope", *list(health_budget.RATIOS)[:5]),
        [("TEV", 0.5, None, 13.333, 0.25, None), ("TERI", 0.5, None, 26.667, 0, None)],
    )


def test_as_of_join_uses_latest_nonzero_infant_population(inputs):
    tables = inputs(
        spending=[spending_row("A", "TEV", 100, year) for year in (2018, 2019, 2021)],
        populations=[
            infant_population_row("A", 4, 2019),
            infant_population_row("A", 0, 2021),
            infant_population_row("A", 5, 2022),
        ],
    )
    result = per_infant.compute_per_infant_as_of(tables.spending, tables.populations)
    expected = [(2018, None, None), (2019, 2019, 25), (2021, 2019, 25)]
    assert_rows(result.select("year", "population_year", "per_infant"), expected)


def test_report_aggregates_only_requested_years_and_keeps_all_labels(inputs, tmp_path):
    cells = [("A", 2012, 1), ("A", 2023, 2), ("B", 2012, 3)]
    tables = inputs(
        spending=[spending_row("A", "TEV", 1), spending_row("B", "TEV", 1)],
        indicator_panel=[
            dict(zip(("country_code", "year", "usd"), cell)) for cell in cells
        ],
    )
    tables.indicator_panel.write.parquet(str(tmp_path / "panel"))
    panel = tables.spark.read.parquet(str(tmp_path / "panel"))
    for year, values in ((2023, [2, None]), (2012, [1, 3])):
        usd = F.when(F.col("year") == year, F.col("usd")).otherwise(
            F.raise_error("other year")
        )
        guarded_tables = tables.replacing(indicator_panel=panel.withColumn("usd", usd))
        report = unnest_years(reports.CONSTANT_DOLLARS.series(guarded_tables, [year]))
        countries = report.filter("level = 'country'").select("label", "value")
        assert_rows(countries, list(zip(["Land A", "Land B"], values)))
