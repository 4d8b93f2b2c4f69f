"""Tests for comparisons and audits on edge cases that are rare in the sample tables."""

from doseledger.plans import (
    benchmarks,
    countries,
    coverage,
    quality,
    revisions,
    zero_dose,
)
from tests.builders import NAN, timestamp_at, first_dose_row, revision_row, spending_row
from tests.comparison import assert_rows, to_tuples

MART_SCHEMA = (
    "country_code string, year int, region string, gavi string, per_infant double"
)


def test_peer_means_stay_exact_with_large_outlier(table):
    rows = [
        ("A", "R", 1e18),
        ("B", "R", 1),
        ("C", "R", 1),
        ("D", None, 5),
        ("E", "R", None),
    ]
    mart = table(
        MART_SCHEMA, [(code, 2020, region, None, value) for code, region, value in rows]
    )
    comparison = benchmarks.compare_country_to_peers(mart).drop(
        "year", "region", "gavi", "per_infant"
    )
    tied = [(code, 5e17, None, 2, 2) for code in "BC"]
    assert_rows(comparison, [("A", 1, None, 2, 1), *tied, ("D", None, None, 0, None)])


def test_gini_is_exactly_zero_for_equal_spending(table):
    rows = [(str(n), 2020, None, None, 0.1, n / 3) for n in range(1, 9)]
    rows += [("A", 2021, None, None, 1, 3), ("B", 2021, None, None, 5, 1)]
    gini = benchmarks.compute_spending_gini(
        table(f"{MART_SCHEMA}, infants double", rows)
    )
    assert dict(to_tuples(gini.select("year", "gini"))) == {
        2020: 0,
        2021: 2 * 3 * 4 / (2 * 4 * 8),
    }


def test_correlation_and_elasticity_are_null_for_constant_or_insufficient_data(table):
    constant_gni_rows = [(str(n), 2020, "R", None, n, 0.1) for n in (1, 2, 4)]
    mart = table(
        f"{MART_SCHEMA}, gni double",
        [*constant_gni_rows, ("A", 2021, "S", None, 1, None)],
    )
    correlations = benchmarks.compute_indicator_correlations(
        mart, ["per_infant", "gni"]
    )
    assert_rows(
        correlations.drop("measure_a", "measure_b"),
        [(2020, 3, None, None), (2021, 0, None, None)],
    )
    assert_rows(benchmarks.fit_income_elasticity(mart), [("R", 3, None, None, None)])


def test_country_dimension_uses_latest_non_null_labels(inputs):
    early = spending_row(
        "A", "TEV", 1, 2018, whoregionc="AFR", updated_at=timestamp_at(9)
    )
    late = spending_row("A", None, 1, 2021, nameworken="New A", whoregionc=None)
    tables = inputs(
        spending=[
            early,
            spending_row("A", "GEV", 1, 2019),
            late,
            spending_row(None, "TEV", 1),
        ]
    )
    dimension = countries.build_country_dimension(tables.spending, tables.labels)
    assert_rows(
        dimension, [("A", "New A", "African Region", "High Income", 2018, 2021, 2)]
    )


def test_income_group_periods_split_on_reentry_but_not_on_gaps(inputs):
    groups = {2018: "x", 2019: None, 2021: "x", 2022: "y", 2023: "x"}
    tables = inputs(
        spending=[
            spending_row("A", "TEV", 1, y, gavi_income_status=g)
            for y, g in groups.items()
        ]
    )
    assert_rows(
        countries.build_income_group_periods(tables.spending, tables.labels).drop(
            "country_code"
        ),
        [
            (1, "x", 2018, 2021, 2, None),
            (2, "y", 2022, 2022, 1, "x"),
            (3, "x", 2023, 2023, 1, "y"),
        ],
    )


def test_country_code_clustering_ignores_empty_names(inputs):
    names = [
        ("C", "p"),
        ("B", "p"),
        ("B", "q"),
        ("A", "q"),
        ("A", ""),
        ("D", ""),
        ("E", None),
    ]
    spending = inputs(
        spending=[spending_row(code, "TEV", 1, nameworken=n) for code, n in names]
    ).spending
    cluster_rows = [(code, "A", 3, 2) for code in "ABC"]
    assert_rows(
        countries.cluster_country_codes(spending),
        [*cluster_rows, ("D", "D", 1, 0), ("E", "E", 1, 0)],
    )


def test_suggests_closest_name_and_breaks_ties_lexicographically(inputs):
    known_names = ["Île d'Or", "ile dor", "Mala", "Mali", "Mololo", "??"]
    tables = inputs(
        spending=[spending_row("A", "TEV", 1, nameworken=name) for name in known_names],
        bop=[
            (name, 2020, 1)
            for name in ["Mali", "ILE D OR", "Malo", "Malo", "!", "Far away", None]
        ],
    )
    unmatched = [("!", 1, None, None, 0), ("Far away", 1, None, None, 0)]
    assert_rows(
        countries.suggest_name_matches(tables.bop, tables.spending),
        [("ILE D OR", 1, "ile dor", 0, 2), ("Malo", 2, "Mala", 1, 2), *unmatched],
    )


def test_prior_year_rank_is_kept_outside_top_n_and_shares_are_null_for_zero_total(
    inputs,
):
    prior_year_rows = [
        first_dose_row("A", 50, 10, 2021),
        first_dose_row("B", 150, 10, 2021),
    ]
    coverage_df = inputs(
        coverage=[
            *prior_year_rows,
            first_dose_row("B", 0, 3),
            first_dose_row("C", 0, 3),
        ]
    ).coverage
    assert_rows(
        zero_dose.rank_top_countries(coverage_df, places=1),
        [(2021, 1, "A", 5, None, None, None), (2022, 1, "B", 3, 0.5, 0.5, 2)],
    )


def test_districts_with_equal_dropout_share_a_rank(inputs):
    third_dose_by_district = {1: 40, 2: 40, 3: 90, 4: NAN, None: 40}
    rows = [
        ("A", 2020, vaccine, "ADMIN", percentage, None, district)
        for district, third_dose_pct in third_dose_by_district.items()
        for vaccine, percentage in (("DTPCV1", 80), ("DTPCV3", third_dose_pct))
    ]
    ranked = coverage.compute_dropout_rates(inputs(coverage=rows).coverage)
    expected = [(1, 50, 1), (2, 50, 1), (3, -12.5, 3), (None, 50, None)]
    assert_rows(ranked.select("district_id", "dropout_pct", "district_rank"), expected)


def test_longest_reporting_gap_includes_leading_and_trailing_gaps(inputs):
    amounts = {2010: 1, 2019: 0, 2021: 1, 2024: NAN}
    tables = inputs(
        spending=[
            spending_row("A", "TEV", amount, year) for year, amount in amounts.items()
        ]
    )
    unreported = [
        ("A", name, 0, 0, None, 8) for name in ("populations", "finance", "coverage")
    ]
    assert_rows(
        quality.compute_reporting_completeness(tables),
        [("A", "spending", 4, 2, 2021, 4), *unreported],
    )


def test_withdrawal_closes_version_and_revision_id_breaks_timestamp_ties(inputs):
    revision_log = [
        revision_row(9, 0, 10),
        revision_row(2, 5, 30),
        revision_row(1, 5, 20),
        revision_row(3, 7, 0, withdrawn=True),
    ]
    history = revisions.build_version_history(
        inputs(spending_revisions=revision_log * 2).spending_revisions
    )
    assert_rows(
        history.select("version_no", "value", "valid_from", "valid_to", "is_current"),
        [
            (1, 10, timestamp_at(0), timestamp_at(5), False),
            (2, 20, timestamp_at(5), timestamp_at(5), False),
            (3, 30, timestamp_at(5), timestamp_at(7), False),
        ],
    )
