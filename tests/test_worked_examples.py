"""Tests for catalogue queries on small synthetic inputs with hand-computed expected results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from doseledger.queries import build_catalogue
from tests.builders import (
    INF,
    NAN,
    first_dose_row,
    infant_population_row,
    series,
    spending_row,
    write_inputs,
)
from tests.comparison import assert_rows

AFRICA, HIGH = "African Region", "High Income"


def district_coverage_row(district_id, percentage, target=100, code="A"):
    return code, 2022, "DTPCV1", "ADMIN", percentage, target, district_id


def macro_series_rows(code, **real_output):
    """Build macro series rows where real spending and its index track `real_output` exactly."""
    constant_values = {"GGX_NGDP": "100", "GGXONLB_NGDP": "0", "GGXCNL_NGDP": "0"}
    rows = [
        series(code, subject, **dict.fromkeys(real_output, value))
        for subject, value in constant_values.items()
    ]
    return [*rows, series(code, "NGDPRPC", **real_output)]


def spending_share_rows(code, *percentages):
    yearly_shares = enumerate(percentages, 2020)
    records = (
        (year, indicator, value)
        for year, gev in yearly_shares
        for indicator, value in (("TEV", 100), ("GEV", gev))
    )
    return [
        spending_row(code, indicator, value, year) for year, indicator, value in records
    ]


EXAMPLES = {
    "report_country_weights": (
        {
            "spending": [
                *spending_share_rows("A", 10),
                *spending_share_rows("B", 10),
                *[spending_row("B", "TEV", 50)] * 2,
                *[spending_row("C", "TEV", 50, nameworken=None)] * 4,
                spending_row("C", "GEV", 5),
            ]
        },
        [
            ("fin_sus", AFRICA, 2020, "Land A", 1, 1 / 8, 0.5),
            ("fin_sus", AFRICA, 2020, "Land B", 3, 3 / 8, 1.5),
            ("fin_sus", AFRICA, 2020, None, 4, 4 / 8, None),
        ],
    ),
    "zero_dose_concentration": (
        {
            "coverage": [
                *(
                    district_coverage_row(n, coverage)
                    for n, coverage in enumerate([70, 80, 80, 80, 90, 100, -1])
                ),
                district_coverage_row(0, 95),
            ]
        },
        [("A", 2022, 100, 5, 2)],
    ),
    "zero_dose_funding_gap": (
        {
            "spending": [spending_row(code, "TERI", 100_000, 2022) for code in "ABC"],
            "populations": [infant_population_row(code, 1020, 2022) for code in "ABC"],
            "coverage": [
                first_dose_row("A", 98, 1000),
                first_dose_row("A", -1, 1000),
                first_dose_row("B", -1, 1000),
                first_dose_row("C", 90, -1),
            ],
        },
        [("A", 2022, 20, 100, 2000)],
    ),
    "coverage_source_gaps": (
        {
            "coverage": [
                *(first_dose_row(code, 80, 1) for code in "ABC"),
                *(
                    district_coverage_row(None, value, code=code)
                    for code, value in zip("ABC", (90.5, 90, -1))
                ),
                ("A", 2022, "DTPCV1", "OFFICIAL", 60),
                district_coverage_row(7, 5, code="B"),
            ]
        },
        [("A", 2022, "DTPCV1", 80, 90.5, 60, 20)],
    ),
    "district_equity": (
        {
            "coverage": [
                *(
                    district_coverage_row(n, coverage)
                    for n, coverage in enumerate([40, 60, 80, 120, NAN])
                ),
                district_coverage_row(0, 10),
                first_dose_row("A", 70, 1),
                first_dose_row("A", 90, 1),
            ]
        },
        [("A", 2022, "DTPCV1", 4, 46, 70, 108, 0.5, 80)],
    ),
    "zero_dose_rollup": (
        {
            "spending": [spending_row("A", "TEV", 1)],
            "coverage": [
                first_dose_row("A", 50, 5),
                first_dose_row("A", 50, 7),
                first_dose_row("B", 110, 100),
            ],
        },
        [
            (2022, "region_gavi", AFRICA, HIGH, 1, 3),
            (2022, "region_gavi", "Unknown", "Unknown", 1, -10),
            (2022, "region", AFRICA, "All", 1, 3),
            (2022, "region", "Unknown", "All", 1, -10),
            (2022, "gavi", "All", HIGH, 1, 3),
            (2022, "gavi", "All", "Unknown", 1, -10),
            (2022, "world", "All", "All", 2, -7),
        ],
    ),
    "zero_dose_by_fiscal_band": (
        {
            "macro_export": macro_series_rows(
                "A", y2023="200", y2024="190", y2025="211"
            ),
            "coverage": [first_dose_row("A", 70, 100), first_dose_row("B", 90, 100)],
        },
        [
            (2024, 1, 1, 30, 0.75),
            (2025, 5, 1, 30, 0.75),
            *((year, 0, 1, 10, 0.25) for year in (2024, 2025)),
            *((year, 0, 2, 40, 1) for year in range(2026, 2030)),
        ],
    ),
    "weighted_comparators": (
        {
            "spending": [
                *(
                    spending_row(code, "TEV", tev, whoregionc=None)
                    for code, tev in zip("AAB", (10, 10, 160))
                ),
                spending_row("C", "TEV", 90, whoregionc=None, gavi_income_status=None),
            ],
            "populations": [
                infant_population_row("A", 1),
                infant_population_row("B", 8),
                infant_population_row("C", 1),
            ],
        },
        [
            ("gavi", HIGH, 2020, 2, 15, 15, 170 / 9),
            ("world", "World", 2020, 3, 40, 20, 26),
        ],
    ),
    "share_band_transitions": (
        {
            "spending": [
                *spending_share_rows("A", 20, 21),
                *spending_share_rows("B", 5, 40),
                *spending_share_rows("C", 0, None),
                *spending_share_rows("D", 90),
                spending_row("D", "TEV", 1, 2022),
            ]
        },
        [(HIGH, 2021, 1, 2, 2, 2 / 3), (HIGH, 2021, 1, 0, 1, 1 / 3)],
    ),
    "spending_growth": (
        {
            "spending": [
                *(
                    spending_row("A", "TEV", *value_and_year)
                    for value_and_year in [
                        (10, 2018),
                        (30, 2018),
                        (40, 2019),
                        (10, 2021),
                    ]
                ),
                *(
                    spending_row("B", "TEV", *value_and_year)
                    for value_and_year in [(0, 2018), (6, 2019)]
                ),
            ]
        },
        [
            ("A", "TEV", 2018, 20, None, 20, 100),
            ("A", "TEV", 2019, 40, 2, 30, 200),
            ("A", "TEV", 2021, 10, None, 25, 50),
            ("B", "TEV", 2018, 0, None, 0, None),
            ("B", "TEV", 2019, 6, None, 3, INF),
        ],
    ),
    "spending_unit_errors": (
        {
            "spending": [
                *(
                    spending_row("A", "TEV", value)
                    for value in (0, -5, 1, 10, 10, 10, 100, 5000, 5000, 9)
                ),
                *(spending_row("B", "TEV", value) for value in (1, 1, 1000)),
            ]
        },
        [("A", "TEV", 2020, 5000, 10, 500, 2)],
    ),
    "spending_consistency": (
        {
            "spending": [
                spending_row("A", *indicator_and_value)
                for indicator_and_value in [
                    ("GEV", 1),
                    ("GEV", 12),
                    ("TEV", 8),
                    ("TERI", 8),
                    ("GERI", 0),
                ]
            ]
        },
        [
            ("A", 2020, "GEV", "TEV", 12, 8, 1.5),
            ("A", 2020, "GEV", "GERI", 12, 0, None),
        ],
    ),
    "duplicate_key_audit": (
        {
            "bop": [("A", 2020, 1), ("A", 2020, 3), ("A", 2020, 3), ("a", 2020, 1)],
            "coverage": [first_dose_row("A", NAN, 1), first_dose_row("A", None, 2)],
            "gni_current": [(None, 2020, 1), ("A", None, 1)] * 2,
        },
        [
            ("bop", "A", 2020, "", 3, 2, 1, 3),
            ("coverage", "A", 2022, "DTPCV1|WUENIC|", 2, 0, None, None),
        ],
    ),
    "macro_cell_audit": (
        {
            "macro_export": [
                *(
                    series("A", "LP", y2024=cell)
                    for cell in (" 1,2 ", "--", "NA", None, "NaN", "1d")
                ),
                series("", "LP", y2024="!"),
            ]
        },
        [("LP", 2024, 1, 1, 2, 2, "1d")],
    ),
    "edition_impact_on_bands": (
        {
            "macro_export": [
                *macro_series_rows("A", y2023="200", y2024="210"),
                *macro_series_rows("B", y2023="1"),
            ],
            "macro_update": [
                series("A", "NGDPRPC", y2023="100", y2024="95", y2030="1")
            ],
        },
        [
            ("A", 2023, 100, 100, 3, 3, False),
            ("A", 2024, 105, 95, 3, 1, True),
            ("A", 2030, None, None, 0, 0, False),
        ],
    ),
    "coverage_comparators": (
        {
            "spending": [spending_row("A", "TEV", 1, gavi_income_status=None)],
            "coverage": [
                *(first_dose_row("A", value, 1) for value in (50, 50, 80, NAN)),
                district_coverage_row(1, 9, code="B"),
            ],
        },
        [
            ("DTPCV1", "WUENIC", "region", AFRICA, 2022, 3, 60),
            ("DTPCV1", "WUENIC", "country", "Land A", 2022, 3, 60),
            *(
                ("DTPCV1", "WUENIC", "country", "Land A", year, 0, None)
                for year in (2018, 2019, 2020, 2021, 2023)
            ),
        ],
    ),
    "risk_opportunity_panel": (
        {
            "spending": [
                *[spending_row("A", "X", 1, 2024)] * 3,
                *spending_share_rows("A", 1),
                spending_row("B", "TEV", 1),
            ],
            "bop": [*[("Land A", 2024, 82.3846)] * 2, ("Land B", 2020, 50)],
            "macro_export": macro_series_rows("A", y2023="300", y2024="100"),
        },
        [
            ("A", "Land A", AFRICA, HIGH, 2024, 82.385, 33.333, 6),
            ("A", "Land A", AFRICA, HIGH, 2020, None, None, 2),
        ],
    ),
    "fiscal_bands": (
        {
            "spending": [
                spending_row("A", "X", 1),
                spending_row("A", "X", 1, whoregionc="AFR"),
                spending_row("B", "X", 1),
            ],
            "macro_export": macro_series_rows("A", y2023="100", y2024="95.0004"),
        },
        [
            *[("A", "Land A", AFRICA, HIGH, 2023, 100, None, 3)] * 2,
            *[("A", "Land A", AFRICA, HIGH, 2024, 95, None, 1)] * 2,
            ("B", "Land B", AFRICA, HIGH, None, None, None, 0),
        ],
    ),
    "vaccine_spent_panel": (
        {
            "spending": [
                spending_row("A", "TEV", 10),
                spending_row("B", "TEV", 10),
                spending_row("B", "TERI", 0),
            ],
            "populations": [
                infant_population_row("A", 3),
                infant_population_row("A", 4),
                infant_population_row("B", 1),
            ],
            "gni_current": [("A", 2020, 7), ("A", 2020, 7), ("A", 2020, NAN)],
        },
        [
            ("A", "Land A", AFRICA, HIGH, 2020, 2.9165, None, gni, None)
            for gni in (7, 7, None)
        ],
    ),
    "explain_blank_cells": (
        {
            "spending": [
                spending_row("A", "TEV", 8, 2018),
                spending_row("A", "TEV", 8, 2019),
                spending_row("A", "TEV", 0, 2020),
                spending_row("A", "TEV", NAN, 2021),
            ],
            "populations": [
                infant_population_row("A", 4, 2018),
                infant_population_row("A", NAN, 2019),
                infant_population_row("A", 4, 2020),
            ],
        },
        [
            ("vaccine_spent", "Land A", 2019, 1, "no_partner"),
            ("vaccine_spent", "Land A", 2020, 1, "by_rule"),
            ("vaccine_spent", "Land A", 2021, 1, "no_amount"),
            *(
                ("vaccine_spent", "Land A", year, 0, "not_filed")
                for year in (2022, 2023)
            ),
            *(("usd", "Land A", year, 4, "no_partner") for year in range(2023, 2030)),
        ],
    ),
    "report_settings_impact": (
        {
            "spending": [
                row | {"whoregionc": None, "gavi_income_status": None}
                for row in spending_share_rows("A", 25)
            ],
            "populations": [
                infant_population_row("A", 4),
                ("A", 2020, "CENSUS", "BOTH", "SURVIVING_INFANT", 5),
            ],
            "macro_export": macro_series_rows("A", y2023="100", y2024="110"),
        },
        [
            ("vaccine_spent", "country", "Land A", 2020, 25, 20, "changed"),
            ("share_band", "band", "2", 2020, 1, None, "removed"),
            ("share_band", "band", "1", 2020, None, 1, "added"),
            ("fiscal_band", "band", "5", 2024, 1, None, "removed"),
            ("fiscal_band", "band", "3", 2024, None, 1, "added"),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected example, run concurrently since each leaves most cores idle."""

    def run_example(name, input_dir):
        return build_catalogue()[name](
            spark, write_inputs(input_dir, **EXAMPLES[name][0])
        ).toArrow()

    selected_names = (
        item.callspec.id
        for item in request.session.items
        if "results" in item.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_rows(results[name].result(), EXAMPLES[name][1])
