"""Test arithmetic helpers, exact means, and text and JSON parsing."""

import random
import re
import unicodedata
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from doseledger.functions import numbers, text
from doseledger.functions.json import json_field, record_type
from doseledger.functions.tally import SumCount, SumCountOfMeans
from tests.builders import INF, NAN
from tests.comparison import to_tuples


def evaluate_expression(df, expression):
    return [value for (value,) in to_tuples(df.select(expression))]


@pytest.mark.parametrize("ansi", [True, False])
def test_division_by_zero_is_infinite_and_undefined_results_are_null(
    table, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    pairs = [
        (6, 3),
        (5, 0),
        (-5, 0),
        (0, 0),
        (None, 0),
        (1, None),
        (INF, INF),
        (1, INF),
    ]
    quotients = evaluate_expression(
        table("a double, b double", pairs), numbers.divide("a", "b")
    )
    assert quotients == [2, INF, -INF, None, None, None, None, 0]


def test_nan_to_null_finite_and_clamp_preserve_nulls(table):
    df = table("x double", [(NAN,), (-INF,), (None,), (3,)])
    assert evaluate_expression(df, numbers.nan_to_null("x")) == [None, -INF, None, 3]
    assert evaluate_expression(df, numbers.finite(numbers.nan_to_null("x"), 0.0)) == [
        None,
        0,
        None,
        3,
    ]
    assert evaluate_expression(df, numbers.clamp(numbers.nan_to_null("x"), 0, 1)) == [
        None,
        0,
        None,
        1,
    ]


def test_rounding_functions_match_numpy_and_python_on_ties(table):
    ties = [(10 * step + 5) / 1000 for step in range(-2_000, 20_000)] + [
        1234567.895,
        INF,
        -INF,
    ]
    df = table("x double", [(tie,) for tie in ties])
    assert evaluate_expression(df, numbers.round_scaled("x", 2)) == list(
        np.round(ties, 2)
    )
    assert evaluate_expression(df, numbers.round_published("x")) == [
        round(tie, 2) for tie in ties
    ]


def test_round_published_converts_fraction_to_percentage(table):
    df = table("x double", [(0.12345,), (None,)])
    assert evaluate_expression(df, numbers.round_published("x", 1, percent=True)) == [
        12.3,
        None,
    ]


def test_band_upper_bounds_are_inclusive(table):
    df = table("x double", [(None,), (-INF,), (1,), (1.001,), (2,), (INF,)])
    assert evaluate_expression(df, numbers.assign_band("x", [1, 2], [10, 20, 30])) == [
        0,
        10,
        10,
        20,
        20,
        30,
    ]
    with pytest.raises(ValueError, match="one more code"):
        numbers.assign_band("x", [1, 2], [10, 20])


def test_sum_count_returns_double_nearest_to_exact_weighted_mean(
    table, as_on_a_cluster
):
    rng = random.Random(1)
    rows = [
        (group, rng.randrange(-(10**digits), 10**digits), rng.choice([1, 3, 10**15]))
        for group, digits in enumerate([2, 5, 9, 14] * 10)
        for _ in range(20)
    ]
    df = table("g int, thousandths bigint, weight bigint", rows).repartition(7)
    weighted = SumCount.of(F.col("thousandths") / 1000, 3).repeated("weight")
    means = dict(to_tuples(df.groupBy("g").agg(weighted.merged().mean(3))))
    for group, mean in means.items():
        group_rows = [(units, weight) for g, units, weight in rows if g == group]
        total = sum(u * w for u, w in group_rows)
        count = sum(w for _, w in group_rows)
        assert mean == float(Fraction(total, count * 1000))


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([10, None, 20], 15),
        ([None], None),
        ([1, INF], INF),
        ([INF, -INF, 1], None),
        ([1e30, 3e30], 2e30),
        ([0.0004, 0.0015], 0.001),
    ],
)
def test_sum_count_skips_nulls_and_handles_extreme_values(table, values, expected):
    df = table("x double", [(value,) for value in values])
    mean = SumCount.of("x", 3).merged().mean(3)
    assert evaluate_expression(df, mean) == [pytest.approx(expected)]


def test_mean_of_means_preserves_rounding_tie_with_repeating_decimals(table):
    df = table(
        "g int, x double",
        [(1, 2), (1, 2), (1, 2.001), (2, 3.35), (2, 3.35), (2, 3.349)],
    )
    sum_counts = df.groupBy("g").agg(SumCount.of("x", 3).merged().to_column("t"))
    assert evaluate_expression(
        sum_counts, SumCountOfMeans.of(SumCount.from_column("t")).merged().mean(3)
    ) == [2.675]


def test_mean_of_means_returns_double_nearest_to_exact_fraction(table):
    rng = random.Random(2)
    groups = {
        (outer, inner): [rng.randrange(-(10**digits), 10**digits) for _ in range(count)]
        for outer, digits in enumerate([1, 1, 3, 12] * 100)
        for inner, count in enumerate(rng.choices([3, 6, 7], k=rng.randint(1, 4)))
    }
    rows = [(*key, units) for key, values in groups.items() for units in values]
    grouped = table("outer int, inner int, units bigint", rows).groupBy(
        "outer", "inner"
    )
    sum_counts = grouped.agg(
        SumCount.of(F.col("units") / 1000, 3).merged().to_column("t")
    )
    mean = SumCountOfMeans.of(SumCount.from_column("t")).merged().mean(3)
    for outer, actual in to_tuples(sum_counts.groupBy("outer").agg(mean)):
        means = [
            Fraction(sum(values), len(values))
            for key, values in groups.items()
            if key[0] == outer
        ]
        assert actual == float(sum(means) / len(means) / 1000)


def test_cell_value_parses_decimals_and_returns_null_for_invalid_input(table):
    valid = {
        "1,234.5": 1234.5,
        " -3 ": -3,
        "+.5": 0.5,
        "7.": 7,
        "1.2E+03": 1200,
        "--": 0,
    }
    invalid = ["n/a", "NA", "", None, "1d", "0x1p3", "NaN", "Infinity"]
    invalid += ["3.1*", "−2", " --", "5\n", "٣"]
    df = table("cell string", [(cell,) for cell in [*valid, *invalid]])
    assert evaluate_expression(df, text.cell_value("cell")) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_to_year_accepts_one_to_four_digits(table):
    df = table(
        "cell string", [(" 2022 ",), ("0",), ("20222",), ("2022.0",), ("n/a",), (None,)]
    )
    assert evaluate_expression(df, text.to_year("cell")) == [
        2022,
        0,
        None,
        None,
        None,
        None,
    ]


def test_normalise_name_ignores_case_accents_and_punctuation(table):
    df = table(
        "name string", [("Île d'Or 2",), ("I\u0302LE  D-OR2",), ("推計",), (None,)]
    )
    assert evaluate_expression(df, text.normalise_name("name")) == [
        "iledor2",
        "iledor2",
        "",
        None,
    ]


def test_normalise_name_matches_unicode_decomposition_for_all_characters(table):
    all_chars = "".join(
        chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000
    )
    expected = re.sub("[^a-z0-9]", "", unicodedata.normalize("NFD", all_chars).lower())
    assert evaluate_expression(
        table("name string", [(all_chars,)]), text.normalise_name("name")
    ) == [expected]


def test_numeric_json_field_accepts_only_json_numbers(table):
    literals = ["5", "5.25", "5e2", '"5"', "true", "null", "[5]", '{"A": 5}', "NaN"]
    df = table("body string", [(f'{{"X": {{"V": {value}}}}}',) for value in literals])
    parsed = F.from_json("body", record_type({"X.V": "double"}))
    measures = evaluate_expression(df, json_field(parsed, "X.V", "double"))
    assert measures == [5, 5.25, 500, *[None] * 6]
