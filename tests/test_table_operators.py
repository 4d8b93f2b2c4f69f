"""Tests for the join, reshape, row filtering, annual series and comparator operators."""

import re

import pytest
from pyspark.sql import functions as F

from doseledger.operators import comparators, groups, joins, reshape
from doseledger.operators.series import Series
from tests.builders import INF, NAN
from tests.comparison import assert_rows, to_tuples
from tests.plans import plan_of, intercept_plans


@pytest.fixture
def left(table):
    return table(
        "k string, a int",
        [("x", 1)] * 3 + [("x", 2), ("y", None), (None, 4), (None, 4)],
    )


@pytest.fixture
def right(table):
    return table(
        "k string, b int", [("x", 7), ("x", 7), ("x", None), ("z", 8), (None, 9)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_counted_join_matches_standard_join(left, right, how):
    counted_df = joins.join_counted(
        joins.collapse_duplicates(left), joins.collapse_duplicates(right), ["k"], how
    )
    assert_rows(
        joins.expand_duplicates(counted_df, run=4),
        to_tuples(left.join(right, "k", how)),
    )


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_skewed_join_matches_standard_join_and_splits_hot_key_across_partitions(
    table, how
):
    key_counts = {
        "hot": (40, 30),
        "lopsided": (1, 9),
        "cold": (2, 2),
        "lone": (3, 0),
        None: (9, 9),
    }
    left, right = (
        table(
            f"k string, {column} int",
            [(k, n) for k in key_counts for n in range(key_counts[k][side])],
        )
        for side, column in enumerate("ab")
    )
    joined_df = joins.join_skewed(left, right, ["k"], how, side=4)
    assert_rows(joined_df, to_tuples(left.join(right, "k", how)))
    key_partitions = to_tuples(joined_df.select("k", F.spark_partition_id()))
    assert len({partition for key, partition in key_partitions if key == "hot"}) > 2


def test_counted_join_supports_counts_beyond_64_bits(table):
    counted_df = table("k string, copies bigint", [("x", 10**12)])
    assert_rows(joins.join_counted(counted_df, counted_df, ["k"]), [("x", 10**24)])


def test_null_safe_join_matches_null_keys(left, right):
    assert_rows(
        joins.join_null_safe(left, right, ["k"]).filter("k IS NULL"), [(None, 4, 9)] * 2
    )


@pytest.mark.parametrize(("how", "n_right"), [("inner", 30), ("left", 1), ("full", 30)])
def test_null_safe_skewed_join_splits_null_key_across_partitions(
    table, as_on_a_cluster, how, n_right
):
    key_counts = {None: (60, n_right), "": (2, 2), "lone": (3, 0), "other": (0, 1)}
    left, right = (
        table(
            f"k string, {column} int",
            [(k, n) for k in key_counts for n in range(key_counts[k][side])],
        )
        for side, column in enumerate("ab")
    )
    joined_df = joins.join_skewed(left, right, ["k"], how, side=4, null_safe=True)
    expected_df = (
        left.fillna("null").join(right.fillna("null"), "k", how).replace("null", None)
    )
    assert_rows(joined_df, to_tuples(expected_df))
    partition_counts_df = (
        joined_df.filter("k IS NULL").groupBy(F.spark_partition_id()).count()
    )
    assert (
        max(count for _, count in to_tuples(partition_counts_df)) < 0.6 * 60 * n_right
    )


def test_many_to_many_join_matches_nulls_only_in_null_safe_keys(table):
    keys = [(None, 2020), (None, 2020), (None, 2021), (None, None), ("", 2020)]
    left = table("code string, year int", keys)
    right = table("code string, year int, v int", [(None, 2020, 1), (None, None, 2)])
    for null_safe, expected_values in (
        (False, []),
        (["code"], [1, 1]),
        (True, [1, 1, 2]),
    ):
        joined_df = joins.join_many_to_many(
            left, [right], ["code", "year"], null_safe=null_safe
        )
        assert_rows(joined_df.drop("v"), keys)
        assert_rows(joined_df.select("v").dropna(), zip(expected_values))


def test_lookup_join_matches_null_safe_keys_without_materializing(table, monkeypatch):
    keys = [
        (None, 2020),
        (None, 2020),
        (None, 2021),
        (None, None),
        ("", 2020),
        ("A", None),
    ]
    df = table("code string, year int", keys)
    lookup_rows = [
        (None, 2020, 1),
        (None, None, 2),
        ("", 2020, 3),
        ("A", None, 4),
        ("B", 2020, 5),
    ]
    lookup_df = table("code string, year int, v int", lookup_rows)
    plans = []
    intercept_plans(monkeypatch, plans.append)
    joined_df = joins.join_lookup(df, lookup_df, ["code", "year"], ["code"])
    assert not plans
    assert_rows(
        joined_df, [(*key, v) for key, v in zip(keys, [1, 1, None, None, 3, None])]
    )
    assert_rows(
        joins.join_lookup(df, lookup_df.limit(0), ["code", "year"], ["code"]).drop("v"),
        keys,
    )


def test_lookup_join_splits_null_key_across_partitions(table, as_on_a_cluster):
    df = table("k string, a int", [(None, n) for n in range(300)])
    joined_df = joins.join_lookup(
        df, table("k string, b int", [(None, 7)]), ["k"], ["k"]
    )
    assert_rows(joined_df, [(None, n, 7) for n in range(300)])
    assert (
        max(n for _, n in to_tuples(joined_df.groupBy(F.spark_partition_id()).count()))
        < 0.6 * 300
    )


def test_skewed_full_outer_join_matches_standard_join(table, right):
    unique_keys_df = table("k string, a int", [("x", 1), ("y", 2), (None, 3)])
    assert_rows(
        joins.full_outer_join_skewed(unique_keys_df, right, ["k"]),
        to_tuples(unique_keys_df.join(right, "k", "full")),
    )


@pytest.mark.parametrize(
    ("n_more", "broadcast_bytes", "join"),
    [(0, 0, []), (200, 10**6, ["BroadcastHashJoin"]), (200, 100, ["SortMergeJoin"])],
)
def test_recode_replaces_exact_matches_without_chaining(
    table, as_on_a_cluster, monkeypatch, n_more, broadcast_bytes, join
):
    monkeypatch.setattr(joins, "_MAX_BROADCAST_BYTES", broadcast_bytes)
    mappings = [
        ("AFR", "EUR"),
        ("EUR", "Europe"),
        *((str(n), "x") for n in range(n_more)),
    ]
    df = table(
        "a string, b string, c string", [("AFR", "EUR", "EUR"), ("afr", None, None)]
    )
    recoded_df = joins.recode(
        df, table("raw_label string, label string", mappings), ["a", "b"]
    )
    assert_rows(recoded_df, [("EUR", "Europe", "EUR"), ("afr", None, None)])
    assert re.findall(r"\w+Join", plan_of(recoded_df)) == join * 2


def test_exclude_value_keeps_nulls(table):
    df = table("a double, b double", [(5, None), (5, 0), (-0.0, 5), (None, 5)])
    assert_rows(groups.exclude_value(df, ["a", "b"], 0), [(5, None), (None, 5)])


def test_filter_by_group_size_drops_small_groups_and_null_keys(left):
    assert_rows(
        groups.filter_by_group_size(left, ["k"], 2), [("x", 1)] * 3 + [("x", 2)]
    )


def test_max_row_per_key_ranks_null_lowest(right):
    max_rows_df = groups.get_max_row_per_key(
        right, ["k"], ["b"], F.count("*").alias("n")
    )
    assert_rows(
        max_rows_df.select("k", "b", "n"), [("x", 7, 3), ("z", 8, 1), (None, 9, 1)]
    )


def test_pivot_averages_duplicates_and_drops_empty_rows_before_filling(table):
    rows = [
        ("a", "LP", 2),
        ("a", "LP", 4),
        ("b", "LP", None),
        ("c", "GDP", 7),
        ("d", "OTHER", 1),
    ]
    long_df = table(
        "k string, code string, v double", [*rows, (None, "LP", 1), ("e", None, 1)]
    )
    wide_df = reshape.pivot_codes(
        long_df, ["k"], "code", "v", {"LP": "lp", "GDP": "gdp"}, fill=0
    )
    assert_rows(wide_df, [("a", 3, 0), ("c", 0, 7), ("d", 0, 0)])
    sparse_df = reshape.pivot_codes(long_df, ["k"], "code", "v")
    assert_rows(
        sparse_df, [("a", [("LP", 3)]), ("c", [("GDP", 7)]), ("d", [("OTHER", 1)])]
    )
    assert_rows(
        reshape.project_codes(sparse_df, {"LP": "lp", "GDP": "gdp"}, fill=0),
        to_tuples(wide_df),
    )


def test_sparse_pivot_averages_before_first_shuffle_and_collects_list_after_last(table):
    rows = [("a", "x", 1), ("a", "x", 1), ("a", "x", 4), ("a", "", INF), ("", "X", 5)]
    rows += [("b", "x", None), ("b", "y", NAN), (None, "x", 1), ("c", None, 1)]
    long_df = table("k string, code string, v double", rows)
    sparse_df = reshape.pivot_codes(long_df, ["k"], "code", "v")
    final_stage, *earlier_stages = (
        sparse_df._jdf.queryExecution().executedPlan().toString().split("Exchange")
    )
    assert "partial_collect_list" in final_stage and "partial_avg" in earlier_stages[-1]
    assert_rows(sparse_df, [("a", [("", INF), ("x", 2)]), ("", [("X", 5)])])
    assert_rows(reshape.pivot_codes(long_df.limit(0), ["k"], "code", "v"), [])


def test_unpivot_keeps_nulls_and_round_trips_through_pivot(table):
    wide_df = table("k string, y1 double, y2 double", [("a", 1, None), ("b", 2, 3)])
    long_df = reshape.unpivot_year_columns(wide_df, ["k"], {"y1": 1, "y2": 2}, "v")
    assert_rows(long_df, [("a", 1, 1), ("a", 2, None), ("b", 1, 2), ("b", 2, 3)])
    assert_rows(
        reshape.pivot_codes(long_df, ["k"], "year", "v", {1: "y1", 2: "y2"}),
        to_tuples(wide_df),
    )


def test_drop_matching_columns_ignores_missing_columns(table):
    df = table("iso string, _c1 string, units string", [])
    assert reshape.drop_matching_columns(df, r"_c\d+", "units", "scale").columns == [
        "iso"
    ]


def test_distinct_values_are_sorted_and_exclude_null(left):
    assert reshape.collect_distinct_values(left, "k") == ["x", "y"]


def test_strict_cast_keeps_null_and_raises_on_invalid_value(table, configure):
    configure("spark.sql.ansi.enabled", False)
    years_df = table("year string", [("2020",), (None,), ("n/a",)])
    assert_rows(
        reshape.cast_strictly(years_df.limit(2), {"year": "int"}), [(2020,), (None,)]
    )
    with pytest.raises(Exception, match="column 'year' holds 'n/a', not int"):
        reshape.cast_strictly(years_df, {"year": "int"}).collect()


def test_gaps_are_filled_within_a_series_only(table):
    rows = [
        ("a", 1, None),
        ("a", 2, 10),
        ("a", 3, None),
        ("a", 6, 50),
        ("a", 7, None),
        ("b", 1, None),
    ]
    series = Series("k")
    filled_df = table("k string, year int, v double", rows).select(
        "year",
        series.filled_forward("v"),
        series.filled_backward("v"),
        series.interpolated("v"),
    )
    boundary_rows = [(1, None, 10, None), (7, 50, None, None), (1, None, None, None)]
    assert_rows(
        filled_df, [(2, 10, 10, 10), (3, 10, 50, 20), (6, 50, 50, 50), *boundary_rows]
    )


def test_index_uses_first_row_as_base_even_if_null_or_zero(table):
    values = {"plain": (200, 250), "unknown": (None, 250), "zero": (0, -5)}
    rows = [(k, 2023 + n, v) for k, pair in values.items() for n, v in enumerate(pair)]
    rows += [("plain", 2022, 1), ("late", 2025, 8)]
    indexed_df = table("k string, year int, v double", rows).select(
        "k", "year", Series("k").index_to_first("v", since=2023)
    )
    expected = {
        ("plain", 2023): 100,
        ("plain", 2024): 125,
        ("zero", 2024): -INF,
        ("late", 2025): 100,
    }
    assert_rows(indexed_df, [(k, year, expected.get((k, year))) for k, year, _ in rows])


def test_comparators_include_all_labels_and_fill_missing_years_for_countries_only(
    table,
):
    df = table(
        "country string, region string, gavi string, year int, v double",
        [
            ("A", "North", None, 2019, 1),
            (None, "North", "Rich", 2019, 3),
            ("B", "South", None, 2025, 9),
        ],
    )
    assert_rows(
        comparators.build_comparators(df, [2019, 2018], mean=F.avg("v")),
        [
            ("country", "A", [(2018, None), (2019, 1)]),
            ("country", "B", [(2018, None), (2019, None)]),
            ("region", "North", [(2019, 2)]),
            ("region", "South", []),
            ("gavi", "Rich", [(2019, 3)]),
        ],
    )
