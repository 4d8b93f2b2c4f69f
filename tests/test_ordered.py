"""Test ranks and running aggregates over groups that span multiple partitions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from doseledger.operators import ordered
from doseledger.operators.series import fill_from_next_entity
from tests.comparison import assert_rows, to_tuples

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

SCHEMA = "g string, i int, x double"


@pytest.fixture
def skewed():
    """Return rows with a hot key (about half the rows), many ties, null values and a null key."""
    rng = random.Random(2)
    groups = ["hot"] * 20 + [None] * 5 + [f"g{n}" for n in range(15)]
    return [(rng.choice(groups), i, rng.choice([None, *range(25)])) for i in range(600)]


def test_running_aggregates_match_brute_force_scan(table, skewed):
    result = ordered.with_running_aggregates(
        table(SCHEMA, skewed),
        ["g"],
        ["i"],
        total=ordered.agg_preceding("sum", "x"),
        peak=ordered.agg_preceding("max", "x"),
        low=ordered.agg_following("min", "x"),
    )
    expected = []
    for group, index, value in skewed:
        non_null = [(i, x) for g, i, x in skewed if g == group and x is not None]
        preceding = [x for i, x in non_null if i < index]
        following = [x for i, x in non_null if i > index]
        aggregates = (
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        )
        expected.append((group, index, value, *aggregates))
    assert_rows(result, expected)


@pytest.mark.parametrize("by", [["g"], []])
def test_row_numbers_are_consecutive_across_partitions(table, skewed, by):
    result = ordered.with_row_number(table(SCHEMA, skewed), by, [F.desc("i")], "place")
    row_numbers = [
        sum(i >= row[1] and (g == row[0] or not by) for g, i, _ in skewed)
        for row in skewed
    ]
    assert_rows(
        result, [(*row, row_number) for row, row_number in zip(skewed, row_numbers)]
    )


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, table, skewed):
    numbered_df = ordered.with_row_number(table(SCHEMA, skewed), ["g"], ["x"], "place")
    expected = to_tuples(numbered_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows(numbered_df.select("*"), expected)


def test_hot_key_spans_multiple_partitions(table, skewed):
    result = ordered.with_running_aggregates(
        table(SCHEMA, skewed), ["g"], ["i"], s=ordered.agg_preceding("sum", "x")
    )
    rows = to_tuples(result.select("g", "s", F.spark_partition_id()))
    assert len({partition for group, _, partition in rows if group == "hot"}) > 1


def test_quantile_interpolation_matches_numpy(table, skewed):
    quantiles = [0, 0.1, 0.5, 0.9, 1]
    ranks = ordered.compute_value_ranks(table(SCHEMA, skewed), ["g"], "x")
    result = ranks.groupBy("g").agg(
        *(ordered.ranked_quantile("x", q) for q in quantiles)
    )
    values_by_group = {
        g: [x for key, _, x in skewed if key == g and x is not None]
        for g, _, _ in skewed
    }
    assert_rows(
        result,
        [(g, *np.quantile(values, quantiles)) for g, values in values_by_group.items()],
    )


def test_empty_input_returns_no_rows(table):
    empty_df = table(SCHEMA, [])
    assert_rows(ordered.with_row_number(empty_df, ["g"], ["i"], "place"), [])
    assert_rows(ordered.compute_value_ranks(empty_df, ["g"], "x"), [])


def test_backward_fill_spans_multiple_partitions(table):
    entities = table(
        "i int, x double", [(i, {0: 1.0, 90: 2.0}.get(i)) for i in range(100)]
    )
    filled = fill_from_next_entity(entities, [], "i", "x", "donor").select(
        "i", "donor.x"
    )
    assert_rows(
        filled, [(i, 1 if i == 0 else 2 if i <= 90 else None) for i in range(100)]
    )
