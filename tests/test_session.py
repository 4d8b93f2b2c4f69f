"""Tests for partitioning and task parallelism."""

import re

import pytest
from pyspark.sql import functions as F

from doseledger.plans.macro import impute_series, compute_series_values
from doseledger.session import repartition_if_small
from tests.builders import export
from tests.comparison import assert_rows


@pytest.mark.parametrize("ranges_of", [(), ("id",)])
def test_small_table_is_repartitioned_to_default_parallelism(spark, ranges_of):
    repartitioned_df = repartition_if_small(spark.range(0, 1000, 1, 1), *ranges_of)
    partition_ids = {
        pid for (pid,) in repartitioned_df.select(F.spark_partition_id()).collect()
    }
    assert len(partition_ids) == spark.sparkContext.defaultParallelism
    assert_rows(repartitioned_df, [(n,) for n in range(1000)])


def test_large_table_is_not_repartitioned(spark):
    df = spark.range(10**12)
    assert repartition_if_small(df) is df


@pytest.mark.parametrize("series_per_core", [100, 400])
def test_imputation_partition_size_stays_bounded_as_series_count_grows(
    spark, monkeypatch, series_per_core
):
    monkeypatch.setattr("doseledger.session._SORTED_ROWS_PER_TASK", 300, raising=False)
    n_series = series_per_core * spark.sparkContext.defaultParallelism
    rows = [(f"C{n}", "LP", "1", "n/a", "3") for n in range(n_series)]
    imputed_df = impute_series(export(spark, [2020, 2021, 2022], rows))
    assert (
        max(n for _, n in imputed_df.groupBy(F.spark_partition_id()).count().collect())
        <= 450
    )
    assert_rows(
        imputed_df.groupBy("interpolated").count(), [(n, n_series) for n in (1, 2, 3)]
    )


@pytest.mark.parametrize("tasks_per_core", [2, 5])
def test_averaging_parallelism_scales_with_series_count_regardless_of_shuffle_partitions(
    spark, monkeypatch, configure, tasks_per_core
):
    monkeypatch.setattr("doseledger.session._SORTED_ROWS_PER_TASK", 30)
    configure("spark.sql.shuffle.partitions", 1)
    n_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    rows = [(f"C{n}", "LP", "1", "n/a", "3") for n in range(10 * n_tasks)]
    values = compute_series_values(export(spark, [2020, 2021, 2022], rows))
    plan = values._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall("Exchange .*", plan)
    assert shuffles and all(f", {n_tasks})" in shuffle for shuffle in shuffles)
    assert "Aggregate" not in plan.rpartition("Exchange")[2]
    assert_rows(
        values.groupBy("value").count(), [(value, len(rows)) for value in (1, None, 3)]
    )


@pytest.mark.parametrize("n_partitions", [1, 2, 5])
def test_series_mean_weights_valid_values_equally_regardless_of_partitioning(
    spark, n_partitions
):
    rows = [
        ("A", "LP", "1", "n/a", "n/a"),
        ("A", "LP", "2", "--", None),
        ("A", "LP", "9", "1,000", "junk"),
        ("B", "LP", "5", "", "7"),
        (None, "LP", "1", "1", "1"),
    ]
    values = compute_series_values(
        export(spark, [2020, 2021, 2022], rows).repartition(n_partitions)
    )
    means = {"A": [4, 500, None], "B": [5, None, 7]}
    expected = [
        (code, "LP", *cell) for code in means for cell in enumerate(means[code], 2020)
    ]
    assert_rows(values, expected)
