"""Row numbers, ranks and running aggregates within groups of any size.

A window sorts each group in a single task, which fails for large groups such as all countries in
a year or all districts of a very large country. These operators range-partition the rows so that
a large group spans many tasks. Each partition is processed independently, then adjusted with the
group's aggregates from the other partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doseledger.operators.joins import join_null_safe
from doseledger.scratch import checkpoint

AggregateKind = Literal["sum", "min", "max"]

_MAX_BROADCAST_SPANS = 1_000_000
_AGGREGATE_FUNCTIONS = {"sum": F.sum, "min": F.min, "max": F.max}
_COMBINE_FUNCTIONS = {
    "sum": lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
    "min": F.least,
    "max": F.greatest,
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows strictly before, or strictly after, each row of a group."""

    fold: AggregateKind
    value: Column | str
    backward: bool

    def over(
        self, value: Column | str, by: Sequence[str], order: Sequence[str]
    ) -> Column:
        """Return this aggregate of `value` as a standard window expression."""
        direction = F.desc if self.backward else F.asc
        window = Window.partitionBy(*by).orderBy(*map(direction, order))
        return _AGGREGATE_FUNCTIONS[self.fold](value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def agg_preceding(kind: AggregateKind, value: Column | str) -> RunningAggregate:
    """Aggregate `value` over preceding rows. If there are none, sum is 0 and min/max is null."""
    return RunningAggregate(kind, value, backward=False)


def agg_following(kind: AggregateKind, value: Column | str) -> RunningAggregate:
    """Aggregate `value` over following rows. If there are none, sum is 0 and min/max is null."""
    return RunningAggregate(kind, value, backward=True)


def _is_single_partition(partitioned_df: DataFrame) -> bool:
    """Return whether the data is in at most one partition, so no adjustment is needed."""
    return partitioned_df.rdd.getNumPartitions() <= 1


def _filter_boundary_groups(partitioned_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep the groups that sort last in any partition. Only these can span partitions."""
    if not by:
        return partitioned_df
    last_groups = (
        partitioned_df.groupBy("_block")
        .agg(F.max(F.struct(*by)).alias("_last"))
        .select("_last")
    )
    return partitioned_df.join(
        F.broadcast(last_groups), F.struct(*by) == F.col("_last"), "semi"
    )


def _with_partition_carry(
    partitioned_df: DataFrame,
    by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add `_carry_<name>` for each aggregate, computed over the group's rows in other partitions.

    Broadcasts at most two rows per shuffle partition.
    """
    carry_cols = {name: f"_carry_{name}" for name in aggregates}
    if _is_single_partition(partitioned_df):
        return partitioned_df.withColumns(
            dict.fromkeys(carry_cols.values(), F.lit(None))
        )
    partition_group_keys = ["_block", *by]
    partial_aggs = (
        _filter_boundary_groups(partitioned_df, by)
        .groupBy(*partition_group_keys)
        .agg(
            *(
                _AGGREGATE_FUNCTIONS[agg.fold](agg.value).alias(name)
                for name, agg in aggregates.items()
            )
        )
    )
    carry_df = partial_aggs.select(
        *partition_group_keys,
        *(
            agg.over(name, by, ["_block"]).alias(carry_cols[name])
            for name, agg in aggregates.items()
        ),
    ).dropna(how="all", subset=list(carry_cols.values()))
    return join_null_safe(
        partitioned_df, F.broadcast(carry_df), partition_group_keys, "left"
    )


def with_running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per `by` group. `order` must uniquely identify rows in a group."""
    # Range bounds are sampled, so checkpoint to keep the partitioning stable across both reads.
    partitioned_df = checkpoint(
        rows.repartitionByRange(*by, *order).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    result_cols = []
    for name, agg in aggregates.items():
        local_agg = agg.over(agg.value, ["_block", *by], order)
        result_cols.append(
            _COMBINE_FUNCTIONS[agg.fold](F.col(f"_carry_{name}"), local_agg).alias(name)
        )
    return _with_partition_carry(partitioned_df, by, aggregates).select(
        *rows.columns, *result_cols
    )


def with_row_number(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each `by` group, sorted by `order`.

    For up to a million groups, the rows are shuffled only once and returned in sorted order.
    """
    sorted_df = checkpoint(
        rows.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    )
    # The generated IDs are consecutive within a partition.
    partitioned_df = sorted_df.withColumns(
        {"_block": F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
    )
    partition_group_keys = ["_block", *by]
    if _is_single_partition(sorted_df):
        window = Window.partitionBy(*partition_group_keys).orderBy("_serial")
        row_number = F.row_number().over(window).cast("bigint").alias(output_col)
        return partitioned_df.repartition("_block").select(*rows.columns, row_number)

    spans = partitioned_df.groupBy(*partition_group_keys).agg(
        F.min("_serial").alias("_first"), F.count("*").alias("_rows")
    )
    preceding_count = F.zeroifnull(
        agg_preceding("sum", "_rows").over("_rows", by, ["_block"])
    )
    offsets = checkpoint(
        spans.select(
            *partition_group_keys,
            (preceding_count + 1 - F.col("_first")).alias("_shift"),
        )
    )
    if offsets.count() <= _MAX_BROADCAST_SPANS:
        offsets = F.broadcast(offsets)
    joined_df = join_null_safe(partitioned_df, offsets, partition_group_keys, "left")
    return joined_df.select(
        *rows.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )


def compute_value_ranks(
    rows: DataFrame, by: Sequence[str], value_col: str, **aggregates: RunningAggregate
) -> DataFrame:
    """Return `n_below`, `n_equal` and `n_above` row counts per group and distinct non-null value.

    Additional running `aggregates` may reference the value column and `n_equal`.
    """
    counts = (
        rows.dropna(subset=[value_col])
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("n_equal"))
    )
    return with_running_aggregates(
        counts,
        by,
        [value_col],
        n_below=agg_preceding("sum", "n_equal"),
        n_above=agg_following("sum", "n_equal"),
        **aggregates,
    )


def ranked_quantile(value_col: str, quantile: float) -> Column:
    """Aggregate `compute_value_ranks` output into an exact, linearly interpolated quantile."""
    position = F.expr("n_below + n_equal + n_above - 1") * quantile
    lower = F.max(F.when(F.col("n_below") <= F.floor(position), F.col(value_col)))
    upper = F.max(F.when(F.col("n_below") <= F.ceil(position), F.col(value_col)))
    return lower + (upper - lower) * F.max(position - F.floor(position))
