"""Deterministic pseudo-random values and bounded sampling for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doseledger.llm.lookup import N_ROWS, lookup

# Downsample to this multiple of the sample size before shuffling. The margin compensates for
# sampling variance and duplicate rows.
_OVERSAMPLING_FACTOR = 2


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Hash `seeds` to a pseudo-random value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample at most `size` distinct rows by content hash."""
    sample_key = deterministic_uniform(*df.columns)
    candidates_df = df.filter(sample_key * df.count() < _OVERSAMPLING_FACTOR * size)
    return candidates_df.distinct().orderBy(sample_key).limit(size)


def bounded_sample_per_group(df: DataFrame, group_col: str, size: int) -> DataFrame:
    """Sample at most `size` distinct rows per value of `group_col` by content hash."""
    sample_key = deterministic_uniform(*df.columns)
    keyed_df = df.withColumn("_group", F.xxhash64(group_col))
    counts_df = keyed_df.groupBy("_group").agg(
        F.count("*").alias(N_ROWS), F.count("*").alias("_size")
    )
    candidates_df = lookup(keyed_df, counts_df, "_group", sample_key).filter(
        sample_key * F.col("_size") < _OVERSAMPLING_FACTOR * size
    )
    row_num = F.row_number().over(Window.partitionBy(group_col).orderBy(sample_key))
    ranked_df = (
        candidates_df.select(df.columns).distinct().withColumn("_place", row_num)
    )
    return ranked_df.filter(F.col("_place") <= size).drop("_place")
