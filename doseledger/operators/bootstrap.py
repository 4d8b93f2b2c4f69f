"""Bootstrap confidence intervals for group means without replicating the input rows.

Resampling rows would multiply the data by the number of replicates, so each group is reduced to a
histogram instead. A resample is then a multinomial draw over the bins, plus Gaussian noise to
account for the small within-bin variance.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseledger.schemas import to_ddl
from doseledger.scratch import materialize
from doseledger.session import get_shuffle_partitions

_BINS = 48


def bootstrap_mean_intervals(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    confidence: float = 0.95,
    min_rows: int = 30,
    n_replicates: int = 10_000,
) -> DataFrame:
    """Return each group's non-null count `n`, `mean`, and `lower` and `upper` confidence bounds.

    Groups with fewer than `min_rows` values get null bounds. Sampling is seeded by the group key,
    so results are reproducible. Rows with a null key are dropped.
    """
    values = materialize(df.select(*keys, F.col(value_col).alias("x")).dropna())
    group_stats = values.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.avg("x").alias("mean"),
        F.min("x").alias("least"),
        F.max("x").alias("most"),
    )
    bin_index = F.expr(
        f"floor({_BINS} * zeroifnull(try_divide(x - least, most - least)))"
    )
    histograms = (
        values.join(group_stats.where(F.col("n") >= min_rows), list(keys))
        .groupBy(*keys, "least", "most", bin_index.alias("bin"))
        .agg(
            F.count("*").alias("n"),
            F.avg("x").alias("centre"),
            F.var_pop("x").alias("spread"),
        )
        .withColumn("seed", F.shiftrightunsigned(F.xxhash64(*keys), 1))
    )

    def bootstrap_group(bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values("bin", ignore_index=True)
        rng = np.random.default_rng(bins["seed"][0])
        n = bins["n"].sum()
        bin_counts = rng.multinomial(n, bins["n"] / n, n_replicates)
        totals = rng.normal(
            bin_counts @ bins["centre"], np.sqrt(bin_counts @ bins["spread"])
        )
        bounds = np.quantile(totals / n, [(1 - confidence) / 2, (1 + confidence) / 2])
        lower, upper = bounds.clip(bins["least"][0], bins["most"][0])
        return bins.loc[:0, list(keys)].assign(lower=lower, upper=upper)

    output_schema = dict(values.select(*keys).dtypes) | {
        "lower": "double",
        "upper": "double",
    }
    repartitioned = histograms.repartition(
        get_shuffle_partitions(df.sparkSession), *keys
    )
    bounds = repartitioned.groupBy(*keys).applyInPandas(
        bootstrap_group, to_ddl(output_schema)
    )
    return group_stats.drop("least", "most").join(bounds, list(keys), "left")
