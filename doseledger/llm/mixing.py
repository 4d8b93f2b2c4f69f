"""Mix sources to target weights by Poisson resampling.

A source's sampling rate is its target size in the mixture divided by its input size. Each
document's copy count is drawn from a Poisson distribution with that mean. Every source therefore
reaches its weight in expectation, and the draws are independent, so no per-source ranking is needed.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseledger.llm.lookup import N_ROWS, lookup
from doseledger.llm.sampling import deterministic_uniform
from doseledger.scratch import materialize
from doseledger.session import get_shuffle_partitions

RESULT_COLUMNS = ("target_weight", "rate", "copy_no", "shuffle_key")

# Beyond this many standard deviations, the tail probability is below a uniform draw's resolution.
_POISSON_TAIL_WIDTH = 10
_COPIES_PER_RUN = 256


def poisson_quantile(rate: Column, probability: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds `probability`.

    Probability masses are relative to that of the lowest count considered, to avoid underflow.
    """
    half_width = _POISSON_TAIL_WIDTH * F.sqrt(rate)
    min_count = F.greatest(F.floor(rate - half_width), F.lit(0))
    counts = F.sequence(min_count, F.ceil(rate + half_width) + 2 * _POISSON_TAIL_WIDTH)

    def accumulate_mass(limit: Column) -> Column:
        def make_state(
            mass: Column, total: Column, n_below: Column, limit: Column
        ) -> Column:
            fields = {"mass": mass, "total": total, "below": n_below, "limit": limit}
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        def update_state(acc: Column, count: Column) -> Column:
            total = acc.total + acc.mass
            n_below = acc.below + (total <= acc.limit).cast("int")
            return make_state(acc.mass * rate / (count + 1), total, n_below, acc.limit)

        return F.aggregate(
            counts, make_state(F.lit(1.0), F.lit(0.0), F.lit(0), limit), update_state
        )

    return (
        min_count
        + accumulate_mass(probability * accumulate_mass(F.lit(0.0)).total).below
    )


def _source_key(source: Column) -> Column:
    """Return a bounded-width, null-safe join key that treats null as a separate source."""
    return F.coalesce(F.md5(source.cast("string")), F.lit(""))


def _compute_sampling_rates(
    doc_sizes: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    budget: float,
) -> DataFrame:
    """Compute each source's `target_weight` and sampling `rate`."""
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(source_weight))
            for name, source_weight in weights.items()
        )
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    totals = doc_sizes.groupBy("source").agg(
        F.count("*").alias(N_ROWS), F.sum("size").alias("size")
    )
    sources = materialize(totals.withColumn("weight", weight))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    target_weight = F.col("weight") / (total_weight or 1.0)
    return sources.select(
        _source_key(F.col("source")).alias("source_key"),
        N_ROWS,
        target_weight.alias("target_weight"),
        (target_weight * budget * (total_size or 0) / F.col("size")).alias("rate"),
    )


def _replicate_rows(df: DataFrame, max_rate: float) -> DataFrame:
    """Replicate each row `n_copies` times, numbering the copies with `copy_no`.

    Rows with a high sampling rate are split into chunks and repartitioned to avoid skew.
    """
    chunk_starts = F.sequence(F.lit(1), "n_copies", F.lit(_COPIES_PER_RUN))
    chunks = df.withColumn(
        "first", F.explode(F.when(F.col("n_copies") > 0, chunk_starts))
    )
    if max_rate > _COPIES_PER_RUN:
        is_high_rate = F.col("rate") > _COPIES_PER_RUN
        n_partitions = get_shuffle_partitions(df.sparkSession)
        chunks = chunks.filter(~is_high_rate).union(
            chunks.filter(is_high_rate).repartition(n_partitions, "identity", "first")
        )
    chunk_end = F.least("n_copies", F.col("first") + _COPIES_PER_RUN - 1)
    return chunks.withColumn("copy_no", F.explode(F.sequence("first", chunk_end)))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    budget: float = 1.0,
    seed: int = 0,
    size: str | None = None,
    source: str = "source",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Upsample or downsample each source to its target proportion, and shuffle the result.

    Proportions are measured by the sum of column `size`, or by document count if it is omitted.
    `weights` may use any scale; they are normalised to sum to 1 over the sources present, and
    unlisted sources get weight 0. Without `weights`, a source's weight is its size raised to
    1 / `temperature`. The expected output size is `budget` times the input size.

    Returns all input columns plus `target_weight`, `rate`, `copy_no` (1-based) and `shuffle_key`,
    which overwrite columns of the same name. Rows are sorted by `shuffle_key` within and across
    partitions. Copy counts and order depend only on `seed`, the rate, the id and the text.

    Null is treated as a separate source. A size that is null or below 1 counts as 1. Null ids and
    null, empty or very long texts get no special handling. Rows with the same id and text each get
    the same copy count and shuffle keys. Empty input or all-zero weights return no rows.
    """
    factors = [budget, *(weights or {}).values()]
    if not temperature > 0 or not all(0 <= factor < math.inf for factor in factors):
        raise ValueError(
            "weights and budget must be finite and not negative, temperature positive"
        )
    doc_size = F.greatest(F.col(size).cast("bigint"), F.lit(1)) if size else F.lit(1)
    doc_sizes = docs.select(F.col(source).alias("source"), doc_size.alias("size"))
    rates = _compute_sampling_rates(doc_sizes, weights, temperature, budget)

    passthrough_columns = [f"`{name}`" for name in docs.drop(*RESULT_COLUMNS).columns]
    keyed_docs = docs.select(
        F.struct(*passthrough_columns).alias("document"),
        _source_key(F.col(source)).alias("source_key"),
        F.xxhash64(F.lit(seed), doc_id, text).alias("identity"),
    )
    docs_with_counts = lookup(keyed_docs, rates, "source_key", "identity").withColumn(
        "n_copies", poisson_quantile(F.col("rate"), deterministic_uniform("identity"))
    )
    copies = _replicate_rows(
        docs_with_counts, rates.agg(F.max("rate")).first()[0] or 0.0
    )
    mixture = copies.withColumn(
        "shuffle_key", deterministic_uniform("identity", "copy_no")
    ).select("document.*", *RESULT_COLUMNS)
    # The keys are uniform, so equal-width ranges balance partitions without a sort's sampling pass.
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    partitioned = mixture.repartitionById(
        n_partitions, (F.col("shuffle_key") * n_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("shuffle_key")
