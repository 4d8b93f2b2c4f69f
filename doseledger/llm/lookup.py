"""A many-to-one join that handles arbitrarily skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseledger.scratch import materialize
from doseledger.session import get_shuffle_partitions

N_ROWS = "n_rows"

_MAX_BROADCAST_ROWS = 100_000
_MIN_ROWS_PER_SALT = 256


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: Column | str,
    max_broadcast_rows: int = _MAX_BROADCAST_ROWS,
    join_hint: str | None = None,
) -> DataFrame:
    """Left-join `df` to `lookup_df` using a broadcast join or a salted join.

    `lookup_df` must have one row per `join_key`, with that key's row count in `df` as `n_rows`.

    It is broadcast if it has at most `max_broadcast_rows` rows, so pass 0 unless its columns are
    fixed-width. Otherwise, keys with more than one partition's share of the rows are salted by
    `salt_by` and input partition. Only these hot keys are broadcast, and there are fewer of them
    than shuffle partitions. `join_hint` applies to the salted join. Without it, Spark chooses a
    join strategy from its size estimates.
    """
    lookup_df = materialize(lookup_df)
    n_keys, n_rows = lookup_df.agg(F.count("*"), F.zeroifnull(F.sum(N_ROWS))).first()
    if n_keys <= max_broadcast_rows:
        return df.join(F.broadcast(lookup_df.drop(N_ROWS)), join_key, "left")

    rows_per_salt = max(
        n_rows / get_shuffle_partitions(df.sparkSession), _MIN_ROWS_PER_SALT
    )
    n_salts = F.ceil(F.col(N_ROWS) / rows_per_salt)
    hot_keys = lookup_df.filter(n_salts > 1).select(join_key, n_salts.alias("_salts"))
    salt = F.pmod(
        F.xxhash64(salt_by, F.spark_partition_id()), F.coalesce("_salts", F.lit(1))
    )
    salted_df = df.join(F.broadcast(hot_keys), join_key, "left").withColumn(
        "_salt", salt
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    ).drop(N_ROWS)
    if join_hint:
        replicated_df = replicated_df.hint(join_hint)
    return salted_df.join(replicated_df, [join_key, "_salt"], "left").drop(
        "_salt", "_salts"
    )
