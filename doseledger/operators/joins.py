"""Joins for tables with duplicate or skewed keys.

Duplicate rows fan out in a join and so carry more weight in a mean, which the reports rely on. A
*counted* table stores each distinct row once, with its multiplicity in `copies`. Joining counted
tables multiplies the counts instead of the rows, so a million duplicates per side yield one row.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseledger.functions.tally import INTEGER_DECIMAL_TYPE
from doseledger.operators.reshape import union_all
from doseledger.scratch import materialize
from doseledger.session import run_concurrently, get_shuffle_partitions

COPIES = "copies"
_COPIES_PER_RUN = 100_000
_TILE_SIZE = 128
_MAX_BROADCAST_BYTES = 32 << 20
# Lookups in a map literal are linear scans, so a hash join is faster above this many labels.
_MAX_INLINE_LABELS = 100
_LABEL_SALT_BUCKETS = 32

_labels_cache: WeakKeyDictionary[DataFrame, dict[str, str] | None] = WeakKeyDictionary()
_labels_lock = Lock()


def row_multiplicity(rows: DataFrame) -> Column:
    """Return the `copies` column of a counted table, or a literal 1 for any other table."""
    return F.col(COPIES) if COPIES in rows.columns else F.lit(1)


def collapse_duplicates(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the distinct rows of `columns` (default: all) with their counts in `copies`."""
    grouped = rows.groupBy(*(columns or rows.drop(COPIES).columns))
    return grouped.agg(F.sum(row_multiplicity(rows)).alias(COPIES))


def join_multiplicity(*counts: Column | str) -> Column:
    """Multiply per-side `counts` to get the joined row count. An unmatched side counts as one."""
    product = F.lit(1).cast(INTEGER_DECIMAL_TYPE)
    for count in counts:
        product *= F.coalesce(count, F.lit(1))
    return product


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Measure a DataFrame's size and add a broadcast hint if it is small enough."""
    size_bytes = (
        rows.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return F.broadcast(rows) if size_bytes <= _MAX_BROADCAST_BYTES else rows


def _join_hot_keys(
    left: DataFrame, right: DataFrame, keys: list[str], hot_keys: DataFrame
) -> DataFrame:
    """Run a salted inner join on `hot_keys`, which holds each key's bucket count for both sides."""
    salted_keys = [*keys, "_left", "_right"]

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        salted = df.join(hot_keys, keys).select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), f"{salt_col}s").alias(salt_col),
            F.expr(f"explode(sequence(0, {other_salt_col}s - 1))").alias(
                other_salt_col
            ),
        )
        return salted.repartition(
            get_shuffle_partitions(df.sparkSession), *salted_keys
        ).hint("merge")

    joined = add_salt(left, "_left", "_right").join(
        add_salt(right, "_right", "_left"), salted_keys
    )
    return joined.drop("_left", "_right")


def _join_skewed(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    side: int,
    check_left_skew: Column,
) -> DataFrame:
    """Join, salting keys that are hot on the right, or on the left if `check_left_skew` is true."""
    right, parts = materialize(right), []
    n_salts = F.least(
        F.ceil(F.count("*") / side), F.lit(get_shuffle_partitions(right.sparkSession))
    )
    right_buckets = (
        right.dropna(subset=keys).groupBy(keys).agg(n_salts.alias("_rights"))
    )
    candidates = right_buckets.filter((F.col("_rights") > 1) | check_left_skew)
    if how == "full" or not candidates.isEmpty():
        left = materialize(left)
        left_buckets = left.groupBy(keys).agg(n_salts.alias("_lefts"))
        hot_keys = left_buckets.join(candidates, keys).filter(
            "_lefts > 1 OR _rights > 1"
        )
        hot_keys = broadcast_if_small(materialize(hot_keys))
        parts.append(_join_hot_keys(left, right, keys, hot_keys))
        left, right = (df.join(hot_keys, keys, "anti") for df in (left, right))
    if how == "full":
        parts.append(
            right.join(materialize(left.select(keys).distinct()), keys, "anti")
        )
    return union_all(
        [left.join(right, keys, "inner" if how == "inner" else "left"), *parts]
    )


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    side: int = _TILE_SIZE,
    null_safe: bool | Collection[str] = False,
) -> DataFrame:
    """Run an inner, left or full join of deduplicated tables, splitting hot keys across tasks.

    Spark detects skew by input bytes, so it misses keys with modest inputs but a large fan-out, and
    it never splits keys in a full join. Here, keys with more than `side` rows on the right are
    salted on both sides, and each pair of salt buckets (a tile) is joined independently. A full
    join is a left join plus the unmatched right rows, and salts keys that are hot on either side.

    Nulls match only in the keys listed in `null_safe`, or in all keys if it is true. A null key can
    cover any number of entities, so null-safe nulls are always checked for skew on both sides.
    """
    if how not in ("inner", "left", "full"):
        raise ValueError(f"cannot join in tiles as '{how}'")
    null_safe_keys = list(keys if null_safe is True else null_safe or ())
    # Wrap null-safe keys in structs, where nulls compare equal.
    wrapped_keys = {
        key: F.struct(F.col(key).alias("content")) for key in null_safe_keys
    }
    unwrapped_keys = {key: F.col(key)["content"] for key in null_safe_keys}
    check_left_skew = reduce(
        or_, map(F.isnull, unwrapped_keys.values()), F.lit(how == "full")
    )
    inputs = (df.withColumns(wrapped_keys) for df in (left, right))
    return _join_skewed(*inputs, list(keys), how, side, check_left_skew).withColumns(
        unwrapped_keys
    )


def join_counted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool | Collection[str] = False,
) -> DataFrame:
    """Join two counted tables using `join_skewed` and multiply their `copies`."""
    right = right.withColumnRenamed(COPIES, "_matches")
    joined = join_skewed(left, right, keys, how, null_safe=null_safe)
    return joined.withColumn(COPIES, join_multiplicity(COPIES, "_matches")).drop(
        "_matches"
    )


def join_many_to_many(
    rows: DataFrame,
    right_dfs: Sequence[DataFrame],
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool | Collection[str] = False,
) -> DataFrame:
    """Join uncounted tables to `rows` in order, allowing any number of duplicate keys and rows."""
    joined = collapse_duplicates(rows)
    for right in right_dfs:
        joined = join_counted(joined, collapse_duplicates(right), keys, how, null_safe)
    return expand_duplicates(joined)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    null_safe: Collection[str] = (),
) -> DataFrame:
    """Left-join a lookup table with unique keys. There is no fan-out, so only nulls need salting.

    Rows with a null in a `null_safe` key are salted, and their lookup row is replicated per salt.
    """
    if not null_safe:
        return rows.join(lookup, list(keys), "left")
    has_null = reduce(or_, map(F.isnull, null_safe))
    n_salts = F.when(has_null, get_shuffle_partitions(rows.sparkSession)).otherwise(1)
    salted = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), n_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    aliases = {key: f"_right_{key}" for key in (*keys, "_salt")}
    conditions = [
        F.equal_null(key, alias) if key in null_safe else F.col(key) == F.col(alias)
        for key, alias in aliases.items()
    ]
    joined = salted.join(replicated.withColumnsRenamed(aliases), conditions, "left")
    return joined.drop("_salt", *aliases.values())


def expand_duplicates(rows: DataFrame, run: int = _COPIES_PER_RUN) -> DataFrame:
    """Repeat each row `copies` times, distributed across tasks in batches of up to `run` rows."""
    copies = F.col(COPIES).cast("bigint")
    batches = rows.withColumn(
        "_start", F.explode(F.sequence(F.lit(0), copies - 1, F.lit(run)))
    )
    batch_size = F.least(copies - F.col("_start"), F.lit(run)).cast("int")
    repartitioned = batches.repartition(
        get_shuffle_partitions(rows.sparkSession), *batches.columns
    )
    expanded = repartitioned.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(True), batch_size))
    )
    return expanded.drop(COPIES, "_start", "_copy")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join using null-safe equality on the join keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def full_outer_join_skewed(
    lookup: DataFrame, skewed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a full outer join of a table with unique keys and one that may have hot keys.

    Spark cannot split hot keys in a full join, so this unions a left join with the unmatched rows.
    Both inputs are read twice, so they are materialized first. This also prevents Spark from
    broadcasting either one based on an unreliable size estimate.
    """
    keys = list(keys)
    lookup, skewed = run_concurrently(
        lookup.sparkSession, materialize, [lookup, skewed]
    )
    unmatched = lookup.join(skewed.select(keys).distinct(), keys, "anti")
    return unmatched.unionByName(
        skewed.join(lookup, keys, "left"), allowMissingColumns=True
    )


def _collect_labels_if_small(labels: DataFrame) -> dict[str, str] | None:
    """Collect and cache `labels` as a dict, or return None if too large to inline in a plan."""
    with _labels_lock:
        if labels not in _labels_cache:
            pairs = (
                labels.select("raw_label", "label")
                .dropna()
                .take(_MAX_INLINE_LABELS + 1)
            )
            _labels_cache[labels] = (
                dict(pairs) if len(pairs) <= _MAX_INLINE_LABELS else None
            )
        return _labels_cache[labels]


def recode(rows: DataFrame, labels: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map values in `columns` from `raw_label` to `label`, leaving unmatched values unchanged.

    A small mapping is inlined as one map literal for all columns, avoiding a join. A larger table
    is broadcast if it fits. Otherwise the join is salted, since any label may be a hot key.
    """
    if (inline_labels := _collect_labels_if_small(labels)) is not None:
        label_map = F.from_json(F.lit(json.dumps(inline_labels)), "map<string, string>")
        recoded = {
            name: F.coalesce(F.try_element_at(label_map, name), name)
            for name in columns
        }
        return rows.withColumns(recoded)

    unhinted_lookup = labels.selectExpr("raw_label AS _raw", "label AS _label")
    lookup = broadcast_if_small(unhinted_lookup)
    n_salts = _LABEL_SALT_BUCKETS if lookup is unhinted_lookup else 1
    lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    salted = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), F.lit(n_salts)))
    for name in columns:
        joined = salted.withColumn("_raw", F.col(name)).join(
            lookup, ["_raw", "_salt"], "left"
        )
        salted = joined.withColumn(name, F.coalesce("_label", name)).drop(
            "_raw", "_label"
        )
    return salted.select(rows.columns)
