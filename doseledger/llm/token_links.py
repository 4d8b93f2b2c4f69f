"""Corpus-wide co-occurrence counts of aligned token ids from two tokenizers.

A *link* is a pair of tokens, one from each tokenizer, in the same alignment group. A text has about
one link for every two bytes, so its links are serialised compactly: each distinct id pair is stored
once, with its link count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseledger.llm.runs import to_list_array, lengths_to_offsets, run_sums
from doseledger.llm.texts import broadcast, iter_text_slices
from doseledger.scratch import materialize

# A pair is packed into one integer, with the second id in this many low bits.
ID_BITS = 20

_MAX_PAIRS_HELD = 2_000_000
_SUPPORT_SCHEMA = (
    "n_best bigint, count_sum bigint, rare array<struct<pair: bigint, n: bigint>>"
)


def pack_links(pairs: np.ndarray, n_links: np.ndarray) -> bytes:
    """Compress pairs, sorted ascending, and their link counts to about three bytes per pair."""
    values = np.concatenate([pairs[:1], pairs[1:] - pairs[:-1], n_links]).astype("<i8")
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack_links(packed: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed links into pairs and link counts. Null input returns empty arrays."""
    byte_planes = np.frombuffer(
        zstandard.decompress(packed) if packed else b"", np.uint8
    )
    deltas, n_links = byte_planes.reshape(8, -1).T.ravel().view("<i8").reshape(2, -1)
    return np.cumsum(deltas), n_links


def merge_links(parts: Sequence[bytes]) -> bytes:
    """Merge the packed links of a text's chunks, summing the counts for each pair."""
    pairs, n_links = map(np.concatenate, zip(*map(unpack_links, parts)))
    unique_pairs, indices = np.unique(pairs, return_inverse=True)
    totals = np.zeros_like(unique_pairs)
    np.add.at(totals, indices, n_links)
    return pack_links(unique_pairs, totals)


def _unpack_column(links: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, n_links = zip(*map(unpack_links, links.to_pylist()))
    return (
        np.concatenate(pairs),
        np.concatenate(n_links),
        lengths_to_offsets(list(map(len, pairs))),
    )


def _count_partition_links(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def sum_by_pair(parts: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(parts).group_by("pair", use_threads=False)
        return groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})

    buffer: list[pa.Table] = []
    for links in (
        batch_slice
        for batch in batches
        for batch_slice in iter_text_slices(batch.column(0))
    ):
        pairs, counts = np.unique(_unpack_column(links)[0], return_counts=True)
        buffer.append(pa.table({"pair": pairs, "n": counts}))
        if sum(map(len, buffer)) > _MAX_PAIRS_HELD:
            yield from sum_by_pair(buffer).to_batches()
            buffer = []
    if buffer:
        yield from sum_by_pair(buffer).to_batches()


def count_links(aligned: DataFrame, *, links: str = "links") -> DataFrame:
    """Return the document frequency (`n_documents`) of each linked (`a_id`, `b_id`) pair.

    Every input row counts as a document. `is_best` marks the highest count for each `a_id`,
    including ties. The counts are materialized, and their row count is bounded by the product of
    the two vocabulary sizes, regardless of corpus size.
    """
    counts = materialize(
        aligned.select(links)
        .mapInArrow(_count_partition_links, "pair bigint, n bigint")
        .groupBy(
            F.shiftright("pair", ID_BITS).cast("int").alias("a_id"),
            (F.col("pair") % (1 << ID_BITS)).cast("int").alias("b_id"),
        )
        .agg(F.sum("n").alias("n_documents"))
    )
    # Safe to broadcast: at most one row per vocabulary id.
    max_counts = F.broadcast(
        counts.groupBy("a_id").agg(F.max("n_documents").alias("highest"))
    )
    is_best = "n_documents = highest AS is_best"
    return counts.join(max_counts, "a_id").selectExpr(*counts.columns, is_best)


def _find_rare_threshold(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power-of-two count threshold met by at most `max_pairs` pairs."""
    histogram = counts.groupBy(F.length(F.bin("n_documents"))).count().collect()
    for n_bits, n_pairs in sorted(histogram, reverse=True):
        if (max_pairs := max_pairs - n_pairs) < 0:
            return 1 << n_bits
    return 1


def _support_from_common(links: str, load_common: Callable[[], pa.Table]) -> Column:
    """Compute each text's support from the common pairs, returning unmatched pairs in `rare`."""

    def look_up_links(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        common_pairs, n_documents, is_best = (
            column.to_numpy() for column in load_common().columns
        )
        for batch_slice in (
            batch_slice for batch in batches for batch_slice in iter_text_slices(batch)
        ):
            pairs, n_links, offsets = _unpack_column(batch_slice)
            indices = np.searchsorted(common_pairs, pairs)
            matched = np.append(common_pairs, -1)[indices] == pairs
            matched_offsets = lengths_to_offsets(matched)[offsets]
            sums = (
                run_sums(n_links[matched] * weights[indices[matched]], matched_offsets)
                for weights in (is_best, n_documents)
            )
            rare = pa.StructArray.from_arrays(
                [pairs[~matched], n_links[~matched]], ["pair", "n"]
            )
            columns = [*sums, to_list_array(rare, offsets - matched_offsets)]
            yield pa.StructArray.from_arrays(columns, ["n_best", "count_sum", "rare"])

    return F.arrow_udf(look_up_links, _SUPPORT_SCHEMA)(links)


def with_link_support(
    aligned: DataFrame, *, max_broadcast_pairs: int = 2_000_000, links: str = "links"
) -> DataFrame:
    """Replace the `links` column with corpus-wide support metrics. `aligned` is read twice.

    `n_best` counts a row's links marked `is_best` by `count_links`, and `count_sum` sums
    `n_documents` over all its links. Both replace existing columns of the same name and are 0 for
    rows without links. All rows are preserved, and empty input returns no rows.

    Up to `max_broadcast_pairs` of the most frequent pairs are broadcast, at 17 bytes each. Only
    links for the remaining pairs are shuffled, and none of those pairs can be a hot key.
    """
    pair_expr = f"shiftleft(bigint(a_id), {ID_BITS}) + b_id AS pair"
    counts = count_links(aligned, links=links).selectExpr(
        pair_expr, "n_documents", "is_best"
    )
    rare_threshold = _find_rare_threshold(counts, max_broadcast_pairs)
    is_rare = F.col("n_documents") < rare_threshold
    load_common = broadcast(
        aligned.sparkSession, counts.filter(~is_rare).toArrow().sort_by("pair")
    )
    rows = aligned.select(
        F.struct(*(f"`{name}`" for name in aligned.drop(links).columns)).alias("row"),
        _support_from_common(links, load_common).alias("support"),
    )
    support = {name: F.col("support")[name] for name in ("n_best", "count_sum")}
    if rare_threshold > 1:
        rows = materialize(rows.withColumn("row_no", F.monotonically_increasing_id()))
        rare_support = (
            rows.select("row_no", F.inline("support.rare"))
            .join(counts.filter(is_rare), "pair")
            .groupBy("row_no")
            .agg(
                F.expr("sum(if(is_best, n, 0)) AS n_best"),
                F.expr("sum(n * n_documents) AS count_sum"),
            )
        )
        rows = rows.join(rare_support, "row_no", "left")
        support = {
            name: subtotal + F.zeroifnull(name) for name, subtotal in support.items()
        }
    passthrough_cols = (
        F.col("row")[name].alias(name) for name in aligned.drop(links, *support).columns
    )
    return rows.select(
        *passthrough_cols, *(total.alias(name) for name, total in support.items())
    )
