"""Aggregate key counts across blocks and return to each block the global totals for its keys.

Keys are hashes, range-partitioned across *nodes*. An all-to-all exchange between blocks and nodes
would need a number of messages quadratic in the corpus size, so key lists are routed through a
butterfly network. A node id has one digit per level. At each level a list is partitioned by the
next digit of its keys' ranges, which replaces that digit of the sender's id to give the
destination. Each node merges its incoming lists and sums their counts before forwarding them. The
totals are returned along the same routes.

Each sender writes to at most `fan_out` nodes. Lists are compressed, since one row per key would be
ten times the size of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseledger.scratch import materialize

REQUEST_SCHEMA = "sender bigint, node bigint, gaps binary, counts binary"

_RESPONSE_SCHEMA = "sender bigint, node bigint, counts binary"


def _pack_integers(values: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, so leading zeros take almost no space."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    stream = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [
        stream.compress(plane.tobytes()) + stream.flush(flush_mode) for plane in planes
    ]
    return b"".join(blocks) + stream.flush()


def _unpack_integers(packed: pa.BinaryScalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        8, -1
    )
    return planes.T.copy().view("<u8").ravel()


def iter_response_totals(responses: pa.Table) -> Iterable[np.ndarray]:
    """Iterate over chunks of the totals returned to one sender, in key order."""
    return map(_unpack_integers, responses.sort_by("node")["counts"])


class _MergedCounts:
    """One node's incoming requests, merged into distinct `keys` and their summed `counts`."""

    def __init__(self, requests: pa.Table):
        request_keys = [
            np.cumsum(_unpack_integers(deltas)) for deltas in requests["gaps"]
        ]
        self._senders = requests.select(["sender", "node"])
        self._ends = np.cumsum([len(keys) for keys in request_keys[:-1]], dtype=int)
        self.keys, self._key_of = np.unique(
            np.concatenate(request_keys), return_inverse=True
        )
        counts = np.concatenate(
            [_unpack_integers(packed) for packed in requests["counts"]]
        )
        self.counts = np.bincount(self._key_of, counts).astype(np.int64)

    def answers(self, totals: np.ndarray) -> pa.Table:
        """Build a response for each sender with the totals for the keys it requested."""
        packed_totals = [
            _pack_integers(chunk)
            for chunk in np.split(totals[self._key_of], self._ends)
        ]
        return self._senders.append_column("counts", [packed_totals])


class CountResponses(NamedTuple):
    """Materialized response `rows` for each `sender`, with statistics for the odd keys.

    `odd_total` is their summed count, and `n_odd_keys` is how many have a nonzero count.
    """

    rows: DataFrame
    odd_total: int
    n_odd_keys: int


@dataclass(frozen=True)
class ButterflyNetwork:
    """A butterfly network of `radix ** n_levels` nodes."""

    radix: int
    n_levels: int

    @classmethod
    def of(cls, n_nodes: int, fan_out: int) -> ButterflyNetwork:
        """Build the shallowest network with at least `n_nodes` nodes within the `fan_out` limit."""
        n_levels = next(levels for levels in count(1) if fan_out**levels >= n_nodes)
        return cls(math.ceil(round(n_nodes ** (1 / n_levels), 9)), n_levels)

    def ask(
        self, block_id: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build a block's `REQUEST_SCHEMA` rows from its ascending keys and their local counts."""
        entry_node = xxhash.xxh64_intdigest(str(block_id)) % self.radix**self.n_levels
        return self.send(block_id, entry_node, 0, keys, counts)

    def send(
        self, sender: int, node: int, level: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Range-partition a node's keys into `REQUEST_SCHEMA` rows for the nodes at `level`."""
        stride = self.radix ** (self.n_levels - level - 1)
        range_starts = (
            node
            - node % (stride * self.radix)
            + stride * np.arange(self.radix, dtype=np.uint64)
        )
        offsets = np.searchsorted(
            keys, range_starts * ((2**64 - 1) // self.radix**self.n_levels)
        )
        offsets = np.append(offsets, len(keys))
        digits = np.flatnonzero(np.diff(offsets))
        partitions = [slice(offsets[digit], offsets[digit + 1]) for digit in digits]
        return pa.record_batch(
            {
                "sender": np.full(len(digits), sender),
                "node": range_starts[digits].astype(np.int64) + node % stride,
                "gaps": [
                    _pack_integers(np.diff(keys[part], prepend=np.uint64(0)))
                    for part in partitions
                ],
                "counts": [_pack_integers(counts[part]) for part in partitions],
            }
        )


def exchange_counts(
    network: ButterflyNetwork, requests_df: DataFrame, level: int = 0
) -> CountResponses:
    """Route all blocks' requests through the network and return the global totals."""

    def aggregate_totals(requests: pa.Table) -> pa.Table:
        merged = _MergedCounts(requests)
        odd_key_counts = merged.counts[merged.keys % 2 == 1]
        is_first = np.arange(len(requests)) == 0
        responses = merged.answers(merged.counts).append_column(
            "total", [is_first * odd_key_counts.sum()]
        )
        return responses.append_column(
            "n_keys", [is_first * np.count_nonzero(odd_key_counts)]
        )

    def forward_requests(requests: pa.Table) -> pa.Table:
        merged = _MergedCounts(requests)
        node = requests["node"][0].as_py()
        return pa.table(network.send(node, node, level + 1, merged.keys, merged.counts))

    def route_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _MergedCounts(requests).answers(
            np.concatenate(list(iter_response_totals(responses)))
        )

    if level + 1 == network.n_levels:
        schema = f"{_RESPONSE_SCHEMA}, total bigint, n_keys bigint"
        totals_df = materialize(
            requests_df.groupBy("node").applyInArrow(aggregate_totals, schema)
        )
        sum_exprs = (F.zeroifnull(F.sum(name)) for name in ("total", "n_keys"))
        return CountResponses(
            totals_df.drop("total", "n_keys"), *totals_df.agg(*sum_exprs).first()
        )

    by_node = materialize(requests_df).groupBy("node")
    downstream = exchange_counts(
        network, by_node.applyInArrow(forward_requests, REQUEST_SCHEMA), level + 1
    )
    responses_df = by_node.cogroup(downstream.rows.groupBy("sender")).applyInArrow(
        route_responses, _RESPONSE_SCHEMA
    )
    return downstream._replace(rows=materialize(responses_df))
