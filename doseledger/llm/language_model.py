"""Score texts with a distributed n-gram language model trained on the whole corpus.

1. Split the texts into blocks of bounded size, in read order.
2. Count each block's distinct n-grams and route the counts by hash through `count_exchange`.
3. Aggregate the counts and return to each block the corpus totals for its n-grams.
4. Build and traverse the part of the backoff automaton that is reachable from each block.

No single machine has to hold the model, and nothing is pruned or broadcast. A frequent word is sent
once per block, and duplicate texts are packed into blocks like any other, so there are no hot keys.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doseledger.llm.backoff_automaton import BackoffAutomaton, NgramTrie
from doseledger.llm.count_exchange import (
    REQUEST_SCHEMA,
    CountResponses,
    ButterflyNetwork,
    iter_response_totals,
    exchange_counts,
)
from doseledger.llm.runs import argsort_keys
from doseledger.llm.texts import iter_text_slices, whole_text
from doseledger.scratch import materialize
from doseledger.session import get_shuffle_partitions

_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"
_NODES_PER_BLOCK = 2
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A unigram's key is its hash with the lowest bit set. Longer n-grams have the lowest byte cleared.
_WORD_BIT = np.uint64(1)
_LOW_BYTE_MASK = np.uint64(0xFF)


def _materialise_blocks(df: DataFrame, block_bytes: int) -> DataFrame:
    """Materialise consecutive rows as compressed blocks, so both later passes see the same ones."""

    def encode_block(slices: list[pa.RecordBatch]) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        combined = pa.concat_batches(slices)
        options = pa.ipc.IpcWriteOptions(
            compression=pa.Codec("zstd", 3), use_threads=False
        )
        with pa.ipc.new_stream(sink, combined.schema, options=options) as writer:
            writer.write(combined)
        return pa.record_batch(
            {"rows": [sink.getvalue().to_pybytes()], "size": [combined.nbytes]}
        )

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices, buffered_bytes = [], 0
        for batch in batches:
            for texts in iter_text_slices(batch["text"]):
                slices.append(batch.slice(texts.offset, len(texts)))
                buffered_bytes += slices[-1].nbytes
                if buffered_bytes >= block_bytes:
                    yield encode_block(slices)
                    slices, buffered_bytes = [], 0
        if slices:
            yield encode_block(slices)

    blocks = df.mapInArrow(split_into_blocks, "rows binary, size bigint")
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def _decode_block(
    payload: pa.BinaryScalar, order: int
) -> tuple[pa.RecordBatch, NgramTrie]:
    """Deserialise a block and return its rows, without the text column, and its n-gram trie."""
    batch = pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
    train_mask = ~batch["held_out"].to_numpy(zero_copy_only=False)
    return batch.drop_columns("text"), NgramTrie(batch["text"], train_mask, order)


def _keys(trie: NgramTrie) -> np.ndarray:
    keys, n_words = trie.hashes(), trie.level_ends[0]
    keys[:n_words] |= _WORD_BIT
    keys[n_words:] &= ~_LOW_BYTE_MASK
    return keys


def _sorted_counts(trie: NgramTrie) -> tuple[np.ndarray, np.ndarray]:
    keys = _keys(trie)
    sort_indices = argsort_keys(keys)
    return keys[sort_indices], trie.train_count[sort_indices]


def _counts_by_node(trie: NgramTrie, responses: pa.Table) -> np.ndarray:
    """Map a block's corpus counts, which arrive in key order, to its trie nodes."""
    pending_nodes = argsort_keys(_keys(trie))
    counts = np.empty(len(trie), np.int64)
    for totals in iter_response_totals(responses):
        counts[pending_nodes[: len(totals)]] = totals
        pending_nodes = pending_nodes[len(totals) :]
    return counts


def _session_with_shuffle_cleanup(spark: SparkSession) -> SparkSession:
    """Return a copy of the session that deletes shuffle files as soon as their query completes.

    The count shuffle is twice the size of the corpus and would otherwise remain on disk until
    garbage collection.
    """
    new_session = spark.newSession()
    for name, value in (spark.conf.getAll | {_SHUFFLE_CLEANUP_CONF: "true"}).items():
        if new_session.conf.get(name, None) != value:
            new_session.conf.set(name, value)
    return new_session


def _rebind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a DataFrame to another session through a global temp view."""
    view_name = f"handed_over_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    rebound_df = spark.table(
        f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
    )
    spark.catalog.dropGlobalTempView(view_name)
    return rebound_df


def _compute_corpus_counts(
    blocks: DataFrame, order: int, block_bytes: int, fan_out: int
) -> CountResponses:
    """Compute the corpus-wide counts of each block's n-grams."""
    spark = blocks.sparkSession
    n_full_blocks = math.ceil((blocks.agg(F.sum("size")).first()[0] or 0) / block_bytes)
    n_nodes = max(_NODES_PER_BLOCK * n_full_blocks, get_shuffle_partitions(spark))
    network = ButterflyNetwork.of(n_nodes, fan_out)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, payload in zip(batch["block"].to_pylist(), batch["rows"]):
                yield network.ask(
                    block_id, *_sorted_counts(_decode_block(payload, order)[1])
                )

    responses = exchange_counts(
        network,
        _rebind_to_session(blocks, _session_with_shuffle_cleanup(spark)).mapInArrow(
            build_requests, REQUEST_SCHEMA
        ),
    )
    return responses._replace(rows=_rebind_to_session(responses.rows, spark))


def score_texts(
    docs: DataFrame,
    held_out: Column | None = None,
    *,
    order: int = 3,
    prior: float = 1000.0,
    block_bytes: int = 12 << 20,
    fan_out: int = 256,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Score every text with an `order`-gram model trained on all texts that are not `held_out`.

    Texts are tokenised on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
    `prior` is the number of observations at which a context gets the same weight as the next
    shorter one. Words are identified by a 63-bit hash, and longer n-grams by a 56-bit hash.

    A task needs about 25 times `block_bytes` in memory. A block's counts are split into at most
    `fan_out` lists per step, so routing takes one step for up to 1.5 GB of text, two for up to
    400 GB, and three for up to 100 TB. Neither setting affects the scores.

    Returns, for each input row, the id, `held_out`, `n_tokens`, `n_known` (tokens seen in
    training), `train_tokens` (total training tokens), `base_score` (unigram log10 probability with
    add-0.5 smoothing) and `score` (log10 probability under the full model).

    A null or empty text has only the end-of-text token, and long texts are not truncated. A null
    `held_out` is treated as false, and null ids are passed through. Duplicate rows are each counted
    and returned. Without training texts all scores are 0. Empty input returns no rows. Other
    columns are ignored.
    """
    if order < 1 or not prior > 0 or fan_out < 2:
        raise ValueError("order and prior must be positive, and fan_out at least 2")
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    input_df = docs.select(
        F.col(doc_id).alias("id"),
        is_held_out.alias("held_out"),
        whole_text(text).alias("text"),
    )
    blocks = _materialise_blocks(input_df, block_bytes)
    responses, n_tokens, n_words = _compute_corpus_counts(
        blocks, order, block_bytes, fan_out
    )

    def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        metadata, trie = _decode_block(block["rows"][0], order)
        counts = _counts_by_node(trie, block_responses)
        automaton = BackoffAutomaton(trie, counts, n_tokens, n_words, prior)
        return pa.table(
            {
                "id": metadata["id"],
                "held_out": metadata["held_out"],
                "n_tokens": trie.n_tokens,
                "n_known": trie.sum_by_text(counts[trie.tokens].clip(max=1)),
                "base_score": trie.sum_by_text(automaton.root_weights(trie.tokens)),
                "score": trie.sum_by_text(automaton.traverse(trie.tokens)),
            }
        )

    schema = StructType(
        [*input_df.drop("text").schema.toNullable(), *StructType.fromDDL(_SCORE_SCHEMA)]
    )
    responses_by_block = responses.groupBy("sender")
    scores = (
        blocks.drop("size")
        .groupBy("block")
        .cogroup(responses_by_block)
        .applyInArrow(score_block, schema)
    )
    return scores.select(
        F.col("id").alias(doc_id),
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )
