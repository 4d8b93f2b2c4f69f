"""Near-duplicate document detection with SimHash.

Texts are scanned once to compute their fingerprints. Fingerprints are deduplicated before the
neighbour search, so any number of exact duplicates adds only one point to the search.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from doseledger.llm.lookup import N_ROWS, lookup
from doseledger.llm.popcount_grid import find_spanning_edges
from doseledger.llm.texts import analyse_text, encode_utf8
from doseledger.operators.components import find_component_roots
from doseledger.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 18


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)
    )
    bit_votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
    return int(np.packbits(bit_votes > 0).view(np.int64)[0])


def _fingerprint_column(text: str, shingle_words: int) -> Column:
    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            [
                fingerprint(text_bytes, shingle_words)
                for text_bytes in encode_utf8(texts)
            ]
        ]

    return analyse_text(text, "fingerprint bigint", lambda: compute_fingerprints)[
        "fingerprint"
    ]


def _labels(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the `component_id` of each fingerprint whose component has more than one document."""
    points = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("id").alias("id"), F.count("*").alias(N_ROWS)
        )
    )
    roots = find_component_roots(
        find_spanning_edges(points, max_distance), "one", "other"
    )
    members = materialize(
        points.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .withColumn("root", F.coalesce("root", "fingerprint"))
        .withColumnRenamed(N_ROWS, "n_documents")
    )
    components = members.groupBy("root").agg(
        F.min("id").alias("component_id"),
        F.count("*").alias(N_ROWS),
        F.sum("n_documents").alias("component_size"),
    )
    labelled = lookup(
        members, components.filter("component_size > 1"), "root", "fingerprint", 0
    )
    return labelled.filter("component_size > 1").select(
        "fingerprint",
        "component_id",
        "component_size",
        F.col("n_documents").alias(N_ROWS),
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Two documents are connected if the Hamming distance between their fingerprints is at most
    `max_distance`. Texts are split on ASCII whitespace, with A-Z lowercased. A shingle is
    `shingle_words` consecutive words, or all the words of a shorter text. Every occurrence of a
    shingle is counted.

    Returns, for each input row, the id, `fingerprint` (16 hex digits), `component_id` (the group's
    smallest id) and `component_size`. Other columns are ignored, regardless of their names.

    A null text or one without words has fingerprint zero and is matched like any other. Long texts
    are not truncated, and duplicate rows are preserved. `component_id` is null only if every id in
    the group is null. Empty input returns no rows.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("shingle_words must be positive and max_distance not negative")
    fingerprint_col = _fingerprint_column(text, shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(F.col(doc_id).alias("id"), fingerprint_col))
    return lookup(
        fingerprints, _labels(fingerprints, max_distance), "fingerprint", "id", 0
    ).select(
        F.col("id").alias(doc_id),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the
    scalar columns, and identical rows are deduplicated. Columns may have any names, and empty input
    returns no rows.

    Keep/drop decisions use only ids and hashes. Full rows are joined to the decisions once, and a
    second time only if a retained row has exact duplicates. The decision table grows with the
    corpus, so it is never broadcast in full, and a run on a sample predicts the cost per byte of
    the full run.
    """
    scalar_hashes = [
        F.xxhash64(f"`{field.name}`")
        for field in docs.schema
        if isinstance(field.dataType, AtomicType) and field.dataType != VariantType()
    ]
    row_key = F.struct(
        F.isnull(doc_id).alias("unnamed"),
        F.col(doc_id).alias("id"),
        F.xxhash64(*scalar_hashes).alias("content"),
    ).alias("identity")
    groups = near_duplicate_groups(
        docs.select(row_key, F.col(text).alias("text")),
        shingle_words=shingle_words,
        max_distance=max_distance,
        doc_id="identity",
    )
    decisions = materialize(
        groups.groupBy("identity", F.expr("identity = component_id").alias("stays"))
        .agg(F.count("*").alias(N_ROWS))
        .filter(f"NOT stays OR {N_ROWS} > 1")
    )
    rows = docs.select(row_key, F.struct("*").alias("document"))
    deduped = lookup(rows, decisions, "identity", "identity", 0, "merge").filter(
        "stays IS NULL"
    )
    if not (duplicate_keys := decisions.filter("stays")).isEmpty():
        duplicates = lookup(
            rows, duplicate_keys, "identity", "identity", 0, "merge"
        ).filter("stays")
        deduped = deduped.unionByName(duplicates.dropDuplicates(["identity"]))
    return deduped.select("document.*")
