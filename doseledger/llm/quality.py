"""Score text quality by k-nearest-neighbour voting over labelled examples.

Features are hashed counts of words, word shapes ("Hello," becomes `Aa,`) and distances between
repeated words. A truncated SVD of the labelled texts' TF-IDF matrix defines a latent semantic
space. The labelled vectors in that space are broadcast, and documents are compared with all of them
in batches.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseledger.llm.sampling import bounded_sample
from doseledger.llm.texts import (
    Analysis,
    Words,
    analyse_text,
    broadcast,
    split_words,
    encode_utf8,
    with_analysis,
)
from doseledger.scratch import materialize

_WORD_TERMS = 1760
_SHAPE_TERMS = 256
_GAP_TERMS = 32
_TERMS = _WORD_TERMS + _SHAPE_TERMS + _GAP_TERMS
_BMP_SIZE = 0x10000
_POWER_ITERATIONS = 3
_PRODUCTS_PER_BATCH = 1 << 21
# Compare similarities and scores to this many decimal places to tolerate floating-point error.
_DECIMALS = 9


def _character_shape(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "0" if character.isdigit() else character


def _hash_terms(terms: Iterable[bytes], n_buckets: int) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, terms), np.int64) % n_buckets


def _repeat_distance_buckets(words: Words) -> np.ndarray:
    """Return the bit length of each word's distance to its previous occurrence in the text, or 0."""
    positions = np.arange(len(words.ids))
    order = np.sort(words.ids.astype(np.int64) << 32 | positions) & 0xFFFF_FFFF
    prev, curr = order[:-1], order[1:]
    is_repeat = (words.ids[prev] == words.ids[curr]) & (
        words.owner[prev] == words.owner[curr]
    )
    distances = np.zeros(len(positions))
    distances[curr] = (curr - prev) * is_repeat
    return np.frexp(distances)[1]


class _TermCounter:
    """Hashing vectoriser that converts texts to a term count matrix."""

    def __init__(self) -> None:
        self._shapes = np.array(
            [ord(_character_shape(chr(code))) for code in range(_BMP_SIZE)], "<u4"
        )

    def _word_shapes(self, vocabulary: pa.Array) -> list[bytes]:
        code_points = np.frombuffer(
            " ".join(vocabulary.to_pylist()).encode("utf-32-le"), "<u4"
        )
        shapes = self._shapes[code_points.clip(max=_BMP_SIZE - 1)]
        collapsed_shapes = shapes[np.diff(shapes, prepend=-1) != 0]
        return collapsed_shapes.tobytes().decode("utf-32-le").encode().split(b" ")

    def __call__(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts)
        normalised = pc.utf8_lower(pc.ascii_trim(words.vocabulary, string.punctuation))
        feature_groups = [
            (_hash_terms(encode_utf8(normalised), _WORD_TERMS)[words.ids], _WORD_TERMS),
            (
                _hash_terms(self._word_shapes(words.vocabulary), _SHAPE_TERMS)[
                    words.ids
                ],
                _SHAPE_TERMS,
            ),
            (_repeat_distance_buckets(words), _GAP_TERMS),
        ]
        group_counts = [
            np.bincount(
                words.owner * n_buckets + terms, minlength=len(texts) * n_buckets
            )
            for terms, n_buckets in feature_groups
        ]
        return np.hstack(
            [
                counts.reshape(len(texts), -1).astype(np.float32)
                for counts in group_counts
            ]
        )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return np.divide(vectors, norms, out=vectors, where=norms > 0)


def _top_singular_vectors(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomised subspace iteration."""
    basis = np.random.default_rng(0).standard_normal(
        (_TERMS, 2 * dimensions), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    rotation = np.linalg.svd(matrix @ basis, full_matrices=False).Vh
    return basis @ rotation[:dimensions].T


@dataclass(frozen=True)
class QualityModel:
    """A projection from terms to the latent space, with the labelled unit vectors in that space."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def vote(self, term_counts: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the mean label of each row's nearest examples, weighted by cosine similarity."""
        if not len(self.labels):
            return np.full(len(term_counts), 0.5)
        vectors = _l2_normalise(np.sqrt(term_counts) @ self.projection)
        scores = np.full(len(vectors), self.labels.mean())
        kth = -min(neighbours, len(self.labels))
        batch_size = max(_PRODUCTS_PER_BATCH // len(self.labels), 1)
        for start in range(0, len(vectors), batch_size):
            batch = slice(start, start + batch_size)
            similarities = vectors[batch] @ self.examples.T
            cutoff = np.partition(similarities, kth)[:, [kth]] - 10.0**-_DECIMALS
            weights = similarities * (similarities > cutoff.clip(min=0))
            weight_sums = weights.sum(axis=1)
            np.divide(
                weights @ self.labels,
                weight_sums,
                out=scores[batch],
                where=weight_sums > 0,
            )
        return scores.round(_DECIMALS)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 8192,
    dimensions: int = 64,
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Fit the latent space on a sample of at most `max_examples` labelled documents.

    Only term counts are collected to the driver (8 KB per example), and the model stores
    `dimensions` values per example. Labels other than 0 and 1, null ids, and labels with no matching
    document are ignored. Labels are averaged per id, then across sampled ids with the same text.
    """
    labels_df = labels.select(
        F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label")
    )
    texts_df = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    valid_df = (
        labels_df.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    valid_df = materialize(
        valid_df.join(texts_df.select("id").distinct(), "id", "semi")
    )
    sampled_df = valid_df.join(
        F.broadcast(bounded_sample(valid_df.select("id"), max_examples)), "id"
    )
    labelled_df = texts_df.join(F.broadcast(sampled_df), "id")
    train_df = labelled_df.groupBy("text").agg(F.avg("label").alias("label"))

    def make_vectoriser() -> Analysis:
        count_terms = _TermCounter()
        return lambda texts: [
            [zlib.compress(row.tobytes(), 1) for row in count_terms(texts)]
        ]

    features_df = train_df.select(
        analyse_text("text", "terms binary", make_vectoriser)["terms"], "label"
    )
    # One id can map to multiple texts, so apply the limit again.
    rows = materialize(features_df.toDF("terms", "label"))
    rows = rows.orderBy(F.xxhash64("terms"), "label").limit(max_examples).collect()
    if not rows:
        return QualityModel(np.zeros((_TERMS, 0)), np.zeros((0, 0)), np.zeros(0))

    tfidf = np.empty((len(rows), _TERMS), np.float32)
    for i, row in enumerate(rows):
        tfidf[i] = np.sqrt(np.frombuffer(zlib.decompress(row.terms), np.float32))
    idf = 1 + np.log((1 + len(rows)) / (1 + np.count_nonzero(tfidf, axis=0)))
    tfidf *= idf
    components = _top_singular_vectors(_l2_normalise(tfidf), dimensions)
    examples = _l2_normalise((tfidf @ components).astype(np.float64))
    return QualityModel(
        idf[:, None] * components, examples, np.array([row.label for row in rows])
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    neighbours: int = 15,
    threshold: float = 0.3,
    text: str = "text",
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if `score >= threshold`, otherwise 0).

    Existing columns with those names are overwritten. Each row is scored on its full, untruncated
    text alone, so duplicate rows get identical results. All examples tied with the k-th neighbour
    are included in the vote. A text with no similar examples, such as a null or empty one, gets the
    mean label. If the model has no examples, every score is 0.5. Empty input produces an empty
    result.
    """
    if neighbours < 1:
        raise ValueError("neighbours must be positive")
    load_model = broadcast(docs.sparkSession, model)

    def make_scorer() -> Analysis:
        count_terms = _TermCounter()
        loaded_model = load_model()
        return lambda texts: [loaded_model.vote(count_terms(texts), neighbours)]

    scored_df = with_analysis(docs, text, "score double", make_scorer)
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
