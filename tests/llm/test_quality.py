"""Test k-NN voting against a reference implementation and check accuracy on held-out texts."""

import re
import string
from zlib import crc32

import numpy as np
import pytest

from doseledger.llm.quality import QualityModel, train_quality_model, score_quality
from tests.comparison import assert_rows
from tests.llm.corpus import (
    TEXT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    random_text,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_sample_text(seed):
    """Return synthetic prose for odd seeds and one of two low-quality variants for even seeds."""
    text = random_text(seed, 80)
    return [text.upper().replace(" ", "!! "), text, f"{text.split()[0]} " * 80, text][
        seed % 4
    ]


def test_votes_are_weighted_by_exact_cosine_similarity_across_blocks():
    rng = np.random.default_rng(0)
    examples = rng.standard_normal((9000, 6))
    examples /= np.linalg.norm(examples, axis=1, keepdims=True)
    model = QualityModel(
        rng.standard_normal((20, 6)), examples, rng.integers(0, 2, 9000) * 1.0
    )
    counts = rng.integers(0, 5, (500, 20))
    expected = []
    for vector in np.sqrt(counts) @ model.projection:
        similarities = examples @ vector / np.linalg.norm(vector)
        nearest = np.argsort(-similarities)[:7]
        expected.append(
            np.average(model.labels[nearest], weights=similarities[nearest])
        )
    np.testing.assert_allclose(model.vote(counts, 7), expected, atol=1e-9)


def plain_terms(text):
    counts, last_seen = np.zeros(2048), {}
    for position, word in enumerate(text.split()):
        shape = re.sub("[a-zé]", "a", re.sub("[A-ZÉ]", "A", re.sub(r"\d", "0", word)))
        counts[crc32(word.strip(string.punctuation).lower().encode()) % 1760] += 1
        counts[1760 + crc32(re.sub(r"(.)\1+", r"\1", shape).encode()) % 256] += 1
        counts[2016 + (position - last_seen.get(word, position)).bit_length()] += 1
        last_seen[word] = position
    return np.sqrt(counts)


def test_scores_match_reference_features_with_exact_svd(table):
    def l2_normalize(rows):
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    texts = [random_text(seed, 60, "abéAÉ7,!") for seed in range(50)]
    labels = np.arange(24) % 2
    features = np.array(list(map(plain_terms, texts)))
    tfidf = l2_normalize(
        features * (1 + np.log(25 / (1 + np.count_nonzero(features[:24], axis=0))))
    )
    latent = l2_normalize(
        tfidf @ np.linalg.svd(tfidf[:24], full_matrices=False).Vh[:12].T
    )
    expected = [
        np.average(labels[nearest], weights=similarities[nearest])
        for similarities in latent @ latent[:24].T
        for nearest in [np.argsort(-similarities)[:5]]
    ]
    docs = table(TEXT_SCHEMA, enumerate(texts))
    model = train_quality_model(
        docs, table(LABEL_SCHEMA, enumerate(labels)), dimensions=12
    )
    scores = collect_by_doc_id(score_quality(docs, model, neighbours=5), "score")
    assert scores == pytest.approx(dict(enumerate(expected)), abs=1e-4)


def test_vote_includes_tied_neighbours_and_excludes_negative_similarities():
    examples = np.array([[1.0, 0], [1, 0], [1, 0], [-1, 0]])
    model = QualityModel(np.eye(2), examples, np.array([1.0, 0, 0, 1]))
    for n_neighbours in (1, 9):
        assert model.vote(np.array([[4, 0]]), n_neighbours) == pytest.approx([1 / 3])


def test_model_trained_on_capped_sample_classifies_held_out_texts(table):
    docs = table(
        TEXT_SCHEMA, [(doc_id, make_sample_text(doc_id)) for doc_id in range(400)]
    )
    labels = table(LABEL_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(300)])
    model = train_quality_model(docs, labels, max_examples=120)
    # A few sampled texts are duplicates, which are merged into a single example.
    assert 110 <= len(model.examples) <= 120 and model.examples.shape[1] == 64
    predicted = collect_by_doc_id(
        score_quality(docs.filter("doc_id >= 300"), model), "predicted"
    )
    assert predicted == {doc_id: doc_id % 2 for doc_id in range(300, 400)}


def test_handles_edge_case_rows_and_does_not_truncate_long_text(table):
    rows = [(doc_id, make_sample_text(doc_id)) for doc_id in range(8)]
    labels = [(doc_id, doc_id % 2) for doc_id in range(8)]
    labels += [(0, 0), (7, 0), (None, 1), (1, None), (2, 5), (99, 1)]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 10),
        (20, f"{make_sample_text(1)} {make_sample_text(0) * 8000}"),
        (None, make_sample_text(1)),
    ]
    docs = table(
        f"{TEXT_SCHEMA}, score string, predicted string, label int",
        [*rows, rows[0], *edge_cases],
    )
    model = train_quality_model(docs, table(LABEL_SCHEMA, labels))
    assert sorted(model.labels) == [0, 0, 0, 0, 0.5, 1, 1, 1]
    scored_df = score_quality(docs, model, neighbours=1)
    assert scored_df.columns == docs.columns and scored_df.count() == docs.count()
    scores = collect_by_doc_id(scored_df, "score")
    assert scores[10] == scores[11] == scores[12] == 3.5 / 8
    assert (scores[20], scores[None]) == (0, 1)


def test_score_defaults_to_one_half_without_labels(table):
    docs = table(TEXT_SCHEMA, [(1, "a"), (2, None)])
    empty_df = table(TEXT_SCHEMA, [])
    scored_df = score_quality(docs, train_quality_model(docs, table(LABEL_SCHEMA, [])))
    assert_rows(scored_df.select("score", "predicted"), [(0.5, 1)] * 2)
    assert score_quality(
        empty_df, train_quality_model(empty_df, table(LABEL_SCHEMA, [(1, 1)]))
    ).isEmpty()


def test_score_falls_back_to_mean_label_when_examples_have_no_words(table):
    docs = table(TEXT_SCHEMA, [(1, ""), (2, None)])
    scored_df = score_quality(
        docs, train_quality_model(docs, table(LABEL_SCHEMA, [(1, 0), (2, 0)]))
    )
    assert_rows(scored_df.select("score", "predicted"), [(0.0, 0)] * 2)
