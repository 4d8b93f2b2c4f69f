"""Test the corpus queries on the sample tables."""

import hashlib
import os
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from doseledger.llm import queries, statements
from tests.comparison import assert_matches_sql
from tests.llm.corpus import collect_by_doc_id
from tests.llm.test_nearest_neighbours import compute_recall
from tests.llm.test_personal_data import reference_spans
from tests.llm.test_simhash import (
    pairs_within_radius,
    reference_connected_components,
    plain_fingerprint,
)
from tests.llm.test_token_alignment import (
    plain_groups,
    plain_links,
    reference_notation,
    reference_support,
)


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory):
    """Copy the sample tables, setting some texts to null and duplicating some pages with new IDs."""
    folder = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "pages", "labels", "benchmark", "embeddings"):
        pdf = pd.read_parquet(f"{data_dir}/{name}.parquet")
        if name in ("documents", "pages"):
            pdf.loc[pdf.index % 97 == 5, "text" if name == "documents" else "html"] = (
                None
            )
        if name == "pages":
            pdf = pd.concat([pdf, pdf[::3].assign(page_id=pdf.page_id[::3] + 10_000)])
        pdf.to_parquet(folder / f"{name}.parquet", index=False)
    return str(folder)


@pytest.fixture(scope="module")
def documents(folder):
    return pd.read_parquet(f"{folder}/documents.parquet")


def assert_fold(result, fold, n_folds):
    fold_ids = result.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds
    )
    assert result.held_out.equals(fold_ids == fold)


def test_source_mixture(spark, folder, documents):
    mixed_pdf = queries.source_mixture(spark, folder).toPandas()
    assert (
        len(mixed_pdf.merge(documents))
        == len(mixed_pdf)
        == pytest.approx(len(documents), rel=0.15)
    )
    assert mixed_pdf.groupby("source").target_weight.first().sum() == pytest.approx(1)


def test_simhash_groups(spark, folder, documents):
    fingerprints = dict(zip(documents.doc_id, map(plain_fingerprint, documents.text)))
    groups = reference_connected_components(
        fingerprints.values(), pairs_within_radius(set(fingerprints.values()), 4)
    )
    assert collect_by_doc_id(
        queries.simhash_groups(spark, folder), "fingerprint", "component_id"
    ) == {
        doc_id: (
            f"{bits:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in groups[bits]
            ),
        )
        for doc_id, bits in fingerprints.items()
    }


def test_language_predictions(spark, folder, documents):
    result = queries.language_predictions(spark, folder).toPandas().merge(documents)
    assert_fold(result, 2, 4)
    held_out = result[result.held_out & result.text.notna()]
    assert (
        len(result) == len(documents)
        and (held_out.lang == held_out.lang_pred).mean() > 0.98
    )


def test_benchmark_overlap(spark, folder):
    result = queries.benchmark_overlap(spark, folder)
    assert_matches_sql(result, statements.BENCHMARK_OVERLAP, folder)
    assert not result.where("contaminated").isEmpty()


def test_nearest_embeddings(spark, folder):
    embeddings_pdf = pd.read_parquet(f"{folder}/embeddings.parquet")
    vectors = np.stack(embeddings_pdf.embedding).astype(float)
    recall, n_queries = compute_recall(
        queries.nearest_embeddings(spark, folder), embeddings_pdf.vec_id.values, vectors
    )
    assert recall >= 0.9 and n_queries == (embeddings_pdf.vec_id % 100 == 0).sum()


def test_personal_data_spans(spark, folder, documents):
    actual = collect_by_doc_id(
        queries.personal_data_spans(spark, folder), "n_ip", "base_sha256", "spans"
    )
    for doc_id, text in zip(documents.doc_id, documents.text):
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span) for span in reference_spans(text)
        )
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert actual[doc_id] == (
            serialized_spans.count("ip:"),
            digest,
            serialized_spans,
        )


def test_token_counts(spark, folder, documents):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    )
    encodings = tokenizer.encode_batch(
        documents.text.fillna("").tolist(), add_special_tokens=False
    )
    assert collect_by_doc_id(
        queries.token_counts(spark, folder), "n_tokens", "over_limit"
    ) == {
        doc_id: (len(tokens), len(tokens) > 1024)
        for doc_id, tokens in zip(documents.doc_id, encodings)
    }


def test_language_model_scores(spark, folder):
    scores_df = queries.language_model_scores(spark, folder)
    result = scores_df.toPandas()
    assert_fold(result, 1, 5)
    result[["doc_id", "held_out"]].to_parquet(f"{folder}/folds.parquet")
    assert_matches_sql(scores_df.drop("score"), statements.UNIGRAM_SCORES, folder)
    held_out = result[result.held_out]
    assert held_out.base_score.sum() < held_out.score.sum() < 0


def test_archive_round_trip(spark, folder):
    result = queries.archive_round_trip(spark, folder)
    assert_matches_sql(result, statements.ARCHIVED_PAYLOADS, folder)
    assert not result.where("record_type = 'revisit'").isEmpty()


def test_quality_scores(spark, folder, documents):
    result = queries.quality_scores(spark, folder).toPandas()
    assert_fold(result, 0, 5)
    assert len(result) == len(documents) and result.score.between(0, 1).all()
    held_out = result[result.held_out].merge(
        pd.read_parquet(f"{folder}/labels.parquet")
    )
    assert (held_out.predicted == held_out.quality).mean() > 0.95


def test_license_mentions(spark, folder):
    result = queries.license_mentions(spark, folder)
    assert_matches_sql(
        result.drop("labels", "score"), statements.LICENSE_FAMILY_NAMES, folder
    )
    rows = result.collect()
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert all(row.score == bool(row.labels) for row in rows)
    assert {"cc-by,cc-by-nc", "all-rights-reserved"} <= {row.labels for row in rows}


def test_tokenizer_alignment(spark, folder, documents):
    groups_per_doc = list(map(plain_groups, documents.text))
    support_per_doc = reference_support(list(map(plain_links, groups_per_doc)))
    result = queries.tokenizer_alignment(spark, folder)
    actual = collect_by_doc_id(
        result, "n_groups", "n_best", "count_sum", "groups_sha256"
    )
    for doc_id, groups, support in zip(
        documents.doc_id, groups_per_doc, support_per_doc
    ):
        digest = (
            hashlib.sha256(reference_notation(groups).encode()).hexdigest()
            if groups
            else ""
        )
        assert actual[doc_id] == (len(groups), *support, digest)


def test_lexical_ranking(spark, folder):
    assert_matches_sql(
        queries.lexical_ranking(spark, folder), statements.LEXICAL_RANKING, folder
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.language_predictions,
        queries.benchmark_overlap,
        queries.personal_data_spans,
        queries.token_counts,
        queries.quality_scores,
    ],
)
def test_plan_has_single_text_udf_and_no_shuffle(spark, folder, query):
    plan = query(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("analyse_texts(") == 1 and "Exchange" not in plan
    assert "struct<doc_id:bigint,text:string>" in plan
