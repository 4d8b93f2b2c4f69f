"""Test the pipeline stages on a synthetic corpus with known cases for each stage."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from doseledger.llm.mixing import RESULT_COLUMNS
from doseledger.schemas import SchemaError
from doseledger.scratch import materialize
from tests.builders import make_arrow_table
from tests.comparison import assert_rows, to_tuples
from tests.llm.corpus import TEXT_SCHEMA, DOCUMENT_SCHEMA, random_text

SCHEMA = (
    f"{DOCUMENT_SCHEMA}, score int, n_hit int, n_masked int, others int, identity int"
)
PASSAGE = random_text(500, 15)


def document_row(doc_id, text, source="web"):
    return (
        doc_id,
        text,
        "en",
        source,
        None if text is None else len(text),
        1,
        2,
        3,
        4,
        5,
    )


def write_corpus(corpus_dir, documents, labels):
    tables = {
        "documents": make_arrow_table(SCHEMA, documents),
        "labels": make_arrow_table("doc_id bigint, quality int", labels),
        "benchmark": make_arrow_table(
            "item_id bigint, text string", [(1, PASSAGE), (2, None)]
        ),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_each_stage_filters_or_masks_only_its_target_rows(spark, tmp_path):
    clean = [
        document_row(doc_id, random_text(doc_id, 300), f"source{doc_id % 2}")
        for doc_id in range(30)
    ]
    clean += [
        document_row(None, random_text(31, 300), None),
        document_row(33, random_text(33, 10**5)),
    ]
    low_quality = [
        document_row(doc_id, random_text(doc_id, 99).replace(" ", "$$$ "))
        for doc_id in range(40, 60)
    ]
    low_quality += [
        document_row(60, None),
        document_row(61, ""),
        document_row(62, " \n"),
    ]
    duplicates = [clean[0], document_row(70, clean[1][1].replace(" ", "\n"))]
    contaminated = document_row(
        80, f"{random_text(80, 200)} {PASSAGE} {random_text(81, 50)}"
    )
    with_pii, masked = (
        document_row(90, f"{random_text(90, 300)} {suffix}")
        for suffix in ("a@example.org", "[EMAIL]")
    )
    labels = [(doc_id, 1) for doc_id in range(25)] + [
        (doc_id, 0) for doc_id in range(40, 57)
    ]
    corpus_dir = write_corpus(
        tmp_path, [*clean, *low_quality, *duplicates, contaminated, with_pii], labels
    )

    remaining_by_stage = [
        [*duplicates, contaminated, with_pii],
        [contaminated, with_pii],
        [with_pii],
        [masked],
    ]
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for (_, stage), remaining in zip(corpus_pipeline.STAGES, remaining_by_stage):
        input_docs = docs
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_docs.dtypes
        assert_rows(docs, clean + remaining)

    mixed_df = corpus_pipeline.run(spark, corpus_dir)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    stages_on_disk = [
        name
        for name, _ in corpus_pipeline.STAGES
        if any(checkpoint_dir.glob(f"*/{name}-*/*"))
    ]
    assert stages_on_disk == ["personal_data"]
    assert mixed_df.columns == [*docs.columns, *RESULT_COLUMNS]
    assert to_tuples(mixed_df) == to_tuples(
        corpus_pipeline.mix(spark, docs, corpus_dir)
    )
    assert (
        len(clean) / 3
        < len(set(to_tuples(mixed_df.select(docs.columns))))
        <= len(clean)
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).isEmpty()


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.mask_identifiers, corpus_pipeline.mix]
)
def test_missing_n_chars_column_raises_schema_error(spark, table, tmp_path, stage):
    with pytest.raises(SchemaError, match="'n_chars' is missing"):
        stage(spark, table(TEXT_SCHEMA, []), str(tmp_path))
