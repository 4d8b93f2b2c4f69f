"""Queries that run each operator on a full table, all callable as `(spark, data_dir)`.

`data_dir` contains `documents`, `labels`, `benchmark`, `embeddings` and `pages` as `<name>.parquet`.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doseledger.llm import warc
from doseledger.llm.decontamination import find_contamination
from doseledger.llm.language_id import identify_languages, train_language_profiles
from doseledger.llm.language_model import score_texts
from doseledger.llm.lexical_search import rank_documents
from doseledger.llm.license_templates import FAMILY_NAMES
from doseledger.llm.licenses import find_licenses
from doseledger.llm.mixing import mix_sources
from doseledger.llm.nearest_neighbours import nearest_neighbours
from doseledger.llm.personal_data import KINDS, find_personal_data
from doseledger.llm.quality import train_quality_model, score_quality
from doseledger.llm.simhash import near_duplicate_groups
from doseledger.llm.token_alignment import align_tokens
from doseledger.llm.token_counts import count_tokens
from doseledger.llm.token_links import with_link_support
from doseledger.scratch import materialize, make_scratch_path

TOKENIZER = "byte_bpe_50k.json"
SECOND_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle the corpus, weighting sources by the square root of character count."""
    return mix_sources(read_table(spark, data_dir, "documents"), size="n_chars")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on a 75% split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 4)
    predictions_df = identify_languages(
        docs, train_language_profiles(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "code_bits"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours among all embeddings for each id divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 100 = 0"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of plain PII, plus all plain and obfuscated spans."""

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(spans: Column, kind: str) -> Column:
        return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("bigint")

    plain_spans = F.filter("personal_data", lambda span: ~span.disguised)
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(plain_spans, kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans("personal_data").alias("spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on an 80% split."""
    return score_texts(read_table(spark, data_dir, "documents"), _in_fold(1, 5))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in scratch space and read back each page's record."""
    archive_dir = make_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records_df = materialize(
        warc.read_archives(spark, archive_dir).select(
            "archive",
            "record_id",
            "record_type",
            "refers_to",
            "problem",
            F.col("page_id").cast("bigint"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
        )
    )
    payload_cols = ("payload_bytes", "payload_digest")
    return warc.resolve_revisits(records_df, "page_id", *payload_cols).select(
        "page_id",
        *(F.coalesce(name, f"revisited.{name}").alias(name) for name in payload_cols),
        "record_type",
        F.col("revisited.page_id").alias("refers_to"),
        "problem",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained on the labels of an 80% split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, 5)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = score_quality(docs, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate mentions of the four license families and list all license labels per document."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    family_matches = F.filter(
        "licenses", lambda match: match["template"] < len(FAMILY_NAMES)
    )
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("bigint").alias("n_base"),
        F.array_min(family_matches["first_word"]).alias("first_word"),
        F.array_max(family_matches["first_word"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document and report the corpus support for its links."""
    base_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    count_cols = ["n_a", "n_b", "n_groups", "n_links"]
    aligned_df = align_tokens(
        read_table(spark, data_dir, "documents"),
        base_dir / TOKENIZER,
        base_dir / SECOND_TOKENIZER,
        columns=[*count_cols, "notation", "links"],
    )
    digest = F.expr("if(n_groups > 0, sha2(notation, 256), '') AS groups_sha256")
    links_df = materialize(aligned_df.select("doc_id", *count_cols, digest, "links"))
    support_df = with_link_support(links_df)
    return support_df.select(
        "doc_id", *count_cols, "n_best", "count_sum", "groups_sha256"
    )


def lexical_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return rank_documents(docs, benchmark)
