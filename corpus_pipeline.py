"""Build a training mixture from raw documents in five stages.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing
`documents`, `labels` and `benchmark`. Stage outputs are checkpointed as Parquet in the shared
scratch directory, so losing an executor only requires recomputing the current stage.
All stages but the last preserve their input columns, regardless of column names. Every stage
processes long texts without truncation and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doseledger.files import RunFolder
from doseledger.llm.decontamination import find_contamination
from doseledger.llm.mixing import mix_sources
from doseledger.llm.personal_data import mask_personal_data
from doseledger.llm.quality import train_quality_model, score_quality
from doseledger.llm.queries import read_table
from doseledger.llm.simhash import drop_near_duplicates
from doseledger.schemas import require_columns
from doseledger.scratch import make_scratch_path

_LENGTH_SCHEMA = {"n_chars": "bigint"}


def _pack_other_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except `text` into a struct to avoid collisions with operator outputs."""
    return docs.select("text", F.struct("*").dropFields("text").alias("others"))


def _unpack_other_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return packed_df.select(
        *(
            "text" if name == "text" else F.col("others")[name].alias(name)
            for name in docs.columns
        )
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the nearest-neighbour classifier predicts to be low quality.

    Null, empty and whitespace-only texts are also dropped. Duplicates get the same prediction.
    If there are no labels, all other documents are kept.
    """
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    non_blank_df = _pack_other_columns(docs).filter(F.col("text").rlike(r"\S"))
    return _unpack_other_columns(
        score_quality(non_blank_df, model).filter("predicted = 1"), docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Null and empty texts form a single group. Identical rows are also deduplicated.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage anywhere in their text.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    hits_df = find_contamination(
        _pack_other_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_other_columns(hits_df.filter("n_hit = 0"), docs)


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and update `n_chars`. No rows are dropped, and rows without PII are unchanged."""
    require_columns(docs, _LENGTH_SCHEMA, "documents")
    n_chars = F.when(F.col("n_masked") > 0, F.length("text")).otherwise(
        F.col("others.n_chars")
    )
    masked_df = mask_personal_data(_pack_other_columns(docs))
    updated_struct = F.col("others").withField("n_chars", n_chars)
    return _unpack_other_columns(masked_df.withColumn("others", updated_struct), docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle, weighting each source by the square root of its character count.

    Null is treated as a separate source, and duplicate rows are sampled the same number of times.
    Columns added by `mix_sources` overwrite input columns with the same name.
    """
    return mix_sources(
        require_columns(docs, _LENGTH_SCHEMA, "documents"), size="n_chars"
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_identifiers),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the mixture in shuffled order.

    Each checkpoint is deleted once the next is written, so at most two exist at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        stage_df = stage(spark, docs, sf_dir)
        folder = RunFolder(spark, make_scratch_path(spark, name))
        stage_df.write.parquet(folder.path)
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.schema(stage_df.schema).parquet(folder.path)
        previous_folder = folder
    return final_stage(spark, docs, sf_dir)
