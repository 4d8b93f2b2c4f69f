"""Tests for text slicing, hot-key lookups and bounded sampling."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from doseledger.llm.lookup import lookup
from doseledger.llm.sampling import bounded_sample, bounded_sample_per_group
from doseledger.llm.texts import iter_text_slices, split_words, with_analysis
from tests.comparison import assert_rows, to_tuples


def test_slices_cover_all_texts_and_isolate_oversized_text():
    texts = ["a", "b" * (3 << 20), "c", *[""] * 3000]
    slices = [
        text_slice.to_pylist() for text_slice in iter_text_slices(pa.array(texts))
    ]
    assert sum(slices, []) == texts
    assert [len(text_slice) for text_slice in slices] == [1, 1, 2048, 953]


def test_split_words_uses_slice_relative_indices():
    words = split_words(pa.array(["skipped", " b\ta  b\n", "", "a"])[1:])
    assert words.vocabulary.take(words.ids).to_pylist() == ["b", "a", "b", "a"]
    assert words.owner.tolist() == [0, 0, 0, 2]


def test_invalid_utf8_is_replaced_before_analysis(spark):
    # The text is deliberately invalid UTF-8.
    docs = spark.range(1).select(F.unhex(F.lit("61FF62")).cast("string").alias("text"))
    result = with_analysis(
        docs, "text", "seen string", lambda: lambda texts: [texts.to_pylist()]
    )
    assert result.select("seen").first().seen == "a\N{REPLACEMENT CHARACTER}b"


@pytest.mark.usefixtures("as_on_a_cluster")
def test_salted_lookup_spreads_hot_key_across_partitions(spark):
    df = spark.range(0, 9000, 1, 3).selectExpr("id", "if(id % 3 = 0, id, -1) AS key")
    lookup_df = (
        df.where("key != 0")
        .groupBy("key")
        .agg(F.expr("count(*) AS n_rows"), F.max("id"))
    )
    expected = to_tuples(df.join(lookup_df.drop("n_rows"), "key", "left"))
    salted = lookup(df, lookup_df, "key", "id", max_broadcast_rows=0)
    assert_rows(salted, expected)
    assert_rows(lookup(df, lookup_df, "key", "id"), expected)
    partition_ids = (
        salted.withColumn("task", F.spark_partition_id())
        .toPandas()
        .query("key == -1")
        .task
    )
    assert partition_ids.value_counts().max() < 0.65 * len(partition_ids)


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr("id", "if(id < 4, 'rare', 'common') AS kind")
    sample = to_tuples(bounded_sample(df, 50))
    assert len(sample) == 50
    assert_rows(bounded_sample(df.repartition(5), 50), sample)
    stratified_sample = bounded_sample_per_group(df.union(df.limit(4)), "kind", 50)
    assert_rows(
        stratified_sample.groupBy("kind").count(), [("rare", 4), ("common", 50)]
    )
