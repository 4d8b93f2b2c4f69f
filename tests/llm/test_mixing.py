"""Test Poisson resampling against the distribution's definition and the target weights."""

import math
from collections import Counter
from functools import reduce
from itertools import count
from struct import pack

import pytest
import xxhash
from pyspark.sql import functions as F

from doseledger.llm.mixing import RESULT_COLUMNS, mix_sources, poisson_quantile
from tests.comparison import assert_rows, to_tuples
from tests.llm.corpus import DOCUMENT_SCHEMA


def quantile(rate, probability):
    cdf = 0.0
    for k in count():
        cdf += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate else 1.0
        if cdf > probability:
            return k


@pytest.fixture
def skewed(spark):
    source_expr = (
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source"
    )
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "'text' AS text", source_expr, "id % 10 AS n"
    )


def test_poisson_quantile_matches_reference_across_rates(table):
    rates = (0.0, 1e-6, 0.3, 1.0, 7.5, 99.0, 800.0, 25_000.0)
    probabilities = (1e-9, 0.2, 0.5, 0.9, 0.999999)
    cases = [(rate, probability) for rate in rates for probability in probabilities]
    counts_df = table("rate double, draw double", cases).select(
        "*", poisson_quantile(F.col("rate"), F.col("draw"))
    )
    assert_rows(counts_df, [(*case, quantile(*case)) for case in cases])


def reference_xxhash64(*values):
    """Compute Spark's xxhash64 over byte strings, using each hash as the next seed."""
    return reduce(lambda seed, value: xxhash.xxh64_intdigest(value, seed), values, 42)


def test_copy_counts_and_order_match_hash_based_reference(table, as_on_a_cluster):
    rows = [
        (n, f"text {n}", "en", ["web", "web", "books", None][n % 4], n)
        for n in range(1, 200)
    ]
    sizes = Counter()
    for *_, source, size in rows:
        sizes[source] += size
    expected = []
    for doc_id, text, _, source, _ in rows:
        weight = math.sqrt(sizes[source]) / sum(map(math.sqrt, sizes.values()))
        doc_hash = pack(
            "<Q", reference_xxhash64(pack("<i", 7), pack("<q", doc_id), text.encode())
        )
        rate = 2 * weight * sizes.total() / sizes[source]
        copy_numbers = range(
            1, quantile(rate, reference_xxhash64(doc_hash) / 2**64) + 1
        )
        expected += [
            (reference_xxhash64(doc_hash, pack("<q", copy_no)), doc_id, copy_no)
            for copy_no in copy_numbers
        ]
    mixed_df = mix_sources(
        table(DOCUMENT_SCHEMA, rows), size="n_chars", budget=2, seed=7
    )
    assert to_tuples(mixed_df.select("doc_id", "copy_no")) == [
        row[1:] for row in sorted(expected)
    ]


def test_source_shares_match_weights_and_copy_counts_are_poisson(skewed):
    mixed_pdf = mix_sources(
        skewed, {"web": 1, "books": 1, None: 2, "absent": 9}, budget=2
    ).toPandas()
    shares = mixed_pdf.source.fillna("none").value_counts() / 40_000
    assert shares.to_dict() == pytest.approx(
        {"web": 0.25, "books": 0.25, "none": 0.5}, abs=0.01
    )
    book_stats = (
        mixed_pdf[mixed_pdf.source == "books"]
        .groupby("doc_id")
        .copy_no.agg(["size", "max", "nunique"])
    )
    assert (book_stats["size"] == book_stats["max"]).all() and (
        book_stats["size"] == book_stats["nunique"]
    ).all()
    for n_copies in (1, 2, 3, 4):
        expected = math.exp(-2.5) * 2.5**n_copies / math.factorial(n_copies)
        assert (book_stats["size"] == n_copies).sum() / 4000 == pytest.approx(
            expected, abs=0.025
        )


def test_temperature_sampling_weights_sources_by_size(skewed):
    sizes = {"web": 22 * 2000, "books": 15 * 2000, None: 9 * 2000}
    weights = {
        source: size**0.5 / sum(map(math.sqrt, sizes.values()))
        for source, size in sizes.items()
    }
    rates_df = (
        mix_sources(skewed, size="n")
        .select("source", "target_weight", "rate")
        .distinct()
    )
    assert_rows(
        rates_df,
        [(source, w, w * 92_000 / sizes[source]) for source, w in weights.items()],
    )


def test_shuffle_order_is_global_deterministic_and_seed_dependent(skewed):
    baseline = to_tuples(mix_sources(skewed).select("shuffle_key", "doc_id"))
    assert baseline == sorted(baseline)
    assert baseline == to_tuples(
        mix_sources(skewed.repartition(3)).select("shuffle_key", "doc_id")
    )
    assert (
        baseline[:9]
        != to_tuples(mix_sources(skewed, seed=1).select("shuffle_key", "doc_id"))[:9]
    )
    assert sum(a[1] == b[1] for a, b in zip(baseline, baseline[1:])) < 10


def test_single_document_can_be_upsampled_to_a_third_of_the_mixture(skewed):
    docs = skewed.withColumn("source", F.expr("if(doc_id = 0, 'tiny', 'rest')"))
    copy_numbers = (
        mix_sources(docs, {"tiny": 1, "rest": 2}).where("doc_id = 0").toPandas().copy_no
    )
    assert len(copy_numbers) == pytest.approx(20_000 / 3, rel=0.05)
    assert sorted(copy_numbers) == list(range(1, len(copy_numbers) + 1))


def test_handles_edge_case_rows_and_column_name_collisions(table):
    rows = [
        (1, "a", None, "s", 0),
        (1, "a", None, "s", 0),
        (None, None, None, None, None),
    ]
    rows += [(2, "", "en", "s", -5), (3, "long " * 40_000, "en", "unnamed", 1)]
    docs = table(
        f"{DOCUMENT_SCHEMA}, RATE string, identity int, document int, `a.b` int", rows
    )
    mixed_df = mix_sources(docs, {"s": 3, None: 1}, budget=40, size="n_chars")
    assert mixed_df.columns == [*docs.drop("rate").columns, *RESULT_COLUMNS]
    copy_counts = Counter(to_tuples(mixed_df.select("doc_id", "copy_no")))
    assert {(doc_id, n) for (doc_id, _), n in copy_counts.items()} == {
        (1, 2),
        (2, 1),
        (None, 1),
    }
    assert_rows(mixed_df.select("rate").distinct(), [(50.0,)])


def test_handles_empty_input_and_unmatched_or_negative_weights(table, skewed):
    assert mix_sources(table(DOCUMENT_SCHEMA, [])).isEmpty()
    assert mix_sources(skewed, {"absent": 1}).isEmpty()
    with pytest.raises(ValueError):
        mix_sources(skewed, {"web": -1})
