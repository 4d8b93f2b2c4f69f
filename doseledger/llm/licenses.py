"""Detect license names and notices by diagonal voting, using only built-in Spark functions.

1. Hash each document's word k-grams and join them to the template k-grams.
2. Each hit votes for its *diagonal*: its position in the document minus its position in the
   template. All hits of a verbatim copy lie on one diagonal.
3. Each inserted or deleted word shifts the diagonal by one, so neighbouring diagonals are merged
   into the one with the most votes. Together they define a candidate span of the document.
4. Verify each span against its template by word-level edit distance.

A copy with e edits retains at least n - k + 1 - k * e of the k-grams of an n-word template
(Ukkonen, "Approximate String-Matching with q-grams and Maximal Matches", 1992). That is the vote
threshold for a span, and each template's k is small enough to keep it positive.

Texts are read once and never shuffled. Only diagonals are shuffled, each with its short passage.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doseledger.llm.license_templates import TEMPLATES, Template
from doseledger.llm.texts import whole_text

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Each length used by a template costs one hash and one join probe per word in the corpus.
_GRAM_LENGTHS = (1, 2, 4)
# Templates are broadcast, at about 100 bytes per word.
_MAX_TEMPLATE_WORDS = 1_000_000
# For word-level edit distance, each word is encoded as one character, starting at this code point.
_FIRST_SYMBOL = 0x10000
_DOCUMENT_COLUMNS = ["id", "digest", "n_words"]
_LIMIT_COLUMNS = ["template", "length", "max_edits", "min_votes"]
_CATALOGUE_TYPE = """array<struct<template: int, label: string, words: array<string>, length: int,
    max_edits: int, k: int, min_votes: int, symbols: map<string, string>, spelling: string>>"""


def _catalogue_entry(index: int, template: Template) -> dict:
    words = re.findall(_WORD_PATTERN, template.text.encode().lower().decode())
    if not words or not 0 < template.min_similarity <= 1:
        raise ValueError(
            f"template {index} needs words, and a similarity above 0 and up to 1"
        )
    max_edits = len(words) - math.ceil(round(len(words) * template.min_similarity, 9))
    k = max(
        length for length in _GRAM_LENGTHS if length * (max_edits + 1) <= len(words)
    )
    symbols = {
        word: chr(_FIRST_SYMBOL + position) for position, word in enumerate(words)
    }
    return {
        "template": index,
        "label": template.label,
        "words": words,
        "length": len(words),
        "max_edits": max_edits,
        "k": k,
        "min_votes": len(words) - k + 1 - k * max_edits,
        "symbols": symbols,
        "spelling": "".join(map(symbols.get, words)),
    }


def _build_catalogue(spark: SparkSession, entries: Sequence[dict]) -> DataFrame:
    if not 0 < sum(entry["length"] for entry in entries) <= _MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates must have 1 to {_MAX_TEMPLATE_WORDS:,} words in all"
        )
    rows = F.inline(F.from_json(F.lit(json.dumps(entries)), _CATALOGUE_TYPE))
    return spark.range(0, 1, 1, 1).select(rows)


def _gram_hash(k: int) -> Column:
    """Hash the k-gram of `words` that starts at index `place`."""
    return F.xxhash64(
        F.lit(k), *(F.get("words", F.col("place") + offset) for offset in range(k))
    )


def _template_grams(catalogue: DataFrame) -> DataFrame:
    positions = catalogue.withColumn(
        "place", F.expr("explode(sequence(0, length - k))")
    )
    return positions.select(
        F.coalesce(
            *(F.when(F.col("k") == k, _gram_hash(k)) for k in _GRAM_LENGTHS)
        ).alias("gram"),
        F.col("place").alias("template_place"),
        F.expr("get(words, place - 1) AS word_before"),
        *_LIMIT_COLUMNS,
    )


def _document_grams(
    docs: DataFrame, gram_lengths: Sequence[int], doc_id: str, text: str
) -> DataFrame:
    lowercased = F.translate(whole_text(text), ascii_uppercase, ascii_lowercase)
    document = F.struct(
        F.col(doc_id).alias("id"),
        F.xxhash64(whole_text(text)).alias("digest"),
        F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words"),
    )
    # Use inline() because codegen defers a plain projection until use, evaluating it once per hit.
    return (
        docs.select(F.inline(F.array(document)))
        .select("*", F.posexplode_outer("words").alias("place", "word"))
        .withColumn("gram", F.explode(F.array(*map(_gram_hash, gram_lengths))))
        .withColumn("n_words", F.size("words").cast("bigint"))
    )


def _count_diagonal_votes(
    document_grams: DataFrame, template_grams: DataFrame
) -> DataFrame:
    """Count the votes per diagonal. Each document's first position is kept even without a hit."""
    hits = document_grams.join(F.broadcast(template_grams), "gram", "left")
    is_run_start = F.expr("coalesce(get(words, place - 1) != word_before, true)")
    passage_words = F.expr(
        "slice(words, greatest(diagonal, 0) + 1, length + 2 * max_edits)"
    )
    return (
        hits.filter("template IS NOT NULL OR coalesce(place, 0) = 0")
        .withColumn("diagonal", F.col("place") - F.col("template_place"))
        .withColumn("passage", F.when(is_run_start, F.array_join(passage_words, " ")))
        .groupBy(*_DOCUMENT_COLUMNS, *_LIMIT_COLUMNS, "diagonal")
        .agg(
            F.count("*").alias("votes"),
            F.min("place").alias("first_hit"),
            F.max("place").alias("last_hit"),
            F.max("passage").alias("passage"),
        )
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge neighbouring diagonals into candidate spans.

    `span` holds the words of a peak diagonal that meets the vote threshold, and is null otherwise.
    """
    neighbour_window = (
        Window.partitionBy(*_DOCUMENT_COLUMNS, "template")
        .orderBy(F.col("diagonal") / (F.col("max_edits") + 0.5))
        .rangeBetween(-1, 1)
    )
    tie_breaker = (-F.col("diagonal")).alias("leftward")
    aggregations = {
        "all_votes": F.sum("votes"),
        "peak": F.max(F.struct("votes", tie_breaker, "diagonal")),
        "head": F.min(F.struct("first_hit", tie_breaker, "diagonal", "passage")),
        "tail": F.max(F.struct("last_hit", tie_breaker, "diagonal")),
    }
    merged = diagonals.repartition(*_DOCUMENT_COLUMNS).withColumns(
        {name: agg.over(neighbour_window) for name, agg in aggregations.items()}
    )
    bounds = {
        "first_word": F.expr("bigint(greatest(head.diagonal, 0))"),
        "end_word": F.expr("least(tail.diagonal + length, n_words)"),
    }
    is_candidate = F.expr("diagonal = peak.diagonal AND all_votes >= min_votes")
    words = F.expr("slice(split(head.passage, ' '), 1, int(end_word - first_word))")
    span = F.when(is_candidate, words).alias("span")
    return merged.withColumns(bounds).select(
        *_DOCUMENT_COLUMNS, "template", *bounds, span
    )


def _verify_spans(spans: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Populate `match` for spans within their template's maximum edit distance."""
    symbols = F.transform("span", lambda word: F.try_element_at("symbols", word))
    edit_distance = F.levenshtein(
        F.array_join(symbols, "", null_replacement="?"), "spelling"
    )
    score = (1 - F.col("edits") / F.col("length")).alias("score")
    match = F.struct("first_word", "end_word", "label", "template", score)
    return (
        spans.join(F.broadcast(catalogue), "template", "left")
        .withColumn("edits", edit_distance)
        .withColumn("match", F.when(F.col("edits") <= F.col("max_edits"), match))
    )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its id, `n_words` and `licenses`, sorted by position.

    Words are sequences of letters, digits and non-ASCII characters, with A-Z lowercased. Each match
    has zero-based `first_word` and exclusive `end_word` offsets, a `label`, its `template` index in
    `templates`, and a `score` of 1 - edit distance / template word count. Every occurrence of an
    exact-match template is listed, including overlapping ones. Ties between neighbouring diagonals
    are broken in favour of the earliest.

    Null and empty texts have no words or matches, and long texts are not truncated. Rows are
    deduplicated by id and text; a null id is treated like any other. No other column is read or
    returned, and empty input returns no rows.
    """
    entries = [
        _catalogue_entry(*indexed_template) for indexed_template in enumerate(templates)
    ]
    catalogue = _build_catalogue(docs.sparkSession, entries)
    grams = _document_grams(
        docs, sorted({entry["k"] for entry in entries}), doc_id, text
    )
    spans = _merge_diagonals(_count_diagonal_votes(grams, _template_grams(catalogue)))
    return (
        _verify_spans(spans, catalogue)
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(F.sort_array(F.collect_list("match")).alias("licenses"))
        .select(F.col("id").alias(doc_id), "n_words", "licenses")
    )
