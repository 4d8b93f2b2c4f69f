"""Exact string similarity join with a maximum edit distance of two.

Each target string is split into three segments. Two edits leave at least one intact, and it appears
in the probe as a prefix, as a suffix, or in the middle shifted by at most one position (Li et al.,
"Pass-Join", 2011). Joining on the segments therefore finds every match.

A segment shared by many strings on both sides, such as "Republic of", is a hot key and is not
joined directly. Instead, the segment is removed, along with any common prefix and suffix. The
remainders of a matching pair are still within two edits, so the same step is repeated on them until
no hot keys are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseledger.operators.reshape import union_all
from doseledger.scratch import materialize

MAX_EDITS = 2
# A key is hot if it would produce more than this many candidate pairs per string that shares it.
_PAIRS_PER_TEXT = 16


def _add_segment_keys(texts: DataFrame) -> DataFrame:
    """Emit one row per segment of `rest`, hashing it into `key` and removing it from `rest`.

    Probes use the segment boundaries of a target that is `growth` characters shorter.
    """
    segments = "struct(0, 0), struct(1, -1), struct(1, 0), struct(1, 1), struct(2, growth AS col2)"
    return (
        texts.selectExpr("*", "length(rest) - growth AS size")
        .selectExpr("*", f"inline(array({segments})) AS (no, shift)")
        .filter(
            "size >= 0 AND (no != 1 OR if(is_probe, abs(growth - shift) <= 1, shift = 0))"
        )
        .selectExpr(
            "*",
            "no * size div 3 + shift AS start",
            "(no + 1) * size div 3 + shift AS finish",
        )
        .filter("start >= 0 AND finish <= length(rest)")
        .selectExpr(
            "id",
            "is_probe",
            "growth",
            "size",
            "xxhash64(key, size, no, substring(rest, start + 1, finish - start)) AS key",
            "concat(left(rest, start), substring(rest, finish + 1)) AS rest",
        )
    )


def _common_prefix_length(text: Column) -> Column:
    """Return an aggregate expression for the length of a group's longest common prefix."""
    first, last = F.min(text), F.max(text)
    char_matches = F.zip_with(F.split(first, ""), F.split(last, ""), F.equal_null)
    return F.least(
        F.array_position(F.array_append(char_matches, False), False) - 1,
        F.length(first),
    )


def _strip_common_affixes(texts: DataFrame) -> DataFrame:
    """Strip each key's common prefix and suffix from `rest`, which preserves edit distances."""
    remainder = F.col("rest")
    prefix_len = _common_prefix_length(remainder)
    suffix_len = F.least(
        _common_prefix_length(F.reverse(remainder)),
        F.min(F.length(remainder)) - prefix_len,
    )
    affixes = texts.groupBy("key").agg(
        prefix_len.alias("head"), suffix_len.alias("tail")
    )
    stripped = F.expr("substring(rest, head + 1, length(rest) - head - tail)")
    return (
        texts.join(materialize(affixes), "key")
        .withColumn("rest", stripped)
        .drop("head", "tail")
    )


def generate_candidate_pairs(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return candidate pairs of string hashes (`probe_id`, `target_id`) covering every match."""
    base_exprs = ["xxhash64(text) AS id", "0L AS key", "text AS rest"]
    length_diffs = f"explode(sequence(-{MAX_EDITS}, {MAX_EDITS})) AS growth"
    texts = probes.selectExpr(*base_exprs, "true AS is_probe", length_diffs)
    texts = texts.union(targets.selectExpr(*base_exprs, "false", "0"))
    joinable_parts = []
    while True:
        keyed = materialize(_add_segment_keys(texts))
        n_pairs = F.count_if("is_probe") * F.count_if(~F.col("is_probe"))
        # Shorter remainders have an empty segment and cannot be split, but few strings share one.
        is_hot = (n_pairs > _PAIRS_PER_TEXT * F.count("*")) & (
            F.max("size") > MAX_EDITS
        )
        hot_keys = keyed.groupBy("key").agg(is_hot.alias("crowded")).filter("crowded")
        hot_keys = materialize(hot_keys.select("key"))
        joinable_parts.append(keyed.join(hot_keys, "key", "anti"))
        if hot_keys.isEmpty():
            break
        texts = _strip_common_affixes(
            keyed.join(hot_keys, "key", "semi").drop("size").distinct()
        )

    keys = union_all(joinable_parts)
    probe_keys = keys.filter("is_probe").selectExpr("key", "id AS probe_id")
    target_keys = keys.filter("NOT is_probe").selectExpr("key", "id AS target_id")
    return probe_keys.join(target_keys, "key").drop("key").distinct()


def match_within_two_edits(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return all (`probe`, `target`) pairs with a Levenshtein `distance` of at most 2.

    Both inputs must have a single, deduplicated `text` column. Hash collisions only add false
    candidates, which the final string comparison removes.
    """
    candidates = generate_candidate_pairs(probes, targets)
    for side, texts in (("probe", probes), ("target", targets)):
        text_lookup = texts.selectExpr(
            f"xxhash64(text) AS {side}_id", f"text AS {side}"
        )
        candidates = candidates.join(text_lookup, f"{side}_id")
    distance = F.levenshtein("probe", "target", MAX_EDITS).alias("distance")
    return candidates.select("probe", "target", distance).filter("distance >= 0")
