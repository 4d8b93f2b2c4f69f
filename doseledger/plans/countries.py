"""Country attributes derived from the spending facts, since there is no country master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doseledger.functions.text import normalise_name
from doseledger.operators.components import find_component_roots
from doseledger.operators.edit_distance import match_within_two_edits
from doseledger.operators.groups import get_max_row_per_key
from doseledger.operators.joins import recode
from doseledger.scratch import materialize
from doseledger.vocabulary import COUNTRY_YEAR, UNKNOWN_LABEL

_ATTRIBUTE_COLUMNS = ["country", "region", "gavi"]


def build_country_dimension(spending: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per country code, with its latest non-null name, region and income group."""
    label_sets = (
        recode(spending.filter("country_code IS NOT NULL"), labels, _ATTRIBUTE_COLUMNS)
        .groupBy("country_code", *_ATTRIBUTE_COLUMNS)
        .agg(
            F.min("year").alias("first_year"),
            F.max(F.struct("year", "updated_at")).alias("seen"),
        )
    )
    latest_attributes = (
        F.max(F.when(F.isnotnull(name), F.struct("seen", name)))[name].alias(name)
        for name in _ATTRIBUTE_COLUMNS
    )
    return label_sets.groupBy("country_code").agg(
        *latest_attributes,
        F.min("first_year").alias("first_year"),
        F.max("seen.year").alias("last_year"),
        F.count("*").alias("n_label_sets"),
    )


def with_country_groups(df: DataFrame, country_dim: DataFrame) -> DataFrame:
    """Add `region` and `gavi` from the country dimension, defaulting to 'Unknown'."""
    groups = country_dim.select("country_code", "region", "gavi")
    return df.join(groups, "country_code", "left").fillna(
        UNKNOWN_LABEL, ["region", "gavi"]
    )


def build_income_group_periods(spending: DataFrame, labels: DataFrame) -> DataFrame:
    """Collapse each country's successive reported years in the same income group into periods."""
    reported_df = spending.select(*COUNTRY_YEAR, "updated_at", "gavi")
    reported_df = recode(
        reported_df.dropna(subset=["country_code", "gavi"]), labels, ["gavi"]
    )
    window = Window.partitionBy("country_code").orderBy("year")
    group_changed = ~F.col("gavi").eqNullSafe(F.col("previous"))
    return (
        get_max_row_per_key(reported_df, COUNTRY_YEAR, ["updated_at", "gavi"])
        .withColumn("previous", F.lag("gavi").over(window))
        .withColumn("spell_no", F.count_if(group_changed).over(window).cast("int"))
        .groupBy("country_code", "spell_no", "gavi")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").cast("int").alias("n_years"),
            F.min_by("previous", "year").alias("previous_gavi"),
        )
    )


def cluster_country_codes(spending: DataFrame) -> DataFrame:
    """Cluster country codes into connected components, linking codes that share a name."""
    names = spending.filter("country_code IS NOT NULL").selectExpr(
        "country_code", "nullif(country, '') AS name"
    )
    names = materialize(names.distinct())
    # Link each code to the smallest code with the same name to avoid generating all pairs.
    min_codes = names.dropna().groupBy("name").agg(F.min("country_code").alias("hub"))
    roots = find_component_roots(names.join(min_codes, "name"), "country_code", "hub")
    name_counts = min_codes.groupBy(F.col("hub").alias("country_code")).agg(
        F.count("*").alias("n_names")
    )
    members = (
        names.select("country_code")
        .distinct()
        .join(roots.withColumnRenamed("node", "country_code"), "country_code", "left")
        .selectExpr("country_code", "coalesce(root, country_code) AS cluster_code")
    )
    cluster_sizes = (
        members.join(name_counts, "country_code", "left")
        .groupBy("cluster_code")
        .agg(
            F.count("*").alias("n_codes"),
            F.zeroifnull(F.sum("n_names")).alias("n_names"),
        )
    )
    return members.join(cluster_sizes, "cluster_code").select(
        *members.columns, "n_codes", "n_names"
    )


def suggest_name_matches(bop: DataFrame, spending: DataFrame) -> DataFrame:
    """Suggest the closest `spending` name within edit distance 2 for each unmatched `bop` name.

    Names are normalised before comparison to ignore case, accents, spaces and punctuation.
    """
    reference_names = (
        spending.select(F.col("country").alias("name")).dropna().distinct()
    )
    unmatched_df = (
        bop.groupBy(F.col("country").alias("name"))
        .agg(F.count("*").alias("n_rows"))
        .dropna()
        .join(reference_names, "name", "anti")
    )
    unmatched_df = materialize(unmatched_df.withColumn("text", normalise_name("name")))
    normalised_names = materialize(
        reference_names.groupBy(normalise_name("name").alias("text")).agg(
            F.min("name").alias("suggestion"), F.count("*").alias("n_best")
        )
    ).filter("text != ''")

    # Most unmatched names differ only in case or accents and can skip fuzzy matching.
    unresolved_df = (
        unmatched_df.filter("text != ''")
        .select("text")
        .distinct()
        .join(normalised_names, "text", "anti")
    )
    matches_by_distance = (
        match_within_two_edits(unresolved_df, normalised_names.select("text"))
        .join(normalised_names.withColumnRenamed("text", "target"), "target")
        .groupBy(F.col("probe").alias("text"), "distance")
        .agg(F.min("suggestion").alias("suggestion"), F.sum("n_best").alias("n_best"))
    )
    closest_matches = matches_by_distance.groupBy("text").agg(
        F.min(F.struct("distance", "suggestion", "n_best")).alias("best")
    )
    matches = closest_matches.select("text", "best.*").unionByName(
        normalised_names.withColumn("distance", F.lit(0))
    )
    return unmatched_df.join(matches, "text", "left").select(
        "name",
        "n_rows",
        "suggestion",
        "distance",
        F.zeroifnull("n_best").alias("n_best"),
    )
