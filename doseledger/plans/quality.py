"""Data quality checks shared by all fact tables: validity, duplicate keys and completeness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseledger import schemas
from doseledger.functions.numbers import nan_to_null
from doseledger.operators.reshape import union_all
from doseledger.schemas import FactSchema
from doseledger.scratch import materialize
from doseledger.sources.tables import Tables
from doseledger.vocabulary import LANDED_YEARS

QUARANTINED_OUTCOMES = ("missing_key", "bad_year", "negative")
KEYED_TABLES = (
    *schemas.LANDING_SCHEMAS.values(),
    schemas.GNI_CURRENT,
    schemas.GNI_CONSTANT,
)
CODED_TABLES = (
    schemas.SPENDING,
    schemas.POPULATIONS,
    schemas.FINANCE,
    schemas.COVERAGE,
)


def classify_row(schema: FactSchema, years: Sequence[int] = LANDED_YEARS) -> Column:
    """Return the first validation failure for a row as stored, or 'ok'."""
    keys = [
        key
        for key in (schema.entity, *schema.details)
        if schema.columns[key] == "string"
    ]
    has_blank_key = F.expr(
        " OR ".join(f"coalesce(trim({key}), '') = ''" for key in keys)
    )
    measure = nan_to_null(F.col(schema.measure).cast("double"))
    return (
        F.when(has_blank_key, "missing_key")
        .when(F.isnull("year") | ~F.col("year").isin(*years), "bad_year")
        .when(measure < 0, "negative")
        .when(measure.isNull(), "missing_value")
        .otherwise("ok")
    )


def _union_fact_tables(tables: Tables, fact_schemas: Sequence[FactSchema]) -> DataFrame:
    """Union fact tables into rows of `source_table`, `entity`, `year`, `detail` and `measure`."""

    def to_common_schema(schema: FactSchema) -> DataFrame:
        details = (
            f"coalesce(string({schema.renamed(name)}), '')" for name in schema.details
        )
        return tables.conformed(schema).select(
            F.lit(schema.name).alias("source_table"),
            F.col(schema.renamed(schema.entity)).alias("entity"),
            "year",
            F.concat_ws("|", *map(F.expr, details)).alias("detail"),
            F.col(schema.renamed(schema.measure)).alias("measure"),
        )

    return union_all(map(to_common_schema, fact_schemas)).filter("entity IS NOT NULL")


def find_duplicate_keys(
    tables: Tables, fact_schemas: Sequence[FactSchema] = KEYED_TABLES
) -> DataFrame:
    """Return duplicate keys with their row count, distinct value count and value range."""
    key = ["source_table", "entity", "year", "detail"]
    facts = _union_fact_tables(tables, fact_schemas).filter("year IS NOT NULL")
    duplicates = materialize(
        facts.groupBy(*key)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("measure").alias("min_value"),
            F.max("measure").alias("max_value"),
        )
        .filter("n_rows > 1")
    )
    # A distinct count would shuffle every row a second time. The min and max determine the count
    # for nearly all keys, so only look up values strictly between them.
    unresolved_keys = materialize(
        duplicates.filter("n_rows > 2 AND min_value < max_value")
    )
    interior_counts = (
        facts.join(unresolved_keys, key)
        .filter("min_value < measure AND measure < max_value")
        .groupBy(*key)
        .agg(F.count_distinct("measure").alias("n_between"))
    )
    n_extremes = "size(array_distinct(array_compact(array(min_value, max_value))))"
    n_values = f"{n_extremes} + zeroifnull(n_between) AS n_values"
    joined = duplicates.join(interior_counts, key, "left")
    return joined.selectExpr(*key, "n_rows", n_values, "min_value", "max_value")


def compute_reporting_completeness(
    tables: Tables,
    fact_schemas: Sequence[FactSchema] = CODED_TABLES,
    years: range = LANDED_YEARS,
) -> DataFrame:
    """Summarize each table's completeness over `years` for every country code found in any table."""
    if len(years) > 62:
        raise ValueError("completeness is tracked for at most 62 years at a time")
    # Encode reported years as a bitmask, with the first year in the least significant bit.
    year_bit = F.when(
        F.isnotnull("measure") & F.col("year").between(years[0], years[-1]),
        F.expr(f"shiftleft(1L, year - {years[0]})"),
    )
    summaries = []
    for schema in fact_schemas:
        in_table = F.col("source_table") == schema.name
        summaries.append(
            F.struct(
                F.lit(schema.name).alias("source_table"),
                F.count_if(in_table).alias("n_rows"),
                F.zeroifnull(F.bit_or(F.when(in_table, year_bit))).alias("reported"),
            )
        )
    by_country = (
        _union_fact_tables(tables, fact_schemas)
        .groupBy("entity")
        .agg(F.array(*summaries).alias("summaries"))
    )
    bits = F.bin("reported")
    gaps = F.split(F.lpad(bits, len(years), "0"), "1")
    return by_country.select("entity", F.inline("summaries")).select(
        F.col("entity").alias("country_code"),
        "source_table",
        "n_rows",
        F.bit_count("reported").alias("n_years"),
        F.when(F.col("reported") > 0, years[0] - 1 + F.length(bits)).alias("last_year"),
        F.length(F.array_max(gaps)).alias("longest_gap"),
    )
