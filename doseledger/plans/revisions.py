"""Revisions to spending records, ordered by revision time rather than arrival time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseledger.operators.groups import get_max_row_per_key
from doseledger.operators.joins import join_many_to_many
from doseledger.operators.ordered import (
    agg_following,
    agg_preceding,
    with_running_aggregates,
)

SPENDING_KEY = ["country_code", "year", "type"]
REVISION_ORDER = ["revised_at", "revision_id"]


def has_spending_key() -> Column:
    """Return a predicate that is true when all spending key columns are non-null."""
    return F.expr(" AND ".join(f"{key} IS NOT NULL" for key in SPENDING_KEY))


def effective_amount() -> Column:
    """Return the revised amount, or null if the revision is a withdrawal."""
    return F.when(~F.col("withdrawn"), F.col("amount"))


def get_latest_revisions(revisions: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest revision per key, with any `aggregates` over all of its revisions."""
    valid_revisions = revisions.filter(has_spending_key())
    return get_max_row_per_key(
        valid_revisions, SPENDING_KEY, REVISION_ORDER, *aggregates
    )


def filter_valid_revisions(revisions: DataFrame) -> DataFrame:
    """Keep revisions with a complete spending key and drop their label columns."""
    valid_revisions = revisions.filter(has_spending_key())
    return valid_revisions.select(*SPENDING_KEY, *REVISION_ORDER, "withdrawn", "amount")


def build_version_history(revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of revised values with their validity periods.

    A withdrawal closes the previous version without opening a new one.
    """
    versions = with_running_aggregates(
        filter_valid_revisions(revisions).distinct(),
        SPENDING_KEY,
        REVISION_ORDER,
        n_earlier=agg_preceding("sum", F.lit(1)),
        valid_to=agg_following("min", "revised_at"),
    )
    return versions.filter("NOT withdrawn").selectExpr(
        "revision_id",
        *SPENDING_KEY,
        "int(n_earlier + 1) AS version_no",
        "amount AS value",
        "revised_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def get_filed_amounts(spending: DataFrame) -> DataFrame:
    """Return the maximum originally filed amount per spending key as `filed`."""
    return spending.groupBy(*SPENDING_KEY).agg(F.max("amount").alias("filed"))


def build_revision_changelog(history: DataFrame, filed_amounts: DataFrame) -> DataFrame:
    """Build a changelog with the `old_value` and `new_value` of each revision.

    `history` must already be deduplicated. The first revision of a key uses the `filed` amount
    as its old value.
    """
    revision_struct = F.struct(*REVISION_ORDER, effective_amount().alias("value"))
    changes = with_running_aggregates(
        history,
        SPENDING_KEY,
        REVISION_ORDER,
        previous=agg_preceding("max", revision_struct),
    )
    return changes.join(filed_amounts, SPENDING_KEY, "left").select(
        *REVISION_ORDER,
        *SPENDING_KEY,
        F.expr("if(previous IS NULL, filed, previous.value) AS old_value"),
        effective_amount().alias("new_value"),
    )


def join_filings_with_revisions(spending: DataFrame, revisions: DataFrame) -> DataFrame:
    """Full outer join filings and revisions on country, year and type.

    Duplicate filings are preserved, while revisions, including withdrawals, are deduplicated.
    Unmatched rows, such as those with a null join key, have nulls for the other side. The `side`
    column indicates which inputs a row came from.
    """
    filings = spending.selectExpr(
        *SPENDING_KEY, "amount AS filed_value", "updated_at", "true AS filed"
    )
    revision_columns = [
        "revision_id",
        "amount AS revised_value",
        "withdrawn",
        "revised_at",
    ]
    distinct_revisions = revisions.selectExpr(
        *SPENDING_KEY, *revision_columns, "true AS revised"
    ).distinct()
    return join_many_to_many(
        filings, [distinct_revisions], SPENDING_KEY, "full"
    ).selectExpr(
        *SPENDING_KEY,
        "CASE WHEN filed AND revised THEN 'both' WHEN filed THEN 'filing' ELSE 'revision' END side",
        "filed_value",
        "updated_at",
        "revision_id",
        "revised_value",
        "withdrawn",
        "revised_at",
    )
