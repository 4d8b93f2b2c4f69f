"""Government-funded share of each country's vaccine spending."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseledger.functions.numbers import assign_band, divide, finite
from doseledger.functions.tally import SumCount
from doseledger.operators.joins import (
    COPIES,
    collapse_duplicates,
    join_counted,
    recode,
    expand_duplicates,
)
from doseledger.vocabulary import COUNTRY_LABELS, COUNTRY_YEAR

SHARE_TYPES = ("TEV", "GEV")
SHARE_BAND_EDGES = (0.2, 0.4, 0.6, 0.8)


def government_fraction() -> Column:
    """Return `gev / tev`. A nonzero amount divided by zero gives 0, and 0 / 0 gives null."""
    return finite(divide("gev", "tev"), otherwise=0.0)


def share_percent() -> Column:
    """Return the government share as a percentage rounded to two decimals. It can exceed 100."""
    return F.rint(government_fraction() * 10_000) / 100


def share_band(
    fraction: Column | str, edges: Sequence[float] = SHARE_BAND_EDGES
) -> Column:
    """Bin the government-funded fraction into bands numbered from 1, or 0 if it is missing."""
    return assign_band(fraction, edges, range(1, len(edges) + 2))


def build_spending_pairs(
    spending: DataFrame, null_safe: Collection[str] = ()
) -> DataFrame:
    """Join TEV and GEV rows on country and year, collapsing duplicates into a `COPIES` count."""
    amount = F.col("amount")
    total_spending = collapse_duplicates(
        spending.filter("type = 'TEV'"), *COUNTRY_LABELS, "year", amount.alias("tev")
    )
    government_spending = collapse_duplicates(
        spending.filter("type = 'GEV'"), *COUNTRY_YEAR, amount.alias("gev")
    )
    return join_counted(
        total_spending, government_spending, COUNTRY_YEAR, null_safe=null_safe
    )


def tally_shares(
    spending: DataFrame, labels: DataFrame, null_safe: Collection[str] = ()
) -> DataFrame:
    """Return a partial sum and count of the share (`figures`) for each distinct TEV/GEV pair.

    Labels come from the TEV row.
    """
    pairs = recode(
        build_spending_pairs(spending, null_safe), labels, ["country", "region", "gavi"]
    )
    # Four decimal places in the fraction correspond to two in the percentage.
    sum_count = SumCount.of("fraction", 4).repeated(COPIES).to_column("figures")
    shares = pairs.withColumn("fraction", government_fraction())
    return shares.select(*COUNTRY_LABELS, "year", sum_count)


def compute_government_shares(
    spending: DataFrame,
    labels: DataFrame,
    edges: Sequence[float] = SHARE_BAND_EDGES,
    null_safe: Collection[str] = (),
) -> DataFrame:
    """Compute each TEV/GEV pair's percentage share and band. Bands use the unrounded fraction."""
    return expand_duplicates(
        recode(build_spending_pairs(spending, null_safe), labels, COUNTRY_LABELS)
    ).select(
        *COUNTRY_LABELS,
        "year",
        "tev",
        "gev",
        share_percent().alias("share_pct"),
        share_band(government_fraction(), edges).alias("band"),
    )
