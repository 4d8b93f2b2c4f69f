"""Breadth of protection, keyed by country name and weighted by spending row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseledger.functions.numbers import round_scaled
from doseledger.functions.tally import SumCount
from doseledger.operators.joins import COPIES, collapse_duplicates, join_counted, recode
from doseledger.vocabulary import ANCHOR_YEAR, COUNTRY_LABELS, COUNTRY_YEAR

NAME_YEAR = ["country", "year"]


def _filter_multi_row_groups(
    spending: DataFrame, bop: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return collapsed spending rows for `NAME_YEAR` keys with multiple rows when joined to `bop`.

    These are exactly the keys duplicated in either table, so finding them does not need that join.
    """
    duplicates = [
        collapse_duplicates(df, *NAME_YEAR).filter(F.col(COPIES) > 1)
        for df in (spending, bop)
    ]
    collapsed = collapse_duplicates(spending, *columns, "year")
    return collapsed.join(duplicates[0].union(duplicates[1]), NAME_YEAR, "semi")


def tally_protection(
    spending: DataFrame, bop: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute `figures`, the `SumCount` of `bop` over all joined rows, per label set and year."""
    label_cols = ["country", "region", "gavi"]
    bop_agg = bop.groupBy(*NAME_YEAR).agg(
        SumCount.of("bop", 3).merged().to_column("bop")
    )
    joined = _filter_multi_row_groups(spending, bop, label_cols).join(
        bop_agg, NAME_YEAR, "left"
    )
    sum_count = SumCount.from_column("bop").repeated(COPIES).to_column("figures")
    return recode(joined.select(*label_cols, "year", sum_count), labels, label_cols)


def join_protection_with_index(
    spending: DataFrame,
    bop: DataFrame,
    fiscal: DataFrame,
    labels: DataFrame,
    index_year: int = ANCHOR_YEAR,
) -> DataFrame:
    """Return distinct `bop` rows weighted by `n_rows`, with the `lcu` index for `index_year` only."""
    index = fiscal.filter(F.col("year") == index_year).select(*COUNTRY_YEAR, "lcu")
    rows = _filter_multi_row_groups(spending, bop, COUNTRY_LABELS)
    joined = join_counted(rows, collapse_duplicates(bop), NAME_YEAR, "left").join(
        index, COUNTRY_YEAR, "left"
    )
    rounded_cols = (round_scaled(name, 3).alias(name) for name in ("bop", "lcu"))
    return (
        recode(joined, labels, COUNTRY_LABELS)
        .groupBy(*COUNTRY_LABELS, "year", *rounded_cols)
        .agg(F.sum(COPIES).cast("bigint").alias("n_rows"))
    )
