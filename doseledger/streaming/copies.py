"""Map-side deduplication before a shuffle, which Spark does for batch queries but not streams."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _flag_first_occurrences(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Flag keys that have not already appeared in the current or previous Arrow batch."""
    previous: list[pa.Array] = []
    for batch in batches:
        keys = pa.Table.from_struct_array(pa.chunked_array([*previous, batch]))
        indexed_keys = keys.append_column(
            "_place", [np.arange(len(batch) - len(keys), len(batch))]
        )
        by_key = indexed_keys.group_by(keys.schema.names, use_threads=False)
        first_indices = by_key.aggregate([("_place", "min")])["_place_min"].to_numpy()
        yield pa.array(np.isin(np.arange(len(batch)), first_indices))
        previous = [batch]


def drop_local_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose `keys` were recently seen in the same task, keeping at least one per key.

    A hot key is therefore emitted once per task, regardless of its duplicate count. Each task
    buffers two Arrow batches of keys, and only key columns leave the JVM. Null is a regular key.
    """
    return df.filter(
        F.arrow_udf(_flag_first_occurrences, "boolean").asNondeterministic()(
            F.struct(*keys)
        )
    )
