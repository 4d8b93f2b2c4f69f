"""Helpers for running vectorised Python over a text column in slices of a few megabytes."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Iterator, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from doseledger.llm.runs import to_binary_array, flatten_bytes

# Takes an array of non-null texts and returns one sequence of values per result column.
Analysis = Callable[[pa.Array], Sequence[Sequence]]

Model = TypeVar("Model")

_SLICE_BYTES = 2 << 20
_SLICE_ROWS = 2048
_BYTE_NORMALISATION_TABLE = np.frombuffer(
    re.sub(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", bytes(range(256)).lower()), np.uint8
)


def whole_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in UTF-8 bytes."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def iter_text_slices(
    texts: pa.Array, max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of `texts`, bounded by byte size and row count.

    Texts are never split: one larger than `max_bytes` gets its own slice.
    """
    offsets = np.concatenate([[0], np.cumsum(byte_lengths(texts))])
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = max(start + 1, min(max_stop, start + _SLICE_ROWS))
        yield texts[start:stop]
        start = stop


def broadcast(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a bounded-size model, including its code, and return a loader for tasks to call."""
    broadcast_model = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: cloudpickle.loads(broadcast_model.value)


def analyse_text(
    text: str,
    schema: str,
    make_analysis: Callable[[], Analysis],
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Analyse each full text and return a struct column. `make_analysis` runs once per task."""
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def analyse_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        analysis = make_analysis()
        for batch in batches:
            for texts in iter_text_slices(batch, slice_bytes):
                results = zip(analysis(texts), fields, strict=True)
                columns = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    return F.arrow_udf(analyse_texts, result_type)(whole_text(text))


def with_analysis(
    docs: DataFrame,
    text: str,
    schema: str,
    make_analysis: Callable[[], Analysis],
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Add each text's analysis results as columns, replacing existing columns of the same name.

    No shuffle is required, and only the text column is transferred out of the JVM.
    """
    result = analyse_text(text, schema, make_analysis, slice_bytes)
    return docs.withColumns(
        {name: result[name] for name in StructType.fromDDL(schema).names}
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, in order. `owner` is each word's text index."""

    vocabulary: pa.Array
    ids: np.ndarray
    owner: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = byte_lengths(words) > 0
    encoded = words.filter(is_non_empty).dictionary_encode()
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[is_non_empty]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), text_indices)


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z and replace each non-alphanumeric ASCII character with a space."""
    data, offsets = flatten_bytes(texts)
    return to_binary_array(_BYTE_NORMALISATION_TABLE[data], offsets).view(
        pa.large_string()
    )


def alphanumeric_words(texts: pa.Array) -> Words:
    """Split texts into runs of letters, digits and non-ASCII characters, with A-Z lowercased."""
    return split_words(normalise_texts(texts))
