"""Words, lines and small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.sources.tables import read_table

# A word is a longest run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def count_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    A column named inside a lambda of a higher-order function may be inlined
    and computed again for every element; bound as a lambda variable it is not.
    """
    return F.transform(F.array(value), body)[0]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def lengths(values: pa.Array) -> np.ndarray:
    """The bytes of each text, or the items of each list; 0 for null."""
    of = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    return pc.fill_null(of(values), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def small_batches(batches: Iterator[pa.RecordBatch], column: int, most: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``most`` bytes of text, or items of lists, so that long ones take no more memory than short ones."""
    for batch in batches:
        ends = np.cumsum(lengths(batch.column(column)))
        cuts = np.flatnonzero(np.diff(ends // most, prepend=0, append=-1))
        for first, last in zip([0, *cuts], cuts):
            if last > first:
                yield batch.slice(first, last - first)
