"""Removal of repeated sales, keeping the first row in file order.

A window ``row_number() over (partition by key order by pos)`` would put every
copy of a hot key into one task. Instead groups are found with aggregations,
which combine map-side: a key holding a third of the rows still leaves each
map task as one partial row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.schemas import DEDUPE_KEY


def duplicate_groups(df: DataFrame, key=DEDUPE_KEY, pos: str = "row_pos") -> DataFrame:
    """One row per group of equal keys: the first position and the group size.

    Nulls in key columns compare equal, as in a ``GROUP BY``.
    """
    return df.groupBy(*key).agg(F.min(pos).alias("_first_pos"), F.count(F.lit(1)).alias("_group_rows"))


def keep_first(df: DataFrame, key=DEDUPE_KEY, pos: str = "row_pos") -> DataFrame:
    """The first row (smallest ``pos``) of each group of equal keys, all columns kept.

    One aggregation carries each group's first row as a struct; it combines
    map-side, so a hot key never concentrates rows in one task.
    """
    cols = df.columns
    return df.groupBy(*key).agg(F.min_by(F.struct(*cols), pos).alias("_first")).select("_first.*")


def dedupe_summary(df: DataFrame, key=DEDUPE_KEY, pos: str = "row_pos") -> DataFrame:
    """One row per group: the kept row's position and how many copies went."""
    return duplicate_groups(df, key, pos).select(
        F.col("_first_pos").alias(pos), (F.col("_group_rows") - 1).alias("removed")
    )


def repeated_groups(df: DataFrame, key=DEDUPE_KEY, pos: str = "row_pos", file_col: str = "source_file") -> DataFrame:
    """Groups of at least two equal keys, with their size and distinct files.

    The distinct-file count is pre-aggregated per (key, file), so a hot key
    costs one partial row per file and map task.
    """
    per_file = df.groupBy(*key, file_col).agg(F.min(pos).alias("_p"), F.count(F.lit(1)).alias("_n"))
    return (
        per_file.groupBy(*key)
        .agg(
            F.min("_p").alias("primera_pos"),
            F.sum("_n").alias("filas"),
            F.count(file_col).alias("archivos"),
        )
        .where(F.col("filas") >= 2)
        .select("primera_pos", "filas", "archivos", *key)
    )
