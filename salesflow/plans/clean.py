"""The cleaning job: prepare, de-duplicate, validate, and split the feed.

Everything comes from one aggregation over the prepared rows, grouped by the
duplicate key. Each group carries its first row in file order
(``min_by(struct(...), row_pos)``), its size, and the sums of the per-row
counter flags. The aggregation combines map-side, so a key holding a third of
all rows leaves each map task as one partial row, and it is the only shuffle:
clean rows and rejects are filters on the groups' first rows, and the
counters are one more aggregation of the groups. Filtering after the
aggregation also keeps Catalyst from pushing the validity test below the
parsing steps, which would evaluate every parse twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.operators.cleaning import INTENDED, CleaningOptions, prepare_feed
from salesflow.operators.validation import is_valid, payload, reason_text
from salesflow.schemas import DEDUPE_KEY

CLEAN_COLUMNS = [
    "row_pos",
    "fecha",
    "producto",
    "categoria",
    "cantidad",
    "precio_unitario",
    "total",
    "cliente_id",
    "region",
    "vendedor",
    "notas",
]

_FLAG_SUMS = {
    "_strings_changed": "_strings_changed",
    "_dates_fixed": "_date_unreadable",
    "_negatives_fixed": "_was_negative",
    "_nulls_fixed": "_nulls",
}


def sale_groups(raw: DataFrame, options: CleaningOptions = INTENDED, with_flags: bool = True,
                key=DEDUPE_KEY) -> DataFrame:
    """One row per duplicate group: its first row's prepared columns and the group facts.

    Columns: the prepared columns of the first row, ``_rows`` (group size),
    ``_removed`` (size minus one), ``_valid`` (the first row passes the four
    rules) and, with ``with_flags``, the group's sums of the counter flags.
    """
    prepared = prepare_feed(raw, options, with_flags=with_flags)
    cols = [c for c in prepared.columns if not c.startswith("_")]
    aggs = [F.min_by(F.struct(*cols), "row_pos").alias("_first"), F.count(F.lit(1)).alias("_rows")]
    if with_flags:
        aggs += [F.sum(F.col(src).cast("long")).alias(dst) for dst, src in _FLAG_SUMS.items()]
    # Groups are found by sorting, which is fastest when its first column has many values.
    groups = prepared.groupBy(*sorted(key, key=lambda c: c != "precio_unitario")).agg(*aggs)
    extra = [F.col(c) for c in _FLAG_SUMS] if with_flags else []
    return groups.select("_first.*", "_rows", (F.col("_rows") - 1).alias("_removed"), *extra).withColumn(
        "_valid", is_valid()
    )


def clean_rows(groups: DataFrame) -> DataFrame:
    """Kept, valid rows with the sale date truncated to a date (a feed without
    ``notas`` gets it as null)."""
    cols = [F.col(c) if c in groups.columns else F.lit(None).cast("string").alias(c) for c in CLEAN_COLUMNS]
    return groups.where("_valid").withColumn("fecha", F.col("fecha").cast("date")).select(*cols)


def reject_rows(groups: DataFrame) -> DataFrame:
    """Kept, invalid rows: position, JSON copy of the prepared row and reasons."""
    return groups.where(~F.col("_valid")).select(
        "row_pos", payload(groups.columns).alias("raw_data"), reason_text().alias("rejection_reason")
    )


def cleaning_stats(groups: DataFrame) -> DataFrame:
    """The job's counters from the groups (built ``with_flags``); empty input raises."""
    stats = groups.agg(
        F.sum("_rows").cast("bigint").alias("original_count"),
        F.sum("_strings_changed").cast("bigint").alias("strings_cleaned"),
        F.sum("_dates_fixed").cast("bigint").alias("dates_fixed"),
        F.sum("_negatives_fixed").cast("bigint").alias("negatives_fixed"),
        F.sum("_nulls_fixed").cast("bigint").alias("nulls_fixed"),
        F.sum("_removed").cast("bigint").alias("duplicates_removed"),
        F.count_if(~F.col("_valid")).alias("rejected"),
        F.count_if("_valid").alias("final_count"),
    )
    n = F.coalesce(F.col("original_count"), F.lit(0))
    return stats.withColumns(
        {
            c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
            for c in ["original_count", "strings_cleaned", "dates_fixed", "negatives_fixed", "nulls_fixed",
                      "duplicates_removed"]
        }
    ).withColumn(
        "rejection_rate",
        F.when(n == 0, F.raise_error(F.lit("the sales feed has no rows")))
        .otherwise(F.col("rejected") / n * F.lit(100.0))
        .cast("double"),
    )


def file_quality(raw: DataFrame, options: CleaningOptions = INTENDED, file_col: str = "source_file",
                 key=DEDUPE_KEY) -> DataFrame:
    """Per delivered file: duplicates removed from it, rejects and clean rows.

    Rows are first counted per (key, file), keeping each pair's first position
    and that row's validity; a window over each key's pairs (at most one row
    per file) finds the key's first position. A removed duplicate counts in
    its own file, the kept row in the first row's file.
    """
    prepared = prepare_feed(raw, options).withColumn("_v", is_valid())
    pairs = prepared.groupBy(*key, file_col).agg(
        F.count(F.lit(1)).alias("_n"), F.min("row_pos").alias("_p"), F.min_by("_v", "row_pos").alias("_v")
    )
    first = F.min("_p").over(Window.partitionBy(*key))
    pairs = pairs.withColumn("_is_first", (F.col("_p") == first).cast("int"))
    out = pairs.groupBy(file_col).agg(
        F.sum("_n").alias("filas"),
        F.sum(F.col("_n") - F.col("_is_first")).alias("duplicadas"),
        F.sum(F.when(~F.col("_v"), F.col("_is_first")).otherwise(0)).alias("rechazadas"),
        F.sum(F.when(F.col("_v"), F.col("_is_first")).otherwise(0)).alias("limpias"),
    )
    out = out.select(file_col, *[F.col(c).cast("bigint") for c in ["filas", "duplicadas", "rechazadas", "limpias"]])
    return out.withColumn("tasa_rechazo", (F.lit(100.0) * F.col("rechazadas") / F.col("filas")).cast("double"))


@dataclass
class CleanResult:
    clean: DataFrame
    rejected: DataFrame
    stats: DataFrame
    groups: DataFrame


def clean_sales(raw: DataFrame, options: CleaningOptions = INTENDED) -> CleanResult:
    """Run the cleaning job; the three outputs share one grouped frame.

    Callers that need more than one output should persist or checkpoint
    ``groups`` first.
    """
    groups = sale_groups(raw, options, with_flags=True)
    return CleanResult(clean_rows(groups), reject_rows(groups), cleaning_stats(groups), groups)
