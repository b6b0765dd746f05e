"""Feed profiling: null counts, supported types and late rows.

Each profile is a single aggregation over the feed whose one-row result is
unpivoted into one row per column, so the scan is read once whatever the
number of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions import strip_ws
from salesflow.functions.numbers import decimal_text_value, finite
from salesflow.schemas import FEED_COLUMNS

INTEGER_TEXT = r"^[+-]?\d+$"


def null_profile(prepared: DataFrame, cols=FEED_COLUMNS) -> DataFrame:
    """Null cells per column; columns without nulls are left out."""
    cols = [c for c in cols if c in prepared.columns]
    counts = prepared.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = counts.unpivot([], cols, "columna", "nulos")
    return stacked.where(F.col("nulos") > 0).orderBy("columna")


def source_profile(feed: DataFrame, cols=FEED_COLUMNS) -> DataFrame:
    """Rows, non-null values and the narrowest type the values support, per column.

    ``bigint`` when every non-null value is an optionally signed integer,
    ``double`` when every one is a plain decimal number (or there are none),
    else ``string``.
    """
    cols = [c for c in cols if c in feed.columns]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        s = strip_ws(F.col(c))
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.count_if(F.col(c).isNotNull() & ~s.rlike(INTEGER_TEXT)).alias(f"i{i}"),
            F.count_if(F.col(c).isNotNull() & finite(decimal_text_value(s)).isNull()).alias(f"d{i}"),
        ]
    one = feed.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("columna"),
                F.col(f"n{i}").alias("no_nulos"),
                F.when((F.col(f"n{i}") > 0) & (F.col(f"i{i}") == 0), "bigint")
                .when(F.col(f"d{i}") == 0, "double")
                .otherwise("string")
                .alias("tipo"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return one.select(F.col("_rows").alias("filas"), F.explode(entries).alias("e")).select(
        "e.columna", "filas", "e.no_nulos", "e.tipo"
    )


def file_day(file_col: str = "source_file"):
    """The yyyyMMdd day written in a delivered file's name."""
    return F.try_to_date(F.regexp_extract(F.col(file_col), r"(\d{8})", 1), "yyyyMMdd")


def late_rows(dated: DataFrame, dias: int = 7) -> DataFrame:
    """Rows whose sale date is more than ``dias`` days before their file's day."""
    delay = F.datediff(file_day(), F.col("fecha"))
    return dated.select("row_pos", "source_file", "fecha", delay.cast("int").alias("retraso")).where(
        F.col("retraso") > dias
    )
