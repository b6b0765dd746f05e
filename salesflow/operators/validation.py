"""Sale validation: the four rules, reason texts and the JSON copy of a reject."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions import epoch_millis
from salesflow.schemas import FEED_COLUMNS, REASON_CANTIDAD, REASON_FECHA, REASON_PRECIO, REASON_PRODUCTO


def rule_failures() -> list[tuple[str, Column]]:
    """Each rule's code and a never-null condition that is true when it fails."""
    return [
        (REASON_FECHA, F.col("fecha").isNull()),
        (REASON_CANTIDAD, F.coalesce(F.col("cantidad") <= 0, F.lit(True))),
        (REASON_PRECIO, F.coalesce(F.col("precio_unitario") <= 0, F.lit(True))),
        (REASON_PRODUCTO, F.coalesce(F.col("producto") == "", F.lit(True))),
    ]


def is_valid() -> Column:
    """True exactly when no rule fails; never null, so each row lands on one side."""
    fails = [c for _, c in rule_failures()]
    out = ~fails[0]
    for c in fails[1:]:
        out = out & ~c
    return out


def reason_text() -> Column:
    """The failed rules' codes joined by ', ', in the fixed rule order."""
    return F.concat_ws(", ", *[F.when(c, F.lit(code)) for code, c in rule_failures()])


def validate_split(df: DataFrame, out: str = "valido") -> DataFrame:
    """Mark each prepared row valid or not."""
    return df.withColumn(out, is_valid())


def reject_reasons(df: DataFrame) -> DataFrame:
    """The invalid rows with their reason text."""
    return df.where(~is_valid()).withColumn("rejection_reason", reason_text())


def payload(present: list[str] | None = None, date_col: str = "fecha", cols=FEED_COLUMNS) -> Column:
    """JSON object of a prepared row; the date as epoch milliseconds (UTC wall time).

    Null fields are written as JSON null so that every key is present; a
    column missing from the frame (``present`` lists the frame's columns) is
    written as null too.
    """
    def value(c: str) -> Column:
        if present is not None and c not in present:
            return F.lit(None)
        if c == date_col:
            return epoch_millis(F.col(date_col).cast("timestamp_ntz"))
        return F.col(c)

    fields = [value(c).alias(c) for c in cols]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def reject_payload(df: DataFrame, out: str = "raw_data") -> DataFrame:
    """The invalid rows with their JSON copy."""
    return df.where(~is_valid()).withColumn(out, payload(df.columns))
