"""Analytics over the stored rejects: reason breakdown, recurring rows, parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_FIELDS = ["producto", "categoria", "cliente_id", "region", "vendedor"]
NUMBER_FIELDS = ["cantidad", "precio_unitario", "total"]
_INTEGRAL_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_MS_PER_DAY = 86_400_000


def reject_reason_breakdown(rejected: DataFrame) -> DataFrame:
    """Per rejection code: rows carrying it, distinct runs, rows where it is alone."""
    codes = rejected.select(
        "execution_id", F.split("rejection_reason", ", ").alias("_codes")
    ).select("execution_id", F.size("_codes").alias("_n"), F.explode("_codes").alias("codigo"))
    return (
        codes.groupBy("codigo")
        .agg(
            F.count(F.lit(1)).alias("filas"),
            F.count_distinct("execution_id").alias("ejecuciones"),
            F.count_if(F.col("_n") == 1).alias("solo"),
        )
        .orderBy(F.desc("filas"), "codigo")
    )


def recurring_rejects(rejected: DataFrame) -> DataFrame:
    """Rejected rows (by exact JSON text) seen in at least two runs."""
    return (
        rejected.groupBy("raw_data")
        .agg(
            F.count_distinct("execution_id").alias("ejecuciones"),
            F.count(F.lit(1)).alias("veces"),
            F.min("rejected_at").alias("primera"),
            F.max("rejected_at").alias("ultima"),
        )
        .where(F.col("ejecuciones") >= 2)
        .orderBy(F.desc("veces"), "raw_data")
    )


def _kind(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def reject_payload_parse(rejected: DataFrame) -> DataFrame:
    """Typed columns from the JSON copy of each rejected row.

    The text is parsed once into a VARIANT; each field is taken only when its
    JSON kind fits (a string for text, a number for amounts, an integer for the
    date's epoch milliseconds), so a value of the wrong kind gives null.
    """
    v = F.try_parse_json("raw_data")
    base = rejected.select("id", "execution_id", v.alias("_v"))
    is_obj = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    fv = F.col("_v")
    fecha_ms = F.when(_kind(fv, "fecha").isin(_INTEGRAL_KINDS), F.variant_get(fv, "$.fecha", "bigint"))
    day = F.floor(fecha_ms / F.lit(_MS_PER_DAY))
    # Days of the years 1 to 9999; other numbers are no milliseconds of a date.
    cols = {"fecha": F.when(day.between(-719162, 2932896), F.date_from_unix_date(day.try_cast("int")))}
    for f in TEXT_FIELDS:
        cols[f] = F.when(_kind(fv, f) == "STRING", F.variant_get(fv, f"$.{f}", "string"))
    for f in NUMBER_FIELDS:
        kind = _kind(fv, f)
        numeric = kind.isin(_INTEGRAL_KINDS + ["DOUBLE", "FLOAT"]) | kind.startswith("DECIMAL")
        cols[f] = F.when(numeric, F.variant_get(fv, f"$.{f}", "double"))
    out = base.select(
        "id", "execution_id", *[F.when(is_obj, c).alias(k) for k, c in cols.items()]
    )
    return out.select(
        "id", "execution_id", "fecha", "producto", "categoria", "cantidad", "precio_unitario", "total",
        "cliente_id", "region", "vendedor",
    )
