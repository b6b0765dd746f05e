"""Fitting clean rows to the stored sales table's types, null rules and lengths.

Parquet does not enforce ``NOT NULL``, value ranges or text lengths, so the
rules are checked here, before anything is written, and rows that break one go
to the rejects with a reason naming the rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.operators.validation import payload
from salesflow.schemas import LOAD_COLUMNS, TEXT_LIMITS

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def _typed() -> dict[str, Column]:
    qty = F.round(F.col("cantidad"), 0)
    return {
        "cantidad": F.when(qty.between(INT_MIN, INT_MAX), qty).cast("int"),
        # A cast from double rounds half away from zero; overflow gives null.
        "precio_unitario": F.col("precio_unitario").try_cast("decimal(10,2)"),
        "total": F.col("total").try_cast("decimal(12,2)"),
    }


def _violations(typed: dict[str, Column]) -> list[tuple[str, Column]]:
    rules = [
        ("categoria_nula", F.col("categoria").isNull()),
        ("region_nula", F.col("region").isNull()),
        ("fecha_nula", F.col("fecha").isNull()),
        ("producto_nulo", F.col("producto").isNull()),
    ]
    for c in ("cantidad", "precio_unitario", "total"):
        rules.append((f"{c}_fuera_de_rango", F.col(c).isNotNull() & typed[c].isNull()))
        rules.append((f"{c}_nulo", F.col(c).isNull()))
    for c, limit in TEXT_LIMITS.items():
        rules.append((f"{c}_demasiado_largo", F.coalesce(F.length(c) > limit, F.lit(False))))
    return rules


def annotate_conform(clean: DataFrame) -> DataFrame:
    """Clean rows plus ``_conform_reason`` (null when the row fits) and typed columns.

    The typed values and the reason text are staged as columns, so each is
    computed once per row.
    """
    staged = clean.withColumns({f"_typed_{k}": v for k, v in _typed().items()})
    typed = {k: F.col(f"_typed_{k}") for k in ("cantidad", "precio_unitario", "total")}
    reasons = F.concat_ws(", ", *[F.when(cond, F.lit(code)) for code, cond in _violations(typed)])
    staged = staged.withColumn("_reasons", reasons)
    return staged.withColumn("_conform_reason", F.when(F.col("_reasons") != "", F.col("_reasons"))).drop("_reasons")


def conformed_rows(annotated: DataFrame) -> DataFrame:
    """Rows that fit, with ``row_pos`` and the nine table columns."""
    out = annotated.where(F.col("_conform_reason").isNull())
    out = out.withColumns({c: F.col(f"_typed_{c}") for c in ("cantidad", "precio_unitario", "total")})
    return out.select("row_pos", *LOAD_COLUMNS)


def turned_away_rows(annotated: DataFrame) -> DataFrame:
    """Rows that do not fit, as rejects: position, JSON copy and reason."""
    return annotated.where(F.col("_conform_reason").isNotNull()).select(
        "row_pos",
        payload(annotated.columns).alias("raw_data"),
        F.col("_conform_reason").alias("rejection_reason"),
    )


def conform_schema(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split clean rows into table rows and turned-away rejects."""
    annotated = annotate_conform(clean)
    return conformed_rows(annotated), turned_away_rows(annotated)


def overlength_values(clean: DataFrame, limits: dict | None = None) -> DataFrame:
    """One row per row and text column whose value is longer than its limit."""
    limits = limits or TEXT_LIMITS
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("columna"), F.length(c).alias("longitud"), F.lit(n).alias("limite"))
            for c, n in limits.items()
        ]
    )
    return (
        clean.select("row_pos", F.explode(F.filter(entries, lambda e: e["longitud"] > e["limite"])).alias("e"))
        .select("row_pos", "e.columna", F.col("e.longitud").cast("int").alias("longitud"),
                F.col("e.limite").cast("int").alias("limite"))
    )
