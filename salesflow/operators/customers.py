"""Customer analytics over the stored sales table: RFM, cohorts, activity.

Customers compare exactly here (no collation) and null customers are left out.
Every step first reduces rows to distinct (customer, month) pairs or to one row
per customer with map-side-combining aggregations, so a customer holding a
large share of all sales never concentrates rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _known(df: DataFrame) -> DataFrame:
    return df.where(F.col("cliente_id").isNotNull())


def customer_rfm(df: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Recency (days to ``as_of``), frequency and monetary value per customer.

    ``as_of`` defaults to the day after the latest sale in the table, computed
    as a scalar subquery.
    """
    if as_of is None:
        ref = F.date_add(df.agg(F.max("fecha")).scalar(), 1)
    else:
        ref = F.lit(str(as_of)).cast("date")
    out = _known(df).groupBy("cliente_id").agg(
        F.max("fecha").alias("ultima_compra"),
        F.count(F.lit(1)).alias("compras"),
        F.sum("total").cast("decimal(22,2)").alias("monto"),
    )
    return out.select(
        "cliente_id",
        "ultima_compra",
        F.datediff(ref, F.col("ultima_compra")).cast("int").alias("dias_desde"),
        "compras",
        "monto",
    )


def _customer_months(df: DataFrame) -> DataFrame:
    """Distinct (customer, first day of month) pairs with a sale."""
    return _known(df).select("cliente_id", F.trunc("fecha", "month").alias("_mes")).distinct()


def _first_months(df: DataFrame) -> DataFrame:
    return _known(df).groupBy("cliente_id").agg(F.trunc(F.min("fecha"), "month").alias("cohorte"))


def customer_cohorts(df: DataFrame) -> DataFrame:
    """Distinct active customers per first-purchase cohort and month offset."""
    active = _customer_months(df).join(_first_months(df), "cliente_id")
    offset = (F.year("_mes") * 12 + F.month("_mes")) - (F.year("cohorte") * 12 + F.month("cohorte"))
    return (
        active.groupBy("cohorte", offset.cast("int").alias("meses"))
        .agg(F.count(F.lit(1)).alias("clientes"))
        .orderBy("cohorte", "meses")
    )


def active_customers_by_month(df: DataFrame) -> DataFrame:
    """Distinct buying customers per month and how many bought for the first time."""
    active = _customer_months(df).join(_first_months(df), "cliente_id")
    return (
        active.groupBy(F.year("_mes").cast("int").alias("anio"), F.month("_mes").cast("int").alias("mes"))
        .agg(
            F.count(F.lit(1)).alias("clientes"),
            F.count_if(F.col("_mes") == F.col("cohorte")).alias("nuevos"),
        )
        .orderBy("anio", "mes")
    )


def customer_segments(df: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 20) -> DataFrame:
    """Segments of customers by recency, frequency and spend, refined iteratively.

    Spark ML's k-means (k-means|| initialisation, Lloyd iterations, each a
    distributed aggregation) runs on standardised log-scaled RFM features.
    Output: one row per customer with its RFM values and ``segmento``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    rfm = customer_rfm(df)
    feats = rfm.withColumns(
        {
            "_lr": F.log1p(F.col("dias_desde").cast("double")),
            "_lf": F.log1p(F.col("compras").cast("double")),
            "_lm": F.log1p(F.col("monto").cast("double")),
        }
    )
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_lr", "_lf", "_lm"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="_seg"),
        ]
    )
    model = pipe.fit(feats)
    return model.transform(feats).select(
        "cliente_id", "ultima_compra", "dias_desde", "compras", "monto", F.col("_seg").cast("int").alias("segmento")
    )


def segment_profile(segments: DataFrame) -> DataFrame:
    """Size and mean RFM values per segment."""
    return segments.groupBy("segmento").agg(
        F.count(F.lit(1)).alias("clientes"),
        F.avg("dias_desde").alias("dias_desde_medio"),
        F.avg("compras").alias("compras_medias"),
        F.avg("monto").cast("double").alias("monto_medio"),
    ).orderBy("segmento")

