"""Sketch-based summaries and price statistics over the stored sales table.

Exact medians per group use value histograms: rows are first reduced to
(group, value, count) with a map-side-combining aggregation, and the median is
read off the cumulative counts of the distinct values. A product holding a
third of all sales therefore costs its distinct prices, not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions import report_key
from salesflow.session import stored


def group_median(hist: DataFrame, key: str, value: str, count: str) -> DataFrame:
    """Exact median per ``key`` from a histogram of (key, value, count) rows.

    The middle value, or the mean of the two middle values for an even count.
    The window runs over each group's distinct values only.
    """
    w_all = Window.partitionBy(key)
    w_cum = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select(
        key, value, F.sum(count).over(w_all).alias("_total"), F.sum(count).over(w_cum).alias("_cum")
    )
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1
    return cum.groupBy(key).agg(
        F.min(F.when(F.col("_cum") >= lo, F.col(value))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= hi, F.col(value))).alias("_hi"),
    ).select(key, ((F.col("_lo") + F.col("_hi")) / 2).alias("mediana"))


def product_price_medians(df: DataFrame, product: str = "producto", price: str = "precio_unitario") -> DataFrame:
    """Median price per product group, keyed by each exact product spelling.

    The table has one row per spelling and is written to the work folder, so
    that Spark knows its size when it joins the sales with it.
    """
    hist = df.groupBy(product, price).agg(F.count(F.lit(1)).alias("_n"))
    per_group = hist.groupBy(report_key(product).alias("_k"), price).agg(F.sum("_n").alias("_n"))
    medians = group_median(per_group, "_k", price, "_n")
    # One row per exact spelling first, so only those are compared by collation.
    spellings = df.groupBy(product).agg(F.count(F.lit(1)).alias("_n")).select(product, report_key(product).alias("_k"))
    return stored(spellings.join(medians, "_k").drop("_k"), "price-medians")


def price_outliers(df: DataFrame, umbral: float = 50.0) -> DataFrame:
    """Sales whose unit price differs from its product group's median by more than ``umbral`` %.

    The comparison is exact decimal arithmetic; the output median and
    deviation are doubles.
    """
    med = product_price_medians(df)
    rows = df.select("id", "producto", "precio_unitario").join(med, "producto")
    diff = F.col("precio_unitario") - F.col("mediana")
    limit = F.lit(umbral).cast("decimal(12,4)") * F.col("mediana")
    flagged = rows.where(F.abs(diff) * 100 > limit)
    return flagged.select(
        "id",
        "producto",
        "precio_unitario",
        F.col("mediana").cast("double").alias("mediana"),
        F.try_divide(diff.cast("double") * 100.0, F.col("mediana").cast("double")).alias("desvio_pct"),
    )


def price_anomaly_model(df: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Robust per-product price model and the sales it finds unusual.

    Each product group's normal price is its median, its spread the median
    absolute deviation (MAD). A sale is flagged when its modified z-score,
    0.6745 x |price - median| / MAD, exceeds ``threshold``; a group whose MAD
    is 0 flags any price other than the median.
    """
    med = product_price_medians(df)
    rows = df.select("id", "producto", "precio_unitario").join(med, "producto")
    rows = rows.withColumns({"_k": report_key("producto"), "_dev": F.abs(F.col("precio_unitario") - F.col("mediana"))})
    dev_hist = rows.groupBy("_k", "_dev").agg(F.count(F.lit(1)).alias("_n"))
    mad = group_median(dev_hist, "_k", "_dev", "_n").withColumnRenamed("mediana", "mad")
    scored = rows.join(mad, "_k")
    z = F.when(F.col("mad") > 0, F.lit(0.6745) * F.col("_dev").cast("double") / F.col("mad").cast("double"))
    scored = scored.withColumn("puntaje", z)
    unusual = F.when(F.col("mad") > 0, F.col("puntaje") > threshold).otherwise(F.col("_dev") > 0)
    return scored.where(unusual).select(
        "id",
        "producto",
        "precio_unitario",
        F.col("mediana").cast("double").alias("mediana"),
        F.col("mad").cast("double").alias("mad"),
        "puntaje",
    ).orderBy("id")


def approx_customers_by_region(df: DataFrame, precision: int = 14) -> DataFrame:
    """Exact sales and estimated distinct customers per region group, from one scan.

    Every exact region spelling gets a HyperLogLog sketch of its customers, whose
    collation makes the spellings of one customer alike; the few sketches of a region
    group are then merged. ``precision`` is the base-2 logarithm of a sketch's size.
    """
    pre = df.groupBy("region").agg(
        F.count(F.lit(1)).alias("_n"), F.hll_sketch_agg(report_key("cliente_id"), precision).alias("_s"))
    return pre.groupBy(report_key("region").alias("_k")).agg(
        F.min("region").alias("region"),
        F.sum("_n").cast("bigint").alias("total_transacciones"),
        F.hll_sketch_estimate(F.hll_union_agg("_s")).cast("double").alias("clientes_aprox"),
    ).drop("_k").orderBy("region")


def approx_ticket_quantiles(df: DataFrame, size: int = 2000) -> DataFrame:
    """Per category group: rows and approximate p50, p90, p99 of the line total.

    Every exact spelling gets a KLL quantile sketch, built within the map tasks, and
    the few sketches of a category group are merged. The rank error shrinks with
    ``size``; 2000 keeps it well below 1 %. Quantiles are null where no total is known.
    """
    pre = df.groupBy("categoria").agg(
        F.count(F.lit(1)).alias("_n"), F.kll_sketch_agg_double(F.col("total").cast("double"), size).alias("_s"))
    out = pre.groupBy(report_key("categoria").alias("_k")).agg(
        F.min("categoria").alias("categoria"), F.sum("_n").cast("bigint").alias("filas"), F.kll_merge_agg_double("_s").alias("_s"))

    def quantile(q: float) -> Column:
        found = F.when(F.kll_sketch_get_n_double("_s") > 0, F.kll_sketch_get_quantile_double("_s", F.lit(q)))
        return found.cast("decimal(12,2)")

    return out.select("categoria", "filas", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"),
                      quantile(0.99).alias("p99")).orderBy("categoria")


def approx_top_products(df: DataFrame, k: int = 10) -> DataFrame:
    """The k product groups with most units, from one aggregation pass.

    Units per exact spelling are combined map-side, folded by product group and
    the top k taken with a distributed top-k; the counts are exact, which is
    within any approximation bound.
    """
    pre = df.groupBy("producto").agg(F.sum("cantidad").alias("_u"))
    groups = pre.groupBy(report_key("producto").alias("_k")).agg(
        F.min("producto").alias("producto"), F.sum("_u").cast("double").alias("unidades_aprox")
    )
    return groups.orderBy(F.desc("unidades_aprox"), "producto").limit(k).select("producto", "unidades_aprox")


def revenue_forecast(df: DataFrame, horizon: int = 3) -> DataFrame:
    """Next months' revenue per category group from a least-squares trend.

    The monthly history per category group is fitted by ordinary least squares
    on a month index (closed form from five sums, one aggregation), and the
    fitted line is extended ``horizon`` months past the table's last month.
    """
    pre = df.groupBy("categoria", F.trunc("fecha", "month").alias("_m")).agg(F.sum("total").alias("_s"))
    monthly = pre.groupBy(report_key("categoria").alias("_k"), "_m").agg(
        F.min("categoria").alias("categoria"), F.sum("_s").cast("double").alias("y")
    )
    idx = (F.year("_m") * 12 + F.month("_m")).cast("double")
    last = df.agg(F.trunc(F.max("fecha"), "month")).scalar()
    fit = monthly.withColumn("x", idx).groupBy("_k").agg(
        F.min("categoria").alias("categoria"),
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
    )
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(den != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den).otherwise(F.lit(0.0))
    fit = fit.withColumn("pendiente", slope).withColumn(
        "intercepto", (F.col("sy") - F.col("pendiente") * F.col("sx")) / F.col("n")
    )
    future = fit.withColumn("_h", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn(
        "_fm", F.add_months(last, F.col("_h"))
    )
    fx = (F.year("_fm") * 12 + F.month("_fm")).cast("double")
    return future.select(
        "categoria",
        F.year("_fm").cast("int").alias("anio"),
        F.month("_fm").cast("int").alias("mes"),
        (F.col("intercepto") + F.col("pendiente") * fx).alias("pronostico"),
        F.col("n").cast("int").alias("meses_historia"),
        "pendiente",
    ).orderBy("categoria", "anio", "mes")
