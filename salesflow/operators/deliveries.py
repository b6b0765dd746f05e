"""What delivered files tell: days without a file, late revenue, totals as they were sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions import null_tokens_to_null, strip_ws
from salesflow.functions.numbers import decimal_text_value, finite
from salesflow.operators.profile import file_day
from salesflow.plans.clean import sale_groups

STORE_FILE = r"^ventas_(\d{8})_(t\d{4})\.csv$"


def delivery_gaps(feed: DataFrame) -> DataFrame:
    """Runs of days on which a store delivered no file, between its first and its last day.

    The window of a store holds its distinct file days only.
    """
    name = F.col("source_file")
    days = feed.select("source_file").distinct().where(name.rlike(STORE_FILE)).select(
        F.regexp_extract(name, STORE_FILE, 2).alias("tienda"), F.try_to_date(F.regexp_extract(name, STORE_FILE, 1), "yyyyMMdd").alias("dia"))
    days = days.where(F.col("dia").isNotNull()).distinct()
    before = F.lag("dia").over(Window.partitionBy("tienda").orderBy("dia"))
    gaps = days.withColumn("antes", before).where(F.datediff("dia", "antes") > 1)
    return gaps.select("tienda", F.date_add("antes", 1).alias("desde"), F.date_sub("dia", 1).alias("hasta"),
                       (F.datediff("dia", "antes") - 1).alias("dias")).orderBy("tienda", "desde")


def revenue_arrival_delay(feed: DataFrame) -> DataFrame:
    """Revenue of each sale month by the months until its file came, with the share that had arrived by then."""
    rows = sale_groups(feed, with_flags=False).where("_valid").withColumn("dia", file_day()).where(F.col("dia").isNotNull())
    months = (F.year("dia") - F.year("fecha")) * 12 + F.month("dia") - F.month("fecha")
    cells = rows.groupBy(F.year("fecha").alias("anio"), F.month("fecha").alias("mes"), months.alias("meses")).agg(
        F.count("*").alias("total_transacciones"), F.sum("total").alias("total_ventas"))
    month = Window.partitionBy("anio", "mes").orderBy("meses")
    arrived = F.sum("total_ventas").over(month.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = F.sum("total_ventas").over(month.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return cells.withColumn("llegado_pct", F.when(whole != 0, 100 * (arrived / whole))).orderBy("anio", "mes", "meses")


def sent_total_check(feed: DataFrame) -> DataFrame:
    """Per store: clean rows whose sent line total is missing or wrong, and both sums."""
    text = null_tokens_to_null("total")
    sent = finite(decimal_text_value(strip_ws(text)))
    rows = sale_groups(feed.withColumn("enviado", sent), with_flags=False).where("_valid")
    store = F.regexp_extract("source_file", STORE_FILE, 2)
    known = F.col("enviado").isNotNull()
    return rows.groupBy(F.when(store != "", store).alias("tienda")).agg(
        F.count("*").alias("filas"), F.count_if(~known).alias("sin_total"),
        F.count_if(F.abs(F.col("enviado") - F.col("total")) > 0.005).alias("distintas"),
        F.sum("enviado").alias("enviado"), F.sum(F.when(known, F.col("total"))).alias("correcto")).orderBy("tienda")
