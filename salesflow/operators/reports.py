"""Revenue reports over the stored sales table.

Text keys are grouped the way the sales table's collation compares them
(letter case, accents and trailing spaces ignored), and each group is labelled
with its smallest spelling in code-point order. Grouping on a collated key
plans as a sort-based aggregate, so every report first aggregates on the exact
spelling with a hash aggregate (which combines map-side), and folds the much
smaller result by the collated key. Only mergeable measures (counts, sums,
minima, maxima) cross the first level; means are sum / count at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions import report_key
from salesflow.session import stored


def _mean(total: str, count: str, scale: int, precision: int) -> Column:
    """Mean from a decimal sum and a count, rounded half up."""
    return F.round(F.col(total) / F.col(count), scale).cast(f"decimal({precision},{scale})")


def _month_cols(date_col: str = "fecha") -> dict[str, Column]:
    return {"anio": F.year(date_col).cast("int"), "mes": F.month(date_col).cast("int")}


def _group_label(col: str, key: str) -> Column:
    """The smallest spelling of a group over all cells of a grid that have its ``key``."""
    return F.min(col).over(Window.partitionBy(key)).alias(col)


def sales_by_category(df: DataFrame, key: str = "categoria") -> DataFrame:
    """Per category group: sales, units, revenue, mean sale, first and last day."""
    pre = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("cantidad").alias("_u"),
        F.sum("total").alias("_s"),
        F.min("fecha").alias("_d0"),
        F.max("fecha").alias("_d1"),
    )
    out = pre.groupBy(report_key(key).alias("_k")).agg(
        F.min(key).alias(key),
        F.sum("_n").cast("bigint").alias("total_transacciones"),
        F.sum("_u").cast("bigint").alias("unidades_vendidas"),
        F.sum("_s").cast("decimal(22,2)").alias("total_ventas"),
        F.min("_d0").alias("primera_venta"),
        F.max("_d1").alias("ultima_venta"),
    )
    return out.select(
        key,
        "total_transacciones",
        "unidades_vendidas",
        "total_ventas",
        _mean("total_ventas", "total_transacciones", 6, 16).alias("ticket_promedio"),
        "primera_venta",
        "ultima_venta",
    ).orderBy(F.desc("total_ventas"), key)


def group_labels(df: DataFrame, col: str, label: str) -> DataFrame:
    """Each distinct spelling of ``col`` with its group's label (smallest spelling).

    The collation is applied once per distinct spelling (a window partitioned
    by the collated key over the distinct spellings), so the rows themselves
    are later grouped by plain string labels with hash aggregates.
    """
    spellings = df.select(col).distinct()
    return spellings.withColumn(label, F.min(col).over(Window.partitionBy(report_key(col))))


def labelled(pre: DataFrame, col: str, label: str) -> DataFrame:
    """``pre`` with the group label of ``col``; a null spelling gets a null label."""
    labels = group_labels(pre, col, label).where(F.col(col).isNotNull())
    return pre.join(labels, col, "left")


def sales_by_region(df: DataFrame) -> DataFrame:
    """Per region group: sales, units, revenue, mean sale and distinct customers.

    Customers are compared under the same collation; null is not counted.
    Rows are first aggregated per exact (region, customer) pair and stored, so that
    the sales are read once; regions and
    customers are then replaced by their group labels, so the final counts
    are hash aggregates over plain strings.
    """
    pre = stored(df.groupBy("region", "cliente_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("cantidad").alias("_u"), F.sum("total").alias("_s")
    ), "region-customers")
    pre = labelled(labelled(pre, "region", "_rl"), "cliente_id", "_cl")
    out = pre.groupBy("_rl").agg(
        F.min("region").alias("region"),
        F.sum("_n").cast("bigint").alias("total_transacciones"),
        F.sum("_u").cast("bigint").alias("unidades_vendidas"),
        F.sum("_s").cast("decimal(22,2)").alias("total_ventas"),
        F.count_distinct("_cl").alias("clientes_unicos"),
    )
    return out.select(
        "region",
        "total_transacciones",
        "unidades_vendidas",
        "total_ventas",
        _mean("total_ventas", "total_transacciones", 6, 16).alias("ticket_promedio"),
        "clientes_unicos",
    ).orderBy(F.desc("total_ventas"), "region")


def sales_by_month(df: DataFrame) -> DataFrame:
    """Per calendar month with sales, newest first."""
    out = df.groupBy(*[v.alias(k) for k, v in _month_cols().items()]).agg(
        F.count(F.lit(1)).alias("total_transacciones"),
        F.sum("total").cast("decimal(22,2)").alias("total_ventas"),
        F.avg("total").cast("decimal(16,6)").alias("ticket_promedio"),
    )
    return out.select(
        "anio",
        "mes",
        F.format_string("%04d-%02d", "anio", "mes").alias("periodo"),
        "total_transacciones",
        "total_ventas",
        "ticket_promedio",
    ).orderBy(F.desc("anio"), F.desc("mes"))


def daily_revenue(df: DataFrame) -> DataFrame:
    return df.groupBy("fecha").agg(
        F.count(F.lit(1)).alias("total_transacciones"),
        F.sum("cantidad").cast("bigint").alias("unidades_vendidas"),
        F.sum("total").cast("decimal(22,2)").alias("total_ventas"),
    ).orderBy("fecha")


def weekday_revenue(df: DataFrame) -> DataFrame:
    """Per day of the week, 1 for Monday through 7 for Sunday."""
    return df.groupBy((F.weekday("fecha") + 1).cast("int").alias("dia")).agg(
        F.count(F.lit(1)).alias("total_transacciones"),
        F.sum("total").cast("decimal(22,2)").alias("total_ventas"),
        F.avg("total").cast("decimal(16,6)").alias("ticket_promedio"),
    ).orderBy("dia")


def monthly_revenue(df: DataFrame) -> DataFrame:
    return df.groupBy(*[v.alias(k) for k, v in _month_cols().items()]).agg(
        F.sum("total").cast("decimal(22,2)").alias("total_ventas")
    )


def monthly_growth(df: DataFrame) -> DataFrame:
    """Month-over-month change; a month without sales is not bridged.

    The previous month is found by an equi-join on a month index over the
    per-month totals, whose size is bounded by the calendar span.
    """
    m = monthly_revenue(df).withColumn("_idx", F.col("anio") * 12 + F.col("mes") - 1)
    prev = m.select((F.col("_idx") + 1).alias("_idx"), F.col("total_ventas").alias("mes_anterior"))
    out = m.join(prev, "_idx", "left")
    pct = F.when(
        F.col("mes_anterior").isNotNull() & (F.col("mes_anterior") != 0),
        (F.col("total_ventas") - F.col("mes_anterior")).cast("double") * 100.0 / F.col("mes_anterior").cast("double"),
    )
    return out.select("anio", "mes", "total_ventas", "mes_anterior", pct.alias("crecimiento_pct")).orderBy(
        "anio", "mes"
    )


def revenue_running_total(df: DataFrame) -> DataFrame:
    """Monthly revenue and its year-to-date running total."""
    w = Window.partitionBy("anio").orderBy("mes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly_revenue(df).withColumn(
        "acumulado_anio", F.sum("total_ventas").over(w).cast("decimal(32,2)")
    ).orderBy("anio", "mes")


def revenue_by_product(df: DataFrame) -> DataFrame:
    pre = df.groupBy("producto").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("cantidad").alias("_u"), F.sum("total").alias("_s")
    )
    return pre.groupBy(report_key("producto").alias("_k")).agg(
        F.min("producto").alias("producto"),
        F.sum("_n").cast("bigint").alias("total_transacciones"),
        F.sum("_u").cast("bigint").alias("unidades_vendidas"),
        F.sum("_s").cast("decimal(22,2)").alias("total_ventas"),
    ).drop("_k").orderBy(F.desc("total_ventas"), "producto")


def category_month_revenue(df: DataFrame) -> DataFrame:
    pre = df.groupBy("categoria", *[v.alias(k) for k, v in _month_cols().items()]).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("cantidad").alias("_u"), F.sum("total").alias("_s")
    )
    return pre.groupBy(report_key("categoria").alias("_k"), "anio", "mes").agg(
        F.min("categoria").alias("categoria"),
        F.sum("_n").cast("bigint").alias("total_transacciones"),
        F.sum("_u").cast("bigint").alias("unidades_vendidas"),
        F.sum("_s").cast("decimal(22,2)").alias("total_ventas"),
    ).select(_group_label("categoria", "_k"), "anio", "mes", "total_transacciones", "unidades_vendidas", "total_ventas").orderBy(
        "categoria", "anio", "mes"
    )


def _share(total: str, part_key: str) -> Column:
    """100 x total over the total of its ``part_key`` group; null when that is 0."""
    whole = F.sum(total).over(Window.partitionBy(part_key))
    return F.when(whole != 0, F.col(total).cast("double") * 100.0 / whole.cast("double"))


def region_category_revenue(df: DataFrame) -> DataFrame:
    """Revenue per region and category group, and each category's share of its region.

    The share window runs over the grouped result, partitioned by region.
    """
    pre = df.groupBy("region", "categoria").agg(F.sum("total").alias("_s"))
    out = pre.groupBy(report_key("region").alias("_rk"), report_key("categoria").alias("_ck")).agg(
        F.min("region").alias("region"),
        F.min("categoria").alias("categoria"),
        F.sum("_s").cast("decimal(22,2)").alias("total_ventas"),
    )
    return out.select(_group_label("region", "_rk"), _group_label("categoria", "_ck"), "total_ventas", _share("total_ventas", "_rk").alias("participacion")).orderBy(
        "region", "categoria"
    )


def salesperson_region_share(df: DataFrame) -> DataFrame:
    """Each salesperson group's revenue per region group and share of that region."""
    pre = df.groupBy("region", "vendedor").agg(F.count(F.lit(1)).alias("_n"), F.sum("total").alias("_s"))
    out = pre.groupBy(report_key("region").alias("_rk"), report_key("vendedor").alias("_vk")).agg(
        F.min("region").alias("region"),
        F.min("vendedor").alias("vendedor"),
        F.sum("_n").cast("bigint").alias("total_transacciones"),
        F.sum("_s").cast("decimal(22,2)").alias("total_ventas"),
    )
    return out.select(
        _group_label("region", "_rk"), _group_label("vendedor", "_vk"), "total_transacciones", "total_ventas",
        _share("total_ventas", "_rk").alias("participacion")
    ).orderBy("region", "vendedor")


def revenue_by_salesperson(df: DataFrame) -> DataFrame:
    """Salesperson groups ranked by revenue (ties share a rank), with distinct customers.

    Salespeople and customers are grouped by labels computed once per
    distinct spelling; null salespeople form one group labelled null. The
    rank runs over the grouped result (one row per salesperson).
    """
    pre = stored(df.groupBy("vendedor", "cliente_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("total").alias("_s")),
                 "salesperson-customers")
    pre = labelled(labelled(pre, "vendedor", "_vl"), "cliente_id", "_cl")
    out = pre.groupBy("_vl").agg(
        F.min("vendedor").alias("vendedor"),
        F.sum("_n").cast("bigint").alias("total_transacciones"),
        F.sum("_s").cast("decimal(22,2)").alias("total_ventas"),
        F.count_distinct("_cl").alias("clientes_unicos"),
    )
    return out.select(
        "vendedor",
        "total_transacciones",
        "total_ventas",
        "clientes_unicos",
        F.rank().over(Window.orderBy(F.desc("total_ventas"))).cast("int").alias("puesto"),
    ).orderBy("puesto", "vendedor")


def customer_totals(df: DataFrame) -> DataFrame:
    """Revenue and sales per customer group (null customers left out)."""
    pre = df.where(F.col("cliente_id").isNotNull()).groupBy("cliente_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total").alias("_s")
    )
    return pre.groupBy(report_key("cliente_id").alias("_k")).agg(
        F.min("cliente_id").alias("cliente_id"),
        F.sum("_s").cast("decimal(22,2)").alias("total_ventas"),
        F.sum("_n").cast("bigint").alias("total_transacciones"),
    ).drop("_k")


def top_customers(df: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with most revenue, ties at the cut included.

    The k-th largest revenue is found with a distributed top-k (per-partition
    heaps merged) as a scalar subquery, then only customers at or above it are
    ranked, so no task ever holds more than k rows plus ties.
    """
    totals = customer_totals(df)
    cut = totals.orderBy(F.desc("total_ventas")).limit(k).agg(F.min("total_ventas")).scalar()
    top = totals.where(F.col("total_ventas") >= cut)
    return top.select(
        "cliente_id",
        "total_ventas",
        "total_transacciones",
        F.rank().over(Window.orderBy(F.desc("total_ventas"))).cast("int").alias("puesto"),
    ).orderBy("puesto", "cliente_id")


def category_spelling_variants(df: DataFrame, key: str = "categoria") -> DataFrame:
    """Category groups stored under at least two spellings, with all spellings."""
    pre = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    out = pre.groupBy(report_key(key).alias("_k")).agg(
        F.min(key).alias(key),
        F.sort_array(F.collect_list(key)).alias("variantes"),
        F.sum("_n").cast("bigint").alias("filas"),
    )
    return out.where(F.size("variantes") >= 2).select(key, "variantes", "filas").orderBy(key)


def product_price_by_month(df: DataFrame) -> DataFrame:
    """Price range and mean per product group and month."""
    pre = df.groupBy("producto", *[v.alias(k) for k, v in _month_cols().items()]).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("precio_unitario").alias("_lo"),
        F.max("precio_unitario").alias("_hi"),
        F.sum("precio_unitario").alias("_s"),
    )
    out = pre.groupBy(report_key("producto").alias("_k"), "anio", "mes").agg(
        F.min("producto").alias("producto"),
        F.sum("_n").cast("bigint").alias("filas"),
        F.min("_lo").cast("decimal(10,2)").alias("precio_min"),
        F.max("_hi").cast("decimal(10,2)").alias("precio_max"),
        F.sum("_s").alias("_s"),
    )
    return out.select(
        _group_label("producto", "_k"), "anio", "mes", "filas", "precio_min", "precio_max",
        _mean("_s", "filas", 6, 14).alias("precio_medio"),
    ).orderBy("producto", "anio", "mes")


def revenue_reconciliation(df: DataFrame) -> DataFrame:
    """Table revenue against the sums of the category, region and monthly reports.

    The four one-row sums are stacked and pivoted by one aggregation.
    """
    parts = [
        df.agg(F.sum("total").alias("v")).withColumn("n", F.lit("ventas_tabla")),
        sales_by_category(df).agg(F.sum("total_ventas").alias("v")).withColumn("n", F.lit("por_categoria")),
        sales_by_region(df).agg(F.sum("total_ventas").alias("v")).withColumn("n", F.lit("por_region")),
        sales_by_month(df).agg(F.sum("total_ventas").alias("v")).withColumn("n", F.lit("por_mes")),
    ]
    stacked = parts[0].select(F.col("v").cast("decimal(38,2)").alias("v"), "n")
    for p in parts[1:]:
        stacked = stacked.unionByName(p.select(F.col("v").cast("decimal(38,2)").alias("v"), "n"))
    names = ["ventas_tabla", "por_categoria", "por_region", "por_mes"]
    out = stacked.agg(*[F.max(F.when(F.col("n") == n, F.col("v"))).cast("decimal(38,2)").alias(n) for n in names])
    same = (
        F.col("ventas_tabla").eqNullSafe(F.col("por_categoria"))
        & F.col("ventas_tabla").eqNullSafe(F.col("por_region"))
        & F.col("ventas_tabla").eqNullSafe(F.col("por_mes"))
    )
    return out.withColumn("cuadra", same)


def preview_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """The n rows with the smallest id, in id order (a distributed top-n)."""
    return df.orderBy("id").limit(n)


def load_row_count(df: DataFrame, expected: int | None = None) -> DataFrame:
    """Row count of the table and whether it equals the rows a load wrote."""
    out = df.agg(F.count(F.lit(1)).alias("filas"))
    match = (F.col("filas") == F.lit(expected)) if expected is not None else F.lit(None).cast("boolean")
    return out.withColumn("coincide", match)
