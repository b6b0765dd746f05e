"""A repeatable synthetic sales feed for trials without real data.

Every value is drawn from a hash of the seed, the row's number and the field's name, so a
row is the same however the work is divided and whatever the number of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Products of each category.
PRODUCTS = {
    "Laptops": ["Laptop HP", "Laptop Dell", "Laptop Lenovo"],
    "Monitores": ["Monitor Samsung", "Monitor LG", "Monitor ASUS"],
    "Periféricos": ["Teclado Logitech", "Teclado Razer", "Mouse Logitech", "Mouse Razer", "Auriculares Sony", "Auriculares Bose", "Webcam Logitech"],
    "Almacenamiento": ["SSD Samsung", "SSD Kingston"],
    "Componentes": ["RAM Corsair"],
    "Impresoras": ["Impresora HP", "Impresora Epson"],
}
REGIONS = ["Lima Norte", "Lima Sur", "Lima Centro", "Lima Este", "Arequipa", "Trujillo", "Cusco", "Piura", "Chiclayo"]
CUSTOMERS = 10_000
SALESPEOPLE = 60


def generate_sales(spark: SparkSession, registros: int, first_day: dt.date, last_day: dt.date, semilla: int = 42) -> DataFrame:
    """``registros`` sales between two days as feed text, numbered from 1."""
    def draw(field: str, n: int) -> Column:
        """A whole number from 0 to n - 1."""
        return F.pmod(F.xxhash64(F.lit(semilla), F.col("registro"), F.lit(field)), F.lit(n))

    def pick(field: str, values: list) -> Column:
        return F.get(F.array(*values), draw(field, len(values)).cast("int"))

    items = [F.struct(F.lit(p).alias("producto"), F.lit(c).alias("categoria")) for c, products in PRODUCTS.items() for p in products]
    cents = 500 + draw("precio_unitario", 500_000)
    rows = spark.range(1, registros + 1).withColumnRenamed("id", "registro").select(
        "registro", F.date_add(F.lit(first_day), draw("fecha", (last_day - first_day).days + 1).cast("int")).alias("dia"),
        pick("producto", items).alias("item"), (1 + draw("cantidad", 10)).alias("cantidad"), cents.alias("centavos"),
        draw("cliente_id", CUSTOMERS).alias("cliente"), pick("region", [F.lit(r) for r in REGIONS]).alias("region"), draw("vendedor", SALESPEOPLE).alias("vendedor"))

    def money(cents: Column) -> Column:
        return (cents.cast("decimal(18,0)") / 100).cast("decimal(18,2)").cast("string")

    return rows.select(
        "registro", F.date_format("dia", "yyyy-MM-dd").alias("fecha"), "item.producto", "item.categoria", F.col("cantidad").cast("string").alias("cantidad"),
        money(F.col("centavos")).alias("precio_unitario"), money(F.col("centavos") * F.col("cantidad")).alias("total"),
        F.format_string("CLI-%05d", F.col("cliente") + 1).alias("cliente_id"), "region", F.format_string("Vendedor %02d", F.col("vendedor") + 1).alias("vendedor"))
