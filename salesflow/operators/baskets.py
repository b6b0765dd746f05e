"""Products that customers buy on the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.operators.reports import group_labels
from salesflow.schemas import DEFAULT_CLIENTE
from salesflow.session import stored

# Products of a basket that are paired within one task; larger baskets are cut into blocks.
BLOCK_PRODUCTS = 500


def products_bought_together(sales: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Per pair of products: the baskets with both, with each, and the pair's lift.

    A basket is what a customer bought on one day, each product once; unknown customers
    and products are left out. The products of a large basket are dealt over blocks, and
    every two blocks meet in a group of their own, so no task pairs a whole huge basket.
    """
    known = sales.where(~F.col("cliente_id").isin(DEFAULT_CLIENTE, "nan") & (F.col("producto") != "nan"))
    bought = known.select("cliente_id", "fecha", "producto").distinct()
    bought = bought.join(group_labels(known, "cliente_id", "cliente"), "cliente_id").join(group_labels(known, "producto", "articulo"), "producto")
    items = stored(bought.select("cliente", "fecha", "articulo").distinct(), "basket-items")
    baskets = items.groupBy("cliente", "fecha").agg(F.ceil(F.count("*") / block_products).cast("int").alias("blocks"))
    total = baskets.agg(F.count("*")).scalar()
    large = baskets.where("blocks > 1")
    dealt = items.join(large, ["cliente", "fecha"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("articulo"), "blocks").cast("int"))
    # A block is the first of its pairs with itself and later ones, the second with itself and earlier ones.
    first = dealt.select("cliente", "fecha", F.col("articulo").alias("x"), F.col("own").alias("i"),
                         F.explode(F.sequence("own", F.col("blocks") - 1)).alias("j"))
    second = dealt.select("cliente", "fecha", F.col("articulo").alias("y"), F.explode(F.sequence(F.lit(0), "own")).alias("i"), F.col("own").alias("j"))
    met = first.join(second, ["cliente", "fecha", "i", "j"]).where((F.col("x") < F.col("y")) | ((F.col("i") < F.col("j")) & (F.col("x") != F.col("y"))))
    pairs = met.groupBy(F.least("x", "y").alias("producto_a"), F.greatest("x", "y").alias("producto_b")).agg(F.count("*").alias("cestas"))
    for side in ("a", "b"):
        alone = items.groupBy(F.col("articulo").alias(f"producto_{side}")).agg(F.count("*").alias(f"cestas_{side}"))
        pairs = pairs.join(alone, f"producto_{side}")
    lift = F.col("cestas").cast("double") * total / (F.col("cestas_a") * F.col("cestas_b"))
    return pairs.select("producto_a", "producto_b", "cestas", "cestas_a", "cestas_b", lift.alias("lift")).orderBy("producto_a", "producto_b")
