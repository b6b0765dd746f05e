"""Numbering rows in order when neighbouring ranges are joined at run time."""

from pyspark.sql import functions as F

from salesflow.operators.numbering import dense_number


def test_joined_ranges_keep_the_order(spark):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    rows = spark.range(0, 60_000, 3, 6).select(F.col("id").alias("row_pos"), F.sha2(F.col("id").cast("string"), 256).alias("filler"))
    used = spark.conf.get(key)
    try:
        for size in ("300KB", "64MB"):
            spark.conf.set(key, size)
            numbered = dense_number(rows.orderBy(F.xxhash64("row_pos")), start=5)
            assert numbered.count() == 20_000
            assert numbered.where(F.col("id") != F.col("row_pos") / 3 + 5).isEmpty()
    finally:
        spark.conf.set(key, used)


def test_numbered_rows_are_read_from_stored_columns(spark):
    numbered = dense_number(spark.range(20).select(F.col("id").alias("row_pos"), F.lit("x").alias("text")))
    plan = numbered.select("id")._jdf.queryExecution().optimizedPlan().toString()
    assert "parquet" in plan and "LogicalRDD" not in plan and "text" not in plan.split("Relation")[0]
