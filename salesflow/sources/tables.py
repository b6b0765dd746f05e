"""Readers for the stored tables of the sales data model.

Every reader takes the folder that holds the tables (one Parquet dataset per
table, named after it) and returns a lazy DataFrame, so column pruning and
filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.schemas import FEED_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_pattern(data_dir: str, name: str) -> str:
    """A path pattern for streaming a table, be it one file or a folder of files.

    A plain path would have to be a folder for Spark's file stream.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, name: str = "ventas_raw") -> DataFrame:
    """The raw sales feed of ``data_dir`` with every feed field as text."""
    return declared_feed(read_table(spark, data_dir, name))


def declared_feed(df: DataFrame) -> DataFrame:
    """A raw feed projected to the declared all-text schema.

    The declared projection guarantees that no type inference leaks into
    values (leading zeros, digit-only dates); a feed without the optional
    ``notas`` column gets it as null.
    """
    cols = [F.col("row_pos").cast("bigint").alias("row_pos")]
    if "source_file" in df.columns:
        cols.append(F.col("source_file").cast("string").alias("source_file"))
    for c in FEED_COLUMNS:
        cols.append((F.col(c).cast("string") if c in df.columns else F.lit(None).cast("string")).alias(c))
    return df.select(*cols)


def read_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored sales table."""
    return read_table(spark, data_dir, "ventas_loaded")


def read_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ventas_rejected")


def read_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "etl_log")


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")
