"""Delivered sales CSV files of any header, read in splits.

The files are read as lines, a large one by many tasks. Where its split starts and the
order within the split place each line in its file, so quoted fields that hold line
breaks, the header and the record numbers carry over from split to split
(:mod:`salesflow.sources.csv_lines` does that for numbered lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.operators.numbering import dense_number
from salesflow.session import stored
from salesflow.sources.csv_lines import csv_scan


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, line`` of every line of the text files under ``path``.

    Only line feeds end lines. A missing path raises. The lines are stored first: Spark
    may cut the files otherwise when it reads them again, on a cluster that has grown.
    """
    read = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    lines = stored(read, "csv-lines")
    splits = lines.groupBy("file_name", "split").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file_name", "split", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first") + 1).alias("start"))
    return lines.join(starts, ["file_name", "split"]).select("file_name", (F.col("place") + F.col("start")).alias("line_no"), "line")


def scan_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Feed records of the files under ``path``, each bound to its own file's header.

    Records with more fields than their header are set aside.
    """
    return csv_scan(file_lines(spark, path))


def csv_feed(spark: SparkSession, path: str) -> DataFrame:
    """The files' records as a feed: ``row_pos`` numbers them by file name and place in the file."""
    records = stored(scan_csv_files(spark, path), "csv-records")
    placed = records.withColumn("_at", F.struct("file_name", "registro")).withColumnRenamed("file_name", "source_file")
    return dense_number(placed, "_at", "row_pos").drop("_at", "registro")
