"""Exactly-once ingestion of delivered CSV files from a landing area.

The landing area receives Parquet files of raw lines (``file_name``,
``line_no``, ``line``), each holding whole delivered files. Each micro-batch
parses its delivered files as :mod:`salesflow.sources.csv_lines` does, drops
file names already taken by earlier batches, and writes one summary row per
new file (records, irregular records) plus the taken names, all under
``batch=n`` folders written with overwrite, so replays after a restart are
idempotent. The stream's checkpoint remembers which landing files were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.schemas import FEED_LINES_SCHEMA
from salesflow.session import exists
from salesflow.sources.csv_lines import parse_lines
from salesflow.streaming.feed_stream import FeedStreamLayout


def process_files_batch(batch: DataFrame, batch_id: int, layout: FeedStreamLayout) -> None:
    spark = batch.sparkSession
    names = batch.select("file_name").distinct()
    taken_path = layout.part("taken")
    if exists(spark, taken_path):
        taken = spark.read.schema("file_name string, batch bigint").parquet(taken_path).where(F.col("batch") < batch_id).select("file_name")
        names = names.join(taken, "file_name", "left_anti")
    lines = batch.join(names, "file_name", "left_semi")
    parsed = parse_lines(lines)
    summary = parsed.groupBy("file_name").agg(
        F.count_if(F.col("campos") <= F.col("esperados")).alias("registros"),
        F.count_if(F.col("campos") != F.col("esperados")).alias("irregulares"),
    )
    # Files whose only record is the header still count, with zeros.
    summary = names.join(summary, "file_name", "left").fillna({"registros": 0, "irregulares": 0})
    summary.write.mode("overwrite").parquet(f"{layout.part('files')}/batch={batch_id}")
    parsed.where(F.col("campos") != F.col("esperados")).select(
        "file_name", "registro", "campos", "esperados"
    ).write.mode("overwrite").parquet(f"{layout.part('ragged')}/batch={batch_id}")
    names.write.mode("overwrite").parquet(f"{taken_path}/batch={batch_id}")


def start_file_stream(spark: SparkSession, landing_dir: str, layout: FeedStreamLayout, glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    reader = spark.readStream.schema(FEED_LINES_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(landing_dir).writeStream.foreachBatch(
        lambda df, bid: process_files_batch(df, bid, layout)
    ).option("checkpointLocation", layout.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested_files(spark: SparkSession, layout: FeedStreamLayout) -> DataFrame:
    """One row per distinct file taken: its records and irregular records."""
    return spark.read.parquet(layout.part("files")).select(
        "file_name", F.col("registros").cast("bigint"), F.col("irregulares").cast("bigint")
    ).orderBy("file_name")
