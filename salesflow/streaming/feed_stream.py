"""Continuous ingestion of the sales feed with Structured Streaming.

The feed is read as a file stream; each micro-batch is cleaned with the same
row-level steps as the batch job, and ``foreachBatch`` writes its outputs:

* the clean rows and the rejects of the batch;
* the duplicate keys the batch introduced (so later batches drop repeats of
  rows that arrived earlier);
* per-month revenue partials (on-time count and revenue, late count) and
  per-code reject counts.

Every output of batch ``n`` goes to its own ``batch=n`` folder written with
overwrite, and batch ``n`` only consults keys of batches before ``n``. So when
Spark replays a batch after a failure (the checkpoint records progress), the
replay rewrites the same folders with the same content: each row is stored
exactly once however the stream is cut into batches or restarted.

The stored keys are partitioned by batch and by sale month, and a batch reads
only the months it touches (late rows reach back a few months at most), so
the anti-join never scans the whole key history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators.cleaning import INTENDED, CleaningOptions
from salesflow.operators.profile import file_day
from salesflow.operators.validation import payload, reason_text
from salesflow.plans.clean import CLEAN_COLUMNS, sale_groups
from salesflow.schemas import DEDUPE_KEY, RAW_FEED_SCHEMA
from salesflow.session import exists, stored

DEFAULT_LATENESS_DAYS = 30


@dataclass
class FeedStreamLayout:
    """Folders of a feed stream's outputs under one root."""

    root: str

    def part(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.part("_checkpoint")


MONTH_KEY = "mes_clave"
KEYS_SCHEMA = (f"fecha timestamp_ntz, producto string, cantidad double, precio_unitario double, cliente_id string, batch bigint, {MONTH_KEY} string")


def _month_key() -> Column:
    """Sale month of a key ('none' for a missing date): the stored keys' partition column."""
    return F.coalesce(F.date_format("fecha", "yyyy-MM"), F.lit("none"))


def _seen_keys(spark: SparkSession, layout: FeedStreamLayout, batch_id: int, months: list[str]) -> DataFrame | None:
    """Keys stored by earlier batches, read only from the months this batch touches.

    The keys are partitioned by sale month, so the filter prunes whole folders:
    a batch reads the history of its own months, not the whole history.
    """
    path = layout.part("keys")
    if not exists(spark, path) or not months:
        return None
    # A stopped first batch leaves the folder without files, which have no schema to read.
    seen = spark.read.schema(KEYS_SCHEMA).parquet(path).where((F.col("batch") < batch_id) & F.col(MONTH_KEY).isin(months))
    return seen.drop("batch")


def _anti_join_keys(rows: DataFrame, seen: DataFrame, key=DEDUPE_KEY) -> DataFrame:
    r, s = rows.alias("r"), seen.alias("s")
    cond = F.col(f"r.{MONTH_KEY}") == F.col(f"s.{MONTH_KEY}")
    for k in key:
        cond = cond & F.col(f"r.{k}").eqNullSafe(F.col(f"s.{k}"))
    return r.join(s, cond, "left_anti")


def process_batch(batch: DataFrame, batch_id: int, layout: FeedStreamLayout,
                  options: CleaningOptions = INTENDED, lateness_days: int = DEFAULT_LATENESS_DAYS) -> None:
    """Clean one micro-batch and write its outputs idempotently."""
    spark = batch.sparkSession
    # All outputs come from the first row of each group of repeated sales, so these are found once.
    firsts = stored(sale_groups(batch, options, with_flags=False).withColumn(MONTH_KEY, _month_key()), "stream-batch")
    # The months of one batch are bounded by the feed's calendar span.
    months = [r[0] for r in firsts.select(MONTH_KEY).distinct().collect()]
    seen = _seen_keys(spark, layout, batch_id, months)
    kept = firsts if seen is None else stored(_anti_join_keys(firsts, seen), "stream-batch")
    clean = kept.where("_valid").withColumn("fecha", F.col("fecha").cast("date"))
    clean.select(*CLEAN_COLUMNS, "source_file").write.mode("overwrite").parquet(
        f"{layout.part('clean')}/batch={batch_id}"
    )
    rejects = kept.where(~F.col("_valid")).select(
        "row_pos", payload(kept.columns).alias("raw_data"), reason_text().alias("rejection_reason")
    )
    rejects.write.mode("overwrite").parquet(f"{layout.part('rejects')}/batch={batch_id}")
    # A row is late only when its file's day is known and more than the bound after it.
    late = F.coalesce(F.datediff(file_day(), F.col("fecha")) > lateness_days, F.lit(False))
    monthly = clean.groupBy(F.year("fecha").alias("anio"), F.month("fecha").alias("mes")).agg(
        F.count_if(~late).alias("total_transacciones"),
        F.sum(F.when(~late, F.col("total"))).alias("total_ventas"),
        F.count_if(late).alias("tardias"),
    )
    monthly.write.mode("overwrite").parquet(f"{layout.part('monthly')}/batch={batch_id}")
    codes = rejects.select(F.explode(F.split("rejection_reason", ", ")).alias("codigo"))
    codes.groupBy("codigo").agg(F.count(F.lit(1)).alias("filas")).write.mode("overwrite").parquet(
        f"{layout.part('reject_codes')}/batch={batch_id}"
    )
    # Rows of a month are brought together first, so that not every task writes a file for every month.
    keys = kept.select(*DEDUPE_KEY, MONTH_KEY).hint("rebalance", F.col(MONTH_KEY))
    keys.write.mode("overwrite").partitionBy(MONTH_KEY).parquet(f"{layout.part('keys')}/batch={batch_id}")


def start_feed_stream(spark: SparkSession, source_dir: str, layout: FeedStreamLayout, glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      lateness_days: int = DEFAULT_LATENESS_DAYS):
    """Start the ingestion stream over the Parquet files in ``source_dir``.

    Files should arrive in feed order and each should hold whole delivered
    files. Returns the running query; with ``available_now`` it stops once
    every file present has been processed.
    """
    reader = spark.readStream.schema(RAW_FEED_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, layout, lateness_days=lateness_days))
        .option("checkpointLocation", layout.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stored_clean(spark: SparkSession, layout: FeedStreamLayout) -> DataFrame:
    """All clean rows stored so far."""
    return spark.read.parquet(layout.part("clean")).select(*CLEAN_COLUMNS)


def stored_rejects(spark: SparkSession, layout: FeedStreamLayout) -> DataFrame:
    return spark.read.parquet(layout.part("rejects")).drop("batch")


def monthly_revenue(spark: SparkSession, layout: FeedStreamLayout) -> DataFrame:
    """Running monthly revenue of on-time rows and the count of late rows."""
    parts = spark.read.parquet(layout.part("monthly"))
    return parts.groupBy("anio", "mes").agg(
        F.sum("total_transacciones").cast("bigint").alias("total_transacciones"),
        F.coalesce(F.sum("total_ventas"), F.lit(0.0)).cast("double").alias("total_ventas"),
        F.sum("tardias").cast("bigint").alias("tardias"),
    ).select(F.col("anio").cast("int"), F.col("mes").cast("int"), "total_transacciones", "total_ventas",
             "tardias").orderBy("anio", "mes")


def reject_counts(spark: SparkSession, layout: FeedStreamLayout) -> DataFrame:
    """Running count of rejected rows per rule."""
    parts = spark.read.parquet(layout.part("reject_codes"))
    return parts.groupBy("codigo").agg(F.sum("filas").cast("bigint").alias("filas")).orderBy("codigo")
