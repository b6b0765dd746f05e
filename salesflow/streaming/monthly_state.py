"""Monthly revenue as streaming state that is dropped when a month closes.

Files arrive by their day. A month closes ``espera`` days after its last day; a sale that
arrives later is late and counts in the month of its file. So every row belongs to one
month that is still open when it arrives, and the moment that month closes is the row's
event time.

Sales may be dated far ahead, so the closing times seen do not tell how far time has come.
A second input does: a clock that reads only the files' days, of which no row goes on. Of
several watermarks the smallest counts, so no month closes before the files have reached
its closing time. Spark then drops what it remembers of the month: the keys
that tell repeated sales, and the totals, which are written as final at that moment. The
totals of months still open are read from the state itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators.cleaning import prepare_feed
from salesflow.operators.profile import file_day
from salesflow.operators.validation import is_valid
from salesflow.schemas import DEDUPE_KEY, RAW_FEED_SCHEMA
from salesflow.session import exists
from salesflow.streaming.feed_stream import DEFAULT_LATENESS_DAYS, FeedStreamLayout

MEASURES = ["total_transacciones", "total_ventas", "tardias", "ventas_tardias"]
KINDS = ["bigint", "double", "bigint", "double"]


def monthly_totals(feed: DataFrame, espera: int = DEFAULT_LATENESS_DAYS) -> DataFrame:
    """``cierre`` and the measures of every month, from a stream of raw feed rows.

    On-time sales count once however often they are repeated; late ones count each time,
    since the keys of their month are gone. Rows of files without a day are left out.
    """
    def closing(day: Column) -> Column:
        return F.date_add(F.last_day(day), espera).cast("timestamp")

    rows = prepare_feed(feed).withColumn("llegada", file_day().cast("timestamp")).withColumn("cierre_propio", closing(F.col("fecha").cast("date")))
    rows = rows.withColumn("tardia", F.col("cierre_propio") < F.col("llegada"))
    month = F.when(F.col("tardia"), closing(F.col("llegada").cast("date"))).otherwise(F.col("cierre_propio"))
    rows = rows.select(
        *DEDUPE_KEY, "total", "tardia", F.when(F.col("tardia"), F.col("row_pos")).alias("fila_tardia"),
        F.when(is_valid() & F.col("llegada").isNotNull(), month).alias("cierre"))
    rows = rows.withWatermark("cierre", "0 seconds")
    clock = feed.select(file_day().cast("timestamp").alias("llegada")).where(F.col("llegada").isNotNull()).withWatermark("llegada", "0 seconds")
    nothing = clock.where("llegada < timestamp'0001-01-01'").select(F.col("llegada").alias("cierre"))
    # Filters on event times stay above the watermarks, and above the parsing, which they would repeat below.
    rows = rows.where(F.col("cierre").isNotNull()).unionByName(nothing, allowMissingColumns=True)
    once = rows.dropDuplicates(["cierre", *DEDUPE_KEY, "fila_tardia"])
    on_time, late = F.when(~F.col("tardia"), F.col("total")), F.when(F.col("tardia"), F.col("total"))
    return once.groupBy("cierre").agg(*[f(v).alias(c) for c, f, v in zip(MEASURES, (F.count, F.sum) * 2, (on_time, on_time, late, late))])


def start_monthly_stream(spark: SparkSession, source_dir: str, layout: FeedStreamLayout, espera: int = DEFAULT_LATENESS_DAYS,
                         max_files_per_trigger: int | None = None, glob: str = "*.parquet"):
    """Process every file that has arrived and stop; started again, it goes on from there.

    Files must come in the order of their days (by modification time). Closed months go to
    ``closed``; rows of files without a day are set aside in ``undated``.
    """
    reader = spark.readStream.schema(RAW_FEED_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(source_dir)
    undated = feed.where(file_day().isNull()).writeStream.option("checkpointLocation", f"{layout.checkpoint}_undated")
    undated.trigger(availableNow=True).start(layout.part("undated"), format="parquet").awaitTermination()
    totals = monthly_totals(feed, espera).writeStream.outputMode("append").option("checkpointLocation", layout.checkpoint)
    return totals.trigger(availableNow=True).start(layout.part("closed"), format="parquet")


def open_months(spark: SparkSession, layout: FeedStreamLayout) -> DataFrame:
    """``cierre`` and the measures of the months that the state still holds."""
    state = spark.read.format("statestore").option("operatorId", 0).load(layout.checkpoint)
    # What the state keeps of counts and sums is named alike, so the measures are told by their order.
    named = "struct<" + ", ".join(f"{c}: {kind}" for c, kind in zip(MEASURES, KINDS)) + ">"
    return state.select(F.col("key.cierre").alias("cierre"), F.col("value").cast(named).alias("value")).select("cierre", "value.*")


def monthly_state(spark: SparkSession, layout: FeedStreamLayout, espera: int = DEFAULT_LATENESS_DAYS) -> DataFrame:
    """The measures of every calendar month, closed or open, 0 where there is nothing."""
    months = open_months(spark, layout)
    if exists(spark, layout.part("closed")):
        months = months.union(spark.read.schema(months.schema).parquet(layout.part("closed")))
    day = F.date_sub(F.col("cierre").cast("date"), espera)
    return months.select(F.year(day).alias("anio"), F.month(day).alias("mes"),
                         *[F.coalesce(F.col(c), F.lit(0)).cast(k).alias(c) for c, k in zip(MEASURES, KINDS)]).orderBy("anio", "mes")
