"""Analytics over the run log: run summaries, failures, restarts, durations.

Log rows written twice (equal in every column but ``id``) count once; they
are folded with one aggregation on all content columns, keeping the smallest
id, before anything else looks at the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTENT_COLUMNS = [
    "execution_id",
    "stage",
    "status",
    "records_processed",
    "records_rejected",
    "error_message",
    "started_at",
    "completed_at",
    "duration_seconds",
]


def distinct_log(log: DataFrame) -> DataFrame:
    """One row per distinct log content, with the smallest and largest id of its copies."""
    return log.groupBy(*CONTENT_COLUMNS).agg(F.min("id").alias("id"), F.max("id").alias("_last_id"))


def _is(stage: str | None, status: str) -> Column:
    cond = F.col("status") == status
    return cond & (F.col("stage") == stage) if stage else cond


def _value_of(stage: str, status: str, col: str) -> Column:
    return F.max(F.when(_is(stage, status), F.col(col)))


def run_history(log: DataFrame) -> DataFrame:
    """One line per run: start, end, outcome, last stage, counts and duration."""
    d = distinct_log(log)
    out = d.groupBy("execution_id").agg(
        F.min("started_at").alias("inicio"),
        F.max("completed_at").alias("fin"),
        F.count_if(_is(None, "FAILED")).alias("_failed"),
        F.count_if(_is("LOAD", "COMPLETED")).alias("_loaded"),
        F.max_by("stage", "_last_id").alias("ultima_etapa"),
        _value_of("EXTRACT", "COMPLETED", "records_processed").alias("entrada"),
        _value_of("TRANSFORM", "COMPLETED", "records_rejected").alias("rechazados"),
        _value_of("LOAD", "COMPLETED", "records_processed").alias("cargados"),
        F.sum("duration_seconds").cast("decimal(20,3)").alias("duracion"),
    )
    estado = F.when(F.col("_failed") > 0, "FAILED").when(F.col("_loaded") > 0, "COMPLETED").otherwise("STOPPED")
    return out.select(
        "execution_id", "inicio", "fin", estado.alias("estado"), "ultima_etapa",
        F.col("entrada").cast("int").alias("entrada"),
        F.col("rechazados").cast("int").alias("rechazados"),
        F.col("cargados").cast("int").alias("cargados"),
        "duracion",
    ).orderBy("inicio", "execution_id")


def failed_runs(log: DataFrame) -> DataFrame:
    """Every FAILED log row with the stage and error it reported."""
    return (
        distinct_log(log)
        .where(F.col("status") == "FAILED")
        .select("execution_id", "stage", "error_message", "started_at", "completed_at", "duration_seconds")
        .orderBy("started_at", "execution_id")
    )


def runs_to_restart(log: DataFrame) -> DataFrame:
    """Runs without a COMPLETED LOAD row: failed or stopped part-way."""
    d = distinct_log(log)
    out = d.groupBy("execution_id").agg(
        F.count_if(_is("LOAD", "COMPLETED")).alias("_loaded"),
        F.count_if(_is(None, "FAILED")).alias("_failed"),
        F.max_by("stage", "_last_id").alias("ultima_etapa"),
        F.max("started_at").alias("_s"),
        F.max("completed_at").alias("_c"),
    )
    return out.where(F.col("_loaded") == 0).select(
        "execution_id",
        "ultima_etapa",
        F.when(F.col("_failed") > 0, "FAILED").otherwise("STOPPED").alias("estado"),
        F.greatest("_s", "_c").alias("ultimo_evento"),
    ).orderBy("execution_id")


def stage_duration_stats(log: DataFrame) -> DataFrame:
    """Per stage over COMPLETED rows: count, mean, nearest-rank p50 and p95, max.

    ``percentile_disc`` keeps a value-to-count map per group and merges it
    map-side, so a stage holding a third of all rows costs its distinct
    durations, not its rows.
    """
    d = distinct_log(log).where((F.col("status") == "COMPLETED") & F.col("duration_seconds").isNotNull())
    return (
        d.groupBy("stage")
        .agg(
            F.count(F.lit(1)).alias("ejecuciones"),
            F.avg(F.col("duration_seconds").cast("double")).alias("duracion_media"),
            F.expr("percentile_disc(0.5) within group (order by duration_seconds)").alias("_p50"),
            F.expr("percentile_disc(0.95) within group (order by duration_seconds)").alias("_p95"),
            F.max("duration_seconds").alias("duracion_max"),
        )
        .select(
            "stage",
            "ejecuciones",
            "duracion_media",
            F.col("_p50").cast("decimal(10,3)").alias("duracion_p50"),
            F.col("_p95").cast("decimal(10,3)").alias("duracion_p95"),
            F.col("duracion_max").cast("decimal(10,3)").alias("duracion_max"),
        )
        .orderBy("stage")
    )


def duplicate_log_rows(log: DataFrame) -> DataFrame:
    """Groups of log rows equal in every column but id, with their ids."""
    return (
        log.groupBy(*CONTENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copias"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("copias") >= 2)
        .select("execution_id", "stage", "status", "started_at", "copias", "ids")
        .orderBy("execution_id", "started_at")
    )


def rejection_rate_by_run(log: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rejection rate of each run with a COMPLETED TRANSFORM row, and its stored rejects."""
    d = distinct_log(log)
    runs = d.groupBy("execution_id").agg(
        F.count_if(_is("TRANSFORM", "COMPLETED")).alias("_t"),
        _value_of("EXTRACT", "COMPLETED", "records_processed").alias("registros"),
        _value_of("TRANSFORM", "COMPLETED", "records_rejected").alias("rechazados"),
    ).where(F.col("_t") > 0)
    stored = rejected.groupBy("execution_id").agg(F.count(F.lit(1)).alias("guardados"))
    out = runs.join(stored, "execution_id", "left")
    tasa = F.when(
        F.col("registros").isNotNull() & (F.col("registros") != 0),
        F.col("rechazados").cast("double") * 100.0 / F.col("registros").cast("double"),
    )
    return out.select(
        "execution_id",
        F.col("registros").cast("int").alias("registros"),
        F.col("rechazados").cast("int").alias("rechazados"),
        tasa.alias("tasa"),
        F.coalesce(F.col("guardados"), F.lit(0)).cast("bigint").alias("guardados"),
    ).orderBy("execution_id")
