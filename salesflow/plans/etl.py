"""The whole run: extract, transform and load under one execution id.

The feed is read with a declared all-text schema; the grouped cleaning frame
(one row per duplicate group) is stored once in the shared work folder (so counters, clean rows
and rejects come from one computation and survive lost executors); the sales
table is replaced through a new version published only after its read-back
count matches; rejects and turned-away rows are appended; every stage event is
logged as it happens, and a failing stage is logged before the run fails.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators.conform import annotate_conform, conformed_rows, turned_away_rows
from salesflow.plans import clean as clean_plan
from salesflow.plans.jdbc import DatabaseStores
from salesflow.plans.load import RunLogger, reject_append, table_rows
from salesflow.plans.store import AppendTable, VersionedTable
from salesflow.session import stored

_log = logging.getLogger(__name__)

STAGE_ROWS_SCHEMA = (
    "etapa string, estado string, registros_entrada bigint, registros_salida bigint, rechazados bigint"
)


class EmptyFeedError(RuntimeError):
    """The feed has no rows; nothing is loaded and the sales table keeps its rows."""


class RunStopped(RuntimeError):
    """The run was stopped on request at a named point (used to rehearse recovery)."""


@dataclass
class Stores:
    """Where a run reads and writes: the sales table, the rejects and the run log."""

    ventas: VersionedTable
    rejected: AppendTable
    log: AppendTable

    def write_sales(self, conformed: DataFrame, run_time: dt.datetime) -> tuple[str, int]:
        """Write the table's next version, not visible yet."""
        return self.ventas.write_version(table_rows(conformed, run_time))

    def publish_sales(self, written: tuple[str, int], execution_id: str) -> int:
        """Make the written version the sales table; returns its rows."""
        return self.ventas.publish(*written, execution_id)


def open_stores(spark: SparkSession, root: str) -> Stores:
    """The three tables of a sales store under ``root``: sales table, rejects and run log."""
    from salesflow.plans.load import new_rejects, new_run_log

    return Stores(
        VersionedTable(spark, f"{root.rstrip('/')}/ventas"),
        new_rejects(spark, f"{root.rstrip('/')}/ventas_rejected"),
        new_run_log(spark, f"{root.rstrip('/')}/etl_log"),
    )


def ensure_tables(spark: SparkSession, root: str, recreate: bool = False) -> Stores:
    """Create the sales store's tables if absent; existing tables are left as they are.

    With ``recreate`` all three are empty afterwards, and ids start at 1 again.

    A new sales table starts with an empty first version, so readers always
    find a published version; the rejects and the run log start with no parts.
    """
    from salesflow.schemas import VENTAS_SCHEMA

    stores = open_stores(spark, root)
    if recreate or stores.ventas.current_path() is None:
        stores.ventas.replace(spark.createDataFrame([], VENTAS_SCHEMA))
    if recreate:
        stores.rejected.clear()
        stores.log.clear()
    return stores


def new_execution_id() -> str:
    return uuid.uuid4().hex[:8]


def run_etl(spark: SparkSession, feed: DataFrame | Callable[[], DataFrame], stores: Stores | DatabaseStores,
            execution_id: str | None = None, run_time: dt.datetime | None = None, stop_at: str | None = None) -> DataFrame:
    """Run the job over ``feed`` and return one row per stage with its counts.

    ``feed`` may be a function that opens it, so that a missing source fails the extract
    stage and is logged. ``stores`` are tables of files or of a database.

    ``stop_at`` ("TRANSFORM", "LOAD_WRITTEN" or "LOAD_PUBLISHED") stops the run
    at that point the way a crash would, without closing log rows.
    """
    execution_id = execution_id or new_execution_id()
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    log = RunLogger(stores.log, execution_id)
    stage = "EXTRACT"
    try:
        log.start(stage)
        feed = feed() if callable(feed) else feed
        n_feed = feed.count()
        if n_feed == 0:
            raise EmptyFeedError("the sales feed has no rows")
        log.complete(stage, n_feed)

        stage = "TRANSFORM"
        log.start(stage)
        if stop_at == "TRANSFORM":
            raise RunStopped(stage)
        groups = stored(clean_plan.sale_groups(feed, with_flags=False), "sale-groups")
        counts = groups.agg(
            F.count_if("_valid").alias("clean"),
            F.count_if(~F.col("_valid")).alias("rejected"),
            F.sum("_removed").alias("duplicates"),
        ).first()
        log.complete(stage, counts["clean"], counts["rejected"])

        stage = "LOAD"
        log.start(stage)
        fitted = annotate_conform(clean_plan.clean_rows(groups))
        written = stores.write_sales(conformed_rows(fitted), run_time)
        if stop_at == "LOAD_WRITTEN":
            raise RunStopped("LOAD_WRITTEN")
        # Whatever can fail comes before the new version is published.
        # These few rows are read several times, so they are found once.
        turned_away = stored(turned_away_rows(fitted), "turned-away")
        n_turned = turned_away.count()
        loaded = stores.publish_sales(written, execution_id)
        if stop_at == "LOAD_PUBLISHED":
            raise RunStopped("LOAD_PUBLISHED")
        all_rejects = clean_plan.reject_rows(groups).unionByName(turned_away)
        try:
            reject_append(stores.rejected, all_rejects, execution_id, run_time)
        except Exception as exc:  # the rejects are an audit aid; the load stands
            _log.warning("could not store the rejects of run %s: %s", execution_id, exc)
        log.complete(stage, loaded, n_turned)
    except RunStopped:
        raise
    except BaseException as exc:
        log.fail(stage, exc)
        raise
    rows = [
        ("EXTRACT", "COMPLETED", n_feed, n_feed, 0),
        ("TRANSFORM", "COMPLETED", n_feed, counts["clean"], counts["rejected"]),
        ("LOAD", "COMPLETED", counts["clean"], loaded, n_turned),
    ]
    return spark.createDataFrame(rows, STAGE_ROWS_SCHEMA)


def etl_main(spark: SparkSession, feed_path: str, stores, reader=None) -> DataFrame:
    """Command-line behaviour: check the feed, run, and report an exit status.

    Returns one row (estado, codigo_salida): COMPLETED 0, FAILED 1 (missing or
    empty feed, or any stage failing), FAILED 130 when cancelled by the user.
    ``stores`` may be a function that opens them, called only once the feed is
    known to exist, so a missing feed touches no table.
    """
    from salesflow.session import exists

    def status(estado: str, code: int) -> DataFrame:
        return spark.createDataFrame([(estado, code)], "estado string, codigo_salida int")

    if not exists(spark, feed_path):
        return status("FAILED", 1)
    try:
        if callable(stores):
            stores = stores()
        feed = reader(feed_path) if reader else spark.read.parquet(feed_path)
        run_etl(spark, feed, stores)
    except KeyboardInterrupt:
        return status("FAILED", 130)
    except Exception:
        _log.exception("the run failed")
        return status("FAILED", 1)
    return status("COMPLETED", 0)


def restart_unfinished(spark: SparkSession, feed: DataFrame, stores: Stores,
                       run_time: dt.datetime | None = None) -> list[str]:
    """Re-run the job if a run since the last completed load never finished loading.

    Returns the unfinished execution ids found. The new run replaces the
    sales table with a complete version; the stopped run's unpublished files
    were never visible.
    """
    from salesflow.operators.runlog import runs_to_restart

    log = stores.log.read()
    loaded = log.where("stage = 'LOAD' and status = 'COMPLETED'").agg(F.max("id")).first()[0] or 0
    since = log.where(F.col("id") > loaded)
    unfinished = [r["execution_id"] for r in runs_to_restart(since).select("execution_id").collect()]
    if unfinished:
        run_etl(spark, feed, stores, run_time=run_time)
    return unfinished
