"""Table writes: versions, appends, the whole run, retention, merges and JDBC."""

import datetime as dt
import uuid

import pytest

from salesflow import jobs
from salesflow.operators.runlog import runs_to_restart
from salesflow.sources import tables

RUN_TIME = dt.datetime(2026, 1, 5, 12, 0, 0)


@pytest.fixture(scope="module")
def conformed(spark, small_dir):
    return jobs.conform_schema(spark, small_dir).cache()


def test_ensure_tables_creates_once(spark, scratch):
    from salesflow.plans.etl import ensure_tables

    stores = ensure_tables(spark, f"{scratch}/store")
    assert stores.ventas.read().count() == 0 and stores.ventas.version() == 1
    again = ensure_tables(spark, f"{scratch}/store")
    assert again.ventas.version() == 1 and again.rejected.read().count() == 0


def test_command_line_exit_status(scratch, small_dir):
    import os
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = [sys.executable, "-m", "salesflow", "--store", f"{scratch}/store", "--master", "local[2]", "--feed"]
    ok = subprocess.run(run + [f"{small_dir}/ventas_raw.parquet"], cwd=repo, capture_output=True, text=True,
                        timeout=600)
    assert ok.returncode == 0 and ok.stdout.strip().endswith("COMPLETED 0")
    missing = subprocess.run(run + [f"{scratch}/no_feed.parquet"], cwd=repo, capture_output=True, text=True,
                             timeout=600)
    assert missing.returncode == 1


def test_missing_feed_touches_no_table(spark, scratch):
    from salesflow.plans.etl import etl_main

    opened = []
    out = etl_main(spark, f"{scratch}/missing.parquet", lambda: opened.append(1)).first()
    assert (out["estado"], out["codigo_salida"]) == ("FAILED", 1) and opened == []


def test_audit_timestamps_are_one_run_time(spark, small_dir, conformed):
    out = jobs.audit_timestamps(spark, small_dir, RUN_TIME)
    rows = out.collect()
    assert len(rows) == conformed.count()
    assert {(r["created_at"], r["updated_at"]) for r in rows} == {(RUN_TIME, RUN_TIME)}
    assert sorted(r["row_pos"] for r in rows) == sorted(r["row_pos"] for r in conformed.collect())
