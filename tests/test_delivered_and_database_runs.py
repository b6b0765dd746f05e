"""Runs from folders of CSV files and into a database, and monthly revenue as streaming state."""

import os
import uuid

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salesflow import jobs
from salesflow.operators.baskets import products_bought_together
from salesflow.operators.cleaning import prepare_feed
from salesflow.operators.profile import file_day
from salesflow.operators.reports import category_month_revenue
from salesflow.operators.validation import is_valid
from salesflow.plans.etl import run_etl
from salesflow.schemas import DEDUPE_KEY
from salesflow.sources import tables
from salesflow.sources.delivered_csv import csv_feed, scan_csv_files
from salesflow.streaming.feed_stream import FeedStreamLayout, start_feed_stream, stored_clean
from salesflow.streaming.monthly_state import monthly_state, start_monthly_stream


def write_files(folder):
    """Made-up files: headers in other orders, a quoted line break, too many fields, a quote left open."""
    texts = {
        "b.csv": "﻿fecha,producto,extra\n2024-01-01,\"Cable, USB\",x\n\n2024-01-02,\"dos\nlíneas \"\"así\"\"\",y\n1,2,3,4\n2024-01-03\n",
        "a.csv": "producto,fecha\nMouse \"gris\",2024-02-01\r\n\"abierta,2024\nfin\n",
    }
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)


@pytest.mark.parametrize("split", ["128m", "17"])
def test_csv_files_are_read_alike_however_they_are_split(spark, scratch, split):
    write_files(scratch)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        got = [tuple(r)[:4] for r in scan_csv_files(spark, scratch).orderBy("file_name", "registro").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [("a.csv", 1, "2024-02-01\r", 'Mouse "gris"'), ("a.csv", 2, None, "abierta,2024\nfin"),
                   ("b.csv", 1, "2024-01-01", "Cable, USB"), ("b.csv", 2, "2024-01-02", 'dos\nlíneas "así"'), ("b.csv", 4, "2024-01-03", None)]


def test_feed_of_files_is_numbered_by_name_and_place(spark, scratch):
    write_files(scratch)
    rows = csv_feed(spark, scratch).orderBy("row_pos").collect()
    assert [(r.row_pos, r.source_file) for r in rows] == [(1, "a.csv"), (2, "a.csv"), (3, "b.csv"), (4, "b.csv"), (5, "b.csv")]
    with pytest.raises(Exception):
        scan_csv_files(spark, f"{scratch}/missing")


def test_missing_folder_fails_the_extract_stage_and_keeps_the_table(spark, scratch, small_dir):
    stores = jobs._stores(spark, small_dir, "missing-folder")
    with pytest.raises(Exception):
        run_etl(spark, lambda: csv_feed(spark, f"{scratch}/missing"), stores, "run1")
    events = stores.log.read().where("execution_id = 'run1'").orderBy("id").collect()
    assert [(r.stage, r.status) for r in events] == [("EXTRACT", "STARTED"), ("EXTRACT", "FAILED")] and stores.ventas.version() == 1


def test_monthly_state_for_any_batches_and_restarts(spark, scratch, small_dir):
    feed = tables.read_table(spark, small_dir, "ventas_raw").withColumn("month", F.date_format(file_day(), "yyyyMM"))
    table = feed.toArrow()
    parts = {month: table.filter(pc.equal(table["month"], month)).drop_columns("month") for month in set(table["month"].to_pylist())}
    expected = prepare_feed(feed).withColumn("valid", is_valid()).withColumn("day", file_day()).select(*DEDUPE_KEY, "row_pos", "total", "valid", "day").toPandas()
    want = {}
    seen = set()
    for r in expected[expected.valid].itertuples():
        end = r.fecha.to_period("M").end_time.date()
        late = (r.day - end).days > 30
        key = (r.fecha, r.producto, r.cantidad, r.precio_unitario, r.cliente_id)
        if not late and key in seen:
            continue
        month = (r.day.year, r.day.month) if late else (r.fecha.year, r.fecha.month)
        cell = want.setdefault(month, [0, 0.0, 0, 0.0])
        cell[2 * late] += 1
        cell[2 * late + 1] += r.total
        if not late:
            seen.add(key)
    for size, stops in ((40, 1), (9, 2)):
        landing, layout = os.path.join(scratch, f"in{size}"), FeedStreamLayout(os.path.join(scratch, f"out{size}"))
        os.makedirs(landing)
        months = sorted(parts)
        for k in range(stops):
            for i, month in enumerate(months[k * len(months) // stops:(k + 1) * len(months) // stops]):
                path = os.path.join(landing, f"{month}.parquet")
                pq.write_table(parts[month], path)
                os.utime(path, (1_700_000_000 + 1000 * k + i,) * 2)
            query = start_monthly_stream(spark, landing, layout, max_files_per_trigger=size)
            query.awaitTermination()
        got = {(r.anio, r.mes): list(r)[2:] for r in monthly_state(spark, layout).collect()}
        assert {k: [v[0], round(v[1], 2), v[2], round(v[3], 2)] for k, v in got.items()} == {
            k: [v[0], round(v[1], 2), v[2], round(v[3], 2)] for k, v in want.items()}
        # Closed months left the state with the keys of their sales.
        held = [sum(s["numRowsTotal"] for s in p["stateOperators"]) for p in query.recentProgress if p["stateOperators"]]
        assert held[-1] < sum(v[0] for v in want.values()) / 3


def test_stream_restarts_after_its_first_batch_died(spark, scratch, small_dir):
    layout = FeedStreamLayout(os.path.join(scratch, "out"))
    os.makedirs(os.path.join(scratch, "out", "keys", "batch=0", "_temporary"))
    start_feed_stream(spark, tables.table_pattern(small_dir, "ventas_raw"), layout).awaitTermination()
    assert stored_clean(spark, layout).count() == jobs.clean_sales(spark, small_dir).count()


def test_huge_baskets_are_paired_in_blocks(spark):
    rows = [("c1", "2024-01-01", f"p{i:02d}") for i in range(30)] + [("C1 ", "2024-01-01", "P00"), ("c2", "2024-01-01", "p01"), ("c2", "2024-01-01", "p02")]
    df = spark.createDataFrame(rows, "cliente_id string, fecha string, producto string")
    whole, cut = (sorted(products_bought_together(df, n).collect()) for n in (500, 4))
    assert whole == cut and len(whole) == 30 * 29 / 2
    assert {r.cestas for r in whole if (r.producto_a, r.producto_b) == ("p01", "p02")} == {2}


def test_generated_sales_grow_without_changing(spark, small_dir):
    few, many = (sorted(jobs.generate_sales(spark, small_dir, registros=n).repartition(3).collect()) for n in (50, 10_000))
    assert few == many[:50] and few != sorted(jobs.generate_sales(spark, small_dir, semilla=7, registros=50).collect())
    assert len({r.producto for r in many}) == 18 and len({r.region for r in many}) == 9
    assert all(round(float(r.precio_unitario) * int(r.cantidad), 2) == float(r.total) for r in many)


def test_a_category_has_one_name_in_all_months(spark):
    rows = [("2024-01-01", "Audio", 1, 2), ("2024-02-01", "audio", 1, 2), ("2024-02-01", "AUDIO ", 1, 3)]
    df = spark.createDataFrame(rows, "fecha string, categoria string, cantidad int, total int").withColumn("fecha", F.to_date("fecha"))
    assert [r.categoria for r in category_month_revenue(df).collect()] == ["AUDIO ", "AUDIO "]
