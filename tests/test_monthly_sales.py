"""Sales in month folders: what a change touches, and totals that always equal a recount."""

import datetime as dt
import unicodedata
from decimal import Decimal as D

from salesflow import jobs

STAMP = dt.datetime(2025, 1, 1)
NEW = ("row_pos long, fecha date, producto string, categoria string, cantidad int, precio_unitario decimal(10,2), "
       "total decimal(12,2), cliente_id string, region string, vendedor string")


def sale(n, day, category="Hogar", customer="C1", region="Norte", product="P"):
    return n, day and dt.date.fromisoformat(day), product, category, 1, D(2), D(2), customer, region, "V"


def test_totals_of_the_merged_feed(spark, small_dir):
    totals = jobs.report_totals_update(spark, small_dir).collect()
    by_report = {}
    for r in totals:
        by_report.setdefault(r["informe"], []).append(r)
    assert len({sum(r["total_ventas"] for r in rows) for rows in by_report.values()}) == 1
    assert min(r["primera_venta"] for r in totals) >= dt.date(2024, 1, 1)
