"""Queries without one exact answer: checked against brute force or their error bounds."""

import datetime as dt
import json
import math
import os
import unicodedata

import pytest

from salesflow import jobs
from salesflow.sources import tables


def group_key(text):
    if text is None:
        return None
    stripped = "".join(ch for ch in unicodedata.normalize("NFD", text.rstrip(" ")) if not unicodedata.combining(ch))
    return stripped.lower()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def loaded(spark, data_dir):
    return tables.read_loaded(spark, data_dir).toPandas()


def test_reject_payload_parse_matches_python_json(spark, data_dir):
    got = {r["id"]: r for r in jobs.reject_payload_parse(spark, data_dir).collect()}
    for row in tables.read_rejected(spark, data_dir).collect():
        try:
            obj = json.loads(row["raw_data"])
        except ValueError:
            obj = None
        g = got[row["id"]]
        if not isinstance(obj, dict):
            assert all(g[c] is None for c in ["fecha", "producto", "cantidad"])
            continue
        ms = obj.get("fecha")
        want_date = (dt.date(1970, 1, 1) + dt.timedelta(days=ms // 86_400_000)) if isinstance(ms, int) else None
        assert g["fecha"] == want_date
        for c in ["producto", "categoria", "cliente_id", "region", "vendedor"]:
            assert g[c] == (obj.get(c) if isinstance(obj.get(c), str) else None)
        for c in ["cantidad", "precio_unitario", "total"]:
            v = obj.get(c)
            want = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
            assert g[c] == pytest.approx(want) if want is not None else g[c] is None


def test_approx_customers_within_five_percent(spark, data_dir, loaded):
    exact = loaded[loaded["cliente_id"].notna()].assign(
        rk=loaded["region"].map(group_key), ck=loaded["cliente_id"].map(group_key)
    ).groupby("rk")["ck"].nunique()
    for r in jobs.approx_customers_by_region(spark, data_dir).collect():
        assert abs(r["clientes_aprox"] - exact[group_key(r["region"])]) <= 0.05 * exact[group_key(r["region"])]


def test_approx_quantiles_within_rank_error(spark, data_dir, loaded):
    by_group = loaded.assign(k=loaded["categoria"].map(group_key)).groupby("k")["total"]
    for r in jobs.approx_ticket_quantiles(spark, data_dir).collect():
        values = sorted(by_group.get_group(group_key(r["categoria"])))
        n = len(values)
        assert r["filas"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            lo, hi = max(1, target - n // 100), min(n, target + n // 100)
            assert r[col] in values[lo - 1:hi]


def test_approx_top_products_bounds(spark, data_dir, loaded):
    units = loaded.assign(k=loaded["producto"].map(group_key)).groupby("k")["cantidad"].sum()
    total, tenth = units.sum(), sorted(units, reverse=True)[min(9, len(units) - 1)]
    rows = jobs.approx_top_products(spark, data_dir).collect()
    assert len(rows) == min(10, len(units))
    for r in rows:
        exact = units[group_key(r["producto"])]
        assert exact >= tenth - total / 1000 and abs(r["unidades_aprox"] - exact) <= 0.01 * exact


def test_customer_segments_cover_every_customer(spark, data_dir, loaded):
    seg = jobs.customer_segments(spark, data_dir).toPandas()
    assert set(seg["cliente_id"]) == set(loaded["cliente_id"].dropna())
    assert seg["segmento"].between(0, 3).all() and seg["segmento"].nunique() >= 2


def test_revenue_forecast_extends_each_category(spark, data_dir, loaded):
    rows = jobs.revenue_forecast(spark, data_dir).collect()
    groups = {group_key(c) for c in loaded["categoria"]}
    assert len(rows) == 3 * len(groups)
    last = max(loaded["fecha"])
    assert all((r["anio"], r["mes"]) > (last.year, last.month) for r in rows)


def test_price_anomalies_are_far_from_their_median(spark, data_dir):
    for r in jobs.price_anomaly_model(spark, data_dir).collect():
        if r["mad"]:
            assert r["puntaje"] > 3.5
        else:
            assert float(r["precio_unitario"]) != r["mediana"]


def test_segment_profile_sums_to_all_customers(spark, data_dir, loaded):
    rows = jobs.customer_segment_profile(spark, data_dir).collect()
    assert sum(r["clientes"] for r in rows) == loaded["cliente_id"].dropna().nunique()
