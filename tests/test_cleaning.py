"""The cleaning job on a 12-row edge feed, under both presets.

The feed rows are made up for the test: each exercises one rule (padding,
ambiguous dates, junk numbers, null markers, duplicates after cleaning, times
of day, rounding ties, a missing region).
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesflow.operators import conform, reports
from salesflow.operators.cleaning import FAITHFUL, INTENDED, prepare_feed
from salesflow.operators.dedupe import dedupe_summary, keep_first
from salesflow.plans import clean as clean_plan

EDGE_ROWS = [
    ("2024-01-15", "Laptop HP", "Laptops", "2", "2500.00", "5000.00", "CLI-00001", "Lima Norte", "Ana"),
    ("2024-01-15", "  Laptop HP ", "Laptops", "-2", "2500.00", "1.00", "CLI-00001", "Cusco", "Luis"),
    ("03/04/2024", "Monitor LG", "Monitores", "1", "800.50", "", "CLI-00002", "LIMA SUR", "Ana"),
    ("13/04/2024", "Mouse Razer", "Periféricos", "-3", "99.90", "0", "", "lima-este", ""),
    ("sin fecha", "SSD Kingston", "Almacenamiento", "1", "200.00", "200.00", "CLI-00003", "Piura", "Eva"),
    ("", "SSD Kingston", "Almacenamiento", "1", "200.00", "200.00", "CLI-00003", "Piura", "Eva"),
    ("2024-02-01", "RAM Corsair", "Componentes", "0", "-5", "0", "CLI-00004", "Cusco", "Eva"),
    ("2024-02-02", "   ", "Componentes", "abc", "10", "10", "CLI-00004", "Cusco", "Eva"),
    ("2024-02-03", "NA", "Impresoras", "1", "450.00", "450.00", "CLI-00005", "Trujillo", "Eva"),
    ("2024-02-04 09:00:00", "Teclado Razer", "PERIFERICOS", "1", "1.015", "1.02", "CLI-00006", "Cusco", "Ana"),
    ("2024-02-04 17:30:00", "Teclado Razer", "Periféricos", "1", "1.015", "1.02", "CLI-00006", "Cusco", "Ana"),
    ("2024-02-05", "Webcam Logitech", "Periféricos", "2.5", "100", "250", "CLI-00007", "", "Ana"),
]
COLS = "fecha producto categoria cantidad precio_unitario total cliente_id region vendedor".split()


@pytest.fixture(scope="module")
def edge(spark):
    rows = [(i + 1, f"ventas_2024020{1 + i % 3}_t0001.csv", *r) for i, r in enumerate(EDGE_ROWS)]
    return spark.createDataFrame(rows, ["row_pos", "source_file", *COLS])


def stats_of(edge, options):
    return clean_plan.cleaning_stats(clean_plan.sale_groups(edge, options)).first().asDict()


def test_intended_counters(edge):
    s = stats_of(edge, INTENDED)
    assert s == {
        "original_count": 12,
        "strings_cleaned": 4,
        "dates_fixed": 1,
        "negatives_fixed": 2,
        "nulls_fixed": 8,
        "duplicates_removed": 2,
        "rejected": 4,
        "final_count": 6,
        "rejection_rate": pytest.approx(100 * 4 / 12),
    }


def test_faithful_counters(edge):
    s = stats_of(edge, FAITHFUL)
    assert (s["strings_cleaned"], s["nulls_fixed"], s["duplicates_removed"], s["rejected"], s["final_count"]) == (
        8, 4, 2, 3, 7
    )


def test_every_row_is_duplicate_reject_or_clean(edge):
    for options in (INTENDED, FAITHFUL):
        s = stats_of(edge, options)
        assert s["original_count"] == s["duplicates_removed"] + s["rejected"] + s["final_count"]


def test_reject_reasons_and_payload(edge):
    rej = {r["row_pos"]: r for r in clean_plan.reject_rows(clean_plan.sale_groups(edge)).collect()}
    assert {k: v["rejection_reason"] for k, v in rej.items()} == {
        5: "fecha_nula",
        7: "cantidad_invalida, precio_invalido",
        8: "cantidad_invalida, producto_vacio",
        9: "producto_vacio",
    }
    import json

    p = json.loads(rej[7]["raw_data"])
    assert set(p) == {"fecha", "producto", "categoria", "cantidad", "precio_unitario", "total", "cliente_id",
                      "region", "vendedor", "notas"}
    assert p["fecha"] == int(dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert p["cantidad"] == 0 and p["precio_unitario"] == -5 and p["notas"] is None


def test_clean_rows_intended(edge):
    clean = {r["row_pos"]: r for r in clean_plan.clean_rows(clean_plan.sale_groups(edge)).collect()}
    assert sorted(clean) == [1, 3, 4, 10, 11, 12]
    assert clean[3]["fecha"] == dt.date(2024, 4, 3) and clean[3]["region"] == "Lima Sur"
    assert clean[4]["cliente_id"] == "CLI-00000" and clean[4]["vendedor"] == "Sin asignar"
    assert clean[4]["region"] == "Lima-Este" and clean[4]["cantidad"] == 3.0
    assert clean[4]["total"] == pytest.approx(299.70)
    assert clean[10]["total"] == 1.01 and clean[12]["region"] is None


def test_clean_rows_faithful(edge):
    clean = {r["row_pos"]: r for r in clean_plan.clean_rows(clean_plan.sale_groups(edge, FAITHFUL)).collect()}
    assert sorted(clean) == [1, 3, 4, 9, 10, 11, 12]
    assert clean[3]["fecha"] == dt.date(2024, 3, 4)
    assert clean[4]["cliente_id"] == "nan" and clean[9]["producto"] == "nan" and clean[12]["region"] == "Nan"


def test_conform_turns_away_rows_without_region(edge):
    fitted = conform.annotate_conform(clean_plan.clean_rows(clean_plan.sale_groups(edge)))
    kept = {r["row_pos"]: r for r in conform.conformed_rows(fitted).collect()}
    away = {r["row_pos"]: r["rejection_reason"] for r in conform.turned_away_rows(fitted).collect()}
    assert sorted(kept) == [1, 3, 4, 10, 11] and away == {12: "region_nula"}
    assert kept[10]["precio_unitario"] == Decimal("1.02") and kept[10]["total"] == Decimal("1.01")
    assert sum(r["total"] for r in kept.values()) == Decimal("6102.22")


def test_category_report_merges_spellings(edge):
    fitted = conform.annotate_conform(clean_plan.clean_rows(clean_plan.sale_groups(edge)))
    rep = {r["categoria"]: r for r in reports.sales_by_category(conform.conformed_rows(fitted)).collect()}
    assert set(rep) == {"Laptops", "Monitores", "PERIFERICOS"}
    p = rep["PERIFERICOS"]
    assert (p["total_transacciones"], p["unidades_vendidas"], p["total_ventas"], p["ticket_promedio"]) == (
        3, 5, Decimal("301.72"), Decimal("100.573333")
    )


def test_file_quality_law(edge):
    rows = clean_plan.file_quality(edge).collect()
    assert sum(r["filas"] for r in rows) == 12
    for r in rows:
        assert r["filas"] == r["duplicadas"] + r["rechazadas"] + r["limpias"]
    assert sum(r["duplicadas"] for r in rows) == 2 and sum(r["limpias"] for r in rows) == 6


def test_keep_first_matches_brute_force_and_is_idempotent(edge):
    prepared = prepare_feed(edge)
    kept = keep_first(prepared)
    seen, expected = set(), []
    for r in sorted(prepared.collect(), key=lambda r: r["row_pos"]):
        k = tuple(r[c] for c in ["fecha", "producto", "cantidad", "precio_unitario", "cliente_id"])
        if k not in seen:
            seen.add(k)
            expected.append(r["row_pos"])
    assert sorted(r["row_pos"] for r in kept.collect()) == expected
    assert dedupe_summary(kept).where(F.col("removed") > 0).count() == 0


def test_result_does_not_depend_on_partitioning(edge):
    a = clean_plan.clean_rows(clean_plan.sale_groups(edge)).orderBy("row_pos").collect()
    b = clean_plan.clean_rows(clean_plan.sale_groups(edge.repartition(5).sortWithinPartitions(F.rand(3))))
    assert a == b.orderBy("row_pos").collect()


def test_hot_duplicate_key_holding_a_third_of_the_rows(spark, edge):
    # Made-up rows for the test: 600 repeats of the first edge row, spread over 40 files.
    hot = (
        spark.range(600)
        .select(
            (F.col("id") + 1000).alias("row_pos"),
            F.format_string("ventas_202403%02d_t0001.csv", (F.col("id") % 40) + 1).alias("source_file"),
            *[F.lit(v).alias(c) for c, v in zip(COLS, EDGE_ROWS[0])],
        )
    )
    filler = (
        spark.range(1200)
        .select(
            (F.col("id") + 5000).alias("row_pos"),
            F.lit("ventas_20240401_t0002.csv").alias("source_file"),
            F.lit("2024-04-01").alias("fecha"),
            F.concat(F.lit("Producto "), F.col("id").cast("string")).alias("producto"),
            F.lit("Redes").alias("categoria"),
            F.lit("1").alias("cantidad"),
            F.lit("10.00").alias("precio_unitario"),
            F.lit(None).cast("string").alias("total"),
            F.lit("CLI-00009").alias("cliente_id"),
            F.lit("Cusco").alias("region"),
            F.lit("Eva").alias("vendedor"),
        )
    )
    feed = edge.unionByName(hot).unionByName(filler)
    s = stats_of(feed, INTENDED)
    assert s["original_count"] == 1812
    assert s["duplicates_removed"] == 2 + 600 and s["final_count"] == 6 + 1200 and s["rejected"] == 4
    quality = {r["source_file"]: r for r in clean_plan.file_quality(feed).collect()}
    assert sum(r["duplicadas"] for r in quality.values()) == 602
    assert quality["ventas_20240301_t0001.csv"]["duplicadas"] == 15
    clean = clean_plan.clean_rows(clean_plan.sale_groups(feed))
    assert clean.where(F.col("producto") == "Laptop HP").collect()[0]["row_pos"] == 1
