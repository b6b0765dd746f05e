"""CSV parsing from raw lines against Python's csv module, and stream restarts."""

import csv
import io
import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesflow import jobs
from salesflow.plans import clean as clean_plan
from salesflow.schemas import FEED_COLUMNS
from salesflow.sources import tables
from salesflow.sources.csv_files import numbered_feed_csv, read_feed_csv
from salesflow.sources.csv_lines import csv_scan, parse_lines, ragged_rows
from salesflow.streaming.feed_stream import FeedStreamLayout, reject_counts, start_feed_stream, stored_clean
from salesflow.streaming.file_once import ingested_files, start_file_stream


def brute_force_csv(lines: pd.DataFrame):
    """Parse each file with Python's csv reader; returns (records, ragged)."""
    records, ragged = {}, {}
    lines = lines.drop_duplicates(["file_name", "line_no"]).sort_values(["file_name", "line_no"])
    for name, part in lines.groupby("file_name"):
        text = "\n".join(part["line"])
        rows = [r for r in csv.reader(io.StringIO(text)) if r]
        header = [h.strip() for h in rows[0]]
        header[0] = header[0].lstrip("\ufeff")
        for i, fields in enumerate(rows[1:], start=1):
            if len(fields) != len(header):
                ragged[(name, i)] = (len(fields), len(header))
            if len(fields) <= len(header):
                bound = dict(zip(header, fields))
                records[(name, i)] = tuple((bound.get(c) or None) for c in FEED_COLUMNS)
    return records, ragged


def test_csv_scan_matches_python_csv(spark, small_dir):
    lines = tables.read_feed_lines(spark, small_dir)
    expected, expected_ragged = brute_force_csv(lines.toPandas())
    got = {(r["file_name"], r["registro"]): tuple(r[c] for c in FEED_COLUMNS) for r in csv_scan(lines).collect()}
    assert got == expected
    got_ragged = {(r["file_name"], r["registro"]): (r["campos"], r["esperados"]) for r in ragged_rows(lines).collect()}
    assert got_ragged == expected_ragged


def test_stray_quotes_and_empty_first_fields_match_python_csv(spark):
    # Made-up lines: quotes inside text, fields that open or close on other lines.
    pieces = ['"', ",", ",", "x", '""', '27" LG', " "]
    rng = random.Random(7)
    rows = []
    for f in range(40):
        rows.append((f"f{f}", 1, "fecha,producto,total"))
        rows += [(f"f{f}", n, "".join(rng.choices(pieces, k=rng.randint(0, 7)))) for n in range(2, 25)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = {(r["file_name"], r["registro"]): r["fields"] for r in parse_lines(lines, chunk_lines=5).collect()}
    want = {}
    for f in range(40):
        text = "\n".join(line for name, _, line in rows if name == f"f{f}")
        records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        want |= {(f"f{f}", i): r for i, r in enumerate(records[1:], 1)}
    assert got == want


@pytest.mark.parametrize("job", ["stream_reject_counts", "stream_file_once"])
def test_streams_read_tables_of_several_files(spark, scratch, small_dir, job):
    for name, key in (("ventas_raw", "row_pos"), ("feed_lines", "file_name")):
        tables.read_table(spark, small_dir, name).repartition(3, key).write.parquet(f"{scratch}/{name}.parquet")
    run = getattr(jobs, job)
    assert sorted(run(spark, scratch).collect()) == sorted(run(spark, small_dir).collect())


def test_csv_scan_small_chunks_give_the_same_records(spark, small_dir):
    from salesflow.sources.csv_lines import bind_columns, parse_lines

    lines = tables.read_feed_lines(spark, small_dir)
    a = bind_columns(parse_lines(lines).where("campos <= esperados"))
    b = bind_columns(parse_lines(lines, chunk_lines=7).where("campos <= esperados"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_csv_file_reader_keeps_text_and_order(spark, scratch):
    # Made-up file content for the test: padding, a quoted comma, a short row.
    path = os.path.join(scratch, "ventas_20240101_t0001.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("fecha,producto,categoria,cantidad,precio_unitario,total,cliente_id,region,vendedor\n")
        f.write('2024-01-01,"Cable, USB",Redes,007,1.50,,CLI-1, Lima ,Ana\n')
        f.write("2024-01-02,Mouse,Accesorios,1\n")
    df = read_feed_csv(spark, path, columns=FEED_COLUMNS[:-1], multi_line=True)
    rows = df.orderBy("row_pos").collect()
    assert [r["producto"] for r in rows] == ["Cable, USB", "Mouse"]
    assert rows[0]["cantidad"] == "007" and rows[0]["region"] == " Lima " and rows[1]["vendedor"] is None
    assert rows[0]["source_file"] == "ventas_20240101_t0001.csv"


def split_feed(spark, small_dir, target, parts):
    """Write the feed as several files in feed order, a delivered file never split."""
    feed = tables.read_feed(spark, small_dir).toPandas().sort_values("row_pos")
    files = list(dict.fromkeys(feed["source_file"]))
    chunk = -(-len(files) // parts)
    os.makedirs(target, exist_ok=True)
    for i in range(parts):
        names = set(files[i * chunk:(i + 1) * chunk])
        part = feed[feed["source_file"].isin(names)]
        part.to_parquet(os.path.join(target, f"part{i:03d}.parquet"), index=False)


def test_stream_ingest_equals_batch_job_across_batches_and_restarts(spark, scratch, small_dir):
    landing = os.path.join(scratch, "landing")
    split_feed(spark, small_dir, landing, 5)
    layout = FeedStreamLayout(os.path.join(scratch, "out"))
    start_feed_stream(spark, landing, layout, max_files_per_trigger=2).awaitTermination()
    start_feed_stream(spark, landing, layout, max_files_per_trigger=2).awaitTermination()
    got = stored_clean(spark, layout).orderBy("row_pos").collect()
    expected = jobs.clean_sales(spark, small_dir).orderBy("row_pos").collect()
    assert got == expected
    stream_counts = {r["codigo"]: r["filas"] for r in reject_counts(spark, layout).collect()}
    rejects = clean_plan.reject_rows(clean_plan.sale_groups(tables.read_feed(spark, small_dir)))
    batch_counts = {
        r["codigo"]: r["n"]
        for r in rejects.select(F.explode(F.split("rejection_reason", ", ")).alias("codigo"))
        .groupBy("codigo").agg(F.count("*").alias("n")).collect()
    }
    assert stream_counts == batch_counts


def test_keys_of_a_month_are_written_together(spark, scratch, small_dir):
    source, layout = os.path.join(scratch, "in"), FeedStreamLayout(os.path.join(scratch, "out"))
    tables.read_feed(spark, small_dir).repartition(3).write.parquet(source)
    start_feed_stream(spark, source, layout).awaitTermination()
    keys = spark.read.parquet(layout.part("keys"))
    files = keys.select("mes_clave", F.input_file_name().alias("file")).distinct()
    assert files.count() == files.select("mes_clave").distinct().count()


def test_replayed_batch_is_idempotent(spark, scratch, small_dir):
    from salesflow.streaming.feed_stream import process_batch

    layout = FeedStreamLayout(os.path.join(scratch, "out"))
    feed = tables.read_feed(spark, small_dir)
    process_batch(feed, 0, layout)
    process_batch(feed, 0, layout)
    assert stored_clean(spark, layout).count() == jobs.clean_sales(spark, small_dir).count()


@pytest.mark.parametrize("parts", [1, 3])
def test_file_stream_takes_each_file_once(spark, scratch, small_dir, parts):
    lines = tables.read_feed_lines(spark, small_dir).toPandas()
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    names = sorted(lines["file_name"].unique())
    for i in range(parts):
        sub = lines[lines["file_name"].isin(names[i::parts])]
        sub.to_parquet(os.path.join(landing, f"a{i}.parquet"), index=False)
    # A second delivery of the first file arrives later.
    lines[lines["file_name"] == names[0]].to_parquet(os.path.join(landing, "z_again.parquet"), index=False)
    layout = FeedStreamLayout(os.path.join(scratch, "out"))
    start_file_stream(spark, landing, layout, max_files_per_trigger=1).awaitTermination()
    got = {r["file_name"]: (r["registros"], r["irregulares"]) for r in ingested_files(spark, layout).collect()}
    expected, ragged = brute_force_csv(lines)
    want = {n: (sum(1 for k in expected if k[0] == n), sum(1 for k in ragged if k[0] == n)) for n in names}
    assert got == want


def test_csv_file_reader_multiline_and_long_rows(spark, scratch):
    # Made-up file content for the test: a quoted line break, then a row with an extra field.
    good = os.path.join(scratch, "good")
    os.makedirs(good)
    with open(os.path.join(good, "ventas_20240102_t0001.csv"), "w", encoding="utf-8") as f:
        f.write("fecha,producto,categoria,cantidad,precio_unitario,total,cliente_id,region,vendedor,notas\n")
        f.write('2024-01-02,Mouse,Accesorios,1,10.00,,CLI-1,Lima,Ana,"entrega\nen dos partes"\n')
        f.write("2024-01-03,Teclado,Accesorios,2,20.00,,CLI-2,Lima,Ana,\n")
    rows = read_feed_csv(spark, good, multi_line=True).orderBy("row_pos").collect()
    assert [r["producto"] for r in rows] == ["Mouse", "Teclado"]
    assert rows[0]["notas"] == "entrega\nen dos partes"
    bad = os.path.join(scratch, "bad")
    os.makedirs(bad)
    with open(os.path.join(bad, "ventas_20240104_t0001.csv"), "w", encoding="utf-8") as f:
        f.write("fecha,producto,categoria,cantidad,precio_unitario,total,cliente_id,region,vendedor,notas\n")
        f.write("2024-01-04,Mouse,Accesorios,1,10.00,,CLI-1,Lima,Ana,nota,extra\n")
    with pytest.raises(Exception):
        read_feed_csv(spark, bad).collect()


def test_feed_from_csv_cleans_like_the_feed_from_parquet(spark, scratch, small_dir):
    feed = tables.read_feed(spark, small_dir).toPandas().sort_values("row_pos")
    path = os.path.join(scratch, "ventas.csv")
    # The columns in another order, and none for notes.
    feed[[c for c in reversed(FEED_COLUMNS) if c != "notas"]].to_csv(path, index=False)
    columns = ["fecha", "producto", "categoria", "cantidad", "precio_unitario", "total", "cliente_id", "region", "vendedor"]
    from_csv = clean_plan.clean_rows(clean_plan.sale_groups(tables.declared_feed(numbered_feed_csv(spark, path, multi_line=True))))
    expected = jobs.clean_sales(spark, small_dir)
    assert from_csv.orderBy("row_pos").select(columns).collect() == expected.orderBy("row_pos").select(columns).collect()


def test_short_row_with_quoted_commas_is_no_long_row(spark, scratch):
    path = os.path.join(scratch, "ventas.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('fecha,producto,categoria\n2024-01-01,"a, b, c, ""d"", e"\n')
    assert [tuple(r)[:3] for r in read_feed_csv(spark, path).collect()] == [("2024-01-01", 'a, b, c, "d", e', None)]
