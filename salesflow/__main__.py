"""Command line: run the whole job over a feed and exit with its status.

    python -m salesflow --feed /data/ventas.csv --store /data/store

The feed is a CSV file with a header, a folder of them (``--format csv``), or a
Parquet dataset of raw feed rows (every field text, with ``row_pos``). The store
folder holds the sales table, the rejects and the run log; missing tables are
created. Exit status 0 when the run completed, 1 when the feed is missing or
empty or a stage failed, 130 when cancelled.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesflow", description="Clean and load a sales feed.")
    parser.add_argument("--feed", required=True, help="CSV file, folder of CSV files, or Parquet dataset of raw feed rows")
    parser.add_argument("--format", choices=["csv", "parquet"], help="of the feed; by default csv if its name ends so, else parquet")
    parser.add_argument("--multi-line", action="store_true", help="quoted CSV fields may hold line breaks")
    parser.add_argument("--store", required=True, help="folder of the sales table, rejects and run log")
    parser.add_argument("--recreate", action="store_true", help="empty the store's tables first")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    args = parser.parse_args(argv)

    from salesflow.plans.etl import ensure_tables, etl_main
    from salesflow.session import build_session
    from salesflow.sources.csv_files import numbered_feed_csv
    from salesflow.sources.tables import declared_feed

    is_csv = (args.format or ("csv" if args.feed.endswith(".csv") else "parquet")) == "csv"

    spark = build_session(args.master)
    try:
        status = etl_main(
            spark,
            args.feed,
            lambda: ensure_tables(spark, args.store, args.recreate),
            reader=lambda path: declared_feed(numbered_feed_csv(spark, path, args.multi_line) if is_csv else spark.read.parquet(path)),
        ).first()
        print(f"{status['estado']} {status['codigo_salida']}")
        return int(status["codigo_salida"])
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
