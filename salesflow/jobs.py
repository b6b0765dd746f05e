"""Runnable jobs: each reads the tables in a folder and returns a DataFrame.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds the
tables of the sales data model as Parquet datasets (``ventas_raw.parquet``,
``ventas_loaded.parquet``, ``ventas_rejected.parquet``, ``etl_log.parquet``,
``feed_lines.parquet``), and returns a lazy DataFrame. Jobs that write tables
write them under the session's checkpoint folder and return what they read
back; the library modules they call take explicit locations instead.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators import approx, baskets, cleaning, conform, customers, deliveries, profile, rejects, reports, runlog
from salesflow.operators.cleaning import FAITHFUL, INTENDED
from salesflow.operators.dedupe import dedupe_summary, repeated_groups
from salesflow.operators.numbering import dense_number
from salesflow.operators.validation import is_valid, payload, reason_text
from salesflow.plans import clean as clean_plan
from salesflow.session import stored
from salesflow.sources import tables

_log = logging.getLogger(__name__)

# ---------------------------------------------------------------- feed steps


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_feed(spark, data_dir)


def _prepared(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return cleaning.prepare_feed(_feed(spark, data_dir), **kw)


def csv_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed with missing-value markers turned into nulls."""
    from salesflow.schemas import FEED_COLUMNS

    return cleaning.csv_null_tokens(_feed(spark, data_dir)).select("row_pos", *FEED_COLUMNS)


def _tokens_trimmed(spark, data_dir):
    return cleaning.trim_strings(cleaning.csv_null_tokens(_feed(spark, data_dir)))


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five text columns with outer white space removed."""
    return _tokens_trimmed(spark, data_dir).select(
        "row_pos", "producto", "categoria", "region", "vendedor", "cliente_id"
    )


def title_case_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region names after trimming, in standard capitalisation."""
    return cleaning.title_case_region(_tokens_trimmed(spark, data_dir)).select("row_pos", "region")


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale date parsed from its several formats; unreadable text is null."""
    return cleaning.parse_dates(cleaning.csv_null_tokens(_feed(spark, data_dir))).select("row_pos", "fecha")


def truncate_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed sale date without its time of day."""
    df = cleaning.parse_dates(cleaning.csv_null_tokens(_feed(spark, data_dir)))
    return cleaning.truncate_to_date(df).select("row_pos", "fecha")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and unit price converted to numbers; malformed text is null."""
    df = cleaning.coerce_numeric(cleaning.csv_null_tokens(_feed(spark, data_dir)))
    return df.select("row_pos", "cantidad", "precio_unitario")


def abs_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute quantities and whether each was negative."""
    df = cleaning.coerce_numeric(cleaning.csv_null_tokens(_feed(spark, data_dir)))
    return cleaning.abs_quantity(df, flag="was_negative").select("row_pos", "cantidad", "was_negative")


def recompute_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line totals recomputed from quantity and price, rounded to cents."""
    df = cleaning.abs_quantity(cleaning.coerce_numeric(cleaning.csv_null_tokens(_feed(spark, data_dir))))
    return cleaning.recompute_total(df).select("row_pos", "total")


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salesperson and customer with the fill-in values for missing ones."""
    return cleaning.fill_defaults(_tokens_trimmed(spark, data_dir)).select("row_pos", "vendedor", "cliente_id")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null cells per feed column after conversion and before fill-in."""
    return profile.null_profile(_prepared(spark, data_dir, fill=False))


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per group of repeated sales: the kept position and copies removed."""
    return dedupe_summary(_prepared(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of at least two repeated sales with size, files and key values."""
    return repeated_groups(_prepared(spark, data_dir))


def validate_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared row marked valid or not by the four sale rules."""
    return _prepared(spark, data_dir).select("row_pos", is_valid().alias("valido"))


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid prepared rows with the list of rules they break."""
    return _prepared(spark, data_dir).where(~is_valid()).select("row_pos", reason_text().alias("rejection_reason"))


def reject_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid prepared rows serialised as JSON objects."""
    return _prepared(spark, data_dir).where(~is_valid()).select("row_pos", payload(_feed(spark, data_dir).columns).alias("raw_data"))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows of the feed (intended preset)."""
    return clean_plan.clean_rows(clean_plan.sale_groups(_feed(spark, data_dir), INTENDED, with_flags=False))


def clean_sales_faithful(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows as earlier loads produced them ('nan' text, month-first dates)."""
    return clean_plan.clean_rows(clean_plan.sale_groups(_feed(spark, data_dir), FAITHFUL, with_flags=False))


def clean_sales_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the cleaning job sets aside, once per repeated bad row."""
    return clean_plan.reject_rows(clean_plan.sale_groups(_feed(spark, data_dir), INTENDED, with_flags=False))


def clean_sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job's counters and rejection rate."""
    return clean_plan.cleaning_stats(clean_plan.sale_groups(_feed(spark, data_dir), INTENDED, with_flags=True))


def file_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: duplicates, rejects and clean rows."""
    return clean_plan.file_quality(_feed(spark, data_dir), INTENDED)


def _conformed(spark: SparkSession, data_dir: str):
    return conform.conform_schema(clean_sales(spark, data_dir))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows fitted to the sales table's types and limits."""
    return _conformed(spark, data_dir)[0]


def overlength_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean values too long for the sales table's text columns."""
    return conform.overlength_values(clean_sales(spark, data_dir))


def surrogate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free ids in feed order for the rows to be loaded."""
    return dense_number(conform_schema(spark, data_dir).select("row_pos")).select("row_pos", "id")


def audit_timestamps(spark: SparkSession, data_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Creation and update time of each row of one load (one value per run)."""
    ts = F.lit(run_time or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    return conform_schema(spark, data_dir).select("row_pos", ts.alias("created_at"), ts.alias("updated_at"))


def feed_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category revenue straight from the raw feed, nothing stored."""
    return reports.sales_by_category(conform_schema(spark, data_dir))


def late_rows(spark: SparkSession, data_dir: str, dias: int = 7) -> DataFrame:
    """Feed rows dated more than ``dias`` days before their file's day."""
    df = cleaning.truncate_to_date(cleaning.parse_dates(cleaning.csv_null_tokens(_feed(spark, data_dir))))
    return profile.late_rows(df, dias)


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, non-null values and supported type of each feed column."""
    return profile.source_profile(cleaning.csv_null_tokens(_feed(spark, data_dir)))


# -------------------------------------------------------- stored sales table


def _loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_loaded(spark, data_dir)


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue summary per category group, largest revenue first."""
    return reports.sales_by_category(_loaded(spark, data_dir))


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and distinct customers per region group, largest revenue first."""
    return reports.sales_by_region(_loaded(spark, data_dir))


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales and revenue, newest month first."""
    return reports.sales_by_month(_loaded(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales count, units and revenue per sale day."""
    return reports.daily_revenue(_loaded(spark, data_dir))


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales count, revenue and mean sale per day of the week (1 Monday .. 7 Sunday)."""
    return reports.weekday_revenue(_loaded(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with the previous calendar month's revenue and the change in percent."""
    return reports.monthly_growth(_loaded(spark, data_dir))


def revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with its year-to-date running total."""
    return reports.revenue_running_total(_loaded(spark, data_dir))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, units and revenue per product group, largest revenue first."""
    return reports.revenue_by_product(_loaded(spark, data_dir))


def revenue_by_salesperson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salesperson groups ranked by revenue, with sales and distinct customers."""
    return reports.revenue_by_salesperson(_loaded(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k customer groups with the most revenue, ties at the cut included."""
    return reports.top_customers(_loaded(spark, data_dir), k)


def category_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, units and revenue per category group and month."""
    return reports.category_month_revenue(_loaded(spark, data_dir))


def region_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per region and category group, with each category's share of its region."""
    return reports.region_category_revenue(_loaded(spark, data_dir))


def salesperson_region_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each salesperson group's revenue per region group and its share of the region."""
    return reports.salesperson_region_share(_loaded(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the category, region and monthly reports add up to the table's revenue."""
    return reports.revenue_reconciliation(_loaded(spark, data_dir))


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category groups stored under several spellings, with every spelling."""
    return reports.category_spelling_variants(_loaded(spark, data_dir))


def product_price_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest, highest and mean unit price per product group and month."""
    return reports.product_price_by_month(_loaded(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten rows with the smallest id."""
    return reports.preview_rows(_loaded(spark, data_dir))


def load_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the stored sales table."""
    return reports.load_row_count(_loaded(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return customers.customer_rfm(_loaded(spark, data_dir), as_of)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active customers per first-purchase cohort and month offset."""
    return customers.customer_cohorts(_loaded(spark, data_dir))


def active_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buying customers per month and how many bought for the first time."""
    return customers.active_customers_by_month(_loaded(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers grouped into segments by recency, frequency and spend (k-means)."""
    return customers.customer_segments(_loaded(spark, data_dir))


def customer_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean recency, frequency and spend of each customer segment."""
    return customers.segment_profile(customer_segments(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str, umbral: float = 50.0) -> DataFrame:
    """Sales whose unit price is more than ``umbral`` percent away from the product's median."""
    return approx.price_outliers(_loaded(spark, data_dir), umbral)


def approx_customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sales and approximate distinct customers per region group."""
    return approx.approx_customers_by_region(_loaded(spark, data_dir))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the line total per category group."""
    return approx.approx_ticket_quantiles(_loaded(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten product groups with the most units, from one aggregation pass."""
    return approx.approx_top_products(_loaded(spark, data_dir))


# -------------------------------------------------------- run log and rejects


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary line per recorded run: outcome, timing and record counts."""
    return runlog.run_history(tables.read_run_log(spark, data_dir))


def failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed stage events with their error."""
    return runlog.failed_runs(tables.read_run_log(spark, data_dir))


def runs_to_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that never finished loading, failed or stopped."""
    return runlog.runs_to_restart(tables.read_run_log(spark, data_dir))


def stage_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, nearest-rank p50 and p95 and maximum duration per stage."""
    return runlog.stage_duration_stats(tables.read_run_log(spark, data_dir))


def duplicate_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-log rows written more than once, with their ids."""
    return runlog.duplicate_log_rows(tables.read_run_log(spark, data_dir))


def rejection_rate_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejection rate per run and the rejects actually stored for it."""
    return runlog.rejection_rate_by_run(tables.read_run_log(spark, data_dir), tables.read_rejected(spark, data_dir))


def reject_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each rejection rule fired, in how many runs, and alone."""
    return rejects.reject_reason_breakdown(tables.read_rejected(spark, data_dir))


def recurring_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows that came back in at least two runs."""
    return rejects.recurring_rejects(tables.read_rejected(spark, data_dir))


def reject_payload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed columns from the JSON copy of each rejected row."""
    return rejects.reject_payload_parse(tables.read_rejected(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """Trend forecast of the next months' revenue per category group."""
    return approx.revenue_forecast(_loaded(spark, data_dir), horizon)


def price_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales priced unusually for their product under a median/MAD model."""
    return approx.price_anomaly_model(_loaded(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that customers buy on the same day, with their lift."""
    return baskets.products_bought_together(_loaded(spark, data_dir))


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a store's daily file never arrived."""
    return deliveries.delivery_gaps(_feed(spark, data_dir))


def revenue_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each month's revenue arrives in later months' files."""
    return deliveries.revenue_arrival_delay(_feed(spark, data_dir))


def sent_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line totals as each store sent them against quantity times price."""
    return deliveries.sent_total_check(_feed(spark, data_dir))


def generate_sales(spark: SparkSession, data_dir: str, semilla: int = 42, registros: int | None = None) -> DataFrame:
    """A synthetic feed over the days of the stored sales table, and as large unless ``registros`` says otherwise."""
    from salesflow.sources.generated import generate_sales as generate

    n, first, last = _loaded(spark, data_dir).agg(F.count("*"), F.min("fecha"), F.max("fecha")).first()
    today = dt.date.today()
    return generate(spark, n if registros is None else registros, first or today, last or today, semilla)


# ------------------------------------------------------------------ writers


def _stores(spark: SparkSession, data_dir: str, name: str):
    """Fresh table locations under the shared work folder, starting from the given tables.

    The stored sales table, rejects and run log of ``data_dir`` are registered
    as the first version or part of each location (by path, without copying),
    so a job's writes never touch the folder it was given.
    """
    from salesflow.plans.etl import Stores
    from salesflow.plans.load import new_rejects, new_run_log
    from salesflow.plans.store import VersionedTable
    from salesflow.session import work_path

    root = work_path(spark, name)
    stores = Stores(
        VersionedTable(spark, f"{root}/ventas"),
        new_rejects(spark, f"{root}/ventas_rejected"),
        new_run_log(spark, f"{root}/etl_log"),
    )
    stores.ventas.register(tables.table_path(data_dir, "ventas_loaded"))
    stores.rejected.register(tables.table_path(data_dir, "ventas_rejected"))
    stores.log.register(tables.table_path(data_dir, "etl_log"))
    return stores


def _fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's clean rows with what the sales table makes of them, stored.

    A load reads it twice, for the rows that fit and for those turned away.
    """
    return stored(conform.annotate_conform(clean_sales(spark, data_dir)), "fitted-sales")


def _run_time(run_time: dt.datetime | None) -> dt.datetime:
    return run_time or dt.datetime.now(dt.timezone.utc)


def full_refresh_load(spark: SparkSession, data_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Replace the sales table with the feed's conformed rows; returns the table read back."""
    from salesflow.plans.etl import EmptyFeedError, new_execution_id
    from salesflow.plans.load import full_refresh_load as refresh

    feed = _feed(spark, data_dir)
    if feed.isEmpty():
        raise EmptyFeedError("the sales feed has no rows")
    stores = _stores(spark, data_dir, "full_refresh_load")
    fitted = _fitted(spark, data_dir)
    run_time = _run_time(run_time)
    execution_id = new_execution_id()
    refresh(stores.ventas, conform.conformed_rows(fitted), run_time, execution_id)
    _keep_turned_away(stores.rejected, fitted, run_time, execution_id)
    return stores.ventas.read()


def _keep_turned_away(rejected, fitted: DataFrame, run_time: dt.datetime, execution_id: str | None = None) -> None:
    """Store the rows that do not fit the sales table; the load stands if that fails."""
    from salesflow.plans.etl import new_execution_id
    from salesflow.plans.load import reject_append as append_rejects

    try:
        append_rejects(rejected, conform.turned_away_rows(fitted), execution_id or new_execution_id(), run_time)
    except Exception as exc:
        _log.warning("could not store the rows turned away: %s", exc)


def reject_append(spark: SparkSession, data_dir: str, execution_id: str | None = None,
                  run_time: dt.datetime | None = None) -> DataFrame:
    """Append the feed's rejects to the rejects table; returns the table afterwards."""
    from salesflow.plans.etl import new_execution_id
    from salesflow.plans.load import reject_append as append_rejects

    stores = _stores(spark, data_dir, "reject_append")
    append_rejects(stores.rejected, clean_sales_rejects(spark, data_dir), execution_id or new_execution_id(),
                   _run_time(run_time))
    return stores.rejected.read()


def etl_run(spark: SparkSession, data_dir: str, execution_id: str | None = None,
            run_time: dt.datetime | None = None) -> DataFrame:
    """The whole run over the feed; one row per stage with its counts."""
    from salesflow.plans.etl import run_etl

    stores = _stores(spark, data_dir, "etl_run")
    return run_etl(spark, _feed(spark, data_dir), stores, execution_id, _run_time(run_time))


def load_csv_folder(spark: SparkSession, data_dir: str, folder: str, execution_id: str | None = None,
                    run_time: dt.datetime | None = None) -> DataFrame:
    """The sales table of ``data_dir`` after a whole run over the CSV files in ``folder``."""
    from salesflow.plans.etl import run_etl
    from salesflow.sources.delivered_csv import csv_feed

    stores = _stores(spark, data_dir, "load_csv_folder")
    run_etl(spark, lambda: csv_feed(spark, folder), stores, execution_id, _run_time(run_time))
    return stores.ventas.read().drop("created_at", "updated_at")


def run_log_append(spark: SparkSession, data_dir: str, execution_id: str | None = None) -> DataFrame:
    """The run log after one run over the feed."""
    from salesflow.plans.etl import run_etl

    stores = _stores(spark, data_dir, "run_log_append")
    run_etl(spark, _feed(spark, data_dir), stores, execution_id)
    # Counts are stored as bigint; the log is handed out with int columns.
    counts = {c: F.col(c).try_cast("int") for c in ("records_processed", "records_rejected")}
    return stores.log.read().withColumns(counts)


def etl_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """Command-line behaviour over the feed in ``data_dir``: exit status of a run."""
    from salesflow.plans.etl import etl_main as main

    return main(spark, tables.table_path(data_dir, "ventas_raw"), lambda: _stores(spark, data_dir, "etl_main"),
                reader=lambda p: tables.read_feed(spark, data_dir))


def etl_restart(spark: SparkSession, data_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """A run stopped after writing (before publishing), then recovery; the table afterwards."""
    from salesflow.plans.etl import RunStopped, restart_unfinished, run_etl

    stores = _stores(spark, data_dir, "etl_restart")
    feed = _feed(spark, data_dir)
    run_time = _run_time(run_time)
    try:
        run_etl(spark, feed, stores, run_time=run_time, stop_at="LOAD_WRITTEN")
    except RunStopped:
        pass
    restart_unfinished(spark, feed, stores, run_time=run_time)
    return stores.ventas.read().drop("created_at", "updated_at")


def _monthly_sales(spark: SparkSession, data_dir: str, name: str):
    """A copy of the stored sales table in month folders, under the shared work folder."""
    from salesflow.plans.monthly import MonthlySales
    from salesflow.session import work_path

    sales = MonthlySales(spark, work_path(spark, name))
    sales.create(_loaded(spark, data_dir))
    return sales


def retention_purge(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The sales table after deleting sales older than two years before ``as_of``."""
    sales = _monthly_sales(spark, data_dir, "retention_purge")
    _log.info(sales.purge(as_of))
    return sales.read()


def report_totals_update(spark: SparkSession, data_dir: str, as_of: dt.date | str = "2026-01-01",
                         run_time: dt.datetime | None = None) -> DataFrame:
    """Stored report totals after the feed was merged into the sales table and old sales were purged."""
    sales = _monthly_sales(spark, data_dir, "report_totals_update")
    _merge_feed(spark, data_dir, sales, "report_totals_update", run_time)
    _log.info(sales.purge(as_of))
    return sales.totals()


def repair_stored_sales(spark: SparkSession, data_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """The sales table after missing text that was stored as the word nan is repaired."""
    from salesflow.plans.etl import new_execution_id
    from salesflow.plans.maintenance import repair_stored_sales as repair

    stores = _stores(spark, data_dir, "repair_stored_sales")
    repair(stores.ventas, stores.rejected, _run_time(run_time), new_execution_id())
    return stores.ventas.read()


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets the three tables up, first keeping what exists, then empty; the rows of each after both."""
    from salesflow.plans.etl import ensure_tables as ensure

    root = _stores(spark, data_dir, "ensure_tables").ventas.root.rpartition("/")[0]

    def tables_of(recrear: bool) -> dict[str, DataFrame]:
        stores = ensure(spark, root, recrear)
        return {"ventas": stores.ventas.read(), "etl_log": stores.log.read(), "ventas_rejected": stores.rejected.read()}

    before, after = tables_of(False), tables_of(True)
    rows = [(name, len(df.columns), before[name].count(), df.count()) for name, df in after.items()]
    return spark.createDataFrame(rows, "tabla string, columnas int, filas bigint, filas_recreada bigint")


def _merge_feed(spark: SparkSession, data_dir: str, sales, name: str, run_time: dt.datetime | None) -> None:
    fitted, run_time = _fitted(spark, data_dir), _run_time(run_time)
    sales.upsert(conform.conformed_rows(fitted), run_time)
    _keep_turned_away(_stores(spark, data_dir, name).rejected, fitted, run_time)


def incremental_upsert_load(spark: SparkSession, data_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """The sales table after merging the feed's conformed rows by sale key."""
    sales = _monthly_sales(spark, data_dir, "incremental_upsert_load")
    _merge_feed(spark, data_dir, sales, "incremental_upsert_load", run_time)
    return sales.read()


def month_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month-partitioned sales table after refreshing the feed's months."""
    from salesflow.plans import maintenance
    from salesflow.session import work_path

    path = work_path(spark, "month_partition_refresh")
    maintenance.write_month_partitioned(_loaded(spark, data_dir).select(*maintenance.LOAD_COLUMNS), path)
    fitted = _fitted(spark, data_dir)
    maintenance.refresh_months(conform.conformed_rows(fitted), path)
    _keep_turned_away(_stores(spark, data_dir, "month_partition_refresh").rejected, fitted, _run_time(None))
    return maintenance.read_month_partitioned(spark, path)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale keys whose row counts differ between the stored table and a new load."""
    from salesflow.plans.maintenance import snapshot_diff as diff

    return diff(_loaded(spark, data_dir), conform_schema(spark, data_dir))


def report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the three report views over the stored table; rows and revenue of each."""
    from salesflow.plans.maintenance import publish_report_views, report_view_summary

    sales = _stores(spark, data_dir, "report_views").ventas
    publish_report_views(spark, sales.read())
    sales.follow("ventas")
    return report_view_summary(spark)


def db_batch_load(spark: SparkSession, data_dir: str, url: str | None = None,
                  table: str = "VENTAS") -> DataFrame:
    """Load the conformed rows into a database table in committed batches; rows read back.

    Without ``url`` the target is an in-memory embedded Derby database that
    only this process sees.
    """
    import uuid

    from salesflow.plans import jdbc

    props = {}
    if url is None:
        url, props = jdbc.private_database(f"salesflow_{uuid.uuid4().hex[:12]}")
    jdbc.ensure_sales_table(spark, url, table, props)
    fitted = _fitted(spark, data_dir)
    jdbc.batch_load(conform.conformed_rows(fitted), url, table, props)
    _keep_turned_away(_stores(spark, data_dir, "db_batch_load").rejected, fitted, _run_time(None))
    return jdbc.read_back(spark, url, table, props)


def etl_db_run(spark: SparkSession, data_dir: str, execution_id: str | None = None, url: str | None = None,
               props: dict | None = None) -> DataFrame:
    """The whole run ending in a database; the rows it put into each table, read back.

    Without ``url`` the target is an in-memory database that only this process sees.
    """
    import uuid

    from salesflow.plans import jdbc
    from salesflow.plans.etl import new_execution_id, run_etl

    if url is None:
        url, props = jdbc.private_database(f"salesflow_{uuid.uuid4().hex[:12]}")
    execution_id = execution_id or new_execution_id()
    database = jdbc.open_database(spark, url, props)
    run_etl(spark, _feed(spark, data_dir), database, execution_id)
    return database.rows_of_run(execution_id)


# ------------------------------------------------------------ delivered files


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV files (as raw lines) parsed into feed records by header name."""
    from salesflow.sources.csv_lines import csv_scan as scan

    return scan(tables.read_feed_lines(spark, data_dir))


def csv_ragged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV records whose field count differs from their header's."""
    from salesflow.sources.csv_lines import ragged_rows

    return ragged_rows(tables.read_feed_lines(spark, data_dir))


# ---------------------------------------------------------------- streaming


def _run_feed_stream(spark: SparkSession, data_dir: str, name: str):
    from salesflow.session import work_path
    from salesflow.streaming.feed_stream import FeedStreamLayout, start_feed_stream

    layout = FeedStreamLayout(work_path(spark, name))
    query = start_feed_stream(spark, tables.table_pattern(data_dir, "ventas_raw"), layout)
    query.awaitTermination()
    return layout


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows stored by the streaming ingestion of the feed."""
    from salesflow.streaming.feed_stream import stored_clean

    return stored_clean(spark, _run_feed_stream(spark, data_dir, "stream_feed_ingest"))


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly on-time revenue and late-row counts from the streamed feed."""
    from salesflow.streaming.feed_stream import monthly_revenue

    return monthly_revenue(spark, _run_feed_stream(spark, data_dir, "stream_monthly_revenue"))


def stream_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per rule from the streamed feed."""
    from salesflow.streaming.feed_stream import reject_counts

    return reject_counts(spark, _run_feed_stream(spark, data_dir, "stream_reject_counts"))


def stream_file_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV files ingested once each, with their record counts."""
    from salesflow.session import work_path
    from salesflow.streaming.feed_stream import FeedStreamLayout
    from salesflow.streaming.file_once import ingested_files, start_file_stream

    layout = FeedStreamLayout(work_path(spark, "stream_file_once"))
    start_file_stream(spark, tables.table_pattern(data_dir, "feed_lines"), layout).awaitTermination()
    return ingested_files(spark, layout)
