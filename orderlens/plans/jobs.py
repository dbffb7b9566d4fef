"""Ready-made jobs over a data folder holding the four raw tables as `<name>.parquet`.

Each job takes a SparkSession and the folder, reads the raw tables, cleans
what it needs and returns one DataFrame. Jobs that write (cleaned tables,
reports, a streaming sink, a whole run) write into a new folder under the
session's shared ``spark.checkpoint.dir`` and return what they wrote. Tables for
other programs go to the store in the session's warehouse folder. Report jobs use the end date 2025-06-30, the checks the moment 2026-01-01 00:00:00.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as q
from ..operators import checks, cleaning, customer_keys, periods, sales, synth
from ..session import scratch_path
from ..sources.schemas import CLEAN_SCHEMAS
from ..sources.sinks import (integrity_report_lines, read_integrity_report, write_and_read_back_csv,
                             write_clean_tables, write_flagged_keys, write_integrity_report)
from ..sources.store import default_store, save_tables, saved_tables
from ..sources.tables import ShopTables, raw_table_counts, read_raw_tables
from ..streaming import read_order_totals, start_order_totals
from ..streaming import stream_clean_orders as _stream_clean_orders
from . import catalog as cat
from . import pipeline

CHECK_MOMENT = dt.datetime(2026, 1, 1)
REPORT_END = dt.date(2025, 6, 30)
REPORT_KIND = "monthly"


def _raw(spark: SparkSession, data_dir: str) -> ShopTables:
    return read_raw_tables(spark, data_dir)


def _clean(spark: SparkSession, data_dir: str) -> ShopTables:
    return cleaning.clean_tables(_raw(spark, data_dir))


def _sold(spark: SparkSession, data_dir: str) -> ShopTables:
    """Cleaned tables with all raw order lines, for queries that join lines to cleaned orders anyway.

    The join drops the orphan lines, so dropping them first would only read the orders once more.
    """
    raw = _raw(spark, data_dir)
    return replace(cleaning.clean_tables(raw), order_lines=raw.order_lines)


def _report_window() -> periods.PeriodBounds:
    return periods.period_bounds(REPORT_KIND, REPORT_END)


# --- reading, cleaning and the integrity report -------------------------------------------------

def read_raw_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read from each raw table with declared schemas."""
    return raw_table_counts(_raw(spark, data_dir))


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cleaned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned orders, written as a table beside the number of rows dropped for a missing customer key."""
    raw, out = _raw(spark, data_dir), scratch_path(spark, "orders")
    dropped = raw.orders.agg(F.count_if(F.coalesce("customer_id", F.lit("")) == "").alias("missing_customer_ids"))
    dropped.write.parquet(os.path.join(out, "dropped_rows"))
    return _stored(cleaning.clean_orders(raw.orders), os.path.join(out, "orders"))


def cleaned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned products, written as a table."""
    return _stored(_clean(spark, data_dir).products, scratch_path(spark, "products"))


def cleaned_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned customers, written as a table."""
    return _stored(_clean(spark, data_dir).customers, scratch_path(spark, "customers"))


def cleaned_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned order lines, written as a table beside the number of orphan lines dropped."""
    raw, out = _raw(spark, data_dir), scratch_path(spark, "order-lines")
    orders = cleaning.clean_orders(raw.orders)
    cleaning.orphan_order_ids(raw.order_lines, orders).write.parquet(os.path.join(out, "orphan_order_ids"))
    return _stored(cleaning.clean_order_lines(raw.order_lines, orders), os.path.join(out, "order_lines"))


def drop_missing_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_missing_customer_keys(_raw(spark, data_dir).orders)


def normalize_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_order_dates(_raw(spark, data_dir).orders)


def drop_unparsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_unparsed_dates(cleaning.normalize_order_dates(_raw(spark, data_dir).orders))


def flag_invalid_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.flag_invalid_emails(_raw(spark, data_dir).customers)


def count_return_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.count_return_lines(_raw(spark, data_dir).order_lines)


def orphan_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return cleaning.orphan_order_ids(raw.order_lines, cleaning.clean_orders(raw.orders))


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.line_revenues(_raw(spark, data_dir).order_lines)


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight integrity counts, written as text lines too."""
    out = scratch_path(spark, "integrity")
    report = _stored(cleaning.integrity_report(_raw(spark, data_dir)), os.path.join(out, "counts"))
    write_integrity_report(report, os.path.join(out, "integrity_report"))
    return report


def flagged_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.flagged_keys(_raw(spark, data_dir))


def quarantine_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order and order line that cleaning drops, with the reason; the whole rows are written as two tables."""
    raw, out = _raw(spark, data_dir), scratch_path(spark, "quarantine")
    orders = _stored(cleaning.dropped_orders(raw.orders), os.path.join(out, "orders"))
    lines = _stored(cleaning.dropped_order_lines(raw.order_lines, raw.orders, cleaning.clean_orders(raw.orders)),
                    os.path.join(out, "order_lines"))
    return orders.select(F.lit("orders").alias("table_name"), F.col("order_id").alias("row_key"), "reason", "bad_value") \
        .union(lines.select(F.lit("order_lines"), "item_id", "reason", "bad_value"))


def reconcile_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer meant by every order, also where the key is written differently."""
    raw = _raw(spark, data_dir)
    return customer_keys.reconcile_customer_keys(raw.orders, raw.customers)


def clean_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.clean_all_tables(spark, data_dir, scratch_path(spark, "clean"))


def load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned tables, then load them by name into the store in the warehouse and count what was loaded."""
    clean_dir = scratch_path(spark, "load")
    write_clean_tables(_clean(spark, data_dir), clean_dir)
    return pipeline.load_tables(spark, clean_dir, default_store(spark))


def load_tables_missing_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tables, then try four loads that each lack one input; none may replace anything.

    Returns the input that each error names and the rows of every stored table after it.
    The other three inputs are empty, so a replaced table would show.
    """
    load_tables(spark, data_dir)
    store, rows = default_store(spark), []
    for absent in pipeline.LOADED_NAMES:
        partial = scratch_path(spark, "partial-load")
        for name, table in _empty_tables(spark).items():
            if name != absent:
                table.write.parquet(os.path.join(partial, name))
        try:
            pipeline.load_tables(spark, partial, store)
            named = None
        except pipeline.MissingInputs as error:
            named = ", ".join(pipeline.LOADED_NAMES[n] for n in error.names)
        saved = saved_tables(spark, store)
        rows += [(pipeline.LOADED_NAMES[absent], t, named, _count(saved[t])) for t in pipeline.LOADED_NAMES.values()]
    return spark.createDataFrame(rows, "absent_input string, table_name string, named_in_error string, row_count bigint")


def _empty_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Cleaned tables without rows."""
    return {name: spark.createDataFrame([], schema) for name, schema in CLEAN_SCHEMAS.items()}


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the cleaned tables and the results of all catalog queries under their names, for other programs."""
    clean_dir = scratch_path(spark, "catalog")
    write_clean_tables(_clean(spark, data_dir), clean_dir)
    return pipeline.refresh_catalog(spark, clean_dir, default_store(spark))


def build_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide sales table, saved for other programs in one folder per month."""
    t, store = _sold(spark, data_dir), default_store(spark)
    save_tables(spark, store, {"sales": sales.sales(t.products, t.customers, t.orders, t.order_lines)}, {"sales": "order_month"})
    return saved_tables(spark, store)["sales"]


def write_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_and_read_back_csv(_clean(spark, data_dir).orders, scratch_path(spark, "orders-csv"))


def write_integrity_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report's lines and, as a table of their own, the flagged keys; return the lines read back."""
    raw, out = _raw(spark, data_dir), scratch_path(spark, "integrity-report")
    path = os.path.join(out, "integrity_report")
    write_integrity_report(cleaning.integrity_report(raw), path)
    write_flagged_keys(cleaning.flagged_keys(raw), os.path.join(out, "flagged_keys"))
    return read_integrity_report(spark, path)


def write_flagged_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report's key lists as one (rule, key) table and return what was read back."""
    path = scratch_path(spark, "flagged-keys")
    write_flagged_keys(cleaning.flagged_keys(_raw(spark, data_dir)), path)
    return spark.read.schema("rule string, key string").parquet(path)


def integrity_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's text lines without writing them."""
    return integrity_report_lines(cleaning.integrity_report(_raw(spark, data_dir)))


# --- data checks ----------------------------------------------------------------------------

def check_orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return checks.check_orphan_lines(raw.order_lines, raw.orders)


def check_discount_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_discount_bound(_raw(spark, data_dir).order_lines)


def check_nonzero_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_nonzero_quantity(_raw(spark, data_dir).order_lines)


def check_future_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_future_orders(_raw(spark, data_dir).orders, CHECK_MOMENT)


def run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _clean(spark, data_dir)
    return checks.run_checks(t.orders, t.order_lines, CHECK_MOMENT)


# --- catalog ----------------------------------------------------------------------------------

def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _clean(spark, data_dir)
    return q.category_revenue(t.products, t.order_lines)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _sold(spark, data_dir)
    return q.top_customers(t.customers, t.orders, t.order_lines)


def monthly_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.monthly_order_counts(_clean(spark, data_dir).orders)


def never_delivered_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _clean(spark, data_dir)
    return q.never_delivered_customers(t.customers, t.orders)


def over_returned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _clean(spark, data_dir)
    return q.over_returned_products(t.products, t.order_lines)


def return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _clean(spark, data_dir)
    return q.return_rate_by_category(t.products, t.order_lines)


def regional_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _sold(spark, data_dir)
    return q.regional_running_revenue(t.orders, t.order_lines)


def product_rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _clean(spark, data_dir)
    return q.product_rank_in_category(t.products, t.order_lines)


def order_gap_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.order_gap_risk(_clean(spark, data_dir).orders)


def monthly_spend_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _sold(spark, data_dir)
    return q.monthly_spend_tiers(t.orders, t.order_lines)


def customer_value_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _sold(spark, data_dir)
    return q.customer_value_quartiles(t.orders, t.order_lines)


def year_over_year_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _sold(spark, data_dir)
    return q.year_over_year_revenue(t.orders, t.order_lines)


def first_last_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _sold(spark, data_dir)
    return q.first_last_category(t.products, t.orders, t.order_lines)


def cumulative_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _sold(spark, data_dir)
    return q.cumulative_revenue_share(t.orders, t.order_lines)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _clean(spark, data_dir)
    return q.cohort_retention(t.customers, t.orders)


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.product_pairs(_clean(spark, data_dir).order_lines)


def catalog_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.catalog_preview(_clean(spark, data_dir), raw_lines=_raw(spark, data_dir).order_lines)


def run_query_by_name(spark: SparkSession, data_dir: str, name: str = "top_customers",
                      limit: int | None = 5) -> DataFrame:
    return cat.run_query(_clean(spark, data_dir), name, limit)


# --- period reports ---------------------------------------------------------------------------

def tag_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.tag_periods(_clean(spark, data_dir).orders, REPORT_KIND, REPORT_END)


def period_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    t, b = _sold(spark, data_dir), _report_window()
    return periods.period_metrics(t.orders, t.order_lines, b.current_start, b.current_end)


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _sold(spark, data_dir)
    return periods.period_change(t.orders, t.order_lines, REPORT_KIND, REPORT_END)


def period_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t, b = _sold(spark, data_dir), _report_window()
    return periods.period_top_products(t.products, t.orders, t.order_lines, b.current_start, b.current_end)


def period_summary_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both windows of the daily, weekly and monthly report for every date with orders."""
    return periods.report_bounds(cleaning.clean_orders(_raw(spark, data_dir).orders))


def _summary(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """The summary of a report; its top products are written as a table of their own."""
    t, out = _sold(spark, data_dir), scratch_path(spark, f"{kind}-report")
    summary, top = periods.period_summary(t.products, t.orders, t.order_lines, kind, REPORT_END)
    top.write.parquet(os.path.join(out, "top_products"))
    return _stored(summary, os.path.join(out, "summary"))


def period_summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summary(spark, data_dir, "daily")


def period_summary_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summary(spark, data_dir, "weekly")


def period_summary_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summary(spark, data_dir, "monthly")


# --- runs and streams ----------------------------------------------------------------------------

def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.end_to_end_run(spark, data_dir, scratch_path(spark, "run"), CHECK_MOMENT, REPORT_KIND, REPORT_END)


def generate_and_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tables as large as the given ones, generated with all defects, then one batch run over them."""
    raw = _raw(spark, data_dir)
    return pipeline.generate_and_run(spark, scratch_path(spark, "generate-run"), max(1, _count(raw.products)),
                                     max(1, _count(raw.customers)), max(1, _count(raw.orders)), CHECK_MOMENT,
                                     kind=REPORT_KIND, end_date=REPORT_END)


def stream_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order table of the folder, one file or many, through cleaning into a new table and return it."""
    out = scratch_path(spark, "stream")
    return _stream_clean_orders(spark, os.path.join(data_dir, "raw_orders*.parquet"), os.path.join(out, "orders"),
                                os.path.join(out, "checkpoint"))


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the folder's orders and order lines into a new table of order totals and return the totals."""
    out = scratch_path(spark, "order-totals")
    start_order_totals(spark, os.path.join(data_dir, "raw_orders*.parquet"), os.path.join(data_dir, "raw_order_lines*.parquet"),
                       os.path.join(out, "totals"), os.path.join(out, "checkpoint")).awaitTermination()
    return read_order_totals(spark, os.path.join(out, "totals"))


# --- synthesis and defects -------------------------------------------------------------------------

def _count(df: DataFrame) -> int:
    return int(df.agg(F.count(F.lit(1))).first()[0])


def _written_counts(spark: SparkSession, tables: ShopTables) -> DataFrame:
    """Write four raw tables and count the rows in what was written."""
    out = scratch_path(spark, "raw")
    pipeline.write_raw_tables(tables, out)
    return raw_table_counts(read_raw_tables(spark, out))


def synth_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many synthetic products as the raw product table has rows."""
    return synth.synth_products(spark, max(1, _count(_raw(spark, data_dir).products)))


def synth_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many synthetic customers as the raw customer table has rows."""
    return synth.synth_customers(spark, max(1, _count(_raw(spark, data_dir).customers)))


def synth_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many synthetic orders as raw orders, bought by the raw customers."""
    raw = _raw(spark, data_dir)
    return synth.synth_orders(raw.customers, max(1, _count(raw.orders)))


def synth_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic lines for the raw orders over the raw products."""
    raw = _raw(spark, data_dir)
    return synth.synth_order_lines(raw.orders, raw.products)


def generate_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tables as large as the given ones, with all defects; returns rows per generated table."""
    raw = _raw(spark, data_dir)
    gen = synth.generate_raw_tables(spark, max(1, _count(raw.products)), max(1, _count(raw.customers)),
                                    max(1, _count(raw.orders)))
    return _written_counts(spark, gen)


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six defects applied to the cleaned tables; returns rows per table."""
    t = _clean(spark, data_dir)
    clean_text_dates = t.orders.withColumn("order_date", F.col("order_date").cast("string"))
    dirty = synth.inject_defects(ShopTables(t.products, t.customers, clean_text_dates, t.order_lines))
    return _written_counts(spark, dirty)


def inject_messy_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return synth.inject_messy_names(_raw(spark, data_dir).products)


def inject_broken_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return synth.inject_broken_emails(_raw(spark, data_dir).customers)


def inject_missing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return synth.inject_missing_customers(_raw(spark, data_dir).orders)


def inject_day_first_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return synth.inject_day_first_dates(_raw(spark, data_dir).orders)


def inject_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return synth.inject_returns(_raw(spark, data_dir).order_lines)


def inject_orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return synth.inject_orphan_lines(raw.order_lines, raw.orders, raw.products)
