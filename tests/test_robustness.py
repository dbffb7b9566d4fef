"""Results that must not change with the time zone or the form of the files, and cases at the edge of the rules."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_order_date
from orderlens.functions.text import clean_name
from orderlens.operators import checks, cleaning, customer_keys, joins, periods
from orderlens.plans import jobs
from orderlens.sources.schemas import RAW_SCHEMAS
from orderlens.sources.sinks import write_and_read_back_csv
from orderlens.sources.tables import ShopTables, read_raw_tables

ORDERS = "order_id string, customer_id string, order_date timestamp_ntz, status string, region_code string"
LINES = "item_id string, order_id string, product_id string, quantity int, unit_price decimal(12,2), discount_percent decimal(5,2)"


@pytest.fixture()
def shop(spark):
    """A few made-up orders around a month with a leap day, one of them sent twice."""
    def order(i, customer, day, time="12:00:00"):
        return f"O{i}", customer, dt.datetime.fromisoformat(f"{day} {time}"), "PLACED", "EU"

    orders = [order(1, "C1", "2024-03-31", "23:59:59"), order(2, "C2", "2024-03-02", "00:00:00"), order(2, "C2", "2024-03-02", "00:00:00"),
              order(3, "C1", "2024-03-01"), order(4, "C1", "2024-02-01", "00:00:00"), order(5, "C3", "2024-01-31", "23:59:59"),
              order(6, "C3", "2024-04-01", "00:00:00")]
    lines = [(f"I{i}", f"O{i}", "P1" if i % 2 else "P2", i, D("10.00"), D("0")) for i in range(1, 7)]
    products = [("P1", "Lamp", "X", "x", D("1")), ("P2", "Cup", "Y", "y", D("1"))]
    return (spark.createDataFrame(products, "product_id string, product_name string, category string, subcategory string, cost_price decimal(12,2)"),
            spark.createDataFrame(orders, ORDERS), spark.createDataFrame(lines, LINES))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_reports_and_checks_in_any_time_zone(spark, shop, scratch, zone):
    products, orders, lines = shop
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        tagged = periods.tag_periods(orders, "Monthly ", "2024-03-31").select("order_id", "period").collect()
        assert sorted(map(tuple, tagged)) == [("O1", "current"), ("O2", "current"), ("O2", "current"), ("O3", "previous"), ("O4", "previous")]
        assert tuple(periods.period_metrics(orders, lines, "2024-03-02", "2024-03-31").first())[::2] == (2, 2)
        assert float(periods.period_metrics(orders, lines, "2024-03-02", "2024-03-31").first().revenue) == 10 + 2 * 20
        assert tuple(periods.period_change(orders, lines, "monthly", "2024-03-31").first()) == (0.0, round(100 * (50 - 70) / 70, 1))
        top = periods.period_top_products(products, orders, lines, "2024-03-02", "2024-03-31").collect()
        assert [tuple(r) for r in top] == [(1, "Cup", 4), (2, "Lamp", 1)]
        assert checks.check_future_orders(orders, "2024-03-31 23:59:58").first().violations == 2
        gap = spark.createDataFrame([("O9", "C1", dt.datetime(2024, 3, 10, 2, 30), "PLACED", "EU")], ORDERS)
        assert write_and_read_back_csv(gap, os.path.join(scratch, "gap")).first().order_date == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_reports_without_a_baseline_or_orders(spark, shop):
    _, orders, lines = shop
    assert tuple(periods.period_change(orders, lines, "daily", "2024-04-01").first()) == (0.0, 500.0)
    assert tuple(periods.period_change(orders, lines.withColumn("quantity", -F.col("quantity")), "daily", "2024-04-01").first()) == (0.0, 0.0)
    assert tuple(periods.period_metrics(orders, lines, "2030-01-01", "2030-01-02").first())[::2] == (0, 0)
    with pytest.raises(ValueError, match="daily, weekly or monthly"):
        periods.tag_periods(orders, "yearly", "2024-03-31")


def test_report_bounds_cross_a_leap_day(spark, shop):
    got = {tuple(r) for r in periods.report_bounds(shop[1]).where("current_end = '2024-03-31'").collect()}
    assert got == {("daily", "2024-03-31", "2024-03-31", "2024-03-30", "2024-03-30"), ("weekly", "2024-03-25", "2024-03-31", "2024-03-18", "2024-03-24"),
                   ("monthly", "2024-03-02", "2024-03-31", "2024-02-01", "2024-03-01")}


def test_tables_as_folders_and_as_csv(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    for name, schema in RAW_SCHEMAS.items():
        table = spark.read.parquet(f"{source}/{name}.parquet")
        table.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    assert jobs.stream_clean_orders(spark, scratch).count() == jobs.cleaned_orders(spark, source).count() > 0
    spark.read.parquet(f"{source}/raw_orders.parquet").withColumnRenamed("customer_id", "buyer").write.mode("overwrite") \
        .parquet(f"{scratch}/raw_orders.parquet")
    with pytest.raises(ValueError, match="customer_id"):
        read_raw_tables(spark, scratch)


def test_csv_with_other_column_order_and_line_ends(spark, scratch):
    rows = {"raw_products": "P1", "raw_customers": "C1", "raw_orders": "O1", "raw_order_lines": "I1"}
    for name, key in rows.items():
        columns = [f.name for f in RAW_SCHEMAS[name].fields][::-1]
        values = [key if c == RAW_SCHEMAS[name].fields[0].name else "" for c in columns]
        with open(f"{scratch}/{name}.csv", "w", newline="") as f:
            f.write(",".join(columns) + "\r\n" + ",".join(values) + "\r\n")
    raw = read_raw_tables(spark, scratch, "csv")
    assert (raw.orders.first().order_id, raw.order_lines.first().item_id, raw.order_lines.first().quantity) == ("O1", "I1", None)


def test_text_round_trip_keeps_markers_and_line_breaks(spark, scratch):
    values = ["\\N", "\\\\N", "a\nb", "a\r\nb", 'q"uote', "", None, " pad ", "back\\", "c,d"]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v string, i int")
    assert [r.v for r in sorted(write_and_read_back_csv(df, f"{scratch}/t").collect(), key=lambda r: int(r.i))] == values


def test_names_and_dates_at_the_edge(spark):
    names = spark.createDataFrame([("ßala",), ("bİr",), ("ŉx",), ("tOp 4K tv",)], "n string").select(clean_name("n").alias("once"))
    assert all(r.once == r.twice for r in names.select("once", clean_name("once").alias("twice")).collect())
    dates = spark.createDataFrame([("0000-01-01",), ("01-01-0000",), ("0001-01-01",)], "d string").select(parse_order_date("d").alias("d"))
    assert [r.d for r in dates.collect()] == [None, None, dt.datetime(1, 1, 1)]


def test_dropped_rows_and_cleaned_rows_make_the_raw_tables(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    raw, dropped = read_raw_tables(spark, source), jobs.quarantine_dropped_rows(spark, source)
    counts = {r.table_name: r["count"] for r in dropped.groupBy("table_name").count().collect()}
    clean = cleaning.clean_tables(raw)
    assert counts == {"orders": raw.orders.count() - clean.orders.count(), "order_lines": raw.order_lines.count() - clean.order_lines.count()}


def test_customer_keys_written_differently(spark):
    customers = spark.createDataFrame([("C0006",), ("C0007",), ("c7",), ("X1",)], "customer_id string")
    keys = {"C0006": ("C0006", "exact"), " c6 ": ("C0006", "repaired"), "C07": (None, "ambiguous"), "C0007": ("C0007", "exact"), "X1": ("X1", "exact"),
            "x1": (None, "unknown"), " ": (None, "unknown"), "": (None, "missing"), None: (None, "missing"), "C" + "9" * 60: (None, "unknown")}
    orders = spark.createDataFrame([(str(i), k) for i, k in enumerate([*keys, "C0006"])], "order_id string, customer_id string")
    got = customer_keys.reconcile_customer_keys(orders, customers).collect()
    assert len(got) == len(keys) + 1 and all((r.matched_customer_id, r.match) == keys[r.customer_id] for r in got)


def test_loaded_tables_are_stored_under_their_names(spark, data_root):
    counts = {r.table_name: r.row_count for r in jobs.load_tables(spark, os.path.join(data_root, "sf0.001")).collect()}
    assert {name: spark.table(name).count() for name in counts} == counts
    assert all(not t.isTemporary for t in spark.catalog.listTables() if t.name in counts)


def test_failed_loads_name_the_input_and_replace_nothing(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    stored = {r.table_name: r.row_count for r in jobs.load_tables(spark, source).collect()}
    rows = jobs.load_tables_missing_input(spark, source).collect()
    assert len(rows) == 16 and all(r.named_in_error == r.absent_input and r.row_count == stored[r.table_name] > 0 for r in rows)


def test_sales_add_up_to_the_monthly_revenue(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    table = jobs.build_sales_table(spark, source)
    total = table.agg(F.sum("revenue")).first()[0]
    clean = cleaning.clean_tables(read_raw_tables(spark, source))
    pairs = clean.orders.join(clean.order_lines, "order_id")
    assert table.count() == pairs.count()
    assert total == pairs.agg(F.sum(F.expr("quantity * unit_price * (100 - discount_percent) / 100").cast("decimal(38,6)"))).first()[0]


@pytest.mark.parametrize("most", [0, 1_000_000], ids=["shuffled orders", "broadcast orders"])
def test_lines_to_store_stay_where_they_are(spark, shop, monkeypatch, most):
    products, _, _ = shop
    orders = spark.createDataFrame([(f"O{i}", "C1", "2024-03-01", "PLACED", "EU") for i in range(400) if i % 10],
                                   "order_id string, customer_id string, order_date string, status string, region_code string")
    lines = spark.createDataFrame([(f"I{i:04}", f"O{i * 7 % 400}", "P1", 1, D("10.00"), D("0")) for i in range(1000)], LINES)
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", most)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        clean = cleaning.clean_tables_to_store(ShopTables(products=products, customers=products, orders=orders, order_lines=lines))
        assert [r.item_id for r in clean.order_lines.collect()] == [f"I{i:04}" for i in range(1000) if i * 7 % 10]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("bitmap_rows", [1, 1 << 20])
def test_lines_in_place_keep_copies_and_drop_orphans(spark, monkeypatch, bitmap_rows):
    """With one row of bits most orders share a bit with a missing one."""
    monkeypatch.setattr(cleaning, "BITMAP_ROWS", bitmap_rows)
    orders = spark.createDataFrame([(f"O{i}",) for i in [*range(0, 300, 2), 4, 4]] + [(None,)], "order_id string")
    lines = spark.createDataFrame([(f"I{i}", f"O{i}" if i % 7 else None, i) for i in [*range(300), 8, 8]], "item_id string, order_id string, quantity int")
    found = cleaning.clean_order_lines_in_place(lines, orders)
    assert found.columns == lines.columns
    assert sorted(map(tuple, found.collect())) == sorted((f"I{i}", f"O{i}", i) for i in [*range(0, 300, 2), 8, 8] if i % 7)
