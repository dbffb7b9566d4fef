"""Running queries by name, previews, loads and the order stream, on small tables made up for the test."""

import collections
import datetime as dt
import json
import os
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.operators import cleaning
from orderlens.plans import catalog as cat
from orderlens.plans import jobs, pipeline
from orderlens.sources.schemas import RAW_SCHEMAS
from orderlens.sources.tables import ShopTables
from orderlens.streaming import start_clean_orders, stream_clean_orders

D = Decimal


def bag(df):
    return collections.Counter(df.collect())


def raw_tables(spark):
    products = [("P1", " blue lamp ", "Home", "Lamp", D("10.00")), ("P2", "RED MUG", "Home", "Mug", D("2.00")),
                ("P3", "big tv", "Electronics", "TV", D("300.00"))]
    customers = [("C1", "Ann Lee", "ann@mail.com", dt.date(2024, 1, 5), "VIP"),
                 ("C2", "Bo Chen", "bo.mail.com", dt.date(2024, 2, 1), "REGULAR"),
                 ("C3", "Cy Diaz", None, dt.date(2024, 2, 9), "PREMIUM")]
    orders = [("O1", "C1", "2024-01-10 10:00:00", "DELIVERED", "EU"),
              ("O2", "C2", "15-02-2024", "PLACED", "US"),
              ("O3", "", "2024-03-01 00:00:00", "PLACED", "US"),
              ("O4", "C3", "not a date", "PLACED", "EU"),
              ("O5", "C3", " 2024-03-02 ", "SHIPPED", None),
              ("O5", "C3", " 2024-03-02 ", "SHIPPED", None)]
    lines = [("I1", "O1", "P1", 2, D("10.00"), D("0.00")), ("I2", "O1", "P2", 1, D("2.00"), D("50.00")),
             ("I3", "O2", "P3", 1, D("300.00"), D("10.00")), ("I4", "O3", "P1", 5, D("10.00"), D("0.00")),
             ("I5", "O5", "P2", -1, D("2.00"), D("0.00")), ("I6", "O9", "P1", 1, D("45.00"), D("0.00")),
             ("I7", "O5", "P1", 3, D("10.00"), D("0.00"))]
    make = spark.createDataFrame
    return ShopTables(make(products, RAW_SCHEMAS["raw_products"]), make(customers, RAW_SCHEMAS["raw_customers"]),
                      make(orders, RAW_SCHEMAS["raw_orders"]), make(lines, RAW_SCHEMAS["raw_order_lines"]))


def test_run_query_by_name_equals_the_query(spark):
    t = cleaning.clean_tables(raw_tables(spark))
    for name in cat.CATALOG:
        assert bag(cat.run_query(t, name)) == bag(cat.CATALOG[name](t))
    assert cat.run_query(t, "category_revenue", 1).collect() == cat.CATALOG["category_revenue"](t).collect()[:1]
    with pytest.raises(KeyError):
        cat.run_query(t, "no_such_query")


def test_preview_has_at_most_five_rows_of_each_query(spark):
    t = cleaning.clean_tables(raw_tables(spark))
    got = cat.catalog_preview(t).collect()
    for name in cat.PREVIEW_QUERIES:
        mine = [json.loads(r.row) for r in got if r.query_name == name]
        full = cat.CATALOG[name](t).collect()
        assert len(mine) == min(5, len(full))
        assert all(set(m) == set(full[0].asDict()) for m in mine)
    first = [json.loads(r.row) for r in got if r.query_name == "category_revenue"]
    assert first[0] == {"category": "Electronics", "revenue": 270.0}


def test_catalog_preview_is_the_same_with_raw_lines(spark):
    raw = raw_tables(spark)
    t = cleaning.clean_tables(raw)
    assert raw.order_lines.count() > t.order_lines.count()
    assert bag(cat.catalog_preview(t, tuple(cat.CATALOG), 1000, raw_lines=raw.order_lines)) == bag(cat.catalog_preview(t, tuple(cat.CATALOG), 1000))


def test_stream_resumes_without_loss_or_repeats(spark, scratch):
    raw = raw_tables(spark).orders
    source = os.path.join(scratch, "incoming")
    target, checkpoint = os.path.join(scratch, "orders"), os.path.join(scratch, "checkpoint")
    first, second = raw.filter(F.col("order_id") <= "O3"), raw.filter(F.col("order_id") > "O3")
    first.coalesce(1).write.parquet(os.path.join(source, "part-a"))
    # Files in nested folders are not picked up, so write each batch's file straight into the source folder.
    for name in os.listdir(os.path.join(source, "part-a")):
        if name.endswith(".parquet"):
            os.rename(os.path.join(source, "part-a", name), os.path.join(source, "a.parquet"))
    stream_clean_orders(spark, source, target, checkpoint, file_pattern="*.parquet")
    stream_clean_orders(spark, source, target, checkpoint, file_pattern="*.parquet")
    assert bag(spark.read.parquet(target)) == bag(cleaning.clean_orders(first))
    second.coalesce(1).write.parquet(os.path.join(source, "part-b"))
    for name in os.listdir(os.path.join(source, "part-b")):
        if name.endswith(".parquet"):
            os.rename(os.path.join(source, "part-b", name), os.path.join(source, "b.parquet"))
    out = stream_clean_orders(spark, source, target, checkpoint, file_pattern="*.parquet")
    assert bag(out) == bag(cleaning.clean_orders(raw))
    assert out.filter(F.col("order_id") == "O5").count() == 2


def test_stream_in_small_batches_equals_batch_cleaning(spark, scratch):
    raw = raw_tables(spark).orders
    source = os.path.join(scratch, "incoming")
    raw.repartition(3).write.parquet(source)
    target, checkpoint = os.path.join(scratch, "orders"), os.path.join(scratch, "checkpoint")
    query = start_clean_orders(spark, source, target, checkpoint, max_files_per_trigger=1, file_pattern="*.parquet")
    query.awaitTermination()
    assert bag(spark.read.parquet(target)) == bag(cleaning.clean_orders(raw))


def test_clean_all_tables_counts(spark, scratch):
    raw_dir = os.path.join(scratch, "raw")
    for name, df in zip(RAW_SCHEMAS, raw_tables(spark).as_dict().values()):
        df.write.parquet(os.path.join(raw_dir, f"{name}.parquet"))
    got = {r.table_name: (r.raw_rows, r.kept_rows) for r in
           pipeline.clean_all_tables(spark, raw_dir, os.path.join(scratch, "out")).collect()}
    assert got == {"products": (3, 3), "customers": (3, 3), "orders": (6, 4), "order_lines": (7, 5)}
    report = spark.read.text(os.path.join(scratch, "out", "integrity_report")).collect()
    assert [r.value.split(":")[0] for r in report] == list(cleaning.INTEGRITY_METRICS)
    with pytest.raises(FileNotFoundError):
        pipeline.clean_all_tables(spark, os.path.join(scratch, "nothing"), os.path.join(scratch, "out2"))


def test_generate_and_run_reports_every_output(spark, scratch):
    from orderlens.sources.tables import read_raw_tables
    got = pipeline.generate_and_run(spark, scratch, 30, 40, 300, "2026-01-01 00:00:00")
    out = {r.output_name: r.row_count for r in got.collect()}
    assert out["raw_products"] == 30 and out["raw_customers"] == 40 and out["raw_orders"] == 300
    raw = read_raw_tables(spark, os.path.join(scratch, "raw"))
    blank = raw.orders.filter(F.col("customer_id") == "").count()
    assert out["cleaned_orders"] == 300 - blank
    assert out["cleaned_order_lines"] == cleaning.clean_tables(raw).order_lines.count()
    assert out["raw_order_lines"] == raw.order_lines.count()
    assert out["integrity_metrics"] == 8 and out["checks"] == 4 and out["period_summary"] == 1
    assert all(out[f"preview_{n}"] <= 5 for n in cat.PREVIEW_QUERIES)


@pytest.mark.parametrize("name", ["order_gap_risk", "top_customers", "regional_running_revenue", "monthly_spend_tiers",
                                  "first_last_category", "year_over_year_revenue"])
def test_orders_are_read_and_parsed_once(spark, data_root, name):
    result = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet [^\n]*?order_date#", plan)) == 1
