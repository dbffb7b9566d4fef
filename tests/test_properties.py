"""Properties of cleaning, checks and queries, and the shape of their physical plans.

Plans are checked for Python UDFs, Cartesian products and windows that would pull
a growing input into one task. Hand-made rows here are made up for the test.
"""

import collections
import contextlib
import datetime as dt
import io
import os
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from orderlens.operators import checks, cleaning
from orderlens.plans import jobs
from orderlens.sources.schemas import RAW_SCHEMAS
from orderlens.sources.tables import ShopTables, read_raw_tables


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return read_raw_tables(spark, os.path.join(data_root, "sf0.001"))


def bag(df):
    return collections.Counter(df.collect())


def test_cleaning_orders_twice_changes_nothing(raw):
    once = cleaning.clean_orders(raw.orders)
    as_text = once.withColumn("order_date", F.date_format("order_date", "yyyy-MM-dd HH:mm:ss"))
    assert bag(cleaning.clean_orders(as_text)) == bag(once)


def test_kept_and_dropped_rows_add_up(raw):
    keyed = cleaning.drop_missing_customer_keys(raw.orders)
    unread = cleaning.normalize_order_dates(keyed).filter(F.col("order_date").isNull()).count()
    missing = raw.orders.count() - keyed.count()
    assert cleaning.clean_orders(raw.orders).count() + unread + missing == raw.orders.count()
    orders = cleaning.clean_orders(raw.orders)
    kept = cleaning.clean_order_lines(raw.order_lines, orders).count()
    assert kept + cleaning.orphan_lines(raw.order_lines, orders).count() == raw.order_lines.count()


@pytest.mark.parametrize("name", ["category_revenue", "top_customers", "order_gap_risk", "product_pairs",
                                  "customer_value_quartiles", "cumulative_revenue_share",
                                  "product_rank_in_category", "first_last_category", "cohort_retention"])
def test_results_do_not_depend_on_partitioning(raw, name):
    from orderlens.plans.catalog import CATALOG
    t = cleaning.clean_tables(raw)
    spread = ShopTables(*(df.repartition(7) for df in (t.products, t.customers, t.orders, t.order_lines)))
    single = ShopTables(*(df.coalesce(1) for df in (t.products, t.customers, t.orders, t.order_lines)))
    assert bag(CATALOG[name](spread)) == bag(CATALOG[name](single))


def test_every_check_fails_on_bad_rows(spark):
    lines = spark.createDataFrame([
        ("I1", "O1", "P1", 0, Decimal("1.00"), Decimal("100.01")),
        ("I2", "O404", "P1", -2, Decimal("1.00"), Decimal("-5.00")),
        ("I3", "O1", "P1", None, Decimal("1.00"), None),
        ("I3", "O1", "P1", None, Decimal("1.00"), None)], RAW_SCHEMAS["raw_order_lines"])
    orders = spark.createDataFrame([("O1", "C1", dt.datetime(2030, 1, 1), "PLACED", "EU"),
                                    ("O2", "C1", None, "PLACED", "EU")],
                                   "order_id string, customer_id string, order_date timestamp_ntz, "
                                   "status string, region_code string")
    got = {r.check_name: (r.violations, r.passed)
           for r in checks.run_checks(orders, lines, dt.datetime(2026, 1, 1)).collect()}
    assert got == {"orphan_lines": (1, False), "discount_above_100": (1, False), "zero_quantity": (1, False),
                   "future_orders": (1, False)}


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


# Windows whose input is bounded whatever the data size: per-range offsets and top-n rows.
BOUNDED_WINDOW_INPUT = re.compile(r"_range|_size|_range_sum|TakeOrdered|Limit")

PLAN_JOBS = ["category_revenue", "top_customers", "monthly_order_counts", "never_delivered_customers",
             "over_returned_products", "return_rate_by_category", "regional_running_revenue",
             "product_rank_in_category", "order_gap_risk", "monthly_spend_tiers", "customer_value_quartiles",
             "year_over_year_revenue", "first_last_category", "cumulative_revenue_share", "cohort_retention",
             "product_pairs", "cleaned_orders", "cleaned_order_lines", "integrity_report", "flagged_keys",
             "run_checks", "period_metrics", "period_change", "period_top_products", "period_summary_weekly"]


def plan_problems(text):
    """Python UDFs, Cartesian products and single-task windows over inputs that can grow."""
    found = [op for op in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
             if op in text]
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if re.search(r"\bWindow \[", line) and any("SinglePartition" in x for x in lines[i + 1:i + 4]):
            if not BOUNDED_WINDOW_INPUT.search("\n".join(lines[i + 1:i + 12])):
                found.append("single-task window: " + line.strip()[:120])
    return found


def test_plan_check_sees_a_global_window_and_a_cross_join(spark):
    from pyspark.sql import Window
    ranked = spark.range(100).withColumn("r", F.sum("id").over(Window.orderBy("id")))
    assert any("single-task window" in p for p in plan_problems(plan_text(ranked)))
    crossed = spark.range(10).crossJoin(spark.range(10).withColumnRenamed("id", "j"))
    assert plan_problems(plan_text(crossed))


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plan_has_no_python_udf_cartesian_or_growing_single_task_window(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert plan_problems(text) == []
