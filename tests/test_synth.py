"""Synthesis and defect injection: exact rules on hand-made rows, shares on larger generated inputs.

Every row here is made up for the test; the key and name shapes mimic shop data.
"""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.operators import checks, cleaning, synth
from orderlens.sources.schemas import RAW_SCHEMAS
from orderlens.sources.tables import ShopTables

PRODUCTS = RAW_SCHEMAS["raw_products"]
CUSTOMERS = RAW_SCHEMAS["raw_customers"]
ORDERS = RAW_SCHEMAS["raw_orders"]
LINES = RAW_SCHEMAS["raw_order_lines"]


def share_ok(chosen, n, rate):
    """The allowed error of a drawn share: 4 standard deviations, or anything below 100 rows."""
    if n < 100:
        return True
    return abs(chosen / n - rate) <= 4 * math.sqrt(rate * (1 - rate) / n)


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


# --- synthesis ------------------------------------------------------------------------------

def test_synth_products_shape_and_repeatability(spark):
    a = synth.synth_products(spark, 250, seed=7)
    rows = a.collect()
    assert len(rows) == 250
    assert len({r.product_id for r in rows}) == 250
    for r in rows:
        assert r.category in synth.CATEGORIES
        assert r.subcategory in synth.CATEGORIES[r.category]
        assert r.product_name.startswith(r.subcategory + " Model-")
        assert Decimal("10.00") <= r.cost_price <= Decimal("500.00")
    assert sorted(a.collect()) == sorted(synth.synth_products(spark, 250, seed=7).repartition(3).collect())
    assert sorted(a.collect()) != sorted(synth.synth_products(spark, 250, seed=8).collect())


def test_synth_customers_emails_follow_names(spark):
    rows = synth.synth_customers(spark, 300, seed=3).collect()
    assert len({r.customer_id for r in rows}) == 300
    for r in rows:
        assert r.email == r.customer_name.replace(" ", "").lower() + "@example.com"
        assert r.customer_type in synth.CUSTOMER_TYPES
        assert r.registration_date is not None


def test_synth_orders_and_lines_point_to_existing_rows(spark):
    customers = synth.synth_customers(spark, 40, seed=1)
    products = synth.synth_products(spark, 30, seed=1)
    orders = synth.synth_orders(customers, 500, seed=1)
    lines = synth.synth_order_lines(orders, products, seed=1)
    assert orders.count() == 500
    assert orders.join(customers, "customer_id", "left_anti").count() == 0
    assert orders.select("order_id").distinct().count() == 500
    assert lines.join(orders, "order_id", "left_anti").count() == 0
    assert lines.join(products, "product_id", "left_anti").count() == 0
    per_order = lines.groupBy("order_id").count().agg(F.min("count"), F.max("count")).first()
    assert 1 <= per_order[0] and per_order[1] <= 3
    assert lines.select("item_id").distinct().count() == lines.count()
    priced = lines.join(products.select("product_id", "cost_price"), "product_id").collect()
    for r in priced:
        assert 1 <= r.quantity <= 5
        assert r.discount_percent in {Decimal(d) for d in synth.DISCOUNTS}
        assert r.cost_price * Decimal("1.2") - Decimal("0.01") <= r.unit_price
        assert r.unit_price <= r.cost_price * Decimal("1.5") + Decimal("0.01")
    assert cleaning.clean_orders(orders).count() == 500


# --- defects: exact rules with every row chosen -------------------------------------------------

def test_messy_names_rule(spark):
    data = [("P002", "Desk Lamp", "Home", "Desk Lamp", Decimal("1.00")),
            ("P013", "Blue Kettle", "Home", "Kettle", Decimal("2.00")),
            ("P004", None, "Home", "Lamp", None),
            ("PX", "No Digits", "Home", "Lamp", Decimal("3.00"))]
    got = by_key(synth.inject_messy_names(spark.createDataFrame(data, PRODUCTS), rate=1.0), "product_id")
    assert got["P002"].product_name == "  desk lamp   "
    assert got["P013"].product_name == "mIxEd BLUE KETTLE"
    assert got["P004"].product_name is None
    assert got["P013"].category == "Home" and got["P013"].cost_price == Decimal("2.00")
    untouched = synth.inject_messy_names(spark.createDataFrame(data, PRODUCTS), rate=0.0)
    assert sorted(untouched.collect()) == sorted(spark.createDataFrame(data, PRODUCTS).collect())


def test_broken_emails_rule(spark):
    data = [("C010", "A B", "ab@mail.example.com", None, "VIP"),
            ("C011", "C D", "cd@mail.example.com", None, "VIP"),
            ("C013", "E F", "nodot@localhost", None, "VIP"),
            ("C012", "G H", None, None, "VIP")]
    got = by_key(synth.inject_broken_emails(spark.createDataFrame(data, CUSTOMERS), rate=1.0), "customer_id")
    assert got["C010"].email == "abmail.example.com"
    assert got["C011"].email == "cd@mail"
    assert got["C013"].email == "nodot@localhost"
    assert got["C012"].email is None


def test_missing_customers_treats_repeated_rows_alike(spark):
    data = [("O1", "C1", "2024-01-01 00:00:00", "PLACED", "EU")] * 3 + \
           [("O%d" % i, "C%d" % i, "2024-01-01 00:00:00", "PLACED", "EU") for i in range(2, 400)]
    out = synth.inject_missing_customers(spark.createDataFrame(data, ORDERS), rate=0.3, seed=5)
    assert out.count() == len(data)
    first = [r.customer_id for r in out.filter("order_id = 'O1'").collect()]
    assert len(set(first)) == 1
    blanked = out.filter(F.col("customer_id") == "").select("order_id").distinct().count()
    assert share_ok(blanked, 399, 0.3)
    kept = out.filter(F.col("customer_id") != "").collect()
    assert all(r.customer_id == "C" + r.order_id[1:] for r in kept)


def test_day_first_dates_rule(spark):
    data = [("O1", "C1", "2024-03-07 10:11:12", "PLACED", "EU"),
            ("O2", "C1", "2024-3-7 10:11:12", "PLACED", "EU"),
            ("O3", "C1", "07-03-2024", "PLACED", "EU"),
            ("O4", "C1", None, "PLACED", "EU"),
            ("O5", "C1", " 2024-03-07 10:11:12", "PLACED", "EU")]
    got = by_key(synth.inject_day_first_dates(spark.createDataFrame(data, ORDERS), rate=1.0), "order_id")
    assert got["O1"].order_date == "07-03-2024"
    assert got["O2"].order_date == "2024-3-7 10:11:12"
    assert got["O3"].order_date == "07-03-2024"
    assert got["O4"].order_date is None
    assert got["O5"].order_date == " 2024-03-07 10:11:12"


def test_returns_rule_and_share(spark):
    data = [("I%05d" % i, "O1", "P1", (i % 7) + 1, Decimal("1.00"), Decimal("0.00")) for i in range(3000)]
    data += [("Z1", "O1", "P1", 0, None, None), ("Z2", "O1", "P1", None, None, None),
             ("Z3", "O1", "P1", -4, None, None), ("Z3", "O1", "P1", -4, None, None)]
    src = spark.createDataFrame(data, LINES)
    out = synth.inject_returns(src, rate=0.1, seed=9)
    assert out.count() == len(data)
    pairs = src.alias("a").join(out.alias("b"), "item_id").select("item_id", "a.quantity", "b.quantity").collect()
    for item, before, after in pairs:
        if before is None or before <= 0:
            assert after == before
        else:
            assert abs(after) == before
    negated = sum(1 for _, before, after in pairs if before is not None and before > 0 and after < 0)
    assert share_ok(negated, 3000, 0.1)


def test_shares_of_names_and_emails(spark):
    products = synth.synth_products(spark, 4000, seed=2)
    messy = synth.inject_messy_names(products, seed=2)
    changed = messy.join(products, ["product_id", "product_name"], "left_anti").count()
    assert share_ok(changed, 4000, synth.MESSY_NAME_RATE)
    customers = synth.synth_customers(spark, 6000, seed=2)
    broken = synth.inject_broken_emails(customers, seed=2)
    changed = broken.join(customers, ["customer_id", "email"], "left_anti").count()
    assert share_ok(changed, 6000, synth.BROKEN_EMAIL_RATE)


def test_orphan_lines_add_exactly_k_violations(spark):
    products = synth.synth_products(spark, 20, seed=4)
    customers = synth.synth_customers(spark, 20, seed=4)
    orders = synth.synth_orders(customers, 60, seed=4)
    lines = synth.synth_order_lines(orders, products, seed=4)
    new = synth.inject_orphan_lines(lines, orders, products, k=5, seed=4)
    rows = new.collect()
    assert len(rows) == 5
    assert len({r.item_id for r in rows}) == 5
    assert new.join(lines, "item_id", "left_semi").count() == 0
    assert new.join(orders, "order_id", "left_semi").count() == 0
    assert new.join(products, "product_id", "left_anti").count() == 0
    for r in rows:
        assert 1 <= r.quantity <= 3
        assert r.unit_price == Decimal("45.00") and r.discount_percent == Decimal("0.00")
    before = checks.check_orphan_lines(lines, orders).first().violations
    after = checks.check_orphan_lines(lines.unionByName(new), orders).first().violations
    assert after - before == 5


@pytest.mark.parametrize("seed", [42, 11])
def test_generated_tables_round_trip_through_cleaning(spark, seed):
    raw = synth.generate_raw_tables(spark, 60, 80, 900, seed=seed)
    report = {r.metric: r.value for r in cleaning.integrity_report(raw).collect()}
    assert report["raw_products"] == 60 and report["raw_customers"] == 80 and report["raw_orders"] == 900
    blank = raw.orders.filter(F.col("customer_id") == "").count()
    assert report["missing_customer_ids"] == blank
    assert share_ok(blank, 900, synth.MISSING_CUSTOMER_RATE)
    clean = cleaning.clean_tables(raw)
    # Day-first dates are still readable, so only blank keys lose orders.
    assert clean.orders.count() == 900 - blank
    assert report["orphan_lines"] == raw.order_lines.count() - clean.order_lines.count()
    assert report["return_lines"] == raw.order_lines.filter("quantity < 0").count()
    assert report["malformed_emails"] == raw.customers.filter(~cleaning.is_valid_email("email")).count()
    lost = raw.order_lines.join(clean.order_lines, "item_id", "left_anti")
    assert lost.join(clean.orders, "order_id", "left_semi").count() == 0


def test_defects_keep_tables_readable(spark):
    clean = ShopTables(synth.synth_products(spark, 10), synth.synth_customers(spark, 10),
                       synth.synth_orders(synth.synth_customers(spark, 10), 50),
                       synth.synth_order_lines(synth.synth_orders(synth.synth_customers(spark, 10), 50),
                                               synth.synth_products(spark, 10)))
    dirty = synth.inject_defects(clean)
    assert dirty.order_lines.count() == clean.order_lines.count() + synth.ORPHAN_LINES
    assert [f.name for f in dirty.orders.schema] == [f.name for f in ORDERS]


def test_ids_of_generated_rows_need_no_join(spark, capsys):
    customers, products = synth.synth_customers(spark, 9), synth.synth_products(spark, 9)
    orders = synth.synth_orders(customers, 30)
    lines = synth.synth_order_lines(orders, products)
    capsys.readouterr()
    lines.agg(F.max("item_id")).explain()
    assert "Join [_idx" not in capsys.readouterr().out
    lines.explain()
    assert "Join [_idx" in capsys.readouterr().out
    assert orders.where("customer_id IS NULL").count() == lines.where("product_id IS NULL").count() == 0
    assert synth.synth_orders(customers.limit(0), 30).count() == synth.synth_order_lines(orders, products.limit(0)).count() == 0


def test_report_and_keys_take_stored_orphans(spark):
    raw = synth.generate_raw_tables(spark, 9, 9, 60)
    orphans = cleaning.orphan_order_ids(raw.order_lines, cleaning.clean_orders(raw.orders))
    assert cleaning.integrity_report(raw, orphan_ids=orphans).collect() == cleaning.integrity_report(raw).collect()
    assert sorted(cleaning.flagged_keys(raw, orphan_ids=orphans).collect()) == sorted(cleaning.flagged_keys(raw).collect())
    none = cleaning.integrity_report(raw, orphan_ids=orphans.limit(0)).collect()
    assert none[-1] == (8, "orphan_lines", 0)
