"""Synthesis of shop tables of any size, and injection of controlled defects.

Every random draw is a hash of (seed, purpose, row key), so a row's values do
not depend on how the data is partitioned or in which order it is read, and the
same seed always gives the same tables. Picking a related row (a buyer for an
order, a product for a line) numbers the candidate rows once and joins on a
drawn number, so no candidate list passes through the driver.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from ..sources.tables import ShopTables
from .joins import join_dimension
from .ranking import sorted_positions

# Departments and their subcategories used for synthetic products.
CATEGORIES = {
    "Camping": ["Dome Tent", "Sleeping Mat", "Headlamp", "Gas Stove"],
    "Cycling": ["Pannier", "Saddle Cover", "Chain Lock", "Floor Pump", "Handlebar Bell"],
    "Music": ["Ukulele", "Metronome", "Drum Pad", "Sheet Stand"],
    "Baking": ["Rolling Pin", "Cake Tin", "Proofing Basket", "Piping Set", "Flour Sieve"],
    "Office": ["Hole Punch", "Letter Tray", "Footrest", "Whiteboard"],
}
# First and last names combined into synthetic customer names.
FIRST_NAMES = ["Amara", "Bruno", "Chloe", "Dmitri", "Elif", "Freya", "Goran", "Hana", "Ingrid", "Jonas", "Kofi", "Lucia"]
LAST_NAMES = ["Almeida", "Bauer", "Castellano", "Dubois", "Eriksen", "Farkas", "Haddad", "Ivanova", "Kimura", "Lindholm", "Mensah", "Novak"]
CUSTOMER_TYPES = ["REGULAR", "PREMIUM", "VIP"]
ORDER_STATUSES = ["PLACED", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED"]
REGIONS = ["US", "EU", "APAC", "IN"]
DISCOUNTS = [0, 5, 10, 15, 20]

# Default defect rates.
MESSY_NAME_RATE = 0.15
BROKEN_EMAIL_RATE = 0.02
MISSING_CUSTOMER_RATE = 0.05
DAY_FIRST_RATE = 0.08
RETURN_RATE = 0.03
ORPHAN_LINES = 5

_TWO_53 = float(1 << 53)


def uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """A draw in [0, 1) fixed by the seed, the purpose and the row keys."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *keys)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_TWO_53)


def uniform_int(seed: int, purpose: str, low: int | Column, high: int | Column, *keys: Column) -> Column:
    """An integer from ``low`` to ``high``, both included."""
    lo = F.lit(low) if isinstance(low, int) else low
    hi = F.lit(high) if isinstance(high, int) else high
    return (lo + F.floor(uniform(seed, purpose, *keys) * (hi - lo + 1))).cast("bigint")


def pick(values: list, seed: int, purpose: str, *keys: Column) -> Column:
    """One of ``values``, each equally likely."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, uniform_int(seed, purpose, 1, len(values), *keys).cast("int"))


def key_number(key: Column) -> Column:
    """The number formed by the digits of a text key; null when it has none."""
    return F.regexp_replace(key, r"\D", "").try_cast(DecimalType(38, 0))


def _padded(prefix: str, n: Column, width: int) -> Column:
    return F.format_string(f"{prefix}%0{width}d", n)


def _width(n: int, minimum: int) -> int:
    return max(minimum, len(str(max(n, 1))))


# ---------------------------------------------------------------------------
# Synthesis
# ---------------------------------------------------------------------------

def synth_products(spark: SparkSession, n: int = 519, seed: int = 42) -> DataFrame:
    """``n`` products: a category, a subcategory in it, a numbered name and a cost of 10 to 500."""
    width = _width(n, 3)
    ids = spark.range(1, n + 1).withColumnRenamed("id", "_n")
    cats = list(CATEGORIES)
    cat_idx = uniform_int(seed, "category", 1, len(cats), F.col("_n")).cast("int")
    subs = F.array(*[F.array(*[F.lit(s) for s in CATEGORIES[c]]) for c in cats])
    sub_count = F.size(F.element_at(subs, cat_idx))
    sub = F.element_at(F.element_at(subs, cat_idx),
                       uniform_int(seed, "subcategory", F.lit(1), sub_count, F.col("_n")).cast("int"))
    cost = F.round(F.lit(10.0) + uniform(seed, "cost", F.col("_n")) * 490.0, 2).cast(DecimalType(12, 2))
    return ids.select(
        _padded("P", F.col("_n"), width).alias("product_id"),
        F.concat(sub, F.lit(" Model-"), F.col("_n").cast("string")).alias("product_name"),
        F.element_at(F.array(*[F.lit(c) for c in cats]), cat_idx).alias("category"),
        sub.alias("subcategory"), cost.alias("cost_price"))


def synth_customers(spark: SparkSession, n: int = 549, seed: int = 42, first_day: dt.date = dt.date(2024, 1, 1),
                    days: int = 400) -> DataFrame:
    """``n`` customers: a name, an email made from it, a registration date and a type."""
    width = _width(n, 3)
    ids = spark.range(1, n + 1).withColumnRenamed("id", "_n")
    name = F.concat_ws(" ", pick(FIRST_NAMES, seed, "first", F.col("_n")), pick(LAST_NAMES, seed, "last", F.col("_n")))
    return ids.select(
        _padded("C", F.col("_n"), width).alias("customer_id"), name.alias("customer_name"),
        F.concat(F.lower(F.regexp_replace(name, " ", "")), F.lit("@example.com")).alias("email"),
        F.date_add(F.lit(first_day), uniform_int(seed, "registered", 0, days, F.col("_n")).cast("int"))
        .alias("registration_date"),
        pick(CUSTOMER_TYPES, seed, "type", F.col("_n")).alias("customer_type"))


def _numbered(df: DataFrame, key: str) -> DataFrame:
    """``df`` with ``_idx`` 0..N-1 in key order and ``_rows`` = N."""
    return sorted_positions(df, [F.col(key).asc_nulls_first()]).withColumnRenamed("_pos", "_idx")


def synth_orders(customers: DataFrame, n: int = 599, seed: int = 42, first_day: dt.date = dt.date(2024, 6, 1),
                 days: int = 700) -> DataFrame:
    """``n`` orders, each for a customer of ``customers`` drawn uniformly, at midnight of a drawn day.

    order_date is text 'yyyy-MM-dd HH:mm:ss', as raw orders arrive.
    """
    spark = customers.sparkSession
    width = _width(n, 4)
    buyers = _numbered(customers.select("customer_id"), "customer_id")
    count = buyers.agg(F.max("_rows")).scalar()
    orders = spark.range(1, n + 1).withColumnRenamed("id", "_n").withColumn("_rows", count)
    orders = orders.withColumn("_idx", uniform_int(seed, "buyer", F.lit(0), F.col("_rows") - 1, F.col("_n")))
    day = F.date_add(F.lit(first_day), uniform_int(seed, "day", 0, days, F.col("_n")).cast("int"))
    # Every drawn number has its buyer. A left join says so, and Spark leaves it out where only order ids are needed.
    return join_dimension(orders.where("_rows IS NOT NULL"), buyers.select("_idx", "customer_id"), "_idx", "left").select(
        _padded("O", F.col("_n"), width).alias("order_id"), "customer_id",
        F.concat(day.cast("string"), F.lit(" 00:00:00")).alias("order_date"),
        pick(ORDER_STATUSES, seed, "status", F.col("_n")).alias("status"),
        pick(REGIONS, seed, "region", F.col("_n")).alias("region_code"))


def synth_order_lines(orders: DataFrame, products: DataFrame, seed: int = 42, max_lines: int = 3) -> DataFrame:
    """One to ``max_lines`` lines per order: a drawn product, 1 to 5 units, price cost x 1.2..1.5, a discount.

    item_id is 'I' + the order's digits + a two-digit line number, so no global
    counter is needed and text order follows order and line.
    """
    catalog = _numbered(products.select("product_id", "cost_price"), "product_id")
    count = catalog.agg(F.max("_rows")).scalar()
    oid = F.col("order_id")
    lines = (orders.select("order_id").distinct()
             .withColumn("line_no", F.explode(F.sequence(F.lit(1), uniform_int(seed, "lines", 1, max_lines, oid)
                                                         .cast("int"))))
             .withColumn("_rows", count))
    key = [oid, F.col("line_no")]
    lines = lines.withColumn("_idx", uniform_int(seed, "product", F.lit(0), F.col("_rows") - 1, *key))
    # As for the buyers, a left join is left out where only item ids are needed.
    joined = join_dimension(lines.where("_rows IS NOT NULL"), catalog.select("_idx", "product_id", "cost_price"), "_idx", "left")
    markup = F.lit(1.2) + uniform(seed, "markup", *key) * 0.3
    return joined.select(
        F.concat(F.lit("I"), F.regexp_replace(oid, r"\D", ""), F.format_string("%02d", F.col("line_no")))
        .alias("item_id"),
        "order_id", "product_id",
        uniform_int(seed, "quantity", 1, 5, *key).cast(IntegerType()).alias("quantity"),
        F.round(F.col("cost_price").cast("double") * markup, 2).cast(DecimalType(12, 2)).alias("unit_price"),
        pick(DISCOUNTS, seed, "discount", *key).cast(DecimalType(5, 2)).alias("discount_percent"))


# ---------------------------------------------------------------------------
# Defects
# ---------------------------------------------------------------------------

def _chosen(rate: float, seed: int, purpose: str, key: Column) -> Column:
    return uniform(seed, purpose, key) < F.lit(rate)


def _even(key: Column) -> Column:
    return F.pmod(key_number(key), F.lit(Decimal(2))) == 0


def inject_messy_names(products: DataFrame, rate: float = MESSY_NAME_RATE, seed: int = 42) -> DataFrame:
    """Chosen names become '  lower   ' (even key) or 'mIxEd UPPER' (odd key); null stays null."""
    name = F.col("product_name")
    messy = F.when(_even(F.col("product_id")), F.concat(F.lit("  "), F.lower(name), F.lit("   "))) \
        .otherwise(F.concat(F.lit("mIxEd "), F.upper(name)))
    return products.withColumn("product_name",
                               F.when(_chosen(rate, seed, "messy_name", F.col("product_id")), messy).otherwise(name))


def inject_broken_emails(customers: DataFrame, rate: float = BROKEN_EMAIL_RATE, seed: int = 42) -> DataFrame:
    """Chosen emails lose every '@' (even key) or are cut before their first dot (odd key)."""
    email = F.col("email")
    broken = F.when(_even(F.col("customer_id")), F.regexp_replace(email, "@", "")) \
        .otherwise(F.substring_index(email, ".", 1))
    return customers.withColumn("email",
                                F.when(_chosen(rate, seed, "broken_email", F.col("customer_id")), broken)
                                .otherwise(email))


def inject_missing_customers(orders: DataFrame, rate: float = MISSING_CUSTOMER_RATE, seed: int = 42) -> DataFrame:
    """Chosen orders get an empty customer key; the choice follows the order id."""
    return orders.withColumn("customer_id", F.when(_chosen(rate, seed, "missing_customer", F.col("order_id")),
                                                   F.lit("")).otherwise(F.col("customer_id")))


ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def inject_day_first_dates(orders: DataFrame, rate: float = DAY_FIRST_RATE, seed: int = 42) -> DataFrame:
    """Chosen 'yyyy-MM-dd HH:mm:ss' dates become 'dd-MM-yyyy' of the same day; other dates stay."""
    d = F.col("order_date")
    day_first = F.concat(F.substring(d, 9, 2), F.lit("-"), F.substring(d, 6, 2), F.lit("-"), F.substring(d, 1, 4))
    chosen = d.rlike(ISO_DATE_TIME) & _chosen(rate, seed, "day_first", F.col("order_id"))
    return orders.withColumn("order_date", F.when(chosen, day_first).otherwise(d))


def inject_returns(lines: DataFrame, rate: float = RETURN_RATE, seed: int = 42) -> DataFrame:
    """Chosen lines with a positive quantity get it negated; zero, null and negative stay."""
    q = F.col("quantity")
    chosen = (q > 0) & _chosen(rate, seed, "return", F.col("item_id"))
    return lines.withColumn("quantity", F.when(chosen, -q).otherwise(q))


def inject_orphan_lines(lines: DataFrame, orders: DataFrame, products: DataFrame, k: int = ORPHAN_LINES,
                        seed: int = 42) -> DataFrame:
    """``k`` new lines pointing to orders that do not exist; only the new rows are returned.

    New ids extend the largest existing id, so they sort after every existing one
    and cannot equal any of them. Products are the ``k`` first by a seeded hash.
    """
    spark = lines.sparkSession
    top_item = lines.agg(F.max("item_id")).scalar()
    top_order = orders.agg(F.max("order_id")).scalar()
    chosen = (products.select("product_id", F.xxhash64(F.lit(seed), F.col("product_id")).alias("_h"))
              .orderBy("_h", "product_id").limit(k))
    # ``chosen`` holds at most k rows, so a window over all of it is cheap.
    chosen = chosen.select("product_id", (F.row_number().over(Window.orderBy("_h", "product_id")) - 1)
                           .alias("_slot"))
    slots = chosen.agg(F.count(F.lit(1))).scalar()
    new = spark.range(1, k + 1).withColumnRenamed("id", "_i").select(
        "_i", top_item.alias("_item"), top_order.alias("_order"), F.pmod(F.col("_i") - 1, slots).alias("_slot"))
    new = new.join(F.broadcast(chosen), "_slot")
    suffix = F.concat(F.lit("-X"), F.format_string("%04d", F.col("_i")))
    return new.select(
        F.concat(F.coalesce(F.col("_item"), F.lit("I")), suffix).alias("item_id"),
        F.concat(F.coalesce(F.col("_order"), F.lit("O")), suffix).alias("order_id"),
        "product_id",
        uniform_int(seed, "orphan_quantity", 1, 3, F.col("_i")).cast(IntegerType()).alias("quantity"),
        F.lit(Decimal("45.00")).cast(DecimalType(12, 2)).alias("unit_price"),
        F.lit(Decimal("0.00")).cast(DecimalType(5, 2)).alias("discount_percent"))


def inject_defects(clean: ShopTables, seed: int = 42) -> ShopTables:
    """All six defect rules at their default rates; orphan lines are appended to the lines."""
    lines = inject_returns(clean.order_lines, seed=seed)
    orphans = inject_orphan_lines(clean.order_lines, clean.orders, clean.products, seed=seed)
    orders = inject_day_first_dates(inject_missing_customers(clean.orders, seed=seed), seed=seed)
    return ShopTables(products=inject_messy_names(clean.products, seed=seed),
                      customers=inject_broken_emails(clean.customers, seed=seed),
                      orders=orders, order_lines=lines.unionByName(orphans))


def generate_raw_tables(spark: SparkSession, n_products: int = 519, n_customers: int = 549, n_orders: int = 599,
                        seed: int = 42) -> ShopTables:
    """Four raw tables of the given sizes with all six kinds of defect."""
    products = synth_products(spark, n_products, seed)
    customers = synth_customers(spark, n_customers, seed)
    orders = synth_orders(customers, n_orders, seed)
    lines = synth_order_lines(orders, products, seed)
    return inject_defects(ShopTables(products, customers, orders, lines), seed)
