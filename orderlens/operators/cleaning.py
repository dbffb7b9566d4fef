"""Cleaning of the four raw shop tables and the integrity report of a cleaning run.

Orders lose rows without a customer key or a readable date; products get
stripped, title-cased names; customers pass unchanged (bad emails are only
flagged); order lines are kept only when their order survived. No rule removes
repeated rows. All steps are narrow column expressions except the order-line
filter, a semi join on ``order_id``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import clean_name, is_valid_email, with_order_dates
from ..functions.dates import parse_order_date
from ..sources.tables import ShopTables
from .joins import fits_broadcast

# The orders that lines miss are noted in a bitmap of at most so many rows of 64 bits, which is broadcast.
BITMAP_ROWS = 1 << 20

# The eight metrics of the integrity report, in their fixed order.
INTEGRITY_METRICS = (
    "raw_orders",
    "missing_customer_ids",
    "raw_products",
    "raw_customers",
    "malformed_emails",
    "raw_order_lines",
    "return_lines",
    "orphan_lines",
)


def has_customer_key(col: str = "customer_id"):
    """True when the key is neither null nor exactly empty; nothing is trimmed."""
    return F.col(col).isNotNull() & (F.col(col) != "")


def drop_missing_customer_keys(orders: DataFrame, col: str = "customer_id") -> DataFrame:
    """Order rows whose customer key is neither null nor the empty string."""
    return orders.filter(has_customer_key(col))


def normalize_order_dates(orders: DataFrame, col: str = "order_date") -> DataFrame:
    """The order date text read into a timestamp without zone; null where no layout fits."""
    return with_order_dates(orders, col)


def drop_unparsed_dates(orders: DataFrame, col: str = "order_date") -> DataFrame:
    """Rows whose date was read; the dropped rows are not counted anywhere.

    The date is exploded from a one-element array that is null for unread rows,
    which drops them like a filter would. A filter would be pushed below the
    date parse and repeat the whole parse for every row.
    """
    value = F.col(col)
    return orders.withColumn(col, F.explode(F.when(value.isNotNull(), F.array(value))))


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders with a customer key and a readable date, the date as a timestamp."""
    return raw_orders.transform(drop_missing_customer_keys).transform(normalize_order_dates) \
        .transform(drop_unparsed_dates)


def clean_products(raw_products: DataFrame) -> DataFrame:
    """Products with names stripped of surrounding white space and title-cased."""
    return raw_products.withColumn("product_name", clean_name("product_name"))


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """Customers unchanged: malformed emails are flagged elsewhere, never fixed or dropped."""
    return raw_customers


def flag_invalid_emails(customers: DataFrame) -> DataFrame:
    """customer_id of every customer row whose email is not of the form name@domain.suffix."""
    return customers.filter(~is_valid_email("email")).select("customer_id")


def order_keys(orders: DataFrame) -> DataFrame:
    """The distinct order ids of ``orders``.

    Copies of an order collapse before the shuffle (partial aggregation), so an
    order repeated many times cannot pile up in one join task, and the join
    that follows reuses this shuffle's partitioning.
    """
    return orders.select("order_id").distinct()


def clean_order_lines(raw_lines: DataFrame, cleaned_orders: DataFrame) -> DataFrame:
    """Lines whose order_id is the order_id of at least one cleaned order row.

    A semi join keeps each line once however many order rows match, and keeps
    repeated line rows. Negative, zero and null quantities are kept.
    """
    return raw_lines.join(order_keys(cleaned_orders), "order_id", "left_semi") \
        .select(*raw_lines.columns)


def clean_order_lines_in_place(raw_lines: DataFrame, cleaned_orders: DataFrame) -> DataFrame:
    """The same rows as :func:`clean_order_lines`, for orders too many to broadcast; most lines are not shuffled.

    Every order id has a bit, by its hash, in a bitmap of bounded size. The bits of ids without a
    cleaned order are set. A line whose bit is not set has its order and stays where it is. Only the
    others, orphans and lines that share a bit with one, are shuffled to be compared by their order ids.
    """
    word = F.pmod(F.xxhash64("order_id"), F.lit(BITMAP_ROWS))
    bit = F.pmod(F.shiftrightunsigned(F.xxhash64("order_id"), 32), F.lit(64)).cast("int")
    missing = order_keys(raw_lines).join(order_keys(cleaned_orders), "order_id", "left_anti")
    bitmap = missing.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    lines = raw_lines.withColumn("_word", word).join(F.broadcast(bitmap), "_word", "left")
    is_set = F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    return lines.where(~is_set).select(*raw_lines.columns) \
        .unionAll(clean_order_lines(lines.where(is_set).select(*raw_lines.columns), cleaned_orders))


def orphan_lines(raw_lines: DataFrame, cleaned_orders: DataFrame) -> DataFrame:
    """Lines whose order_id matches no cleaned order, including lines of dropped orders."""
    return raw_lines.join(order_keys(cleaned_orders), "order_id", "left_anti")


def dropped_orders(raw_orders: DataFrame) -> DataFrame:
    """The order rows that cleaning drops, with ``reason`` and the ``bad_value`` as given."""
    no_customer = F.coalesce(F.col("customer_id"), F.lit("")) == ""
    reason = F.when(no_customer, "missing_customer").when(parse_order_date("order_date").isNull(), "unreadable_date")
    return raw_orders.withColumn("reason", reason).where(F.col("reason").isNotNull()) \
        .withColumn("bad_value", F.when(F.col("reason") == "missing_customer", F.col("customer_id")).otherwise(F.col("order_date")))


def dropped_order_lines(raw_lines: DataFrame, raw_orders: DataFrame, cleaned_orders: DataFrame) -> DataFrame:
    """The order lines that cleaning drops: their order was dropped too, or never existed."""
    known = order_keys(raw_orders).withColumn("_known", F.lit(True))
    return orphan_lines(raw_lines, cleaned_orders).join(known, "order_id", "left") \
        .withColumn("reason", F.when(F.col("_known"), "order_dropped").otherwise("unknown_order")) \
        .withColumn("bad_value", F.col("order_id")).select(*raw_lines.columns, "reason", "bad_value")


def orphan_order_ids(raw_lines: DataFrame, cleaned_orders: DataFrame) -> DataFrame:
    """Distinct orphan order ids with the number of raw line rows dropped for each."""
    return (orphan_lines(raw_lines, cleaned_orders).groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("line_count")))


def count_return_lines(raw_lines: DataFrame) -> DataFrame:
    """One row: raw line rows with a negative quantity, counted before any line is dropped."""
    return raw_lines.agg(F.count_if(F.col("quantity") < 0).alias("return_lines"))


def clean_tables(raw: ShopTables) -> ShopTables:
    """Clean all four tables; lines follow the cleaned orders."""
    orders = clean_orders(raw.orders)
    return ShopTables(products=clean_products(raw.products), customers=clean_customers(raw.customers),
                      orders=orders, order_lines=clean_order_lines(raw.order_lines, orders))


def clean_tables_to_store(raw: ShopTables) -> ShopTables:
    """The tables of :func:`clean_tables`, for storing them whole.

    Lines that are grouped by order next may as well be shuffled for the semi join. Lines that
    are stored stay where they are, which also keeps neighbouring rows alike and the files small.
    """
    clean = clean_tables(raw)
    few = fits_broadcast(raw.orders)  # cleaning only drops orders
    lines = clean_order_lines(raw.order_lines, F.broadcast(clean.orders)) if few else clean_order_lines_in_place(raw.order_lines, clean.orders)
    return replace(clean, order_lines=lines)


def integrity_report(raw: ShopTables, cleaned_orders: DataFrame | None = None, orphan_ids: DataFrame | None = None) -> DataFrame:
    """The eight counts of a cleaning run as (position, metric, value), in fixed order.

    Each table is scanned once with all of its counts in one aggregate; the four
    one-row results are combined and turned into rows. ``orphan_ids``, if stored
    before, are those of :func:`orphan_order_ids`.
    """
    cleaned_orders = clean_orders(raw.orders) if cleaned_orders is None else cleaned_orders
    orders = raw.orders.agg(F.count(F.lit(1)).alias("raw_orders"),
                            F.count_if(~has_customer_key()).alias("missing_customer_ids"))
    products = raw.products.agg(F.count(F.lit(1)).alias("raw_products"))
    customers = raw.customers.agg(F.count(F.lit(1)).alias("raw_customers"),
                                  F.count_if(~is_valid_email("email")).alias("malformed_emails"))
    lines = raw.order_lines.agg(F.count(F.lit(1)).alias("raw_order_lines"),
                                F.count_if(F.col("quantity") < 0).alias("return_lines"))
    orphans = orphan_lines(raw.order_lines, cleaned_orders).agg(F.count(F.lit(1)).alias("orphan_lines")) if orphan_ids is None \
        else orphan_ids.agg(F.coalesce(F.sum("line_count"), F.lit(0)).alias("orphan_lines"))
    # Each count is a scalar subquery; counts over the same table share one scan.
    figures = [(orders, ("raw_orders", "missing_customer_ids")), (products, ("raw_products",)),
               (customers, ("raw_customers", "malformed_emails")), (lines, ("raw_order_lines", "return_lines")),
               (orphans, ("orphan_lines",))]
    wide = raw.orders.sparkSession.range(1).select(
        *[agg.select(m).scalar().alias(m) for agg, metrics in figures for m in metrics])
    stack = ", ".join(f"{i + 1}, '{m}', cast({m} as bigint)" for i, m in enumerate(INTEGRITY_METRICS))
    return wide.selectExpr(f"stack({len(INTEGRITY_METRICS)}, {stack}) as (position, metric, value)") \
        .select(F.col("position").cast("int"), "metric", "value")


def flagged_keys(raw: ShopTables, cleaned_orders: DataFrame | None = None, orphan_ids: DataFrame | None = None) -> DataFrame:
    """The key lists of the report as (rule, key): malformed emails and orphan order ids."""
    if orphan_ids is None:
        orphan_ids = orphan_order_ids(raw.order_lines, clean_orders(raw.orders) if cleaned_orders is None else cleaned_orders)
    emails = flag_invalid_emails(raw.customers).select(F.lit("malformed_email").alias("rule"),
                                                       F.col("customer_id").alias("key"))
    orphans = orphan_ids.select(F.lit("orphan_order").alias("rule"), F.col("order_id").alias("key"))
    return emails.unionByName(orphans)


def clean_counts(raw: ShopTables, clean: ShopTables) -> DataFrame:
    """(table_name, raw_rows, kept_rows) for products, customers, orders and order_lines."""
    parts = []
    for name in ("products", "customers", "orders", "order_lines"):
        r = getattr(raw, name).agg(F.count(F.lit(1)).alias("raw_rows"))
        k = getattr(clean, name).agg(F.count(F.lit(1)).alias("kept_rows"))
        parts.append(r.select(F.lit(name).alias("table_name"), "raw_rows", k.scalar().alias("kept_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables registered under their names.
# It restates the cleaning rules independently of the DataFrame code above and
# is used by the tests to check it.
# ---------------------------------------------------------------------------

_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(column: str) -> str:
    return f"regexp_replace({column}, '^{_WS}+|{_WS}+$', '', 'g')"
_DT = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"
_D = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
_DF = r"^(\d{1,2})-(\d{1,2})-(\d{4})$"


def _g(layout: str, i: int) -> str:
    return f"cast(regexp_extract(t, '{layout}', {i}) as int)"


def _ts(y: str, m: str, d: str, h: str = "0", mi: str = "0", s: str = "0") -> str:
    return (f"CASE WHEN {h} < 24 AND {mi} < 60 AND {s} < 60 "
            f"THEN try(make_timestamp({y}, {m}, {d}, {h}, {mi}, {s})) END")


# The order date rule: strip, then the first of three layouts that fits.
ORDER_DATE_SQL = (
    f"CASE WHEN regexp_matches(t, '{_DT}') THEN "
    + _ts(_g(_DT, 1), _g(_DT, 2), _g(_DT, 3), _g(_DT, 4), _g(_DT, 5), _g(_DT, 6))
    + f" WHEN regexp_matches(t, '{_D}') THEN " + _ts(_g(_D, 1), _g(_D, 2), _g(_D, 3))
    + f" WHEN regexp_matches(t, '{_DF}') THEN " + _ts(_g(_DF, 3), _g(_DF, 2), _g(_DF, 1))
    + " END"
)

_EMAIL_CHAR = r"[\p{L}\p{Nd}_.\-]"
VALID_EMAIL_SQL = ("coalesce(regexp_full_match(email, '" + _EMAIL_CHAR + "+@" + _EMAIL_CHAR
                   + r"+\.[\p{L}\p{Nd}_]+\n?'), false)")

TITLE_NAME_SQL = (
    "CASE WHEN product_name IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all("
    + _strip("product_name")
    + r", '(\pL+|\PL+)'), lambda w: CASE WHEN regexp_matches(w, '^\pL') THEN upper(w[1]) || lower(w[2:]) "
    "ELSE w END), '') END"
)

# Common table expressions of the cleaned tables; queries append their own.
CLEANED_TABLES_SQL = f"""WITH
n_orders AS (
  SELECT order_id, customer_id, {ORDER_DATE_SQL} AS order_date, status, region_code
  FROM (SELECT *, {_strip("order_date")} AS t FROM raw_orders)),
c_orders AS (
  SELECT * FROM n_orders WHERE customer_id IS NOT NULL AND customer_id <> '' AND order_date IS NOT NULL),
c_lines AS (
  SELECT * FROM raw_order_lines WHERE order_id IN (SELECT order_id FROM c_orders)),
c_products AS (
  SELECT product_id, {TITLE_NAME_SQL} AS product_name, category, subcategory, cost_price FROM raw_products),
c_customers AS (SELECT * FROM raw_customers),
c_rev AS (
  SELECT *, cast(cast(quantity AS decimal(10,0)) * unit_price * (100 - discount_percent) * 0.01
                 AS decimal(38,6)) AS rev
  FROM c_lines)"""

CLEANED_ORDERS_SQL = CLEANED_TABLES_SQL + "\nSELECT * FROM c_orders"
CLEANED_PRODUCTS_SQL = CLEANED_TABLES_SQL + "\nSELECT * FROM c_products"
CLEANED_CUSTOMERS_SQL = CLEANED_TABLES_SQL + "\nSELECT * FROM c_customers"
CLEANED_ORDER_LINES_SQL = CLEANED_TABLES_SQL + "\nSELECT * FROM c_lines"
DROP_MISSING_CUSTOMER_KEYS_SQL = "SELECT * FROM raw_orders WHERE customer_id IS NOT NULL AND customer_id <> ''"
NORMALIZE_ORDER_DATES_SQL = CLEANED_TABLES_SQL + "\nSELECT * FROM n_orders"
DROP_UNPARSED_DATES_SQL = CLEANED_TABLES_SQL + "\nSELECT * FROM n_orders WHERE order_date IS NOT NULL"
FLAG_INVALID_EMAILS_SQL = f"SELECT customer_id FROM raw_customers WHERE NOT {VALID_EMAIL_SQL}"
COUNT_RETURN_LINES_SQL = "SELECT count(*) FILTER (WHERE quantity < 0) AS return_lines FROM raw_order_lines"
ORPHAN_ORDER_IDS_SQL = CLEANED_TABLES_SQL + """
SELECT order_id, count(*) AS line_count FROM raw_order_lines
WHERE order_id NOT IN (SELECT order_id FROM c_orders) GROUP BY order_id"""
INTEGRITY_REPORT_SQL = CLEANED_TABLES_SQL + f"""
SELECT * FROM (
  SELECT 1 AS position, 'raw_orders' AS metric, (SELECT count(*) FROM raw_orders) AS value
  UNION ALL SELECT 2, 'missing_customer_ids',
    (SELECT count(*) FROM raw_orders WHERE customer_id IS NULL OR customer_id = '')
  UNION ALL SELECT 3, 'raw_products', (SELECT count(*) FROM raw_products)
  UNION ALL SELECT 4, 'raw_customers', (SELECT count(*) FROM raw_customers)
  UNION ALL SELECT 5, 'malformed_emails', (SELECT count(*) FROM raw_customers WHERE NOT {VALID_EMAIL_SQL})
  UNION ALL SELECT 6, 'raw_order_lines', (SELECT count(*) FROM raw_order_lines)
  UNION ALL SELECT 7, 'return_lines', (SELECT count(*) FROM raw_order_lines WHERE quantity < 0)
  UNION ALL SELECT 8, 'orphan_lines',
    (SELECT count(*) FROM raw_order_lines WHERE order_id NOT IN (SELECT order_id FROM c_orders)))
ORDER BY position"""
FLAGGED_KEYS_SQL = CLEANED_TABLES_SQL + f"""
SELECT 'malformed_email' AS rule, customer_id AS key FROM raw_customers WHERE NOT {VALID_EMAIL_SQL}
UNION ALL
SELECT DISTINCT 'orphan_order', order_id FROM raw_order_lines WHERE order_id NOT IN (SELECT order_id FROM c_orders)"""
CLEAN_ALL_TABLES_SQL = CLEANED_TABLES_SQL + """
SELECT 'products' AS table_name, (SELECT count(*) FROM raw_products) AS raw_rows,
       (SELECT count(*) FROM c_products) AS kept_rows
UNION ALL SELECT 'customers', (SELECT count(*) FROM raw_customers), (SELECT count(*) FROM c_customers)
UNION ALL SELECT 'orders', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM c_orders)
UNION ALL SELECT 'order_lines', (SELECT count(*) FROM raw_order_lines), (SELECT count(*) FROM c_lines)"""
