"""Declared schemas of the raw and cleaned shop tables.

Raw tables keep dirty text as text: order dates and customer keys are neither
parsed nor trimmed. Cleaning turns the order date into a timestamp without zone.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DecimalType, IntegerType, StringType, StructField, StructType,
                               TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRODUCTS = _schema(("product_id", StringType()), ("product_name", StringType()), ("category", StringType()),
                   ("subcategory", StringType()), ("cost_price", DecimalType(12, 2)))
CUSTOMERS = _schema(("customer_id", StringType()), ("customer_name", StringType()), ("email", StringType()),
                    ("registration_date", DateType()), ("customer_type", StringType()))
RAW_ORDERS = _schema(("order_id", StringType()), ("customer_id", StringType()), ("order_date", StringType()),
                     ("status", StringType()), ("region_code", StringType()))
ORDERS = _schema(("order_id", StringType()), ("customer_id", StringType()), ("order_date", TimestampNTZType()),
                 ("status", StringType()), ("region_code", StringType()))
ORDER_LINES = _schema(("item_id", StringType()), ("order_id", StringType()), ("product_id", StringType()),
                      ("quantity", IntegerType()), ("unit_price", DecimalType(12, 2)),
                      ("discount_percent", DecimalType(5, 2)))

# Raw table name -> declared schema, in the order the tables are reported.
RAW_SCHEMAS = {
    "raw_products": PRODUCTS,
    "raw_customers": CUSTOMERS,
    "raw_orders": RAW_ORDERS,
    "raw_order_lines": ORDER_LINES,
}

# Cleaned table name -> schema.
CLEAN_SCHEMAS = {
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "orders": ORDERS,
    "order_lines": ORDER_LINES,
}
