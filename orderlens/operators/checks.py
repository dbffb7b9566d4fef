"""Data-quality checks. Each gives one row (check_name, violations, passed).

A check passes at zero violations. Nulls are never violations and repeated rows
count each time. A failed check is a result, not an error, so a run of all
checks always reports all four.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from .cleaning import normalize_order_dates, order_keys


def _result(counted: DataFrame, name: str) -> DataFrame:
    return counted.select(F.lit(name).alias("check_name"),
                          F.col("violations").cast("bigint").alias("violations"),
                          (F.col("violations") == 0).alias("passed"))


def _as_of(as_of: dt.datetime | str | None) -> Column:
    if as_of is None:
        return F.localtimestamp().cast(TimestampNTZType())
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    # From text: a Python datetime would pass through the session time zone.
    return F.lit(as_of.replace(tzinfo=None).isoformat(sep=" ")).cast(TimestampNTZType())


def check_orphan_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Line rows whose order_id equals, as exact text, no order_id of ``orders``."""
    missing = lines.join(order_keys(orders), "order_id", "left_anti")
    return _result(missing.agg(F.count(F.lit(1)).alias("violations")), "orphan_lines")


def check_discount_bound(lines: DataFrame, upper: float = 100) -> DataFrame:
    """Line rows with a discount strictly above ``upper``; there is no lower bound."""
    return _result(lines.agg(F.count_if(F.col("discount_percent") > F.lit(upper)).alias("violations")),
                   "discount_above_100")


def check_nonzero_quantity(lines: DataFrame) -> DataFrame:
    """Line rows with a quantity of exactly zero; returns (negative) pass."""
    return _result(lines.agg(F.count_if(F.col("quantity") == 0).alias("violations")), "zero_quantity")


def check_future_orders(orders: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Order rows dated strictly after ``as_of`` (default: the local clock, not repeatable).

    Raw orders are accepted too: a text date is read as cleaning reads it, and an
    unreadable date is no violation.
    """
    if dict(orders.dtypes)["order_date"] == "string":
        orders = normalize_order_dates(orders)
    return _result(orders.agg(F.count_if(F.col("order_date") > _as_of(as_of)).alias("violations")),
                   "future_orders")


def run_checks(orders: DataFrame, lines: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """All four checks as four rows. The two line checks share one scan."""
    line_counts = lines.agg(F.count_if(F.col("discount_percent") > 100).alias("discount_above_100"),
                            F.count_if(F.col("quantity") == 0).alias("zero_quantity"))
    both = line_counts.selectExpr("stack(2, 'discount_above_100', discount_above_100, "
                                  "'zero_quantity', zero_quantity) as (check_name, violations)")
    both = both.select("check_name", F.col("violations").cast("bigint").alias("violations"),
                       (F.col("violations") == 0).alias("passed"))
    return (check_orphan_lines(lines, orders).unionByName(both)
            .unionByName(check_future_orders(orders, as_of)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the checks, over the raw tables registered under
# their names; the checks of a run read the cleaned tables. The moment is the
# one the check jobs use.
# ---------------------------------------------------------------------------

CHECK_MOMENT_SQL = "TIMESTAMP '2026-01-01 00:00:00'"


def _check_sql(name: str, count: str, source: str) -> str:
    return f"SELECT '{name}' AS check_name, {count} AS violations, {count} = 0 AS passed FROM {source}"


CHECK_ORPHAN_LINES_SQL = _check_sql(
    "orphan_lines", "count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM raw_orders))", "raw_order_lines")
CHECK_DISCOUNT_BOUND_SQL = _check_sql(
    "discount_above_100", "count(*) FILTER (WHERE discount_percent > 100)", "raw_order_lines")
CHECK_NONZERO_QUANTITY_SQL = _check_sql("zero_quantity", "count(*) FILTER (WHERE quantity = 0)", "raw_order_lines")


def _future_sql(source: str) -> str:
    return _check_sql("future_orders", f"count(*) FILTER (WHERE order_date > {CHECK_MOMENT_SQL})", source)


def _run_checks_sql() -> str:
    from .cleaning import CLEANED_TABLES_SQL
    return CLEANED_TABLES_SQL + "\n" + "\nUNION ALL\n".join([
        _check_sql("orphan_lines", "count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM c_orders))",
                   "c_lines"),
        _check_sql("discount_above_100", "count(*) FILTER (WHERE discount_percent > 100)", "c_lines"),
        _check_sql("zero_quantity", "count(*) FILTER (WHERE quantity = 0)", "c_lines"),
        _future_sql("c_orders")])


def _future_orders_sql() -> str:
    from .cleaning import CLEANED_TABLES_SQL
    return CLEANED_TABLES_SQL + "\n" + _future_sql("n_orders")


CHECK_FUTURE_ORDERS_SQL = _future_orders_sql()
RUN_CHECKS_SQL = _run_checks_sql()
