"""Period reports: a current window ending on a date against the window before it.

Windows last 1, 7 or 30 days for a daily, weekly or monthly report and are
inclusive on the calendar date of the order. Date bounds are turned into
timestamp ranges on ``order_date`` (midnight of the first day up to midnight
after the last), which Parquet scans can use to skip data. Both windows are
computed in one pass over the orders and one pass over the lines.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType

from ..functions import exact_ratio, money
from ..session import cut_lineage
from .catalog import order_copies, order_revenue, revenue_of_copies
from .cleaning import CLEANED_TABLES_SQL
from .joins import join_dimension

# Window length in days for each report kind.
WINDOW_DAYS = {"daily": 1, "weekly": 7, "monthly": 30}


@dataclass(frozen=True)
class PeriodBounds:
    """The inclusive date bounds of a report's current and previous window."""

    current_start: dt.date
    current_end: dt.date
    previous_start: dt.date
    previous_end: dt.date


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    try:
        return dt.date.fromisoformat(str(value).strip())
    except ValueError as exc:
        raise ValueError(f"end date must be yyyy-MM-dd, got {value!r}") from exc


def period_bounds(kind: str, end_date: dt.date | str) -> PeriodBounds:
    """Bounds of both windows; the kind is trimmed and lower-cased, anything unknown is an error."""
    key = str(kind).strip().lower()
    if key not in WINDOW_DAYS:
        raise ValueError(f"report kind must be daily, weekly or monthly, got {kind!r}")
    w = WINDOW_DAYS[key]
    end = _as_date(end_date)
    day = dt.timedelta(days=1)
    return PeriodBounds(current_start=end - (w - 1) * day, current_end=end,
                        previous_start=end - (2 * w - 1) * day, previous_end=end - w * day)


def report_bounds(orders: DataFrame) -> DataFrame:
    """Both windows of every report that could end on a date with orders, as text 'yyyy-MM-dd'.

    One row per kind and date. An end date whose previous window would start before
    the year 1 has no row for that kind.
    """
    days = F.explode(F.create_map(*[F.lit(x) for pair in WINDOW_DAYS.items() for x in pair])).alias("kind", "_days")
    ends = orders.select(F.to_date("order_date").alias("_end")).where("_end is not null").distinct().select("_end", days)
    first = F.date_sub("_end", 2 * F.col("_days") - 1)

    def text(day: Column) -> Column:
        return day.cast("string")

    return ends.where(first >= F.lit("0001-01-01").cast(DateType())).select(
        "kind", text(F.date_sub("_end", F.col("_days") - 1)).alias("current_start"), text(F.col("_end")).alias("current_end"),
        text(first).alias("previous_start"), text(F.date_sub("_end", F.col("_days"))).alias("previous_end"))


def _midnight(d: dt.date) -> Column:
    # From text: a Python datetime would pass through the session time zone.
    return F.lit(f"{d.isoformat()} 00:00:00").cast(TimestampNTZType())


def _date_lit(d: dt.date) -> Column:
    return F.lit(d).cast(DateType())


def in_dates(start: dt.date | str, end: dt.date | str, col: str = "order_date") -> Column:
    """order_date on a calendar date from ``start`` to ``end``, both included."""
    s, e = _as_date(start), _as_date(end)
    return (F.col(col) >= _midnight(s)) & (F.col(col) < _midnight(e + dt.timedelta(days=1)))


def tag_periods(orders: DataFrame, kind: str, end_date: dt.date | str) -> DataFrame:
    """Order rows of either window, labelled 'current' or 'previous' with that window's bounds."""
    b = period_bounds(kind, end_date)
    current = in_dates(b.current_start, b.current_end)
    d = _date_lit
    return (orders.filter(in_dates(b.previous_start, b.current_end))
            .withColumn("period", F.when(current, "current").otherwise("previous"))
            .withColumn("start_date", F.when(current, d(b.current_start)).otherwise(d(b.previous_start)))
            .withColumn("end_date", F.when(current, d(b.current_end)).otherwise(d(b.previous_end))))


def _lines_of(picked: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines of the ``picked`` orders."""
    return join_dimension(lines, picked.select("order_id").distinct(), "order_id", "left_semi")


def _window_figures(orders: DataFrame, lines: DataFrame, b: PeriodBounds) -> DataFrame:
    """One row: orders, customers and unrounded revenue of both windows.

    Orders are counted per window with conditional distinct counts; revenue sums
    every pair of a window's order row and a line with the same order_id. The
    windows' orders are stored first: they are few, and the lines are cut down to them.
    """
    tagged = orders.filter(in_dates(b.previous_start, b.current_end)).select(
        "order_id", "customer_id",
        F.when(in_dates(b.current_start, b.current_end), "current").otherwise("previous").alias("period"))
    tagged = cut_lineage(tagged)
    cur = F.col("period") == "current"
    counts = tagged.agg(
        F.countDistinct(F.when(cur, F.col("order_id"))).alias("order_count"),
        F.countDistinct(F.when(~cur, F.col("order_id"))).alias("previous_order_count"),
        F.countDistinct(F.when(cur, F.col("customer_id"))).alias("customer_count"))
    revenue = order_copies(tagged, "period").join(order_revenue(_lines_of(tagged, lines)), "order_id").select(
        "period", revenue_of_copies().alias("revenue")) \
        .agg(F.coalesce(F.sum(F.when(cur, F.col("revenue"))), F.lit(0)).alias("_revenue"),
             F.coalesce(F.sum(F.when(~cur, F.col("revenue"))), F.lit(0)).alias("_previous_revenue"))
    both = revenue.select(F.struct("_revenue", "_previous_revenue")).scalar()
    return counts.select("*", both["_revenue"].alias("_revenue"),
                         both["_previous_revenue"].alias("_previous_revenue"))


def _change(current: Column, previous: Column) -> Column:
    """Percent change, one place; 0.0 when the baseline is zero or negative."""
    return F.when(previous > 0, exact_ratio(current - previous, previous, 1, scale=100)).otherwise(F.lit(0.0))


def period_metrics(orders: DataFrame, lines: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row: distinct orders, revenue (2 places) and distinct customers with order dates in the range."""
    picked = cut_lineage(orders.filter(in_dates(start, end)).select("order_id", "customer_id"))
    counts = picked.agg(F.countDistinct("order_id").alias("order_count"),
                        F.countDistinct("customer_id").alias("customer_count"))
    revenue = order_copies(picked).join(order_revenue(_lines_of(picked, lines)), "order_id") \
        .agg(F.sum(revenue_of_copies())).scalar()
    return counts.select(
        F.col("order_count").cast("bigint"), money(F.coalesce(revenue, F.lit(0))).alias("revenue"),
        F.col("customer_count").cast("bigint"))


def period_change(orders: DataFrame, lines: DataFrame, kind: str, end_date: dt.date | str) -> DataFrame:
    """One row: percent change of orders and of revenue against the previous window."""
    fig = _window_figures(orders, lines, period_bounds(kind, end_date))
    return fig.select(_change(F.col("order_count"), F.col("previous_order_count")).alias("orders_change_percent"),
                      _change(F.col("_revenue"), F.col("_previous_revenue")).alias("revenue_change_percent"))


def period_top_products(products: DataFrame, orders: DataFrame, lines: DataFrame, start: dt.date | str,
                        end: dt.date | str, n: int = 3) -> DataFrame:
    """The ``n`` product names with the most net units in the range, ties by name; rank 1 to ``n``.

    Units are summed per product before the product names are joined, so the best
    seller is combined map-side instead of landing in one join task. Each order row
    counts its lines once: copies of an order are joined once and weighted.
    """
    picked = cut_lineage(order_copies(orders.filter(in_dates(start, end))))
    units = join_dimension(lines.select("order_id", "product_id", "quantity"), picked, "order_id") \
        .groupBy("product_id").agg(F.sum(F.col("quantity") * F.col("_copies")).alias("_units"))
    per_name = units.join(products.select("product_id", "product_name"), "product_id") \
        .groupBy("product_name").agg(F.sum("_units").alias("volume"))
    order = [F.col("volume").desc_nulls_last(), F.col("product_name").asc_nulls_first()]
    top = per_name.orderBy(*order).limit(n)
    # At most ``n`` rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "product_name",
                      F.col("volume").cast("bigint"))


def period_summary(products: DataFrame, orders: DataFrame, lines: DataFrame, kind: str,
                   end_date: dt.date | str) -> tuple[DataFrame, DataFrame]:
    """The whole report: a one-row summary and the current window's top three products."""
    b = period_bounds(kind, end_date)
    fig = _window_figures(orders, lines, b)
    summary = fig.select(
        _date_lit(b.current_start).alias("current_start"), _date_lit(b.current_end).alias("current_end"),
        _date_lit(b.previous_start).alias("previous_start"), _date_lit(b.previous_end).alias("previous_end"),
        F.col("order_count").cast("bigint"), money(F.col("_revenue")).alias("revenue"),
        F.col("customer_count").cast("bigint"),
        _change(F.col("order_count"), F.col("previous_order_count")).alias("orders_change_percent"),
        _change(F.col("_revenue"), F.col("_previous_revenue")).alias("revenue_change_percent"))
    top = period_top_products(products, orders, lines, b.current_start, b.current_end)
    return summary, top


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the report over the cleaned tables, at the
# parameters the report jobs use by default.
# ---------------------------------------------------------------------------

REPORT_END_DATE = "2025-06-30"


def _bounds_sql(kind: str, end_date: str = REPORT_END_DATE) -> PeriodBounds:
    return period_bounds(kind, end_date)


def _window_sql(start: dt.date, end: dt.date) -> str:
    return (f"cast(order_date AS date) BETWEEN DATE '{start.isoformat()}' AND DATE '{end.isoformat()}'")


def _ratio_sql(cur: str, prev: str) -> str:
    return (f"CASE WHEN {prev} > 0 THEN cast(round(cast(({cur} - {prev}) * 100 / {prev} AS decimal(38,12)), 1) "
            f"AS double) ELSE 0.0 END")


def _summary_sql(kind: str) -> str:
    b = _bounds_sql(kind)
    cur, prev = _window_sql(b.current_start, b.current_end), _window_sql(b.previous_start, b.previous_end)
    return CLEANED_TABLES_SQL + f""",
co AS (SELECT * FROM c_orders WHERE {cur}),
po AS (SELECT * FROM c_orders WHERE {prev}),
f AS (SELECT (SELECT count(DISTINCT order_id) FROM co) AS n, (SELECT count(DISTINCT order_id) FROM po) AS pn,
             (SELECT count(DISTINCT customer_id) FROM co) AS cust,
             (SELECT coalesce(sum(l.rev), 0) FROM co JOIN c_rev l ON co.order_id = l.order_id) AS r,
             (SELECT coalesce(sum(l.rev), 0) FROM po JOIN c_rev l ON po.order_id = l.order_id) AS pr)
SELECT DATE '{b.current_start}' AS current_start, DATE '{b.current_end}' AS current_end,
  DATE '{b.previous_start}' AS previous_start, DATE '{b.previous_end}' AS previous_end,
  cast(n AS bigint) AS order_count, cast(round(r, 2) AS double) AS revenue, cast(cust AS bigint) AS customer_count,
  {_ratio_sql("n", "pn")} AS orders_change_percent, {_ratio_sql("r", "pr")} AS revenue_change_percent
FROM f"""


def _top_products_sql(start: dt.date, end: dt.date) -> str:
    return CLEANED_TABLES_SQL + f""",
v AS (SELECT p.product_name, sum(l.quantity) AS volume
      FROM c_orders o JOIN c_lines l ON o.order_id = l.order_id JOIN c_products p ON l.product_id = p.product_id
      WHERE {_window_sql(start, end)} GROUP BY p.product_name)
SELECT cast(row_number() OVER (ORDER BY volume DESC NULLS LAST, product_name NULLS FIRST) AS int) AS rank,
  product_name, cast(volume AS bigint) AS volume
FROM v ORDER BY volume DESC NULLS LAST, product_name NULLS FIRST LIMIT 3"""


def _tag_periods_sql(kind: str) -> str:
    b = _bounds_sql(kind)
    cur = _window_sql(b.current_start, b.current_end)
    return CLEANED_TABLES_SQL + f"""
SELECT *, CASE WHEN {cur} THEN 'current' ELSE 'previous' END AS period,
  CASE WHEN {cur} THEN DATE '{b.current_start}' ELSE DATE '{b.previous_start}' END AS start_date,
  CASE WHEN {cur} THEN DATE '{b.current_end}' ELSE DATE '{b.previous_end}' END AS end_date
FROM c_orders WHERE {_window_sql(b.previous_start, b.current_end)}"""


def _metrics_sql(start: dt.date, end: dt.date) -> str:
    return CLEANED_TABLES_SQL + f""",
co AS (SELECT * FROM c_orders WHERE {_window_sql(start, end)})
SELECT cast((SELECT count(DISTINCT order_id) FROM co) AS bigint) AS order_count,
  cast(round((SELECT coalesce(sum(l.rev), 0) FROM co JOIN c_rev l ON co.order_id = l.order_id), 2) AS double)
    AS revenue,
  cast((SELECT count(DISTINCT customer_id) FROM co) AS bigint) AS customer_count"""


def _change_sql(kind: str) -> str:
    inner = _summary_sql(kind)
    return f"SELECT orders_change_percent, revenue_change_percent FROM ({inner})"


_MONTHLY = _bounds_sql("monthly")
TAG_PERIODS_SQL = _tag_periods_sql("monthly")
PERIOD_METRICS_SQL = _metrics_sql(_MONTHLY.current_start, _MONTHLY.current_end)
PERIOD_CHANGE_SQL = _change_sql("monthly")
PERIOD_TOP_PRODUCTS_SQL = _top_products_sql(_MONTHLY.current_start, _MONTHLY.current_end)
PERIOD_SUMMARY_DAILY_SQL = _summary_sql("daily")
PERIOD_SUMMARY_WEEKLY_SQL = _summary_sql("weekly")
PERIOD_SUMMARY_MONTHLY_SQL = _summary_sql("monthly")
