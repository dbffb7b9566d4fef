"""Run catalog queries by name over a bundle of cleaned tables.

Each entry maps a query name to a function of the cleaned tables, so a caller
can pick queries at run time. Ad hoc SQL can also be run over tables loaded
with :func:`orderlens.plans.pipeline.load_tables`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import catalog as q
from ..sources.tables import ShopTables

CatalogQuery = Callable[[ShopTables], DataFrame]

CATALOG: dict[str, CatalogQuery] = {
    "category_revenue": lambda t: q.category_revenue(t.products, t.order_lines),
    "top_customers": lambda t: q.top_customers(t.customers, t.orders, t.order_lines),
    "monthly_order_counts": lambda t: q.monthly_order_counts(t.orders),
    "never_delivered_customers": lambda t: q.never_delivered_customers(t.customers, t.orders),
    "over_returned_products": lambda t: q.over_returned_products(t.products, t.order_lines),
    "return_rate_by_category": lambda t: q.return_rate_by_category(t.products, t.order_lines),
    "regional_running_revenue": lambda t: q.regional_running_revenue(t.orders, t.order_lines),
    "product_rank_in_category": lambda t: q.product_rank_in_category(t.products, t.order_lines),
    "order_gap_risk": lambda t: q.order_gap_risk(t.orders),
    "monthly_spend_tiers": lambda t: q.monthly_spend_tiers(t.orders, t.order_lines),
    "customer_value_quartiles": lambda t: q.customer_value_quartiles(t.orders, t.order_lines),
    "year_over_year_revenue": lambda t: q.year_over_year_revenue(t.orders, t.order_lines),
    "first_last_category": lambda t: q.first_last_category(t.products, t.orders, t.order_lines),
    "cumulative_revenue_share": lambda t: q.cumulative_revenue_share(t.orders, t.order_lines),
    "cohort_retention": lambda t: q.cohort_retention(t.customers, t.orders),
    "product_pairs": lambda t: q.product_pairs(t.order_lines),
}

# The queries a batch run previews, five rows each.
PREVIEW_QUERIES = ("category_revenue", "top_customers", "return_rate_by_category", "year_over_year_revenue")

# Queries that join lines to the cleaned orders. The join drops orphan lines, so they give the same rows with all raw lines.
JOINED_TO_ORDERS = ("top_customers", "regional_running_revenue", "monthly_spend_tiers", "customer_value_quartiles",
                    "year_over_year_revenue", "first_last_category", "cumulative_revenue_share")


def run_query(tables: ShopTables, name: str, limit: int | None = None) -> DataFrame:
    """Run the catalog query ``name``; ``limit`` keeps only its first rows."""
    if name not in CATALOG:
        raise KeyError(f"unknown catalog query {name!r}; known: {', '.join(CATALOG)}")
    df = CATALOG[name](tables)
    return df if limit is None else df.limit(limit)


def catalog_preview(tables: ShopTables, names: tuple[str, ...] = PREVIEW_QUERIES, rows: int = 5,
                    raw_lines: DataFrame | None = None) -> DataFrame:
    """The first ``rows`` rows of each named query as (query_name, row), the row as JSON text.

    Queries have different columns, so each row is carried as JSON, null fields
    included; the preview of each query is a top-k of that query and never more
    than ``rows`` rows. With ``raw_lines``, queries that join lines to orders read these, which
    spares them the join that cleans the lines.
    """
    out = None
    for name in names:
        joined = raw_lines is not None and name in JOINED_TO_ORDERS
        part = run_query(replace(tables, order_lines=raw_lines) if joined else tables, name, rows)
        part = part.select(F.lit(name).alias("query_name"),
                           F.to_json(F.struct(*[F.col(c) for c in part.columns]),
                                     {"ignoreNullFields": "false"}).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out
