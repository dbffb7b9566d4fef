"""The batch run: clean, write, load, preview, check and report in one Spark application.

Cleaned tables are written once and every later step reads the written files,
so the cleaning work is not repeated and lineage stays short. Every output is
replaced, never appended, so a rerun after a run that stopped part-way gives
the same outputs as a clean run.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import checks, cleaning, periods, synth
from ..session import cut_lineage
from ..sources.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS
from ..sources.sinks import write_clean_tables, write_flagged_keys, write_integrity_report
from ..sources.store import open_store, path_exists, save_tables
from ..sources.tables import ShopTables, count_rows, raw_table_path, read_clean_tables, read_raw_tables
from .catalog import CATALOG, PREVIEW_QUERIES, run_query

# Name under which each cleaned table is loaded.
LOADED_NAMES = {"products": "products", "customers": "customers", "orders": "orders", "order_lines": "order_items"}
# The large tables are joined and grouped by order again and again.
CLUSTERED_BY = {"orders": "order_id", "order_items": "order_id"}


class MissingInputs(FileNotFoundError):
    """Inputs that do not exist; ``names`` lists them."""

    def __init__(self, paths: dict[str, str]):
        super().__init__("missing inputs: " + ", ".join(f"{name} ({path})" for name, path in paths.items()))
        self.names = list(paths)


def require_paths(spark: SparkSession, paths: dict[str, str]) -> None:
    """Raise :class:`MissingInputs` naming every missing input, before anything is replaced."""
    missing = {name: p for name, p in paths.items() if not path_exists(spark, p)}
    if missing:
        raise MissingInputs(missing)


def load_tables(spark: SparkSession, clean_dir: str, store: str, fmt: str = "parquet") -> DataFrame:
    """Save the cleaned tables in ``store`` as products, customers, orders and order_items, replacing earlier ones together.

    All four inputs are checked first; if one is missing nothing is replaced. The session's SQL
    knows the tables by name afterwards; other programs call :func:`orderlens.sources.store.open_store`.
    Returns (table_name, row_count) of the tables as saved.
    """
    require_paths(spark, {name: os.path.join(clean_dir, name) for name in CLEAN_SCHEMAS})
    save_tables(spark, store, {LOADED_NAMES[name]: df for name, df in read_clean_tables(spark, clean_dir, fmt).as_dict().items()},
                cluster_by=CLUSTERED_BY)
    saved = open_store(spark, store)
    return count_all(spark, {name: saved[name] for name in LOADED_NAMES.values()})


def count_all(spark: SparkSession, tables: dict[str, DataFrame], name_column: str = "table_name") -> DataFrame:
    """(name, row_count) of every table, 0 for those without rows."""
    names = spark.createDataFrame([(n,) for n in tables], f"{name_column} string")
    return names.join(count_rows(tables, name_column), name_column, "left") \
        .select(name_column, F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def loaded_tables(spark: SparkSession, store: str) -> ShopTables:
    """The cleaned tables that :func:`load_tables` saved in ``store``, read in the buckets of their orders."""
    saved = open_store(spark, store)
    return ShopTables(**{name: saved[stored] for name, stored in LOADED_NAMES.items()})


def refresh_catalog(spark: SparkSession, clean_dir: str, store: str) -> DataFrame:
    """Save the cleaned tables in ``store``, run every catalog query on them and save each result under its name.

    Returns (query_name, row_count) of the results as saved.
    """
    load_tables(spark, clean_dir, store)
    tables = loaded_tables(spark, store)
    save_tables(spark, store, ((name, run_query(tables, name)) for name in CATALOG))
    saved = open_store(spark, store)
    return count_all(spark, {name: saved[name] for name in CATALOG}, "query_name")


def clean_all_tables(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Clean the raw tables of ``raw_dir`` into ``out_dir`` and report rows read and kept.

    Writes the four cleaned tables under ``out_dir/cleaned``, the integrity
    report as text under ``out_dir/integrity_report`` and the flagged keys under
    ``out_dir/flagged_keys``. Returns (table_name, raw_rows, kept_rows).
    """
    require_paths(spark, {name: raw_table_path(raw_dir, name) for name in RAW_SCHEMAS})
    raw = read_raw_tables(spark, raw_dir)
    clean_dir = os.path.join(out_dir, "cleaned")
    write_clean_tables(cleaning.clean_tables(raw), clean_dir)
    written = read_clean_tables(spark, clean_dir)
    orphans = cut_lineage(cleaning.orphan_order_ids(raw.order_lines, written.orders))  # for the report and the keys
    write_integrity_report(cleaning.integrity_report(raw, written.orders, orphans), os.path.join(out_dir, "integrity_report"))
    write_flagged_keys(cleaning.flagged_keys(raw, written.orders, orphans), os.path.join(out_dir, "flagged_keys"))
    return cleaning.clean_counts(raw, written)


def end_to_end_run(spark: SparkSession, raw_dir: str, out_dir: str, as_of: dt.datetime | str,
                   kind: str = "monthly", end_date: dt.date | str = "2025-06-30", store: str | None = None) -> DataFrame:
    """One batch run over the raw tables of ``raw_dir``; returns (output_name, row_count).

    Steps: check that all inputs exist; write the cleaned tables; write the
    integrity report and flagged keys; load the cleaned tables into ``store``
    (by default a folder of ``out_dir``); write
    five-row previews of four catalog queries; write the four data checks (a
    failing check is reported, not raised); write the period report and its top
    products. The returned counts are read from the written outputs.
    """
    periods.period_bounds(kind, end_date)  # reject a bad kind or date before any work
    require_paths(spark, {name: raw_table_path(raw_dir, name) for name in RAW_SCHEMAS})
    raw = read_raw_tables(spark, raw_dir)
    clean_dir = os.path.join(out_dir, "cleaned")
    write_clean_tables(cleaning.clean_tables(raw), clean_dir)
    t: ShopTables = read_clean_tables(spark, clean_dir)

    outputs: dict[str, str] = {f"cleaned_{name}": os.path.join(clean_dir, name) for name in CLEAN_SCHEMAS}
    orphans = cut_lineage(cleaning.orphan_order_ids(raw.order_lines, t.orders))  # for the report and the keys
    report = cleaning.integrity_report(raw, t.orders, orphans)
    write_integrity_report(report, os.path.join(out_dir, "integrity_report"))
    outputs["integrity_metrics"] = os.path.join(out_dir, "integrity_report")
    outputs["flagged_keys"] = os.path.join(out_dir, "flagged_keys")
    write_flagged_keys(cleaning.flagged_keys(raw, t.orders, orphans), outputs["flagged_keys"])

    store = store or os.path.join(out_dir, "store")
    load_tables(spark, clean_dir, store)
    t = loaded_tables(spark, store)
    for name in PREVIEW_QUERIES:
        path = os.path.join(out_dir, "previews", name)
        run_query(t, name, 5).write.mode("overwrite").parquet(path)
        outputs[f"preview_{name}"] = path

    outputs["checks"] = os.path.join(out_dir, "checks")
    checks.run_checks(t.orders, t.order_lines, as_of).write.mode("overwrite").parquet(outputs["checks"])

    summary, top = periods.period_summary(t.products, t.orders, t.order_lines, kind, end_date)
    outputs["period_summary"] = os.path.join(out_dir, "period_summary")
    outputs["period_top_products"] = os.path.join(out_dir, "period_top_products")
    summary.write.mode("overwrite").parquet(outputs["period_summary"])
    top.write.mode("overwrite").parquet(outputs["period_top_products"])

    written = {}
    for name, path in outputs.items():
        reader = spark.read.text if name == "integrity_metrics" else spark.read.parquet
        written[name] = reader(path)
    return count_all(spark, written, "output_name")


def write_raw_tables(raw: ShopTables, raw_dir: str) -> None:
    """Write four raw tables as ``raw_dir/<name>.parquet``, replacing earlier copies."""
    for name, df in zip(RAW_SCHEMAS, (raw.products, raw.customers, raw.orders, raw.order_lines)):
        df.select([f.name for f in RAW_SCHEMAS[name].fields]).write.mode("overwrite") \
            .option("compression", "zstd").parquet(raw_table_path(raw_dir, name))


def generate_and_run(spark: SparkSession, out_dir: str, n_products: int, n_customers: int, n_orders: int,
                     as_of: dt.datetime | str, seed: int = 42, kind: str = "monthly",
                     end_date: dt.date | str = "2025-06-30") -> DataFrame:
    """Make raw tables of the given sizes with all six defects, then run the whole batch over them.

    The raw tables go to ``out_dir/raw`` and the run's outputs to ``out_dir/run``.
    Returns (output_name, row_count) for the raw tables and for every output of
    the run.
    """
    raw_dir = os.path.join(out_dir, "raw")
    write_raw_tables(synth.generate_raw_tables(spark, n_products, n_customers, n_orders, seed), raw_dir)
    written = read_raw_tables(spark, raw_dir)
    raw_counts = count_rows(dict(zip(RAW_SCHEMAS, (written.products, written.customers, written.orders,
                                                     written.order_lines))), "output_name", "row_count")
    run = end_to_end_run(spark, raw_dir, os.path.join(out_dir, "run"), as_of, kind, end_date)
    return raw_counts.select("output_name", F.col("row_count").cast("bigint")).unionByName(run)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the row counts of a load and of a whole run with
# the parameters the run job uses (monthly report ending 2025-06-30).
# ---------------------------------------------------------------------------

def _reference_sql() -> tuple[str, str]:
    from ..operators import catalog as q
    from ..operators.cleaning import CLEANED_TABLES_SQL, FLAGGED_KEYS_SQL
    from ..operators.periods import PERIOD_TOP_PRODUCTS_SQL

    def inner(sql: str) -> str:
        return "(" + sql + ")"

    load = CLEANED_TABLES_SQL + """
SELECT 'products' AS table_name, count(*) AS row_count FROM c_products
UNION ALL SELECT 'customers', count(*) FROM c_customers
UNION ALL SELECT 'orders', count(*) FROM c_orders
UNION ALL SELECT 'order_items', count(*) FROM c_lines"""
    parts = [
        ("cleaned_products", "SELECT count(*) FROM c_products"),
        ("cleaned_customers", "SELECT count(*) FROM c_customers"),
        ("cleaned_orders", "SELECT count(*) FROM c_orders"),
        ("cleaned_order_lines", "SELECT count(*) FROM c_lines"),
        ("integrity_metrics", "SELECT 8"),
        ("flagged_keys", "SELECT count(*) FROM " + inner(FLAGGED_KEYS_SQL)),
        ("checks", "SELECT 4"),
        ("period_summary", "SELECT 1"),
        ("period_top_products", "SELECT count(*) FROM " + inner(PERIOD_TOP_PRODUCTS_SQL)),
        ("preview_category_revenue", "SELECT least(5, count(*)) FROM " + inner(q.CATEGORY_REVENUE_SQL)),
        ("preview_top_customers", "SELECT least(5, count(*)) FROM " + inner(q.TOP_CUSTOMERS_SQL)),
        ("preview_return_rate_by_category",
         "SELECT least(5, count(*)) FROM " + inner(q.RETURN_RATE_BY_CATEGORY_SQL)),
        ("preview_year_over_year_revenue",
         "SELECT least(5, count(*)) FROM " + inner(q.YEAR_OVER_YEAR_REVENUE_SQL)),
    ]
    run = CLEANED_TABLES_SQL + "\n" + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS output_name, cast(({sql}) AS bigint) AS row_count" for name, sql in parts)
    return load, run


LOAD_TABLES_SQL, END_TO_END_RUN_SQL = _reference_sql()
