"""Readers for the four shop tables.

Columns are bound by name, so a file whose columns come in another order, or
carry extra columns, still reads correctly. Columnar files are read with the
declared schema, which spares the footer-reading job of schema inference;
files whose stored types differ can be read with ``cast_types`` instead.
"""

from __future__ import annotations

import csv
import io
import os
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .records import read_records
from .schemas import CLEAN_SCHEMAS, RAW_SCHEMAS


@dataclass(frozen=True)
class ShopTables:
    """The four tables of the shop, raw or cleaned."""

    products: DataFrame
    customers: DataFrame
    orders: DataFrame
    order_lines: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"products": self.products, "customers": self.customers,
                "orders": self.orders, "order_lines": self.order_lines}


def bind_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns by name and cast each to its declared type."""
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def require_columns(path: str, found: list[str], schema: StructType) -> None:
    """Raise ValueError naming the declared columns that a table lacks; reading would fill them with nulls."""
    there = {c.lower() for c in found}
    missing = [f.name for f in schema.fields if f.name.lower() not in there]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")


def protect_null_text(text: Column, null_value: str) -> Column:
    """Text as it is written beside a null marker: a value that ends like the marker gets one more first character."""
    mark = null_value[:1]
    return F.when(text.rlike(f"^{re.escape(mark)}+{re.escape(null_value[1:])}$"), F.concat(F.lit(mark), text)).otherwise(text) \
        if mark else text


def restore_null_text(text: Column, null_value: str) -> Column:
    """The text that :func:`protect_null_text` was given."""
    mark = null_value[:1]
    return F.when(text.rlike(f"^{re.escape(mark)}{{2,}}{re.escape(null_value[1:])}$"), F.substring(text, 2, 1 << 30)).otherwise(text) \
        if mark else text


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
               cast_types: bool = False) -> DataFrame:
    """Read one table in a columnar or text format with a declared schema, binding columns by name.

    ``cast_types`` reads the file's own schema and casts each column to the
    declared type, for files that store a column with another type.
    """
    if fmt == "csv":
        return read_csv_table(spark, path, schema)
    stored = spark.read.format(fmt).load(path)
    require_columns(path, stored.columns, schema)
    if cast_types:
        return bind_schema(stored, schema)
    return spark.read.schema(schema).format(fmt).load(path)


def read_csv_table(spark: SparkSession, path: str, schema: StructType, null_value: str = "\\N",
                   multi_line: bool = False) -> DataFrame:
    """Read comma-separated text with a header; columns are found by header name.

    Every field is read as text with no white space trimmed, then cast to the
    declared type. ``null_value`` marks a null, so an empty string stays an empty
    string. ``multi_line`` is needed only when values hold line breaks; finding where
    records end then takes a second reading. All files of the table then need the same
    line ends and the same header.
    """
    options = {"inferSchema": "false", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"',
               "nullValue": null_value, "emptyValue": "", "multiLine": str(multi_line).lower(), "mode": "FAILFAST"}
    raw = _read_multi_line(spark, path, options) if multi_line else spark.read.options(**options, header="true").csv(path)
    require_columns(path, raw.columns, schema)
    return bind_schema(raw.select([restore_null_text(F.col(f"`{c}`"), null_value).alias(c) for c in raw.columns]), schema)


def _read_multi_line(spark: SparkSession, path: str, options: dict[str, str]) -> DataFrame:
    """The text columns of files whose values may hold line breaks; a file with another header than the first raises an error."""
    records = read_records(spark, path)
    first = records.where("first").first()
    told = first["value"] if first else ""
    names = next(csv.reader(io.StringIO(told.removesuffix("\r").removeprefix("\ufeff"), newline="")), [])
    text = F.regexp_replace("value", "\r$", "") if told.endswith("\r") else F.col("value")
    columns = StructType([StructField(f"_{i}", StringType()) for i in range(len(names))])
    rows = records.select("file", "first", F.from_csv(text, columns.simpleString()[7:-1].replace(":", " "), options).alias("r"))
    header = F.array(*[F.coalesce(F.col(f"r._{i}"), F.lit("")) for i in range(len(names))])
    header = F.transform(header, lambda c: F.regexp_replace(c, "^\ufeff", ""))
    same = F.when(header == F.array(*map(F.lit, names)), False) \
        .otherwise(F.raise_error(F.concat(F.col("file"), F.lit(" has another header than the other files"))).cast("boolean"))
    return rows.where(F.when(F.col("first"), same).otherwise(True)).select([F.col(f"r._{i}").alias(n) for i, n in enumerate(names)])


def read_text_table(spark: SparkSession, path: str, columns: list[str], null_value: str = "\\N",
                    multi_line: bool = False) -> DataFrame:
    """Read comma-separated text with a header and keep every named column as text."""
    schema = StructType([StructType().add(c, StringType()).fields[0] for c in columns])
    return read_csv_table(spark, path, schema, null_value=null_value, multi_line=multi_line)


def raw_table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


def read_raw_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> ShopTables:
    """The four raw tables of a data folder, each `<name>.<fmt>`, with declared schemas; ``fmt`` may be ``csv``."""
    t = {name: read_table(spark, raw_table_path(data_dir, name, fmt), schema, fmt) for name, schema in RAW_SCHEMAS.items()}
    return ShopTables(products=t["raw_products"], customers=t["raw_customers"],
                      orders=t["raw_orders"], order_lines=t["raw_order_lines"])


def read_clean_tables(spark: SparkSession, clean_dir: str, fmt: str = "parquet") -> ShopTables:
    """The four cleaned tables written by :func:`orderlens.sources.sinks.write_clean_tables`."""
    t = {name: read_table(spark, os.path.join(clean_dir, name), schema, fmt)
         for name, schema in CLEAN_SCHEMAS.items()}
    return ShopTables(**t)


def count_rows(named: dict[str, DataFrame], name_column: str = "table_name",
               count_column: str = "row_count") -> DataFrame:
    """One row per table with its row count, computed in a single job."""
    parts = [df.select(F.lit(name).alias(name_column), F.lit(1).alias("_one")) for name, df in named.items()]
    counted = [p.groupBy(name_column).agg(F.count("_one").alias(count_column)) for p in parts]
    out = counted[0]
    for c in counted[1:]:
        out = out.unionByName(c)
    return out


def raw_table_counts(raw: ShopTables) -> DataFrame:
    """Rows read from each raw table, repeated rows included (table_name, row_count)."""
    named = dict(zip(RAW_SCHEMAS, [raw.products, raw.customers, raw.orders, raw.order_lines]))
    counts = count_rows(named)
    # A table with no rows still gets its row.
    names = raw.products.sparkSession.createDataFrame([(n,) for n in RAW_SCHEMAS], "table_name string")
    return (names.join(counts, "table_name", "left")
            .select("table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


# Reference SQL (DuckDB): rows of each raw table registered under its name.
READ_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in RAW_SCHEMAS)
