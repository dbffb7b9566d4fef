"""Writers for cleaned tables, comma-separated text and the integrity report.

Every writer replaces what was at its target; nothing is appended.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampNTZType

from .schemas import CLEAN_SCHEMAS
from .tables import ShopTables, protect_null_text, read_text_table


def write_csv_table(df: DataFrame, path: str, null_value: str = "\\N") -> None:
    """Replace ``path`` with comma-separated text and a header, columns in frame order.

    No white space is trimmed, timestamps are written as 'yyyy-MM-dd HH:mm:ss',
    and null is written as ``null_value`` so that an empty string stays distinct.
    Text that equals ``null_value`` gets another first character, which the reader removes.
    """
    def field(f: StructField) -> Column:
        if isinstance(f.dataType, TimestampNTZType):
            return F.col(f.name).cast("string").alias(f.name)
        return protect_null_text(F.col(f.name), null_value).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)

    out = df.select([field(f) for f in df.schema.fields])
    (out.write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"').option("nullValue", null_value).option("emptyValue", '""').csv(path))


def write_and_read_back_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as text with :func:`write_csv_table` and read every column back as text."""
    write_csv_table(df, path)
    return read_text_table(df.sparkSession, path, df.columns, multi_line=True)


def write_clean_tables(clean: ShopTables, out_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Write the four cleaned tables under ``out_dir``, one folder each, replacing earlier copies.

    Orders and order lines are the large tables; both are written sorted within
    files by ``order_id``, each order in one file, so that readers that join them on
    that key read clustered data and a store deals them to buckets without many small files.
    """
    paths = {}
    for name, df in clean.as_dict().items():
        path = os.path.join(out_dir, name)
        data = df.select([f.name for f in CLEAN_SCHEMAS[name].fields])
        if name == "orders":  # the lines were dealt by order when they met the cleaned orders
            data = data.repartition("order_id")
        if name in ("orders", "order_lines"):
            data = data.sortWithinPartitions("order_id")
        writer = data.write.mode("overwrite").format(fmt)
        (writer.option("compression", "zstd") if fmt == "parquet" else writer).save(path)
        paths[name] = path
    return paths


def integrity_report_lines(report: DataFrame) -> DataFrame:
    """The report as (line_no, text) with text 'metric: value', in position order."""
    return report.select(F.col("position").cast("int").alias("line_no"),
                         F.concat(F.col("metric"), F.lit(": "), F.col("value").cast("string")).alias("text"))


def write_integrity_report(report: DataFrame, path: str) -> None:
    """Replace ``path`` with one text line 'metric: value' per metric, in position order.

    The report has eight rows, so one ordered file is written.
    """
    (integrity_report_lines(report).orderBy("line_no").coalesce(1).select("text")
     .write.mode("overwrite").text(path))


def read_integrity_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a written report back as (line_no, text); line numbers follow the file order."""
    lines = spark.read.text(path).select(F.col("value").alias("text"))
    # The report is one small ordered file; the line number is the row index in it.
    numbered = lines.withColumn("_idx", F.monotonically_increasing_id())
    return numbered.select(F.row_number().over(_order_window()).cast("int").alias("line_no"), "text")


def _order_window():
    from pyspark.sql import Window
    return Window.orderBy("_idx")


def write_flagged_keys(flagged: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace ``path`` with the flagged-keys table (rule, key)."""
    flagged.write.mode("overwrite").format(fmt).save(path)


def _reference_sql() -> tuple[str, str]:
    from ..operators.cleaning import CLEANED_TABLES_SQL, INTEGRITY_REPORT_SQL
    csv = CLEANED_TABLES_SQL + """
SELECT order_id, customer_id, strftime(order_date, '%Y-%m-%d %H:%M:%S') AS order_date, status, region_code
FROM c_orders"""
    report = ("SELECT cast(position AS int) AS line_no, metric || ': ' || cast(value AS varchar) AS text FROM ("
              + INTEGRITY_REPORT_SQL + ")")
    return csv, report


# Reference SQL (DuckDB): what a written and re-read cleaned-orders text file and
# integrity report hold.
WRITE_CLEANED_CSV_SQL, WRITE_INTEGRITY_REPORT_SQL = _reference_sql()
