"""Take in a delivery of the four raw tables as comma-separated text and show how well each column is filled."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .schemas import RAW_SCHEMAS
from .tables import bind_schema, raw_table_path, read_table, read_text_table

# Words that spreadsheets and data tools write for a missing value.
MISSING_WORDS = ("NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
                 "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")


def import_delivery(spark: SparkSession, source: str, target: str, missing_words: Sequence[str] = ()) -> None:
    """Store the tables `<name>.csv` of ``source`` with their declared types as `<name>.parquet` in ``target``.

    Columns are found by header name; one that is absent raises an error that names it.
    A field without characters is missing, and so is one that equals one of the
    ``missing_words``. Other text stays as it is, line breaks included. Large files are
    split among tasks.
    """
    def present(value: Column) -> Column:
        return F.when(~value.isin("", *missing_words), value)

    for name, schema in RAW_SCHEMAS.items():
        text = read_text_table(spark, raw_table_path(source, name, "csv"), schema.names, null_value="", multi_line=True)
        bind_schema(text.select([present(F.col(c)).alias(c) for c in text.columns]), schema) \
            .write.mode("overwrite").parquet(raw_table_path(target, name))


def column_fill(spark: SparkSession, data_dir: str, missing_words: Sequence[str] = MISSING_WORDS) -> DataFrame:
    """One row per raw table and column: rows, missing values, different values and length of all text.

    ``missing_with_words`` also counts values that equal one of the ``missing_words``.
    ``characters`` is null for columns that are not text.
    """
    return reduce(DataFrame.union, [_fill(read_table(spark, raw_table_path(data_dir, name), schema), name, missing_words)
                                    for name, schema in RAW_SCHEMAS.items()])


def _fill(table: DataFrame, name: str, missing_words: Sequence[str]) -> DataFrame:
    # Equal values are counted before the shuffle, so a value that fills a column is one row of each task.
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in table.columns])
    values = table.select(F.explode(pairs).alias("p")).groupBy("p.column_name", "p.value").agg(F.count(F.lit(1)).alias("n"))
    missing = F.col("value").isNull()
    figures = values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(missing, F.col("n"))).alias("missing_count"),
        F.sum(F.when(missing | F.col("value").isin(*missing_words), F.col("n"))).alias("missing_with_words"),
        F.count("value").alias("distinct_count"), F.sum(F.length("value") * F.col("n")).alias("characters"))
    text = [(f.name, isinstance(f.dataType, StringType)) for f in table.schema.fields]
    columns = table.sparkSession.createDataFrame(text, "column_name string, is_text boolean")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "missing_count", "missing_with_words", "distinct_count")]
    return columns.join(figures, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name", *counts,
        F.when(F.col("is_text"), F.coalesce("characters", F.lit(0))).alias("characters"))


def _fill_sql(table: str, column: str, is_text: bool) -> str:
    words = ", ".join(f"'{w}'" for w in ("", *MISSING_WORDS))
    value = f"nullif(cast({column} AS varchar), '')"
    return (f"SELECT '{table}', '{column}', count(*), count(*) - count({value}), "
            f"count(*) FILTER (WHERE {value} IS NULL OR {value} IN ({words})), count(DISTINCT {value}), "
            + (f"coalesce(sum(length({value})), 0)" if is_text else "NULL") + f" FROM {table}")


# Reference SQL (DuckDB) over the raw tables that a delivery holds.
COLUMN_FILL_SQL = "\nUNION ALL\n".join(
    _fill_sql(name, f.name, isinstance(f.dataType, StringType)) for name, schema in RAW_SCHEMAS.items() for f in schema.fields)
