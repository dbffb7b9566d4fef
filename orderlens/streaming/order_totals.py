"""Keep the net value of every order up to date while orders and order lines keep arriving.

Both tables are one stream of events. The state remembers the keys seen so far, so
an order or a line that is sent again counts once however late it comes. The keys are
kept on disk by the RocksDB state store, unless the session names another one. Each batch stores one row
per order that it touches, and an order's total is the sum of its rows. So a batch costs
what it brings, not what is stored, and the busiest order is summed in parts.

Every tenth batch adds up the last ten, every hundredth the last ten of those, and so on.
A reader needs at most nine parts of each size, however many batches there were, and each
row is written again once for each size. Smaller parts stay for readers that use them. A batch
counts once its marker stands, which is written last; a failed one is written anew.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import REVENUE_TYPE, line_revenue
from ..operators.cleaning import CLEANED_TABLES_SQL, clean_orders
from ..sources.schemas import ORDER_LINES, RAW_ORDERS
from ..sources.store import path_exists

TOTALS = "order_id string, customer_id string, order_date timestamp_ntz, line_count bigint, revenue decimal(38,6)"
# So many parts are added up to one of the next size. A stored table keeps the number it was begun with.
MERGED = 10
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def order_events(raw_orders: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """One row per cleaned order and per order line, copies dropped; works on tables and on streams."""
    orders = clean_orders(raw_orders).select(
        F.lit("order").alias("kind"), F.col("order_id").alias("key"), "order_id", "customer_id", "order_date",
        F.lit(0).cast("bigint").alias("line_count"), F.lit(0).cast(REVENUE_TYPE).alias("revenue"))
    lines = raw_lines.select(
        F.lit("line"), "item_id", "order_id", F.lit(None).cast("string"), F.lit(None).cast("timestamp_ntz"),
        F.lit(1).cast("bigint"), line_revenue())
    return orders.union(lines).dropDuplicates(["kind", "key"])


def add_up(parts: DataFrame) -> DataFrame:
    """One row per order from any number of partial rows; a line without revenue adds nothing."""
    return parts.groupBy("order_id").agg(
        F.max("customer_id").alias("customer_id"), F.max("order_date").alias("order_date"),
        F.sum("line_count").alias("line_count"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"))


def _part(target: str, size: int, last: int) -> str:
    """Where the sums of the ``size`` batches up to number ``last`` lie."""
    return os.path.join(target, f"batches={size}", f"last={last}")


def _finished(spark: SparkSession, target: str, batch: int) -> bool:
    return path_exists(spark, os.path.join(target, "finished", str(batch)))


def _count_finished(spark: SparkSession, target: str) -> int:
    """The number of finished batches, found with few look-ups: batches finish in turn."""
    above = 1
    while _finished(spark, target, above - 1):
        above *= 2
    low, high = above // 2, above - 1
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if _finished(spark, target, middle - 1) else (low, middle - 1)
    return low


def parts_to_read(batches: int) -> list[tuple[int, int]]:
    """The fewest stored parts (size, last batch) that together hold the first ``batches`` batches once."""
    parts, size = [], 1
    while batches:
        parts += [(size, batches * size - 1 - i * size) for i in range(batches % MERGED)]
        batches, size = batches // MERGED, size * MERGED
    return parts


def start_order_totals(spark: SparkSession, orders: str, lines: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Start adding the orders and order lines at two paths to the table of totals at ``target``.

    Without ``processing_time`` the query takes what is there and stops. Started again
    with the same ``checkpoint``, it goes on where it stopped.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = order_events(reader.schema(RAW_ORDERS).parquet(orders), reader.schema(ORDER_LINES).parquet(lines))

    def store(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if _finished(session, target, batch_id):
            return
        add_up(batch).write.mode("overwrite").parquet(_part(target, 1, batch_id))
        size = MERGED
        while (batch_id + 1) % size == 0:
            smaller = [_part(target, size // MERGED, batch_id - i * (size // MERGED)) for i in range(MERGED)]
            add_up(session.read.schema(TOTALS).parquet(*smaller)).write.mode("overwrite").parquet(_part(target, size, batch_id))
            size *= MERGED
        session.range(1).write.mode("overwrite").parquet(os.path.join(target, "finished", str(batch_id)))

    writer = events.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    if spark.conf.get(STATE_STORE, None):
        return writer.start()
    # A query keeps the settings with which it starts, so the session has this one only for a moment.
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        return writer.start()
    finally:
        spark.conf.unset(STATE_STORE)


def read_order_totals(spark: SparkSession, target: str) -> DataFrame:
    """The current total of every cleaned order; lines that still wait for their order are left out."""
    paths = [_part(target, *part) for part in parts_to_read(_count_finished(spark, target))]
    stored = spark.read.schema(TOTALS).parquet(*paths) if paths else spark.createDataFrame([], TOTALS)
    return add_up(stored).where(F.col("order_date").isNotNull())


# Reference SQL (DuckDB) over the raw tables.
ORDER_TOTALS_SQL = CLEANED_TABLES_SQL + """,
one_order AS (SELECT DISTINCT order_id, customer_id, order_date FROM c_orders),
one_line AS (SELECT DISTINCT item_id, order_id, rev FROM c_rev)
SELECT o.order_id, any_value(o.customer_id), any_value(o.order_date), count(l.item_id),
       cast(coalesce(sum(l.rev), 0) AS decimal(38,6))
FROM one_order o LEFT JOIN one_line l ON l.order_id = o.order_id GROUP BY o.order_id"""
