"""Global ranks and running sums without a single-partition window.

A window with an ORDER BY and no PARTITION BY runs in one task. Here the rows
are range-partitioned on the sort key instead, sorted within each range, and
numbered there; the size and sum of every range (one row per range, a bounded
table) give each range its offset. The numbered table is checkpointed to shared
storage first, so that the per-range totals and the rows they are added to come
from one and the same split, and so that a lost executor does not re-sample it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .joins import fits_broadcast


def _range_count(df: DataFrame, ranges: int | None) -> int:
    if ranges is not None:
        return max(1, int(ranges))
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def sorted_positions(df: DataFrame, order: list[Column], ranges: int | None = None) -> DataFrame:
    """``df`` with ``_pos``, the 0-based position of each row in ``order``, and ``_rows``, the row count.

    Rows equal on every sort key are numbered in an arbitrary but fixed order, so
    the order should end with a unique key when positions must be deterministic.
    """
    n = _range_count(df, ranges)
    numbered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_range", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()
                            - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    numbered = cut_lineage(numbered)
    sizes = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range: a bounded table, so a window over all of it is cheap.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
                           F.sum("_size").over(Window.partitionBy()).alias("_rows"))
    return (numbered.join(F.broadcast(offsets), "_range")
            .withColumn("_pos", F.col("_offset") + F.col("_local"))
            .drop("_range", "_local", "_offset"))


def running_sum(df: DataFrame, order: list[Column], value: str, ranges: int | None = None) -> DataFrame:
    """``df`` with ``_running``: the sum of ``value`` over this row and all rows before it in ``order``.

    Sort keys should be unique; group equal keys before calling when ties must
    share one running value.
    """
    n = _range_count(df, ranges)
    numbered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_range", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()
                            - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    numbered = cut_lineage(numbered)
    within = Window.partitionBy("_range").orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
    local = numbered.withColumn("_local_sum", F.sum(value).over(within))
    totals = numbered.groupBy("_range").agg(F.sum(value).alias("_range_sum"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.sum("_range_sum").over(before).alias("_offset"))
    out = local.join(F.broadcast(offsets), "_range")
    running = F.when(F.col("_offset").isNull(), F.col("_local_sum")) \
        .when(F.col("_local_sum").isNull(), F.col("_offset")) \
        .otherwise(F.col("_offset") + F.col("_local_sum"))
    return out.withColumn("_running", running).drop("_range", "_local", "_local_sum", "_offset")


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; the key columns appear once."""
    r = right.select([F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def dense_rank_within(df: DataFrame, group: str, value: str, ranges: int | None = None) -> DataFrame:
    """``df`` with ``_dense_rank``: dense rank of ``value`` within ``group``, highest first, nulls last.

    Only distinct (group, value) pairs are ranked, so ties cost nothing; a null
    group is a group of its own.
    """
    values = df.select(group, value).distinct()
    placed = sorted_positions(values, [F.col(group).asc_nulls_first(), F.col(value).desc_nulls_last()], ranges)
    first = placed.groupBy(group).agg(F.min("_pos").alias("_first"))
    first = F.broadcast(first) if fits_broadcast(first) else first  # few groups may hold very many values each
    ranked = null_safe_join(placed, first, [group]) \
        .select(group, value, (F.col("_pos") - F.col("_first") + 1).alias("_dense_rank"))
    return null_safe_join(df, ranked, [group, value])
