"""Dealing a table out in key order so that each task also sees the rows next to its own.

A window over a whole table runs in one task. Here the keys alone are cut into ranges
first; then every row travels once, to the task of its range, and only the first and last
row of a range are copied to the tasks beside it.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deal_in_order(rows: DataFrame, key: Column, circular: bool = False) -> DataFrame:
    """``rows`` dealt and sorted by ``key``, with ``_side``: 0 for own rows, -1 and 1 for the row before and after them.

    ``key`` should be unique and never null. With ``circular``, the first row also follows the last.
    """
    parts = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranges = rows.select(key.alias("k")).repartitionByRange(parts, "k").groupBy(F.spark_partition_id()) \
        .agg(F.min("k").alias("first"), F.max("k").alias("last")).orderBy("first").collect()  # one row for each range
    firsts, lasts = [r["first"] for r in ranges], [r["last"] for r in ranges]
    copies: dict[str, list[tuple[int, int]]] = {}
    for i, (first, last) in enumerate(zip(firsts, lasts, strict=True)):
        if i or circular:
            copies.setdefault(first, []).append(((i or len(firsts)) - 1, 1))
        if i + 1 < len(firsts):
            copies.setdefault(last, []).append((i + 1, -1))
    return _deal(rows, key, firsts, copies)


def deal_beside_unlike(rows: DataFrame, key: Column, kinds: DataFrame) -> DataFrame:
    """Like :func:`deal_in_order`, but the rows beside a range are the nearest ones of another kind than its first and last.

    ``kinds`` has the key ``k`` of every row, a string, and its ``kind``, a long. Rows whose kind is null are
    passed over. So a run of rows of one kind may fill whole ranges, and each task still sees where it ends.
    """
    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, head, tail = None, [], []
        for batch in batches:
            for k, kind in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                first = k if first is None else first
                if kind is None:
                    continue
                if not head or len(head) == 1 and head[0][1] != kind:
                    head.append((k, kind))
                tail = [*(tail[:-1] if tail and tail[-1][1] == kind else tail[-1:]), (k, kind)]
        if first is not None:
            sides = [[{"k": k, "kind": kind} for k, kind in side] for side in (head, tail)]
            yield pa.RecordBatch.from_pylist([{"first": first, "head": sides[0], "tail": sides[1]}], schema)

    side = pa.list_(pa.struct([("k", pa.string()), ("kind", pa.int64())]))
    schema = pa.schema([("first", pa.string()), ("head", side), ("tail", side)])
    parts = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranges = kinds.select("k", "kind").repartitionByRange(parts, "k").sortWithinPartitions("k") \
        .mapInArrow(ends, "first string, head array<struct<k string, kind long>>, tail array<struct<k string, kind long>>") \
        .orderBy("first").collect()  # one row for each range
    copies: dict[str, list[tuple[int, int]]] = {}
    # Going over the ranges keeps the last rows of the two latest runs, which hold the nearest row of another kind.
    for order, near, far, side_no in ((range(len(ranges)), "head", "tail", -1), (range(len(ranges))[::-1], "tail", "head", 1)):
        seen: list = []  # the nearest row comes last
        for i in order:
            own = ranges[i][near]
            if not own:
                continue
            edge = own[0] if near == "head" else own[-1]
            other = next((r for r in reversed(seen) if r["kind"] != edge["kind"]), None)
            if other:
                copies.setdefault(other["k"], []).append((i, side_no))
            for r in ranges[i][far] if far == "tail" else reversed(ranges[i][far]):
                seen = [*(seen[:-1] if seen and seen[-1]["kind"] == r["kind"] else seen[-1:]), r]
    return _deal(rows, key, [r["first"] for r in ranges], copies)


def _deal(rows: DataFrame, key: Column, firsts: list, copies: dict[str, list[tuple[int, int]]]) -> DataFrame:
    """``rows`` dealt to the ranges that begin at ``firsts``, and those in ``copies`` also to the (range, side) listed there."""
    @F.pandas_udf("array<struct<block int, side int>>")
    def places(keys: pd.Series) -> pd.Series:
        return pd.Series([[{"block": max(0, bisect_right(firsts, k) - 1), "side": 0},
                           *({"block": block, "side": side} for block, side in copies.get(k, ()))] for k in keys])

    return rows.withColumn("_key", key).withColumn("_to", F.explode(places("_key"))) \
        .withColumn("_side", F.col("_to.side")).withColumn("_block", F.col("_to.block")).drop("_to") \
        .repartitionById(max(1, len(firsts)), F.col("_block")).sortWithinPartitions("_side", "_key").drop("_block", "_key")
