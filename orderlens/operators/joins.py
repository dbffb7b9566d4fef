"""Joining a large table to a dimension table.

A broadcast join copies the dimension to every executor and leaves the large
side where it is: no shuffle of the large side, and a key that holds a large
share of its rows costs no task more than its own input split. Broadcasting is
safe only for a dimension of known size, so the dimension's rows are counted
first, and a larger dimension is joined by a shuffle join, whose
skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension with at most this many rows is broadcast.
BROADCAST_MAX_ROWS = 1_000_000


def fits_broadcast(dim: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``dim`` has at most ``max_rows`` rows (default :data:`BROADCAST_MAX_ROWS`)."""
    bound = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    return dim.count() <= bound


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | list[str], how: str = "inner",
                   max_rows: int | None = None) -> DataFrame:
    """Join ``fact`` to ``dim``, broadcasting ``dim`` when it has at most ``max_rows`` rows."""
    side = F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim
    return fact.join(side, on, how)
