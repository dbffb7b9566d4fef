"""Connected components of a graph given as a table of links.

Alternating star contraction: in each turn every node's larger neighbours are
linked to its smallest neighbour, then its smaller ones are. The links shrink to
stars around the smallest node of each component in a number of turns that grows
with the logarithm of the graph. Links stay in tables: each turn is a join and
an aggregate, written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is linked to) for every node that has a link.

    ``links`` has two columns of one orderable type; direction, repeats and loops do not matter.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    links = cut_lineage(links)
    before = _mark(links)
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .union(least).distinct()
        links = cut_lineage(links)
        after = _mark(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(links.select("b", "b").distinct())
