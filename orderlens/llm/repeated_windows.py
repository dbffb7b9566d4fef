"""Removing passages that repeat anywhere in a corpus, down to the byte.

All strings of ``length`` bytes are grouped by hashes, from coarse to fine. A group of one
leaves at once; the groups that are still together at the end are the repeated strings.

* First: the ``anchor`` bytes with the smallest hash inside the string. Neighbouring
  strings share it, so a run of them travels as one row.
* Second: the whole run. If all runs behind an anchor are equal, they are repeated.
* Last: single strings, only for anchors behind which different runs meet. A group
  of bounded size is compared inside one task; the strings of a larger one go through
  an aggregate, so no task holds a group that grows with the corpus.

Defined results: a null text is empty; texts shorter than ``length`` lose nothing;
repeated rows repeat each other's strings, and rows equal in id and text give one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, scratch_path

MULTIPLIER = 0x9E3779B97F4A7C15
# A random odd number for each byte value.
BYTE_HASH = np.random.default_rng(5).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACE_BITS = np.uint64(32)  # texts of up to 4 GB, more than a value can hold
# Rows of merged spans that may be broadcast to the documents; beyond it they are joined by a shuffle.
BROADCAST_SPANS = 2_000_000


def rolling_hash(data: np.ndarray, width: int) -> np.ndarray:
    """The polynomial hash of every ``width`` consecutive bytes, from hashes of half the width."""
    level, size, out, done = BYTE_HASH[data], 1, None, 0
    count = len(data) - width + 1
    while True:
        if width & size:
            part = level[done:done + count]
            out = part.copy() if out is None else out * np.uint64(pow(MULTIPLIER, size, 2**64)) + part
            done += size
        if size * 2 > width:
            return out
        level = level[:-size] * np.uint64(pow(MULTIPLIER, size, 2**64)) + level[size:]
        size *= 2


def anchored_runs(text: bytes, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor: first string, strings, place of the anchor, hash of the anchor."""
    hashes = rolling_hash(np.frombuffer(text, np.uint8), anchor)
    mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    # The place in the low bits makes the leftmost of equal anchors the smallest.
    least = (mixed >> PLACE_BITS << PLACE_BITS) | np.arange(len(mixed), dtype=np.uint64)
    places, size, count = length - anchor + 1, 1, len(text) - length + 1
    while size * 2 <= places:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:count], least[places - size:places - size + count])
    at = (least & (np.uint64(1) << PLACE_BITS) - np.uint64(1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    return first, np.diff(np.append(first, count)), at[first], hashes[at[first]]


def _runs(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            rows, keys, wholes, starts, counts = [], [], [], [], []
            for i, value in enumerate(batch.column(2)):
                text = value.as_py()
                if len(text) < length:
                    continue
                first, count, at, key = anchored_runs(text, length, anchor)
                wholes += [digest(text[s:s + n + length - 1], a - s)
                           for s, n, a in zip(first.tolist(), count.tolist(), at.tolist(), strict=True)]
                rows.append(np.full(len(first), i))
                keys.append(key)
                starts.append(first)
                counts.append(count)
            if rows:
                take = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(take), batch.column(1).take(take), pa.array(np.concatenate(keys).view(np.int64)),
                     pa.array(np.array(wholes, np.uint64).view(np.int64)), pa.array(np.concatenate(starts).astype(np.int32)),
                     pa.array(np.concatenate(counts).astype(np.int32))], names=["id", "twin", "anchor", "whole", "start", "strings"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, twin int, anchor long, whole long, start int, strings int")


def _string_hashes(contents: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every string in the contents, and which content it is from."""
    sizes = np.fromiter(map(len, contents), np.int64, len(contents))
    hashes = rolling_hash(np.frombuffer(b"".join(contents), np.uint8), length)
    owner = np.repeat(np.arange(len(contents)), sizes)[:len(hashes)]
    inside = np.arange(len(hashes)) + length <= np.cumsum(sizes)[owner]
    return hashes[inside], owner[inside]


def _repeated_in_place(groups: DataFrame, length: int, bytes_at_once: int = 1_000_000) -> DataFrame:
    """The repeated strings of each anchor, found inside the task that holds all of its runs."""
    def solve(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        hashes, owner = _string_hashes([r[3] for r in rows], length)
        anchors = np.array([r[0] for r in rows])[owner]
        times = np.array([r[2] for r in rows])[owner]
        order = np.lexsort((hashes, anchors))
        new = np.ones(len(order), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (anchors[order][1:] != anchors[order][:-1])
        group = np.cumsum(new) - 1
        often = np.zeros(len(order), bool)
        often[order] = np.bincount(group, weights=times[order])[group] > 1
        index = np.arange(len(owner)) - np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(rows)))))[owner]
        edge = np.flatnonzero(np.diff(np.concatenate(([0], (often * (owner + 1)), [0]))))
        begin = edge[(edge < len(often))]
        begin = begin[often[begin]]
        end = edge[np.searchsorted(edge, begin, side="right")]
        return pa.RecordBatch.from_arrays(
            [pa.array([rows[i][0] for i in owner[begin]], pa.int64()), pa.array([rows[i][1] for i in owner[begin]], pa.int64()),
             pa.array(index[begin].astype(np.int32)), pa.array((end - begin).astype(np.int32))],
            names=["anchor", "whole", "skip", "hits"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[int, int, int, bytes]] = []
        held = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held > bytes_at_once and row[0] != waiting[-1][0]:
                    yield solve(waiting)
                    waiting, held = [], 0
                waiting.append(row)
                held += len(row[3])
        if waiting:
            yield solve(waiting)

    return groups.select("anchor", "whole", "times", "content").repartition("anchor").sortWithinPartitions("anchor") \
        .mapInArrow(run, "anchor long, whole long, skip int, hits int")


def _repeated_by_aggregate(groups: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many different runs: every string is a row of an aggregate."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                part = batch.slice(lo, 1000)
                hashes, owner = _string_hashes(part.column(3).to_pylist(), length)
                index = np.arange(len(owner)) - np.searchsorted(owner, owner)
                take = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i).take(take) for i in range(3)), pa.array(hashes.view(np.int64)), pa.array(index.astype(np.int32))],
                    names=["anchor", "whole", "times", "string", "skip"])

    strings = groups.select("anchor", "whole", "times", "content") \
        .mapInArrow(run, "anchor long, whole long, times long, string long, skip int")
    often = strings.groupBy("anchor", "string").agg(F.sum("times").alias("n")).where("n > 1").select("anchor", "string")
    return strings.join(often, ["anchor", "string"], "left_semi").select("anchor", "whole", "skip", F.lit(1).alias("hits"))


def _join_texts(texts: DataFrame, side: DataFrame, rows: int, how: str) -> DataFrame:
    """Join ``texts`` to ``side`` by id and text, leaving the texts in place when ``side`` is small."""
    side = side.withColumnsRenamed({"id": "_id", "twin": "_twin"})
    side = F.broadcast(side) if rows <= BROADCAST_SPANS else side
    return texts.join(side, F.col("id").eqNullSafe(F.col("_id")) & (F.col("twin") == F.col("_twin")), how).drop("_id", "_twin")


def _merge(spans: DataFrame) -> DataFrame:
    """Spans (id, twin, start, end) joined where they overlap or touch: one row per document with flat bounds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for starts, ends in zip(batch.column(2), batch.column(3), strict=True):
                lo, hi = np.array(starts.values), np.array(ends.values)
                order = np.argsort(lo, kind="stable")
                lo, hi = lo[order], np.maximum.accumulate(hi[order])
                new = np.concatenate(([True], lo[1:] > hi[:-1]))
                last = np.append(np.flatnonzero(new)[1:] - 1, len(lo) - 1)
                merged.append(np.stack([lo[new], hi[last]], axis=1).ravel().tolist())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(merged, pa.list_(pa.int32()))],
                                             names=["id", "twin", "bounds"])

    kind = spans.schema["id"].dataType.simpleString()
    return spans.groupBy("id", "twin").agg(F.collect_list("start").alias("s"), F.collect_list("end").alias("e")) \
        .mapInArrow(run, f"id {kind}, twin int, bounds array<int>")


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200, anchor: int = 64,
                   in_task: int = 5_000) -> tuple[DataFrame, DataFrame]:
    """The texts (id, twin, text as bytes) and, per text with repeats, the ``bounds`` of its repeated bytes.

    ``twin`` tells texts with one id apart. ``in_task`` is the number of different runs
    behind one anchor that a single task may compare.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.hash(text).alias("twin"), text.cast("binary").alias("text"))
    runs = _runs(texts, length, anchor)
    # Written first, so that the join below reads two plain shuffles, whose large partitions Spark can split.
    shared = cut_lineage(runs.groupBy("anchor").count().where("count > 1").select("anchor"))
    path = scratch_path(spark, "runs")
    runs.join(shared, "anchor", "left_semi").write.parquet(path)
    runs = spark.read.parquet(path)

    groups = runs.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("times"),
                                                 F.min(F.struct("start", "strings", "id", "twin")).alias("at"))
    sizes = groups.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"))
    mixed = cut_lineage(groups.join(sizes.where("kinds > 1"), "anchor")
                        .select("anchor", "whole", "times", "kinds", "at.*"))
    wanted = mixed.groupBy("id", "twin").agg(F.collect_list(F.struct("anchor", "whole", "times", "kinds", "start", "strings")).alias("w"))
    content = F.substring(F.col("text"), F.col("r.start") + 1, F.col("r.strings") + (length - 1))
    contents = _join_texts(texts, wanted, mixed.count(), "inner") \
        .select("text", F.explode("w").alias("r")) \
        .select("r.anchor", "r.whole", "r.times", "r.kinds", content.alias("content"))
    contents = cut_lineage(contents)
    found = _repeated_in_place(contents.where(F.col("kinds") <= in_task), length) \
        .union(_repeated_by_aggregate(contents.where(F.col("kinds") > in_task), length))

    alike = runs.join(mixed.select("anchor").distinct(), "anchor", "left_anti") \
        .select("id", "twin", "start", (F.col("start") + F.col("strings") + (length - 1)).alias("end"))
    partly = runs.join(found, ["anchor", "whole"]) \
        .select("id", "twin", (F.col("start") + F.col("skip")).alias("start"),
                (F.col("start") + F.col("skip") + F.col("hits") + (length - 1)).alias("end"))
    return texts, cut_lineage(_merge(alike.union(partly)))


def _with_spans(docs: DataFrame, id_col: str, text_col: str, **options) -> DataFrame:
    texts, spans = repeated_spans(docs, id_col, text_col, **options)
    bounds = spans.agg(F.sum(F.size("bounds"))).first()[0] or 0
    return _join_texts(texts, spans, bounds, "left")


def _pieces(text: bytes, bounds: list[int] | None) -> list[bytes]:
    """What is left of a text without the bytes inside the bounds."""
    edges = [0, *(bounds or []), len(text)]
    return [text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]


def repeat_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per document: ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of the bytes that are left."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, bounds in zip(batch.column(1), batch.column(2), strict=True):
                text, bounds = text.as_py(), bounds.as_py() or []
                kept = b"".join(_pieces(text, bounds))
                rows.append((len(text), len(text) - len(kept), len(bounds) // 2, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 3 + [pa.string()], strict=True))],
                names=names)

    names = [id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    kind = docs.schema[id_col].dataType.simpleString()
    return _with_spans(docs, id_col, text_col, **options).select("id", "text", "bounds") \
        .mapInArrow(run, f"`{id_col}` {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The id and text of every document without its repeated bytes; characters that are cut in two go as a whole."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["".join(p.decode(errors="ignore") for p in _pieces(t.as_py(), b.as_py()))
                     for t, b in zip(batch.column(1), batch.column(2), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=[id_col, text_col])

    kind = docs.schema[id_col].dataType.simpleString()
    return _with_spans(docs, id_col, text_col, **options).select("id", "text", "bounds") \
        .mapInArrow(run, f"`{id_col}` {kind}, `{text_col}` string")
