"""Records of comma-separated text files, also where values hold line breaks, with every file split among tasks.

Whether a line break ends a record depends on all quotes before it. A first pass therefore notes for
each split in which state it ends: once for a split that begins between records, once for one
that begins inside a quoted value. Following these notes through a file gives the state in which every
split really begins. A second pass then joins lines into records. A record that runs over
the end of a split comes in pieces, which are put together by the place where it began.

Most lines are whole records. Both passes look for batches of such lines with one Arrow call
and go through single lines only where a batch has others, or begins inside a value.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Functions that run in Python workers travel with their code, so executors need no copy of this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A value in quotes or without, up to the comma after it, and the rest of a quoted value. Nothing is tried twice.
INSIDE = r'[^"]*+(?:""[^"]*+)*+"[^,]*+'
VALUE = rf'(?:"{INSIDE}|[^",][^,]*+|)'
CLOSED, REST_OF_VALUE = re.compile(rf"{VALUE}(?:,{VALUE})*+"), re.compile(INSIDE)
# The same for Arrow, which has no possessive repeats: no quote follows the one that closes a value.
WHOLE_VALUE = r'(?:"[^"]*(?:""[^"]*)*"(?:[^",][^,]*)?|[^",][^,]*|)'
WHOLE_LINE = rf"^{WHOLE_VALUE}(?:,{WHOLE_VALUE})*$"


def leaves_open(line: str, inside: bool) -> bool:
    """Whether ``line`` ends inside a quoted value, given whether it begins inside one."""
    if '"' not in line:
        return inside
    start = 0
    if inside:
        rest = REST_OF_VALUE.match(line)
        if not rest:
            return True
        start = rest.end() + 1
    return start <= len(line) and not CLOSED.fullmatch(line, start)


def _lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(file, at, value): every line with its file and the place where its split begins, in sequence."""
    return spark.read.option("lineSep", "\n").text(paths) \
        .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"), "value")


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[str, int, str]]:
    return zip(*(c.to_pylist() for c in batch.columns), strict=True)


def whole_records(batch: pa.RecordBatch, split: tuple[str, int] | None) -> bool:
    """Whether all lines of ``batch`` belong to ``split`` and none ends inside a value, if the first begins between records."""
    return split is not None and all(pc.all(pc.equal(c, v)).as_py() for c, v in zip(batch.columns, split)) \
        and pc.all(pc.match_substring_regex(batch.column(2), WHOLE_LINE)).as_py()


def open_splits(lines: DataFrame) -> tuple[dict[tuple[str, int], int], set[str]]:
    """Where splits begin inside a quoted value, with the split in which that record began; and the files that have such records."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, between, inside, through = None, False, True, True
        for lines in batches:
            if not between and not inside and whole_records(lines, split):
                continue
            for file, at, line in _rows(lines):
                if (file, at) != split:
                    if split:
                        yield told(split, between, inside, through)
                    split, between, inside, through = (file, at), False, True, True
                if '"' in line:
                    alike, between = between == inside, leaves_open(line, between)
                    inside = between if alike else leaves_open(line, inside)
                    through &= inside
        if split:
            yield told(split, between, inside, through)

    def told(split: tuple[str, int], *ends: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(("file", "at", "between", "inside", "through"), (*split, *ends), strict=True))])

    found = lines.mapInArrow(run, "file string, at long, between boolean, inside boolean, through boolean")
    began_in, files, file, began = {}, set(), None, None
    for r in sorted(found.collect(), key=lambda r: (r["file"], r["at"])):  # one row for each split
        if r["file"] != file:
            file, began = r["file"], None
        if began is not None:
            began_in[file, r["at"]] = began
        if not (r["inside"] if began is not None else r["between"]):
            began = None
        elif began is None or not r["through"]:
            began = r["at"]
        if began is not None:
            files.add(file)
    return began_in, files


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, first, value): the text of every record of the files at ``path``, line breaks inside values kept.

    ``first`` marks the first record of each file. A quote opens a value only at its start; inside
    it, quotes are doubled. Lines without characters are no records.
    """
    began_in, broken = open_splits(_lines(spark, path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, split, held, inside, began, n = [], None, [], False, None, 0
        for lines in batches:
            if not inside and whole_records(lines, split):
                count = lines.num_rows
                yield pa.RecordBatch.from_arrays([lines.column(0), lines.column(1), pa.nulls(count, pa.int64()),
                                                  pa.array(range(n, n + count), pa.int64()), lines.column(2)], names=names)
                n += count
                continue
            for file, at, line in _rows(lines):
                if (file, at) != split:
                    if held:  # the record goes on in the next split
                        out.append((*split, split[1] if began is None else began, n, "\n".join(held)))
                    split, held, began, n = (file, at), [], began_in.get((file, at)), 0
                    inside = began is not None
                held.append(line)
                inside = leaves_open(line, inside)
                if not inside:
                    out.append((file, at, began, n, "\n".join(held)))
                    held, began, n = [], None, n + 1
                if len(out) >= 5000:
                    yield batch(out)
                    out = []
        if held:
            out.append((*split, split[1] if began is None else began, n, "\n".join(held)))
        if out:
            yield batch(out)

    def batch(out: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)],
                                          names=names)

    names = ["file", "at", "began", "n", "value"]
    pieces = "file string, at long, began long, n long, value string"
    records = _lines(spark, path).mapInArrow(run, pieces).where("began IS NULL").select("file", "at", "n", "value")
    if broken:
        parts = _lines(spark, [unquote(f) for f in sorted(broken)]).mapInArrow(run, pieces).where("began IS NOT NULL") \
            .groupBy("file", "began").agg(F.sort_array(F.collect_list(F.struct("at", "n", "value"))).alias("p"))
        records = records.union(parts.select("file", "began", F.col("p")[0]["n"], F.array_join("p.value", "\n")))
    return records.where("value NOT IN ('', '\r')").select("file", ((F.col("at") == 0) & (F.col("n") == 0)).alias("first"), "value")
