"""Comma-separated files with line breaks in values, read in splits of a few bytes."""

import csv
import io
import random

import pyarrow as pa
import pytest

from orderlens.sources.records import leaves_open, open_splits, read_records, whole_records
from orderlens.sources.tables import read_text_table

FIELDS = ["", "a", "12", ' "', '"', "x,y", "line\nbreak", "\n", "\r\n", '"\n"', "a\n\n\nb", 'say ""no""\n', "é\n漢", "'", " ,\n ", "long " * 30 + "\n" * 9]


def made_up_rows(seed, n, columns=3):
    rng = random.Random(seed)
    return [["key%d" % i, *(rng.choice(FIELDS) for _ in range(columns - 1))] for i in range(n)]


def write(path, rows, end="\n", quoting=csv.QUOTE_MINIMAL):
    text = io.StringIO()
    csv.writer(text, lineterminator=end, quoting=quoting).writerows(rows)
    with open(path, "w", newline="", encoding="utf-8") as file:
        file.write(text.getvalue())


@pytest.fixture()
def small_splits(spark):
    """Makes Spark cut files every ``size`` bytes, so that cuts fall on quotes, commas and line breaks."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}

    def cut(size):
        spark.conf.set(names[0], size)
        spark.conf.set(names[1], size)

    yield cut
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize(("size", "end", "quoting"), [(7, "\n", csv.QUOTE_MINIMAL), (64, "\r\n", csv.QUOTE_ALL), (101, "\n", csv.QUOTE_ALL),
                                                      (1000, "\r\n", csv.QUOTE_MINIMAL), (10**6, "\n", csv.QUOTE_MINIMAL)])
def test_records_in_many_splits(spark, scratch, small_splits, size, end, quoting):
    small_splits(size)
    header, rows = ["id", "b\nc", "d"], made_up_rows(size, 60 if size < 50 else 300)
    write(f"{scratch}/one part.csv", [header, *rows[:-20]], end, quoting)
    write(f"{scratch}/other.csv", [header, *rows[-20:]], end, quoting)
    table = read_text_table(spark, scratch, header, null_value="", multi_line=True)
    assert sorted([v or "" for v in r] for r in table.collect()) == sorted(rows)
    if size == 1000:
        assert table.rdd.getNumPartitions() > 10


def test_lines_that_end_inside_a_value():
    for line, between, inside in [("a,b", False, True), ('"a', True, False), ('"a"', False, False), ('a"', False, False), ('x","y', True, True),
                                  ('"a""', True, False), ('5" pipe,b', False, False), ('a,"b""c"', False, False), ("", False, True), ('"",""', False, True)]:
        assert (leaves_open(line, False), leaves_open(line, True)) == (between, inside), line


def test_files_with_other_headers_are_refused(spark, scratch):
    write(f"{scratch}/a.csv", [["x", "y"], ["1", "2"]])
    write(f"{scratch}/b.csv", [["y", "x"], ["1", "2"]])
    with pytest.raises(Exception, match="another header"):
        read_text_table(spark, scratch, ["x", "y"], multi_line=True).collect()


def test_empty_files(spark, scratch):
    open(f"{scratch}/empty.csv", "w").close()
    assert read_records(spark, scratch).count() == 0


def test_batches_of_whole_records():
    rng = random.Random(5)
    lines = ["".join(rng.choices('",a\r', (5, 2, 2, 1), k=rng.randrange(9))) for _ in range(4000)]
    for line in lines:
        batch = pa.RecordBatch.from_pydict({"file": ["f"], "at": [7], "value": [line]})
        assert whole_records(batch, ("f", 7)) != leaves_open(line, False), line
        assert not whole_records(batch, ("f", 8)) and not whole_records(batch, None)


def test_lines_are_gone_through_once_to_find_open_splits(spark, scratch):
    write(f"{scratch}/a.csv", [["x", "y"], *[[str(i), "1"] for i in range(50)]], quoting=csv.QUOTE_ALL)
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    lines = spark.read.text(scratch).selectExpr("_metadata.file_path AS file", "_metadata.file_block_start AS at", "value")
    assert open_splits(lines.mapInArrow(count, "file string, at long, value string")) == ({}, set())
    assert seen.value == 51
