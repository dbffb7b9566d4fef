"""How differently the sources of a corpus use words: every pair of sources of a language, and each source's own words.

Words are counted per source and language. A source's share of a word is smoothed, so that a
word it lacks has a share too, and two shares p and q differ by (p - q)² / (p + q). All
figures are whole numbers, so results don't depend on how the work is split.

Pairs are compared by bitmaps. The vocabulary is dealt in blocks of 64 words of similar
frequency. Within a block a source has one 64-bit set of words for each count that occurs.
The AND of two such sets has as many bits as there are words with these two counts, and the
difference is computed once for all of them. Words that one or both sources lack are what
remains of the block. So the many rare words cost a few steps a block instead of one each.

Defined results: null texts, languages and sources are empty text; every row is a document,
repeated ones too; a source without words is compared like any other; a language without
frequent words gives pairs with a difference of 0 and no words. The number of results, not
of documents, grows with the square of the sources in a language.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path

# Letters of a word in lower-cased UTF-8: a to z and all that isn't ASCII.
WORD = re.compile(rb"[a-z\x80-\xff]+")
SCALE = 1_000_000_000
# Bytes read at a time, different words held before a task passes them on, and words that one task compares.
WINDOW, HELD, WORDS_A_TASK = 1 << 24, 400_000, 16_384


def windows(data: bytes) -> Iterator[bytes]:
    """``data`` in parts of about ``WINDOW`` bytes that cut no word."""
    at = 0
    while len(data) - at > WINDOW:
        rest = re.compile(rb"[^a-z\x80-\xff]").search(data, at + WINDOW)
        if not rest:
            break
        yield data[at:rest.start()]
        at = rest.start()
    yield data[at:]


def count_words(docs: DataFrame, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """(lang, source, term, n, docs): partial numbers of occurrences and of documents with the word, several rows a word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, holders, held = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for text, *group in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                seen: set[bytes] = set()
                held -= len(counts[*group])
                for part in windows(text.encode().lower()):  # bytes lower-case A to Z only
                    words = WORD.findall(part)
                    counts[*group].update(words)
                    seen.update(words)
                holders[*group].update(seen)
                held += len(counts[*group])
                if held > HELD:
                    yield from passed_on(counts, holders)
                    held = 0
        yield from passed_on(counts, holders)

    def passed_on(counts: dict, holders: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            if found:
                terms, held = pa.array(found.keys(), pa.binary()).cast(pa.string()), holders[lang, source]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(found)), pa.repeat(source, len(found)), terms, pa.array(found.values(), pa.int64()),
                     pa.array([held[t] for t in found], pa.int64())], names=["lang", "source", "term", "n", "docs"])
        counts.clear()
        holders.clear()

    empty = F.lit("")
    return docs.select(F.coalesce(text_col, empty), F.coalesce(lang_col, empty), F.coalesce(source_col, empty)) \
        .mapInArrow(run, "lang string, source string, term string, n long, docs long")


def frequent_words(docs: DataFrame, min_docs: int = 10, text_col: str = "text", lang_col: str = "lang",
                   source_col: str = "source") -> DataFrame:
    """(lang, term, total, counts): words in at least ``min_docs`` documents of a language, with the count of each source."""
    # Rows are dealt by language and word once; both groupings use that.
    words = count_words(docs, text_col, lang_col, source_col).repartition("lang", "term")
    return words.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")) \
        .groupBy("lang", "term").agg(F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("counts"),
                                     F.sum("docs").alias("docs")) \
        .where(F.col("docs") >= min_docs).drop("docs")


def shares(counts: np.ndarray, all_words: int, vocabulary: int) -> np.ndarray:
    """The smoothed share of each count in billionths, plus 1; divided digit by digit, so that nothing overflows."""
    whole = all_words + 2 * vocabulary
    share, rest = np.divmod(counts + 2, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return share + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class Levels:
    """The words of some blocks as one 64-bit set for each source and count, in the order of blocks and sources."""

    def __init__(self, rows: list[list[tuple[int, int]]]):
        sets: dict[tuple[int, int, int], int] = defaultdict(int)
        for i, counts in enumerate(rows):
            for source, n in counts:
                sets[i // 64, source, n] |= 1 << i % 64
        keys = sorted(sets)
        self.block, self.source, self.count = np.array(keys, np.int64).reshape(-1, 3).T
        self.words = np.array([sets[k] for k in keys], np.uint64)
        self.blocks = np.searchsorted(self.block, np.arange((len(rows) + 63) // 64 + 1))
        self.sizes = [min(64, len(rows) - at) for at in range(0, len(rows), 64)]


def compare_sources(levels: Levels, totals: np.ndarray, vocabulary: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each source, its difference to every later source over the words of ``levels``."""
    share = np.empty(len(levels.words), np.int64)
    for s, total in enumerate(totals):
        share[levels.source == s] = shares(levels.count[levels.source == s], int(total), vocabulary)
    absent = np.array([shares(np.zeros(1, np.int64), int(t), vocabulary)[0] for t in totals])
    size = np.bitwise_count(levels.words).astype(np.int64)
    for one in range(len(totals) - 1):
        later = np.zeros(len(totals), np.int64)
        for at, end, n_words in zip(levels.blocks[:-1], levels.blocks[1:], levels.sizes, strict=True):
            own = slice(*(at + np.searchsorted(levels.source[at:end], [one, one + 1])))
            other = slice(own.stop, end)
            source = levels.source[other]
            both = np.bitwise_count(levels.words[own, None] & levels.words[None, other]).astype(np.int64)
            # Words with two counts, words only the other source has, then those only this one has, then those neither has.
            per_level = (both * difference(share[own, None], share[None, other])).sum(0) \
                + (size[other] - both.sum(0)) * difference(absent[one], share[other])
            np.add.at(later, source, per_level)
            shared = np.zeros((both.shape[0], len(totals)), np.int64)
            np.add.at(shared.T, source, both.T)
            only_one = size[own, None] - shared
            later += (only_one * difference(share[own, None], absent[None, :])).sum(0)
            sizes = np.bincount(source, size[other], len(totals)).astype(np.int64)
            later += (n_words - sizes - only_one.sum(0)) * difference(absent[one], absent)
        yield one, later[one + 1:]


def pair_differences(words: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the summed difference of every two sources of a language, both ways round.

    ``words`` is what :func:`frequent_words` gives; ``groups`` has (lang, source, all_words, vocabulary) of every source.
    """
    known = defaultdict(list)  # one row for each source of a language; the result has the square of that
    for r in groups.orderBy("lang", "source").collect():
        known[r["lang"]].append((r["source"], r["all_words"], r["vocabulary"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = defaultdict(list)
        places = {lang: {s: i for i, (s, _, _) in enumerate(told)} for lang, told in known.items()}
        for batch in batches:
            for lang, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                place = places[lang]
                rows[lang].append([(place[c["source"]], c["n"]) for c in counts])
        for lang, found in rows.items():
            names, totals, vocabularies = zip(*known[lang], strict=True)
            for one, values in compare_sources(Levels(found), np.array(totals), vocabularies[0]):
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(values)), pa.repeat(names[one], len(values)),
                                                  pa.array(names[one + 1:], pa.string()), pa.array(values)],
                                                 names=["lang", "source", "item", "value"])

    tasks = sum(told[0][2] for told in known.values()) // WORDS_A_TASK + 1
    found = words.repartitionByRange(tasks, "lang", "total", "term").sortWithinPartitions("lang", "total") \
        .select("lang", "counts").mapInArrow(run, "lang string, source string, item string, value long") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = found.union(found.select("lang", "item", "source", "value"))
    # Languages without frequent words have pairs too.
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    return pairs.join(both, ["lang", "source", "item"], "left").fillna(0, ["value"])


def own_words(words: DataFrame, groups: DataFrame, top: int = 10) -> DataFrame:
    """(lang, source, item, value, rank): the words whose share in a source is most above that in its language."""
    def share(count: str, all_words: str) -> F.Column:
        return F.expr(f"1 + (cast({count} + 2 AS decimal(28, 0)) * {SCALE}) div ({all_words} + 2 * vocabulary)")

    whole = groups.groupBy("lang").agg(F.sum("all_words").alias("lang_words"))
    known = groups.join(whole, "lang")
    value = F.expr("(p - q) * (p - q) div (p + q)")
    return words.select("lang", "term", "total", F.inline("counts")).join(known, ["lang", "source"]) \
        .select("lang", "source", F.col("term").alias("item"), share("n", "all_words").alias("p"), share("total", "lang_words").alias("q")) \
        .where("p > q").select("lang", "source", "item", value.alias("value")) \
        .withColumn("rank", F.row_number().over(by_value())).where(F.col("rank") <= top)


def by_value() -> Window:
    return Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")


def audit_sources(docs: DataFrame, min_docs: int = 10, top: int = 10, text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source") -> DataFrame:
    """(lang, source, part, item, value, rank): how much each source differs from every other one of its language, and by which words.

    Part ``pair`` names the other sources, part ``term`` the ``top`` words that the source uses more than its language does.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "frequent-words")
    frequent_words(docs, min_docs, text_col, lang_col, source_col).write.parquet(path)
    words = spark.read.parquet(path)
    counted = words.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("all_words"))
    sizes = words.groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary"))
    groups = docs.select(F.coalesce(lang_col, F.lit("")).alias("lang"), F.coalesce(source_col, F.lit("")).alias("source")).distinct() \
        .join(counted, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0, ["all_words", "vocabulary"])
    pairs = pair_differences(words, groups).withColumn("rank", F.row_number().over(by_value()))
    columns = ["item", "value", "rank"]
    return pairs.select("lang", "source", F.lit("pair").alias("part"), *columns) \
        .union(own_words(words, groups, top).select("lang", "source", F.lit("term"), *columns))
