"""Benchmark decontamination: find evaluation texts inside training documents, and remove them.

The word windows of every benchmark item form a hash table that is broadcast
when it is small enough. Each document is scanned once: every word position looks
up a hash of three of its window's words, and a hit counts only if all words of
the window are equal. Everything runs as DataFrame functions.

Defined results: a null text has no words; documents equal in id and text give
one row; an empty benchmark gives no hits. Extra columns of either table are
ignored by :func:`contamination` and kept by :func:`decontaminate`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import fits_broadcast

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything but ASCII letters, ASCII digits and non-ASCII characters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_EDGE = r"(?<=[0-9A-Za-z\x{80}-\x{10FFFF}])(?=[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])" \
            r"|(?<=[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])(?=[0-9A-Za-z\x{80}-\x{10FFFF}])"


def words(text: Column) -> Column:
    """The words of a text with ASCII letters lower-cased; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _probe(tokens: Column, start: Column, length: int) -> Column:
    """A hash of the first, middle and last word of the window of ``length`` words at ``start``."""
    return F.xxhash64(F.lit(length), F.get(tokens, start), F.get(tokens, start + length // 2),
                      F.get(tokens, start + (length - 1)))


def benchmark_windows(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text",
                      window: int = 13) -> DataFrame:
    """All windows of the items: item, length and words. An item shorter than ``window`` is one window."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words(F.col(text_col)).alias("w")) \
        .where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(window))
    return items.select("item", length.alias("length"), "w",
                        F.explode(F.sequence(F.lit(0), F.size("w") - length)).alias("start")) \
        .select("item", "length", F.slice("w", F.col("start") + 1, F.col("length")).alias("window_words")).distinct()


def _likely_places(scanned: DataFrame, targets: DataFrame) -> DataFrame:
    """The places whose probe some target has, each with the words of its window, and a first place for every document.

    Only probes and places are shuffled to find them; a document's words are read where they are, for these places alone.
    """
    place = F.struct("start", "length", "probe")
    likely = scanned.select("_id", "text_key", "start", "length", "probe") \
        .join(targets.select(F.col("t_length").alias("length"), F.col("t_probe").alias("probe")).distinct(), ["length", "probe"], "left_semi") \
        .groupBy(F.col("_id").alias("_in"), F.col("text_key").alias("_key")).agg(F.collect_set(place).alias("places"))
    nowhere = F.struct(F.lit(0).alias("start"), F.lit(None).cast("int").alias("length"), F.lit(None).cast("long").alias("probe"))
    texts = scanned.where(F.coalesce("start", F.lit(0)) == 0).select("_id", "text_key", "w", "n_words")
    return texts.join(likely, F.col("_id").eqNullSafe(F.col("_in")) & (F.col("text_key") == F.col("_key")), "left") \
        .select("_id", "text_key", "n_words", "w", F.explode(F.concat(F.array(nowhere), F.coalesce("places", F.array()))).alias("p")) \
        .select("_id", "text_key", "n_words", "p.*", F.slice("w", F.col("p.start") + 1, F.coalesce("p.length", F.lit(0))).alias("window"))


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = 13,
                  least_share: float = 0.05) -> DataFrame:
    """One row per document with the words that lie in any occurrence of a benchmark window.

    Columns: the id, ``text_key`` (a hash of the text), ``n_words``, ``n_hit``,
    ``items`` (sorted ids of the items found), ``hits`` (start and length in words of
    every occurrence) and ``contaminated``: at least one hit, and hit words make up
    ``least_share`` of the document or more.
    """
    targets = benchmark_windows(benchmark, item_col, item_text_col, window)
    lengths = sorted(r[0] for r in targets.select("length").distinct().collect()) or [window]  # at most `window` values
    probe = F.lit(None).cast("long")
    for n in lengths:
        probe = F.when(F.col("length") == n, _probe(F.col("window_words"), F.lit(0), n)).otherwise(probe)
    targets = targets.select("item", F.col("length").alias("t_length"), "window_words", probe.alias("t_probe"))
    small = fits_broadcast(targets)
    if small:
        targets = F.broadcast(targets)

    scanned = docs.select(F.col(id_col).alias("_id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_key"),
                          words(F.col(text_col)).alias("w")) \
        .select("_id", "text_key", "w", F.size("w").alias("n_words"), F.posexplode_outer("w").alias("start", "word")) \
        .drop("word")
    if len(lengths) == 1:
        scanned = scanned.withColumn("length", F.lit(lengths[0])).withColumn("probe", _probe(F.col("w"), F.col("start"), lengths[0]))
    else:
        each = F.array(*[F.struct(F.lit(n).alias("length"), _probe(F.col("w"), F.col("start"), n).alias("probe"))
                         for n in lengths])
        scanned = scanned.select("*", F.explode(each).alias("p")).select("_id", "text_key", "w", "n_words", "start", "p.*")
    if not small:
        scanned = _likely_places(scanned, targets)
    same = (F.col("probe") == F.col("t_probe")) & (F.col("length") == F.col("t_length")) \
        & ((F.slice("w", F.col("start") + 1, F.col("length")) if small else F.col("window")) == F.col("window_words"))
    # The first position of a document stays without a hit, so that every document has a row.
    first = F.coalesce(F.col("start"), F.lit(0)) == 0
    first = first & (F.coalesce("length", F.lit(lengths[0])) == lengths[0])
    found = scanned.join(targets, same, "left").where(F.col("item").isNotNull() | first)
    hit = F.when(F.col("item").isNotNull(), F.struct(F.col("start"), F.col("length")))
    per_doc = found.groupBy("_id", "text_key").agg(
        F.max("n_words").cast("long").alias("n_words"), F.array_sort(F.collect_set(hit)).alias("hits"),
        F.array_sort(F.collect_set("item")).alias("items"))

    def cover(state: Column, h: Column) -> Column:
        end = h["start"] + h["length"]
        new = F.greatest(F.lit(0), end - F.greatest(state["end"], h["start"]))
        return F.struct((state["n"] + new).alias("n"), F.greatest(state["end"], end).alias("end"))

    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    n_hit = F.aggregate("hits", zero, cover, lambda s: s["n"].cast("long"))
    return per_doc.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(least_share))) \
        .withColumnRenamed("_id", id_col)


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", id_col: str = "doc_id",
                  text_col: str = "text", **options) -> DataFrame:
    """``docs`` without its contaminated documents, or with the hit words cut out of them.

    ``remove`` is ``documents`` or ``spans``. With ``spans``, every word inside a hit
    goes together with the separators that follow it; other documents stay as they are.
    Columns are those of ``docs``.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    found = contamination(docs, benchmark, id_col, text_col, **options).where("contaminated") \
        .select(F.col(id_col).alias("_hit_id"), F.col("text_key").alias("_hit_key"), F.col("hits").alias("_hits"))
    same = docs[id_col].eqNullSafe(F.col("_hit_id")) \
        & (F.xxhash64(F.coalesce(docs[text_col], F.lit(""))) == F.col("_hit_key"))
    if remove == "documents":
        return docs.join(found.drop("_hits"), same, "left_anti")
    pieces = F.split(F.col(text_col), WORD_EDGE)
    leads = F.when(F.col(text_col).rlike(r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"), 1).otherwise(0)

    def outside(_: Column, i: Column) -> Column:
        word = F.floor((i - leads) / 2)
        return ~F.exists("_hits", lambda h: (h["start"] <= word) & (word < h["start"] + h["length"]))

    cut = F.when(F.col("_hits").isNull(), F.col(text_col)).otherwise(F.array_join(F.filter(pieces, outside), ""))
    return docs.join(found, same, "left").withColumn(text_col, cut).select(*docs.columns)
