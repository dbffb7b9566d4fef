"""Mixing sources to target weights in equal blocks of words.

The words of each source's target are cut into blocks of equal size. Sainte-Laguë
apportionment hands whole blocks first to the sources, then to the shards of each
source: the next block always goes to the party with the highest quotient of its
target by 1, 3, 5 and so on. Within a shard the documents follow each other in a
seeded order, and the shard takes full passes over its words plus one run of
consecutive blocks from a seeded start. So the documents at the edge of a run give
part of their words, and a rerun gives the same mix.

Only ids, sources and word counts are moved. Shards grow in number with their
source, so no task holds a whole source or all of its shards; only the list of sources
is handled in one. Everything runs as DataFrame functions.

Defined results: a null text has no words; a null source is a source of its own and
comes last; repeated rows are separate documents; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import fits_broadcast
from ..operators.ranking import null_safe_join, sorted_positions
from ..session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                   max_repeats: float = 2) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``, the words that the mix should take from each source.

    The weights repeat over the sources in code-point order, nulls last. All targets
    add up to ``share`` of all words. None exceeds ``max_repeats`` times its source; what
    is cut off goes to the others by weight, until none is above its limit.
    """
    by_name, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.select("source", "source_size", F.get(F.array(*[F.lit(float(w)) for w in weights]), place).alias("w"),
                            (F.col("source_size") * float(max_repeats)).alias("cap"),
                            (F.sum("source_size").over(everything) * float(share)).alias("total"))
    # Sources reach their limit in the order of limit by weight. The level is the words per
    # unit of weight that are left for the others once those before have reached theirs.
    by_limit = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = weighted.withColumn("level", left / F.sum("w").over(rest))
    # From the first source that stays below its limit on, the level only falls.
    free = F.when(F.col("cap") / F.col("w") >= F.col("level"), F.col("level"))
    return level.withColumn("level", F.max(free).over(everything)) \
        .select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("w"), "cap")).alias("target"))


def _with_totals(parties: DataFrame, *totals: Column) -> DataFrame:
    """``parties`` with the ``totals`` of their ``_group``."""
    side = parties.groupBy("_group").agg(*totals)
    return null_safe_join(parties, F.broadcast(side) if fits_broadcast(side) else side, ["_group"])


def apportion(parties: DataFrame, votes: str, seats: Column, within: list[str], order: list[Column]) -> DataFrame:
    """``parties`` with ``seats``: the Sainte-Laguë share of ``seats`` by ``votes`` in each group of ``within``.

    The final number of seats differs from the proportional one by at most half the
    number of parties, spread by size. Seats below that range are certain, so only the
    quotients inside it are ranked: a few for each party. They are ranked over sorted
    ranges, so a group may have any number of parties. ``order`` decides ties and tells
    the parties of a group apart.
    """
    grouped = parties.withColumn("_all", seats).withColumn("_group", F.struct(*within) if within else F.lit(0))
    spread = _with_totals(cut_lineage(grouped), F.sum(votes).alias("_votes"), F.count(F.lit(1)).alias("_parties"))
    share = F.coalesce(F.col(votes) / F.nullif("_votes", F.lit(0.0)), F.lit(0.0))
    slack = share * F.col("_parties") / 2 + 2
    sure = F.greatest(F.lit(0), F.floor(F.col("_all") * share - slack)).cast("long")
    last = F.ceil(F.col("_all") * share + slack).cast("long")
    quotients = spread.withColumn("_sure", sure) \
        .withColumn("_seat", F.explode(F.sequence(F.col("_sure") + 1, F.greatest(last, F.col("_sure") + 1)))) \
        .withColumn("_quotient", F.col(votes) / (2 * F.col("_seat") - 1))
    ranked = sorted_positions(quotients, [F.col("_group"), F.col("_quotient").desc(), *order, F.col("_seat")])
    first_seat = F.col("_seat") == F.col("_sure") + 1
    ranked = _with_totals(ranked, F.min("_pos").alias("_first"), F.sum(F.when(first_seat, F.col("_sure"))).alias("_given"))
    won = (F.col("_pos") - F.col("_first") < F.col("_all") - F.col("_given")) & (F.col(votes) > 0)
    return ranked.groupBy(*parties.columns).agg((F.first("_sure") + F.sum(won.cast("long"))).alias("seats"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_repeats: int = 2, block_words: int = 64,
        shard_words: int = 500_000, seed: int = 0) -> DataFrame:
    """One row per document with the words that the mix takes from it.

    Columns: the id, ``text_key`` (a hash of the text), ``source``, ``size`` (words),
    ``source_size``, ``target``, ``taken`` and ``parts``, the word ranges taken (from,
    to), where a repeated range appears again. A document gives at most
    ``max_repeats`` times its words.
    """
    size = F.size(F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD), F.lit(0))).cast("long")
    text_key = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    rows = cut_lineage(docs.select(F.col(id_col).alias("_id"), text_key.alias("text_key"), F.col(source_col).alias("source"),
                                   size.alias("size"), F.xxhash64(F.lit(seed), F.col(id_col), text_key).alias("_draw")))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    quotas = apportion(targets, "target", blocks, [], [F.col("source").asc_nulls_last()]) \
        .withColumnRenamed("seats", "source_blocks") \
        .withColumn("shards", F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words)))
    quotas = cut_lineage(quotas)
    side = quotas.withColumnRenamed("source", "_source")
    if fits_broadcast(side):
        side = F.broadcast(side)
    rows = rows.join(side, F.col("source").eqNullSafe(F.col("_source"))).drop("_source") \
        .withColumn("shard", F.pmod(F.xxhash64("_draw"), "shards"))

    per_shard = rows.groupBy("source", "shard", "source_blocks").agg(F.sum("size").cast("double").alias("words"))
    per_shard = apportion(per_shard, "words", F.col("source_blocks"), ["source"], [F.col("shard")]) \
        .select(F.col("source").alias("_source"), F.col("shard").alias("_shard"), "seats",
                F.col("words").cast("long").alias("words"))
    there = F.ceil(F.col("words") / block_words)
    start = F.pmod(F.xxhash64(F.lit(seed), "_source", "_shard"), F.greatest(there, F.lit(1)))
    per_shard = per_shard.withColumn("there", there).withColumn("seats", F.least("seats", F.col("there") * max_repeats)) \
        .withColumn("passes", F.when(F.col("there") > 0, F.floor(F.col("seats") / F.col("there"))).otherwise(0)) \
        .withColumn("run_from", start * block_words) \
        .withColumn("run_to", F.col("run_from") + (F.col("seats") - F.col("passes") * F.col("there")) * block_words)
    if fits_broadcast(per_shard):
        per_shard = F.broadcast(per_shard)
    placed = rows.withColumn("end", F.sum("size").over(
        Window.partitionBy("source", "shard").orderBy("_draw", "_id", "text_key").rowsBetween(Window.unboundedPreceding, 0))) \
        .join(per_shard, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))

    begin = F.col("end") - F.col("size")

    def overlap(lo: Column, hi: Column) -> Column:
        return F.struct(F.greatest(F.lit(0), lo - begin).cast("long").alias("from_word"),
                        F.least(F.col("size"), hi - begin).cast("long").alias("to_word"))

    # A run past the last block goes on with the first ones.
    whole = F.array_repeat(F.struct(F.lit(0).cast("long").alias("from_word"), F.col("size").alias("to_word")),
                           F.col("passes").cast("int"))
    around = F.col("there") * block_words
    parts = F.filter(F.concat(whole, F.array(overlap(F.col("run_from"), F.col("run_to")),
                                             overlap(F.lit(0), F.col("run_to") - around))),
                     lambda p: p["to_word"] > p["from_word"])
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["to_word"] - p["from_word"])
    return placed.withColumn("parts", parts).withColumn("taken", taken) \
        .select(F.col("_id").alias(id_col), "text_key", "source", "size", "source_size", "target", "taken", "parts")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The texts of the mix: the columns of ``docs`` with ``part`` and ``taken``, one row for each word range taken.

    The text is cut to the range, with the white space between its words, and ``taken`` is its
    number of words. A document that the mix repeats has several rows, numbered by ``part`` from
    1; one that gives no word has none. So the words of all rows of a source add up to its target.
    Rows that are equal in id and text count as one, with the ranges of all of them.
    """
    mixed = mix(docs, id_col, text_col, **options).where("taken > 0").groupBy(id_col, "text_key") \
        .agg(F.first("size").alias("_size"), F.flatten(F.collect_list("parts")).alias("_parts")) \
        .withColumnsRenamed({id_col: "_mix_id", "text_key": "_mix_key"})
    rows = docs.drop("part", "taken").withColumn("_text_key", F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))))
    same = rows[id_col].eqNullSafe(F.col("_mix_id")) & (F.col("_text_key") == F.col("_mix_key"))
    one_each = rows.join(mixed, same).dropDuplicates([id_col, "_text_key"])
    first, end = F.col("_range.from_word"), F.col("_range.to_word")
    words = F.regexp_extract_all(text_col, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.array_join(F.slice(words, (first + 1).cast("int"), (end - first).cast("int")), "")
    return one_each.select("*", F.posexplode("_parts").alias("_place", "_range")) \
        .withColumn(text_col, F.when(end - first == F.col("_size"), F.col(text_col)).otherwise(cut)) \
        .withColumn("part", F.col("_place") + 1).withColumn("taken", end - first) \
        .drop("_mix_id", "_mix_key", "_text_key", "_size", "_parts", "_place", "_range")
