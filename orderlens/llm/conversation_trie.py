"""The tree of shared beginnings of conversations: which openings recur, where they branch, and what sharing them saves.

Conversations that begin with the same turns share the nodes of these turns. Equal
conversations are counted first, so the most frequent one is a single path. The different
paths are sorted and cut into ranges; each task packs one range into a double-array trie and
walks it. BASE and CHECK are arrays over slots: the child of the node in slot s by turn t
is in slot BASE[s] + t, if CHECK has s there. Only the nodes above a cut belong to several
ranges. They are few, and their figures are added up at the end, whatever number of
conversations lies below them.

Defined results: a null role or text is empty; turns are taken by number, null first, equal
numbers by role and text hashes; repeated rows are turns of their own; turns without a
conversation id are left out; without conversations there are no nodes. A conversation is
held whole as 24 bytes a turn. Turns are told apart by 128 bits of hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import join_dimension
from ..session import cut_lineage, scratch_path

FREE = -1
# Two hashes and the text's length describe a turn.
FIELDS = 3
NODES = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved long, ends binary")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path): the turns of each conversation in sequence, three numbers each.

    ``conversations`` may list ids that have no turns; their paths are empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"),
                    F.octet_length(text).cast("long").alias("size"))
    rows = turns.select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType)))
    path = F.flatten(F.transform(F.sort_array(F.collect_list("t")), lambda t: F.array(t["a"], t["b"], t["size"])))
    return rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(path.alias("path"))


def equal_conversations(paths: DataFrame) -> DataFrame:
    """(path, part, n, first, ids): conversations with equal paths, with their ids as text in parts of bounded ranges.

    The ids of a very frequent conversation thus gather in many tasks, each for its own range of ids.
    """
    parts = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    span = paths.agg(F.min("conv_id").alias("low"), F.max("conv_id").alias("high")).first()
    part = F.width_bucket("conv_id", F.lit(span["low"]), F.lit(span["high"]), F.lit(parts))  # null if all ids are equal
    return paths.groupBy("path", part.alias("part")).agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"), F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))


def common_turns(one: Column, other: Column) -> Column:
    """How many turns two paths have in common at the start; -1 if one is null."""
    differs = F.array_position(F.zip_with(one, other, lambda x, y: F.coalesce(x == y, F.lit(False))), False)
    fields = F.when(differs == 0, F.size(one)).otherwise(differs - 1)
    return F.when(one.isNull() | other.isNull(), -1).otherwise(F.floor(fields / FIELDS)).cast("int")


@dataclass(frozen=True)
class Cut:
    """What a range shares with the ranges beside it: turns of its first and last path, and whether the next goes on from the last."""

    before: int
    after: int
    continued: bool


def cuts(ranges: DataFrame) -> dict[int, Cut]:
    """The cuts of sorted ``ranges`` (shard, path); one row for each range comes to the driver."""
    ends = ranges.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    beside = Window.orderBy("shard")  # one row for each range
    after = common_turns(F.col("last"), F.lead("first").over(beside))
    rows = ends.select("shard", common_turns(F.col("first"), F.lag("last").over(beside)).alias("before"), after.alias("after"),
                       (after * FIELDS == F.size("last")).alias("continued")).collect()
    return {r["shard"]: Cut(r["before"], r["after"], r["continued"]) for r in rows}


class DoubleArray:
    """A trie in two arrays over slots; the root is in slot 0, free slots have ``FREE`` in ``check``."""

    def __init__(self):
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, FREE, np.int64)
        self.check[0], self.low, self.top = 0, 1, 1

    def reserve(self, slots: int) -> None:
        """Make room for ``slots`` slots."""
        more = max(slots, 2 * len(self.check)) - len(self.check) if slots > len(self.check) else 0
        if more:
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, FREE, np.int64)])

    def only_children(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Give each parent its one child; any free slot will do."""
        self.reserve(self.top + len(parents))
        slots = self.low + np.flatnonzero(self.check[self.low:self.top + len(parents)] == FREE)[:len(parents)]
        self.base[parents], self.check[slots] = slots - codes, parents
        if len(slots):
            self.low, self.top = slots[-1] + 1, max(self.top, slots[-1] + 1)

    def children(self, parent: int, codes: np.ndarray) -> None:
        """Give ``parent`` children by several turns: the first base at which all their slots are free."""
        least, span = codes.min(), codes.max() - codes.min() + 1
        at, step = (self.top, 1) if span <= 2 * len(codes) else (self.low, 64)
        while True:
            self.reserve(max(at, self.top) + step + span)
            free = at + np.flatnonzero(self.check[at:at + step] == FREE)
            fits = (self.check[free[:, None] - least + codes] == FREE).all(1)
            if fits.any():
                break
            at, step = at + step, max(1, min(2 * step, (1 << 22) // len(codes)))
        self.base[parent] = free[fits.argmax()] - least
        slots = self.base[parent] + codes
        self.check[slots], self.top = parent, max(self.top, slots.max() + 1)


def pack(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> DoubleArray:
    """The trie of sorted, different paths; the turns of path i are ``codes[starts[i]:starts[i] + lengths[i]]``."""
    trie, node = DoubleArray(), np.zeros(len(starts), np.int64)
    active, depth = np.flatnonzero(lengths), 0
    while len(active):
        parent, code = node[active], codes[starts[active] + depth]
        new = np.ones(len(active), bool)  # paths with equal beginnings are neighbours
        new[1:] = (parent[1:] != parent[:-1]) | (code[1:] != code[:-1])
        parents, children = parent[new], code[new]
        firsts = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]])
        counts = np.diff(np.r_[firsts, len(parents)])
        for at, n in zip(firsts[counts > 1].tolist(), counts[counts > 1].tolist(), strict=True):
            trie.children(parents[at], children[at:at + n])
        trie.only_children(parents[firsts[counts == 1]], children[firsts[counts == 1]])
        node[active] = trie.base[parent] + code
        depth += 1
        active = active[lengths[active] > depth]
    return trie


def dense_ids(turns: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """Small numbers for the turns, by first appearance at the least depth, so that siblings have close ones."""
    a, b = pd.factorize(turns[:, 0])[0].astype(np.int64), pd.factorize(turns[:, 1])[0]
    order = np.argsort(depths, kind="stable")
    ids = np.empty(len(turns), np.int64)
    ids[order] = pd.factorize((a * (len(turns) + 1) + b)[order])[0]
    return ids


def range_nodes(paths: list[np.ndarray], n: np.ndarray, first: np.ndarray, ends: list[bytes], cut: Cut) -> dict[str, np.ndarray | list]:
    """The nodes of one range of sorted, different paths, as columns of ``NODES``.

    A node above a cut gets a key. Its figures count only what no earlier range has counted.
    """
    lengths = np.array([len(p) for p in paths], np.int64) // FIELDS
    starts = np.cumsum(lengths) - lengths
    turns = np.concatenate(paths).reshape(-1, FIELDS)
    codes = dense_ids(turns, np.arange(len(turns)) - np.repeat(starts, lengths))
    trie = pack(codes, starts, lengths)
    slots = trie.top
    check = trie.check[:slots]
    convs, least, depth, size = np.zeros(slots, np.int64), np.full(slots, np.iinfo(np.int64).max), np.zeros(slots, np.int64), np.zeros(slots, np.int64)
    node, active, level = np.zeros(len(paths), np.int64), np.arange(len(paths)), 0
    levels = []
    while len(active):
        at = node[active]
        np.add.at(convs, at, n[active])
        np.minimum.at(least, at, first[active])
        depth[at] = level
        levels.append(np.unique(at))
        active = active[lengths[active] > level]
        turn = starts[active] + level
        node[active] = trie.base[node[active]] + codes[turn]
        size[node[active]] = turns[turn, 2]
        level += 1
    # The first path down to its cut is what an earlier range has too, the last path what a later one has.
    earlier, later = (path_slots(trie, codes[starts[i]:starts[i] + lengths[i]], shared) for i, shared in ((0, cut.before), (-1, cut.after)))
    own = np.ones(slots, np.int64)
    own[earlier] = 0
    n_children, leaves = np.zeros(slots, np.int64), np.ones(slots, np.int64)
    nodes = np.concatenate(levels)
    np.add.at(n_children, check[nodes[1:]], own[nodes[1:]])
    leaves[check[nodes[1:]]] = 0
    if cut.continued:
        leaves[node[-1]] = 0
    saved = (convs - own) * size
    for at in levels[:0:-1]:  # from the deepest level up, without the root's
        np.add.at(leaves, check[at], leaves[at])
        np.add.at(saved, check[at], saved[at])
    keys: dict[int, bytes] = {}
    for path, shared in ((paths[0], earlier), (paths[-1], later)):
        keys.update(zip(shared.tolist(), path_keys(path, len(shared)), strict=True))
    parents, ended = check[nodes].tolist(), dict(zip(node.tolist(), ends, strict=True))
    parents[0] = FREE
    return {"key": [keys.get(s) for s in nodes.tolist()], "parent_key": [keys.get(p) for p in parents], "conv_id": least[nodes],
            "depth": depth[nodes], "parent_conv_id": [None if p == FREE or p in keys else int(least[p]) for p in parents],
            "n_convs": convs[nodes], "n_children": n_children[nodes], "n_leaves": leaves[nodes], "saved": saved[nodes],
            "ends": [ended.get(s) for s in nodes.tolist()]}


def path_slots(trie: DoubleArray, codes: np.ndarray, shared: int) -> np.ndarray:
    """The slots of a path's nodes down to depth ``shared``; none if that is -1."""
    slots = [0] if shared >= 0 else []
    for code in codes[:max(0, shared)].tolist():
        slots.append(int(trie.base[slots[-1]]) + code)
    return np.array(slots, np.int64)


def path_keys(path: np.ndarray, n: int) -> Iterator[bytes]:
    """Digests of the first 0 to ``n`` - 1 turns of a path."""
    digest = hashlib.blake2b(digest_size=16)
    for i in range(n):
        yield digest.copy().digest()
        digest.update(path[i * FIELDS:(i + 1) * FIELDS].tobytes())


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of conversations, from the root (depth 0) down.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may list more conv_ids, which have
    no turns. A node's members are the conversations that begin with its turns. It is named by its
    depth and its smallest member, ``conv_id``; ``parent_conv_id`` names the node above. ``n_convs``
    counts members, ``n_children`` the nodes right below, ``n_leaves`` the childless nodes below or
    here. ``saved`` is the text, in UTF-8 bytes, that would not be stored again if each node's last
    turn from here down were kept once. ``ends`` is the SHA-256 of the ids, in ascending sequence and
    joined by commas, of members with no further turn, null if there are none.
    """
    spark = turns.sparkSession
    groups = equal_conversations(cut_lineage(conversation_paths(turns, conversations)))
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = cut_lineage(groups.repartitionByRange(shards, "path").sortWithinPartitions("path", "part")
                         .withColumn("shard", F.spark_partition_id()))
    cut = cuts(ranges)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, n, first, ends, shard = [], [], [], [], None
        for batch in batches:
            values, offsets = batch["path"].values.to_numpy(zero_copy_only=False), batch["path"].offsets.to_numpy()
            for a, b, count, least, ids, shard in zip(offsets[:-1], offsets[1:], *(batch[c].to_pylist() for c in ("n", "first", "ids", "shard")),
                                                      strict=True):
                path = values[a:b]
                if paths and np.array_equal(path, paths[-1]):  # the next part of the same conversations
                    n[-1] += count
                    first[-1] = min(first[-1], least)
                    ends[-1].update(b"," + ids.encode())
                else:
                    paths.append(path.copy())
                    n.append(count)
                    first.append(least)
                    ends.append(hashlib.sha256(ids.encode()))
        if paths:
            found = range_nodes(paths, np.array(n), np.array(first), [e.digest() for e in ends], cut[shard])
            for at in range(0, len(found["depth"]), 10_000):
                yield pa.RecordBatch.from_arrays([pa.array(c[at:at + 10_000], binary if k in ("key", "parent_key", "ends") else pa.int64())
                                                  for k, c in found.items()], names=list(found))

    binary, path = pa.binary(), scratch_path(spark, "trie-nodes")
    ranges.mapInArrow(run, NODES).write.parquet(path)
    nodes = spark.read.schema(NODES).parquet(path)
    # Nodes above the cuts: at most two paths for each range.
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    upper = cut_lineage(nodes.where("key IS NOT NULL").groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), *sums, F.max("ends").alias("ends")))
    whole = nodes.where("key IS NULL").unionByName(upper)
    above = upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    below_cut = join_dimension(whole.where("parent_key IS NOT NULL"), above, "parent_key").withColumn("parent_conv_id", F.col("above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends"]
    return whole.where("parent_key IS NULL").select(columns).union(below_cut.select(columns))
