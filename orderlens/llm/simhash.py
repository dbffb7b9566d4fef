"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint bit is set when more than half of the document's word shingles have
that bit set in their hash. Two fingerprints within ``max_distance`` bits must agree
to within ``max_distance // segments`` bits in at least one of their segments. So
each fingerprint looks up, per segment, every value in that small Hamming ball, and
the whole distance is checked on what it finds. Only distinct fingerprints take part.

Defined results: a null or empty text has fingerprint zero and is linked like any
other; repeated rows share a component; ids that are null count as the smallest id of
their fingerprint only if it has no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .components import connected_components

SEED = 42
# Row v holds the eight bits of byte v, lowest first.
BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
LANES = (np.arange(8) * 256)[None, :]


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text as a signed integer; zero without words."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined, digest = b" ".join(tokens), xxhash.xxh64_intdigest
    if len(tokens) <= shingle:
        hashes = [digest(joined, SEED)]
    else:
        ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
        starts = np.concatenate(([0], ends[:-shingle])).tolist()
        hashes = [digest(joined[i:j], SEED) for i, j in zip(starts, (ends[shingle - 1:] - 1).tolist(), strict=True)]
    lanes = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    # How often each byte value occurs at each of the eight places gives the count of every bit.
    counts = np.bincount((lanes + LANES).ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    bits = np.packbits((counts * 2 > len(hashes)).ravel(), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """The id and ``fp`` (64 bits as a long) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = pa.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), fps], names=[id_col, "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("binary").alias("t")).mapInArrow(run, f"`{id_col}` {kind}, fp long")


def near_links(fps: DataFrame, max_distance: int = 3, segments: int = 2) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints in column ``fp`` at most ``max_distance`` bits apart."""
    width = 64 // segments
    radius = max_distance // segments
    ball = [sum(1 << i for i in flips) for r in range(radius + 1) for flips in combinations(range(width), r)]
    part = [F.shiftrightunsigned("fp", s * width).bitwiseAND((1 << width) - 1) if segments > 1 else F.col("fp")
            for s in range(segments)]
    table = fps.select(F.col("fp").alias("b"), F.posexplode(F.array(*part)).alias("segment", "value"))
    # An index finds each pair from both ends; the smaller fingerprint's look-up is enough.
    probes = fps.select(F.col("fp").alias("a"), F.posexplode(F.array(*part)).alias("segment", "own")) \
        .select("a", "segment", F.explode(F.array(*[F.col("own").bitwiseXOR(F.lit(m)) for m in ball])).alias("value"))
    return probes.join(table, ["segment", "value"]) \
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)) \
        .select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_distance: int = 3, segments: int = 2) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links between fingerprints.
    """
    fps = cut_lineage(fingerprints(docs, id_col, text_col, shingle))
    classes = fps.groupBy("fp").agg(F.min(id_col).alias("least"))
    nodes = connected_components(near_links(classes, max_distance, segments))
    joined = classes.join(nodes, F.col("fp") == F.col("node"), "left") \
        .select("fp", "least", F.coalesce("component", "fp").alias("component"))
    named = joined.join(joined.groupBy("component").agg(F.min("least").alias("component_id")), "component") \
        .select("fp", "component_id")
    return fps.join(named, "fp").select(id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id, once.

    Null ids come last. Of texts that share an id, the one with the smallest hash comes first.
    """
    key = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    keyed = docs.withColumn("_key", key)
    kept = near_duplicates(keyed, "_key", text_col, **options).where("_key = component_id") \
        .select(F.col("_key").alias("_kept")).distinct()
    return keyed.join(kept, F.col("_key") == F.col("_kept"), "left_semi").dropDuplicates(["_key"]).drop("_key")
