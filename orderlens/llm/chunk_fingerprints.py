"""Fingerprints that show how much of one text is contained in another, also after shifts and edits.

A gear hash over the last 32 bytes decides where a text is cut, so the cuts move with the
text. Cutting is normalised: up to the usual chunk size a cut needs more zero bits,
beyond it fewer, which keeps chunks near that size. A fingerprint is the set of chunk
digests, each with the length of its chunk as weight.

Defined results: a null text is empty; an empty text has an empty fingerprint, which is
contained in that of another empty text only; equal texts have equal fingerprints;
repeated rows are separate documents; ids are numbers or text.
"""

from __future__ import annotations

import hashlib
from base64 import b64decode, b64encode
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .ordering import deal_in_order

GEAR = np.random.default_rng(11).integers(0, 2**32, 256, dtype=np.uint32)
SHORTEST, USUAL, LONGEST = 8, 24, 255
# High bits of the gear hash depend on all of the last 32 bytes.
HARD, EASY = np.uint32(0b111111 << 26), np.uint32(0b1111 << 28)


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end."""
    n = len(data)
    if n <= SHORTEST:
        return [n] if n else []
    gear, size = GEAR[np.frombuffer(data, np.uint8)], 1
    while size < 32:  # sums over 2, 4, ... 32 bytes, older bytes shifted further
        gear[size:] += gear[:-size] << np.uint32(size)
        size *= 2
    hard = (np.flatnonzero((gear & HARD) == 0) + 1).tolist()
    easy = (np.flatnonzero((gear & EASY) == 0) + 1).tolist()
    ends, at = [], 0
    while n - at > SHORTEST:
        i = bisect_left(hard, at + SHORTEST)
        end = hard[i] if i < len(hard) else n
        if end > at + USUAL:
            i = bisect_left(easy, at + USUAL)
            end = min(easy[i] if i < len(easy) else n, at + LONGEST, n)
        ends.append(end)
        at = end
    if at < n:
        ends.append(n)
    return ends


def chunks(data: bytes) -> np.ndarray:
    """The sorted chunk digests of ``data``: 56 bits of hash above 8 bits of length."""
    ends, digest = chunk_ends(data), xxhash.xxh3_64_intdigest
    return np.unique(np.array([digest(data[a:b]) >> 8 << 8 | (b - a) for a, b in zip([0, *ends], ends, strict=False)], np.uint64))


def encode(digests: np.ndarray) -> str:
    """A fingerprint as text."""
    return b64encode(digests.astype(">u8").tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    """The chunk digests of a fingerprint."""
    return np.frombuffer(b64decode(fingerprint), ">u8").astype(np.uint64)


def containment(one: np.ndarray, other: np.ndarray) -> float:
    """The share of the first text, by length of its chunks, that the other one holds too."""
    if not len(one):
        return float(not len(other))
    weights = (one & np.uint64(255)).astype(np.int64)
    if not len(other):
        return 0.0
    found = other[np.minimum(np.searchsorted(other, one), len(other) - 1)] == one
    return float(weights[found].sum() / weights.sum())


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's fingerprint against that of an edited copy and that of the next document.

    Documents are taken by descending id, and the first follows the last. The edited copy
    has the last third of its characters replaced by as many from the start of the next
    document. Rows without an id come last. ``near_edited`` and ``near_next`` are the shares
    of the document that the other text holds.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for i, side, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                yield i, side, text, chunks(text.encode())

    def compare(one: tuple, after: tuple) -> tuple:
        text, digests = one[2], one[3]
        cut = len(text) // 3
        edited = (text[:len(text) - cut] + after[2][:cut]).encode()
        new = chunks(edited)
        return (one[0], len(text), hashlib.sha256(edited).hexdigest(), encode(digests), encode(new),
                containment(digests, new), containment(digests, after[3]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, last = [], None
        for row in rows(batches):
            if last is not None and last[1] == 0:
                out.append(compare(last, row))
            last = row
            if len(out) >= 1000:
                yield as_batch(out)
                out = []
        if last is not None and last[1] == 0:
            out.append(compare(last, last))
        if out:
            yield as_batch(out)

    def as_batch(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names=names)

    names = [id_col, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = docs.schema[id_col].dataType
    if isinstance(kind, StringType):
        # Inverted hex digits sort backwards; the letter behind them puts a longer id before its own beginning.
        inverted = F.translate(F.hex("id"), "0123456789ABCDEF", "FEDCBA9876543210")
        falling = F.coalesce(F.concat(inverted, F.lit("G")), F.lit("H"))
    else:
        falling = F.coalesce(F.bitwise_not(F.col("id").cast("long")), F.lit(2**63 - 1))
    return deal_in_order(texts, falling, circular=True).where("_side >= 0").select("id", "_side", "text") \
        .mapInArrow(run, f"`{id_col}` string, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                         "near_edited double, near_next double") \
        .withColumn(id_col, F.col(id_col).cast(kind))
