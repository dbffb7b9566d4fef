"""Byte-pair encoding of whole texts to token ids, and decoding of ids to text.

The vocabulary comes from a ``tokenizer.json`` file of the byte-level kind: a text is cut
into pieces (words with the space before them, numbers, marks, white space), each byte of a
piece is one symbol, and neighbouring symbols are merged by rank. The merges that are
possible wait in a priority queue, lowest rank first and leftmost among equals; the symbols
form a doubly linked list. An entry whose symbols have been merged otherwise since is
skipped. So a piece of n bytes takes n log n steps, however long it is.

Defined results: a null text is empty; an empty text has no ids; null or unknown ids decode
to nothing; bytes that are no UTF-8 decode to U+FFFD. The strings of special tokens in a
text become those tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# The pieces that byte-level vocabularies are made for: English endings, words, numbers, marks, white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Texts are cut into pieces this many characters at a time, and so many pieces are remembered with their ids.
WINDOW, REMEMBERED, LONGEST_REMEMBERED = 1 << 20, 250_000, 64
# A queue entry is one number: the rank of a merge above the place of its left symbol. A pair of ids is packed alike.
PLACE_BITS = 40
PLACES = (1 << PLACE_BITS) - 1


def pair_key(left: int, right: int) -> int:
    """Two token ids as one number."""
    return left << PLACE_BITS | right


def byte_letters() -> list[str]:
    """The letter by which vocabulary files write each byte: itself if it can be printed, else one from U+0100 on."""
    printed = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printed else next(others)) for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """What a vocabulary file says.

    ``byte_ids`` has the id of every byte, ``ranks`` the rank of every pair that merges, ``merged`` the id that each
    rank makes, ``special`` the ids of special tokens and ``spelled`` the bytes of every id.
    """

    byte_ids: list[int]
    ranks: dict[int, int]
    merged: list[int]
    special: dict[str, int]
    spelled: dict[int, bytes]


def read_vocabulary(path: str) -> Vocabulary:
    """Read the ``tokenizer.json`` at ``path``, a local file; other kinds than byte-level BPE raise ValueError."""
    with open(os.path.expanduser(path), encoding="utf-8") as file:
        told = json.load(file)
    model, cut = told["model"], told.get("pre_tokenizer") or {}
    plain = (model.get("type") == "BPE" and cut.get("type") == "ByteLevel" and cut.get("use_regex", True)
             and not cut.get("add_prefix_space") and not told.get("normalizer") and not told.get("post_processor")
             and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges")))
    added = told.get("added_tokens") or []
    if not plain or any(t.get(k) for t in added for k in ("single_word", "lstrip", "rstrip")):
        raise ValueError(f"{path} is no plain byte-level BPE vocabulary")
    ids, letters = model["vocab"], byte_letters()
    pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    ranks = {pair_key(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
    bytes_of = {letter: bytes([b]) for b, letter in enumerate(letters)}
    spelled = {i: b"".join(bytes_of[c] for c in token) for token, i in ids.items()}
    special = {t["content"]: t["id"] for t in added}
    return Vocabulary([ids[c] for c in letters], ranks, [ids[a + b] for a, b in pairs], special, spelled | {i: t.encode() for t, i in special.items()})


def merge_piece(data: bytes, vocabulary: Vocabulary) -> list[int]:
    """The token ids of one piece."""
    rank_of, merged, end = vocabulary.ranks.get, vocabulary.merged, len(data)
    symbols = [vocabulary.byte_ids[b] for b in data]
    found = [rank_of(pair_key(a, b)) for a, b in zip(symbols, symbols[1:])]
    queue = [rank << PLACE_BITS | i for i, rank in enumerate(found) if rank is not None]
    if not queue:
        return symbols
    heapify(queue)
    after, before = [*range(1, end + 1)], [*range(-1, end - 1)]
    while queue:
        entry = heappop(queue)
        i, rank = entry & PLACES, entry >> PLACE_BITS
        left, j = symbols[i], after[i]
        # The entry is stale if one of its symbols has been merged since; -1 marks a symbol that is gone.
        if left < 0 or j >= end or rank_of(left << PLACE_BITS | symbols[j]) != rank:
            continue
        new = symbols[i] = merged[rank]
        symbols[j], h, k = -1, before[i], after[j]
        after[i] = k
        if k < end:
            before[k] = i
            if (rank := rank_of(new << PLACE_BITS | symbols[k])) is not None:
                heappush(queue, rank << PLACE_BITS | i)
        if h >= 0 and (rank := rank_of(symbols[h] << PLACE_BITS | new)) is not None:
            heappush(queue, rank << PLACE_BITS | h)
    return [s for s in symbols if s >= 0]


def windows(text: str) -> Iterator[str]:
    """``text`` in parts of about ``WINDOW`` characters, cut before single spaces, where a piece always begins."""
    start, at = 0, WINDOW
    while (at := text.find(" ", at)) >= 0:
        if text[at - 1].isspace() or text[at + 1:at + 2].isspace() or at + 1 == len(text):
            at += 1
            continue
        yield text[start:at]
        start, at = at, at + WINDOW
    yield text[start:]


class Encoder:
    """Turns texts into token ids, remembering those of frequent pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.pieces, self.known = vocabulary, regex.compile(PIECES), {}
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None

    def encode(self, text: str) -> np.ndarray:
        """The token ids of ``text``."""
        parts = []
        # Splitting by a group leaves the special tokens at the odd places.
        for i, span in enumerate(self.special.split(text) if self.special else [text]):
            if i % 2:
                parts.append(np.array([self.vocabulary.special[span]], np.int32))
            else:
                parts += [self.encode_pieces(self.pieces.findall(part)) for part in windows(span)]
        return np.concatenate(parts)

    def encode_pieces(self, pieces: list[str]) -> np.ndarray:
        known, ids = self.known, []
        for piece in pieces:
            found = known.get(piece)
            if found is None:
                found = merge_piece(piece.encode(), self.vocabulary)
                if len(piece) <= LONGEST_REMEMBERED:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[piece] = found
            ids += found
        return np.array(ids, np.int32)


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """The token ids of a text column, as an array of ints."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            ids = [encoder.encode(t) for t in texts.to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))

    return F.arrow_udf(run, "array<int>")(F.coalesce(text, F.lit("")))


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text that a column of token ids stands for: the bytes of all ids, joined and read as UTF-8."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spelled = vocabulary.spelled
        for rows in batches:
            # One row at a time: as Python numbers, the ids of a whole batch would take many times their size.
            ids = (row.values.fill_null(-1).to_numpy().tolist() for row in rows)
            yield pa.array([b"".join([spelled.get(i, b"") for i in row]).decode(errors="replace") for row in ids], pa.string())

    return F.arrow_udf(run, "string")(F.coalesce(ids, F.array().cast("array<int>")))
