"""Byte-pair encoding against a plain version, the tokenizers library and round trips."""

import hashlib
import json
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import byte_pairs, jobs

# Made-up texts with what encoders trip over: endings, runs of white space, marks, other scripts, special tokens.
TEXTS = [None, "", " ", "a", "It's we'LL  see\n\n x\t \r\n", "10 000,5 €½Ⅷ", "Þing naïve 漢字かな 🎉👩‍👩‍👧 é", "\x00\x1c\x85  x 　",
         "<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext", "'s's 't", "word " * 400, "a" * 5000, "  \n" * 300]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary(path):
    return byte_pairs.read_vocabulary(path)


def merge_plainly(data: bytes, vocabulary) -> list[int]:
    """Merge the leftmost pair of lowest rank until none is left."""
    ids = [vocabulary.byte_ids[b] for b in data]
    while True:
        ranks = [(vocabulary.ranks.get(byte_pairs.pair_key(a, b), 1 << 60), i) for i, (a, b) in enumerate(zip(ids, ids[1:]))]
        rank, i = min(ranks, default=(1 << 60, 0))
        if rank == 1 << 60:
            return ids
        ids[i:i + 2] = [vocabulary.merged[rank]]


def test_pieces_merge_as_in_the_plain_version(vocabulary):
    draw = random.Random(5)
    for letters in ("ab", "aeinrst ", "the ing", "éß€漢\x00z"):
        for size in range(40):
            piece = "".join(draw.choices(letters, k=size)).encode()
            assert byte_pairs.merge_piece(piece, vocabulary) == merge_plainly(piece, vocabulary)


def test_ids_equal_those_of_the_library(spark, path, vocabulary):
    library = Tokenizer.from_file(path)
    rows = [(i, t, "x", [i]) for i, t in enumerate(TEXTS)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, ids array<int>").repartition(3)
    out = docs.select("doc_id", byte_pairs.encode(F.col("text"), vocabulary).alias("ids")) \
        .withColumn("text", byte_pairs.decode(F.col("ids"), vocabulary)).collect()
    assert len(out) == 2 * len(TEXTS)
    for row in out:
        text = TEXTS[row.doc_id] or ""
        assert row.ids == library.encode(text, add_special_tokens=False).ids and row.text == text


def test_long_texts_are_cut_only_where_a_piece_begins(vocabulary, monkeypatch):
    text = "".join(random.Random(1).choices(["word", " ", "  ", "\n", "'s", "12", "é", "."], k=3000))
    whole = byte_pairs.Encoder(vocabulary).encode(text).tolist()
    monkeypatch.setattr(byte_pairs, "WINDOW", 7)
    assert len(list(byte_pairs.windows(text))) > 100 and "".join(byte_pairs.windows(text)) == text
    assert byte_pairs.Encoder(vocabulary).encode(text).tolist() == whole


def test_decoding_odd_ids(spark, vocabulary):
    e_acute = [vocabulary.byte_ids[b] for b in "é".encode()]
    rows = [(None,), ([],), ([None, 10**6, e_acute[0], e_acute[1]],), ([e_acute[0], 0],)]
    ids = spark.createDataFrame(rows, "ids array<int>").coalesce(1)
    assert [r[0] for r in ids.select(byte_pairs.decode(F.col("ids"), vocabulary)).collect()] == ["", "", "é", "�!"]


def test_other_kinds_of_vocabulary_are_refused(path, scratch):
    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    told["normalizer"] = {"type": "NFC"}
    with open(f"{scratch}/other.json", "w", encoding="utf-8") as file:
        json.dump(told, file)
    with pytest.raises(ValueError, match="other.json"):
        byte_pairs.read_vocabulary(f"{scratch}/other.json")


def test_job_over_a_table(spark, scratch):
    spark.createDataFrame([(1, None), (2, "ab")], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in jobs.documents_tokens(spark, scratch).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert got[1] == (0, nothing, nothing) and got[2][0] == 1 and got[2][2] == hashlib.sha256(b"ab").hexdigest()
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/none/documents.parquet")
    assert jobs.documents_tokens(spark, f"{scratch}/none").count() == 0
