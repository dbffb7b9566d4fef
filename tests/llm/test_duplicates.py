"""Repeated passages, SimHash groups, chunk fingerprints and contamination, each against a direct version."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlens.llm import chunk_fingerprints, decontamination, repeated_windows, simhash
from orderlens.llm.components import connected_components

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def ascii_lower(text):
    return "".join(c.lower() if c < "\x80" else c for c in text or "")


def odd_documents(spark, seed=3, n=120):
    """Made-up texts with shared pieces, copies, nulls, empty and very long texts, and columns named like inner ones."""
    rng = random.Random(seed)
    pieces = ["".join(rng.choice("abcd ") for _ in range(rng.randint(5, 120))) for _ in range(20)]
    texts = ["".join(rng.choice(pieces) if rng.random() < 0.5 else "".join(rng.choice("abcdefé ") for _ in range(rng.randint(1, 60)))
                     for _ in range(rng.randint(0, 12))) for _ in range(n)]
    rows = [*enumerate(texts), (900, None), (901, ""), (902, "ab" * 200), (903, "x" * 30_000), (904, "q" * 19), (905, "q" * 19),
            (906, texts[5]), (907, " \n\t")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {c: F.lit(1) for c in ("id", "fp", "start", "length", "item", "w", "word", "hits", "component", "bounds", "times")})


def removed_directly(texts, length):
    counts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if counts[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(gone[i] and (i == 0 or not gone[i - 1]) for i in range(len(gone)))
        yield len(t), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(t, gone, strict=True) if not g)).hexdigest()


@pytest.mark.parametrize("in_task", [5_000, 0])
def test_repeated_bytes_match_direct_removal(spark, in_task):
    docs = odd_documents(spark)
    rows = docs.select("doc_id", "text").collect()
    want = dict(zip([r.doc_id for r in rows], removed_directly([(r.text or "").encode() for r in rows], 40), strict=True))
    got = {r[0]: tuple(r)[1:] for r in repeated_windows.repeat_report(docs, length=40, anchor=12, in_task=in_task).collect()}
    assert got == want
    assert sum(v[1] > 0 for v in want.values()) > 50


def test_repeats_joined_without_broadcast(spark, monkeypatch):
    docs = odd_documents(spark, n=40)
    options = {"length": 40, "anchor": 12}
    want = sorted(repeated_windows.repeat_report(docs, **options).collect())
    monkeypatch.setattr(repeated_windows, "BROADCAST_SPANS", -1)
    assert sorted(repeated_windows.repeat_report(docs, **options).collect()) == want


def test_removed_text_and_repeated_rows(spark):
    shared = "this passage is here twice, é, and long enough"
    docs = spark.createDataFrame([(1, "left " + shared + " right"), (2, shared), (3, "alone"), (3, "alone")], "doc_id long, text string")
    got = sorted(map(tuple, repeated_windows.remove_repeats(docs, length=20, anchor=8).collect()))
    assert got == [(1, "left  right"), (2, ""), (3, "alone"), (3, "alone")]
    assert repeated_windows.repeat_report(docs.limit(0)).count() == 0


def group_directly(fingerprints, distance):
    parent = {i: i for i in fingerprints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(fingerprints)
    for n, i in enumerate(ids):
        for j in ids[n + 1:]:
            if (fingerprints[i] ^ fingerprints[j]).bit_count() <= distance:
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_simhash_bits_and_groups(spark):
    docs = odd_documents(spark)
    got = simhash.near_duplicates(docs, max_distance=9, segments=4).collect()
    bits = {r.doc_id: int(r.fingerprint, 16) for r in got}
    assert {r.doc_id: r.component_id for r in got} == group_directly(bits, 9)
    assert bits[900] == bits[901] == bits[907] == 0
    longest = docs.orderBy(F.desc(F.length("text"))).first()
    text = longest.text
    words = ascii_lower(text).split()
    shingles = [(" ".join(words[i:i + 3]),) for i in range(max(1, len(words) - 2))]
    hashes = [r[0] % 2**64 for r in spark.createDataFrame(shingles, "s string").select(F.xxhash64("s")).collect()]
    assert bits[longest.doc_id] == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    kept = simhash.drop_near_duplicates(docs.union(docs.where("doc_id = 3")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in simhash.near_duplicates(docs).collect()})
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(70, 70), (200, 201), (201, 200)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "x long, y long")).collect()))
    assert got == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys(range(5, 40), 5), 200: 200, 201: 200}


def test_edited_copies_by_descending_id(spark):
    docs = odd_documents(spark)
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), reverse=True)
    got = {r.doc_id: r for r in chunk_fingerprints.fingerprint_edits(docs).collect()}
    assert len(got) == len(rows)
    for n, (i, text) in enumerate(rows):
        cut = len(text) // 3
        edited = (text[:len(text) - cut] + rows[(n + 1) % len(rows)][1][:cut]).encode()
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited).hexdigest())
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    assert got[905].near_next == 1 and got[5].fingerprint == got[906].fingerprint
    assert chunk_fingerprints.fingerprint_edits(docs.limit(0)).count() == 0


def test_edited_copies_of_documents_with_text_ids(spark):
    ids = ["a", "ab", "a1", "", "é", "b", None]
    texts = {i: f"text {n} " * 9 for n, i in enumerate(ids)}
    order = [*sorted((i for i in ids if i is not None), key=str.encode, reverse=True), None]
    got = {r.name: r for r in chunk_fingerprints.fingerprint_edits(spark.createDataFrame(list(texts.items()), "name string, text string"), "name").collect()}
    assert got.keys() == texts.keys()
    for i, after in zip(order, [*order[1:], order[0]], strict=True):
        edited = texts[i][:len(texts[i]) * 2 // 3] + texts[after][:len(texts[i]) // 3]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_chunks_survive_a_shift():
    text = " ".join(str(random.Random(i).random()) for i in range(2000)).encode()
    ends = chunk_fingerprints.chunk_ends(text)
    assert ends[-1] == len(text) and max(b - a for a, b in zip([0, *ends], ends, strict=False)) <= chunk_fingerprints.LONGEST
    one, moved = chunk_fingerprints.chunks(text), chunk_fingerprints.chunks(b"some new words " + text)
    assert chunk_fingerprints.containment(one, moved) > 0.98
    assert (chunk_fingerprints.decode(chunk_fingerprints.encode(one)) == one).all()


@pytest.fixture(params=[True, False], ids=["broadcast windows", "shuffled windows"])
def small_benchmark(request, monkeypatch):
    """Both ways in which windows meet documents: few that are broadcast, and more than that."""
    monkeypatch.setattr(decontamination, "fits_broadcast", lambda _: request.param)


def test_contamination_matches_a_direct_scan(spark, data_root, small_benchmark):
    folder = os.path.join(data_root, "sf0.001")
    extra = spark.createDataFrame([(9001, None), (9002, ""), (9003, "Short ITEM"), (9004, "a short item, twice: short item")], "doc_id long, text string")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").union(extra)
    items = spark.read.parquet(f"{folder}/benchmark.parquet").union(
        spark.createDataFrame([(77, "short item!"), (78, None), (79, "..."), (80, "short item")], "item_id long, text string"))
    windows = {}
    for r in items.collect():
        words = WORD.findall(ascii_lower(r.text))
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(r.item_id))
    sizes = {len(w) for w in windows}
    got = {r.doc_id: (r.n_words, r.n_hit, set(r["items"]), r.contaminated) for r in decontamination.contamination(docs, items).collect()}
    for r in docs.collect():
        words, hit, found = WORD.findall(ascii_lower(r.text)), set(), set()
        for i in range(len(words)):
            for size in sizes:
                if tuple(words[i:i + size]) in windows and i + size <= len(words):
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(words[i:i + size])]
        assert got[r.doc_id] == (len(words), len(hit), found, bool(hit) and 20 * len(hit) >= len(words))
    assert got[9004][1] == 4


def test_contaminated_documents_or_spans_go(spark, small_benchmark):
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "(Start) one, two three. end"), (2, "one two"), (3, None)], "doc_id long, text string") \
        .withColumns({c: F.lit(0) for c in ("item", "hits", "start", "length", "text_key", "n_words")})
    whole = decontamination.decontaminate(docs, items)
    assert whole.columns == docs.columns and {r.doc_id for r in whole.collect()} == {2, 3}
    assert {r.doc_id: r.text for r in decontamination.decontaminate(docs, items, "spans").collect()} == {1: "(Start) end", 2: "one two", 3: None}
    assert decontamination.decontaminate(docs, items.limit(0)).count() == 3
    assert decontamination.contamination(docs.limit(0), items).count() == 0


def test_different_texts_without_or_with_one_id_all_stay(spark):
    one, two, three = ("".join(f"{word}{i} " for i in range(40)) for word in ("red", "cup", "sky"))
    rows = [(None, one), (None, two), (None, two), (7, three), (7, "other words"), (3, "other words"), (None, three)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame(
        [(None, one), (None, two), (7, three), (3, "other words")], "doc_id long, text string").collect()))
