"""Personal data, quality, mixing, page text, revisits, licences and the pipeline."""

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm import licences, mixing, page_text, personal_data, quality, revisits

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def spans_directly(text):
    found = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 14 <= len(digits) <= 19 and sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0:
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def test_plain_spans_equal_the_patterns():
    rng = random.Random(1)  # invented strings of the characters that matter
    for _ in range(5000):
        text = "".join(rng.choice("a1@. -+2(%@.1234") for _ in range(rng.randint(0, 60)))
        assert personal_data.plain_spans(text) == spans_directly(text)


@pytest.mark.parametrize(("text", "found"), [  # invented addresses and numbers, disguised on purpose
    ("mail john.doe (at) example (dot) com now", "john.doe (at) example (dot) com"),
    ("john at example dot com ok", "john at example dot com"),
    ("write jоhn@exаmple.com", "jоhn@exаmple.com"),
    ("jo​hn@ex​ample.org x", "jo​hn@ex​ample.org"),
    ("call plus one five five five one two three four five six seven now", "plus one five five five one two three four five six seven"),
    ("from 192 [dot] 168 [dot] 1 [dot] 10 today", "192 [dot] 168 [dot] 1 [dot] 10"),
    ("from 192 dot 168 dot 1 dot 10 today", "192 dot 168 dot 1 dot 10"),
    ("ask john [dot] doe [at] example [dot] com", "john [dot] doe [at] example [dot] com"),
    ("ask john [dot] doe@example.com", "john [dot] doe@example.com"),
    ("ask john@mail.example [dot] com", "john@mail.example [dot] com"),
    ("write to name at firma.de today", "name at firma.de"),
    ("visit us at www.example.com or look at notes.txt", None),
    ("he was at home.Then left", None),
    ("call +1 two one two 555 0199 now", "+1 two one two 555 0199"),
    ("call +1 (two one two) 555 0199 now", "+1 (two one two) 555 0199"),
    ("call +49 170 five five five one two three now", "+49 170 five five five one two three"),
    ("call plus 49 170 555 one two three four now", "plus 49 170 555 one two three four"),
    ("pay with 4111 one one one one 1111 one one one one now", "4111 one one one one 1111 one one one one"),
    ("from one nine two dot 168 dot one dot one zero today", "one nine two dot 168 dot one dot one zero"),
    ("call +1 212 555 0199 one day", None),
    ("in 2020 one of 15 had two or three, 4 had five", None),
    ("seven of nine", None),
])
def test_disguised_spans_point_at_the_source(text, found):
    spans = personal_data.disguised_spans(text, personal_data.plain_spans(text))
    assert [text[s:e] for s, _, e in spans] == ([found] if found else [])


def test_redaction_keeps_columns_and_nulls(spark):
    docs = spark.createDataFrame([(1, "a@b.co is me", 5), (2, None, 6), (3, "", 7)], "doc_id long, text string, spans int")
    assert sorted(map(tuple, personal_data.redact_personal_data(docs).collect())) == [(1, "[EMAIL] is me", 5), (2, None, 6), (3, "", 7)]
    assert personal_data.redact("ask john [dot] doe@example.com, or john@mail.example [dot] com.") == "ask [EMAIL], or [EMAIL]."  # invented
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert rows[1].spans == "email:0:6" and rows[1].n_email == 1 and rows[2].spans == ""
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_quality_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train(docs, labels)
    rows = quality.score_quality(docs, model).join(labels, "doc_id").where(quality.held_out(F.col("doc_id"))) \
        .select("score", "quality").collect()
    good, bad = [r.score for r in rows if r.quality == 1], [r.score for r in rows if r.quality == 0]
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    assert np.mean([g >= 0.3 for g in good]) > 0.95


def test_quality_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (3, "word " * 30_000, 0.5)], "doc_id long, text string, score double")
    model = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    scored = quality.score_quality(docs, model)
    assert scored.columns == ["doc_id", "text", "score"] and {r.score for r in scored.collect()} == {0.5}


def test_seats_go_to_the_highest_quotients(spark):
    rng = random.Random(4)
    for seats in (0, 7, 300):
        votes = [rng.random() ** 4 * 1000 for _ in range(30)]
        want = [0] * len(votes)
        for _ in range(seats):
            want[max(range(len(votes)), key=lambda i: votes[i] / (2 * want[i] + 1))] += 1
        parties = spark.createDataFrame(list(enumerate(votes)), "party int, votes double")
        got = mixing.apportion(parties, "votes", F.lit(seats), [], [F.col("party")]).orderBy("party").collect()
        assert [r.seats for r in got] == want


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, "w " * (i % 50 + 1), [None, "a", "b", "é", "Z"][i % 5]) for i in range(600)] + [(700, None, "a"), (701, "", None), (3, "w " * 4, "é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({c: F.lit(1) for c in ("size", "taken", "target", "shard", "words")})
    first = mixing.mix(docs, block_words=10, shard_words=900)
    got = first.collect()
    assert len(got) == len(rows) and all(r.taken <= 2 * r.size for r in got)
    total, sizes = sum(r.size for r in got), {r.source: r.source_size for r in got}
    # Weights 3, 1, 2, 3, 1 over Z, a, b, é and null: share out again what exceeds twice a source.
    weights, left, target = dict(zip(["Z", "a", "b", "é", None], [3, 1, 2, 3, 1], strict=True)), 1.5 * total, {}
    while True:
        level = left / sum(w for s, w in weights.items() if s not in target)
        full = [s for s in weights if s not in target and level * weights[s] > 2 * sizes[s]]
        if not full:
            break
        for s in full:
            target[s] = 2 * sizes[s]
            left -= target[s]
    for s in weights:
        want = target.get(s, level * weights[s])
        assert {round(r.target, 6) for r in got if r.source == s} == {round(want, 6)}
        assert abs(sum(r.taken for r in got if r.source == s) - want) < 0.05 * want + 50
    again = mixing.mix(docs.repartition(7), block_words=10, shard_words=900)
    assert sorted(map(str, got)) == sorted(map(str, again.collect()))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_seats_of_each_group_with_ties(spark):
    parties = spark.createDataFrame([(g, i, 5.0) for g, n in (("a", 40), (None, 3), ("b", 1)) for i in range(n)], "g string, party int, votes double")
    seats = F.when(F.col("g") == "a", 50).otherwise(7)
    got = {(r.g, r.party): r.seats for r in mixing.apportion(parties, "votes", seats, ["g"], [F.col("party")]).collect()}
    assert got == {("a", i): 1 + (i < 10) for i in range(40)} | {(None, i): 2 + (i < 1) for i in range(3)} | {("b", 0): 7}


def test_mixed_texts_hold_the_words_of_the_mix(spark):
    rows = [(i, "\n" * (i % 2) + " ".join(f"{i}.{k}" + "\t" * (k % 3) for k in range(i % 40)), "abc"[i % 3], 1) for i in range(300)]
    docs = spark.createDataFrame([*rows, (None, None, None, 1), (5, "x  y", "b", 1), (5, "x  y", "b", 1)], "doc_id long, text string, source string, part int")
    options = {"block_words": 16, "shard_words": 500}
    want, got = mixing.mix(docs, **options).collect(), mixing.mixed_documents(docs, **options).collect()
    assert got and all(len(r.text.split()) == r.taken > 0 for r in got)
    assert Counter((r.source, r.doc_id) for r in got for _ in range(r.taken)) == Counter((r.source, r.doc_id) for r in want for _ in range(r.taken))
    texts = {(r.doc_id, r.source): r.text for r in docs.where("part = 1 and text <> 'x  y'").collect()}
    assert all(r.text in texts[r.doc_id, r.source] for r in got if not r.text.startswith("x") and r.text != "y")
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_urls_that_differ_in_their_query_stay_apart(spark):
    urls = ["http://www.A.com/p/", "https://a.com:443/p#top", "http://a.com/p/?q=x/", "http://a.com/p?q=x", "http://a.com/", "//a.com"]
    got = [r[0] for r in spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, u string").coalesce(1).orderBy("i")
           .select(revisits.canonical_url(F.col("u"))).collect()]
    assert got == ["a.com/p", "a.com/p", "a.com/p?q=x/", "a.com/p?q=x", "a.com", "a.com"]


def test_page_text_without_furniture(spark):
    page = ("<html><head><title>T</title></head><body><header>Top</header><div>Our site</div><article><h1>A &amp;  b</h1><p>one <b>tw</b>o<br>"
            "three<div class='comments'><div>x</div>no</div><script>var a='</p>'</script><p>{}</article><footer>&copy;</footer></body></html>")
    rows = [(1, "http://h.example/a/1", page.format("end")), (2, "http://h.example/a/2", page.format("fin")), (3, None, "plain text"),
            (4, "http://h.example/b", None), (5, "http://other.example/b", "<p>only &lt;one&gt;")]
    got = {r.page_id: (r.text, r.n_chars) for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    texts = {1: "A & b one two three end", 2: "A & b one two three fin", 3: "plain text", 4: "", 5: "only <one>"}
    assert got == {i: (t, len(t)) for i, t in texts.items()}


@pytest.mark.parametrize(("html", "text"), [
    ('<div class="content has-sidebar"><div class="ad">no</div><article>yes</article></div>', "yes"),
    ('<main><div class="has-sidebar"><article>yes<div class="comments"><article>no</article></div></article></div></main>', "yes"),
    ('<form id="nav"><main>yes</main></form>', "yes"),
    ('<nav><article>no</article></nav><p>yes', "yes"),
    ('<p class="ad">no<article>yes</article>', "yes"),
    ('<p class="ad">no<p>yes', "yes"),
    ('<ul><li class="ad">no <ul><li>no</ul><li>yes</ul>', "yes"),
    ('<ul><li class="ad">no</ul>yes', "yes"),
    ('<table><tr><td class="ad">no<td>yes<tr class="ad"><td>no</table>', "yes"),
    ('a <span class="ad">no <span>no</span></span>yes', "a yes"),
])
def test_marked_elements_end_where_html_ends_them(html, text):
    assert " ".join(line for _, line in page_text.page_lines(html)) == text


def test_copies_of_a_page_keep_their_text(spark):
    page = "<div>Our site</div><p>{}</p><div>All rights</div>"
    rows = [(i, f"http://h.example/a?from={i}", page.format("one")) for i in range(40)]  # fills several ranges
    rows += [(50, "http://h.example/b", page.format("two")), (51, "http://h.example/b?x", None), (52, "http://h.example/c", page.format("two"))]
    rows += [(i, f"http://lone.example/a?from={i}", page.format("three")) for i in (60, 61)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert got == {**dict.fromkeys(range(40), "one"), 50: "two", 51: "", 52: "two", **dict.fromkeys((60, 61), "Our site three All rights")}


def test_pages_with_text_ids_repeated_rows_and_none(spark):
    rows = [("a1", "http://h.example/a", "<p>one"), ("a1", "http://h.example/a", "<p>one"), (None, None, "<p>two")]
    pages = spark.createDataFrame(rows, "page_id string, url string, html string")
    assert Counter((r.page_id, r.text) for r in page_text.extract_text(pages).collect()) == {("a1", "one"): 2, (None, "two"): 1}
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(500):
        one, other = ([rng.choice("abcd") for _ in range(rng.randint(0, 9))] for _ in range(2))
        table = [[0] * (len(other) + 1) for _ in range(len(one) + 1)]
        for i, x in enumerate(one):
            for j, y in enumerate(other):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        found, rest = page_text.shared_lines(one, other), iter(other)
        assert len(found) == table[-1][-1] and all(one[i] in rest for i in sorted(found))


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [("r1", "http://a.example/x", "2024-01-01 00:00:00", "response", {"ETag": '"1"', "Content-Length": "9", "Age": "1"}),
            ("r2", "https://www.A.example:443/x/#top", "2024-01-03 00:00:00", "response", {"ETag": '"2"'}),
            ("v1", "http://a.example/x", "2024-01-02 00:00:00", "revisit", {"etag": 'W/"1"', "content-length": "0", "age": "5"}),
            ("v2", "http://a.example/x/", "2024-01-04 00:00:00", "revisit", {"etag": '"1"'}),
            ("v3", "http://a.example/x", "2024-01-01 00:00:00", "revisit", None), ("v4", None, "2024-01-05 00:00:00", "revisit", {})]
    rows += [(f"v{i}", "http://a.example/x", f"2024-02-01 00:{i}:00", "revisit", {}) for i in range(10, 60)]  # a busy address
    records = spark.createDataFrame(rows, "record_id string, url string, captured string, record_type string, headers map<string,string>") \
        .withColumns({"at": F.lit(0), "range": F.lit(0), "type": F.lit("")})
    got = {r.record_id: (r.outcome, r.response_id) for r in revisits.resolve_revisits(records).collect()}
    assert got == {"v1": ("resolved", "r1"), "v2": ("changed", None), "v3": ("unresolved", None), "v4": ("unresolved", None),
                   **{f"v{i}": ("resolved", "r2") for i in range(10, 60)}}
    merged = revisits.resolve_revisits(records).where("record_id = 'v1'").first().headers
    assert {h["key"]: h["value"] for h in merged} == {"etag": 'W/"1"', "content-length": "9", "age": "5"}


def test_licences_are_found_or_inherited(spark):
    mit = "Released under the MIT License."
    rows = [("p/LICENSE", mit), ("p/src/a.py", "code"), ("p/src/deep/b.py", "# Licensed under the Apache License, Version 2.0.\ncode"),
            ("p/lib/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("p/lib/x/c.py", None),
            ("q/d.py", "the license of this text is unclear"), (None, mit), ("p/src/a.py", "code")]
    files = spark.createDataFrame(rows, "path string, text string").withColumn("licence", F.lit("old"))
    got = {(r.path, r.own_licence, r.inherited_from, r.licence) for r in licences.scan_licences(files).collect()}
    assert got == {("p/LICENSE", "MIT", None, "MIT"), ("p/src/a.py", None, "p", "MIT"), ("p/src/deep/b.py", "Apache-2.0", None, "Apache-2.0"),
                   ("p/lib/COPYING", "GPL-3.0", None, "GPL-3.0"), ("p/lib/x/c.py", None, "p/lib", "GPL-3.0"), ("q/d.py", None, None, None),
                   (None, "MIT", None, "MIT")}
    assert licences.scan_licences(files.limit(0)).count() == 0


def test_pipeline_stages_keep_the_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (10**6, "", "en", None, 0)], docs.schema)
    kept = docs.union(odd).union(docs.limit(3))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns, name
    assert 0 < kept.count() < docs.count()
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.count() > 0 and mixed.where("taken = 0 or n_chars <> length(text)").count() == 0


def test_long_texts_full_of_disguises_take_linear_time():
    piece = "write to name at domain.com or me@site dot org now. "  # invented addresses
    spans, seconds = [], []
    for copies in (5_000, 20_000):  # about 1 MB
        text = piece * copies
        begun = time.perf_counter()
        spans.append(personal_data.disguised_spans(text, personal_data.plain_spans(text)))
        seconds.append(time.perf_counter() - begun)
    assert [len(s) for s in spans] == [10_000, 40_000]
    assert seconds[1] < 9 * seconds[0]  # four times the text; squared time would take sixteen times as long


@pytest.mark.parametrize(("inside", "text"), [
    ('<p class="share-price">Up by 3</p>', "Up by 3"), ('<section id="menu-of-the-day"><p>Soup</p></section>', "Soup"),
    ('<p>wo<img src="x.png">rd</p>', "word"), ('<p>a</p><div class="box ad">Buy</div><div class=comment-list>Me too</div>', "a"),
    ('<p>b</p><p class="ad">Buy<p>c</p>', "b c"), ("<p>l<label>ab</label>el</p>", "label")])
def test_names_inside_an_article_are_furniture_only_as_a_whole(inside, text):
    html = f'<div class="top-menu">Home</div><article>{inside}</article><div class="my-footer">end</div>'
    assert " ".join(line for _, line in page_text.page_lines(html)) == text


def test_licence_files_that_share_sentences_get_their_own_names(spark):
    opening = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"
    third = "3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived from\n" \
            "   this software without specific prior written permission."
    texts = {"BSD-2-Clause": f"Copyright 2020\n\n{opening}\n\n1. Source\n\n2. Binary", "BSD-3-Clause": f"Copyright 2020\n\n{opening}\n\n1. Source\n\n{third}",
             "GPL-3.0": "  GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nPreamble", "LGPL-3.0": " GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n"}
    files = spark.createDataFrame([(f"{name}/LICENSE", text) for name, text in texts.items()], "path string, text string")
    assert {r.path.split("/")[0]: r.own_licence for r in licences.scan_licences(files).collect()} == {name: name for name in texts}
