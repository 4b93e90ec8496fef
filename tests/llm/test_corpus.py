"""Corpus operators on small made-up rows, against plain restatements of what they compute."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from primeledger.llm import (identifiers, leaks, licenses, merges, pages, quality, repeats, similarity, token_counts,
                             urls, vocabulary)

TEXTS = [None, "", " \n\t ", "one two", "a" * 3000, "word " * 400, "Ünïcode ΑΣ İ 한국 👍🏽 <|endoftext|> it's",
         "same line\nsame line\n  \nother # $ line"]


def documents(spark, texts):
    """Rows with an extra column whose name clashes with one that the operators make."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")


def mixed_words(n, seed):
    rng = random.Random(seed)
    return [rng.choice(["the", "sun", "of", "rain", "and", "hill", "road"]) + rng.choice(["", "er", "s"]) for _ in range(n)]


def test_quality_filter_measures_each_text_once(spark):
    plan = quality.keep_good(documents(spark, TEXTS))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == 1  # counts the symbols


def test_quality_counts(spark):
    texts = TEXTS + [" ".join(mixed_words(80, s)) for s in range(5)]

    def plain(text):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        seen = collections.Counter(windows)
        lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(covered))

    report = {r["doc_id"]: r for r in quality.quality_report(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        m = report[i]["measures"]
        assert (m["n_words"], m["word_chars"], m["n_symbols"], m["n_dup_lines"], m["n_repeat_words"]) == plain(text)
    kept = quality.keep_good(documents(spark, texts))
    assert kept.columns == ["doc_id", "text", "key"]
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in report.items() if r["kept"]}


def test_tokens_equal_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary.default_vocabulary())
    docs = documents(spark, TEXTS)
    counts = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs).collect()}
    for r in merges.decode(merges.encode(docs)).collect():
        ids = library.encode(TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["ids"] == ids and counts[r["doc_id"]] == len(ids)
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_merges_that_make_a_lower_pair():
    class Small:
        """Symbols a, b and merges where (ab, a) ranks below (a, b)."""

        merges = {(2, 0): (0, 3), (0, 1): (1, 2)}
        tokens, rising = dict(enumerate("abXY")), False
        ids = {"a": 0, "b": 1}
        end, _single, _pairs = "", None, None
        pair_table, symbols = vocabulary.Vocabulary.pair_table, vocabulary.Vocabulary.symbols
        wholes = vocabulary.Vocabulary.wholes

    assert merges.merge_pairs(Small(), ["abab", "b"]) == {"abab": [3, 1], "b": [1]}
    assert token_counts.count_symbols(Small(), ["abab", "b"]) == {"abab": 2, "b": 1}


def test_the_numbers_of_a_chunk_are_made_once():
    class Table:
        columns = ["text"]

        def mapInArrow(self, run, schema):
            return run

    made = []
    run = vocabulary.map_tokens(
        Table(), "text", "n array<int>", vocabulary.default_vocabulary(), token_counts.count_symbols, lambda _: 1,
        lambda counts: made.append(counts) or [sum(counts)], lambda numbers: {"n": numbers})
    batch = pa.RecordBatch.from_pydict({"text": ["one two", None, " two\u2003\nthree"]})
    assert [b["n"].to_pylist() for b in run(iter([batch, batch]))] == [[[1, 1], [], [1, 1]]] * 2
    assert len(made) == 3


def test_url_entries(spark):
    listed = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block")],
                                   "host string, path string, verdict string")
    cases = {"http://A.org/xy?q": ("a.org/x", "block"), "https://b.a.org/y": ("org/", "allow"), "http://a.org": (None, "allow"),
             "http://notorg/x": (None, "allow"), "no url": (None, "allow"), None: (None, "allow")}
    rows = spark.createDataFrame([(u, "r") for u in cases] * 2, "url string, rule string")
    got = urls.filter_urls(rows, listed).collect()
    assert len(got) == 2 * len(cases) and all((r["rule"], r["verdict"]) == cases[r["url"]] for r in got)


def test_main_text(spark):
    html = ("<body><nav>menu</nav><article><h1>A &amp;amp; B</h1><p>one <b>two</b><br>three<p>four"
            "<div class='comments'>reader</div></article><footer>end</footer>")
    rows = spark.createDataFrame([(1, "http://h/1", html), (2, None, None), (2, "x", "")],
                                 "page_id long, url string, html string")
    got = sorted(r["text"] for r in pages.extract_main_text(rows).collect())
    assert got == ["", "", "A &amp; B\n\none two three\n\nfour"]


@pytest.mark.parametrize("page, text", [
    ("<article class='post category-social'><p>Story</article>", "Story"),
    ("<div class='content no-sidebar'><article>Story</article></div>", "Story"),
    ("<div class='widget'><main class='social'><div id='related'><article>Story</article></div></main></div>", "Story"),
    ("<article class='promo'>Story</article><div class='comments'><article>Me too</article></div>", "Story"),
    ("<div>Story</div><div class='comments'><article>Me too</article></div>", "Story"),
    ("<div>Story</div><div class='cookie_banner'>We bake</div><p>and <span class='ad'>buy</span> end", "Story\n\nand\n\nend"),
])
def test_names_never_cut_the_article(page, text):
    assert pages.main_text(page) == text


def test_site_furniture_is_learned(spark):
    rows = [(i, f"http://site/{i}", f"<div class='x'>Call us today</div><div class='y'>Text number {i}</div>")
            for i in range(10)]
    got = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["text"] for r in got} == {f"Text number {i}" for i in range(10)}


def test_articles_that_fill_a_site_stay(spark):
    def page(i, story, tag):
        return i, f"http://{tag}/{i}", (f"<div class='ad'>Advert {i}</div><{tag} class='story'><h2>Our story</h2><p>{story}"
                                        f"</{tag}><script>track({i})</script>")

    rows = [page(i, "The same on most pages" if i else "Another one", tag) for tag in ("article", "div") for i in range(200)]
    got = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["text"] for r in got if r["page_id"]} == {"Our story\n\nThe same on most pages"}
    assert {r["text"] for r in got if not r["page_id"]} == {"Our story\n\nAnother one"}


def test_benchmark_passages_with_edits(spark):
    item = " ".join(mixed_words(40, 99))
    edited = item.replace("hill", "hull", 1).replace("road", "rod", 1)
    texts = ["before. " + item.upper() + " after", edited, " ".join(mixed_words(60, 7)), None, ""]
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "")], "item_id long, text string")
    docs = documents(spark, texts)
    assert {(r["doc_id"], r["item_id"]) for r in leaks.find_leaks(docs, benchmark).collect()} == {(0, 5), (1, 5)}
    clean = leaks.drop_leaks(docs, benchmark)
    assert clean.columns == docs.columns and {r["doc_id"] for r in clean.collect()} == {2, 3, 4}


def test_quotes_from_inside_a_benchmark_item(spark):
    item = "".join(random.Random(5).choices("abcdefghijklmnop", k=330))
    texts = ["x y " * 9 + item[k:k + 60] + " z" * 30 for k in range(0, 271, 27)] + [item[40:200], item[100:130] + item[200:230]]
    benchmark = spark.createDataFrame([(5, item)], "item_id long, text string")
    docs = documents(spark, texts)
    assert {r["doc_id"] for r in leaks.find_leaks(docs, benchmark).collect()} == set(range(len(texts) - 1))
    assert [r["doc_id"] for r in leaks.drop_leaks(docs, benchmark).collect()] == [len(texts) - 1]


def test_license_notices(spark):
    texts = ["x " * 50 + "Licensed under CC\nBY-NC 4.0. " + "y " * 50, "released UNDER the MIT license", "the MIT license", None,
             "", "permission is hereby granted free of charge to every person obtaining a copy of this software"]
    got = {(r["doc_id"], r["license"]) for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert got == {(0, "CC-BY-NC-4.0"), (1, "MIT")}


def test_usual_license_headers(spark):
    gnu = ("you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by\n"
           "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    third = (" Neither the name of the owner nor the names of its contributors may be used to endorse or promote products "
             "derived from this software without specific prior written permission.")
    texts = {"(c) 2020 A. Body. All rights reserved.": "All-Rights-Reserved", gnu.format("General", 3): "GPL-3.0",
             gnu.format("General", 2): "GPL-2.0", gnu.format("Lesser General", "2.1"): "LGPL-2.1",
             gnu.format("Affero General", 3): "AGPL-3.0", bsd: "BSD-2-Clause", bsd + third: "BSD-3-Clause",
             "// SPDX-License-Identifier: ISC": "ISC", "To the public domain: CC0 1.0 Universal": "CC0-1.0",
             "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
             "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
             "All the rights are reserved": None}
    got = sorted(tuple(r) for r in licenses.scan_licenses(documents(spark, list(texts))).collect())
    assert got == [(i, name) for i, name in enumerate(texts.values()) if name]
    short = licenses.scan_licenses(documents(spark, list(texts)), {"Reserved": ("All rights reserved",)})
    assert [tuple(r) for r in short.collect()] == [(0, "Reserved")]


def test_notices_count_where_they_stand_together(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted. Neither the name "
           "of the owner nor the names of its contributors may be used to endorse or promote products derived from this "
           "software without specific prior written permission.")
    texts = ["It was released under the table. It is sold under the MIT press. Ask at the MIT license office.",
             "SPDX-License-Identifier: BSD-2-Clause\n" + bsd, bsd, "Creative Commons Attribution-ShareAlike 3.0 Unported",
             "Distributed under the Boost Software License, Version 1.0.",
             "Released under the weather. " * 500 + "Released under the MIT License." + " Under the sea." * 500]
    assert sorted(tuple(r) for r in licenses.scan_licenses(documents(spark, texts)).collect()) == [
        (1, "BSD-2-Clause"), (1, "BSD-3-Clause"), (2, "BSD-3-Clause"), (3, "CC-BY-SA-3.0"), (4, "BSL-1.0"), (5, "MIT")]
    assert licenses.scan_licenses(documents(spark, [])).collect() == []


def test_identifiers_and_redaction(spark):
    # made-up numbers and addresses
    text = "write a.b@mail.example.com or +1 (555) 010-9999, card 4242 4242 4242 4242, host 10.0.0.1 not 10.0.0.300"
    docs = documents(spark, [text, None, "", text])
    rows = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in identifiers.find_identifiers(docs).collect()}
    assert rows == {0: ["email", "ip", "card", "phone"], 1: [], 2: [], 3: ["email", "ip", "card", "phone"]}
    clean = {r["doc_id"]: r["text"] for r in identifiers.redact(docs).collect()}
    assert clean[0] == "write [email] or [phone], card [card], host [ip] not 10.0.0.300" and clean[1] is None


def test_contexts_reveal_identifiers(spark):
    # made-up numbers: one after the same words as many card numbers, which has no valid check digit
    cards = ["4242424242424242", "4000056655665556", "5555555555554444", "2223003122003222", "5105105105105100"]
    texts = [f"please charge card {c} today" for c in cards * 2] + ["please charge card 4242424242424241-77 today"]
    last = max(identifiers.find_identifiers(documents(spark, texts)).collect(), key=lambda r: r["doc_id"])
    assert last["base"] == [] and [s["kind"] for s in last["spans"]] == ["card"]


def test_near_duplicates(spark):
    words = mixed_words(200, 1)
    near = words[:100] + ["changed"] + words[101:]
    texts = [" ".join(words), " ".join(near), " ".join(words).upper(), " ".join(mixed_words(200, 2)), None, "", "two words",
             "Two, words!"]
    docs = documents(spark, texts)
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similarity.near_duplicates(docs).collect()}
    assert got == {0: (0, 2), 1: (0, 2), 2: (0, 2), 3: (3, 0), 4: (4, 0), 5: (5, 0), 6: (6, 1), 7: (6, 1)}
    assert {r["doc_id"] for r in similarity.drop_near_duplicates(docs).collect()} == {0, 3, 4, 5, 6}


def test_texts_outside_clusters_stay_where_they_are(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "'a text' AS text")
    members = spark.range(0, 2000, 100).selectExpr("id AS copy_of")
    found = {r["doc_id"] for r in similarity.clustered_texts(docs, members).collect()}
    assert set(range(0, 2000, 100)) <= found and len(found) < 500


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages_to_the_byte(spark, seed):
    rng = random.Random(seed)
    parts = ["".join(rng.choice("abcdefgé ") for _ in range(300)) for _ in range(6)] + ["a" * 400, "-" * 90]
    rows = [(i, "".join(p[(a := rng.randrange(len(p))):a + 180] for p in rng.choices(parts, k=3))) for i in range(60)]
    rows += [(3, rows[4][1]), (None, rows[4][1]), (70, None), (71, "")]
    first = {}
    for i, t in rows:
        b = (t or "").encode()
        for p in range(len(b) - 49 if i is not None else 0):
            first[b[p:p + 50]] = min(i, first.get(b[p:p + 50], i))

    def plain(i, t):
        b = (t or "").encode()
        gone = {p + k for p in range(len(b) - 49) if i is not None and first[b[p:p + 50]] < i for k in range(50)}
        runs = sum(p - 1 not in gone for p in gone)
        return str(i), len(b), len(gone), runs, hashlib.sha256(bytes(c for p, c in enumerate(b) if p not in gone)).hexdigest()

    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest())
                  for r in got) == sorted(plain(*r) for r in rows)


def test_different_passages_share_no_bucket():
    letters = np.random.default_rng(5).integers(97, 123, 2_000_000, np.uint8).tobytes()
    bucket = repeats.Suffixes([letters]).bucket
    assert np.unique(bucket).size == bucket.size


def test_each_task_sends_few_rows_however_many_documents_repeat_a_passage():
    doc = np.arange(10_000)
    same = np.zeros_like(doc)
    dealt = [pa.RecordBatch.from_arrays(
        [pa.array([0], pa.int32()), pa.array([False]), *[pa.array([x.tolist()], pa.list_(t)) for x, t in (
            (same, pa.int32()), (same + 7, pa.int64()), (doc, pa.int64()))]],
        names=["task", "known", "bucket", "id", "doc_id"])]
    sent = list(repeats._compare(iter(dealt), 4))
    assert sum(b.num_rows for b in sent) == 4
    marks = next(repeats._by_document(iter(sent))).to_pydict()
    assert marks["doc_id"] == doc[1:].tolist()
    assert marks["repeated"] == [[7]] * 9999 and marks["unsure"] == [[]] * 9999


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).where("doc_id < 0")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (quality.keep_good(docs), similarity.near_duplicates(docs), leaks.find_leaks(docs, benchmark),
                   leaks.drop_leaks(docs, benchmark), identifiers.redact(docs), merges.decode(merges.encode(docs)),
                   token_counts.count_tokens(docs), repeats.remove_repeats(docs)):
        assert result.count() == 0


def test_gram_sets_do_not_depend_on_how_texts_are_grouped(monkeypatch):
    texts = [" ".join(mixed_words(n, n)) for n in (0, 3, 5, 40, 400, 7)] + ["", "one"]
    whole = similarity.gram_sets(texts)
    monkeypatch.setattr(similarity, "AT_ONCE", 50)
    assert [s.tolist() for s in similarity.gram_sets(texts)] == [s.tolist() for s in whole]


def test_deep_pages_and_long_number_lists_take_linear_time():
    deep = "<div class='a'>word" * 50_000
    start = time.perf_counter()
    pages._branches(deep)
    assert pages.main_text(deep).count("word") == 50_000
    assert time.perf_counter() - start < 30


def test_many_numbers_in_one_text(spark):
    text = "id 12345 at 10.0.0.1 and +49 170 1234567; " * 20_000  # made up
    start = time.perf_counter()
    found = identifiers.find_identifiers(documents(spark, [text])).first()
    assert len(found["base"]) == 40_000
    assert time.perf_counter() - start < 60
