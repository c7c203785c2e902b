"""Corpus operators on small made-up rows, against brute force, round trips or held-out labels."""

from __future__ import annotations

import base64
import os
import random
import time
from collections import Counter
from hashlib import sha1

import numpy as np
import pytest
from pyspark.sql import functions as F
from cellguard.llm import jaccard, language, layout, leaks, licenses, pieces, quality, sharding, toxicity, warc
from cellguard.llm.queries import piece_vocabulary
from cellguard.session import shared_dir

DOCS = "doc_id long, text string, lang string, source string, shard string, Severity int, id string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, odd rows, and columns named like results."""
    shared_dir(spark)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for n in (60, 90, 150, 400):
        for _ in range(6):
            own = rng.choices(words, k=n)
            texts += [own, own[:-1], own[: n // 2] + ["new"] + own[n // 2 :], rng.choices(words, k=n)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "ONE"), (905, "é\x0bß two"), (906, "x" * 20_000 + " y" * 90_000), (None, "no id here"), (907, "same row"), (907, "same row")]
    return spark.createDataFrame([(i, t, "en" if i and i % 3 else None, f"s{(i or 0) % 2}", "x", 1, "y") for i, t in rows], DOCS).cache()


def brute_components(rows, size, percent):
    def shingles(text):
        w = [bytes(x).lower() for x in (text or "").encode().split()]
        return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()

    sets = [(i, shingles(t)) for i, t in rows]
    group = {i: i for i, _ in sets}
    for _ in sets:
        before = dict(group)
        for i, a in sets:
            for j, b in sets:
                if i is not None and j is not None and a and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if group == before:
            break
    return sorted(((i, len(s), group[i]) for i, s in sets), key=str)


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (1, 95)])
def test_similar_documents_equal_brute_force(docs, size, percent):
    got = jaccard.jaccard_components(docs, shingle_words=size, percent=percent)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert sorted(map(tuple, got.collect()), key=str) == brute_components(rows, size, percent)


def test_blocks_of_a_large_group_find_the_same_links(docs, monkeypatch):
    whole = jaccard.jaccard_components(docs, shingle_words=3, percent=80).collect()
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 100)
    assert sorted(jaccard.jaccard_components(docs, shingle_words=3, percent=80).collect(), key=str) == sorted(whole, key=str)


def test_shards_are_even_and_gapless(docs):
    rows = sharding.shard_documents(docs, 7).collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(7)}
    assert len(rows) == docs.count() and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(x == list(range(len(x))) for x in slots.values())


def test_another_shard_moves_few_rows():
    counts = {c: 3 for c in range(0, sharding.CELLS, 16)}
    place = [{(c, r): s for c, a, b, s, _ in sharding.spans(counts, n, 128, 0.0) for r in range(a, b)} for n in (24, 25)]
    moved = sum(place[0][k] != place[1][k] for k in place[0])
    assert moved < 0.25 * len(place[0])


def test_quality_statistics_equal_plain_counting(docs):
    got = {r["doc_id"]: r for r in quality.judge_documents(docs).collect()}
    for r in docs.where("doc_id is not null").collect():
        text = r["text"] or ""
        words = text.encode().split()
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        found = got[r["doc_id"]]
        assert (found["n_words"], found["word_chars"], found["n_repeat_words"]) == (len(words), sum(len(w.decode()) for w in words), len(again))
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert (found["n_symbols"], found["n_dup_lines"]) == (sum(c in "#*$%&|<>" for c in text), sum(x in lines[:i] for i, x in enumerate(lines)))
        assert not (found["base_failed"] and found["kept"])


def test_each_quality_statistic_rejects_by_itself(spark):
    rng = random.Random(8)

    def words(n, length=5):
        return ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length)) for _ in range(n)]

    twice = words(45)
    outliers = {
        "long words": " ".join(words(200, 12)),
        "symbols": " ".join(w + "#" * (i % 2) for i, w in enumerate(words(200))),
        "repeated lines": " ".join(words(120)) + "".join(f"\nagain\n{w}" for w in words(40)),
        "repeated words": " ".join(twice + words(55) + twice + words(55)),
    }
    texts = [" ".join(words(200)) for _ in range(300)] + list(outliers.values())
    rows = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    found = quality.judge_documents(rows).where("not kept").collect()
    assert not any(r["base_failed"] for r in found) and sorted(r["doc_id"] for r in found) == [300, 301, 302, 303]


def test_sources_of_any_size_have_their_own_estimate(spark, monkeypatch):
    shared_dir(spark)
    rng = np.random.default_rng(6)
    # Made-up points: a language around 0, and sources of several sizes that lie apart from it.
    rows = [("all", [float(x) for x in rng.normal(0, 1, 2)]) for _ in range(2000)]
    wide = quality.fit_mcd(spark.createDataFrame(rows, "grp string, z array<double>").checkpoint(), [0.1, 0.1]).first()
    sources = [(f"s{n}", [float(x) for x in rng.normal(8, 1, 2)]) for n in (1, 150, 190, 2000) for _ in range(n)]
    prior = spark.createDataFrame([(f"s{n}", wide["centre"], wide["square"]) for n in (1, 150, 190, 2000)], "grp string, prior_centre array<double>, prior_square array<double>")
    table = spark.createDataFrame(sources, "grp string, z array<double>").checkpoint()
    centres = {r["grp"]: r["centre"][0] for r in quality.fit_mcd(table, [0.1, 0.1], prior=prior).collect()}
    assert abs(wide["centre"][0]) < 0.2 and centres["s1"] < 0.3 and 2 < centres["s150"] < centres["s190"] < 5 and centres["s2000"] > 7
    monkeypatch.setattr(quality, "BROADCAST_ESTIMATES", 0)
    assert {r["grp"]: r["centre"][0] for r in quality.fit_mcd(table, [0.1, 0.1], prior=prior).collect()} == pytest.approx(centres)


def test_the_most_concentrated_start_wins(spark):
    """Made-up points: three quarters in a tight group, the others scattered widely."""
    shared_dir(spark)
    rng = np.random.default_rng(7)
    points = np.r_[rng.normal(0, 0.1, (800, 2)), rng.normal(30, 9, (240, 2))]
    rows = spark.createDataFrame([("g", [float(x) for x in p]) for p in points], "grp string, z array<double>").checkpoint()
    assert quality.fit_mcd(rows, [0.1, 0.1]).first()["centre"] == pytest.approx([0, 0], abs=0.05)


def test_archives_round_trip(spark, tmp_path):
    shared_dir(spark)
    texts = ["", None, "a\r\n\r\n", "a\r\n\r\nb\r\n", "é" * 5000, "é" * 5000, "WARC/1.1\r\n\r\n", "\n", "x\r"]
    pages = spark.createDataFrame([(i, f"http://h/{i}\nx", t, "z") for i, t in enumerate(texts)] + [(None, None, "a\r\n\r\n", "z")], "page_id long, url string, html string, record_type string")
    warc.write_pages(pages, f"{tmp_path}/a", chunk_bytes=999)
    chunks = warc.read_chunks(spark, f"{tmp_path}/a", chunk_bytes=999)
    got = {r["page_id"]: r for r in warc.archived_pages(chunks).collect()}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(data), base64.b32encode(sha1(data).digest()).decode())
    assert [got[i]["refers_to"] for i in (0, 1, 4, 5)] == [1, None, 5, None]
    large = sorted((r["chunk_no"], bytes(r["data"])) for r in chunks.where("page_id = 5").collect())
    assert b"".join(d for _, d in large).decode() == texts[5] and max(len(d) for _, d in large) <= 999


def test_archives_hold_large_repeated_and_no_payloads(spark, tmp_path):
    shared_dir(spark)
    pages = spark.createDataFrame([(1, "u", "é" * 3_000_000), (2, "u", "short"), (2, "u", "short"), (3, None, "")], "page_id long, url string, html string")
    warc.write_pages(pages, f"{tmp_path}/a", chunk_bytes=1000)
    got = warc.archived_pages(warc.read_chunks(spark, f"{tmp_path}/a")).orderBy("page_id").collect()
    assert [(r["page_id"], r["payload_bytes"], r["record_type"]) for r in got] == [(1, 6_000_000, "response"), (2, 5, "response"), (2, 5, "response"), (3, 0, "response")]
    assert got[0]["payload_digest"] == base64.b32encode(sha1(("é" * 3_000_000).encode()).digest()).decode()
    none = pages.limit(0)
    warc.write_pages(none, f"{tmp_path}/b")
    assert warc.read_chunks(spark, f"{tmp_path}/b").count() == 0


def test_leaks_are_found_by_containment(docs, spark):
    item = docs.where("doc_id = 0").first()["text"]
    items = spark.createDataFrame([(1, ", ".join(item.upper().split()[5:40])), (2, "not in any text of them all"), (3, None), (4, "one")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in leaks.find_leaks(docs, items).collect()}
    assert {(0, 1), (1, 1), (903, 4), (904, 4)} <= found and not {i for _, i in found} & {2, 3}
    kept = leaks.drop_leaking(docs, items)
    assert kept.columns == docs.columns and kept.where("doc_id = 0").count() == 0 and kept.where("doc_id = 900").count() == 1


def test_short_items_are_found_inside_longer_texts(spark):
    texts = [(1, "so it is: Red Green, blue and no more"), (2, "red green"), (3, "red green blue"), (4, "green blue red and more words"), (5, None)]
    items = spark.createDataFrame([(1, "red green blue"), (2, "green blue"), (3, "more")], "item_id long, text string")
    found = leaks.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), items).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1, 1), (1, 2, 1, 1), (1, 3, 1, 1), (3, 1, 1, 1), (3, 2, 1, 1), (4, 2, 1, 1), (4, 3, 1, 1)]


def test_licenses(spark):
    text = "\n".join(licenses.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary")).replace(" and ", "\nand ")
    rows = [(1, text), (2, "words\nReleased under the MIT License.\nmore"), (3, None), (4, "no license here")]
    got = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["BSD-2-Clause"], 2: ["MIT"], 3: [], 4: []}
    assert all(any(m in s for m in licenses.MARKERS) for s in licenses.known_sentences())


# The notices that the licenses themselves ask for, wrapped as they are published.
HEADERS = {
    "Apache-2.0": """Copyright [yyyy] [name of copyright owner]

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,""",
    "GPL-2.0-or-later": """Copyright (C) <year>  <name of author>

This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,""",
    "GPL-3.0-or-later": """Copyright (C) <year>  <name of author>

This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,""",
    "LGPL-3.0-or-later": """This library is free software: you can redistribute it and/or modify
it under the terms of the GNU Lesser General Public License as published
by the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "AGPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "CC0-1.0": """You should have received a copy of the CC0 Public Domain Dedication along
with this software. If not, see <http://creativecommons.org/publicdomain/zero/1.0/>.""",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0\nInternational License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons\nAttribution-NonCommercial 4.0 International License.",
    "MIT": "\n\n".join(licenses.SENTENCES[k] for k in ("mit-grant", "mit-notice", "as-is")).replace(" the ", "\nthe "),
    "ISC": licenses.SENTENCES["isc-grant"].replace(" for ", "\nfor "),
    "BSD-3-Clause": "\n\n".join(licenses.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")).replace(" the ", "\nthe "),
}


def test_standard_license_headers(spark):
    def forms(text):
        comment = "/*\n" + "".join(f" * {line}".rstrip() + "\n" for line in text.split("\n")) + " */\nint x;"
        one_line = "\n".join(" ".join(part.split()) for part in text.split("\n\n"))
        return [text, comment, one_line]

    rows = [(f"{name} {i}", form) for name, text in HEADERS.items() for i, form in enumerate(forms(text))]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r["doc_id"]: r["licenses"] for r in found} == {key: [key.split()[0]] for key, _ in rows}


def test_visible_text():
    page = "<title>t</title><h1>A &amp; B</h1><p>one\n two<p>three<ul><li>x<li hidden>y<li>z</ul><table><tr><td>long cell<td>1<tr><td>b<td>22</table><script>'</p>'"
    assert layout.visible_text(page) == "A & B\n\none two\n\nthree\n\n- x\n- z\n\nlong cell  1\nb          22"
    assert layout.visible_text(None) is None and layout.visible_text("") == "" and layout.visible_text("<div>" * 5000 + "x") == "x"


@pytest.mark.parametrize("start", ["<body>", "<p>", "", "<br>", "&lt;<wbr>"])
def test_text_after_a_head_without_end_tag_is_visible(start):
    head = "<!doctype html><html>\n<head>\n<meta charset=utf-8><title>t</title><style>p{}</style><noscript><img></noscript>\n"
    assert layout.visible_text(f"{head}{start}shown<p>more").lstrip("<") == "shown\n\nmore"


def test_the_chosen_option_of_a_group_is_visible():
    groups = "<select><optgroup label=a><option>one<option>two<optgroup label=b><option{}>three</select>"
    assert layout.visible_text(groups.format("")) == "one" and layout.visible_text(groups.format(" selected")) == "three"


def test_pieces_are_lossless_and_reproducible(docs):
    vocabulary = piece_vocabulary()
    got = pieces.encode_documents(docs, vocabulary).orderBy("doc_id").collect()
    again = pieces.encode_documents(docs.repartition(3), vocabulary).orderBy("doc_id").collect()
    assert got == again and all(r["lossless"] for r in got if r["doc_id"] != 900)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all(vocabulary.decode(r["piece_ids"]) == texts[r["doc_id"]] for r in got if r["piece_ids"] is not None)
    other = pieces.encode_documents(docs, vocabulary, seed=1).orderBy("doc_id").collect()
    assert other != got


def test_toxicity_and_language_on_held_out_labels(spark, data_root):
    shared_dir(spark)
    table = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet"))  # enough toxic rows to learn from
    labels, docs = table("labels"), table("documents")
    scored = toxicity.score_documents(docs, labels.where("doc_id % 3 > 0")).join(labels.where("doc_id % 3 = 0"), "doc_id")
    assert scored.where("rejected != (toxic = 1)").count() <= 0.05 * scored.count()
    model = language.train(docs.where("doc_id % 2 = 0"))
    found = docs.where("doc_id % 2 = 1 and n_chars > 100").select("lang", language.text_evidence(model, docs, "text").alias("e"))
    right = found.where(F.array_position("e", F.array_max("e")) == F.array_position(F.array(*map(F.lit, model.languages)), F.col("lang")))
    assert right.count() >= 0.97 * found.count()


def test_rare_languages_are_recognised(spark):
    """200 made-up languages (with codes for local use), each with its own syllables and 0.1 % of the texts or less, beside a common one."""
    shared_dir(spark)
    rng = random.Random(3)
    codes = [f"q{a}{b}" for a in "abcdefgh" for b in "abcdefghijklmnopqrstuvwxyz"][:201]
    syllables = {x: ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(12)] for x in codes}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=2)) for _ in range(40))

    labels = codes[:1] * 4000 + [x for x in codes[1:] for _ in range(4)]
    docs = spark.createDataFrame([(i, text(x), x, "s") for i, x in enumerate(labels)], "doc_id long, text string, lang string, source string")
    pages = [(i, f"http://h{i}.org/", f"<html lang={x}>{text(x)}") for i, x in enumerate(syllables)]
    found = language.identify_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), language.train(docs)).collect()
    assert {r["page_id"]: r["lang"] for r in found} == dict(enumerate(syllables))
    unlabelled = language.train(docs.withColumn("lang", F.lit("und")))
    assert [r["lang"] for r in language.identify_pages(spark.createDataFrame(pages[:1], "page_id long, url string, html string"), unlabelled).collect()] == [None]
    wrong = spark.createDataFrame([(9000, text(codes[0]), codes[7], "s"), (9001, text(codes[7]), codes[7], "s")], docs.schema)
    kept = {r["doc_id"] for r in language.drop_unidentified(docs.union(wrong)).collect()}
    assert kept == {*range(len(labels)), 9001}


def _labelled(rng, alphabets, rows):
    """Made-up texts of 40 words from each language's own letters."""
    return [(i, " ".join("".join(rng.choices(alphabets[x], k=5)) for _ in range(40)), x, "s") for i, x in enumerate(list(alphabets) * rows)]


def test_a_long_text_outweighs_its_address(spark):
    shared_dir(spark)
    rng = random.Random(4)
    alphabets = {"da": "abcdefgh", "nb": "efghijkl"}
    docs = _labelled(rng, alphabets, 50)
    model = language.train(spark.createDataFrame(docs + [(900 + i, "x y z", f"junk{i}", "s") for i in range(9)], "doc_id long, text string, lang string, source string"))
    assert model.languages == ["da", "nb"]
    pages = [(i, "http://h.no/", f"<html lang=nb><p>{text}") for i, text, lang, _ in docs * 4 if lang == "nb"]
    pages += [(900, "http://h.no/", "<html lang=nb>" + " ".join(t for _, t, x, _ in docs if x == "da")), (901, "http://h.no/", "<html lang=nb>"), (902, None, None)]
    found = language.identify_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), model)
    assert found.count() == len(pages)
    assert {r["page_id"]: r["lang"] for r in found.where("page_id >= 900").collect()} == {900: "da", 901: None, 902: None}
    assert language.identify_pages(spark.createDataFrame([], "page_id long, url string, html string"), model).collect() == []


@pytest.mark.parametrize("part", ["<script ", "<a ", "<!-- ", "<html ", "<html lang ", "</script ", "<style></styl", "&a"])
def test_unclosed_markup_is_read_in_linear_time(spark, part):
    page = spark.createDataFrame([("shown<p>" + part * (2_000_000 // len(part)),)], "html string")
    start = time.monotonic()
    text, _ = page.select(F.regexp_replace("html", language.MARKUP, " "), F.regexp_extract("html", language.DECLARED, 1)).first()
    assert text.startswith("shown") and time.monotonic() - start < 5
